"""Small helpers for building query plans."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from wellfix.functions.text import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def stack_sql(row_exprs: Iterable[str], *column_names: str) -> str:
    """Build a SQL `stack` expression. Each of `row_exprs` lists one output row's values for `column_names`."""
    row_exprs = list(row_exprs)
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(column_names)})"


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on `columns` so downstream filters do not recompute expensive expressions.

    Spark pushes a filter below a projection by inlining the projection's expressions into it. It cannot
    do this through a generator, so a single-row one is added. Filters on other columns are still pushed down.
    """
    other_cols = [quoted(name) for name in df.columns if name not in columns]
    # Put the generator's inputs first: Spark tracks them by position, and pruning a struct shifts later columns.
    reordered = df.selectExpr(*columns, *other_cols)
    return reordered.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(columns)})))"
    )
