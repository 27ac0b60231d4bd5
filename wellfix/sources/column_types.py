"""Type inference for string columns, based on all values rather than a sample."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.functions.text import (
    DECIMAL_PATTERN,
    parse_iso_date,
    is_full_match,
    quoted,
)


def infer_type_aggregate(text_expr: str, has_value: Column) -> Column:
    """Aggregate to the first of `bigint`, `double` and `date` that matches every value, falling back to `string`."""
    type_checks = {
        "bigint": is_full_match(text_expr, "[+-]?[0-9]{1,18}"),
        "double": is_full_match(text_expr, DECIMAL_PATTERN),
        "date": parse_iso_date(text_expr).isNotNull(),
    }
    return F.coalesce(
        *(
            F.when(F.bool_and(F.when(has_value, check)), name)
            for name, check in type_checks.items()
        ),
        F.lit("string"),
    )


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the types of the given string columns in a single pass. All-null columns are omitted."""
    array_sql = f"CAST(array({', '.join(map(quoted, columns))}) AS array<string>)"
    unpivoted = df.selectExpr(f"posexplode({array_sql}) AS (position, text)").filter(
        "text IS NOT NULL"
    )
    inferred_types = (
        unpivoted.groupBy("position")
        .agg(infer_type_aggregate("text", F.lit(True)))
        .collect()
    )
    return {columns[position]: data_type for position, data_type in inferred_types}


def profile_typed_columns(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Return the label, data type, non-null count, minimum and maximum of each column in `labels`."""
    types = dict(df.dtypes)

    def build_struct_sql(column: str) -> str:
        number, date = (
            quoted(column) if types[column] in group else "NULL"
            for group in (["bigint", "double"], ["date"])
        )
        return f"struct({quoted(column)} IS NOT NULL AS is_filled, double({number}) AS number, date({date}) AS date)"

    array_type = "array<struct<is_filled boolean, number double, date date>>"
    array_sql = (
        f"CAST(array({', '.join(map(build_struct_sql, labels))}) AS {array_type})"
    )
    min_max_aggs = (
        F.expr(f"{agg}(col.{kind}) AS {agg}_{kind}")
        for kind in ("number", "date")
        for agg in ("min", "max")
    )
    non_null_count = F.expr("count_if(col.is_filled) AS filled_rows")
    stats_df = (
        df.selectExpr(f"posexplode({array_sql})")
        .groupBy("pos")
        .agg(non_null_count, *min_max_aggs)
    )
    metadata_rows = [
        (position, label, types[column])
        for position, (column, label) in enumerate(labels.items())
    ]
    metadata_df = df.sparkSession.createDataFrame(
        metadata_rows, "pos int, column_name string, data_type string"
    )
    return (
        metadata_df.join(stats_df, "pos", "left").drop("pos").fillna({"filled_rows": 0})
    )
