"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.operators.timeline import RunningAggregate, Timeline
from wellfix.scratch import reliable_checkpoint


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    counts: Mapping[str, str] | None = None,
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group with percentiles of its non-null values and conditional row counts.

    `percentiles` maps an output column to a fraction p. The result is linearly interpolated at position
    p * (n - 1); if `interpolate` is false, the position is rounded down instead. `counts` maps an output
    column to a SQL predicate, and includes rows whose value is null.

    Spark's built-in `percentile` holds all of a group's values in one task's memory. This instead ranks
    the distinct values with a skew-aware cumulative sum and selects the two around each position.
    """
    counts = counts or {}
    count_aggs = [
        F.expr(f"count_if({condition}) AS {name}") for name, condition in counts.items()
    ]
    value_counts = reliable_checkpoint(
        df.groupBy(*keys, value_col).agg(
            F.count(value_col).alias("_copies"), *count_aggs
        )
    )
    ranked = Timeline(value_counts, keys, [value_col]).scan(
        value_counts,
        _reached=RunningAggregate("sum", "_copies", "through"),
        _size=RunningAggregate("sum", "_copies", "all"),
    )

    def value_at(rank: str) -> str:
        return f"max(CASE WHEN {rank} >= _reached - _copies AND {rank} < _reached THEN {value_col} END)"

    agg_exprs = [f"sum({name}) AS {name}" for name in counts]
    for name, fraction in percentiles.items():
        position = f"{float(fraction)}d * (_size - 1)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        interpolated = (
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )
        agg_exprs.append(f"{interpolated if interpolate else lower} AS {name}")
    return ranked.groupBy(*keys).agg(*map(F.expr, agg_exprs))
