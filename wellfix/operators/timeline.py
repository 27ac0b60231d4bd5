"""Skew-aware running aggregates over each key's ordered rows.

A window partitioned only by key sorts all of a key's rows in one task. `Timeline` range-partitions
a hot key's rows into slices at sampled boundaries, evaluates the window within each slice, and
merges in the other slices' contributions from a table with one row per slice. Without hot keys it
falls back to a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wellfix.operators.skew import HotKeys
from wellfix.scratch import reliable_checkpoint

Span = Literal["before", "through", "after", "all"]


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate of the SQL expression `value` over rows with the same key.

    `function` is `sum`, `max` or `nearest` (the closest non-null value). `span` sets the window frame:
    preceding rows (`before`), preceding and current rows (`through`), following rows (`after`), or `all`.
    """

    function: Literal["sum", "max", "nearest"]
    value: str
    span: Span


class Timeline:
    """A skew-aware window partitioned by `keys` and sorted by ascending `order`, which should be unique per key.

    `reference_df` is scanned once or twice to choose the slice boundaries. It needs only the key and
    order columns, and only has to approximate the distribution of the data later passed to `scan`.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ):
        self._keys, self._order = list(keys), list(order)
        self._hot = HotKeys.find(reference_df, keys)
        self._slice = self._place_cuts(reference_df) if self._hot else None

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregate columns to `df`.

        With hot keys, the sliced rows are checkpointed once and the `_slice` column is kept for reuse by
        later scans. `HotKeys` bounds the number of slices, and therefore the size of the broadcast table.
        """
        if not self._hot:
            return df.withColumns(
                {
                    name: self._within(self._keys, agg)
                    for name, agg in aggregates.items()
                }
            )

        partition_cols = [*self._keys, "_slice"]
        if "_slice" not in df.columns:
            df = df.withColumn("_slice", self._slice)
        local_aggs = F.struct(
            *(
                self._within(partition_cols, agg).alias(name)
                for name, agg in aggregates.items()
            )
        )
        local_df = reliable_checkpoint(df.withColumn("_local", local_aggs))
        cross_slice_df = self._carried(local_df, aggregates)
        joined = local_df.join(
            F.broadcast(cross_slice_df),
            F.struct(*partition_cols) == F.col("_part"),
            "left",
        )
        combined = {
            name: _combine(agg, f"_local.{name}", f"_carried.{name}")
            for name, agg in aggregates.items()
        }
        return joined.withColumns(combined).drop("_local", "_part", "_carried")

    def _within(self, partition_cols: Sequence[str], agg: RunningAggregate) -> Column:
        return _aggregate(agg, agg.value).over(
            _window_frame(partition_cols, self._order, agg.span)
        )

    def _carried(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per hot key slice, with the partial aggregates contributed by the key's other slices."""
        partition_cols = [*self._keys, "_slice"]
        total_aggs = [
            self._slice_total(agg).alias(name) for name, agg in aggregates.items()
        ]
        cross_slice_aggs = [
            _aggregate(agg, name)
            .over(_window_frame(self._keys, ["_slice"], _CROSS_SLICE_SPANS[agg.span]))
            .alias(name)
            for name, agg in aggregates.items()
        ]
        slice_totals = (
            df.filter(self._hot.is_hot()).groupBy(*partition_cols).agg(*total_aggs)
        )
        return slice_totals.select(
            F.struct(*partition_cols).alias("_part"),
            F.struct(*cross_slice_aggs).alias("_carried"),
        )

    def _slice_total(self, agg: RunningAggregate) -> Column:
        if agg.function != "nearest":
            return _aggregate(agg, agg.value)
        sort_key = f"CASE WHEN ({agg.value}) IS NOT NULL THEN struct({', '.join(self._order)}) END"
        return F.expr(
            f"{'min_by' if agg.span == 'after' else 'max_by'}({agg.value}, {sort_key})"
        )

    def _place_cuts(self, reference_df: DataFrame) -> Column:
        """Sample range boundaries and return each row's slice index, found by binary search in a sorted array literal."""
        fields = [
            f"{column} AS c{i}"
            for i, column in enumerate([self._hot.key_hash, *self._order])
        ]
        sort_key = F.expr(f"struct({', '.join(fields)})")
        num_boundaries = 2 * sum(self._hot.slices.values())
        sampled = (
            reference_df.filter(self._hot.is_hot())
            .select(sort_key.alias("cut"))
            .sample(min(1.0, 4 * num_boundaries / self._hot.estimated_rows), seed=1)
            .orderBy(F.rand(0))
            .limit(num_boundaries)
            .agg(F.collect_list("cut").alias("cuts"))
        )
        boundaries_json = F.to_json("cuts", _MICROSECOND_TIMESTAMP_OPTIONS)
        boundaries_type = sampled.schema["cuts"].dataType
        boundaries = F.sort_array(
            F.from_json(
                F.lit(sampled.select(boundaries_json).first()[0]),
                boundaries_type,
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
        )
        strides = F.lit(
            [1 << bit for bit in reversed(range(num_boundaries.bit_length()))]
        )

        def binary_search_step(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return F.when(
                F.try_element_at(boundaries, next_index) <= sort_key, next_index
            ).otherwise(index)

        return F.when(
            self._hot.is_hot(), F.aggregate(strides, F.lit(0), binary_search_step)
        ).otherwise(0)


_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CROSS_SLICE_SPANS: dict[Span, Span] = {
    "before": "before",
    "through": "before",
    "after": "after",
    "all": "all",
}


def _window_frame(
    partition_cols: Sequence[str], order: Sequence[str], span: Span
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols)
    if span == "all":
        return window
    # Spark recomputes a shrinking frame for every row, so implement "after" as "before" in descending order.
    window = window.orderBy(*map(F.desc if span == "after" else F.asc, order))
    return window.rowsBetween(Window.unboundedPreceding, 0 if span == "through" else -1)


def _aggregate(agg: RunningAggregate, value: str) -> Column:
    return F.expr(
        f"last({value}, true)"
        if agg.function == "nearest"
        else f"{agg.function}({value})"
    )


def _combine(agg: RunningAggregate, local_col: str, cross_slice_col: str) -> Column:
    if agg.span == "all":
        return F.expr(f"coalesce({cross_slice_col}, {local_col})")
    if agg.function == "sum":
        return F.expr(
            f"coalesce({local_col} + {cross_slice_col}, {local_col}, {cross_slice_col})"
        )
    return F.expr(
        f"{'greatest' if agg.function == 'max' else 'coalesce'}({local_col}, {cross_slice_col})"
    )
