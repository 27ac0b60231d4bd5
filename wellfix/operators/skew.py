"""Grouping and join operators for skewed data.

Aggregations need no skew handling, because Spark partially aggregates before the shuffle. Joins,
windows and partitioned writes send every row of a key to one task. Adaptive query execution splits
skewed tasks only for some join shapes, so these operators detect hot keys up front and salt them.
Hot key detection only affects how work is distributed, never the result.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellfix.functions.text import quoted
from wellfix.session import shuffle_partitions

HOT_KEY_ROWS_CONF = "spark.wellfix.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# The slice size grows when the slice count would exceed both this and the shuffle partition count.
_ENOUGH_SLICES = 10_000
_SAMPLES_PER_SLICE = 100
_SMALL_TABLE_BYTES = 1 << 19
_UNHASHABLE_TYPE_PATTERN = r"\bmap<|\bvariant\b(?!:)"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def _is_small_table(df: DataFrame) -> bool:
    """Return whether plan statistics show that `df` fits in a single task, regardless of skew."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < _SMALL_TABLE_BYTES
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys too large for one task, with the slice (salt bucket) count per key hash and their estimated total rows."""

    key_hash: str
    slices: Mapping[int, int]
    estimated_rows: float

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], threshold: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling, in one job that reads only the key columns.

        Any key larger than the slice size is split into as many slices as it needs. The slice size is
        `threshold` rows. It grows on very large inputs, which bounds the number of hot keys, but never
        exceeds the average partition size. Small inputs skip the job unless a threshold is passed or configured.
        """
        key_hash = f"xxhash64({', '.join(['0', *map(quoted, keys)])})"
        hashes = df.selectExpr(f"{key_hash} AS key_hash")
        if (
            not threshold
            and df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, None) is None
            and _is_small_table(hashes)
        ):
            return cls(key_hash, {}, 0)
        threshold = threshold or get_hot_key_threshold(df.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_SLICE / threshold)
        target_slices = max(_ENOUGH_SLICES, shuffle_partitions(df.sparkSession))
        top_keys = (
            hashes.sample(fraction, seed=0)
            .groupBy("key_hash")
            .count()
            .filter(f"count > {threshold * fraction}")
            .orderBy(F.desc("count"))
            .take(target_slices)
        )
        estimated_sizes = {
            key: sample_count / fraction for key, sample_count in top_keys
        }
        # A key outside the top keys cannot exceed their mean size, so truncating the list is safe.
        rows_per_slice = max(threshold, sum(estimated_sizes.values()) / target_slices)
        slices = {
            key: math.ceil(size / rows_per_slice)
            for key, size in estimated_sizes.items()
            if size > rows_per_slice
        }
        return cls(key_hash, slices, sum(estimated_sizes[key] for key in slices))

    def __bool__(self) -> bool:
        return bool(self.slices)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.expr(self._is_among(self.slices) if self else "false")

    def slice_count(self) -> Column:
        """Return the slice count for each row's key, rounded up to a power of two to limit the CASE branches."""
        keys_by_count = defaultdict(list)
        for key, count in self.slices.items():
            keys_by_count[1 << (count - 1).bit_length()].append(key)
        cases = " ".join(
            f"WHEN {self._is_among(keys)} THEN {count}"
            for count, keys in keys_by_count.items()
        )
        return F.expr(f"CASE {cases} ELSE 1 END" if self else "1")

    def _is_among(self, hashes: Iterable[int]) -> str:
        return f"{self.key_hash} IN ({', '.join(f'{key}L' for key in hashes)})"

    def salt(self, df: DataFrame) -> Column:
        """Return a salt that is deterministic across task retries and also spreads out exact duplicates."""
        hashable_cols = ", ".join(
            quoted(name)
            for name, dtype in df.dtypes
            if not re.search(_UNHASHABLE_TYPE_PATTERN, dtype)
        )
        slice_id = F.pmod(
            F.expr(f"hash(spark_partition_id(), {hashable_cols})"), self.slice_count()
        )
        return F.when(self.is_hot(), slice_id).otherwise(0)


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute `skewed_df.join(other_df, keys, how)`, salting the hot keys of `skewed_df` across several tasks.

    Rows of `other_df` with a hot key are replicated once per slice. `how` is inner, left, semi, anti
    or right. Pass `hot` if the hot keys are already known or can be detected on a cheaper DataFrame;
    for a right join they must all occur in `skewed_df`.
    """
    if how not in ("inner", "left", "semi", "anti", "right"):
        raise ValueError(f"Cannot spread a {how} join.")
    hot = HotKeys.find(skewed_df, keys) if hot is None else hot
    if not hot:
        return skewed_df.join(other_df, list(keys), how)

    salted, replicated = _salt(
        skewed_df.withColumn("_matched", F.lit(True)), other_df, keys, hot, "_salt"
    )
    joined = salted.join(replicated, [*keys, "_salt"], how)
    if how == "right":
        # A replicated row always matches in some slice, so drop the unmatched copies from empty slices.
        joined = joined.filter(F.col("_matched") | (_copies(keys, hot) == 1))
    return joined.drop("_salt", "_matched")


def salted_block_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, computing each hot key's pairs block by block."""
    # Joining two blocks of this size produces 100 times the rows of one slice.
    block_size = math.isqrt(100 * get_hot_key_threshold(left.sparkSession))
    hot_left = HotKeys.find(left, keys, block_size)
    hot_right = HotKeys.find(right, keys, block_size)
    salt_cols = []
    if hot_left:
        left, right = _salt(left, right, keys, hot_left, "_left_salt")
        salt_cols.append("_left_salt")
    if hot_right:
        right, left = _salt(right, left, keys, hot_right, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def _copies(keys: Sequence[str], hot: HotKeys) -> Column:
    keys_not_null = F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    return F.when(keys_not_null, hot.slice_count()).otherwise(1)


def _salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    all_salts = F.explode(F.sequence(F.lit(0), _copies(keys, hot) - 1))
    return skewed_df.withColumn(salt_col, hot.salt(skewed_df)), other_df.withColumn(
        salt_col, all_salts
    )


def repartition_with_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` for a partitioned write, salting hot keys across several tasks."""
    hot = HotKeys.find(df, keys)
    salt_cols = [hot.salt(df)] if hot else []
    return df.repartition(shuffle_partitions(df.sparkSession), *keys, *salt_cols)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    This is an aggregation, so each task shuffles only one row per key.
    """
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS _latest"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_col`.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle (`WindowGroupLimit`),
    so a hot key shuffles at most `n` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n:d}")


def repeat_rows(df: DataFrame, count_expr: str) -> DataFrame:
    """Replicate each row by the SQL `count_expr`, which must be at least 1. Large counts are split across tasks."""
    chunk_size = get_hot_key_threshold(df.sparkSession)
    chunks = df.withColumn(
        "_from", F.expr(f"explode(sequence(1L, {count_expr}, {chunk_size}L))")
    ).hint("rebalance")
    copy_index = F.expr(
        f"explode(sequence(_from, least(_from + {chunk_size - 1}, {count_expr})))"
    )
    return chunks.withColumn("_copy", copy_index).drop("_from", "_copy")
