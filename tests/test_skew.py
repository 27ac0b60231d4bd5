"""Verify that skew-aware operators match their built-in Spark equivalents and balance partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_executed_plan
from wellfix.operators.quantiles import exact_percentiles
from wellfix.operators.skew import (
    HotKeys,
    latest_per_key,
    repeat_rows,
    repartition_with_salt,
    salted_join,
    salted_block_join,
    top_n_per_key,
)
from wellfix.operators.timeline import RunningAggregate, Timeline


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the keys are 'hot', a sixth are null, and the rest are rare."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id DIV 9) END AS key",
        "id",
        "pmod(hash(id), 4) AS time",
        "CASE WHEN pmod(hash(id, 1), 40) < 9 THEN pmod(hash(id, 2), 1000) END AS value",
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def cluster_shuffles(configure, monkeypatch):
    """Simulate large inputs on a cluster: 64 shuffle partitions, with AQE and auto-broadcast joins disabled."""
    monkeypatch.setattr("wellfix.session.is_local", lambda spark: False)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "64"})


@pytest.mark.side_by_side
def test_only_high_volume_keys_are_detected_as_hot(spark):
    assert not HotKeys.find(make_skewed_df(spark, 60_000), ["key"])
    assert len(HotKeys.find(make_skewed_df(spark, 600_000), ["key"]).slices) == 2


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["inner", "left", "right", "semi", "anti"])
def test_salted_join_matches_builtin_join(splitting_spark, how):
    duplicates_df = splitting_spark.range(90, numPartitions=1).selectExpr(
        "'copied'", "0L", "0", "0"
    )
    skewed_df = make_skewed_df(splitting_spark, 600).union(duplicates_df)
    lookup_df = splitting_spark.createDataFrame(
        zip(["hot", "hot", "copied", "3", "absent", None], range(6)),
        "key string, n int",
    )
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.side_by_side
def test_salted_block_join_returns_all_pairs_when_both_sides_are_skewed(
    splitting_spark,
):
    left_df = make_skewed_df(splitting_spark, 450).select("key", "id")
    right_df = make_skewed_df(splitting_spark, 300).selectExpr("key", "id AS other")
    assert_rows_equal(
        salted_block_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key").collect(),
    )


def test_salt_is_deterministic_when_retry_reorders_rows(splitting_spark):
    df = make_skewed_df(splitting_spark, 600)
    salt = HotKeys.find(df, ["key"]).salt(df)
    original_df, retried_df = (
        df.sortWithinPartitions(order).select("id", salt)
        for order in (F.asc("id"), F.desc("id"))
    )
    assert_rows_equal(retried_df, original_df.collect())


def test_hot_keys_are_split_across_partitions(spark, cluster_shuffles):
    df = make_skewed_df(spark, 1_500_000)
    joined_df = salted_join(df, df.select("key").distinct(), ["key"], "left")
    running_df = (
        Timeline(df, ["key"], ["time", "id"])
        .scan(df, n=RunningAggregate("sum", "1", "through"))
        .filter("n > 0")
    )
    for result_df in (joined_df, running_df, repartition_with_salt(df, ["key"])):
        assert largest_partition_share(result_df) < 0.17


@pytest.mark.side_by_side
def test_running_aggregates_match_window_functions_across_slices(splitting_spark):
    df = make_skewed_df(splitting_spark, 900)
    window_frames = {
        "before": "UNBOUNDED PRECEDING AND 1 PRECEDING",
        "through": "UNBOUNDED PRECEDING AND CURRENT ROW",
        "after": "1 FOLLOWING AND UNBOUNDED FOLLOWING",
        "all": "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    }
    cases = [
        (function, frame)
        for function in ("sum", "max", "nearest")
        for frame in window_frames
    ][:-1]
    window_exprs = []
    for function, frame in cases:
        nearest_expr = "first(value, true)" if frame == "after" else "last(value, true)"
        agg_expr = nearest_expr if function == "nearest" else f"{function}(value)"
        window_exprs.append(
            f"{agg_expr} OVER (PARTITION BY key ORDER BY time, id ROWS BETWEEN {window_frames[frame]})"
        )
    aggregates = {
        f"{function}_{frame}": RunningAggregate(function, "value", frame)
        for function, frame in cases
    }
    running_df = Timeline(df, ["key"], ["time", "id"]).scan(df, **aggregates)
    assert running_df.select("_slice").distinct().count() > 20
    assert_rows_equal(
        running_df.select("id", *aggregates),
        df.selectExpr("id", *window_exprs).collect(),
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("hot", [False, True])
def test_percentiles_are_exact(spark, splitting_spark, hot):
    df = make_skewed_df(splitting_spark if hot else spark, 1500)
    quantiles = {"least": 0, "median": 0.5, "high": 0.95, "greatest": 1}
    expected = [
        (
            key,
            size,
            *(
                np.quantile(values, list(quantiles.values())).tolist()
                if values
                else [None] * 4
            ),
        )
        for key, size, values in df.groupBy("key")
        .agg(F.count("*"), F.collect_list("value"))
        .collect()
    ]
    assert_rows_equal(
        exact_percentiles(df, ["key"], "value", quantiles, {"size": "true"}), expected
    )


@pytest.mark.side_by_side
def test_latest_and_top_n_per_key_reduce_rows_before_shuffle(spark):
    df = make_skewed_df(spark, 90)
    latest_df = latest_per_key(df, ["key"], ["id"])
    top_n_df = top_n_per_key(df, ["key"], ["id"], 2, "rank")
    assert_rows_equal(
        latest_df.filter("key = 'hot' OR key IS NULL").select("id"), [(87,), (85,)]
    )
    assert_rows_equal(
        top_n_df.filter("key = 'hot'").select("id", "rank"), [(0, 1), (3, 2)]
    )
    assert "partial_max_by" in get_executed_plan(latest_df).split("Exchange")[1]
    assert "WindowGroupLimit" in get_executed_plan(top_n_df).split("Exchange")[1]


@pytest.mark.side_by_side
def test_repeat_rows_produces_exact_counts(splitting_spark):
    repeat_counts = [1, 19, 20, 21, 100]
    repeated_df = repeat_rows(
        splitting_spark.createDataFrame(zip(repeat_counts), "times long"), "times"
    )
    assert_rows_equal(
        repeated_df.groupBy("times").count(), zip(repeat_counts, repeat_counts)
    )


@pytest.mark.side_by_side
def test_all_hot_keys_are_split_at_high_cardinality(splitting_spark):
    df = splitting_spark.range(1200 * 30, numPartitions=4).selectExpr(
        "id % 1200 AS key", "id"
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert (
        len(hot_keys.slices) == 1200 and df.filter(hot_keys.slice_count() < 2).isEmpty()
    )
    assert (
        salted_join(df, df.select("key").distinct(), ["key"], hot=hot_keys).count()
        == 1200 * 30
    )
    running_df = Timeline(df, ["key"], ["id"]).scan(
        df, place=RunningAggregate("sum", "1", "through")
    )
    assert running_df.filter("place = id DIV 1200 + 1").count() == 1200 * 30


def test_slice_size_scales_with_input_so_hot_key_is_still_split(
    splitting_spark, monkeypatch
):
    monkeypatch.setattr("wellfix.operators.skew._ENOUGH_SLICES", 100)
    df = splitting_spark.range(30_000).selectExpr(
        "if(id < 10000, -1, id DIV 40) AS key"
    )
    (num_slices,) = HotKeys.find(df, ["key"]).slices.values()
    assert 10_000 / num_slices <= 30_000 / 100
