"""Verify that physical plans have the properties required to scale to large inputs."""

import re

import pytest

from tests.support import get_executed_plan
from wellfix import scratch
from wellfix.plans import (
    comparison,
    history,
    reporting,
    repositories,
    statistics,
    steps,
)


@pytest.fixture
def plan_of(spark, tables, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return lambda job: get_executed_plan(job(spark, tables("sf0.001")))


def count_shuffles(plan):
    return len(re.findall(r"[+-] Exchange ", plan))


def test_report_shuffles_each_input_once_and_avoids_python_udfs(plan_of):
    plan = plan_of(reporting.discrepancy_report)
    assert count_shuffles(plan) == 2 and "partial_min" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Window", plan)
    assert (
        sum("ASIN(" in line for line in plan.splitlines()) == 1
    ), "distances are computed in one place"
    assert not re.search("ReadSchema: .*(operator|county|status)", plan)


def test_triplet_wells_shuffles_once(plan_of):
    assert count_shuffles(plan_of(comparison.triplet_wells)) == 1


def test_county_and_prefix_filters_are_pushed_down(plan_of):
    assert (
        len(
            re.findall(
                r"PushedFilters: .*EqualTo\(county\w*,TARNOVALE\)",
                plan_of(steps.region_filter),
            )
        )
        == 3
    )
    snapshot_plan = plan_of(reporting.snapshot_prefix_report)
    assert (
        "StringStartsWith(uwi_10,042)" in snapshot_plan
        and "GreaterThan(distance_env_occ,100.0)" in snapshot_plan
    )
    assert count_shuffles(snapshot_plan) == 0


def test_unused_nested_fields_are_pruned(plan_of):
    (schema,) = re.findall("ReadSchema: (.*)", plan_of(repositories.bottom_hole_reach))
    assert "zdata:struct<td:double>" in schema and "remarks" not in schema


def test_top_wells_per_county_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(statistics.worst_wells_per_county)
    )


def test_as_of_comparison_avoids_joins(plan_of):
    assert "Join" not in plan_of(history.checks_as_of)


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_dir(
        spark, "test"
    )


def test_scratch_dir_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_dir(spark, "test")
