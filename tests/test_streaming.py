"""Test streaming jobs under failures and with out-of-order or duplicate data."""

import os
import re
import time
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import assert_matches_reference, get_executed_plan
from wellfix.sources.dataset import read_table
from wellfix.sources.warehouse import Warehouse
from wellfix.streaming import disputes, loads, revisions
from wellfix.streaming.runner import LandingZone, deduplicate_stream


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("feeds"), seed=1)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "job, writes",
    [
        (revisions.stream_silver_revisions, 3),
        (revisions.stream_daily_revision_counts, 2),
        (revisions.stream_edit_sessions, 2),
        (disputes.stream_discrepancy_state, 2),
        (disputes.stream_move_alerts, 4),
        (disputes.stream_check_followups, 3),
        (loads.stream_nested_upsert, 3),
        (loads.incremental_csv_load, 3),
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, data_dir, new_warehouse_folder, die_after, job, writes
):
    """Fail the job after some table writes in its second micro-batch, before Spark commits that batch."""
    open_warehouse = new_warehouse_folder()
    with pytest.raises(Exception, match="InterruptedError"):
        job(spark, data_dir, warehouse=die_after(writes, open_warehouse()), waves=2)
    assert_matches_reference(
        job(spark, data_dir, warehouse=open_warehouse(), waves=2),
        data_dir,
        job.__name__,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "kind, name",
    [
        (revisions.DailyRevisionCounts, "stream_daily_revision_counts"),
        (revisions.EditSessions, "stream_edit_sessions"),
        (disputes.LiveDisputes, "stream_discrepancy_state"),
        (disputes.CheckFollowups, "stream_check_followups"),
    ],
)
def test_handles_out_of_order_and_redelivered_rows(
    spark, data_dir, new_warehouse_folder, kind, name
):
    open_warehouse = new_warehouse_folder()
    warehouse = open_warehouse()
    job = kind(warehouse)
    landing_zones = [LandingZone(warehouse, table) for table in job.feeds]
    for delivery_id, buckets in enumerate(["0, 1, 2", "2, 3, 4"]):
        for landing_zone in landing_zones:
            source_df = read_table(spark, data_dir, landing_zone.table)
            landing_zone.deliver(
                source_df.filter(
                    f"pmod(hash({source_df.columns[0]}), 5) IN ({buckets})"
                ),
                f"drop-{delivery_id}",
            )
        job.catch_up(*(landing_zone.stream() for landing_zone in landing_zones))
    assert_matches_reference(job.result(), data_dir, name)


def test_deduplicate_stream_reduces_duplicates_before_shuffle(spark):
    skewed_df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS id"
    )
    deduplicated_df = deduplicate_stream(skewed_df, ["id"])
    assert deduplicated_df.count() == 20_001
    assert "MapInArrow" in get_executed_plan(deduplicated_df).split("Exchange")[1]


def test_rerun_without_new_files_is_noop(spark, tables, open_warehouse):
    original_conf = dict(spark.conf.getAll)
    first_run = loads.ReportIngestionJob(open_warehouse())
    first_run.replay(tables("sf0.001"), waves=1)
    second_run = loads.ReportIngestionJob(open_warehouse())
    second_run.replay(tables("sf0.001"), waves=1)
    assert second_run.loader.table.batches() == first_run.loader.table.batches()
    assert spark.conf.getAll == original_conf and not spark.streams.active


def backdate(folder, days):
    for path in Path(folder.removeprefix("file:")).rglob("*"):
        os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.mark.side_by_side
def test_backfill_with_old_modification_times_is_ingested_once(
    spark, data_dir, new_warehouse_folder
):
    warehouse = new_warehouse_folder()()
    silver_job = revisions.SilverRevisionsJob(warehouse)
    landing_zone = LandingZone(warehouse, "header_revisions")
    report_job = loads.ReportIngestionJob(warehouse)
    for bucket, delivery_name in enumerate(["fresh", "old"]):
        landing_zone.deliver(
            read_table(spark, data_dir, landing_zone.table).filter(
                f"revision_id % 2 = {bucket}"
            ),
            delivery_name,
        )
        report_job.folder.land(
            read_table(spark, data_dir, "sp_files").filter(
                f"crc32(file_name) % 2 = {bucket}"
            ),
            delivery_name,
        )
        for folder in (
            landing_zone.path,
            warehouse.folder("inbox", "sp_files", "files"),
        ):
            backdate(f"{folder}/{delivery_name}", 30 * bucket)
        for _ in range(1 + bucket):
            silver_job.catch_up(landing_zone.stream())
            report_job.catch_up(report_job.folder.stream())
    assert_matches_reference(silver_job.result(), data_dir, "stream_silver_revisions")
    assert_matches_reference(report_job.result(), data_dir, "incremental_csv_load")


@pytest.mark.side_by_side
def test_alerts_are_unchanged_when_backlog_is_split_into_small_batches(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    job = disputes.MoveAlertsJob(Warehouse.scratch(session))
    job.source_options = {"maxBytesPerTrigger": "1"}
    assert_matches_reference(
        job.replay(data_dir, waves=1), data_dir, "stream_move_alerts"
    )
    assert len(job.alerts.batches()) == 3


@pytest.mark.side_by_side
def test_event_log_read_prunes_partitions_and_replay_creates_no_duplicates(
    spark, data_dir, new_warehouse_folder
):
    job = disputes.CheckFollowups(new_warehouse_folder()())
    for _ in range(2):
        job.replay(data_dir, waves=1)
    landed_df = spark.read.parquet(
        LandingZone(job.warehouse, "field_checks").path, recursiveFileLookup=True
    )
    assert landed_df.count() == read_table(spark, data_dir, "field_checks").count()
    nearby_events_df = job.logged_near(
        job.events.read().selectExpr("max(period) AS period")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*period", get_executed_plan(nearby_events_df)
    )
    assert 0 < nearby_events_df.count() < job.events.read().count() / 2
