"""Tests for reruns against a persistent warehouse: incremental loads, idempotency and read-only jobs."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    get_executed_plan,
    run_reference_sql,
    write_tables,
)
from wellfix.plans import audit, documents, history, refresh, storage
from wellfix.sources import bronze
from wellfix.sources.dataset import read_table
from wellfix.vendors import SP, VENDORS

pytestmark = pytest.mark.side_by_side


def get_file_mtimes(warehouse, pattern="**/*"):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.root.removeprefix("file:")).glob(pattern)
    }


def test_interrupted_upsert_resumes_without_losing_documents(
    spark, tables, new_warehouse_folder, die_after, tmp_path_factory
):
    open_warehouse = new_warehouse_folder()
    initial_count = documents.keyed_upsert(
        spark, tables("sf0.001"), warehouse=open_warehouse()
    ).count()
    exports = [
        {
            "doc_id": -year,
            "exported_at": datetime(year, 1, 1),
            "repo_id": "new",
            "uwi": {"uwi": str(year)},
        }
        for year in (2024, 2025)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("new"), well_docs=exports)
    with pytest.raises(InterruptedError):
        documents.keyed_upsert(
            spark, data_dir, warehouse=die_after(1, open_warehouse())
        )
    assert (
        documents.document_table(open_warehouse()).read().count() == initial_count + 1
    )
    action_counts_df = (
        documents.keyed_upsert(spark, data_dir, warehouse=open_warehouse())
        .groupBy("action")
        .count()
    )
    assert_rows_equal(
        action_counts_df, [("untouched", initial_count + 1), ("inserted", 1)]
    )


def test_reloaded_table_is_a_single_snapshot_and_row_counts_exclude_its_log(
    spark, tables, new_warehouse_folder
):
    open_warehouse = new_warehouse_folder()
    for _ in range(2):
        loaded_df = documents.load_nested_records(
            spark, tables("sf0.001"), warehouse=open_warehouse()
        )
    assert "Exchange" not in get_executed_plan(loaded_df)
    assert_rows_equal(
        open_warehouse().row_counts("bronze"), [("well_bronze", loaded_df.count())]
    )


def test_incremental_runs_match_full_run_and_rerun_writes_nothing(
    spark, tables, new_warehouse_folder, tmp_path_factory
):
    full_dir = tables("awkward")
    open_warehouse = new_warehouse_folder()
    partial_dir = tmp_path_factory.mktemp("start")
    for vendor in VENDORS:
        Path(partial_dir, f"{vendor.header_table}.parquet").symlink_to(
            f"{full_dir}/{vendor.header_table}.parquet"
        )
    revisions_df = read_table(spark, full_dir, "header_revisions")
    revisions_df.filter("month(received_at) < 6 AND revision_id % 9 > 0").write.parquet(
        f"{partial_dir}/header_revisions.parquet"
    )

    jobs = history.merge_revisions, history.incremental_gold_refresh
    for job in jobs:
        job(spark, str(partial_dir), warehouse=open_warehouse(), waves=1)
    for job, num_batches in zip(jobs, (4, 1)):
        assert_matches_reference(
            job(spark, full_dir, warehouse=open_warehouse(), waves=num_batches),
            full_dir,
            job.__name__,
        )
    null_key_df = open_warehouse().stored_tables("quarantine")["keyless_revisions"]
    assert_rows_equal(
        null_key_df, revisions_df.filter("uwi_10 IS NULL").distinct().collect()
    )

    mtimes_before = get_file_mtimes(open_warehouse())
    for job in jobs:
        job(spark, full_dir, warehouse=open_warehouse())
    assert get_file_mtimes(open_warehouse()) == mtimes_before


def test_audits_and_scans_of_reopened_warehouse_are_read_only(
    spark, tables, new_warehouse_folder
):
    data_dir = tables("sf0.001")
    open_warehouse = new_warehouse_folder()
    refresh.refresh_all_layers(spark, data_dir, warehouse=open_warehouse())
    mtimes_before = get_file_mtimes(open_warehouse())
    expected = run_reference_sql(data_dir, "warehouse_audit")
    assert_matches_reference(
        audit.warehouse_audit(spark, "unused", warehouse=open_warehouse()),
        data_dir,
        "warehouse_audit",
    )
    silver_counts = [
        (row["table_name"], row["row_count"])
        for row in expected
        if row["layer"] == "silver"
    ]
    assert_rows_equal(
        storage.layer_row_counts(spark, "unused", warehouse=open_warehouse()),
        silver_counts,
    )
    assert (
        storage.table_scan(spark, "unused", warehouse=open_warehouse()).count()
        == expected[-1]["row_count"]
    )
    assert get_file_mtimes(open_warehouse()) == mtimes_before

    corrupted_table = refresh.silver_table(open_warehouse(), SP)
    corrupted_table.rewrite(corrupted_table.read().limit(5))
    unbalanced_df = audit.warehouse_audit(
        spark, "unused", warehouse=open_warehouse()
    ).filter("NOT balanced")
    assert_rows_equal(
        unbalanced_df.select("layer", "table_name"),
        [("silver", "well_header_sp"), ("gold", "well_header")],
    )


def test_county_feed_refresh_leaves_other_counties_unchanged(
    spark, tables, new_warehouse_folder
):
    data_dir = tables("sf0.01")
    open_warehouse = new_warehouse_folder()
    refresh.county_feed_refresh(
        spark, data_dir, warehouse=open_warehouse(), loaded_at="2025-01-01"
    )
    warehouse = open_warehouse()
    mtimes_before = get_file_mtimes(warehouse, "landing/**/*.csv")
    assert_matches_reference(
        refresh.county_feed_refresh(spark, data_dir, warehouse=warehouse),
        data_dir,
        "county_feed_refresh",
    )
    rewritten_partitions = {
        path.parent.name
        for path, _ in mtimes_before.items()
        ^ get_file_mtimes(warehouse, "landing/**/*.csv").items()
    }
    assert rewritten_partitions == {
        "_landing=tarnovale_well_header_occ",
        "_landing=tarnovale_well_header_env",
    }

    gold_df = warehouse.table("gold", "well_header").read().filter("vendor != 'OCC'")
    freshness_df = gold_df.selectExpr(
        "county <=> 'TARNOVALE'", "row_created > localtimestamp() - INTERVAL 1 DAY"
    )
    assert_rows_equal(freshness_df.distinct(), [(True, True), (False, False)])
    bronze_sp_df = bronze.load_sp(
        warehouse, read_table(spark, data_dir, "sp_files")
    ).filter("`County Name` = 'TARNOVALE'")
    assert (
        bronze_sp_df.count()
        == gold_df.filter("vendor = 'SP' AND county = 'TARNOVALE'").count()
    )


def test_recover_completes_interrupted_rewrite(spark, new_warehouse_folder):
    open_warehouse = new_warehouse_folder()
    table = open_warehouse().table("bronze", "t")
    table.replace(spark.range(3))

    def fail_after_drop(df):
        table.drop()
        raise InterruptedError

    table.replace = fail_after_drop
    with pytest.raises(InterruptedError):
        table.rewrite(table.read().filter("id > 0"))
    reopened_table = open_warehouse().table("bronze", "t")
    assert not reopened_table.exists() and reopened_table.recover()
    assert_rows_equal(reopened_table.read(), [(1,), (2,)])
