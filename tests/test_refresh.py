"""Verify that batch jobs are idempotent and recover from interruption on the same warehouse."""

import pytest

from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    run_sql,
    run_reference_sql,
    write_tables,
)
from wellfix.operators.compare import (
    filter_all_pairs_over,
    filter_any_pair_over,
    build_surface_locations,
    select_well_names,
    join_well_names,
)
from wellfix.operators.report import filter_complete_wells, share_aggregates
from wellfix.operators.shaping import union_all
from wellfix.operators.standardize import standardize
from wellfix.plans import documents, history, ingest, quality, refresh, reporting
from wellfix.sources.dataset import read_table
from wellfix.vendors import Vendor, get_vendor_pairs


@pytest.mark.side_by_side
def test_failed_layer_skips_downstream_layers_and_rerun_recovers(
    spark, tables, new_warehouse_folder, tmp_path_factory
):
    data_dir = tables("sf0.001")
    missing_env_dir = tmp_path_factory.mktemp("without_env")
    for feed in ("occ_pages", "sp_files"):
        read_table(spark, data_dir, feed).write.parquet(
            f"{missing_env_dir}/{feed}.parquet"
        )
    open_warehouse = new_warehouse_folder()
    failed_warehouse = open_warehouse()
    with pytest.raises(Exception, match="env_records"):
        refresh.refresh_all_layers(
            spark, str(missing_env_dir), warehouse=failed_warehouse
        )
    assert failed_warehouse.row_counts("bronze").count() == 2
    assert (
        failed_warehouse.row_counts("silver").isEmpty()
        and failed_warehouse.row_counts("gold").isEmpty()
    )

    rerun_warehouse = open_warehouse()
    assert_matches_reference(
        refresh.refresh_all_layers(spark, data_dir, warehouse=rerun_warehouse),
        data_dir,
        "refresh_all_layers",
    )
    bronze_row_count = sum(
        table["row_count"]
        for table in run_reference_sql(data_dir, "bronze_layer_rebuild")
    )
    assert rerun_warehouse.reported("well_header") == {
        "three_vendor_count": bronze_row_count
    }


@pytest.mark.side_by_side
def test_report_load_interrupted_before_ledger_write_creates_no_duplicates(
    spark, tables, new_warehouse_folder, die_after
):
    data_dir = tables("sf0.001")
    open_warehouse = new_warehouse_folder()
    with pytest.raises(InterruptedError):
        ingest.schema_merge_append(
            spark, data_dir, warehouse=die_after(3, open_warehouse())
        )
    for _ in range(2):
        assert_matches_reference(
            ingest.bronze_sp_load(spark, data_dir, warehouse=open_warehouse()),
            data_dir,
            "bronze_sp_load",
        )


def test_county_refresh_overwrites_only_target_county(spark, tmp_path, warehouse):
    def write_header_tables(folder, **wells_by_county):
        well_counties = [
            (api, county)
            for county, api_numbers in wells_by_county.items()
            for api in api_numbers
        ]
        base_rows = [
            {"record_id": i, "county": county}
            for i, (_, county) in enumerate(well_counties)
        ]
        occ_rows = [
            row | {"api": api, "sh_lat": 1.0, "sh_lon": 2.0}
            for row, (api, _) in zip(base_rows, well_counties)
        ]
        env_rows = [
            row
            | {
                "api_uwi_unformatted": row["api"],
                "latitude": 1.0,
                "longitude": 2.0,
                "stateprovince": "CQ",
            }
            for row in occ_rows
        ]
        return write_tables(
            tmp_path / folder, occ_headers=occ_rows, env_headers=env_rows
        )

    before_dir = write_header_tables("before", EAST=["1"], WEST=["2"])
    after_dir = write_header_tables("after", WEST=["3"])
    assert_rows_equal(
        refresh.county_refresh(
            spark, before_dir, warehouse=warehouse, county="East"
        ).select("uwi_10"),
        [("1",)],
    )
    refresh.county_refresh(spark, before_dir, warehouse=warehouse, county="west")
    assert refresh.county_refresh(
        spark, after_dir, warehouse=warehouse, county="EAST"
    ).isEmpty()
    stored_df = warehouse.batch_table("gold", "county_surface_locations").read()
    assert_rows_equal(stored_df.select("county", "uwi_10"), [("WEST", "2")])


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "job",
    [
        reporting.parquet_wkt_export,
        documents.load_nested_records,
        documents.keyed_upsert,
        documents.nested_point_table,
        history.incremental_gold_refresh,
    ],
)
def test_job_is_idempotent(spark, tables, new_warehouse_folder, job):
    open_warehouse = new_warehouse_folder()
    job(spark, tables("sf0.001"), warehouse=open_warehouse())
    assert_matches_reference(
        job(spark, tables("sf0.001"), warehouse=open_warehouse()),
        tables("sf0.001"),
        job.__name__,
    )


def test_upsert_reports_counts_and_point_column_is_added_to_same_table(
    spark, tables, warehouse
):
    action_counts = dict(
        documents.keyed_upsert(spark, tables("sf0.001"), warehouse=warehouse)
        .groupBy("action")
        .count()
        .collect()
    )
    assert warehouse.reported("well_documents") == {
        "inserted": action_counts["inserted"],
        "updated": action_counts["updated"],
    }
    original_columns = documents.document_table(warehouse).read().columns
    assert documents.nested_point_table(
        spark, "unused", warehouse=warehouse
    ).count() == sum(action_counts.values())
    assert documents.document_table(warehouse).read().columns == [
        *original_columns,
        "surface_point",
    ]


def test_reports_read_only_from_gold_table_or_snapshot(spark, tables, warehouse):
    data_dir = tables("sf0.001")
    export_dir = warehouse.folder("export", "well_surface_locations")
    refresh.reconcile_locations(spark, data_dir, warehouse=warehouse)
    reporting.parquet_wkt_export(spark, "unused", warehouse=warehouse)
    gold_report_df = reporting.discrepancy_report(spark, "unused", warehouse=warehouse)
    snapshot_report_df = reporting.snapshot_prefix_report(
        spark, "unused", snapshot=export_dir, threshold_m=500, prefix=""
    )
    for report_df in (gold_report_df, snapshot_report_df):
        assert_matches_reference(report_df, data_dir, "discrepancy_report")


def test_thresholds_are_exclusive_and_null_distances_never_exceed_them(spark):
    rows = [
        (500.0, 500.0, 500.0),
        (600.0, None, None),
        (600.0, 600.0, 500.1),
        (None, None, None),
    ]
    gold_df = spark.createDataFrame(
        rows, ", ".join(f"{name} double" for name in get_vendor_pairs())
    )
    assert_rows_equal(filter_any_pair_over(gold_df, 500), rows[1:3])
    assert_rows_equal(filter_all_pairs_over(gold_df, 500), rows[2:3])


def test_percentage_rounds_half_up_and_empty_report_uses_defaults(spark, tmp_path):
    assert_rows_equal(
        spark.range(800).agg(*share_aggregates("true", "id = 0")), [(800, 1, 0.13)]
    )
    assert_rows_equal(
        reporting.discrepancy_summary(spark, write_tables(tmp_path)),
        [(0, 0, None, 36.0, -97.7)],
    )


def test_every_validated_row_is_either_clean_or_quarantined(spark, tables, warehouse):
    quality.header_validation(spark, tables("sf0.01"), warehouse=warehouse)
    clean_df = (
        warehouse.table("silver", "well_header_clean")
        .read()
        .select("vendor", "record_id")
    )
    quarantined_df = (
        warehouse.table("quarantine", "well_header")
        .read()
        .select("vendor", "record_id")
    )
    source_keys_sql = " UNION ALL ".join(
        f"SELECT '{v.upper()}', record_id FROM {v}_headers"
        for v in ("occ", "env", "sp")
    )
    assert_rows_equal(
        clean_df.union(quarantined_df),
        zip(*run_sql(tables("sf0.01"), source_keys_sql).to_pydict().values()),
    )
    invalid_keys = {
        (r["vendor"], r["record_id"])
        for r in run_reference_sql(tables("sf0.01"), "header_validation")
        if r["rule_name"] != "delivered_twice"
    }
    assert_rows_equal(
        clean_df,
        set(map(tuple, clean_df.union(quarantined_df).collect())) - invalid_keys,
    )


@pytest.mark.parametrize("threshold", [-1, "far", None, float("nan")])
def test_invalid_threshold_raises(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        reporting.discrepancy_report(spark, "unused", threshold_m=threshold)


def test_filter_complete_wells_excludes_well_with_any_incomplete_row(spark):
    rows = [
        ("a", "p", "p", "p"),
        ("b", "p", "p", "p"),
        ("b", "p", None, "p"),
        (None, "p", "p", "p"),
    ]
    assert_rows_equal(
        filter_complete_wells(
            spark.createDataFrame(rows, ["uwi_10", "geom_env", "geom_occ", "geom_sp"])
        ),
        rows[:1],
    )


def test_comparison_supports_any_number_of_vendors(spark):
    vendors = [
        Vendor(code, "id", "y", "x", {"well_name": "name"})
        for code in ("P", "Q", "R", "S")
    ]
    silver_df = union_all(
        standardize(
            spark.sql(
                f"SELECT '1' AS id, {i}d AS x, 0d AS y, explode(array('B', 'A')) AS name"
            ),
            vendor,
        )
        for i, vendor in enumerate(vendors)
    )
    gold_df = build_surface_locations(silver_df, vendors, named_by=vendors[0])
    assert sum(name.startswith("distance_") for name in gold_df.columns) == 6
    assert_rows_equal(
        gold_df.select("well_name_p", "distance_p_s"),
        [("A", 333958.472), ("B", 333958.472)],
        1e-3,
    )
    assert_rows_equal(
        join_well_names(
            gold_df.select("uwi_10").distinct(),
            select_well_names(silver_df, vendors[0]),
            one_name=True,
        ),
        [("1", "A")],
    )
