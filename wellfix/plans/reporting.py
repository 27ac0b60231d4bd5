"""Jobs that report well location discrepancies from the gold table, the vendor records or a snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.points import to_wkt
from wellfix.operators import report
from wellfix.operators.compare import (
    AGREEMENT_THRESHOLD_M,
    DISPUTE_THRESHOLD_M,
    filter_all_pairs_over,
    filter_any_pair_over,
    validate_threshold,
    point_columns,
    build_surface_locations,
    with_flat_points,
)
from wellfix.operators.geometry import with_points_as_wkt
from wellfix.operators.snapshots import find_changed_wells
from wellfix.plans.inputs import read_silver
from wellfix.plans.refresh import gold_table
from wellfix.session import run_concurrently
from wellfix.sources.dataset import LATER_SUFFIX
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import ENV, VENDORS


def read_gold(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    """Read the gold table, building it first if it is missing. Without a warehouse, the result is not persisted."""
    if warehouse and gold_table(warehouse).exists():
        return gold_table(warehouse).read()
    gold_df = build_surface_locations(read_silver(spark, data_dir))
    return gold_table(warehouse).replace(gold_df) if warehouse else gold_df


def any_pair_over_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    threshold_m: float = AGREEMENT_THRESHOLD_M,
) -> DataFrame:
    """Return the gold rows where the distance between any pair of vendors exceeds the threshold."""
    return with_flat_points(
        filter_any_pair_over(read_gold(spark, data_dir, warehouse), threshold_m)
    )


def all_pairs_over_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    threshold_m: float = AGREEMENT_THRESHOLD_M,
) -> DataFrame:
    """Return the gold rows where all three pairwise vendor distances exceed the threshold."""
    return with_flat_points(
        filter_all_pairs_over(read_gold(spark, data_dir, warehouse), threshold_m)
    )


def _export_snapshot(warehouse: Warehouse, gold_df: DataFrame, name: str) -> DataFrame:
    snapshot_df = with_points_as_wkt(gold_df, *point_columns())
    export_dir = warehouse.folder("export", name)
    snapshot_df.write.parquet(export_dir, mode="overwrite")
    return warehouse.spark.read.schema(snapshot_df.schema).parquet(export_dir)


def parquet_wkt_export(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the gold table to Parquet with points as WKT, for tools without spatial types."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return _export_snapshot(
        warehouse, read_gold(spark, data_dir, warehouse), "well_surface_locations"
    )


def snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    earlier: str = "",
    later: str = "",
) -> DataFrame:
    """Return the wells added, removed or moved between two gold snapshots, using only the exported files.

    `earlier` and `later` are export directories. An omitted snapshot is exported first: `earlier` from
    the header tables, `later` from their later download.
    """

    def read_or_export_snapshot(snapshot_dir: str, suffix: str) -> DataFrame:
        if snapshot_dir:
            return spark.read.parquet(snapshot_dir)
        gold_df = build_surface_locations(read_silver(spark, data_dir, suffix=suffix))
        return _export_snapshot(
            warehouse or Warehouse.scratch(spark), gold_df, f"snapshot{suffix}"
        )

    return find_changed_wells(
        *run_concurrently(
            spark,
            lambda: read_or_export_snapshot(earlier, ""),
            lambda: read_or_export_snapshot(later, LATER_SUFFIX),
        )
    )


def discrepancy_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    threshold_m: float = DISPUTE_THRESHOLD_M,
    prefix: str = "",
) -> DataFrame:
    """Return the wells located by all three vendors where any pairwise distance exceeds the threshold."""
    threshold_m = validate_threshold(threshold_m)
    complete_df = report.filter_complete_rows(read_gold(spark, data_dir, warehouse))
    return with_points_as_wkt(
        report.filter_discrepancies(complete_df, threshold_m, prefix), *point_columns()
    )


def snapshot_prefix_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    snapshot: str = "",
    threshold_m: float = AGREEMENT_THRESHOLD_M,
    prefix: str = "042",
) -> DataFrame:
    """Report discrepancies for the well numbers with a given prefix, using only a snapshot's files.

    `snapshot` is the directory of an existing export; if omitted, a snapshot is exported first. The filters
    are pushed down to the Parquet scan, and no shuffle is needed.
    """
    threshold_m = validate_threshold(threshold_m)
    snapshot_df = (
        spark.read.parquet(snapshot)
        if snapshot
        else parquet_wkt_export(spark, data_dir, warehouse=warehouse)
    )
    return report.filter_discrepancies(
        report.filter_complete_rows(snapshot_df), threshold_m, prefix
    )


def discrepancy_map_points(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    threshold_m: float = DISPUTE_THRESHOLD_M,
    prefix: str = "",
    labels: Sequence[str] = tuple(vendor.code for vendor in VENDORS),
) -> DataFrame:
    """Convert the discrepancy report to map markers, one per well and vendor position.

    `labels` are the display names for ENV, OCC and SP, in that order.
    """
    report_df = discrepancy_report(
        spark, data_dir, warehouse=warehouse, threshold_m=threshold_m, prefix=prefix
    )
    labels_by_code = {
        vendor.code: label for vendor, label in zip(VENDORS, labels, strict=True)
    }
    return report.build_map_markers(report_df).replace(
        labels_by_code, subset=["vendor"]
    )


def discrepancy_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    threshold_m: float = DISPUTE_THRESHOLD_M,
    prefix: str = "",
) -> DataFrame:
    """Compute the report's summary metrics and map center in a single pass over the gold rows."""
    is_reported = report.is_discrepancy(threshold_m, prefix)
    complete_df = report.filter_complete_rows(read_gold(spark, data_dir, warehouse))
    # Null out the points of unreported rows, so they are counted but do not affect the map center.
    masked_df = complete_df.withColumns(
        {
            point_col: F.when(is_reported, to_wkt(point_col, exact=False))
            for point_col in point_columns()
        }
    )
    share_aggs = report.share_aggregates(
        counted=f"vendor = '{ENV.code}'", listed="lat IS NOT NULL"
    )
    return report.unpivot_vendor_positions(masked_df).agg(
        *share_aggs, *report.center_aggregates()
    )
