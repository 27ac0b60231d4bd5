"""Individual steps of the refresh, report and document load pipelines, for inspecting a stage in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.operators import documents, report
from wellfix.operators.compare import (
    DISPUTE_THRESHOLD_M,
    filter_by_min_vendors,
    point_columns,
    side_by_side,
    build_surface_locations,
    select_well_names,
    with_flat_points,
    join_well_names,
)
from wellfix.operators.geometry import with_points_as_wkt, with_wgs84_point
from wellfix.operators.shaping import union_all
from wellfix.operators.standardize import (
    identifier_columns,
    filter_by_region,
    lineage_columns,
)
from wellfix.plans.inputs import read_silver
from wellfix.plans.refresh import LoadTime
from wellfix.plans.reporting import discrepancy_map_points
from wellfix.sources import bronze
from wellfix.sources.dataset import read_table
from wellfix.sources.json_text import parse_feed_records
from wellfix.vendors import ENV, OCC, SP, VENDORS


def paged_feature_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of the complete OCC downloads, without writing landing files or tables."""
    records_df, _ = bronze.complete_pull_records(
        read_table(spark, data_dir, "occ_pages")
    )
    return bronze.to_headers(bronze.json_records_to_columns(records_df, OCC), OCC)


def record_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed ENV records line by line, without writing landing files or tables."""
    records_df = parse_feed_records(read_table(spark, data_dir, "env_records")).filter(
        "names IS NOT NULL"
    )
    return bronze.to_headers(bronze.json_records_to_columns(records_df, ENV), ENV)


def region_filter(
    spark: SparkSession, data_dir: str, *, county: str = "tarnovale", state: str = "CQ"
) -> DataFrame:
    """Return each vendor's records for a county. The filter is pushed down to the scans."""
    return union_all(
        filter_by_region(
            read_table(spark, data_dir, vendor.header_table), vendor, county, state
        ).select(
            F.lit(vendor.code).alias("vendor"), "record_id", *identifier_columns(vendor)
        )
        for vendor in VENDORS
    )


def extend_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `uwi_14` derived for the vendors that provide only well numbers."""
    return read_silver(spark, data_dir, OCC, ENV).select(
        "vendor", "record_id", "uwi_10", "uwi_14"
    )


def derive_short_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well number derived for each SP record, alongside the regulatory number that is its preferred source."""
    return read_table(spark, data_dir, SP.header_table).select(
        "record_id", SP.short_id, *identifier_columns(SP)
    )


def stamp_lineage(
    spark: SparkSession, data_dir: str, *, loaded_at: LoadTime = None
) -> DataFrame:
    """Return the lineage columns (vendor and load time) of every record."""
    return union_all(
        read_table(spark, data_dir, vendor.header_table).select(
            "record_id", *lineage_columns(vendor, loaded_at)
        )
        for vendor in VENDORS
    )


def build_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the WGS84 point of every vendor record, with its datum code."""
    return union_all(
        with_wgs84_point(
            read_table(spark, data_dir, v.header_table),
            "geom",
            v.longitude,
            v.latitude,
            v.srid,
        ).select(F.lit(v.code).alias("vendor"), "record_id", "geom.*")
        for v in VENDORS
    )


def points_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vendor record's point as well-known text (WKT)."""
    return with_points_as_wkt(
        read_silver(spark, data_dir).select("vendor", "record_id", "geom"), "geom"
    )


def total_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records across all vendors."""
    return read_silver(spark, data_dir).selectExpr("count(*) AS three_vendor_count")


def preferred_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ENV well names that are joined into the gold table, one per ENV record."""
    return select_well_names(read_silver(spark, data_dir))


def min_sources_filter(
    spark: SparkSession, data_dir: str, *, vendors: int = 2
) -> DataFrame:
    """Return the wells located by at least `vendors` vendors, with a presence flag for each vendor."""
    wells_df = filter_by_min_vendors(
        side_by_side(read_silver(spark, data_dir)), vendors
    )
    return wells_df.selectExpr(
        "uwi_10", *(f"{v.name} IS NOT NULL AS in_{v.name}" for v in VENDORS)
    )


def attach_preferred_name(
    spark: SparkSession, data_dir: str, *, one_name: bool = False
) -> DataFrame:
    """Join names to the comparable wells, giving one row per ENV record, or one per well with `one_name`."""
    silver_df = read_silver(spark, data_dir)
    return join_well_names(
        filter_by_min_vendors(side_by_side(silver_df), 2).select("uwi_10"),
        select_well_names(silver_df),
        one_name,
    )


def complete_groups_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows of wells that have a well number and all three points in every row."""
    return with_flat_points(
        report.filter_complete_rows(
            build_surface_locations(read_silver(spark, data_dir))
        )
    )


def id_prefix_filter(
    spark: SparkSession, data_dir: str, *, prefix: str = "042"
) -> DataFrame:
    """Filter the gold rows by well number prefix, such as a county code."""
    return with_flat_points(
        report.filter_by_prefix(
            build_surface_locations(read_silver(spark, data_dir)), prefix
        )
    )


def unpivot_source_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all gold rows into map markers, one per non-null point."""
    return report.build_map_markers(
        with_points_as_wkt(
            build_surface_locations(read_silver(spark, data_dir)), *point_columns()
        )
    )


def discrepancy_share(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = DISPUTE_THRESHOLD_M,
    prefix: str = "",
) -> DataFrame:
    """Count the complete gold rows, and the number and percentage of them reported as discrepancies."""
    complete_df = report.filter_complete_rows(
        build_surface_locations(read_silver(spark, data_dir))
    )
    return complete_df.withColumn(
        "listed", report.is_discrepancy(threshold_m, prefix)
    ).agg(*report.share_aggregates("true", "listed"))


def mean_center(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = DISPUTE_THRESHOLD_M,
    prefix: str = "",
) -> DataFrame:
    """Compute the mean center of the report's map markers."""
    return discrepancy_map_points(
        spark, data_dir, threshold_m=threshold_m, prefix=prefix
    ).agg(*report.center_aggregates())


def _read_flat_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.flatten(read_table(spark, data_dir, "well_docs"))


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the documents' date strings into timestamps."""
    return documents.parse_dates(_read_flat_documents(spark, data_dir)).select(
        "doc_id", *documents.DATE_COLUMNS
    )


def null_out_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents' measurements with sentinel values replaced by null."""
    return documents.nullify_sentinels(_read_flat_documents(spark, data_dir)).select(
        "doc_id", *documents.MEASUREMENT_COLUMNS
    )


def add_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of every document."""
    return documents.with_surrogate_key(
        _read_flat_documents(spark, data_dir).select("doc_id", *documents.DOCUMENT_KEY)
    )
