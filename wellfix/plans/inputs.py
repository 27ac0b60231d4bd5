"""Input table readers shared by several jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.points import in_range
from wellfix.functions.times import timestamp_literal
from wellfix.operators.geometry import with_parsed_point
from wellfix.operators.shaping import union_all
from wellfix.operators.skew import latest_per_key
from wellfix.operators.standardize import standardize
from wellfix.sources.dataset import read_table
from wellfix.vendors import VENDORS, Vendor

# Maps each vendor code to its raw feed table and arrival timestamp column.
VENDOR_FEEDS = {
    "OCC": ("occ_pages", "fetched_at"),
    "ENV": ("env_records", "fetched_at"),
    "SP": ("sp_files", "landed_at"),
}


def read_feed(
    spark: SparkSession,
    data_dir: str,
    vendor: Vendor,
    before: datetime | str | None = None,
) -> DataFrame:
    """Read a vendor's raw feed, optionally limited to rows that arrived before the `before` timestamp."""
    table_name, arrival_column = VENDOR_FEEDS[vendor.code]
    feed = read_table(spark, data_dir, table_name)
    return (
        feed.filter(F.col(arrival_column) < timestamp_literal(before))
        if before
        else feed
    )


def read_silver(
    spark: SparkSession,
    data_dir: str,
    *vendors: Vendor,
    loaded_at: datetime | str | None = None,
    suffix: str = ""
) -> DataFrame:
    """Read, standardize and union the header tables of the given vendors (all vendors by default).

    `suffix` is appended to the table names to select a different snapshot.
    """
    return union_all(
        standardize(
            read_table(spark, data_dir, vendor.header_table + suffix), vendor, loaded_at
        )
        for vendor in vendors or VENDORS
    )


def read_check_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the field checks whose WKT parses as a point, adding that point as `geom`."""
    checks = read_table(spark, data_dir, "field_checks")
    return with_parsed_point(checks, "geom", "geom_wkt").filter("geom IS NOT NULL")


def read_gps_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest GPS measurement for each well: `uwi_10`, the point `gps` and `checked_at`."""
    checks = read_check_points(spark, data_dir).filter(
        "check_method = 'GPS' AND uwi_10 IS NOT NULL"
    )
    points = checks.filter(in_range("geom")).selectExpr(
        "uwi_10", "geom AS gps", "checked_at", "check_id"
    )
    return latest_per_key(points, ["uwi_10"], ["checked_at", "check_id"]).drop(
        "check_id"
    )
