"""Apply vendor revisions, which may arrive late, duplicated or out of order.

Each revision is a full replacement record. The latest revision by `VERSION_COLUMNS` takes
precedence, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.operators.geometry import with_converted_point
from wellfix.vendors import VENDORS, Vendor

VERSION_COLUMNS = ["revised_at", "revision_id"]
RECORD_KEY = ["vendor", "uwi_10"]
# Revision columns that determine a well's location.
LOCATION_COLUMNS = ["is_deleted", "longitude", "latitude", "srid"]


def filter_compared_vendors(revisions: DataFrame) -> DataFrame:
    """Keep revisions that have a non-null `uwi_10` and come from a vendor compared in the gold table."""
    return revisions.filter(
        F.col("uwi_10").isNotNull() & F.col("vendor").isin([v.code for v in VENDORS])
    )


def deduplicate_revisions(revisions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the distinct key, version, location and extra columns. Duplicate revisions are exact copies."""
    return revisions.select(
        *RECORD_KEY, *VERSION_COLUMNS, *LOCATION_COLUMNS, *extra_cols
    ).distinct()


def with_point(revisions: DataFrame) -> DataFrame:
    """Add the coordinate `status` and the WGS84 point `geom`, which is null for deletions."""
    return with_converted_point(revisions).withColumn(
        "geom", F.expr("CASE WHEN NOT is_deleted THEN geom END")
    )


def vendor_version_struct(vendor: Vendor) -> str:
    """Return SQL for a vendor's revision as a struct that sorts by `VERSION_COLUMNS`; null for other vendors."""
    return f"CASE WHEN vendor = '{vendor.code}' THEN struct({', '.join(VERSION_COLUMNS)}, is_deleted, geom) END"


def latest_version_aggregates() -> list[Column]:
    """Return aggregates for each vendor's latest revision, named `<vendor>_version`."""
    return [
        F.expr(f"max({vendor_version_struct(vendor)}) AS {vendor.name}_version")
        for vendor in VENDORS
    ]


def with_version_points(versions: DataFrame) -> DataFrame:
    """Extract each `<vendor>_version` point into a `<vendor>` column, matching the side-by-side schema."""
    return versions.withColumns(
        {vendor.name: F.col(f"{vendor.name}_version.geom") for vendor in VENDORS}
    )
