"""Compare two snapshots of the gold table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.operators.compare import point_columns, max_vendor_distance
from wellfix.operators.geometry import with_distances, with_parsed_point
from wellfix.vendors import VENDORS


def find_changed_wells(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return wells that `entered`, `left` or `moved`, with per-vendor displacement and the spread before and after.

    Rows with a null `uwi_10` are ignored. A well has moved if any of its point strings differs. All rows
    of a well have the same points, so they are deduplicated before the join, and points are parsed and
    displacements computed only for changed wells.
    """

    def aggregate_by_well(snapshot: DataFrame, side: str) -> DataFrame:
        grouped = snapshot.filter("uwi_10 IS NOT NULL").groupBy(
            "uwi_10", F.struct(*point_columns()).alias(side)
        )
        return grouped.agg(F.max(max_vendor_distance()).alias(f"spread_{side}_m"))

    changed = (
        aggregate_by_well(before_df, "before")
        .join(aggregate_by_well(after_df, "after"), "uwi_10", "full")
        .filter("NOT (before <=> after)")
    )
    for side in ("before", "after"):
        for vendor in VENDORS:
            changed = with_parsed_point(
                changed, f"{vendor.name}_{side}", f"{side}.geom_{vendor.name}"
            )
    displacements = {
        f"{vendor.name}_moved_m": (f"{vendor.name}_before", f"{vendor.name}_after")
        for vendor in VENDORS
    }
    change_kind = "CASE WHEN before IS NULL THEN 'entered' WHEN after IS NULL THEN 'left' ELSE 'moved' END AS change_kind"
    return with_distances(changed, **displacements).selectExpr(
        "uwi_10", change_kind, *displacements, "spread_before_m", "spread_after_m"
    )
