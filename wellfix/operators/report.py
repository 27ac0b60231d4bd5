"""The discrepancy report, computed from the gold table or from its snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.operators.compare import (
    DISPUTE_THRESHOLD_M,
    filter_any_pair_over,
    validate_threshold,
    point_columns,
    max_vendor_distance,
)
from wellfix.operators.geometry import with_parsed_point
from wellfix.operators.shaping import stack_sql
from wellfix.operators.skew import salted_join
from wellfix.vendors import VENDORS, Vendor

# Map center to use when there are no markers.
DEFAULT_CENTER = {"lat": 36.0, "lon": -97.7}


def _has_all_points(vendors: Sequence[Vendor]) -> str:
    return " AND ".join(f"{point} IS NOT NULL" for point in point_columns(vendors))


def filter_complete_rows(
    gold: DataFrame, vendors: Sequence[Vendor] = VENDORS
) -> DataFrame:
    """Keep rows with a non-null `uwi_10` and a point from every vendor.

    All gold rows of a well have the same points, so on the gold table this is equivalent to
    `filter_complete_wells` and avoids its shuffle.
    """
    return gold.filter(f"uwi_10 IS NOT NULL AND {_has_all_points(vendors)}")


def filter_complete_wells(
    df: DataFrame, vendors: Sequence[Vendor] = VENDORS
) -> DataFrame:
    """Keep the rows of wells that have a non-null `uwi_10` and a point from every vendor in every row."""
    incomplete_wells = (
        df.filter(f"NOT ({_has_all_points(vendors)})").select("uwi_10").distinct()
    )
    return salted_join(
        filter_complete_rows(df, vendors), incomplete_wells, ["uwi_10"], "anti"
    )


def filter_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Keep rows whose `uwi_10` starts with the literal prefix. An empty prefix keeps all rows."""
    return df.filter(F.col("uwi_10").startswith(prefix)) if prefix else df


def filter_discrepancies(
    df: DataFrame,
    threshold_m: float = DISPUTE_THRESHOLD_M,
    prefix: str = "",
    vendors: Sequence[Vendor] = VENDORS,
) -> DataFrame:
    """Filter complete rows to those that match `prefix` and have a vendor pair more than `threshold_m` apart."""
    return filter_by_prefix(filter_any_pair_over(df, threshold_m, vendors), prefix)


def is_discrepancy(
    threshold_m: float, prefix: str, vendors: Sequence[Vendor] = VENDORS
) -> Column:
    """Return the `filter_discrepancies` predicate, so flagged and total rows can be counted in one pass."""
    return (max_vendor_distance(vendors) > validate_threshold(threshold_m)) & F.col(
        "uwi_10"
    ).startswith(prefix)


def unpivot_vendor_positions(
    report: DataFrame, vendors: Sequence[Vendor] = VENDORS
) -> DataFrame:
    """Unpivot the report to one row per input row and vendor. `lat` and `lon` are null for unparseable points."""
    stack_expr = stack_sql(
        (f"'{vendor.code}', geom_{vendor.name}" for vendor in vendors), "vendor", "text"
    )
    points = with_parsed_point(report.selectExpr("*", stack_expr), "geom", "text")
    return points.selectExpr(
        "uwi_10", "well_name_env AS well_name", "vendor", "geom.lat", "geom.lon"
    )


def build_map_markers(
    report: DataFrame, vendors: Sequence[Vendor] = VENDORS
) -> DataFrame:
    """Return the rows of `unpivot_vendor_positions` that have coordinates to plot."""
    return unpivot_vendor_positions(report, vendors).filter("lat IS NOT NULL")


def share_aggregates(counted: str, listed: str) -> list[Column]:
    """Return aggregates for the compared row count, the flagged row count and the flagged percentage.

    The percentage is rounded half up to two decimals using integer arithmetic, so ties are exact.
    """
    total = f"count_if({counted})"
    flagged = f"count_if({counted} AND {listed})"
    basis_points = f"(20000 * {flagged} + {total}) DIV nullif(2 * {total}, 0)"
    return [
        F.expr(f"{total} AS triplet_rows"),
        F.expr(f"{flagged} AS flagged_rows"),
        F.expr(f"({basis_points}) / 100d AS flagged_percent"),
    ]


def center_aggregates() -> list[Column]:
    """Return aggregates for the arithmetic mean of the marker coordinates, defaulting to `DEFAULT_CENTER`."""
    return [
        F.expr(f"coalesce(avg({axis}), {default}d) AS center_{axis}")
        for axis, default in DEFAULT_CENTER.items()
    ]
