"""Compare each well's location across vendors.

The input is the union of the silver tables. A vendor may list a well many times, so records are
deduplicated per vendor: among those with a point, keep the first by `uwi_14`, longitude, latitude
and record ID. Deduplication uses `min`, which Spark partially aggregates before the shuffle, so a
hot key that holds a third of all rows costs no more than any other key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.functions.points import make_point
from wellfix.functions.text import tidy
from wellfix.operators.geometry import with_distances
from wellfix.operators.skew import salted_join
from wellfix.vendors import ENV, VENDORS, Vendor, get_vendor_pairs

# A well is disputed when its vendor locations are more than this many metres apart.
DISPUTE_THRESHOLD_M = 500.0
# Vendors agree when their locations are at most this many metres apart.
AGREEMENT_THRESHOLD_M = 100.0


def validate_threshold(threshold_m: float | str) -> float:
    """Return the threshold as a float, raising ValueError unless it is finite and non-negative."""
    try:
        metres = float(threshold_m)
    except (TypeError, ValueError):
        metres = math.nan
    if not 0 <= metres < math.inf:
        raise ValueError(
            f"A threshold is a number of metres from 0 up, not {threshold_m!r}."
        )
    return metres


def _candidate_struct(silver: DataFrame, fields: Sequence[str]) -> str:
    """Build SQL for a record struct that sorts by preference and can also be used as a point."""
    sort_keys = [
        "uwi_14 IS NULL AS lacks_uwi_14",
        "uwi_14",
        "geom.lon AS lon",
        "geom.lat AS lat",
    ]
    tiebreaker = ["record_id"] if fields and "record_id" in silver.columns else []
    return f"struct({', '.join(dict.fromkeys([*sort_keys, *tiebreaker, *fields]))})"


def chosen_records(silver: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate by `vendor` and non-null `uwi_10`, returning those keys, `geom` and the given fields."""
    deduplicated = (
        silver.filter("uwi_10 IS NOT NULL AND geom IS NOT NULL")
        .groupBy("vendor", "uwi_10")
        .agg(F.expr(f"min({_candidate_struct(silver, fields)}) AS chosen"))
    )
    geom = make_point("chosen.lon", "chosen.lat").alias("geom")
    return deduplicated.select(
        "vendor", "uwi_10", geom, *(f"chosen.{name}" for name in fields)
    )


def side_by_side(
    silver: DataFrame,
    *fields: str,
    vendors: Sequence[Vendor] = VENDORS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Pivot to one row per `uwi_10`, including null, with a column per vendor (`env`, `occ`, etc.).

    Each vendor column holds `lon`, `lat` and the given fields of that vendor's preferred record, or
    null. The `extra` aggregates are computed in the same shuffle.
    """
    candidate = _candidate_struct(silver, fields)
    vendor_aggs = (
        F.expr(
            f"min(CASE WHEN vendor = '{v.code}' AND geom IS NOT NULL THEN {candidate} END) AS {v.name}"
        )
        for v in vendors
    )
    return silver.groupBy("uwi_10").agg(*vendor_aggs, *extra)


def filter_by_min_vendors(
    wells: DataFrame, min_vendors: int, vendors: Sequence[Vendor] = VENDORS
) -> DataFrame:
    """Keep the pivoted rows in which at least `min_vendors` vendors have a point."""
    return wells.filter(
        f"{' + '.join(f'int({v.name} IS NOT NULL)' for v in vendors)} >= {min_vendors:d}"
    )


def with_vendor_distances(
    wells: DataFrame, vendors: Sequence[Vendor] = VENDORS
) -> DataFrame:
    """Add a distance column per vendor pair, such as `distance_env_occ`, to pivoted rows."""
    return with_distances(
        wells,
        **{
            name: (a.name, b.name) for name, (a, b) in get_vendor_pairs(vendors).items()
        },
    )


def max_vendor_distance(vendors: Sequence[Vendor] = VENDORS) -> Column:
    """Return the largest non-null distance between any two vendors in a row."""
    return F.expr(f"greatest(NULL, {', '.join(get_vendor_pairs(vendors))})")


def filter_any_pair_over(
    df: DataFrame, threshold_m: float, vendors: Sequence[Vendor] = VENDORS
) -> DataFrame:
    """Keep the rows in which any vendor pair's distance exceeds the threshold."""
    return df.filter(
        F.expr(" OR ".join(_over_threshold_conditions(threshold_m, vendors)))
    )


def filter_all_pairs_over(
    df: DataFrame, threshold_m: float, vendors: Sequence[Vendor] = VENDORS
) -> DataFrame:
    """Keep the rows in which every vendor pair's distance is non-null and exceeds the threshold."""
    return df.filter(
        F.expr(" AND ".join(_over_threshold_conditions(threshold_m, vendors)))
    )


def _over_threshold_conditions(
    threshold_m: float, vendors: Sequence[Vendor]
) -> list[str]:
    return [
        f"{distance_col} > {validate_threshold(threshold_m)}d"
        for distance_col in get_vendor_pairs(vendors)
    ]


def explode_vendor_pairs(
    wells: DataFrame, vendors: Sequence[Vendor] = VENDORS
) -> DataFrame:
    """Return one row per well and vendor pair where both have a point, with their records as `a` and `b`."""
    pair_structs = ", ".join(
        f"named_struct('vendor_a', '{a.code}', 'vendor_b', '{b.code}', 'a', {a.name}, 'b', {b.name})"
        for a, b in get_vendor_pairs(vendors).values()
    )
    return wells.selectExpr("uwi_10", f"inline(array({pair_structs}))").filter(
        "a IS NOT NULL AND b IS NOT NULL"
    )


def pair_distances(silver: DataFrame, vendors: Sequence[Vendor] = VENDORS) -> DataFrame:
    """Return one row per well and vendor pair, with the `distance_m` between their preferred points."""
    return with_distances(
        explode_vendor_pairs(side_by_side(silver, vendors=vendors), vendors),
        distance_m=("a", "b"),
    )


def point_columns(vendors: Sequence[Vendor] = VENDORS) -> list[str]:
    """Return the names of the vendor point columns in the gold table."""
    return [f"geom_{vendor.name}" for vendor in vendors]


def compare_vendor_points(
    wells: DataFrame, *keep_cols: str, vendors: Sequence[Vendor] = VENDORS
) -> DataFrame:
    """Return `geom_<vendor>` and distance columns for the pivoted rows with two or more points."""
    distances = with_vendor_distances(filter_by_min_vendors(wells, 2, vendors), vendors)
    points = (
        make_point(f"{v.name}.lon", f"{v.name}.lat").alias(f"geom_{v.name}")
        for v in vendors
    )
    return distances.select("uwi_10", *points, *get_vendor_pairs(vendors), *keep_cols)


def with_flat_points(gold: DataFrame, vendors: Sequence[Vendor] = VENDORS) -> DataFrame:
    """Replace each `geom_<vendor>` with `<vendor>_lon` and `<vendor>_lat`, preserving column order."""
    flat_exprs = {
        point_col: [
            f"{point_col}.{axis} AS {vendor.name}_{axis}" for axis in ("lon", "lat")
        ]
        for point_col, vendor in zip(point_columns(vendors), vendors)
    }
    return gold.selectExpr(
        *(column for name in gold.columns for column in flat_exprs.get(name, [name]))
    )


def select_well_names(silver: DataFrame, vendor: Vendor = ENV) -> DataFrame:
    """Select `uwi_10` and `well_name_<vendor>` from each of a vendor's records."""
    return silver.filter(F.col("vendor") == vendor.code).selectExpr(
        "uwi_10", f"well_name AS well_name_{vendor.name}"
    )


def join_well_names(
    wells: DataFrame, names: DataFrame, one_name: bool = False
) -> DataFrame:
    """Left join wells to the output of `select_well_names`, giving one row per matching name row.

    Unmatched wells get a null name. With `one_name`, each well stays one row and takes its minimum name.
    """
    (name_col,) = set(names.columns) - {"uwi_10"}
    if one_name:
        return wells.join(
            names.groupBy("uwi_10").agg(F.min(name_col).alias(name_col)),
            "uwi_10",
            "left",
        )
    joined = salted_join(names.filter("uwi_10 IS NOT NULL"), wells, ["uwi_10"], "right")
    return joined.select(*wells.columns, name_col)


def build_surface_locations(
    silver: DataFrame, vendors: Sequence[Vendor] = VENDORS, named_by: Vendor = ENV
) -> DataFrame:
    """Build the gold table of vendor points and distances, repeating each well per `named_by` record."""
    compared = compare_vendor_points(
        side_by_side(silver, vendors=vendors), vendors=vendors
    )
    return join_well_names(compared, select_well_names(silver, named_by))


def triplets(
    silver: DataFrame, *text_cols: str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per non-null `uwi_10` for which every vendor has a point.

    Each row has the pivoted records, their distances, the maximum distance as `spread_m`, `flagged`
    (whether that exceeds the dispute threshold), and the regulator's normalized `text_cols`.
    """
    wells = side_by_side(silver.filter("uwi_10 IS NOT NULL"), *text_cols, extra=extra)
    return with_vendor_distances(
        filter_by_min_vendors(wells, len(VENDORS))
    ).withColumns(
        {
            **{name: tidy(f"occ.{name}") for name in text_cols},
            "spread_m": max_vendor_distance(),
            "flagged": F.coalesce(
                max_vendor_distance() > DISPUTE_THRESHOLD_M, F.lit(False)
            ),
        }
    )
