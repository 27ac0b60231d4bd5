"""Anomaly scoring for well locations reported by a single vendor."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.identifiers import is_valid_api_number
from wellfix.functions.names import normalize_company_name, lease_name
from wellfix.functions.points import is_valid_location
from wellfix.functions.text import collapse_spaces
from wellfix.operators.compare import (
    AGREEMENT_THRESHOLD_M,
    filter_by_min_vendors,
    side_by_side,
    with_vendor_distances,
)
from wellfix.operators.counties import with_containing_county, with_county_from_uwi
from wellfix.operators.neighbors import SiteGrid, with_location_key
from wellfix.operators.shaping import with_pushdown_barrier, stack_sql
from wellfix.operators.skew import HotKeys, salted_join
from wellfix.plans.inputs import read_silver
from wellfix.scratch import reliable_checkpoint
from wellfix.sources.dataset import read_table
from wellfix.vendors import VENDOR_PRECEDENCE, get_distance_columns

# SQL expressions that grade each signal from 0 (normal) to at most 16; null when the input is missing.
_SIGNAL_GRADES = {
    "county": "CASE WHEN located_county IS NULL THEN 2 WHEN located_county IN (county, county_name) THEN 0 ELSE 1 END",
    "lease": "int(log2(1 + lease_distance_m / 250))",
    "operator": "int(operator_wells = 0)",
    "neighbors": "int(neighbors = 0)",
}
# Tiles are about 2 km wide. A well's neighbors are the wells in the same or an adjacent tile.
_TILE_DEGREES = 0.02
# A location as unusual as 1 in 1,000 confirmed wells scores 0.5.
_SURPRISAL_AT_HALF_SCORE = 3


def _single_and_confirmed_wells(
    silver_df: DataFrame, counties_df: DataFrame
) -> DataFrame:
    """Return single-vendor wells, plus wells where two vendors agree on a valid point (`is_confirmed`).

    A malformed API number has no county, so the lease key falls back to the county on the vendor record.
    """
    wells_df = side_by_side(
        silver_df.filter("uwi_10 IS NOT NULL"),
        "county",
        "operator",
        "well_name",
        "well_number",
    )
    when_clauses = []
    for vendor in VENDOR_PRECEDENCE:
        min_distance_sql = f"least({', '.join(get_distance_columns(vendor))})"
        is_only_vendor_sql = " AND ".join(
            f"{other.name} IS NULL"
            for other in VENDOR_PRECEDENCE
            if other is not vendor
        )
        record_sql = f"struct('{vendor.code}' AS vendor, {vendor.name} AS record, NOT ({is_only_vendor_sql}) AS is_confirmed)"
        when_clauses.append(
            f"WHEN {min_distance_sql} <= {AGREEMENT_THRESHOLD_M} OR {is_only_vendor_sql} THEN {record_sql}"
        )
    distances_df = with_vendor_distances(filter_by_min_vendors(wells_df, 1))
    records_df = distances_df.selectExpr(
        "uwi_10", f"CASE {' '.join(when_clauses)} END AS picked"
    )
    enriched_df = with_county_from_uwi(
        records_df.selectExpr("uwi_10", "inline(array(picked))"), counties_df
    ).withColumns(
        {
            "lon": F.col("record.lon"),
            "lat": F.col("record.lat"),
            "geom": F.when(
                is_valid_location("record"), F.expr("struct(record.lon, record.lat)")
            ),
            "county": collapse_spaces("record.county"),
            "county_name": F.when(is_valid_api_number("uwi_10"), F.col("county_name")),
            "operator": normalize_company_name("record.operator"),
            "lease": lease_name("record.well_name", "record.well_number"),
        }
    )
    lease_key = F.expr(
        "concat(concat_ws('/', coalesce(county_name, county), operator), '/', lease)"
    )
    enriched_df = enriched_df.withColumn("lease", lease_key).drop("record")
    return with_pushdown_barrier(enriched_df, "geom").filter(
        "NOT is_confirmed OR geom IS NOT NULL"
    )


def _neighborhood_weights(wells_df: DataFrame) -> DataFrame:
    """Count the wells in each `tile` and its eight adjacent tiles, as `weight`."""
    neighbor_tiles_sql = ", ".join(
        f"struct(tile.x + {dx} AS x, tile.y + {dy} AS y)"
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    )
    tile_counts_df = (
        wells_df.groupBy("tile")
        .count()
        .selectExpr(f"explode(array({neighbor_tiles_sql})) AS tile", "count")
    )
    return tile_counts_df.groupBy("tile").agg(F.expr("sum(count) AS weight"))


def _with_signals(wells_df: DataFrame) -> DataFrame:
    """Add lease, operator and neighbor signals computed from confirmed wells, excluding the well itself."""
    located_df = wells_df.filter("geom IS NOT NULL")
    confirmed_df = located_df.filter("is_confirmed")
    leased_df = located_df.filter("lease IS NOT NULL")
    neighbor_counts_df = _neighborhood_weights(confirmed_df)
    operator_counts_df = confirmed_df.groupBy("operator", "located_county").agg(
        F.expr("count(*) AS operated")
    )
    lease_distances_df = (
        SiteGrid(leased_df.filter("is_confirmed"), by=["lease"])
        .nearest(leased_df, 2)
        .groupBy("lease", "place")
        .agg(
            F.expr("min(distance_m) AS nearest_m"),
            F.expr(
                "min(CASE WHEN place != found OR weight > 1 THEN distance_m END) AS nearest_other_m"
            ),
        )
    )
    joined_df = wells_df
    for summary_df in (neighbor_counts_df, operator_counts_df, lease_distances_df):
        join_keys = [name for name in summary_df.columns if name in wells_df.columns]
        joined_df = salted_join(
            joined_df,
            summary_df,
            join_keys,
            "left",
            hot=HotKeys.find(wells_df, join_keys),
        )
    return joined_df.selectExpr(
        *wells_df.columns,
        "if(is_confirmed, nearest_other_m, nearest_m) AS lease_distance_m",
        "CASE WHEN operator IS NOT NULL THEN coalesce(operated - int(is_confirmed), 0) END AS operator_wells",
        "coalesce(weight - int(is_confirmed), 0) AS neighbors",
    )


def _surprisal_columns(confirmed_df: DataFrame) -> dict[str, Column]:
    """Build a surprisal column per signal: -log10 of the fraction of confirmed wells with the row's grade or higher."""
    grade_exprs = (f"'{signal}', {grade}" for signal, grade in _SIGNAL_GRADES.items())
    grades_df = confirmed_df.selectExpr(
        stack_sql(grade_exprs, "signal", "grade")
    ).dropna()
    # Safe to collect: there are at most 24 (signal, grade) pairs, regardless of the number of wells.
    grade_counts = grades_df.groupBy("signal", "grade").count().collect()
    surprisals = {}
    for signal, grade_sql in _SIGNAL_GRADES.items():
        counts_by_grade = {
            grade: count for name, grade, count in grade_counts if name == signal
        }
        tail_count_sql = " + ".join(
            [
                "1",
                *(
                    f"{count}L * int({grade_sql} <= {grade})"
                    for grade, count in counts_by_grade.items()
                ),
            ]
        )
        surprisals[signal] = F.expr(
            f"coalesce(log10({1 + sum(counts_by_grade.values())} / ({tail_count_sql})), 0d)"
        )
    return surprisals


def location_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a location anomaly score from 0 to 1 for each well located by only one vendor.

    Four signals are graded: the point is outside the well's county, is far from the rest of its lease,
    is in a county where its operator has no other well, or has no neighbors. Each grade is weighted by
    its rarity among wells where two vendors agree, so the score needs no tuning. Points that are not
    valid well locations score 1.
    """
    counties_df = read_table(spark, data_dir, "counties")
    wells_df = _single_and_confirmed_wells(read_silver(spark, data_dir), counties_df)
    tile = F.expr(
        f"struct(floor(geom.lon / {_TILE_DEGREES}d) AS x, floor(geom.lat / {_TILE_DEGREES}d) AS y)"
    )
    tiled_df = reliable_checkpoint(
        with_location_key(with_containing_county(wells_df, counties_df)).withColumn(
            "tile", tile
        )
    )
    signals_df = reliable_checkpoint(_with_signals(tiled_df))

    surprisals = _surprisal_columns(signals_df.filter("is_confirmed"))
    total_surprisal = sum(surprisals.values())
    top_signal = F.greatest(
        *(
            F.struct(value.alias("size"), F.lit(name).alias("name"))
            for name, value in surprisals.items()
        )
    )
    is_invalid_point = F.col("geom").isNull()
    return signals_df.filter("NOT is_confirmed").select(
        "uwi_10",
        "vendor",
        "lon",
        "lat",
        "located_county",
        "lease_distance_m",
        "operator_wells",
        "neighbors",
        F.when(is_invalid_point, 1.0)
        .otherwise(total_surprisal / (total_surprisal + _SURPRISAL_AT_HALF_SCORE))
        .alias("anomaly_score"),
        F.when(is_invalid_point, "unusable_point")
        .when(total_surprisal > 0, top_signal["name"])
        .alias("main_reason"),
    )
