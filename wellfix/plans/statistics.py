"""Jobs that compute summary statistics on the size and distribution of vendor discrepancies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.operators.compare import AGREEMENT_THRESHOLD_M, triplets
from wellfix.operators.counties import with_county_from_uwi
from wellfix.operators.quantiles import exact_percentiles
from wellfix.operators.skew import salted_join, top_n_per_key
from wellfix.operators.timeline import RunningAggregate, Timeline
from wellfix.plans.comparison import triplet_wells
from wellfix.plans.inputs import read_silver
from wellfix.scratch import reliable_checkpoint
from wellfix.sources.dataset import read_table
from wellfix.vendors import ENV, VENDORS, get_vendor_pairs


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wells, grouped by which vendors list them and which vendors provide a point."""

    def build_vendor_list_sql(condition: str) -> str:
        code_exprs = (
            f"CASE WHEN any(vendor = '{v.code}' AND {condition}) THEN '{v.code}' END"
            for v in VENDORS
        )
        return f"coalesce(nullif(concat_ws('+', {', '.join(code_exprs)}), ''), 'NONE')"

    wells_df = (
        read_silver(spark, data_dir)
        .filter("uwi_10 IS NOT NULL")
        .groupBy("uwi_10")
        .agg(
            F.expr(f"{build_vendor_list_sql('true')} AS listed_by"),
            F.expr(f"{build_vendor_list_sql('geom IS NOT NULL')} AS located_by"),
            F.expr("count(*) AS records"),
        )
    )
    return wells_df.groupBy("listed_by", "located_by").agg(
        F.expr("count(*) AS wells"), F.expr("sum(records) AS record_count")
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds_m: Sequence[int] = (0, 10, 25, 50, 100, 250, 500, 1000, 5000),
) -> DataFrame:
    """Count the wells whose vendor distances exceed each candidate threshold, in a single pass, to help choose one."""
    struct_exprs = []
    for threshold in thresholds_m:
        pair_conditions = {
            name.replace("distance", "over"): f"{name} > {threshold:d}"
            for name in get_vendor_pairs()
        }
        conditions = {
            **pair_conditions,
            "over_any": " OR ".join(pair_conditions.values()),
            "over_all": " AND ".join(pair_conditions.values()),
        }
        counts_sql = ", ".join(
            f"count_if({condition}) AS {name}" for name, condition in conditions.items()
        )
        struct_exprs.append(
            f"struct({threshold:d} AS threshold_m, count(*) AS triplets, {counts_sql})"
        )
    totals_df = triplets(read_silver(spark, data_dir)).agg(
        F.expr(f"array({', '.join(struct_exprs)}) AS lines")
    )
    return totals_df.selectExpr("inline(lines)").withColumn(
        "share_any", F.try_divide("over_any", "triplets")
    )


def county_discrepancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of disputed wells and exact spread percentiles at county, state and grand total grain."""
    wells_df = with_county_from_uwi(
        triplets(read_silver(spark, data_dir)), read_table(spark, data_dir, "counties")
    )
    state_sql = "coalesce(state_code, 'UNKNOWN')"
    county_sql = "coalesce(county_name, 'UNKNOWN')"
    grains_df = wells_df.selectExpr(
        f"stack(3, 'county', {state_sql}, {county_sql}, 'state', {state_sql}, NULL, 'total') AS (grain, state_code, county_name)",
        "spread_m",
        "flagged AS disputed",
    )
    # Add an uncounted placeholder row so the grand total is still returned for empty input.
    grains_df = grains_df.unionByName(
        spark.sql("SELECT 'total' AS grain"), allowMissingColumns=True
    )
    group_keys = ["grain", "state_code", "county_name"]
    count_conditions = {"triplets": "disputed IS NOT NULL", "flagged": "disputed"}
    rollup_df = exact_percentiles(
        grains_df,
        group_keys,
        "spread_m",
        {"median_m": 0.5, "p95_m": 0.95},
        count_conditions,
    )
    return rollup_df.selectExpr(
        *group_keys,
        *count_conditions,
        "try_divide(flagged, triplets) AS flagged_share",
        "median_m",
        "p95_m",
    )


def operator_discrepancy_ranking(
    spark: SparkSession, data_dir: str, *, min_wells: int = 10
) -> DataFrame:
    """Rank operators with at least `min_wells` wells by their share of disputed wells."""
    wells_df = triplets(read_silver(spark, data_dir), "operator")
    operators_df = reliable_checkpoint(
        wells_df.groupBy("operator").agg(
            F.expr("count(*) AS triplets"), F.expr("count_if(flagged) AS flagged")
        )
    )
    overall_share = operators_df.selectExpr(
        "try_divide(sum(flagged), sum(triplets))"
    ).scalar()
    eligible_df = operators_df.filter(
        f"operator IS NOT NULL AND triplets >= {min_wells:d}"
    ).selectExpr("*", "flagged / triplets AS flagged_share")
    share_counts_df = eligible_df.groupBy("flagged_share").count()
    rank_offsets_df = Timeline(share_counts_df, [], ["flagged_share"]).scan(
        share_counts_df, ahead=RunningAggregate("sum", "count", "after")
    )
    return salted_join(eligible_df, rank_offsets_df, ["flagged_share"]).select(
        *eligible_df.columns,
        F.expr("coalesce(ahead, 0) + 1 AS share_rank"),
        F.try_divide("flagged_share", overall_share).alias("lift"),
    )


def worst_wells_per_county(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top `count` wells by spread in each county."""
    wells_df = triplet_wells(spark, data_dir).filter("spread_m IS NOT NULL")
    top_wells_df = top_n_per_key(
        wells_df, ["county"], [F.desc("spread_m"), "uwi_10"], count, "county_rank"
    )
    return top_wells_df.select(
        "uwi_10", "county", "county_rank", "well_name", "spread_m"
    )


def discrepancy_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discrepancies by spud decade, to show whether vendors agree better on newer wells."""
    decades_df = (
        read_table(spark, data_dir, ENV.header_table)
        .groupBy(F.col(ENV.short_id).alias("uwi_10"))
        .agg(F.expr("int(floor(year(min(spuddate)), -1)) AS spud_decade"))
    )
    wells_df = triplets(read_silver(spark, data_dir)).join(decades_df, "uwi_10", "left")
    count_conditions = {
        "triplets": "true",
        "over_100": f"spread_m > {AGREEMENT_THRESHOLD_M}",
        "over_500": "flagged",
    }
    return exact_percentiles(
        wells_df, ["spud_decade"], "spread_m", {"median_m": 0.5}, count_conditions
    )


def discrepancy_map_tiles(
    spark: SparkSession, data_dir: str, *, zooms: Sequence[int] = (4, 7, 10)
) -> DataFrame:
    """Count compared and disputed wells per Web Mercator tile, for maps with too many markers to draw."""
    wells_df = triplets(read_silver(spark, data_dir)).filter(
        "abs(occ.lat) <= 85 AND occ.lon >= -180 AND occ.lon < 180"
    )
    grouped_by_tile = wells_df.withColumn(
        "zoom", F.explode(F.lit(list(zooms)))
    ).groupBy(
        "zoom",
        F.expr("int(floor(pow(2, zoom) * (occ.lon + 180) / 360)) AS tile_x"),
        F.expr(
            "int(floor(pow(2, zoom) * (1 - asinh(tan(radians(occ.lat))) / pi()) / 2)) AS tile_y"
        ),
    )
    return grouped_by_tile.agg(
        F.expr("count(*) AS triplets"),
        F.expr("count_if(flagged) AS flagged"),
        F.expr("max(spread_m) AS max_spread_m"),
    )


def review_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 5, seed: str = "review:"
) -> DataFrame:
    """Draw a deterministic sample for field review, stratified by county and dispute flag, with sampling weights."""
    wells_df = triplets(read_silver(spark, data_dir), "county")
    strata_df = reliable_checkpoint(
        wells_df.selectExpr("uwi_10", "struct(county, flagged) AS stratum")
    )
    hashed_df = strata_df.withColumn(
        "lot", F.sha2(F.concat(F.lit(seed), "uwi_10"), 256)
    )
    sample_df = top_n_per_key(hashed_df, ["stratum"], ["lot"], per_stratum, "draw")
    stratum_sizes_df = strata_df.groupBy("stratum").agg(
        F.expr("count(*) AS stratum_wells")
    )
    return sample_df.join(stratum_sizes_df, "stratum").selectExpr(
        "uwi_10",
        "stratum.*",
        "stratum_wells",
        f"stratum_wells / least(stratum_wells, {per_stratum:d}) AS weight",
    )
