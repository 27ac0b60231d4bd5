"""Jobs that compute approximate results from fixed-size sketches, where an exact result would need a full shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.operators.compare import pair_distances
from wellfix.operators.shaping import stack_sql
from wellfix.plans.inputs import read_silver
from wellfix.sources.dataset import read_table
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import VENDORS, get_vendor_pairs

# Gives a relative rank error of 0.0002.
_QUANTILE_ACCURACY = 5000
# Gives a standard error of 0.8% for HyperLogLog and 0.6% for theta sketches.
_HLL_BITS, _THETA_BITS = 14, 15
# Bounds the count error at 0.05% of the total rows.
_MAX_ITEMS_TRACKED = 5000
_SKETCHES_PER_MERGE = 512


def approx_distance_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 97, 99),
) -> DataFrame:
    """Estimate distance percentiles for each vendor pair, to help choose a threshold."""
    distances_df = pair_distances(read_silver(spark, data_dir)).filter(
        "distance_m IS NOT NULL"
    )
    estimates = F.percentile_approx(
        "distance_m", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    pair_stats_df = distances_df.groupBy("vendor_a", "vendor_b").agg(
        F.expr("count(*) AS pairs"),
        F.map_from_arrays(F.lit(list(percents)), estimates).alias("estimates"),
    )
    return pair_stats_df.selectExpr(
        "*", "explode(estimates) AS (pct, distance_m)"
    ).select("vendor_a", "vendor_b", "pct", "pairs", "distance_m")


def approx_distinct_wells(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch of revised wells per vendor and month, and estimate distinct counts from them."""
    revisions_df = read_table(spark, data_dir, "header_revisions").filter(
        "uwi_10 IS NOT NULL"
    )
    # Hash the well number first, because the sketches ignore empty strings.
    sketches_df = revisions_df.groupBy(
        "vendor", F.expr("trunc(date(revised_at), 'month') AS month_start")
    ).agg(F.expr(f"hll_sketch_agg(xxhash64(uwi_10), {_HLL_BITS}) AS wells"))
    stored_df = (
        (warehouse or Warehouse.scratch(spark))
        .table("gold", "monthly_well_sketches")
        .replace(sketches_df)
    )
    return stored_df.selectExpr(
        "vendor",
        "month_start",
        "hll_sketch_estimate(wells) AS month_wells",
        "hll_sketch_estimate(hll_union_agg(wells) OVER (PARTITION BY vendor ORDER BY month_start)) AS wells_to_date",
    )


def _merge_sketches_two_stage(
    df: DataFrame, sketch_exprs: Mapping[str, str], merge_template: str
) -> DataFrame:
    """Aggregate `df` to one row of `sketch_exprs` and `total_rows`. `merge_template` is the union SQL, with `#` for the name.

    Merging in two stages avoids sending every task's sketches to a single task, as a global aggregation would.
    """
    # Some sketch unions cannot handle empty input, so both stages group by a key and an uncounted null row is added.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    padded_df = df.withColumn("_row", F.lit(1)).unionByName(
        null_row_df, allowMissingColumns=True
    )
    bucketed_df = padded_df.withColumn(
        "_tasks", F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
    )
    partial_df = bucketed_df.groupBy("_tasks").agg(
        F.expr("count(_row) AS total_rows"),
        *(
            F.expr(f"{sketch_sql} AS {name}")
            for name, sketch_sql in sketch_exprs.items()
        ),
    )
    merge_aggs = (
        F.expr(f"{merge_template.replace('#', name)} AS {name}")
        for name in sketch_exprs
    )
    return partial_df.groupBy(F.lit("all")).agg(
        F.expr("sum(total_rows) AS total_rows"), *merge_aggs
    )


def approx_vendor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the well overlap of each vendor pair from one theta sketch per vendor, without a join."""
    sketch_sql = f"theta_sketch_agg(xxhash64(uwi_10), {_THETA_BITS})"
    sketches_df = _merge_sketches_two_stage(
        read_silver(spark, data_dir).filter("uwi_10 IS NOT NULL"),
        {
            vendor.name: f"{sketch_sql} FILTER (WHERE vendor = '{vendor.code}')"
            for vendor in VENDORS
        },
        f"theta_union_agg(#, {_THETA_BITS})",
    )
    pair_exprs = [
        f"'{a.code}', '{b.code}', {a.name}, {b.name}"
        for a, b in get_vendor_pairs().values()
    ]
    return sketches_df.selectExpr(
        stack_sql(pair_exprs, "vendor_a", "vendor_b", "a", "b")
    ).selectExpr(
        "vendor_a",
        "vendor_b",
        f"theta_sketch_estimate(theta_union(a, b, {_THETA_BITS})) AS in_either",
        "theta_sketch_estimate(theta_intersection(a, b)) AS in_both",
        "theta_sketch_estimate(theta_difference(a, b)) AS only_a",
        "theta_sketch_estimate(theta_difference(b, a)) AS only_b",
    )


def approx_revision_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("uwi_10", "operator", "county"),
) -> DataFrame:
    """Find, in a single pass, every value in at least 1% of the revision feed, which can indicate a faulty sender.

    The reporting cutoff is about 0.75%, to allow for error in the estimated counts.
    """
    min_share = 0.0075
    sketches_df = _merge_sketches_two_stage(
        read_table(spark, data_dir, "header_revisions"),
        {
            field: f"approx_top_k_accumulate({field}, {_MAX_ITEMS_TRACKED})"
            for field in fields
        },
        f"approx_top_k_combine(#, {_MAX_ITEMS_TRACKED})",
    )
    top_k_sql = ", ".join(
        f"'{field}', approx_top_k_estimate({field}, {int(2 / min_share)})"
        for field in fields
    )
    value_counts_df = sketches_df.selectExpr(
        "total_rows", f"explode(map({top_k_sql})) AS (field_name, items)"
    ).selectExpr(
        "field_name", "inline(items) AS (field_value, estimated_rows)", "total_rows"
    )
    return value_counts_df.filter(
        f"field_value IS NOT NULL AND estimated_rows >= {min_share}d * total_rows"
    )
