"""Jobs that diagnose discrepancies between vendors and measure vendor accuracy."""

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.geodesy import geodesic_m, is_within_distance
from wellfix.functions.points import NAD27_SRID, in_range, is_zero_point
from wellfix.functions.text import collapse_spaces, tidy
from wellfix.operators.compare import (
    AGREEMENT_THRESHOLD_M,
    DISPUTE_THRESHOLD_M,
    chosen_records,
    pair_distances,
    side_by_side,
    triplets,
)
from wellfix.operators.counties import with_containing_county, with_county_from_uwi
from wellfix.operators.geometry import with_distances, with_wgs84_point
from wellfix.operators.quantiles import exact_percentiles
from wellfix.operators.shaping import with_pushdown_barrier, stack_sql
from wellfix.operators.skew import salted_join
from wellfix.plans.inputs import read_gps_points, read_silver
from wellfix.scratch import reliable_checkpoint
from wellfix.sources.dataset import read_table
from wellfix.vendors import ENV, OCC, VENDORS, get_distance_columns, get_vendor_pairs

# Maximum residual distance, in meters, after a datum shift for a discrepancy to count as a datum mismatch.
_DATUM_MATCH_TOLERANCE_M = 10


def odd_vendor_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the outlier vendor for each disputed well and propose the midpoint of the two vendors that agree."""
    when_clauses = []
    for vendor in VENDORS:
        a, b = (other for other in VENDORS if other is not vendor)
        distance_columns, (other_pair_column,) = get_distance_columns(
            vendor
        ), get_vendor_pairs([a, b])
        is_outlier_sql = " AND ".join(
            [
                *(f"{name} > {DISPUTE_THRESHOLD_M}" for name in distance_columns),
                f"{other_pair_column} <= {AGREEMENT_THRESHOLD_M}",
            ]
        )
        midpoint_sql = ", ".join(
            f"({a.name}.{axis} + {b.name}.{axis}) / 2 AS {axis}"
            for axis in ("lon", "lat")
        )
        outlier_struct_sql = f"struct('{vendor.code}' AS code, least({', '.join(distance_columns)}) AS metres, {midpoint_sql})"
        when_clauses.append(f"WHEN {is_outlier_sql} THEN {outlier_struct_sql}")
    all_disagree_sql = " AND ".join(
        f"{name} > {DISPUTE_THRESHOLD_M}" for name in get_vendor_pairs()
    )
    disputed_df = triplets(read_silver(spark, data_dir)).filter("flagged")
    return disputed_df.withColumn(
        "odd", F.expr(f"CASE {' '.join(when_clauses)} END")
    ).selectExpr(
        "uwi_10",
        f"coalesce(odd.code, if({all_disagree_sql}, 'ALL', 'UNCLEAR')) AS suspect",
        "odd.metres AS offset_m",
        "odd.lon AS proposed_lon",
        "odd.lat AS proposed_lat",
    )


def discrepancy_causes(
    spark: SparkSession, data_dir: str, *, threshold_m: float = 25.0
) -> DataFrame:
    """Classify each discrepancy between two vendors by testing for common coordinate errors."""
    pairs_df = pair_distances(read_silver(spark, data_dir)).filter(
        ~(F.col("distance_m") <= threshold_m).eqNullSafe(True)
    )
    for side in "ab":
        shifted_column = f"{side}_shifted"
        pairs_df = with_pushdown_barrier(
            with_wgs84_point(
                pairs_df, shifted_column, f"{side}.lon", f"{side}.lat", NAD27_SRID
            ),
            shifted_column,
        )
    corrections_df = pairs_df.selectExpr(
        "*",
        "struct(a.lat AS lon, a.lon AS lat) AS a_swapped",
        "struct(b.lat AS lon, b.lon AS lat) AS b_swapped",
        "struct(-a.lon AS lon, a.lat) AS a_mirrored",
    )
    cause = (
        F.when(is_zero_point("a") | is_zero_point("b"), "zero_point")
        .when(
            is_within_distance("a_swapped", "b", DISPUTE_THRESHOLD_M)
            | is_within_distance("a", "b_swapped", DISPUTE_THRESHOLD_M),
            "swapped_axes",
        )
        .when(~(in_range("a") & in_range("b")), "out_of_range")
        .when(
            is_within_distance("a_mirrored", "b", DISPUTE_THRESHOLD_M), "longitude_sign"
        )
        .when(
            is_within_distance("a_shifted", "b", _DATUM_MATCH_TOLERANCE_M)
            | is_within_distance("a", "b_shifted", _DATUM_MATCH_TOLERANCE_M),
            "datum",
        )
        .otherwise("unexplained")
    )
    return corrections_df.select(
        "uwi_10", "vendor_a", "vendor_b", "distance_m", cause.alias("cause")
    )


def datum_offset_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median offset per county of each WGS84 vendor's coordinates from SP's unconverted coordinates."""
    wells_df = side_by_side(
        read_silver(spark, data_dir), "surface_longitude", "surface_latitude"
    )
    county_wells_df = with_county_from_uwi(
        wells_df, read_table(spark, data_dir, "counties")
    ).filter("county_name IS NOT NULL")
    offsets_df = (
        county_wells_df.selectExpr(
            "*",
            stack_sql((f"'{v.code}', {v.name}" for v in (ENV, OCC)), "vendor", "other"),
        )
        .filter("sp IS NOT NULL AND other IS NOT NULL")
        .selectExpr(
            "*",
            "other.surface_longitude - sp.surface_longitude AS dlon",
            "other.surface_latitude - sp.surface_latitude AS dlat",
        )
        .selectExpr("*", stack_sql(["'lon', dlon", "'lat', dlat"], "axis", "degrees"))
    )
    count_conditions = {"pairs": "true", "north_east_pairs": "dlon > 0 AND dlat > 0"}
    medians_df = exact_percentiles(
        offsets_df,
        ["county_name", "vendor", "axis"],
        "degrees",
        {"median": 0.5},
        count_conditions,
    )
    return medians_df.groupBy("county_name", "vendor").agg(
        F.expr("max(pairs) AS pairs"),
        *(
            F.expr(f"max(CASE WHEN axis = '{axis}' THEN median END) AS median_d{axis}")
            for axis in ("lon", "lat")
        ),
        F.expr("max(north_east_pairs) AS north_east_pairs"),
    )


def county_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor records whose point lies outside their stated county."""
    counties_df = read_table(spark, data_dir, "counties")
    records_df = (
        with_pushdown_barrier(read_silver(spark, data_dir), "geom")
        .select(
            "vendor",
            "record_id",
            "uwi_10",
            "geom",
            tidy("county").alias("stated_county"),
        )
        .filter(in_range("geom") & F.col("stated_county").isNotNull())
    )
    mismatched_df = (
        with_containing_county(records_df, counties_df)
        .filter("NOT (located_county <=> stated_county)")
        .drop("geom")
    )
    return with_county_from_uwi(mismatched_df.distinct(), counties_df).selectExpr(
        *mismatched_df.columns, "county_name AS id_county"
    )


def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UWIs with multiple records from the same vendor and summarize how those records differ."""
    key_columns = ["vendor", "uwi_10"]
    silver_df = read_silver(spark, data_dir).filter("uwi_10 IS NOT NULL")
    duplicate_keys_df = (
        silver_df.groupBy(*key_columns)
        .agg(F.expr("min(record_id) < max(record_id) AS repeats"))
        .filter("repeats")
    )
    records_df = silver_df.select(
        *key_columns, "record_id", "uwi_14", "geom", "well_name"
    )
    records_df = reliable_checkpoint(
        salted_join(
            records_df, duplicate_keys_df.select(*key_columns), key_columns, "semi"
        )
    )
    chosen_df = chosen_records(records_df).withColumnRenamed("geom", "chosen")
    offsets_df = with_distances(
        salted_join(records_df, chosen_df, key_columns, "left"),
        offset_m=("chosen", "geom"),
    )
    return offsets_df.groupBy(*key_columns).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT record_id) AS record_count"),
        F.expr("count(DISTINCT geom.lon + 0d, geom.lat + 0d) AS point_count"),
        F.expr("count(DISTINCT well_name) AS name_count"),
        F.expr("max(offset_m) AS max_offset_m"),
    )


def attribute_agreement(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Count exact, normalized and fuzzy matches of each text attribute for each vendor pair."""
    fields = ["county", "operator", "well_name", "well_number"]
    wells_df = side_by_side(
        read_silver(spark, data_dir).filter("uwi_10 IS NOT NULL"), *fields
    )
    field_paths = {
        f"{vendor.name}_{field}": f"{vendor.name}.{field}"
        for vendor in VENDORS
        for field in fields
    }
    attributes_df = wells_df.select(
        *(
            F.struct(
                F.col(path).alias("raw"), collapse_spaces(path).alias("tidy")
            ).alias(name)
            for name, path in field_paths.items()
        )
    )
    # Add an all-null row so every vendor pair and field appears in the output, even with nothing to compare.
    attributes_df = attributes_df.unionByName(
        spark.range(1).select(), allowMissingColumns=True
    )
    stack_rows = [
        f"'{a.code}', '{b.code}', '{field}', {a.name}_{field}, {b.name}_{field}"
        for a, b in get_vendor_pairs().values()
        for field in fields
    ]
    pairs_df = attributes_df.selectExpr(
        stack_sql(stack_rows, "vendor_a", "vendor_b", "field_name", "a", "b")
    )
    return pairs_df.groupBy("vendor_a", "vendor_b", "field_name").agg(
        F.expr("count(a.tidy, b.tidy) AS compared"),
        F.expr("count_if(a.tidy = b.tidy AND a.raw = b.raw) AS equal_raw"),
        F.expr("count_if(a.tidy = b.tidy) AS equal_tidy"),
        F.expr(
            f"count_if(a.tidy = b.tidy OR levenshtein(a.tidy, b.tidy, {max_edits:d}) >= 0) AS near_equal"
        ),
    )


def status_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vendor's status codes to the code each other vendor most often uses for the same wells."""
    wells_df = side_by_side(
        read_silver(spark, data_dir).filter("uwi_10 IS NOT NULL"), "well_status"
    )
    statuses_df = wells_df.select(
        *(tidy(f"{v.name}.well_status").alias(v.name) for v in VENDORS)
    )
    stack_rows = [
        f"'{a.code}', {a.name}, '{b.code}', {b.name}"
        for a, b in permutations(VENDORS, 2)
    ]
    group_keys = ["from_vendor", "from_status", "to_vendor"]
    status_pairs_df = statuses_df.selectExpr(
        stack_sql(stack_rows, *group_keys, "to_status")
    )
    pair_counts_df = (
        status_pairs_df.dropna()
        .groupBy(*group_keys, "to_status")
        .agg(F.expr("count(*) AS votes"))
    )
    best_matches_df = pair_counts_df.groupBy(*group_keys).agg(
        F.expr("min(struct(-votes, to_status, votes)) AS best"),
        F.expr("sum(votes) AS wells"),
    )
    return best_matches_df.selectExpr(
        *group_keys,
        "best.to_status",
        "wells",
        "best.votes AS matching_wells",
        "best.votes / wells AS confidence",
    )


def vendor_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vendor's location error against the latest GPS measurement of each well."""
    joined_df = chosen_records(read_silver(spark, data_dir)).join(
        read_gps_points(spark, data_dir), "uwi_10"
    )
    errors_df = joined_df.select("vendor", geodesic_m("geom", "gps").alias("error_m"))
    count_conditions = {
        "wells": "error_m IS NOT NULL",
        "within_30": "error_m <= 30",
        "over_500": f"error_m > {DISPUTE_THRESHOLD_M}",
    }
    return exact_percentiles(
        errors_df,
        ["vendor"],
        "error_m",
        {"median_m": 0.5, "p90_m": 0.9},
        count_conditions,
    ).filter("wells > 0")
