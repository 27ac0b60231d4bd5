"""Jobs that fit models on the cross-vendor location comparison."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.identifiers import is_valid_api_number, normalize_well_number
from wellfix.functions.names import normalize_company_name, lease_name
from wellfix.functions.points import in_range, is_valid_location, is_zero_point
from wellfix.functions.text import fuzzy_match_score, exact_match_score, collapse_spaces
from wellfix.functions.times import timestamp_literal
from wellfix.operators import classifier
from wellfix.operators.compare import (
    AGREEMENT_THRESHOLD_M,
    DISPUTE_THRESHOLD_M,
    chosen_records,
    side_by_side,
    with_vendor_distances,
)
from wellfix.operators.geometry import with_distances
from wellfix.operators.neighbors import distance_join
from wellfix.operators.shaping import stack_sql
from wellfix.operators.skew import salted_join
from wellfix.plans.inputs import read_gps_points, read_silver
from wellfix.scratch import reliable_checkpoint
from wellfix.sources.dataset import read_table
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import (
    ENV,
    OCC,
    SP,
    VENDORS,
    get_distance_columns,
    get_vendor_pairs,
)


def learn_datum_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the NAD27 to WGS84 datum shift, in microdegrees, as a plane over the region.

    Wells reported by both OCC and SP are the training data. `u` and `v` are the offsets east and
    north of (-97.7, 36) in tens of degrees. One aggregation computes the least-squares fit and a
    second its RMSE.
    """
    silver = read_silver(spark, data_dir, OCC, SP).filter("uwi_10 IS NOT NULL")
    offsets = side_by_side(
        silver, "surface_longitude", "surface_latitude", vendors=(OCC, SP)
    ).selectExpr(
        "sp.surface_longitude AS x",
        "sp.surface_latitude AS y",
        "round((occ.surface_longitude - x) * 1e6d) AS lon",
        "round((occ.surface_latitude - y) * 1e6d) AS lat",
    )
    inliers = offsets.filter(
        "abs(lon) <= 2000 AND abs(lat) <= 2000 AND x BETWEEN -125 AND -65 AND y BETWEEN 24 AND 50"
    )
    train_df = reliable_checkpoint(
        inliers.selectExpr("(x + 97.7d) / 10 AS u", "(y - 36) / 10 AS v", "lon", "lat")
    )

    # Collinear wells leave the fit underdetermined; the determinant is then zero up to rounding error.
    var_u = "var_pop(u)"
    var_v = "var_pop(v)"
    cov_uv = "covar_pop(u, v)"
    determinant = f"({var_u} * {var_v} - {cov_uv} * {cov_uv})"
    safe_determinant = (
        f"CASE WHEN {determinant} > 1e-12d * {var_u} * {var_v} THEN {determinant} END"
    )
    plane_exprs, summary_exprs = [], []
    for axis in ("lon", "lat"):
        cov_u_axis = f"covar_pop(u, {axis})"
        cov_v_axis = f"covar_pop(v, {axis})"
        slope_u = (
            f"({var_v} * {cov_u_axis} - {cov_uv} * {cov_v_axis}) / {safe_determinant}"
        )
        slope_v = (
            f"({var_u} * {cov_v_axis} - {cov_uv} * {cov_u_axis}) / {safe_determinant}"
        )
        intercept = f"avg({axis}) - {slope_u} * avg(u) - {slope_v} * avg(v)"
        plane_exprs.append(
            f"struct({intercept} AS intercept, {slope_u} AS slope_u, {slope_v} AS slope_v) AS {axis}"
        )
        residual = f"{axis} - fit.{axis}.intercept - fit.{axis}.slope_u * u - fit.{axis}.slope_v * v"
        summary_exprs.append(
            f"struct('{axis}' AS axis, first(fit.{axis}) AS plane, sqrt(avg(pow({residual}, 2))) AS rmse)"
        )
    fitted = train_df.withColumn(
        "fit", train_df.selectExpr(f"struct({', '.join(plane_exprs)})").scalar()
    )
    summary = fitted.selectExpr(
        "count(*) AS pairs", f"array({', '.join(summary_exprs)}) AS lines"
    )
    return summary.selectExpr("pairs", "inline(lines)").select(
        "axis", "pairs", "plane.*", "rmse"
    )


def _build_point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `features` for each in-range vendor point of each well with a `uwi_10`, using only the header tables."""
    wells = with_vendor_distances(
        side_by_side(read_silver(spark, data_dir).filter("uwi_10 IS NOT NULL"))
    )
    env_attributes = (
        read_table(spark, data_dir, ENV.header_table)
        .groupBy(F.col(ENV.short_id).alias("uwi_10"))
        .agg(
            F.expr("year(min(spuddate)) AS spud_year"),
            F.expr("any(upper(trim(coordinatesource)) = 'TOWNSHIP') AS from_township"),
            F.expr("any(upper(trim(coordinatesource)) = 'GPS') AS from_gps"),
        )
    )
    stack_rows = []
    for vendor in VENDORS:
        own_distances = ", ".join(get_distance_columns(vendor))
        other_distances = ", ".join(
            get_vendor_pairs([other for other in VENDORS if other is not vendor])
        )
        stack_rows.append(
            f"'{vendor.code}', {vendor.name}, least({own_distances}), greatest({own_distances}), least(NULL, {other_distances})"
        )
    points = wells.join(env_attributes, "uwi_10", "left").selectExpr(
        *env_attributes.columns,
        stack_sql(stack_rows, "vendor", "geom", "nearest_m", "furthest_m", "others_m"),
    )
    passthrough_columns = [
        "nearest_m",
        "furthest_m",
        "others_m",
        "spud_year",
        "from_township",
        "from_gps",
    ]
    features = {
        **{name: F.col(name) for name in passthrough_columns},
        **{f"is_{vendor.name}": F.col("vendor") == vendor.code for vendor in VENDORS},
        "isolation": F.expr("(nearest_m + 10) / (others_m + 10)"),
        "is_rounded": F.expr(
            "round(geom.lon, 3) = geom.lon AND round(geom.lat, 3) = geom.lat"
        ),
        "is_far_off": is_zero_point("geom") | F.expr("geom.lon > 0"),
    }
    return classifier.with_features(points.filter(in_range("geom")), features).select(
        "uwi_10", "vendor", "geom", "features"
    )


def predict_wrong_location(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    train_before: datetime | str = "2025-01-01",
) -> DataFrame:
    """Train a classifier on earlier GPS checks to detect location errors over 100 metres, and score all other wells."""
    warehouse = warehouse or Warehouse.scratch(spark)
    points_with_gps = _build_point_features(spark, data_dir).join(
        read_gps_points(spark, data_dir), "uwi_10", "left"
    )
    points = reliable_checkpoint(
        with_distances(points_with_gps, error_m=("geom", "gps")).select(
            "uwi_10",
            "vendor",
            F.expr(f"error_m > {AGREEMENT_THRESHOLD_M} AS is_wrong"),
            "features",
            (F.col("checked_at") < timestamp_literal(train_before))
            .eqNullSafe(True)
            .alias("for_training"),
        )
    )
    train_df = points.filter("for_training AND is_wrong IS NOT NULL")
    model = classifier.train(
        train_df, "is_wrong", warehouse.folder("models", "wrong_location")
    )
    scored = classifier.with_probability(
        points.filter("NOT for_training"), "risk", model
    )
    warehouse.report("wrong_location", **classifier.quality(scored, "is_wrong", "risk"))
    return scored.drop("features", "for_training")


def learn_record_matcher(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    radius_m: float = 200.0,
    train_west_of: float = -100.0,
) -> DataFrame:
    """Train a classifier to predict whether nearby ENV and OCC records are the same well, without API numbers.

    API numbers are used only to label the pairs. The model is trained on pairs west of
    `train_west_of` and scores the rest.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    deduplicated = chosen_records(
        read_silver(spark, data_dir, ENV, OCC), "operator", "well_name", "well_number"
    )
    normalized_columns = {
        "operator": normalize_company_name("operator"),
        "lease": lease_name("well_name", "well_number"),
        "well_name": collapse_spaces("well_name"),
        "well_number": normalize_well_number("well_number"),
    }
    records = reliable_checkpoint(
        deduplicated.filter(
            is_valid_api_number("uwi_10") & is_valid_location("geom")
        ).withColumns(normalized_columns)
    )
    env_df, occ_df = (
        records.filter(F.col("vendor") == vendor.code) for vendor in (ENV, OCC)
    )
    pairs = reliable_checkpoint(
        distance_join(env_df, occ_df, radius_m).selectExpr(
            "a.uwi_10 AS env_uwi_10", "b.uwi_10 AS occ_uwi_10", "*"
        )
    )

    candidate_stats = pairs.groupBy("env_uwi_10").agg(
        F.expr("min(distance_m) AS nearest_m"),
        F.expr("count_if(a.well_number = b.well_number) AS namesakes"),
    )
    features = {
        "distance_m": F.col("distance_m"),
        "beyond_nearest_m": F.expr("distance_m - nearest_m"),
        "other_namesakes": F.expr(
            "namesakes - int((a.well_number = b.well_number) IS TRUE)"
        ),
        "same_number": exact_match_score("a.well_number", "b.well_number"),
        "number_in_name": F.expr("endswith(a.well_name, concat(' ', b.well_number))"),
        "same_lease": fuzzy_match_score("a.lease", "b.lease"),
        "same_operator": fuzzy_match_score("a.operator", "b.operator"),
    }
    candidates = reliable_checkpoint(
        classifier.with_features(
            salted_join(pairs, candidate_stats, ["env_uwi_10"]), features
        ).select(
            "env_uwi_10",
            "occ_uwi_10",
            F.expr("env_uwi_10 = occ_uwi_10 AS same_well"),
            "features",
            (F.col("b.geom.lon") < train_west_of).alias("for_training"),
        )
    )
    model = classifier.train(
        candidates.filter("for_training"),
        "same_well",
        warehouse.folder("models", "record_matcher"),
    )
    scored = classifier.with_probability(
        candidates.filter("NOT for_training"), "match_score", model
    )
    warehouse.report(
        "record_matcher", **classifier.quality(scored, "same_well", "match_score")
    )
    return scored.drop("features", "for_training")


def offset_pattern_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 9,
    max_offset_m: float = 20_000.0,
) -> DataFrame:
    """Run k-means on the offsets between disputed vendor points and OCC points to find systematic shifts."""
    wells = side_by_side(read_silver(spark, data_dir).filter("uwi_10 IS NOT NULL"))
    points = wells.selectExpr(
        "uwi_10",
        "occ",
        stack_sql((f"'{v.code}', {v.name}" for v in (ENV, SP)), "vendor", "geom"),
    )
    disputed = with_distances(points, metres=("geom", "occ")).filter(
        f"metres > {DISPUTE_THRESHOLD_M} AND metres <= {float(max_offset_m)}"
    )
    metres_per_degree = 111_320
    offsets = reliable_checkpoint(
        disputed.selectExpr(
            "uwi_10",
            "vendor",
            f"{metres_per_degree} * (geom.lon - occ.lon) * cos(radians(occ.lat)) AS east_m",
            f"{metres_per_degree} * (geom.lat - occ.lat) AS north_m",
        )
    )
    if offsets.isEmpty():
        return offsets.selectExpr(
            "*", "0 AS cluster_id", "0d AS center_east_m", "0d AS center_north_m"
        )
    vectors = offsets.withColumn(
        "features", array_to_vector(F.array("east_m", "north_m"))
    )
    model = KMeans(k=clusters, tol=1.0, seed=0, predictionCol="cluster_id").fit(vectors)
    center_east, center_north = (
        F.lit([float(center[axis]) for center in model.clusterCenters()])[
            F.col("cluster_id")
        ]
        for axis in (0, 1)
    )
    return (
        model.transform(vectors)
        .drop("features")
        .withColumns({"center_east_m": center_east, "center_north_m": center_north})
    )
