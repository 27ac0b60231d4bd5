"""Jobs that compute golden records, consensus locations and vendor trust weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.geodesy import geodesic_m
from wellfix.operators.compare import DISPUTE_THRESHOLD_M, triplets
from wellfix.operators.consensus import geometric_medians, build_golden_records
from wellfix.operators.geometry import with_distances
from wellfix.operators.skew import HotKeys, salted_join
from wellfix.plans.inputs import read_check_points, read_silver
from wellfix.scratch import reliable_checkpoint
from wellfix.sources.dataset import read_table
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import VENDORS, get_vendor_pairs


def golden_well_record(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one golden record per well: the point that best agrees with the others, plus attributes from any vendor."""
    attribute_columns = ["county", "operator", "well_name", "well_number"]
    golden_df = build_golden_records(read_silver(spark, data_dir), attribute_columns)
    table = (warehouse or Warehouse.scratch(spark)).table("gold", "golden_wells")
    return table.replace(
        golden_df.select(
            "uwi_10",
            "location_vendor",
            "geom.lon",
            "geom.lat",
            "point_count",
            *attribute_columns,
        )
    )


def consensus_location(
    spark: SparkSession, data_dir: str, *, radius_m: float = 10_000.0
) -> DataFrame:
    """Estimate each well's location as the geometric median of its vendor points and field checks.

    Unlike the mean, the median is robust to a single outlier. Points more than `radius_m` from the
    well's golden point are assumed to describe a different location and are excluded.
    """
    vendor_columns = [vendor.name for vendor in VENDORS]
    wells_df = reliable_checkpoint(
        build_golden_records(read_silver(spark, data_dir)).selectExpr(
            "uwi_10", "geom AS center", *vendor_columns
        )
    )
    vendor_points_df = wells_df.selectExpr(
        "uwi_10",
        "center",
        f"explode(array_compact(array({', '.join(vendor_columns)}))) AS geom",
    )
    checks_df = read_check_points(spark, data_dir).selectExpr(
        "uwi_10", "struct(geom.lon, geom.lat) AS geom"
    )
    hot_keys = HotKeys.find(read_table(spark, data_dir, "field_checks"), ["uwi_10"])
    check_points_df = salted_join(
        checks_df, wells_df.select("uwi_10", "center"), ["uwi_10"], hot=hot_keys
    )
    points_df = with_distances(
        vendor_points_df.unionByName(check_points_df), offset_m=("center", "geom")
    )
    return geometric_medians(points_df.filter(F.col("offset_m") <= radius_m))


def _update_vendor_weights(wells_df: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Compute each vendor's loss against the weighted mean point of each well, and its updated weight."""
    lon_sql, lat_sql = (
        " + ".join(f"{weights[v.code]}d * {v.name}.{axis}" for v in VENDORS)
        for axis in ("lon", "lat")
    )
    points_df = wells_df.selectExpr(
        f"struct({lon_sql} AS lon, {lat_sql} AS lat) AS consensus",
        f"posexplode(array({', '.join(vendor.name for vendor in VENDORS)})) AS (position, point)",
    )
    errors_df = points_df.select(
        "position", F.pow(geodesic_m("point", "consensus"), 2).alias("error")
    )
    losses_sql = ", ".join(
        f"struct('{vendor.code}' AS vendor, 1d + coalesce(sum(error) FILTER (WHERE position = {i}), 0d) AS loss)"
        for i, vendor in enumerate(VENDORS)
    )
    totals_df = errors_df.selectExpr(
        "count_if(position = 0) AS wells", f"array({losses_sql}) AS losses"
    ).selectExpr(
        "*",
        "aggregate(losses.loss, 0d, (sum, loss) -> sum + loss) AS total",
        "aggregate(losses.loss, 0d, (sum, loss) -> sum + ln(total / loss)) AS scale",
    )
    return totals_df.selectExpr("*", "inline(losses)").selectExpr(
        "vendor", "wells", "loss", "ln(total / loss) / scale AS weight"
    )


def vendor_trust_weights(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Estimate a trust weight for each vendor without ground truth.

    Each iteration computes the weighted mean of the vendor points, then reweights each vendor by its
    distance from those means (Li et al., 2014). An iteration is one aggregation over the undisputed wells.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    all_within_threshold_sql = " AND ".join(
        f"{distance_column} <= {DISPUTE_THRESHOLD_M}"
        for distance_column in get_vendor_pairs()
    )
    undisputed_df = triplets(read_silver(spark, data_dir)).filter(
        all_within_threshold_sql
    )
    wells_df = reliable_checkpoint(
        undisputed_df.selectExpr(
            *(f"struct({v.name}.lon, {v.name}.lat) AS {v.name}" for v in VENDORS)
        )
    )
    weights_df = _update_vendor_weights(
        wells_df, {vendor.code: 1 / len(VENDORS) for vendor in VENDORS}
    )
    for _ in range(iterations - 1):
        weights_df = _update_vendor_weights(
            wells_df, {row.vendor: row.weight for row in weights_df.collect()}
        )
    return weights_df
