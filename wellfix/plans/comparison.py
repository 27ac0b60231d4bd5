"""Jobs that parse well coordinates and compare them across vendors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.operators.compare import pair_distances, side_by_side, triplets
from wellfix.operators.geometry import with_converted_point
from wellfix.plans.inputs import read_check_points, read_silver
from wellfix.sources.dataset import read_table
from wellfix.vendors import ENV, VENDORS


def transform_datum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each revision's point to WGS84, with a `status` that explains any missing point."""
    revisions_df = read_table(spark, data_dir, "header_revisions")
    coordinates_df = revisions_df.select(
        "revision_id", "longitude", "latitude", "srid"
    ).distinct()
    return with_converted_point(coordinates_df).select(
        "revision_id", "status", "geom.lon", "geom.lat"
    )


def wkt_to_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse field check coordinates from WKT, skipping values that are not points."""
    return read_check_points(spark, data_dir).select(
        "check_id", "uwi_10", "geom.lon", "geom.lat"
    )


def pivot_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per well, with the selected record ID and coordinates for each vendor."""
    return side_by_side(read_silver(spark, data_dir), "record_id").selectExpr(
        "uwi_10",
        *(f"{v.name}.record_id AS {v.name}_record_id" for v in VENDORS),
        *(
            f"{v.name}.{axis} AS {v.name}_{axis}"
            for v in VENDORS
            for axis in ("lon", "lat")
        ),
    )


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geodesic distance between each pair of vendor points for each well."""
    return pair_distances(read_silver(spark, data_dir)).drop("a", "b")


def triplet_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per well located by all three vendors, with a name and the maximum pairwise distance."""
    well_name_agg = F.expr(
        f"min(CASE WHEN vendor = '{ENV.code}' THEN well_name END) AS well_name"
    )
    wells_df = triplets(
        read_silver(spark, data_dir), "county", "operator", extra=[well_name_agg]
    )
    return wells_df.select(
        "uwi_10", "well_name", "county", "operator", "spread_m", "flagged"
    )
