"""Jobs that validate well locations in the geologists' document repositories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.geodesy import geodesic_m
from wellfix.functions.identifiers import extract_api_number
from wellfix.functions.points import in_range, make_point
from wellfix.functions.text import tidy
from wellfix.operators.compare import AGREEMENT_THRESHOLD_M, side_by_side
from wellfix.operators.documents import DOCUMENT_KEY, get_latest_documents
from wellfix.operators.geometry import with_distances
from wellfix.operators.neighbors import SiteGrid
from wellfix.operators.quantiles import exact_percentiles
from wellfix.operators.shaping import stack_sql
from wellfix.operators.skew import salted_join
from wellfix.plans.inputs import read_silver
from wellfix.scratch import reliable_checkpoint
from wellfix.sources.dataset import read_table
from wellfix.vendors import VENDORS

_METRES_PER_FOOT = 0.3048
# Matches the township and range of a full land description such as T12N R7W S31.
_TOWNSHIP_PATTERN = r"\AT[0-9]+[NS] R[0-9]+[EW](?= S[0-9]+\z)"


def _read_current_documents(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the latest documents with the given columns, adding the well number `uwi_10` and surface point `geom`."""
    documents_df = get_latest_documents(
        read_table(spark, data_dir, "well_docs"), "surface_lon", "surface_lat", *columns
    )
    return documents_df.withColumns(
        {
            "uwi_10": extract_api_number("uwi"),
            "geom": make_point("surface_lon", "surface_lat"),
        }
    )


def repo_vs_vendor_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each document's surface point to each vendor's, and whether any vendor agrees."""
    documents_df = reliable_checkpoint(
        _read_current_documents(spark, data_dir).select(*DOCUMENT_KEY, "uwi_10", "geom")
    )
    joined_df = salted_join(
        documents_df, side_by_side(read_silver(spark, data_dir)), ["uwi_10"], "left"
    )
    distance_cols = {
        f"distance_{vendor.name}": ("geom", vendor.name) for vendor in VENDORS
    }
    min_distance = F.least(*distance_cols)
    verdict = (
        F.when(min_distance.isNull(), "not_compared")
        .when(min_distance <= AGREEMENT_THRESHOLD_M, "agrees")
        .otherwise("differs")
    )
    return with_distances(joined_df, **distance_cols).select(
        *DOCUMENT_KEY, "uwi_10", *distance_cols, verdict.alias("verdict")
    )


def cross_repo_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wells duplicated across repositories, with the maximum distance between copies and the latest copy."""
    documents_df = reliable_checkpoint(
        _read_current_documents(spark, data_dir, "operator", "app_row_changed").filter(
            "uwi_10 IS NOT NULL"
        )
    )
    well_stats_df = documents_df.groupBy("uwi_10").agg(
        F.expr("count(DISTINCT repo_id) AS repos"),
        F.expr("count(*) AS copies"),
        F.count_distinct(tidy("operator")).alias("operators"),
        F.count_if(in_range("geom")).alias("points"),
        F.expr("max(struct(app_row_changed, doc_id)).doc_id AS freshest_doc_id"),
    )
    multi_repo_df = reliable_checkpoint(well_stats_df.filter("repos >= 2"))
    copies_df = salted_join(
        documents_df.filter(in_range("geom")),
        multi_repo_df.filter("points >= 2"),
        ["uwi_10"],
        "semi",
    )
    diameters_df = SiteGrid(copies_df, by=["uwi_10"]).diameters()
    return multi_repo_df.join(diameters_df, "uwi_10", "left").selectExpr(
        "uwi_10",
        "repos",
        "copies",
        "operators",
        "if(points >= 2, diameter_m, NULL) AS max_distance_m",
        "freshest_doc_id",
    )


def bottom_hole_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each well's surface-to-bottom-hole distance, and flag those that exceed the total depth drilled."""
    documents_df = _read_current_documents(
        spark, data_dir, "bottom_lon", "bottom_lat", "td"
    )
    valid_df = documents_df.withColumn(
        "bottom", make_point("bottom_lon", "bottom_lat")
    ).filter(in_range("geom") & in_range("bottom"))
    reach_df = valid_df.select(
        *DOCUMENT_KEY,
        geodesic_m("geom", "bottom").alias("reach_m"),
        F.expr(f"td * {_METRES_PER_FOOT}d AS td_m"),
    )
    return reach_df.withColumn("impossible", F.expr("reach_m > td_m"))


def township_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid document points with the township center, and compute valid points' offset from it.

    Township numbers repeat across regions, so the grouping key also includes state and county. The center
    is the median longitude and latitude of the township's wells, which is robust to outliers.
    """
    normalized_df = _read_current_documents(
        spark, data_dir, "congress", "state", "county"
    ).select(
        *DOCUMENT_KEY,
        F.regexp_substr(tidy("congress"), F.lit(_TOWNSHIP_PATTERN)).alias("township"),
        *(tidy(name).alias(name) for name in ("state", "county")),
        F.when(in_range("geom"), F.expr("struct(geom.lon, geom.lat)")).alias("geom"),
    )
    documents_df = reliable_checkpoint(normalized_df)
    group_keys = ["state", "county", "township"]
    unpivot_sql = stack_sql(["'lon', geom.lon", "'lat', geom.lat"], "axis", "degrees")
    coordinates_df = documents_df.dropna(subset=[*group_keys, "geom"]).selectExpr(
        *group_keys, unpivot_sql
    )
    medians_df = exact_percentiles(
        coordinates_df,
        [*group_keys, "axis"],
        "degrees",
        {"median": 0.5},
        {"support": "true"},
        interpolate=False,
    )
    center_sql = ", ".join(
        f"max(if(axis = '{axis}', median, NULL)) AS {axis}" for axis in ("lon", "lat")
    )
    centers_df = medians_df.groupBy(*group_keys).agg(
        F.expr(f"struct({center_sql}) AS center"), F.max("support").alias("support")
    )
    return with_distances(
        salted_join(documents_df, centers_df, group_keys, "left"),
        offset_m=("geom", "center"),
    ).selectExpr(
        *DOCUMENT_KEY,
        "township",
        "CASE WHEN geom IS NOT NULL THEN 'reported' WHEN center IS NOT NULL THEN 'township' ELSE 'none' END AS origin",
        "coalesce(geom.lon, center.lon) AS lon",
        "coalesce(geom.lat, center.lat) AS lat",
        "coalesce(support, 0) AS support",
        "offset_m",
    )
