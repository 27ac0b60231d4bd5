"""Nearest-neighbor search and spatial clustering jobs for wells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.identifiers import is_valid_api_number
from wellfix.functions.points import in_range, is_valid_location
from wellfix.functions.text import tidy
from wellfix.operators.clusters import single_linkage_clusters, dbscan_clusters
from wellfix.operators.compare import chosen_records, triplets
from wellfix.operators.neighbors import SiteGrid, distance_self_join, with_location_key
from wellfix.operators.skew import salted_join, top_n_per_key
from wellfix.plans.inputs import read_check_points, read_silver
from wellfix.scratch import reliable_checkpoint
from wellfix.vendors import ENV, OCC, SP


def colocated_wells(
    spark: SparkSession, data_dir: str, *, radius_m: float = 10.0
) -> DataFrame:
    """Find possible duplicates: pairs of wells that the same vendor locates within `radius_m` of each other."""
    deduplicated = chosen_records(read_silver(spark, data_dir), "well_name")
    wells = reliable_checkpoint(
        deduplicated.filter(is_valid_location("geom")).withColumn(
            "well_name", tidy("well_name")
        )
    )
    pairs = distance_self_join(wells, "uwi_10", radius_m, by=["vendor"])
    return pairs.selectExpr(
        "vendor",
        "a.uwi_10 AS uwi_a",
        "b.uwi_10 AS uwi_b",
        "distance_m",
        "(a.well_name = b.well_name) IS TRUE AS same_name",
    )


def _find_nearest_well(
    grid: SiteGrid,
    wells: DataFrame,
    queries: DataFrame,
    output_column: str,
    *group_keys: str
) -> DataFrame:
    """Return the nearest well for each query `place`, as a (`distance_m`, `uwi_10`) struct in `output_column`."""
    min_uwi_per_site = (
        with_location_key(wells, "found")
        .groupBy(*group_keys, "found")
        .agg(F.min("uwi_10").alias("uwi_10"))
    )
    nearest = salted_join(
        reliable_checkpoint(grid.nearest(queries, 1)),
        min_uwi_per_site,
        [*group_keys, "found"],
    )
    return nearest.groupBy(*group_keys, "place").agg(
        F.min(F.struct("distance_m", "uwi_10")).alias(output_column)
    )


def match_unidentified_records(
    spark: SparkSession, data_dir: str, *, radius_m: float = 200.0
) -> DataFrame:
    """Suggest a matching OCC well for each ENV and SP record without a valid API number.

    The match is the nearest well within the radius that has the same `well_number` (its number on
    the lease), falling back to the nearest well within the radius.
    """
    occ_records = chosen_records(read_silver(spark, data_dir, OCC), "well_number")
    wells = reliable_checkpoint(
        occ_records.filter(is_valid_api_number("uwi_10") & is_valid_location("geom"))
    )
    unidentified = read_silver(spark, data_dir, ENV, SP).filter(
        ~is_valid_api_number("uwi_10")
    )
    records = reliable_checkpoint(
        with_location_key(
            unidentified.select("vendor", "record_id", "geom", "well_number").distinct()
        )
    )
    located_records = records.filter(is_valid_location("geom"))

    grid = SiteGrid(wells, radius_m)
    nearest_matches = grid.count_within(located_records).join(
        _find_nearest_well(grid, wells, located_records, "nearest"), "place"
    )
    numbered_wells, numbered_records = (
        df.filter("well_number IS NOT NULL") for df in (wells, located_records)
    )
    grid_by_number = SiteGrid(numbered_wells, radius_m, by=["well_number"])
    same_number_matches = _find_nearest_well(
        grid_by_number, numbered_wells, numbered_records, "namesake", "well_number"
    )

    matched = reliable_checkpoint(
        salted_join(records, nearest_matches, ["place"], "left")
    )
    return salted_join(
        matched, same_number_matches, ["well_number", "place"], "left"
    ).selectExpr(
        "vendor",
        "record_id",
        "coalesce(weight, 0) AS candidates",
        "coalesce(namesake, nearest).uwi_10 AS matched_uwi_10",
        "coalesce(namesake, nearest).distance_m AS distance_m",
    )


def nearest_wells(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Find the `count` nearest OCC wells to each field check, to verify that the crew measured the reported well."""
    wells = reliable_checkpoint(
        chosen_records(read_silver(spark, data_dir, OCC)).filter(in_range("geom"))
    )
    checks = read_check_points(spark, data_dir).filter(in_range("geom"))
    checks = reliable_checkpoint(
        with_location_key(checks.selectExpr("check_id", "uwi_10 AS named", "geom"))
    )

    # Colocated wells tie on distance, so only those with the lowest `uwi_10` can be among the nearest.
    top_wells_per_site = top_n_per_key(
        with_location_key(wells, "found").select("found", "uwi_10"),
        ["found"],
        ["uwi_10"],
        count,
        "tie",
    )
    # Both rankings leave their rows sorted for a sort-merge join. Spark estimates a checkpoint's size from its compressed
    # source files, so without the hints it would broadcast all wells and checks at many times the broadcast threshold.
    candidates = SiteGrid(wells).nearest(
        checks, count, members=top_wells_per_site.drop("tie").hint("merge")
    )
    nearest = top_n_per_key(
        candidates, ["place"], ["distance_m", "uwi_10"], count, "neighbor_rank"
    )
    return salted_join(checks, nearest.hint("merge"), ["place"]).selectExpr(
        "check_id",
        "neighbor_rank",
        "uwi_10",
        "distance_m",
        "uwi_10 <=> named AS is_named",
    )


def well_pad_clusters(
    spark: SparkSession, data_dir: str, *, step_m: float = 30.0
) -> DataFrame:
    """Group OCC wells into drilling pads using single-linkage clustering with distance threshold `step_m`."""
    wells = chosen_records(read_silver(spark, data_dir, OCC)).filter(
        is_valid_location("geom")
    )
    return single_linkage_clusters(wells, step_m).selectExpr(
        "uwi_10", "cluster_id AS pad_id", "cluster_size AS pad_size"
    )


def discrepancy_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = 2000.0,
    min_neighbors: int = 3
) -> DataFrame:
    """Cluster disputed wells with DBSCAN. Dense clusters suggest a mislocated lease rather than data entry errors."""
    disputed = triplets(read_silver(spark, data_dir)).filter(
        F.col("flagged") & is_valid_location("occ")
    )
    wells = disputed.selectExpr("uwi_10", "struct(occ.lon, occ.lat) AS geom")
    return dbscan_clusters(wells, radius_m, min_neighbors).withColumnRenamed(
        "cluster_id", "hotspot_id"
    )
