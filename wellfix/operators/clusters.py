"""Spatial clustering of wells with single linkage and DBSCAN."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.operators.components import with_component, with_component_aggregates
from wellfix.operators.neighbors import SiteGrid
from wellfix.operators.skew import salted_join
from wellfix.scratch import reliable_checkpoint


def _node_id(point_col: str) -> str:
    """Return a SQL expression for a point's graph node ID. Adding zero normalizes -0.0 to 0.0."""
    return f"concat({point_col}.lon + 0d, ' ', {point_col}.lat + 0d)"


def _to_edges(neighbor_pairs: DataFrame, *extra_cols: str) -> DataFrame:
    return neighbor_pairs.selectExpr(
        f"{_node_id('place')} AS a", f"{_node_id('found')} AS b", *extra_cols
    )


def single_linkage_clusters(wells: DataFrame, max_distance_m: float) -> DataFrame:
    """Cluster wells (`uwi_10`, `geom`) into connected components, linking those at most `max_distance_m` apart.

    Adds `cluster_id`, the smallest `uwi_10` in the cluster, and `cluster_size`.
    """
    wells = reliable_checkpoint(wells.withColumn("node", F.expr(_node_id("geom"))))
    # Every site in a matching cell links to the cell's representative, so one edge to the representative is enough.
    compact_cell_condition = (
        f"extent <= {max_distance_m} AND to_site <= {max_distance_m}"
    )
    edges = _to_edges(
        SiteGrid(wells, max_distance_m)
        .within(whole_if=compact_cell_condition)
        .filter("place != found")
    )
    members = with_component(wells, "node", edges)
    return with_component_aggregates(
        members, "min(uwi_10) AS cluster_id", "count(*) AS cluster_size"
    )


def dbscan_clusters(wells: DataFrame, radius_m: float, min_neighbors: int) -> DataFrame:
    """Cluster wells (`uwi_10`, `geom`) with DBSCAN (Ester et al., 1996).

    Returns `uwi_10`, `member_kind` and `cluster_id`. A `core` well has at least `min_neighbors` other wells
    within the radius. A cluster's ID is the smallest `uwi_10` among its core wells, and a `border` well takes
    the smallest cluster ID of the core wells within the radius. All other wells are `noise`.
    """
    wells = reliable_checkpoint(wells.withColumn("node", F.expr(_node_id("geom"))))
    # When a cell matches, its wells and the query's wells are all core points in the same cluster.
    dense_cell_condition = f"weight > {min_neighbors} AND 2 * extent <= {radius_m} AND to_all <= {radius_m}"
    neighbor_edges = reliable_checkpoint(
        _to_edges(
            SiteGrid(wells, radius_m).within(whole_if=dense_cell_condition), "weight"
        )
    )
    core_nodes = reliable_checkpoint(
        neighbor_edges.groupBy("a")
        .agg(F.sum("weight").alias("n"))
        .filter(f"n > {min_neighbors}")
        .select("a")
    )

    edges_to_core = reliable_checkpoint(
        salted_join(neighbor_edges, core_nodes.toDF("b"), ["b"], "semi")
    )
    core_edges = salted_join(edges_to_core, core_nodes, ["a"], "semi")
    core_wells = with_component(
        reliable_checkpoint(
            salted_join(wells, core_nodes.toDF("node"), ["node"], "semi")
        ),
        "node",
        core_edges,
    )
    core_labels = with_component_aggregates(
        core_wells, "min(uwi_10) AS cluster_id"
    ).selectExpr("node AS b", "cluster_id")

    # Every core node has an edge into its own cluster, so this labels core nodes as well as border nodes.
    node_labels = (
        salted_join(edges_to_core, core_labels.distinct(), ["b"])
        .groupBy("a")
        .agg(F.expr("min(cluster_id) AS cluster_id"))
    )
    sites = node_labels.join(
        core_nodes.withColumn("is_core", F.lit(True)), "a", "left"
    ).withColumnRenamed("a", "node")
    member_kind = "CASE WHEN is_core THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END"
    return salted_join(wells, sites, ["node"], "left").selectExpr(
        "uwi_10", f"{member_kind} AS member_kind", "cluster_id"
    )
