"""Compare grid-based spatial searches with brute-force all-pairs results on edge-case points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward import TWO_COUNTIES
from tests.support import assert_rows_equal
from wellfix.operators import consensus, counties
from wellfix.operators.clusters import single_linkage_clusters, dbscan_clusters
from wellfix.operators.components import connected_components
from wellfix.operators.consensus import geometric_medians
from wellfix.operators.neighbors import SiteGrid, distance_self_join, distance_join
from wellfix.scratch import reliable_checkpoint
from wellfix.sources.dataset import SCHEMAS

POINT = "struct<lon double, lat double>"


def generate_points(seed):
    """Generate two dense clusters about 30 m apart, sparse points, duplicates, and antimeridian and polar groups."""
    rng = np.random.default_rng(seed)
    points = np.concatenate(
        [
            rng.normal([-97.5, 36], 2e-5, (250, 2)),
            rng.normal([-97.5, 36.00035], 2e-5, (150, 2)),
            rng.normal([-97.5, 36], 2e-3, (200, 2)),
            rng.uniform([-110, 30], [-90, 45], (40, 2)),
            np.tile([-97.501, 36.001], (5, 1)),
            rng.normal([180, 10], 4e-4, (25, 2)),
            rng.uniform([-180, 89.9993], [180, 90], (25, 2)),
        ]
    )
    points[:, 0] -= 360 * (points[:, 0] > 180)
    return [tuple(point) for point in points.tolist()]


def make_wells_df(spark, points):
    rows = [(f"{i:05d}", point) for i, point in enumerate(points)]
    return reliable_checkpoint(
        spark.createDataFrame(rows, f"uwi_10 string, geom {POINT}")
    )


WELL_POINTS = generate_points(0)
QUERY_POINTS = [*generate_points(1)[::5], (97.5, 36.0), (0.0, 0.0)]


@pytest.fixture(scope="module")
def wells(spark):
    return make_wells_df(spark, WELL_POINTS)


@pytest.fixture(scope="module")
def among():
    return brute_force.distances(WELL_POINTS, WELL_POINTS)


@pytest.fixture(scope="module")
def from_queries():
    return brute_force.distances(QUERY_POINTS, WELL_POINTS)


@pytest.mark.side_by_side
def test_distance_self_join_finds_all_pairs_within_radius(wells, among):
    pairs_df = distance_self_join(wells, "uwi_10", 10).selectExpr(
        "int(a.uwi_10)", "int(b.uwi_10)", "distance_m"
    )
    assert_rows_equal(
        pairs_df,
        [(a, b, among[a, b]) for a, b in np.argwhere(among <= 10).tolist() if a < b],
        1e-6,
    )


@pytest.mark.side_by_side
def test_distance_join_and_count_within_match_brute_force(spark, wells, from_queries):
    queries_df = make_wells_df(spark, QUERY_POINTS)
    within_radius = from_queries <= 38
    pairs_df = distance_join(queries_df, wells, 38).selectExpr(
        "int(a.uwi_10)", "int(b.uwi_10)"
    )
    assert_rows_equal(pairs_df, np.argwhere(within_radius).tolist())
    neighbor_counts = {
        tuple(point): weight
        for point, weight in SiteGrid(wells, 38).count_within(queries_df).collect()
    }
    assert neighbor_counts == {
        point: count
        for point, count in zip(QUERY_POINTS, within_radius.sum(axis=1))
        if count
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("radius_m", [None, 60])
def test_nearest_neighbors_are_exact_at_any_distance(
    spark, wells, from_queries, radius_m
):
    expected = {
        (*query, *WELL_POINTS[i])
        for query, distances_m in zip(QUERY_POINTS, from_queries)
        for i in np.argsort(distances_m)[:3]
        if distances_m[i] <= (radius_m or np.inf)
    }
    neighbors_df = SiteGrid(wells, radius_m).nearest(
        make_wells_df(spark, QUERY_POINTS), 3
    )
    assert sorted(
        map(tuple, neighbors_df.select("place.*", "found.*").collect())
    ) == sorted(expected)


@pytest.mark.side_by_side
def test_diameters_of_small_and_large_groups(spark, wells, among):
    group_ids = np.where(
        np.arange(len(WELL_POINTS)) < 600,
        np.arange(len(WELL_POINTS)) // 400,
        np.arange(len(WELL_POINTS)) // 7,
    )
    grouped_df = wells.selectExpr(
        "if(int(uwi_10) < 600, int(uwi_10) DIV 400, int(uwi_10) DIV 7) AS g", "geom"
    )
    expected = [
        (g, among[np.ix_(group_ids == g, group_ids == g)].max())
        for g in set(group_ids.tolist())
    ]
    assert_rows_equal(SiteGrid(grouped_df, by=["g"]).diameters(), expected, 1e-5)


@pytest.mark.side_by_side
def test_single_linkage_clusters_match_brute_force(wells, among):
    labels = brute_force.component_labels(among <= 30)
    expected = [
        (f"{i:05d}", f"{label:05d}", int((labels == label).sum()))
        for i, label in enumerate(labels)
    ]
    assert_rows_equal(
        single_linkage_clusters(wells, 30).select(
            "uwi_10", "cluster_id", "cluster_size"
        ),
        expected,
    )


@pytest.mark.side_by_side
def test_dbscan_clusters_match_brute_force(wells, among):
    adjacency = among <= 45
    is_core = adjacency.sum(axis=1) > 3
    labels = brute_force.component_labels(adjacency & is_core & is_core[:, None])
    expected = [
        (
            (
                f"{i:05d}",
                "core" if is_core[i] else "border",
                f"{labels[is_neighbor & is_core].min():05d}",
            )
            if (is_neighbor & is_core).any()
            else (f"{i:05d}", "noise", None)
        )
        for i, is_neighbor in enumerate(adjacency)
    ]
    assert {point_type for _, point_type, _ in expected} == {"core", "border", "noise"}
    assert_rows_equal(dbscan_clusters(wells, 45, 3), expected)


@pytest.mark.side_by_side
def test_dense_cluster_search_does_not_enumerate_all_pairs(spark):
    dense_df = spark.range(30_000).selectExpr(
        "struct(-97.5d + id % 200 / 2e6d AS lon, 36d + (id DIV 200) / 2e6d AS lat) AS geom"
    )
    row_count, total_weight = (
        SiteGrid(dense_df, 30)
        .within(whole_if="to_all <= 30")
        .selectExpr("count(*)", "sum(weight)")
        .first()
    )
    assert total_weight == 30_000**2 and row_count <= 8 * 30_000


def test_connected_components_of_long_chain_and_star_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain_edges = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    star_edges = spark.range(5000, 6500).selectExpr("5000L", "id")
    isolated_edges = spark.range(8000, 8100, 2).selectExpr("id + 1", "id")
    by_component = connected_components(
        chain_edges.union(star_edges).union(isolated_edges).union(isolated_edges)
    ).groupBy("component")
    sizes_df = by_component.agg({"node": "min", "*": "count"}).select(
        "min(node)", "count(1)"
    )
    assert_rows_equal(
        sizes_df,
        [
            (0, 3001),
            (5000, 1500),
            *((min_node, 2) for min_node in range(8000, 8100, 2)),
        ],
    )


@pytest.mark.side_by_side
def test_geometric_medians_are_near_optimal(splitting_spark):
    rng = np.random.default_rng(0)
    offset_sets = [
        [(0, 0)],
        [(0, 0), (0.05, 0)],
        [(0.04, 0), (0, 0), (0, 0)],
        [(0.03, 0.01403), (0, 0), (-0.03, 0.01403)],
        [(0, 0), (1e-5, 0), (0.05, 0), (0.05, 1e-5), (0.02, 1e-4)],
        [(0.03, 0.03), *[(0, 0)] * 300, *rng.normal([0.02, 0], 0.01, (400, 2))],
        [(0.05, 0.05), *rng.normal(0, 1e-4, (900, 2))],
        *(
            rng.normal(0, 1, (5, 2)) * 10 ** rng.uniform(-6, -2, (5, 1))
            for _ in range(25)
        ),
    ]
    point_sets = [
        (np.array(offsets, float) + [-97.5, 36]).tolist() for offsets in offset_sets
    ]
    rows = [
        (str(i), tuple(point), tuple(points[0]))
        for i, points in enumerate(point_sets)
        for point in points
    ]
    medians = geometric_medians(
        splitting_spark.createDataFrame(
            rows, f"uwi_10 string, geom {POINT}, center {POINT}"
        )
    ).collect()
    assert len(medians) == len(point_sets)
    for median in medians:
        points = point_sets[int(median.uwi_10)]
        assert median.evidence_points == len(points)
        assert median.total_m == pytest.approx(
            brute_force.distances([(median.lon, median.lat)], points).sum(), abs=1e-4
        )
        assert median.total_m <= brute_force.min_total_distance(points) * 1.001 + 0.05
        assert len(points) > 1 or [median.lon, median.lat] == points[0]


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_boundary_points_are_assigned_to_county_with_lowest_code(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(counties, "_MAX_BROADCAST_EDGES", broadcast_limit)
    expected = {
        (-97.9, 36.0): "TARNOVALE",
        (-97.9, 36.5): "TARNOVALE",
        (-98.0, 37.0): "TARNOVALE",
        (-97.7, 35.0): "TARNOVALE",
        (-97.48, 36.0): "EAST",
        (-97.0, 35.5): "EAST",
        (-98.01, 35.0): None,
        (-96.9, 36.5): None,
    }
    boundaries_df = spark.createDataFrame(TWO_COUNTIES, SCHEMAS["counties"])
    located_df = counties.with_containing_county(
        make_wells_df(spark, expected), boundaries_df
    )
    assert {
        tuple(row.geom): row.located_county for row in located_df.collect()
    } == expected


class CountingGrid(SiteGrid):
    deepest_opened = 0

    def _open(self, frontier, level):
        self.deepest_opened = max(self.deepest_opened, level)
        return super()._open(frontier, level)


@pytest.mark.side_by_side
def test_distant_dense_cluster_does_not_increase_knn_search_depth(spark):
    rng = np.random.default_rng(0)
    sparse_points = rng.uniform([-99, 35], [-98, 36], (400, 2)).tolist()
    dense_points = rng.normal([-90, 40], 3e-8, (100, 2)).tolist()
    queries_df = make_wells_df(spark, sparse_points[:20])
    baseline_grid, skewed_grid = (
        CountingGrid(make_wells_df(spark, points))
        for points in (sparse_points, sparse_points + dense_points)
    )
    assert_rows_equal(
        skewed_grid.nearest(queries_df, 3),
        baseline_grid.nearest(queries_df, 3).collect(),
    )
    assert (
        skewed_grid.deepest_opened
        == baseline_grid.deepest_opened
        < skewed_grid._depth - 5
    )


@pytest.mark.side_by_side
def test_distant_dense_cluster_does_not_increase_radius_search_depth(spark):
    rng = np.random.default_rng(0)
    sparse_points = rng.uniform([-99, 35], [-98, 36], (400, 2)).tolist()
    dense_points = rng.normal([-90, 40], 3e-8, (100, 2)).tolist()
    queries_df = make_wells_df(spark, sparse_points[:20])
    baseline_grid, skewed_grid = (
        CountingGrid(make_wells_df(spark, points), 30_000)
        for points in (sparse_points, sparse_points + dense_points)
    )
    assert_rows_equal(
        skewed_grid.within(queries_df), baseline_grid.within(queries_df).collect()
    )
    assert (
        0
        < skewed_grid.deepest_opened
        == baseline_grid.deepest_opened
        < skewed_grid._depth - 5
    )


def test_unconverged_median_is_logged_without_failing(spark, monkeypatch, caplog):
    original_improved = consensus._improved

    def zero_bound_for_slow_well(evidence_df):
        return original_improved(evidence_df).withColumn(
            "bound", F.expr("if(uwi_10 = 'slow', 0d, bound)")
        )

    monkeypatch.setattr(consensus, "_improved", zero_bound_for_slow_well)
    rows = [
        (well, (lon, 0.0), (0.0, 0.0))
        for well in ("slow", "quick")
        for lon in (0.0, 0.001, 0.003)
    ]
    medians_df = geometric_medians(
        spark.createDataFrame(rows, f"uwi_10 string, geom {POINT}, center {POINT}")
    )
    assert_rows_equal(
        medians_df.select("uwi_10", "lon"), [("slow", 0.001), ("quick", 0.001)], 1e-5
    )
    assert "1 wells could not be proven" in caplog.text
