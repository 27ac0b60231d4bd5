"""Tests for the correctness and shuffle size of nearest-neighbor search within groups."""

import numpy as np

from tests import brute_force
from tests.support import assert_rows_equal, measure_shuffle_bytes
from tests.test_spatial import WELL_POINTS, POINT, QUERY_POINTS
from wellfix.operators.neighbors import SiteGrid


def test_shuffle_bytes_per_well_are_bounded_for_large_leases(spark):
    wells_df = spark.range(6000).selectExpr(
        "id % 20 AS lease", "struct(rand(1) - 98 AS lon, rand(2) + 36 AS lat) AS geom"
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: SiteGrid(wells_df, by=["lease"]).nearest(wells_df, 2).collect()
    )
    assert 0 < sum(shuffle_bytes) < 6000 * 400


def test_small_and_spatially_partitioned_groups_match_brute_force(splitting_spark):
    leases = np.array([0 if i % 3 else 1 + i % 50 for i in range(len(WELL_POINTS))])
    query_rows = [
        (lease, query)
        for i, query in enumerate(QUERY_POINTS)
        for lease in (0, 1 + i % 60)
    ]
    wells_df, queries_df = (
        splitting_spark.createDataFrame(rows, f"lease int, geom {POINT}")
        for rows in (zip(leases.tolist(), WELL_POINTS), query_rows)
    )
    expected = set()
    for (lease, query), distances_m in zip(
        query_rows,
        brute_force.distances([query for _, query in query_rows], WELL_POINTS),
    ):
        well_indices = np.flatnonzero(leases == lease)
        expected |= {
            (lease, *query, *WELL_POINTS[i])
            for i in well_indices[np.argsort(distances_m[well_indices])[:2]]
        }
    neighbors_df = (
        SiteGrid(wells_df, by=["lease"])
        .nearest(queries_df, 2)
        .select("lease", "place.*", "found.*")
    )
    assert sorted(map(tuple, neighbors_df.collect())) == sorted(expected)


def test_nearest_keeps_ties_and_handles_empty_inputs(spark):
    wells_df, queries_df = (
        spark.createDataFrame(zip(points), f"geom {POINT}")
        for points in ([(-1.0, 0.0), (1.0, 0.0), (2.0, 0.0)], [(0.0, 0.0)])
    )
    assert_rows_equal(
        SiteGrid(wells_df).nearest(queries_df, 1).select("found.lon"), [(-1.0,), (1.0,)]
    )
    assert SiteGrid(wells_df.limit(0)).nearest(queries_df, 1).collect() == []
    assert SiteGrid(wells_df).nearest(queries_df.limit(0), 1).collect() == []
