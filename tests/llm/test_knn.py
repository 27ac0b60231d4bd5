import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import run_reference_sql, with_conflicting_columns
from tests.support import assert_rows_equal
from wellfix.llm import jobs
from wellfix.llm.knn import QueryCells, top_k, prune_duplicate_vectors

pytestmark = pytest.mark.side_by_side


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(3)
    )


def brute_force_top_k(queries, data, k):
    def filter_valid(rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    for query_id, query in set(filter_valid(queries)):
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), neighbor_id)
            for neighbor_id, vector in filter_valid(data)
            if neighbor_id != query_id
        ]
        for rank, (neg_score, neighbor_id) in enumerate(
            sorted(candidates)[:k], start=1
        ):
            yield query_id, rank, neighbor_id, -neg_score


@pytest.mark.parametrize(("width", "tile_values"), [(3, 1 << 21), (3, 60), (24, 2000)])
def test_top_k_matches_brute_force_with_clusters_ties_and_edge_cases(
    spark, width, tile_values
):
    rng = np.random.default_rng(width)
    centroids = rng.normal(0, 300, (8, width))[rng.integers(8, size=500)]
    vectors = (
        (
            (centroids + rng.normal(0, 15, centroids.shape))
            * rng.uniform(0.7, 1.3, (500, 1))
        )
        .astype(int)
        .tolist()
    )
    vectors += [vectors[0]] * 200 + [[0] * width, [], [5], None, [1, None, 2]]
    data = [*enumerate(vectors), (7, vectors[7]), (7, vectors[8]), (None, vectors[9])]
    queries = data[::7] + data[-8:]
    result_df = top_k(
        table(spark, queries), table(spark, data), 5, tile_values=tile_values
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, data, 5))


def test_prunes_duplicate_vectors_to_top_k_candidates(spark):
    data = (
        [(1, [5, 5])] * 300
        + [(2, [5, 5])] * 2
        + [(vec_id, [5, 5]) for vec_id in range(3, 200)]
        + [(0, [9, -1])]
    )
    pruned_df = prune_duplicate_vectors(
        table(spark, data).select("vec_id", "vector"), k=3, many=20
    )
    assert sorted(row.vec_id for row in pruned_df.collect()) == [0, 1, 1, 1, 2, 2, 3, 4]
    queries = [(0, [9, -1]), (1, [5, 5]), (2, [5, 5]), (150, [5, 5]), (500, [-1, -1])]
    assert_rows_equal(
        top_k(table(spark, queries), table(spark, data), 3, tile_values=40),
        brute_force_top_k(queries, data, 3),
    )


def test_fewer_than_k_rows_and_scores_beyond_double_precision(spark):
    data = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3]), (4, [-(2**30), 0])]
    assert_rows_equal(
        top_k(table(spark, data), table(spark, data)), brute_force_top_k(data, data, 10)
    )


def test_empty_tables(spark):
    single_row_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        top_k(single_row_df, empty_df).collect()
        == top_k(empty_df, single_row_df).collect()
        == top_k(single_row_df, single_row_df).collect()
        == []
    )


def test_bounds_prune_distant_vectors_from_query_group(spark):
    schema = "vec_id long, cell long, angle double, norm double"
    queries_df = spark.createDataFrame([(0, 0, 0.1, 1.0)], schema)
    data_df = spark.createDataFrame(
        [(vec_id, vec_id % 2, 0.1, 100.0) for vec_id in range(10)], schema
    )
    cells = QueryCells.summarize(queries_df, data_df, np.eye(2), k=3, tile_rows=100)
    assert cells.needing(pa.array([[99, 9], [0, 100], [50, 0], [0, 2000]]))[
        "groups"
    ].to_pylist() == [[0], [], [], [0]]


def test_job_matches_reference_sql(spark, tables):
    assert_rows_equal(
        jobs.nearest_embeddings(spark, tables("sf0.1")),
        run_reference_sql(tables("sf0.1"), "nearest_embeddings"),
    )


def test_job_excludes_non_finite_vectors(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("embeddings")
    vectors = [[1, -0.0001], [0.5, 1], [np.nan, 1], [np.inf, 1], [None, 1], None]
    embeddings = pa.table(
        {"vec_id": range(6), "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(embeddings, data_dir / "embeddings.parquet")
    assert_rows_equal(
        jobs.nearest_embeddings(spark, str(data_dir)), [(0, 1, 1, 1024 * 512 - 1024)]
    )
