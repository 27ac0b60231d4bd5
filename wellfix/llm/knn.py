"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

A query's ranking depends only on its direction, so pivots are unit vectors and the triangle
inequality is applied to angles. Every vector is assigned to the cell of its nearest pivot. A few
rows from each data cell give a lower bound on the k-th best score of every query in a cell, and a
data row is replicated only to the cell groups where it could reach that bound. Pivots and bounds
affect performance only, never the result.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.llm.arrays import to_lists
from wellfix.llm.frames import interim_storage, stored, with_arrow_columns
from wellfix.operators.skew import HotKeys, top_n_per_key

_BOUND_TOLERANCE = 1e-6
_SAMPLE_PER_PIVOT = 16
_KMEANS_ITERATIONS = 5
_SCORES_PER_STEP = 1 << 21
_DUPLICATE_THRESHOLD = 1000
_TILE_KEY = ["group", "query_slice", "data_slice"]


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    max_pivots: int = 256,
    tile_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's top `k` data rows by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have an integer `vec_id` and an integer array `vector`. Ties are broken by the smaller id,
    and a query never matches a row with its own id. Rows with a null id, vector or component are ignored.
    Shorter vectors are zero-padded. Queries are deduplicated, while duplicate data rows remain separate
    candidates. A score that overflows 64 bits raises an error.

    Pivots are fitted on at most 16 times `max_pivots` rows. A task holds about `tile_values`
    components from each input, so an oversized cell is split into slices.
    """
    if min(k, max_pivots, tile_values) < 1:
        raise ValueError("k, max_pivots and tile_values must be at least 1.")
    spark, queries, data = (
        data.sparkSession,
        _filter_valid_vectors(queries).distinct(),
        _filter_valid_vectors(data),
    )
    shape_aggs = F.count("*"), F.max(F.size("vector"))
    (query_count, query_width), (data_count, width) = (
        queries.agg(*shape_aggs).first(),
        data.agg(*shape_aggs).first(),
    )
    if not query_count or not data_count:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    width = max(width, query_width, 1)
    pivots = _fit_pivots(data, min(max_pivots, math.isqrt(data_count)), width)
    tile_rows = max(tile_values // width, 1)
    data = prune_duplicate_vectors(data, k, min(tile_rows, _DUPLICATE_THRESHOLD))

    with interim_storage(spark) as materialize:
        assign_cells = partial(_assign_cells, pivots)
        queries, data = (
            materialize(
                with_arrow_columns(
                    df, assign_cells, "cell long, angle double, norm double", "vector"
                )
            )
            for df in (queries, data)
        )
        cells = QueryCells.summarize(queries, data, pivots, k, tile_rows)
        group_by_cell = dict(zip(cells.numbers.tolist(), cells.groups.tolist()))
        queries = queries.withColumn("group", _map_lookup(group_by_cell, "cell"))
        data = with_arrow_columns(data, cells.needing, "groups array<long>", "vector")
        data = data.select("vec_id", "vector", F.explode("groups").alias("group"))

        query_slices, data_slices = (
            _slice_counts(df, tile_rows) for df in (queries, data)
        )
        queries = _replicate_to_tiles(
            queries,
            own=("query_slice", query_slices),
            other=("data_slice", data_slices),
        )
        data = _replicate_to_tiles(
            data, own=("data_slice", data_slices), other=("query_slice", query_slices)
        )

        def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
            return _tile_top_k(tile_queries, tile_data, k, width)

        tiles = (
            queries.withColumn("variant", F.xxhash64("vector"))
            .groupBy(*_TILE_KEY)
            .cogroup(data.groupBy(*_TILE_KEY))
        )
        candidates = tiles.applyInArrow(
            search_tile, "query_id long, variant long, vec_id long, score long"
        )
        neighbours = top_n_per_key(
            candidates, ["query_id", "variant"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return stored(neighbours.select("query_id", "rank", "vec_id", "score"))


def prune_duplicate_vectors(data: DataFrame, k: int, many: int) -> DataFrame:
    """For vectors with more than about `many` duplicates, drop the rows that cannot be in any query's top `k`.

    Identical vectors tie for every query, and ties are broken by the smaller id. It is therefore enough
    to keep their `k + 1` smallest ids, since one may be the query's own, and at most `k` rows per id.
    """
    hot_keys = HotKeys.find(data, ["vector"], many)
    if not hot_keys:
        return data
    id_counts = data.filter(hot_keys.is_hot()).groupBy("vec_id", "vector").count()
    smallest_ids = top_n_per_key(id_counts, ["vector"], ["vec_id"], k + 1, "rank")
    retained_rows = smallest_ids.selectExpr(
        "vec_id", f"explode(array_repeat(vector, int(least(count, {k:d})))) AS vector"
    )
    return data.filter(~hot_keys.is_hot()).unionByName(retained_rows)


@dataclass(frozen=True)
class QueryCells:
    """The cells containing queries: their ids, pivots, angular radii, score lower bounds (unit query) and groups."""

    numbers: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray
    sure_scores: np.ndarray
    groups: np.ndarray

    @classmethod
    def summarize(
        cls,
        queries: DataFrame,
        data: DataFrame,
        pivots: np.ndarray,
        k: int,
        tile_rows: int,
    ) -> "QueryCells":
        """Compute bounds from one row per query cell and `k + 1` per data cell, since one may be the query's own."""
        # All rows tie for a zero query vector, so none can be pruned.
        radius = F.max(F.when(F.col("norm") > 0, F.col("angle")).otherwise(math.pi))
        cell_ids, sizes, radii = map(
            np.array,
            zip(*sorted(queries.groupBy("cell").agg(F.count("*"), radius).collect())),
        )
        top_per_cell = top_n_per_key(
            data.drop("vector"),
            ["cell"],
            [F.expr("-norm * cos(angle)"), "vec_id"],
            k + 1,
            "rank",
        )
        candidates = {
            row.vec_id: (row.cell, row.angle, row.norm)
            for row in top_per_cell.collect()
        }
        data_cells, angles, norms = map(np.array, zip(*candidates.values()))

        max_angles = (
            radii[:, None]
            + _pairwise_angles(pivots[cell_ids], pivots)[:, data_cells]
            + angles
            + _BOUND_TOLERANCE
        )
        min_scores = np.sort(
            norms * (np.cos(np.minimum(max_angles, math.pi)) - _BOUND_TOLERANCE), axis=1
        )
        lower_bounds = (
            min_scores[:, -k - 1]
            if len(candidates) > k
            else np.full(len(cell_ids), -np.inf)
        )
        # Smaller groups have tighter bounds, but when pruning is ineffective the data is replicated to every group.
        groups = _group_neighbouring_cells(
            pivots[cell_ids], sizes, min(tile_rows, 8 * math.sqrt(sizes.sum()))
        )
        return cls(cell_ids, pivots[cell_ids], radii, lower_bounds, groups)

    def needing(self, vectors: pa.Array) -> dict:
        """Return, for each data vector, the `groups` in which it could be in some query's top k."""
        directions, norms = _normalize_vectors(
            _to_matrix(vectors, self.pivots.shape[1])
        )
        min_angles = np.maximum(
            _pairwise_angles(directions, self.pivots) - self.radii - _BOUND_TOLERANCE, 0
        )
        rows, cells = np.nonzero(
            norms[:, None] * (np.cos(min_angles) + _BOUND_TOLERANCE) >= self.sure_scores
        )
        is_candidate = np.zeros((len(vectors), self.groups.max() + 1), bool)
        is_candidate[rows, self.groups[cells]] = True
        rows, groups = np.nonzero(is_candidate)
        return {"groups": to_lists(rows, pa.array(groups), len(vectors))}


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, value -> value IS NOT NULL)"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _normalize_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms. A zero vector is assigned the direction of the first axis."""
    norms = np.linalg.norm(matrix, axis=1)
    directions = matrix / np.where(norms > 0, norms, 1)[:, None]
    directions[norms == 0, 0] = 1
    return directions, norms


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(left @ right.T, -1, 1))


def _fit_pivots(data: DataFrame, num_pivots: int, width: int) -> np.ndarray:
    """Fit pivots with a few iterations of spherical k-means on a deterministic sample."""
    sample = (
        data.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(num_pivots * _SAMPLE_PER_PIVOT)
        .toArrow()
    )
    directions, _ = _normalize_vectors(_to_matrix(sample["vector"], width))
    pivots = directions[:num_pivots].copy()
    for _ in range(_KMEANS_ITERATIONS):
        np.add.at(pivots, (directions @ pivots.T).argmax(axis=1), directions)
        pivots, _ = _normalize_vectors(pivots)
    return pivots


def _assign_cells(pivots: np.ndarray, vectors: pa.Array) -> dict:
    directions, norms = _normalize_vectors(_to_matrix(vectors, pivots.shape[1]))
    angles = _pairwise_angles(directions, pivots)
    return {"cell": angles.argmin(axis=1), "angle": angles.min(axis=1), "norm": norms}


def _group_neighbouring_cells(
    pivots: np.ndarray, sizes: np.ndarray, group_size: float
) -> np.ndarray:
    """Greedily group the largest unassigned cell with its nearest unassigned neighbours until none remain."""
    groups = np.full(len(pivots), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest = unassigned[
            np.argsort(
                -pivots[unassigned] @ pivots[unassigned[sizes[unassigned].argmax()]]
            )
        ]
        groups[
            nearest[: np.searchsorted(np.cumsum(sizes[nearest]), group_size) + 1]
        ] = (groups.max() + 1)
    return groups


def _map_lookup(mapping: dict[int, int], key_column: str) -> Column:
    return F.map_from_arrays(
        *(
            F.lit(list(items)).cast("array<long>")
            for items in (mapping, mapping.values())
        )
    )[F.col(key_column)]


def _slice_counts(df: DataFrame, tile_rows: int) -> Column:
    group_sizes = df.groupBy("group").count().collect()
    return _map_lookup(
        {group: -(-size // tile_rows) for group, size in group_sizes}, "group"
    )


def _replicate_to_tiles(
    df: DataFrame, own: tuple[str, Column], other: tuple[str, Column]
) -> DataFrame:
    """Hash each row to one slice on its own side of the join, and replicate it to every slice on the other side."""
    own_slice = F.pmod(F.xxhash64("vec_id", "vector"), own[1]).alias(own[0])
    other_slices = F.explode(F.sequence(F.lit(0), other[1] - 1)).alias(other[0])
    return df.select("vec_id", "vector", "group", own_slice, other_slices)


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    products = queries @ data.T
    return products.astype(np.int64) if products.dtype == object else products


def _tile_top_k(queries: pa.Table, data: pa.Table, k: int, width: int) -> pa.Table:
    """Return the top `k` data rows for each query within a single tile."""
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("vec_id")
        query_ids, variants, data_ids = map(
            np.asarray, (queries["vec_id"], queries["variant"], data["vec_id"])
        )
        query_matrix, data_matrix = (
            _to_matrix(table["vector"], width) for table in (queries, data)
        )
        # float64 is exact as long as no sum can exceed 2 ** 53; otherwise fall back to Python integers.
        score_bound = (
            np.linalg.norm(query_matrix, axis=1).max()
            * np.linalg.norm(data_matrix, axis=1).max()
        )
        query_matrix, data_matrix = (
            matrix.astype(np.float64 if score_bound < 2**52 else object)
            for matrix in (query_matrix, data_matrix)
        )
        batch_size = max(_SCORES_PER_STEP // len(data_matrix), 1)
        tile_k = min(k, len(data_matrix))
        sentinel = np.iinfo(np.int64).min
        for start in range(0, len(query_matrix), batch_size):
            scores = _inner_products(
                query_matrix[start : start + batch_size], data_matrix
            )
            is_self_match = query_ids[start : start + batch_size, None] == data_ids
            scores[is_self_match] = sentinel
            row, column = np.nonzero(
                (scores >= np.partition(scores, -tile_k)[:, [-tile_k]]) & ~is_self_match
            )
            column = column[np.lexsort([-scores[row, column], row])]
            is_top_k = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, column = row[is_top_k], column[is_top_k]
            top_scores = scores[row, column].astype(np.int64)
            results.append(
                np.stack(
                    [
                        query_ids[start + row],
                        variants[start + row],
                        data_ids[column],
                        top_scores,
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)),
        names=["query_id", "variant", "vec_id", "score"],
    )
