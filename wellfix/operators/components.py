"""Compute the connected components of a graph from its edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.operators.skew import get_hot_key_threshold, salted_join
from wellfix.scratch import reliable_checkpoint

_EDGES_PER_CHUNK = 2_000_000


def _local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its `root`, the lowest-ranked node reachable within a bounded chunk of edges.

    The helper functions are nested so that Spark serializes them to the workers by value.
    """

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            [*chunk["a"].chunks, *chunk["b"].chunks]
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate([chunk["a_rank"], chunk["b_rank"]])
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)
        root = np.arange(len(rank_order))
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            roots_differ = root[a] != root[b]
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def find_roots_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_PER_CHUNK:
                yield find_roots(buffer)
                buffer = []
        if buffer:
            yield find_roots(buffer)

    node_type = edges.schema["a"].dataType.simpleString()
    rank_cols = {
        f"{endpoint}_rank": F.expr(f"xxhash64({seed}, {endpoint})") for endpoint in "ab"
    }
    return edges.withColumns(rank_cols).mapInArrow(
        find_roots_in_chunks, f"node {node_type}, root {node_type}"
    )


def connected_components(edges: DataFrame, _depth: int = 0) -> DataFrame:
    """Return `node` and `component` for every node in the undirected edge list `a`, `b`.

    `component` is an arbitrary node of the component. Each task first contracts its local edges.
    A node with several roots creates edges between them, and that smaller graph is solved recursively.
    Roots are picked by a reseeded hash at each depth, so even a long chain shrinks geometrically. The
    rebalance splits the edges of a high-degree node across tasks. Once the remaining edges fit within
    both the hot key threshold and one chunk, a single task finishes them.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    roots = reliable_checkpoint(
        _local_roots(
            symmetric_edges.hint("rebalance", "a").sortWithinPartitions("a"), _depth
        )
    )

    component = F.expr(
        f"min_by(root, struct(xxhash64({_depth}, root), root)) AS component"
    )
    labels = reliable_checkpoint(
        roots.groupBy("node").agg(
            component, F.expr("min(root) != max(root) AS is_split")
        )
    )
    split_nodes = labels.filter("is_split")
    labels = labels.drop("is_split")
    if split_nodes.isEmpty():
        return labels
    root_edges = (
        roots.join(split_nodes, "node")
        .filter("root != component")
        .selectExpr("root AS a", "component AS b")
    )
    root_edges = reliable_checkpoint(root_edges.distinct())
    if root_edges.count() <= min(
        get_hot_key_threshold(edges.sparkSession), _EDGES_PER_CHUNK
    ):
        merged = reliable_checkpoint(_local_roots(root_edges.coalesce(1), _depth + 1))
    else:
        merged = connected_components(root_edges, _depth + 1)
    relabelled = salted_join(
        labels, merged.toDF("component", "merged"), ["component"], "left"
    )
    return reliable_checkpoint(
        relabelled.selectExpr("node", "coalesce(merged, component) AS component")
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of the node in `node_col`. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    joined = salted_join(df, components, [node_col], "left")
    return reliable_checkpoint(
        joined.withColumn("component", F.coalesce("component", node_col))
    )


def with_component_aggregates(members: DataFrame, *aggregates: str) -> DataFrame:
    """Add per-`component` SQL aggregates to each row. The join is salted, as one component may hold most rows."""
    aggregated = members.groupBy("component").agg(*map(F.expr, aggregates))
    return salted_join(members, aggregated, ["component"])
