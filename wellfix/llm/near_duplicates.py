"""Cluster near-duplicate documents by the similarity of their TF-IDF weighted word shingles.

A shingle's weight is its count in the text times `1 + log(N / df) / log(N)`, where `df` of the
corpus's `N` distinct texts contain it. Scaling the logarithm keeps that factor between 1 and 2.
Otherwise, a large group of near duplicates would drive its shared shingles' weights toward zero
and go undetected.

Signatures use improved consistent weighted sampling (Ioffe, 2010). Texts that share an LSH band are
joined by an edge if their exact weighted Jaccard similarity meets the threshold, and each connected
component is a cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wellfix.llm import tally
from wellfix.llm.arrays import (
    distinct_counts,
    from_binary,
    lookup_indices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    splitmix64,
    to_binary,
)
from wellfix.llm.frames import (
    BATCH_BYTES,
    Store,
    content_hash,
    interim_storage,
    map_partitions,
    choose_partition_count,
    stored,
    unwrap_rows,
    with_arrow_columns,
    wrap_rows,
)
from wellfix.llm.words import NON_SPACE, TokenizedTexts
from wellfix.operators.components import connected_components, with_component_aggregates
from wellfix.operators.shaping import union_all
from wellfix.operators.skew import (
    HotKeys,
    salted_join,
    salted_block_join,
    top_n_per_key,
)
from wellfix.scratch import reliable_checkpoint

_FLOAT_TOLERANCE = 1e-9
_SEEN_TEXTS_CACHE_SIZE = 200_000
_SHINGLES_PER_STEP = 256
# Shingles use more disk than the texts, so they are counted in passes that each release their shuffle files.
_COUNTING_PASSES = 2
_VECTOR_SCHEMA = """node binary, weight double, rarity double, shingles binary, weights binary,
    buckets array<long>, rarest array<struct<shingle long, max_partner double>>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    LSH misses a pair with similarity `s` with probability `(1 - s ** band_size) ** bands`.
    With the defaults, that is 1 in 20,000 at the threshold and 1 in five billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must be over 0 and at most 1, and the sizes at least 1."
            )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, with its cluster's minimum id as `class_id` and row count as `class_size`.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle forms a
    single shingle. A text with no words matches only its exact duplicates, and null is treated as empty.
    Duplicate rows are each returned and counted. `class_id` is null only if all ids in the cluster are null.
    """
    members, clusters = _assign_clusters(docs, config)
    return salted_join(members, clusters, ["node"]).select(
        "doc_id", "class_id", "class_size"
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row per cluster from `cluster_near_duplicates`: the one with the minimum `doc_id`.

    Ties on that id are broken by row content, so the result is deterministic. Duplicate rows are
    combined map-side before the shuffle.
    """
    _, clusters = _assign_clusters(docs, config)
    join_keys = ["node", "id_hash"]
    representatives = clusters.filter("is_kept").select(
        "node", F.xxhash64("class_id").alias("id_hash")
    )
    rows = wrap_rows(docs, _text_node_id(), F.xxhash64("doc_id").alias("id_hash"))
    deduplicated = rows.groupBy(*join_keys).agg(
        F.min_by("row", content_hash()).alias("row")
    )
    return unwrap_rows(deduplicated.join(representatives, join_keys, "semi"))


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, num_hashes: int, seed: int = 0
) -> np.ndarray:
    """Return a signature of `num_hashes` hashes. Each one's collision probability is the weighted Jaccard similarity."""
    salts = splitmix64(
        np.arange(1, 5 * num_hashes + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ).astype(np.uint32)
    salts, hash_indices = salts.reshape(5, num_hashes, 1) | 1, np.arange(num_hashes)
    min_log_a = np.full(num_hashes, np.inf, np.float32)
    signature = np.zeros(num_hashes, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_STEP):
        chunk = slice(start, start + _SHINGLES_PER_STEP)
        uniforms = [
            _hash_to_uniform(shingles[chunk].astype(np.uint32), salt) for salt in salts
        ]
        # Notation follows Ioffe (2010): r and c are Gamma(2, 1), beta is uniform, and log_a is the log of a.
        r = -np.log(uniforms[0] * uniforms[1])
        c = -np.log(uniforms[2] * uniforms[3])
        beta = uniforms[4]
        t = np.floor(np.log(weights[chunk]) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = log_a.argmin(axis=1)
        chunk_hashes = shingles[chunk][min_indices] + t[
            hash_indices, min_indices
        ].astype(np.int64).view(np.uint64)
        signature = np.where(
            log_a[hash_indices, min_indices] < min_log_a, chunk_hashes, signature
        )
        min_log_a = np.minimum(log_a[hash_indices, min_indices], min_log_a)
    return signature


def _hash_to_uniform(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Map each salt and hash deterministically to a number in the open interval (0, 1)."""
    bits = hashes * salts
    bits ^= bits >> 16
    bits *= np.uint32(0x85EBCA6B)
    bits >>= 8
    bits |= 1
    return bits.view(np.int32).astype(np.float32) * np.float32(2**-24)


def _text_node_id() -> Column:
    """Return the graph node id of a distinct text: its MD5 digest."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("node")


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames, mapping each row to its text's `node` and each node to its cluster."""
    members = stored(
        docs.select("doc_id", _text_node_id(), F.octet_length("text").alias("size"))
    )
    aggregates = map(
        F.expr, ["min(doc_id) AS doc_id", "count(*) AS copies", "max(size) AS size"]
    )
    texts = members.groupBy("node").agg(*aggregates)
    num_texts, total_bytes = texts.agg(F.count("*"), F.sum("size")).first()
    with interim_storage(docs.sparkSession) as store:
        edges = _find_duplicate_edges(
            store(_build_vectors(docs, num_texts, total_bytes, config, store)),
            config.threshold,
        )
    components = texts.join(connected_components(edges), "node", "left")
    components = reliable_checkpoint(
        components.withColumn("component", F.coalesce("component", "node"))
    )
    representative = "min(struct(doc_id IS NULL, doc_id, node)) AS keeper"
    clusters = with_component_aggregates(
        components, representative, "sum(copies) AS class_size"
    )
    is_kept = "node = keeper.node AS is_kept"
    return members, clusters.selectExpr(
        "node", "keeper.doc_id AS class_id", "class_size", is_kept
    )


def _hash_distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each text as 32-bit word hashes, skipping duplicates of texts this task emitted recently."""
    seen = set()
    for batch in batches:
        if len(seen) > _SEEN_TEXTS_CACHE_SIZE:
            seen.clear()
        unseen_rows = {
            node: row
            for row, node in enumerate(batch["node"].to_pylist())
            if node not in seen
        }
        seen.update(unseen_rows)
        if unseen_rows:
            batch = batch.take(list(unseen_rows.values()))
            tokens = TokenizedTexts(batch["text"], NON_SPACE)
            hashes = tokens.hashes().astype(np.uint32)
            yield pa.record_batch(
                {"node": batch["node"], "words": to_binary(hashes, tokens.offsets)}
            )


def _count_shingles(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, their term frequencies, and the per-text offsets."""
    words, offsets = from_binary(block["words"], np.uint32)
    # Pad the end of every text so that texts shorter than `width` still produce a shingle.
    padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[shift : shift + len(hashes)]
    hashes = splitmix64(hashes)

    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = lengths_to_offsets(lengths + width - 1)
    hashes = np.concatenate(
        [
            np.sort(hashes[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        ]
    )
    offsets = lengths_to_offsets(counts)
    runs = run_offsets(hashes, offsets_to_segment_ids(offsets))
    return hashes[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)


def _prefix_filter_shingles(
    shingles: np.ndarray, weights: np.ndarray, doc_freqs: np.ndarray, threshold: float
) -> list[tuple]:
    """Return a text's prefix shingles, each with an upper bound on the total weight of a matching text.

    A prefix shingle is one that could be the rarest shingle shared with a near duplicate. The overlap is then
    limited to that shingle and the more frequent ones, as in the prefix filter of Xiao et al. (2008).
    """
    order = np.argsort(doc_freqs, kind="stable")
    suffix_weights = np.cumsum(weights[order][::-1], dtype=float)[::-1]
    in_prefix = (suffix_weights >= threshold * suffix_weights[0]) & (
        doc_freqs[order] > 1
    )
    max_partner_weights = (
        suffix_weights[in_prefix] * (1 + threshold) / threshold - suffix_weights[0]
    )
    return list(
        zip(
            shingles[order][in_prefix].view(np.int64).tolist(),
            max_partner_weights.tolist(),
        )
    )


def _document_frequencies(
    blocks: GroupedData, num_shards: int, width: int, pass_index: int
) -> DataFrame:
    """Look up the document frequencies of each block's shingles, for the shards assigned to this pass."""

    def count_block_shingles(block: pa.Table) -> pa.Table:
        keys, counts = distinct_counts(_count_shingles(block, width)[0])
        packets = (
            tally.Packets(keys, num_shards)
            .with_counts(counts)
            .asked_by(block["block"][0].as_py())
            .table()
        )
        return packets.filter(
            packets["shard"].to_numpy() % _COUNTING_PASSES == pass_index
        )

    packets = blocks.applyInArrow(
        count_block_shingles, f"{tally.KEY_COLUMNS}, {tally.COUNT_COLUMNS}, block long"
    )
    return tally.lookup_totals(packets)


def _build_vectors(
    docs: DataFrame,
    num_texts: int,
    total_bytes: int | None,
    config: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Compute TF-IDF vectors and LSH buckets for the distinct texts that could have a near duplicate.

    A text's similarity to any other is bounded by the fraction of its weight in shingles that also occur
    elsewhere. Only those shared shingles are kept, since the rest contribute only to its total weight.
    """
    num_blocks = choose_partition_count(docs.sparkSession, total_bytes, BATCH_BYTES)
    num_hashes = config.bands * config.band_size

    def vectorize_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        shingles, counts, offsets = _count_shingles(block, config.shingle_words)
        totals = tally.unpack_totals(lookup_results)
        shared_indices = lookup_indices(
            distinct_counts(shingles)[0][totals > 1], shingles
        )
        doc_freqs = np.append(totals[totals > 1], 1)
        idf = 2 - np.log(doc_freqs) / math.log(max(num_texts, 2))
        weights = (counts * idf[shared_indices]).astype(np.float32)
        is_shared = shared_indices >= 0
        text_ids = offsets_to_segment_ids(offsets)
        total_weight, shared_weight, num_shingles = (
            np.bincount(text_ids, values, len(block)).astype(float)
            for values in (weights, weights * is_shared, counts)
        )
        is_candidate = (total_weight > 0) & (
            shared_weight >= (config.threshold - _FLOAT_TOLERANCE) * total_weight
        )

        candidates = np.flatnonzero(is_candidate)
        signatures = np.empty((len(candidates), num_hashes), np.uint64)
        prefixes = []
        for row, span in enumerate(
            map(slice, offsets[candidates], offsets[candidates + 1])
        ):
            signatures[row] = weighted_minhash(
                shingles[span], weights[span], num_hashes, config.seed
            )
            prefixes.append(
                _prefix_filter_shingles(
                    shingles[span],
                    weights[span],
                    doc_freqs[shared_indices[span]],
                    config.threshold - _FLOAT_TOLERANCE,
                )
            )
        positional_hashes = splitmix64(
            signatures + splitmix64(np.arange(num_hashes, dtype=np.uint64))
        )
        buckets = (
            positional_hashes.reshape(-1, config.band_size).sum(axis=1).view(np.int64)
        )
        output_indices = np.flatnonzero(is_shared & is_candidate[text_ids])
        output_offsets = run_offsets(text_ids[output_indices])
        return pa.table(
            {
                "node": block["node"].take(candidates),
                "weight": total_weight[candidates],
                "rarity": total_weight[candidates] / num_shingles[candidates],
                "shingles": to_binary(shingles[output_indices], output_offsets),
                "weights": to_binary(weights[output_indices], output_offsets),
                "buckets": pa.array(
                    list(buckets.reshape(-1, config.bands)), pa.list_(pa.int64())
                ),
                "rarest": pa.array(
                    prefixes,
                    pa.list_(
                        pa.struct({"shingle": pa.int64(), "max_partner": pa.float64()})
                    ),
                ),
            }
        )

    hashed_texts = map_partitions(
        docs.select(_text_node_id(), "text"),
        _hash_distinct_texts,
        "node binary, words binary",
    )
    hashed_texts = hashed_texts.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(num_blocks))
    )
    blocks = (
        hashed_texts.repartition("block")
        .dropDuplicates(["block", "node"])
        .groupBy("block")
    )
    *earlier_passes, last_pass = (
        _document_frequencies(blocks, num_blocks, config.shingle_words, i)
        for i in range(_COUNTING_PASSES)
    )
    lookup_results = union_all([*map(store, earlier_passes), last_pass])
    return blocks.cogroup(lookup_results.groupBy("block")).applyInArrow(
        vectorize_block, _VECTOR_SCHEMA
    )


def _find_duplicate_edges(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return verified edges `a`, `b` that connect everything an all-pairs comparison within each bucket would.

    Each text is first compared only with its buckets' leaders (the texts with the lowest mean IDF), and joins
    the provisional cluster (`circle`) of a leader it matches. This connects large groups of near duplicates
    in linear time. Only buckets that span several provisional clusters need further comparisons.
    """
    bucket_entries = vectors.selectExpr("node", "rarity", "explode(buckets) AS bucket")
    hot_buckets = HotKeys.find(bucket_entries, ["bucket"])
    leaders = bucket_entries.groupBy("bucket").agg(
        F.expr("min(struct(rarity, node)) AS leader")
    )
    with_leaders = salted_join(
        bucket_entries, leaders, ["bucket"], hot=hot_buckets
    ).filter("node != leader.node")
    leader_pairs = reliable_checkpoint(
        with_leaders.selectExpr(
            "node AS a", "leader.node AS b", "leader.rarity"
        ).distinct()
    )
    leader_edges = reliable_checkpoint(_verify_pairs(leader_pairs, vectors, threshold))

    provisional_clusters = leader_edges.groupBy(F.col("a").alias("node")).agg(
        F.expr("min(struct(rarity, b)).b AS circle")
    )
    bucket_entries = vectors.join(provisional_clusters, "node", "left").selectExpr(
        "node", "coalesce(circle, node) AS circle", "explode(buckets) AS bucket"
    )
    mixed_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.expr("min(circle) != max(circle) AS is_mixed"))
        .filter("is_mixed")
    )
    unresolved_nodes = (
        salted_join(bucket_entries, mixed_buckets, ["bucket"], "semi", hot_buckets)
        .select("node", "circle")
        .distinct()
    )
    candidate_pairs = _cross_cluster_candidates(vectors.join(unresolved_nodes, "node"))
    return leader_edges.select("a", "b").union(
        reliable_checkpoint(_verify_pairs(candidate_pairs, vectors, threshold))
    )


def _cross_cluster_candidates(vectors: DataFrame) -> DataFrame:
    """Return pairs from different provisional clusters that share a prefix shingle and satisfy the weight bounds.

    Texts are pruned against each shingle's weight bounds before pairing, so outliers near a large
    cluster are paired only with the members that share one of their edits.
    """
    postings = reliable_checkpoint(
        vectors.selectExpr("node", "circle", "weight", "inline(rarest)")
    )
    cluster_stats = postings.groupBy("shingle", "circle").agg(
        F.expr("count(*) AS members"),
        F.expr("min(weight) AS lightest"),
        F.expr("max(max_partner) AS reach"),
    )
    top_upper_bounds = top_n_per_key(
        cluster_stats, ["shingle"], [F.desc("reach"), "circle"], 2, "rank"
    )
    largest_cluster = "max_by(circle, struct(members, circle))"
    other_clusters = f"filter(collect_list(if(rank > 0, struct(circle, reach), NULL)), it -> it.circle != {largest_cluster})"
    shingle_bounds = cluster_stats.unionByName(
        top_upper_bounds, allowMissingColumns=True
    ).groupBy("shingle")
    shingle_bounds = shingle_bounds.agg(
        F.expr(f"{largest_cluster} AS main_circle"),
        F.expr(f"array_max({other_clusters}.reach) AS outside_reach"),
        F.expr("min(lightest) AS lightest"),
    )
    candidates = salted_join(postings, shingle_bounds, ["shingle"]).filter(
        "max_partner >= lightest"
    )
    candidates = candidates.selectExpr(
        "shingle",
        "main_circle",
        "circle != main_circle AS is_outsider",
        "weight <= outside_reach AS is_in_reach",
        "struct(node, circle, weight, max_partner) AS a",
    )
    candidates = reliable_checkpoint(candidates.filter("is_outsider OR is_in_reach"))
    other_cluster_candidates = candidates.filter("is_outsider").selectExpr(
        "shingle", "a AS b"
    )
    pairs = (
        salted_block_join(
            candidates.filter("is_in_reach"), other_cluster_candidates, ["shingle"]
        )
        .filter("a.circle = main_circle OR a.circle < b.circle")
        .filter("a.weight <= b.max_partner AND b.weight <= a.max_partner")
    )
    return reliable_checkpoint(
        pairs.selectExpr("a.node AS a", "b.node AS b").distinct()
    )


def _weighted_intersections(*columns: pa.Array) -> dict:
    """Compute each pair's weighted intersection: the sum of the minimum weights of its common shingles."""
    overlaps = []
    for a, a_weights, b, b_weights in zip(*(column.to_pylist() for column in columns)):
        a = np.frombuffer(a, np.uint64)
        b = np.frombuffer(b, np.uint64)
        b_indices = np.searchsorted(b[:-1], a)
        min_weights = np.minimum(
            np.frombuffer(a_weights, np.float32),
            np.frombuffer(b_weights, np.float32)[b_indices],
        )
        overlaps.append(min_weights[b[b_indices] == a].sum(dtype=np.float64))
    return {"overlap": overlaps}


def _verify_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Keep the node pairs `a`, `b` whose weighted Jaccard similarity meets the threshold."""

    def alias_vectors(side: str) -> DataFrame:
        prefixed_columns = [
            F.col(name).alias(f"{side}_{name}")
            for name in ("weight", "shingles", "weights")
        ]
        return vectors.select(F.col("node").alias(side), *prefixed_columns)

    joined = pairs
    for side in "ba":
        joined = salted_join(
            joined, alias_vectors(side), [side], hot=HotKeys.find(pairs, [side])
        )
    with_overlap = with_arrow_columns(
        joined,
        _weighted_intersections,
        "overlap double",
        "a_shingles",
        "a_weights",
        "b_shingles",
        "b_weights",
    )
    is_similar = F.col("overlap") >= (threshold - _FLOAT_TOLERANCE) * F.expr(
        "a_weight + b_weight - overlap"
    )
    return with_overlap.filter(is_similar).select(*pairs.columns)
