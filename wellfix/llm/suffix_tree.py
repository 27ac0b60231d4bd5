"""Score texts with a probabilistic suffix tree, following Ron, Singer and Tishby, "The power of amnesia" (1996).

A token is a word delimited by ASCII whitespace with A to Z lowercased, or the end-of-text marker appended
to every text. Null texts are treated as empty. Tokens and contexts are identified by 64-bit hashes.

A context is a sequence of preceding tokens, and its parent is that sequence without its oldest token. The
tree retains frequent contexts whose next-token distribution diverges from their parent's. It grows with
the corpus, so it is split into a trunk and branches. The split point never affects a score.

- The trunk holds the few contexts that are too frequent for a single task. It is broadcast, while its
  next-token counts, which include the whole vocabulary, stay in a sharded table.
- A branch is a context just outside the trunk plus all its descendants. Each token is shuffled with its
  preceding tokens to its branch's shard, which counts, prunes and scores that branch independently.

Branches are pruned lazily, so scoring a corpus with its own tree shuffles the tokens only once for
both training and scoring.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.llm import tally
from wellfix.llm.arrays import (
    distinct_counts,
    expand_ranges,
    from_binary,
    lookup_indices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    to_binary,
)
from wellfix.llm.frames import (
    BATCH_BYTES,
    interim_storage,
    map_partitions,
    choose_partition_count,
    stored,
)
from wellfix.llm.token_windows import (
    ABSENT,
    CODE_COLUMNS,
    END,
    RARE_CODE,
    Codebook,
    Tokens,
    Windows,
    pack_codes,
    pack_token_ids,
    extract_windows,
)

Batches = Iterator[pa.RecordBatch]
Path = Iterable[tuple[np.ndarray, np.ndarray]]

_ROOT = 0
_PACKETS_PER_SHARD = 64
_WINDOWS_PER_ROW = 1 << 12
# Maximum number of passes used to process the shards. Each pass frees its shuffle data before the next starts.
_TRAINING_TURNS, _SCORING_TURNS = 3, 6
_NEXT_TOKEN_SCHEMA = f"{tally.KEY_COLUMNS}, {tally.COUNT_COLUMNS}, nodes binary"
_COUNTED = ["n_known", "depth"]
_LOGS = ["base_score", "score"]
_SUM_COLUMNS = [*_COUNTED, *_LOGS]
_SUM_PACKET_SCHEMA = """block long, node long, contexts double, small_gap binary, large_gap binary, small_n_known binary,
    large_n_known binary, small_depth binary, large_depth binary, base_score binary, score binary"""
_SUM_ROW_SCHEMA = ", ".join(
    [
        "block long, text long, node long, contexts double",
        *(f"{name} double" for name in _SUM_COLUMNS),
    ]
)


@dataclass(frozen=True)
class TreeSettings:
    """Pruning thresholds and smoothing parameters.

    A context needs `min_count` occurrences regardless of corpus size and, if set, a `min_share` of all
    tokens. Its divergence from its parent, in nats per token, is a leave-one-out estimate, so that
    sampling noise does not pass `min_divergence`. Smoothing subtracts `discount` from each count and
    reassigns that mass to the parent's distribution, which also acts as a prior of `strength` pseudo-counts.
    """

    max_depth: int = 4
    min_share: float = 0.0
    min_count: int = 10
    min_divergence: float = 0.02
    discount: float = 0.8
    strength: float = 50.0

    def __post_init__(self):
        if self.max_depth < 0 or self.min_share < 0:
            raise ValueError("max_depth and min_share must not be negative.")
        if not 0 <= self.discount <= 1 or self.strength <= 0:
            raise ValueError(
                "The discount must be from 0 to 1, and the strength over 0."
            )


@dataclass(frozen=True)
class Contexts:
    """Trunk nodes as parallel arrays, root first: hash, parent, depth, and total and distinct next-token counts."""

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray | None = None
    kinds: np.ndarray | None = None
    is_retained: np.ndarray | None = None

    def descend(self, tokens: Tokens | Windows) -> Path:
        """For each depth from the root, yield the positions of the tokens whose context reaches it, and their nodes."""
        positions = np.arange(len(tokens.hashes))
        nodes = np.full(len(positions), _ROOT)
        yield positions, nodes
        for depth in range(1, self.depths.max() + 1):
            can_extend, contexts = tokens.longer(positions, self.hashes[nodes], depth)
            nodes = lookup_indices(self.hashes, contexts)
            found = np.flatnonzero(nodes > _ROOT)
            positions = positions[can_extend][found]
            nodes = nodes[found]
            yield positions, nodes

    def keys(self, nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the count key of each (context, next token) pair. A token's keys are spread across all shards."""
        return self.hashes[nodes] + tokens

    def retaining(self, retain_mask: np.ndarray) -> "Contexts":
        """Return a copy with the root, the selected nodes and their ancestors marked as retained."""
        retain_mask = retain_mask | (self.depths == 0)
        for depth in range(self.depths.max(), 0, -1):
            retain_mask[self.parents[retain_mask & (self.depths == depth)]] = True
        return replace(self, is_retained=retain_mask)


@dataclass(frozen=True)
class TreeLayout:
    """Tree metadata that is broadcast to every task."""

    settings: TreeSettings
    trunk: Contexts
    codebook: Codebook
    shards: int

    def shards_of(self, tokens: Tokens) -> np.ndarray:
        """Return the shard of each token's branch, or `self.shards` if its context never leaves the trunk."""
        trunk_nodes = _deepest_trunk_nodes(self.trunk.descend(tokens))
        trunk_depths = self.trunk.depths[trunk_nodes]
        shards = np.full(len(trunk_nodes), self.shards, self.shard_type)
        for depth in range(1, self.settings.max_depth + 1):
            positions = np.flatnonzero(trunk_depths == depth - 1)
            can_extend, contexts = tokens.longer(
                positions, self.trunk.hashes[trunk_nodes[positions]], depth
            )
            shards[positions[can_extend]] = contexts % np.uint64(self.shards)
        return shards

    @property
    def shard_type(self) -> np.dtype:
        return np.min_scalar_type(self.shards)

    def walk(self, packets: pa.Table) -> tuple[Windows, Path, np.ndarray]:
        """Decode packets and return their windows, the path through the trunk, and the count keys to look up."""
        windows = Windows(*self.codebook.decode(packets), self.settings.max_depth)
        path = list(self.trunk.descend(windows))
        lookups = [(windows.is_rare, _ROOT), *path[1:]]
        return (
            windows,
            path,
            np.concatenate(
                [self.trunk.keys(nodes, windows.hashes[idx]) for idx, nodes in lookups]
            ),
        )


class _Level(NamedTuple):
    """One tree depth: each token's position (`at`), node and count, and each node's total and distinct token counts."""

    at: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray

    def only(self, selection: slice | np.ndarray) -> "_Level":
        return self._replace(
            at=self.at[selection],
            nodes=self.nodes[selection],
            counts=self.counts[selection],
        )

    def between(self, start: int, end: int) -> "_Level":
        return self.only(slice(*np.searchsorted(self.at, [start, end])))

    def chances(self, parent_probs: np.ndarray, settings: TreeSettings) -> np.ndarray:
        return _smoothed_probabilities(
            self.counts,
            self.totals[self.nodes],
            self.kinds[self.nodes],
            parent_probs,
            settings,
        )

    def chances_left_out(
        self, parent_probs: np.ndarray, settings: TreeSettings
    ) -> np.ndarray:
        n_distinct = self.kinds[self.nodes] - (self.counts == 1)
        return _smoothed_probabilities(
            self.counts - 1,
            (self.totals - 1)[self.nodes],
            n_distinct,
            parent_probs,
            settings,
        )


def _root_probabilities(counts: np.ndarray, total: int, kinds: int) -> np.ndarray:
    """Return add-half smoothed probabilities over the vocabulary plus one unknown token."""
    return (counts + 0.5) / (total + 0.5 * (kinds + 1))


def _smoothed_probabilities(
    counts: np.ndarray,
    totals: np.ndarray,
    kinds: np.ndarray,
    parent_probs: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    backoff_mass = settings.strength + settings.discount * kinds
    return (np.maximum(counts - settings.discount, 0) + backoff_mass * parent_probs) / (
        totals + settings.strength
    )


@dataclass(frozen=True)
class SuffixTree:
    """A language model backed by a corpus's stored `blocks` and its trunk's stored next-token counts (`followers`).

    `needed` is the minimum number of occurrences for a context. Trunk nodes marked as retained are kept
    regardless of the branches. Any other is retained only if a context in one of its branches is.
    """

    layout: TreeLayout
    followers: DataFrame
    blocks: DataFrame
    needed: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        settings: TreeSettings = TreeSettings(),
        held_out: Column | None = None,
    ) -> "SuffixTree":
        """Train on every `text` that is not `held_out`, including duplicates. If there are none, all tokens are unknown."""
        spark = docs.sparkSession
        is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
        doc_id = (
            F.col("doc_id") if "doc_id" in docs.columns else F.lit(None).cast("long")
        )
        docs_df = docs.select(
            doc_id.alias("doc_id"), "text", (~is_held_out).alias("learns")
        )
        train_df = docs.where(~is_held_out)
        size_bytes = docs_df.agg(
            F.expr("sum(16 + coalesce(octet_length(text), 0))")
        ).first()[0]
        shards = choose_partition_count(spark, size_bytes, BATCH_BYTES)
        trunk, n_tokens = _build_trunk(
            train_df.select("text"), settings.max_depth, 1 / shards
        )
        count_shards = choose_partition_count(spark, n_tokens, tally.KEYS_PER_SHARD)
        next_token_df = stored(
            _count_next_tokens(train_df.select("text"), trunk, count_shards)
        )
        totals, n_distinct = _node_sizes(next_token_df, trunk)
        trunk = replace(trunk, totals=totals, kinds=n_distinct)
        diverges = (
            _leave_one_out_gains(next_token_df, trunk, count_shards, settings)
            >= settings.min_divergence * totals
        )
        min_support = max(settings.min_count, settings.min_share * n_tokens, 1)
        layout = TreeLayout(
            settings,
            trunk.retaining((totals >= min_support) & diverges),
            _build_codebook(next_token_df),
            shards,
        )
        return cls(
            layout,
            next_token_df,
            stored(_encode_blocks(docs_df, spark.sparkContext.broadcast(layout))),
            min_support,
        )

    @property
    def train_tokens(self) -> int:
        return int(self.layout.trunk.totals[_ROOT])

    @property
    def n_contexts(self) -> int:
        """The number of retained contexts."""
        branch_sizes = self._branches[1]
        return int(self._settled(branch_sizes).is_retained.sum() + branch_sizes.sum())

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return one row of scores per row of `docs`, even if its `doc_id` is null or duplicated.

        If `docs` is omitted, score the rows passed to `train`, including the held-out ones.

        `score` is the text's log10 probability, with each token predicted from the longest retained
        context that precedes it. `base_score` is the same using only the root. `n_known` is how many of
        the `n_tokens` occurred in training, and `mean_depth` is the mean length of the contexts used.
        """
        spark = self.blocks.sparkSession
        is_self_scoring = docs is None
        layout = (
            self.layout
            if is_self_scoring
            else replace(self.layout, trunk=self._settled(self._branches[1]))
        )
        layout_bc = spark.sparkContext.broadcast(layout)
        score_fn = (
            partial(_prune_and_score_shard, needed=self.needed)
            if is_self_scoring
            else _score_shard
        )
        with interim_storage(spark) as store:
            blocks = self.blocks
            if not is_self_scoring:
                blocks = store(
                    _encode_blocks(
                        docs.selectExpr("doc_id", "text", "false AS learns"), layout_bc
                    )
                )
            part_counts, sums = _part_counts(blocks, layout_bc), []
            n_passes = _choose_pass_count(
                blocks,
                int(part_counts.sum()),
                _TRAINING_TURNS if is_self_scoring else _SCORING_TURNS,
            )
            for pass_idx in range(n_passes):
                pass_parts = _parts_for_pass(part_counts, pass_idx, n_passes)
                routed_df = _route_windows(blocks, layout_bc, pass_parts)
                if not is_self_scoring:
                    branches_df = _replicate_to_parts(
                        self._branches[0].where(F.col("shard") % n_passes == pass_idx),
                        pass_parts,
                    )
                    routed_df = routed_df.unionByName(
                        branches_df, allowMissingColumns=True
                    )
                scored_df = _apply_by_part(
                    routed_df,
                    pass_parts,
                    self.followers,
                    layout_bc,
                    score_fn,
                    _SUM_PACKET_SCHEMA,
                )
                sums.append(
                    store(
                        scored_df.groupBy("block").applyInArrow(
                            _aggregate_by_text, _SUM_ROW_SCHEMA
                        )
                    )
                )
            sums = reduce(DataFrame.union, sums)
            trunk = layout.trunk
            if is_self_scoring:
                trunk = self._settled(
                    _collect_node_sums(sums.select("node", "contexts"), trunk)[0]
                )
            sums = sums.where(
                f"node IN ({', '.join(map(str, np.flatnonzero(trunk.is_retained)))})"
            )
            sums = sums.groupBy("block", "text").agg(
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
            )
            joined_df = blocks.select(
                "block", F.posexplode("docs").alias("text", "doc")
            ).join(sums, ["block", "text"])
            known_expr = "doc.n_known + bigint(n_known) AS n_known"
            base_expr = "doc.base_score + base_score AS base_score"
            depth_expr = "depth / doc.n_tokens AS mean_depth"
            return stored(
                joined_df.selectExpr(
                    "doc.doc_id",
                    "doc.n_tokens",
                    known_expr,
                    base_expr,
                    "score",
                    depth_expr,
                )
            )

    def _settled(self, branch_sizes: np.ndarray) -> Contexts:
        """Return the trunk with its final retention flags, given the retained context count of each node's branches."""
        return self.layout.trunk.retaining(
            self.layout.trunk.is_retained | (branch_sizes > 0)
        )

    @cached_property
    def _branches(self) -> tuple[DataFrame, np.ndarray]:
        """The stored, pruned branches used to score new texts, and their retained context count per trunk node."""
        blocks = self.blocks.where("learns")
        shards = self.layout.shards
        layout_bc = blocks.sparkSession.sparkContext.broadcast(self.layout)
        n_passes = _choose_pass_count(blocks, shards, _TRAINING_TURNS)
        prune_fn = partial(_prune_shard, needed=self.needed)
        schema = f"shard long, {CODE_COLUMNS}, node long, contexts double"
        part_counts = np.append(np.ones(shards, np.int64), 0)
        pruned = []
        for pass_idx in range(n_passes):
            pass_parts = _parts_for_pass(part_counts, pass_idx, n_passes)
            routed_df = _route_windows(blocks, layout_bc, pass_parts).drop("texts")
            pruned.append(
                stored(
                    _apply_by_part(
                        routed_df,
                        pass_parts,
                        self.followers,
                        layout_bc,
                        prune_fn,
                        schema,
                    )
                )
            )
        pruned = reduce(DataFrame.union, pruned)
        branch_sizes = _collect_node_sums(
            pruned.where("node IS NOT NULL").select("node", "contexts"),
            self.layout.trunk,
        )[0]
        return pruned.where("shard IS NOT NULL").drop("node", "contexts"), branch_sizes


def _choose_pass_count(df: DataFrame, n_parts: int, max_passes: int) -> int:
    """Choose how many passes to split the parts into, so that each pass still has two parts per core."""
    return max(
        1,
        min(
            max_passes, n_parts // (2 * df.sparkSession.sparkContext.defaultParallelism)
        ),
    )


def _parts_for_pass(part_counts: np.ndarray, pass_idx: int, turns: int) -> np.ndarray:
    return np.where(np.arange(len(part_counts)) % turns == pass_idx, part_counts, 0)


def _build_codebook(next_token_df: DataFrame) -> Codebook:
    def extract_vocabulary(batches: Batches) -> Batches:
        for batch in batches:
            keys, nodes, counts = _unpack_packets(batch)
            is_word = (nodes == _ROOT) & (keys >= END)
            yield pa.record_batch(
                {"token": keys[is_word].view(np.int64), "count": counts[is_word]}
            )

    vocabulary_df = map_partitions(
        next_token_df, extract_vocabulary, "token long, count long"
    )
    top_tokens = vocabulary_df.orderBy(
        F.col("token") != END, F.desc("count"), "token"
    ).take(RARE_CODE - 1)
    tokens, counts = np.array(
        list(({ABSENT: 0, END: 0} | dict(map(tuple, top_tokens))).items()), np.int64
    ).T.copy()
    return Codebook(tokens.view(np.uint64), counts)


def _encode_blocks(docs_df: DataFrame, layout_bc: Broadcast) -> DataFrame:
    """Encode each batch of texts as one row: its token codes, their `shards`, and each text's ID and length in `docs`.

    `docs` also holds the share of `n_known` and `base_score` that depends only on the codebook's counts, so
    the shards need not return it. A block holds only training texts or only non-training texts (`learns`).
    """

    def encode(batches: Batches) -> Batches:
        layout = layout_bc.value
        counts = layout.codebook.counts
        padding = (0, RARE_CODE + 1 - len(layout.codebook.counts))
        base_scores = np.log10(
            _root_probabilities(
                counts, layout.trunk.totals[_ROOT], layout.trunk.kinds[_ROOT]
            )
        )
        values_by_code = {
            "n_known": np.pad(np.minimum(counts, 1), padding),
            "base_score": np.pad(base_scores, padding),
        }
        splits = (
            batch.filter(np.asarray(batch["learns"]) == is_training)
            for batch in batches
            for is_training in (False, True)
        )
        for batch in filter(len, splits):
            tokens = Tokens.of(batch["text"])
            codes = layout.codebook.codes(tokens.hashes)
            text_offsets = np.append(0, np.flatnonzero(tokens.hashes == END) + 1)
            docs = batch.select(["doc_id"]).append_column(
                "n_tokens", pa.array(np.diff(text_offsets))
            )
            for name, values in values_by_code.items():
                docs = docs.append_column(
                    name,
                    pa.array(np.add.reduceat(values.take(codes), text_offsets[:-1])),
                )
            code_columns = pack_codes(
                codes[:, None], tokens.hashes[codes == RARE_CODE], text_offsets[[0, -1]]
            )
            shards = to_binary(
                layout.shards_of(tokens), np.array([0, len(tokens.hashes)])
            )
            block = {
                "docs": pa.ListArray.from_arrays([0, len(docs)], docs.to_struct_array())
            }
            yield pa.record_batch(
                block | {"learns": batch["learns"][:1], "shards": shards} | code_columns
            )

    id_type = docs_df.schema["doc_id"].dataType.simpleString()
    doc_type = (
        f"struct<doc_id {id_type}, n_tokens long, n_known long, base_score double>"
    )
    blocks = map_partitions(
        docs_df,
        encode,
        f"docs array<{doc_type}>, learns boolean, shards binary, {CODE_COLUMNS}",
    )
    return blocks.withColumn("block", F.xxhash64(F.monotonically_increasing_id()))


def _part_counts(blocks: DataFrame, layout_bc: Broadcast) -> np.ndarray:
    """Return how many parts (tasks) to split each shard into.

    This handles skew: a context that was rare in training may be frequent in the texts being scored.
    """

    def count_shard_tokens(batches: Batches) -> Batches:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            sizes = np.bincount(
                from_binary(block["shards"], layout_bc.value.shard_type)[0]
            )
            shards = np.flatnonzero(sizes)
            if block["learns"][0].as_py():
                # A branch's training data fits in one task, and every part needs all of it.
                sizes[: layout_bc.value.shards] = 0
            yield pa.record_batch({"shard": shards, "size": sizes[shards]})

    sizes_df = map_partitions(
        blocks.select("learns", "shards"), count_shard_tokens, "shard long, size long"
    )
    part_counts = np.zeros(layout_bc.value.shards + 1, np.int64)
    for shard, size in sizes_df.groupBy("shard").sum("size").collect():
        part_counts[shard] = max(1, -(-size // tally.KEYS_PER_SHARD))
    return part_counts


def _route_windows(
    blocks: DataFrame, layout_bc: Broadcast, part_counts: np.ndarray
) -> DataFrame:
    """Split each block's windows into one packet per shard that has parts, and assign it to one of those parts.

    For training blocks, the branch's other parts receive a copy with null `texts`.
    """
    part_offsets = lengths_to_offsets(part_counts)

    def route(batches: Batches) -> Batches:
        layout = layout_bc.value
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            tokens, vocabulary = layout.codebook.decode(block)
            block_id = block["block"][0].as_py()
            shards = from_binary(block["shards"], layout.shard_type)[0]
            positions = np.flatnonzero((part_counts > 0).take(shards))
            text_ends = np.searchsorted(
                positions, np.flatnonzero(tokens == END), "right"
            )
            order = np.argsort(shards[positions], kind="stable")
            positions = positions[order]
            text_ids = offsets_to_segment_ids(np.append(0, text_ends)).astype(np.int32)[
                order
            ]
            offsets = run_offsets(shards[positions])
            shard_ids = shards[positions[offsets[:-1]]].astype(np.int64)
            is_training = block["learns"][0].as_py()
            packets = pa.record_batch(
                {
                    "part": (
                        target_parts := part_offsets[shard_ids]
                        + block_id % part_counts[shard_ids]
                    ),
                    "shard": shard_ids,
                }
                | pack_token_ids(
                    extract_windows(tokens, positions, layout.settings.max_depth),
                    vocabulary,
                    offsets,
                )
                | {
                    "block": np.full(len(shard_ids), block_id),
                    "learns": np.full(len(shard_ids), is_training),
                }
            )
            yield packets.append_column("texts", to_binary(text_ids, offsets))
            packet_ids, part_ids = expand_ranges(
                part_offsets[shard_ids], part_offsets[shard_ids + 1]
            )
            if (
                is_training
                and (
                    is_copy := (part_ids != target_parts[packet_ids])
                    & (shard_ids[packet_ids] < layout.shards)
                ).any()
            ):
                copies = packets.take(packet_ids[is_copy]).set_column(
                    0, "part", pa.array(part_ids[is_copy])
                )
                yield copies.append_column("texts", pa.nulls(len(copies), pa.binary()))

    schema = f"part long, shard long, {CODE_COLUMNS}, block long, learns boolean, texts binary"
    return map_partitions(blocks.drop("docs"), route, schema)


def _replicate_to_parts(branches_df: DataFrame, part_counts: np.ndarray) -> DataFrame:
    shards = offsets_to_segment_ids(lengths_to_offsets(part_counts))
    shard_parts_df = branches_df.sparkSession.createDataFrame(
        pa.table({"shard": shards, "part": np.arange(len(shards))})
    )
    return branches_df.join(F.broadcast(shard_parts_df), "shard")


def _apply_by_part(
    routed_df: DataFrame,
    part_counts: np.ndarray,
    next_token_df: DataFrame,
    layout_bc: Broadcast,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Call `func` per part with the layout, the part's packets, and the trunk counts for the windows routed from blocks."""
    n_entries = int(layout_bc.value.trunk.kinds.sum())
    shards = int(part_counts.sum()) // 2 + choose_partition_count(
        routed_df.sparkSession, n_entries, tally.KEYS_PER_SHARD
    )

    def build_requests(packets: pa.Table) -> pa.Table:
        keys, _ = distinct_counts(
            layout_bc.value.walk(packets.filter(packets["block"].is_valid()))[-1]
        )
        return tally.Packets(keys, shards).asked_by(packets["part"][0].as_py()).table()

    def reshard_counts(batches: Batches) -> Batches:
        for batch in batches:
            keys = tally.unpack_keys(batch)
            order = np.argsort(keys, kind="stable")
            packets = tally.Packets(keys[order], shards).with_counts(
                tally.unpack_counts(batch)[order]
            )
            yield from packets.table().to_batches()

    grouped = routed_df.groupBy("part")
    requests_df = grouped.applyInArrow(
        build_requests, f"{tally.KEY_COLUMNS}, block long"
    )
    counts_df = map_partitions(
        next_token_df.drop("nodes"),
        reshard_counts,
        f"{tally.KEY_COLUMNS}, {tally.COUNT_COLUMNS}",
    )
    responses_df = tally.lookup_totals(
        requests_df.unionByName(counts_df, allowMissingColumns=True)
    )
    cogrouped = grouped.cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda packets, answers: func(layout_bc.value, packets, answers), schema
    )


def _deepest_trunk_nodes(path: Path) -> np.ndarray:
    """Return each token's deepest trunk node."""
    (_, roots), *deeper_levels = path
    trunk_nodes = roots.copy()
    for positions, nodes in deeper_levels:
        trunk_nodes[positions] = nodes
    return trunk_nodes


def _trunk_levels(
    layout: TreeLayout,
    windows: Windows,
    path: Path,
    keys: np.ndarray,
    answers: pa.Table,
) -> list[_Level]:
    """Build one level per depth of the path, root first, using the looked-up counts in `answers`."""
    key_counts = tally.unpack_totals(answers)[
        lookup_indices(distinct_counts(keys)[0], keys)
    ]
    rare_counts, *deeper_counts = np.split(
        key_counts,
        np.cumsum([windows.is_rare.sum(), *(len(idx) for idx, _ in path[1:])])[:-1],
    )
    root_counts = layout.codebook.counts.take(windows.numbers[:, 0], mode="clip")
    root_counts[windows.is_rare] = rare_counts
    node_sizes = layout.trunk.totals, layout.trunk.kinds
    return [
        _Level(idx, nodes, counts, *node_sizes)
        for (idx, nodes), counts in zip(path, [root_counts, *deeper_counts])
    ]


def _branch_levels(
    trunk: Contexts,
    windows: Windows,
    trunk_nodes: np.ndarray,
    train_start: int,
    needed: float,
) -> Iterator[_Level]:
    """From depth 1, yield the branch nodes with at least `needed` tokens, counting only windows from `train_start` on."""
    contexts = trunk.hashes[trunk_nodes]
    context_depths = trunk.depths[trunk_nodes]
    for depth in range(1, windows.numbers.shape[1]):
        positions = np.flatnonzero(context_depths == depth - 1)
        can_extend, extended = windows.longer(positions, contexts[positions], depth)
        positions, (nodes, unique_contexts) = positions[can_extend], pd.factorize(
            extended, size_hint=1 << 14
        )
        totals = np.bincount(
            nodes[np.searchsorted(positions, train_start) :],
            minlength=len(unique_contexts),
        )
        frequent = np.flatnonzero((totals >= needed)[nodes])
        positions = positions[frequent]
        nodes = nodes[frequent]
        extended = extended[frequent]
        contexts[positions], context_depths[positions] = extended, depth
        key_ids, keys = pd.factorize(extended + windows.hashes[positions])
        counts = np.bincount(
            key_ids[np.searchsorted(positions, train_start) :], minlength=len(keys)
        )
        node_by_key = np.empty(len(keys), np.int64)
        node_by_key[key_ids] = nodes
        n_distinct = np.bincount(
            node_by_key[counts > 0], minlength=len(unique_contexts)
        )
        yield _Level(positions, nodes, counts[key_ids], totals, n_distinct)


def _retained_branch_nodes(
    layout: TreeLayout,
    trunk_nodes: np.ndarray,
    trunk_levels: list[_Level],
    branch_levels: list[_Level],
    train_start: int,
) -> tuple[list[_Level], np.ndarray]:
    """Prune using the windows from `train_start` on. Return the retained branch nodes and their count per trunk node."""
    trunk = layout.trunk
    settings = layout.settings
    divergence_masks = []
    root, *deeper_levels = (
        level.between(train_start, len(trunk_nodes))
        for level in [*trunk_levels, *branch_levels]
    )
    probs = np.empty(len(trunk_nodes))
    probs[train_start:] = _root_probabilities(
        root.counts - 1, trunk.totals[_ROOT] - 1, trunk.kinds[_ROOT]
    )
    for level_idx, level in enumerate(deeper_levels, 1):
        parent_probs = probs[level.at]
        probs[level.at] = level_probs = level.chances_left_out(parent_probs, settings)
        if level_idx >= len(trunk_levels):
            gains = np.bincount(
                level.nodes, np.log(level_probs / parent_probs), len(level.totals)
            )
            divergence_masks.append(
                (gains >= settings.min_divergence * level.totals) & (level.kinds > 0)
            )

    retained_levels = []
    is_used = np.zeros(len(trunk_nodes), bool)
    branch_sizes = np.zeros(len(trunk.hashes))
    for level, is_retained in zip(reversed(branch_levels), reversed(divergence_masks)):
        is_retained[level.nodes[is_used[level.at]]] = True
        retained_levels.insert(
            0, level := level.only(np.flatnonzero(is_retained[level.nodes]))
        )
        is_used[level.at] = True
        trunk_ancestors = np.zeros(len(is_retained), np.int64)
        trunk_ancestors[level.nodes] = trunk_nodes[level.at]
        branch_sizes += np.bincount(
            trunk_ancestors[is_retained], minlength=len(branch_sizes)
        )
    return retained_levels, branch_sizes


def _prune_shard(
    layout: TreeLayout, packets: pa.Table, answers: pa.Table, needed: float
) -> pa.Table:
    """Return a shard's windows truncated to their retained contexts, followed by the `contexts` count per trunk `node`."""
    windows, path, keys = layout.walk(packets)
    trunk_nodes = _deepest_trunk_nodes(path)
    trunk_levels = _trunk_levels(layout, windows, path, keys, answers)
    retained_levels, branch_sizes = _retained_branch_nodes(
        layout,
        trunk_nodes,
        trunk_levels,
        list(_branch_levels(layout.trunk, windows, trunk_nodes, 0, needed)),
        0,
    )
    depths = np.zeros(len(trunk_nodes), np.int64)
    for depth, level in enumerate(retained_levels, 1):
        depths[level.at] = depth
    used = np.flatnonzero(depths)
    token_ids = np.where(
        np.arange(layout.settings.max_depth + 1) <= depths[used, None],
        windows.numbers[used],
        ABSENT,
    )
    offsets = run_offsets(np.arange(len(used)) // _WINDOWS_PER_ROW)
    window_columns = {"shard": np.full(len(offsets) - 1, packets["shard"][0].as_py())}
    window_columns |= pack_token_ids(token_ids, windows.vocabulary, offsets)
    size_columns = {
        "node": np.flatnonzero(branch_sizes),
        "contexts": branch_sizes[branch_sizes > 0],
    }
    return pa.concat_tables(
        [pa.table(window_columns), pa.table(size_columns)], promote_options="default"
    )


def _score_shard(layout: TreeLayout, packets: pa.Table, answers: pa.Table) -> pa.Table:
    """Compute `_text_sums` for the packets that have a `block`, using the pruned branches in the remaining packets."""
    trunk = layout.trunk
    query_packets = packets.filter(packets["block"].is_valid())
    branch_packets = packets.filter(packets["block"].is_null())
    trunk_levels = [
        level.only(trunk.is_retained[level.nodes])
        for level in _trunk_levels(layout, *layout.walk(query_packets), answers)
    ]
    train_start = len(trunk_levels[0].at)
    windows = Windows(
        *layout.codebook.decode(pa.concat_tables([query_packets, branch_packets])),
        layout.settings.max_depth,
    )
    branch_levels = _branch_levels(
        trunk, windows, _deepest_trunk_nodes(trunk.descend(windows)), train_start, 1
    )
    return _text_sums(
        layout,
        query_packets,
        windows.is_rare,
        trunk_levels,
        branch_levels,
        np.zeros(len(trunk.hashes)),
    )


def _prune_and_score_shard(
    layout: TreeLayout, packets: pa.Table, answers: pa.Table, needed: float
) -> pa.Table:
    """Build and prune the branches from the training packets, then compute `_text_sums` for all packets with `texts`."""
    is_training = packets["learns"].to_numpy()
    is_copy = packets["texts"].is_null().to_numpy()
    train_start = len(from_binary(packets["texts"].filter(~is_training), np.int32)[0])
    packets = packets.take(np.lexsort([is_copy, is_training]))
    windows, path, keys = layout.walk(packets)
    trunk_nodes = _deepest_trunk_nodes(path)
    trunk_levels = _trunk_levels(layout, windows, path, keys, answers)
    branch_levels = list(
        _branch_levels(layout.trunk, windows, trunk_nodes, train_start, needed)
    )
    branch_levels, branch_sizes = _retained_branch_nodes(
        layout, trunk_nodes, trunk_levels, branch_levels, train_start
    )
    return _text_sums(
        layout, packets, windows.is_rare, trunk_levels, branch_levels, branch_sizes
    )


def _text_sums(
    layout: TreeLayout,
    packets: pa.Table,
    is_rare: np.ndarray,
    trunk_levels: list[_Level],
    branch_levels: Iterable[_Level],
    branch_sizes: np.ndarray,
) -> pa.Table:
    """Sum `_SUM_COLUMNS` per packet and text. Each output row applies only if its trunk `node` is retained.

    That node is the root, except for contributions from a node whose retention depends on all its branches.
    Its rows report in `contexts` how many contexts this shard retains below it. Only rare tokens contribute
    to `n_known` and `base_score`. With many shards there is nearly one sum per token, so text IDs are
    delta-encoded as `gap`.
    """
    trunk, settings = layout.trunk, layout.settings
    text_ids, offsets = from_binary(packets["texts"], np.int32)
    packet_ids = offsets_to_segment_ids(offsets)

    def pack_sums(
        positions: np.ndarray | slice, nodes: np.ndarray, **values: np.ndarray
    ) -> pa.Table:
        starts = run_offsets(nodes, packet_ids[positions], text_ids[positions])[:-1]
        row_offsets = run_offsets(nodes[starts], packet_ids[positions][starts])
        row_starts = starts[row_offsets[:-1]]
        gaps = np.diff(text_ids[positions][starts], prepend=0)
        gaps[row_offsets[:-1]] = text_ids[positions][row_starts]
        columns = {
            "block": packets["block"].take(packet_ids[positions][row_starts]),
            "node": nodes[row_starts],
        }
        columns |= {"contexts": branch_sizes[nodes[row_starts]]} | tally.pack_counts(
            gaps, row_offsets, "gap"
        )
        for name in _COUNTED:
            columns |= tally.pack_counts(
                np.add.reduceat(values[name], starts, dtype=np.int64), row_offsets, name
            )
        score_columns = {
            name: to_binary(
                np.add.reduceat(values[name], starts, dtype=float), row_offsets
            )
            for name in _LOGS
        }
        return pa.table(columns | score_columns)

    root, *deeper_levels = (level.between(0, len(text_ids)) for level in trunk_levels)
    probs = _root_probabilities(root.counts, trunk.totals[_ROOT], trunk.kinds[_ROOT])
    base_scores = np.log10(probs)
    depths = np.zeros(len(text_ids), np.int32)
    deferred_gains = np.zeros(len(text_ids))
    sums = []
    for level in deeper_levels:
        parent_probs = probs[level.at]
        is_retained = trunk.is_retained[level.nodes]
        probs[level.at] = level.chances(parent_probs, settings)
        depths[level.at] += is_retained
        if len(pending := np.flatnonzero(~is_retained)):
            pending = pending[np.argsort(level.nodes[pending], kind="stable")]
            positions, zeros = level.at[pending], np.zeros(len(pending), np.int32)
            gains = np.log10(probs[positions] / parent_probs[pending])
            deferred_gains[positions] += gains
            sums.append(
                pack_sums(
                    positions,
                    level.nodes[pending],
                    n_known=zeros,
                    base_score=zeros,
                    score=gains,
                    depth=zeros + 1,
                )
            )
    for level in (level.between(0, len(text_ids)) for level in branch_levels):
        probs[level.at] = level.chances(probs[level.at], settings)
        depths[level.at] += 1
    is_rare = is_rare[: len(text_ids)]
    values = {
        "n_known": is_rare & (root.counts > 0),
        "base_score": np.where(is_rare, base_scores, 0),
    }
    values |= {"score": np.log10(probs) - deferred_gains, "depth": depths}
    return pa.concat_tables([pack_sums(slice(None), root.nodes, **values), *sums])


def _aggregate_by_text(packets: pa.Table) -> pa.Table:
    """Aggregate a block's sums by text and node, taking each node's maximum `contexts` across parts."""
    gaps = tally.unpack_counts(packets, "gap")
    offsets = from_binary(packets["small_gap"])[1]
    text_ids = np.cumsum(gaps) - np.repeat(
        lengths_to_offsets(gaps)[offsets[:-1]], np.diff(offsets)
    )
    nodes = packets["node"].to_numpy()
    group_ids, keys = pd.factorize(
        np.repeat(nodes << 32, np.diff(offsets)) | text_ids, size_hint=1 << 12
    )
    max_contexts = np.zeros(nodes.max() + 1)
    np.maximum.at(max_contexts, nodes, packets["contexts"].to_numpy())
    return pa.table(
        {
            "block": pa.repeat(packets["block"][0], len(keys)),
            "text": keys & 0xFFFFFFFF,
            "node": keys >> 32,
        }
        | {"contexts": max_contexts[keys >> 32]}
        | {
            name: np.bincount(group_ids, tally.unpack_counts(packets, name))
            for name in _COUNTED
        }
        | {
            name: np.bincount(group_ids, from_binary(packets[name], float)[0])
            for name in _LOGS
        }
    )


def _build_trunk(
    texts: DataFrame, max_depth: int, required_share: float
) -> tuple[Contexts, int]:
    """Return a trunk containing every context with `required_share` of the tokens, and the total token count.

    This takes a single pass. Each batch reports the contexts that reach half the required share locally.
    Unreported occurrences total less than half that share, so at least the other half is reported for
    any frequent context.
    """
    threshold = required_share / 2

    def find_frequent_contexts(batches: Batches) -> Batches:
        def to_batch(
            contexts: np.ndarray, parents: np.ndarray, depth: int, counts: np.ndarray
        ) -> pa.RecordBatch:
            columns = [
                contexts.view(np.int64),
                parents.view(np.int64),
                np.full(len(counts), depth),
                counts,
            ]
            return pa.record_batch(
                columns, names=["context", "parent", "depth", "count"]
            )

        for batch in batches:
            tokens = Tokens.of(batch["text"])
            positions, parents = np.arange(len(tokens.hashes)), np.zeros_like(
                tokens.hashes
            )
            yield to_batch(parents[:1], parents[:1], 0, np.array([len(positions)]))
            for depth in range(1, max_depth + 1):
                can_extend, contexts = tokens.longer(positions, parents, depth)
                unique_contexts, counts = distinct_counts(contexts)
                is_frequent = counts >= threshold * len(tokens.hashes)
                indices = lookup_indices(unique_contexts[is_frequent], contexts)
                found = indices >= 0
                frequent_parents = np.empty(is_frequent.sum(), np.uint64)
                frequent_parents[indices[found]] = parents[can_extend][found]
                yield to_batch(
                    unique_contexts[is_frequent],
                    frequent_parents,
                    depth,
                    counts[is_frequent],
                )
                positions, parents = positions[can_extend][found], contexts[found]

    candidates_df = map_partitions(
        texts,
        find_frequent_contexts,
        "context long, parent long, depth long, count long",
    )
    totals_df = candidates_df.groupBy("context", "parent", "depth").agg(
        F.sum("count").alias("count")
    )
    top_contexts = totals_df.orderBy(F.desc("count"), "depth").take(
        1 + math.ceil(max_depth / threshold)
    )
    top_contexts = np.array(top_contexts or [(0, 0, 0, 0)], np.int64)
    n_tokens = int(top_contexts[_ROOT, -1])
    hashes, parents, depths, _ = top_contexts[
        top_contexts[:, -1] >= threshold * n_tokens
    ].T.copy()
    return (
        Contexts(hashes.view(np.uint64), lookup_indices(hashes, parents), depths),
        n_tokens,
    )


def _sum_by_key(
    keys: np.ndarray, nodes: np.ndarray, counts: np.ndarray | None, shards: int
) -> pa.Table:
    """Sum counts by key and return packets of the distinct keys with their nodes and totals."""
    key_ids, unique_keys = pd.factorize(keys)
    node_by_key = np.empty(len(unique_keys), np.int32)
    node_by_key[key_ids] = nodes
    order = np.argsort(unique_keys)
    packets = tally.Packets(unique_keys[order], shards).with_counts(
        np.bincount(key_ids, counts)[order]
    )
    return packets.with_values(nodes=node_by_key[order]).table()


def _unpack_packets(
    packets: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        tally.unpack_keys(packets),
        from_binary(packets["nodes"], np.int32)[0],
        tally.unpack_counts(packets),
    )


def _count_next_tokens(texts: DataFrame, contexts: Contexts, shards: int) -> DataFrame:
    """Count how often each token follows each context."""
    contexts_bc = texts.sparkSession.sparkContext.broadcast(vars(contexts))

    def count_partition(batches: Batches) -> Batches:
        tree = Contexts(**contexts_bc.value)
        for batch in batches:
            tokens = Tokens.of(batch["text"])
            positions, nodes = map(np.concatenate, zip(*tree.descend(tokens)))
            yield from _sum_by_key(
                tree.keys(nodes, tokens.hashes[positions]), nodes, None, shards
            ).to_batches()

    def merge_counts(packets: pa.Table) -> pa.Table:
        return _sum_by_key(*_unpack_packets(packets), shards * _PACKETS_PER_SHARD)

    return (
        map_partitions(texts, count_partition, _NEXT_TOKEN_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_counts, _NEXT_TOKEN_SCHEMA)
    )


def _sum_by_node(nodes: np.ndarray, **values: np.ndarray) -> pa.Table:
    unique_nodes = np.flatnonzero(np.bincount(nodes))
    return pa.table(
        {"node": unique_nodes}
        | {
            name: np.bincount(nodes, column)[unique_nodes]
            for name, column in values.items()
        }
    )


def _collect_node_sums(partial_sums: DataFrame, contexts: Contexts) -> np.ndarray:
    """Sum each column after `node` by node, and collect the result as a (column, node) array."""
    value_columns = partial_sums.columns[1:]
    sums = np.zeros((len(value_columns), len(contexts.hashes)))
    for node, *values in partial_sums.groupBy("node").sum(*value_columns).collect():
        sums[:, node] = values
    return sums


def _node_sizes(next_token_df: DataFrame, contexts: Contexts) -> np.ndarray:
    """Return the total and distinct next-token counts of each context."""

    def count_node_tokens(batches: Batches) -> Batches:
        for batch in batches:
            nodes = from_binary(batch["nodes"], np.int32)[0]
            counts = tally.unpack_counts(batch)
            yield from _sum_by_node(
                nodes, total=counts, kinds=np.ones(len(nodes))
            ).to_batches()

    sizes_df = map_partitions(
        next_token_df.drop("key_tops", "key_rests"),
        count_node_tokens,
        "node long, total double, kinds double",
    )
    return _collect_node_sums(sizes_df, contexts).astype(np.int64)


def _leave_one_out_gains(
    next_token_df: DataFrame, contexts: Contexts, shards: int, settings: TreeSettings
) -> np.ndarray:
    """Return each context's leave-one-out log-likelihood gain over its parent, in nats."""
    contexts_bc = next_token_df.sparkSession.sparkContext.broadcast(vars(contexts))

    def reshard_by_token(batches: Batches) -> Batches:
        for batch in batches:
            keys, nodes, counts = _unpack_packets(batch)
            tokens = keys - contexts_bc.value["hashes"][nodes]
            order = np.argsort(tokens)
            packets = (
                tally.Packets(tokens[order], shards)
                .with_counts(counts[order])
                .with_values(nodes=nodes[order])
            )
            yield from packets.table().to_batches()

    def compute_gains(packets: pa.Table) -> pa.Table:
        tree, (tokens, nodes, counts) = Contexts(**contexts_bc.value), _unpack_packets(
            packets
        )
        parent_idx = lookup_indices(
            tree.keys(nodes, tokens), tree.keys(tree.parents[nodes], tokens)
        )
        probs = _root_probabilities(
            counts - 1, tree.totals[_ROOT] - 1, tree.kinds[_ROOT]
        )
        for depth in range(1, tree.depths.max() + 1):
            idx = np.flatnonzero(tree.depths[nodes] == depth)
            totals = tree.totals[nodes[idx]] - 1
            n_distinct = tree.kinds[nodes[idx]] - (counts[idx] == 1)
            probs[idx] = _smoothed_probabilities(
                counts[idx] - 1, totals, n_distinct, probs[parent_idx[idx]], settings
            )
        return _sum_by_node(nodes, gain=counts * np.log(probs / probs[parent_idx]))

    # A token has at most one entry per context, so even the most frequent token fits in its shard.
    grouped = map_partitions(
        next_token_df, reshard_by_token, _NEXT_TOKEN_SCHEMA
    ).groupBy("shard")
    return _collect_node_sums(
        grouped.applyInArrow(compute_gains, "node long, gain double"), contexts
    )[0]
