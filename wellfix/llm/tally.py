"""Distributed counting and lookup of 64-bit keys over a corpus, without a central count table.

A corpus has about as many n-grams as words, and one Spark row per n-gram would cost more than the text.
Instead, each block of documents packs its distinct keys into packets, one row per shard of the key space.
Each shard sums the counts it receives and responds to every lookup packet with totals in request order.
Even the most frequent key reaches its shard only once per block, which limits skew.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wellfix.llm.arrays import from_binary, lengths_to_offsets, run_offsets, to_binary

KEYS_PER_SHARD = 1_000_000

KEY_COLUMNS = "shard long, key_tops binary, key_rests binary"
COUNT_COLUMNS = "small_counts binary, large_counts binary"

# Sorted keys repeat their high bytes, which compress well in the shuffle when stored contiguously.
_KEY_PARTS = np.dtype([("rest", "V6"), ("top", "<u2")])
_COUNT_OVERFLOW_MARKER = 255


class Packets:
    """Builder that range-partitions ascending keys into `shards` equal ranges, with one packet per non-empty range."""

    def __init__(self, keys: np.ndarray, shards: int):
        shard_ids = ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)
        self._offsets = run_offsets(shard_ids)
        self._columns = {"shard": shard_ids[self._offsets[:-1]]}
        key_parts = keys.view(_KEY_PARTS)
        self.with_values(key_tops=key_parts["top"], key_rests=key_parts["rest"])

    def with_values(self, **values: np.ndarray) -> "Packets":
        """Add binary columns that hold one value per key."""
        self._columns |= {
            name: to_binary(column, self._offsets) for name, column in values.items()
        }
        return self

    def with_counts(self, counts: np.ndarray) -> "Packets":
        self._columns |= pack_counts(counts, self._offsets)
        return self

    def asked_by(self, block: int) -> "Packets":
        self._columns["block"] = np.full(len(self._offsets) - 1, block, np.int64)
        return self

    def table(self) -> pa.Table:
        return pa.table(self._columns)


def pack_counts(
    counts: np.ndarray, offsets: np.ndarray, name: str = "counts"
) -> dict[str, pa.Array]:
    """Encode counts as one byte each, storing the few that overflow in a second column."""
    overflow_idx = np.flatnonzero(counts >= _COUNT_OVERFLOW_MARKER)
    return {
        f"small_{name}": to_binary(
            np.minimum(counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        f"large_{name}": to_binary(
            counts[overflow_idx].astype(np.int64),
            np.searchsorted(overflow_idx, offsets),
        ),
    }


def unpack_keys(packets: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode and concatenate the keys of all packets."""
    high_bytes, _ = from_binary(packets["key_tops"], "<u2")
    keys = np.empty(len(high_bytes), _KEY_PARTS)
    keys["top"], keys["rest"] = high_bytes, from_binary(packets["key_rests"], "V6")[0]
    return keys.view(np.uint64)


def unpack_counts(
    packets: pa.Table | pa.RecordBatch, name: str = "counts"
) -> np.ndarray:
    """Decode and concatenate the counts of all packets that have any."""
    counts = from_binary(packets[f"small_{name}"])[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = from_binary(
        packets[f"large_{name}"], np.int64
    )[0]
    return counts


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode the totals returned to one block, in ascending key order."""
    return unpack_counts(responses.sort_by("shard"))


def _lookup_shard_totals(packets: pa.Table) -> pa.Table:
    sizes = np.diff(from_binary(packets["key_tops"], "<u2")[1])
    is_request, has_counts = (
        packets[name].is_valid().to_numpy() for name in ("block", "small_counts")
    )
    key_ids, unique_keys = pd.factorize(unpack_keys(packets))
    totals = np.bincount(
        key_ids[np.repeat(has_counts, sizes)], unpack_counts(packets), len(unique_keys)
    )
    responses = pack_counts(
        totals[key_ids[np.repeat(is_request, sizes)]],
        lengths_to_offsets(sizes[is_request]),
    )
    return pa.table(
        {name: packets[name].filter(is_request) for name in ("block", "shard")}
        | responses
    )


def lookup_totals(packets: DataFrame) -> DataFrame:
    """For each packet with a non-null `block`, return its keys' totals across all packets that carry counts."""
    return packets.groupBy("shard").applyInArrow(
        _lookup_shard_totals, f"block long, shard long, {COUNT_COLUMNS}"
    )
