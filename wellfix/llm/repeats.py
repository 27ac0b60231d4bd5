"""Exact substring deduplication: find and remove every long passage that occurs more than once in a corpus.

A window is a substring of the minimum match length. The suffix array of the whole corpus would not fit
in one task, so the corpus is first partitioned such that identical windows are co-located:

1. Compute each window's minimizer (`anchor`): the minimum hash over its substrings of half the window
   length. Identical windows have the same minimizer, and adjacent windows usually share one. A window
   whose minimizer occurs only once is unique.
2. Assign the remaining windows to their minimizer's bucket (`home`), keyed by one text segment that
   contains the minimizer. Adjacent minimizers usually map to the same bucket, so windows are shuffled
   as long passages. Duplicate passages are counted and sent only once.
3. Build a suffix array over the passages of several buckets at a time, and use interval expansion on
   their Burrows-Wheeler transform to find the suffixes that share a full window with another suffix.
4. Split any bucket too large for one task into parts. Each part finds its local duplicates, and the
   parts then compare 128-bit digests of their distinct windows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.llm import bwt, tally
from wellfix.llm.arrays import (
    coverage_mask,
    expand_ranges,
    from_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    to_lists,
)
from wellfix.llm.frames import (
    ROW_KEY,
    Store,
    find_hot_row_keys,
    interim_storage,
    map_partitions,
    choose_partition_count,
    row_key,
    stored,
    unwrap_rows,
    with_arrow_columns,
    wrap_rows,
)
from wellfix.llm.words import NON_SPACE, TokenizedTexts
from wellfix.operators.skew import HotKeys, salted_join

Batches = Iterator[pa.RecordBatch]

# A passage is long if it has more than 50 words, or at least the typical byte length of 50 words.
LONG_WORDS, LONG_BYTES = 51, 250

_TASK_BYTES = 1 << 19
# Caps the number of windows per passage, so a long document is spread across many buckets.
_SEGMENT_SIZE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_DIGESTS_PER_BATCH = 1 << 18

_RUN_SCHEMA = "id_hash long, text_hash long, start long, windows long"
_SPANS_TYPE = "array<struct<start long, end long>>"


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    task_bytes: int = _TASK_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add `repeated_spans`: the maximal byte ranges covered by repeated substrings of at least `min_bytes` bytes.

    Ranges are sorted, zero-based, half-open offsets into the UTF-8 text. Every occurrence is marked,
    including the first and overlapping ones, within a row or across rows, so duplicate rows match each
    other. Matches never cross row boundaries. Null, empty and short texts get no spans. `doc_id` may be
    null or duplicated. `task_bytes` is roughly how much text is indexed at once and never affects the result.

    If `min_words` is set, the spans also cover every sequence of that many whole words that is repeated
    byte for byte, regardless of its byte length. Words are delimited by ASCII whitespace.
    """
    hot_keys = find_hot_row_keys(docs)
    spans = _spans_by_key(docs, min_bytes, task_bytes, min_words, hot_keys)
    joined = salted_join(wrap_rows(docs, *row_key()), spans, ROW_KEY, "left", hot_keys)
    return unwrap_rows(
        joined.withColumn("repeated_spans", F.coalesce("repeated_spans", F.array())),
        "repeated_spans",
    )


def with_long_passage_bytes(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `n_passage_bytes` to `df`: the number of bytes of each text that are in long repeated passages.

    `df` must have the `ROW_KEY` columns of `docs`. The passages are the spans that `with_repeated_spans`
    finds for `LONG_BYTES` and `LONG_WORDS`.
    """
    hot_keys = find_hot_row_keys(docs)
    spans = _spans_by_key(docs, LONG_BYTES, _TASK_BYTES, LONG_WORDS, hot_keys)
    size_expr = "aggregate(repeated_spans, 0L, (size, span) -> size + span.end - span.start) AS n_passage_bytes"
    return salted_join(
        df, spans.selectExpr(*ROW_KEY, size_expr), ROW_KEY, "left", hot_keys
    ).fillna({"n_passage_bytes": 0})


def _spans_by_key(
    docs: DataFrame,
    min_bytes: int,
    task_bytes: int,
    min_words: int | None,
    hot_keys: HotKeys,
) -> DataFrame:
    """Compute `repeated_spans` per `ROW_KEY`, omitting keys with no spans."""
    if (
        not 2 <= min_bytes <= _SEGMENT_SIZE
        or not 0 < task_bytes <= bwt.MAX_SYMBOLS // 4
    ):
        raise ValueError(
            f"min_bytes must be from 2 to {_SEGMENT_SIZE}, and task_bytes from 1 to {bwt.MAX_SYMBOLS // 4}."
        )
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1.")
    texts = docs.filter(F.octet_length("text") >= min_bytes).select(
        *row_key(), F.col("text").cast("binary")
    )
    with interim_storage(docs.sparkSession) as store:
        candidates = store(_suspects(texts, min_bytes, store))
        passages = _distinct_passages(
            salted_join(texts, candidates, ROW_KEY, hot=hot_keys),
            min_bytes,
            task_bytes,
            store,
        )
        index_fn = partial(_index_buckets, width=min_bytes, task_bytes=task_bytes)
        classified_runs = store(
            map_partitions(
                passages, index_fn, f"{_RUN_SCHEMA}, is_unique boolean, text binary"
            )
        )

        unique_runs = classified_runs.filter("is_unique").select(
            *ROW_KEY, "start", "windows", F.lit(-1).alias("sign")
        )
        cross_part_repeats = _repeats_across_parts(
            classified_runs, min_bytes
        ).withColumn("sign", F.lit(1))
        changes = unique_runs.unionByName(cross_part_repeats).groupBy(*ROW_KEY)
        changes = changes.agg(
            F.collect_list(F.struct("start", "windows", "sign")).alias("changes")
        )
        signed_runs_expr = "concat(transform(runs, it -> struct(it.start, it.windows, 1 AS sign)), coalesce(changes, array()))"
        runs = candidates.join(changes, ROW_KEY, "left").select(
            *ROW_KEY, F.expr(signed_runs_expr).alias("runs")
        )
        spans = with_arrow_columns(
            runs,
            partial(_runs_to_spans, width=min_bytes),
            f"repeated_spans {_SPANS_TYPE}",
            "runs",
        )
        if min_words:
            exploded_spans = spans.select(
                *ROW_KEY, F.explode("repeated_spans").alias("span")
            )
            exploded_spans = exploded_spans.unionByName(
                _find_short_repeats(docs, min_bytes, min_words, store)
            )
            runs = exploded_spans.groupBy(*ROW_KEY).agg(
                F.expr("sort_array(collect_set(span)) AS runs")
            )
            spans = with_arrow_columns(
                runs, _merge_spans, f"repeated_spans {_SPANS_TYPE}", "runs"
            )
        return stored(spans.drop("runs").filter("size(repeated_spans) > 0"))


def with_remainder(docs: DataFrame, as_text: bool = True) -> DataFrame:
    """Add `remainder`: `text` with its `repeated_spans` removed, or null if `text` is null.

    If `as_text` is true, the result is a string and any multi-byte character split by a span boundary
    is also dropped. Otherwise the result is binary.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
        remainders = []
        for text, row_spans in zip(texts.to_pylist(), spans.to_pylist()):
            boundaries = [
                0,
                *chain.from_iterable(
                    (span["start"], span["end"]) for span in row_spans
                ),
                None,
            ]
            fragments = (
                text[start:end]
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            )
            if as_text:
                fragments = (
                    fragment.decode(errors="ignore").encode() for fragment in fragments
                )
            remainders.append(None if text is None else b"".join(fragments))
        return {"remainder": remainders}

    text_bytes = F.col("text").cast("binary")
    text_with_spans = F.when(F.size("repeated_spans") > 0, text_bytes)
    df = with_arrow_columns(
        docs, remove_spans, "remainder binary", text_with_spans, "repeated_spans"
    )
    return df.withColumn(
        "remainder",
        F.coalesce("remainder", text_bytes).cast("string" if as_text else "binary"),
    )


def _suspects(texts: DataFrame, width: int, store: Store) -> DataFrame:
    """Return each text's candidate `runs` (windows whose minimizer occurs more than once) with their buckets."""
    anchors = map_partitions(
        texts,
        partial(_anchor_runs, width=width),
        f"{_RUN_SCHEMA}, anchor long, recurs boolean",
    )
    anchors = store(anchors)
    segment_hash = F.xxhash64(*ROW_KEY, F.expr(f"start div {_SEGMENT_SIZE}"))
    buckets = anchors.groupBy("anchor").agg(
        F.min(segment_hash).alias("home"), F.expr("sum(1 + int(recurs)) AS seen")
    )
    candidate_runs = salted_join(
        anchors.drop("recurs"), buckets.filter("seen > 1").drop("seen"), ["anchor"]
    )
    return candidate_runs.groupBy(*ROW_KEY).agg(
        F.expr("sort_array(collect_set(struct(start, windows, home))) AS runs")
    )


def _anchor_changes(
    data: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the minimizer of every window using a rolling hash.

    Return the positions where the minimizer changes, the new minimizers, and a mask of the positions
    where the minimizer slides out of the window and is replaced by another occurrence of the same hash.
    """
    ngram_size = width // 2
    ngrams_per_window = width - ngram_size + 1
    powers, inverse_powers = (
        np.cumprod(np.full(_SEGMENT_SIZE + width, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.zeros(len(powers) + 1, np.uint64)
    positions = []
    anchors = []
    recurs = np.zeros(len(data), bool)
    for start in range(0, len(data) - width + 1, _SEGMENT_SIZE):
        segment = data[start : start + _SEGMENT_SIZE + width]
        np.cumsum(
            segment * powers[: len(segment)] * powers[0],
            out=prefix_sums[1 : len(segment) + 1],
        )
        n_ngrams = len(segment) - ngram_size + 1
        hashes = min_hashes = (
            prefix_sums[ngram_size : ngram_size + n_ngrams] - prefix_sums[:n_ngrams]
        ) * inverse_powers[:n_ngrams]
        n_covered = 1
        while n_covered < ngrams_per_window:
            step = min(n_covered, ngrams_per_window - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        is_same = min_hashes[1:] == min_hashes[:-1]
        recurs[start + 1 : start + len(min_hashes)] = is_same & (
            hashes[: len(is_same)] == min_hashes[:-1]
        )
        changes = np.flatnonzero(np.concatenate([[start == 0], ~is_same]))
        positions.append(start + changes)
        anchors.append(min_hashes[changes])
    return np.concatenate(positions), np.concatenate(anchors).view(np.int64), recurs


def _anchor_runs(batches: Batches, width: int) -> Batches:
    """Yield runs of consecutive windows that share a minimizer, flagging whether it `recurs` within the run."""
    for batch in batches:
        data, offsets = from_binary(batch["text"])
        changes, anchors, recurs = _anchor_changes(data, width)
        window_counts = np.diff(offsets) - width + 1
        text_idx, segment_idx = expand_ranges(
            np.zeros_like(window_counts), -(-window_counts // _SEGMENT_SIZE)
        )
        boundaries = np.sort(
            np.concatenate(
                [
                    changes,
                    offsets[text_idx] + segment_idx * _SEGMENT_SIZE,
                    offsets[:-1] + window_counts,
                ]
            )
        )
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        valid_idx = np.flatnonzero(
            (lengths > 0) & (starts - offsets[text_idx] < window_counts[text_idx])
        )
        yield pa.record_batch(
            {name: batch[name].take(text_idx[valid_idx]) for name in ROW_KEY}
            | {
                "start": (starts - offsets[text_idx])[valid_idx],
                "windows": lengths[valid_idx],
                "anchor": anchors[
                    np.searchsorted(changes, starts[valid_idx], "right") - 1
                ],
                "recurs": np.logical_or.reduceat(recurs, boundaries)[valid_idx],
            }
        )


def _extract_passages(batches: Batches, width: int) -> Batches:
    """Merge adjacent runs in the same bucket and segment into passages, and extract the bytes of each passage."""
    for batch in batches:
        data, offsets = from_binary(batch["text"])
        text_idx = offsets_to_segment_ids(batch["runs"].offsets.to_numpy())
        start, windows, bucket = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        cumulative_gap = start - lengths_to_offsets(windows)[:-1]
        first_runs = run_offsets(
            text_idx, bucket, cumulative_gap, start // _SEGMENT_SIZE
        )[:-1]
        text_idx, start, bucket, windows = (
            text_idx[first_runs],
            start[first_runs],
            bucket[first_runs],
            np.add.reduceat(windows, first_runs),
        )
        passages = [
            data[pos : pos + size].tobytes()
            for pos, size in zip(offsets[text_idx] + start, windows + width - 1)
        ]
        yield pa.record_batch(
            {name: batch[name].take(text_idx) for name in ROW_KEY}
            | {
                "start": start,
                "windows": windows,
                "home": bucket,
                "text": pa.array(passages, pa.binary()),
            }
        )


def _distinct_passages(
    candidates: DataFrame, width: int, task_bytes: int, store: Store
) -> DataFrame:
    """Return the distinct passages, partitioned and sorted by bucket and part.

    Buckets that contain only duplicated passages are dropped, as all their windows are known to repeat.
    """
    extracted = map_partitions(
        candidates,
        partial(_extract_passages, width=width),
        f"{_RUN_SCHEMA}, home long, text binary",
    )
    # A passage's location is only needed if it has no duplicates.
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start", "windows")]
    distinct = store(
        extracted.groupBy("home", "text").agg(
            *location_aggs, F.expr("count(*) > 1 AS is_copied")
        )
    )
    n_parts = F.ceil(F.sum(F.col("windows") + width) / task_bytes).alias("parts")
    buckets = distinct.groupBy("home").agg(
        n_parts, F.every("is_copied").alias("is_settled")
    )
    passages = salted_join(
        distinct, buckets.filter("NOT is_settled").drop("is_settled"), ["home"]
    )
    passages = passages.withColumn("part", F.pmod(F.xxhash64("text"), "parts"))
    return passages.repartition("home", "part").sortWithinPartitions("home", "part")


def _index_buckets(batches: Batches, width: int, task_bytes: int) -> Batches:
    """Index passages in chunks of about `task_bytes`.

    A chunk ends at a bucket boundary, or anywhere within a bucket that is already split into parts.
    """
    chunk, chunk_bytes = [], 0
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, bucket in groupby(rows, lambda row: row["home"]):
        for i, passage in enumerate(bucket):
            if chunk_bytes >= task_bytes and (i == 0 or passage["parts"] > 1):
                yield _find_unique_runs(pa.RecordBatch.from_pylist(chunk), width)
                chunk, chunk_bytes = [], 0
            chunk.append(passage)
            chunk_bytes += len(passage["text"]) + 1
    if chunk:
        yield _find_unique_runs(pa.RecordBatch.from_pylist(chunk), width)


def _find_unique_runs(passages: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the runs of windows that are unique within these passages.

    For buckets split into parts, the runs retain their bytes and one representative of each repeated
    window is also returned.
    """
    columns = {
        name: np.asarray(passages[name])
        for name in ("start", "windows", "parts", "is_copied")
    }
    data, offsets = from_binary(passages["text"])
    symbols = np.insert(data.astype(np.uint16) + 2, offsets[1:], 1)
    symbols[-1] = 0
    offsets = offsets + np.arange(len(offsets))
    passage_ids = offsets_to_segment_ids(offsets)

    suffix_array = bwt.build_suffix_array(symbols, width)
    group_starts = np.flatnonzero(
        bwt.build_lcp_array(symbols, suffix_array, width) < width
    )
    # Occurrence count of each window, capped at 2 and stored at its first occurrence.
    counts = np.zeros(len(symbols), np.int8)
    counts[np.minimum.reduceat(suffix_array, group_starts)] = np.minimum(
        np.diff(group_starts, append=len(symbols)), 2
    )
    counts[
        ~coverage_mask(offsets[:-1], offsets[:-1] + columns["windows"], len(symbols))
    ] = 0
    counts[(counts == 1) & columns["is_copied"][passage_ids]] = 2
    counts[(counts == 2) & (columns["parts"] == 1)[passage_ids]] = 0

    run_boundaries = run_offsets(counts)
    is_nonzero = counts[run_boundaries[:-1]] > 0
    run_starts = run_boundaries[:-1][is_nonzero]
    windows = np.diff(run_boundaries)[is_nonzero]
    passage_idx = passage_ids[run_starts]
    texts = [
        data[pos : pos + n_windows + width - 1].tobytes() if n_parts > 1 else None
        for pos, n_windows, n_parts in zip(
            run_starts - passage_idx, windows, columns["parts"][passage_idx]
        )
    ]
    return pa.record_batch(
        {name: passages[name].take(passage_idx) for name in ROW_KEY}
        | {
            "start": columns["start"][passage_idx] + run_starts - offsets[passage_idx],
            "windows": windows,
            "is_unique": counts[run_starts] == 1,
            "text": pa.array(texts, pa.binary()),
        }
    )


def _repeats_across_parts(classified_runs: DataFrame, width: int) -> DataFrame:
    """Return the windows that are unique within their own part of a bucket but also occur in another part."""
    unresolved_runs = classified_runs.filter("text IS NOT NULL")
    n_shards = choose_partition_count(
        classified_runs.sparkSession,
        unresolved_runs.agg(F.sum("windows")).first()[0],
        tally.KEYS_PER_SHARD,
    )
    location_cols = [*ROW_KEY, "start"]

    def emit_digests(batches: Batches) -> Batches:
        for batch in batches:
            boundaries = run_offsets(np.cumsum(batch["windows"]) // _DIGESTS_PER_BATCH)
            for runs in (
                batch[start:end] for start, end in zip(boundaries, boundaries[1:])
            ):
                data, offsets = from_binary(runs["text"])
                run_idx, starts = expand_ranges(offsets[:-1], offsets[1:] - width + 1)
                text = data.tobytes()
                digests = b"".join(
                    [
                        xxhash.xxh3_128_digest(text[pos : pos + width])
                        for pos in starts.tolist()
                    ]
                )
                keys, checksums = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
                order = np.argsort(keys)
                values = {
                    name: np.asarray(runs[name])[run_idx[order]]
                    for name in (*location_cols, "is_unique")
                }
                values["start"] += (starts - offsets[run_idx])[order]
                packets = tally.Packets(keys[order], n_shards).with_values(
                    checks=checksums[order], **values
                )
                yield from packets.table().to_batches()

    def compare_digests(packets: pa.Table) -> pa.Table:
        keys = tally.unpack_keys(packets)
        checksums = from_binary(packets["checks"], np.uint64)[0]
        order = np.lexsort([checksums, keys])
        group_sizes = np.diff(run_offsets(keys[order], checksums[order]))
        repeated_idx = order[np.repeat(group_sizes > 1, group_sizes)]
        missed_idx = repeated_idx[
            from_binary(packets["is_unique"], bool)[0][repeated_idx]
        ]
        locations = {
            name: from_binary(packets[name], np.int64)[0][missed_idx]
            for name in location_cols
        }
        return pa.table(locations | {"windows": np.ones(len(missed_idx), np.int64)})

    schema = ", ".join(
        [
            tally.KEY_COLUMNS,
            *(f"{name} binary" for name in ("checks", *location_cols, "is_unique")),
        ]
    )
    return (
        map_partitions(unresolved_runs, emit_digests, schema)
        .groupBy("shard")
        .applyInArrow(compare_digests, _RUN_SCHEMA)
    )


def _find_short_repeats(
    docs: DataFrame, width: int, min_words: int, store: Store
) -> DataFrame:
    """Return the `span` of each repeated n-gram of `min_words` words that is shorter than `width` bytes."""

    def hash_short_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            (data, offsets), words = from_binary(batch["text"]), TokenizedTexts(
                batch["text"], NON_SPACE
            )
            ends = words.ends[min_words - 1 :]
            first_word_idx = np.flatnonzero(ends - words.starts[: len(ends)] < width)
            first_word_idx = first_word_idx[
                words.text_of(first_word_idx)
                == words.text_of(first_word_idx + min_words - 1)
            ]
            text_idx = words.text_of(first_word_idx)
            # Word offsets include a newline after each text, so subtract one byte per preceding text.
            starts, ends = (
                words.starts[first_word_idx] - text_idx,
                ends[first_word_idx] - text_idx,
            )
            digests = [
                xxhash.xxh3_128_digest(data[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {name: batch[name].take(text_idx) for name in ROW_KEY}
                | {"start": starts - offsets[text_idx], "end": ends - offsets[text_idx]}
                | {"digest": pa.array(digests, pa.binary())}
            )

    texts = docs.select(*row_key(), F.col("text").cast("binary"))
    ngrams = store(
        map_partitions(
            texts,
            hash_short_ngrams,
            "id_hash long, text_hash long, start long, end long, digest binary",
        )
    )
    repeated_digests = (
        ngrams.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return salted_join(ngrams, repeated_digests, ["digest"], "semi").select(
        *ROW_KEY, F.struct("start", "end").alias("span")
    )


def _runs_to_spans(runs: pa.Array, width: int) -> dict:
    """Return the maximal byte ranges covered by windows whose signed runs sum to a positive count."""
    start, windows, sign = (field.to_numpy() for field in runs.flatten().flatten())
    # Pack the row index into the high 32 bits. No text is that long, so ranges from different rows never overlap.
    start = start + (offsets_to_segment_ids(runs.offsets.to_numpy()) << 32)
    boundaries, boundary_idx = np.unique(
        np.concatenate([start, start + windows]), return_inverse=True
    )
    is_repeated = (
        np.cumsum(np.bincount(boundary_idx, np.concatenate([sign, -sign])))[:-1] > 0
    )
    return _build_spans_column(
        boundaries[:-1][is_repeated], boundaries[1:][is_repeated] + width - 1, len(runs)
    )


def _merge_spans(spans: pa.Array) -> dict:
    """Merge overlapping or adjacent spans within each row. The spans must be sorted."""
    starts, ends = (
        field.to_numpy() + (offsets_to_segment_ids(spans.offsets.to_numpy()) << 32)
        for field in spans.flatten().flatten()
    )
    return _build_spans_column(starts, np.maximum.accumulate(ends), len(spans))


def _build_spans_column(starts: np.ndarray, ends: np.ndarray, n_rows: int) -> dict:
    merge_idx = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, merge_idx + 1)
    ends = np.delete(ends, merge_idx)
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return {"repeated_spans": to_lists(starts >> 32, spans, n_rows)}
