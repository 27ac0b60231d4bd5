"""Benchmark decontamination: find benchmark passages in documents with an Aho-Corasick automaton.

Texts are tokenized into words: runs of letters, digits and non-ASCII characters, with A to Z
lowercased. The automaton matches on words rather than characters, which makes it several times smaller.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.llm.arrays import (
    coverage_mask,
    expand_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    to_lists,
)
from wellfix.llm.frames import stored, with_arrow_columns
from wellfix.llm.words import ALPHANUMERIC, TokenizedTexts

_SPANS_TYPE = "array<struct<start long, end long, first_word long, end_word long>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)

# The automaton scans a state's edges linearly, so each word is encoded as two symbols from small alphabets.
_NUM_LEAD_SYMBOLS = 128


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with the benchmark items.

    `benchmark` must have `item_id` and the `fields` columns, such as a question and an answer. Every
    n-gram of `window` words in a field is a pattern; a shorter field is a single pattern. `n_words` is
    the document's word count and `n_hit` the number of words covered by a match. `hit_spans` holds the
    maximal runs of matched words, as zero-based half-open ranges of both code points in the original
    text and words. `item_ids` holds the distinct ids of the matched items, as sorted strings.

    Null texts have zero words. An item with a null id still matches, but is omitted from `item_ids`.
    Duplicate documents get identical results. An automaton needs about 200 times the size of its items
    in memory per core, so a benchmark larger than `automaton_bytes` is sharded and the corpus is
    scanned once per shard.
    """
    if window < 1 or not 0 < automaton_bytes <= 16 << 20:
        raise ValueError(
            "A window has at least one word, and an automaton at most 16 MB of items."
        )
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    items = items.filter("text IS NOT NULL").distinct()
    num_shards = -(
        -(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // automaton_bytes
    )
    prior_hits = [F.array().cast("array<string>"), F.array().cast(_SPANS_TYPE)]
    for shard in range(num_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).toArrow()
        patterns = docs.sparkSession.sparkContext.broadcast(
            vars(_Patterns.of(shard_items, window))
        )
        docs = with_arrow_columns(
            stored(docs) if shard else docs,
            partial(_scan_batch, patterns),
            _RESULT_SCHEMA,
            "text",
            *prior_hits,
        )
        prior_hits = ["item_ids", "hit_spans"]
    return docs


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word id (-1 or greater) as a lead and a trail symbol, drawn from disjoint alphabets."""
    trail, lead = np.divmod(word_ids + 1, _NUM_LEAD_SYMBOLS)
    return (
        np.stack([lead + 1, trail + 1 + _NUM_LEAD_SYMBOLS], axis=1)
        .astype("<u2")
        .tobytes()
        .decode("utf-16-le")
    )


@dataclass(frozen=True)
class _Patterns:
    """An Aho-Corasick automaton, with each pattern's length in words and the ids of the items containing it."""

    automaton: ahocorasick.Automaton
    vocabulary: pa.Array
    lengths: np.ndarray
    items: list[set[str]]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Patterns":
        words = TokenizedTexts(items["text"], ALPHANUMERIC)
        vocabulary = words.spellings().unique()
        symbols = _encode_word_ids(words.numbers(vocabulary))
        items_by_pattern = defaultdict(set)
        for item_id, first, end in zip(
            items["item_id"].to_pylist(), words.offsets, words.offsets[1:]
        ):
            length = min(window, end - first)
            for start in range(first, end - length + 1) if length else ():
                items_by_pattern[symbols[2 * start : 2 * (start + length)]].add(item_id)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(items_by_pattern):
            automaton.add_word(pattern, pattern_id)
        automaton.make_automaton()
        lengths = np.array(
            [len(pattern) // 2 for pattern in items_by_pattern], np.int64
        )
        return cls(
            automaton,
            vocabulary,
            lengths,
            [ids - {None} for ids in items_by_pattern.values()],
        )

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern id and the index of the last word of every match."""
        if not self.items:
            return np.empty((2, 0), np.int64)
        # An out-of-vocabulary word or the end of a text resets the automaton. Skip runs too short to match.
        word_ids = words.numbers(self.vocabulary)
        runs = run_offsets(word_ids < 0, offsets_to_segment_ids(words.offsets))
        is_candidate = (word_ids[runs[:-1]] >= 0) & (
            np.diff(runs) >= self.lengths.min()
        )
        starts = runs[:-1][is_candidate]
        ends = runs[1:][is_candidate]
        _, positions = expand_ranges(starts, ends + 1)
        stream = np.append(word_ids, -1)[positions]
        stream[lengths_to_offsets(ends + 1 - starts)[1:] - 1] = -1
        matches = np.fromiter(
            self.automaton.iter(_encode_word_ids(stream)), np.dtype((np.int64, 2))
        )
        return matches[:, 1], positions[matches[:, 0] // 2]


def _scan_batch(
    shared: Broadcast, texts: pa.Array, earlier_items: pa.Array, earlier_spans: pa.Array
) -> dict:
    """Scan a batch against one benchmark shard and merge the matches with those from previous shards."""
    patterns = _Patterns(**shared.value)
    words = TokenizedTexts(texts, ALPHANUMERIC)
    pattern_ids, last = patterns.occurrences(words)
    text_ids = offsets_to_segment_ids(words.offsets)

    item_ids = [set(ids) for ids in earlier_items.to_pylist()]
    for text_id, pattern_id in set(zip(text_ids[last].tolist(), pattern_ids.tolist())):
        item_ids[text_id] |= patterns.items[pattern_id]

    text_starts = words.offsets[
        offsets_to_segment_ids(earlier_spans.offsets.to_numpy())
    ]
    prior_first, prior_end = (
        text_starts + earlier_spans.flatten().field(name).to_numpy()
        for name in ("first_word", "end_word")
    )
    is_hit = coverage_mask(
        np.append(last + 1 - patterns.lengths[pattern_ids], prior_first),
        np.append(last + 1, prior_end),
        len(words),
    )
    runs = run_offsets(is_hit, text_ids)
    first = runs[:-1][is_hit[runs[:-1]]]
    end = runs[1:][is_hit[runs[:-1]]]
    text_starts = words.offsets[text_ids[first]]
    spans = pa.StructArray.from_arrays(
        [*words.character_ranges(first, end), first - text_starts, end - text_starts],
        ["start", "end", "first_word", "end_word"],
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": np.bincount(text_ids[is_hit], minlength=len(texts)),
        "item_ids": [sorted(ids) for ids in item_ids],
        "hit_spans": to_lists(text_ids[first], spans, len(texts)),
    }
