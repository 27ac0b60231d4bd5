import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    assert_conflicting_columns_preserved,
    documents,
    run_reference_sql,
)
from tests.support import assert_rows_equal
from wellfix.llm import jobs
from wellfix.llm.decontamination import with_benchmark_hits

pytestmark = pytest.mark.side_by_side
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_hits(text, items, window):
    words = ascii_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = ascii_words(item_text, WORD_PATTERN)
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        sorted(hit_positions),
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(0)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é", "7"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [
        *((item_id, make_text(rng.randrange(3, 12))) for item_id in range(14)),
        (3, make_text(6)),
        (None, make_text(7)),
    ]
    items += [(20, None), (21, "?!"), (22, "ONE"), items[0]]
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(20_000),
        *(make_text(rng.randrange(40)) for _ in range(80)),
    ]
    rows = [*enumerate(texts), (None, "one"), (None, "one")]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    actual = with_benchmark_hits(
        documents(spark, rows), benchmark_df, window=5, automaton_bytes=automaton_bytes
    ).collect()
    assert_conflicting_columns_preserved(actual)

    def get_hit_positions(row):
        return [
            position
            for span in row.hit_spans
            for position in range(span.first_word, span.end_word)
        ]

    assert_rows_equal(
        [
            (row.doc_id, row.n_words, row.n_hit, row.item_ids, get_hit_positions(row))
            for row in actual
        ],
        [(doc_id, *brute_force_hits(text, items, 5)) for doc_id, text in rows],
    )


def test_span_offsets_index_original_text(spark):
    # The benchmark item is synthetic.
    item = ("q1", "How deep is the well?", "Über 900 feet")
    benchmark_df = spark.createDataFrame([item], "item_id string, q string, a string")
    texts = [
        "ñ",
        "🛢 — HOW deep,  is\nthe WELL!? Said: Über 900 feet.",
        "the well Über 900",
    ]
    docs = documents(spark, enumerate(texts, start=1))
    rows = with_benchmark_hits(
        docs.withColumnRenamed("key", "item_ids"), benchmark_df, ["q", "a"]
    ).collect()
    passages = [
        (row.doc_id, row.text[span.start : span.end])
        for row in rows
        for span in row.hit_spans
    ]
    assert passages == [(2, "HOW deep,  is\nthe WELL"), (2, "Über 900 feet")]


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], "item_id long, text string")
    assert with_benchmark_hits(documents(spark, []), empty_df).collect() == []
    assert_rows_equal(
        with_benchmark_hits(documents(spark, [(1, "a b")]), empty_df).select(
            "n_words", "n_hit"
        ),
        [(2, 0)],
    )


def test_job_matches_reference_sql(spark, tables):
    assert_rows_equal(
        jobs.benchmark_overlap(spark, tables("sf0.01")),
        run_reference_sql(tables("sf0.01"), "benchmark_overlap"),
    )
