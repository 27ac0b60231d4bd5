import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
)
from tests.support import assert_rows_equal, get_executed_plan
from wellfix.llm import bwt, jobs
from wellfix.llm.frames import find_hot_row_keys
from wellfix.llm.repeats import with_remainder, with_repeated_spans


def brute_force_repeats(texts, width):
    """Yield each text's repeated spans and remaining bytes by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [hash(text[start : start + width]) for start in range(len(text) - width + 1)]
        for text in texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    for text, hashes in zip(texts, hashes_by_text):
        is_repeated = np.zeros(len(text), bool)
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                is_repeated[start : start + width] = True
        boundaries = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[0::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~is_repeated].tobytes()


def assert_matches_brute_force(spark, rows, width, **options):
    actual = with_remainder(
        with_repeated_spans(documents(spark, rows), width, **options), as_text=False
    ).collect()
    assert_conflicting_columns_preserved(actual)
    expected = brute_force_repeats([text for _, text in rows], width)
    assert_rows_equal(
        [
            (row.doc_id, list(map(tuple, row.repeated_spans)), row.remainder)
            for row in actual
        ],
        [
            (doc_id, spans, None if text is None else remainder)
            for (doc_id, text), (spans, remainder) in zip(rows, expected)
        ],
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 3), max_size=150), st.integers(1, 70), st.integers(1, 3))
def test_suffix_and_lcp_arrays_are_correct_up_to_limit(symbols, limit, n_repeats):
    symbols = [*symbols * n_repeats, 0]
    suffix_array = bwt.build_suffix_array(np.array(symbols, np.uint16), limit)
    prefixes = [symbols[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(symbols))
    )
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert (
        bwt.build_lcp_array(np.array(symbols, np.uint16), suffix_array, limit).tolist()
        == expected
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("task_bytes", [1 << 19, 700])
def test_edge_cases_with_and_without_partition_splitting(splitting_spark, task_bytes):
    shared_text = random_text("shared", 200)
    long_text = random_text("long", 20_000)
    at_width, below_width = (
        random_text(seed, 200).encode("ascii", "ignore").decode()[:size]
        for seed, size in [(1, 400), (2, 399)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{delimiter}{passage}{delimiter}"
            for passage in (at_width, below_width)
            for delimiter in "12"
        ),
        *(shared_text[: 20 * i] + "!" + shared_text[20 * i + 1 :] for i in range(60)),
        long_text + long_text[32_000:34_000],
        "ab" * 200 + "a",
        "cd" * 201,
        random_text("half", 40),
        random_text("other half", 40),
        random_text("half", 40) + random_text("other half", 40),
    ]
    duplicate_row = (500, random_text("twice", 90))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (500, random_text(3, 90)),
        (None, random_text(4, 90)),
        (None, shared_text),
    ]
    assert_matches_brute_force(splitting_spark, rows, 400, task_bytes=task_bytes)


@pytest.mark.side_by_side
@pytest.mark.parametrize(("width", "task_bytes"), [(2, 5000), (13, 60), (16, 5000)])
def test_random_texts_over_binary_alphabet(spark, width, task_bytes):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(spark, rows, width, task_bytes=task_bytes)


@pytest.mark.side_by_side
def test_hot_row_keys_use_salted_join(splitting_spark):
    hot_text = random_text("flood", 30)
    rows = (
        [(1, hot_text)] * 100
        + [(None, None)] * 100
        + [(None, random_text(seed, 30) + hot_text) for seed in range(30)]
    )
    assert_matches_brute_force(splitting_spark, rows, 100)
    assert len(find_hot_row_keys(documents(splitting_spark, rows)).slices) == 2
    assert "_salt" in get_executed_plan(
        with_repeated_spans(documents(splitting_spark, rows), 100)
    )


@pytest.mark.side_by_side
def test_empty_corpus(spark):
    assert with_remainder(with_repeated_spans(documents(spark, []))).collect() == []


@pytest.mark.side_by_side
def test_remainder_drops_multibyte_character_split_by_span(spark):
    docs = documents(
        spark, [(1, "1 the same é"), (2, "2 the same è")]
    ).withColumnRenamed("key", "REMAINDER")
    result_df = with_remainder(with_repeated_spans(docs, 8))
    assert_rows_equal(result_df.select("doc_id", "remainder"), [(1, "1"), (2, "2")])


@pytest.mark.side_by_side
def test_job_matches_brute_force_on_sample_data(spark, tables):
    docs = pq.read_table(f"{tables('sf0.001')}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remainder),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )
        for doc_id, text, (spans, remainder) in zip(
            docs["doc_id"], docs["text"], brute_force_repeats(docs["text"], 400)
        )
    ]
    assert_rows_equal(jobs.repeated_passages(spark, tables("sf0.001")), expected)


@pytest.mark.side_by_side
def test_job_reports_repeated_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path_factory
):
    # Synthetic passages: two with over fifty words but under 400 bytes, and one with exactly fifty words.
    word_counts = {"abc": 60, "d": 51, "e": 50}
    sixty_words, fifty_one_words, fifty_words = (
        " ".join(f"{stem}{i}" for i in range(n_words))
        for stem, n_words in word_counts.items()
    )
    texts = [
        sixty_words,
        sixty_words,
        fifty_one_words,
        fifty_one_words,
        fifty_words,
        fifty_words,
        random_text("alone", 200),
        None,
    ]
    folder = tmp_path_factory.mktemp("passages")
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        folder / "documents.parquet",
    )
    result_df = jobs.repeated_passages(spark, str(folder), long_passages=True)
    expected = [
        (doc_id, 0, len(text) if text in (sixty_words, fifty_one_words) else 0)
        for doc_id, text in enumerate(texts)
    ]
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_passage_bytes",
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_removed", "n_passage_bytes"), expected
    )
