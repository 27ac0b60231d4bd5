"""All documents in this module, including the toxic one, are synthetic test data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
)
from tests.support import assert_rows_equal
from wellfix.llm.frames import stored
from wellfix.llm.jobs import read_corpus_table

pytestmark = pytest.mark.side_by_side
RESULT_COLUMNS = ["toxicity", "remainder", "n_hit", "size", "quality", "copies"]


def write_corpus(folder, texts):
    extra_columns = {
        name: pa.array([name] * len(texts), pa.string())
        for name in CONFLICTING_COLUMNS + RESULT_COLUMNS
    }
    tables = {
        "documents": {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(
                [[None, "web"][doc_id % 2] for doc_id in range(len(texts))], pa.string()
            ),
            "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
            **extra_columns,
        },
        "labels": {"doc_id": [0], "quality": [1], "toxic": [0]},
        "benchmark": {"item_id": [0], "text": [random_text("question", 15)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path_factory):
    passage = random_text("passage", 51)
    texts_by_name = {
        "clean": random_text("clean", 100),
        "null": None,
        "toxic": random_text("toxic", 50) + ". You worthless idiot, I will hurt you.",
        "original": random_text("original", 300),
        "exact copy": random_text("original", 300),
        "near copy": random_text("original", 295),
        "sharing": f"{random_text(1, 80)}1{passage}1",
        "also sharing": f"2{passage}2{random_text(2, 80)}",
        "only shared": passage,
        "leaking": f"{random_text(3, 80)} {random_text('question', 12)}",
    }
    folder = write_corpus(
        tmp_path_factory.mktemp("corpus"), list(texts_by_name.values())
    )
    names = list(texts_by_name)
    docs = read_corpus_table(spark, folder, "documents")
    input_dtypes = docs.dtypes
    remaining_names = set(names)
    removed_by_stage = [
        {"toxic"},
        {"exact copy", "near copy"},
        {"only shared"},
        {"leaking"},
    ]
    for (_, stage), removed_names in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs, remaining_names = (
            stored(stage(spark, docs, folder)),
            remaining_names - removed_names,
        )
        rows_by_name = {names[row.doc_id]: row for row in docs.collect()}
        assert docs.dtypes == input_dtypes and set(rows_by_name) == remaining_names

    expected_texts = texts_by_name | {
        name: texts_by_name[name].replace(passage, "")
        for name in ("sharing", "also sharing")
    }
    assert all(
        row.text == expected_texts[name] and row.n_chars == len(row.text or "")
        for name, row in rows_by_name.items()
    )
    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert_conflicting_columns_preserved(mixed_rows)
    assert all(row[name] == name for row in mixed_rows for name in RESULT_COLUMNS)
    assert {names[row.doc_id] for row in mixed_rows} <= remaining_names and {
        row.epoch for row in mixed_rows
    } == {0, 1}


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(spark):
    def make_single_letter_words(seed, n_words):
        return " ".join(random.Random(seed).choices("adeilnorstu", k=n_words))

    min_passage, fifty_words, overlapped, long_passage = (
        make_single_letter_words(1, 51),
        make_single_letter_words(2, 50),
        make_single_letter_words(3, 55),
        random_text("long", 60),
    )
    fifty_words, overlapped = (
        " ".join(word * 2 for word in text.split())
        for text in (fifty_words, overlapped)
    )
    trimmed_by_input = {
        f"é1 {min_passage} 1": "é1  1",
        f"2 {min_passage} {long_passage} 2": "2 2",
        f"3 {long_passage} 3 {min_passage}": "33 ",
        "4 " + "ha " * 52 + "4": "4  4",
    }
    unchanged_texts = [
        None,
        "",
        f"5 {fifty_words} 5",
        f"6 {fifty_words} 6",
        min_passage.upper(),
        overlapped,
        overlapped[:119],
        overlapped[45:],
    ]
    expected_by_input = trimmed_by_input | {text: text for text in unchanged_texts}
    docs = documents(spark, enumerate([*expected_by_input, min_passage]))
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert_rows_equal(
        result_df.select("doc_id", "text"), enumerate(expected_by_input.values())
    )


def test_empty_corpus(spark, tmp_path_factory):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_corpus(tmp_path_factory.mktemp("corpus"), [])
        ).collect()
        == []
    )
