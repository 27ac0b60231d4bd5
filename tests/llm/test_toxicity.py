"""The abusive sentences in this module are synthetic test data."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
)
from wellfix.llm import jobs
from wellfix.llm.toxicity import ToxicityScorer
from wellfix.llm.transducers import Transducer

pytestmark = pytest.mark.side_by_side

EXPECTED_EVIDENCE = {
    "What a lovely day.": 0,
    "What an IDIOT.": 1,
    "You are an idiot.": 2.5,
    "Idiot, that is you!": 2.5,
    "Thank you. The idiot left.": 1,
    "You went to town on a day with an idiot": 1,
    "You stupid idiot": 5,
    "You aren’t an idiot.": 2.5 * 0.05,
    "You are not clever, but stupid.": 1,
    "He called me an idiot.": 0.2,
    "The word “idiot” is rude, moron": 0.2 + 1,
    "I will kill you.": 1.5 * 2.5,
    "I will never hurt you.": 1.5 * 2.5 * 0.05,
    "Kill the process.": 0.1,
    "A skillful trashcan.": 0,
    "Du Dummkopf!": 2.5,
}


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_transducer_composition_sums_weights_over_all_paths():
    emit_a_or_b = Transducer.from_rule(
        "a", 0, lambda state, symbol: [("a", 1, state), ("b", 3, state)]
    )
    exactly_one_b = Transducer.from_rule(
        "ab",
        0,
        lambda b_count, symbol: [(symbol, 2, min(b_count + (symbol == "b"), 2))],
        lambda b_count: b_count == 1,
    )
    assert (
        emit_a_or_b.compose(exactly_one_b).weigh([("a", 1), ("a", 1), ("a", 0.5)])
        == (1 + 1 + 0.5) * 3 * 2**3
    )


def test_clauses_are_scored_by_matching_patterns(spark):
    expected = (
        EXPECTED_EVIDENCE
        | dict.fromkeys(EDGE_CASE_TEXTS, 0)
        | {random_text("long", 50_000) + ". You moron": 2.5}
    )
    rows = (
        ToxicityScorer()
        .with_scores(documents(spark, [(None, text) for text in expected] * 2))
        .collect()
    )
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == 2 * len(expected)
    assert {row.text: row.evidence for row in rows} == pytest.approx(expected)
    assert all(
        0 < row.toxicity < 1 and (row.toxicity >= 0.7) == (row.evidence > 2)
        for row in rows
    )
    assert {row.worst_clause for row in rows if len(row.text or "") > 10_000} == {
        "you moron"
    }


def test_fit_learns_stems_of_unknown_insults(spark):
    texts = [
        random_text(seed, 40) + (f" grumb{seed}el zorp" if seed < 15 else " grumpy")
        for seed in range(60)
    ]
    labels = make_labels(
        spark,
        [
            *((seed, int(seed < 15)) for seed in range(60)),
            (0, 0),
            (None, 1),
            (20, None),
            (60, 0),
        ],
    )
    scorer = ToxicityScorer().fit(documents(spark, enumerate([*texts, None])), labels)
    assert set(scorer.insults) == {"grumb*", "zorp"}
    scored_df = scorer.with_scores(
        documents(
            spark, enumerate(["you grumbish one", "you grumpy one", "not a zorp"])
        )
    )
    assert [row.doc_id for row in scored_df.collect() if row.toxicity >= 0.7] == [0]


def test_empty_input_leaves_scorer_unchanged(spark):
    assert (
        ToxicityScorer().fit(documents(spark, []), make_labels(spark, []))
        == ToxicityScorer()
    )
    assert ToxicityScorer().with_scores(documents(spark, [])).collect() == []


def test_job_meets_precision_and_f1_thresholds_on_held_out_documents(spark, tables):
    """About 5% of documents labeled toxic contain no abusive word, which caps recall at 0.95."""
    labels = pq.read_table(f"{tables('sf0.1')}/labels.parquet").to_pydict()
    labels_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    scores = jobs.toxicity_scores(spark, tables("sf0.1")).filter("held_out")
    rows = [row for row in scores.collect() if row.doc_id in labels_by_id]
    predicted_ids = {row.doc_id for row in rows if row.predicted}
    toxic_ids = {row.doc_id for row in rows if labels_by_id[row.doc_id]}
    assert len(predicted_ids & toxic_ids) >= 0.98 * len(predicted_ids)
    assert 2 * len(predicted_ids & toxic_ids) >= 0.95 * (
        len(predicted_ids) + len(toxic_ids)
    )
