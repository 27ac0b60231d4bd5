import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.llm.test_suffix_tree import ReferenceSuffixTree, make_patterned_text
from tests.support import assert_rows_equal, measure_shuffle_bytes
from wellfix.llm import suffix_tree, tally
from wellfix.llm.suffix_tree import SuffixTree, TreeSettings
from wellfix.llm.token_windows import RARE_CODE


def test_scores_match_reference_with_many_shards_and_vocabulary_exceeding_code_space(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "BATCH_BYTES", 16_000)
    train_texts = [
        *EDGE_CASE_TEXTS,
        random_text("wide", 90_000),
        make_patterned_text("long", 20_000),
        *[random_text("copied", 30)] * 12,
    ]
    eval_rows = list(
        enumerate(
            [*train_texts, make_patterned_text("new", 300), random_text("new", 300)]
        )
    )
    tree = SuffixTree.train(documents(spark, enumerate(train_texts)))
    reference = ReferenceSuffixTree(train_texts, TreeSettings(min_share=0))
    assert len(reference.followers[()]) > RARE_CODE and tree.n_contexts == len(
        reference.retained
    )
    assert_rows_equal(
        tree.score(documents(spark, eval_rows)),
        [(doc_id, *reference.score(text)) for doc_id, text in eval_rows],
    )


@pytest.mark.parametrize("min_divergence", [0.02, 0.6])
def test_training_corpus_scores_match_reference_with_skewed_held_out_data(
    spark, monkeypatch, min_divergence
):
    monkeypatch.setattr(tally, "KEYS_PER_SHARD", 1500)
    # Both tokens are equally likely after "x" or "y", so these contexts are retained only as suffixes of longer ones.
    train_texts = [
        *EDGE_CASE_TEXTS,
        "x x y y " * 500,
        make_patterned_text("long", 3000),
        *["seldom seen pair"] * 12,
    ]
    rows = list(
        enumerate(
            [
                *train_texts,
                make_patterned_text("new", 300),
                random_text("new", 300),
                "seldom seen pair " * 2000,
                None,
            ]
        )
    )
    settings = TreeSettings(min_divergence=min_divergence)
    tree = SuffixTree.train(
        documents(spark, rows), settings, held_out=F.col("doc_id") >= len(train_texts)
    )
    reference = ReferenceSuffixTree(train_texts, settings)
    assert_rows_equal(
        tree.score(), [(doc_id, *reference.score(text)) for doc_id, text in rows]
    )


def test_corpus_is_shuffled_once_for_training_and_scoring(spark):
    docs = documents(
        spark, ((seed, make_patterned_text(seed, 5000)) for seed in range(20))
    )
    reused_scores = []
    recomputed_scores = []
    tree = SuffixTree.train(docs)
    reused_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: reused_scores.extend(tree.score().collect())
    )
    recomputed_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: recomputed_scores.extend(tree.score(docs).collect())
    )
    assert_rows_equal(reused_scores, recomputed_scores)
    assert 0 < sum(reused_shuffle_bytes) < 0.6 * sum(recomputed_shuffle_bytes)
