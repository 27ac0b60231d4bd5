import os

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_rows_equal
from wellfix.llm import jobs
from wellfix.llm.token_counts import (
    TokenRollup,
    count_tokens,
    deletion_deltas,
    inserted,
    revised,
)

pytestmark = pytest.mark.side_by_side


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_token_counts(texts):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def make_docs_with_metadata(spark, texts):
    return documents(spark, enumerate(texts)).selectExpr(
        "*", "'web' AS source", "string(NULL) AS lang"
    )


def counts(spark, *rows):
    return spark.createDataFrame(
        rows,
        "source string, lang string, tokenizer string, n_bytes long, n_tokens long",
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> isn't special",
        random_text("long", 20_000),
    ]
    if name.endswith(".model"):
        tokenizer = sentencepiece.SentencePieceProcessor(model_file=vocabulary(name))
        expected = [len(tokenizer.encode(text or "")) for text in texts]
    else:
        expected = bpe_token_counts(texts)
    assert_rows_equal(
        count_tokens(make_docs_with_metadata(spark, texts), vocabulary(name)).select(
            "doc_id", "n_tokens"
        ),
        enumerate(expected),
    )


def test_very_long_character_runs_are_not_truncated(spark):
    counts_df = count_tokens(
        make_docs_with_metadata(spark, [" " * 1_100_000, "a" * 200_000]),
        vocabulary("byte_bpe_50k.tiktoken"),
    )
    assert_rows_equal(
        counts_df.select("n_bytes", "n_tokens"),
        [(1_100_000, 1_100_000), (200_000, 50_000)],
    )


def test_long_run_counts_match_reference_tokenizer(spark):
    runs = [
        "hello," * 10_000,
        "the" * 20_000,
        "x" + "\n" * 40_001,
        "\t" + "\n" * 40_002,
        "x\x1c" + " " * 20_001,
    ]
    texts = [
        run + suffix
        for run in runs
        for suffix in ("", "word", " word", "'s", "\x1c!", run)
    ]
    counts_df = count_tokens(
        make_docs_with_metadata(spark, texts), vocabulary("byte_bpe_50k.tiktoken")
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"), enumerate(bpe_token_counts(texts))
    )


def test_deltas_accumulate_and_commits_are_idempotent(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("rollup"))
    duplicate_row = ("a", "en", "v1", 40, 10)
    updated_row = ("a", None, "v1", 9, 3)
    deleted_row = (None, "de", "v1", 8, None)
    batches = {
        "nothing": inserted(counts(spark)),
        "load/1": inserted(
            counts(spark, duplicate_row, duplicate_row, updated_row, deleted_row)
        ),
        "edit": revised(
            counts(spark, updated_row), counts(spark, ("a", None, "v1", 20, 7))
        ),
        "removal": deletion_deltas(counts(spark, deleted_row)),
        "recount": revised(
            counts(spark, duplicate_row), counts(spark, ("a", "en", "v2", 40, 8))
        ),
    }
    assert TokenRollup(spark, root).totals().collect() == []
    assert all(
        TokenRollup(spark, root).commit(batch_id, deltas)
        for batch_id, deltas in batches.items()
    )
    assert not any(
        TokenRollup(spark, root).commit(batch_id, deltas)
        for batch_id, deltas in batches.items()
    )
    expected = [
        ("a", "en", "v1", 1, 40, 10),
        ("a", "en", "v2", 1, 40, 8),
        ("a", None, "v1", 1, 20, 7),
    ]
    assert_rows_equal(TokenRollup(spark, root).totals(), expected)


def test_failed_batch_leaves_totals_unchanged_and_can_be_retried(
    spark, tmp_path_factory
):
    rollup = TokenRollup(spark, str(tmp_path_factory.mktemp("rollup")))
    counts_df = counts(spark, ("a", "en", "v1", 4, 1))
    with pytest.raises(PySparkException):
        rollup.commit(
            "first",
            inserted(
                counts_df.withColumn("n_tokens", F.raise_error("lost").cast("long"))
            ),
        )
    with pytest.raises(ValueError, match="does not match"):
        rollup.commit("first", deletion_deltas(counts_df))
    assert rollup.commit("first", inserted(counts_df))
    assert_rows_equal(rollup.totals(), [("a", "en", "v1", 1, 4, 1)])


@pytest.mark.parametrize(
    ("rival", "is_applied", "docs"), [("other", True, 2), ("own", False, 1)]
)
def test_concurrent_commits_apply_each_batch_exactly_once(
    spark, tmp_path_factory, rival, is_applied, docs
):
    root = str(tmp_path_factory.mktemp("rollup"))
    batch_deltas = inserted(counts(spark, ("a", "en", "v1", 4, 1)))

    class RollupWithConcurrentWriter(TokenRollup):
        def _write_sum(self, totals, deltas):
            TokenRollup(spark, root).commit(rival, batch_deltas)
            return super()._write_sum(totals, deltas)

    assert (
        RollupWithConcurrentWriter(spark, root).commit("own", batch_deltas)
        == is_applied
    )
    assert_rows_equal(
        TokenRollup(spark, root).totals(), [("a", "en", "v1", docs, 4 * docs, docs)]
    )


def test_duplicate_commit_version_raises(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("rollup")
    TokenRollup(spark, str(root)).commit("first", inserted(counts(spark)))
    (root / "commits" / f"{0:012d}-rival-folder").touch()
    with pytest.raises(RuntimeError, match="Two batches"):
        TokenRollup(spark, str(root)).totals()


def test_job_matches_reference_totals_on_sample_data(spark, tables):
    docs = pq.read_table(f"{tables('sf0.001')}/documents.parquet")
    docs = docs.append_column("tokens", [bpe_token_counts(docs["text"].to_pylist())])
    expected = docs.group_by(["source", "lang"]).aggregate(
        [("tokens", "count"), ("tokens", "sum")]
    )
    actual = jobs.token_totals(spark, tables("sf0.001")).select(
        "source", "lang", "n_docs", "n_tokens"
    )
    assert_rows_equal(actual, zip(*expected.to_pydict().values()))
