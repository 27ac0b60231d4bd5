"""Jobs that run the corpus operators on a directory of tables, with production settings.

The directory contains `documents`, `labels`, `benchmark`, `embeddings` and `conversations` as
`<name>.parquet`. Each job reads only the tables it needs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.llm import chat, knn, mixing, repeats, token_counts
from wellfix.llm.decontamination import with_benchmark_hits
from wellfix.llm.frames import ROW_KEY, row_key, stored, unwrap_rows, wrap_rows
from wellfix.llm.licenses import LicenseClassifier
from wellfix.llm.near_duplicates import cluster_near_duplicates
from wellfix.llm.suffix_tree import SuffixTree
from wellfix.llm.toxicity import ToxicityScorer
from wellfix.operators.skew import salted_join
from wellfix.scratch import new_scratch_dir

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (3, 1, 2)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold excluded from training. A null `doc_id` is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add toxicity scores from a grammar-based model trained on two thirds of the labels."""
    return ToxicityScorer().fit(docs, labels.filter(~_is_held_out(3))).with_scores(docs)


def word_count() -> Column:
    """Count the words in `text`, splitting on ASCII whitespace."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def mix_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Mix documents that have a `size` column, with weight 2 if labelled good, 1 if unlabelled and 0.5 if poor."""
    weights = labels.groupBy("doc_id").agg(
        F.pow(2, 2 * F.avg("quality") - 1).alias("quality")
    )
    weighted_docs = unwrap_rows(
        salted_join(wrap_rows(docs, "doc_id"), weights, ["doc_id"], "left"), "quality"
    )
    return mixing.mix_sources(
        stored(weighted_docs), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document and classify them by license family."""
    classified = LicenseClassifier.train().with_licenses(
        read_corpus_table(spark, data_dir, "documents")
    )
    return classified.select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("notices").alias("n_notices"),
        F.array_max("notices.probability").alias("probability"),
        F.array_max("notices.similarity").alias("similarity"),
        F.to_json("notices").alias("notices"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those whose labels were held out."""
    scored = with_toxicity(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return scored.select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
        "n_clauses",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree trained on four fifths of the corpus, and with a root-only baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tree = SuffixTree.train(docs, held_out=_is_held_out(5))
    return tree.score().select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_depth",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match a benchmark passage, and the benchmark items matched."""
    hits = with_benchmark_hits(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top `k` neighbours by inner product of each embedding whose id is a multiple of `query_every`.

    Components are quantized by rounding down to multiples of 1/1024, so that scores are exact. Vectors
    with a component that is non-finite or would overflow a 64-bit integer are excluded.
    """
    quantize_expr = "transform(embedding, x -> if(abs(double(x)) < pow(2, 53), floor(1024 * double(x)), NULL)) AS vector"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    return knn.top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    mixed = mix_by_quality(doc_sizes, read_corpus_table(spark, data_dir, "labels"))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and size of each document's cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def _format_text_turns(turns: DataFrame) -> DataFrame:
    return chat.format_conversations(
        turns.withColumn("parts", F.array(chat.part("text", text=F.col("text"))))
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as training examples, with the spans over which loss is computed."""
    return _format_text_turns(read_corpus_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Audit the chat template by formatting plain `text` turns, parsing them back and hashing each conversation.

    SHA-256 cannot be combined from partial results, so a conversation's segments are concatenated before hashing.
    """
    parsed = _format_text_turns(turns).withColumns(
        {
            "turns": chat.parse_turns(F.col("formatted")),
            "trained": F.array_join(
                chat.extract_span_texts(F.col("formatted"), F.col("loss_spans")), ""
            ),
        }
    )
    plain_text_expr = r"array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), '') AS plain"
    conversations = parsed.groupBy("conv_id").agg(
        F.expr("sum(size(turns)) AS n_turns"),
        F.expr(
            f"sort_array(collect_list(struct(segment, {plain_text_expr}, trained))) AS segments"
        ),
        F.expr("sum(length(formatted)) AS formatted_chars"),
        F.expr("sum(n_tokens) AS n_tokens"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(segments.plain, ''), 256) AS turns_sha256",
        "bigint(length(array_join(segments.trained, ''))) AS loss_chars",
        "sha2(array_join(segments.trained, ''), 256) AS loss_sha256",
        "formatted_chars",
        "n_tokens",
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str = "",
    rollup_dir: str = "",
    batch: str = "",
) -> DataFrame:
    """Commit the documents' token counts to the rollup, and return totals by source, language and tokenizer version.

    `vocabulary` defaults to `byte_bpe_50k.tiktoken` in `TOKENIZER_DIR`, `rollup_dir` to a new scratch
    directory, and `batch` to the input directory followed by the vocabulary's file name.
    """
    vocabulary = vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    rollup = token_counts.TokenRollup(
        spark, rollup_dir or new_scratch_dir(spark, "token-totals")
    )
    rollup.commit(
        batch or f"{data_dir} {os.path.basename(vocabulary)}",
        token_counts.inserted(counts),
    )
    return rollup.totals()


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_bytes: int = 400,
    long_passages: bool = False,
) -> DataFrame:
    """Return per-document statistics after removing passages that occur more than once.

    A passage of over fifty words is often shorter than `min_bytes` and is therefore kept. With
    `long_passages`, a second pass finds those too and reports the bytes they cover in `n_passage_bytes`.
    """
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    deduplicated = repeats.with_remainder(
        repeats.with_repeated_spans(docs, min_bytes), as_text=False
    )
    stats = deduplicated.select("*", *row_key()).selectExpr(
        *ROW_KEY,
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "bigint(octet_length(text) - length(remainder)) AS n_removed",
        "bigint(size(repeated_spans)) AS n_spans",
        "sha2(remainder, 256) AS kept_sha256",
    )
    return (
        repeats.with_long_passage_bytes(stats, docs) if long_passages else stats
    ).drop(*ROW_KEY)
