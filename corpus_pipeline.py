"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Stages preserve their input columns. Null text is treated as empty, IDs may be null or duplicated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.llm import jobs, mixing, repeats
from wellfix.llm.decontamination import with_benchmark_hits
from wellfix.llm.frames import stored, unwrap_rows, wrap_rows
from wellfix.llm.near_duplicates import remove_near_duplicates


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold."""
    scored_df = jobs.with_toxicity(
        wrap_rows(docs, "doc_id", "text"),
        jobs.read_corpus_table(spark, sf_dir, "labels"),
    )
    return unwrap_rows(scored_df.filter(F.col("toxicity") < jobs.TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once. Drop a document only if the removal leaves it blank."""
    wrapped_df = wrap_rows(docs, "doc_id", "text")
    spans_df = repeats.with_repeated_spans(
        wrapped_df, repeats.LONG_BYTES, min_words=repeats.LONG_WORDS
    )
    remainder_df = repeats.with_remainder(spans_df)
    is_unchanged = F.size("repeated_spans") == 0
    updated_row = F.col("row").withField("text", F.col("remainder"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("remainder").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = remainder_df.filter(is_unchanged | F.col("remainder").rlike(r"\S"))
    return unwrap_rows(
        filtered_df.select(
            F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    hits_df = with_benchmark_hits(
        wrap_rows(docs, "text"), jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )
    return unwrap_rows(hits_df.filter("n_hit = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning one row per sampled document and `epoch`."""
    sized_df = wrap_rows(docs, "doc_id", "source", jobs.word_count().alias("size"))
    mixed_df = jobs.mix_by_quality(
        sized_df, jobs.read_corpus_table(spark, sf_dir, "labels")
    )
    return unwrap_rows(mixing.explode_copies(mixed_df), "epoch")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage for the next stage."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
