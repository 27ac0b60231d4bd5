"""Token counting and incremental maintenance of totals as documents are inserted, deleted and updated.

Totals are additive, so each change is a signed delta row. The cost of applying a batch depends
only on the batch and the small totals table, not on the size of the corpus.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.llm.frames import map_partitions
from wellfix.sources import files

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MEASURE_COLUMNS = ["n_docs", "n_bytes", "n_tokens"]

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"
_MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization pattern for byte-level BPE. tiktoken rank files do not include one.
_BYTE_BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on very long whitespace runs. Unlike Python, it does not
# treat the separators 0x1C to 0x1F as whitespace.
_LONG_RUN_LENGTH = 20_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{_LONG_RUN_LENGTH},}}"
)


def _make_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_BYTE_BPE_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    @cache
    def get_unsplit_encoding() -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def count(text: str) -> int:
        n_tokens, offset = 0, 0
        for run in (
            _LONG_WHITESPACE_PATTERN.finditer(text)
            if len(text) > _LONG_RUN_LENGTH
            else ()
        ):
            n_tokens += len(encoding.encode_ordinary(text[offset : run.start()]))
            # Encode the run as a single piece. If more text follows, its last character belongs to the next piece.
            offset = run.end() - (run.end() < len(text))
            n_tokens += len(
                get_unsplit_encoding().encode_ordinary(text[run.start() : offset])
            )
        return n_tokens + len(encoding.encode_ordinary(text[offset:]))

    return count


def _make_huggingface_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_huggingface_counter,
    ".model": _make_sentencepiece_counter,
}


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, the `tokenizer` version, `n_bytes` and `n_tokens` for each row.

    `vocabulary_path` is a driver-local tiktoken, Hugging Face Tokenizers or SentencePiece file. The
    version is the file name plus a digest of its content. Null text has zero tokens, and special
    tokens in the input are encoded as ordinary text.
    """
    path = Path(vocabulary_path)
    if (
        path.suffix not in _COUNTER_FACTORIES
        or path.stat().st_size > _MAX_VOCABULARY_BYTES
    ):
        raise ValueError(
            f"A vocabulary is a file of at most 64 MB that ends in one of {', '.join(_COUNTER_FACTORIES)}."
        )
    content = path.read_bytes()
    make_counter = _COUNTER_FACTORIES[path.suffix]
    version = f"{path.name}@{hashlib.sha256(content).hexdigest()[:12]}"
    broadcast_content = docs.sparkSession.sparkContext.broadcast(content)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or make_counter(broadcast_content.value)
            counts = pa.array(
                [counter(text or "") for text in batch["text"].to_pylist()], pa.int64()
            )
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    input_df = docs.select(
        "doc_id", "source", "lang", F.lit(version).alias("tokenizer"), n_bytes, "text"
    )
    return map_partitions(
        input_df, tokenize, f"{input_df.drop('text').schema.toDDL()}, n_tokens long"
    )


def _to_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measures = [F.lit(1), F.col("n_bytes"), F.col("n_tokens")]
    delta_columns = [
        (sign * F.coalesce(measure, F.lit(0))).cast("long").alias(name)
        for measure, name in zip(measures, MEASURE_COLUMNS)
    ]
    return counts.select(
        *(F.col(name).cast("string") for name in GROUP_COLUMNS), *delta_columns
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for new documents, given their `count_tokens` rows. Rows are not deduplicated."""
    return _to_deltas(counts, 1)


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given their original counts."""
    return _to_deltas(counts, -1)


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace old counts, e.g. after documents are edited, reclassified or retokenized."""
    return deletion_deltas(before).union(inserted(after))


class TokenRollup:
    """Totals by source, language and tokenizer version, stored in a shared directory.

    Each batch writes a new snapshot of the totals to its own directory, then commits it by creating an
    empty marker file whose name identifies the batch and the snapshot. An attempt that fails before
    the commit does not affect the totals. A null source or language is a regular grouping value.

    Writes use optimistic concurrency: if another writer commits first, the batch is retried against the
    new totals. If two batches commit simultaneously, every later call raises `RuntimeError`, so that
    neither is silently lost.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def _commits(self) -> list[list[str]]:
        """Return the sequence number, batch digest and snapshot ID of every commit, oldest first."""
        commits = {}
        for name in files.list_folder(self._spark, f"{self._root}/commits"):
            commit_number, digest, _ = commit = name.split("-")
            if commits.setdefault(commit_number, commit)[1] != digest:
                raise RuntimeError(
                    f"Two batches are commit {commit_number} of {self._root}. Withdraw {name} and resend it."
                )
        return list(commits.values())

    def totals(self) -> DataFrame:
        """Return `n_docs`, `n_bytes` and `n_tokens` for every non-empty group."""
        return self._totals_after(self._commits())

    def _totals_after(self, commits: list[list[str]]) -> DataFrame:
        if not commits:
            return self._spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        return self._read(commits[-1][2])

    def _read(self, snapshot_id: str) -> DataFrame:
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._root}/totals/{snapshot_id}"
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply signed deltas idempotently. Return True if applied, or False if `batch_id` was already committed.

        Raises `ValueError` and leaves the totals unchanged if the batch subtracts counts that were never added.
        """
        commits, digest = self._commits(), hashlib.sha256(batch_id.encode()).hexdigest()
        while not any(committed_digest == digest for _, committed_digest, _ in commits):
            snapshot_id = self._write_sum(self._totals_after(commits), deltas)
            invalid_row = (
                self._read(snapshot_id)
                .filter("n_docs <= 0 OR n_bytes < 0 OR n_tokens < 0")
                .first()
            )
            commit_number, commits = len(commits), self._commits()
            if len(commits) != commit_number:
                continue
            if invalid_row:
                raise ValueError(
                    f"Batch {batch_id!r} does not match what was added before: {invalid_row.asDict()}"
                )
            files.write_text(
                self._spark,
                f"{self._root}/commits/{commit_number:012d}-{digest}-{snapshot_id}",
                "",
            )
            return True
        return False

    def _write_sum(self, totals: DataFrame, deltas: DataFrame) -> str:
        """Write a new snapshot of the totals with the deltas applied, and return its ID (the directory name)."""
        new_totals = totals.unionByName(
            deltas.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)
        ).groupBy(*GROUP_COLUMNS)
        new_totals = new_totals.agg(
            *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
        )
        snapshot_id = uuid.uuid4().hex
        new_totals.filter("n_docs != 0 OR n_bytes != 0 OR n_tokens != 0").write.parquet(
            f"{self._root}/totals/{snapshot_id}"
        )
        return snapshot_id
