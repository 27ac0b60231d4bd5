"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix import plain_sql

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "node",
    "block",
    "count",
    "start",
    "id_hash",
    "origin",
    "weight",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "é",
    "\x00",
    "one",
    "no break here",
    "🛢 " * 3,
    "x" * 5000,
]


def random_text(seed: object, num_words: int) -> str:
    """Generate random words that rarely repeat, some containing multibyte characters."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("bcfghjkmpqvwxzéß", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes the conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def ascii_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    """Run a reference SQL query against the corpus tables in DuckDB and return its rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(plain_sql.render_statement(query_name)).fetchall()
