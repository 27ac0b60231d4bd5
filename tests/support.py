"""Test helpers for building small input tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellfix import plain_sql
from wellfix.sources.dataset import SCHEMAS


def write_tables(folder: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(list(rows_by_table.get(name, [])), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql).arrow())


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the library's reference SQL statement `name` and return its rows."""
    return run_sql(data_dir, plain_sql.render_statement(name)).to_pylist()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if isinstance(value, float)
    ]
    return [value is None for value in row], non_floats, floats


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-8,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    row_count_message = f"{len(actual)} rows for {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} is not {expected_row} ({row_count_message})"
    assert len(actual) == len(expected), row_count_message


def assert_matches_reference(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that `df` matches the result of the library's reference SQL statement `name`."""
    assert_equals_sql(df, data_dir, plain_sql.render_statement(name))


def assert_equals_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of `sql`."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_rows_equal(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run `action` and return the shuffle write bytes of each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
