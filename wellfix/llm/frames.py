"""DataFrame helpers for running Arrow UDFs on bounded batches, materializing steps and adding result columns.

Every operator takes documents as a DataFrame with a `text` column and, where required, `doc_id`. Other
columns may have any name. An input column with the same name as a result column is overwritten.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wellfix.functions.text import quoted
from wellfix.operators.skew import HotKeys
from wellfix.scratch import new_scratch_dir
from wellfix.shipping import ship_library
from wellfix.sources.files import working_folder

BATCH_BYTES = 4 << 20
ROW_KEY = ["id_hash", "text_hash"]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def _prepare_workers(spark: SparkSession) -> None:
    ship_library(spark)
    # Processing a text batch takes about 30 times its size in memory, so Spark's 64 MB default is too large.
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a bounded batch size."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_arrow_columns(
    docs: DataFrame, func: Callable[..., Mapping], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in `schema`. `func` takes Arrow batches of `inputs` and returns values keyed by column name."""
    _prepare_workers(docs.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def compute_columns(*arrays: pa.Array) -> pa.Array:
        results = func(*arrays)
        return pa.StructArray.from_arrays(
            [pa.array(results[field.name], field.type) for field in fields],
            fields=fields,
        )

    # Filters are not pushed below a generator, so the UDF is evaluated once however its results are used.
    result_columns = F.inline(
        F.array(F.arrow_udf(compute_columns, result_schema)(*inputs))
    )
    return docs.select(
        *map(quoted, _exclude_columns(docs.columns, result_schema.names)),
        result_columns,
    )


def _exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def wrap_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each document in a `row` struct so that its column names cannot collide with the working `columns`."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct back into top-level columns, followed by `result_columns`."""
    doc_columns = _exclude_columns(df.schema["row"].dataType.names, result_columns)
    return df.select(
        *(F.col("row")[name].alias(name) for name in doc_columns), *result_columns
    )


def content_hash() -> Column:
    """Hash the whole `row` struct, for use as a deterministic tiebreaker between documents."""
    return F.xxhash64(F.col("row").cast("string"))


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, which are non-null and equal for rows with the same `doc_id` and `text`."""
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip(["doc_id", "text"], ROW_KEY)
    ]


def find_hot_row_keys(docs: DataFrame) -> HotKeys:
    """Find the `ROW_KEY` values with too many rows for one task. `text` is read only if some `doc_id` is hot."""
    keys = docs.select(*row_key())
    hot_ids = HotKeys.find(keys, ["id_hash"])
    return HotKeys.find(keys.where(hot_ids.is_hot()), ROW_KEY) if hot_ids else hot_ids


def choose_partition_count(
    spark: SparkSession, total_size: int | None, partition_size: int
) -> int:
    """Return a partition count that keeps partitions within `partition_size`, with at least one per core."""
    return max(
        -(-(total_size or 0) // partition_size), spark.sparkContext.defaultParallelism
    )


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    try:
        if is_unset:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
        df.write.parquet(path, compression="zstd")
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so that it survives executor loss, and clean up its shuffle files."""
    return _materialize_to_parquet(df, new_scratch_dir(df.sparkSession, "stored"))


@contextmanager
def interim_storage(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` whose output is deleted when the context exits."""
    with working_folder(spark, "interim") as temp_dir:
        yield lambda df: _materialize_to_parquet(df, f"{temp_dir}/{uuid.uuid4().hex}")
