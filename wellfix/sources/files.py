"""Utilities for small files and folder listings on any Hadoop-compatible file system configured in Spark."""

import time
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.scratch import new_scratch_dir
from wellfix.session import shuffle_partitions, temporary_settings

# By default a file stream silently skips any file that is a week older than the newest it has seen.
ANY_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}
# Spark's default open cost is 4 MB per file, so a 128 MB partition holds at most 32 files, however small
# they are. This setting raises the limit to 2,048.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set ascending modification times on a folder's files, so a file stream processes them in name order."""
    fs, _ = _get_filesystem_and_path(spark, folder)
    now_ms = time.time_ns() // 1_000_000
    for index, name in enumerate(list_folder(spark, folder)):
        fs.setTimes(
            _get_filesystem_and_path(spark, f"{folder}/{name}")[1], now_ms + index, -1
        )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_filesystem_and_path(spark, new_path)[1]
    ):
        raise OSError(f"Cannot rename {path} to {new_path}.")


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it on exit."""
    path = new_scratch_dir(spark, label)
    try:
        yield path
    finally:
        _remove(spark, path)


@contextmanager
def safety_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a timestamped folder path under `parent`. The folder is deleted on success and kept on failure."""
    path = f"{parent}/{time.time_ns()}"
    yield path
    _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def file_name_from_uri(uri_expr: str) -> Column:
    """Return the URL-decoded last segment of a URI as a `file_name` column."""
    return F.expr(
        f"url_decode(replace(substring_index({uri_expr}, '/', -1), '+', '%2B')) AS file_name"
    )


def input_file_names(df: DataFrame) -> DataFrame:
    """Return the distinct `file_name`s of a DataFrame's input files, including empty files that yield no rows."""
    uris = df.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(df.inputFiles(), pa.string())})
    )
    return uris.select(file_name_from_uri("uri")).distinct()


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism. By default Spark starts one task per folder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            shuffle_partitions(spark)
        )
    }


def use_listing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies `listing_settings` while a file source is opened."""
    return temporary_settings(spark, listing_settings(spark))


def small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session with a low file open cost, unless one is already set, to pack many small files per task.

    A scan is split into tasks only at execution time, using the settings of the session that created it.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (_SMALL_FILE_SETTINGS | spark.conf.getAll).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def listing_session(spark: SparkSession) -> SparkSession:
    """Return a `small_files_session` with `listing_settings` applied permanently, for streaming many files.

    A stream lists each micro-batch's files long after it has started, using the current settings of the
    session that created it. By default that listing runs one task per file.
    """
    session = small_files_session(spark)
    for key, value in listing_settings(spark).items():
        session.conf.set(key, value)
    return session
