"""Helpers that materialize intermediate results in shared storage, so they survive executor loss."""

import atexit
import posixpath
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from wellfix.session import is_local

_CHECKPOINT_DIR_LOCK = threading.Lock()


def _local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="wellfix-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _CHECKPOINT_DIR_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir and posixpath.normpath(urlparse(configured_dir).path) not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(_local_temp_dir())
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """The path of a new folder under `spark.checkpoint.dir`.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    return f"{_ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` once and truncate its lineage with a reliable checkpoint."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialize `df` like `reliable_checkpoint`, but as Parquet, so downstream reads benefit from column pruning."""
    staging_dir = new_scratch_dir(df.sparkSession, "staged")
    df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)
