"""Distribute the library to the Python workers of executors that do not have it installed."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wellfix.scratch import new_scratch_dir
from wellfix.sources.files import write_bytes

_PACKAGE_DIR = Path(__file__).parent
_SHIPPING_LOCK = threading.Lock()
_SHIPPED_CONTEXTS = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the source files and distribute them to executors through shared storage, once per application.

    Does nothing if the library was submitted as an archive, because the executors already have it.
    """
    with _SHIPPING_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{new_scratch_dir(spark, 'library')}.zip"
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
