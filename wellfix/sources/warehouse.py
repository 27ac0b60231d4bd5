"""Storage layout for the jobs' tables, landings, exports and run reports."""

import json
import logging
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.operators.shaping import union_all
from wellfix.scratch import new_scratch_dir
from wellfix.sources import files
from wellfix.sources.tables import BatchTable, KeyedTable, Table, quote_sql_string

_MARKER_FILE = "_WELLFIX_WAREHOUSE"
_log = logging.getLogger(__name__)


class Warehouse:
    """A root folder in shared storage, with one catalog schema per layer.

    The layers are `bronze`, `silver` and `gold` for data, `quarantine` for rejected input and
    `state` for incremental job state. `prefix` is prepended to the schema names, so that
    several warehouses can share a catalog.

    Jobs overwrite their own tables and landings under the root, so a warehouse can only be initialized
    in a new or empty folder, which it claims with a marker file.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"([a-z][a-z0-9_]*)?", prefix):
            raise ValueError(f"{prefix!r} cannot start a schema name.")
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.prefix = prefix
        self._layers: set[str] = set()
        if not files.exists(spark, self.folder(_MARKER_FILE)):
            if files.list_folder(spark, self.root):
                raise ValueError(
                    f"{self.root} holds other files, so it cannot become a warehouse."
                )
            files.write_text(spark, self.folder(_MARKER_FILE), "")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """A new, empty warehouse under `spark.checkpoint.dir`, for a run that is given none."""
        return cls(
            spark, new_scratch_dir(spark, "warehouse"), f"run_{uuid.uuid4().hex[:12]}_"
        )

    def folder(self, *parts: str) -> str:
        """Return a path under the root. Each part must be a plain name, which prevents path traversal."""
        if not parts or not all(re.fullmatch(r"\w[\w.-]*", part) for part in parts):
            raise ValueError(f"{parts} does not name a folder in the warehouse.")
        return "/".join([self.root, *parts])

    def schema(self, layer: str) -> str:
        """Return a layer's schema name, creating the schema if it does not exist."""
        name = self.prefix + layer
        layer_path = self.folder(layer)
        if layer not in self._layers:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {quote_sql_string(layer_path)}"
            )
            catalog_path = files.qualify_path(
                self.spark, unquote(self.spark.catalog.getDatabase(name).locationUri)
            )
            if catalog_path != layer_path:
                raise ValueError(
                    f"Schema {name} belongs to {catalog_path}. Give this warehouse another prefix."
                )
            self._layers.add(layer)
        return name

    def table(self, layer: str, name: str) -> Table:
        return Table(
            self.spark, f"{self.schema(layer)}.{name}", self.folder(layer, name)
        )

    def batch_table(self, layer: str, name: str, by: str | None = None) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.schema(layer)}.{name}", self.folder(layer, name), by
        )

    def keyed_table(self, layer: str, name: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.schema(layer)}.{name}", self.folder(layer, name), key
        )

    def stored_tables(self, layer: str) -> dict[str, DataFrame]:
        """Return a layer's fully written tables by name, including those from other sessions. No data is written."""
        layer_path = self.folder(layer)
        entries = files.list_folder(self.spark, layer_path)
        tables = {}
        for entry in entries:
            name = entry.removesuffix("_log")
            if f"{name}.key" in entries:
                tables[name] = KeyedTable.stored_at(
                    self.spark, f"{self.schema(layer)}.{name}", f"{layer_path}/{name}"
                )
            elif re.fullmatch(r"\w+", entry):
                has_batches = any(
                    child.startswith("_batch=")
                    for child in files.list_folder(self.spark, f"{layer_path}/{entry}")
                )
                tables[entry] = (self.batch_table if has_batches else self.table)(
                    layer, entry
                )
        return {name: table.read() for name, table in tables.items() if table.exists()}

    def row_counts(self, layer: str) -> DataFrame:
        """Return the `table_name` and `row_count` of every stored table in a layer."""
        count_dfs = (
            df.select(F.lit(name).alias("table_name"), F.expr("count(*) AS row_count"))
            for name, df in self.stored_tables(layer).items()
        )
        return union_all(
            [
                self.spark.sql("SELECT '' AS table_name, 0L AS row_count LIMIT 0"),
                *count_dfs,
            ]
        )

    def report(self, job: str, **metrics: float | None) -> None:
        """Log a job's metrics and save them to `reports/<job>.json`, overwriting the previous report."""
        _log.info("%s: %s", job, metrics)
        files.write_text(
            self.spark, self.folder("reports", f"{job}.json"), json.dumps(metrics)
        )

    def reported(self, job: str) -> dict[str, float | None]:
        """Return the metrics that a job last reported."""
        return json.loads(
            files.read_text(self.spark, self.folder("reports", f"{job}.json")) or "{}"
        )
