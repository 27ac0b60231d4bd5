"""Parquet tables in the session catalog, with three write strategies.

`Table` is fully overwritten. `BatchTable` appends one partition per load. `KeyedTable` supports
upserts and deletes. Spark's default catalog is in-memory, so a table that exists on disk but not
in the catalog is re-registered on first use.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellfix.functions.text import quoted
from wellfix.operators.skew import latest_per_key, salted_join
from wellfix.sources import files


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def _next_batch_name(batches: Sequence[str], label: str) -> str:
    return f"{len(batches):08d}_{label}"


class Table:
    """An external table registered as `name` and stored at `path`."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.path = path

    def exists(self) -> bool:
        if self.spark.catalog.tableExists(self.name):
            return True
        return (
            not files.exists(self.spark, f"{self.path}/_DROPPED")
            and self._register_stored()
        )

    def read(self) -> DataFrame:
        if not self.exists():
            raise LookupError(f"Table {self.name} has not been written yet.")
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the data and schema, and return the stored table. `df` must not read from this table."""
        df.write.saveAsTable(
            self.name, format="parquet", mode="overwrite", path=self.path
        )
        return self.read()

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Drop the table and recreate it from `df`, so that a failure leaves no stale table behind."""
        self.drop()
        return self.replace(df)

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Like `replace`, but `df` may read from this table. It is first staged to a copy that `recover` can use."""
        with files.safety_folder(self.spark, f"{self.path}.copies") as staging_path:
            df.write.parquet(staging_path)
            return self.replace(self.spark.read.schema(df.schema).parquet(staging_path))

    def recover(self) -> bool:
        """Complete an interrupted `rewrite` that left the table missing. Return whether the table exists."""
        for name in reversed(files.list_folder(self.spark, f"{self.path}.copies")):
            staging_path = f"{self.path}.copies/{name}"
            if not self.exists() and files.exists(
                self.spark, f"{staging_path}/_SUCCESS"
            ):
                self.replace(self.spark.read.parquet(staging_path))
        return self.exists()

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        self.replace(_create_empty_df(self.spark, self.read().schema))

    def drop(self) -> None:
        """Drop the table from the catalog and prevent re-registration. Its files remain until the next write."""
        if self.exists():
            files.write_text(self.spark, f"{self.path}/_DROPPED", "")
            self.spark.sql(f"DROP TABLE {self.name}")

    def _register_stored(self) -> bool:
        is_complete = files.exists(self.spark, f"{self.path}/_SUCCESS")
        if is_complete:
            self.spark.catalog.createTable(self.name, self.path, "parquet")
        return is_complete


class BatchTable(Table):
    """A table partitioned by `_batch`, with one partition per load.

    A new partition is registered in the catalog only after its files are fully written, so an interrupted
    load adds nothing. Loads may add columns, which are null for earlier rows. If `by` is set, each
    load is subpartitioned by that integer column.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str, by: str | None = None
    ):
        super().__init__(spark, name, path)
        self._by = [by] if by else []

    def batches(self) -> list[str]:
        """Return the sorted names of the stored batches."""
        if not self.exists():
            return []
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(
            {row[0].partition("/")[0].removeprefix("_batch=") for row in partitions}
        )

    def next_batch(self, label: str = "load") -> str:
        """Return the name that `append` would give a new batch with this label."""
        return _next_batch_name(self.batches(), label)

    def read(self) -> DataFrame:
        return super().read().drop("_batch")

    def read_batch(self, batch: str) -> DataFrame:
        return super().read().filter(F.col("_batch") == batch).drop("_batch")

    def read_since(self, batch: str) -> DataFrame:
        """Read `batch` and all later batches, including the `_batch` column."""
        return super().read().filter(F.col("_batch") >= batch)

    def append(self, df: DataFrame, label: str | None = None) -> str:
        """Append `df` as a new batch, unless one with the same `label` already exists. Return the batch name."""
        batches = self.batches()
        for batch in batches:
            if batch.partition("_")[2] == label:
                return batch
        batch = _next_batch_name(batches, label or "load")
        self.put(batch, df)
        return batch

    def put(self, batch: str, df: DataFrame) -> None:
        """Create or overwrite the named batch with `df`, leaving other batches unchanged."""
        batch_path = f"{self.path}/_batch={batch}"
        if self.exists():
            schema = self._widen(df.schema)
            df.write.parquet(batch_path, mode="overwrite", partitionBy=self._by)
        else:
            schema = df.schema
            writer = df.withColumn("_batch", F.lit(batch)).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(
                self.path, mode="overwrite", partitionBy=["_batch", *self._by]
            )
            self._create(schema)
        files.write_text(self.spark, f"{batch_path}/_SCHEMA", schema.json())
        self._add_partitions([batch])

    def replace(self, df: DataFrame) -> DataFrame:
        self.drop()
        self.append(df)
        return self.read()

    def _widen(self, incoming_schema: StructType) -> StructType:
        table_schema = self.read().schema
        for field in incoming_schema:
            if (
                field.name in table_schema.names
                and field.simpleString() != table_schema[field.name].simpleString()
            ):
                raise ValueError(
                    f"{self.name} has {table_schema[field.name].simpleString()}, not {field.simpleString()}."
                )
        new_fields = StructType(
            [field for field in incoming_schema if field.name not in table_schema.names]
        ).toNullable()
        if new_fields.names:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_fields.toDDL()})"
            )
        return StructType([*table_schema, *new_fields])

    def _create(self, schema: StructType) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}, _batch string) USING parquet "
            f"PARTITIONED BY ({', '.join(['_batch', *self._by])}) LOCATION {quote_sql_string(self.path)}"
        )

    def _add_partitions(self, batches: Sequence[str]) -> None:
        partitions = " ".join(
            f"PARTITION ({spec})"
            for batch in batches
            for spec in self._partitions_of(batch)
        )
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")

    def _partitions_of(self, batch: str) -> list[str]:
        batch_spec = f"_batch = {quote_sql_string(batch)}"
        if not self._by:
            return [batch_spec]
        # An empty load has no subfolder, so it needs a placeholder partition to be recorded in the catalog.
        folders = [
            name
            for name in files.list_folder(self.spark, f"{self.path}/_batch={batch}")
            if "=" in name
        ]
        return [f"{batch_spec}, {folder}" for folder in folders or [f"{self._by[0]}=0"]]

    def _register_stored(self) -> bool:
        folders = [
            name
            for name in files.list_folder(self.spark, self.path)
            if name.startswith("_batch=")
        ]
        schema_by_folder = {
            name: files.read_text(self.spark, f"{self.path}/{name}/_SCHEMA")
            for name in folders
        }
        committed_schemas = {
            name.removeprefix("_batch="): schema
            for name, schema in schema_by_folder.items()
            if schema
        }
        if committed_schemas:
            self._create(
                StructType.fromJson(
                    json.loads(max(committed_schemas.values(), key=len))
                )
            )
            self._add_partitions(list(committed_schemas))
        return bool(committed_schemas)


def _get_batch_kind(batch: str) -> str:
    return batch.split("_")[1]


class KeyedTable:
    """A table with one row per non-null key, at the cost of the changed rows per upsert.

    Parquet cannot update in place, and a batch of scattered keys would touch every file. So an
    upsert appends its changes to `<name>_log`, and the view `<name>` lays them over the last full
    snapshot. After `MAX_CHANGE_SETS` upserts a new snapshot is written. Stored files are never
    touched, so a write that is stopped loses nothing. A table has one writer at a time.
    """

    MAX_CHANGE_SETS = 24

    def __init__(self, spark: SparkSession, name: str, path: str, key: Sequence[str]):
        self.spark = spark
        self.name = name
        self.key = list(key)
        self._log = BatchTable(spark, f"{name}_log", f"{path}_log")
        self._key_file = f"{path}.key"
        self._view_text = None

    @classmethod
    def stored_at(cls, spark: SparkSession, name: str, path: str) -> "KeyedTable":
        """Open an existing table using its persisted key columns."""
        return cls(spark, name, path, files.read_text(spark, f"{path}.key").split())

    def exists(self) -> bool:
        return bool(self._log.batches())

    def read(self) -> DataFrame:
        self._publish(self._log.batches())
        return self.spark.table(self.name)

    def lookup(self, keys_df: DataFrame, *columns: str) -> DataFrame:
        """Return the current rows matching `keys_df`, which holds distinct values of some or all key columns.

        Only matching rows are merged. If `columns` are given, only those and the key columns are read.
        """
        log_df = self._log.read_since(self._live(self._log.batches())[0])
        if columns:
            log_df = log_df.select(*self.key, *columns, "_deleted", "_batch")
        # A full key is unique within a batch, but a partial key can be skewed and needs a salted join.
        if set(keys_df.columns) == set(self.key):
            return self._current(log_df.join(keys_df, self.key, "semi"))
        return self._current(salted_join(log_df, keys_df, keys_df.columns, "semi"))

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`, which may be derived from this table and may add columns."""
        self._append(
            self._log.batches(), "snapshot", df.withColumn("_deleted", F.lit(False))
        )
        return self.read()

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        self._append(
            self._log.batches(),
            "empty",
            _create_empty_df(self.spark, self._log.read().schema),
        )

    def apply(
        self, df: DataFrame, deleted: Column | None = None, label: str = ""
    ) -> None:
        """Upsert each row, or delete its key where `deleted` is true.

        `df` must have one row per key. Reapplying a `label` is a no-op.
        """
        batches = self._log.batches()
        if label and any(batch.split("_", 2)[2] == label for batch in batches):
            return
        changes_df = df.withColumn(
            "_deleted", F.lit(False) if deleted is None else deleted.eqNullSafe(True)
        )
        if not batches or _get_batch_kind(batches[-1]) == "empty":
            self._append(batches, "snapshot", changes_df.filter("NOT _deleted"), label)
        elif len(self._live(batches)) <= self.MAX_CHANGE_SETS:
            self._append(batches, "changes", changes_df, label)
        else:
            self.compact()
            self._append(self._log.batches(), "changes", changes_df, label)

    def upsert(self, df: DataFrame, check_keys: bool = True) -> dict[str, int]:
        """Like `apply`, but return inserted and updated row counts. With `check_keys`, fail on null or duplicate keys."""
        value_cols = [quoted(name) for name in df.columns if name not in self.key]
        if check_keys:
            is_valid_key = " AND ".join(
                ["count(*) = 1", *(f"{name} IS NOT NULL" for name in self.key)]
            )
            error_expr = f"raise_error('An upsert into {self.name} needs one row per non-null key.')"
            validated_row = F.expr(
                f"if({is_valid_key}, first(struct({', '.join(value_cols)})), {error_expr}) AS _row"
            )
            df = df.groupBy(*self.key).agg(validated_row).select(*self.key, "_row.*")
        existing_df = self.read() if self.exists() else df.limit(0)
        flagged_df = df.join(
            existing_df.selectExpr(*self.key, "true AS _stored"), self.key, "left"
        )
        observation = Observation()
        metrics = F.expr("count_if(_stored IS NULL) AS inserted"), F.expr(
            "count(_stored) AS updated"
        )
        self.apply(
            flagged_df.observe(observation, *metrics).select(*self.key, *value_cols)
        )
        return observation.get

    def merge(
        self, df: DataFrame, version_cols: Sequence[str], label: str = ""
    ) -> None:
        """Upsert the latest row per key by `version_cols`, unless the stored version is the same or newer."""
        latest_df = latest_per_key(df, self.key, version_cols)
        if self.exists():
            version_expr = f"struct({', '.join(version_cols)})"
            stored_versions_df = self.lookup(
                latest_df.select(*self.key), *version_cols
            ).selectExpr(*self.key, f"{version_expr} AS _held")
            latest_df = latest_df.join(stored_versions_df, self.key, "left").filter(
                f"_held IS NULL OR {version_expr} > _held"
            )
        self.apply(latest_df.drop("_held"), label=label)

    def compact(self) -> None:
        """Compact the change log into a new snapshot, so that reads are a plain scan again."""
        self.replace(self.read())

    def superseded_folders(self) -> list[str]:
        """Return the batch folders older than the latest snapshot, which a retention policy can expire."""
        batches = self._log.batches()
        return [
            f"{self._log.path}/_batch={batch}"
            for batch in batches[: -len(self._live(batches))]
        ]

    def _append(
        self, batches: list[str], kind: str, df: DataFrame, label: str = ""
    ) -> None:
        if not batches:
            files.write_text(self.spark, self._key_file, " ".join(self.key))
        batch = _next_batch_name(batches, f"{kind}_{label}")
        self._log.put(batch, df)
        self._publish([*batches, batch])

    def _live(self, batches: list[str]) -> list[str]:
        """Return the latest snapshot batch, which may be empty, and the change batches after it."""
        if not batches:
            raise LookupError(f"Table {self.name} has not been written yet.")
        return batches[
            max(
                i
                for i, batch in enumerate(batches)
                if _get_batch_kind(batch) != "changes"
            ) :
        ]

    def _current(self, log_df: DataFrame) -> DataFrame:
        return (
            latest_per_key(log_df, self.key, ["_batch"])
            .filter("NOT _deleted")
            .drop("_deleted", "_batch")
        )

    def _publish(self, batches: list[str]) -> None:
        """Point the view at the live batches. The snapshot is not shuffled while the changes are small."""
        snapshot_batch, *change_batches = self._live(batches)
        columns = ", ".join(
            quoted(name) for name in self._log.read().columns if name != "_deleted"
        )
        snapshot_sql = (
            f"SELECT {columns} FROM {self._log.name} WHERE _batch = '{snapshot_batch}'"
        )
        changes_source = f"{self._log.name} WHERE _batch > '{snapshot_batch}'"
        key_cols = ", ".join(self.key)
        merged_sql = f"""
            SELECT {columns} FROM ({snapshot_sql}) base ANTI JOIN (SELECT {key_cols} FROM {changes_source}) later USING ({key_cols})
            UNION ALL
            SELECT {columns}
            FROM (SELECT *, row_number() OVER (PARTITION BY {key_cols} ORDER BY _batch DESC) AS _age FROM {changes_source})
            WHERE _age = 1 AND NOT _deleted"""
        view_sql = merged_sql if change_batches else snapshot_sql
        if view_sql != self._view_text:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {view_sql}")
            self._view_text = view_sql


def quote_sql_string(text: str) -> str:
    """Quote `text` as a SQL string literal, for statements that do not support parameter binding."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
