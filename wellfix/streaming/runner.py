"""Shared streaming infrastructure: exactly-once writes, checkpoint recovery, and replay of stored feeds."""

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wellfix.operators.skew import HotKeys, salted_join
from wellfix.scratch import staged
from wellfix.session import shuffle_partitions, temporary_settings
from wellfix.sources import files
from wellfix.sources.dataset import SCHEMAS, read_table
from wellfix.sources.replay import split_into_arrival_waves
from wellfix.sources.warehouse import Warehouse

# Late data is never dropped, so state cannot expire. RocksDB keeps it on disk, off the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(
    stream: DataFrame, key_columns: list[str], is_skewed: bool = True
) -> DataFrame:
    """Keep the first row for each key in `key_columns`, no matter how late its duplicates arrive.

    Spark's streaming deduplication sends all duplicates of a row to one task, with no map-side
    combine before the shuffle. If `is_skewed` is set, such as when a producer keeps resending the
    same row, each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(~batch.select(key_columns).to_pandas().duplicated())
            )

    return (
        stream.mapInArrow(deduplicate_batches, stream.schema) if is_skewed else stream
    ).dropDuplicates(key_columns)


class LandingZone:
    """A directory where an input table's rows arrive as Parquet files."""

    def __init__(self, warehouse: Warehouse, table: str):
        self.spark = warehouse.spark
        self.table = table
        self.path = warehouse.folder("inbox", table)

    def deliver(
        self, df: DataFrame, delivery_id: str | None = None, order: Sequence[str] = ()
    ) -> None:
        """Atomically write `df` as a new subdirectory. Do nothing if `delivery_id` already exists.

        An empty delivery is written only if it is the first, to initialize the job's tables. If `order`
        is given, a stream reads the files in that sort order, regardless of micro-batch boundaries.
        """
        delivery_id = delivery_id or str(time.time_ns())
        if (existing_ids := self._drops()) and (
            delivery_id in existing_ids or df.isEmpty()
        ):
            return
        staging_path = f"{self.path}/_{uuid.uuid4().hex}"
        (df.repartitionByRange(*order) if order else df).write.parquet(staging_path)
        if order:
            files.set_mtimes_in_name_order(self.spark, staging_path)
        files.rename(self.spark, staging_path, f"{self.path}/{delivery_id}")

    def undelivered(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID (the table's first column) is not yet in the landing zone."""
        if not self._drops():
            return df
        delivered_df = self.spark.read.schema(SCHEMAS[self.table]).parquet(
            self.path, recursiveFileLookup=True
        )
        return staged(
            salted_join(
                df,
                delivered_df.select(df.columns[0]).distinct(),
                df.columns[:1],
                "anti",
            )
        )

    def stream(self, **options: str) -> DataFrame:
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(SCHEMAS[self.table]).options(
            **files.ANY_FILE_AGE_OPTIONS, **options
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def _drops(self) -> list[str]:
        return [
            name
            for name in files.list_folder(self.spark, self.path)
            if not name.startswith("_")
        ]


class StreamJob(ABC):
    """Base class for streaming queries that write their micro-batches to the warehouse.

    After a failure, Spark retries the last micro-batch. The retry has the same label, which acts as an
    idempotency key: tables skip labels they have already committed, so no row is lost or duplicated.
    """

    name: str
    # Maps each input table to its arrival time column, in the order of the arguments to `transform`.
    feeds: Mapping[str, str] = {"header_revisions": "received_at"}
    # Limits micro-batch size, and therefore the input to any one task, while processing a backlog.
    source_options: Mapping[str, str] = {"maxBytesPerTrigger": str(16 << 30)}
    # Columns that define the required input order, for jobs whose result is order-dependent.
    arrival_order: Sequence[str] = ()
    # Whether the job deduplicates its input, and whether a hot key may have too many duplicates for one task.
    drops_repeats = False
    flooded = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of `transform` output. Must be idempotent for a given `label`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. `trigger` is passed to `DataStreamWriter.trigger`."""
        settings = {
            **_STATE_STORE_CONFIG,
            **files.listing_settings(self.spark),
            "spark.sql.shuffle.partitions": str(shuffle_partitions(self.spark)),
        }
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with temporary_settings(self.spark, settings):
            return writer.start(
                checkpointLocation=self.warehouse.folder("checkpoints", self.name)
            )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop the query."""
        query = self.start(*streams, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(self, data_dir: str, waves: int) -> DataFrame:
        """Replay undelivered rows from the stored feeds in waves, restarting from the checkpoint for each wave."""
        landing_zones = [LandingZone(self.warehouse, table) for table in self.feeds]
        pending_dfs = [
            zone.undelivered(read_table(self.spark, data_dir, zone.table))
            for zone in landing_zones
        ]
        self.flooded = self.drops_repeats and any(
            HotKeys.find(df, df.columns[:1]) for df in pending_dfs
        )
        waves_per_feed = [
            split_into_arrival_waves(df, arrival_col, waves)
            for df, arrival_col in zip(pending_dfs, self.feeds.values())
        ]
        for wave in zip(*waves_per_feed, strict=True):
            for zone, df in zip(landing_zones, wave):
                zone.deliver(df, order=self.arrival_order)
            self.catch_up(
                *(zone.stream(**self.source_options) for zone in landing_zones)
            )
        return self.result()

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the micro-batch so its stateful operators run only once, even if `store` reads it repeatedly.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with files.working_folder(self.spark, self.name) as temp_dir:
            batch.write.parquet(temp_dir)
            self.store(
                self.spark.read.schema(batch.schema).parquet(temp_dir),
                f"{query_id}-{batch_id}",
            )
