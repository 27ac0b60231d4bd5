"""Streaming jobs that incrementally load arriving files into bronze tables."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.operators.documents import DOCUMENT_KEY
from wellfix.sources import exports
from wellfix.sources.bronze import ReportLoader, to_headers
from wellfix.sources.csv_reports import DeliveryFolder
from wellfix.sources.dataset import read_table
from wellfix.sources.replay import DEFAULT_WAVES, split_into_arrival_waves
from wellfix.sources.warehouse import Warehouse
from wellfix.streaming.runner import StreamJob
from wellfix.vendors import SP


class ReportIngestionJob(StreamJob):
    """Ingests the SP report files that arrive in `folder`, loading each file name only once."""

    name = "report_arrivals"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.folder = DeliveryFolder(warehouse, "inbox", "sp_files")
        self.loader = ReportLoader(warehouse)

    def transform(self, file_contents: DataFrame) -> DataFrame:
        return file_contents

    def store(self, batch: DataFrame, label: str) -> None:
        self.loader.load_listed(self.folder.listing_of(batch), batch)

    def replay(self, data_dir: str, waves: int) -> DataFrame:
        deliveries = read_table(self.spark, data_dir, "sp_files")
        existing_deliveries = self.folder.drops()
        new_files = (
            deliveries.join(
                self.folder.listing(*existing_deliveries), "file_id", "anti"
            )
            if existing_deliveries
            else deliveries
        )
        for wave in split_into_arrival_waves(new_files, "landed_at", waves):
            if not wave.isEmpty():
                self.folder.land(wave, str(time.time_ns()))
            self.catch_up(self.folder.stream())
        if not self.loader.ledger.exists():
            self.loader.load(deliveries.limit(0))
        return self.result()

    def result(self) -> DataFrame:
        file_stats = (
            self.loader.ledger.read()
            .groupBy("file_name")
            .agg(
                F.expr("max(CASE WHEN loaded THEN file_id END) AS file_id"),
                F.expr("count_if(NOT loaded) AS skipped"),
            )
        )
        row_counts = (
            to_headers(self.loader.table.read(), SP)
            .groupBy("file_name")
            .agg(
                F.expr("count(*) AS stored"),
                F.expr(f"count({SP.latitude}, {SP.longitude}) AS located"),
            )
        )
        return file_stats.join(row_counts, "file_name", "left").selectExpr(
            "file_name",
            "file_id",
            "coalesce(stored, 0) AS rows_loaded",
            "coalesce(located, 0) AS rows_with_point",
            "skipped AS deliveries_skipped",
        )


class DocumentUpsertJob(StreamJob):
    """Upserts exported well documents, keeping the latest version by modification time rather than arrival time."""

    name = "document_upserts"
    feeds = {"well_json_lines": "landed_at"}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.documents = warehouse.keyed_table("bronze", "live_well_documents", ["id"])
        self.quarantine = warehouse.batch_table("quarantine", "live_well_export_lines")

    def transform(self, lines: DataFrame) -> DataFrame:
        return exports.parse_lines(lines)

    def store(self, batch: DataFrame, label: str) -> None:
        self.quarantine.append(exports.select_rejected(batch), label)
        self.documents.merge(
            exports.select_accepted(batch),
            ["app_row_changed", "landed_at", "line_id"],
            label,
        )

    def result(self) -> DataFrame:
        return self.documents.read()


def incremental_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Load CSV reports incrementally over several runs and return load statistics for each file name."""
    return ReportIngestionJob(warehouse or Warehouse.scratch(spark)).replay(
        data_dir, waves
    )


def stream_nested_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Upsert well documents as exports arrive. An older version never overwrites a newer one."""
    documents = DocumentUpsertJob(warehouse or Warehouse.scratch(spark)).replay(
        data_dir, waves
    )
    return documents.select(
        *DOCUMENT_KEY,
        "line_id",
        "app_row_changed",
        "operator",
        "surface_lat",
        "surface_lon",
        "cumoil",
    )
