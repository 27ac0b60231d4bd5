"""Jobs that load the geologists' nested well documents into a flat, keyed table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.points import make_point
from wellfix.functions.times import timestamp_literal
from wellfix.operators.documents import (
    DATE_COLUMNS,
    DOCUMENT_KEY,
    HAS_KEY,
    MEASUREMENT_COLUMNS,
    clean_documents,
    flatten,
    get_latest_documents,
    with_surrogate_key,
)
from wellfix.operators.skew import latest_per_key
from wellfix.scratch import staged
from wellfix.session import run_concurrently
from wellfix.sources import exports
from wellfix.sources.dataset import read_table
from wellfix.sources.tables import KeyedTable
from wellfix.sources.warehouse import Warehouse


def document_table(warehouse: Warehouse, name: str = "well_documents") -> KeyedTable:
    """Return a bronze table of cleaned documents, keyed by the hashed surrogate key `id`."""
    return warehouse.keyed_table("bronze", name, ["id"])


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the well documents into named columns without changing their values."""
    return flatten(read_table(spark, data_dir, "well_docs").drop("exported_at"))


def clean_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned date and measurement columns, plus `last_act_date` and `water_depth` unchanged."""
    documents_df = clean_documents(read_table(spark, data_dir, "well_docs"))
    output_columns = {
        "doc_id",
        *DATE_COLUMNS,
        *MEASUREMENT_COLUMNS,
        "last_act_date",
        "water_depth",
    }
    return documents_df.selectExpr(
        *(name for name in documents_df.columns if name in output_columns)
    )


def load_nested_records(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Truncate and reload `well_bronze` from the JSON exports, keeping the latest line per key."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines_df = read_table(spark, data_dir, "well_json_lines")
    parsed_df = staged(exports.parse_lines(exports.land_lines(lines_df, warehouse)))
    warehouse.table("quarantine", "well_export_lines").replace(
        exports.select_rejected(parsed_df)
    )

    latest_df = latest_per_key(
        exports.select_accepted(parsed_df).drop("file_name"),
        ["id"],
        ["landed_at", "line_id"],
    )
    table = document_table(warehouse, "well_bronze")
    if table.exists():
        table.truncate()
    upsert_counts = table.upsert(
        latest_df.drop("landed_at", "line_id"), check_keys=False
    )
    warehouse.report("well_bronze", rows_written=sum(upsert_counts.values()))
    return table.read()


def keyed_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    batch_from: datetime | str = "2024-10-01",
) -> DataFrame:
    """Upsert the documents exported on or after `batch_from` and return the action taken for each key.

    Earlier documents seed a new table; in an existing table they only backfill missing keys. Keys are never
    deleted. A key counts as updated if the batch replaced another document, in this run or a previous one.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    documents_df = read_table(spark, data_dir, "well_docs")
    in_batch = F.col("exported_at") >= timestamp_literal(batch_from)
    earlier_df, batch_df = (
        with_surrogate_key(get_latest_documents(documents_df.filter(condition)))
        for condition in (~in_batch, in_batch)
    )
    table = document_table(warehouse)

    def backfill_table() -> DataFrame:
        if not table.exists():
            return table.replace(earlier_df)
        missing_df = staged(earlier_df.join(table.read(), "id", "anti"))
        if not missing_df.isEmpty():
            table.apply(missing_df)
        return table.read()

    quarantine_table = warehouse.keyed_table(
        "quarantine", "keyless_documents", ["doc_id"]
    )
    before_df, _ = run_concurrently(
        spark,
        backfill_table,
        lambda: quarantine_table.apply(
            flatten(documents_df).filter(f"NOT ({HAS_KEY})")
        ),
    )
    warehouse.report("well_documents", **table.upsert(batch_df, check_keys=False))

    batch_flags_df = (
        flatten(documents_df)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.bool_or(in_batch).alias("in_batch"),
            F.bool_or(~in_batch).alias("came_earlier"),
        )
    )
    after_df = table.read().join(
        before_df.selectExpr("id", "doc_id AS doc_before"), "id", "left"
    )
    action_sql = """CASE WHEN in_batch IS NOT TRUE THEN 'untouched'
                     WHEN came_earlier OR doc_before != doc_id THEN 'updated' ELSE 'inserted' END AS action"""
    value_columns = [
        "operator",
        "surface_lat",
        "surface_lon",
        "cumoil",
        "app_row_changed",
    ]
    return after_df.join(batch_flags_df, list(DOCUMENT_KEY), "left").selectExpr(
        *DOCUMENT_KEY, "doc_id", action_sql, *value_columns
    )


def nested_point_table(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rewrite the document table with a `surface_point` column, loading the table first if it does not exist."""
    table = document_table(warehouse or Warehouse.scratch(spark))
    if not table.exists():
        table.replace(
            with_surrogate_key(
                get_latest_documents(read_table(spark, data_dir, "well_docs"))
            )
        )
    documents_df = table.replace(
        table.read().withColumn(
            "surface_point", make_point("surface_lon", "surface_lat")
        )
    )
    return documents_df.selectExpr(
        *DOCUMENT_KEY,
        "surface_lat",
        "surface_lon",
        "surface_point.lon AS point_x",
        "surface_point.lat AS point_y",
    )
