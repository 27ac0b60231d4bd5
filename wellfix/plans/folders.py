"""Ingestion of JSON and CSV folders that have no table metadata or manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.scratch import staged
from wellfix.session import run_concurrently
from wellfix.sources import bronze, exports, files
from wellfix.sources.csv_reports import parse_all_records, read_csv_folder, with_header
from wellfix.sources.records import (
    pivot_fields_to_columns,
    resolve_column_names,
    collect_field_names,
)
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import SP


def _build_file_audit(
    file_format: str,
    source_df: DataFrame,
    points_df: DataFrame,
    quarantined_df: DataFrame,
) -> DataFrame:
    """Return row counts per input file of `source_df`. `points_df` holds each loaded record's file name, lon and lat."""
    outcomes_df = (
        points_df.toDF("file_name", "lon", "lat")
        .withColumn("reason", F.lit("loaded"))
        .unionByName(
            quarantined_df.select("file_name", "reason"), allowMissingColumns=True
        )
        .unionByName(files.input_file_names(source_df), allowMissingColumns=True)
    )
    return outcomes_df.groupBy(
        F.lit(file_format).alias("file_format"), "file_name"
    ).agg(
        F.expr("count_if(reason = 'loaded') AS loaded_rows"),
        F.expr("count_if(reason NOT IN ('loaded', 'missing_key')) AS malformed_rows"),
        F.expr("count_if(reason = 'missing_key') AS keyless_rows"),
        F.expr("count(lon, lat) AS rows_with_point"),
    )


def load_json_folder(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite `bronze.folder_documents` with a folder's flattened, cleaned documents and return a per-file audit."""
    lines_df = exports.read_lines(warehouse.spark, path)
    parsed_df = staged(exports.parse_lines(lines_df))
    loaded_df = warehouse.table("bronze", "folder_documents").replace(
        exports.select_accepted(parsed_df)
    )
    quarantined_df = warehouse.table("quarantine", "folder_documents").replace(
        exports.select_rejected(parsed_df, ["file_name"])
    )
    return _build_file_audit(
        "json",
        lines_df,
        loaded_df.select("file_name", "surface_lon", "surface_lat"),
        quarantined_df,
    )


def load_csv_folder(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite `bronze.folder_reports` with records matching their header's field count and return a per-file audit."""
    reports_df = read_csv_folder(warehouse.spark, path)
    field_count_matches = F.size("values") == F.size("names")
    records_df = parse_all_records(
        with_header(reports_df.select("file_name", "csv_text"))
    )
    records_df = staged(
        records_df.withColumn(
            "record_text", F.when(~field_count_matches, F.col("record_text"))
        )
    )

    origin_columns = bronze.ORIGIN_COLUMNS[SP.code]
    columns = resolve_column_names(
        collect_field_names(records_df.filter("is_header"), origin_columns),
        origin_columns,
    )
    valid_df = pivot_fields_to_columns(
        records_df.filter(field_count_matches).filter("NOT is_header"),
        columns,
        origin_columns,
    )
    loaded_df = warehouse.table("bronze", "folder_reports").replace(valid_df)
    malformed_df = records_df.filter(~field_count_matches).selectExpr(
        "file_name", "record_text", "'wrong_field_count' AS reason"
    )
    quarantined_df = warehouse.table("quarantine", "folder_reports").replace(
        malformed_df
    )
    points_df = bronze.to_headers(loaded_df, SP).select(
        "file_name", SP.longitude, SP.latitude
    )
    return _build_file_audit("csv", reports_df, points_df, quarantined_df)


def plain_folder_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    json_dir: str = "",
    csv_dir: str = "",
) -> DataFrame:
    """Load the JSON export and CSV report folders, quarantine bad records, and return a per-file audit.

    The folders default to `json` and `csv` under `data_dir`. Each run overwrites the tables, so the load
    is idempotent. As usual in Spark, files whose names start with a dot or an underscore are ignored.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    json_audit_df, csv_audit_df = run_concurrently(
        spark,
        lambda: load_json_folder(warehouse, json_dir or f"{data_dir}/json"),
        lambda: load_csv_folder(warehouse, csv_dir or f"{data_dir}/csv"),
    )
    return json_audit_df.union(csv_audit_df)
