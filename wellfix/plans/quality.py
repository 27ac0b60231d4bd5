"""Jobs that profile the raw feeds and validate the loaded records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.identifiers import PLACEHOLDER_API_NUMBER
from wellfix.functions.points import coordinates_in_range, has_coordinates
from wellfix.functions.text import parse_iso_timestamp, is_full_match, nullify_sentinel
from wellfix.operators.documents import DATE_COLUMNS, MEASUREMENT_COLUMNS, flatten
from wellfix.operators.skew import repeat_rows
from wellfix.plans.inputs import read_silver
from wellfix.scratch import staged
from wellfix.session import run_concurrently
from wellfix.sources.column_types import infer_type_aggregate
from wellfix.sources.csv_reports import parse_all_records
from wellfix.sources.dataset import read_table
from wellfix.sources.json_paths import profile_json_members
from wellfix.sources.warehouse import Warehouse


def header_validation(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the vendor records into clean and quarantine tables, and return each record's rule violations.

    Every input row is written to exactly one of the two tables. If an otherwise valid record has
    duplicates, one copy goes to the clean table and the rest are quarantined.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    silver = read_silver(spark, data_dir)
    lon, lat = "surface_longitude", "surface_latitude"
    identifier_rule = (
        F.when(F.expr("coalesce(uwi_10, '') = ''"), "id_missing")
        .when(~is_full_match("uwi_10", "[0-9]{10}"), "id_malformed")
        .when(F.col("uwi_10") == PLACEHOLDER_API_NUMBER, "id_placeholder")
    )
    point_rule = (
        F.when(~has_coordinates(lon, lat), "point_missing")
        .when(~coordinates_in_range(lon, lat), "point_out_of_range")
        .when(F.expr(f"{lon} = 0 AND {lat} = 0"), "point_zero")
        .when(F.expr(f"{lon} > 0"), "longitude_sign")
    )
    rules = F.array(
        identifier_rule,
        F.expr("CASE WHEN count > 1 THEN 'delivered_twice' END"),
        point_rule,
    )
    records = staged(
        silver.groupBy(*silver.columns)
        .count()
        .withColumn("reasons", F.array_compact(rules))
    )

    is_valid = "size(reasons) = int(count > 1)"
    failed_df = records.filter("size(reasons) > 0")
    clean_df = records.filter(is_valid).select(*silver.columns)
    quarantine_df = repeat_rows(failed_df, f"count - int({is_valid})").drop("count")
    clean_table = warehouse.table("silver", "well_header_clean")
    quarantine_table = warehouse.table("quarantine", "well_header")
    run_concurrently(
        spark,
        lambda: clean_table.replace(clean_df),
        lambda: quarantine_table.replace(quarantine_df),
    )
    return failed_df.selectExpr(
        "vendor", "record_id", "explode(reasons) AS rule_name", "uwi_10"
    )


def nested_cleaning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that are missing, removed by cleaning, or usable, per repository and cleaned field."""
    cleaned_columns = {
        **{name: parse_iso_timestamp(name) for name in DATE_COLUMNS},
        **{name: nullify_sentinel(name) for name in MEASUREMENT_COLUMNS},
    }
    field_stats = (
        F.struct(
            F.expr(f"'{name}' AS column_name"),
            F.expr(f"count({name}) AS sent"),
            F.count(value).alias("usable"),
        )
        for name, value in cleaned_columns.items()
    )
    docs_by_repo = flatten(read_table(spark, data_dir, "well_docs")).groupBy("repo_id")
    repo_counts = docs_by_repo.agg(
        F.expr("count(*) AS documents"), F.array(*field_stats).alias("fields")
    )
    return repo_counts.selectExpr("repo_id", "documents", "inline(fields)").selectExpr(
        "repo_id",
        "column_name",
        "documents - sent AS missing_values",
        "sent - usable AS removed_values",
        "usable AS usable_values",
    )


def csv_type_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    identifiers: Sequence[str] = ("API", "Regulatory API", "Well Num"),
) -> DataFrame:
    """Infer the column types of each delivered CSV file from all its values. Identifiers remain strings."""
    records = parse_all_records(
        read_table(spark, data_dir, "sp_files").select("file_id", "csv_text")
    )
    cells = records.selectExpr(
        "file_id", "is_header", "posexplode(values) AS (position, text)"
    )
    has_value = F.expr("NOT is_header AND text != ''")
    column_stats = cells.groupBy("file_id", "position").agg(
        F.expr("max(CASE WHEN is_header THEN text END) AS column_name"),
        F.count_if(has_value).alias("filled_values"),
        infer_type_aggregate("text", has_value).alias("fitting"),
    )
    inferred_type = F.when(
        F.col("column_name").isin(list(identifiers)), "string"
    ).otherwise(F.col("fitting"))
    return column_stats.filter("column_name IS NOT NULL").select(
        "file_id",
        F.expr("position + 1 AS ordinal"),
        "column_name",
        inferred_type.alias("inferred_type"),
        "filled_values",
    )


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the raw JSON feeds, including when each first appeared."""
    env_df, exports_df = (
        read_table(spark, data_dir, feed).selectExpr(
            f"'{feed}' AS feed", "line_id", f"{arrival_column} AS seen_at", "json_text"
        )
        for feed, arrival_column in (
            ("env_records", "fetched_at"),
            ("well_json_lines", "landed_at"),
        )
    )
    return profile_json_members(env_df.union(exports_df))
