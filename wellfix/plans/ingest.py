"""Jobs that ingest the raw vendor feeds into the landing zone and the bronze layer."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.text import quoted
from wellfix.operators.shaping import union_all
from wellfix.plans.inputs import read_feed
from wellfix.scratch import reliable_checkpoint
from wellfix.session import run_concurrently
from wellfix.sources import bronze
from wellfix.sources.column_types import infer_column_types, profile_typed_columns
from wellfix.sources.csv_reports import (
    ARRIVAL_ORDER,
    parse_data_records,
    get_first_deliveries,
    with_header,
)
from wellfix.sources.dataset import read_table
from wellfix.sources.landing import landing_name, write_landings
from wellfix.sources.pages import audit_pulls, summarize_pages, pages_read
from wellfix.sources.records import (
    pivot_fields_to_columns,
    resolve_column_names,
    profile_columns,
    field_name,
    collect_field_names,
    replace_spaces_in_names,
)
from wellfix.sources.replay import DEFAULT_WAVES, split_into_arrival_waves
from wellfix.sources.tables import Table
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import ENV, OCC, SP, VENDORS, Vendor


def page_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated download completed, failed or was truncated, and how much data it yields."""
    page_summaries = reliable_checkpoint(
        summarize_pages(read_table(spark, data_dir, "occ_pages"))
    )
    return audit_pulls(page_summaries, pages_read(page_summaries))


def bronze_occ_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the complete OCC downloads as CSV and load them into bronze, skipping failed downloads."""
    bronze_df = bronze.load_occ(
        warehouse or Warehouse.scratch(spark), read_table(spark, data_dir, "occ_pages")
    )
    return bronze.to_headers(bronze_df, OCC)


def bronze_env_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the ENV record feed as CSV and load it into bronze, with a column for every JSON key seen."""
    bronze_df = bronze.load_env(
        warehouse or Warehouse.scratch(spark),
        read_table(spark, data_dir, "env_records"),
    )
    return bronze.to_headers(bronze_df, ENV).drop("line_id")


def bronze_sp_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the SP report files and load the first delivery of each file name into bronze."""
    bronze_df = bronze.load_sp(
        warehouse or Warehouse.scratch(spark), read_table(spark, data_dir, "sp_files")
    )
    return bronze.to_headers(bronze_df, SP)


def rebuild_bronze(warehouse: Warehouse, data_dir: str) -> dict[str, DataFrame]:
    """Drop the bronze tables and reload all feeds concurrently. Return the well headers keyed by vendor code."""
    return bronze.rebuild(warehouse, partial(read_feed, warehouse.spark, data_dir))


def bronze_layer_rebuild(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the bronze layer from scratch and list the vendor tables with their row counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    rebuild_bronze(warehouse, data_dir)
    vendor_map_entries = ", ".join(
        f"'{vendor.layer_table}', '{vendor.code}'" for vendor in VENDORS
    )
    counts = warehouse.row_counts("bronze")
    return counts.selectExpr(
        "table_name", f"map({vendor_map_entries})[table_name] AS vendor", "row_count"
    ).dropna()


def typed_bronze_views(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create a view with inferred types over each bronze table and return each column's type and range.

    The views are named like `bronze.well_header_sp_typed`. Identifiers remain strings. Missing tables
    are loaded first. Rerun after each load, since a single unparsable value makes a column a string.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def create_and_profile_view(vendor: Vendor, table: Table) -> DataFrame:
        if not table.exists():
            bronze.load(warehouse, vendor, partial(read_feed, spark, data_dir))
        bronze_df = table.read()
        field_names = {
            column: field_name(column)
            for column in bronze.stored_fields(bronze_df, vendor)
        }
        columns_to_infer = [
            column
            for column, name in field_names.items()
            if name not in bronze.IDENTIFIER_FIELDS
        ]
        types = dict(bronze_df.dtypes) | infer_column_types(bronze_df, columns_to_infer)
        casts = ", ".join(
            f"CAST({quoted(column)} AS {dtype}) AS {quoted(column)}"
            for column, dtype in types.items()
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {table.name}_typed AS SELECT {casts} FROM {table.name}"
        )
        return profile_typed_columns(
            spark.table(f"{table.name}_typed"), field_names
        ).select(F.lit(vendor.code).alias("vendor"), "*")

    tasks = [
        partial(create_and_profile_view, vendor, bronze.bronze_table(warehouse, vendor))
        for vendor in VENDORS
    ]
    return union_all(run_concurrently(spark, *tasks))


def _by_ordinal(values: list[str]) -> Column:
    return F.element_at(F.lit(values).cast("array<string>"), F.col("ordinal"))


def schema_merge_append(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Append the SP files in batches, evolving the schema as headers change, and profile the table's columns."""
    loader = bronze.ReportLoader(warehouse or Warehouse.scratch(spark))
    for batch in split_into_arrival_waves(
        read_table(spark, data_dir, "sp_files"), "landed_at", waves
    ):
        loader.load(batch)

    first_file_per_column = (
        loader.ledger.read()
        .filter("loaded")
        .withColumn("column_name", F.explode("names"))
        .groupBy("column_name")
        .agg(F.min_by("file_name", F.struct(*ARRIVAL_ORDER)).alias("first_file_name"))
    )
    bronze_df = loader.table.read()
    columns = bronze.stored_fields(bronze_df, SP)
    return (
        profile_columns(bronze_df, columns)
        .withColumn(
            "column_name", _by_ordinal([field_name(column) for column in columns])
        )
        .join(first_file_per_column, "column_name")
        .select("column_name", "ordinal", "first_file_name", "filled_rows", "null_rows")
    )


def normalize_column_names(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SP files with spaces in column names replaced, for tools that cannot quote identifiers."""
    warehouse = warehouse or Warehouse.scratch(spark)
    deliveries = read_table(spark, data_dir, "sp_files")
    reports = with_header(
        deliveries.join(get_first_deliveries(deliveries), "file_id", "semi")
    )
    rename_map = replace_spaces_in_names(collect_field_names(reports, ARRIVAL_ORDER))
    lineage_columns = bronze.ORIGIN_COLUMNS[SP.code]
    column_map = dict(
        zip(
            rename_map,
            resolve_column_names(rename_map.values(), lineage_columns).values(),
        )
    )
    table = warehouse.table("bronze", f"{SP.layer_table}_underscored")
    bronze_df = table.replace(
        pivot_fields_to_columns(
            parse_data_records(reports), column_map, lineage_columns
        )
    )
    return profile_columns(bronze_df, bronze.stored_fields(bronze_df, SP)).select(
        _by_ordinal(list(rename_map)).alias("source_name"),
        _by_ordinal(list(rename_map.values())).alias("column_name"),
        "filled_rows",
        "total_chars",
    )


def export_headers(
    warehouse: Warehouse, headers: DataFrame, vendor: Vendor
) -> DataFrame:
    """Write a vendor's records under `export/headers`, partitioned by county, and read them back."""
    by_county = headers.withColumn(
        "_landing", landing_name(vendor.texts["county"], vendor)
    )
    return write_landings(by_county, warehouse, "export", "headers", vendor.name)


def county_landing_export(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export all vendor records as one CSV landing per county and vendor, and count what was written."""
    warehouse = warehouse or Warehouse.scratch(spark)

    def export_vendor(vendor: Vendor) -> DataFrame:
        return export_headers(
            warehouse, read_table(spark, data_dir, vendor.header_table), vendor
        ).select(
            landing_name(vendor.texts["county"], vendor).alias("landing_name"),
            F.lit(vendor.code).alias("vendor"),
            F.expr(f"coalesce(length({vendor.texts['well_name']}), 0) AS chars"),
        )

    exported = union_all(
        run_concurrently(spark, *(partial(export_vendor, vendor) for vendor in VENDORS))
    )
    return exported.groupBy("landing_name", "vendor").agg(
        F.expr("count(*) AS row_count"), F.expr("sum(chars) AS name_chars")
    )
