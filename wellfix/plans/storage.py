"""Jobs that each write one kind of output (landing files, an export or a table) and read it back."""

from pyspark.sql import DataFrame, SparkSession

from wellfix.operators import report
from wellfix.operators.geometry import with_points_as_wkt
from wellfix.plans.ingest import export_headers
from wellfix.plans.inputs import read_silver
from wellfix.plans.refresh import LoadTime, gold_table, silver_table, store_silver
from wellfix.plans.reporting import parquet_wkt_export, read_gold
from wellfix.sources.dataset import read_table
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import OCC, VENDORS, get_vendor_pairs


def csv_landing_sink(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the OCC records to the landing zone as CSV with a header row, partitioned by county."""
    return export_headers(
        warehouse or Warehouse.scratch(spark),
        read_table(spark, data_dir, OCC.header_table),
        OCC,
    )


def parquet_snapshot_scan(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the gold snapshot and read back the complete wells, which are the input to the offline report."""
    return report.filter_complete_wells(
        parquet_wkt_export(spark, data_dir, warehouse=warehouse)
    )


def table_scan(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Query well names and distances from the gold table through the catalog, building the table only if it is missing."""
    warehouse = warehouse or Warehouse.scratch(spark)
    read_gold(spark, data_dir, warehouse)
    return spark.sql(
        f"SELECT uwi_10, well_name_env, {', '.join(get_vendor_pairs())} FROM {gold_table(warehouse).name}"
    )


def table_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    loaded_at: LoadTime = None,
) -> DataFrame:
    """Overwrite the data and schema of the OCC silver table, and return it with points as WKT."""
    headers_df = read_table(spark, data_dir, OCC.header_table)
    return with_points_as_wkt(
        store_silver(warehouse or Warehouse.scratch(spark), headers_df, OCC, loaded_at),
        "geom",
    )


def table_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    loaded_at: LoadTime = None,
) -> DataFrame:
    """Drop and recreate `gold.well_header` directly from the header tables, and return it with points as WKT."""
    table = (warehouse or Warehouse.scratch(spark)).table("gold", "well_header")
    return with_points_as_wkt(
        table.rebuild(read_silver(spark, data_dir, loaded_at=loaded_at)), "geom"
    )


def layer_row_counts(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the row count of each silver table, building a vendor's table only if it is missing."""
    warehouse = warehouse or Warehouse.scratch(spark)
    for vendor in VENDORS:
        if not silver_table(warehouse, vendor).exists():
            store_silver(
                warehouse,
                read_table(spark, data_dir, vendor.header_table),
                vendor,
                loaded_at=None,
            )
    return warehouse.row_counts("silver")
