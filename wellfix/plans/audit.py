"""Read-only row count reconciliation across warehouse layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.operators.compare import build_surface_locations
from wellfix.operators.shaping import union_all
from wellfix.plans.refresh import refresh_all_layers
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import VENDORS

_LAYERS = ("bronze", "silver", "gold")

Tables = dict[tuple[str, str], DataFrame]


def _load_stored_tables(warehouse: Warehouse) -> Tables:
    return {
        (layer, name): df
        for layer in _LAYERS
        for name, df in warehouse.stored_tables(layer).items()
    }


def _build_expected_tables(tables: Tables) -> Tables:
    """Build a DataFrame with the expected row count for each table whose upstream tables exist."""
    table_names = [vendor.layer_table for vendor in VENDORS]
    expected_tables = {
        ("silver", name): tables["bronze", name]
        for name in table_names
        if ("bronze", name) in tables
    }
    if silver_dfs := [
        tables["silver", name].select("uwi_10")
        for name in table_names
        if ("silver", name) in tables
    ]:
        expected_tables["gold", "well_header"] = union_all(silver_dfs)
    if ("gold", "well_header") in tables:
        expected_tables["gold", "well_surface_locations"] = build_surface_locations(
            tables["gold", "well_header"]
        )
    return expected_tables


def warehouse_audit(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the stored tables in every layer and reconcile their row counts with their upstream tables.

    Nothing is repaired or written, except that an empty warehouse is first built from the source feeds.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not (tables := _load_stored_tables(warehouse)):
        refresh_all_layers(spark, data_dir, warehouse=warehouse)
        tables = _load_stored_tables(warehouse)
    expected_tables = _build_expected_tables(tables)
    null_count = F.lit(None).cast("bigint")

    def audit_table(layer: str, name: str) -> DataFrame:
        actual_df = tables[layer, name]
        expected_df = expected_tables.get((layer, name))
        well_count = (
            F.count_distinct("uwi_10")
            if layer != "bronze" and "uwi_10" in actual_df.columns
            else null_count
        )
        return actual_df.agg(
            F.count("*").alias("row_count"), well_count.alias("wells")
        ).select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            "*",
            (
                null_count
                if expected_df is None
                else expected_df.agg(F.count("*")).scalar()
            ).alias("expected_rows"),
        )

    return union_all(audit_table(*table_key) for table_key in tables).withColumn(
        "balanced", F.expr("row_count = expected_rows")
    )
