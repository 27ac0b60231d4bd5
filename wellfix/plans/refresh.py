"""Jobs that build the silver and gold layers."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wellfix.operators.compare import build_surface_locations, with_flat_points
from wellfix.operators.shaping import union_all
from wellfix.operators.skew import salted_join
from wellfix.operators.standardize import filter_by_region, standardize
from wellfix.plans.inputs import read_feed, read_silver
from wellfix.session import run_concurrently
from wellfix.sources import bronze, county_feeds
from wellfix.sources.dataset import read_table
from wellfix.sources.tables import Table
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import ENV, OCC, SP, VENDORS, Vendor

LoadTime = datetime | str | None


def gold_table(warehouse: Warehouse) -> Table:
    """Return the gold table of reconciled well locations."""
    return warehouse.table("gold", "well_surface_locations")


def silver_table(warehouse: Warehouse, vendor: Vendor) -> Table:
    """Return the silver table that holds a vendor's records in the common schema."""
    return warehouse.table("silver", vendor.layer_table)


def store_silver(
    warehouse: Warehouse, headers: DataFrame, vendor: Vendor, loaded_at: LoadTime
) -> DataFrame:
    """Overwrite a vendor's silver table with its standardized well headers."""
    return silver_table(warehouse, vendor).replace(
        standardize(headers, vendor, loaded_at)
    )


def store_well_header(
    warehouse: Warehouse, headers: Mapping[str, DataFrame], loaded_at: LoadTime
) -> DataFrame:
    """Write the silver tables from `headers`, keyed by vendor code, and write their union to `gold.well_header`."""
    tasks = (
        partial(store_silver, warehouse, headers[v.code], v, loaded_at) for v in VENDORS
    )
    return _store_union(warehouse, run_concurrently(warehouse.spark, *tasks))


def _store_union(warehouse: Warehouse, silver_dfs: Iterable[DataFrame]) -> DataFrame:
    observation = Observation()
    union_df = union_all(silver_dfs).observe(observation, F.expr("count(*) AS rows"))
    gold_df = warehouse.table("gold", "well_header").rebuild(union_df)
    warehouse.report("well_header", three_vendor_count=observation.get["rows"])
    return gold_df


def _with_flat_point(silver: DataFrame) -> DataFrame:
    geom_index = silver.columns.index("geom")
    return silver.select(
        *silver.columns[:geom_index],
        "geom.lon",
        "geom.lat",
        *silver.columns[geom_index + 1 :],
    )


def _standardize_vendor(
    spark: SparkSession,
    data_dir: str,
    vendor: Vendor,
    warehouse: Warehouse | None,
    loaded_at: LoadTime,
) -> DataFrame:
    headers = read_table(spark, data_dir, vendor.header_table)
    return _with_flat_point(
        store_silver(warehouse or Warehouse.scratch(spark), headers, vendor, loaded_at)
    )


def standardize_occ(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    loaded_at: LoadTime = None,
) -> DataFrame:
    """Write the OCC records to silver in the common schema."""
    return _standardize_vendor(spark, data_dir, OCC, warehouse, loaded_at)


def standardize_env(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    loaded_at: LoadTime = None,
) -> DataFrame:
    """Write the ENV records to silver in the common schema."""
    return _standardize_vendor(spark, data_dir, ENV, warehouse, loaded_at)


def standardize_sp(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    loaded_at: LoadTime = None,
) -> DataFrame:
    """Write the SP records to silver in the common schema, converting coordinates from NAD27 to WGS84."""
    return _standardize_vendor(spark, data_dir, SP, warehouse, loaded_at)


def union_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    loaded_at: LoadTime = None,
) -> DataFrame:
    """Write the three silver tables and union them into one gold table."""
    headers = {
        vendor.code: read_table(spark, data_dir, vendor.header_table)
        for vendor in VENDORS
    }
    return _with_flat_point(
        store_well_header(warehouse or Warehouse.scratch(spark), headers, loaded_at)
    )


def reconcile_locations(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the gold table: each well's points pivoted by vendor, with their pairwise distances."""
    gold = gold_table(warehouse or Warehouse.scratch(spark))
    return with_flat_points(
        gold.replace(build_surface_locations(read_silver(spark, data_dir)))
    )


def county_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    county: str = "tarnovale",
    state: str = "CQ",
) -> DataFrame:
    """Reconcile the records filed under one county and overwrite only that county's partition."""
    silver = union_all(
        standardize(
            filter_by_region(
                read_table(spark, data_dir, v.header_table), v, county, state
            ),
            v,
        )
        for v in VENDORS
    )
    region = {"county": county.upper(), "state": state}
    locations = build_surface_locations(silver).withColumns(
        {name: F.lit(value) for name, value in region.items()}
    )
    # Name the partition by a hash so that user input cannot cause path traversal outside the table directory.
    partition = sha256(repr(region).encode()).hexdigest()[:32]
    table = (warehouse or Warehouse.scratch(spark)).batch_table(
        "gold", "county_surface_locations"
    )
    table.put(partition, locations)
    return with_flat_points(table.read_batch(partition).drop(*region))


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    loaded_at: LoadTime = None,
) -> DataFrame:
    """Rebuild bronze, silver and gold from the three raw feeds, and return the reconciled locations.

    Each layer is rewritten from its upstream layer, so a failure stops the downstream layers.
    Rerun the job to recover from an interrupted run.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = store_well_header(
        warehouse,
        bronze.rebuild(warehouse, partial(read_feed, spark, data_dir)),
        loaded_at,
    )
    return with_flat_points(
        gold_table(warehouse).replace(build_surface_locations(records))
    )


def _sync_silver(
    warehouse: Warehouse, vendor: Vendor, ingested_df: DataFrame, loaded_at: LoadTime
) -> DataFrame:
    """Sync silver with bronze, preserving `row_created` for existing records that are not in `ingested_df`."""
    silver = silver_table(warehouse, vendor)
    current_df, refreshed_df = (
        standardize(bronze.to_headers(df, vendor), vendor, loaded_at)
        for df in (bronze.bronze_table(warehouse, vendor).read(), ingested_df)
    )
    row_hash = F.sha2(
        F.to_json(F.struct(*current_df.drop("row_created").columns)), 256
    ).alias("record")
    previous_load_times = (
        silver.read().groupBy(row_hash).agg(F.min("row_created").alias("earlier"))
    )
    previous_load_times = previous_load_times.join(
        refreshed_df.select(row_hash).distinct(), "record", "anti"
    )
    merged_df = salted_join(
        current_df.select("*", row_hash), previous_load_times, ["record"], "left"
    )
    merged_df = merged_df.withColumn(
        "row_created", F.coalesce("earlier", "row_created")
    )
    return silver.rewrite(merged_df.select(*current_df.columns))


def county_feed_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    county: str = "tarnovale",
    state: str = "CQ",
    loaded_at: LoadTime = None,
    first_load_before: datetime | str = "2024-10-01",
) -> DataFrame:
    """Refresh one county from the raw feeds through all layers, and return the full gold table.

    Other counties keep their landing files, records and load times. If any bronze or silver table is
    missing, both layers are first backfilled from feed data that arrived before `first_load_before`.
    A well may be filed under several counties, so gold is recomputed in full.
    """
    warehouse, county = warehouse or Warehouse.scratch(spark), county.upper()
    if not all(
        get_table(warehouse, v).recover()
        for get_table in (bronze.bronze_table, silver_table)
        for v in VENDORS
    ):
        headers = bronze.rebuild(
            warehouse, partial(read_feed, spark, data_dir, before=first_load_before)
        )
        run_concurrently(
            spark,
            *(
                partial(store_silver, warehouse, headers[v.code], v, loaded_at)
                for v in VENDORS
            ),
        )

    refresh_functions = {
        OCC.code: county_feeds.refresh_occ,
        ENV.code: partial(county_feeds.refresh_env, state=state),
        SP.code: county_feeds.refresh_sp,
    }

    def refresh_vendor(vendor: Vendor) -> DataFrame:
        ingested_df = refresh_functions[vendor.code](
            warehouse, read_feed(spark, data_dir, vendor), county
        )
        return _sync_silver(warehouse, vendor, ingested_df, loaded_at)

    records = _store_union(
        warehouse,
        run_concurrently(
            spark, *(partial(refresh_vendor, vendor) for vendor in VENDORS)
        ),
    )
    return with_flat_points(
        gold_table(warehouse).replace(build_surface_locations(records))
    )
