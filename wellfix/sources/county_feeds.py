"""Refresh one county's records in the bronze layer from the current raw feeds.

Incoming records must match the uppercase county name exactly, as in a vendor's response to a request.
They replace the existing records for that county, which are matched ignoring case and padding.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.functions.text import tidy
from wellfix.scratch import staged
from wellfix.sources import bronze
from wellfix.sources.csv_reports import (
    ARRIVAL_ORDER,
    parse_data_records,
    get_first_deliveries,
    with_header,
)
from wellfix.sources.landing import replace_landing
from wellfix.sources.records import (
    pivot_fields_to_columns,
    resolve_column_names,
    collect_field_names,
    get_field_value,
)
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import ENV, OCC, SP, Vendor

_COUNTY_FIELDS = {"ENV": "County", "SP": "County Name"}


def _stored_fields(warehouse: Warehouse, vendor: Vendor) -> list[str]:
    return bronze.stored_fields(bronze.bronze_table(warehouse, vendor).read(), vendor)


def _replace(
    warehouse: Warehouse, vendor: Vendor, county: str, new_df: DataFrame
) -> None:
    table = bronze.bronze_table(warehouse, vendor)
    existing_df = table.read()
    county_expr = (
        "pull_county"
        if vendor is OCC
        else bronze.field_sql(existing_df, vendor, _COUNTY_FIELDS[vendor.code])
    )
    retained_df = existing_df.filter(
        ~(tidy(county_expr).eqNullSafe(county) | F.expr(county_expr).eqNullSafe(county))
    )
    table.rewrite(retained_df.unionByName(new_df, allowMissingColumns=True))


def _land_and_replace(
    warehouse: Warehouse, vendor: Vendor, county: str, records: DataFrame
) -> DataFrame:
    df = bronze.json_records_to_columns(
        records, vendor, stored=_stored_fields(warehouse, vendor)
    )
    landed_df = replace_landing(df, warehouse, county, vendor)
    _replace(warehouse, vendor, county, landed_df)
    return landed_df


def refresh_occ(warehouse: Warehouse, pages: DataFrame, county: str) -> DataFrame:
    """Write and return the records of the county's complete pulls. If there are none, existing data is kept."""
    records, pull_audit = bronze.complete_pull_records(pages)
    bronze.write_quarantine(
        warehouse, OCC, "failed_pulls", pull_audit.filter("status != 'complete'")
    )
    county_records = staged(records.filter(F.col("pull_county") == county))
    if county_records.isEmpty():
        return county_records.select(*bronze.ORIGIN_COLUMNS[OCC.code])
    return _land_and_replace(warehouse, OCC, county, county_records)


def refresh_env(
    warehouse: Warehouse, lines: DataFrame, county: str, state: str
) -> DataFrame:
    """Write and return the well-formed records for the given county and state."""
    records, rejected = bronze.split_valid_and_malformed(lines)
    bronze.write_quarantine(warehouse, ENV, "rejected_lines", rejected)
    county_records = records.filter(
        (get_field_value(_COUNTY_FIELDS[ENV.code]) == county)
        & (get_field_value("StateProvince") == state)
    )
    return _land_and_replace(warehouse, ENV, county, county_records)


def refresh_sp(warehouse: Warehouse, deliveries: DataFrame, county: str) -> DataFrame:
    """Write and return the county's records from the first delivery of each file name."""
    # Prefilter to avoid parsing files that do not contain the county name.
    candidates = deliveries.filter(F.col("csv_text").contains(county.partition('"')[0]))
    records = parse_data_records(
        with_header(
            candidates.join(get_first_deliveries(deliveries), "file_id", "semi")
        )
    )
    county_records = staged(
        records.filter(get_field_value(_COUNTY_FIELDS[SP.code]) == county).drop(
            "record_text"
        )
    )
    origin_cols = bronze.ORIGIN_COLUMNS[SP.code]
    columns = resolve_column_names(
        collect_field_names(county_records, ARRIVAL_ORDER),
        origin_cols,
        _stored_fields(warehouse, SP),
    )
    df = pivot_fields_to_columns(county_records, columns, origin_cols)
    _replace(warehouse, SP, county, df)
    source_files = county_records.select(
        "file_name", F.lit(county).alias("county")
    ).distinct()
    bronze.ReportLoader(warehouse).taken_early.append(source_files)
    return df
