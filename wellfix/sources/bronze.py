"""Ingest the three raw feeds into the bronze layer.

A bronze table has a string column for every field that its feed has ever sent, under the source field
name. No data is dropped and no types are inferred; `to_headers` provides the typed view that silver reads.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wellfix.functions.text import parse_decimal, quoted
from wellfix.operators.skew import salted_join
from wellfix.scratch import reliable_checkpoint, staged
from wellfix.session import run_concurrently
from wellfix.sources import pages as paging
from wellfix.sources.csv_reports import (
    ARRIVAL_ORDER,
    DELIVERY_COLUMNS,
    DeliveryFolder,
    parse_data_records,
    get_first_deliveries,
    with_header,
)
from wellfix.sources.json_text import parse_feed_records
from wellfix.sources.landing import landing_name, write_landings
from wellfix.sources.records import (
    pivot_fields_to_columns,
    resolve_column_names,
    field_name,
    collect_field_names,
    get_field_value,
)
from wellfix.sources.tables import Table
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import ENV, OCC, SP, VENDORS, Vendor

# The fields required by silver, using each feed's source field names.
HEADER_FIELDS = {
    "OCC": [
        "api",
        "sh_lat",
        "sh_lon",
        "county",
        "operator",
        "well_name",
        "well_num",
        "wellstatus",
    ],
    "ENV": [
        "API_UWI_Unformatted",
        "Latitude",
        "Longitude",
        "StateProvince",
        "County",
        "ENVOperator",
        "WellName",
        "WellNumber",
        "ENVWellStatus",
    ],
    "SP": [
        "API",
        "Regulatory API",
        "Latitude",
        "Longitude",
        "County Name",
        "Current Operator",
        "Lease Name",
        "Well Num",
        "Final Status",
    ],
}
# Lineage columns, which come first in each bronze table.
ORIGIN_COLUMNS = {
    "OCC": ["pull_id", "pull_county"],
    "ENV": ["line_id"],
    "SP": ["file_name"],
}
# Fields that may look numeric, but whose leading zeros must be preserved.
IDENTIFIER_FIELDS = (
    "api",
    "well_num",
    "API_UWI_Unformatted",
    "WellNumber",
    "API",
    "Regulatory API",
    "Well Num",
)


def bronze_table(warehouse: Warehouse, vendor: Vendor) -> Table:
    """Return a vendor's bronze table. Each load appends to the SP table and overwrites the others."""
    return (warehouse.batch_table if vendor is SP else warehouse.table)(
        "bronze", vendor.layer_table
    )


def stored_fields(bronze_df: DataFrame, vendor: Vendor) -> list[str]:
    """Return the source columns of a bronze table, excluding the lineage columns."""
    return bronze_df.columns[len(ORIGIN_COLUMNS[vendor.code]) :]


def field_sql(bronze_df: DataFrame, vendor: Vendor, field: str) -> str:
    """Return the SQL expression for a bronze field, or a null literal if the feed never sent it."""
    return next(
        (
            quoted(col)
            for col in stored_fields(bronze_df, vendor)
            if field_name(col) == field
        ),
        "string(NULL)",
    )


def to_headers(bronze_df: DataFrame, vendor: Vendor) -> DataFrame:
    """Select the first lineage column and the `HEADER_FIELDS`, with lowercase names and numeric coordinates."""
    columns = []
    for field in HEADER_FIELDS[vendor.code]:
        name = field.lower().replace(" ", "_")
        field_expr = field_sql(bronze_df, vendor, field)
        value = (
            parse_decimal(field_expr)
            if name in (vendor.latitude, vendor.longitude)
            else F.expr(field_expr)
        )
        columns.append(value.alias(name))
    return bronze_df.select(ORIGIN_COLUMNS[vendor.code][0], *columns)


def json_records_to_columns(
    records: DataFrame, vendor: Vendor, *keep_cols: str, stored: Sequence[str] = ()
) -> DataFrame:
    """Pivot JSON records into the lineage columns, the `stored` fields, and every field found in any record."""
    keep_cols = (*ORIGIN_COLUMNS[vendor.code], *keep_cols)
    field_names = sorted(collect_field_names(records))
    ordered_fields = [
        *(field for field in HEADER_FIELDS[vendor.code] if field in field_names),
        *field_names,
    ]
    return pivot_fields_to_columns(
        records, resolve_column_names(ordered_fields, keep_cols, stored), keep_cols
    )


def complete_pull_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the feature records of complete pulls and the audit of all pulls. Each response body is parsed once."""
    parsed_pages = staged(paging.parse_pages(pages))
    page_summaries = parsed_pages.drop("features")
    read_pages = reliable_checkpoint(paging.pages_read(page_summaries))
    pull_audit = paging.audit_pulls(page_summaries, read_pages)
    complete_pulls = pull_audit.filter("status = 'complete'").selectExpr(
        "pull_id", "county AS pull_county"
    )
    selected_pages = salted_join(
        read_pages.select("pull_id", "page_id"), complete_pulls, ["pull_id"]
    ).drop("pull_id")
    return (
        paging.explode_features(
            parsed_pages.join(selected_pages, "page_id"), *ORIGIN_COLUMNS[OCC.code]
        ),
        pull_audit,
    )


def split_valid_and_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the ENV feed into parsed records and malformed lines. Each line is parsed once."""
    parsed = staged(
        parse_feed_records(lines).withColumn(
            "json_text", F.expr("if(names IS NULL, json_text, NULL)")
        )
    )
    return parsed.filter("names IS NOT NULL"), parsed.filter("names IS NULL").select(
        *lines.columns
    )


def write_quarantine(
    warehouse: Warehouse, vendor: Vendor, category: str, df: DataFrame
) -> None:
    """Overwrite the vendor's quarantine table for `category` with `df`, and report the row count."""
    observation = Observation()
    table = warehouse.table("quarantine", f"{vendor.name}_{category}")
    table.replace(df.observe(observation, F.expr(f"count(*) AS {category}")))
    warehouse.report(f"bronze_{vendor.name}", **observation.get)


def _land_and_load(
    warehouse: Warehouse, vendor: Vendor, records: DataFrame, county_col: str
) -> DataFrame:
    df = json_records_to_columns(
        records.withColumn("_landing", landing_name(county_col, vendor)),
        vendor,
        "_landing",
    )
    return bronze_table(warehouse, vendor).replace(
        write_landings(df, warehouse, "landing", vendor.name)
    )


def load_occ(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Land complete pulls by county and overwrite the bronze table. Failed pulls are quarantined."""
    records, pull_audit = complete_pull_records(pages)
    return run_concurrently(
        warehouse.spark,
        lambda: _land_and_load(warehouse, OCC, staged(records), "pull_county"),
        lambda: write_quarantine(
            warehouse, OCC, "failed_pulls", pull_audit.filter("status != 'complete'")
        ),
    )[0]


def load_env(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Land well-formed lines by county and overwrite the bronze table. Malformed lines are quarantined."""
    records, rejected = split_valid_and_malformed(lines)
    return run_concurrently(
        warehouse.spark,
        lambda: _land_and_load(
            warehouse,
            ENV,
            records.withColumn("county", get_field_value("County")),
            "county",
        ),
        lambda: write_quarantine(warehouse, ENV, "rejected_lines", rejected),
    )[0]


class ReportLoader:
    """Incrementally appends delivered SP reports to their bronze table, loading each file name exactly once.

    The ledger has one row per processed delivery, with its header and a `loaded` flag. A load writes its
    data first and its ledger entries second, under the same batch name. If it fails in between, the next
    load reuses that name and overwrites the batch instead of duplicating its rows.
    `taken_early` tracks, by `file_name` and `county`, the records already written by a county refresh.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.batch_table("bronze", SP.layer_table)
        self.ledger = warehouse.batch_table("state", "sp_deliveries")
        self.taken_early = warehouse.batch_table("state", "sp_taken_early")

    def load(self, deliveries: DataFrame) -> None:
        """Append files with new names. Reloading a processed delivery is a no-op."""
        self.load_listed(
            with_header(deliveries).drop("csv_text"),
            deliveries.select("file_id", "csv_text"),
            "file_id",
        )

    def load_listed(
        self, listing: DataFrame, contents: DataFrame, join_key: str = "content_id"
    ) -> None:
        """Like `load`, but select files from a listing with headers. `contents` is read once and joined on `join_key`."""
        if not self.table.exists():
            self.reset()
        processed = self.ledger.read() if self.ledger.exists() else None
        unprocessed = reliable_checkpoint(
            listing if processed is None else listing.join(processed, "file_id", "anti")
        )
        if processed is not None and unprocessed.isEmpty():
            return
        first_deliveries = get_first_deliveries(unprocessed)
        if processed is not None:
            first_deliveries = first_deliveries.join(
                processed.filter("loaded"), "file_name", "anti"
            )
        ledger_entries = unprocessed.join(
            first_deliveries.selectExpr("file_id", "true AS loaded"), "file_id", "left"
        )
        ledger_entries = staged(ledger_entries.fillna({"loaded": False}))

        # A join runs in the session of its left side, and `contents` may belong to a different session.
        records = parse_data_records(
            ledger_entries.filter("loaded").join(contents, join_key)
        )
        if self.taken_early.exists():
            records = records.withColumn("county", get_field_value("County Name"))
            records = records.join(
                self.taken_early.read(), ["file_name", "county"], "anti"
            )
        origin_cols = ORIGIN_COLUMNS[SP.code]
        stored = stored_fields(self.table.read(), SP) if self.table.exists() else []
        columns = resolve_column_names(
            collect_field_names(ledger_entries.filter("loaded"), ARRIVAL_ORDER),
            origin_cols,
            stored,
        )
        batch = self.ledger.next_batch()
        self.table.put(batch, pivot_fields_to_columns(records, columns, origin_cols))
        self.ledger.put(
            batch, ledger_entries.select(*DELIVERY_COLUMNS, "names", "loaded")
        )

    def reset(self) -> None:
        """Drop the bronze table and its load state."""
        for table in (self.table, self.ledger, self.taken_early):
            table.drop()


def load_sp(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Land the deliveries as files and append the new ones to the bronze table."""
    folder = DeliveryFolder(warehouse, "landing", SP.name)
    folder.land(deliveries, "latest")
    loader = ReportLoader(warehouse)
    loader.load_listed(folder.listing("latest"), folder.contents("latest"))
    return loader.table.read()


def load(
    warehouse: Warehouse, vendor: Vendor, read_feed: Callable[[Vendor], DataFrame]
) -> DataFrame:
    """Load one vendor's feed and return its bronze table."""
    return {OCC.code: load_occ, ENV.code: load_env, SP.code: load_sp}[vendor.code](
        warehouse, read_feed(vendor)
    )


def rebuild(
    warehouse: Warehouse, read_feed: Callable[[Vendor], DataFrame]
) -> dict[str, DataFrame]:
    """Drop the bronze tables and reload all feeds concurrently. Return the headers keyed by vendor code."""
    ReportLoader(warehouse).reset()
    for vendor in (OCC, ENV):
        bronze_table(warehouse, vendor).drop()
    tables = run_concurrently(
        warehouse.spark,
        *(partial(load, warehouse, vendor, read_feed) for vendor in VENDORS),
    )
    return {
        vendor.code: to_headers(table, vendor) for vendor, table in zip(VENDORS, tables)
    }
