"""Flatten, clean and add keys to the nested well documents that geologists export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wellfix.functions.identifiers import hash_key
from wellfix.functions.text import parse_iso_timestamp, nullify_sentinel
from wellfix.operators.skew import latest_per_key

DOCUMENT_KEY = ["repo_id", "uwi"]
HAS_KEY = "repo_id IS NOT NULL AND uwi IS NOT NULL"

# Nested fields that are renamed when flattened. All others keep their field name.
COLUMN_RENAMES = {
    "uwi.label": "uwi_label",
    "bhloc.lat": "bottom_lat",
    "bhloc.lon": "bottom_lon",
    "locat.lat": "surface_lat",
    "locat.lon": "surface_lon",
    "locat.x": "surface_x",
    "locat.y": "surface_y",
    "well.adddate": "app_row_created",
    "well.chgdate": "app_row_changed",
    "well.label": "well_label",
    "zdata.wtrdepth": "water_depth",
}
# Flattened columns that arrive as date strings, and those that use a sentinel value for "unknown".
DATE_COLUMNS = (
    "app_row_created",
    "app_row_changed",
    "aband_date",
    "comp_date",
    "permit_date",
    "rig_date",
    "report_date",
    "spud_date",
    "wrs_date",
)
MEASUREMENT_COLUMNS = (
    "bottom_lat",
    "bottom_lon",
    "surface_lat",
    "surface_lon",
    "surface_x",
    "surface_y",
    "active_datum_value",
    "cumgas",
    "cumoil",
    "cumwtr",
    "elev_df",
    "elev_gr",
    "elev_kb",
    "elev_seis",
    "td",
    "whipstock",
)


def flatten(documents: DataFrame) -> DataFrame:
    """Replace each struct column with its fields, in schema order."""
    paths = []
    for field in documents.schema:
        is_struct = isinstance(field.dataType, StructType)
        paths += (
            [f"{field.name}.{name}" for name in field.dataType.names]
            if is_struct
            else [field.name]
        )
    return documents.selectExpr(
        *(
            f"{path} AS {COLUMN_RENAMES.get(path, path.split('.')[-1])}"
            for path in paths
        )
    )


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Parse ISO 8601 strings as timestamps. Any other string becomes null."""
    return df.withColumns({name: parse_iso_timestamp(name) for name in columns})


def nullify_sentinels(
    df: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Replace numeric sentinel values with null."""
    return df.withColumns({name: nullify_sentinel(name) for name in columns})


def clean_documents(documents: DataFrame) -> DataFrame:
    """Flatten the documents, parse their dates and replace sentinel values with null."""
    return nullify_sentinels(parse_dates(flatten(documents)))


def with_surrogate_key(df: DataFrame) -> DataFrame:
    """Add the surrogate key `id` as the first column."""
    return df.select(hash_key("well", *DOCUMENT_KEY).alias("id"), "*")


def get_latest_documents(documents: DataFrame, *columns: str) -> DataFrame:
    """Return the latest cleaned document per key. Pass `columns` to prune the rest from the scan and shuffle."""
    order_by = ["exported_at", "doc_id"]
    keyed = clean_documents(documents).filter(HAS_KEY)
    projected = keyed.select(*DOCUMENT_KEY, *order_by, *columns) if columns else keyed
    return latest_per_key(projected, DOCUMENT_KEY, order_by)
