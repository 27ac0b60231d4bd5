"""Map each vendor's records to the common silver schema."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.functions.identifiers import long_identifier, short_identifier
from wellfix.functions.times import timestamp_literal
from wellfix.operators.geometry import with_wgs84_point
from wellfix.vendors import Vendor


def identifier_columns(vendor: Vendor) -> list[Column]:
    """Return the `uwi_10` and `uwi_14` columns, deriving whichever the vendor omits from the other."""
    if vendor.long_id:
        uwi_10 = short_identifier(vendor.short_id, vendor.long_id)
        uwi_14 = F.expr(f"string({vendor.long_id})")
    else:
        uwi_10 = F.expr(f"string({vendor.short_id})")
        uwi_14 = long_identifier(vendor.short_id)
    return [uwi_10.alias("uwi_10"), uwi_14.alias("uwi_14")]


def lineage_columns(
    vendor: Vendor, loaded_at: datetime | str | None = None
) -> list[Column]:
    """Return the `vendor` and `row_created` columns. `row_created` is `loaded_at`, or the current time by default."""
    return [
        F.lit(vendor.code).alias("vendor"),
        timestamp_literal(loaded_at or datetime.now(UTC)).alias("row_created"),
    ]


def standardize(
    headers: DataFrame, vendor: Vendor, loaded_at: datetime | str | None = None
) -> DataFrame:
    """Map each header row to one silver row, preserving `record_id` if present.

    Values are not cleaned, because the comparison is meant to expose vendor errors. The surface
    coordinates are kept as reported; only `geom` is converted to WGS84.
    """
    with_geom = with_wgs84_point(
        headers, "geom", vendor.longitude, vendor.latitude, vendor.srid
    )
    return with_geom.select(
        *({"record_id"} & set(headers.columns)),
        *identifier_columns(vendor),
        F.expr(f"{vendor.latitude} AS surface_latitude"),
        F.expr(f"{vendor.longitude} AS surface_longitude"),
        "geom",
        *(F.expr(f"{source} AS {name}") for name, source in vendor.texts.items()),
        *lineage_columns(vendor, loaded_at),
    )


def filter_by_region(
    headers: DataFrame, vendor: Vendor, county: str, state: str | None = None
) -> DataFrame:
    """Filter headers by county, and by `state` if it is given and the vendor has a state column."""
    county_df = headers.filter(F.col(vendor.texts["county"]) == county.upper())
    return (
        county_df.filter(F.col(vendor.state) == state)
        if vendor.state and state is not None
        else county_df
    )
