"""Add point and distance columns to a DataFrame."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.functions.geodesy import (
    CLARKE_1866,
    Ellipsoid,
    to_geocentric,
    geodesic_m,
    to_geodetic,
)
from wellfix.functions.points import (
    NAD27_SRID,
    WGS84_SRID,
    coordinates_in_range,
    has_coordinates,
    make_point,
    to_wkt,
    parse_wkt_coordinates,
)
from wellfix.operators.shaping import with_pushdown_barrier


class Datum(NamedTuple):
    """A datum's ellipsoid and its geocentric X, Y and Z shift to WGS84, in metres."""

    ellipsoid: Ellipsoid
    shift: tuple[float, float, float]


# The published mean shift of NAD27 for the contiguous United States, accurate to several metres.
DATUMS = {NAD27_SRID: Datum(CLARKE_1866, (-8.0, 160.0, 176.0))}


def with_wgs84_point(
    df: DataFrame, output_col: str, lon: str, lat: str, srid: int = WGS84_SRID
) -> DataFrame:
    """Add a WGS84 point column from coordinates in the datum `srid`.

    WGS84 coordinates only need to be finite. Coordinates in other datums must be in range to be converted.
    """
    if srid == WGS84_SRID:
        return df.withColumn(output_col, make_point(lon, lat))
    if srid not in DATUMS:
        raise ValueError(f"No conversion to WGS84 is known for SRID {srid}.")
    ellipsoid, shift = DATUMS[srid]
    axes = ("_x", "_y", "_z")
    shifted = {
        axis: value + offset
        for axis, value, offset in zip(axes, to_geocentric(lon, lat, ellipsoid), shift)
    }
    new_lon, new_lat = to_geodetic(*axes)
    point = F.struct(
        new_lon.alias("lon"), new_lat.alias("lat"), F.expr(f"{WGS84_SRID} AS srid")
    )
    return (
        df.withColumns(shifted)
        .withColumn(output_col, F.when(coordinates_in_range(lon, lat), point))
        .drop(*axes)
    )


def with_converted_point(
    df: DataFrame, lon: str = "longitude", lat: str = "latitude", srid: str = "srid"
) -> DataFrame:
    """Add the WGS84 point `geom`, converting each row from the datum in its `srid` column.

    `status` is `ok`, or the reason the point is null: `no_point`, `unknown_srid` or `out_of_range`.
    """
    known_srids = ", ".join(map(str, [WGS84_SRID, *DATUMS]))
    in_range = coordinates_in_range(lon, lat)
    status = (
        F.when(~has_coordinates(lon, lat), "no_point")
        .when(F.expr(f"({srid} IN ({known_srids})) IS NOT TRUE"), "unknown_srid")
        .when(in_range, "ok")
        .otherwise("out_of_range")
    )
    point = F.when(F.expr(f"{srid} = {WGS84_SRID}") & in_range, make_point(lon, lat))
    for code in DATUMS:
        df = with_wgs84_point(df, f"_from_{code}", lon, lat, code)
        point = point.when(F.expr(f"{srid} = {code}"), F.col(f"_from_{code}"))
    return df.withColumns({"status": status, "geom": point}).drop(
        *(f"_from_{code}" for code in DATUMS)
    )


def with_parsed_point(df: DataFrame, output_col: str, wkt_col: str) -> DataFrame:
    """Add a point parsed from a WKT column. Malformed WKT and other geometry types give null."""
    coordinates = {
        f"_{axis}": value for axis, value in parse_wkt_coordinates(wkt_col).items()
    }
    parsed = with_pushdown_barrier(df.withColumns(coordinates), *coordinates)
    return parsed.withColumn(output_col, make_point(*coordinates)).drop(*coordinates)


def with_points_as_wkt(df: DataFrame, *point_cols: str) -> DataFrame:
    """Replace point columns with their WKT strings."""
    return df.withColumns({name: to_wkt(name) for name in point_cols})


def with_distances(df: DataFrame, **point_pairs: tuple[str, str]) -> DataFrame:
    """Add a geodesic distance column, in metres, for each named pair of point columns."""
    distances = df.withColumns(
        {name: geodesic_m(a, b) for name, (a, b) in point_pairs.items()}
    )
    return with_pushdown_barrier(distances, *point_pairs)
