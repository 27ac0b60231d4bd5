"""Helpers for `struct<lon, lat, srid>` points and their well-known text (WKT) representation.

Functions that take a point accept any struct with `lon` and `lat` fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellfix.functions.text import DECIMAL_PATTERN

# EPSG codes of the two datums in use.
WGS84_SRID = 4326
NAD27_SRID = 4267

# Vendors send (0, 0) for "unknown", and a datum shift moves it by less than this.
_ZERO_TOLERANCE_DEGREES = 0.01

# From this magnitude up, a double's shortest decimal form can differ from its exact value within seven decimals.
_LOW_PRECISION_THRESHOLD = 2**28

_WHITESPACE_PATTERN = r"[ \t\r\n]"
_WKT_POINT_PATTERN = (
    rf"(?i)\A{_WHITESPACE_PATTERN}*+POINT{_WHITESPACE_PATTERN}*+\({_WHITESPACE_PATTERN}*+({DECIMAL_PATTERN}){_WHITESPACE_PATTERN}++({DECIMAL_PATTERN})"
    rf"{_WHITESPACE_PATTERN}*+\){_WHITESPACE_PATTERN}*+\z"
)


def _is_finite_sql(lon: str, lat: str) -> str:
    return f"abs({lon}) < double('Infinity') AND abs({lat}) < double('Infinity')"


def has_coordinates(lon: str, lat: str) -> Column:
    """Check whether both values are finite numbers. Never returns null."""
    return F.expr(f"({_is_finite_sql(lon, lat)}) IS TRUE")


def coordinates_in_range(lon: str, lat: str) -> Column:
    """Check whether the values are within the valid longitude and latitude ranges."""
    return F.expr(f"abs({lon}) <= 180d AND abs({lat}) <= 90d")


def make_point(lon: str, lat: str, srid: int = WGS84_SRID) -> Column:
    """Build a point struct, or null unless both coordinates are finite. Out-of-range values are allowed."""
    point = f"named_struct('lon', {lon}, 'lat', {lat}, 'srid', {srid})"
    return F.expr(f"CASE WHEN {_is_finite_sql(lon, lat)} THEN {point} END")


def in_range(point: str) -> Column:
    """Check whether the point's longitude and latitude are in range."""
    return coordinates_in_range(f"{point}.lon", f"{point}.lat")


def is_zero_point(point: str) -> Column:
    """Check whether the point is the (0, 0) placeholder for an unknown location, within tolerance."""
    return F.expr(
        f"abs({point}.lon) <= {_ZERO_TOLERANCE_DEGREES}d AND abs({point}.lat) <= {_ZERO_TOLERANCE_DEGREES}d"
    )


def is_valid_location(point: str) -> Column:
    """Check whether the point is in range and is not the (0, 0) placeholder."""
    return in_range(point) & ~is_zero_point(point)


def to_wkt(point: str, exact: bool = True) -> Column:
    """The point as text with seven decimals, about a centimetre: `POINT(-97.7000000 36.0000000)`.

    Unless it is `exact`, a huge coordinate is its shortest form padded with zeros. That is cheaper,
    and reads back as the same number.
    """
    lon, lat = f"{point}.lon", f"{point}.lat"
    coords = f"concat({_format_rounded_sql(lon)}, ' ', {_format_rounded_sql(lat)})"
    if exact:
        formatted = f"if({_is_low_precision_sql('abs(it)')}, {_format_exact_sql('it')}, {_format_rounded_sql('it')})"
        is_low_precision = _is_low_precision_sql(f"greatest(abs({lon}), abs({lat}))")
        coords = f"if({is_low_precision}, array_join(transform(array({lon}, {lat}), it -> {formatted}), ' '), {coords})"
    return F.expr(f"concat('POINT(', {coords}, ')')")


def _format_rounded_sql(value: str) -> str:
    return f"replace(format_number({value}, '0.0000000'), '-0.0000000', '0.0000000')"


def _is_low_precision_sql(magnitude: str) -> str:
    return f"{magnitude} >= {_LOW_PRECISION_THRESHOLD}d AND {magnitude} < double('Infinity')"


def _format_exact_sql(value: str) -> str:
    magnitude = f"abs({value})"
    return f"concat(if({value} < 0, '-', ''), {_integer_digits_sql(magnitude)}, format_number({magnitude} % 1, '.0000000'))"


def _integer_digits_sql(value: str) -> str:
    """Build SQL for the exact integer digits of a double >= 1 by left-shifting its leading bits in base-1e9 limbs."""
    shift = f"greatest(int(log2({value})) - 58, 0)"
    shifted_limb = "(shiftleft(nine, least(bits, 29)) + done[0])"
    with_carry = f"concat(array({shifted_limb} div 1000000000, {shifted_limb} % 1000000000), slice(done, 2, size(done)))"
    return f"""aggregate(
        concat(array(0), sequence({shift}, 0, -29)),
        CAST(array(bigint({value} / pow(2, {shift}))) AS array<bigint>),
        (nines, bits) -> aggregate(reverse(nines), CAST(array(0) AS array<bigint>), (done, nine) -> {with_carry}),
        nines -> trim(LEADING '0' FROM array_join(transform(nines, nine -> lpad(string(nine), 9, '0')), '')))"""


def parse_wkt_coordinates(text: str) -> dict[str, Column]:
    """Parse `lon` and `lat` from a 2D WKT point, ignoring case and extra whitespace. Both are null for other input."""
    return {
        axis: F.expr(
            f"try_cast(regexp_extract({text}, r'{_WKT_POINT_PATTERN}', {group}) AS double)"
        )
        for group, axis in enumerate(("lon", "lat"), start=1)
    }
