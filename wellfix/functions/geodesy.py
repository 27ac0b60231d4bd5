"""Geodesic distances and coordinate conversions on an ellipsoid, as Spark SQL expressions.

The formulas have hundreds of terms, so they are written as SQL strings and parsed once instead of
being built with the Column API. Their arguments are therefore column names or SQL fragments.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Ellipsoid(NamedTuple):
    """A reference ellipsoid, defined by its equatorial and polar radii in metres."""

    a: float
    b: float

    @property
    def flattening(self) -> float:
        return (self.a - self.b) / self.a

    @property
    def e2(self) -> float:
        """The squared first eccentricity."""
        return (self.a - self.b) * (self.a + self.b) / self.a**2

    @property
    def second_e2(self) -> float:
        """The squared second eccentricity."""
        return self.e2 / (1 - self.e2)


WGS84 = Ellipsoid(6378137.0, 6378137.0 * (1 - 1 / 298.257223563))
CLARKE_1866 = Ellipsoid(6378206.4, 6356583.8)

# The pole-to-pole distance is the upper bound for any geodesic distance on WGS84.
MAX_GEODESIC_M = 20_003_932.0

_MAX_CHORD_TEST_M = 2000
_SHORT_LINE_DEGREES = 0.2
_CONVERGENCE_TOLERANCE = 2e-7
_MAX_ITERATIONS = 7
# Convergence slows as the longitude difference approaches 180 degrees.
_NEAR_ANTIPODE_RADIANS = 2.8
_MAX_ITERATIONS_NEAR_ANTIPODE = 100
# Beyond this arc, about 19,930 km, the method loses precision and can miss the shortest path.
_MAX_ARC_RADIANS = 3.135


def to_geocentric(
    lon: str, lat: str, ellipsoid: Ellipsoid = WGS84
) -> tuple[Column, Column, Column]:
    """Convert longitude and latitude at zero height to geocentric (ECEF) X, Y and Z in metres."""
    phi, lam = f"radians({lat})", f"radians({lon})"
    normal_radius = f"{ellipsoid.a}d / sqrt(1d - {ellipsoid.e2}d * pow(sin({phi}), 2d))"
    return (
        F.expr(f"{normal_radius} * cos({phi}) * cos({lam})"),
        F.expr(f"{normal_radius} * cos({phi}) * sin({lam})"),
        F.expr(f"{normal_radius} * {1 - ellipsoid.e2}d * sin({phi})"),
    )


def to_geodetic(x: str, y: str, z: str) -> tuple[Column, Column]:
    """Convert a geocentric position near the surface to WGS84 longitude and latitude (Bowring, 1976)."""
    axis_distance = f"sqrt({x} * {x} + {y} * {y})"
    reduced_lat = f"atan2({z} * {WGS84.a}d, {axis_distance} * {WGS84.b}d)"
    numerator = f"{z} + {WGS84.second_e2 * WGS84.b}d * pow(sin({reduced_lat}), 3d)"
    denominator = (
        f"{axis_distance} - {WGS84.e2 * WGS84.a}d * pow(cos({reduced_lat}), 3d)"
    )
    return F.expr(f"degrees(atan2({y}, {x}))"), F.expr(
        f"degrees(atan2({numerator}, {denominator}))"
    )


def geodesic_m(a: str, b: str) -> Column:
    """Return the WGS84 geodesic distance in metres between two structs with `lon` and `lat` fields.

    The result is symmetric, exactly 0 for equal points and never NaN. It is null if a point is
    missing or out of range, and for some nearly antipodal pairs, all over 19,900 km apart.

    Almost all pairs that the jobs compare are close together and use a closed-form expression that
    supports Spark code generation. Only the rest fall back to the slower iterative method.
    """
    lat_a, lat_b = f"{a}.lat", f"{b}.lat"
    lon_diff = f"abs({a}.lon - {b}.lon)"
    return F.expr(f"""
        CASE WHEN {_in_range_sql(a)} AND {_in_range_sql(b)}
        THEN if(greatest({lon_diff}, abs({lat_a} - {lat_b})) < {_SHORT_LINE_DEGREES}d,
                {_short_distance_sql(lat_a, lat_b, lon_diff)},
                {_vincenty_distance_sql(lat_a, lat_b, lon_diff)})
        END""")


def is_within_distance(a: str, b: str, max_distance_m: float) -> Column:
    """Check whether `geodesic_m(a, b) <= max_distance_m`.

    For thresholds up to `_MAX_CHORD_TEST_M`, this avoids iteration by comparing the straight-line
    distance between the points with the chord of an arc of the threshold length.
    """
    if max_distance_m > _MAX_CHORD_TEST_M:
        return geodesic_m(a, b) <= max_distance_m
    e2 = WGS84.e2
    half_deg_to_rad = f"{math.pi / 360}d"
    w2 = f"(1d - {e2}d * pow(sin(({a}.lat + {b}.lat) * {half_deg_to_rad}), 2d))"
    north2 = f"pow({1 - e2}d / {w2} * sin(({a}.lat - {b}.lat) * {half_deg_to_rad}), 2d)"
    east2 = f"cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(({a}.lon - {b}.lon) * {half_deg_to_rad}), 2d)"
    is_close = (
        f"{north2} + {east2} <= {math.sin(max_distance_m / (2 * WGS84.a)) ** 2}d * {w2}"
    )
    return F.expr(
        f"CASE WHEN {_in_range_sql(a)} AND {_in_range_sql(b)} THEN {is_close} END"
    )


def _in_range_sql(point: str) -> str:
    return f"abs({point}.lat) <= 90d AND abs({point}.lon) <= 180d"


def _short_distance_sql(lat_a: str, lat_b: str, lon_diff: str) -> str:
    """Build SQL for a mid-latitude series approximation, accurate to two micrometres up to 30 km."""
    e2 = WGS84.e2
    sin2 = f"pow(sin(radians({lat_a} + {lat_b}) * 0.5d), 2d)"
    dlat2 = f"pow(radians({lat_a} - {lat_b}), 2d)"
    dlon2 = f"pow(radians({lon_diff}), 2d)"
    w2 = f"(1d - {e2}d * {sin2})"
    curvature_correction = (
        f"1d + {dlat2} * {WGS84.second_e2}d * (0.25d - 0.5d * {sin2})"
    )
    north2 = f"{dlat2} * ({curvature_correction}) * pow({1 - e2}d / {w2}, 2d)"
    east2 = f"{dlon2} * (1d - {sin2}) * (1d - {dlon2} * {sin2} / 12d)"
    cross_term = f"{dlat2} * {dlon2} * ({1 - e2}d + {sin2} * ({2 + 5 * e2}d - {4 * e2}d * {sin2})) / 12d"
    return f"{WGS84.a}d * sqrt(({north2} + {east2} - {cross_term}) / {w2})"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let binding that evaluates `value` once and exposes it to `body` as `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _vincenty_distance_sql(lat_a: str, lat_b: str, lon_diff: str) -> str:
    """Build SQL for Vincenty's inverse method (1975). It evaluates to null if the method does not converge.

    In the SQL, `line` holds the constants for the point pair and `trial` holds the iteration state.
    Each iteration evaluates a great circle on the auxiliary sphere for the longitude difference
    `tried` and computes the updated estimate `next`.
    """
    u1, u2 = (
        f"atan({WGS84.b / WGS84.a}d * tan(radians({lat})))" for lat in (lat_a, lat_b)
    )
    line = f"""named_struct(
        'sines', sin({u1}) * sin({u2}), 'cosines', cos({u1}) * cos({u2}),
        'rise', pow(sin(({u1} - {u2}) * 0.5d), 2d), 'gap', radians(180d - abs(180d - {lon_diff})))"""
    converged = (
        f"abs(trial.next - trial.tried) <= {_CONVERGENCE_TOLERANCE}d * sin(trial.sigma)"
    )
    iteration = f"""aggregate(
        if(line.gap < {_NEAR_ANTIPODE_RADIANS}d,
           sequence(1, {_MAX_ITERATIONS}), sequence(1, {_MAX_ITERATIONS_NEAR_ANTIPODE})),
        named_struct('tried', -1d, 'next', line.gap, 'sigma', 0d, 'sin', 0d, 'mid', 0d),
        (trial, step) -> if({converged}, trial, {_vincenty_step_sql()}),
        trial -> if({converged} AND trial.sigma < {_MAX_ARC_RADIANS}d, {_vincenty_length_sql()}, double(NULL)))"""
    return _let_sql("line", line, iteration)


def _vincenty_step_sql() -> str:
    """Build SQL for one Vincenty iteration.

    In the resulting state, `sigma` is the angular distance, `sin` is the sine of the azimuth at the
    equator, and `mid` is the cosine of twice the angular distance from the equator to the midpoint.
    """
    f = WGS84.flattening
    sigma = "2d * asin(sqrt(least(1d, line.rise + line.cosines * pow(sin(trial.next * 0.5d), 2d))))"
    arc = f"named_struct('sigma', {sigma}, 'sin', line.cosines * sin(trial.next) / (sin({sigma}) + 1e-300d))"
    cos2 = "(1d - arc.sin * arc.sin)"
    terms = f"""named_struct(
        'mid', cos(arc.sigma) - 2d * line.sines / greatest({cos2}, 1e-16d),
        'c', {cos2} * ({f * (1 + f) / 4}d - {3 * f * f / 16}d * {cos2}))"""
    next_lambda = f"""line.gap + (1d - t.c) * {f}d * arc.sin
        * (arc.sigma + t.c * sin(arc.sigma) * (t.mid + t.c * cos(arc.sigma) * (2d * t.mid * t.mid - 1d)))"""
    state = f"named_struct('tried', trial.next, 'next', {next_lambda}, 'sigma', arc.sigma, 'sin', arc.sin, 'mid', t.mid)"
    return _let_sql("arc", arc, _let_sql("t", terms, state))


def _vincenty_length_sql() -> str:
    """Build SQL for the geodesic length in metres, corrected for the remaining longitude residual.

    The correction leaves only a second-order error, which halves the number of iterations needed.
    """
    k = f"((1d - trial.sin * trial.sin) * {WGS84.second_e2}d)"
    terms = f"""named_struct(
        'a', 1d + {k} * (4096d + {k} * ({k} * (320d - 175d * {k}) - 768d)) / 16384d,
        'b', {k} * (256d + {k} * ({k} * (74d - 47d * {k}) - 128d)) / 1024d)"""
    distance_m = f"""{WGS84.b}d * t.a * (trial.sigma - t.b * sin(trial.sigma) * (trial.mid + t.b / 4d * (
        cos(trial.sigma) * (2d * trial.mid * trial.mid - 1d)
        - t.b / 6d * trial.mid * (4d * pow(sin(trial.sigma), 2d) - 3d) * (4d * trial.mid * trial.mid - 3d))))"""
    return f"{_let_sql('t', terms, distance_m)} + {WGS84.a}d * trial.sin * (trial.next - trial.tried)"
