import math

import numpy as np
import pytest

from tests.brute_force import integrate_geodesic
from tests.support import assert_rows_equal
from wellfix.functions.geodesy import geodesic_m, is_within_distance
from wellfix.functions.points import NAD27_SRID
from wellfix.operators.geometry import with_converted_point, with_wgs84_point

POINT_PAIR_SCHEMA = "a struct<lon double, lat double>, b struct<lon double, lat double>"


def evaluate(spark, pairs, *columns):
    pairs = [
        [
            point and tuple(value if value is None else float(value) for value in point)
            for point in pair
        ]
        for pair in pairs
    ]
    return list(
        zip(*spark.createDataFrame(pairs, POINT_PAIR_SCHEMA).select(*columns).collect())
    )


def point_pairs_at_distance(distances_m, seed=0):
    """Generate a random pair of points anywhere on the globe for each geodesic distance in `distances_m`."""
    rng = np.random.default_rng(seed)
    lon, lat, azimuth = (
        rng.uniform(-limit, limit, len(distances_m)) for limit in (180, 90, 180)
    )
    lon[::7], lat[::11] = 179.99999, 89.9999
    return list(
        zip(zip(lon, lat), zip(*integrate_geodesic(lon, lat, azimuth, distances_m)))
    )


def test_distances_match_published_values(spark):
    flinders_peak = (144 + 25 / 60 + 29.5244 / 3600, -(37 + 57 / 60 + 3.7203 / 3600))
    buninyong = (143 + 55 / 60 + 35.3839 / 3600, -(37 + 39 / 60 + 10.1561 / 3600))
    expected = {
        (flinders_peak, buninyong): 54_972.271,
        ((0, 0), (1, 0)): 111_319.491,
        ((179.5, 0), (-179.5, 0)): 111_319.491,
        ((0, 0), (178, 0)): 178 * 111_319.490793,
        ((0, 0), (0, 90)): 10_001_965.729,
        ((180, 10), (-180, 10)): 0,
        ((0, 90), (120, 90)): 0,
    }
    (actual,) = evaluate(spark, expected, geodesic_m("a", "b"))
    assert actual == pytest.approx(list(expected.values()), abs=1e-3)


def test_distances_match_integrated_geodesics_from_centimetres_to_near_antipodal(spark):
    distances_m = np.concatenate(
        [np.geomspace(0.01, 19e6, 500), np.linspace(19e6, 19.9e6, 100)]
    )
    forward, reverse = evaluate(
        spark,
        point_pairs_at_distance(distances_m),
        geodesic_m("a", "b"),
        geodesic_m("b", "a"),
    )
    assert forward == pytest.approx(distances_m, rel=2e-11, abs=5e-6)
    assert forward == reverse


def test_distance_is_zero_for_identical_points_and_null_for_invalid_points(spark):
    invalid_points = [
        None,
        (None, 1),
        (math.nan, 1),
        (1, math.inf),
        (180.001, 0),
        (0, -90.001),
    ]
    (actual,) = evaluate(
        spark,
        [((-97.7, 36), other) for other in [(-97.7, 36), *invalid_points]],
        geodesic_m("a", "b"),
    )
    assert actual == (0.0, *[None] * len(invalid_points))


def test_antipodal_points_return_null_instead_of_incorrect_distance(spark):
    pairs = [((0, 0), (180, 0)), ((0, 0), (179.7, 0.5)), ((10, 40), (-170, -40))]
    assert evaluate(spark, pairs, geodesic_m("a", "b")) == [(None, None, None)]


@pytest.mark.parametrize("limit", [10, 2000, 50_000])
def test_is_within_distance_matches_geodesic_distance_at_boundary(spark, limit):
    distances_m = limit + np.tile([-1e-4, 1e-4], 50)
    assert evaluate(
        spark, point_pairs_at_distance(distances_m), is_within_distance("a", "b", limit)
    ) == [tuple(distances_m < limit)]


def test_converts_nad27_points_to_wgs84(spark):
    df = spark.createDataFrame(
        [(-97.7, 36.0), (-197.7, 36.0), (math.nan, 36.0)], "x double, y double"
    )
    points_df = with_wgs84_point(df, "geom", "x", "y", NAD27_SRID).select("geom.*")
    assert_rows_equal(
        points_df,
        [(-97.7003257, 36.0000804, 4326), (None,) * 3, (None,) * 3],
        tolerance=5e-8,
    )


def test_unknown_datum_raises(spark):
    with pytest.raises(ValueError, match="4276"):
        with_wgs84_point(spark.sql("SELECT 1d AS x, 2d AS y"), "geom", "x", "y", 4276)


def test_conversion_status_reports_first_failure_reason(spark):
    cases = [
        (None, 99.0, None),
        (1.0, 99.0, 4276),
        (1.0, 99.0, 4267),
        (-180.0, 90.0, 4326),
    ]
    converted_df = with_converted_point(
        spark.createDataFrame(cases, "longitude double, latitude double, srid int")
    )
    expected = [
        ("no_point", None),
        ("unknown_srid", None),
        ("out_of_range", None),
        ("ok", -180.0),
    ]
    assert [
        tuple(row) for row in converted_df.select("status", "geom.lon").collect()
    ] == expected
