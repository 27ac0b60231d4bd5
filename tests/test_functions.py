"""Tests for the text, name, identifier and point functions. All malformed input here is synthetic."""

import math
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from wellfix.functions import identifiers, names, text
from wellfix.functions.points import make_point, to_wkt
from wellfix.operators.geometry import with_parsed_point


def check(spark, column, cases, input_type="string"):
    rows = (
        spark.createDataFrame([(value,) for value in cases], f"v {input_type}")
        .select(column)
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in rows))) == cases


def test_parse_decimal_accepts_only_well_formed_finite_numbers(spark):
    valid = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1E-2": 0.01}
    invalid = dict.fromkeys(
        [" 1", "1\n", "1d", "0x1p3", "NaN", "Infinity", "1e999", "1,5", "١", "", None]
    )
    check(spark, text.parse_decimal("v"), valid | invalid)


def test_parse_iso_timestamp_accepts_only_valid_iso_dates(spark):
    valid = {
        " 2020-02-29 ": datetime(2020, 2, 29),
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500000),
    }
    invalid = [
        "2019-02-30",
        "03/14/1987",
        "2020-1-1",
        "2020-01-01 24:00:00",
        "2020-01-01T10:00",
        "2020-01-01T10:00:00Z",
    ]
    check(
        spark,
        text.parse_iso_timestamp("v"),
        valid | dict.fromkeys([*invalid, "0000-01-01", "2020-01-01\t", "now", ""]),
    )


def test_sentinels_become_null(spark):
    cases = {9.9e29: 9.9e29, 0.0: 0.0} | dict.fromkeys(
        [1e30, -1e30, 1e31, math.inf, math.nan]
    )
    check(spark, text.nullify_sentinel("v"), cases, "double")


def test_text_normalization_changes_only_spaces_and_case(spark):
    check(spark, text.tidy("v"), {" a  é ": "A  É", "\ta": "\tA", "  ": None})
    check(spark, text.collapse_spaces("v"), {" a   b ": "A B", "": None})


def test_name_normalization_strips_only_vendor_variations(spark):
    companies = {
        ' "Óré, Inc': "ÓRÉ",
        "--": None,
        "Alder Creek O&G LP": "ALDER CREEK",
        "Oil Co": "OIL",
    }
    check(
        spark,
        names.normalize_company_name("v"),
        companies | {"Alder Creek Oil & Gas, Inc.": "ALDER CREEK", None: None},
    )
    leases = {
        "North Creek UT #2h ": "NORTH CREEK",
        "NORTH RIDGE UNIT": "NORTH RIDGE",
        "SECTION 12": "SECTION 12",
    }
    check(
        spark,
        names.lease_name("v", "'02H'"),
        leases | {"2H": "2H", "": None, None: None},
    )


def test_folder_names_are_unique_and_path_safe(spark):
    raw_names = ["a_b", "a b", "a/b", "A_B", "..", "", "é", "x" * 300, "x" * 301]
    folders = [
        row[0]
        for row in spark.createDataFrame(zip(raw_names), "v string")
        .select(text.safe_folder_name("v"))
        .collect()
    ]
    assert len(set(folders)) == len(raw_names) and folders[0] == "a_b"
    assert all(
        name.isascii() and len(name) < 200 and not set(name) & set("./ ")
        for name in folders
    )


def test_identifiers_are_handled_as_strings(spark):
    check(
        spark,
        identifiers.long_identifier("v"),
        {"0507300001": "05073000010000", "": "0000", None: None},
    )
    check(
        spark,
        identifiers.short_identifier("NULL", "v"),
        {"05073000010100": "0507300001", "123": "", None: None},
    )
    check(spark, identifiers.short_identifier("v", "'12345'"), {"": "", None: "1"})
    check(
        spark,
        identifiers.extract_api_number("v"),
        {"05-073-00001-01": "0507300001", "TMP-123": None},
    )
    invalid = dict.fromkeys(["0000000000", "0507300001\n", "050730000", None], False)
    check(spark, identifiers.is_valid_api_number("v"), {"0507300001": True} | invalid)
    repairable = dict.fromkeys(
        ["507300001", " 050-7300001 ", "05073000010100", "5073000010000"], "0507300001"
    )
    check(
        spark,
        identifiers.repaired_number("v"),
        repairable | dict.fromkeys(["0507", "TMP0507300001", "0000000000"]),
    )


def test_well_number_formats_are_normalized(spark):
    check(
        spark,
        identifiers.normalize_well_number("v"),
        {"#2h": "2H", " 010": "10", "1-05": "1-5", "00": "0", "#": None},
    )


def test_hash_keys_do_not_collide_on_field_boundaries_or_nulls(spark):
    key_parts = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", "null"),
        ("a", ""),
        ('a","', ""),
    ]
    keys_df = spark.createDataFrame(key_parts, "p string, q string").select(
        identifiers.hash_key("well", "p", "q")
    )
    assert keys_df.dropna().distinct().count() == len(key_parts)


def make_wkt_df(spark, coords):
    points_df = spark.createDataFrame(coords, "x double, y double").withColumn(
        "point", make_point("x", "y")
    )
    return points_df.withColumn("text", to_wkt("point"))


def test_wkt_has_seven_decimals_and_no_exponent_or_negative_zero(spark):
    coords = [
        (-97.7, 36.0),
        (1e-4, -1e-9),
        (-0.0, 2854041.6),
        (1e20, -0.00000006),
        (1.0, math.nan),
    ]
    assert [row.text for row in make_wkt_df(spark, coords).collect()] == [
        "POINT(-97.7000000 36.0000000)",
        "POINT(0.0001000 0.0000000)",
        "POINT(0.0000000 2854041.6000000)",
        "POINT(100000000000000000000.0000000 -0.0000001)",
        None,
    ]


def test_wkt_formats_large_doubles_exactly(spark):
    values = [
        math.ldexp(mantissa, exponent)
        for exponent in range(20, 1025)
        for mantissa in (0.5, 2 / 3, math.nextafter(1, 0))
    ]
    coords = [(value, -value) for value in [*values, 1e23, 1e30]]
    assert [row.text for row in make_wkt_df(spark, coords).collect()] == [
        f"POINT({x:.7f} {y:.7f})" for x, y in coords
    ]


NEAR_ROUNDING_TIES = st.integers(-18_000_000_000, 18_000_000_000).map(
    lambda n: (n // 10 * 10 + 5) / 1e8
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(NEAR_ROUNDING_TIES, st.floats(-1e7, 1e7)), min_size=30))
def test_wkt_rounds_to_nearest_and_round_trips(spark, coords):
    for row in with_parsed_point(make_wkt_df(spark, coords), "read", "text").collect():
        assert (row.read.lon, row.read.lat) == (round(row.x, 7), round(row.y, 7))


def test_invalid_point_wkt_parses_to_null(spark):
    valid = {" point\t( -1e-4\n+2. )\r\n": -1e-4, "POINT(400 .5)": 400.0}
    invalid = [
        "POINT EMPTY",
        "POINT(1, 2)",
        "POINT(1 2 3)",
        "MULTIPOINT(1 2)",
        "POINT(1 2",
        "POINT(1e999 2)",
        "POINT(12)",
    ]
    cases = valid | dict.fromkeys([*invalid, "POINT(1 2)x", "POINT(NaN 2)", "", None])
    parsed_df = with_parsed_point(
        spark.createDataFrame(zip(cases), "v string"), "geom", "v"
    )
    assert dict(parsed_df.select("v", "geom.lon").collect()) == cases
