"""Test boundary cases against hand-computed expected rows."""

from datetime import datetime, timedelta

import pytest

from tests.support import assert_rows_equal, write_tables
from wellfix.plans import diagnosis, history, reporting, repositories
from wellfix.streaming import disputes, revisions

pytestmark = pytest.mark.side_by_side

START = datetime(2024, 1, 1)
TICK = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(days=1)
# Length in meters of 0.001 degrees of longitude at the equator.
STEP_M = 111.319491


@pytest.fixture(scope="module")
def given(tmp_path_factory):
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("example"), **rows_by_table
    )


def revision(revision_id, revised_at, lon=1.0, well="1", arrived=None, deleted=False):
    return {
        "revision_id": revision_id,
        "vendor": "ENV",
        "uwi_10": well,
        "is_deleted": deleted,
        "longitude": lon,
        "latitude": 0.0,
        "srid": 4326,
        "revised_at": revised_at,
        "received_at": arrived or revised_at,
    }


def headers(suffix="", **wells):
    """Build ENV and OCC header rows from each well's pair of (longitude, latitude) points."""
    env_rows = [
        {"api_uwi_unformatted": well, "longitude": point[0], "latitude": point[1]}
        for well, (point, _) in wells.items()
    ]
    occ_rows = [
        {"api": well, "sh_lon": point[0], "sh_lat": point[1]}
        for well, (_, point) in wells.items()
    ]
    return {f"env_headers{suffix}": env_rows, f"occ_headers{suffix}": occ_rows}


def test_thirty_minute_session_gap_is_inclusive_and_late_revision_merges_sessions(
    spark, given
):
    next_session_start = START + 3 * HALF_HOUR + TICK
    feed = [
        revision(1, START),
        revision(3, START + 2 * HALF_HOUR),
        revision(4, next_session_start),
    ]
    feed += [revision(2, START + HALF_HOUR, arrived=START + 40 * DAY)] * 2
    sessions_df = revisions.stream_edit_sessions(
        spark, given(header_revisions=feed), waves=2
    )
    actual_df = sessions_df.select(
        "started_at", "ended_at", "revisions", "last_revision_id"
    )
    assert_rows_equal(
        actual_df,
        [
            (START, START + 2 * HALF_HOUR, 3, 3),
            (next_session_start, next_session_start, 1, 4),
        ],
    )


def test_thirty_day_followup_window_excludes_start_and_includes_end(spark, given):
    delays = [timedelta(), TICK, 30 * DAY, 30 * DAY + TICK]
    feed = [
        revision(revision_id, START + delay, lon=1.001)
        for revision_id, delay in enumerate(delays)
    ]
    checks = [
        {
            "check_id": int(well),
            "uwi_10": well,
            "geom_wkt": "POINT(1 0)",
            "checked_at": START,
        }
        for well in "12"
    ]
    followups_df = disputes.stream_check_followups(
        spark, given(header_revisions=feed, field_checks=checks), waves=2
    )
    assert_rows_equal(
        followups_df,
        [(1, 1, "ENV", STEP_M), (1, 2, "ENV", STEP_M), (2, None, None, None)],
        1e-5,
    )


def test_late_revision_restores_deleted_well_only_if_newer_than_deletion(spark, given):
    feed = [
        revision(int(well), START + 2 * DAY, well=well, deleted=True) for well in "12"
    ]
    feed += [revision(3, START + DAY, well="1", arrived=START + 9 * DAY)]
    feed += [revision(4, START + 3 * DAY, well="2", arrived=START + 9 * DAY)]
    merged_df = history.merge_revisions(spark, given(header_revisions=feed), waves=2)
    assert_rows_equal(merged_df.select("uwi_10", "revision_id"), [("2", 4)])


def test_location_history_keeps_zero_length_period_and_closes_period_on_delete(
    spark, given
):
    feed = [
        revision(1, START, 1.0),
        revision(2, START, 2.0),
        revision(3, START + DAY, 2.0),
    ]
    feed += [
        revision(4, START + 2 * DAY, 2.0, deleted=True),
        revision(5, START + 3 * DAY, 2.0),
    ]
    periods_df = history.location_history(spark, given(header_revisions=feed))
    expected = [
        (1, START, START, 1),
        (2, START, START + 2 * DAY, 2),
        (5, START + 3 * DAY, None, 1),
    ]
    assert_rows_equal(
        periods_df.select("revision_id", "valid_from", "valid_to", "revisions"),
        expected,
    )


def test_discrepancy_causes_reports_first_matching_cause(spark, given):
    """Check precedence: the zero_point and swapped_axes wells each also have an out-of-range point."""
    base_point = (-97.7, 36.0)
    header_tables = headers(
        zero_point=[(0.0, 0.0), (36.0, -97.7)],
        swapped_axes=[base_point, (36.0, -97.7)],
        out_of_range=[base_point, (97.7, 136.0)],
        longitude_sign=[base_point, (97.7, 36.0)],
        datum=[base_point, (-97.70034, 36.0)],
        unexplained=[base_point, (-97.7, 36.1)],
        close_enough=[base_point, (-97.7, 36.0002)],
    )
    causes_df = diagnosis.discrepancy_causes(spark, given(**header_tables)).select(
        "uwi_10", "cause"
    )
    assert_rows_equal(
        causes_df,
        [(row["api"], row["api"]) for row in header_tables["occ_headers"][:-1]],
    )


def test_snapshot_changes_detects_added_removed_and_moved_wells(spark, given):
    base_point = (1.0, 0.0)
    shifted_point = (1.001, 0.0)
    before = headers(
        stays=[base_point, shifted_point],
        leaves=[base_point, base_point],
        moves=[base_point, base_point],
    )
    after = headers(
        "_later",
        stays=[base_point, shifted_point],
        enters=[base_point, shifted_point],
        moves=[base_point, shifted_point],
    )
    expected = [
        ("enters", "entered", None, None, None, None, STEP_M),
        ("leaves", "left", None, None, None, 0.0, None),
        ("moves", "moved", 0.0, STEP_M, None, 0.0, STEP_M),
    ]
    assert_rows_equal(
        reporting.snapshot_changes(spark, given(**before, **after)), expected, 1e-5
    )


def test_township_center_is_lower_median_of_well_coordinates(spark, given):
    locations = [
        ("T1N R2W S3", 1.0),
        (" t1n r2w s4", 1.001),
        ("T1N R2W S5", 999.0),
        ("T1N  R2W S5", None),
    ]
    docs = [
        {
            "repo_id": "r",
            "uwi": {"uwi": str(i)},
            "locat": {"congress": congress, "lon": lon, "lat": 0.0},
            "well": {"state": "CQ", "county": "East"},
        }
        for i, (congress, lon) in enumerate(locations)
    ]
    expected = [
        ("0", "T1N R2W", "reported", 1.0, 0.0, 2, 0.0),
        ("1", "T1N R2W", "reported", 1.001, 0.0, 2, STEP_M),
        ("2", "T1N R2W", "township", 1.0, 0.0, 2, None),
        ("3", None, "none", None, None, 0, None),
    ]
    assert_rows_equal(
        repositories.township_locations(spark, given(well_docs=docs)).drop("repo_id"),
        expected,
        1e-5,
    )
