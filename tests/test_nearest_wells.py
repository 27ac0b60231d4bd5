"""Tests for finding the nearest wells to both nearby and distant field checks. All wells and checks are synthetic."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    measure_shuffle_bytes,
    write_tables,
)
from wellfix.operators.skew import HOT_KEY_ROWS_CONF
from wellfix.plans.proximity import nearest_wells


def test_shuffle_bytes_per_row_are_bounded_for_nearby_and_distant_checks(
    spark, configure, tmp_path
):
    configure({HOT_KEY_ROWS_CONF: "500"})
    rng = np.random.default_rng(0)
    wells = rng.uniform([-99, 35], [-96, 37], (3000, 2))
    checks = np.concatenate(
        [wells[:300] + 1e-4, rng.uniform([-180, -20], [180, 90], (100, 2))]
    )
    data_dir = write_tables(
        tmp_path,
        occ_headers=[
            {"record_id": i, "api": f"042{i:07d}", "sh_lon": lon, "sh_lat": lat}
            for i, (lon, lat) in enumerate(wells)
        ],
        field_checks=[
            {"check_id": i, "geom_wkt": f"POINT({lon} {lat})"}
            for i, (lon, lat) in enumerate(checks)
        ],
    )
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(nearest_wells(spark, data_dir).collect())
    )
    nearest_indices = np.argsort(brute_force.distances(checks, wells))[:, :3]
    expected = [
        (check, rank + 1, f"042{well:07d}")
        for (check, rank), well in np.ndenumerate(nearest_indices)
    ]
    assert_rows_equal([row[:3] for row in actual], expected)
    assert 0 < sum(shuffle_bytes) < 300 * (len(wells) + len(checks))


def write_location_tables(data_dir, wells, checks):
    return write_tables(
        data_dir,
        occ_headers=[
            {"record_id": i, "api": f"042{i:07d}", "sh_lon": lon, "sh_lat": lat}
            for i, (lon, lat) in enumerate(wells)
        ],
        field_checks=[
            {"check_id": i, "geom_wkt": f"POINT({lon} {lat})"}
            for i, (lon, lat) in enumerate(checks)
        ],
    )


def test_check_well_pairs_are_shuffled_once(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    wells, checks = np.split(
        np.random.default_rng(0).uniform([-99, 35], [-98, 36], (12_000, 2)), [2000]
    )
    data_dir = write_location_tables(tmp_path, wells, checks)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: nearest_wells(spark, data_dir).collect()
    )
    # Shuffling all check-well pairs takes over 20 bytes per pair; every other shuffle is well below that.
    assert sum(size > 20 * 3 * len(checks) for size in shuffle_bytes) == 1


def test_checks_are_not_broadcast(spark, tmp_path):
    wells, checks = np.random.default_rng(0).uniform([-99, 35], [-98, 36], (2, 50, 2))
    assert "Broadcast" not in get_executed_plan(
        nearest_wells(spark, write_location_tables(tmp_path, wells, checks))
    )


@pytest.mark.parametrize("count", [1, 3])
def test_ranking_breaks_ties_between_colocated_wells_by_api_number(
    splitting_spark, tmp_path, count
):
    rng = np.random.default_rng(0)
    locations = rng.uniform([-99, 35], [-98, 36], (80, 2))
    wells = rng.permutation(
        np.repeat(locations, [60, *[1, 1, 2, 3, 5] * 15, 1, 1, 1, 1], axis=0)
    )
    checks = np.concatenate(
        [
            locations + 1e-3,
            rng.normal(locations[0], 1e-4, (50, 2)),
            np.tile(locations[3], (50, 1)),
        ]
    )
    distances_m = brute_force.distances(checks, wells)
    nearest_indices = np.argsort(distances_m, kind="stable")[:, :count]
    expected = [
        (i, rank + 1, f"042{well:07d}", distances_m[i, well], False)
        for (i, rank), well in np.ndenumerate(nearest_indices)
    ]
    assert_rows_equal(
        nearest_wells(
            splitting_spark, write_location_tables(tmp_path, wells, checks), count=count
        ),
        expected,
        1e-4,
    )
