"""Tests for approximate and ML jobs, validated against exact results, held-out labels and synthetic ground truth."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.awkward import TWO_COUNTIES
from tests.support import assert_rows_equal, run_sql, run_reference_sql, write_tables
from wellfix.plans import anomalies, consensus, identity, models, sketches

on_small_tables = pytest.mark.parametrize("scale", ["sf0.01", "awkward"])
# At this scale the sketches no longer retain every value, so their results are approximate.
on_sketched_tables = pytest.mark.parametrize("scale", ["sf0.1", "awkward"])


@pytest.fixture
def many_merges(configure, monkeypatch):
    """Force a separate merge for each task's sketch, with some merges in otherwise empty partitions."""
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 1)
    configure({"spark.sql.adaptive.enabled": "false"})


@on_sketched_tables
@pytest.mark.side_by_side
def test_distance_quantiles_are_within_rank_error_bound(spark, tables, scale):
    data_dir = tables(scale)
    exact_distances = defaultdict(list)
    for row in run_reference_sql(data_dir, "pairwise_distances"):
        if row["distance_m"] is not None:
            exact_distances[row["vendor_a"], row["vendor_b"]].append(row["distance_m"])
    estimates = sketches.approx_distance_quantiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(exact_distances)
    for vendor_a, vendor_b, percentile, pair_count, quantile_m in estimates:
        values = np.array(exact_distances[vendor_a, vendor_b])
        assert pair_count == len(values)
        assert (values < quantile_m - 1e-4).sum() <= (
            percentile / 100 + 0.002
        ) * pair_count + 1
        assert (values <= quantile_m + 1e-4).sum() >= (
            percentile / 100 - 0.002
        ) * pair_count - 1


@on_sketched_tables
@pytest.mark.side_by_side
def test_distinct_well_counts_are_within_five_percent(spark, tables, scale):
    data_dir = tables(scale)
    monthly_wells_sql = """SELECT vendor, date_trunc('month', revised_at)::DATE AS month, list(DISTINCT uwi_10) AS wells
                FROM header_revisions WHERE uwi_10 IS NOT NULL GROUP BY ALL ORDER BY month"""
    estimates = {
        row[:2]: row[2:]
        for row in sketches.approx_distinct_wells(spark, data_dir).collect()
    }
    seen_wells = defaultdict(set)
    for vendor, month, wells in zip(
        *run_sql(data_dir, monthly_wells_sql).to_pydict().values()
    ):
        seen_wells[vendor].update(wells)
        assert estimates.pop((vendor, month)) == pytest.approx(
            (len(wells), len(seen_wells[vendor])), rel=0.05, abs=2
        )
    assert not estimates


@on_sketched_tables
def test_vendor_overlap_is_within_three_percent(spark, tables, scale, many_merges):
    data_dir = tables(scale)
    wells_by_vendor = defaultdict(set)
    for row in run_reference_sql(data_dir, "union_sources"):
        wells_by_vendor[row["vendor"]] |= {row["uwi_10"]} - {None}
    estimates = sketches.approx_vendor_overlap(spark, data_dir).collect()
    assert len(estimates) == 3
    for row in estimates:
        a = wells_by_vendor[row.vendor_a]
        b = wells_by_vendor[row.vendor_b]
        assert row[2:] == pytest.approx(
            (len(a | b), len(a & b), len(a - b), len(b - a)), abs=0.03 * len(a | b)
        )


@on_sketched_tables
def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, tables, scale, many_merges
):
    data_dir = tables(scale)
    revisions = run_sql(
        data_dir, "SELECT uwi_10, operator, county FROM header_revisions"
    )
    exact_counts = Counter(
        (name, value)
        for name, values in revisions.to_pydict().items()
        for value in values
        if value is not None
    )
    heavy_hitters = {
        row[:2]: row
        for row in sketches.approx_revision_heavy_hitters(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(revisions)
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row.total_rows == len(revisions) and exact_counts[key] >= 0.005 * len(
            revisions
        )
        assert row.estimated_rows == pytest.approx(
            exact_counts[key], abs=0.005 * len(revisions)
        )


@on_small_tables
@pytest.mark.side_by_side
def test_consensus_locations_use_all_evidence_and_are_near_optimal(
    spark, tables, scale
):
    data_dir = tables(scale)
    evidence = defaultdict(list)
    for row in run_reference_sql(data_dir, "location_evidence"):
        evidence[row["uwi_10"]].append((row["lon"], row["lat"]))
    wells = consensus.consensus_location(spark, data_dir).collect()
    assert_rows_equal(
        [well[:2] for well in wells],
        [(uwi, len(points)) for uwi, points in evidence.items()],
    )
    for well in sorted(wells, key=lambda well: -well.total_m * well.evidence_points)[
        :150
    ]:
        points = evidence[well.uwi_10]
        assert well.total_m == pytest.approx(
            brute_force.distances([(well.lon, well.lat)], points).sum(), abs=1e-4
        )
        assert well.total_m <= brute_force.min_total_distance(points) * 1.001 + 0.05


@on_small_tables
@pytest.mark.side_by_side
def test_trust_weights_match_numpy_reference_after_ten_iterations(spark, tables, scale):
    data_dir = tables(scale)
    distance_cols = ("distance_env_occ", "distance_env_sp", "distance_occ_sp")
    wells = [
        w
        for w in run_reference_sql(data_dir, "triplet_details")
        if all(w[c] is not None and w[c] <= 500 for c in distance_cols)
    ]
    points = np.array(
        [
            [(well[v]["lon"], well[v]["lat"]) for v in ("env", "occ", "sp")]
            for well in wells
        ]
    )
    weights = np.full(3, 1 / 3)
    for _ in range(10):
        losses = 1 + (brute_force.metres(points, (weights @ points)[:, None]) ** 2).sum(
            axis=0
        )
        weights = np.log(losses.sum() / losses) / np.log(losses.sum() / losses).sum()
    result = consensus.vendor_trust_weights(spark, data_dir).collect()
    assert [row[:2] for row in result] == [
        (vendor, len(wells)) for vendor in ("ENV", "OCC", "SP")
    ]
    assert np.array([row[2:] for row in result]) == pytest.approx(
        np.column_stack([losses, weights]), rel=1e-7
    )


@pytest.mark.side_by_side
def test_wrong_location_model_meets_auc_threshold_on_held_out_wells(
    spark, tables, new_warehouse_folder
):
    open_warehouse = new_warehouse_folder()
    warehouse = open_warehouse()
    predictions = models.predict_wrong_location(
        spark, tables("sf0.1"), warehouse=warehouse
    ).collect()
    positives, negatives = (
        np.array([row.risk for row in predictions if row.is_wrong is label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert min(len(positives), len(negatives)) >= 100 and auc >= 0.8
    assert warehouse.reported("wrong_location")["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


@on_small_tables
@pytest.mark.side_by_side
def test_wrong_location_model_scores_exactly_the_held_out_wells(spark, tables, scale):
    data_dir = tables(scale)
    held_out = [
        row
        for row in run_reference_sql(data_dir, "vendor_errors")
        if not row["checked_at"] or row["checked_at"].year >= 2025
    ]
    predictions = models.predict_wrong_location(spark, data_dir).collect()
    labels = [
        (
            row["uwi_10"],
            row["vendor"],
            None if row["error_m"] is None else row["error_m"] > 100,
        )
        for row in held_out
    ]
    assert_rows_equal([row[:3] for row in predictions], labels)
    assert all(0 <= row.risk <= 1 for row in predictions)


@on_small_tables
@pytest.mark.side_by_side
def test_record_matcher_scores_every_eastern_candidate_pair(spark, tables, scale):
    data_dir = tables(scale)
    valid_wells = [
        w
        for w in run_reference_sql(data_dir, "usable_wells")
        if len(w["uwi_10"]) == 10 and set(w["uwi_10"]) <= set("0123456789")
    ]
    env, occ = (
        [w for w in valid_wells if w["vendor"] == v and int(w["uwi_10"])]
        for v in ("ENV", "OCC")
    )
    occ = [well for well in occ if well["geom"]["lon"] >= -100]
    env_points, occ_points = (
        np.array([(w["geom"]["lon"], w["geom"]["lat"]) for w in wells])
        for wells in (env, occ)
    )
    lat_band_pairs = np.argwhere(
        abs(env_points[:, None, 1] - occ_points[None, :, 1]) < 0.002
    )
    candidate_pairs = lat_band_pairs[
        brute_force.metres(
            env_points[lat_band_pairs[:, 0]], occ_points[lat_band_pairs[:, 1]]
        )
        <= 200
    ]
    predictions = models.learn_record_matcher(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(env[i]["uwi_10"], occ[j]["uwi_10"]) for i, j in candidate_pairs],
    )
    assert all(
        0 <= row.match_score <= 1 and row.same_well == (row[0] == row[1])
        for row in predictions
    )
    if data_dir == tables("sf0.01"):
        confusion = Counter(
            (row.same_well, row.match_score >= 0.5) for row in predictions
        )
        true_positives = confusion[True, True]
        misclassified = confusion[True, False] + confusion[False, True]
        assert 2 * true_positives / (2 * true_positives + misclassified) >= 0.95


@on_small_tables
@pytest.mark.side_by_side
def test_offset_clusters_explain_most_of_the_variance(spark, tables, scale):
    data_dir = tables(scale)
    pairs = [
        p
        for p in run_reference_sql(data_dir, "pairwise_distances")
        if p["uwi_10"] is not None and 500 < (p["distance_m"] or 0) <= 20_000
    ]
    non_occ_vendor = {("ENV", "OCC"): "ENV", ("OCC", "SP"): "SP"}
    rows = models.offset_pattern_clusters(spark, data_dir).collect()
    expected = [
        (p["uwi_10"], non_occ_vendor.get((p["vendor_a"], p["vendor_b"]))) for p in pairs
    ]
    assert_rows_equal([row[:2] for row in rows], [pair for pair in expected if pair[1]])
    offsets = np.array([row[2:4] for row in rows])
    centers = np.array([row[5:] for row in rows])
    squared_distances = ((offsets[:, None] - centers) ** 2).sum(axis=2)
    assert len({row[4:] for row in rows}) == len({row.cluster_id for row in rows}) <= 9
    assert squared_distances.diagonal() == pytest.approx(squared_distances.min(axis=1))
    assert (
        squared_distances.trace() <= ((offsets - offsets.mean(axis=0)) ** 2).sum() / 3
    )


def field(well_count):
    """Generate OCC, ENV and SP header rows for synthetic wells, laid out in lines of four per lease."""
    rng, wells = random.Random(0), []
    for i in range(well_count):
        lease = "".join(random.Random(i // 4).choices("ABCDEFGHIJ", k=9))
        lon = -97.9 + i // 4 * 0.007
        lat = 35.5 + i % 4 * 2e-4
        api_number = f"042{i + 1:07d}"
        well_number = f"{i % 4 + 1}H"
        operator = "ALDER"
        common = {
            "record_id": i,
            "county": "TARNOVALE",
            "county_name": "TARNOVALE",
            "well_num": well_number,
        }
        occ = {
            "api": api_number,
            "sh_lon": lon,
            "sh_lat": lat,
            "operator": f"{operator} OIL",
            "well_name": lease,
        }
        env = {
            "api_uwi_unformatted": api_number,
            "longitude": lon + rng.uniform(0, 2e-4),
            "latitude": lat,
        }
        env |= {
            "envoperator": operator,
            "wellname": f"{lease} {well_number}",
            "wellnumber": well_number,
        }
        sp = {
            "api": f"{api_number}0000",
            "longitude": lon + 3.3e-4,
            "latitude": lat,
            "current_operator": operator,
            "lease_name": lease,
        }
        wells.append((common | occ, common | env, common | sp))
    return map(list, zip(*wells))


@pytest.mark.side_by_side
def test_entity_resolution_matches_records_with_corrupt_identifiers(
    spark, tmp_path_factory
):
    occ, env, sp = field(40)
    env[0]["api_uwi_unformatted"] = None
    env[1]["api_uwi_unformatted"] = "420000002"
    env[2]["api_uwi_unformatted"] = occ[30]["api"]
    env[3] |= {"api_uwi_unformatted": "0427777777", "wellname": env[3]["wellname"][1:]}
    occ[4] |= {"api": "0000000000", "sh_lon": None}
    occ[5] |= {"sh_lon": 97.9, "operator": "SOLD"}
    occ[6]["well_num"] = "RENUMBERED"
    sp[7]["regulatory_api"] = occ[7]["api"] = "0429000000"
    unmatched_record = {"record_id": 99, "api": "", "sh_lon": 0.0, "sh_lat": 0.0}
    document = {
        "doc_id": 8,
        "uwi": {"uwi": "TMP-1"},
        "locat": {"lon": occ[8]["sh_lon"], "lat": occ[8]["sh_lat"]},
    }
    document["well"] = {
        "leasename": occ[8]["well_name"].lower(),
        "label": occ[8]["well_num"],
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("field"),
        occ_headers=[*occ, occ[0], unmatched_record],
        env_headers=env,
        sp_headers=sp,
        well_docs=[document],
    )

    resolved = identity.resolve_well_entities(spark, data_dir).collect()
    assert len(resolved) == len({row[:2] for row in resolved}) == 3 * 40 + 2
    assert (
        len({row.well_id for row in resolved})
        == len({(row.well_id, row.record_id) for row in resolved})
        == 41
    )
    match_methods = {
        row[:2]: row.matched_by for row in resolved if row.matched_by != "identifier"
    }
    location_matches = dict.fromkeys(
        [("ENV", 0), ("ENV", 2), ("ENV", 3), ("DOC", 8)], "place"
    )
    assert match_methods == location_matches | {
        ("OCC", 4): "description",
        ("OCC", 99): "none",
    }


@pytest.mark.side_by_side
def test_injected_anomalies_score_above_all_normal_single_vendor_wells(
    spark, tmp_path_factory
):
    occ, env, sp = field(160)
    single_vendor_ids = range(0, 160, 8)
    injected_errors = {
        0: {"sh_lon": 97.9},
        8: {"sh_lon": 0.0, "sh_lat": 0.0},
        16: {"sh_lon": -96.9},
        24: {"sh_lat": 35.7},
        32: {"sh_lat": 1e6},
    }
    for i, error in injected_errors.items():
        occ[i] |= error
    env, sp = (
        [row for i, row in enumerate(rows) if i not in single_vendor_ids]
        for rows in (env, sp)
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("field"),
        occ_headers=occ,
        env_headers=env,
        sp_headers=sp,
        counties=TWO_COUNTIES,
    )

    scores = {
        int(row.uwi_10[3:]) - 1: row.anomaly_score
        for row in anomalies.location_anomaly_scores(spark, data_dir).collect()
    }
    assert set(scores) == set(single_vendor_ids)
    assert all(
        (0.5 < score <= 1) if i in injected_errors else (0 <= score < 0.1)
        for i, score in scores.items()
    )


@pytest.mark.side_by_side
def test_every_single_vendor_well_is_scored_regardless_of_uwi_format(spark, tables):
    vendor_counts = Counter(
        row["uwi_10"]
        for row in run_reference_sql(tables("sf0.01"), "chosen_records")
        if row["uwi_10"] is not None
    )
    scored_df = anomalies.location_anomaly_scores(spark, tables("sf0.01")).filter(
        "anomaly_score BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        scored_df.select("uwi_10"),
        [(uwi,) for uwi, count in vendor_counts.items() if count == 1],
    )
