"""Compute a consensus location for wells whose reported locations differ."""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.functions.geodesy import (
    MAX_GEODESIC_M,
    to_geocentric,
    geodesic_m,
    to_geodetic,
)
from wellfix.functions.points import in_range
from wellfix.functions.text import tidy
from wellfix.operators.compare import (
    filter_by_min_vendors,
    side_by_side,
    with_vendor_distances,
)
from wellfix.operators.shaping import union_all
from wellfix.operators.skew import HotKeys, salted_join
from wellfix.scratch import reliable_checkpoint
from wellfix.vendors import VENDOR_PRECEDENCE, VENDORS, get_vendor_pairs

_TIE_TOLERANCE_M = 0.001
# Relative and absolute tolerances: a median has converged once its total distance is this close to the lower bound.
_ACCEPTED_SHARE, _ACCEPTED_M = 8e-4, 0.04
_log = logging.getLogger(__name__)


def build_golden_records(silver: DataFrame, texts: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-null `uwi_10` with an in-range point, choosing the medoid of its vendor points.

    Each row has that point as `geom`, its `location_vendor`, `point_count`, the in-range pivoted records
    with their distances, and each column in `texts` coalesced in vendor precedence order.
    """
    wells = side_by_side(silver.filter("uwi_10 IS NOT NULL"), *texts)
    coalesced = wells.select(
        "uwi_10",
        *(
            F.coalesce(*(tidy(f"{v.name}.{name}") for v in VENDOR_PRECEDENCE)).alias(
                name
            )
            for name in texts
        ),
        *(
            F.when(
                in_range(v.name), F.expr(f"struct({v.name}.lon, {v.name}.lat)")
            ).alias(v.name)
            for v in VENDORS
        ),
    )
    candidates = []
    for vendor in VENDOR_PRECEDENCE:
        total = " + ".join(
            f"coalesce({distance_col}, if({a.name} IS NULL OR {b.name} IS NULL, 0d, {MAX_GEODESIC_M}d))"
            for distance_col, (a, b) in get_vendor_pairs().items()
            if vendor in (a, b)
        )
        total = f"CASE WHEN {vendor.name} IS NOT NULL THEN {total} END"
        candidates.append(
            f"named_struct('location_vendor', '{vendor.code}', 'geom', {vendor.name}, 'total', {total})"
        )
    distances = with_vendor_distances(filter_by_min_vendors(coalesced, 1))
    medoid = f"get(filter(offers, offer -> offer.total <= array_min(offers.total) + {_TIE_TOLERANCE_M}d), 0)"
    return (
        distances.withColumn("offers", F.expr(f"array({', '.join(candidates)})"))
        .selectExpr(
            *distances.columns,
            "size(array_compact(offers.total)) AS point_count",
            f"inline(array({medoid}))",
        )
        .drop("total")
    )


def _weighted_median(groups: Column) -> Column:
    """Compute the geometric median of each (x, y, z, weight) array, and a lower `bound` on its total distance.

    Uses Weiszfeld's algorithm with momentum, vectorized over a batch of wells. The bound follows
    by duality from the residual gradient at the estimate.
    """

    @F.arrow_udf("x double, y double, z double, bound double")
    def solve(point_lists: pa.Array) -> pa.Array:
        *coords, weights = (
            np.asarray(field, float) for field in point_lists.flatten().flatten()
        )
        points = np.column_stack(coords)
        sizes = np.asarray(point_lists.value_lengths())
        result = np.zeros((len(sizes), 4))
        unsolved = np.arange(len(sizes))
        estimate = np.zeros((len(sizes), 3))
        prev_iterate = np.zeros((len(sizes), 3))
        for step in range(20_000):
            starts = np.cumsum(sizes) - sizes
            offsets = points - np.repeat(estimate, sizes, axis=0)
            distances = np.linalg.norm(offsets, axis=1)
            weight_sum = np.add.reduceat(weights, starts)
            cost = np.add.reduceat(weights * distances, starts)
            tolerance = 2e-4 * cost + 0.01
            # Clamp small distances to smooth the singularity at each point, so the estimate cannot get stuck on one.
            scaled_weights = weights / np.maximum(
                distances, np.repeat(tolerance / weight_sum, sizes)
            )
            neg_gradient = np.add.reduceat(scaled_weights[:, None] * offsets, starts)
            mean_offset = (
                np.add.reduceat(weights[:, None] * offsets, starts)
                / weight_sum[:, None]
            )
            bound = np.add.reduceat(scaled_weights * distances**2, starts) - (
                neg_gradient * mean_offset
            ).sum(axis=1)
            bound /= 1 + np.linalg.norm(neg_gradient, axis=1) / weight_sum
            result[unsolved] = np.column_stack([estimate, bound])

            iterate = (
                estimate
                + neg_gradient / np.add.reduceat(scaled_weights, starts)[:, None]
            )
            is_descent = (neg_gradient * (iterate - prev_iterate)).sum(
                axis=1, keepdims=True
            ) > 0
            estimate = iterate + is_descent * (iterate - prev_iterate) * step / (
                step + 3
            )
            active = cost - bound > tolerance
            if not active.any():
                break
            points = points[np.repeat(active, sizes)]
            weights = weights[np.repeat(active, sizes)]
            unsolved = unsolved[active]
            sizes = sizes[active]
            estimate = estimate[active]
            prev_iterate = iterate[active]
        return pa.StructArray.from_arrays(list(result.T), ["x", "y", "z", "bound"])

    return solve(groups)


def _improved(evidence: DataFrame) -> DataFrame:
    """Return a refined `center` for each well, and a lower `bound` on its total distance.

    Points are binned into cells that grow with their distance from the current centre, so a task
    receives a bounded number of weighted means per well, however many points it has. Averaging can
    only lower the total distance, which keeps the bound valid.
    """
    origin = to_geocentric("center.lon", "center.lat")
    offsets = {
        axis: coord - start
        for axis, coord, start in zip(
            "xyz", to_geocentric("geom.lon", "geom.lat"), origin
        )
    }
    cell_size = F.expr(
        "pow(2d, floor(log2(greatest(abs(x), abs(y), abs(z), 1e-4d))) - 4)"
    )
    cells = (
        evidence.withColumns(offsets)
        .withColumn("size", cell_size)
        .groupBy(
            "uwi_10",
            "center",
            "size",
            *(F.expr(f"floor({axis} / size)") for axis in "xyz"),
        )
        .agg(F.expr("struct(avg(x), avg(y), avg(z), count(*)) AS mean"))
    )
    medians = cells.groupBy("uwi_10", "center").agg(
        _weighted_median(F.collect_list("mean")).alias("median")
    )
    shifted = medians.withColumns(
        {axis: start + F.col(f"median.{axis}") for axis, start in zip("xyz", origin)}
    )
    lon, lat = to_geodetic("x", "y", "z")
    is_unchanged = F.expr("median.x = 0d AND median.y = 0d AND median.z = 0d")
    center = F.when(is_unchanged, F.col("center")).otherwise(
        F.struct(lon.alias("lon"), lat.alias("lat"))
    )
    return shifted.select("uwi_10", center.alias("center"), "median.bound")


def geometric_medians(evidence: DataFrame) -> DataFrame:
    """Compute each well's geometric median, to within 0.08% + 4 cm of the minimum total distance.

    `evidence` has `uwi_10`, a point `geom`, and the well's initial estimate `center`, at most tens of
    kilometres away. Returns `uwi_10`, `evidence_points`, `lon`, `lat` and `total_m`.

    A well keeps iterating while each pass reduces its gap to the lower bound by more than 10%. A well
    that stalls keeps its current estimate and is logged, so it neither fails nor blocks the others.
    """
    evidence = reliable_checkpoint(
        evidence.selectExpr("uwi_10", "geom", "center", "double('Infinity') AS gap")
    )
    hot_keys = HotKeys.find(evidence, ["uwi_10"])
    results = []
    input_count = evidence.select("uwi_10").distinct().count()
    is_converged = F.expr(
        f"(total_m <= bound * {1 + _ACCEPTED_SHARE}d + {_ACCEPTED_M}d) IS TRUE"
    )
    is_active = ~is_converged & F.expr("(total_m - bound < 0.9d * gap) IS TRUE")
    while True:
        recentered = salted_join(
            evidence.drop("center"),
            reliable_checkpoint(_improved(evidence)),
            ["uwi_10"],
            hot=hot_keys,
        )
        total = F.sum(geodesic_m("center", "geom")).alias("total_m")
        wells = reliable_checkpoint(
            recentered.groupBy("uwi_10", "center", "bound", "gap").agg(
                total, F.expr("count(*) AS evidence_points")
            )
        )
        output_count, converged_count, active_count = wells.agg(
            F.count("*"), F.count_if(is_converged), F.count_if(is_active)
        ).first()
        if output_count != input_count:
            raise RuntimeError(
                f"{input_count} wells went into a pass, but {output_count} came out."
            )
        if stalled_count := output_count - converged_count - active_count:
            _log.warning(
                "The medians of %d wells could not be proven close to the best.",
                stalled_count,
            )
        results.append(wells.filter(~is_active))
        if not active_count:
            return union_all(results).select(
                "uwi_10", "evidence_points", "center.lon", "center.lat", "total_m"
            )
        remaining = wells.filter(is_active).selectExpr(
            "uwi_10", "center", "total_m - bound AS gap"
        )
        evidence = reliable_checkpoint(
            salted_join(
                evidence.drop("center", "gap"), remaining, ["uwi_10"], hot=hot_keys
            )
        )
        input_count = active_count
