"""Bounding box tree for pruning k-nearest-neighbor candidates within a single task.

This module only computes distance bounds. Spark computes exact distances and ranks the remaining candidates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wellfix.functions.geodesy import MAX_GEODESIC_M, WGS84

# Safety margin on distance bounds, covering rounding and the error of the distance formula.
TOLERANCE_M = 1e-4
# A geodesic exceeds its chord by at most this factor times the chord length cubed.
ARC_CORRECTION_FACTOR = 0.6 / (2 * WGS84.b**2 / WGS84.a) ** 2

_NEARLY_ANTIPODAL_M = 19_900_000.0
_PAIRS_PER_BATCH = 1 << 14


class Boxes(NamedTuple):
    """Bounding boxes of point sets, stored column-wise.

    Each box has a representative point in lon/lat (`degrees`) and ECEF (`point`) coordinates, `low` and
    `high` corners, and a row count (`weight`).
    """

    group: np.ndarray
    degrees: np.ndarray
    point: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> "Boxes":
        """Build a single-point box for each row from `_group`, `lon`, `lat` and an optional `weight` column."""
        degrees = np.stack([np.asarray(table["lon"]), np.asarray(table["lat"])])
        lon, lat = np.radians(degrees)
        point = np.stack(
            [
                np.cos(lat) * np.cos(lon),
                np.cos(lat) * np.sin(lon),
                (1 - WGS84.e2) * np.sin(lat),
            ]
        )
        point *= WGS84.a / np.sqrt(1 - WGS84.e2 * np.sin(lat) ** 2)
        weight = (
            np.asarray(table["weight"])
            if "weight" in table.schema.names
            else np.ones(len(lon), np.int64)
        )
        return cls(np.asarray(table["_group"]), degrees, point, point, point, weight)

    def take(self, indices: np.ndarray) -> "Boxes":
        return Boxes(*(column.take(indices, axis=-1) for column in self))


class BoundingBoxTree:
    """Per-group k-d tree. Nodes split at the median of their widest axis until they hold at most `leaf_size` boxes.

    `levels` runs from the roots (one per entry in `groups`) down to the `leaves`, followed by the input boxes.
    """

    def __init__(self, boxes: Boxes, leaf_size: int = 6):
        order = np.argsort(boxes.group, kind="stable")
        starts = _run_starts(boxes.group[order])
        self.levels = []
        self._cuts = []
        self._children = []
        while True:
            sizes = np.diff(starts, append=len(order))
            members = boxes.take(order)
            node_ids = np.repeat(np.arange(len(starts)), sizes)
            self.levels.append(level := _enclosing_boxes(members, starts, node_ids))
            if not (should_split := sizes > leaf_size).any():
                break
            axis = (level.high - level.low).argmax(axis=0)
            median_indices = starts + sizes // 2
            order = order[
                np.lexsort(
                    [members.point[axis[node_ids], np.arange(len(node_ids))], node_ids]
                )
            ]
            self._cuts.append(
                (
                    axis,
                    np.where(
                        should_split, boxes.point[axis, order[median_indices]], np.inf
                    ),
                )
            )
            self._children.append(np.append(0, np.cumsum(1 + should_split)))
            starts = np.sort(np.append(starts, median_indices[should_split]))
        self.groups = self.levels[0].group
        self.leaves = level
        self._order = order
        self.levels.append(members)
        self._children.append(np.append(starts, len(order)))

    def leaf_of(self, points: Boxes) -> np.ndarray:
        """Return the index of the leaf each point falls into. Every point's group must exist in the tree."""
        node_ids = np.searchsorted(self.groups, points.group)
        point_indices = np.arange(len(points.group))
        for (axis, split_values), child_offsets in zip(self._cuts, self._children):
            node_ids = child_offsets[node_ids] + (
                points.point[axis[node_ids], point_indices] >= split_values[node_ids]
            )
        return node_ids

    def candidates(
        self, queries: Boxes, radii_m: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, box) indices for same-group boxes that may hold one of a query's `k` nearest rows.

        Each query's search radius in `radii_m` is tightened in place. All pairs for a query are in the same batch.
        """
        query_ids = np.flatnonzero(np.isin(queries.group, self.groups))
        stack = [(0, query_ids, np.searchsorted(self.groups, queries.group[query_ids]))]
        while stack:
            depth, query_ids, node_ids = stack.pop()
            if len(query_ids) > _PAIRS_PER_BATCH and query_ids[0] != query_ids[-1]:
                mid = np.searchsorted(
                    query_ids, (query_ids[0] + query_ids[-1]) // 2, "right"
                )
                stack += [
                    (depth, query_ids[:mid], node_ids[:mid]),
                    (depth, query_ids[mid:], node_ids[mid:]),
                ]
                continue
            lower, upper = _distance_bounds(
                queries, query_ids, self.levels[depth], node_ids
            )
            weight = self.levels[depth].weight[node_ids]
            if is_last_level := depth == len(self._children):
                order = np.lexsort([upper, query_ids])
                node_ids = node_ids[order]
                lower = lower[order]
                upper = upper[order]
                weight = weight[order]
                cumulative_weight = np.cumsum(weight)
                weight = (
                    cumulative_weight
                    - (cumulative_weight - weight)[
                        np.searchsorted(query_ids, query_ids)
                    ]
                )
            np.minimum.at(radii_m, query_ids, np.where(weight >= k, upper, np.inf))
            within_radius = lower <= radii_m[query_ids]
            query_ids = query_ids[within_radius]
            node_ids = node_ids[within_radius]
            if is_last_level:
                yield query_ids, self._order[node_ids]
            else:
                start = self._children[depth][node_ids]
                end = self._children[depth][node_ids + 1]
                offsets = np.repeat(end - np.cumsum(end - start), end - start)
                stack.append(
                    (
                        depth + 1,
                        np.repeat(query_ids, end - start),
                        offsets + np.arange(len(offsets)),
                    )
                )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", vectors, vectors))


def _enclosing_boxes(members: Boxes, starts: np.ndarray, node_ids: np.ndarray) -> Boxes:
    """Return the bounding box of each node's members, with the member nearest its center as the representative."""
    low = np.minimum.reduceat(members.low, starts, axis=1)
    high = np.maximum.reduceat(members.high, starts, axis=1)
    center_distances = _vector_norms(
        members.point - ((low + high) / 2).take(node_ids, axis=1)
    )
    nearest_indices = np.flatnonzero(
        center_distances == np.minimum.reduceat(center_distances, starts)[node_ids]
    )
    representatives = members.take(
        nearest_indices[_run_starts(node_ids[nearest_indices])]
    )
    return representatives._replace(
        low=low, high=high, weight=np.add.reduceat(members.weight, starts)
    )


def _max_distance_to_box(
    point: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    chord = _vector_norms(np.maximum(point - low, high - point))
    return chord * (1 + ARC_CORRECTION_FACTOR * chord * chord) + TOLERANCE_M


def _distance_bounds(
    queries: Boxes, query_ids: np.ndarray, boxes: Boxes, box_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds, in meters, on the distance from each query to any point in its paired box."""
    point = queries.point.take(query_ids, axis=1)
    low = boxes.low.take(box_ids, axis=1)
    high = boxes.high.take(box_ids, axis=1)
    lower = _vector_norms(np.maximum(np.maximum(low - point, point - high), 0))
    upper = _max_distance_to_box(point, low, high)
    # At long range, chord-based bounds are too loose to distinguish boxes, so refine them with geodesic distances.
    far_pairs = np.flatnonzero(
        ARC_CORRECTION_FACTOR * lower * lower * lower
        > _vector_norms(high - low) / 2 + 10 * TOLERANCE_M
    )
    if len(far_pairs):
        distances_m = _vincenty_distances(
            queries.degrees[:, query_ids[far_pairs]],
            boxes.degrees[:, box_ids[far_pairs]],
        )
        extent = (
            _max_distance_to_box(
                boxes.point[:, box_ids[far_pairs]],
                low[:, far_pairs],
                high[:, far_pairs],
            )
            + TOLERANCE_M
        )
        lower[far_pairs] = np.maximum(
            lower[far_pairs],
            np.nan_to_num(distances_m, nan=_NEARLY_ANTIPODAL_M) - extent,
        )
        upper[far_pairs] = np.minimum(
            upper[far_pairs], np.nan_to_num(distances_m, nan=MAX_GEODESIC_M) + extent
        )
    return lower, upper


def _vincenty_distances(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return distances in meters by Vincenty's inverse method (1975).

    The result is NaN for nearly antipodal pairs where the iteration does not converge.
    """
    f = WGS84.flattening
    distances_m = np.full(starts.shape[1], np.nan)
    active = np.arange(starts.shape[1])
    u1, u2 = (
        np.arctan((1 - f) * np.tan(np.radians(lat))) for lat in (starts[1], ends[1])
    )
    lam = np.radians(180 - abs(180 - abs(starts[0] - ends[0])))
    invariants = np.stack(
        [
            np.sin(u1) * np.sin(u2),
            np.cos(u1) * np.cos(u2),
            np.sin((u1 - u2) / 2) ** 2,
            lam,
        ]
    )
    for _ in range(200):
        sin_u1_sin_u2, cos_u1_cos_u2, hav_delta_u, delta_lon = invariants[:, active]
        sigma = 2 * np.arcsin(
            np.sqrt(np.minimum(1, hav_delta_u + cos_u1_cos_u2 * np.sin(lam / 2) ** 2))
        )
        sin_sigma = np.sin(sigma)
        cos_sigma = np.cos(sigma)
        sin_alpha = cos_u1_cos_u2 * np.sin(lam) / (sin_sigma + 1e-300)
        cos_sq_alpha = np.maximum(1 - np.clip(sin_alpha, -1, 1) ** 2, 1e-16)
        cos_2sigma_m = np.clip(cos_sigma - 2 * sin_u1_sin_u2 / cos_sq_alpha, -1, 1)
        c = f / 16 * cos_sq_alpha * (4 + f * (4 - 3 * cos_sq_alpha))
        next_lam = delta_lon + (1 - c) * f * sin_alpha * (
            sigma
            + c * sin_sigma * (cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1))
        )
        u_sq = cos_sq_alpha * WGS84.second_e2
        a = 1 + u_sq * (4096 + u_sq * (u_sq * (320 - 175 * u_sq) - 768)) / 16384
        b = u_sq * (256 + u_sq * (u_sq * (74 - 47 * u_sq) - 128)) / 1024
        correction = cos_2sigma_m + b / 4 * (
            cos_sigma * (2 * cos_2sigma_m**2 - 1)
            - b / 6 * cos_2sigma_m * (4 * sin_sigma**2 - 3) * (4 * cos_2sigma_m**2 - 3)
        )
        converged = abs(next_lam - lam) < 1e-12
        distances_m[active[converged]] = (
            WGS84.b * a * (sigma - b * sin_sigma * correction)
        )[converged]
        active = active[~converged]
        lam = next_lam[~converged]
        if not len(active):
            break
    return distances_m
