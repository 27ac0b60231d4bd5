"""Brute-force reference implementations of the spatial operators."""

import numpy as np

A, FLATTENING = 6378137.0, 1 / 298.257223563
E2 = FLATTENING * (2 - FLATTENING)


def integrate_geodesic(lon, lat, azimuth, distance_m, steps=4000):
    """Return a geodesic's endpoint by RK4 integration in 3D, independently of Vincenty's formulae."""
    lam, phi, alpha = np.radians([lon, lat, azimuth])
    up = np.array([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])
    east = np.array([-np.sin(lam), np.cos(lam), 0 * lam])
    axis_scale = np.array([[1], [1], [1 - E2]])
    position = A / np.sqrt(1 - E2 * np.sin(phi) ** 2) * up * axis_scale
    state = np.array(
        [position, np.sin(alpha) * east + np.cos(alpha) * np.cross(up, east, axis=0)]
    )

    def derivative(state):
        normal = state[0] / axis_scale
        return np.array(
            [
                state[1],
                -normal * (state[1] ** 2 / axis_scale).sum(0) / (normal**2).sum(0),
            ]
        )

    h = distance_m / steps
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + h / 2 * k1)
        k3 = derivative(state + h / 2 * k2)
        state = state + h / 6 * (k1 + 2 * k2 + 2 * k3 + derivative(state + h * k3))
    x, y, z = state[0]
    return np.degrees(np.arctan2(y, x)), np.degrees(
        np.arctan2(z / (1 - E2), np.hypot(x, y))
    )


def distances(starts, ends):
    """Return the pairwise distance matrix, in metres, between two lists of points."""
    return metres(np.asarray(starts)[:, None], np.asarray(ends)[None, :])


def metres(starts, ends):
    """Return ellipsoidal distances between arrays whose last axis is (lon, lat). Pairs must not be nearly antipodal."""
    (lon1, lat1), (lon2, lat2) = (
        np.moveaxis(np.radians(points), -1, 0) for points in (starts, ends)
    )
    u1, u2 = (np.arctan((1 - FLATTENING) * np.tan(lat)) for lat in (lat1, lat2))
    s1 = np.sin(u1)
    c1 = np.cos(u1)
    s2 = np.sin(u2)
    c2 = np.cos(u2)
    lam = delta_lon = np.minimum(abs(lon2 - lon1), 2 * np.pi - abs(lon2 - lon1))
    for _ in range(15):
        sin_sigma = np.hypot(c2 * np.sin(lam), c1 * s2 - s1 * c2 * np.cos(lam))
        cos_sigma = s1 * s2 + c1 * c2 * np.cos(lam)
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_alpha = c1 * c2 * np.sin(lam) / np.maximum(sin_sigma, 1e-300)
        cos_sq_alpha = np.maximum(1 - sin_alpha**2, 1e-16)
        cos_2sigma_m = cos_sigma - 2 * s1 * s2 / cos_sq_alpha
        c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
        lam = delta_lon + (1 - c) * FLATTENING * sin_alpha * (
            sigma
            + c * sin_sigma * (cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1))
        )
    root = np.sqrt(1 + cos_sq_alpha * E2 / (1 - E2))
    k = (root - 1) / (root + 1)
    b = k * (1 - 3 * k**2 / 8)
    inner_term = cos_sigma * (2 * cos_2sigma_m**2 - 1) - b / 6 * cos_2sigma_m * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sigma_m**2 - 3)
    return (
        A
        * (1 - FLATTENING)
        * (1 + k**2 / 4)
        / (1 - k)
        * (sigma - b * sin_sigma * (cos_2sigma_m + b / 4 * inner_term))
    )


def component_labels(adjacency):
    """Label each node of a symmetric boolean adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (next_labels == labels).all():
            return labels
        labels = next_labels


def min_total_distance(points):
    """Return the total distance from the points to their geometric median, using a coarse-to-fine grid search."""
    points = np.asarray(points)
    center = points.mean(axis=0)
    width = np.ptp(points, axis=0).max()
    grid = np.stack(np.meshgrid(*[np.linspace(-1, 1, 7)] * 2), axis=-1).reshape(-1, 2)
    for _ in range(30):
        totals = distances(center + width * grid, points).sum(axis=1)
        center = center + width * grid[totals.argmin()]
        width = width * 0.6
    return totals.min()
