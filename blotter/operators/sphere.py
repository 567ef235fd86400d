"""Spherical geometry in NumPy, for helpers that run on executors."""

import numpy as np


def to_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert coordinates in degrees to rows of x, y and z on the unit sphere."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def to_degrees(vector: np.ndarray) -> tuple[float, float]:
    """Convert a 3D direction vector to latitude and longitude in degrees."""
    x, y, z = vector
    return float(np.degrees(np.arctan2(z, np.hypot(x, y)))), float(
        np.degrees(np.arctan2(y, x))
    )


def haversine(
    lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray
) -> np.ndarray:
    """Return the haversine of the central angle between points given in degrees; it increases with distance."""
    lon_term = (
        np.cos(np.radians(lat_a))
        * np.cos(np.radians(lat_b))
        * np.sin(np.radians(lon_b - lon_a) / 2) ** 2
    )
    return np.sin(np.radians(lat_b - lat_a) / 2) ** 2 + lon_term
