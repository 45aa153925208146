"""Geodesic distances on the WGS-84 ellipsoid.

The method follows Karney, "Algorithms for geodesics" (2013). A geodesic is a great circle on an
auxiliary sphere, and its longitude difference increases monotonically with its initial azimuth.
Bisection on that azimuth converges for every pair of points, including the nearly antipodal ones
on which Vincenty's iteration fails.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rentloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The WGS-84 ellipsoid.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

_POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
_SECOND_ECCENTRICITY_SQUARED = (EQUATORIAL_RADIUS_KM / _POLAR_RADIUS_KM) ** 2 - 1
_BISECTION_ITERATIONS = 80
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(16)


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180)


def geodesic_distance(
    lat: Column | str, lon: Column | str, origin: tuple[float, float]
) -> Column:
    """Return the distance in km to ``origin`` (latitude, longitude), or null for missing points.

    This runs in a NumPy UDF, so apply it to distinct locations rather than to every listing.
    """

    @F.arrow_udf(DoubleType())
    def compute_distance_km(lats: pa.Array, lons: pa.Array) -> pa.Array:
        points = np.stack(
            [coords.to_numpy(zero_copy_only=False) for coords in (lats, lons)]
        )
        is_finite = np.isfinite(points).all(axis=0)
        distances = np.zeros(len(is_finite))
        distances[is_finite] = distances_km(*points[:, is_finite], origin)
        return pa.array(distances, mask=~is_finite)

    return compute_distance_km(lat, lon)


def distances_km(
    lats: np.ndarray, lons: np.ndarray, origin: tuple[float, float]
) -> np.ndarray:
    """Return the distance in km from each point to ``origin``. Coordinates are in degrees."""
    # Round to about a micrometre so that no nonzero latitude is too small for bisection to resolve.
    lats = np.round(lats, 11)
    origin_lat = np.round(origin[0], 11)
    lon_diff_deg = np.abs(lons - origin[1]) % 360
    lon_diff = np.radians(np.minimum(lon_diff_deg, 360 - lon_diff_deg))

    # By symmetry, start at the point further from the equator, reflected to a southern latitude.
    is_further = np.abs(lats) >= abs(origin_lat)
    lat1 = np.where(is_further, lats, origin_lat)
    lat2 = np.where(is_further, origin_lat, lats)
    lat1, lat2 = -np.abs(lat1), np.where(lat1 > 0, -lat2, lat2)
    lat1, lat2 = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(lat))) for lat in (lat1, lat2)
    )

    # Headings are measured from due east, where bisection needs the highest precision.
    lower = np.full_like(lon_diff, -np.pi / 2)
    upper = np.full_like(lon_diff, np.pi / 2)
    for _ in range(_BISECTION_ITERATIONS):
        heading = (lower + upper) / 2
        trial_lon_diff, distance = _trace_geodesic(lat1, lat2, heading)
        undershoots = trial_lon_diff < lon_diff
        lower = np.where(undershoots, heading, lower)
        upper = np.where(undershoots, upper, heading)

    is_equatorial = (lat1 == 0) & (lon_diff <= (1 - FLATTENING) * np.pi)
    distance = np.where(is_equatorial, EQUATORIAL_RADIUS_KM * lon_diff, distance)
    return np.where((lats == origin_lat) & (lon_diff == 0), 0.0, distance)


def _trace_geodesic(beta1: np.ndarray, beta2: np.ndarray, heading: np.ndarray):
    """Return the longitude difference and distance in km between two reduced latitudes.

    Names follow Karney: beta is the reduced latitude, alpha0 the azimuth at the equator, and sigma
    and omega the arc length and longitude on the auxiliary sphere.
    """
    sin_alpha0 = np.cos(heading) * np.cos(beta1)
    start_northing = -np.sin(heading) * np.cos(beta1)
    cos_squared_diff = np.maximum(np.sin(beta1 + beta2) * np.sin(beta1 - beta2), 0)
    end_northing = np.sqrt(start_northing**2 + cos_squared_diff)

    sigma1 = np.arctan2(np.sin(beta1), start_northing)
    half_sigma12 = (np.arctan2(np.sin(beta2), end_northing) - sigma1) / 2
    sigma_nodes = sigma1[:, None] + half_sigma12[:, None] * (1 + _NODES)
    k_squared = _SECOND_ECCENTRICITY_SQUARED * (1 - sin_alpha0**2)
    arc_scale = np.sqrt(1 + k_squared[:, None] * np.sin(sigma_nodes) ** 2)

    def integrate(values: np.ndarray) -> np.ndarray:
        return half_sigma12 * (values * _WEIGHTS).sum(axis=1)

    omega12 = np.arctan2(sin_alpha0 * np.sin(beta2), end_northing) - np.arctan2(
        sin_alpha0 * np.sin(beta1), start_northing
    )
    lon_correction = (
        FLATTENING
        * sin_alpha0
        * integrate((2 - FLATTENING) / (1 + (1 - FLATTENING) * arc_scale))
    )
    return omega12 - lon_correction, _POLAR_RADIUS_KM * integrate(arc_scale)
