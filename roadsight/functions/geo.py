"""Geometry as plain columns: points, segments, lengths, projections and WKT.

Points are ``struct<x, y, z>`` and lines ``array<array<struct<x, y>>>`` (parts of
vertices).  Measures are native Spark expressions, so they stay inside
whole-stage code generation; only the iterative LV95 to WGS84 projection
runs as a vectorised numpy function, on rows already aggregated.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Mean Earth radius used for great-circle lengths, in kilometres.
EARTH_RADIUS_KM = 6371.0088


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance between two plane positions."""
    return F.hypot(x1 - x2, y1 - y2)


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column,
                           bx: Column, by: Column) -> Column:
    """Least Euclidean distance from point ``p`` to the closed segment ``a``-``b``.

    The point is projected onto the segment's line and the projection clamped
    to the segment.  A zero-length segment measures to its vertex without
    dividing by zero.
    """
    dx = bx - ax
    dy = by - ay
    length2 = dx * dx + dy * dy
    t = F.coalesce(F.try_divide((px - ax) * dx + (py - ay) * dy, length2), F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    return F.hypot(px - (ax + t * dx), py - (ay + t * dy))


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km between two WGS84 positions on a sphere."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    half_dlat = (p2 - p1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_dlat), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(half_dlon), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


# ----------------------------------------------------------------- projection
#
# Swiss LV95 (EPSG:2056) to WGS84 (EPSG:4326) through the rigorous inverse of
# the Swiss oblique cylindrical projection on the Bessel 1841 ellipsoid, then a
# three-parameter datum shift to WGS84.  Published constants of the Swiss
# federal survey:

BESSEL_A = 6377397.155                 # Bessel 1841 semi-major axis, metres
BESSEL_E2 = 0.006674372230614          # Bessel 1841 first eccentricity squared
WGS84_A = 6378137.0                    # WGS84 semi-major axis, metres
WGS84_E2 = 0.00669437999014            # WGS84 first eccentricity squared
LV95_FALSE_EAST = 2600000.0            # LV95 false easting, metres
LV95_FALSE_NORTH = 1200000.0           # LV95 false northing, metres
BERN_LAT = math.radians(46.952405555555555)   # projection centre latitude (46° 57' 08.66")
BERN_LON = math.radians(7.439583333333333)    # projection centre longitude (7° 26' 22.50")
CH1903_TO_WGS84_SHIFT = (674.374, 15.056, 405.346)  # geocentric dX, dY, dZ in metres


def _projection_constants():
    e = math.sqrt(BESSEL_E2)
    radius = BESSEL_A * math.sqrt(1 - BESSEL_E2) / (1 - BESSEL_E2 * math.sin(BERN_LAT) ** 2)
    alpha = math.sqrt(1 + BESSEL_E2 / (1 - BESSEL_E2) * math.cos(BERN_LAT) ** 4)
    b0 = math.asin(math.sin(BERN_LAT) / alpha)
    k = (math.log(math.tan(math.pi / 4 + b0 / 2))
         - alpha * math.log(math.tan(math.pi / 4 + BERN_LAT / 2))
         + alpha * e / 2 * math.log((1 + e * math.sin(BERN_LAT)) / (1 - e * math.sin(BERN_LAT))))
    return e, radius, alpha, b0, k


def lv95_to_wgs84_arrays(east: np.ndarray, north: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """WGS84 (longitude, latitude) degrees of LV95 metres; NaN beyond 500 km of Bern."""
    e, radius, alpha, b0, k = _projection_constants()
    y = np.asarray(east, dtype="float64") - LV95_FALSE_EAST
    x = np.asarray(north, dtype="float64") - LV95_FALSE_NORTH
    with np.errstate(all="ignore"):
        # Inverse projection to the sphere, then to the Bessel ellipsoid.
        lb = y / radius
        bb = 2.0 * (np.arctan(np.exp(x / radius)) - math.pi / 4)
        b = np.arcsin(math.cos(b0) * np.sin(bb) + math.sin(b0) * np.cos(bb) * np.cos(lb))
        lam = BERN_LON + np.arctan(np.sin(lb) / (math.cos(b0) * np.cos(lb) - math.sin(b0) * np.tan(bb))) / alpha
        iso = (np.log(np.tan(math.pi / 4 + b / 2)) - k) / alpha
        # Fixed-point iteration for the ellipsoidal latitude; six steps reach
        # far below a millimetre.
        phi = b
        for _ in range(6):
            phi = 2.0 * np.arctan(np.exp(iso + e * np.arctanh(e * np.sin(phi)))) - math.pi / 2
        # Bessel geographic -> geocentric, datum shift, -> WGS84 geographic.
        nb = BESSEL_A / np.sqrt(1 - BESSEL_E2 * np.sin(phi) ** 2)
        gx = nb * np.cos(phi) * np.cos(lam) + CH1903_TO_WGS84_SHIFT[0]
        gy = nb * np.cos(phi) * np.sin(lam) + CH1903_TO_WGS84_SHIFT[1]
        gz = nb * (1 - BESSEL_E2) * np.sin(phi) + CH1903_TO_WGS84_SHIFT[2]
        p = np.hypot(gx, gy)
        lat = np.arctan2(gz, p * (1 - WGS84_E2))
        for _ in range(5):
            nw = WGS84_A / np.sqrt(1 - WGS84_E2 * np.sin(lat) ** 2)
            lat = np.arctan2(gz, p * (1 - WGS84_E2 * nw / (p / np.cos(lat))))
    inside = (np.abs(y) < 500000) & (np.abs(x) < 500000)
    return (np.where(inside, np.degrees(np.arctan2(gy, gx)), np.nan),
            np.where(inside, np.degrees(lat), np.nan))


# A type object rather than a DDL string: workers unpickle this module
# without a session to parse DDL with.
_LON_LAT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])


@F.pandas_udf(_LON_LAT)
def _lv95_to_wgs84(east: pd.Series, north: pd.Series) -> pd.DataFrame:
    lon, lat = lv95_to_wgs84_arrays(east.astype("float64").to_numpy(), north.astype("float64").to_numpy())
    # NaN marks a position outside the projection; it travels as NULL.
    return pd.DataFrame({"lon": pd.Series(lon).astype("Float64").mask(np.isnan(lon)),
                         "lat": pd.Series(lat).astype("Float64").mask(np.isnan(lat))})


def with_wgs84(df: DataFrame, east: str, north: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add WGS84 ``lon`` and ``lat`` degrees for the LV95 columns ``east``, ``north``.

    The inverse projection iterates to convergence.  Written as Spark
    expressions, the iterations inline into one tree that outgrows the 64 KB
    limit of a generated Java method, so it runs as an Arrow-batched numpy
    function instead.  Callers aggregate first and project the few grouped
    rows (stations, positions), never raw readings.  Positions beyond 500 km
    of Bern, such as the (0, 0) stand-in for a missing position, give NULL.
    """
    tmp = "__wgs84"
    return (df.withColumn(tmp, _lv95_to_wgs84(F.col(east), F.col(north)))
            .withColumns({lon: F.col(f"{tmp}.lon"), lat: F.col(f"{tmp}.lat")})
            .drop(tmp))


# ------------------------------------------------------------------------ WKT

_WKT_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|[-+]?(?:NaN|Infinity)"


def point_to_wkt(point: Column) -> Column:
    """``POINT Z (x y z)`` when z is present, else ``POINT (x y)``.

    Numbers are written in Java's shortest round-trip form, so they read back
    to the same double.
    """
    x = point["x"].cast("string")
    y = point["y"].cast("string")
    z = point["z"].cast("string")
    return F.when(point.isNull(), F.lit(None).cast("string")).when(
        point["z"].isNull(), F.concat(F.lit("POINT ("), x, F.lit(" "), y, F.lit(")"))
    ).otherwise(F.concat(F.lit("POINT Z ("), x, F.lit(" "), y, F.lit(" "), z, F.lit(")")))


def wkt_to_point(wkt: Column) -> Column:
    """Parse ``POINT [Z] (x y [z])`` into ``struct<x, y, z>``; z NULL for 2D."""
    numbers = F.regexp_extract_all(wkt, F.lit(_WKT_NUMBER), 0)
    return F.when(wkt.isNull(), F.lit(None)).otherwise(F.struct(
        F.get(numbers, 0).cast("double").alias("x"),
        F.get(numbers, 1).cast("double").alias("y"),
        F.get(numbers, 2).cast("double").alias("z"),
    ))
