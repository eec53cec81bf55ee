"""Sequential ids, EWKB decoding and the LV95 projection on small built inputs."""

from __future__ import annotations

import struct

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadsight.functions.geo import lv95_to_wgs84_arrays, with_wgs84
from roadsight.operators.ewkb import decode_lines
from roadsight.operators.ids import with_sequential_id


def test_sequential_ids_equal_a_global_row_number(spark):
    rows = [(g, k, v) for g in (None, 1, 2, 3) for k in (None, 5, 1, 5, 9) for v in ("a", "b")]
    rows += [(7, 1, "z")] * 3  # full ties: any order among them is right
    df = spark.createDataFrame(rows, "g int, k int, v string")
    got = with_sequential_id(df, ["g", "k", "v"], [["g", "k"], ["g"]]).collect()
    assert sorted(r.id for r in got) == list(range(1, len(rows) + 1))
    by_id = [(r.g, r.k, r.v) for r in sorted(got, key=lambda r: r.id)]
    ref = df.withColumn("rn", F.row_number().over(Window.orderBy(
        F.col("g").asc_nulls_last(), F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last())))
    assert by_id == [(r.g, r.k, r.v) for r in ref.orderBy("rn").collect()]


def _ewkb_line(points, srid=None, big_endian=False, z=False):
    order = ">" if big_endian else "<"
    kind = 2 | (0x20000000 if srid is not None else 0) | (0x80000000 if z else 0)
    out = struct.pack(order + "BI", 0 if big_endian else 1, kind)
    if srid is not None:
        out += struct.pack(order + "I", srid)
    out += struct.pack(order + "I", len(points))
    for p in points:
        out += struct.pack(order + ("ddd" if z else "dd"), *(p if z else p[:2]))
    return out


def _ewkb_multi(lines, srid, big_endian=False):
    order = ">" if big_endian else "<"
    out = struct.pack(order + "BII", 0 if big_endian else 1, 5 | 0x20000000, srid)
    out += struct.pack(order + "I", len(lines))
    for line in lines:
        out += _ewkb_line(line, big_endian=big_endian)
    return out


def test_ewkb_decodes_byte_orders_srid_and_z(spark):
    a = [(8.5, 47.3), (8.6, 47.4)]
    b = [(1.0, 2.0), (3.0, 4.0), (5.0, 6.0)]
    rows = [
        (1, _ewkb_line(a, srid=4326).hex()),
        (2, _ewkb_line([(x, y, 9.0) for x, y in b], srid=2056, big_endian=True, z=True).hex().upper()),
        (3, _ewkb_multi([a, b], 4326, big_endian=True).hex()),
        (4, _ewkb_line(a).hex()),
        (5, None),
    ]
    got = {r.k: (r.srid, r.geometry) for r in
           decode_lines(spark.createDataFrame(rows, "k int, hex string"), "hex").collect()}

    def parts(*lines):
        return [[(x, y) for x, y, *_ in line] for line in lines]

    def as_tuples(geometry):
        return None if geometry is None else [[(v.x, v.y) for v in part] for part in geometry]

    assert {k: (s, as_tuples(g)) for k, (s, g) in got.items()} == {
        1: (4326, parts(a)), 2: (2056, parts(b)), 3: (4326, parts(a, b)), 4: (None, parts(a)), 5: (None, None)}


def _approximate(east, north):
    """swisstopo's published approximate LV95 to WGS84 formulas, good to about a metre."""
    y = (east - 2600000) / 1e6
    x = (north - 1200000) / 1e6
    lon = (2.6779094 + 4.728982 * y + 0.791484 * y * x + 0.1306 * y * x * x - 0.0436 * y ** 3) * 100 / 36
    lat = (16.9023892 + 3.238272 * x - 0.270978 * y * y - 0.002528 * x * x - 0.0447 * y * y * x
           - 0.0140 * x ** 3) * 100 / 36
    return lon, lat


def test_projection_anchor_and_approximation():
    lon, lat = lv95_to_wgs84_arrays(np.array([2600000.0]), np.array([1200000.0]))
    assert abs(lon[0] - 7.43863) < 0.00001 and abs(lat[0] - 46.95108) < 0.00001
    # Around Zurich, where the counters and accidents lie, the approximation
    # stays within a metre; farther out it drifts by several.
    east, north = (m.ravel() for m in np.meshgrid(np.linspace(2670000, 2700000, 7),
                                                  np.linspace(1235000, 1260000, 7)))
    lon, lat = lv95_to_wgs84_arrays(east, north)
    a_lon, a_lat = _approximate(east, north)
    assert np.max(np.abs(lon - a_lon)) < 0.00001 and np.max(np.abs(lat - a_lat)) < 0.00001


def test_projection_leaves_far_positions_null(spark):
    df = spark.createDataFrame([(0, 0), (2683000, 1247000), (None, 1247000)], "east int, north int")
    got = {(r.east, r.north): (r.lon, r.lat) for r in with_wgs84(df, "east", "north").collect()}
    assert got[(0, 0)] == (None, None) and got[(None, 1247000)] == (None, None)
    assert abs(got[(2683000, 1247000)][0] - 8.5375) < 0.001
