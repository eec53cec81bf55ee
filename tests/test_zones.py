"""Spatial joins and speed-zone measures against brute-force reference SQL."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import assert_same_rows, duck, sf_dir
from roadsight.operators.spatial import line_segments, nearest_line, points_near_segments
from roadsight.plans import integrate, zones

CASES = [
    (zones.accident_road_pairs, zones.ACCIDENT_ROAD_PAIRS_SQL),
    (zones.accidents_per_road, zones.ACCIDENTS_PER_ROAD_SQL),
    (zones.accidents_per_speed_zone, zones.ACCIDENTS_PER_SPEED_ZONE_SQL),
    (zones.road_lengths, zones.ROAD_LENGTHS_SQL),
    (zones.road_length_per_zone, zones.ROAD_LENGTH_PER_ZONE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["0.001", "0.01"])
def test_matches_brute_force(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "road_id long, geometry array<array<struct<x:double,y:double>>>")


def test_strict_threshold_and_segment_ends(spark):
    roads = _lines(spark, [(1, [[{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}]])])
    pts = spark.createDataFrame([("a", 2.0, 0.5), ("b", 2.0, 1.0), ("c", 4.5, 0.0)], "id string, px double, py double")
    got = points_near_segments(pts, line_segments(roads, "road_id"), "id", "road_id", 1.0, cell=0.7)
    assert sorted((r.id, r.distance) for r in got.collect()) == [("a", 0.5), ("c", 0.5)]


def test_shared_vertex_and_zero_length_segment(spark):
    roads = _lines(spark, [(1, [[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 1.0, "y": 1.0},
                                 {"x": 2.0, "y": 0.0}]])])
    pts = spark.createDataFrame([("v", 1.0, 1.0)], "id string, px double, py double")
    got = points_near_segments(pts, line_segments(roads, "road_id"), "id", "road_id", 0.1, cell=0.25)
    assert [(r.id, r.road_id, r.distance) for r in got.collect()] == [("v", 1, 0.0)]


def _least_distances(px, py, segments):
    """Each road's distance to one point, measured to all of its segments."""
    x1, y1, dx, dy = segments
    length = dx * dx + dy * dy
    t = np.clip(((px - x1) * dx + (py - y1) * dy) / np.where(length > 0, length, 1), 0, 1)
    return np.hypot(px - x1 - t * dx, py - y1 - t * dy)


def test_nearest_line_matches_brute_force(spark):
    d = sf_dir("0.01")
    acc = zones.located_points(integrate.accidents(spark, d)).select("accident_uid", "px", "py").toPandas()
    segs = zones.road_segments(integrate.roads(spark, d)).select("road_id", "x1", "y1", "x2", "y2").toPandas()
    got = {r.accident_uid: (r.road_id, r.distance) for r in zones.accident_nearest_road(spark, d).collect()}
    assert got.keys() == set(acc.accident_uid)
    road = segs.road_id.to_numpy()
    ends = segs.x1.to_numpy(), segs.y1.to_numpy(), (segs.x2 - segs.x1).to_numpy(), (segs.y2 - segs.y1).to_numpy()
    for uid, px, py in acc.itertuples(index=False):
        each = _least_distances(px, py, ends)
        assert abs(got[uid][1] - each.min()) <= 1e-12
        assert got[uid][0] in road[each <= each.min() + 1e-12]


def test_nearest_line_far_away_and_without_roads(spark):
    roads = _lines(spark, [(2, [[{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}]]), (1, [[{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}]])])
    pts = spark.createDataFrame([("far", 2.0, 90.0), ("on", 1.0, 0.0), ("none", None, 1.0)], "id string, px double, py double")
    found = nearest_line(pts, line_segments(roads, "road_id"), "id", "road_id", cell=0.5)
    assert sorted((r.id, r.road_id, r.distance) for r in found.collect()) == [("far", 1, 90.0), ("on", 1, 0.0)]
    assert nearest_line(pts, line_segments(roads.where("false"), "road_id"), "id", "road_id").count() == 0
