"""Map layers, same-slot joins, checks and manifests against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import  sf_dir
from roadsight.plans import  integrate, layers
from roadsight.sources import manifests


def test_heat_frames_hold_every_point_in_order(spark):
    d = sf_dir("0.001")
    acc = integrate.accidents(spark, d).collect()
    frames = {(r.layer, r.year): r for r in layers.heat_frames(spark, d).collect()}
    weights = {"all": 0.5, "bicycle": 0.1, "pedestrian": 0.5}
    flags = {"all": None, "bicycle": "bicycle", "pedestrian": "pedestrian"}
    assert set(frames) == {(layer, y) for layer in weights for y in range(2011, 2023)}
    for (layer, year), frame in frames.items():
        expected = sorted((a.geometry.y, a.geometry.x) for a in acc
                          if a.geometry is not None and a.geometry.x is not None and a.geometry.y is not None
                          and a.year == year and (flags[layer] is None or a[flags[layer]]))
        assert [(p.lat, p.lon) for p in frame.points] == expected
        assert all(p.weight == weights[layer] for p in frame.points)
        assert frame.title == {"all": "", "bicycle": "Bicycles: ", "pedestrian": "Pedestrians: "}[layer] + str(year)
