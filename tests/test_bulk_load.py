"""CSV files appended by position, and heat maps cut into tiles, against results computed by hand."""

from __future__ import annotations

import math
import uuid
from collections import Counter, defaultdict
from pathlib import Path

from conftest import sf_dir

from roadsight.plans import integrate, layers


def test_tiles_hold_every_point_at_every_zoom(spark):
    accidents = integrate.accidents(spark, sf_dir("0.001"))
    cells = defaultdict(Counter)
    for r in accidents.where("geometry is not null").collect():
        if not 2011 <= r.year <= 2022:
            continue
        y = math.radians(r.geometry.y)
        across, down = (r.geometry.x + 180) / 360, (1 - math.log(math.tan(y) + 1 / math.cos(y)) / math.pi) / 2
        for layer, flag in (("all", True), ("bicycle", r.bicycle), ("pedestrian", r.pedestrian)):
            for zoom in (10, 11, 12) if flag else ():
                cell = math.floor(across * 2 ** (zoom + 6)), math.floor(down * 2 ** (zoom + 6))
                cells[layer, r.year, zoom, cell[0] // 64, cell[1] // 64][cell] += 1
    weight = {"all": 0.5, "bicycle": 0.1, "pedestrian": 0.5}
    expected = sorted((*tile, sum(n.values()), [(*cell, count * weight[tile[0]]) for cell, count in sorted(n.items())]) for tile, n in cells.items())
    got = sorted((*tuple(r)[:6], [tuple(c) for c in r.cells]) for r in layers.tile_pyramid(accidents, zooms=(10, 12)).collect())
    assert got == expected
