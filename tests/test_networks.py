"""Connected components, road stretches and hotspots against brute-force union-find."""

from __future__ import annotations

import random

import numpy as np
import pytest

from conftest import sf_dir
from roadsight.operators.components import connected_components
from roadsight.plans import integrate, networks


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    # A long chain (many rounds), random sparse links, repeated and reversed
    # edges, and a self-loop that must not create a node of its own.
    edges = [(i, i + 1) for i in range(1000, 1200)]
    edges += [(rng.randrange(0, 300), rng.randrange(0, 300)) for _ in range(250)]
    edges += [(b, a) for a, b in edges[:40]] + edges[:40] + [(5000, 5000)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    linked = [(a, b) for a, b in edges if a != b]
    nodes = {n for e in linked for n in e}
    assert got == _union_find(nodes, linked)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_road_stretches_match_union_find(spark, folder):
    d = sf_dir("0.001").replace("sf0.001", folder)
    roads = integrate.roads(spark, d).where("regime IS NOT NULL").collect()
    at = {}
    for r in roads:
        for part in r.geometry or []:
            for v in part:
                at.setdefault((r.regime, v.x, v.y), []).append(r.road_id)
    edges = [(ids[0], other) for ids in at.values() for other in ids[1:]]
    expected = _union_find([r.road_id for r in roads], edges)
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.road_id: (r.regime, r.component_id, r.component_size)
           for r in networks.road_network_components(spark, d).collect()}
    assert got == {r.road_id: (r.regime, expected[r.road_id], sizes[expected[r.road_id]]) for r in roads}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hotspots_match_union_find(spark, folder):
    d = sf_dir("0.001").replace("sf0.001", folder)
    acc = [r for r in integrate.accidents(spark, d).select("accident_uid", "year", "east", "north").collect()
           if r.east is not None and r.north is not None]
    east = np.array([a.east for a in acc], dtype="float64")
    north = np.array([a.north for a in acc], dtype="float64")
    edges = []
    # Every pair within 25 m, compared in blocks of rows.
    for start in range(0, len(acc), 512):
        dist = np.hypot(east[start:start + 512, None] - east[None, :],
                        north[start:start + 512, None] - north[None, :])
        for i, j in zip(*np.nonzero(dist <= 25.0)):
            if start + i < j:
                edges.append((acc[start + i].accident_uid, acc[j].accident_uid))
    comp = _union_find([a.accident_uid for a in acc], edges)
    members = {}
    for a in acc:
        members.setdefault(comp[a.accident_uid], []).append(a)
    expected = {c: (len(m), round(sum(a.east for a in m) / len(m), 6), round(sum(a.north for a in m) / len(m), 6),
                    len({a.year for a in m}))
                for c, m in members.items() if len(m) >= 5}
    got = {r.cluster_id: (r.accidents, round(r.mean_east, 6), round(r.mean_north, 6), r.years)
           for r in networks.accident_hotspot_clusters(spark, d).collect()}
    assert got == expected
