"""Neighbours against a full comparison: recall, exact scores, ties and odd vectors."""

from __future__ import annotations

import os

import numpy as np

from roadsight.llm import neighbours
from roadsight.llm.neighbours import embedding_neighbours, nearest

SCHEMA = "vec_id long, embedding array<float>, score string, lists int"


def test_recall_and_scores(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    stored = {r.vec_id: np.array(r.embedding, np.float64)
              for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    ids = np.array(sorted(stored))
    every = np.stack([stored[i] for i in ids])
    found = {}
    for r in embedding_neighbours(spark, folder).collect():
        assert abs(r.score - stored[r.query_id] @ stored[r.vec_id]) < 1e-12
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert set(found) == {i for i in stored if i % 20 == 0}
    hits = 0
    for query, ranks in found.items():
        assert sorted(ranks) == list(range(1, 21)) and query not in ranks.values()
        order = [i for i in ids[np.argsort(-(every @ stored[query]), kind="stable")] if i != query]
        hits += len(set(order[:20]) & set(ranks.values()))
    assert hits / (20 * len(found)) >= 0.9


def test_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0]),
               (7, [3.0, 1.0]), (20, [0.5, 0.5]), (None, [1.0, 1.0])] + [(i, [1.0, 0.0]) for i in range(100, 140)]
    table = spark.createDataFrame([(*v, "x", 1) for v in vectors], SCHEMA)
    got = {}
    for r in nearest(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got[0] == [(7, 3.0)] + [(i, 1.0) for i in range(100, 119)]
    assert got[100] == [(7, 3.0), (0, 1.0)] + [(i, 1.0) for i in range(101, 119)]
    assert got[20] == [(7, 2.0), (0, 0.5)] + [(i, 0.5) for i in range(100, 118)]
    few = nearest(table.where("vec_id in (0, 7, 20)"), "vec_id % 20 = 0").collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in few) == [(0, 1, 7), (0, 2, 20), (20, 1, 7), (20, 2, 0)]
    assert nearest(table.where("false"), "vec_id % 20 = 0").count() == 0


def test_small_lists_leave_no_query_short(spark, monkeypatch):
    # Lists around these centres may hold fewer vectors than a query asks for, and one list is read at first.
    fit = neighbours.fit_lists
    monkeypatch.setattr(neighbours, "fit_lists", lambda *given: fit(*given)._replace(probes=1))
    pick = np.random.default_rng(8)
    centres = pick.standard_normal((120, 16)) * 10
    vectors = [(i, (centres[pick.integers(120)] + pick.standard_normal(16) * .01).tolist(), "x", 1) for i in range(2000)]
    counts = nearest(spark.createDataFrame(vectors, SCHEMA), "vec_id % 5 = 0").groupBy("query_id").count().collect()
    assert len(counts) == 400 and {r["count"] for r in counts} == {20}
