"""Toxicity scores on the held-out fold and on odd rows."""

from __future__ import annotations

import os

import numpy as np
from llm_tables import documents

from roadsight.llm.toxicity import document_toxicity, learn, score_toxicity


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = document_toxicity(spark, folder)
    assert found.count() == 10_000 and found.where("score between 0 and 1").count() == 10_000
    held = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic = np.array([r.toxic == 1 for r in held])
    called = np.array([r.predicted == 1 for r in held])
    assert called[toxic].mean() > 0.85 and toxic[called].mean() > 0.8


def test_odd_rows(spark):
    # Made up for the test: "grumbold" stands for an insult.
    rows = documents(spark, [(i, f"a plain text {i} " + ("you grumbold" if i % 4 == 0 else "")) for i in range(200)]
                     + [(900, None), (901, ""), (902, "GRUMBOLD! " * 5000), (None, "grumbolds")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(900, None), (None, 1), (7000, 1)],
                                   "doc_id long, toxic int")
    got = {r.id: r.score for r in score_toxicity(rows, learn(rows, labels)).collect()}
    assert len(got) == 204 and got[900] == got[901] < 0.5
    assert min(got[0], got[902], got[None]) > 0.7 > 0.5 > max(got[1], got[2])
    empty = learn(rows, labels.where("false"))
    assert {r.score < 0.5 for r in score_toxicity(rows, empty).collect()} == {True}
    assert score_toxicity(rows.where("false"), empty).count() == 0
