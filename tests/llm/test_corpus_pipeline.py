"""The stages in a row: each one's decisions show in what the next receives."""

from __future__ import annotations

import random

from llm_tables import documents

import corpus_pipeline


def test_stages(spark, tmp_path):
    pick = random.Random(2)
    text = lambda n: " ".join("".join(pick.choice("etaoinshrdlu") for _ in range(pick.randint(2, 8))) for _ in range(n))
    passage, item, copy = text(50), text(40), text(120)
    rows = [(i, text(60), "en") for i in range(30)]
    rows += [(100, copy, "en"), (101, copy, "en"), (102, f"{text(80)} {passage}", "en"), (103, f"{passage} {text(80)}", "en"),
             (104, f"{text(90)} {item} {text(9)}", "en"), (105, "123 456", "en"), (106, None, "en"), (107, "no", None)]
    documents(spark, rows).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    every = {r[0] for r in rows}
    assert every - set(seen["language"]) == {105, 106}
    assert set(seen["language"]) - set(seen["near_duplicates"]) == {101}
    assert set(seen["repeated_passages"]) == set(seen["near_duplicates"])
    assert all(len(seen["repeated_passages"][i].split()) == 80 for i in (102, 103))
    assert set(seen["repeated_passages"]) - set(seen["benchmarks"]) == {104}
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in final} == set(seen["benchmarks"]) and all(r.exact for r in final)


def test_repeated_and_missing_ids(spark, tmp_path):
    pick = random.Random(4)
    text = lambda n: " ".join("".join(pick.choice("etaoinshrdlu") for _ in range(pick.randint(2, 8))) for _ in range(n))
    passage, item, copy, other = text(50), text(40), text(120), text(60)
    tails = [text(80), text(80)]
    rows = [(1, copy), (1, copy), (None, copy), (2, f"{tails[0]} {passage}"), (2, other), (None, f"{passage} {tails[1]}"),
            (3, f"{text(90)} {item}"), (3, "clean"), (None, f"{item} {text(90)}")]
    documents(spark, rows).repartition(3).write.parquet(str(tmp_path / "some documents"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "some documents"))
    for stage in (corpus_pipeline.without_benchmarks, corpus_pipeline.one_of_each_group, corpus_pipeline.without_repeats):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / stage.__name__))
        docs = spark.read.parquet(str(tmp_path / stage.__name__))
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr) == sorted(
        [(1, copy), (2, tails[0]), (2, other), (None, tails[1]), (3, "clean")], key=repr)
