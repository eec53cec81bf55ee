"""Shards: every row once, no shard above its limit, no bucket split without need."""

from __future__ import annotations

from collections import Counter

from llm_tables import documents

from roadsight.llm.shards import with_shards, write_shards


def sizes(found):
    total = Counter()
    for r in found:
        total[r.shard] += r.shard_bytes
    return total


def test_shards_fit_and_split_only_when_needed(spark):
    rows = documents(spark, [(i, "x" * (i * 37 % 500)) for i in range(2000)] + [(5000, None), (5001, ""), (None, "é")])
    found = with_shards(rows, "doc_id", 4000).collect()
    total = sizes(found)
    assert len(found) == 2003 and max(total.values()) <= 4000
    assert sum(len(r.text.encode()) for r in found if r.text) + 16 * 2003 == sum(total.values())
    names = sorted(total)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:
        sibling = sum(size for other, size in total.items() if other.startswith(name[:-1]))
        assert sibling > 4000


def test_copies_and_huge_rows(spark):
    rows = documents(spark, [(1, "same" * 25)] * 400 + [(2, "y" * 50_000)] + [(i, "z") for i in range(3, 50)])
    found = with_shards(rows, "doc_id", 2000).collect()
    total = sizes(found)
    own = {r.shard for r in found if r.doc_id == 2}
    assert len(found) == 448 and max(size for name, size in total.items() if name not in own) <= 2000
    assert {r.doc_id for r in found if r.shard in own} == {2}


def test_small_tables_clashing_names_and_files(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "b", [1])], "doc_id long, text string, shard string, more array<int>")
    assert [r.shard for r in with_shards(rows, "doc_id").collect()] == [""]
    assert with_shards(rows.where("false"), "doc_id").count() == 0
    many = documents(spark, [(i, "x" * 100) for i in range(200)])
    write_shards(many, "doc_id", str(tmp_path / "out"), 3000)
    folders = list((tmp_path / "out").glob("shard=*"))
    assert len(folders) > 6 and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200


def test_nested_values_count(spark):
    schema = "id long, vector array<float>, words array<string>, more map<string, struct<a: array<array<int>>>>"
    rows = [(i, [0.5] * 100, ["four"] * 10, {"key": ([[1, 2], [3]],)}) for i in range(50)] + [(50, None, None, None)]
    found = with_shards(spark.createDataFrame(rows, schema), "id", 5000).collect()
    assert all(r.shard_bytes > 800 + 40 + 3 + 24 for r in found if r.id < 50) and max(sizes(found).values()) <= 5000
