"""Ranked search against the score of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from llm_tables import documents

from roadsight.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, best=10):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    total = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for key, c in counts:
            if key is None or not c:
                continue
            m = 100 - 75 + 75 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def tables():
    pick = random.Random(5)
    word = lambda: pick.choice(["the", "The", "of", "é7", "ab-c", "x_y", "12"]) if pick.random() < .5 else f"w{int(pick.expovariate(.02))}"
    docs = [(i, pick.choice([" ", "\n", ", "]).join(word() for _ in range(pick.choice([0, 1, 8, 60, 400])))) for i in range(300)]
    docs += [(1000 + i, docs[9][1]) for i in range(25)]
    docs += [(2000, None), (2001, ""), (2002, "w1 " * 50_000), (None, "w1 w2 w3"), (2003, "w3"), (2003, "w3"), (2004, "\x00\x7f -")]
    items = [(i, " ".join(word() for _ in range(pick.choice([1, 5, 30, 150])))) for i in range(40)]
    return docs, items + [(90, None), (91, ""), (92, "nowhere"), (93, "w1 w1 w1 the")]


def test_equals_scores_of_all_pairs(spark):
    docs, items = tables()
    rows = spark.createDataFrame(items + items[:3], "item_id long, text string")
    got = search.rank_documents(documents(spark, docs).repartition(5), rows)
    assert sorted(map(tuple, got.collect())) == by_hand(docs, items)


def test_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(search, "CELLS", 3000)
    docs, items = tables()
    got = search.rank_documents(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"), best=3)
    assert sorted(map(tuple, got.collect())) == by_hand(docs, items, 3)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 3, "n", 7.0)], "doc_id long, text string, item_id int, rank string, score double")
    items = spark.createDataFrame([(5, "b", 1, 2)], "item_id long, text string, doc_id int, number int")
    assert [r[:3] for r in search.rank_documents(docs, items).collect()] == [(5, 1, 1)]
    assert search.rank_documents(docs.where("false"), items).count() == 0
    assert search.rank_documents(docs, items.where("false")).count() == 0
