"""Retrieval against BM25 computed for every pair, and leaks that the test plants."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from llm_tables import documents

from roadsight.llm import decontaminate
from roadsight.llm.decontaminate import Statistics, build_index, find_leaks
from roadsight.llm.text import split_words, word_hashes


def made_up(pick, count):
    common = ["the", "of", "and", "in"]
    return [pick.choice(common) if pick.random() < 0.4 else f"w{int(pick.expovariate(0.004))}" for _ in range(count)]


def test_finds_planted_items_only(spark):
    pick = random.Random(3)
    items = [(i, " ".join(made_up(pick, pick.choice([15, 40, 60, 200])))) for i in range(60)] + [(98, None), (99, " \n")]
    rows, expected = [], set()
    for i in range(150):
        words = made_up(pick, pick.randint(0, 400))
        if i % 3 == 0:
            item, text = items[i % 60]
            at = pick.randint(0, len(words))
            words[at:at] = text.upper().split() if i % 2 else text.split()
            expected.add((i, item))
        if i % 3 == 1:
            words += items[i % 60][1].split()[:7]
        rows.append((i, "\n".join(words)))
    rows += [(500, None), (501, ""), (502, "the " * 30_000)]
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(documents(spark, rows), tests).collect()
    assert {(r.id, r.item_id) for r in got} == expected and len(got) == len(expected)
    assert find_leaks(documents(spark, rows), tests.where("false")).count() == 0
    assert find_leaks(documents(spark, []), tests).count() == 0


def bm25_leaks(rows, items):
    """Scores of all passages for all items, and those leaks that word runs confirm."""
    split = {text: text.lower().split() for _, text in items if text and text.split()}
    parts = {text: [p.tolist() for p in np.array_split(np.array(words, object), -(-len(words) // 64))] for text, words in split.items()}
    every = [part for several in parts.values() for part in several]
    found, mean = Counter(w for part in every for w in set(part)), sum(map(len, every)) / len(every)

    def weights(part):
        raw = {w: math.log1p((len(every) - found[w] + 0.5) / (found[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(part) / mean))
               for w, n in Counter(part).items()}
        return {w: value / sum(raw.values()) for w, value in raw.items()}

    def runs(words, size):
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    weighed = {text: [weights(part) for part in several] for text, several in parts.items()}
    out = []
    for key, text in rows:
        words = (text or "").lower().split()
        passages = [set(words[i:i + 128]) for i in range(0, len(words), 64)]
        for item, test in items:
            if test not in split:
                continue
            score = max((sum(v for w, v in part.items() if w in p) for part in weighed[test] for p in passages), default=0)
            own = split[test]
            cut = len(own) - max(5, len(own) // 4)
            sides = (own[:cut], own[cut:]) if len(own) >= 8 else (own, own)
            size = 3 if len(own) >= 8 else len(own)
            shares = [len(runs(side, size) & runs(words, size)) / len(runs(side, size)) for side in sides]
            if score >= 0.5 and min(shares) >= 0.6:
                out.append((key, item, round(score, 9), *(round(s, 9) for s in shares)))
    return sorted(out, key=repr)


def test_equals_bm25_of_every_pair(spark, monkeypatch):
    pick = random.Random(11)
    items = [(i, " ".join(made_up(pick, pick.choice([1, 3, 6, 7, 8, 20, 90, 150])))) for i in range(50)]
    items += [(7, items[7][1]), (70, items[5][1]), (None, items[6][1]), (71, None), (72, "")]
    rows = []
    for i in range(80):
        own = pick.choice(items[:50])[1].split()
        for _ in range(pick.randint(0, len(own) // 3)):
            own[pick.randrange(len(own))] = "changed"
        words = made_up(pick, pick.randint(0, 300))
        at = pick.randint(0, len(words))
        rows.append((i, " ".join(words[:at] + own + words[at:])))
    rows += [(3, rows[3][1]), (None, rows[4][1]), (90, None), (91, "")]
    # Names that the operator uses itself must not disturb it.
    docs = spark.createDataFrame([(*r, 1, 2.0) for r in rows], "doc_id long, text string, item long, score double")
    tests = spark.createDataFrame([(*r, 1, "x") for r in items], "item_id long, text string, term long, item string")
    expected = bm25_leaks(rows, items)
    assert len(expected) > 50 and any(len(text.split()) == 6 for i, text in items[:50] if i in {e[1] for e in expected})
    for size in (decontaminate.PASS_BYTES, 4000):
        monkeypatch.setattr(decontaminate, "PASS_BYTES", size)
        got = find_leaks(docs, tests).collect()
        assert sorted(((r[0], r[1], *(round(v, 9) for v in r[2:])) for r in got), key=repr) == expected


def test_blocks_lose_no_item_above_the_threshold():
    pick = random.Random(9)
    items = [(i, " ".join(made_up(pick, 30))) for i in range(100)]
    parts = [np.unique(word_hashes(split_words(pa.array([text])))) for _, text in items]
    index = build_index(items, Statistics(len(parts), 30 * len(parts), *np.unique(np.concatenate(parts), return_counts=True)))
    for key, text in items[:20]:
        words = text.split()[:pick.randint(10, 30)] + made_up(pick, 60)
        hashes = word_hashes(split_words(pa.array([" ".join(words)])))
        _, blocks = decontaminate._open_blocks(index, hashes, np.arange(len(hashes)) // 64, 2)
        present = set(hashes.tolist())
        for number, (terms, impacts, _) in enumerate(index.parts):
            if sum(w for t, w in zip(terms.tolist(), impacts.tolist()) if t in present) >= decontaminate.THRESHOLD:
                assert number // decontaminate.BLOCK in blocks
