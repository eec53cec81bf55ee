"""Repeated passages against a brute-force count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from llm_tables import documents

from roadsight.llm import substring_dedup
from roadsight.llm.substring_dedup import cut_repeats


def by_hand(rows, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for (key, _), words in zip(rows, split):
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((key, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def rows_with_copies():
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdé") for _ in range(pick.randint(1, 4)))
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 60, 150)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(pick.randint(0, 4)):
            words += [word() for _ in range(pick.randint(0, 50))]
            words += pick.choice(passages)
            if pick.random() < 0.3:
                words[-pick.randint(1, 20)] = "changed"
        rows.append((i, pick.choice([" ", "\n", "\t  "]).join(words)))
    rows += [(100, None), (101, ""), (102, " \n "), (103, "one"), (104, "same " * 90), (105, "a b " * 40),
             (106, rows[7][1]), (107, rows[7][1]), (108, "long" * 5000 + " word"), (7, rows[7][1]), (None, rows[8][1])]
    return rows


def test_equals_brute_force(spark, monkeypatch):
    rows = rows_with_copies()
    for limit in (10_000, 3):
        monkeypatch.setattr(substring_dedup, "GROUP_ROWS", limit)
        got = cut_repeats(documents(spark, rows)).select("id", "n_words", "n_removed", "kept_sha256").collect()
        assert sorted(map(tuple, got), key=repr) == by_hand(rows, 35)


def test_kept_text_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "x  y", 5, 6, 7)], "doc_id long, text string, prefix int, span int, marks int")
    assert [tuple(r)[:3] + (r.kept,) for r in cut_repeats(rows).collect()] == [(1, 2, 0, "x y")]
    assert cut_repeats(rows.where("false")).count() == 0
