"""Groups of similar texts against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from llm_tables import documents

from roadsight.llm import alike
from roadsight.llm.jaccard_join import similar_groups


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def by_hand(rows, percent=90):
    sets = {key: shingle_set(text) for key, text in rows}
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted((k, len(s), group[k]) for k, s in sets.items())


def made_up(seed):
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    passage, rows, key = [word() for _ in range(60)], [], 0
    for _ in range(30):
        origin = [word() for _ in range(pick.choice([2, 3, 9, 12, 40, 200, 600]))]
        if pick.random() < .5:
            origin += passage
        for _ in range(pick.choice([1, 2, 12])):
            words = list(origin)
            for _ in range(pick.randint(0, max(1, len(words) // 40))):
                words[pick.randrange(len(words))] = word()
            rows.append((key := key + 1, pick.choice([" ", "\n"]).join(words).replace("a", pick.choice("aA"))))
    return rows + [(900, None), (901, ""), (902, " "), (903, "Two words"), (904, "two WORDS"), (905, "words two"),
                   (906, "é É é É é É"), (907, "x" * 100_000), (908, "again " * 3000), (909, "again " * 50)]


def test_equals_all_pairs(spark):
    rows = made_up(7)
    assert sorted(map(tuple, similar_groups(documents(spark, rows)).collect())) == by_hand(rows)


def test_parts_of_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(alike, "PART", 6)
    # Texts made up for the test: each is an earlier one with another word, so many are far from the first.
    pick = random.Random(0)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    texts = [[word() for _ in range(70)]]
    while len(texts) < 120:
        words = list(pick.choice(texts))
        words[pick.randrange(len(words))] = word()
        texts.append(words)
    rows = [(key, " ".join(words)) for key, words in enumerate(texts)]
    assert sorted(map(tuple, similar_groups(documents(spark, rows)).collect())) == by_hand(rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string, node int, n string, component int"
    rows = [(1, "a b c d", 1, "x", 1), (1, "a b c d", 1, "x", 1), (5, "a b c d", 1, "x", 1), (5, "e f g", None, None, None),
            (None, "a B c d", 1, "x", 1), (None, "z", 1, "x", 1), (None, None, 1, "x", 1)]
    got = similar_groups(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(1, 2, 1), (1, 2, 1), (5, 2, 1), (5, 1, 5), (None, 2, 1), (None, 1, None), (None, 0, None)], key=repr)
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0


def joined(group, pairs):
    group = group.copy()
    for a, b in zip(*pairs):
        group[group == group[b]] = group[a]
    return {tuple(np.flatnonzero(group == g)) for g in group}


def test_forest_connects_what_all_pairs_connect():
    pick = np.random.default_rng(4)
    slots = pick.integers(0, 255, (40, alike.SLOTS), np.uint8)
    for row in range(10, 40):
        slots[row] = np.where(pick.random(alike.SLOTS) < .93, slots[pick.integers(row)], slots[row])
    n, own = np.full(40, 100), np.arange(40)
    for group in (own, own // 3):
        every = [(a, b) for a in own for b in own[:a]
                 if group[a] != group[b] and (slots[a] == slots[b]).sum() >= alike.least_equal(90)]
        few = alike.spanning_pairs(slots, n, group, 90)
        assert len(few[0]) < 40 and joined(own, few) == joined(own, zip(*every))


def test_linked_pairs_join_what_all_links_join():
    rows = [text for _, text in made_up(3)]
    sets = [shingle_set(text) for text in rows]
    group = np.arange(len(rows)) // 2
    every = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    found = alike.linked_pairs(pa.array(rows), group.copy(), 3, 90)
    assert joined(group, found) == joined(group, zip(*every))
