"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from llm_tables import documents

from roadsight.llm.minhash import SLOTS, shingles, signatures
from roadsight.llm.near_dups import near_duplicate_groups


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def by_hand(rows):
    sets = {key: shingle_set(text) for key, text in rows}
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted((k, len(s), group[k], group[k] == k) for k, s in sets.items())


def test_equals_all_pairs(spark):
    pick = random.Random(11)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    rows, key = [], 0
    for _ in range(25):
        origin = [word() for _ in range(pick.choice([3, 5, 8, 40, 200]))]
        for _ in range(pick.choice([1, 2, 12])):
            words = list(origin)
            for _ in range(pick.randint(0, max(1, len(words) // 40))):
                words[pick.randrange(len(words))] = word()
            rows.append((key := key + 1, pick.choice([" ", "\n"]).join(words).replace("a", pick.choice("aA"))))
    rows += [(900, None), (901, ""), (902, " "), (903, "Two words"), (904, "two WORDS"), (905, "words two"),
             (906, "é É é É é É"), (907, "x" * 100_000), (908, "again " * 3000), (909, "again " * 50)]
    got = near_duplicate_groups(documents(spark, rows))
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string, band int, src string, component int"
    rows = [(1, "a b c", 1, "x", 1), (1, "a b c", 1, "x", 1), (None, "a b c", None, None, None), (2, "a b c", 1, "x", 1)]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect()), key=repr) == [
        (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, None, True)]
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0


def test_signatures_estimate_similarity():
    words = [f"w{i}" for i in range(1200)]
    texts = pa.array([" ".join(words[:1000]), " ".join(words[200:1200])])
    a, b = signatures(*shingles(texts), 2)
    assert abs(np.mean(a == b) - 796 / 1196) < 4 * (0.25 / SLOTS) ** 0.5


def test_copies_of_copies_are_one_group(spark):
    # Texts made up for the test: each is an earlier one with another word, so many are far from the first.
    pick = random.Random(0)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    texts = [[word() for _ in range(40)]]
    while len(texts) < 300:
        words = list(pick.choice(texts))
        words[pick.randrange(len(words))] = word()
        texts.append(words)
    got = near_duplicate_groups(documents(spark, [(key, " ".join(words)) for key, words in enumerate(texts)]))
    assert {r.component_id for r in got.collect()} == {0}


def test_rows_that_share_a_key_are_judged_by_their_own_texts(spark):
    got = near_duplicate_groups(documents(spark, [(1, "a b c"), (5, "A b c"), (5, "d e f"), (5, None)]))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, True), (5, 0, 5, True), (5, 1, 1, False), (5, 1, 5, True)]


def test_bands_find_what_all_pairs_find(spark):
    # Texts made up for the test, with changed words so that most pairs lie between 60 and 90 percent.
    pick = random.Random(21)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(5))
    rows = []
    for family in range(60):
        origin = [word() for _ in range(150)]
        for copy in range(5):
            words = list(origin)
            for _ in range(pick.randint(0, 5)):
                words[pick.randrange(150)] = word()
            rows.append((family * 10 + copy, " ".join(words)))
    assert sorted(map(tuple, near_duplicate_groups(documents(spark, rows)).collect())) == by_hand(rows)
