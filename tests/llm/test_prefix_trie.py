"""The trie against beginnings listed and counted one by one."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from roadsight.llm import prefix_trie as trie

TURNS = "conv_id long, turn int, role string, text string"


def by_hand(talks):
    """Nodes of {key: [(role, text), ...]}."""
    members = defaultdict(list)
    for key, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    out = []
    for node, keys in members.items():
        under = [other for other in members if other[:len(node)] == node]
        children = [other for other in members if len(other) == len(node) + 1 and other[:-1] == node]
        leaves = sum(not any(len(m) == len(o) + 1 and m[:-1] == o for m in under) for o in under)
        ends = ",".join(str(k) for k in sorted(keys) if len(talks[k]) == len(node))
        out.append((min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys), len(children), leaves,
                    sum((len(members[o]) - 1) * len(o[-1][1]) for o in under if o), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def rows_of(talks):
    return [(key, place, *turn) for key, turns in talks.items() for place, turn in enumerate(turns)]


def made_up_talks(longest):
    # Conversations invented for the test: most begin like an earlier one.
    pick = random.Random(longest)
    turn = lambda: (pick.choice(["user", "bot", ""]), pick.choice(["", "hi", "né", "ok " * pick.randint(1, 5)]))
    talks = {0: []}
    for key in [-9000, -1, *range(1, 70), 4095, 4096, 9000]:
        base = pick.choice(list(talks.values()))
        talks[key] = (base[:pick.randint(0, len(base))] + [turn() for _ in range(pick.choice([0, 0, 1, 3, longest]))])[:longest]
    return talks


def check(spark, talks):
    keys = spark.createDataFrame([(k,) for k in talks], "conv_id long")
    got = trie.prefix_trie(spark.createDataFrame(rows_of(talks), TURNS), conversations=keys)
    assert sorted(map(tuple, got.collect()), key=repr) == by_hand(talks)


def test_equals_listed_beginnings(spark):
    check(spark, made_up_talks(21))


def test_small_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 4)
    monkeypatch.setattr(trie, "SPAN", 8)
    check(spark, made_up_talks(30))


def test_odd_rows(spark):
    rows = [(1, None, None, "a", 5, "x"), (1, 2, "", None, 5, "x"), (1, 2, "", None, 5, "x"), (None, 1, "user", "a", 5, "x"),
            (2, 0, "", "a", None, None)]
    table = spark.createDataFrame(rows, TURNS + ", depth int, n_convs string")
    got = trie.prefix_trie(table)
    assert sorted(map(tuple, got.collect()), key=repr) == by_hand({1: [("", "a"), ("", ""), ("", "")], 2: [("", "a")]})
    assert trie.prefix_trie(table.where("false")).count() == 0
