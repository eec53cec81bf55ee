"""Sampled segmentations: exact round trips, distinct samples, and their true distribution."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from itertools import permutations
from math import exp

import pyarrow as pa
from llm_tables import documents

from roadsight.llm import pieces
from roadsight.llm.pieces import decode, encode, load_vocabulary, read_model, token_samples


def test_round_trip(spark):
    model = read_model()
    texts = ["Hello  world\n\tx é ▁a", " ", "", None, "a", "   lead and trail  ", "漢字 𝔞\U0001F600", "x" * 30_000, "a b " * 9000,
             "\x00\x01", "ordinary text " * 3]
    rows = documents(spark, list(enumerate(texts)) + [(None, "no key"), (4, "a")])
    found = token_samples(rows, model).collect()
    assert all(r.exact for r in found) and {r.doc_id for r in found} == {None, *range(len(texts))}
    spelt = {(r.id, r.sample): r.text for r in decode(encode(rows, model), model).collect()}
    assert all(spelt[i, 1] == (text or "") for i, text in enumerate(texts))
    samples = {}
    for r in found:
        if r.doc_id is not None and r.doc_id != 4:
            samples.setdefault(r.doc_id, []).append(tuple(r.tokens))
    assert all(len(set(own)) == len(own) for own in samples.values()) and len(samples[0]) == 2
    assert token_samples(rows.where("false"), model).count() == 0
    again = {(r.doc_id, r["sample"]): r.tokens for r in token_samples(rows.repartition(7), model).collect()}
    assert all(again[r.doc_id, r["sample"]] == r.tokens for r in found)


def test_samples_follow_their_probabilities(spark):
    """Over many keys, ordered pairs of segmentations appear as often as drawing without replacement says."""
    model, text = read_model(), "no it"
    vocabulary = load_vocabulary(model)

    spelling = dict(enumerate(vocabulary.names.to_pylist()))
    inside = {n: piece for n, piece in spelling.items() if piece and (piece in b" no" or piece in b" it")}

    def ways(word):
        return [((n, *rest), vocabulary.log_prob[n] + chance) for n, piece in inside.items() if word.startswith(piece)
                for rest, chance in ways(word[len(piece):])] if word else [((), 0.0)]

    parts = [ways(b" no"), ways(b" it")]
    weight = {a + b: exp(p + q) for a, p in parts[0] for b, q in parts[1]}
    total = sum(weight.values())
    share = {way: w / total for way, w in weight.items()}
    size = 4000
    got = {}
    for r in encode(documents(spark, [(i, text) for i in range(size)]), model).collect():
        assert abs(exp(r.log_prob) - share[tuple(r.tokens)]) < 1e-6
        got.setdefault(r.id, []).append(tuple(r.tokens))
    pairs = Counter(map(tuple, got.values()))
    likely = sorted(share, key=share.get)[-5:]
    for a, b in permutations(likely, 2):
        expected = share[a] * share[b] / (1 - share[a])
        assert abs(pairs[a, b] / size - expected) < 5 * (expected / size) ** 0.5 + 1e-3


def test_a_lattice_ends_with_its_slice():
    """What stays between two slices is their samples, not the lattice over all distinct words."""
    model = read_model()
    load_vocabulary(model)
    # Made-up words, so that nearly every one is new.
    texts = [" ".join(f"w{i * 7919 % 100_003}x{i}" for i in range(n, n + 2000)) for n in range(0, 120_000, 2000)]
    keys = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([keys, keys, pa.array(texts)], ["id", "_key", "text"])
    tracemalloc.start()
    try:
        held = [tracemalloc.get_traced_memory()[0] for _ in pieces._encoded(model, 2)([batch])]
    finally:
        tracemalloc.stop()
    assert len(held) > 1 and max(held) < 16 << 20
