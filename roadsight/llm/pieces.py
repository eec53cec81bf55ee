"""Encode texts as sampled sequences of SentencePiece tokens, and decode them.

A text has many segmentations into vocabulary pieces, and training on several of
them makes a model robust.  This module draws distinct segmentations of whole
texts without replacement.  Every segmentation has a Gumbel-perturbed log
probability, and the ``k`` largest of these are a sample without replacement
(Kool et al., 2019).  There are far too many segmentations to perturb each; a set
of them has as its maximum a Gumbel value at the set's total probability, so a
best-first (A*) search opens the set with the highest maximum, fixes one
segmentation in it and leaves the rest as smaller sets.

No piece crosses the start of a word, so the lattice is a chain of small ones.
Their totals are computed backwards, once for each distinct word of a slice.
Random numbers depend on the row's key alone: a row has the same sample wherever
and however often it is computed.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.llm.text import keyed, mix, slices, utf8

MODEL_FILE = "piece_bpe_32k.model"
#: Bytes of text that share a lattice, which takes about 230 bytes for each byte of its distinct words.
SLICE = 3 << 18
_STEP = np.uint64(0x100000001B3)


class Vocabulary(NamedTuple):
    """What each piece spells, and for each length from 1 the sorted hashes of the pieces and their numbers.

    Beside them, a table by the hash's first bits says whether a piece may end
    there (1) and whether a longer piece may begin so (2).
    """

    names: pa.Array
    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    log_prob: np.ndarray


def _hash(data: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (before + data + np.uint64(1)) * _STEP


def _place(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(46)).astype(np.int64)


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Read a serialised model.

    Merge-based models rank their pieces but give no probabilities; these follow
    Zipf's law by rank.  The 256 byte pieces spell what no other piece covers.
    """
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    count = reader.get_piece_size()
    pieces, log_prob = [b""] * count, np.full(count, -np.inf)
    taken = set()
    for number in range(count):
        if reader.is_control(number) or reader.is_unknown(number):
            continue
        name = reader.id_to_piece(number)
        if reader.is_byte(number):
            pieces[number], log_prob[number] = bytes([int(name[3:5], 16)]), -np.log(50.0 * count)
        elif not (name := name.replace("▁", " ").encode()) in taken:
            taken.add(name)
            pieces[number], log_prob[number] = name, -np.log(len(taken) + 2.7)
    size = np.array([len(p) for p in pieces])
    by_length, value = [], np.zeros(count, np.uint64)
    letters = np.frombuffer(b"".join(p.ljust(size.max(), b"\0") for p in pieces), np.uint8).reshape(count, -1)
    for length in range(1, size.max() + 1):
        value = _hash(letters[:, length - 1].astype(np.uint64), value)
        own, longer, marks = np.flatnonzero(size == length), size > length, np.zeros(1 << 18, np.uint8)
        marks[_place(mix(value[own]))] = 1
        marks[np.unique(_place(mix(value[longer])))] += 2
        own = own[np.argsort(mix(value[own]), kind="stable")]
        by_length.append((mix(value[own]), own, marks))
    return Vocabulary(pa.array(pieces, pa.binary()), by_length, log_prob)


def spell(vocabulary: Vocabulary, tokens: pa.Array, first: np.ndarray) -> list[bytes]:
    """The bytes of token sequences that lie end to end, without the space that texts begin with."""
    _, offsets, data = vocabulary.names.take(tokens).buffers()
    at = np.frombuffer(offsets, np.int32)[first].tolist()
    data = data.to_pybytes() if data is not None else b""
    return [data[a + 1:b] for a, b in zip(at, at[1:])]


class Lattice(NamedTuple):
    """Arcs of distinct words: those of byte ``p`` are ``first[p]`` to ``first[p + 1]``, the likeliest first.

    ``chance`` sums the shares of all arcs so far, so it is ``p`` where byte ``p`` begins.
    """

    first: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    log_share: np.ndarray
    chance: np.ndarray


def build_lattice(data: np.ndarray, end: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """All pieces at every byte; ``end`` is where the word of each byte ends."""
    left = (end - np.arange(len(data))).astype(np.int32)
    inside, value = np.arange(len(data), dtype=np.int32), np.zeros(len(data), np.uint64)
    found = []
    for length, (hashes, number, marks) in enumerate(vocabulary.by_length, 1):
        value = _hash(data[inside + (length - 1)].astype(np.uint64), value)
        now = mix(value)
        mark = marks[_place(now)]
        maybe = np.flatnonzero(mark & 1)
        at, now = inside[maybe], now[maybe]
        # Follow only the beginnings of longer pieces.
        more = np.flatnonzero((mark > 1) & (left[inside] > length))
        inside, value = inside[more], value[more]
        if not len(at):
            continue
        # A byte can be an ordinary piece and a byte piece at once.
        for side in ("left", "right") if length == 1 else ("left",):
            place = np.searchsorted(hashes, now, side) - (side == "right")
            hit = hashes[np.clip(place, 0, len(hashes) - 1)] == now
            if side == "right":
                hit &= place != np.searchsorted(hashes, now, "left")
            found.append((at[hit], number[place[hit]].astype(np.int32), np.full(int(hit.sum()), length, np.int32)))
    start, piece, length = (np.concatenate(c) for c in zip(*found))
    del found, inside, value
    order = np.argsort(start, kind="stable")
    start, piece, length = start[order], piece[order], length[order]
    arcs = np.searchsorted(start, np.arange(len(data) + 1))
    # Later bytes of a word first; sorting 16-bit numbers takes linear time.
    reach = left[start]
    order = np.argsort(reach.astype(np.uint16) if left.max() < 65536 else reach, kind="stable")
    start, piece, length, reach = start[order], piece[order], length[order], reach[order]
    weight = vocabulary.log_prob[piece]
    total = np.zeros(len(data) + 1)
    cuts = np.flatnonzero(np.concatenate(([True], np.diff(reach) != 0, [True])))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        # Words end where nothing is left to add.
        last = length[a:b] == reach[a]
        weight[a:b] += np.where(last, 0.0, total[start[a:b] + length[a:b]])
        first = np.flatnonzero(np.concatenate(([True], np.diff(start[a:b]) != 0)))
        high = np.maximum.reduceat(weight[a:b], first)
        each = np.diff(np.append(first, b - a))
        total[start[a:b][first]] = high + np.log(np.add.reduceat(np.exp(weight[a:b] - np.repeat(high, each)), first))
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    piece, length, log_share = piece[back], length[back], (weight - total[start])[back]
    # Put the likeliest arc of each byte first: most draws end there.
    first = arcs[:-1]
    top = np.flatnonzero(log_share == np.repeat(np.maximum.reduceat(log_share, first), np.diff(arcs)))
    top = top[np.searchsorted(top, first)]
    for values in (piece, length, log_share):
        values[first], values[top] = values[top], values[first]
    return Lattice(arcs, piece, length, log_share, np.cumsum(np.exp(log_share)))


class Path(NamedTuple):
    """A segmentation: arcs end to end with the byte each begins at, and the offset of each word's arcs."""

    arc: np.ndarray
    place: np.ndarray
    first: np.ndarray

    def of(self, a: int, b: int) -> Path:
        """The part for words ``a`` to ``b``."""
        part = slice(self.first[a], self.first[b])
        return Path(self.arc[part], self.place[part], self.first[a:b + 1] - self.first[a])


def draw(lattice: Lattice, begin: np.ndarray, end: np.ndarray, seed: np.ndarray) -> Path:
    """One segmentation of each word, by its probability."""
    word, at, step = np.arange(len(begin)), begin.copy(), 0
    count, taken = np.zeros(len(begin), np.int64), []
    while len(word):
        step += 1
        chance = (mix(seed[word] + np.uint64(step)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        place = at[word]
        arc = lattice.first[place]
        other = np.flatnonzero(chance >= lattice.chance[arc] - place)
        if len(other):
            arc[other] = np.clip(np.searchsorted(lattice.chance, place[other] + chance[other], "right"), arc[other],
                                 lattice.first[place[other] + 1] - 1)
        taken.append((word, arc, place))
        count[word] = step
        at[word] = place = place + lattice.length[arc]
        word = word[place < end[word]]
    first = np.concatenate(([0], np.cumsum(count)))
    arcs, places = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    for number, (word, arc, place) in enumerate(taken):
        arcs[first[word] + number], places[first[word] + number] = arc, place
    return Path(arcs, places, first)


class Found(NamedTuple):
    """A sampled segmentation and the sets that part from it: the same arcs up to one, then another arc."""

    path: Path
    log_prob: float
    #: Perturbed maximum of each set.
    rest: np.ndarray
    #: Arcs that a set may no longer take.
    barred: dict[int, list[int]]


def _found(lattice: Lattice, path: Path, at: int, barred: list[int], limit: float, pick: np.random.Generator) -> Found:
    """Open the sets that part from a segmentation at arc ``at`` or later; none exceeds ``limit``."""
    share = lattice.log_share[path.arc]
    before = np.cumsum(share) - share
    choices = lattice.first[path.place + 1] - lattice.first[path.place]
    with np.errstate(divide="ignore"):
        mass = before + np.log(np.maximum(-np.expm1(share), 0))
        if len(share):
            mass[at] = before[at] + np.log(max(1 - float(np.exp(lattice.log_share[barred]).sum()), 1e-15))
            choices[at] -= len(barred) - 1
        mass[:at], mass[choices < 2] = -np.inf, -np.inf
        rest = mass - np.log(np.exp(np.minimum(mass - limit, 50)) - np.log(pick.random(len(mass)) + 1e-300))
    return Found(path, float(share.sum()), rest, {at: barred})


def top_k(lattice: Lattice, draws: list[Path], end: np.ndarray, k: int, seed: int) -> list[tuple[np.ndarray, float, float]]:
    """Up to ``k`` distinct segmentations of one text: pieces, log probability, log inclusion probability.

    ``draws`` holds ``k`` independent segmentations of all its words, which end at ``end``.
    """
    pick = np.random.default_rng(seed)
    highest = float(-np.log(-np.log(pick.random() + 1e-300)))
    found = [_found(lattice, draws[0], 0, [int(draws[0].arc[0])], highest, pick)]
    while (best := max((float(f.rest.max()), n) for n, f in enumerate(found)))[0] > -np.inf and len(found) < k:
        parent, fresh = found[best[1]], draws[len(found)]
        at = int(parent.rest.argmax())
        place = int(parent.path.place[at])
        barred = parent.barred.setdefault(at, [int(parent.path.arc[at])])
        open_arcs = np.array([a for a in range(lattice.first[place], lattice.first[place + 1]) if a not in barred])
        chance = np.cumsum(np.exp(lattice.log_share[open_arcs]))
        arc = int(open_arcs[min(np.searchsorted(chance, pick.random() * chance[-1]), len(open_arcs) - 1)])
        barred = [*barred, arc]
        parent.rest[at] = -np.inf
        word = int(np.searchsorted(parent.path.first, at, "right")) - 1
        arcs, places = [arc], [place]
        while (after := places[-1] + int(lattice.length[arcs[-1]])) < end[word]:
            arc = int(np.searchsorted(lattice.chance, after + pick.random(), "right"))
            arcs.append(min(max(arc, int(lattice.first[after])), int(lattice.first[after + 1]) - 1))
            places.append(after)
        begin = at + len(arcs)
        later = fresh.of(word + 1, len(end))
        path = Path(np.concatenate((parent.path.arc[:at], arcs, later.arc)),
                    np.concatenate((parent.path.place[:at], places, later.place)),
                    np.concatenate((parent.path.first[:word + 1], later.first + begin)))
        found.append(_found(lattice, path, at, barred, best[0], pick))
    out = []
    for one in found:
        over = one.log_prob - best[0]
        out.append((lattice.piece[one.path.arc], one.log_prob,
                    0.0 if over > 5 else over if over < -30 else float(np.log(-np.expm1(-np.exp(over))))))
    return out


def _samples(batch: pa.RecordBatch, vocabulary: Vocabulary, k: int) -> pa.RecordBatch:
    """Samples of a slice of texts.  Its lattice takes far more memory than the texts and ends with this call."""
    data, at = utf8(batch.column("text"))
    full = np.diff(at) > 0
    # Texts begin with a space, like their words.
    data = np.insert(data, at[:-1][full], 32)
    at = at + np.concatenate(([0], np.cumsum(full)))
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[at[:-1][full]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))
    first = np.searchsorted(start, at)
    seed = mix(batch.column("_key").to_numpy().view(np.uint64))
    seeds = mix(np.repeat(seed, np.diff(first)) + np.arange(len(start), dtype=np.uint64)
                - np.repeat(first[:-1], np.diff(first)).astype(np.uint64))
    raw = data.tobytes()
    bounds = np.append(start, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(raw)]).dictionary_encode()
    word = words.indices.to_numpy().astype(np.int64)
    letters, first_of = utf8(words.dictionary)
    length, edge = np.diff(first_of), first_of[1:]
    if len(length):
        lattice = build_lattice(letters, np.repeat(edge, length), vocabulary)
        begin, stop = (edge - length)[word], edge[word]
        draws = [draw(lattice, begin, stop, mix(seeds + np.uint64(number << 32))) for number in range(k)]
    rows: list[tuple] = []
    for text, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        samples = [(np.zeros(0, np.int64), 0.0, 0.0)] if a == b else top_k(
            lattice, [path.of(a, b) for path in draws], stop[a:b], k, int(seed[text]))
        rows += [(text, rank, *sample) for rank, sample in enumerate(samples, 1)]
    owner, rank, pieces, log_prob, inclusion = zip(*rows)
    bounds = np.concatenate(([0], np.cumsum([len(p) for p in pieces]))).astype(np.int32)
    take, tokens = pa.array(owner), pa.array(np.concatenate(pieces).astype(np.int32))
    exact = [spelt == raw[at[text] + 1:at[text + 1]] for text, spelt in zip(owner, spell(vocabulary, tokens, bounds))]
    return pa.RecordBatch.from_arrays(
        [batch.column("id").take(take), pa.array(rank, pa.int32()), pa.ListArray.from_arrays(pa.array(bounds), tokens),
         pa.array(log_prob, pa.float64()), pa.array(inclusion, pa.float64()), pa.array(exact, pa.bool_())],
        ["id", "sample", "tokens", "log_prob", "log_inclusion", "exact"])


def _encoded(model: bytes, k: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model)
        for batch in slices(batches, "text", SLICE):
            yield _samples(batch, vocabulary, k)
    return task


def read_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(rows: DataFrame, model: bytes, k: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``k`` distinct sampled segmentations of every row's text.

    Returns ``id``, ``sample`` from 1, ``tokens``, ``log_prob``,
    ``log_inclusion``, the log probability that the sample of ``k`` holds this
    segmentation given the best one outside it, and ``exact``, whether the tokens
    were decoded and gave the very text.  A text with
    fewer segmentations has fewer rows; a null or empty text has one, without
    tokens.  Rows that agree in key have the same random numbers, and a row
    without a key is seeded by its text.  Other columns are ignored.
    """
    texts = keyed(rows, key, text).select("id", "_key", "text")
    return texts.mapInArrow(_encoded(model, k),
                            "id long, sample int, tokens array<int>, log_prob double, log_inclusion double, exact boolean")


def _decoded(model: bytes, keep: list[str]):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model)
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                tokens = batch.column("tokens")
                first = np.concatenate(([0], np.cumsum(tokens.value_lengths().fill_null(0).to_numpy())))
                texts = [text.decode("utf-8", "replace") for text in spell(vocabulary, tokens.flatten(), first)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string())], [*keep, "text"])
    return task


def decode(rows: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, what ``tokens`` spell, to rows; null and empty tokens spell an empty text."""
    rows = rows.drop("text")
    schema = T.StructType(list(rows.schema.fields)).add("text", "string")
    return rows.mapInArrow(_decoded(model, rows.columns), schema)


def token_samples(rows: DataFrame, model: bytes) -> DataFrame:
    """Two sampled segmentations of every document, and whether each decodes to the very text."""
    return encode(rows, model).select(F.col("id").alias("doc_id"), "sample", F.size("tokens").alias("n_tokens"), "log_prob",
                                      "log_inclusion", "exact", "tokens")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampled token sequences of every document."""
    return token_samples(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model())
