"""Remove passages that repeat anywhere in a corpus, with prefix-partitioned suffix trees.

A passage repeats if a window of ``window`` consecutive words starts in two
places, be it in one text or in two.  Every window start is a suffix to place
in a tree; one tree over all suffixes would be many times the corpus, so the
suffixes are split by prefix into groups that fit in memory:

1. The prefix of a suffix reaches up to the run of ``PREFIX`` words that has the
   lowest hash within its window.  Equal windows therefore have equal prefixes,
   and neighbouring suffixes mostly share the run, so they travel as one span.
2. A prefix that occurs once has no repeat below it, and its suffixes go no
   further.  A prefix with more than ``GROUP_ROWS`` spans is lengthened to the
   whole window, where all members of a group are the same node.
3. Each group sorts its suffixes.  Suffixes below a common node stand side by
   side, and nodes that lie ``window`` words deep or deeper are the repeats.

Only spans below a repeated prefix carry text through a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.text import Words, gram_hashes, keyed, mix, slices, split_words, word_hashes
from roadsight.session import ensure_checkpoint_dir

#: Words in the run that ends a prefix.
PREFIX = 12
#: Spans that one group may hold in memory, about 300 bytes each.
GROUP_ROWS = 10_000


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first lowest value within each run of ``width`` neighbours."""
    place, low, size = np.arange(len(values)), values, 1
    while size < width:
        step = min(size, width - size)
        later = low[step:] < low[:-step]
        place, low = np.where(later, place[step:], place[:-step]), np.where(later, low[step:], low[:-step])
        size += step
    return place


def _spans(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a prefix: first window, number of windows, hash of the prefix."""
    empty = np.zeros(0, np.int64)
    if len(hashes) < window:
        return empty, empty, empty.astype(np.uint64)
    runs = gram_hashes(hashes, PREFIX)
    place = _lowest(runs, window - PREFIX + 1)
    text = words.text_of()
    at = np.flatnonzero(text[:len(place)] == text[window - 1:])
    if not len(at):
        return empty, empty, empty.astype(np.uint64)
    begins = np.flatnonzero(np.concatenate(([True], np.diff(place[at]) != 0)))
    return at[begins], np.diff(np.append(begins, len(at))), runs[place[at[begins]]]


def _prefixes(window: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            begin, _, prefix = _spans(words, word_hashes(words), window)
            text = words.text_of()[begin]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key").take(pa.array(text)), batch.column("_check").take(pa.array(text)),
                 pa.array((begin - words.first[text]).astype(np.int32)), pa.array(prefix.view(np.int64))],
                ["_key", "_check", "begin", "prefix"])
    return task


def _candidates(window: int, with_text: bool):
    """Spans at the given places (twice the first window, plus 1 to send every window by itself)."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            hashes = word_hashes(words)
            begin, count, prefix = _spans(words, hashes, window)
            places = batch.column("places")
            owner = np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy()))
            places = places.flatten().to_numpy()
            wanted = words.first[owner] + (places >> 1)
            at = np.searchsorted(begin, wanted)
            whole = gram_hashes(hashes, window)
            alone = (places & 1) == 1
            begin, count, prefix = begin[at], count[at], prefix[at]
            # Windows that travel alone have themselves as prefix.
            single = np.repeat(begin[alone] - np.cumsum(count[alone]) + count[alone], count[alone]) + np.arange(
                int(count[alone].sum()))
            begin = np.concatenate((begin[~alone], single))
            prefix = np.concatenate((prefix[~alone], whole[single]))
            owner = np.concatenate((owner[~alone], np.repeat(owner[alone], count[alone])))
            count = np.concatenate((count[~alone], np.ones(len(single), np.int64)))
            last = begin + count - 1
            span = mix(whole[begin] + mix(whole[last] + count.astype(np.uint64)))
            if not with_text:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").take(pa.array(owner)), batch.column("_check").take(pa.array(owner)),
                     pa.array((begin - words.first[owner]).astype(np.int32)),
                     pa.array(prefix.view(np.int64)), pa.array(span.view(np.int64))],
                    ["_key", "_check", "begin", "prefix", "span"])
                continue
            # Two copies prove a repeat; further ones from the same slice add nothing.
            order = np.argsort(span, kind="stable")
            third = np.zeros(len(order), bool)
            third[2:] = span[order][2:] == span[order][:-2]
            keep = order[~third]
            data = words.data.tobytes()
            texts = [data[a:b] for a, b in zip(words.start[begin[keep]].tolist(),
                                               (words.end[last[keep] + window - 1] + 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix[keep].view(np.int64)), pa.array(span[keep].view(np.int64)),
                 pa.array(count[keep].astype(np.int32)), pa.array(texts, pa.binary())],
                ["prefix", "span", "windows", "words"])
    return task


def _deep_nodes(group: dict[int, list], window: int) -> Iterator[tuple[int, int]]:
    """(span, bits of its repeated windows) for the suffixes of one group."""
    found = {span: (1 << count) - 1 if copies > 1 else 0 for span, (count, _, copies) in group.items()}
    if len(group) > 1:
        suffixes = []
        for span, (count, text, _) in group.items():
            at = [0, *accumulate(len(word) + 1 for word in text.split(b" ")[:-1])]
            suffixes += [(text[at[i]:at[i + window]], span, i) for i in range(count)]
        suffixes.sort()
        for (label, span, i), (other, next_span, j) in zip(suffixes, suffixes[1:]):
            if label == other:
                found[span] |= 1 << i
                found[next_span] |= 1 << j
    return ((span, bits) for span, bits in found.items() if bits)


def _trees(window: int):
    """Build the tree of each prefix from rows sorted by prefix."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group = None, {}
        out: list[tuple[int, int, int]] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [(), (), ()]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                               pa.array(columns[2], pa.int32())], ["prefix", "span", "repeated"])

        for batch in batches:
            for prefix, span, count, text in zip(*(batch.column(c).to_pylist()
                                                   for c in ("prefix", "span", "windows", "words"))):
                if prefix != current:
                    out.extend((current, *found) for found in _deep_nodes(group, window))
                    current, group = prefix, {}
                if span in group:
                    group[span][2] += 1
                else:
                    group[span] = [count, text, 1]
            yield flush()
        out.extend((current, *found) for found in _deep_nodes(group, window))
        yield flush()
    return task


def _cut(window: int):
    """Drop the words under repeated windows and describe what is left."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            marks = batch.column("marks")
            owner = np.repeat(np.arange(len(marks)), np.diff(marks.offsets.to_numpy()))
            # A mark holds the first window of a span above 32 bits that name its repeated windows.
            marks = marks.flatten().to_numpy()
            begin = words.first[owner] + (marks >> 32)
            depth = np.zeros(len(words.start) + window + 1, np.int64)
            for bit in range(window - PREFIX + 1):
                at = np.unique(begin[(marks >> bit) & 1 == 1] + bit)
                depth[at] += 1
                depth[at + window] -= 1
            keep = np.cumsum(depth)[:len(words.start)] == 0
            kept = np.concatenate(([0], np.cumsum(keep)))[words.first]
            size = words.end - words.start + 1
            data = words.data[np.repeat(keep, size)].tobytes()
            at = np.concatenate(([0], np.cumsum(size * keep)))[words.first].tolist()
            texts = [data[a:max(a, b - 1)] for a, b in zip(at, at[1:])]
            n_words = np.diff(words.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words), pa.array(n_words - np.diff(kept)),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_sha256", "kept"])
    return task


def cut_repeats(rows: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """Every row's text without the words that lie under a repeated window of words.

    A window repeats if its words, in order, also start anywhere else in the
    input.  All its places are cut, and windows are judged on the input, not on
    what is left.  Returns one row per input row: ``id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the kept words, joined by one space) and
    ``kept`` (those words).  Null and empty texts have no words; rows repeated
    as a whole count as separate places; a null key stays null.  Other columns
    of the input, whatever their names, play no part.  ``window`` may be 13 to 42.
    """
    if not PREFIX < window <= PREFIX + 30:
        raise ValueError(f"window must lie between {PREFIX + 1} and {PREFIX + 30} words")
    ensure_checkpoint_dir(rows.sparkSession)
    texts = keyed(rows, key, text)
    places = texts.mapInArrow(_prefixes(window), "_key long, _check int, begin int, prefix long")
    repeated = (places.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select("prefix", (F.col("n") > GROUP_ROWS).cast("int").alias("long_prefix")).checkpoint())
    live = (places.join(repeated, "prefix").groupBy("_key", "_check")
            .agg(F.array_sort(F.collect_set(F.col("begin") * 2 + F.col("long_prefix"))).alias("places")))
    candidates = texts.join(live, ["_key", "_check"])
    trees = (candidates.mapInArrow(_candidates(window, True), "prefix long, span long, windows int, words binary")
             .repartition("prefix").sortWithinPartitions("prefix")
             .mapInArrow(_trees(window), "prefix long, span long, repeated int"))
    marks = (candidates.mapInArrow(_candidates(window, False),
                                   "_key long, _check int, begin int, prefix long, span long")
             .join(trees, ["prefix", "span"]).groupBy("_key", "_check")
             .agg(F.collect_set(F.shiftleft(F.col("begin").cast("long"), 32) + F.col("repeated")).alias("marks")))
    return (texts.join(marks, ["_key", "_check"], "left")
            .select("id", "text", F.coalesce("marks", F.array().cast("array<long>")).alias("marks"))
            .mapInArrow(_cut(window), "id long, n_words long, n_removed long, kept_sha256 string, kept string"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages of 35 words, and a digest of the rest."""
    found = cut_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
