"""Groups of similar texts among those that share a bucket.

A bucket holds texts that may be alike.  Comparing all members with each other
and passing on every similar pair would grow with the square of a bucket, so
each task only passes on what is needed to join a bucket's members: a spanning
forest of the pairs that look most alike by their signatures, which never has more
pairs than members.  These are confirmed on the full sets of shingles and joined
into groups.  Where a bucket still holds several groups that may be alike, their texts
meet in one task, which counts the shingles of every pair, so no link is lost.

Buckets with the same members are compared once, and large buckets are divided
into parts of bounded size that meet in pairs, each in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsight.llm.minhash import SLOTS, overlaps, shingles
from roadsight.llm.text import settled, slices, whole_groups
from roadsight.operators.components import connected_components

#: Members that two parts of a bucket have together, about, and shingles where whole texts are compared.
PART = 4096
PART_SHINGLES = 2_000_000


def least_equal(percent: int) -> int:
    """Equal slots below which two texts are not ``percent`` percent alike: five standard deviations below the mean."""
    share = percent / 100
    return int(SLOTS * share - 5 * (SLOTS * share * (1 - share)) ** 0.5)


def slot_bytes(signature: np.ndarray) -> pa.Array:
    """Signatures as binaries of one byte for each slot, which is enough to compare them."""
    ends = np.arange(len(signature) + 1, dtype=np.int32) * SLOTS
    return pa.Array.from_buffers(pa.binary(), len(signature), [None, pa.py_buffer(ends), pa.py_buffer(signature.astype(np.uint8).tobytes())])


def spanning_pairs(slots: np.ndarray, n: np.ndarray, group: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The most similar pairs that connect all members which pairs of different groups connect, if these may be linked.

    Prim's algorithm: of the members left, the one most similar to any member taken comes next.
    """
    best, link = np.full(len(n), -1, np.int32), np.zeros(len(n), np.int64)
    left = np.arange(1, len(n))
    at, a, b = 0, [], []
    while len(left):
        equal = _equal(slots, n, at, left, percent)
        equal[group[left] == group[at]] = 0
        closer = equal > best[left]
        best[left[closer]], link[left[closer]] = equal[closer], at
        place = int(np.argmax(best[left]))
        at = int(left[place])
        if best[at] >= least_equal(percent):
            a.append(int(link[at]))
            b.append(at)
        left = np.delete(left, place)
    return np.array(a, np.int64), np.array(b, np.int64)


def _equal(slots: np.ndarray, n: np.ndarray, at: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Equal slots of one text and others; none where the numbers of shingles rule out a link."""
    fits = 100 * np.minimum(n[others], n[at]) >= percent * np.maximum(n[others], n[at])
    equal = np.zeros(len(others), np.int32)
    equal[fits] = (slots[others[fits]] == slots[at]).sum(axis=1)
    return equal


def _paired(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "bucket"):
            bucket, ids, n, group = (batch.column(c).to_numpy() for c in ("bucket", "id", "n", "group"))
            slots = np.frombuffer(b"".join(batch.column("slots").to_pylist()), np.uint8).reshape(-1, SLOTS)
            first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
            size = np.diff(np.append(first, len(bucket)))
            # Most buckets are pairs, which are compared all at once.
            a = first[size == 2]
            fits = (100 * np.minimum(n[a], n[a + 1]) >= percent * np.maximum(n[a], n[a + 1])) & (group[a] != group[a + 1])
            a = a[fits]
            a = a[(slots[a] == slots[a + 1]).sum(axis=1) >= least_equal(percent)]
            src, dst = [ids[a]], [ids[a + 1]]
            for begin, count in zip(first[size > 2], size[size > 2]):
                here = slice(begin, begin + count)
                a, b = spanning_pairs(slots[here], n[here], group[here], percent)
                src.append(ids[here][a])
                dst.append(ids[here][b])
            src, dst = np.concatenate(src), np.concatenate(dst)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(src, dst)), pa.array(np.maximum(src, dst))], ["src", "dst"])
    return task


def _confirmed(size: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shared, either = overlaps(batch.column("text"), batch.column("other"), size)
            yield batch.select(["src", "dst"]).filter(pa.array(100 * shared >= percent * either))
    return task


def _linked(size: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the groups of a bucket, from the shingles that each text shares with all others."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "bucket"):
            bucket, ids, group = (batch.column(c).to_numpy() for c in ("bucket", "id", "group"))
            first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
            src, dst = [], []
            for begin, end in zip(first, np.append(first[1:], len(bucket))):
                a, b = linked_pairs(batch.column("text").slice(begin, end - begin), group[begin:end].copy(), size, percent)
                src += ids[begin:end][a].tolist()
                dst += ids[begin:end][b].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])
    return task


def linked_pairs(texts: pa.Array, group: np.ndarray, size: int, percent: int) -> tuple[list[int], list[int]]:
    """Linked pairs of texts that join all groups which any link joins."""
    owner, value = shingles(texts, size)
    n = np.bincount(owner, minlength=len(texts))
    order = np.argsort(value, kind="stable")
    _, token, holders = np.unique(value, return_inverse=True, return_counts=True)
    holder, begins, starts = owner[order], np.cumsum(holders) - holders, np.cumsum(n) - n
    a, b = [], []
    for at in range(len(texts)):
        mine = token[starts[at]:starts[at] + n[at]]
        count = holders[mine]
        place = np.arange(count.sum()) + np.repeat(begins[mine] - (np.cumsum(count) - count), count)
        shared = np.bincount(holder[place], minlength=len(texts))
        links = np.flatnonzero((100 * shared >= percent * (n + n[at] - shared)) & (shared > 0))
        for other in links:
            if group[other] != group[at]:
                a.append(at)
                b.append(int(other))
                group[group == group[other]] = group[at]
    return a, b


def in_parts(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """Members with new buckets: parts of large ones meet in pairs, and no pair weighs much more than ``most``."""
    parts = members.groupBy("bucket").agg(F.ceil(F.sum(weight) * 2 / most).cast("int").alias("parts"))
    own = F.pmod(F.hash("id"), F.col("parts"))
    return members.join(parts, "bucket").select(*(c for c in members.columns if c != "bucket"), F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))).alias("bucket"))


def one_bucket_per_set(members: DataFrame) -> DataFrame:
    """(bucket, id) rows of the buckets that hold several texts, without buckets whose members another one has too.

    ``members`` has ``bucket``, ``id`` and ``texts``, the number of texts that the id stands for.
    """
    sets = members.groupBy("bucket").agg(F.sum("texts").alias("size"), F.bit_xor(F.xxhash64("id")).alias("a"),
                                         F.bit_xor(F.xxhash64("id", F.lit(1))).alias("b")).where("size > 1")
    return members.join(sets.groupBy("size", "a", "b").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket").select("bucket", "id")


def alike_groups(members: DataFrame, signed: DataFrame, texts_of: Callable[[DataFrame], DataFrame], size: int, percent: int) -> DataFrame:
    """(node, component) of all texts that have a link; component is the smallest id of the group.

    Two texts that share a bucket are linked if their sets of distinct ``size``-word
    shingles share at least ``percent`` percent of their union.  ``members`` lists
    (bucket, id); ``signed`` has each id's number of shingles ``n`` and the bytes of
    its signature, ``slots``; ``texts_of`` gives one row (id, text) for each ``id``
    of a table, and is asked only for texts whose signatures are alike.
    """
    members = settled(in_parts(members, F.lit(1), PART))

    def paired(members: DataFrame) -> DataFrame:
        return settled(members.join(signed, "id").repartition("bucket").sortWithinPartitions("bucket")
                       .mapInArrow(_paired(percent), "src long, dst long").distinct())

    pairs = paired(members.withColumn("group", F.col("id")))
    texts = settled(texts_of(settled(pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct())))
    links = (pairs.join(texts.withColumnRenamed("id", "dst"), "dst")
             .join(texts.select(F.col("id").alias("src"), F.col("text").alias("other")), "src")
             .select("src", "dst", "text", "other").mapInArrow(_confirmed(size, percent), "src long, dst long"))
    groups = settled(connected_components(settled(links)))

    # Groups that may still be alike: whatever similar pairs connect is compared together.
    grouped = settled(members.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("group")))
    several = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    apart = settled(connected_components(paired(grouped.join(several.select("bucket"), "bucket"))))
    if apart.isEmpty():
        return groups
    together = (apart.select(F.col("node").alias("id"), F.col("component").alias("bucket")).join(signed.select("id", "n"), "id")
                .join(groups.select(F.col("node").alias("id"), "component"), "id", "left"))
    together = settled(in_parts(together.select("bucket", "id", "n", F.coalesce("component", "id").alias("group")),
                                F.greatest("n", F.lit(PART_SHINGLES // PART)), PART_SHINGLES))
    more = (together.join(texts_of(settled(apart.select(F.col("node").alias("id")))), "id").select("bucket", "id", "group", "text")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_linked(size, percent), "src long, dst long"))
    return connected_components(settled(more).unionByName(
        groups.select(F.col("node").alias("src"), F.col("component").alias("dst"))))


def only_marked(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose ``mark`` may be among ``marks``, so that a join need not shuffle all texts.

    The filter has 2**24 bits at any size; the more marks there are, the more other rows pass.
    """
    words = 1 << 18
    place = F.pmod(F.xxhash64("mark"), F.lit(words * 64))
    found = marks.groupBy(F.floor(place / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits"))
    filled = np.zeros(words, np.int64)
    for word, bits in found.collect():
        filled[word] = bits

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filled.view(np.uint64)
        for batch in batches:
            at = batch.column("_at").to_numpy()
            kept = (bits[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1)
            yield batch.select(["id", "text", "mark"]).filter(pa.array(kept.astype(bool)))
    return texts.select("id", "text", "mark", place.alias("_at")).mapInArrow(task, "id long, text string, mark long")


def with_places(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(id, text, mark, place) of every row: its key, text, the text's fingerprint and a number of its own.

    Numbers may change when the rows are read again, so they only serve tables that are written once.
    """
    return rows.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).withColumns(
        {"mark": F.xxhash64("text"), "place": F.monotonically_increasing_id()})


def equal_sets(sets: DataFrame) -> DataFrame:
    """One ``node`` for all rows with equal sets, its smallest id, and the row that stands for it.

    ``sets`` has the columns of ``with_places`` without the text, the size ``n`` of each set and its fingerprint ``a``, ``b``.
    """
    return settled(sets.where("n > 0").groupBy("n", "a", "b").agg(
        F.min("id").alias("first_id"), F.min(F.struct("id", "mark", "place")).alias("one")).select(
        F.xxhash64("n", "a", "b").alias("node"), "n", "a", "b", "first_id", "one.*"))


def groups_of_rows(rows: DataFrame, sets: DataFrame, nodes: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of all rows, whose nodes share the buckets of ``members``."""
    def texts_of(wanted: DataFrame) -> DataFrame:
        found = settled(wanted.join(nodes.select("node", F.col("id").alias("_id"), F.col("mark").alias("_mark")),
                                    F.col("id") == F.col("node")).select("node", "_id", "_mark"))
        return (only_marked(rows, found.select(F.col("_mark").alias("mark"))).join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")))
                .dropDuplicates(["node"]).select(F.col("node").alias("id"), "text"))

    compared = settled(nodes.join(members.select(F.col("id").alias("node")).distinct(), "node").select("node", "place"))
    signed = settled(sets.join(compared, "place").select(F.col("node").alias("id"), "n", "slots"))
    groups = alike_groups(members, signed, texts_of, size, percent)

    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select("n", "a", "b", "component_id")
    return sets.select("id", "n", "a", "b").join(named, ["n", "a", "b"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
