"""Prefix trie of conversations, built by van Emde Boas recursion.

A node of the trie is a distinct beginning of conversations.  To name the
beginnings, a sequence of turns is cut at half its depth: the part above the cut
gets a name, the part below it begins a forest under that name, and both halves
are cut in the same way.  All pieces of one height are named together, so the
number of steps grows with the logarithm of the depth.  Equal beginnings get
equal names in every task, without a shuffle.

Conversations meet where they share a name.  Each node belongs to its smallest
member, so the nodes of one conversation are a chain that hangs below a node of
another.  Totals are summed along the chains first and then grafted upward onto
all nodes that the chain's conversation passes above.

No row holds more than ``BLOCK`` turns of a conversation, and only fingerprints
and lengths of turns are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsight.llm.text import mix
from roadsight.session import ensure_checkpoint_dir

#: Turns of a conversation that one row holds; a power of two.
BLOCK = 1024
#: Ids whose text is joined in one row before hashing.
SPAN = 4096

_PATHS = "id long, depth long, a long, b long, up_a long, up_b long, size long, ends boolean"


def name_beginnings(start: np.ndarray, first: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """Names of all beginnings of many sequences, the empty ones included.

    Sequence ``s`` has the turns ``first[s]`` to ``first[s + 1]`` and its empty
    beginning is called ``start[s]``.  Its names begin at ``first[s] + s``.
    """
    length = np.diff(first)
    place = np.arange(len(turns)) - np.repeat(first[:-1], length)
    left = np.repeat(length, length) - place
    at = np.arange(len(turns)) + np.repeat(np.arange(len(length)), length)
    pieces, height = [turns], 1
    while height < (length.max() if len(length) else 0):
        below, whole = pieces[-1], np.flatnonzero((place % (2 * height) == 0) & (left >= 2 * height))
        piece = np.zeros_like(turns)
        piece[whole] = mix(mix(below[whole]) + below[whole + height])
        pieces.append(piece)
        height *= 2
    names = np.zeros(len(turns) + len(length), np.uint64)
    names[first[:-1] + np.arange(len(length))] = start
    for piece in reversed(pieces):
        # The upper half of every piece of twice this height is named, where it is whole.
        cut = np.flatnonzero((place % (2 * height) == 0) & (left >= height))
        names[at[cut] + height] = mix(names[at[cut]] ^ mix(piece[cut] + np.uint64(height)))
        height //= 2
    return names


def _named(block: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each turn: the beginning that ends with it, and the one before."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            turns = batch.column("turns")
            first = turns.offsets.to_numpy().astype(np.int64)
            first, flat = first - first[0], turns.flatten()
            length = np.diff(first)
            last = np.cumsum(length + 1) - 1
            columns = {}
            for name in ("a", "b"):
                names = name_beginnings(batch.column(f"start_{name}").to_numpy().view(np.uint64), first,
                                        flat.field(name).to_numpy().view(np.uint64)).view(np.int64)
                full = length == block
                names[last[full]] = batch.column(f"next_{name}").to_numpy()[full]
                columns[name] = np.delete(names, last - length)
                columns[f"up_{name}"] = np.delete(names, last)
            ends = np.zeros(len(flat), bool)
            ends[first[1:][batch.column("last").to_numpy(zero_copy_only=False)] - 1] = True
            owner = np.repeat(np.arange(batch.num_rows), length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), flat.field("place"), *(pa.array(columns[c]) for c in ("a", "b", "up_a", "up_b")),
                 flat.field("size"), pa.array(ends)], ["id", "depth", "a", "b", "up_a", "up_b", "size", "ends"])
    return task


def _paths(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """Every conversation's nodes from depth 1 down."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    slim = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(order).alias("at"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("size"))
    placed = slim.withColumn("place", F.row_number().over(
        Window.partitionBy("id").orderBy(F.asc_nulls_first("at"), "a", "b")).cast("long"))
    blocks = placed.groupBy("id", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "a", "b", "size"))).alias("turns"),
        F.bit_xor(F.xxhash64("place", "a")).alias("mark_a"), F.bit_xor(F.xxhash64("place", "b")).alias("mark_b"))
    along = Window.partitionBy("id").orderBy("block")
    # A beginning that fills whole blocks is named by all their marks, where it ends and where the next block starts.
    marks = {f"next_{c}": F.bit_xor(f"mark_{c}").over(along.rowsBetween(Window.unboundedPreceding, 0)) for c in "ab"}
    return blocks.withColumns(marks | {"last": F.lead("block").over(along).isNull()}).select(
        "id", "turns", "last", *marks, *(F.expr(f"next_{c} ^ mark_{c}").alias(f"start_{c}") for c in "ab")
    ).mapInArrow(_named(BLOCK), _PATHS)


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined parts of each node, which come in order; no more than a batch is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, part in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "part"))):
            if (a, b) == node:
                digest.update(b"," + part.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(part.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
                conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one down.

    Turns are equal if role and text are.  They are ordered by ``order``, nulls
    first; turns that share a place follow each other in a fixed order.  Null roles
    and texts are empty, rows without a key are left out, and repeated rows are
    turns of their own.  ``conversations`` may list keys that have no turns; they
    end at the root.  Other columns play no part.  Without any conversation there
    is no row.

    Columns: ``conv_id`` (smallest key among the members, the conversations that
    begin so), ``depth`` (turns), ``parent_conv_id`` (null at the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes from here down),
    ``saved_tokens`` (characters that need not be stored twice from here down: all
    members but one share the node's last text) and ``ends_sha256`` (of the keys of
    members that end here, ascending, joined by commas).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    below = _paths(turns, key, order, role, text).checkpoint()
    known = below.where("depth = 1").select("id", F.lit(False).alias("empty"))
    if conversations is not None:
        listed = conversations.select(F.col(key).cast("long").alias("id"), F.lit(True).alias("empty")).where("id is not null")
        known = known.unionByName(listed).groupBy("id").agg(F.every("empty").alias("empty"))
    zero = F.lit(0).cast("long")
    paths = below.unionByName(known.select(
        "id", *(zero.alias(c) for c in ("depth", "a", "b")), *(F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")),
        zero.alias("size"), F.col("empty").alias("ends")))

    nodes = paths.groupBy("a", "b").agg(
        F.min("id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.any_value(c).alias(c) for c in ("depth", "up_a", "up_b", "size")))
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["a", "b"], "left").withColumns({
        "n_children": F.coalesce("n_children", zero), "leaf": F.when(F.col("n_children").isNull(), 1).otherwise(0),
        "saved": (F.col("n_convs") - 1) * F.col("size")}).checkpoint()

    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    chained = nodes.withColumns({"own_leaves": F.sum("leaf").over(upward), "own_saved": F.sum("saved").over(upward)})
    chains = nodes.groupBy(F.col("conv_id").alias("id")).agg(
        F.min("depth").alias("top"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    grafts = paths.select("id", "depth", "a", "b").join(chains, "id").where("depth < top").groupBy("a", "b").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("grafted"))

    parts = paths.where("ends").groupBy("a", "b", F.expr(f"id div {SPAN}").alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("part"))
    ends = (parts.repartition("a", "b").sortWithinPartitions("a", "b", "span").select("a", "b", "part")
            .mapInArrow(_hashed, "a long, b long, ends_sha256 string"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (chained.join(grafts, ["a", "b"], "left").join(ends, ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("own_leaves") + F.coalesce("leaves", zero)).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("grafted", zero)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
