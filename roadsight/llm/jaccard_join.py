"""Similarity join of texts on their word n-grams, by grouped prefixes.

Two sets that share nine tenths of their union also share a token among their
rarest: with all tokens in one order, the first tenth of each set, its prefix, is
enough to find every partner.  Rare tokens come first in that order, and those
of a single text find nobody, so most texts have no prefix left and drop out.

Texts with equal prefixes and set sizes have the same partners and form one group
(exact copies were made one text before).  Groups meet in the buckets of their
tokens; buckets with the same groups are kept once, and only then are groups
expanded to their members.  Sizes and signatures rule out most pairs, and the full sets
confirm every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.alike import equal_sets, groups_of_rows, one_bucket_per_set, slot_bytes, with_places
from roadsight.llm.minhash import shingles, signatures
from roadsight.llm.text import mix, settled, slices

#: One token in so many is counted over all texts; these come first in the order, by their number of texts.
COUNTED = 8


def prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    """Tokens of a set of ``n`` that any partner must share one of."""
    return n - (percent * n + 99) // 100 + 1


def _sets(size: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size and fingerprint of every set, its counted tokens, and further ones if its prefix needs more."""
    bound = np.uint64((1 << 64) // COUNTED)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, value = shingles(batch.column("text"), size)
            n = np.bincount(owner, minlength=batch.num_rows)
            counted = np.bincount(owner[value < bound], minlength=batch.num_rows)
            content = np.zeros((2, batch.num_rows), np.uint64)
            np.add.at(content[0], owner, mix(value))
            np.add.at(content[1], owner, mix(value ^ np.uint64(size)))
            sent = np.where(n > 0, np.maximum(counted, prefix_length(n, percent)), 0)
            # Shingles are sorted by text and hash, so those below the bound come first.
            place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            tokens = value[place < np.repeat(sent, n)] >> np.uint64(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), pa.array(content[0].view(np.int64)), pa.array(content[1].view(np.int64)),
                 batch.column("mark"), batch.column("place"), pa.array(counted), slot_bytes(signatures(owner, value, batch.num_rows)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sent))).astype(np.int32)), pa.array(tokens.view(np.int64)))],
                ["id", "n", "a", "b", "mark", "place", "counted", "slots", "tokens"])
    return task


def _prefixes(tokens: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The tokens of each set's prefix that other sets hold too: node, n, prefix.

    ``tokens`` lists (node, token), ``sizes`` each node's ``n`` and ``counted`` tokens.
    """
    holders = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    late = F.col("token") >= (1 << 63) // COUNTED
    shared = tokens.join(holders, "token").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct(late.alias("late"), F.when(late, 0).otherwise(F.col("texts")).alias("texts"), "token"))).alias("found"),
        F.count_if(~late).alias("early"))
    # Counted tokens of a single text fill the first places of the prefix.
    room = F.col("n") - F.floor((percent * F.col("n") + 99) / 100) + 1 - (F.col("counted") - F.col("early"))
    return shared.join(sizes, "node").where(room > 0).select(
        "node", "n", F.slice("found.token", F.lit(1), room.cast("int")).alias("prefix"))


def similar_groups(rows: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """The group of similar texts that each row belongs to: ``id``, ``n_shingles`` and ``component_id``.

    Two texts are linked if their sets of distinct ``size``-word shingles, A to Z in
    lower case, share at least ``percent`` percent of their union; groups are
    what links reach, named by their smallest id.  A text with fewer words is a
    single shingle.  Null and empty texts are linked with nothing and keep their own
    id.  Every row is judged by its own text: rows that share an id may be in
    different groups, and a row without an id is in the group of its text, whose name
    is null if no member has an id.  Other columns play no part.
    """
    texts = with_places(rows, key, text)
    sets = settled(texts.mapInArrow(
        _sets(size, percent), "id long, n long, a long, b long, mark long, place long, counted long, slots binary, tokens array<long>"))
    nodes = equal_sets(sets)
    one = sets.select("place", "tokens").join(nodes.select("node", "place"), "place")
    sizes = sets.select("place", "counted").join(nodes.select("node", "n", "place"), "place")
    prefixes = settled(_prefixes(one.select("node", F.explode("tokens").alias("token")), sizes, percent))
    grouped = settled(prefixes.groupBy("n", "prefix").agg(F.min("node").alias("id"), F.count(F.lit(1)).alias("texts")))
    members = prefixes.join(grouped, ["n", "prefix"]).select("id", "node")
    buckets = one_bucket_per_set(grouped.select("id", "texts", F.explode("prefix").alias("bucket")))
    expanded = settled(buckets.join(members, "id").select("bucket", F.col("node").alias("id")))
    return groups_of_rows(texts, sets, nodes, expanded, size, percent)


def joined_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of every document whose three-word shingles agree to nine tenths with those of others."""
    found = similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
