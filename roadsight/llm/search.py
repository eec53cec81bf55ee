"""Ranked lexical search: the best documents for each item of a query set.

Every task reads its own documents once and keeps, for each item, the best
documents so far.  Within a slice of documents, bitmaps say which of an item's
terms each document holds, and documents with equal bitmaps form one group.  The
score of a whole group is bounded by its terms' highest values in the slice, so
groups are scored by descending bound until none can reach the best found.  Only
the best of each task are shuffled and ranked together.

Items are searched in blocks of bounded size, so what a task holds does not grow
with their number.  Document frequencies and lengths are counted over all
documents first and are the same for every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.llm.text import slices, split_words, word_hashes

#: Items are searched together up to this many bytes of text; a longer one is a block of its own.
BLOCK_BYTES = 256 << 10
#: Counts that a slice of documents may need: one per term of the block and document.
CELLS = 4_000_000

#: How much a document's length, against the mean, weakens its terms, in percent.
LENGTH_PERCENT = 75


class Query(NamedTuple):
    """The items of a block: their numbers, and each one's places in ``terms`` with the repeats of each term."""

    terms: np.ndarray
    numbers: list[int]
    places: list[np.ndarray]
    repeats: list[np.ndarray]


class Corpus(NamedTuple):
    """Documents with terms, their total length, and the weight of each term of a block."""

    documents: int
    length: int
    weights: np.ndarray


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text number of every term, and the terms of each text."""
    words = split_words(column, lower=True, terms=True)
    return word_hashes(words), words.text_of(), np.diff(words.first)


def build_query(items: list[tuple[int, str]]) -> Query:
    """Index the terms of numbered texts."""
    value, owner, _ = _terms(pa.array([text for _, text in items], pa.string()))
    terms, place = np.unique(value, return_inverse=True)
    found = [np.unique(place[owner == number], return_counts=True) for number in range(len(items))]
    return Query(terms, [number for number, _ in items], [p for p, _ in found], [r for _, r in found])


def _matches(terms: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place in ``terms`` and text number of every term that is listed there, and the terms of each text."""
    value, owner, length = _terms(column)
    place = np.minimum(np.searchsorted(terms, value), len(terms) - 1)
    listed = terms[place] == value
    return place[listed], owner[listed], length


def _counted(terms: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The documents that hold each term; documents and terms in all come under the places -2 and -1."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in slices(batches, "text"):
            place, owner, length = _matches(terms, batch.column("text"))
            holders += np.bincount(np.unique(place * batch.num_rows + owner) // batch.num_rows, minlength=len(terms))
            documents += int((length > 0).sum())
            total += int(length.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(terms))),
                                          pa.array(np.concatenate(([documents, total], holders)))], ["place", "n"])
    return task


def _corpus(texts: DataFrame, terms: np.ndarray) -> Corpus:
    found = texts.mapInArrow(_counted(terms), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    counts = dict(map(tuple, found))
    documents = counts.get(-2, 0)
    return Corpus(documents, counts.get(-1, 0), np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(terms))], np.int64))


def _saturated(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight: it grows with its occurrences, and less in long documents."""
    return 1_000_000_000 * times // np.maximum(1000 * times + 8 * length, 1)


def _masks(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of a boolean matrix, and which of them each column is."""
    packed = np.ascontiguousarray(np.packbits(present, axis=0).T)
    _, first, group = np.unique(packed.view(f"V{packed.shape[1]}").ravel(), return_index=True, return_inverse=True)
    return present[:, first], group


def best_in_slice(times: np.ndarray, length: np.ndarray, value: np.ndarray, usable: np.ndarray,
                  floor: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``times`` that may be among the best, with their scores.

    ``times`` counts each term (row) in each document (column), ``value`` is a
    term's weight.  All documents that score above zero, at least ``floor`` and as
    high as the ``best``-th of the slice are among those returned.
    """
    masks, group = _masks(times > 0)
    highest = value * _saturated(times.max(axis=1).astype(np.int64), length.min())
    bound = highest @ masks
    order = np.argsort(-bound, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    column = np.argsort(rank[group], kind="stable")
    column = column[usable[column]]
    reach = bound[group[column]]
    found, scores, begin, size = [], [], 0, 2 * best
    while begin < len(column) and reach[begin] >= max(floor, 1):
        part = column[begin:begin + size]
        part = part[reach[begin:begin + size] >= max(floor, 1)]
        score = value @ _saturated(times[:, part].astype(np.int64), length[part])
        found.append(part[score > 0])
        scores.append(score[score > 0])
        begin, size = begin + size, size * 2
        seen = np.concatenate(scores)
        if len(seen) >= best:
            floor = max(floor, int(np.partition(seen, -best)[-best]))
    return (np.concatenate(found), np.concatenate(scores)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _searched(query: Query, corpus: Corpus, best: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    most = max(1, CELLS // len(query.terms))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        top = [(none, none)] * len(query.numbers)
        for batch in (piece.slice(at, most) for piece in slices(batches, "text", 8 << 20) for at in range(0, piece.num_rows, most)):
            place, owner, length = _matches(query.terms, batch.column("text"))
            times = np.bincount(place * batch.num_rows + owner, minlength=len(query.terms) * batch.num_rows).astype(
                np.int32).reshape(-1, batch.num_rows)
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * corpus.documents // max(corpus.length, 1)
            usable = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            keys = batch.column("id").fill_null(0).to_numpy()
            for number, (places, repeats) in enumerate(zip(query.places, query.repeats)):
                if not len(places):
                    continue
                scores, ids = top[number]
                column, score = best_in_slice(times[places], length, repeats * corpus.weights[places], usable,
                                              int(scores[-1]) if len(scores) == best else 1, best)
                if len(column):
                    scores, ids = np.concatenate((scores, score)), np.concatenate((ids, keys[column]))
                    first = np.lexsort((ids, -scores))[:best]
                    top[number] = scores[first], ids[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(query.numbers, np.int64), [len(s) for s, _ in top])),
             pa.array(np.concatenate([i for _, i in top])), pa.array(np.concatenate([s for s, _ in top]))],
            ["number", "id", "score"])
    return task


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, int | None, str]]]:
    """Numbered distinct items in blocks of bounded size; the driver holds one block at a time."""
    block, size = [], 0
    for number, row in enumerate(items.distinct().toLocalIterator()):
        if block and size + len(row.text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((number, row.id, row.text))
        size += len(row.text)
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", best: int = 10) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``id`` and ``score``.

    Terms are runs of digits, letters and characters beyond ASCII, with A to Z in
    lower case.  A document's score adds up, over the item's terms with repeats, the
    term's rarity times a value that rises with its occurrences and falls with the
    document's length (BM25 in whole numbers).  Documents without any of the
    terms, or whose terms are so common that they weigh nothing, are not listed.
    Equal scores rank by ascending id.

    Null and empty texts have no terms.  A document without an id counts in all
    statistics but is not listed; repeated rows of a document are listed each.  Equal
    rows of items count once, and texts that share an item's id are ranked each by
    themselves.  Other columns of both tables play no part.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    asked = items.select(F.col(item_key).cast("long").alias("id"), F.coalesce(F.col(item_text).cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = [spark.createDataFrame([], "item_id long, rank int, id long, score long")]
    for block in _blocks(asked):
        query = build_query([(number, words) for number, _, words in block])
        if not len(query.terms):
            continue
        names = spark.createDataFrame([(number, name) for number, name, _ in block], "number long, item_id long")
        ranked.append(texts.mapInArrow(_searched(query, _corpus(texts, query.terms), best), "number long, id long, score long")
                      .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
                      .join(names, "number").select("item_id", "rank", "id", "score"))
    return reduce(DataFrame.unionByName, ranked[1:] or ranked)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most."""
    found = rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
