"""Find training documents that contain benchmark items: BM25 over an inverted index with block-max WAND.

The test items are the indexed side and every passage of every document is a
query.  An item's BM25 score for a passage is divided by its score for its own
text, so a score is the share of the item's weight that the passage holds, and
one threshold suits items of any length.

Postings are kept per block of items with the highest impact of each term in the
block.  The sum of these maxima bounds the score of all items in the block; it is
computed for all passages of a slice at once, and only blocks that may reach the
threshold are opened.  There, an item's terms are read from the heaviest down and
reading stops when the rest cannot lift it to the threshold.  Whatever is retrieved
is then verified on word runs: both the question and the answer must be there.

Term statistics are counted over all items before any index is built, so scores do not
depend on how many items one index holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.text import gram_hashes, settled, slices, split_words, word_hashes

#: Passages have two halves of this many words, each half shared with a neighbour.
HALF = 64
BLOCK = 8
#: Bytes of item text in the index of one pass over the documents; more take more passes.
PASS_BYTES = 2 << 20
#: Share of an item's BM25 weight that a passage must hold to retrieve it.
THRESHOLD = 0.5
#: Share of the word runs of question and answer that a document must hold.
OVERLAP = 0.6
RUN = 3
#: Items of fewer words are too short to be judged by runs: all their words must occur in a row.
LEAST_WORDS = 8
K1, B = 1.2, 0.75
LEAKS = "id long, item long, score double, question double, answer double"


class Index(NamedTuple):
    """Inverted index: ``terms`` is sorted, and term ``t`` has block postings ``first[t]`` to ``first[t + 1]``."""

    terms: np.ndarray
    first: np.ndarray
    block: np.ndarray
    highest: np.ndarray
    #: Per block, what terms found in most blocks can add at most; they have no postings.
    common: np.ndarray
    #: Per part of an item: its terms and impacts from the heaviest down, and the item it belongs to.
    parts: list[tuple[np.ndarray, np.ndarray, int]]
    #: Per item: key, length of its word runs, those of the question and those of the answer.
    items: list[tuple[int, int, np.ndarray, np.ndarray]]


class Statistics(NamedTuple):
    """What BM25 needs to know of all items: ``found[t]`` parts hold the term ``terms[t]``, which is sorted."""

    parts: int
    words: int
    terms: np.ndarray
    found: np.ndarray


def _parts(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Terms of an item and how often each occurs, for every part of at most HALF words."""
    return [np.unique(part, return_counts=True) for part in np.array_split(hashes, -(-len(hashes) // HALF))]


def _part_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of an item and each of its terms; ``part`` is 1 in the first row of a part."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), lower=True)
        hashes = word_hashes(words)
        for item, a, b in zip(batch.column("item").to_pylist(), words.first, words.first[1:]):
            for terms, count in _parts(hashes[a:b]) if a < b else []:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(terms), item)), pa.array(terms.view(np.int64)), pa.array(count.astype(np.int64)),
                     pa.array((np.arange(len(terms)) == 0).astype(np.int64))], ["item", "term", "words", "part"])


def build_index(items: list[tuple[int, str]], known: Statistics) -> Index:
    """Index test items that have words; parts of at most HALF words stand for longer ones.

    The answer of an item is the last quarter of its words, five at least, the question all before.
    """
    words = split_words(pa.array([text for _, text in items], pa.string()), lower=True)
    hashes = word_hashes(words)
    kept, parts = [], []
    for (key, _), a, b in zip(items, words.first.tolist(), words.first[1:].tolist()):
        if b - a < LEAST_WORDS:
            whole = gram_hashes(hashes[a:b], b - a)
            kept.append((key, b - a, whole, whole))
        else:
            answer = b - max(RUN + 2, (b - a) // 4)
            kept.append((key, RUN, *(np.unique(gram_hashes(part, RUN)) for part in (hashes[a:answer], hashes[answer:b]))))
        parts += [(*part, len(kept) - 1) for part in _parts(hashes[a:b])]
    terms = np.unique(np.concatenate([p[0] for p in parts]))
    found = known.found[np.searchsorted(known.terms, terms)]
    idf = np.log1p((known.parts - found + 0.5) / (found + 0.5))
    mean = known.words / known.parts
    scored, postings = [], []
    for number, (own, count, item) in enumerate(parts):
        at = np.searchsorted(terms, own)
        impact = idf[at] * count * (K1 + 1) / (count + K1 * (1 - B + B * count.sum() / mean))
        impact /= impact.sum()
        order = np.argsort(-impact)
        scored.append((own[order], impact[order], item))
        postings.append(np.stack((at, np.full(len(at), number // BLOCK), impact)))
    term, block, impact = np.concatenate(postings, axis=1)
    blocks = int(block.max()) + 1
    key, inverse = np.unique(term * blocks + block, return_inverse=True)
    highest = np.zeros(len(key))
    np.maximum.at(highest, inverse, impact)
    term, block = (key // blocks).astype(np.int64), (key % blocks).astype(np.int64)
    often = (np.bincount(term) > max(4, blocks // 4))
    common = np.zeros(blocks)
    for number, (own, weight, _) in enumerate(scored):
        share = weight[often[np.searchsorted(terms, own)]].sum()
        common[number // BLOCK] = max(common[number // BLOCK], share)
    rare = ~often[term]
    first = np.concatenate(([0], np.cumsum(np.bincount(term[rare], minlength=len(terms)))))
    return Index(terms, first, block[rare], highest[rare], common, scored, kept)


def _open_blocks(index: Index, hashes: np.ndarray, half: np.ndarray, halves: int) -> tuple[np.ndarray, np.ndarray]:
    """(half, block) pairs whose bound reaches the threshold for the passage that begins with the half."""
    known = np.zeros(1 << 16, bool)
    known[(index.terms >> np.uint64(48)).astype(np.int64)] = True
    at = np.flatnonzero(known[(hashes >> np.uint64(48)).astype(np.int64)])
    term = np.minimum(np.searchsorted(index.terms, hashes[at]), len(index.terms) - 1)
    hit = index.terms[term] == hashes[at]
    # A term counts once in each half.
    seen = np.unique(half[at[hit]] * len(index.terms) + term[hit])
    where, term = seen // len(index.terms), seen % len(index.terms)
    size = index.first[term + 1] - index.first[term]
    posting = np.repeat(index.first[term] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    blocks = len(index.common)
    bound = np.bincount(np.repeat(where, size) * blocks + index.block[posting], index.highest[posting],
                        minlength=(halves + 1) * blocks).reshape(-1, blocks)
    return np.nonzero(bound[:-1] + bound[1:] + index.common >= THRESHOLD)


def _holds(passage: set[int], terms: list[int], impacts: list[float]) -> float:
    """Score of an item's part for a passage, or 0 once it cannot reach the threshold."""
    score, rest = 0.0, 1.0 + 1e-9
    for term, impact in zip(terms, impacts):
        rest -= impact
        if term in passage:
            score += impact
        elif score + rest < THRESHOLD:
            return 0.0
    return score


def _search(index: Index):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(terms.tolist(), impacts.tolist(), item) for terms, impacts, item in index.parts]
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            hashes = word_hashes(words)
            if not len(hashes):
                continue
            text = words.text_of()
            count = -(-np.diff(words.first) // HALF)
            begins = np.cumsum(count) - count
            half = begins[text] + (np.arange(len(text)) - words.first[text]) // HALF
            owner = np.repeat(np.arange(len(count)), count)
            found: dict[tuple[int, int], float] = {}
            passage, last = set(), -1
            for at, block in zip(*map(np.ndarray.tolist, _open_blocks(index, hashes, half, len(owner)))):
                doc = int(owner[at])
                if at != last:
                    begin = int(words.first[doc] + (at - begins[doc]) * HALF)
                    passage, last = set(hashes[begin:min(begin + 2 * HALF, int(words.first[doc + 1]))].tolist()), at
                for terms, impacts, item in parts[block * BLOCK:(block + 1) * BLOCK]:
                    score = _holds(passage, terms, impacts)
                    if score >= THRESHOLD:
                        found[doc, item] = max(score, found.get((doc, item), 0.0))
            runs: dict[int, np.ndarray] = {}
            leaks, last = [], -1
            for (doc, item), score in found.items():
                if doc != last:
                    runs, last = {}, doc
                key, length, question, answer = index.items[item]
                if length not in runs:
                    runs[length] = gram_hashes(hashes[words.first[doc]:words.first[doc + 1]], length)
                shares = [float(np.isin(part, runs[length]).mean()) for part in (question, answer)]
                if min(shares) >= OVERLAP:
                    leaks.append((doc, key, score, *shares))
            columns = list(zip(*leaks)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                 *(pa.array(c, pa.float64()) for c in columns[2:])], ["id", "item", "score", "question", "answer"])
    return task


def find_leaks(rows: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, item_id, score, question, answer) for every test item that a row's text contains.

    ``score`` is the share of the item's BM25 weight in the best passage,
    ``question`` and ``answer`` the shares of their three-word runs in the text.
    Items of fewer than 8 words count where all their words occur in a row.
    Null and empty texts contain nothing, and null and empty items are nowhere.
    Repeated rows or items give repeated pairs, and a null id stays null.  Other
    columns play no part.  Equal items are searched once; each further 2 MB of
    different items cost another pass over the rows.
    """
    texts = rows.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    named = items.select(F.col(item_key).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("text")).select(
        "item_id", "text", F.xxhash64("text").alias("item"))
    different = settled(named.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("item", "text").dropDuplicates(["item"]))
    terms = settled(different.mapInArrow(_part_terms, "item long, term long, words long, part long"))
    found_in = settled(terms.groupBy("term").agg(F.count(F.lit(1)).alias("found")))
    parts, words = terms.agg(F.sum("part"), F.sum("words")).first()
    passes = -(-(different.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES)
    leaks = rows.sparkSession.createDataFrame([], LEAKS)
    for number in range(passes):
        mine = F.pmod(F.xxhash64("item"), F.lit(passes)) == number
        share = [tuple(r) for r in different.where(mine).toLocalIterator()]
        if share:
            own = terms.where(mine).select("term").distinct().join(found_in, "term").toPandas()
            term = own["term"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(term)
            known = Statistics(parts, words, term[order], own["found"].to_numpy(np.int64)[order])
            leaks = leaks.unionByName(texts.mapInArrow(_search(build_index(share, known)), LEAKS))
    return leaks.join(named.select("item", "item_id"), "item").select("id", "item_id", "score", "question", "answer")


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row for each document and item."""
    found = find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.withColumnRenamed("id", "doc_id")
