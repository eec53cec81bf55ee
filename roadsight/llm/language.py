"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vector of three neighbouring
letters binds theirs, permuted by position, with a product; a text's vector
bundles those of all its letter triples with a sum.  The bundle of all training
texts of a language is its prototype, and a text has the language whose
prototype is nearest by cosine.

Bundling is a sum, so the product of a text with a prototype is the sum of its
triples' products.  These are tabulated once per model, and texts are scored with
look-ups instead of building a long vector for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.folds import held_out
from roadsight.llm.text import slices, utf8

DIMENSIONS = 4096
#: a to z have symbols of their own, other letters share 37 by code point; the last symbol stands between words.
SYMBOLS = 64
GAP = SYMBOLS - 1
UNKNOWN = "und"


class Profiles(NamedTuple):
    languages: list[str]
    #: Product of each letter triple's vector with each unit prototype.
    products: np.ndarray


def _symbols() -> np.ndarray:
    table = np.full(0x10000, GAP, np.int32)
    for code in range(0x10000):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            table[code] = low - 97 if 97 <= low <= 122 else 26 + low % 37
    return table


_SYMBOL = _symbols()


def triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letter triples of every text: number of the text, triple, count; and each text's number of letters."""
    data, at = utf8(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[at]
    symbol = _SYMBOL[np.minimum(codes, 0xFFFF)]
    beyond = np.flatnonzero(codes > 0xFFFF)
    if len(beyond):
        rare, place = np.unique(codes[beyond], return_inverse=True)
        symbol[beyond] = np.array([26 + code % 37 if chr(code).isalpha() else GAP for code in rare.tolist()])[place]
    symbol = symbol.astype(np.uint64)
    text = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(starts))
    letters = np.bincount(text[symbol != GAP].astype(np.int64), minlength=len(column))
    left = np.concatenate(([GAP], symbol[:-1])).astype(np.uint64)
    right = np.concatenate((symbol[1:], [GAP])).astype(np.uint64)
    edge = starts[:-1][np.diff(starts) > 0]
    left[edge] = GAP
    right[edge[1:] - 1] = GAP
    solid = symbol != GAP
    key = np.sort((((text * SYMBOLS + left) * SYMBOLS + symbol) * SYMBOLS + right)[solid])
    begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(begins, len(key)))
    key = key[begins].astype(np.int64)
    return key // SYMBOLS**3, key % SYMBOLS**3, count, letters


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text"):
        text, triple, count, _ = triples(batch.column("text"))
        languages = np.array(batch.column("lang").to_pylist(), object)
        for language in set(languages):
            own = (languages == language)[text]
            totals[language] = totals.get(language, 0) + np.bincount(triple[own], count[own], minlength=SYMBOLS**3)
    for language, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at),
                                          pa.array(total[at].astype(np.int64))], ["lang", "triple", "n"])


def learn_profiles(rows: DataFrame, seed: int = 1) -> Profiles:
    """Prototypes from all rows with ``text`` and a non-null ``lang``.

    The driver receives one count for each language and letter triple that
    occurs, at most 64 x 64 x 64 a language, however many rows there are.
    """
    counts = (rows.where("lang is not null").select("lang", "text")
              .mapInArrow(_counted, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))
              .toPandas())
    languages = sorted(counts["lang"].unique())
    used = np.unique(counts["triple"].to_numpy(np.int64))
    letter = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(letter, 2, axis=1), np.roll(letter, 1, axis=1)

    def vectors(triple: np.ndarray) -> np.ndarray:
        return first[triple // SYMBOLS**2] * second[triple // SYMBOLS % SYMBOLS] * letter[triple % SYMBOLS]

    prototypes = np.zeros((len(languages), DIMENSIONS), np.float32)
    for number, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        share = (own["n"] / own["n"].sum()).to_numpy(np.float32)
        triple = own["triple"].to_numpy(np.int64)
        for at in range(0, len(triple), 4096):
            prototypes[number] += share[at:at + 4096] @ vectors(triple[at:at + 4096])
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
    products = np.zeros((SYMBOLS**3, len(languages)), np.float32)
    for at in range(0, len(used), 4096):
        products[used[at:at + 4096]] = vectors(used[at:at + 4096]) @ prototypes.T
    return Profiles(languages, products)


def _named(profiles: Profiles):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*profiles.languages, UNKNOWN], object)
        for batch in slices(batches, "text"):
            text, triple, count, letters = triples(batch.column("text"))
            size = batch.num_rows
            near = np.stack([np.bincount(text, count * profiles.products[triple, k], minlength=size)
                             for k in range(len(profiles.languages))] or [np.zeros(size)], axis=1)
            # Vectors of different triples are orthogonal but for noise, which gives the bundle's length.
            norm = np.sqrt(DIMENSIONS * np.bincount(text, count.astype(float) ** 2, minlength=size))
            cosine = np.clip(near / np.maximum(norm, 1)[:, None], 0, 1)
            best = np.where((letters > 0) & (len(profiles.languages) > 0), near.argmax(axis=1), len(profiles.languages))
            score = np.where(letters > 0, cosine.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["id", "lang_pred", "score"])
    return task


def name_languages(rows: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row; ``score`` is the cosine with the nearest prototype, 0 to 1.

    A null text or one without letters has the language ``und`` and score 0, as
    every text has if no language was learned.  Equal cosines go to the language
    that sorts first.  Repeated rows are judged alike, other columns are ignored.
    """
    return rows.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _named(profiles), "id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = name_languages(rows, learn_profiles(rows.where(~held_out("doc_id"))))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score")
