"""Score texts for toxicity with a classifier learned from toxic and unlabelled examples.

Confirmed toxic texts are few and nobody has confirmed that other texts are
clean, so the classifier learns from toxic examples and unlabelled text alone.
The unlabelled risk holds a known share of toxic texts, the class prior; taking
their part off leaves the risk on clean text.  That difference may not fall below
zero, which is where such a model starts to memorise its examples (non-negative
positive-unlabelled learning, Kiryo et al., 2017).

Features are words and the beginnings of words, present or absent, so inflected
forms of an insult share evidence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.folds import held_out
from roadsight.llm.text import prefix_hashes, slices, split_words, word_hashes

#: Examples that the model is fitted on, at most.
TOXIC_ROWS, UNLABELLED_ROWS = 3000, 6000
FEATURES = 1024
BEGINNINGS = range(4, 9)
TOXIC_FROM = 0.7


class Model(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every text, with repeats: number of the text and hash."""
    words = split_words(column, lower=True, letters=True)
    text = words.text_of()
    word, begin = prefix_hashes(words, BEGINNINGS)
    return np.concatenate((text, text[word])), np.concatenate((word_hashes(words) ^ np.uint64(1), begin | np.uint64(1)))


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        text, value = features(batch.column("text"))
        own = [np.unique(value[text == number]).tobytes() for number in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.binary())], ["toxic", "features"])


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400) -> Model:
    """Fit a logistic model on sets of features; ``prior`` is the share of toxic texts among the unlabelled."""
    if not toxic or not unlabelled:
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    value, found = np.unique(np.concatenate(toxic), return_counts=True)
    value, found = value[found >= 3], found[found >= 3]
    other = np.concatenate(unlabelled)
    other = np.bincount(np.searchsorted(value, other[np.isin(other, value)]), minlength=len(value))
    share = found / len(toxic)
    clean = np.maximum(other / len(unlabelled) - prior * share, 0) / (1 - prior)
    # How surely a feature is commoner in toxic text than in clean text.
    surprise = found * np.log((share + 1e-3) / (clean + 1e-3)) * (share > clean)
    best = np.sort(np.argsort(-surprise)[:FEATURES])
    chosen = value[best]

    def table(rows: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.isin(chosen, row, assume_unique=True) for row in rows]).astype(np.float32)

    p, u = table(toxic), table(unlabelled)
    weights, bias = np.zeros(len(chosen), np.float32), np.float32(np.log(prior / (1 - prior)))
    speed, spread = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        zp, zu = p @ weights + bias, u @ weights + bias
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        gp, gu = prior * sp / len(sp), su / len(su)
        if negative >= 0:
            gp, gu = -prior * (1 - sp) / len(sp) - gp, gu
        else:
            gp, gu = gp, -gu
        slope = np.append(gp @ p + gu @ u + 1e-4 * weights, gp.sum() + gu.sum())
        speed, spread = 0.9 * speed + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        move = 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - np.float32(move[-1])
    return Model(chosen, weights.astype(np.float64), float(bias))


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``documents`` (doc_id, text) and the toxic ones among ``labels`` (doc_id, toxic).

    The class prior is the share of toxic rows among the labels.  Examples are
    drawn by a hash of their id, at most 3,000 toxic and 6,000 unlabelled ones.
    """
    labels = labels.where("toxic is not null and doc_id is not null")
    known = labels.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("toxic") == 1).cast("int")).alias("toxic")).first()
    prior = min(0.9, max(0.001, (known["toxic"] or 0) / max(1, known["n"])))
    chance = F.xxhash64("doc_id", F.lit(17))
    toxic = labels.where("toxic = 1").select("doc_id").orderBy(chance).limit(TOXIC_ROWS)
    others = documents.select("doc_id").where("doc_id is not null").orderBy(chance).limit(UNLABELLED_ROWS)
    chosen = toxic.select("doc_id", F.lit(True).alias("toxic")).unionByName(others.select("doc_id", F.lit(False).alias("toxic")))
    rows = (documents.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")
            .mapInArrow(_described, "toxic boolean, features binary").collect())
    sets = {kind: [np.frombuffer(r.features, np.uint64) for r in rows if r.toxic == kind] for kind in (True, False)}
    return fit(sets[True], sets[False], prior)


def _scored(model: Model):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << 20, bool)
        known[(model.features >> np.uint64(44)).astype(np.int64)] = True
        for batch in slices(batches, "text"):
            text, value = features(batch.column("text"))
            maybe = known[(value >> np.uint64(44)).astype(np.int64)]
            text, value = text[maybe], value[maybe]
            at = np.searchsorted(model.features, value)
            hit = at < len(model.features)
            hit[hit] = model.features[at[hit]] == value[hit]
            once = np.unique(text[hit] * len(model.features) + at[hit])
            size = max(1, len(model.features))
            total = np.bincount(once // size, model.weights[once % size] if len(once) else None, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-total - model.bias)))],
                                             ["id", "score"])
    return task


def score_toxicity(rows: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score) for every row; the score is the chance, 0 to 1, that the text is toxic.

    Null and empty texts have the score of a text without any evidence.  Repeated
    rows score alike; other columns are ignored.
    """
    return rows.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _scored(model), "id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned outside the held-out fold."""
    rows, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = learn(rows.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))
    return score_toxicity(rows, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
