"""Language profiles: held-out accuracy and agreement with vectors built in full."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from llm_tables import documents

from roadsight.llm.language import document_languages, learn_profiles, name_languages, triples


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 1000 and 250 < len(held) < 420
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    rows = documents(spark, [(1, "the cat and the dog", "en"), (2, "el gato y el perro", "es"), (3, None, "en"), (4, "12 !", "es"),
                             (5, "der hund", None), (None, "THE CAT", "en"), (6, "", None)])
    got = {r.id: (r.lang_pred, r.score > 0) for r in name_languages(rows, learn_profiles(rows)).collect()}
    assert got == {1: ("en", True), 2: ("es", True), 3: ("und", False), 4: ("und", False), 5: got[5], None: ("en", True),
                   6: ("und", False)}
    nothing = learn_profiles(rows.where("false"))
    assert {r.lang_pred for r in name_languages(rows, nothing).collect()} == {"und"}
    assert name_languages(rows.where("false"), nothing).count() == 0


def test_triples_stay_within_texts():
    text, triple, count, letters = triples(pa.array(["ab", None, "é a𝔞", "ab"]))
    assert letters.tolist() == [2, 0, 3, 2]
    assert text.tolist() == [0, 0, 2, 2, 2, 3, 3] and count.tolist() == [1] * 7
    assert triple[:2].tolist() == triple[-2:].tolist()


def test_emoji_are_no_letters():
    _, _, _, letters = triples(pa.array(["😀😀", "😀a", "𝔞😀"]))
    assert letters.tolist() == [0, 1, 1]
