"""Small tables for the tests of the text operators."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, pairs):
    """A documents table from (doc_id, text) or (doc_id, text, lang) rows."""
    return spark.createDataFrame([(*row, *[None] * (5 - len(row))) for row in pairs], DOCUMENTS)
