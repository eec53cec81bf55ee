"""The fixed split of labelled documents into training rows and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(key: str | Column) -> Column:
    """True for the third of all keys that no model may learn from; false for null keys."""
    return F.coalesce(F.crc32((F.col(key) if isinstance(key, str) else key).cast("string")) % 3 == 1, F.lit(False))
