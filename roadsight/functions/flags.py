"""Strict parsing of boolean flags spelled as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings accepted for a flag, compared after lower-casing (never trimmed).
TRUE_SPELLINGS = ["true", "1", "yes"]
FALSE_SPELLINGS = ["false", "0", "no"]


def strict_boolean(text: Column, name: str = "flag") -> Column:
    """Parse ``true/1/yes`` and ``false/0/no`` in any case; fail on anything else.

    The text is lower-cased but not trimmed.  Any other text, or NULL, raises an
    error at run time so a bad feature stops the job instead of being guessed.
    """
    lowered = F.lower(text)
    return (
        F.when(lowered.isin(*TRUE_SPELLINGS), F.lit(True))
        .when(lowered.isin(*FALSE_SPELLINGS), F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit(f"unreadable {name}: "),
                                          F.coalesce(text, F.lit("NULL")))).cast("boolean"))
    )


def flag_is_true(text: Column) -> Column:
    """True when the flag text lower-cased is ``true``, ``1`` or ``yes``; never fails."""
    return F.coalesce(F.lower(text).isin(*TRUE_SPELLINGS), F.lit(False))
