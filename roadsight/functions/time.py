"""Time parsing on plain clock text.

Counter times are local wall-clock text without a zone.  They are split as
text, never shifted through a time zone, so a quarter hour that a daylight
saving change skips keeps its date and hour in any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadsight.schemas import WEEKDAYS


def text_date(ts_text: Column) -> Column:
    """Date of ``yyyy-MM-ddTHH:mm[:ss]`` text: its first ten characters."""
    return F.to_date(F.substring(ts_text, 1, 10), "yyyy-MM-dd")


def text_hour(ts_text: Column) -> Column:
    """Hour of ``yyyy-MM-ddTHH:mm[:ss]`` text: the two digits after ``T``."""
    return F.substring(ts_text, 12, 2).cast("int")


def text_timestamp(ts_text: Column) -> Column:
    """Local timestamp without zone of ``yyyy-MM-ddTHH:mm[:ss]`` text."""
    return F.to_timestamp_ntz(ts_text, F.lit("yyyy-MM-dd'T'HH:mm[:ss]"))


def weekday_name(date: Column) -> Column:
    """Full English weekday name of a date, ``Monday`` to ``Sunday``."""
    return F.date_format(date, "EEEE")


def month_start(year: Column, month: Column) -> Column:
    """First day of the month of ``year`` and ``month``."""
    return F.make_date(year, month, F.lit(1))


# Order of the weekday-by-year chart: weekdays from Saturday to Friday.
CHART_WEEKDAY_ORDER = ["Saturday", "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]


def chart_weekday_rank(weekday: Column) -> Column:
    """Rank 1-7 of a weekday in chart order (Saturday first); NULL for other text."""
    rank = F.array_position(F.array(*[F.lit(d) for d in CHART_WEEKDAY_ORDER]), weekday).cast("int")
    return F.when(rank > 0, rank)


def is_weekday_name(weekday: Column) -> Column:
    """True when the text is one of the seven English weekday names, exact case."""
    return weekday.isin(*WEEKDAYS)
