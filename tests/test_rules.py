"""Rules of the stored tables, fed with rows that break them, and CSV exports of unusual text."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from roadsight.functions.flags import strict_boolean

ROWS = "id long, hour int, weekday string"


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("flag", [" true", "t", "", "2", None])
def test_unreadable_flags_stop_the_job(spark, flag):
    rows = spark.createDataFrame([("YES",), (flag,)], "flag string")
    with pytest.raises(PySparkException, match="unreadable flag"):
        rows.select(strict_boolean(F.col("flag"))).collect()
