"""Accident points as WKT text and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight.plans import integrate
from roadsight.sources.exports import points_as_wkt


def accident_points_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located accident as WKT, with the coordinates parsed back from it."""
    return points_as_wkt(integrate.accidents(spark, data_dir))
