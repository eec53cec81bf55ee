"""Accident reports: counts by time, type, severity and road user.

Each report is one grouped aggregation over the integrated accidents.  Spark
aggregates partially before the shuffle, so even a report with a handful of
keys (years, hours) moves only one partial row per key and task.  NULL keys
form their own group and empty groups are absent, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.functions.time import chart_weekday_rank, month_start
from roadsight.plans import integrate


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


#: Bars of the animated weekday chart, in the order it shows them.
CHART_WEEKDAYS = ["Saturday", "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]


# ---------------------------------------------------------------- frame level

def by_year(accidents: DataFrame) -> DataFrame:
    """Accidents per year, ascending year."""
    return _count(accidents, "year").orderBy(F.asc_nulls_last("year"))


def by_weekday(accidents: DataFrame) -> DataFrame:
    """Accidents per weekday text, ascending count."""
    return _count(accidents, "weekday").orderBy("count", F.asc_nulls_last("weekday"))


def by_hour(accidents: DataFrame) -> DataFrame:
    """Accidents per hour of day, ascending count."""
    return _count(accidents, "hour").orderBy("count", F.asc_nulls_last("hour"))


def weekday_frames(accidents: DataFrame) -> DataFrame:
    """Accidents per weekday for each year with accidents; all seven weekdays, then any other text."""
    order = F.coalesce(*[F.when(F.col("weekday") == d, i) for i, d in enumerate(CHART_WEEKDAYS, 1)], F.lit(8))
    counted = accidents.groupBy("year", "weekday").agg(F.count(F.lit(1)).alias("accidents"))
    bars = counted.select("year").distinct().select(
        "year", F.explode(F.array(*map(F.lit, CHART_WEEKDAYS))).alias("weekday"), F.lit(0).cast("long").alias("accidents"))
    return (counted.unionByName(bars).groupBy("year", "weekday").agg(F.sum("accidents").alias("accidents"))
            .select("year", "weekday", order.alias("weekday_order"), "accidents")
            .orderBy(F.asc_nulls_last("year"), "weekday_order", "weekday"))


def by_year_weekday(accidents: DataFrame) -> DataFrame:
    """Accidents per year and weekday with the chart rank of the weekday."""
    return (_count(accidents, "year", "weekday")
            .select("year", "weekday", chart_weekday_rank(F.col("weekday")).alias("weekday_rank"), "count")
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("weekday_rank"),
                     F.asc_nulls_last("weekday")))


def by_type(accidents: DataFrame) -> DataFrame:
    """Accidents per year and English type name."""
    return _count(accidents, "year", "type_name")


def severity_per_year(labeled: DataFrame) -> DataFrame:
    """Accidents per year and severity code, with the code's label."""
    return _count(labeled, "year", "severity_code", "severity")


def _monthly(df: DataFrame, *extra: str) -> DataFrame:
    return (_count(df, "year", "month", *extra)
            .select("year", "month", month_start(F.col("year"), F.col("month")).alias("month_start"),
                    *extra, "count"))


def by_month(accidents: DataFrame) -> DataFrame:
    """Accidents per year and month, in time order."""
    return _monthly(accidents).orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def flagged_by_month(accidents: DataFrame, flag: str) -> DataFrame:
    """Monthly series of accidents whose ``flag`` column is true, in time order."""
    return _monthly(accidents.where(F.col(flag))).orderBy(
        F.asc_nulls_last("month_start"), F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def severity_per_month(labeled: DataFrame) -> DataFrame:
    """Monthly accidents per severity label, in time order."""
    return _monthly(labeled, "severity").orderBy(
        F.asc_nulls_last("month_start"), F.asc_nulls_last("year"), F.asc_nulls_last("month"),
        F.asc_nulls_last("severity"))


def involvement_per_month(accidents: DataFrame) -> DataFrame:
    """Monthly accidents per combination of the three road-user flags."""
    return (_count(accidents, "year", "month", "pedestrian", "bicycle", "motorcycle")
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"),
                     "pedestrian", "bicycle", "motorcycle"))


def by_weekday_hour(accidents: DataFrame) -> DataFrame:
    """Accidents per weekday and hour, with pedestrian and bicycle involvement."""
    return accidents.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("pedestrian")).alias("pedestrian"),
        F.count_if(F.col("bicycle")).alias("bicycle"))


# ---------------------------------------------------------------- jobs

def accidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per year, ascending year."""
    return by_year(integrate.accidents(spark, data_dir))


def accidents_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per weekday as given, ascending count."""
    return by_weekday(integrate.accidents(spark, data_dir))


def accidents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per hour of day, ascending count."""
    return by_hour(integrate.accidents(spark, data_dir))


def weekday_year_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per weekday for each year's frame of the animated chart, empty bars kept."""
    return weekday_frames(integrate.accidents(spark, data_dir))


def accidents_by_year_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per year and weekday for a weekday-by-year chart."""
    return by_year_weekday(integrate.accidents(spark, data_dir))


def accidents_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per year and accident type."""
    return by_type(integrate.accidents(spark, data_dir))


def severity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per year and severity code with its English label."""
    return severity_per_year(integrate.accidents_labeled_rows(spark, data_dir))


def accidents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per year and month."""
    return by_month(integrate.accidents(spark, data_dir))


def pedestrian_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series of accidents involving pedestrians."""
    return flagged_by_month(integrate.accidents(spark, data_dir), "pedestrian")


def bicycle_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series of accidents involving bicycles."""
    return flagged_by_month(integrate.accidents(spark, data_dir), "bicycle")


def severity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accident counts per severity label."""
    return severity_per_month(integrate.accidents_labeled_rows(spark, data_dir))


def involvement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accident counts per combination of road-user flags."""
    return involvement_per_month(integrate.accidents(spark, data_dir))


def accidents_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per weekday and hour: the weekly rhythm."""
    return by_weekday_hour(integrate.accidents(spark, data_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

_ACC = f"({integrate.ACCIDENTS_SQL})"
_LAB = f"({integrate.ACCIDENTS_LABELED_SQL})"

ACCIDENTS_BY_YEAR_SQL = f"SELECT year, count(*) AS count FROM {_ACC} GROUP BY year ORDER BY year"

ACCIDENTS_BY_WEEKDAY_SQL = f"SELECT weekday, count(*) AS count FROM {_ACC} GROUP BY weekday ORDER BY count"

ACCIDENTS_BY_HOUR_SQL = f"SELECT hour, count(*) AS count FROM {_ACC} GROUP BY hour ORDER BY count"

ACCIDENTS_BY_YEAR_WEEKDAY_SQL = f"""
SELECT year, weekday,
       CAST(CASE weekday WHEN 'Saturday' THEN 1 WHEN 'Sunday' THEN 2 WHEN 'Monday' THEN 3
            WHEN 'Tuesday' THEN 4 WHEN 'Wednesday' THEN 5 WHEN 'Thursday' THEN 6
            WHEN 'Friday' THEN 7 END AS INTEGER) AS weekday_rank,
       count(*) AS count
FROM {_ACC} GROUP BY year, weekday ORDER BY year, weekday_rank
"""

ACCIDENTS_BY_TYPE_SQL = f"SELECT year, type_name, count(*) AS count FROM {_ACC} GROUP BY year, type_name"

SEVERITY_BY_YEAR_SQL = f"""
SELECT year, severity_code, severity, count(*) AS count FROM {_LAB} GROUP BY year, severity_code, severity
"""

ACCIDENTS_BY_MONTH_SQL = f"""
SELECT year, month, make_date(year, month, 1) AS month_start, count(*) AS count
FROM {_ACC} GROUP BY year, month ORDER BY year, month
"""

PEDESTRIAN_BY_MONTH_SQL = f"""
SELECT year, month, make_date(year, month, 1) AS month_start, count(*) AS count
FROM {_ACC} WHERE pedestrian GROUP BY year, month ORDER BY month_start
"""

BICYCLE_BY_MONTH_SQL = f"""
SELECT year, month, make_date(year, month, 1) AS month_start, count(*) AS count
FROM {_ACC} WHERE bicycle GROUP BY year, month ORDER BY month_start
"""

SEVERITY_BY_MONTH_SQL = f"""
SELECT year, month, make_date(year, month, 1) AS month_start, severity, count(*) AS count
FROM {_LAB} GROUP BY year, month, severity ORDER BY month_start
"""

INVOLVEMENT_BY_MONTH_SQL = f"""
SELECT year, month, pedestrian, bicycle, motorcycle, count(*) AS count
FROM {_ACC} GROUP BY year, month, pedestrian, bicycle, motorcycle ORDER BY year, month
"""

ACCIDENTS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT weekday, hour, count(*) AS count, count(*) FILTER (WHERE pedestrian) AS pedestrian,
       count(*) FILTER (WHERE bicycle) AS bicycle
FROM {_ACC} GROUP BY weekday, hour
"""
