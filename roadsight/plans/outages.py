"""Gaps in counter series: periods without counts, and estimates for the counts that were lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.functions.time import text_date, text_hour, text_timestamp
from roadsight.sources import raw


def clock_step(time: Column, minutes: int) -> Column:
    """Number of the ``minutes`` long step that a local time lies in; every day has 24 hours."""
    days = F.datediff(time, F.lit("1970-01-01").cast("date")).cast("bigint")
    return F.floor((days * 1440 + F.hour(time) * 60 + F.minute(time)) / minutes)


def step_start(step: Column, minutes: int) -> Column:
    """Local time at which a step begins."""
    per_day = 1440 // minutes
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        F.floor(step / per_day).cast("int"), F.lit(0), (F.pmod(step, F.lit(per_day)) * minutes).cast("int"))


def outages(lines: DataFrame, minutes: int) -> DataFrame:
    """Every longest run of steps without a count, between a counter's first and last line.

    ``lines`` has ``counter``, ``time`` and ``counted``, whether the line holds a
    count.  Lines are reduced to one row per counter and step first, so repeated
    lines cost nothing later and a counter has no more rows than its years have steps.
    """
    # Most steps have one line: dealt out first, they don't pile up in the tasks that read them.
    dealt = lines.select("counter", clock_step(F.col("time"), minutes).alias("step"), "counted").repartition("counter", "step")
    steps = dealt.groupBy("counter", "step").agg(F.max("counted").alias("counted"))
    # A stretch is a step with a count and all silent lines up to the next such step.
    numbered = steps.withColumn("stretch", F.count_if("counted").over(Window.partitionBy("counter").orderBy("step")))
    stretches = numbered.groupBy("counter", "stretch").agg(
        F.min("step").alias("begin"), F.max("step").alias("end"), F.count_if("counted").alias("counts"), F.count_if(~F.col("counted")).alias("silent_lines"))
    following = F.lead("begin").over(Window.partitionBy("counter").orderBy("stretch"))
    first, last = F.col("begin") + F.col("counts"), F.coalesce(following - 1, F.col("end"))
    return (stretches.select("counter", "silent_lines", first.alias("first"), last.alias("last")).where("first <= last")
            .select("counter", step_start(F.col("first"), minutes).alias("first_silent"), step_start(F.col("last"), minutes).alias("last_silent"),
                    (F.col("last") - F.col("first") + 1).alias("silent_steps"),
                    (F.col("last") - F.col("first") + 1 - F.col("silent_lines")).alias("without_line")))


def counter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a pedestrian/bicycle or motor counter delivered no counts."""
    foot_bike = raw.foot_bike_readings(spark, data_dir).select(
        F.col("fk_zaehler").alias("counter"), text_timestamp(F.col("datum")).alias("time"),
        F.coalesce("velo_in", "velo_out", "fuss_in", "fuss_out").isNotNull().alias("counted"))
    motor = raw.motor_readings(spark, data_dir).select(
        F.col("msid").alias("counter"), text_timestamp(F.col("messung_dat_zeit")).alias("time"),
        F.col("anz_fahrzeuge").isNotNull().alias("counted"))
    return outages(foot_bike, 15).select(F.lit("foot_bike").alias("family"), "*").unionByName(
        outages(motor, 60).select(F.lit("motor").alias("family"), "*"))


def hourly_values(readings: DataFrame) -> DataFrame:
    """(sensor_id, date, hour, vehicles) of motor lines: the largest count among the lines of an hour, if any."""
    time = F.col("messung_dat_zeit")
    return readings.groupBy(F.col("msid").alias("sensor_id"), text_date(time).alias("date"), text_hour(time).alias("hour")).agg(
        F.max("anz_fahrzeuge").alias("vehicles"))


def fill_gaps(hours: DataFrame) -> DataFrame:
    """(sensor_id, date, hour, estimate) for every hour without a value.

    The estimate is the median of the site's values at that hour of day, which no
    single day of heavy traffic can lift.  A site without values at that hour takes the
    median of all its values, a site without any the median of all sites at that hour, and 0 is left for an
    hour at which nobody counted.
    """
    known = hours.where("vehicles IS NOT NULL")
    # Values are counted first, so a median over all sites sorts distinct values, not readings.
    counted = known.groupBy("sensor_id", "hour", "vehicles").agg(F.count(F.lit(1)).alias("n"))
    middle = F.percentile("vehicles", F.lit(0.5), F.col("n"))
    usual = counted.groupBy("sensor_id", "hour").agg(middle.alias("at_hour"))
    site = counted.groupBy("sensor_id").agg(middle.alias("at_site"))
    anyone = counted.groupBy("hour").agg(middle.alias("anywhere"))
    return (hours.where("vehicles IS NULL").join(usual, ["sensor_id", "hour"], "left").join(site, "sensor_id", "left").join(anyone, "hour", "left")
            .select("sensor_id", "date", "hour", F.coalesce("at_hour", "at_site", "anywhere", F.lit(0.0)).alias("estimate")))


# Every step of a counter is listed, and runs of silent ones are numbered.
COUNTER_OUTAGES_SQL = """
WITH lines AS (
  SELECT 'foot_bike' AS family, fk_zaehler AS counter, 15 AS minutes, strptime(datum, '%Y-%m-%dT%H:%M') AS t,
         coalesce(velo_in, velo_out, fuss_in, fuss_out) IS NOT NULL AS counted FROM foot_bike_readings
  UNION ALL
  SELECT 'motor', msid, 60, strptime(messung_dat_zeit, '%Y-%m-%dT%H:%M:%S'), anz_fahrzeuge IS NOT NULL FROM motor_readings),
steps AS (SELECT family, counter, minutes, CAST(epoch(t) AS BIGINT) // (minutes * 60) AS step, bool_or(counted) AS counted
          FROM lines GROUP BY ALL),
spans AS (SELECT family, counter, minutes, min(step) AS low, max(step) AS high FROM steps GROUP BY ALL),
every AS (SELECT family, counter, minutes, unnest(range(low, high + 1)) AS step FROM spans),
silent AS (SELECT e.*, s.step IS NULL AS absent,
                  e.step - row_number() OVER (PARTITION BY e.family, e.counter ORDER BY e.step) AS run
           FROM every e LEFT JOIN steps s ON e.family = s.family AND e.counter = s.counter AND e.step = s.step
           WHERE s.counted IS NOT TRUE)
SELECT family, counter, make_timestamp(min(step) * minutes * 60000000) AS first_silent,
       make_timestamp(max(step) * minutes * 60000000) AS last_silent,
       count(*) AS silent_steps, count(*) FILTER (absent) AS without_line
FROM silent GROUP BY family, counter, minutes, run
"""
