"""Accidents in relation to the traffic that passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.operators.spatial import positions_within_band
from roadsight.plans import integrate
from roadsight.plans.traffic import daily_traffic
from roadsight.sources import raw

RADIUS_METRES = 100


def accident_rates(motor: DataFrame, daily: DataFrame, accidents: DataFrame, radius: int = RADIUS_METRES) -> DataFrame:
    """Accidents within ``radius`` metres of each counting station per million vehicles of the year.

    A station is a position of ``motor``; its traffic is the sum of the mean daily
    counts of its sites.  Positions with a zero coordinate are unknown ones and take no
    part.  Accidents are counted per position and year before they meet the stations.
    """
    sites = motor.where("east != 0 AND north != 0").select("east", "north", "sensor_id").distinct()
    traffic = (sites.join(daily.where("mean_daily IS NOT NULL").select("sensor_id", "year", "mean_daily"), "sensor_id")
               .groupBy("east", "north", "year").agg(F.sum("mean_daily").alias("daily_vehicles")))
    places = accidents.groupBy(F.col("east").alias("le"), F.col("north").alias("ln"), "year").agg(F.count(F.lit(1)).alias("n"))
    square = lambda a, b: (F.col(a).cast("bigint") - F.col(b)) * (F.col(a).cast("bigint") - F.col(b))
    near = positions_within_band(places.select("le", "ln").distinct().toDF("east", "north"), sites.select("east", "north").distinct(), radius).where(
        square("le", "re") + square("ln", "rn") <= radius * radius)
    counts = near.join(places, ["le", "ln"]).groupBy(F.col("re").alias("east"), F.col("rn").alias("north"), "year").agg(F.sum("n").alias("accidents"))
    days = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    found = traffic.join(counts, ["east", "north", "year"], "left").withColumn("accidents", F.coalesce("accidents", F.lit(0)).cast("bigint"))
    return found.select("east", "north", "year", "daily_vehicles", "accidents", F.when(
        F.col("daily_vehicles") > 0, F.col("accidents") * 1e6 / (F.col("daily_vehicles") * days)).alias("accidents_per_million"))


def accident_rate_at_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per million passing vehicles around each motor counting station and year."""
    return accident_rates(integrate.motor_lines(spark, data_dir), daily_traffic(raw.motor_readings(spark, data_dir)),
                          integrate.accidents(spark, data_dir))


ACCIDENT_RATE_SQL = f"""
WITH sites AS (SELECT DISTINCT east, north, sensor_id FROM ({integrate.MOTOR_SQL}) WHERE east <> 0 AND north <> 0),
hours AS (SELECT msid, substr(messung_dat_zeit, 1, 10) AS day, substr(messung_dat_zeit, 12, 2) AS hour, max(anz_fahrzeuge) AS n
          FROM motor_readings GROUP BY ALL),
days AS (SELECT msid, day, sum(n) AS n FROM hours GROUP BY ALL HAVING count(n) = 24),
daily AS (SELECT msid, CAST(substr(day, 1, 4) AS INTEGER) AS year, avg(n) AS n FROM days GROUP BY ALL),
traffic AS (SELECT east, north, year, sum(n) AS daily_vehicles FROM sites JOIN daily ON sensor_id = msid GROUP BY ALL),
counted AS (SELECT t.east, t.north, t.year, t.daily_vehicles, count(a.accident_uid) AS accidents
            FROM traffic t LEFT JOIN ({integrate.ACCIDENTS_SQL}) a
              ON a.year = t.year AND power(a.east - t.east, 2) + power(a.north - t.north, 2) <= 10000
            GROUP BY ALL)
SELECT *, CASE WHEN daily_vehicles > 0 THEN accidents * 1e6 / (daily_vehicles * dayofyear(make_date(year, 12, 31))) END
            AS accidents_per_million FROM counted
"""
