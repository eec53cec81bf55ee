"""Traffic-counter analyses: station layers, profiles, trends and coverage.

Aggregations run before any costly per-row work: stations are grouped first
and only the grouped rows are reprojected to WGS84.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.functions.geo import with_wgs84
from roadsight.functions.labels import average_label, round_half_even
from roadsight.functions.time import text_date, text_hour, text_timestamp
from roadsight.operators.dedup import duplicate_report as duplicate_counts
from roadsight.plans import integrate
from roadsight.sources import raw

DEFAULT_YEARS = (2012, 2022)


# -------------------------------------------------------------- station layers

def motor_stations(motor: DataFrame) -> DataFrame:
    """Mean vehicles per reading for each (station, east, north), with WGS84 position."""
    grouped = motor.groupBy("station_id", "east", "north").agg(
        F.avg("vehicles").alias("average_count"))
    rounded = round_half_even(F.col("average_count")).cast("bigint")
    layer = grouped.select("station_id", "east", "north", "average_count",
                           rounded.alias("average_rounded"),
                           average_label(rounded).alias("label"))
    return with_wgs84(layer, "east", "north")


def foot_bike_stations(totals: DataFrame) -> DataFrame:
    """Mean hourly bicycle and pedestrian totals per position, with WGS84 position."""
    grouped = totals.groupBy("east", "north").agg(
        F.avg("bike_total").alias("average_bike"), F.avg("foot_total").alias("average_foot"))
    layer = grouped.select(
        "east", "north", "average_bike", "average_foot",
        round_half_even(F.col("average_bike")).cast("bigint").alias("average_bike_rounded"),
        round_half_even(F.col("average_foot")).cast("bigint").alias("average_foot_rounded"))
    return with_wgs84(layer, "east", "north")


def motor_station_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer of motor counting stations with position and mean vehicles."""
    return motor_stations(integrate.motor_lines(spark, data_dir))


def foot_bike_station_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer of pedestrian/bicycle counting positions with mean hourly totals."""
    return foot_bike_stations(integrate.foot_bike_total_lines(spark, data_dir))


# -------------------------------------------------------------------- profiles

def hourly_profile(motor: DataFrame) -> DataFrame:
    """Per (sensor, weekday, hour): readings, measured readings, mean and max measured."""
    measured = F.col("status") == "measured"
    return motor.groupBy("sensor_id", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(measured).alias("measured"),
        F.avg(F.when(measured, F.col("vehicles"))).alias("mean_vehicles"),
        F.max(F.when(measured, F.col("vehicles"))).alias("max_vehicles"))


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical traffic per motor measuring site by weekday and hour."""
    return hourly_profile(integrate.motor_lines(spark, data_dir))


def counter_trend(foot_bike: DataFrame, motor: DataFrame) -> DataFrame:
    """Yearly counted bicycles, pedestrians and vehicles; 0 where an input lacks the year."""
    fb = foot_bike.groupBy(F.year("date").alias("year")).agg(
        F.sum(F.col("bike_in") + F.col("bike_out")).alias("bicycles"),
        F.sum(F.col("foot_in") + F.col("foot_out")).alias("pedestrians"),
        F.count(F.lit(1)).alias("foot_bike_rows"))
    mo = motor.groupBy(F.year("date").alias("year")).agg(
        F.sum("vehicles").cast("bigint").alias("vehicles"), F.count(F.lit(1)).alias("motor_rows"))
    joined = fb.join(mo, "year", "full_outer")
    return joined.select("year", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                   ("bicycles", "pedestrians", "foot_bike_rows", "vehicles", "motor_rows")])


def yearly_counter_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals of counted bicycles, pedestrians and motor vehicles."""
    return counter_trend(integrate.foot_bike_lines(spark, data_dir), integrate.motor_lines(spark, data_dir))


def exposure(accidents: DataFrame, totals: DataFrame, motor: DataFrame) -> DataFrame:
    """Per (weekday, hour): accidents beside mean bicycle, pedestrian and vehicle volumes."""
    acc = accidents.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("accidents"))
    fb = totals.groupBy("weekday", "hour").agg(
        F.avg("bike_total").alias("mean_bikes"), F.avg("foot_total").alias("mean_pedestrians"))
    mo = motor.groupBy("weekday", "hour").agg(F.avg("vehicles").alias("mean_vehicles"))
    joined = acc.join(fb, ["weekday", "hour"], "full_outer").join(mo, ["weekday", "hour"], "full_outer")
    return joined.select("weekday", "hour", F.coalesce("accidents", F.lit(0)).alias("accidents"),
                         "mean_bikes", "mean_pedestrians", "mean_vehicles")


def slot_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per weekday and hour beside mean traffic volumes in that slot."""
    return exposure(integrate.accidents(spark, data_dir),
                    integrate.foot_bike_total_lines(spark, data_dir),
                    integrate.motor_lines(spark, data_dir))


def status_breakdown(motor: DataFrame) -> DataFrame:
    """Per (year, status): readings, summed vehicles and readings with zero vehicles."""
    return motor.groupBy(F.year("date").alias("year"), "status").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("vehicles").cast("bigint").alias("vehicles"),
        F.count_if(F.col("vehicles") == 0).alias("zero_rows"))


def motor_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motor readings and vehicles per year and measurement status."""
    return status_breakdown(integrate.motor_lines(spark, data_dir))


def sensors(motor: DataFrame) -> DataFrame:
    """Distinct measuring sites with the number of stations they report under."""
    return motor.groupBy("sensor_id").agg(
        F.count_distinct("station_id").alias("stations"), F.count(F.lit(1)).alias("rows"))


def distinct_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct motor measuring sites with their station count."""
    return sensors(integrate.motor_lines(spark, data_dir))


# ------------------------------------------------------------- approximations

def station_quantiles(motor: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of measured vehicles per station.

    ``percentile_approx`` keeps a bounded sketch per group, so a busy station
    costs no more memory than a quiet one; with ``accuracy`` 10000 the rank
    error stays below 0.01% of the group's readings.
    """
    measured = motor.where(F.col("status") == "measured")
    q = F.percentile_approx("vehicles", [0.5, 0.9], accuracy)
    return (measured.groupBy("station_id", "east", "north")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("station_id", "east", "north", "readings",
                    F.col("q")[0].cast("int").alias("median_vehicles"),
                    F.col("q")[1].cast("int").alias("p90_vehicles")))


def approx_station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hourly vehicles per station."""
    return station_quantiles(integrate.motor_lines(spark, data_dir))


def counters_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact line count and a HyperLogLog++ estimate of distinct counters."""
    return (readings.groupBy(text_date(F.col("datum")).alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("fk_zaehler", rsd).alias("counters"))
            .select("day", "lines", F.greatest(F.col("counters"), F.lit(1)).cast("bigint").alias("counters")))


def approx_counters_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct pedestrian/bicycle counters reporting per day."""
    return counters_per_day(raw.foot_bike_readings(spark, data_dir))


# -------------------------------------------------------------- daily traffic

def daily_traffic(readings: DataFrame) -> DataFrame:
    """Per site and year: mean traffic of days on which all 24 hours have a value."""
    lines = readings.select(F.col("msid").alias("sensor_id"), text_date(F.col("messung_dat_zeit")).alias("date"),
                            text_hour(F.col("messung_dat_zeit")).alias("hour"), "anz_fahrzeuge")
    hours = lines.groupBy("sensor_id", "date", "hour").agg(F.max("anz_fahrzeuge").alias("vehicles"))
    days = hours.groupBy("sensor_id", "date").agg(
        F.when(F.count("vehicles") == 24, F.sum("vehicles")).alias("vehicles"))
    weekend = F.weekday("date") >= 5
    return days.groupBy("sensor_id", F.year("date").alias("year")).agg(
        F.count("vehicles").alias("complete_days"), F.avg("vehicles").alias("mean_daily"),
        F.avg(F.when(~weekend, F.col("vehicles"))).alias("mean_workday"),
        F.avg(F.when(weekend, F.col("vehicles"))).alias("mean_weekend"))


def average_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily motor traffic per measuring site and year, on workdays and weekends."""
    return daily_traffic(raw.motor_readings(spark, data_dir))


# ------------------------------------------------------------------- coverage

def coverage(readings: DataFrame) -> DataFrame:
    """Per counter: first and last reading, distinct times, expected and missing quarter hours."""
    times = readings.select("fk_zaehler", "source_file", text_timestamp(F.col("datum")).alias("t"))
    # Nearly every line has a time of its own: dealt out first, they don't pile up in the tasks that read them.
    times = times.repartition("fk_zaehler", "t")
    per_counter = times.groupBy("fk_zaehler").agg(
        F.min("t").alias("first_reading"), F.max("t").alias("last_reading"),
        F.count_distinct("t").alias("readings"), F.count_distinct("source_file").alias("files"))
    # Counted from dates and clock fields: a difference of timestamps would skip
    # hours that the session's time zone does not have.
    clock = lambda t: F.hour(t) * 60 + F.minute(t)
    minutes = F.datediff("last_reading", "first_reading") * 1440 + clock("last_reading") - clock("first_reading")
    expected = (F.floor(minutes / 15) + 1).cast("bigint")
    return per_counter.select(
        "fk_zaehler", "first_reading", "last_reading", "readings",
        expected.alias("expected"), (expected - F.col("readings")).alias("missing"), "files")


def counter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pedestrian/bicycle counter: reporting span and missing quarter hours."""
    return coverage(raw.foot_bike_readings(spark, data_dir))


def file_year(source_file: Column) -> Column:
    """Year of a counter file: the last run of four digits in its name."""
    return F.regexp_extract(source_file, r".*([0-9]{4})", 1).try_cast("int")


def year_coverage(families: dict[str, DataFrame], years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Per family and year of the range: files, lines and whether the year is present."""
    spark = next(iter(families.values())).sparkSession
    counted = None
    for family, lines in families.items():
        per_year = (lines.select(file_year(F.col("source_file")).alias("year"), "source_file")
                    .where(F.col("year").between(years[0], years[1]))
                    .groupBy("year").agg(F.count_distinct("source_file").alias("files"),
                                         F.count(F.lit(1)).alias("lines"))
                    .withColumn("family", F.lit(family)))
        counted = per_year if counted is None else counted.unionByName(per_year)
    spine = spark.createDataFrame([(f,) for f in families], "family string").select(
        "family", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year"))
    return (spine.join(counted, ["family", "year"], "left")
            .select("family", "year", F.coalesce("files", F.lit(0)).alias("files"),
                    F.coalesce("lines", F.lit(0)).alias("lines"),
                    (F.coalesce("lines", F.lit(0)) > 0).alias("present")))


def raw_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counter file family and year 2012-2022: files, lines and missing years."""
    return year_coverage({"foot_bike": raw.foot_bike_readings(spark, data_dir),
                          "motor": raw.motor_readings(spark, data_dir)})


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated raw lines per counter file, and lines that reappear in other files."""
    return duplicate_counts(raw.foot_bike_readings(spark, data_dir), "foot_bike").unionByName(
        duplicate_counts(raw.motor_readings(spark, data_dir), "motor"))


# ------------------------------------------------------- reference SQL (DuckDB)

_MOTOR = f"({integrate.MOTOR_SQL})"
_FOOT_BIKE = f"({integrate.FOOT_BIKE_SQL})"

STATION_HOURLY_PROFILE_SQL = f"""
SELECT sensor_id, weekday, hour, count(*) AS readings,
       count(*) FILTER (WHERE status = 'measured') AS measured,
       avg(vehicles) FILTER (WHERE status = 'measured') AS mean_vehicles,
       max(vehicles) FILTER (WHERE status = 'measured') AS max_vehicles
FROM {_MOTOR} GROUP BY sensor_id, weekday, hour
"""

YEARLY_COUNTER_TREND_SQL = f"""
WITH fb AS (SELECT CAST(year(date) AS INTEGER) AS year, sum(bike_in + bike_out) AS bicycles,
                   sum(foot_in + foot_out) AS pedestrians, count(*) AS foot_bike_rows
            FROM {_FOOT_BIKE} GROUP BY 1),
     mo AS (SELECT CAST(year(date) AS INTEGER) AS year, sum(vehicles) AS vehicles, count(*) AS motor_rows
            FROM {_MOTOR} GROUP BY 1)
SELECT coalesce(fb.year, mo.year) AS year,
       CAST(coalesce(bicycles, 0) AS BIGINT) AS bicycles, CAST(coalesce(pedestrians, 0) AS BIGINT) AS pedestrians,
       CAST(coalesce(foot_bike_rows, 0) AS BIGINT) AS foot_bike_rows,
       CAST(coalesce(vehicles, 0) AS BIGINT) AS vehicles, CAST(coalesce(motor_rows, 0) AS BIGINT) AS motor_rows
FROM fb FULL OUTER JOIN mo ON fb.year = mo.year
"""

SLOT_EXPOSURE_SQL = f"""
WITH acc AS (SELECT weekday, hour, count(*) AS accidents FROM ({integrate.ACCIDENTS_SQL}) GROUP BY 1, 2),
     fb AS (SELECT weekday, hour, avg(bike_total) AS mean_bikes, avg(foot_total) AS mean_pedestrians
            FROM ({integrate.FOOT_BIKE_TOTALS_SQL}) GROUP BY 1, 2),
     mo AS (SELECT weekday, hour, avg(vehicles) AS mean_vehicles FROM {_MOTOR} GROUP BY 1, 2),
     slots AS (SELECT weekday, hour FROM acc UNION SELECT weekday, hour FROM fb
               UNION SELECT weekday, hour FROM mo)
SELECT s.weekday, s.hour, coalesce(acc.accidents, 0) AS accidents, mean_bikes, mean_pedestrians, mean_vehicles
FROM slots s
LEFT JOIN acc ON s.weekday IS NOT DISTINCT FROM acc.weekday AND s.hour IS NOT DISTINCT FROM acc.hour
LEFT JOIN fb ON s.weekday IS NOT DISTINCT FROM fb.weekday AND s.hour IS NOT DISTINCT FROM fb.hour
LEFT JOIN mo ON s.weekday IS NOT DISTINCT FROM mo.weekday AND s.hour IS NOT DISTINCT FROM mo.hour
"""

MOTOR_STATUS_BREAKDOWN_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, status, count(*) AS readings,
       CAST(sum(vehicles) AS BIGINT) AS vehicles, count(*) FILTER (WHERE vehicles = 0) AS zero_rows
FROM {_MOTOR} GROUP BY 1, 2
"""

DISTINCT_SENSOR_IDS_SQL = f"""
SELECT sensor_id, count(DISTINCT station_id) AS stations, count(*) AS rows FROM {_MOTOR} GROUP BY sensor_id
"""

COUNTER_COVERAGE_SQL = """
WITH t AS (SELECT fk_zaehler, source_file, strptime(datum, '%Y-%m-%dT%H:%M') AS t FROM foot_bike_readings),
g AS (SELECT fk_zaehler, min(t) AS first_reading, max(t) AS last_reading, count(DISTINCT t) AS readings,
             count(DISTINCT source_file) AS files FROM t GROUP BY fk_zaehler)
SELECT fk_zaehler, first_reading, last_reading, readings,
       CAST(floor(date_diff('minute', first_reading, last_reading) / 15) + 1 AS BIGINT) AS expected,
       CAST(floor(date_diff('minute', first_reading, last_reading) / 15) + 1 AS BIGINT) - readings AS missing,
       files
FROM g
"""

RAW_YEAR_COVERAGE_SQL = """
WITH lines AS (
  SELECT 'foot_bike' AS family, source_file FROM foot_bike_readings
  UNION ALL SELECT 'motor', source_file FROM motor_readings),
y AS (SELECT family, CAST(regexp_extract(source_file, '.*([0-9]{4})', 1) AS INTEGER) AS year, source_file
      FROM lines),
agg AS (SELECT family, year, count(DISTINCT source_file) AS files, count(*) AS lines FROM y GROUP BY 1, 2),
spine AS (SELECT family, CAST(year AS INTEGER) AS year
          FROM (VALUES ('foot_bike'), ('motor')) f(family), range(2012, 2023) r(year))
SELECT s.family, s.year, coalesce(files, 0) AS files, coalesce(lines, 0) AS lines,
       coalesce(lines, 0) > 0 AS present
FROM spine s LEFT JOIN agg a ON s.family = a.family AND s.year = a.year
"""

DUPLICATE_REPORT_SQL = """
WITH fb AS (SELECT fk_zaehler, datum, velo_in, velo_out, fuss_in, fuss_out, ost, nord, source_file,
                   count(*) AS copies FROM foot_bike_readings GROUP BY ALL),
fbf AS (SELECT *, count(*) OVER (PARTITION BY fk_zaehler, datum, velo_in, velo_out, fuss_in, fuss_out,
                                             ost, nord) AS files FROM fb),
mo AS (SELECT msid, zsid, zsname, achse, ekoord, nkoord, richtung, messung_dat_zeit, anz_fahrzeuge,
              anz_fahrzeuge_status, source_file, count(*) AS copies FROM motor_readings GROUP BY ALL),
mof AS (SELECT *, count(*) OVER (PARTITION BY msid, zsid, zsname, achse, ekoord, nkoord, richtung,
                                              messung_dat_zeit, anz_fahrzeuge, anz_fahrzeuge_status) AS files
        FROM mo)
SELECT 'foot_bike' AS family, source_file, CAST(sum(copies) AS BIGINT) AS lines,
       CAST(sum(copies - 1) AS BIGINT) AS surplus, count(*) FILTER (WHERE files > 1) AS shared
FROM fbf GROUP BY source_file
UNION ALL
SELECT 'motor', source_file, CAST(sum(copies) AS BIGINT), CAST(sum(copies - 1) AS BIGINT),
       count(*) FILTER (WHERE files > 1)
FROM mof GROUP BY source_file
"""
