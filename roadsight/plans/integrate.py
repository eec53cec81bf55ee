"""Integration jobs: raw counter lines and GeoJSON features into typed tables.

The ``*_frame`` functions are pure DataFrame plans from raw rows to a curated
table.  The jobs of the same name without the suffix take a folder of raw
tables, publish the result to the table store in one commit and return the
stored rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadsight import schemas
from roadsight.functions.flags import strict_boolean
from roadsight.functions.labels import severity_label
from roadsight.functions.time import text_date, text_hour, weekday_name
from roadsight.operators.dedup import dedup_within_file
from roadsight.operators.ids import with_sequential_id
from roadsight.operators.quality import count_rows_breaking_rules
from roadsight.sources import files, raw
from roadsight.sources.store import TableStore, default_store

FOOT_BIKE_COLUMNS = [f.name for f in schemas.FOOT_BIKE.fields]
MOTOR_COLUMNS = [f.name for f in schemas.MOTOR.fields]
ACCIDENT_COLUMNS = [f.name for f in schemas.ACCIDENTS.fields]
ROAD_COLUMNS = [f.name for f in schemas.ROADS.fields]


# ------------------------------------------------------------------ foot/bike

def foot_bike_hourly(readings: DataFrame, *by: str) -> DataFrame:
    """Hourly sums per position of deduplicated readings, without ids; also per value of the columns ``by``.

    Lines equal in every column within one file count once.  NULL counts and
    positions become 0; counters sharing a position merge into one row.
    """
    return hourly_sums(dedup_within_file(readings), *by)


def hourly_sums(lines: DataFrame, *by: str) -> DataFrame:
    """:func:`foot_bike_hourly` of lines that hold no copies."""
    hourly = (lines
              .select(*by, F.coalesce("ost", F.lit(0)).alias("east"),
                      F.coalesce("nord", F.lit(0)).alias("north"),
                      text_date(F.col("datum")).alias("date"),
                      text_hour(F.col("datum")).alias("hour"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("velo_in", "velo_out", "fuss_in", "fuss_out")])
              .groupBy(*by, "east", "north", "date", "hour")
              .agg(F.sum("velo_in").alias("bike_in"), F.sum("velo_out").alias("bike_out"),
                   F.sum("fuss_in").alias("foot_in"), F.sum("fuss_out").alias("foot_out")))
    return hourly.withColumn("weekday", weekday_name(F.col("date")))


def integrate_foot_bike_frame(readings: DataFrame) -> DataFrame:
    """The ``foot_bike`` table: hourly rows numbered in (east, north, date, hour) order.

    Ids are numbered within (position, year), at most 8784 rows each, and the
    bucket offsets roll up through 1 km strips of easting.
    """
    hourly = (foot_bike_hourly(readings)
              .withColumn("__year", F.year("date"))
              .withColumn("__strip", F.floor(F.col("east") / 1000)))
    numbered = with_sequential_id(
        hourly, ["east", "north", "date", "hour"],
        [["east", "north", "__year"], ["__strip"]])
    return numbered.select(*FOOT_BIKE_COLUMNS)


def with_totals(hourly: DataFrame) -> DataFrame:
    """Hourly foot/bike rows with pedestrians and bicycles of both directions added."""
    keep = [c for c in ("id", "north", "east", "date", "hour", "weekday") if c in hourly.columns]
    return hourly.select(
        *keep,
        (F.col("foot_in") + F.col("foot_out")).alias("foot_total"),
        (F.col("bike_in") + F.col("bike_out")).alias("bike_total"))


def foot_bike_totals_frame(foot_bike: DataFrame) -> DataFrame:
    """Per ``foot_bike`` row, pedestrians and bicycles with both directions added."""
    return with_totals(foot_bike)


# ---------------------------------------------------------------------- motor

MOTOR_ORDER = ["date", "hour", "sensor_id", "station_id", "axis", "north", "east",
               "direction", "vehicles", "status"]


def motor_rows(readings: DataFrame) -> DataFrame:
    """Typed motor rows, one per line left after removing copies within a file."""
    return typed_motor_rows(dedup_within_file(readings))


def typed_motor_rows(lines: DataFrame) -> DataFrame:
    """Typed motor rows, one per line."""
    return lines.select(
        F.col("msid").alias("sensor_id"),
        F.coalesce("zsid", F.lit("Missing")).alias("station_id"),
        F.col("achse").alias("axis"),
        F.col("nkoord").cast("int").alias("north"),
        F.col("ekoord").cast("int").alias("east"),
        F.col("richtung").alias("direction"),
        F.coalesce(F.col("anz_fahrzeuge").cast("int"), F.lit(0)).alias("vehicles"),
        F.col("anz_fahrzeuge_status").alias("status"),
        text_date(F.col("messung_dat_zeit")).alias("date"),
        text_hour(F.col("messung_dat_zeit")).alias("hour"),
    ).withColumn("weekday", weekday_name(F.col("date")))


def integrate_motor_frame(readings: DataFrame) -> DataFrame:
    """The ``motor`` table: one row per distinct line within a file, numbered in time order.

    Ids are numbered within (date, hour), one row per sensor and direction, and
    the offsets roll up per day.
    """
    numbered = with_sequential_id(motor_rows(readings), MOTOR_ORDER,
                                  [["date", "hour"], ["date"]])
    return numbered.select(*MOTOR_COLUMNS)


# ------------------------------------------------------------------ accidents

def integrate_accidents_frame(features: DataFrame) -> DataFrame:
    """The ``accidents`` table: one typed row per feature, flags parsed strictly."""
    coords = F.col("geometry.coordinates")
    point = F.when(F.col("geometry").isNull(), F.lit(None)).otherwise(F.struct(
        F.get(coords, 0).alias("x"), F.get(coords, 1).alias("y"), F.get(coords, 2).alias("z")))
    return features.select(
        F.col("accident_uid"),
        F.col("accident_year").cast("int").alias("year"),
        F.col("accident_month").cast("int").alias("month"),
        F.col("accident_weekday_en").alias("weekday"),
        F.col("accident_hour").cast("int").alias("hour"),
        F.col("accident_location_chlv95_n").cast("double").cast("int").alias("north"),
        F.col("accident_location_chlv95_e").cast("double").cast("int").alias("east"),
        F.col("accident_type_en").alias("type_name"),
        F.col("accident_type").alias("type_code"),
        F.col("accident_severity_category").alias("severity_code"),
        strict_boolean(F.col("accident_involving_pedestrian"), "pedestrian flag").alias("pedestrian"),
        strict_boolean(F.col("accident_involving_bicycle"), "bicycle flag").alias("bicycle"),
        strict_boolean(F.col("accident_involving_motorcycle"), "motorcycle flag").alias("motorcycle"),
        F.col("road_type").alias("road_type_code"),
        F.col("road_type_en").alias("road_type_name"),
        point.alias("geometry"),
    )


def accidents_labeled_frame(accidents: DataFrame) -> DataFrame:
    """Accidents with the English label of their severity code."""
    return accidents.withColumn("severity", severity_label(F.col("severity_code")))


# ---------------------------------------------------------------------- roads

def road_geometry(geometry: Column) -> Column:
    """GeoJSON line coordinates as parts of ``struct<x, y>`` vertices, order kept."""
    return F.transform(geometry["coordinates"], lambda part: F.transform(
        part, lambda v: F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y"))))


def road_rows(features: DataFrame) -> DataFrame:
    """Typed roads with the publisher's ``objectid``, without the serial id."""
    return features.select(
        F.col("objectid"),
        F.col("ausnahmen_fahrverbot").alias("ban_exceptions"),
        F.col("fahrverbot_ssv").alias("ban_code"),
        F.col("lokalisationsname").alias("street_name"),
        F.col("objectid").cast("double").alias("object_id"),
        F.col("publiziert_vsi_datum").alias("published_at"),
        F.col("rechtskraeftig_datum").alias("effective_at"),
        F.col("temporegime").alias("regime_name"),
        F.col("temporegime_technical").alias("regime"),
        F.col("umgesetzt_datum").alias("implemented_at"),
        road_geometry(F.col("geometry")).alias("geometry"),
    )


def integrate_roads_frame(features: DataFrame) -> DataFrame:
    """The ``roads`` table: one row per feature, numbered by object id.

    Ids are numbered within blocks of 4096 object ids, and the offsets roll up
    through groups of 4096 blocks.
    """
    typed = (road_rows(features).withColumn("__block", F.floor(F.col("objectid") / 4096))
             .withColumn("__blocks", F.floor(F.col("objectid") / 4096**2)))
    # One cheap scan without a shuffle: reading it again costs less than a checkpoint.
    numbered = with_sequential_id(typed, ["objectid"], [["__block"], ["__blocks"]], id_col="road_id", materialize=False)
    return numbered.select(*ROAD_COLUMNS)


# --------------------------------------------------- frames from a raw folder

def foot_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """``foot_bike`` rows computed from the raw readings in ``data_dir``."""
    return integrate_foot_bike_frame(raw.foot_bike_readings(spark, data_dir))


def motor(spark: SparkSession, data_dir: str) -> DataFrame:
    """``motor`` rows computed from the raw readings in ``data_dir``."""
    return integrate_motor_frame(raw.motor_readings(spark, data_dir))


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``accidents`` rows computed from the raw features in ``data_dir``."""
    return integrate_accidents_frame(raw.accident_features(spark, data_dir))


def roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``roads`` rows computed from the raw features in ``data_dir``."""
    return integrate_roads_frame(raw.road_speed_features(spark, data_dir))


# Analyses that aggregate do not need the gap-free ids, whose numbering costs
# a window, an aggregate and a join; they read these unnumbered frames.

def road_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``roads`` rows whose ``road_id`` is the publisher's unique object id, not the serial number."""
    return road_rows(raw.road_speed_features(spark, data_dir)).withColumnRenamed("objectid", "road_id")


def motor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``motor`` rows without ``id``, from the raw readings in ``data_dir``."""
    return motor_rows(raw.motor_readings(spark, data_dir))


def foot_bike_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``foot_bike`` rows without ``id``, from the raw readings in ``data_dir``."""
    return foot_bike_hourly(raw.foot_bike_readings(spark, data_dir))


def foot_bike_total_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``foot_bike_totals`` rows without ``id``, from the raw readings in ``data_dir``."""
    return with_totals(foot_bike_lines(spark, data_dir))


def foot_bike_totals_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``foot_bike_totals`` rows computed from the raw readings in ``data_dir``."""
    return foot_bike_totals_frame(foot_bike(spark, data_dir))


def accidents_labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``accidents_labeled`` rows computed from the raw features in ``data_dir``."""
    return accidents_labeled_frame(accidents(spark, data_dir))


# ----------------------------------------------------------------- publishing

TABLE_KEYS = {"foot_bike": "id", "motor": "id", "accidents": "accident_uid", "roads": "road_id"}


class RuleViolation(ValueError):
    """Integrated rows break the rules of their table; nothing was written to it."""


class Staged(NamedTuple):
    """Rows of a table that were written aside and checked, but not published."""

    table: str
    path: str
    schema: StructType
    base: int
    rows: int
    violations: int

    def settle(self, store: TableStore) -> int:
        """Publish the rows, or delete them when some break a rule; returns how many are published."""
        if self.violations:
            store.discard(self.path)
            return 0
        store.commit(self.table, [self.path], self.schema, "replace", expected_version=self.base, rows=self.rows)
        return self.rows


def stage_checked(store: TableStore, table: str, frame: DataFrame) -> Staged:
    """Write ``frame`` aside and count the rows that break a rule of its table.

    The written rows are read back, so the plan runs once and the checks scan
    compact Parquet.
    """
    base = store.version(table)
    path = store.stage(table, frame)
    rows = store.read_paths([path], frame.schema)
    violations = count_rows_breaking_rules(rows, TABLE_KEYS[table], schemas.STRING_LIMITS.get(table, {}))
    return Staged(table, path, frame.schema, base, rows.count(), violations)


def _publish(spark: SparkSession, table: str, frame: DataFrame) -> DataFrame:
    """Replace ``table`` whole with ``frame`` in one commit and return the stored rows.

    Rule checks belong to the warehouse load (:mod:`roadsight.plans.warehouse`),
    which refuses a table that breaks them; a single integration publishes
    what the raw data holds.
    """
    store = default_store(spark)
    store.replace(table, frame)
    return store.read(table)


def integrate_foot_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``foot_bike``, check its hours, weekdays and ids, publish it and return the stored rows."""
    store = default_store(spark)
    staged = stage_checked(store, "foot_bike", foot_bike(spark, data_dir))
    staged.settle(store)
    if staged.violations:
        raise RuleViolation(f"foot_bike: {staged.violations} rows break a rule; the table is unchanged")
    return store.read("foot_bike")


def integrate_motor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish ``motor``; return the stored rows."""
    return _publish(spark, "motor", motor(spark, data_dir))


def integrate_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish ``accidents``; return the stored rows."""
    return _publish(spark, "accidents", accidents(spark, data_dir))


def integrate_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish ``roads``; return the stored rows."""
    return _publish(spark, "roads", roads(spark, data_dir))


def load_road_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish ``roads`` from the GeoJSON files in a folder; return the stored rows."""
    return _publish(spark, "roads", integrate_roads_frame(files.road_feature_files(spark, folder)))


def load_motor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish ``motor`` from the yearly CSV files in a folder; return the stored rows."""
    return _publish(spark, "motor", integrate_motor_frame(files.motor_counter_files(spark, folder)))


def foot_bike_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``foot_bike_totals`` (directions added) and return the stored rows."""
    store = default_store(spark)
    store.replace("foot_bike_totals", foot_bike_totals_rows(spark, data_dir))
    return store.read("foot_bike_totals")


def accidents_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``accidents_labeled`` (severity label added) and return the stored rows."""
    store = default_store(spark)
    store.replace("accidents_labeled", accidents_labeled_rows(spark, data_dir))
    return store.read("accidents_labeled")


# ------------------------------------------------------- reference SQL (DuckDB)
# Each statement restates a table's definition over the raw tables, registered
# as views under their own names; tests compare the jobs with them.

FOOT_BIKE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM foot_bike_readings),
hourly AS (
  SELECT coalesce(ost, 0) AS east, coalesce(nord, 0) AS north,
         CAST(substr(datum, 1, 10) AS DATE) AS date, CAST(substr(datum, 12, 2) AS INTEGER) AS hour,
         CAST(sum(coalesce(velo_in, 0)) AS BIGINT) AS bike_in,
         CAST(sum(coalesce(velo_out, 0)) AS BIGINT) AS bike_out,
         CAST(sum(coalesce(fuss_in, 0)) AS BIGINT) AS foot_in,
         CAST(sum(coalesce(fuss_out, 0)) AS BIGINT) AS foot_out
  FROM lines GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY east, north, date, hour) AS BIGINT) AS id,
       north, east, date, hour, bike_in, bike_out, foot_in, foot_out, dayname(date) AS weekday
FROM hourly
"""

MOTOR_SQL = """
WITH lines AS (SELECT DISTINCT * FROM motor_readings),
typed AS (
  SELECT msid AS sensor_id, coalesce(zsid, 'Missing') AS station_id, achse AS axis,
         CAST(trunc(nkoord) AS INTEGER) AS north, CAST(trunc(ekoord) AS INTEGER) AS east,
         richtung AS direction, coalesce(CAST(trunc(anz_fahrzeuge) AS INTEGER), 0) AS vehicles,
         anz_fahrzeuge_status AS status,
         CAST(substr(messung_dat_zeit, 1, 10) AS DATE) AS date,
         CAST(substr(messung_dat_zeit, 12, 2) AS INTEGER) AS hour
  FROM lines)
SELECT CAST(row_number() OVER (ORDER BY date, hour, sensor_id, station_id, axis, north, east,
                                        direction, vehicles, status) AS BIGINT) AS id,
       sensor_id, station_id, axis, north, east, direction, vehicles, status, date, hour,
       dayname(date) AS weekday
FROM typed
"""

ACCIDENTS_SQL = """
SELECT accident_uid,
       CAST(accident_year AS INTEGER) AS year, CAST(accident_month AS INTEGER) AS month,
       accident_weekday_en AS weekday, CAST(accident_hour AS INTEGER) AS hour,
       CAST(trunc(CAST(accident_location_chlv95_n AS DOUBLE)) AS INTEGER) AS north,
       CAST(trunc(CAST(accident_location_chlv95_e AS DOUBLE)) AS INTEGER) AS east,
       accident_type_en AS type_name, accident_type AS type_code,
       accident_severity_category AS severity_code,
       lower(accident_involving_pedestrian) IN ('true', '1', 'yes') AS pedestrian,
       lower(accident_involving_bicycle) IN ('true', '1', 'yes') AS bicycle,
       lower(accident_involving_motorcycle) IN ('true', '1', 'yes') AS motorcycle,
       road_type AS road_type_code, road_type_en AS road_type_name,
       CASE WHEN geometry IS NOT NULL THEN struct_pack(x := geometry.coordinates[1],
            y := geometry.coordinates[2], z := geometry.coordinates[3]) END AS geometry
FROM accident_features
"""

ROADS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY objectid) AS BIGINT) AS road_id,
       ausnahmen_fahrverbot AS ban_exceptions, fahrverbot_ssv AS ban_code,
       lokalisationsname AS street_name, CAST(objectid AS DOUBLE) AS object_id,
       publiziert_vsi_datum AS published_at, rechtskraeftig_datum AS effective_at,
       temporegime AS regime_name, temporegime_technical AS regime, umgesetzt_datum AS implemented_at,
       list_transform(geometry.coordinates,
                      lambda p: list_transform(p, lambda v: struct_pack(x := v[1], y := v[2]))) AS geometry
FROM road_speed_features
"""

FOOT_BIKE_TOTALS_SQL = f"""
SELECT id, north, east, date, hour, weekday, foot_in + foot_out AS foot_total,
       bike_in + bike_out AS bike_total
FROM ({FOOT_BIKE_SQL})
"""

ACCIDENTS_LABELED_SQL = f"""
SELECT *, CASE severity_code WHEN 'as1' THEN 'Accidents with fatalities'
                             WHEN 'as2' THEN 'Accident with severe injuries'
                             WHEN 'as3' THEN 'Accident with light injuries'
                             WHEN 'as4' THEN 'Accident with property damage' END AS severity
FROM ({ACCIDENTS_SQL})
"""
