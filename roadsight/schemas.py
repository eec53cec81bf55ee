"""Declared schemas of the raw sources and the curated tables.

Raw sources are read with these schemas instead of inferring them, so a file
whose columns drift fails loudly instead of silently shifting values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw sources

FOOT_BIKE_READINGS = T.StructType([
    T.StructField("fk_zaehler", T.StringType()),
    T.StructField("datum", T.StringType()),
    T.StructField("velo_in", T.IntegerType()),
    T.StructField("velo_out", T.IntegerType()),
    T.StructField("fuss_in", T.IntegerType()),
    T.StructField("fuss_out", T.IntegerType()),
    T.StructField("ost", T.IntegerType()),
    T.StructField("nord", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
])

MOTOR_READINGS = T.StructType([
    T.StructField("msid", T.StringType()),
    T.StructField("zsid", T.StringType()),
    T.StructField("zsname", T.StringType()),
    T.StructField("achse", T.StringType()),
    T.StructField("ekoord", T.DoubleType()),
    T.StructField("nkoord", T.DoubleType()),
    T.StructField("richtung", T.StringType()),
    T.StructField("messung_dat_zeit", T.StringType()),
    T.StructField("anz_fahrzeuge", T.DoubleType()),
    T.StructField("anz_fahrzeuge_status", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

POINT_GEOJSON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

MULTILINE_GEOJSON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
])

ACCIDENT_FEATURES = T.StructType([
    T.StructField("accident_uid", T.StringType()),
    T.StructField("accident_year", T.StringType()),
    T.StructField("accident_month", T.StringType()),
    T.StructField("accident_weekday_en", T.StringType()),
    T.StructField("accident_hour", T.StringType()),
    T.StructField("accident_type", T.StringType()),
    T.StructField("accident_type_en", T.StringType()),
    T.StructField("accident_type_de", T.StringType()),
    T.StructField("accident_severity_category", T.StringType()),
    T.StructField("accident_involving_pedestrian", T.StringType()),
    T.StructField("accident_involving_bicycle", T.StringType()),
    T.StructField("accident_involving_motorcycle", T.StringType()),
    T.StructField("road_type", T.StringType()),
    T.StructField("road_type_en", T.StringType()),
    T.StructField("accident_location_chlv95_e", T.StringType()),
    T.StructField("accident_location_chlv95_n", T.StringType()),
    T.StructField("geometry", POINT_GEOJSON),
])

ROAD_SPEED_FEATURES = T.StructType([
    T.StructField("objectid", T.LongType()),
    T.StructField("ausnahmen_fahrverbot", T.StringType()),
    T.StructField("fahrverbot_ssv", T.StringType()),
    T.StructField("lokalisationsname", T.StringType()),
    T.StructField("publiziert_vsi_datum", T.TimestampType()),
    T.StructField("rechtskraeftig_datum", T.TimestampType()),
    T.StructField("temporegime", T.StringType()),
    T.StructField("temporegime_technical", T.StringType()),
    T.StructField("umgesetzt_datum", T.TimestampType()),
    T.StructField("geometry", MULTILINE_GEOJSON),
])

SOURCE_URLS = T.StructType([
    T.StructField("manifest", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

RAW_TABLES = {
    "foot_bike_readings": FOOT_BIKE_READINGS,
    "motor_readings": MOTOR_READINGS,
    "accident_features": ACCIDENT_FEATURES,
    "road_speed_features": ROAD_SPEED_FEATURES,
    "source_urls": SOURCE_URLS,
    "landed_files": LANDED_FILES,
}

# ------------------------------------------------------------- curated tables

POINT = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

VERTEX = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

LINES = T.ArrayType(T.ArrayType(VERTEX))

FOOT_BIKE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("north", T.IntegerType()),
    T.StructField("east", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("bike_in", T.LongType()),
    T.StructField("bike_out", T.LongType()),
    T.StructField("foot_in", T.LongType()),
    T.StructField("foot_out", T.LongType()),
    T.StructField("weekday", T.StringType()),
])

MOTOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("axis", T.StringType()),
    T.StructField("north", T.IntegerType()),
    T.StructField("east", T.IntegerType()),
    T.StructField("direction", T.StringType()),
    T.StructField("vehicles", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
])

ACCIDENTS = T.StructType([
    T.StructField("accident_uid", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("north", T.IntegerType()),
    T.StructField("east", T.IntegerType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("type_code", T.StringType()),
    T.StructField("severity_code", T.StringType()),
    T.StructField("pedestrian", T.BooleanType()),
    T.StructField("bicycle", T.BooleanType()),
    T.StructField("motorcycle", T.BooleanType()),
    T.StructField("road_type_code", T.StringType()),
    T.StructField("road_type_name", T.StringType()),
    T.StructField("geometry", POINT),
])

ROADS = T.StructType([
    T.StructField("road_id", T.LongType()),
    T.StructField("ban_exceptions", T.StringType()),
    T.StructField("ban_code", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("object_id", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("effective_at", T.TimestampType()),
    T.StructField("regime_name", T.StringType()),
    T.StructField("regime", T.StringType()),
    T.StructField("implemented_at", T.TimestampType()),
    T.StructField("geometry", LINES),
])

# Declared string lengths of the curated tables, in characters.
STRING_LIMITS = {
    "foot_bike": {"weekday": 10},
    "motor": {"sensor_id": 10, "station_id": 10, "axis": 256, "direction": 100,
              "status": 20, "weekday": 10},
    "accidents": {"accident_uid": 256, "weekday": 10, "type_name": 256, "type_code": 4,
                  "severity_code": 4, "road_type_code": 5, "road_type_name": 256},
}

# Primary keys of the curated tables.
PRIMARY_KEYS = {"foot_bike": "id", "motor": "id", "accidents": "accident_uid", "roads": "road_id"}

# English weekday names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Signposted speed zones, slowest first.
SPEED_ZONES = ["T0", "T20", "T30", "T50", "T60", "T80", "T100"]
