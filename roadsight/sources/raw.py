"""Readers for the raw source tables kept as Parquet in one folder.

Each table is read with its declared schema, so column pruning and filters
reach the Parquet scan and a drifting file fails instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight import schemas


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir/<name>.parquet``."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def foot_bike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pedestrian and bicycle counter lines, one row per CSV line, with their file."""
    return read_raw(spark, data_dir, "foot_bike_readings")


def motor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motor-traffic counter lines, one row per CSV line, with their file."""
    return read_raw(spark, data_dir, "motor_readings")


def accident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident GeoJSON features, properties as text and a Point geometry."""
    return read_raw(spark, data_dir, "accident_features")


def road_speed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signposted-speed GeoJSON line features."""
    return read_raw(spark, data_dir, "road_speed_features")


def source_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the download manifests."""
    return read_raw(spark, data_dir, "source_urls")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files present in the download folder."""
    return read_raw(spark, data_dir, "landed_files")
