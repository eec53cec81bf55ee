"""Connected structures: road stretches and accident hotspots.

Both are connected components of a link relation.  Links are produced
without pairing every member of a group: roads meeting at a vertex link to
the smallest road there, and accidents at one position collapse into one
position node before nearby positions are linked on a grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.operators.components import connected_components
from roadsight.operators.spatial import positions_within_band
from roadsight.plans import integrate

POSITION_SHIFT = 1 << 22  # LV95 northings stay below 2^22 metres


def stretches(roads: DataFrame) -> DataFrame:
    """Per road with a regime: its connected stretch of equal-regime roads sharing vertices."""
    typed = roads.where(F.col("regime").isNotNull()).select("road_id", "regime", "geometry")
    vertices = (typed.select("road_id", "regime", F.explode(F.flatten("geometry")).alias("v"))
                .select("road_id", "regime", F.col("v.x").alias("x"), F.col("v.y").alias("y"))
                .distinct())
    hubs = vertices.groupBy("regime", "x", "y").agg(F.min("road_id").alias("hub"))
    edges = (vertices.join(hubs, ["regime", "x", "y"])
             .where(F.col("road_id") != F.col("hub"))
             .select(F.col("road_id").alias("src"), F.col("hub").alias("dst")))
    comp = connected_components(edges)
    labeled = (typed.select("road_id", "regime")
               .join(comp.withColumnRenamed("node", "road_id"), "road_id", "left")
               .withColumn("component_id", F.coalesce("component", "road_id")))
    sizes = labeled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labeled.join(sizes, "component_id").select("road_id", "regime", "component_id", "component_size")


def hotspots(accidents: DataFrame, radius: float = 25.0, least_size: int = 5) -> DataFrame:
    """Clusters of accidents chained by distances of at most ``radius`` metres.

    One row per cluster of at least ``least_size`` accidents, identified by
    its smallest accident id.
    """
    acc = accidents.where(F.col("east").isNotNull() & F.col("north").isNotNull()).select(
        "accident_uid", "year", "east", "north",
        (F.col("east").cast("long") * POSITION_SHIFT + F.col("north")).alias("node"))
    positions = acc.select("east", "north").distinct()
    near = positions_within_band(positions, positions, radius).where(
        F.hypot((F.col("le") - F.col("re")).cast("double"), (F.col("ln") - F.col("rn")).cast("double")) <= radius)
    edges = (near.select((F.col("le").cast("long") * POSITION_SHIFT + F.col("ln")).alias("src"),
                         (F.col("re").cast("long") * POSITION_SHIFT + F.col("rn")).alias("dst"))
             .where(F.col("src") < F.col("dst")))
    comp = connected_components(edges)
    member = (acc.join(comp, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    clusters = member.groupBy("component").agg(
        F.min("accident_uid").alias("cluster_id"), F.count(F.lit(1)).alias("accidents"),
        F.avg("east").alias("mean_east"), F.avg("north").alias("mean_north"),
        F.count_distinct("year").alias("years"))
    return clusters.where(F.col("accidents") >= least_size).select(
        "cluster_id", "accidents", "mean_east", "mean_north", "years")


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected stretches of equal-regime roads touching at shared vertices."""
    return stretches(integrate.roads(spark, data_dir))


def accident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspots: clusters of at least 5 accidents chained within 25 m."""
    return hotspots(integrate.accidents(spark, data_dir))
