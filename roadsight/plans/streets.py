"""Accidents by street, and before and after a change of the signposted speed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.functions.labels import length_label
from roadsight.plans import integrate, zones
from roadsight.schemas import SPEED_ZONES


def rank_streets(accidents: DataFrame, roads: DataFrame, threshold: float = zones.DEFAULT_THRESHOLD) -> DataFrame:
    """Per street name: its roads, distinct accidents near them, length, accidents per km and rank.

    Blanks around a name are ignored; roads without a name belong to no street.
    Streets with equally many accidents share a rank.
    """
    named = roads.withColumn("street_name", F.trim("street_name")).where("street_name != ''")
    streets = (named.select("street_name", zones.part_lengths(F.col("geometry"))[1].alias("length_km")).groupBy("street_name")
               .agg(F.count(F.lit(1)).alias("roads"), F.sum("length_km").alias("length_km")))
    near = (zones.pairs(accidents, named, threshold).join(named.select("road_id", "street_name"), "road_id")
            .groupBy("street_name").agg(F.count_distinct("accident_uid").alias("accidents")))
    counted = streets.join(near, "street_name", "left").fillna(0, ["accidents"])
    # Few distinct counts are put in order, not the streets.
    above = Window.orderBy(F.desc("accidents")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counted.groupBy("accidents").agg(F.count(F.lit(1)).alias("n")).select(
        "accidents", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank"))
    return counted.join(ranks, "accidents").select(
        "street_name", "roads", "accidents", "length_km", length_label(F.col("length_km")).alias("length_label"),
        F.when(F.col("length_km") != 0, F.col("accidents") / F.col("length_km")).alias("accidents_per_km"), "rank")


def utc_month(time: Column) -> Column:
    """Months since year 0 of a timestamp in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def change_effect(accidents: DataFrame, roads: DataFrame, span: int = 24, zone_list: Sequence[str] = SPEED_ZONES,
                  threshold: float = zones.DEFAULT_THRESHOLD) -> DataFrame:
    """Per zone: accidents near its roads in the ``span`` months before and after their speed took effect.

    The month of the change belongs to neither side.  Only roads count whose two
    spans lie within the months that have accidents.
    """
    dated = accidents.withColumn("month_no", F.col("year") * 12 + F.col("month") - 1)
    first, last = dated.agg(F.min("month_no"), F.max("month_no")).first()
    changed = roads.withColumn("change", utc_month(F.col("implemented_at"))).where(
        (F.col("change") - span >= F.lit(first)) & (F.col("change") + span <= F.lit(last)))
    # One row per road and zone, with the month that its accidents are compared with.
    zoned = changed.select("road_id", "change", F.explode(zones.zones_containing(F.col("regime"), zone_list)).alias("zone"))
    after = F.col("month_no") - F.col("change")
    near = (zones.pairs(dated, changed, threshold).join(dated.select("accident_uid", "month_no"), "accident_uid")
            .join(zoned, "road_id").groupBy("zone")
            .agg(F.count_if(after.between(-span, -1)).alias("accidents_before"),
                 F.count_if(after.between(1, span)).alias("accidents_after")))
    counts = zoned.groupBy("zone").agg(F.count(F.lit(1)).alias("roads"))
    return (zones.zone_table(roads.sparkSession, zone_list).join(counts, "zone", "left").join(near, "zone", "left")
            .fillna(0, ["roads", "accidents_before", "accidents_after"])
            .select("zone", "roads", "accidents_before", "accidents_after",
                    F.when(F.col("accidents_before") != 0,
                           F.col("accidents_after") / F.col("accidents_before") - 1).alias("change")))


# ---------------------------------------------------------------------- jobs

def street_accident_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets ranked by the accidents on them, with length and accidents per kilometre."""
    return rank_streets(integrate.accidents(spark, data_dir), integrate.road_lines(spark, data_dir))


def speed_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents near roads in the two years before and after a speed change, per zone."""
    return change_effect(integrate.accidents(spark, data_dir), integrate.road_lines(spark, data_dir))
