"""Accidents near roads, road lengths and signposted speed zones.

Distances are planar in degrees of longitude and latitude, as the accident
and road geometries are stored.  The accident-road pairing is a grid hash
join (see :mod:`roadsight.operators.spatial`), never a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.functions.geo import haversine_km
from roadsight.operators.overlaps import covered_shares
from roadsight.operators.spatial import (DEFAULT_CELL, line_segments, nearest_line,
                                         points_near_segments)
from roadsight.plans import integrate
from roadsight.schemas import SPEED_ZONES
from roadsight.sources.store import TableStore, default_store

DEFAULT_THRESHOLD = 0.00001
#: Degrees that two drawings of one road may lie apart, about a centimetre.
SAME_LINE = 1e-7


# ------------------------------------------------------------------ building blocks

def located_points(accidents: DataFrame, *keep: str) -> DataFrame:
    """Accidents with a geometry, as (accident_uid, px, py, keep...)."""
    return (accidents.where(F.col("geometry").isNotNull()
                            & F.col("geometry.x").isNotNull() & F.col("geometry.y").isNotNull())
            .select("accident_uid", F.col("geometry.x").alias("px"), F.col("geometry.y").alias("py"), *keep))


def road_segments(roads: DataFrame) -> DataFrame:
    """One row per segment of every road part: road_id, part, seq, x1, y1, x2, y2."""
    return line_segments(roads, "road_id")


def zone_table(spark: SparkSession, zones: Sequence[str]) -> DataFrame:
    """The zone list as (zone, zone_order), 1-based in list order."""
    return spark.createDataFrame([(z, i + 1) for i, z in enumerate(zones)], "zone string, zone_order int")


def zones_containing(regime: Column, zones: Sequence[str]) -> Column:
    """Array of the zones whose text occurs in the regime, case ignored; empty for NULL."""
    upper = F.upper(regime)
    return F.coalesce(F.filter(F.array(*[F.lit(z) for z in zones]),
                               lambda z: F.contains(upper, F.upper(z))), F.array().cast("array<string>"))


def road_zones(roads: DataFrame, zones: Sequence[str]) -> DataFrame:
    """(road_id, zone) for every zone a road belongs to by substring match."""
    return roads.select("road_id", F.explode(zones_containing(F.col("regime"), zones)).alias("zone"))


def pairs(accidents: DataFrame, roads: DataFrame, threshold: float = DEFAULT_THRESHOLD,
          cell: float = DEFAULT_CELL) -> DataFrame:
    """(accident_uid, road_id, distance) for every road closer than ``threshold``."""
    return points_near_segments(located_points(accidents), road_segments(roads),
                                "accident_uid", "road_id", threshold, cell)


def part_lengths(parts: Column) -> tuple[Column, Column]:
    """Planar and haversine length of a line, summed over the segments of each part.

    Computed inside the row with higher-order functions, so measuring a road
    needs no shuffle.
    """
    def seg_sum(measure):
        def per_part(part):
            n = F.size(part)
            starts = F.slice(part, 1, F.greatest(n - 1, F.lit(0)))
            ends = F.slice(part, 2, F.greatest(n - 1, F.lit(0)))
            return F.aggregate(F.zip_with(starts, ends, measure), F.lit(0.0), lambda acc, v: acc + v)
        return F.aggregate(F.transform(parts, per_part), F.lit(0.0), lambda acc, v: acc + v)

    planar = seg_sum(lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"]))
    great_circle = seg_sum(lambda a, b: haversine_km(a["x"], a["y"], b["x"], b["y"]))
    return planar, great_circle


# ------------------------------------------------------------------ frame level

def lengths(roads: DataFrame) -> DataFrame:
    """Per road: parts, vertices, planar length in degrees and haversine length in km."""
    planar, great_circle = part_lengths(F.col("geometry"))
    return roads.select(
        "road_id", "regime",
        F.size("geometry").cast("int").alias("parts"),
        F.aggregate(F.transform("geometry", lambda p: F.size(p)), F.lit(0),
                    lambda acc, v: acc + v).cast("int").alias("vertices"),
        planar.alias("length_degrees"), great_circle.alias("length_km"))


def per_road(accidents: DataFrame, roads: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every road with the number of accidents closer than ``threshold``, zeros included."""
    counts = pairs(accidents, roads, threshold).groupBy("road_id").agg(F.count(F.lit(1)).alias("accidents"))
    return (roads.select("road_id", "regime").join(counts, "road_id", "left")
            .select("road_id", "regime", F.coalesce("accidents", F.lit(0)).cast("bigint").alias("accidents")))


def per_speed_zone(accidents: DataFrame, roads: DataFrame, zones: Sequence[str] = SPEED_ZONES,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per zone in list order: accident-road pairs and distinct accidents near its roads."""
    spark = roads.sparkSession
    zoned = pairs(accidents, roads, threshold).join(road_zones(roads, zones), "road_id")
    counted = zoned.groupBy("zone").agg(
        F.count(F.lit(1)).alias("accidents_total"),
        F.count_distinct("accident_uid").alias("distinct_accidents"))
    return (zone_table(spark, zones).join(counted, "zone", "left")
            .select("zone", "zone_order",
                    F.coalesce("accidents_total", F.lit(0)).cast("bigint").alias("accidents_total"),
                    F.coalesce("distinct_accidents", F.lit(0)).cast("bigint").alias("distinct_accidents"))
            .orderBy("zone_order"))


def length_per_zone(roads: DataFrame, zones: Sequence[str] = SPEED_ZONES) -> DataFrame:
    """Per zone: total road length by exact regime match, in millidegrees and km."""
    spark = roads.sparkSession
    measured = lengths(roads.where(F.col("regime").isin(*zones)))
    totals = measured.groupBy(F.col("regime").alias("zone")).agg(
        F.sum("length_degrees").alias("deg"), F.sum("length_km").alias("km"))
    return (zone_table(spark, zones).join(totals, "zone", "left")
            .select("zone",
                    F.bround(F.coalesce("deg", F.lit(0.0)) * 1000, 2).alias("length_millidegrees"),
                    F.coalesce("km", F.lit(0.0)).alias("length_km"), "zone_order")
            .orderBy("zone_order").drop("zone_order"))


def covered_length(roads: DataFrame, zones: Sequence[str] = SPEED_ZONES) -> DataFrame:
    """Per zone: kilometres of road by exact regime match, where a stretch that several roads share counts once."""
    segments = line_segments(roads.where(F.col("regime").isin(*zones)), "road_id", keep=("regime",))
    own = covered_shares(segments, "regime", SAME_LINE).select(
        F.col("regime").alias("zone"), (haversine_km(*map(F.col, ("x1", "y1", "x2", "y2"))) * (1 - F.col("covered"))).alias("km"))
    return (zone_table(roads.sparkSession, zones).join(own.groupBy("zone").agg(F.sum("km").alias("km")), "zone", "left")
            .orderBy("zone_order").select("zone", F.coalesce("km", F.lit(0.0)).alias("length_km")))


def nearest_roads(accidents: DataFrame, roads: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """For each located accident: the nearest road, its distance and its regime."""
    best = nearest_line(located_points(accidents), road_segments(roads), "accident_uid", "road_id", cell)
    return (best.join(roads.select("road_id", "regime"), "road_id")
            .select("accident_uid", "road_id", "distance", "regime"))


def zone_outlines(roads: DataFrame, zones: Sequence[str] = SPEED_ZONES) -> DataFrame:
    """Per zone, its distinct segments with the smaller end first and the road count.

    Zero-length segments are dropped; only identical segments merge.
    """
    segs = road_segments(roads).where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
    first = F.struct("x1", "y1") <= F.struct("x2", "y2")
    norm = segs.select(
        "road_id",
        F.when(first, F.col("x1")).otherwise(F.col("x2")).alias("x1"),
        F.when(first, F.col("y1")).otherwise(F.col("y2")).alias("y1"),
        F.when(first, F.col("x2")).otherwise(F.col("x1")).alias("x2"),
        F.when(first, F.col("y2")).otherwise(F.col("y1")).alias("y2"))
    return (norm.join(road_zones(roads, zones), "road_id")
            .groupBy("zone", "x1", "y1", "x2", "y2")
            .agg(F.count_distinct("road_id").alias("roads")))


def web_tile(lon: Column, lat: Column, zoom: int) -> tuple[Column, Column]:
    """Column and row of the web-map tile that holds a WGS84 position."""
    across = (lon + 180) / 360 * 2**zoom
    y = F.radians(lat)
    down = (1 - F.log(F.tan(y) + 1 / F.cos(y)) / F.pi()) / 2 * 2**zoom
    return F.floor(across).cast("int"), F.floor(down).cast("int")


def outline_tiles(outlines: DataFrame, zoom: int = 14) -> DataFrame:
    """Zone outlines by map tile, so that no row grows with the city.

    A segment belongs to the tile of its first end and is never cut; the
    coordinates of a tile are in ascending order.
    """
    tile_x, tile_y = web_tile(F.col("x1"), F.col("y1"), zoom)
    ordered = F.sort_array(F.collect_list(F.struct("x1", "y1", "x2", "y2")))
    lines = F.transform(ordered, lambda s: F.array(F.array(s["x1"], s["y1"]), F.array(s["x2"], s["y2"])))
    return (outlines.groupBy("zone", tile_x.alias("tile_x"), tile_y.alias("tile_y"))
            .agg(F.count(F.lit(1)).alias("segments"), lines.alias("coordinates")))


def outline_features(tiles: DataFrame) -> DataFrame:
    """One GeoJSON MultiLineString feature per row of :func:`outline_tiles`: zone, feature."""
    return tiles.select("zone", F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.struct("zone", "tile_x", "tile_y").alias("properties"),
        F.struct(F.lit("MultiLineString").alias("type"), "coordinates").alias("geometry"))).alias("feature"))


def write_outlines(store: TableStore, outlines: DataFrame, zoom: int = 14) -> DataFrame:
    """Publish zone outlines as GeoJSON, one feature per line of text; return the tiles read back."""
    store.replace("zone_outlines_geojson", outline_features(outline_tiles(outlines, zoom)).select("feature"), fmt="text")
    parsed = F.from_json("feature", """properties struct<zone:string,tile_x:int,tile_y:int>,
        geometry struct<coordinates:array<array<array<double>>>>""")
    return (store.read("zone_outlines_geojson").select(parsed.alias("f"))
            .select("f.properties.*", F.size("f.geometry.coordinates").cast("bigint").alias("segments"), "f.geometry.coordinates"))


def severity_near_zones(labeled: DataFrame, roads: DataFrame, zones: Sequence[str] = SPEED_ZONES,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct accidents near each zone's roads, by severity label."""
    near = pairs(labeled, roads, threshold).join(road_zones(roads, zones), "road_id")
    zone_acc = near.select("zone", "accident_uid").distinct()
    return (zone_acc.join(labeled.select("accident_uid", "severity"), "accident_uid")
            .groupBy("zone", "severity").agg(F.count(F.lit(1)).alias("accidents")))


def accident_density(accidents: DataFrame, roads: DataFrame, zones: Sequence[str] = SPEED_ZONES,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per zone: distinct nearby accidents, road km, and accidents per km."""
    spark = roads.sparkSession
    near = (pairs(accidents, roads, threshold).join(road_zones(roads, zones), "road_id")
            .groupBy("zone").agg(F.count_distinct("accident_uid").alias("distinct_accidents")))
    km = (lengths(roads).join(road_zones(roads, zones), "road_id")
          .groupBy("zone").agg(F.sum("length_km").alias("length_km")))
    out = (zone_table(spark, zones).join(near, "zone", "left").join(km, "zone", "left")
           .select("zone", "zone_order",
                   F.coalesce("distinct_accidents", F.lit(0)).cast("bigint").alias("distinct_accidents"),
                   F.coalesce("length_km", F.lit(0.0)).alias("length_km")))
    return (out.withColumn("accidents_per_km",
                           F.when(F.col("length_km") != 0, F.col("distinct_accidents") / F.col("length_km")))
            .orderBy("zone_order").drop("zone_order"))


# ---------------------------------------------------------------------- jobs

def accident_road_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accident with every road closer than 0.00001 planar degrees."""
    return pairs(integrate.accidents(spark, data_dir), integrate.roads(spark, data_dir))


def accidents_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents closer than the threshold, per road, zeros included."""
    return per_road(integrate.accidents(spark, data_dir), integrate.roads(spark, data_dir))


def accidents_per_speed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident-road pairs and distinct accidents near the roads of each speed zone."""
    return per_speed_zone(integrate.accidents(spark, data_dir), integrate.road_lines(spark, data_dir))


def road_length_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total road length per speed zone, by exact regime match."""
    return length_per_zone(integrate.road_lines(spark, data_dir))


def road_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every road's planar and great-circle length."""
    return lengths(integrate.roads(spark, data_dir))


def accident_nearest_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located accident's nearest road and the distance to it."""
    return nearest_roads(integrate.accidents(spark, data_dir), integrate.roads(spark, data_dir))


def speed_zone_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the distinct segments of each speed zone's roads, also as GeoJSON; return the segments."""
    store = default_store(spark)
    store.replace("speed_zone_outlines", zone_outlines(integrate.road_lines(spark, data_dir)))
    write_outlines(store, store.read("speed_zone_outlines"))
    return store.read("speed_zone_outlines")


def zone_outline_tiles_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outlines of the speed zones as GeoJSON by map tile; return the tiles read back."""
    return write_outlines(default_store(spark), zone_outlines(integrate.road_lines(spark, data_dir)))


def severity_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accidents near each speed zone's roads, split by severity label."""
    return severity_near_zones(integrate.accidents_labeled_rows(spark, data_dir),
                               integrate.road_lines(spark, data_dir))


def zone_accident_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents near roads per kilometre of road, per speed zone."""
    return accident_density(integrate.accidents(spark, data_dir), integrate.road_lines(spark, data_dir))


# ------------------------------------------------------- reference SQL (DuckDB)
# Brute-force statements over the raw tables: every accident against every
# segment.  They define the results; the jobs above reach them by grid joins.

ROAD_SEGMENTS_SQL = """
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY objectid) AS BIGINT) AS road_id,
                  temporegime_technical AS regime, geometry.coordinates AS parts
           FROM road_speed_features),
p AS (SELECT road_id, regime, unnest(parts) AS part FROM r),
i AS (SELECT road_id, regime, part, unnest(generate_series(1, len(part) - 1)) AS i FROM p)
SELECT road_id, regime, part[i][1] AS x1, part[i][2] AS y1, part[i + 1][1] AS x2, part[i + 1][2] AS y2
FROM i
"""

ACCIDENT_ROAD_PAIRS_SQL = f"""
WITH s AS ({ROAD_SEGMENTS_SQL}),
a AS (SELECT accident_uid, geometry.coordinates[1] AS px, geometry.coordinates[2] AS py
      FROM accident_features WHERE geometry IS NOT NULL),
d AS (SELECT accident_uid, road_id, px, py, x1, y1, x2 - x1 AS dx, y2 - y1 AS dy FROM a, s),
t AS (SELECT *, CASE WHEN dx * dx + dy * dy = 0 THEN 0.0
                     ELSE least(greatest(((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy), 0.0), 1.0)
                END AS t FROM d)
SELECT accident_uid, road_id, min(sqrt(power(px - (x1 + t * dx), 2) + power(py - (y1 + t * dy), 2))) AS distance
FROM t GROUP BY accident_uid, road_id
HAVING min(sqrt(power(px - (x1 + t * dx), 2) + power(py - (y1 + t * dy), 2))) < 0.00001
"""

ACCIDENTS_PER_ROAD_SQL = f"""
WITH p AS ({ACCIDENT_ROAD_PAIRS_SQL}),
r AS (SELECT CAST(row_number() OVER (ORDER BY objectid) AS BIGINT) AS road_id,
             temporegime_technical AS regime FROM road_speed_features)
SELECT r.road_id, r.regime, count(p.accident_uid) AS accidents
FROM r LEFT JOIN p ON r.road_id = p.road_id GROUP BY r.road_id, r.regime
"""

_ZONES_SQL = "(VALUES ('T0', 1), ('T20', 2), ('T30', 3), ('T50', 4), ('T60', 5), ('T80', 6), ('T100', 7)) z(zone, zone_order)"

ACCIDENTS_PER_SPEED_ZONE_SQL = f"""
WITH p AS ({ACCIDENT_ROAD_PAIRS_SQL}),
r AS (SELECT CAST(row_number() OVER (ORDER BY objectid) AS BIGINT) AS road_id,
             temporegime_technical AS regime FROM road_speed_features),
zp AS (SELECT z.zone, p.accident_uid FROM {_ZONES_SQL}
       JOIN r ON contains(upper(r.regime), z.zone) JOIN p ON p.road_id = r.road_id)
SELECT z.zone, CAST(z.zone_order AS INTEGER) AS zone_order,
       count(zp.accident_uid) AS accidents_total, count(DISTINCT zp.accident_uid) AS distinct_accidents
FROM {_ZONES_SQL} LEFT JOIN zp ON z.zone = zp.zone
GROUP BY z.zone, z.zone_order ORDER BY z.zone_order
"""

ROAD_LENGTHS_SQL = f"""
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY objectid) AS BIGINT) AS road_id,
                  temporegime_technical AS regime, geometry.coordinates AS parts FROM road_speed_features),
s AS ({ROAD_SEGMENTS_SQL}),
m AS (SELECT road_id, sum(sqrt(power(x2 - x1, 2) + power(y2 - y1, 2))) AS length_degrees,
             sum(2 * 6371.0088 * asin(least(sqrt(power(sin(radians(y2 - y1) / 2), 2)
                 + cos(radians(y1)) * cos(radians(y2)) * power(sin(radians(x2 - x1) / 2), 2)), 1)))
               AS length_km
      FROM s GROUP BY road_id)
SELECT r.road_id, r.regime, CAST(len(parts) AS INTEGER) AS parts,
       CAST(list_sum(list_transform(parts, lambda p: len(p))) AS INTEGER) AS vertices,
       coalesce(length_degrees, 0.0) AS length_degrees, coalesce(length_km, 0.0) AS length_km
FROM r LEFT JOIN m ON r.road_id = m.road_id
"""

ROAD_LENGTH_PER_ZONE_SQL = f"""
WITH l AS ({ROAD_LENGTHS_SQL})
SELECT z.zone, round_even(coalesce(sum(l.length_degrees), 0.0) * 1000, 2) AS length_millidegrees,
       coalesce(sum(l.length_km), 0.0) AS length_km
FROM {_ZONES_SQL} LEFT JOIN l ON l.regime = z.zone
GROUP BY z.zone, z.zone_order ORDER BY z.zone_order
"""
