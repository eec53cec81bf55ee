"""Map datasets: heat-map points, weighted frames, toggle layers and a density grid.

All layers come from one scan of the accidents: an accident is tagged with
every layer it belongs to and the tags are exploded, instead of one query
per layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.plans import integrate, traffic, zones
from roadsight.sources.store import default_store

DEFAULT_YEARS = (2011, 2022)

# Heat layers: (layer name, flag column or None for all accidents).
HEAT_LAYERS = [("all", None), ("bicycle", "bicycle"), ("pedestrian", "pedestrian"),
               ("motorcycle", "motorcycle")]

# Layers of the time-slider map: (layer, flag, weight, title prefix before the year).
FRAME_LAYERS = [("all", None, 0.5, ""), ("bicycle", "bicycle", 0.1, "Bicycles: "),
                ("pedestrian", "pedestrian", 0.5, "Pedestrians: ")]

# Layers of the toggle map: (layer name, flag column or None).
TOGGLE_LAYERS = [("All", None), ("bicycles", "bicycle"), ("pedestrians", "pedestrian")]


class EmptyLayerError(RuntimeError):
    """A heat-map layer has no input points."""


def heat_points_of(accidents: DataFrame, flag: str | None = None) -> DataFrame:
    """(latitude, longitude, year) of located accidents, optionally those with ``flag`` true."""
    df = accidents if flag is None else accidents.where(F.col(flag))
    return (df.select(F.col("geometry.y").alias("latitude"), F.col("geometry.x").alias("longitude"), "year")
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("year").isNotNull()))


def _located(accidents: DataFrame) -> DataFrame:
    return accidents.where(F.col("geometry.y").isNotNull() & F.col("geometry.x").isNotNull()
                           & F.col("year").isNotNull())


def _tagged(accidents: DataFrame, layers: Sequence[tuple]) -> DataFrame:
    """Located accidents exploded to one row per layer they belong to (``layer_no``)."""
    tags = F.array(*[F.when(F.lit(True) if flag is None else F.coalesce(F.col(flag), F.lit(False)),
                            F.lit(i)) for i, (_, flag, *_) in enumerate(layers)])
    return _located(accidents).select(
        F.col("geometry.y").alias("latitude"), F.col("geometry.x").alias("longitude"), "year",
        F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("layer_no"))


def layer_counts(accidents: DataFrame) -> DataFrame:
    """Points per heat layer, always one row for each of the four layers."""
    counts = _located(accidents).agg(*[
        (F.count(F.lit(1)) if flag is None else F.count_if(F.col(flag))).alias(name)
        for name, flag in HEAT_LAYERS])
    stacked = F.array(*[F.struct(F.lit(name).alias("layer"), F.col(name).alias("points"))
                        for name, _ in HEAT_LAYERS])
    return (counts.select(F.inline(stacked))
            .select("layer", "points", (F.col("points") > 0).alias("non_empty")))


def _refuse_empty_layers(accidents: DataFrame) -> None:
    """Fail when a layer of the time-slider map has no points at all."""
    counts = {r.layer: r.points for r in layer_counts(accidents).collect()}
    empty = [name for name, *_ in FRAME_LAYERS if not counts.get(name)]
    if empty:
        raise EmptyLayerError(f"heat layers without points: {', '.join(empty)}")


def frames(accidents: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, check: bool = True) -> DataFrame:
    """One weighted frame per (layer, year) of the range, empty years kept.

    A frame lists its points sorted by latitude, then longitude.  With
    ``check`` the job first fails when a layer has no points at all.
    """
    spark = accidents.sparkSession
    if check:
        _refuse_empty_layers(accidents)
    tagged = _tagged(accidents, FRAME_LAYERS).where(F.col("year").between(years[0], years[1]))
    weights = F.array(*[F.lit(w) for _, _, w, _ in FRAME_LAYERS])
    grouped = tagged.groupBy("layer_no", "year").agg(F.sort_array(F.collect_list(
        F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                 F.get(weights, F.col("layer_no")).alias("weight")))).alias("points"))
    spine = spark.createDataFrame([(i, name, prefix) for i, (name, _, _, prefix) in enumerate(FRAME_LAYERS)],
                                  "layer_no int, layer string, prefix string").select(
        "layer_no", "layer", "prefix", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year"))
    empty = F.array().cast("array<struct<lat:double,lon:double,weight:double>>")
    return (spine.join(grouped, ["layer_no", "year"], "left")
            .select("layer", F.col("year").cast("int").alias("year"),
                    F.concat(F.col("prefix"), F.col("year").cast("string")).alias("title"),
                    F.coalesce("points", empty).alias("points")))


def tile_pyramid(accidents: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, zooms: tuple[int, int] = (10, 16)) -> DataFrame:
    """Weighted heat maps per layer and year, cut into web-map tiles for each zoom level.

    A tile holds one weight for each of its cells that has points; cells are the
    tiles six levels further down, so a tile has 4096 at most, however many points
    there are.  Points are counted once in the cells of the deepest level, which
    then add up to those above.  Points beyond 85 degrees north or south lie outside
    the map.  Fails when a layer has no points at all.
    """
    _refuse_empty_layers(accidents)
    points = _tagged(accidents, FRAME_LAYERS).where(
        F.col("year").between(years[0], years[1]) & F.col("latitude").between(-85, 85))
    cell_x, cell_y = zones.web_tile(F.col("longitude"), F.col("latitude"), zooms[1] + 6)
    deepest = points.groupBy("layer_no", "year", cell_x.alias("x"), cell_y.alias("y")).agg(F.count(F.lit(1)).alias("points"))
    above = lambda place: F.call_function("shiftright", F.col(place), F.lit(zooms[1]) - F.col("zoom")).alias(f"cell_{place}")
    cells = (deepest.withColumn("zoom", F.explode(F.sequence(F.lit(zooms[0]), F.lit(zooms[1]))))
             .groupBy("layer_no", "year", "zoom", above("x"), above("y")).agg(F.sum("points").alias("points")))
    names, weights = (F.array(*[F.lit(layer[i]) for layer in FRAME_LAYERS]) for i in (0, 2))
    return cells.groupBy("layer_no", "year", "zoom", *(F.shiftright(f"cell_{c}", 6).alias(f"tile_{c}") for c in "xy")).agg(
        F.sum("points").alias("points"),
        F.sort_array(F.collect_list(F.struct("cell_x", "cell_y", (F.col("points") * F.get(weights, F.col("layer_no"))).alias("weight")))).alias("cells")
    ).select(F.get(names, F.col("layer_no")).alias("layer"), "year", "zoom", "tile_x", "tile_y", "points", "cells")


def year_layers(accidents: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Unweighted points tagged ``<layer> in <year>``, one row per point and layer."""
    names = F.array(*[F.lit(name) for name, _ in TOGGLE_LAYERS])
    layers = [(name, flag, None, None) for name, flag in TOGGLE_LAYERS]
    tagged = _tagged(accidents, layers).where(F.col("year").between(years[0], years[1]))
    return tagged.select(
        F.concat(F.get(names, F.col("layer_no")), F.lit(" in "), F.col("year").cast("string")).alias("layer"),
        "year", "latitude", "longitude")


def grid(accidents: DataFrame, size: int = 100) -> DataFrame:
    """Accident counts per grid cell of ``size`` metres and year."""
    cell_e = (F.floor(F.col("east") / size) * size).cast("int")
    cell_n = (F.floor(F.col("north") / size) * size).cast("int")
    return accidents.groupBy("year", cell_e.alias("cell_east"), cell_n.alias("cell_north")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(F.col("bicycle")).alias("bicycle"),
        F.count_if(F.col("pedestrian")).alias("pedestrian"))


def _point_feature(lon: Column, lat: Column, props: dict) -> Column:
    return F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[v.alias(k) for k, v in props.items()]).alias("properties"),
        F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates")).alias("geometry")))


def map_features(accidents: DataFrame, roads: DataFrame, motor: DataFrame, totals: DataFrame,
                 years: tuple[int, int] = DEFAULT_YEARS, zoom: int = 14) -> DataFrame:
    """Every feature of the time map and the toggle map as (map, layer, feature GeoJSON).

    Heat points stay one feature per point (weighted on the time map), zone
    outlines are MultiLineStrings per zone and tile, and counting stations
    are points carrying their averages.
    """
    weights = F.array(*[F.lit(w) for _, _, w, _ in FRAME_LAYERS])
    titles = F.array(*[F.lit(p) for _, _, _, p in FRAME_LAYERS])
    timed = (_tagged(accidents, FRAME_LAYERS).where(F.col("year").between(years[0], years[1]))
             .select(F.lit("time").alias("map"),
                     F.concat(F.get(titles, F.col("layer_no")), F.col("year").cast("string")).alias("layer"),
                     _point_feature(F.col("longitude"), F.col("latitude"),
                                    {"year": F.col("year"), "weight": F.get(weights, F.col("layer_no"))})
                     .alias("feature")))
    toggled = (year_layers(accidents, years)
               .select(F.lit("toggle").alias("map"), "layer",
                       _point_feature(F.col("longitude"), F.col("latitude"), {"year": F.col("year")})
                       .alias("feature")))
    outlines = zones.outline_features(zones.outline_tiles(zones.zone_outlines(roads), zoom))
    outline_rows = outlines.select(F.lit("both").alias("map"), F.concat(F.lit("zone "), F.col("zone")).alias("layer"),
                                   "feature")
    motor_layer = traffic.motor_stations(motor).where(F.col("lon").isNotNull())
    motor_rows = motor_layer.select(
        F.lit("toggle").alias("map"), F.lit("motor stations").alias("layer"),
        _point_feature(F.col("lon"), F.col("lat"), {"station_id": F.col("station_id"),
                                                    "average": F.col("average_rounded"),
                                                    "label": F.col("label")}).alias("feature"))
    fb_layer = traffic.foot_bike_stations(totals).where(F.col("lon").isNotNull())
    fb_rows = fb_layer.select(
        F.lit("toggle").alias("map"), F.lit("foot/bike stations").alias("layer"),
        _point_feature(F.col("lon"), F.col("lat"), {"average_bike": F.col("average_bike_rounded"),
                                                    "average_foot": F.col("average_foot_rounded")})
        .alias("feature"))
    return timed.unionByName(toggled).unionByName(outline_rows).unionByName(motor_rows).unionByName(fb_rows)


# ---------------------------------------------------------------------- jobs

def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude, longitude and year of every located accident."""
    return heat_points_of(integrate.accidents(spark, data_dir))


def heat_points_bicycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map points of accidents involving bicycles."""
    return heat_points_of(integrate.accidents(spark, data_dir), "bicycle")


def heat_points_pedestrian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map points of accidents involving pedestrians."""
    return heat_points_of(integrate.accidents(spark, data_dir), "pedestrian")


def heat_points_motorcycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map points of accidents involving motorcycles."""
    return heat_points_of(integrate.accidents(spark, data_dir), "motorcycle")


def heat_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted heat-map frames per layer and year 2011-2022, empty years kept."""
    return frames(integrate.accidents(spark, data_dir))


def heat_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles of the yearly heat maps for zoom levels 10 to 16."""
    return tile_pyramid(integrate.accidents(spark, data_dir))


def heat_year_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish toggle-layer points partitioned by layer and year; return them."""
    store = default_store(spark)
    points = year_layers(integrate.accidents(spark, data_dir))
    base = store.version("heat_year_layers")
    path = store.stage("heat_year_layers", points, partition_by=("layer", "year"))
    store.commit("heat_year_layers", [path], points.schema, "replace", expected_version=base,
                 partitioned_by=["layer", "year"])
    return store.read("heat_year_layers").select("layer", "year", "latitude", "longitude")


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident counts per 100 m grid cell and year."""
    return grid(integrate.accidents(spark, data_dir))


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per heat layer and whether the layer has any."""
    return layer_counts(integrate.accidents(spark, data_dir))


def map_layer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All features of the time map and the toggle map as GeoJSON text per row."""
    return map_features(integrate.accidents(spark, data_dir), integrate.roads(spark, data_dir),
                        integrate.motor_lines(spark, data_dir), integrate.foot_bike_total_lines(spark, data_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

_ACC = f"({integrate.ACCIDENTS_SQL})"

HEAT_POINTS_SQL = f"""
SELECT geometry.y AS latitude, geometry.x AS longitude, year FROM {_ACC}
WHERE geometry.y IS NOT NULL AND geometry.x IS NOT NULL AND year IS NOT NULL
"""
HEAT_POINTS_BICYCLE_SQL = HEAT_POINTS_SQL + " AND bicycle"
HEAT_POINTS_PEDESTRIAN_SQL = HEAT_POINTS_SQL + " AND pedestrian"
HEAT_POINTS_MOTORCYCLE_SQL = HEAT_POINTS_SQL + " AND motorcycle"

HEAT_GRID_SQL = f"""
SELECT year, CAST(floor(east / 100) * 100 AS INTEGER) AS cell_east,
       CAST(floor(north / 100) * 100 AS INTEGER) AS cell_north, count(*) AS accidents,
       count(*) FILTER (WHERE bicycle) AS bicycle, count(*) FILTER (WHERE pedestrian) AS pedestrian
FROM {_ACC} GROUP BY 1, 2, 3
"""

HEAT_YEAR_LAYERS_SQL = f"""
WITH p AS ({HEAT_POINTS_SQL.replace('SELECT geometry.y', 'SELECT bicycle, pedestrian, geometry.y')})
SELECT 'All in ' || year AS layer, year, latitude, longitude FROM p WHERE year BETWEEN 2011 AND 2022
UNION ALL SELECT 'bicycles in ' || year, year, latitude, longitude FROM p
  WHERE bicycle AND year BETWEEN 2011 AND 2022
UNION ALL SELECT 'pedestrians in ' || year, year, latitude, longitude FROM p
  WHERE pedestrian AND year BETWEEN 2011 AND 2022
"""

CHECK_NON_EMPTY_SQL = f"""
WITH p AS ({HEAT_POINTS_SQL.replace('SELECT geometry.y', 'SELECT bicycle, pedestrian, motorcycle, geometry.y')}),
c AS (SELECT 'all' AS layer, count(*) AS points FROM p
      UNION ALL SELECT 'bicycle', count(*) FILTER (WHERE bicycle) FROM p
      UNION ALL SELECT 'pedestrian', count(*) FILTER (WHERE pedestrian) FROM p
      UNION ALL SELECT 'motorcycle', count(*) FILTER (WHERE motorcycle) FROM p)
SELECT layer, points, points > 0 AS non_empty FROM c
"""
