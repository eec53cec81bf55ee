"""Spatial joins on a grid: points near line segments, nearest lines, nearby positions.

Spark has no spatial index, and a plain distance predicate between two tables
plans as a nested loop.  These operators give both sides equi-join keys:
every segment is listed in the grid cells its padded bounding box touches,
every point in its one cell, and the exact distance is then a filter on the
hash-joined candidates.  Long segments are cut into pieces no longer than a
cell before their cells are listed, so a long diagonal covers a strip of cells
rather than its whole bounding box; the distance is always measured on the
original segment, so results are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsight.functions.geo import point_segment_distance
from roadsight.session import ensure_checkpoint_dir

# Default grid cell, in degrees: about 75 m east-west and 111 m north-south in Zurich.
DEFAULT_CELL = 0.001


def line_segments(lines: DataFrame, id_col: str, geometry_col: str = "geometry",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per segment of consecutive vertices within a part of a line geometry.

    Columns: ``id_col``, ``keep``..., part, seq, x1, y1, x2, y2.  Parts are never
    joined to each other; parts with fewer than two vertices give no segment.
    """
    parts = lines.select(id_col, *keep, F.posexplode(geometry_col).alias("part", "vertices"))
    n = F.size("vertices")
    segs = parts.select(
        id_col, *keep, "part", "vertices",
        F.explode(F.when(n >= 2, F.sequence(F.lit(0), n - 2))).alias("seq"))
    a = F.get(F.col("vertices"), F.col("seq"))
    b = F.get(F.col("vertices"), F.col("seq") + 1)
    return segs.select(id_col, *keep, "part", "seq",
                       a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"))


def _cell(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


def segment_cells(segments: DataFrame, cell: float, pad: float) -> DataFrame:
    """Add ``cx``, ``cy``: each grid cell within ``pad`` of the segment, listed once.

    The segment is split into pieces at most one cell long; each piece's
    bounding box, grown by ``pad``, is listed cell by cell.
    """
    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    pieces = F.greatest(F.lit(1), F.ceil(length / F.lit(cell))).cast("int")
    with_piece = segments.withColumn("__k", pieces).withColumn(
        "__j", F.explode(F.sequence(F.lit(0), F.col("__k") - 1)))
    t0 = F.col("__j") / F.col("__k")
    t1 = (F.col("__j") + 1) / F.col("__k")
    px0 = F.col("x1") + (F.col("x2") - F.col("x1")) * t0
    px1 = F.when(F.col("__j") + 1 == F.col("__k"), F.col("x2")).otherwise(
        F.col("x1") + (F.col("x2") - F.col("x1")) * t1)
    py0 = F.col("y1") + (F.col("y2") - F.col("y1")) * t0
    py1 = F.when(F.col("__j") + 1 == F.col("__k"), F.col("y2")).otherwise(
        F.col("y1") + (F.col("y2") - F.col("y1")) * t1)
    boxed = with_piece.select(
        *segments.columns,
        _cell(F.least(px0, px1) - pad, cell).alias("__cx0"), _cell(F.greatest(px0, px1) + pad, cell).alias("__cx1"),
        _cell(F.least(py0, py1) - pad, cell).alias("__cy0"), _cell(F.greatest(py0, py1) + pad, cell).alias("__cy1"))
    cells = (boxed
             .withColumn("cx", F.explode(F.sequence("__cx0", "__cx1")))
             .withColumn("cy", F.explode(F.sequence("__cy0", "__cy1")))
             .drop("__cx0", "__cx1", "__cy0", "__cy1"))
    return cells.distinct()


def points_near_segments(points: DataFrame, segments: DataFrame, point_id: str, line_id: str,
                         threshold: float, cell: float = DEFAULT_CELL) -> DataFrame:
    """(point, line, distance) for every line closer than ``threshold``, strictly.

    ``points`` has ``point_id``, ``px``, ``py``; ``segments`` is
    :func:`line_segments` output.  The distance is the least over the line's
    segments; a point on a vertex shared by two segments gives one row.
    """
    pad = threshold * (1 + 1e-6) + 1e-9
    seg_cells = segment_cells(segments.select(line_id, "x1", "y1", "x2", "y2"), cell, pad)
    pts = points.select(point_id, "px", "py",
                        _cell(F.col("px"), cell).alias("cx"), _cell(F.col("py"), cell).alias("cy"))
    candidates = pts.join(seg_cells, ["cx", "cy"])
    dist = point_segment_distance(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"),
                                  F.col("x2"), F.col("y2"))
    near = candidates.select(point_id, line_id, dist.alias("distance")).where(F.col("distance") < threshold)
    return near.groupBy(point_id, line_id).agg(F.min("distance").alias("distance"))


def nearest_line(points: DataFrame, segments: DataFrame, point_id: str, line_id: str,
                 cell: float = DEFAULT_CELL) -> DataFrame:
    """For every point, the nearest line and its distance; ties go to the smallest line id.

    Search runs in rounds over growing grid cells.  In each round a point is
    compared with the segments listed in its cell and the eight around it,
    which holds every segment within one cell width of the point; when the
    best distance found is at most that width, no unseen segment can be
    nearer and the point is settled.  Unsettled points go to the next round
    with cells four times as wide, until all are settled.  Each round is one
    hash join; only points without a settled answer take part in the next one.
    Points and segments with a coordinate that is not a finite number take no
    part, and without segments no point has a nearest line.
    """
    ensure_checkpoint_dir(points.sparkSession)
    finite = lambda *names: reduce(lambda a, b: a & b, [F.abs(n) < float("inf") for n in names])
    pending = points.select(point_id, "px", "py").where(finite("px", "py"))
    segs = (segments.select(line_id, "x1", "y1", "x2", "y2").where(finite("x1", "y1", "x2", "y2"))
            .checkpoint(eager=True))
    if segs.isEmpty():
        pending = pending.limit(0)
    settled = None
    size = cell
    while True:
        seg_cells = segment_cells(segs, size, 0.0)
        pts = (pending
               .withColumn("__cx0", _cell(F.col("px"), size))
               .withColumn("__cy0", _cell(F.col("py"), size))
               .withColumn("cx", F.explode(F.sequence(F.col("__cx0") - 1, F.col("__cx0") + 1)))
               .withColumn("cy", F.explode(F.sequence(F.col("__cy0") - 1, F.col("__cy0") + 1))))
        dist = point_segment_distance(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"),
                                      F.col("x2"), F.col("y2"))
        cand = pts.join(seg_cells, ["cx", "cy"]).select(point_id, line_id, dist.alias("distance"))
        # The least (distance, line id) struct: nearest first, then smallest id.
        best = (cand.groupBy(point_id)
                .agg(F.min(F.struct("distance", line_id)).alias("b"))
                .select(point_id, F.col(f"b.{line_id}").alias(line_id), F.col("b.distance").alias("distance"))
                .checkpoint(eager=True))
        # A segment can be up to a cell width away and still unseen only when
        # the best candidate is farther than that width.
        done = best.where(F.col("distance") <= F.lit(size))
        settled = done if settled is None else settled.unionByName(done)
        pending = pending.join(done.select(point_id), point_id, "left_anti")
        # Cut the growing lineage of the pending points at each round.
        pending = pending.checkpoint(eager=True)
        if pending.isEmpty():
            break
        size *= 4
    return settled


def positions_within_band(left: DataFrame, right: DataFrame, band: float,
                          left_cols=("east", "north"), right_cols=("east", "north")) -> DataFrame:
    """Pairs of positions whose east and north offsets are each within ``band``, inclusive.

    Both inputs should be distinct positions.  Right positions are listed in
    the 3 x 3 cells of size ``band`` around their own, left positions in their
    one cell; the band is then an exact filter on the hash-joined pairs.
    Output: le, ln, re, rn.
    """
    le, ln = left_cols
    re_, rn = right_cols
    lpos = left.select(F.col(le).alias("le"), F.col(ln).alias("ln")).select(
        "le", "ln", _cell(F.col("le"), band).alias("cx"), _cell(F.col("ln"), band).alias("cy"))
    rpos = (right.select(F.col(re_).alias("re"), F.col(rn).alias("rn"))
            .withColumn("__cx", _cell(F.col("re"), band)).withColumn("__cy", _cell(F.col("rn"), band))
            .withColumn("cx", F.explode(F.sequence(F.col("__cx") - 1, F.col("__cx") + 1)))
            .withColumn("cy", F.explode(F.sequence(F.col("__cy") - 1, F.col("__cy") + 1)))
            .drop("__cx", "__cy"))
    joined = lpos.join(rpos, ["cx", "cy"])
    return joined.where((F.abs(F.col("le") - F.col("re")) <= band)
                        & (F.abs(F.col("ln") - F.col("rn")) <= band)).select("le", "ln", "re", "rn")
