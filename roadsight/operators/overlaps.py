"""How much of a line network lies under other lines of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.operators.spatial import DEFAULT_CELL, segment_cells

ENDS = ["x1", "y1", "x2", "y2"]


def covered_shares(segments: DataFrame, group: str, tolerance: float, cell: float = DEFAULT_CELL) -> DataFrame:
    """Distinct segments of each group with the share of their length that longer ones cover.

    A segment is covered where it lies beside a longer one of its group, with both ends
    within ``tolerance`` of the straight line through that one.  So a stretch that many
    segments share is left uncovered in exactly one of them, and the uncovered
    lengths add up to the length of the network.  Returns ``group``, the ends in a
    fixed order and ``covered``, from 0 to 1; segments without length are left out.

    Segments meet in the grid cells they cross.  Equal ones are collapsed before, whatever their direction.
    """
    ends = [F.array("x1", "y1"), F.array("x2", "y2")]
    low, high = F.least(*ends), F.greatest(*ends)
    lines = segments.where(low != high).select(
        group, low[0].alias("x1"), low[1].alias("y1"), high[0].alias("x2"), high[1].alias("y2")).distinct()
    cells = segment_cells(lines, cell, tolerance).withColumn("size", F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
    longer = cells.withColumnsRenamed({name: f"_{name}" for name in [*ENDS, "size"]})
    pairs = cells.join(longer, [group, "cx", "cy"]).where(
        F.array("_size", *(f"_{c}" for c in ENDS)) > F.array("size", *ENDS))

    dx, dy = (F.col("_x2") - F.col("_x1")) / F.col("_size"), (F.col("_y2") - F.col("_y1")) / F.col("_size")
    placed = pairs.select(group, *ENDS, "_size", *(column for end in "12" for column in (
        ((F.col(f"x{end}") - F.col("_x1")) * dx + (F.col(f"y{end}") - F.col("_y1")) * dy).alias(f"along{end}"),
        F.abs((F.col(f"x{end}") - F.col("_x1")) * dy - (F.col(f"y{end}") - F.col("_y1")) * dx).alias(f"away{end}"))))
    beside = placed.where((F.col("away1") <= tolerance) & (F.col("away2") <= tolerance) & (F.col("along1") != F.col("along2")))
    # Where the longer segment begins and ends, as shares of the way along the shorter one.
    begin = -F.col("along1") / (F.col("along2") - F.col("along1"))
    end = (F.col("_size") - F.col("along1")) / (F.col("along2") - F.col("along1"))
    stretches = beside.select(group, *ENDS, F.struct(F.greatest(F.lit(0.0), F.least(begin, end)).alias("a"),
                                                     F.least(F.lit(1.0), F.greatest(begin, end)).alias("b")).alias("stretch")).where("stretch.a < stretch.b")
    nothing = lines.withColumn("stretch", F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("b")))
    start = F.struct(F.lit(0.0).alias("reached"), F.lit(0.0).alias("covered"))
    union = F.aggregate(F.array_sort(F.collect_set("stretch")), start, lambda done, s: F.struct(
        F.greatest(done["reached"], s["b"]).alias("reached"),
        (done["covered"] + F.greatest(F.lit(0.0), s["b"] - F.greatest(done["reached"], s["a"]))).alias("covered")))
    return stretches.unionByName(nothing).groupBy(group, *ENDS).agg(union["covered"].alias("covered"))
