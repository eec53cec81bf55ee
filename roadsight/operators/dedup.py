"""Duplicate handling for raw counter lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_within_file(lines: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Keep one copy of lines equal in every column within one file.

    Equal lines in different files all stay, because the file column is part
    of the comparison.  Lines are dealt out by all their columns first: few are copies,
    so a task that dropped them while it reads a file would hold nearly the whole of it.
    """
    return lines.repartition(*lines.columns).dropDuplicates()


def duplicate_report(lines: DataFrame, family: str, file_col: str = "source_file",
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Per file: lines, surplus copies within the file, and lines shared with other files.

    Lines compare on every column except the file, NULL equal to NULL.  One
    pass groups identical lines per file; a second groups those by line to see
    how many files hold each line.  No line is paired with another.
    """
    cols = [c for c in (columns or lines.columns) if c != file_col]
    # Dealt out by line once, which serves both groupings and keeps the scan's tasks small.
    per_file = lines.repartition(*cols).groupBy(*cols, file_col).agg(F.count(F.lit(1)).alias("copies"))
    # Tag each distinct line with the number of files holding it; a window
    # group holds one row per file, so its size is bounded by the file count.
    in_files = F.count(F.lit(1)).over(Window.partitionBy(*cols))
    tagged = per_file.withColumn("files", in_files)
    return (tagged.groupBy(file_col).agg(
        F.sum("copies").alias("lines"),
        F.sum(F.col("copies") - 1).alias("surplus"),
        F.count_if(F.col("files") > 1).alias("shared"),
    ).select(F.lit(family).alias("family"), F.col(file_col).alias("source_file"),
             F.col("lines").cast("bigint"), F.col("surplus").cast("bigint"),
             F.col("shared").cast("bigint")))
