"""Gap-free sequential ids in a global sort order, without a global sort.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task.  Instead rows are numbered inside small buckets (a prefix of the sort
order whose size is bounded by construction), and each bucket's offset is the
running total of the bucket sizes before it.  Bucket sizes are rolled up level
by level through coarser prefixes, so only the coarsest summary, a table
whose size does not grow with the rows, is ordered in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.session import ensure_checkpoint_dir


def _with_offset(rows: DataFrame, offsets: DataFrame, keys: Sequence[str], offset_col: str) -> DataFrame:
    """Add ``offset_col`` of each row's bucket, where NULL keys match NULL.

    Every row has its bucket in ``offsets``, so a left join keeps the same rows as an
    inner one.  It is chosen because only its right side can be broadcast: Spark
    estimates ``rows`` by compressed size and would else send all of them through the
    driver.  Spark still plans ``<=>`` keys as a hash or sort-merge equi-join.
    """
    renamed = offsets.select(*[F.col(k).alias(f"__right_{k}") for k in keys], F.col(offset_col).alias("__right_offset"))
    condition = [rows[k].eqNullSafe(renamed[f"__right_{k}"]) for k in keys]
    # Never NULL; said so that no later filter turns the join into an inner one.
    return (rows.join(renamed, condition, "left").withColumn(offset_col, F.coalesce("__right_offset", F.lit(0)))
            .drop("__right_offset", *[f"__right_{k}" for k in keys]))


def _exclusive_offsets(counts: DataFrame, order: Sequence[str], levels: Sequence[Sequence[str]],
                       size_col: str, offset_col: str) -> DataFrame:
    """Add ``offset_col``: total ``size_col`` of all rows before each row in ``order``."""
    if not levels:
        window = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn(offset_col, F.coalesce(F.sum(size_col).over(window), F.lit(0)))
    coarse = list(levels[0])
    local = Window.partitionBy(*coarse).orderBy(
        *[F.col(c).asc_nulls_last() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__local_offset", F.coalesce(F.sum(size_col).over(local), F.lit(0)))
    carried = [c for level in levels[1:] for c in level if c not in coarse]
    coarse_counts = counts.groupBy(*coarse, *dict.fromkeys(carried)).agg(F.sum(size_col).alias(size_col))
    coarse_offsets = _exclusive_offsets(coarse_counts, coarse, levels[1:], size_col, "__coarse_offset")
    return (_with_offset(counts, coarse_offsets, coarse, "__coarse_offset")
            .withColumn(offset_col, F.col("__coarse_offset") + F.col("__local_offset"))
            .drop("__coarse_offset", "__local_offset"))


def with_sequential_id(df: DataFrame, order: Sequence[str | Column], buckets: Sequence[Sequence[str]],
                       id_col: str = "id", materialize: bool = True) -> DataFrame:
    """Number rows 1..n without gaps in ascending ``order``.

    ``buckets`` lists column groups from fine to coarse; each must be a prefix
    of ``order`` in the sense that ordering by it never contradicts ``order``.
    Rows are numbered within the first (finest) bucket, whose size should be
    bounded; the last level is summarised in one partition, so it should have
    few distinct values.  Ties in ``order`` are numbered in an arbitrary but
    fixed order.  NULLs sort last, as in SQL databases' default ascending order.

    The numbering reads ``df`` three times (rows, bucket sizes, offsets), and
    column pruning makes the three plans differ, so Spark cannot share their
    scans.  With ``materialize`` the input is checkpointed once to the
    session's reliable checkpoint folder and the three reads scan that copy;
    the plan that produced it (raw scans, dedup, rollups) runs once.
    """
    if materialize:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    finest = list(buckets[0])
    within = Window.partitionBy(*finest).orderBy(
        *[F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order])
    numbered = df.withColumn("__pos", F.row_number().over(within))
    # Coarser levels are functions of the finest bucket; carry them along.
    carried = [c for level in buckets[1:] for c in level if c not in finest]
    sizes = df.groupBy(*finest, *dict.fromkeys(carried)).agg(F.count(F.lit(1)).alias("__size"))
    offsets = _exclusive_offsets(sizes, finest, [list(b) for b in buckets[1:]], "__size", "__offset")
    return (_with_offset(numbered, offsets, finest, "__offset")
            .withColumn(id_col, (F.col("__offset") + F.col("__pos")).cast("bigint"))
            .drop("__offset", "__pos"))
