"""Plans whose memory must not grow with the rows: what is broadcast, and what a scan's tasks hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadsight.operators.dedup import dedup_within_file, duplicate_report
from roadsight.operators.ids import with_sequential_id
from roadsight.plans.outages import outages
from roadsight.plans.traffic import coverage


def plan(df) -> list[str]:
    """Operators of the physical plan, the result first."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def dealt_out_first(df) -> bool:
    """True when the rows are dealt out as they were read, before anything is grouped."""
    lines = plan(df)
    first = max(i for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line)
    return not any("Aggregate" in line or "Expand" in line for line in lines[first:])


def test_numbering_never_broadcasts_the_rows(spark):
    rows = spark.range(1000).select((F.col("id") % 10).alias("a"), "id")
    numbered = with_sequential_id(rows.withColumn("b", F.floor(F.col("a") / 5)), ["a", "id"], [["a"], ["b"]], id_col="n")
    # A later filter on the number must not bring the rows back to the build side.
    for df in (numbered, numbered.where("n > 3")):
        assert not any("BuildLeft" in line for line in plan(df))
    assert [r.n for r in numbered.orderBy("a", "id").collect()] == list(range(1, 1001))


def test_copies_are_dropped_after_the_shuffle(spark):
    lines = spark.createDataFrame([(1, "a.csv"), (1, "a.csv"), (1, "b.csv"), (None, "a.csv")], "x int, source_file string")
    assert dealt_out_first(dedup_within_file(lines))
    assert dedup_within_file(lines).count() == 3


def test_duplicates_are_counted_after_the_shuffle(spark):
    lines = spark.createDataFrame([(1, "a.csv"), (1, "a.csv"), (1, "b.csv")], "x int, source_file string")
    report = duplicate_report(lines, "f")
    assert dealt_out_first(report)
    assert sorted(map(tuple, report.collect())) == [("f", "a.csv", 2, 1, 1), ("f", "b.csv", 1, 0, 1)]


def test_counter_times_are_dealt_out_first(spark):
    lines = spark.createDataFrame([("c", "2020-01-01T00:00", "a.csv"), ("c", "2020-01-01T00:30", "a.csv")],
                                  "fk_zaehler string, datum string, source_file string")
    assert dealt_out_first(coverage(lines))
    assert coverage(lines).first().missing == 1
    steps = lines.select(F.col("fk_zaehler").alias("counter"), F.to_timestamp_ntz("datum").alias("time"), F.lit(True).alias("counted"))
    assert dealt_out_first(outages(steps, 15))
    assert outages(steps, 15).first().silent_steps == 1
