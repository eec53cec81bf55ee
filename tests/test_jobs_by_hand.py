"""Small cases with results worked out by hand."""

from __future__ import annotations

import uuid
from roadsight.plans import  reports, streets, traffic


def test_coverage_counts_quarter_hours_on_the_plain_clock(spark):
    rows = spark.createDataFrame([("C", "2012-03-25T02:15", "a"), ("C", "2012-03-25T04:15", "a")],
                                 "fk_zaehler string, datum string, source_file string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
        assert [(r.expected, r.missing) for r in traffic.coverage(rows).collect()] == [(9, 7)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_weekday_frames_keep_empty_bars(spark):
    accidents = spark.createDataFrame([(2020, "Sunday"), (2020, "Sunday"), (2020, "holiday"), (2021, "Friday")], "year int, weekday string")
    found = [tuple(r) for r in reports.weekday_frames(accidents).collect()]
    assert [r[3] for r in found] == [0, 2, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 1]
    assert [r[1] for r in found[7:]] == ["holiday", *reports.CHART_WEEKDAYS]


def test_daily_traffic_needs_complete_days(spark):
    hours = lambda day, count, value: [("Z", f"2021-01-{day:02d}T{h:02d}:00:00", value) for h in range(count)]
    rows = hours(1, 24, 1.0) + hours(1, 1, 3.0) + hours(2, 24, 5.0) + hours(3, 23, 9.0) + [("Z", "2021-01-03T23:00:00", None), ("Y", "2020-05-01T00:00:00", None)]
    found = traffic.daily_traffic(spark.createDataFrame(rows, "msid string, messung_dat_zeit string, anz_fahrzeuge double"))
    assert sorted(tuple(r) for r in found.collect()) == [("Y", 2020, 0, None, None, None), ("Z", 2021, 2, 73.0, 26.0, 120.0)]


def _roads(spark, *rows):
    """Roads along a parallel at the given latitudes: id, street, regime, time of the change, latitude."""
    times = spark.createDataFrame(rows, "road_id bigint, street_name string, regime string, time string, y double")
    return times.selectExpr("road_id", "street_name", "regime", "CAST(time AS TIMESTAMP) AS implemented_at",
                            "array(array(struct(8.0D AS x, y AS y), struct(8.001D AS x, y AS y))) AS geometry")


def _accidents(spark, *rows):
    return spark.createDataFrame(rows, "accident_uid string, year int, month int, y double").selectExpr(
        "accident_uid", "year", "month", "struct(8.0005D AS x, y AS y, CAST(NULL AS DOUBLE) AS z) AS geometry")


def test_streets_are_ranked_with_ties(spark):
    roads = _roads(spark, (1, "A ", "T30", None, 47.0), (2, " A", "T30", None, 47.000001), (3, "B", None, None, 47.1),
                   (4, "C", None, None, 47.2), (5, " ", None, None, 47.0), (6, None, None, None, 47.0), (7, "D", None, None, 47.3))
    accidents = _accidents(spark, ("a", 2020, 1, 47.0), ("b", 2020, 1, 47.1), ("c", 2020, 1, 47.0), ("d", 2020, 1, 47.2))
    found = {r.street_name: r for r in streets.rank_streets(accidents, roads).collect()}
    assert {k: (r.roads, r.accidents, r.rank) for k, r in found.items()} == {
        "A": (2, 2, 1), "B": (1, 1, 2), "C": (1, 1, 2), "D": (1, 0, 4)}
    assert found["A"].length_label == "0.15 km" and found["D"].length_label == "0.08 km"


def test_speed_change_compares_whole_spans(spark):
    # The change falls in January in UTC; a road changed in 2019-02 would need accidents from before the first month.
    roads = _roads(spark, (1, "A", "t30T50", "2020-01-31T23:30:00Z", 47.0), (2, "B", "T30", "2019-02-15T00:00:00Z", 47.1),
                   (3, "C", "T30", None, 47.2))
    accidents = _accidents(spark, ("first", 2019, 1, 47.0), ("before", 2019, 12, 47.0), ("same", 2020, 1, 47.0),
                           ("after", 2020, 2, 47.0), ("late", 2021, 1, 47.0), ("beyond", 2021, 2, 47.0), ("away", 2020, 2, 47.1))
    found = {r.zone: tuple(r)[1:] for r in streets.change_effect(accidents, roads, span=12).collect()}
    assert found["T30"] == found["T50"] == (1, 2, 2, 0.0) and found["T20"] == (0, 0, 0, None) and len(found) == 7
