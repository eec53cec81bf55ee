"""Counter outages, estimates for lost counts, accident rates and shared road stretches."""

from __future__ import annotations

import datetime
import math

import pytest
from conftest import assert_same_rows, duck, sf_dir

from roadsight.plans import outages, risk, zones


@pytest.mark.parametrize("job, sql", [(outages.counter_outages, outages.COUNTER_OUTAGES_SQL),
                                      (risk.accident_rate_at_stations, risk.ACCIDENT_RATE_SQL)])
def test_equals_sql(spark, job, sql):
    assert_same_rows(job(spark, sf_dir("0.001")), duck(sf_dir("0.001")), sql)


def test_outages_at_both_ends_and_over_midnight(spark):
    at = lambda day, hour, minute=0: datetime.datetime(2021, 3, day, hour, minute)
    lines = [("a", at(1, 22), False), ("a", at(1, 23, 59), True), ("a", at(2, 2), True), ("a", at(2, 2, 30), False), ("a", at(2, 3), False),
             ("b", at(1, 1), False), ("c", at(1, 1), True), ("c", at(1, 2), True)]
    found = outages.outages(spark.createDataFrame(lines, "counter string, time timestamp_ntz, counted boolean"), 60)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", at(1, 22), at(1, 22), 1, 0), ("a", at(2, 0), at(2, 1), 2, 2), ("a", at(2, 3), at(2, 3), 1, 0), ("b", at(1, 1), at(1, 1), 1, 0)]


def test_estimates_fall_back_from_hour_to_site_to_all(spark):
    rows = [("a", 1, 8, 10.0), ("a", 2, 8, 20.0), ("a", 3, 8, 900.0), ("a", 4, 8, None), ("a", 4, 9, None), ("b", 1, 8, None), ("b", 1, 3, None)]
    found = outages.fill_gaps(spark.createDataFrame(rows, "sensor_id string, date int, hour int, vehicles double"))
    assert sorted(tuple(r) for r in found.collect()) == [("a", 4, 8, 20.0), ("a", 4, 9, 20.0), ("b", 1, 3, 0.0), ("b", 1, 8, 20.0)]


def test_shared_stretches_count_once(spark):
    point = lambda x, y=0.0: (x / 1000, y / 1000)
    roads = [(1, "T30", [[point(0), point(10)]]), (2, "T30", [[point(12), point(8)]]), (3, "T30", [[point(9), point(11)]]),
             (4, "T30", [[point(10), point(0)]]), (5, "T30", [[point(5, -1), point(5, 1)]]), (6, "T50", [[point(2), point(3), point(3)]]),
             (7, "T30", [[point(0, 0.5), point(10, 0.5)]]), (8, None, [[point(0), point(10)]]), (9, "T30", [[point(20)]])]
    table = spark.createDataFrame(roads, "road_id long, regime string, geometry array<array<struct<x: double, y: double>>>")
    found = {r.zone: r.length_km for r in zones.covered_length(table).collect()}
    km = math.radians(0.001) * 6371.0088
    # From 0 to 12 along the equator, the road across it, and the parallel one.
    assert found["T30"] == pytest.approx((12 + 2 + 10) * km, rel=1e-6)
    assert found["T50"] == pytest.approx(km, rel=1e-6) and found["T0"] == 0 and len(found) == 7
