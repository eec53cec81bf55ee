"""Accident reports and traffic analyses against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, rows_of_spark, sf_dir
from roadsight.plans import reports, traffic

CASES = [
    (reports.accidents_by_year, reports.ACCIDENTS_BY_YEAR_SQL),
    (reports.accidents_by_weekday, reports.ACCIDENTS_BY_WEEKDAY_SQL),
    (reports.accidents_by_hour, reports.ACCIDENTS_BY_HOUR_SQL),
    (reports.accidents_by_year_weekday, reports.ACCIDENTS_BY_YEAR_WEEKDAY_SQL),
    (reports.accidents_by_type, reports.ACCIDENTS_BY_TYPE_SQL),
    (reports.severity_by_year, reports.SEVERITY_BY_YEAR_SQL),
    (reports.accidents_by_month, reports.ACCIDENTS_BY_MONTH_SQL),
    (reports.pedestrian_by_month, reports.PEDESTRIAN_BY_MONTH_SQL),
    (reports.bicycle_by_month, reports.BICYCLE_BY_MONTH_SQL),
    (reports.severity_by_month, reports.SEVERITY_BY_MONTH_SQL),
    (reports.involvement_by_month, reports.INVOLVEMENT_BY_MONTH_SQL),
    (reports.accidents_by_weekday_hour, reports.ACCIDENTS_BY_WEEKDAY_HOUR_SQL),
    (traffic.station_hourly_profile, traffic.STATION_HOURLY_PROFILE_SQL),
    (traffic.yearly_counter_trend, traffic.YEARLY_COUNTER_TREND_SQL),
    (traffic.slot_exposure, traffic.SLOT_EXPOSURE_SQL),
    (traffic.motor_status_breakdown, traffic.MOTOR_STATUS_BREAKDOWN_SQL),
    (traffic.distinct_sensor_ids, traffic.DISTINCT_SENSOR_IDS_SQL),
    (traffic.counter_coverage, traffic.COUNTER_COVERAGE_SQL),
    (traffic.raw_year_coverage, traffic.RAW_YEAR_COVERAGE_SQL),
    (traffic.duplicate_report, traffic.DUPLICATE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    d = sf_dir("0.01")
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, job, sql):
    d = sf_dir("0.001").replace("sf0.001", "odd")
    assert_same_rows(job(spark, d), duck(d), sql)


def test_ordered_reports_are_ordered(spark):
    d = sf_dir("0.01")
    years = [r.year for r in reports.accidents_by_year(spark, d).collect()]
    assert years == sorted(years)
    counts = [r["count"] for r in reports.accidents_by_hour(spark, d).collect()]
    assert counts == sorted(counts)
    ranks = [(r.year, r.weekday_rank) for r in reports.accidents_by_year_weekday(spark, d).collect()]
    assert ranks == sorted(ranks)
