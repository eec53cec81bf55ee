"""Integration jobs against their reference SQL, and the publishing rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, sf_dir
from roadsight.plans import integrate


@pytest.mark.parametrize("scale", ["0.001", "0.01"])
def test_foot_bike_matches_sql(spark, scale):
    d = sf_dir(scale)
    assert_same_rows(integrate.foot_bike(spark, d), duck(d), integrate.FOOT_BIKE_SQL)


@pytest.mark.parametrize("scale", ["0.001", "0.01"])
def test_motor_matches_sql(spark, scale):
    d = sf_dir(scale)
    assert_same_rows(integrate.motor(spark, d), duck(d), integrate.MOTOR_SQL)


def test_accidents_matches_sql(spark):
    d = sf_dir("0.01")
    assert_same_rows(integrate.accidents(spark, d), duck(d), integrate.ACCIDENTS_SQL)


def test_roads_matches_sql(spark):
    d = sf_dir("0.01")
    got = integrate.roads(spark, d).drop("published_at", "effective_at", "implemented_at")
    sql = f"SELECT * EXCLUDE (published_at, effective_at, implemented_at) FROM ({integrate.ROADS_SQL})"
    assert_same_rows(got, duck(d), sql)


def test_roads_keep_instants(spark):
    d = sf_dir("0.001")
    got = integrate.roads(spark, d).where("road_id = 1").select(
        F.unix_micros("effective_at").alias("t")).first().t
    con = duck(d)
    exp = con.execute("SELECT epoch_us(rechtskraeftig_datum) FROM road_speed_features "
                      "ORDER BY objectid LIMIT 1").fetchone()[0]
    assert got == exp


def test_odd_tables_integrate(spark):
    d = sf_dir("0.001").replace("sf0.001", "odd")
    for build, sql in [(integrate.foot_bike, integrate.FOOT_BIKE_SQL),
                       (integrate.motor, integrate.MOTOR_SQL)]:
        assert_same_rows(build(spark, d), duck(d), sql)


def test_published_tables_round_trip(spark):
    d = sf_dir("0.001")
    stored = integrate.integrate_foot_bike(spark, d)
    assert_same_rows(stored, duck(d), integrate.FOOT_BIKE_SQL)
