"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["foot_bike_readings", "motor_readings", "accident_features",
              "road_speed_features", "source_urls", "landed_files"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadsight-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("roadsight-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="roadsight-out-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each raw table registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in sorted(value.items()))
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in sorted(value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        # Spark hands back naive local times, DuckDB aware ones; both map
        # to the same instant.
        return value.timestamp()
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def assert_same_rows(df, con, sql):
    """The DataFrame holds exactly the rows of the SQL, in any order, same column names."""
    names, expected = rows_of_sql(con, sql)
    assert df.columns == names
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == e, (g, e)


def assert_same_rows_in_duckdb(df, con, sql):
    """Like :func:`assert_same_rows`, for large results: Spark writes its rows and
    DuckDB compares both multisets with EXCEPT ALL, doubles rounded to 6 places."""
    from pyspark.sql import types as T
    folder = tempfile.mkdtemp(prefix="roadsight-rows-")
    df.write.mode("overwrite").parquet(folder + "/rows")
    names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == names
    cols = ", ".join(f"round({f.name}, 6) AS {f.name}" if isinstance(f.dataType, T.DoubleType) else f.name
                     for f in df.schema.fields)
    got = f"SELECT {cols} FROM read_parquet('{folder}/rows/*.parquet')"
    expected = f"SELECT {cols} FROM ({sql})"
    counts = con.execute(f"""SELECT (SELECT count(*) FROM ({got})), (SELECT count(*) FROM ({expected})),
                                    (SELECT count(*) FROM ({got} EXCEPT ALL {expected})),
                                    (SELECT count(*) FROM ({expected} EXCEPT ALL {got}))""").fetchone()
    assert counts[0] == counts[1] and counts[2] == 0 and counts[3] == 0, counts
