import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from nightwatch.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nightwatch-test-"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def assert_matches_sql(df, sql: str, folder: str):
    """The Spark result equals the DuckDB result of ``sql`` over the same tables."""
    con = duck_for(folder)
    cur = con.execute(sql)
    expected = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_sort_key)
    assert df.columns == [d[0] for d in cur.description]
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
