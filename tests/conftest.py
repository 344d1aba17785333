import math
import os

import duckdb
import pytest

from dugout.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session("4", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected_rows):
    got = normalize([tuple(r) for r in spark_df.collect()])
    exp = normalize(expected_rows)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for a, b in zip(got, exp):
        assert a == b, f"{a} != {b}"
