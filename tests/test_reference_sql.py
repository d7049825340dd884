"""Jobs against their DuckDB reference SQL on the sf0.01 tables and on the odd tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from marketstream import jobs
from marketstream.sql import reference_sql

TABLES = ["ws_frames", "topic_records", "pairs", "watchlist", "book_snapshots"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con, folder
    con.close()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("t", v.timestamp())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("v", v)


def _key(row):
    return tuple((v is None, repr(type(v)) if v is not None else "", _norm(v) if v is not None else 0) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b) if a is not None and b is not None else a is b


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_equals_reference_sql(spark, duck, name):
    con, folder = duck
    con.execute("SET TimeZone='UTC'")
    expect = con.execute(reference_sql()[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert len(got) == len(expect)
    def sort_key(row):
        # Nine significant digits: enough to order rows, loose enough for last-bit differences in sums.
        return _key([float(f"{x:.9g}") if isinstance(x, float) else x for x in row])

    got_sorted = sorted(got, key=sort_key)
    exp_sorted = sorted(expect, key=sort_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert len(g) == len(e)
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
