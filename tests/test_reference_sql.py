"""Each batch job that has reference SQL beside it returns what that SQL returns
in DuckDB over the same tables, on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from txnwatch.plans import history, profiles, risk, serving, topics, transactions
from txnwatch.streaming import entry as streams

MODULES = [history, risk, profiles, transactions, serving, topics, streams]
PAIRS = [(m, name[:-4].lower()) for m in MODULES for name in dir(m) if name.endswith("_SQL") and not name.startswith("_")]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def con(odd_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for f in os.listdir(odd_dir):
        if f.endswith(".parquet"):
            c.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{odd_dir}/{f}'")
    return c


@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_job_matches_reference_sql(spark, con, odd_dir, module, name):
    df = getattr(module, name)(spark, odd_dir)
    ref = con.execute(getattr(module, name.upper() + "_SQL"))
    assert [d[0] for d in ref.description] == df.columns
    assert _rows(df.collect()) == _rows(ref.fetchall())
