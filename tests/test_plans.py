"""Checks on the physical plans: no Python in the batch jobs, narrow scans, and
no window that puts a whole customer into one task."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from txnwatch.plans import profiles, risk, serving, topics, transactions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs that write as part of their run or hand rows to a Python sender.
SKIP = {"alert_delivery", "land_transaction_topic", "backfill_dashboard_from_topic", "load_risk_index",
        "load_blocked_index", "decode_quality_report"}
BATCH_JOBS = [(m, n) for m in (risk, profiles, transactions, serving, topics) for n in dir(m)
              if not n.startswith("_") and n not in SKIP and callable(getattr(m, n))
              and getattr(getattr(m, n), "__module__", None) == m.__name__
              and getattr(m, n).__code__.co_varnames[:2] == ("spark", "base_dir")]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_batch_jobs_stay_in_the_jvm(spark, base, module, name):
    plan = _plan(getattr(module, name)(spark, base))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_read_only_needed_columns(spark, base):
    plan = _plan(risk.customer_risk(spark, base))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(sorted(c.split(":")[0] for c in s.split(",")) ==
                           ["account_number", "amount", "fraud_flags", "name"] for s in schemas)


def test_history_windows_are_split_by_partition(spark, base):
    plan = _plan(risk.risk_history(spark, base))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    # The windows over rows are the ones ordered by time; each stays inside one slice of
    # the range partitioning. The others run over one row per slice.
    over_rows = [s for s in specs if "event_ts" in s]
    assert over_rows and all(s.startswith("_slice#") for s in over_rows)
    assert all("_slice#" in s for s in specs)


def test_metrics_shuffle_once(spark, base):
    plan = _plan(transactions.dashboard_metrics(spark, base))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
