import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import GOLDEN, tx_frame
from txnwatch.operators import risk
from txnwatch.operators.running import carry_totals


def test_customer_risk_golden(golden):
    got = {(r.name): (r.total_txns, r.fraud_txns, r.avg_amount, r.risk_level)
           for r in risk.customer_risk(golden).collect()}
    assert got == {
        "Ann": (1, 0, 5000.0, "Low Risk"), "Bob": (1, 0, 10000.0, "Moderate Risk"),
        "Cy": (1, 0, 10000.25, "High Risk"), "Di": (3, 3, 20.0, "High Risk"),
        "Ed": (2, 1, 50000.125, "High Risk"), "Flo": (2, 0, 3500.0, "Low Risk"),
        "Gus": (1, 1, None, "Moderate Risk"),
    }


def test_risk_history_golden(golden):
    hist = {r.transaction_id: r.risk_level for r in risk.risk_history(golden).collect()}
    assert [hist[f"TRN{i:02d}"] for i in range(1, len(GOLDEN) + 1)] == [g[-1] for g in GOLDEN]


def test_transitions_golden(golden):
    got = sorted((r.name, r.step, r.from_level, r.to_level) for r in risk.risk_level_transitions(golden).collect())
    assert ("Di", 1, None, "Moderate Risk") in got and ("Di", 3, "Moderate Risk", "High Risk") in got
    assert ("Flo", 2, "Moderate Risk", "Low Risk") in got
    assert all(step != 2 for name, step, *_ in got if name == "Di")


def _brute_history(rows):
    """Running totals per customer by plain Python, in (time nulls last, id) order."""
    df = pd.DataFrame(rows)
    df["_null"] = df["event_ts"].isna()
    df = df.sort_values(["name", "account_number", "_null", "event_ts", "transaction_id"], na_position="last")
    out = {}
    for _, g in df.groupby(["name", "account_number"], dropna=False, sort=False):
        n = f = c = 0
        s, m = 0.0, None
        for r in g.itertuples():
            n += 1
            f += int(r.fraud_flags is not None and r.fraud_flags != "No Fraud")
            if r.amount is not None and not pd.isna(r.amount):
                s, c = s + r.amount, c + 1
                m = r.amount if m is None else max(m, r.amount)
            out[r.transaction_id] = (n, f, s / c if c else None)
    return out


def test_running_risk_splits_a_dominant_customer(spark):
    # Made-up rows: one customer with most rows across many partitions, plus nulls,
    # missing times and repeated ids that must take consecutive places.
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        hot = i % 3 != 0
        t = None if i % 50 == 0 else pd.Timestamp("2026-03-02 08:00:00") + pd.Timedelta(milliseconds=rnd.randrange(0, 40_000))
        rows.append(dict(transaction_id=f"TRN{i:05d}", name=None if (not hot and i % 7 == 0) else ("Kay" if hot else f"C{i % 11}"),
                         account_number="ACC9" if hot else f"ACC{i % 11}", event_ts=t,
                         amount=None if i % 13 == 0 else float(rnd.randrange(10, 20000)),
                         fraud_flags=rnd.choice(["No Fraud", "No Fraud", "x", None])))
    schema = "transaction_id string, name string, account_number string, event_ts timestamp, amount double, fraud_flags string"
    df = spark.createDataFrame(
        [(r["transaction_id"], r["name"], r["account_number"], None if r["event_ts"] is None else r["event_ts"].to_pydatetime(),
          r["amount"], r["fraud_flags"]) for r in rows], schema)
    hist = risk.running_risk(df, partitions=8)
    got = {r.transaction_id: (r.total_txns, r.fraud_txns, r.avg_amount) for r in hist.collect()}
    want = _brute_history(rows)
    assert got.keys() == want.keys()
    for k, (n, f, a) in want.items():
        gn, gf, ga = got[k]
        assert (gn, gf) == (n, f)
        assert (ga is None and a is None) or ga == pytest.approx(a, rel=1e-12)
    slices, _ = carry_totals(df, risk.CUSTOMER, ["event_ts", "transaction_id"], {"amount": F.sum}, partitions=8)
    per_slice = slices.where("name = 'Kay' AND NOT _carried").groupBy("_slice").count().collect()
    assert len(per_slice) >= 4 and max(r["count"] for r in per_slice) <= 200


def test_history_is_the_same_for_any_partitions(spark, data_dir):
    from txnwatch.functions.core import event_time

    tx = spark.read.parquet(f"{data_dir}/odd/bank_txns.parquet").withColumn("event_ts", event_time("transaction_time"))
    cols = ["transaction_id", "total_txns", "fraud_txns", "risk_level", "prev_level"]
    split = risk.running_risk(tx, partitions=7).select(*cols)
    whole = risk.running_risk(tx, partitions=1).select(*cols)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_history_continues_from_earlier_totals(golden):
    early, late = golden.where("transaction_id < 'TRN05'"), golden.where("transaction_id >= 'TRN05'")
    order = ("transaction_id",)
    cols = ["transaction_id", "total_txns", "fraud_txns", "avg_amount", "risk_level", "prev_level"]
    want = risk.running_risk(golden, order).select(*cols).where("transaction_id >= 'TRN05'").collect()
    got = risk.running_risk(late, order, opening=risk.customer_sums(early)).select(*cols).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert [r.prev_level for r in got if r.transaction_id == "TRN05"] == ["Moderate Risk"]


def test_fraud_rate_by_prior_level(golden):
    got = {r.prior_level: (r.txns, r.fraud_txns, r.fraud_percentage) for r in risk.fraud_rate_by_prior_level(golden).collect()}
    assert got == {None: (7, 3, 42.86), "Moderate Risk": (3, 2, 66.67), "High Risk": (1, 0, 0.0)}


def test_transactions_after_block(spark):
    at = "2025-01-01 00:00:0{}".format
    rows = [dict(transaction_id=i, account_number=a, transaction_time=t, amount=m) for i, a, t, m in [
        ("T1", "A", at(1), 10.0), ("T2", "A", at(2), 60000.0), ("T3", "A", at(2), 5.0), ("T4", "A", at(3), None),
        ("T5", "A", at(4), 70000.0), ("T5", "A", at(4), 70000.0), ("T6", "A", "Unknown", 90000.0),
        ("T7", "B", at(5), 50000.5), ("T8", "C", at(1), 50000.0)]]
    got = sorted((r.account_number, r.blocked_at.second, r.later_txns, r.later_amount, r.later_blocked_txns)
                 for r in risk.transactions_after_block(tx_frame(spark, rows)).collect())
    assert got == [("A", 2, 2, 70000.0, 1), ("B", 5, 0, 0.0, 0)]


def test_last_history_row_equals_current(spark, data_dir):
    tx = spark.read.parquet(f"{data_dir}/odd/bank_txns.parquet")
    hist = risk.risk_history(tx)
    final = (hist.groupBy("name", "account_number")
             .agg(F.max(F.struct("total_txns", "fraud_txns", "risk_level")).alias("l"))
             .select("name", "account_number", "l.*"))
    cur = risk.customer_risk(tx)
    a = sorted((r.name or "", r.account_number, r.total_txns, r.fraud_txns, r.risk_level) for r in final.collect())
    b = sorted((r.name or "", r.account_number, r.total_txns, r.fraud_txns, r.risk_level) for r in cur.collect())
    assert a == b


def test_blocked_accounts_highest_level(spark):
    rows = [dict(transaction_id="T1", name="A", account_number="ACC1", amount=60000.0, fraud_flags="No Fraud"),
            dict(transaction_id="T2", name="a", account_number="ACC1", amount=1.0, fraud_flags="No Fraud"),
            dict(transaction_id="T2", name="a", account_number="ACC1", amount=1.0, fraud_flags="No Fraud"),
            dict(transaction_id="T3", name="B", account_number="ACC2", amount=50000.0, fraud_flags=None)]
    got = [tuple(r) for r in risk.blocked_accounts_with_risk(tx_frame(spark, rows)).collect()]
    assert got == [("ACC1", 1, 60000.0, "High Risk")]


def test_top_fraud_ties(spark):
    rows = [dict(transaction_id=f"T{i}", name=n, account_number=a, amount=1.0, fraud_flags="x")
            for i, (n, a) in enumerate([("B", "ACC2"), ("A", "ACC2"), (None, "ACC2"), ("Z", "ACC1")])]
    top = risk.top_fraud_customers(risk.customer_risk(tx_frame(spark, rows)))
    assert [(r["rank"], r.account_number, r.name) for r in top.collect()] == [
        (1, "ACC1", "Z"), (2, "ACC2", "A"), (3, "ACC2", "B"), (4, "ACC2", None)]
