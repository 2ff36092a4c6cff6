"""Jobs over what was recorded: panels from summaries, fraud probabilities, profile
versions, rule backtests and mended tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from tests.conftest import tx_frame
from pyspark.sql import functions as F

from txnwatch.functions.core import event_time, is_flagged
from txnwatch.operators import backtest, fraud_model, mending, profile_history, summaries
from txnwatch.plans import history
from txnwatch.schemas import TRANSACTION_COLUMNS
from txnwatch.sources.tables import read_table

DOCS = "indexed_at timestamp, risk_level string, account_number string, avg_amount double"


def _expected_panels(docs, range_hours):
    """The same panels by looking at all documents for every range."""
    hours = sorted({d[0].replace(minute=0, second=0, microsecond=0) for d in docs})
    out = {}
    for h in hours:
        end = h + dt.timedelta(hours=1)
        for n in range_hours:
            inside = [d for d in docs if end - dt.timedelta(hours=n) <= d[0] < end and d[1] is not None]
            for level in {d[1] for d in inside}:
                of = [d for d in inside if d[1] == level]
                out[end, n, level] = (len(of), len({d[2] for d in of} - {None}), sorted(d[3] for d in of if d[3] is not None))
    return out


def _check_panels(rows, docs, range_hours):
    want = _expected_panels(docs, range_hours)
    got = {(r.range_end, r.range_hours, r.risk_level): r for r in rows}
    assert got.keys() == want.keys()
    for k, (documents, accounts, amounts) in want.items():
        r = got[k]
        assert r.documents == documents and abs(r.accounts - accounts) <= 0.05 * accounts
        if not amounts:
            assert r.median_avg_amount is None
            continue
        m = r.median_avg_amount
        assert m in amounts
        assert sum(a <= m for a in amounts) >= 0.48 * len(amounts) and sum(a >= m for a in amounts) >= 0.48 * len(amounts)


def test_panels_equal_those_over_all_documents(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        docs = [tuple(r) for r in read_table(spark, f"{data_dir}/{folder}", "risk_index", ["indexed_at", "risk_level", "account_number", "avg_amount"]).collect()]
        _check_panels(history.risk_panels_by_time_range(spark, f"{data_dir}/{folder}").collect(), docs, (1, 6, 24))


def test_new_documents_change_only_their_hours(spark, scratch):
    def at(hour, *rest):
        return (dt.datetime(2026, 3, 1, hour, 30), *rest)

    first = [at(1, "Low Risk", "A", 1.0), at(1, "Low Risk", "B", 3.0), at(2, "Low Risk", None, None), at(5, None, "A", 1.0)]
    second = [at(2, "Low Risk", "C", 9.0), at(2, "High Risk", "A", 2.0), at(2, None, "A", 2.0)]
    table = summaries.summary_table(spark, f"{scratch}/summaries")
    for version, docs in enumerate((first, second, second)):
        # The second load is repeated under its own version and adds nothing.
        summaries.add_documents(table, spark.createDataFrame(docs, DOCS), min(version, 1))
    assert {r.hour.hour for r in spark.read.parquet(f"{scratch}/summaries/r=1-1").collect()} == {2}
    _check_panels(summaries.panels(table.read(), (1, 3)).collect(), first + second, (1, 3))


def test_fraud_probabilities_beat_a_plain_forecast(spark, data_dir):
    folder, split = f"{data_dir}/sf0.1", "2026-03-02 16:00:00"
    scored = history.score_fraud_probability(spark, folder, split)
    tx = (read_table(spark, folder, "bank_txns").dropDuplicates(["transaction_id"])
          .select("transaction_id", F.coalesce(event_time("transaction_time") < split, F.lit(False)).alias("past"), is_flagged("fraud_flags").alias("y"),
                  F.coalesce(F.col("amount") > F.col("usual_amount") * 10, F.lit(False)).alias("unusual")))
    share = {r.unusual: r.p for r in tx.where("past").groupBy("unusual").agg(F.avg(F.col("y").cast("double")).alias("p")).collect()}
    rows = tx.where("not past").join(scored, "transaction_id", "left").collect()
    assert len(rows) == scored.count() and all(0 <= r.fraud_probability <= 1 for r in rows)

    def loss(p):
        return -sum(math.log(p(r) if r.y else 1 - p(r)) for r in rows) / len(rows)

    assert loss(lambda r: r.fraud_probability) <= 1.03 * loss(lambda r: share[r.unusual])


def test_fraud_model_scores_anything(spark, scratch):
    odd = tx_frame(spark, [dict(transaction_id="T1"), dict(transaction_id="T2", amount=1e9, usual_amount=1.0, device="phone")])
    nothing = fraud_model.learn_fraud_model(odd.limit(0), f"{scratch}/nothing")
    assert [r.fraud_probability for r in fraud_model.score_fraud(spark, odd, nothing).collect()] == [0.5, 0.5]
    flagged = tx_frame(spark, [dict(transaction_id=f"P{i}", amount=1e9, usual_amount=1.0, fraud_flags="F") for i in range(50)])
    model = fraud_model.learn_fraud_model(flagged, f"{scratch}/flagged")
    assert all(0.5 < r.fraud_probability < 1 for r in fraud_model.score_fraud(spark, odd, model).collect())


def test_slim_transactions_and_versions_give_back_the_transactions(spark, data_dir, scratch):
    tx = read_table(spark, f"{data_dir}/odd", "bank_txns")
    slim_path, versions_path = history.write_profile_history(tx, scratch)
    joined = spark.read.parquet(slim_path).join(spark.read.parquet(versions_path), ["account_number", "version"]).select(*TRANSACTION_COLUMNS)
    once = tx.dropDuplicates(["transaction_id"]).select(*TRANSACTION_COLUMNS).checkpoint()
    assert joined.exceptAll(once).isEmpty() and once.exceptAll(joined).isEmpty()


@pytest.mark.parametrize("partitions", [1, 7])
def test_profile_that_returns_is_a_new_version(spark, partitions):
    cities = ["Rome", "Rome", None, None, "Rome", "rome"]
    tx = tx_frame(spark, [dict(transaction_id=f"T{i}", account_number="A", transaction_time=f"2026-03-01 00:00:0{i}", city=c)
                          for i, c in enumerate(cities)])
    slim = profile_history.slim_transactions(tx, partitions)
    assert [r.version for r in slim.orderBy("transaction_id").collect()] == [1, 1, 2, 2, 3, 4]
    versions = profile_history.profile_versions(slim, tx).orderBy("version").collect()
    assert [(v.city, v.txns) for v in versions] == [("Rome", 2), (None, 2), ("Rome", 1), ("rome", 1)]
    assert [v.valid_to for v in versions] == [v.valid_from for v in versions[1:]] + [None]


@pytest.mark.parametrize("partitions", [1, 7])
def test_backtest_counts_what_follows_the_mark(spark, golden, partitions):
    rows = {(r.flag_limit, r.amount_limit): r for r in backtest.backtest_risk_rules(golden, (1, 3), (5000, 10**6), partitions).collect()}
    # Only Di reaches three flags, at the last of three transactions.
    assert tuple(rows[3, 10**6])[2:] == (1, 0, 0, None, 0.0)
    # With one flag enough, Di, Ed and Gus are marked at once; two of the three later ones are fraud.
    assert tuple(rows[1, 10**6])[2:] == (3, 3, 2, 66.67, 40.0)


def test_mending_twice_changes_nothing(spark, data_dir):
    topic, landed, quarantined = (read_table(spark, f"{data_dir}/odd", t) for t in ("txn_topic", "landed_txns", "quarantined_msgs"))
    # Half the topic has expired, so many rows can't be checked.
    topic = topic.where("topic_partition = 0")
    columns = ["msg_seq", *mending.LANDED]
    once = mending.mended_transactions(topic, landed, quarantined).select(*columns).checkpoint()
    held = mending.mended_quarantine(topic, quarantined).checkpoint()
    again = mending.mended_transactions(topic, once, held).select(*columns)
    assert once.count() > topic.count() and once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    held_again = mending.mended_quarantine(topic, held)
    assert held.exceptAll(held_again).isEmpty() and held_again.exceptAll(held).isEmpty()
