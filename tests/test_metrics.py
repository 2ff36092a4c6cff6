from datetime import datetime

from pyspark.sql import functions as F

from txnwatch.operators import metrics
from txnwatch.operators.transactions import blocked_transactions, with_event_time


def _minute(m):
    return datetime(2025, 1, 1, 0, m)


def test_dashboard_metrics_golden(golden):
    got = {(r.win_start, r.metric_type, r.metric_key): r.metric_value
           for r in metrics.dashboard_metrics(with_event_time(golden)).collect()}
    assert got == {
        (_minute(0), "fraud_count_by_device", "atm"): 2.0,
        (_minute(0), "high_risk_txn_count", "all"): 1.0,
        (_minute(0), "fraud_percentage_by_card", "Visa"): 33.33,
        (_minute(0), "fraud_percentage_by_card", "JCB"): 50.0,
        (_minute(1), "fraud_count_by_device", "phone"): 2.0,
        (_minute(1), "high_risk_txn_count", "all"): 2.0,
        (_minute(1), "fraud_percentage_by_card", "Visa"): 66.67,
        (_minute(1), "fraud_percentage_by_card", "JCB"): 0.0,
        (_minute(2), "fraud_count_by_device", None): 1.0,
        (_minute(2), "fraud_percentage_by_card", "JCB"): 0.0,
        (_minute(2), "fraud_percentage_by_card", None): 100.0,
    }


def test_one_pass_equals_separate_metrics(golden):
    tx = with_event_time(golden)
    one = metrics.dashboard_metrics(tx)
    dev = metrics.fraud_count_by_device(tx).select("win_start", F.lit("fraud_count_by_device"), "device", F.col("fraud_count").cast("double"))
    high = metrics.high_risk_txn_count(tx).select("win_start", F.lit("high_risk_txn_count"), F.lit("all"), F.col("high_risk_count").cast("double"))
    card = metrics.fraud_percentage_by_card(tx).select("win_start", F.lit("fraud_percentage_by_card"), "card_type", "fraud_percentage")
    union = dev.union(high).union(card)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, union.collect()), key=repr)


def test_dashboard_wide_golden(golden):
    tx = with_event_time(golden)
    assert metrics.dashboard_wide(tx, "10 minutes").count() == 9
    wide1 = metrics.dashboard_wide(tx, "1 minute").collect()
    assert len(wide1) == 4 and {r.win_start for r in wide1} == {_minute(0), _minute(1)}


def test_half_up_percentage(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (1, 16), (0, 5), (5, 5)], "f long, n long")
    got = [r[0] for r in df.select(metrics.half_up_percentage("f", "n")).collect()]
    assert got == [33.33, 66.67, 12.5, 6.25, 0.0, 100.0]


def test_blocked_is_strict_and_keeps_repeats(golden):
    got = [r.transaction_id for r in blocked_transactions(golden.unionAll(golden)).collect()]
    assert got == ["TRN08", "TRN08"]


def test_flag_rule_names(spark):
    df = spark.createDataFrame([("Different Country: DE",), ("Unusual Transaction Amount: 1.00",), ("Different Country",),
                                ("",), ("no fraud",), ("No Fraud",), (None,)], "fraud_flags string")
    got = [r[0] for r in df.select(metrics.flag_rule()).collect()]
    assert got == ["Different Country", "Unusual Transaction Amount", "Other", "Other", "Other", None, None]
