from datetime import datetime

import pytest

from txnwatch.functions.core import event_time, fixed2, grouped_money, is_flagged, risk_level


def test_flagged_text(spark):
    df = spark.createDataFrame([(None,), ("No Fraud",), ("",), ("no fraud",), ("No Fraud ",), ("Different Country: DE",)], "f string")
    got = [r[0] for r in df.select(is_flagged("f")).collect()]
    assert got == [False, False, True, True, True, True]


@pytest.mark.parametrize("text,expected", [
    ("2026-03-02 08:00:00.219032", datetime(2026, 3, 2, 8, 0, 0, 219000)),
    ("2026-03-02 08:00:00.219", datetime(2026, 3, 2, 8, 0, 0, 219000)),
    ("2026-03-02 08:00:00", datetime(2026, 3, 2, 8, 0, 0)),
    ("2026-03-02 08:00:00.123456789", datetime(2026, 3, 2, 8, 0, 0, 123000)),
    ("Unknown", None), ("", None), ("2026", None), ("12:30:00", None),
    ("2026-03-02T08:00:00Z", None), ("2026-13-40 08:00:00", None), (None, None),
])
def test_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(event_time("t")).first()[0]
    assert got == expected


def test_two_decimal_text(spark):
    vals = [2.675, 0.125, 0.375, 1000.25, 1000.0, 76711.748724, 50000.125, 1234567.891]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    even = [r[0] for r in df.select(fixed2("x")).collect()]
    assert even == [f"{v:.2f}" for v in vals]
    up = [r[0] for r in df.select(fixed2("x", ties="up")).collect()]
    assert up == ["2.67", "0.13", "0.38", "1000.25", "1000.00", "76711.75", "50000.13", "1234567.89"]
    grouped = [r[0] for r in df.select(grouped_money("x")).collect()]
    assert grouped == [f"{v:,.2f}" for v in vals]


def test_risk_level_thresholds(spark):
    rows = [(0, 10000.0, 10000.0), (0, 10000.25, 10000.25), (3, 1.0, 1.0), (2, 1.0, 1.0),
            (0, 5000.0, 5000.0), (0, 6000.0, 5000.01), (1, None, None), (0, None, None)]
    df = spark.createDataFrame(rows, "f long, mx double, av double")
    got = [r[0] for r in df.select(risk_level("f", "mx", "av")).collect()]
    assert got == ["Moderate Risk", "High Risk", "High Risk", "Moderate Risk", "Low Risk",
                   "Moderate Risk", "Moderate Risk", "Low Risk"]
