"""Properties checked over many generated values in one DataFrame each."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from txnwatch.functions.core import fixed2, grouped_money
from txnwatch.operators import panels, risk
from txnwatch.operators.ranking import exact_median
from txnwatch.schemas import RISK_FIELDS
from txnwatch.sources import messages as msg
from txnwatch.sources.sinks import to_wire_json


def _values(n=20000, seed=11):
    rnd = random.Random(seed)
    vals = [rnd.uniform(0, 100000) for _ in range(n)]
    vals += [k / 8 for k in range(0, 4000)]            # every exact two-decimal tie below 500
    vals += [rnd.randrange(0, 10**7) / 100 for _ in range(2000)]  # cents stored inexactly
    return vals


def test_money_text_matches_python_and_exact_half_up(spark):
    vals = _values()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select("x", fixed2("x").alias("e"), fixed2("x", ties="up").alias("u"), grouped_money("x").alias("g")).collect()
    for r in rows:
        assert r.e == f"{r.x:.2f}"
        assert r.g == f"{r.x:,.2f}"
        assert r.u == str(Decimal(r.x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_wire_json_round_trip(spark):
    rows = [("Ann", "ACC1", 3, 1, 12.5, "High Risk"), (None, "ACC2", None, 0, None, None), ("Zoë \"Q\"", "ACC3", 0, 0, 0.1, "")]
    df = spark.createDataFrame(rows, "name string, account_number string, total_txns long, fraud_txns long, "
                                     "avg_amount double, risk_level string")
    wire = df.select(to_wire_json(df, [(n, w) for n, w, _ in RISK_FIELDS]).alias("msg_value"))
    back = msg.decode_fields(wire, RISK_FIELDS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_exact_median_against_python(spark):
    rnd = random.Random(5)
    rows = [(f"g{rnd.randrange(7)}", float(rnd.randrange(1000))) for _ in range(3000)] + [("hot", float(v)) for v in range(2001)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", partitions=6).collect()}
    by = {}
    for g, v in rows:
        by.setdefault(g, []).append(v)
    for g, vs in by.items():
        vs.sort()
        n = len(vs)
        want = vs[n // 2] if n % 2 else (vs[n // 2 - 1] + vs[n // 2]) / 2
        assert got[g] == want


def test_panels_on_history_and_on_current(golden):
    hist = risk.risk_history(golden)
    cur = risk.customer_risk(golden)
    for docs, counts, medians in [
        (hist, {"High Risk": 3, "Moderate Risk": 4, "Low Risk": 2}, {"High Risk": 30000.125, "Moderate Risk": 3007.5, "Low Risk": 4250.0}),
        (cur, {"High Risk": 3, "Moderate Risk": 2, "Low Risk": 2}, {"High Risk": 10000.25, "Moderate Risk": 10000.0, "Low Risk": 4250.0}),
    ]:
        dist = {r.risk_level: r.accounts for r in panels.distinct_share_with_other(docs, "risk_level", "account_number").collect()}
        assert dist == counts
        med = {r.risk_level: r.median_avg_amount for r in panels.median_with_other(docs, "risk_level", "avg_amount").collect()}
        assert med == medians
