from statistics import median

from txnwatch.operators import panels


def test_top_accounts_other_is_pooled(spark):
    # Made-up risk documents: seven accounts with high medians; the last two hold
    # (1, 1, 1) and (9): pooled Other median is 1, not the mean of medians 5.
    rows = [(f"A{i}", float(100 + i)) for i in range(7)]
    rows += [("B1", 1.0), ("B1", 1.0), ("B1", 1.0), ("B2", 9.0), (None, 500.0)]
    df = spark.createDataFrame(rows, "account_number string, avg_amount double")
    got = [(r["rank"], r.bucket, r.median_avg_amount) for r in panels.top_accounts_by_median(df).orderBy("rank").collect()]
    assert got[0] == (1, "A6", 106.0) and got[6] == (7, "A0", 100.0)
    assert got[7] == (8, "Other", 1.0)


def test_distribution_other_slice_pools_distinct(spark):
    rows = [(f"L{i}", f"ACC{j}") for i in range(7) for j in range(10 - i)] + [("L5", "ACC0"), ("L6", "ACC1"), (None, "ACC3")]
    df = spark.createDataFrame(rows, "risk_level string, account_number string")
    got = {r.risk_level: (r.accounts, r.share) for r in panels.distinct_share_with_other(df, "risk_level", "account_number").collect()}
    assert set(got) == {"L0", "L1", "L2", "L3", "L4", "Other"}
    assert got["Other"][0] == 5  # L5 holds ACC0-4, L6 ACC0-3: five distinct accounts pooled
    assert abs(sum(s for _, s in got.values()) - 1.0) < 1e-12


def test_median_with_other(spark):
    rows = [(f"L{i}", float(v)) for i in range(7) for v in (i, i + 10)] + [("L0", None)]
    df = spark.createDataFrame(rows, "risk_level string, avg_amount double")
    got = {r.risk_level: r.median_avg_amount for r in panels.median_with_other(df, "risk_level", "avg_amount").collect()}
    assert got == {"L6": 11.0, "L5": 10.0, "L4": 9.0, "L3": 8.0, "L2": 7.0, "Other": 5.5}


def test_heatmap_buckets(spark):
    rows = [("High Risk", 1), ("High Risk", 3), ("High Risk", 4), (None, 2), ("Low Risk", None)]
    df = spark.createDataFrame(rows, "risk_level string, total_txns long")
    got = sorted((r.risk_level or "", r.txn_bucket if r.txn_bucket is not None else -1, r.docs)
                 for r in panels.risk_heatmap(df, 2).collect())
    assert got == [("", 2, 1), ("High Risk", 0, 1), ("High Risk", 2, 1), ("High Risk", 4, 1), ("Low Risk", -1, 1)]


def test_approx_distinct_close(spark):
    df = spark.range(0, 20000).selectExpr("cast(id % 2 as string) as risk_level", "cast(id as string) as account_number")
    got = {r.risk_level: r.accounts for r in panels.approx_distinct_share(df, "risk_level", "account_number").collect()}
    assert all(abs(v - 10000) / 10000 < 0.05 for v in got.values())


def test_only_accounts_that_can_reach_the_top_medians_are_ranked(spark):
    # Made-up amounts: ties at the edge of the top, nulls, one account far larger than the others.
    rows = [(f"A{i:03d}", float(v)) for i in range(200) for v in (i // 2, i // 2 + 1, 500 if i % 7 else 0)]
    rows += [("big", float(i % 300)) for i in range(5000)] + [("none", None), ("A199", None), ("pair", 90.0), ("pair", 400.0)]
    df = spark.createDataFrame(rows, "account_number string, avg_amount double")
    values = {}
    for account, v in rows:
        values.setdefault(account, []).extend([] if v is None else [v])
    want = sorted(((-median(v), a) for a, v in values.items() if v))[:7]
    got = panels.top_accounts_by_median(df).orderBy("rank").collect()
    assert [(-r.median_avg_amount, r.bucket) for r in got[:7]] == want
    left = panels.rows_in_contention(df, "account_number", "avg_amount", 7).select("account_number").distinct().count()
    assert 7 <= left < 20
    few = df.where("account_number in ('none', 'pair')")
    assert [r.bucket for r in panels.top_accounts_by_median(few).orderBy("rank").collect()] == ["pair", "none"]
