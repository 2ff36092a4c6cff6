from pyspark.sql import functions as F

from txnwatch.operators import search
from txnwatch.operators.ranking import exact_median, rank_within


def _docs(spark):
    # Made-up risk documents: 12 High Risk with a tie across a page edge and a null amount.
    amounts = [90.0, 80.0, 70.0, 60.0, 50.0, 50.0, 40.0, 30.0, 20.0, 10.0, 5.0, None]
    rows = [(f"d{i:02d}", "n", f"ACC{i}", 1, 0, a, "High Risk") for i, a in enumerate(amounts)]
    rows += [("x1", "n", "ACC99", 1, 0, 100.0, "Low Risk"), ("x2", "n", "ACC98", 1, 0, 100.0, None)]
    return spark.createDataFrame(rows, "doc_id string, name string, account_number string, total_txns long, "
                                       "fraud_txns long, avg_amount double, risk_level string")


def test_pages_cover_all_in_order(spark):
    high = search.documents_at_level(_docs(spark))
    pages = search.all_pages(high, "avg_amount", 5).orderBy("page", "position").collect()
    assert [(p.page, p.position) for p in pages][:6] == [(0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (1, 1)]
    assert [p.doc_id for p in pages] == [f"d{i:02d}" for i in range(12)]
    assert max(p.page for p in pages) == 2


def test_keyset_walk_equals_offset_walk(spark):
    high = search.documents_at_level(_docs(spark))
    walk, cursor = [], None
    while True:
        page = search.page_after(high, "avg_amount", cursor, 5).collect()
        if not page:
            break
        walk += [r.doc_id for r in page]
        cursor = (page[-1].avg_amount, page[-1].doc_id)
    offset = []
    for p in range(10):
        page = search.page_at(high, "avg_amount", p, 5).collect()
        if not page:
            break
        offset += [r.doc_id for r in page]
    assert walk == offset == [f"d{i:02d}" for i in range(12)]


def test_top_documents_and_first_page(spark):
    docs = _docs(spark)
    top = search.top_documents(search.documents_at_level(docs), "avg_amount", 3).collect()
    assert [(r["rank"], r.doc_id) for r in top] == [(1, "d00"), (2, "d01"), (3, "d02")]
    assert [r.doc_id for r in search.first_page_by_id(docs, 3).collect()] == ["d00", "d01", "d02"]


def test_rank_within_groups_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7 % 5000).alias("v"))
    ranked = rank_within(df, ["g"], [F.col("v")], partitions=16)
    rows = ranked.collect()
    for g in "012":
        vs = sorted((r.v, r._rank) for r in rows if r.g == g)
        assert [rk for _, rk in vs] == list(range(1, len(vs) + 1))
        assert all(r._n == len(vs) for r in rows if r.g == g)


def test_exact_median(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", 2.0), ("b", 1.0), ("b", 4.0), ("c", None)]
    got = {r.g: r.median for r in exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    assert got == {"a": 2.0, "b": 2.5, "c": None}


def test_latest_per_key(spark):
    from datetime import datetime

    rows = [("A", "d1", datetime(2026, 1, 1, 8)), ("A", "d3", datetime(2026, 1, 1, 9)),
            ("A", "d2", datetime(2026, 1, 1, 9)), ("B", "d4", datetime(2026, 1, 1, 7)), (None, "d5", datetime(2026, 1, 1, 10))]
    df = spark.createDataFrame(rows, "account_number string, doc_id string, indexed_at timestamp")
    got = {r.account_number: r.doc_id for r in search.latest_per_key(df, "account_number", ["indexed_at", "doc_id"], df.columns).collect()}
    assert got == {"A": "d3", "B": "d4"}


def test_report_lines(spark):
    rows = [("d1", None, "ACC1", 2.675, None), ("d2", "Ann", "ACC2", None, "High Risk")]
    df = spark.createDataFrame(rows, "doc_id string, name string, account_number string, avg_amount double, risk_level string")
    lines = [r[0] for r in df.select(search.risk_line(df)).collect()]
    assert lines == ["💰 None | Account: ACC1 | Risk Level: None | Avg Amount: $2.67",
                     "💰 Ann | Account: ACC2 | Risk Level: High Risk | Avg Amount: $None"]


def test_rank_and_median_of_one_repeated_value(spark):
    df = spark.range(0, 4000).selectExpr("'hot' as g", "0.0 as v").union(spark.range(0, 3).selectExpr("'x' as g", "cast(id as double) as v"))
    ranked = rank_within(df.withColumn("_tie", F.monotonically_increasing_id()), ["g"], [F.col("v"), F.col("_tie")], partitions=8)
    hot = ranked.where("g = 'hot'")
    assert sorted(r._rank for r in hot.collect()) == list(range(1, 4001))
    assert hot.select(F.spark_partition_id()).distinct().count() > 1
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", partitions=8).collect()}
    assert got == {"hot": 0.0, "x": 1.0}


def test_report_line_with_totals(spark):
    df = spark.createDataFrame([("Ann", "ACC1", "High Risk", 2.675, 7, 3), ("Bo", "ACC2", "High Risk", 1.0, None, None)],
                               "name string, account_number string, risk_level string, avg_amount double, total_txns long, fraud_txns long")
    assert [r[0] for r in df.select(search.risk_totals_line(df)).collect()] == [
        "💰 Ann | Account: ACC1 | Risk Level: High Risk | Avg Amount: $2.67 |  Total Txns: 7 | Fraud Txns: $3.00",
        "💰 Bo | Account: ACC2 | Risk Level: High Risk | Avg Amount: $1.00 |  Total Txns: None | Fraud Txns: $None"]
