"""The table of newest rows: small runs of changes, merges and restarts. All rows are made up."""

from __future__ import annotations

import os
import random
from datetime import datetime

from pyspark.sql import functions as F

from txnwatch.operators import risk
from txnwatch.sources.keyed_table import KeyedTable
from txnwatch.streaming import jobs

TX = "msg_seq long, ingest_ts timestamp, name string, account_number string, amount double, fraud_flags string"


def rows_of(spark, folder: str) -> int:
    return spark.read.parquet(folder).count()


def test_newest_rows_over_many_versions(spark, scratch):
    rng, want = random.Random(1), {}
    table = KeyedTable(spark, scratch, ["a", "b"])
    assert table.read() is None and table.newest() is None and table.lookup(spark.createDataFrame([("x", 1)], "a string, b long")) is None
    for version in range(20):
        changed = {(rng.choice(["x", "y", None]), rng.choice([None, *range(5)])): version * 100 + k for k in range(6)}
        want |= changed
        table.write(spark.createDataFrame([(a, b, v) for (a, b), v in changed.items()], "a string, b long, v long").coalesce(1), version)
        assert rows_of(spark, f"{scratch}/r={version}-{version}") == len(changed)
        table.wait()
        if version in (0, 6, 7, 12, 19):
            assert {(r.a, r.b): r.v for r in table.read().collect()} == want
    assert table.runs() == [(19, 19), (18, 18), (17, 17), (16, 16), (8, 15), (0, 7)]
    one = table.lookup(spark.createDataFrame([(None, 3), ("x", None), ("z", 1)], "a string, b long")).collect()
    assert {(r.a, r.b): r.v for r in one} == {k: v for k, v in want.items() if k in [(None, 3), ("x", None)]}
    table.write(spark.createDataFrame([("x", 1, -1)], "a string, b long, v long"), 19)  # complete, so it stays
    table.wait()
    os.remove(f"{scratch}/r=8-15/_SUCCESS")  # as after a crash in the middle of a merge
    assert {(r.a, r.b): r.v for r in table.read().collect()} == want and len(table.runs()) == 13


def test_rows_looked_up_by_the_first_key(spark, scratch):
    table = KeyedTable(spark, scratch, ["a", "b"], by=["a"])
    table.write(spark.createDataFrame([("x", 1, 1), ("x", 2, 2), ("y", 1, 3)], "a string, b long, v long"), 0)
    table.write(spark.createDataFrame([("x", 2, 4)], "a string, b long, v long"), 1)
    got = table.lookup(spark.createDataFrame([("x",)], "a string")).collect()
    assert sorted(tuple(r) for r in got) == [("x", 1, 1), ("x", 2, 4)]


def test_a_trigger_writes_the_totals_of_its_own_customers(spark, scratch):
    def transactions(batch, customers):
        return spark.createDataFrame([(batch * 1000 + i, datetime(2026, 3, 2, 8, batch, i % 60), f"N{c}", f"A{c}", float(c), "x" if c % 3 else "No Fraud")
                                      for i, c in enumerate(customers)], TX)

    batches = [list(range(300)), list(range(10)), [*range(5, 15), 5, 5]]
    schema = transactions(0, [0]).schema
    for n, customers in enumerate(batches):
        transactions(n, customers).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        # A fresh query each time: it continues from the stored totals.
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        jobs.start_risk_history(stream, f"{scratch}/out", f"{scratch}/ck").wait()
    totals = jobs.customer_totals_table(spark, f"{scratch}/ck")
    assert [rows_of(spark, f"{totals.folder}/r={v}-{v}") for v in range(3)] == [300, 10, 10]
    everything = spark.read.parquet(f"{scratch}/in")
    want = risk.customer_sums(everything).select(*totals.read().columns)
    assert totals.read().exceptAll(want).count() == want.exceptAll(totals.read()).count() == 0
    assert spark.read.parquet(f"{scratch}/out").agg(F.max("total_txns")).first()[0] == 5
