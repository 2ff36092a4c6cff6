"""Pages out of a store in search order. All documents are made up for the tests."""

from __future__ import annotations

from txnwatch.operators import search
from txnwatch.sources.page_store import stored_documents, stored_page_after, stored_page_at, write_page_store

SCHEMA = "doc_id string, amount double"


def test_late_pages_open_few_files_and_equal_a_full_sort(spark, scratch):
    odd = [None, float("nan"), float("inf"), 0.0, -0.0, -5.0]
    # A third of all rows share one amount.
    rows = [(f"d{i:04d}", odd[i % 6] if i % 50 == 0 else 7.0 if i % 3 == 0 else float(i * 37 % 400)) for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    write_page_store(docs, f"{scratch}/store", "amount", rows_per_file=40)
    ids = [r.doc_id for r in docs.orderBy(*search.search_order("amount")).collect()]
    assert stored_documents(spark, f"{scratch}/store") == 1000
    for page in (0, 5, 71, 142):
        got = stored_page_at(spark, f"{scratch}/store", "amount", page, 7)
        assert [r.doc_id for r in got.collect()] == ids[page * 7:page * 7 + 7]
        assert 1 <= len(got.inputFiles()) <= 2
    value = dict(rows)
    for at in (0, 333, 700, 985, 995, 999):
        got = stored_page_after(spark, f"{scratch}/store", "amount", (value[ids[at]], ids[at]), 7)
        assert [r.doc_id for r in got.collect()] == ids[at + 1:at + 8]
        assert at == 999 or 1 <= len(got.inputFiles()) <= 2
    assert [r.doc_id for r in stored_page_after(spark, f"{scratch}/store", "amount").collect()] == ids[:5]
    assert stored_page_at(spark, f"{scratch}/store", "amount", 143, 7).collect() == []


def test_an_empty_store_has_empty_pages(spark, scratch):
    write_page_store(spark.createDataFrame([], SCHEMA), f"{scratch}/store", "amount")
    assert stored_documents(spark, f"{scratch}/store") == 0
    assert stored_page_at(spark, f"{scratch}/store", "amount", 0).collect() == []
    assert stored_page_after(spark, f"{scratch}/store", "amount").collect() == []
