"""Equal texts, against grouping whole texts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from txnwatch.llm.exact_duplicates import even_spaces, exact_duplicates


def test_groups_match_whole_texts(spark):
    rng = random.Random(1)
    long = "the same beginning of many texts, which goes on for a while before anything differs: "
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\tb", "a\x0b\x0cb ", " a b", "a b", "A b", long * 500, long * 500 + "x", long + "one", long + "two", long + "one"]
    texts += [rng.choice(["", long]) + " ".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(200)]
    rows = [*enumerate(texts, start=3), (5, "a b"), (5, "a b"), (None, "a b"), (None, "no id"), (None, "no id"), (None, "alone")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"length": F.lit("x"), "content": F.lit(1), "row": F.lit(2)})
    got = exact_duplicates(docs, {"head": even_spaces(F.col("text"))}).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    assert len(got) == len(rows)
    for r in got:
        ids = groups[r["head"]]
        assert r.group_size == len(ids) and r.keep_id == min((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in got) == len(groups) == len({r["head"] for r in got if r.kept})


def test_an_empty_table_has_no_groups(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
