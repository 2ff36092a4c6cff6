"""Document operators against brute force, the tokenizers library and small hand-built
rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from txnwatch.llm import benchmark_leaks as leaks
from txnwatch.llm import minhash
from txnwatch.llm.benchmark_leaks import aligned, benchmark_leaks
from txnwatch.llm.edited_counts import apply_edits, with_token_trees
from txnwatch.llm.languages import identify_languages, learn_languages
from txnwatch.llm.pretokens import read_tokenizer
from txnwatch.llm.quality import above_quantile, learn_quality, score_quality
from txnwatch.llm.token_files import open_part, token_file_digests, write_token_files

DOCS = "doc_id long, text string"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("sa", "no", "vi", "du") for c in ("r", "n", "st", "l", "")]
ODD_TEXTS = [None, "", " \n\t ", "x", "x", "'", "  two  spaces 's  ", "ünï çødé 漢字 ½ ٣ 😀", "don't we'll 'lless", "a\x00b \x85 \r\n",
             "<|endoftext|> text", "a <|endoftext|><|endoftext|>  's <|endoftext", "|>", "word " * 20_000]


def prose(rng: random.Random, n: int, words=WORDS) -> str:
    return " ".join(rng.choices(words, k=n))


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split(" "))


def shingle_set(text: str | None, size: int) -> set:
    words = [w for w in (text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def brute_components(rows: list, size: int, percent: int) -> dict:
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, size):
    # Small blocks, so that groups are cut over several tasks.
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 15)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 8000)
    rng = random.Random(size)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = prose(rng, rng.choice([30, 80, 200]))
        texts += [edited(rng, base, rng.choice([0, 0.005, 0.01, 0.04, 0.1])) for _ in range(rng.choice([1, 2, 8]))]
    base = prose(rng, 120)
    texts += [edited(rng, base, rng.choice([0, 0.01, 0.03, 0.08])).upper() for _ in range(60)]
    rows = list(enumerate(texts, start=5))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS).withColumns({"n_shingles": F.lit("x"), "cluster": F.lit(1)})
    got = {r.doc_id: r for r in minhash.near_duplicates(docs, size, 80).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == brute_components(rows, size, 80)
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_near_duplicates_of_rows_without_and_with_repeated_ids(spark):
    text, other = " ".join(WORDS[:30]), " ".join(WORDS[30:60])
    rows = [(1, text), (1, text), (2, text), (2, other), (None, text), (None, None)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, DOCS), 5, 80).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (0, 0, 0, True), (1, 26, 1, True), (1, 26, 1, True), (2, 26, 1, False), (2, 26, 2, True)]


def test_near_duplicates_of_a_repeated_id_are_judged_by_text(spark):
    text, other = " ".join(WORDS[:40]), " ".join(WORDS[40:80])
    rows = [(1, text), (2, text + " end"), (2, other)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, DOCS), 5, 80).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [(1, 36, 1, True), (2, 36, 2, True), (2, 37, 1, False)]
    rows = [(1, text), (2, text + " end"), (2, other), (3, other + " end")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(tuple(r) for r in kept) == [(1, text), (2, other)]
    unnamed = [(None, text), (None, text + " end"), (None, other)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(unnamed, DOCS), "").collect()
    assert len(kept) == 2 and other in {r.text for r in kept} and all(r.doc_id is None for r in kept)


def test_equal_rows_are_reduced_to_one_without_moving_texts_again(spark, capsys):
    text, other = " ".join(WORDS[:40]), " ".join(WORDS[40:80])
    rows = [(1, text), (1, text), (2, other), (2, text), (2, other), (3, None), (3, None), (3, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "")
    capsys.readouterr()
    kept.explain()
    assert not re.search(r"Exchange hashpartitioning\([^)]*\btext#", capsys.readouterr().out)
    assert sorted((r.doc_id, r.text or "", r.text is None) for r in kept.collect()) == [
        (1, text, False), (2, other, False), (3, "", False), (3, "", True)]


def test_near_duplicates_of_an_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_token_files_round_trip(spark, scratch):
    rng = random.Random(1)
    rows = list(enumerate([*ODD_TEXTS, *[prose(rng, 50) for _ in range(40)]]))
    rng.shuffle(rows)
    rows += [(None, "no id"), (3, "x")]  # a null id and a repeated row
    vocabulary = read_tokenizer()
    index = write_token_files(spark.createDataFrame(rows, DOCS).repartition(5), f"{scratch}/tokens", vocabulary)
    library = Tokenizer.from_str(vocabulary)
    want, start = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = [tuple(r) for r in token_file_digests(spark, f"{scratch}/tokens").collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    ids, offsets, docs = open_part(f"{scratch}/tokens", index["parts"][0], index["width"])
    assert isinstance(ids, np.memmap) and len(ids) == offsets[-1] and len(docs) == len(offsets) - 1


def test_token_files_of_an_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], DOCS), f"{scratch}/tokens", read_tokenizer())
    assert token_file_digests(spark, f"{scratch}/tokens").collect() == []


def test_edited_counts_equal_counting_anew(spark):
    rng = random.Random(2)
    vocabulary = read_tokenizer()
    texts = dict(enumerate([*ODD_TEXTS, *[prose(rng, 300) for _ in range(10)]]))
    edits = [(i, s, rng.randrange(-3, 900), rng.choice([0, 1, 30, 500]), rng.choice(["", "'s", "  ", " new words", "\n\n", None]))
             for i in texts for s in range(rng.randrange(4))] + [(999, 1, 0, 0, "unknown document"), (1, 9, None, None, None)]
    counted = with_token_trees(spark.createDataFrame(list(texts.items()), DOCS), vocabulary)
    got = apply_edits(counted, spark.createDataFrame(edits, "doc_id long, seq int, start long, length long, insert string"), vocabulary)
    again = apply_edits(got, spark.createDataFrame([(i, 1, 5, 2, "more") for i in texts], "doc_id long, seq int, start int, length int, insert string"), vocabulary)
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    for i, _, start, length, insert in sorted(edits[:-2], key=lambda e: e[:2]):
        t = texts[i] or ""
        start = min(max(start, 0), len(t))
        texts[i] = t[:start] + (insert or "") + t[start + length:]
    for r in got.collect():
        assert (r.text, r.n_tokens) == (texts[r.doc_id] or "", len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids))
    for r in again.collect():
        t = texts[r.doc_id] or ""
        t = t[:5] + "more" + t[7:]
        assert (r.text, r.n_tokens) == (t, len(library.encode(t, add_special_tokens=False).ids))
        if len(t) > 5000:
            assert r.encoded_chars < len(t) / 10


def test_leaks_survive_small_edits_and_case(spark):
    rng = random.Random(3)
    passage, short = prose(rng, 40), "too short"
    changed = passage.replace(passage[60:63], "Q").upper().replace(" ", "\n", 5)
    docs = spark.createDataFrame(
        [*enumerate(ODD_TEXTS), (20, f"é {passage}. {prose(rng, 30)}"), (21, f"{prose(rng, 900)} {changed}"), (22, prose(rng, 500)),
         (23, passage[:100]), (24, f"{passage} {passage}"), (25, short)], DOCS).withColumn("leaks", F.lit(1))
    benchmark = spark.createDataFrame([(1, passage), (2, short), (3, None), (4, "")], "item_id long, text string")
    got = benchmark_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(20, 1), (21, 1), (24, 1), (24, 1), (25, 2)]
    exact = next(r for r in got if r.doc_id == 20)
    assert (exact.edits, exact.start, exact.length) == (0, 2, len(passage))
    assert 0 < next(r for r in got if r.doc_id == 21).edits <= 8
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_match_a_search_of_every_place(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_BYTES", 300)  # many blocks
    rng = random.Random(8)
    letters = lambda t: "".join(c for c in t.lower() if c.isalnum())
    items = [prose(rng, n) for n in (1, 1, 2, 2, 3, 5, 8, 8, 9, 12, 30, 60)] + ["42", "K-2.5", "  ", "Aa"]
    texts = [None, "", "42", "142 420", "4 2", "k25", "a a", "aa aa aa"]
    for _ in range(150):
        words = prose(rng, rng.randrange(1, 60)).split(" ")
        words.insert(rng.randrange(len(words) + 1), rng.choice(items).upper() if rng.random() < 0.5 else "42")
        texts.append(rng.choice([" ", "\n", ", "]).join(words))
    got = benchmark_leaks(spark.createDataFrame([*enumerate(texts), (2, "42")], DOCS).repartition(3), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), budget=0.0)
    found = {(r.doc_id, r.item_id) for r in got.collect()}
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            wanted, here = letters(item), text or ""
            starts = [k for k in range(len(here)) if here[k].isalnum() and (len(wanted) >= 32 or not k or not here[k - 1].isalnum())]
            for k in starts if wanted else ():
                rest, n = "", k
                while n < len(here) and len(rest) < len(wanted):
                    rest += letters(here[n])
                    n += 1
                if rest == wanted and (len(wanted) >= 32 or n == len(here) or not here[n].isalnum()):
                    want.add((d, i))
    assert found == want and len(want) > 150


def test_alignment_matches_the_full_table():
    def fewest(a, b):
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            above, row = row, [i] + [0] * len(b)
            for j, y in enumerate(b, 1):
                row[j] = min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y))
        return min(row)

    rng = random.Random(4)
    for _ in range(500):
        a = bytes(rng.choices(b"abc", k=rng.randrange(5, 30)))
        b = bytearray(a)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(b))
            b[at:at + 1] = bytes(rng.choices(b"abc", k=rng.choice([0, 1, 2])))
        region = bytes(rng.choices(b"abc", k=rng.randrange(4))) + bytes(b) + bytes(rng.choices(b"abc", k=rng.randrange(4)))
        best, hit = fewest(a, region), aligned(a, region, 4)
        if hit:
            assert best <= hit[0] <= 4 and fewest(a, region[hit[1]:hit[2]]) <= hit[0]
        else:
            assert best >= 4 or len(region) - len(a) < best


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(5)
    tongues = {"aa": WORDS[:50], "bb": [w[::-1] + "o" for w in WORDS[50:]], "cc": ["é" + w[1:] + "x" for w in WORDS[:50]]}
    rows = [(i, prose(rng, 60, tongues[k]), k) for i, k in enumerate(list(tongues) * 40)]
    model = learn_languages(spark.createDataFrame([*rows, (900, None, "aa"), (901, "text", None)], f"{DOCS}, lang string"))
    fresh = [(i, prose(rng, 60, tongues[k]), k) for i, k in enumerate(list(tongues) * 10)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(fresh, f"{DOCS}, lang string"), model).collect()}
    assert all(got[i].lang_pred == k and got[i].score == 1 for i, _, k in fresh)
    odd = [(1, None), (2, ""), (3, "12 !? 34"), (4, prose(rng, 90, tongues["aa"]) + " " + prose(rng, 45, tongues["bb"])), (5, "x")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(odd, DOCS), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[1].score == 0
    assert got[4].lang_pred == "aa" and set(got[4].languages) == {"aa", "bb"} and 0.5 < got[4].score < 0.8
    assert got[5].lang_pred in tongues
    nothing = learn_languages(spark.createDataFrame([], f"{DOCS}, lang string"))
    assert {r.lang_pred for r in identify_languages(spark.createDataFrame(odd, DOCS), nothing).collect()} == {"und"}


def test_a_text_has_the_same_languages_beside_any_other(spark):
    rng = random.Random(7)
    starts = ["ka", "lo", "mi", "tu", "re", "su", "ni"]
    tongues = {s: [s + a + b for a in "bdfgk" for b in ("o", "an", "it", "ul")] for s in starts}
    rows = [(i, prose(rng, rng.choice([1, 60]), tongues[k]), k) for i, k in enumerate(starts * 30)]
    model = learn_languages(spark.createDataFrame(rows, f"{DOCS}, lang string"))
    short = [t[:n] for t in ("kabo", "lodan", "x", "mi", "tu fit") for n in (1, 2, 3, 4, 9)]
    alone = identify_languages(spark.createDataFrame([(i, t) for i, t in enumerate(short)], DOCS).repartition(len(short)), model)
    want = {r.doc_id: (r.lang_pred, r.score) for r in alone.collect()}
    for other in ("renul " * 9, "bo", "é"):
        beside = [p for i, t in enumerate(short) for p in ((i, t), (900, other))]
        got = identify_languages(spark.createDataFrame(beside, DOCS).coalesce(1), model).where("doc_id < 900").collect()
        assert {r.doc_id: (r.lang_pred, r.score) for r in got} == want
    six = spark.createDataFrame([(1, " ".join(prose(rng, 60, tongues[k]) for k in starts[:6]))] * 2 + [(2, prose(rng, 40_000, tongues["ka"]))], DOCS)
    got = identify_languages(six, model).collect()
    assert [set(r.languages) for r in got if r.doc_id == 1] == [set(starts[:6])] * 2
    assert [r.lang_pred for r in got if r.doc_id == 2] == ["ka"]
    assert identify_languages(six.limit(0), model).collect() == []


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)

    def text(good):
        return prose(rng, 80) if good else rng.choice([prose(rng, 8) * 9, prose(rng, 80).upper() + "!!!", prose(rng, 60).replace(" ", " | ")])

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    labelled = spark.createDataFrame([*rows, (900, None, 0), (901, "x", None)], f"{DOCS}, label int")
    ranking = learn_quality(labelled)
    fresh = spark.createDataFrame([(i, text(i % 4 > 0)) for i in range(200)] + [(900, None), (901, "")], DOCS)
    scored = score_quality(fresh, ranking).cache()
    got = {r.doc_id: r.score for r in scored.collect()}
    assert np.mean([(got[i] >= 0.3) == (i % 4 > 0) for i in range(200)]) > 0.97
    assert 0 <= got[900] == got[901] <= 1
    assert 0.4 < scored.transform(above_quantile, 0.5).where("kept").count() / 202 <= 1
    one_label = learn_quality(labelled.where("label = 1"))
    assert score_quality(fresh, one_label).agg(F.min("score")).first()[0] > 0.9
