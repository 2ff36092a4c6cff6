"""Tokens of two vocabularies compared, against a plain count over all documents. All texts
are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnwatch.llm import alignment
from txnwatch.llm.pretokens import ALPHABET, read_tokenizer

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " ", "  \n\t ", "x", "x", "  two  spaces 's  ", "ünï çødé 漢字 ½ ٣ 😀 ", "a\x00b \x85 \r\n", "<|endoftext|> <s>a</s> <0x41>",
             "a▁b is not a space", "unhappily re-tokenised internationalisation", "word " * 3000]
WORDS = "the tokens of one vocabulary rarely end where those of another do, and so they're grouped; 12345 67.89 §4".split()


def plain_alignment(rows):
    """Every row's columns, by loops over tokens and their byte ranges."""
    first, second = Tokenizer.from_str(read_tokenizer()), SentencePieceProcessor(model_proto=alignment.read_pieces())
    first.encode_special_tokens = True
    byte = {c: b for b, c in ALPHABET.items()}

    def spans(tokens):
        at, out = 0, []
        for i, raw in tokens:
            out.append((i, at, at + len(raw)))
            at += len(raw)
        return out

    links, digests = [], []
    for _, text in rows:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            a = b = []
        a, b = spans(a), spans(b)
        links.append([(i, j) for i, x, y in a for j, u, v in b if x < v and u < y] if len(a) < 2000 else
                     [(i, j) for (i, x, y), (j, u, v) in zip(a, b, strict=True) if (x, y) == (u, v)])
        ends = sorted({y for *_, y in a} & {y for *_, y in b})
        groups = ";".join(
            ",".join(str(i) for i, x, y in a if lo <= x and y <= hi) + "|" + ",".join(str(i) for i, x, y in b if lo <= x and y <= hi)
            for lo, hi in zip([0, *ends], ends, strict=False)) if len(a) < 2000 else ";".join(f"{i}|{j}" for i, j in links[-1])
        digests.append((len(a), len(b), len(ends), len(links[-1]), hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    count = Counter(p for pairs in links for p in set(pairs))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return [(doc_id, *d[:4], sum(count[p] == most[p[0]] for p in pairs), sum(count[p] for p in pairs), d[4])
            for (doc_id, _), d, pairs in zip(rows, digests, links, strict=True)]


def test_alignment_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(alignment, "RUN_BYTES", 2000)  # many runs
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    rng = random.Random(1)
    rows = list(enumerate([*ODD_TEXTS, *[" ".join(rng.choices(WORDS, k=rng.randrange(1, 120))) for _ in range(60)]]))
    rows += [(None, "a row without an id"), (4, "x")]
    docs = spark.createDataFrame(rows, DOCS).repartition(5).withColumns({"run": F.lit("x"), "n_a": F.lit(1)})
    got = [tuple(r) for r in alignment.align_tokenizers(docs, read_tokenizer(), alignment.read_pieces()).collect()]
    assert sorted(got, key=str) == sorted(plain_alignment(rows), key=str)


def test_alignment_of_an_empty_table(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], DOCS), read_tokenizer(), alignment.read_pieces()).collect() == []


def test_merging_sorted_lists_adds_up_counts():
    rng = np.random.default_rng(2)
    lists = [(np.unique(rng.integers(0, 50, 30)), rng.integers(1, 9, 30)) for _ in range(7)]
    lists = [(p, n[:len(p)]) for p, n in lists]
    want = Counter()
    for pairs, counts in lists:
        want.update(dict(zip(pairs.tolist(), counts.tolist(), strict=True)))
    assert dict(zip(*map(np.ndarray.tolist, alignment.merged(lists)), strict=True)) == dict(sorted(want.items()))
