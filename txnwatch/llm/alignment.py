"""How two tokenizers cut the same texts, and which of their tokens correspond.

A text's tokens of both vocabularies cover the same bytes. Tokens that share a byte are
linked, and the places where both vocabularies end a token cut a text into groups.
How many documents link a pair of ids is counted over the corpus outside of memory:

1. Documents are gathered into runs. A run's records (pair, document, links) are sorted by
   the first vocabulary's id, dealt over partitions by that id's low bits, and compressed.
2. Each partition merges the pairs of all runs through a heap, adding up their documents.
   As the pairs come ordered by their first id, that id's highest count is known when its
   last pair has passed.
3. The partitions answer every run with the counts of its pairs, and the run adds them up
   for its documents.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.pretokens import ALPHABET, PieceEncoder, PretokenEncoder
from txnwatch.llm.text import slices
from txnwatch.session import new_run_dir, ship_package

RUN_BYTES = 8 << 20  # text of one run, or one text
RADIX_BITS = 7  # partitions by the low bits of the first vocabulary's ids
FAN_IN = 256  # sorted lists that are merged at once

DIGEST = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def read_pieces(path: str | None = None) -> bytes:
    """A SentencePiece model's content; by default piece_bpe_32k.model of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class SentencePieceEncoder(PieceEncoder):
    """SentencePiece ids of texts that start with the space the model itself would add."""

    def _load(self, vocabulary: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=vocabulary)
        # Tokens hold spaces at their start alone, as a rule, so no token goes on after a word.
        self.known["cut"] = not any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.vocab_size()))
        return model

    def _starts(self, flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        first = np.zeros(len(flat) + 1, bool)
        if self.known["cut"]:
            space = flat == 32
            first[1:-1] = space[1:] & ~space[:-1]
        first[bounds] = True
        return np.flatnonzero(first[:-1])

    def _ids(self, pieces: list[bytes]) -> list[list[int]]:
        model = self.known["tokenizer"]
        found = model.encode([p[1:].decode("utf-8", "replace") for p in pieces], num_threads=1)
        space = [model.piece_to_id("▁")]
        return [ids if len(p) > 1 else space for p, ids in zip(pieces, found, strict=True)]


def vocabulary_size(model: bytes) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).vocab_size()


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary; none for ids that only added tokens have."""
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    byte = {c: b for b, c in ALPHABET.items()}
    tokens = [b""] * (1 + max(vocabulary.values()))
    for token, i in vocabulary.items():
        if all(c in byte for c in token):
            tokens[i] = bytes(byte[c] for c in token)
    return tokens


def piece_tokens(model) -> list[bytes]:
    """The bytes of each id of a SentencePiece vocabulary."""
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, model.id_to_piece(i)) for i in range(model.vocab_size()))]


class Strings:
    """Byte strings by number, joined by array operations."""

    def __init__(self, strings: list[bytes]):
        self.size = np.array([len(s) for s in strings], np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.flat = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, numbers: np.ndarray) -> np.ndarray:
        size = self.size[numbers]
        end = np.cumsum(size)
        return self.flat[np.arange(end[-1] if len(end) else 0) + np.repeat(self.first[numbers] - end + size, size)]


def _same_bytes(tokens: Strings, ids: np.ndarray, at: np.ndarray, flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text's tokens join to its very bytes."""
    joined = tokens.join(ids)
    if len(joined) == len(flat) and (joined == flat).all():
        return np.ones(len(bounds) - 1, bool)
    ends = np.concatenate([[0], np.cumsum(tokens.size[ids])])[at]
    return np.array([np.array_equal(joined[a:b], flat[c:d]) for a, b, c, d in zip(ends[:-1], ends[1:], bounds[:-1], bounds[1:], strict=True)])


class Aligner:
    """Tokens, groups and links of slices of texts that start with an added space."""

    def __init__(self, first: str, second: bytes):
        self.a, self.b = PretokenEncoder(first), SentencePieceEncoder(second)
        met = self.b.known
        if "bytes" not in met:
            met["bytes"] = Strings(byte_level_tokens(first)), Strings(piece_tokens(met["tokenizer"]))
            met["decimals"] = Strings([b"%d," % i for i in range(max(len(s.size) for s in met["bytes"]))])
        (self.a_bytes, self.b_bytes), self.decimals = met["bytes"], met["decimals"]

    def align(self, flat: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Each text's digest columns, and the records (pair, text, links), sorted. A pair is
        the first id times the second vocabulary's size, plus the second id."""
        (a, a_at), (b, b_at) = self.a.encode(flat, bounds), self.b.encode(flat, bounds)
        whole = (np.diff(bounds) > 1) & _same_bytes(self.a_bytes, a, a_at, flat, bounds) & _same_bytes(self.b_bytes, b, b_at, flat, bounds)
        if not whole.all():
            flat, bounds = flat[np.repeat(whole, np.diff(bounds))], np.concatenate([[0], np.cumsum(np.diff(bounds) * whole)])
            (a, a_at), (b, b_at) = self.a.encode(flat, bounds), self.b.encode(flat, bounds)
        a_end, b_end = np.cumsum(self.a_bytes.size[a]), np.cumsum(self.b_bytes.size[b])
        ends_a, ends_b = np.zeros(len(flat) + 1, bool), np.zeros(len(flat) + 1, bool)
        ends_a[a_end] = ends_b[b_end] = True
        # Both vocabularies cut the same bytes, so each stretch between two ends is one link.
        link, group = np.flatnonzero(ends_a | ends_b), np.flatnonzero(ends_a & ends_b)
        n_links, n_groups = (np.diff(np.searchsorted(x, bounds, "right")) for x in (link, group))
        pair = a[np.cumsum(ends_a[link]) - ends_a[link]].astype(np.int64) * len(self.b_bytes.size) + b[np.cumsum(ends_b[link]) - ends_b[link]]
        records, links = np.unique(pair << 21 | np.repeat(np.arange(len(n_links)), n_links), return_counts=True)
        digest = {"n_a": np.diff(a_at), "n_b": np.diff(b_at), "n_groups": n_groups, "n_links": n_links,
                  "groups_sha256": self._digests(a, b, a_end, b_end, group, a_at + b_at)}
        return digest, records >> 21, records & (1 << 21) - 1, links

    def _digests(self, a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray, group: np.ndarray, at: np.ndarray) -> np.ndarray:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        upto = [np.concatenate([[0], np.searchsorted(end, group, "right")]) for end in (a_end, b_end)]
        order = np.zeros(len(a) + len(b), np.int64)
        mark = np.full(len(order), ord(","), np.uint8)
        for ids, end, other, last in ((a, a_end, upto[1][:-1], "|"), (b, b_end, upto[0][1:], ";")):
            mine = np.searchsorted(group, end)  # the group of each token
            place = np.arange(len(ids)) + other[mine]
            order[place] = ids
            mark[place[group[mine] == end]] = ord(last)
        text, ends = self.decimals.join(order), np.cumsum(self.decimals.size[order])
        text[ends - 1] = mark
        cuts = np.concatenate([[0], ends])[at]
        return np.array([hashlib.sha256(text[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(cuts[:-1], cuts[1:], strict=True)], object)


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack(packed: bytes, kind=np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


TEXTS = pa.list_(pa.struct([("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string())]))
RUNS = ("run string, radix int, pairs binary, counts binary, docs binary, links binary, "
        "texts array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>")


def _run_rows(run: str, ids: list[pa.Array], parts: list[tuple], second_ids: int) -> pa.RecordBatch:
    """One run: a row with its texts' digests (radix -1), and a row for each partition of
    its records. ``pairs`` are stored as differences, ``counts`` as documents of each pair."""
    columns = {n: np.concatenate([p[0][n] for p in parts]) for n in parts[0][0]}
    texts = pa.StructArray.from_arrays(
        [pa.concat_arrays(ids), *[pa.array(columns[f.name], f.type) for f in list(TEXTS.value_type)[1:]]], fields=list(TEXTS.value_type))
    before = np.cumsum([0, *[len(p[0]["n_a"]) for p in parts[:-1]]])
    pair = np.concatenate([p[1] for p in parts])
    doc = np.concatenate([p[2] + n for p, n in zip(parts, before, strict=True)]).astype(np.uint32)
    links = np.concatenate([p[3] for p in parts]).astype(np.uint32)
    order = np.argsort(pair, kind="stable")
    radix = (pair[order] // second_ids & (1 << RADIX_BITS) - 1).astype(np.uint16)
    dealt = np.argsort(radix, kind="stable")
    order, radix = order[dealt], radix[dealt]
    pair, doc, links = pair[order], doc[order], links[order]
    rows = [(-1, None, None, None, None)]
    cuts = np.flatnonzero(np.diff(radix, prepend=-1, append=-1)) if len(radix) else np.zeros(1, np.int64)
    for x, y in zip(cuts[:-1], cuts[1:], strict=True):
        new = np.flatnonzero(np.diff(pair[x:y], prepend=-1))
        rows.append((int(radix[x]), pack(np.diff(pair[x:y][new], prepend=0)), pack(np.diff(new, append=y - x)), pack(doc[x:y]), pack(links[x:y])))
    radixes, *packed = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array([run] * len(rows)), pa.array(radixes, pa.int32()), *[pa.array(c, pa.binary()) for c in packed],
         pa.ListArray.from_arrays(pa.array([0, *[len(texts)] * len(rows)], pa.int32()), texts)],
        ["run", "radix", "pairs", "counts", "docs", "links", "texts"])


def merged(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merges sorted lists of pairs with counts into one, adding up the counts of equal pairs."""
    if len(lists) == 1:
        return lists[0]
    pairs, counts = [], []
    in_order = heapq.merge(*[zip(p.tolist(), n.tolist(), strict=True) for p, n in lists])
    for pair, same in groupby(in_order, itemgetter(0)):
        pairs.append(pair)
        counts.append(sum(n for _, n in same))
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {n: batch[n][i].as_py() for n in batch.schema.names}


def align_tokenizers(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Compares the tokens of two vocabularies on every whole ``text`` of ``docs``.

    ``first`` is a byte-level tokenizer's JSON, which gets a space before each text;
    ``second`` a SentencePiece model, which adds one itself. For each row: ``doc_id``, the
    tokens ``n_a`` and ``n_b``, the ``n_groups`` in which both cover the same bytes, the
    ``n_links`` between tokens that share a byte, and ``groups_sha256`` of the groups' ids.
    A link counts as many documents as hold its pair of ids linked anywhere: ``count_sum`` adds
    that up, and ``n_best`` are the links whose count no other pair of their first id exceeds.

    Strings of special tokens are ordinary text. Null and empty texts, and those that a
    vocabulary does not give back byte for byte, have no tokens: zeros and an empty digest.
    Repeated rows and rows without an id are documents of their own; other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package()
    folder = new_run_dir(spark, "alignment")
    vocabularies = spark.sparkContext.broadcast((first, second))
    second_ids = vocabulary_size(second)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*vocabularies.value)
        task = TaskContext.get()
        ids, parts, held, runs = [], [], 0, 0
        for batch in batches:
            for row, flat, bounds in slices(batch["text"]):
                ids.append(batch["doc_id"][row:row + len(bounds) - 1])
                parts.append(aligner.align(flat, bounds))
                held += len(flat)
                if held >= RUN_BYTES:
                    yield _run_rows(f"{task.partitionId()}-{task.taskAttemptId()}-{runs}", ids, parts, second_ids)
                    ids, parts, held, runs = [], [], 0, runs + 1
        if parts:
            yield _run_rows(f"{task.partitionId()}-{task.taskAttemptId()}-{runs}", ids, parts, second_ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for radix, blocks in groupby(_rows(batches), itemgetter("radix")):
            lists = []
            for block in blocks:
                lists.append((np.cumsum(unpack(block["pairs"])), unpack(block["counts"])))
                if len(lists) == FAN_IN:
                    lists = [merged(lists)]
            pairs, counts = merged(lists)
            starts = np.flatnonzero(np.diff(pairs // second_ids, prepend=-1))
            most = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(pairs)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([radix], pa.int32()), pa.array([pack(np.diff(pairs, prepend=0))]), pa.array([pack(counts * 2 + (counts == most))])],
                ["radix", "pairs", "totals"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = None, None
        for block in _rows(batches):
            pairs = np.cumsum(unpack(block["pairs"]))
            if block["run"] is None:  # a partition's totals come before the runs that ask for them
                known, totals = pairs, unpack(block["totals"])
            else:
                found = pack(totals[np.searchsorted(known, pairs)])
                yield pa.RecordBatch.from_arrays([pa.array([block["run"]]), pa.array([block["radix"]], pa.int32()), pa.array([found])],
                                                 ["run", "radix", "totals"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks in groupby(_rows(batches), itemgetter("run")):
            texts = pa.array(next(blocks)["texts"], TEXTS.value_type)
            best, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for asked, answered in zip(blocks, blocks, strict=True):
                totals = np.repeat(unpack(answered["totals"]), unpack(asked["counts"]))
                doc, links = unpack(asked["docs"], np.uint32), unpack(asked["links"], np.uint32).astype(np.int64)
                np.add.at(total, doc, links * (totals >> 1))
                np.add.at(best, doc, links * (totals & 1))
            doc_id, n_a, n_b, n_groups, n_links, digest = texts.flatten()
            yield pa.RecordBatch.from_arrays([doc_id, n_a, n_b, n_groups, n_links, pa.array(best), pa.array(total), digest],
                                             [c.split()[0] for c in DIGEST.split(", ")])

    texts = docs.select(F.col("doc_id").cast("long"), F.concat(F.lit(" "), F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    texts.mapInArrow(gather, RUNS).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    asked = runs.where("radix >= 0").select("run", "radix", "pairs")
    (runs.where("radix >= 0").select("radix", "pairs", "counts").repartition("radix").sortWithinPartitions("radix")
     .mapInArrow(count, "radix int, pairs binary, totals binary").write.parquet(f"{folder}/totals"))
    answers = (asked.unionByName(spark.read.parquet(f"{folder}/totals"), allowMissingColumns=True)
               .repartition("radix").sortWithinPartitions("radix", F.col("run").asc_nulls_first())
               .mapInArrow(answer, "run string, radix int, totals binary"))
    # Each run's digests come first, then each of its partitions with the answer after it.
    return (runs.drop("pairs").unionByName(answers, allowMissingColumns=True)
            .repartition("run").sortWithinPartitions("run", "radix", F.col("totals").isNotNull())
            .mapInArrow(add_up, DIGEST))
