"""Token counts that follow edits without encoding the whole text again.

Each document keeps a segment tree over runs of its pre-tokens: every node holds the
characters and the tokens below it. An edit finds its runs by descending the tree,
encodes them again with the context that can change how they are cut, and updates
the sums above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.pretokens import PretokenEncoder
from txnwatch.llm.text import slices
from txnwatch.session import ship_package

RUN = 16  # pre-tokens of one leaf
CROWDED = 8  # a leaf that holds so many times RUN tokens has the tree built anew


class SegmentTree:
    """Sums of (characters, tokens) over a text's runs, as a heap: node ``i`` has the
    children ``2 * i`` and ``2 * i + 1``; the leaves are the last half."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.leaves = len(nodes) // 2

    @classmethod
    def over(cls, runs: np.ndarray) -> SegmentTree:
        room = 1 << max(0, len(runs) - 1).bit_length()
        nodes = np.zeros((2 * room, 2), np.int64)
        nodes[room:room + len(runs)] = runs
        level = room
        while level > 1:
            nodes[level // 2:level] = nodes[level:2 * level:2] + nodes[level + 1:2 * level:2]
            level //= 2
        return cls(nodes)

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character (the last one that holds any, beyond the end), and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            left, right = self.nodes[2 * node, 0], self.nodes[2 * node + 1, 0]
            node *= 2
            if char >= start + left and right:
                start += int(left)
                node += 1
        return node - self.leaves, start

    def replace(self, first: int, runs: np.ndarray) -> None:
        """Sets the leaves from ``first`` on and updates the sums above them."""
        lo, hi = self.leaves + first, self.leaves + first + len(runs) - 1
        self.nodes[lo:hi + 1] = runs
        while lo > 1:
            lo, hi = lo // 2, hi // 2
            self.nodes[lo:hi + 1] = self.nodes[2 * lo:2 * hi + 2:2] + self.nodes[2 * lo + 1:2 * hi + 2:2]


def cut_texts(encoder: PretokenEncoder, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: the character at which each pre-token starts, and its number of tokens."""
    for _, flat, bounds in slices(pa.array(texts, pa.large_string())):
        begin, met = encoder.pretokens(flat, bounds)
        count = encoder.counts(met) if len(met) else met
        chars = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)])
        at = np.searchsorted(begin, bounds)
        for i in range(len(bounds) - 1):
            mine = slice(at[i], at[i + 1])
            yield chars[begin[mine]] - chars[bounds[i]], count[mine]


def _runs(starts: np.ndarray, counts: np.ndarray, length: int, cuts: np.ndarray) -> np.ndarray:
    """(characters, tokens) of the runs that begin at the pre-tokens ``cuts``."""
    chars = np.diff(np.append(starts[cuts], length))
    return np.stack([chars, np.add.reduceat(counts, cuts)], axis=1)


def build_tree(starts: np.ndarray, counts: np.ndarray, length: int) -> SegmentTree:
    if not length:
        return SegmentTree(np.zeros((2, 2), np.int64))
    return SegmentTree.over(_runs(starts, counts, length, np.arange(0, len(starts), RUN)))


class Edited:
    """A text, its tree, and how many characters its edits had encoded again."""

    def __init__(self, text: str, tree: SegmentTree):
        self.text, self.tree, self.encoded = text, tree, 0

    def apply(self, start: int, length: int, insert: str) -> None:
        """Changes the text; afterwards ``window`` is what must be encoded again."""
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(length, 0), len(self.text))
        # How a pre-token ends depends on at most two characters after it.
        self.first, self.begin = self.tree.leaf_at(max(start - 2, 0))
        self.last, at = self.tree.leaf_at(max(stop - 1, 0))
        self.end = at + int(self.tree.nodes[self.tree.leaves + self.last, 0])
        self.grown = len(insert) - (stop - start)
        self.text = self.text[:start] + insert + self.text[stop:]
        self.ahead()

    def ahead(self) -> None:
        """Reads one more leaf as context: if a pre-token starts where that leaf did,
        everything from there on is cut as before."""
        self.sync = self.end
        self.edge = self.last
        total = int(self.tree.nodes[1, 0])
        if self.end < total:
            self.last, at = self.tree.leaf_at(self.end + 1)
            self.end = at + int(self.tree.nodes[self.tree.leaves + self.last, 0])
        self.window = self.text[self.begin:self.end + self.grown]
        self.whole = self.sync >= total

    def settle(self, starts: np.ndarray, counts: np.ndarray) -> bool:
        """Takes the window's pre-tokens; False if more context is needed."""
        self.encoded += len(self.window)
        length = self.sync + self.grown - self.begin
        if not self.whole:
            keep = int(np.searchsorted(starts, length))
            if keep == len(starts) or starts[keep] != length:
                self.ahead()
                return False
            starts, counts = starts[:keep], counts[:keep]
        room = self.edge - self.first + 1
        runs = np.zeros((room, 2), np.int64)
        if len(starts):
            cuts = np.unique(np.arange(room) * len(starts) // room)
            runs[:len(cuts)] = _runs(starts, counts, length, cuts)
        self.tree.replace(self.first, runs)
        return True


def with_token_trees(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, text, n_tokens, tree)`` for every document: its count, and the segment
    tree that edits start from. Null and empty texts have no tokens."""
    ship_package()
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("struct<n_tokens: long, tree: binary>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PretokenEncoder(vocabulary.value)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            trees = [build_tree(s, c, len(t)).nodes for t, (s, c) in zip(texts, cut_texts(encoder, texts), strict=True)]
            yield pa.StructArray.from_arrays([pa.array([int(t[1, 1]) for t in trees], pa.int64()), _pack(trees)], ["n_tokens", "tree"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.withColumn("counted", count("text")).select("doc_id", "text", "counted.*")


def _pack(trees: list[np.ndarray]) -> pa.Array:
    """Only the leaves are stored, 32 bits a number; the sums above follow from them."""
    return pa.array([t[len(t) // 2:].astype("<u4").tobytes() for t in trees], pa.binary())


def _unpack(tree: bytes) -> SegmentTree:
    return SegmentTree.over(np.frombuffer(tree, "<u4").reshape(-1, 2).astype(np.int64))


def apply_edits(counted: DataFrame, edits: DataFrame, tokenizer_json: str) -> DataFrame:
    """Applies ``edits`` to documents with their trees, as :func:`with_token_trees` or an
    earlier call returned them.

    An edit ``(doc_id, seq, start, length, insert)`` replaces ``length`` characters from
    ``start`` (0-based) by ``insert``, in the text that the edits of smaller ``seq`` left;
    positions outside the text are moved to its ends, nulls count as 0 and as an empty
    insert. Edits of unknown documents change nothing.

    Returns ``(doc_id, text, n_tokens, tree, n_edits, encoded_chars)`` for every document;
    ``encoded_chars`` is how much text was encoded again.
    """
    ship_package()
    vocabulary = counted.sparkSession.sparkContext.broadcast(tokenizer_json)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PretokenEncoder(vocabulary.value)
        for batch in batches:
            todo = [e or [] for e in batch["edits"].to_pylist()]
            state = [Edited(t or "", _unpack(tree)) for t, tree in
                     zip(batch["text"].to_pylist(), batch["tree"].to_pylist(), strict=True)]
            for turn in range(max(map(len, todo), default=0)):
                open_ = [s for s, e in zip(state, todo, strict=True) if turn < len(e)]
                for s, e in zip(open_, (e[turn] for e in todo if turn < len(e)), strict=True):
                    s.apply(e["start"] or 0, e["length"] or 0, e["insert"] or "")
                while open_:
                    cut = cut_texts(encoder, [s.window for s in open_])
                    open_ = [s for s, c in zip(open_, list(cut), strict=True) if not s.settle(*c)]
                crowded = [s for s, e in zip(state, todo, strict=True) if turn < len(e)
                           and s.tree.nodes[s.tree.leaves:, 1].max() > CROWDED * RUN * 4]
                for s, c in zip(crowded, cut_texts(encoder, [s.text for s in crowded]), strict=True):
                    s.tree = build_tree(*c, len(s.text))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s.text for s in state], pa.string()),
                 pa.array([int(s.tree.nodes[1, 1]) for s in state], pa.int64()), _pack([s.tree.nodes for s in state]),
                 pa.array(list(map(len, todo)), pa.int64()), pa.array([s.encoded for s in state], pa.int64())],
                ["doc_id", "text", "n_tokens", "tree", "n_edits", "encoded_chars"])

    edit_columns = [F.col(c).cast(t).alias(c) for c, t in (("start", "long"), ("length", "long"), ("insert", "string"))]
    by_doc = edits.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.array_sort(F.collect_list(F.struct("seq", *edit_columns))).alias("edits"))
    return counted.select("doc_id", "text", "tree").join(by_doc, "doc_id", "left").mapInArrow(
        edit, "doc_id long, text string, n_tokens long, tree binary, n_edits long, encoded_chars long")
