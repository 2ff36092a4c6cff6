"""Byte-level BPE of whole text batches, one library call per distinct pre-token.

The tokenizer never merges across pre-tokens, so a text's ids are its pre-tokens' ids
in order. Texts are cut with array operations; each pre-token that a worker hasn't met
yet is encoded by the tokenizers library and remembered.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pandas as pd

from txnwatch.llm.text import BYTE_VALUES, span_hashes, worker_store

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
# Unicode white space.
SPACES = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
# The endings that the split pattern keeps with their apostrophe.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
KEPT_PRETOKENS = 1_000_000  # a worker forgets all it has met beyond this number


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content; by default byte_bpe_50k.json of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _char_classes(codes: np.ndarray, known: dict[str, np.ndarray]) -> np.ndarray:
    table = known.setdefault("classes", np.zeros(0x110000, np.uint8))
    out = table[codes]
    if not out.all():
        for c in np.unique(codes[out == 0]).tolist():
            kind = unicodedata.category(chr(c))[0]
            table[c] = SPACE if c in SPACES else {"L": LETTER, "N": NUMBER}.get(kind, OTHER)
        out = table[codes]
    return out


def pretoken_starts(flat: np.ndarray, bounds: np.ndarray, known: dict) -> np.ndarray:
    """Byte positions at which the pre-tokens of a slice of texts start.

    A run of letters, of numbers or of other characters takes along one plain space
    before it; a run of white space before text leaves its last character to stand
    apart; an apostrophe that starts a run keeps a contracted ending.
    """
    codes = np.frombuffer(flat.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    lead = np.flatnonzero((flat & 0xC0) != 0x80)
    n = len(codes)
    kind = _char_classes(codes, known)
    opens = np.zeros(n + 1, bool)  # first characters of texts, and the end
    opens[np.searchsorted(lead, bounds)] = True
    before_end = opens[1:]
    start = opens[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    text_next = np.zeros(n, bool)
    text_next[:-1] = kind[1:] != SPACE
    lone = (kind == SPACE) & text_next & ~before_end
    start |= lone
    start[1:][(lone & (codes == 32))[:-1]] = False
    marks = np.flatnonzero((codes == 39) & start)
    if len(marks):
        ends = np.flatnonzero(opens)
        room = ends[np.searchsorted(ends, marks, "right")] - marks
        padded = np.concatenate([codes, np.zeros(3, np.uint32)])
        open_ = np.ones(len(marks), bool)
        for ending in ENDINGS:
            hit = open_ & (room > len(ending))
            for k, c in enumerate(ending):
                hit &= padded[marks + 1 + k] == ord(c)
            open_ &= ~hit
            at = marks[hit]
            start[at + 1] = False
            after = at + 1 + len(ending)
            start[after[after < n]] = True
    return lead[start]


def byte_alphabet() -> dict[int, str]:
    """The characters that stand for the bytes 0-255 in the vocabulary: printable ones
    for themselves, the rest by the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) if b in printable else chr(256 + rest.index(b)) for b in range(256)}


ALPHABET = byte_alphabet()


class HashIndex:
    """Numbers 64-bit hashes in the order they are added; an open-addressed array that
    doubles when it is half full."""

    def __init__(self, slots: int = 1 << 16):
        self.mask = slots - 1
        self.keys = np.zeros(slots, np.uint64)  # 0: free
        self.numbers = np.zeros(slots, np.int32)
        self.size = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number, or -1."""
        out = np.full(len(hashes), -1, np.int64)
        left, slot = np.arange(len(hashes)), (hashes & np.uint64(self.mask)).astype(np.int64)
        while len(left):
            key = self.keys[slot]
            hit = key == hashes[left]
            out[left[hit]] = self.numbers[slot[hit]]
            on = ~hit & (key != 0)
            left, slot = left[on], slot[on] + 1 & self.mask
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Adds distinct hashes that aren't in it."""
        numbers = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        self.size += len(hashes)
        if 2 * self.size > len(self.keys):
            held = self.keys != 0
            hashes, numbers = np.append(self.keys[held], hashes), np.append(self.numbers[held], numbers)
            slots = 1 << (4 * self.size - 1).bit_length()
            self.mask, self.keys, self.numbers = slots - 1, np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        left, slot = np.arange(len(hashes)), (hashes & np.uint64(self.mask)).astype(np.int64)
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[left[free]]
            won = free & (self.keys[slot] == hashes[left])
            self.numbers[slot[won]] = numbers[left[won]]
            left, slot = left[~won], slot[~won] + 1 & self.mask


class PieceEncoder:
    """Encodes slices of texts cut into pieces that no token crosses. Each distinct piece is
    encoded once; what it has met stays in the worker process."""

    def __init__(self, vocabulary: str | bytes):
        self.known = worker_store("pieces_met").setdefault(hash(vocabulary), {})
        if "tokenizer" not in self.known:
            self.known["tokenizer"] = self._load(vocabulary)
            self._forget()

    def _load(self, vocabulary: str | bytes):
        raise NotImplementedError

    def _starts(self, flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Byte positions at which the pieces of a slice of texts start."""
        raise NotImplementedError

    def _ids(self, pieces: list[bytes]) -> list[list[int]]:
        raise NotImplementedError

    def _forget(self) -> None:
        self.known |= {"at": HashIndex(), "ids": np.zeros(1 << 16, np.uint32), "end": 0,
                       "first": np.zeros(1 << 14, np.int64), "count": np.zeros(1 << 14, np.int64)}

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        k = self.known
        for lo in range(0, len(pieces), 10_000):
            got = self._ids(pieces[lo:lo + 10_000])
            count = np.fromiter(map(len, got), np.int64, len(got))
            total, rows, seen = int(count.sum()), len(got), k["at"].size
            while k["end"] + total > len(k["ids"]):
                k["ids"] = np.concatenate([k["ids"], np.zeros_like(k["ids"])])
            while seen + rows > len(k["first"]):
                k["first"], k["count"] = (np.concatenate([k[x], np.zeros_like(k[x])]) for x in ("first", "count"))
            k["ids"][k["end"]:k["end"] + total] = np.fromiter(chain.from_iterable(got), np.uint32, total)
            k["first"][seen:seen + rows] = k["end"] + np.cumsum(count) - count
            k["count"][seen:seen + rows] = count
            k["end"] += total
            k["at"].add(hashes[lo:lo + 10_000])

    def pretokens(self, flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece starts, and its number in what has been met."""
        if not len(flat):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        if self.known["at"].size > KEPT_PRETOKENS:
            self._forget()
        begin = self._starts(flat, bounds)
        end = np.append(begin[1:], len(flat))
        which, distinct = pd.factorize(span_hashes(BYTE_VALUES[flat], begin, end) | np.uint64(1))
        met = self.known["at"].find(distinct)
        new = np.flatnonzero(met < 0)
        if len(new):
            example = np.zeros(len(distinct), np.int64)
            example[which] = np.arange(len(which))
            raw = flat.tobytes()
            self._learn(distinct[new], [raw[begin[j]:end[j]] for j in example[new].tolist()])
            met[new] = self.known["at"].find(distinct[new])
        return begin, met[which]

    def counts(self, met: np.ndarray) -> np.ndarray:
        """Number of ids of each piece."""
        return self.known["count"][met]

    def encode(self, flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and where each text's ids start, with the end."""
        begin, met = self.pretokens(flat, bounds)
        count = self.counts(met)
        ends = np.concatenate([[0], np.cumsum(count)])
        at = np.arange(ends[-1]) + np.repeat(self.known["first"][met] - ends[:-1], count)
        return self.known["ids"][at], ends[np.searchsorted(begin, bounds)]


class PretokenEncoder(PieceEncoder):
    """Byte-level BPE. With ``added_tokens``, the strings of the vocabulary's added tokens get
    their ids wherever they occur, as in the library's plain call; else they are ordinary text."""

    def __init__(self, tokenizer_json: str, added_tokens: bool = False):
        super().__init__(tokenizer_json)
        self.added = {}
        if added_tokens:
            self.added = {t["content"].encode(): t["id"] for t in json.loads(tokenizer_json)["added_tokens"] or ()}

    def _load(self, vocabulary: str):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(vocabulary).model

    def _starts(self, flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        raw = flat.tobytes() if self.added else b""
        if not any(t in raw for t in self.added):
            return pretoken_starts(flat, bounds, self.known)
        # The text is cut at these tokens first, so on both sides of one a text ends and another starts.
        longest_first = sorted(self.added, key=len, reverse=True)
        spans = np.array([m.span() for m in re.finditer(b"|".join(map(re.escape, longest_first)), raw)], np.int64)
        inside = np.searchsorted(bounds, spans[:, 0], "right") == np.searchsorted(bounds, spans[:, 1], "left")
        spans = spans[inside]
        starts = pretoken_starts(flat, np.union1d(bounds, spans), self.known)
        before = np.searchsorted(spans[:, 0], starts, "left") - 1  # the last token that starts before
        return starts[(before < 0) | (starts >= np.append(spans[:, 1], 0)[before])]

    def _ids(self, pieces: list[bytes]) -> list[list[int]]:
        tokenize = self.known["tokenizer"].tokenize
        return [[self.added[p]] if p in self.added else [t.id for t in tokenize(p.decode("latin-1").translate(ALPHABET))]
                for p in pieces]
