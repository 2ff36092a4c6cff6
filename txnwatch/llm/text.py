"""Vectorised text primitives on Arrow string columns: words, shingles and their hashes.

A batch is read as one flat byte array with the texts' boundaries, so the cost of
a text depends on its bytes and not on Python calls. Working memory is about 60
bytes for each byte of a slice; a slice is ``SLICE_BYTES`` long, or one text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
U64 = np.uint64

_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.default_rng(20240229)
# A random 64-bit value for each byte; A-Z share the values of a-z.
BYTE_VALUES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
# The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

def worker_store(name: str) -> dict:
    """A dict that stays in the worker process from task to task. It lives in a module of
    its own, which outlives the task however the caller's code reached the worker."""
    return sys.modules.setdefault(f"_txnwatch_{name}", ModuleType(name)).__dict__


_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept and grown as needed."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, U64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=U64)
    return have[:n]


_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all bits (a bijection)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[begin:end]`` for each span: equal spans, equal hashes, wherever they lie."""
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(len(values)), out=total[1:])
    return mix((total[end] - total[begin]) * powers(len(values) + 1, _INVERSE)[begin] + (end - begin).astype(U64))


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of rows of at most ``limit`` bytes (one row at
    least): the first row's number, the bytes, and each row's start with the end.
    A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, flat[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def words(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words of a slice, and where each text's words start, with the end."""
    if not len(flat):
        return np.zeros(0, U64), np.zeros(len(bounds), np.int64)
    inside = np.zeros(len(flat) + 2, bool)
    inside[1:-1] = ~IS_SPACE[flat]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(flat))]
    first[cuts] = inside[1:-1][cuts]  # a word never reaches over the end of its text
    last[cuts - 1] = inside[1:-1][cuts - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(FOLDED_VALUES[flat], begin, end), np.searchsorted(begin, bounds)


def shingles(word_hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and where each text's
    runs start, with the end. A text with fewer words is one run; one without words has none."""
    n = np.diff(starts)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.zeros(len(starts), np.int64)
    np.cumsum(count, out=out[1:])
    if not out[-1]:
        return np.zeros(0, U64), out
    at = np.arange(out[-1]) + np.repeat(starts[:-1] - out[:-1], count)
    end = np.repeat(starts[1:], count)
    total = np.zeros(out[-1], U64)
    for k in range(size):
        here = at + k
        term = word_hashes[np.minimum(here, len(word_hashes) - 1)] * U64(2 * k + 1) + U64(k + 1)
        total += np.where(here < end, mix(term), U64(0))
    return mix(total), out
