"""Benchmark passages that leaked into documents, found despite small edits.

Texts are compared by their letters and digits alone, lower-cased. A passage of ``n``
characters that was changed by at most ``k`` edits still shares ``n - Q + 1 - k * Q``
runs of ``Q`` characters with the original (the q-gram lemma), all near one diagonal.
Shared runs are counted in overlapping diagonal bands; regions that reach the bound are
aligned with the passage inside the band. Short passages must occur unchanged, from the
start of a word to the end of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.text import FOLDED_VALUES, U64, slices, span_hashes, worker_store
from txnwatch.session import new_run_dir, ship_package

Q = 8
BUDGET = 0.08  # edits allowed for each character of a passage
SHORTEST = 32  # passages with fewer letters and digits must occur unchanged
BLOCK_BYTES = 2 << 20  # text of the benchmark whose index a worker holds at a time
FILTER_BITS = 20

# Bytes that are compared: letters, digits and everything outside ASCII; A-Z as a-z.
COMPARED = np.zeros(256, bool)
COMPARED[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def gram_hashes(letters: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` bytes from each position on; built by doubling."""
    h, width = FOLDED_VALUES[letters], 1
    while width < Q:
        if len(h) <= width:
            return np.zeros(0, U64)
        h = h[:-width] * U64(pow(0x9E3779B97F4A7C15, width, 1 << 64)) + h[width:]
        width *= 2
    return h * U64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Passages:
    """Passages with an index of where each of their runs occurs."""

    ids: np.ndarray
    letters: list[bytes]
    edits: np.ndarray  # budget of each passage
    needed: np.ndarray  # runs that the lemma asks for
    band: np.ndarray  # half the width of its diagonal bands
    grams: np.ndarray  # sorted distinct hashes
    first: np.ndarray  # where each hash's occurrences start, with the end
    item: np.ndarray
    offset: np.ndarray
    seen: np.ndarray  # filter by a hash's top bits
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: sorted hashes of the short passages, and their ids


def index_passages(ids: list[int], texts: list[str], budget: float = BUDGET) -> Passages:
    letters = [FOLD[b[COMPARED[b]]].tobytes() for b in (np.frombuffer(t.encode(), np.uint8) for t in texts)]
    short = {}
    for size in sorted({len(x) for x in letters if 0 < len(x) < SHORTEST}):
        mine = [i for i, x in enumerate(letters) if len(x) == size]
        flat = FOLDED_VALUES[np.frombuffer(b"".join(letters[i] for i in mine), np.uint8)]
        begin = np.arange(len(mine)) * size
        hashes = span_hashes(flat, begin, begin + size)
        order = np.argsort(hashes, kind="stable")
        short[size] = hashes[order], np.array(ids, np.int64)[mine][order]
    keep = [i for i, x in enumerate(letters) if len(x) >= SHORTEST]
    letters = [letters[i] for i in keep]
    n = np.array([len(x) for x in letters], np.int64)
    edits = np.minimum((n * budget).astype(np.int64), (n - Q) // Q)
    grams = [gram_hashes(np.frombuffer(x, np.uint8)) for x in letters]
    flat = np.concatenate([np.zeros(0, U64), *grams])
    order = np.argsort(flat, kind="stable")
    distinct, first = np.unique(flat[order], return_index=True)
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[(distinct >> U64(64 - FILTER_BITS)).astype(np.int64)] = True
    sizes = [len(g) for g in grams]
    offsets = np.concatenate([np.zeros(0, np.int64), *[np.arange(s) for s in sizes]])
    return Passages(np.array([ids[i] for i in keep], np.int64), letters, edits, n - Q + 1 - edits * Q,
                    np.maximum(edits + 1, 16), distinct, np.append(first, len(flat)),
                    np.repeat(np.arange(len(sizes)), sizes)[order], offsets[order], seen, short)


def aligned(passage: bytes, region: bytes, edits: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn the passage into a part of the region, and that part's
    start and end; None beyond the budget. The region is one diagonal band, so only its
    width is filled for each character of the passage."""
    at = region.find(passage)
    if at >= 0:
        return 0, at, at + len(passage)
    n, size = len(passage), len(region)
    # Room for characters that are missing at either end of the region; no passage holds byte 0.
    region = bytes(edits) + region + bytes(edits + max(0, n - size))
    width = len(region) - n + 1
    a, b = np.frombuffer(passage, np.uint8), np.frombuffer(region + bytes(1), np.uint8)
    steps = np.arange(width)
    cost, origin = np.zeros(width, np.int64), steps.copy()
    for i in range(n):
        # Cell d stands for the region's position i + d: along the diagonal a character
        # is kept or changed, from d + 1 one is dropped, from d - 1 one is inserted.
        kept = cost + (b[i:i + width] != a[i])
        dropped = np.append(cost[1:] + 1, n + 1)
        source = np.where(dropped < kept, np.append(origin[1:], 0), origin)
        level = np.minimum(kept, dropped) - steps
        low = np.minimum.accumulate(level)
        leader = np.maximum.accumulate(np.where(level == low, steps, 0))
        cost, origin = low + steps, source[leader]
        if cost.min() > edits:
            return None
    d = int(cost.argmin())
    start, end = min(max(int(origin[d]) - edits, 0), size), min(max(n + d - edits, 0), size)
    return int(cost[d]), start, end


def find_short(passages: Passages, flat: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """``(text, item_id, 0, start, end)`` of the short passages in a slice of texts."""
    where = np.flatnonzero(COMPARED[flat])
    if not passages.short or not len(where):
        return
    limits = np.searchsorted(where, bounds)
    first = np.append(np.diff(where, prepend=-2) > 1, True)  # letters that start a word, and the end
    first[limits] = True
    begin = np.flatnonzero(first[:-1])
    text = np.searchsorted(limits, begin, "right") - 1
    letters = FOLDED_VALUES[flat[where]]
    last: dict[tuple[int, int], int] = {}
    for size, (hashes, ids) in passages.short.items():
        fits = begin + size <= limits[text + 1]
        fits[fits] = first[begin[fits] + size]
        at, of = begin[fits], text[fits]
        found = span_hashes(letters, at, at + size)
        low, high = np.searchsorted(hashes, found, "left"), np.searchsorted(hashes, found, "right")
        for i in np.flatnonzero(high > low):
            for item in ids[low[i]:high[i]].tolist():
                if at[i] >= last.get((of[i], item), 0):
                    last[of[i], item] = at[i] + size  # the next occurrence starts after this one
                    yield int(of[i]), item, 0, int(where[at[i]]), int(where[at[i] + size - 1]) + 1


def find_long(passages: Passages, flat: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """``(text, item_id, edits, start, end)`` of the other passages in a slice of texts, in
    bytes of the slice."""
    where = np.flatnonzero(COMPARED[flat])
    if not len(passages.grams):
        return
    letters = FOLD[flat[where]]
    grams = gram_hashes(letters)
    at = np.flatnonzero(passages.seen[(grams >> U64(64 - FILTER_BITS)).astype(np.int64)])
    place = np.searchsorted(passages.grams, grams[at])
    known = passages.grams[np.minimum(place, len(passages.grams) - 1)] == grams[at]
    at, place = at[known], place[known]
    limits = np.searchsorted(where, bounds)  # of each text, in letters
    text = np.searchsorted(limits, at, "right") - 1
    inside = at + Q <= limits[text + 1]
    at, place, text = at[inside], place[inside], text[inside]
    times = passages.first[place + 1] - passages.first[place]
    found = np.repeat(passages.first[place] - (np.cumsum(times) - times), times) + np.arange(times.sum())
    item, diagonal, text = passages.item[found], np.repeat(at, times) - passages.offset[found], np.repeat(text, times)
    step = passages.band[item]
    low = diagonal // step
    # Each diagonal lies in two bands, so a region that drifts by a step is whole in one.
    keys = np.stack([np.tile(text, 2), np.tile(item, 2), np.concatenate([low, low - 1])])
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))) if keys.shape[1] else np.zeros(0, np.int64)
    count = np.diff(np.append(new, keys.shape[1]))
    enough = count >= passages.needed[keys[1, new]]
    last: dict[tuple[int, int], int] = {}
    for t, i, band in keys[:, new[enough]].T.tolist():
        step, slack = int(passages.band[i]), int(passages.edits[i])
        lo = max(band * step - slack, int(limits[t]), last.get((t, i), 0))
        hi = min((band + 2) * step + len(passages.letters[i]) + slack, int(limits[t + 1]))
        hit = aligned(passages.letters[i], letters[lo:hi].tobytes(), slack)
        if hit:
            last[t, i] = lo + hit[2]  # the next occurrence starts after this one
            yield t, int(passages.ids[i]), hit[0], int(where[lo + hit[1]]), int(where[lo + hit[2] - 1]) + 1


def store_blocks(benchmark: DataFrame, folder: str) -> list[str]:
    """Writes the benchmark's passages to files of about ``BLOCK_BYTES`` of text each, or one
    passage, and returns the files' names."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        held, size, names = [], 0, []

        def close():
            names.append(f"block-{task.partitionId()}-{task.taskAttemptId()}-{len(names)}.parquet")
            with store.open_output_stream(f"{root}/{names[-1]}") as out:
                parquet.write_table(pa.Table.from_batches(held), out)

        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            row = 0
            while row < batch.num_rows:
                before = ends[row - 1] if row else 0
                stop = min(batch.num_rows, max(row + 1, int(np.searchsorted(ends, before + BLOCK_BYTES - size, "right"))))
                held.append(batch.slice(row, stop - row))
                size += int(ends[stop - 1] - before)
                row = stop
                if size >= BLOCK_BYTES or row < batch.num_rows:
                    close()
                    held, size = [], 0
        if held:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["name"])

    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null and item_id is not null")
    # Names alone come back: one for each block.
    return sorted(r["name"] for r in items.repartitionByRange("item_id").mapInArrow(write, "name string").collect())


def stored_passages(folder: str, name: str, budget: float) -> Passages:
    """The index of one block. A worker keeps the last one, so a benchmark of one block is
    indexed once."""
    last = worker_store("benchmark_block")
    if last.get("of") != (folder, name, budget):
        store, root = fs.FileSystem.from_uri(folder)
        with store.open_input_file(f"{root}/{name}") as f:
            block = parquet.read_table(f)
        last["passages"] = index_passages(block["item_id"].to_pylist(), block["text"].to_pylist(), budget)
        last["of"] = folder, name, budget
    return last["passages"]


def leaks_in(text: Column, benchmark: DataFrame, budget: float = BUDGET) -> Column:
    """The benchmark passages in each whole text, with at most ``budget`` edits for each of
    their letters: an array of ``(item_id, edits, start, length)``.

    ``start`` (0-based) and ``length`` are in characters. Null and empty texts hold nothing, and
    nothing is looked for where a passage is null or has no letter or digit. Passages with fewer
    than ``SHORTEST`` letters and digits must occur unchanged, as whole words. Repeated items are found
    each time. The benchmark is stored in blocks, which the tasks read one at a time.
    """
    ship_package()
    folder = new_run_dir(benchmark.sparkSession, "benchmark_blocks")
    names = store_blocks(benchmark, folder)

    @F.arrow_udf("array<struct<item_id: long, edits: long, start: long, length: long>>")
    def look(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for name in names:
            passages = stored_passages(folder, name, budget)
            for row, flat, bounds in slices(texts):
                for t, item, edits, begin, end in chain(find_long(passages, flat, bounds), find_short(passages, flat, bounds)):
                    start, length = (int(np.count_nonzero((flat[a:b] & 0xC0) != 0x80)) for a, b in ((bounds[t], begin), (begin, end)))
                    found[row + t].append({"item_id": item, "edits": edits, "start": start, "length": length})
        return pa.array(found, pa.list_(pa.struct([(c, pa.int64()) for c in ("item_id", "edits", "start", "length")])))

    return look(text.cast("string"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, budget: float = BUDGET) -> DataFrame:
    """``(doc_id, item_id, edits, start, length)``: a row for each passage that :func:`leaks_in`
    finds in the ``text`` of a row of ``docs``. Repeated rows are searched like others, and other
    columns are ignored."""
    return docs.select("doc_id", leaks_in(F.col("text"), benchmark, budget).alias("leaks")).select("doc_id", F.inline("leaks"))
