"""Near-duplicate vectors by an inverted multi-index.

Each half of a unit vector has a codebook of its own; the pairs of codewords form a
grid of cells, and every vector is filed in the cell of its two nearest codewords. A
vector visits cells in the order of how far it is, at least, from their regions (the
multi-sequence traversal), as far as two close neighbours need to meet.

Only short sketches travel to the cells. They tell which vectors may be close, and tie
those into groups; whole vectors are then sent once, to their group, and compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import pairwise
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.components import connected_components
from txnwatch.session import new_run_dir, ship_package

SAMPLE = 20_000  # vectors that the codebooks are fitted on, on average at most
CELL_ROWS = 5000  # vectors of a cell on average, from which the number of codewords follows
BLOCK_ROWS = 20_000  # vectors of a cell or group that one task compares with others at a time
SKETCH = 32  # bytes that stand for a vector in the cells
PAIRS = 1 << 22  # pairs compared in one step


def codebook(points: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """``size`` centres of ``points`` by k-means (fewer if there are fewer points)."""
    rng = np.random.default_rng(0)
    points = np.unique(points, axis=0)
    centres = points[rng.permutation(len(points))[:size]].copy()
    for _ in range(steps):
        near = nearest(points, centres)
        for k in range(len(centres)):
            mine = points[near == k]
            if len(mine):
                centres[k] = mine.mean(axis=0)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return np.maximum((points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T, 0)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([distances(points[i:i + 4096], centres).argmin(axis=1) for i in range(0, len(points), 4096)]
                          or [np.zeros(0, np.int64)])


def margins(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How far each point must move at least to come nearer to a centre than to its nearest."""
    d = distances(points, centres)
    own = d.argmin(axis=1)
    apart = np.sqrt(distances(centres, centres))[own]
    gap = d - d[np.arange(len(points)), own][:, None]
    return np.where(apart > 0, gap / np.maximum(2 * apart, 1e-12), 0)


def in_reach(cost: np.ndarray, limit: float) -> np.ndarray:
    """The codewords that cost at most ``limit``, cheapest first."""
    near = np.flatnonzero(cost <= limit)
    return near[np.argsort(cost[near], kind="stable")]


def visited_cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (vector's position, cell): the cells in ascending order of the two halves'
    joint margin, up to ``reach``.

    The codewords of each half are a sequence in order of their margins. Next to each
    codeword of the first, the cells in reach are a beginning of the second, so cells
    further away are never looked at.
    """
    half = vectors.shape[1] // 2
    first, second = margins(vectors[:, :half], books[0]) ** 2, margins(vectors[:, half:], books[1]) ** 2
    out = []
    for i in range(len(vectors)):
        a, b = in_reach(first[i], reach ** 2), in_reach(second[i], reach ** 2)
        many = np.searchsorted(second[i][b], reach ** 2 - first[i][a], side="right")
        x = np.repeat(a, many)
        y = b[np.arange(len(x)) - np.repeat(np.cumsum(many) - many, many)]
        out.append((x * len(books[1]) + y)[np.argsort(first[i][x] + second[i][y], kind="stable")])
    return np.repeat(np.arange(len(vectors)), list(map(len, out))), np.concatenate(out or [np.zeros(0, np.int64)])


class Index(NamedTuple):
    """What places unit vectors of one length: see :func:`fit_index`."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float
    axes: np.ndarray
    limit: float


def fit_index(points: np.ndarray, rows: int, threshold: float, recall: float) -> Index:
    """An index for ``rows`` unit vectors like ``points``.

    The reach is measured: neighbours at the threshold are made for the points, in random
    directions, and in a share ``recall`` of the pairs one end visits the cell of the other.
    """
    width = points.shape[1]
    half, size = width // 2, max(1, ceil(sqrt(rows / CELL_ROWS)))
    books = (codebook(points[:, :half], size), codebook(points[:, half:], size))
    rng = np.random.default_rng(0)
    x = points[rng.integers(len(points), size=10_000)]
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(1)[:, None] * x
    y = threshold * x + sqrt(max(0.0, 1 - threshold ** 2)) * aside / np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    row = np.arange(len(x))
    need = [sum(margins(a[:, part], book)[row, nearest(b[:, part], book)] ** 2
                for part, book in ((slice(half), books[0]), (slice(half, None), books[1]))) for a, b in ((x, y), (y, x))]
    reach = sqrt(np.quantile(np.minimum(*need), recall, method="higher")) + 1e-9
    # A sketch holds a vector's coordinates along random axes, each rounded to a byte. Along some
    # of the axes lies a share of a squared distance that follows the beta distribution.
    kept = min(SKETCH, width)
    axes = np.linalg.qr(rng.normal(size=(width, width)))[0][:, :kept] * 127 / min(1.0, 5 / sqrt(width))
    share = kept / width
    most = min(1.0, share + 5 * sqrt(2 * share * (1 - share) / (width + 2)))
    scale = np.linalg.norm(axes[:, 0])
    return Index(books, reach, axes, (scale * sqrt(max(0.0, 2 - 2 * threshold) * most) + sqrt(kept)) ** 2)


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(positions, unit vectors)`` for each length of vectors in a column of lists, without
    those that are null, empty or zero or have a null or non-finite component."""
    sizes = np.array(column.value_lengths().fill_null(0))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
    starts = np.cumsum(sizes) - sizes
    for width in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == width)
        x = values[starts[at][:, None] + np.arange(width)]
        top = np.abs(x).max(axis=1)
        fine = np.isfinite(top) & (top > 0)
        if fine.any():
            x = x[fine] / top[fine][:, None]
            yield at[fine], x / np.linalg.norm(x, axis=1)[:, None]


def digest(unit: np.ndarray) -> bytes:
    return blake2b(unit.tobytes(), digest_size=16).digest()


def _placed(vectors: DataFrame, indexes: dict[int, Index]) -> DataFrame:
    """``(vec_id, digest, sketch, cells)``: the cells that each vector visits, its own first.
    All but the id are null where a vector links with nothing."""
    shared = vectors.sparkSession.sparkContext.broadcast(indexes)

    def place(batches):
        for batch in batches:
            digests, sketches, cells = ([None] * batch.num_rows for _ in range(3))
            for at, x in unit_vectors(batch["embedding"]):
                index = shared.value[x.shape[1]]
                codes = np.clip(np.rint(x @ index.axes), -127, 127).astype(np.int8)
                who, cell = visited_cells(x, index.books, index.reach)
                visits = np.split(cell + (x.shape[1] << 32), np.flatnonzero(np.diff(who)) + 1)
                for i, unit, code, visited in zip(at, x, codes, visits, strict=True):
                    digests[i], sketches[i], cells[i] = digest(unit), code.tobytes(), visited
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()), pa.array(cells, pa.list_(pa.int64()))],
                ["vec_id", "digest", "sketch", "cells"])

    return vectors.mapInArrow(place, "vec_id long, digest binary, sketch binary, cells array<long>")


def _digests(vectors: DataFrame) -> DataFrame:
    """``(vec_id, digest)`` for every row."""
    def read(batches):
        for batch in batches:
            digests = [None] * batch.num_rows
            for at, x in unit_vectors(batch["embedding"]):
                for i, unit in zip(at, x, strict=True):
                    digests[i] = digest(unit)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(digests, pa.binary())], ["vec_id", "digest"])

    return vectors.mapInArrow(read, "vec_id long, digest binary")


def vector_links(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding)``.

    Two vectors are linked when the cosine of their ``embedding``, in double precision,
    is at least ``threshold``. ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable, and ``kept`` marks that vector.
    A link counts for both ends.
    Null, empty and zero vectors, and those with null or non-finite components, have no
    links; nor have rows without a ``vec_id``, whose ``component_id`` is null and which are
    kept. Vectors of different lengths never link. Equal vectors are compared once and
    counted as often as they occur. ``recall`` is the share of links that the traversal
    aims to find if close neighbours differ in no preferred direction.
    """
    spark = vectors.sparkSession
    ship_package()
    run = new_run_dir(spark, "vector_links")
    given = vectors.schema["embedding"].dataType.simpleString()
    named = F.when(F.col("vec_id").isNotNull(), F.col("embedding").cast(given if given == "array<float>" else "array<double>"))
    vectors = vectors.select(F.col("vec_id").cast("long"), named.alias("embedding"))
    indexes = {}
    # Lengths of vectors: nearly always one.
    for width, rows in vectors.groupBy(F.size("embedding")).count().where("`size(embedding)` > 0").toLocalIterator():
        share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < max(1, int(min(1.0, SAMPLE / rows) * (1 << 20)))
        sample = vectors.where((F.size("embedding") == width) & share).select("embedding").toArrow()["embedding"].combine_chunks()
        points = [x for _, x in unit_vectors(sample)] if len(sample) else []
        indexes[width] = fit_index(points[0] if points else np.eye(1, width), rows, threshold, recall)
    (_placed(vectors, indexes).where("digest is not null").groupBy("digest")
     .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first(F.struct("sketch", "cells")).alias("place"))
     .select("digest", "node", "copies", "place.*").write.parquet(f"{run}/distinct"))
    distinct = spark.read.parquet(f"{run}/distinct")
    group = connected_components(_likely_links(distinct, {w: i.limit for w, i in indexes.items()}))
    distinct.select("node", "digest", "copies").join(group, "node").write.parquet(f"{run}/grouped")
    _exact_links(vectors, spark.read.parquet(f"{run}/grouped"), threshold).write.parquet(f"{run}/found")
    found = spark.read.parquet(f"{run}/found")
    component = connected_components(found.where("not whole")).union(found.where("whole").select("a", "b").distinct())
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    (distinct.select("digest", "node", "copies").join(links.join(component, "node"), "node", "left")
     .where("copies > 1 or others > 0")
     .select("digest", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
             F.coalesce("component", "node").alias("component")).write.parquet(f"{run}/linked"))
    return (_digests(vectors).join(spark.read.parquet(f"{run}/linked"), "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple[int, ...], dict[str, pa.Array]]]:
    """The key and the columns of each run of rows with equal values in the first ``keys`` columns."""
    last, pieces = None, []

    def whole():
        table = pa.Table.from_batches(pieces)
        return last, {n: table[n].combine_chunks() for n in table.column_names}

    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(k).to_numpy() for k in range(keys)], axis=1)
        for lo, hi in pairwise([0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]):
            if pieces and tuple(key[lo].tolist()) != last:
                yield whole()
                pieces = []
            last = tuple(key[lo].tolist())
            pieces.append(batch.slice(lo, hi - lo))
    if pieces:
        yield whole()


def tied(rows: int, columns: int, near: Callable[[slice], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Groups of rows and columns that are near one another: for each row and each column, a
    column of its group (-1 for rows near none). ``near`` gives the matrix of some rows."""
    label, first = np.arange(columns), np.full(rows, -1)
    step = max(1, PAIRS // max(1, columns))
    for lo in range(0, rows, step):
        close = near(slice(lo, lo + step))
        some, met = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        if not len(some):
            continue
        close = close[np.ix_(some, met)]
        first[lo + some] = met[close.argmax(axis=1)]
        while True:
            row = np.where(close, label[met], columns).min(axis=1)
            low = np.where(close, row[:, None], columns).min(axis=0)
            if (low == label[met]).all():
                break
            lower = np.arange(columns)
            np.minimum.at(lower, label[met], low)
            label = lower[label]
    return np.where(first < 0, -1, label[first]), label


def _likely_links(distinct: DataFrame, limits: dict[int, float]) -> DataFrame:
    """``(a, b)``: links that tie all vectors whose sketches are close in a cell where one of
    them lies and the other visits."""
    filed = distinct.groupBy(F.col("cells")[0].alias("cell")).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    # The vectors that lie in a crowded cell are dealt over blocks; visitors go to all of them.
    visits = (distinct.select("node", "sketch", F.posexplode("cells").alias("turn", "cell")).join(F.broadcast(filed), "cell")
              .select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "node", "sketch",
                      ((F.col("turn") == 0) & (F.pmod(F.xxhash64("node"), F.col("blocks")) == F.col("block"))).alias("lies")))

    def tie(batches):
        for (cell, _), group in _runs(batches, 2):
            limit = limits[cell >> 32]
            ids, lies = group["node"].to_numpy(), group["lies"].to_numpy(zero_copy_only=False)
            code = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.int8).reshape(len(ids), -1).astype(np.float32)
            norm, one = (code ** 2).sum(axis=1, keepdims=True) / 2, np.ones((len(ids), 1), np.float32)
            # The product of a row and a column is half their squared distance, below zero.
            y, x = np.hstack([code, -norm, one]), np.hstack([code, one, -norm])[lies].T
            row, column = tied(len(ids), x.shape[1], lambda part, y=y, x=x, limit=limit: y[part] @ x >= -limit / 2)
            home = ids[lies]
            a, b = np.concatenate([ids[row >= 0], home]), np.concatenate([home[row[row >= 0]], home[column]])
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return visits.repartition("cell", "block").sortWithinPartitions("cell", "block").mapInArrow(tie, "a long, b long")


def _exact_links(vectors: DataFrame, grouped: DataFrame, threshold: float) -> DataFrame:
    """``(a, b, n, whole)``: ``n`` vectors linked to ``a`` in one comparison of blocks of a group,
    and one vector ``b`` that links found there lead to: the smallest, if that is the ``whole`` group."""
    blocks = grouped.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int").alias("own")
    dealt = grouped.join(blocks, "component").select("component", own, "blocks", "node", "copies", "digest")
    # Every block of a large group meets every other once.
    pairs = (vectors.join(dealt, F.col("vec_id") == F.col("node"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "own", "blocks", "node", "copies", "digest", "embedding"))

    def compare(batches):
        for (_, i, j), group in _runs(batches, 3):
            parts = list(unit_vectors(group["embedding"]))
            whole = len(parts) == 1 and group["blocks"][0].as_py() == 1
            for at, x in parts:
                ids, copies, own = (group[c].to_numpy()[at] for c in ("node", "copies", "own"))
                # An id may stand for several vectors and a row may be repeated: each vector counts once.
                marks = group["digest"].take(pa.array(at)).to_pylist()
                once = {(k, m): p for p, (k, m) in enumerate(zip(ids.tolist(), marks, strict=True)) if digest(x[p]) == m}
                once = np.array([p for _, p in sorted(once.items())], np.int64)
                left, right = once[own[once] == i], once[own[once] == j]
                n, weight = np.zeros(len(x)), copies.astype(np.float64)

                def near(part, x=x, ids=ids, left=left, right=right, n=n, weight=weight, apart=i != j):
                    mine = left[part]
                    close, same = x[mine] @ x[right].T >= threshold, ids[mine][:, None] == ids[right]
                    others = close & ~same
                    n[mine] += others @ weight[right]
                    if apart:
                        n[right] += weight[mine] @ others
                    return close | same

                row, column = tied(len(left), len(right), near)
                ends = np.concatenate([left[row >= 0], right])
                to = np.concatenate([right[row[row >= 0]], right[column]])
                if i == j:
                    ends, to = right, right[column]
                some = n[ends] > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[ends[some]]), pa.array(ids[to[some]]), pa.array(n[ends[some]].astype(np.int64)),
                     pa.array(np.full(some.sum(), whole))], ["a", "b", "n", "whole"])

    keys = ["component", "i", "j"]
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long, n long, whole boolean")
