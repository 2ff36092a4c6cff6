"""Whitened coordinates of vectors along their strongest principal components.

The components are found by the Jacobi-Davidson method. The covariance matrix is never
formed: Spark multiplies it with a few directions at a time, as a sum over all centred
vectors. Each step solves the projected correction equations of all components that are
still open by a few MINRES steps in lockstep, adds the corrections to a search space, and
takes the best approximations in that space (Rayleigh-Ritz). Components whose residual
is down to rounding are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.session import new_run_dir, ship_package

SCALE, SHIFT = 1024, 100_000  # an entry c counts as the whole number floor(SCALE * c) + SHIFT
LARGEST = 2.0 ** 50 / SCALE  # entries must be smaller than that to be such a number exactly
INNER = 8  # MINRES steps for each correction
OUTER = 40  # corrections at most; each finishes several components, as a rule
EXACT = 1e-14  # residual, relative to the largest eigenvalue, at which double precision is reached
STALLED = 1e-12  # residual that is accepted once rounding keeps it from falling
SPACE = 8  # directions kept for each component before the search space is cut back

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Directions that ``new`` adds to the orthonormal columns of ``against``."""
    for _ in range(2):  # twice is enough
        new = new - against @ (against.T @ new)
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 0] / size[size > 0]
        if not new.shape[1]:
            return new
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-10 * s[0]] if s[0] > 1e-10 else u[:, :0]
    return new


def _corrections(product: Product, vectors: np.ndarray, values: np.ndarray, residuals: np.ndarray, locked: np.ndarray) -> np.ndarray:
    """Approximate solutions ``t`` of (I - QQ') (A - value) (I - QQ') t = -residual for each
    column, where ``Q`` holds the locked vectors and the column's own. All columns share
    each product."""
    def project(x):
        x = x - locked @ (locked.T @ x)
        return x - vectors * (vectors * x).sum(axis=0)

    def apply(x):
        x = project(x)
        return project(product(x) - values * x)

    r = project(-residuals)
    beta = np.linalg.norm(r, axis=0)
    live = beta > 0
    v = np.where(live, r / np.where(live, beta, 1), 0)
    v_old, x = np.zeros_like(v), np.zeros_like(v)
    w, w_old = np.zeros_like(v), np.zeros_like(v)
    c, s, c_old, s_old = (np.full(len(beta), f) for f in (1.0, 0.0, 1.0, 0.0))
    eta, gamma, first = beta.copy(), np.zeros_like(beta), beta.copy()
    for _ in range(INNER):
        y = apply(v)
        alpha = (v * y).sum(axis=0)
        y = y - alpha * v - gamma * v_old
        gamma_new = np.linalg.norm(y, axis=0)
        d = c * alpha - c_old * s * gamma
        rho = np.hypot(d, gamma_new)
        rho2, rho3 = s * alpha + c_old * c * gamma, s_old * gamma
        live &= rho > 1e-300
        safe = np.where(live, rho, 1)
        c_old, s_old, c, s = c, s, np.where(live, d / safe, 1), np.where(live, gamma_new / safe, 0)
        w_old, w = w, np.where(live, (v - rho3 * w_old - rho2 * w) / safe, 0)
        x += np.where(live, c * eta, 0) * w
        eta = np.where(live, -s * eta, 0)
        more = live & (gamma_new > 1e-14 * np.abs(values).max())
        v_old, v, gamma = v, np.where(more, y / np.where(more, gamma_new, 1), 0), gamma_new
        live = more
        if (np.abs(eta) <= 1e-3 * first).all():  # the outer step gains no more from a better solution
            break
    return project(x)


def principal_components(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric, non-negative matrix of ``size`` rows,
    known by its products alone, and their unit eigenvectors as columns."""
    wanted = min(wanted, size)
    rng = np.random.default_rng(0)
    space = np.linalg.qr(rng.normal(size=(size, min(size, wanted + 2))))[0]
    image = product(space)
    least = np.inf
    for _ in range(OUTER):
        inner = space.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        if space.shape[1] > max(SPACE * wanted, 2 * wanted + 2) and space.shape[1] < size:
            values, turn = values[:2 * wanted + 2], turn[:, :2 * wanted + 2]
        space, image = space @ turn, image @ turn
        vectors, top = space[:, :wanted], values[:wanted]
        residuals = image[:, :wanted] - vectors * top
        left = np.linalg.norm(residuals, axis=0) / max(top[0], 1e-300)
        stuck = left.max() <= STALLED and left.max() > least / 2
        if (left <= EXACT).all() or stuck or top[0] <= 0:
            break
        least = min(least, left.max())
        open_ = left > EXACT
        new = _corrections(product, vectors[:, open_], top[open_], residuals[:, open_], vectors[:, ~open_])
        new = _orthonormal(np.concatenate([new, residuals[:, open_]], axis=1), space)[:, :size - space.shape[1]]
        if not new.shape[1]:
            break
        space, image = np.concatenate([space, new], axis=1), np.concatenate([image, product(new)], axis=1)
    else:
        raise ArithmeticError(f"no convergence: the largest residual is {left.max():.1e} of the largest eigenvalue")
    return top, vectors


@dataclass(frozen=True)
class Whitening:
    """``rows`` vectors with the entries' ``sums``; ``values`` are the components' variances,
    falling, and the columns of ``vectors`` their directions; ``total`` is the whole variance."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    def deviations(self, entries: np.ndarray) -> np.ndarray:
        """``rows`` times each entry's distance from its mean, exactly."""
        return entries * self.rows - self.sums

    def whitened(self, entries: np.ndarray) -> np.ndarray:
        return self.deviations(entries) / self.rows @ self.vectors / np.sqrt(self.values)


def _entries(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def _summed(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(entries)``, a matrix of ``width`` columns, over all batches of all rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                now = part(_entries(batch["entries"]))
                total = now if total is None else total + now
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    kind = "long" if width == 0 else "double"
    got = rows.select("entries").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    cells = sorted((r["cell"], r["value"]) for r in got.collect())  # as many as a few vectors have entries
    return np.array([v for _, v in cells]).reshape(-1, max(width, 1))


def stored_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, entries)``, the entries as whole numbers. Null and empty vectors, and those
    with null, non-finite or very large entries, are left out; so are vectors of another
    length than most have."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            flat = lists.flatten()
            bad = np.zeros(len(flat) + 1, np.int64)
            values = flat.fill_null(float("nan")).to_numpy(zero_copy_only=False).astype(np.float64)
            np.cumsum(~(np.abs(values) < LARGEST), out=bad[1:])
            size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            end = np.cumsum(size)
            good = (size > 0) & (bad[end] == bad[end - size])
            whole = (np.floor(np.where(np.abs(values) < LARGEST, values, 0) * SCALE).astype(np.int64) + SHIFT)
            entries = [whole[e - n:e].tobytes() for e, n in zip(end[good].tolist(), size[good].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(good)), pa.array(entries, pa.binary())], ["vec_id", "entries"])

    spark = vectors.sparkSession
    folder = new_run_dir(spark, "whitening")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    rows.mapInArrow(scale, "vec_id long, entries binary").write.parquet(folder)
    stored = spark.read.parquet(folder)
    size = F.octet_length("entries")
    common = stored.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return stored.where(size == common["size"]) if common else stored


def fit_whitening(stored: DataFrame, components: int = 8) -> Whitening | None:
    """The strongest ``components`` of :func:`stored_vectors`, or None if there are no vectors.
    Directions in which the vectors don't vary, beyond rounding, are not among them."""
    ship_package()
    rows = stored.count()
    if not rows:
        return None
    sums = _summed(stored, 0, lambda entries: entries.sum(axis=0)[:, None])[:, 0]
    still = Whitening(rows, sums, np.ones(0), np.ones((len(sums), 0)), 0.0)

    def product(directions: np.ndarray) -> np.ndarray:
        def part(entries):
            centred = still.deviations(entries) / rows
            return centred.T @ (centred @ directions)
        return _summed(stored, directions.shape[1], part) / rows

    total = float(_summed(stored, 1, lambda entries: ((still.deviations(entries) / rows) ** 2).sum(axis=0)[:, None]).sum() / rows)
    values, vectors = principal_components(product, len(sums), components)
    real = values > len(sums) * np.finfo(float).eps * total
    return Whitening(rows, sums, values[real], vectors[:, real], total)


def whitened_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """A row for each vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (vectors), ``deviation`` (the vector's squared distance from the mean,
    times n squared, exact; null if it exceeds 64 bits), ``whitened`` (its coordinate, scaled to variance 1),
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of all coordinates is from the identity, at most).

    Vectors that :func:`stored_vectors` leaves out have no rows. Repeated rows and rows without
    an id count like others, and other columns are ignored. Vectors that are all equal, and
    an empty table, give an empty result.
    """
    stored = stored_vectors(vectors)
    fit = fit_whitening(stored, components)
    found = 0 if fit is None else len(fit.values)
    error = 0.0
    if found:
        mean = _summed(stored, found, lambda entries: fit.whitened(entries).sum(axis=0)[None, :])[0] / fit.rows

        def part(entries):
            centred = fit.whitened(entries) - mean
            return centred.T @ centred
        error = float(np.abs(_summed(stored, found, part) / fit.rows - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not found:
                continue
            entries = _entries(batch["entries"])
            off = fit.deviations(entries)
            # Products of 64-bit numbers wrap around, so a sum that fits is exact all the same.
            exact = pa.array((off * off).sum(axis=1), mask=(off.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63)
            each = np.repeat(np.arange(len(entries)), found)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(entries))),
                 pa.array(np.full(len(each), fit.rows)), exact.take(pa.array(each)), pa.array(fit.whitened(entries).ravel()),
                 pa.array(np.tile(fit.values / fit.total, len(entries))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return stored.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
