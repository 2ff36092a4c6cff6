"""A table of the newest row of each key, for jobs that change a few keys at a time.

Each version is stored as a run: the rows that changed, sorted by key bucket. A version
that touches ten keys writes ten rows, however many the table holds. Runs are merged in
steps of ``FAN_IN``, beside the job: eight runs of one version become one of eight, and
so on, so reading needs a handful of runs and each row is copied a few times in all.

A folder ``r=<first>-<last>`` holds the newest row of every key changed in those versions.
Merged runs stay where they are; whoever reads takes the widest ones that are complete.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.sources.sinks import folder_names, is_committed, write_batch_once

FAN_IN = 8
BUCKETS = 4096


class KeyedTable:
    """``keys`` name a row. Rows are looked up by ``by``, the first of the keys or all of them.
    Null is a key value like any other."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], by: list[str] | None = None):
        self.spark, self.folder, self.keys, self.by = spark, folder, keys, by or keys
        self._worker = ThreadPoolExecutor(1)
        self._merging: Future | None = None

    def runs(self, before: int | None = None) -> list[tuple[int, int]]:
        """The fewest complete runs that hold all versions (below ``before``), newest first."""
        names = [n[2:].split("-") for n in folder_names(self.spark, self.folder) if n.startswith("r=")]
        # Of runs that end alike, the one that reaches furthest back comes first.
        found = sorted(((int(a), int(b)) for a, b in names), key=lambda r: (-r[1], r[0]))
        taken: list[tuple[int, int]] = []
        for first, last in found:
            below = taken[-1][0] if taken else before
            if (below is None or last < below) and is_committed(self.spark, self._path(first, last)):
                taken.append((first, last))
        return taken

    def newest(self) -> int | None:
        """The last complete version."""
        runs = self.runs()
        return runs[0][1] if runs else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest row of every key, or None when nothing was written yet."""
        return self._newest_rows(self.runs(before))

    def lookup(self, wanted: DataFrame, before: int | None = None) -> DataFrame | None:
        """The newest rows whose ``by`` columns occur in ``wanted``."""
        runs = self.runs(before)
        if not runs:
            return None
        wanted = wanted.select(*self.by).distinct()
        # Bucket numbers: a few thousand at most. Runs are sorted by them, so Parquet
        # statistics skip what lies outside.
        buckets = [r[0] for r in wanted.select(self._bucket()).distinct().collect()]
        same = [F.col(f"_t.{c}").eqNullSafe(F.col(f"_w.{c}")) for c in self.by]
        rows = self._stored(runs).where(F.col("_bucket").isin(buckets)).alias("_t")
        return self._newest(rows.join(wanted.alias("_w"), same, "left_semi"))

    def write(self, rows: DataFrame, version: int) -> None:
        """Stores the rows that changed in ``version``, one for each key. A version that is
        already complete stays as it is."""
        self._store(rows, version, version)
        if self._merging is not None and self._merging.done():
            self._merging.result()  # a merge that failed is reported here
        self._merging = self._worker.submit(self._merge_up_to, version)

    def wait(self) -> None:
        """Waits for merges that are under way."""
        if self._merging is not None:
            self._merging.result()

    def _path(self, first: int, last: int) -> str:
        return f"{self.folder}/r={first}-{last}"

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.by), F.lit(BUCKETS)).cast("int").alias("_bucket")

    def _store(self, rows: DataFrame, first: int, last: int) -> None:
        write_batch_once(self.spark, rows.withColumn("_bucket", self._bucket()).sortWithinPartitions("_bucket", *self.keys), self._path(first, last))

    def _merge_up_to(self, version: int) -> None:
        span = FAN_IN
        while (version + 1) % span == 0:
            first = version + 1 - span
            parts = [r for r in self.runs(version + 1) if r[0] >= first]
            if len(parts) > 1:
                self._store(self._newest_rows(parts), first, version)
            span *= FAN_IN

    def _stored(self, runs: list[tuple[int, int]]) -> DataFrame:
        parts = [self.spark.read.parquet(self._path(*r)).withColumn("_version", F.lit(r[1])) for r in runs]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    def _newest_rows(self, runs: list[tuple[int, int]]) -> DataFrame | None:
        return self._newest(self._stored(runs)) if runs else None

    def _newest(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in (*self.keys, "_version", "_bucket")]
        last = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "_version").alias("_last"))
        return last.select(*self.keys, *[F.col(f"_last.{c}").alias(c) for c in rest])
