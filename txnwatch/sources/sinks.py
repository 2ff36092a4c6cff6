"""Writers for serving tables, quarantine tables and versioned current tables.

Paths are folders on storage shared by the executors. Appends are idempotent: a
row whose key is already in the table is not written again, so a rerun or a
restarted load adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _hadoop_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), p


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished: its success marker is there."""
    fs, marker = _hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """What lies in a folder, by name; nothing if it isn't there."""
    fs, root = _hadoop_path(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []


def newest_version(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The highest committed ``v=<number>`` of a versioned table, from the folder names alone."""
    names = folder_names(spark, folder)
    versions = sorted((int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()), reverse=True)
    return next((v for v in versions if (before is None or v < before) and is_committed(spark, f"{folder}/v={v}")), None)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is no data file yet. A table
    that is there but can't be read raises."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None,
               key_bounds: tuple[int, int] | None = None) -> None:
    """Creates the table at ``path`` if absent, then appends the rows whose ``key``
    is not in it yet, in one pass: an anti-join against the keys already written,
    so a rerun or a restarted load adds nothing twice.

    ``key_bounds`` (lowest, highest) of a single numeric key limits the keys read
    back to that range, so Parquet statistics skip the files of earlier loads.
    """
    existing = read_if_exists(spark, path)
    if existing is not None and key_bounds is not None:
        lo, hi = key_bounds
        existing = existing.where(F.col(key[0]).between(lo, hi))
    new = rows if existing is None else rows.join(existing.select(*key), key, "left_anti")
    w = new.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def to_wire_json(df: DataFrame, fields: list[tuple[str, str]]) -> F.Column:
    """A JSON object of ``(column, wire name)`` pairs with nulls written as null and
    timestamps as 'yyyy-MM-dd HH:mm:ss.SSS'."""
    return F.to_json(F.struct(*[F.col(c).alias(w) for c, w in fields]),
                     {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS"})


def write_batch_once(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Writes one micro-batch's rows to its own folder, once.

    A batch replayed after its write finished finds the success marker and writes
    nothing. Without the marker, whatever a failed attempt of this batch left in the
    folder is replaced.
    """
    if not is_committed(spark, path):
        rows.write.mode("overwrite").parquet(path)
