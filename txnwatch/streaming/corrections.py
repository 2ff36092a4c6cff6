"""Corrections to the streamed dashboard after late transactions.

The dashboard publishes a window's metrics once, when event time has passed its end by the
watermark delay. A transaction of that window that arrives later is set apart here before it
is expanded into metrics, so it counts as one however many metrics it changes. The window's
metrics are then published again, with their former and their right value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.config import DEFAULTS, RiskThresholds
from txnwatch.operators import metrics
from txnwatch.operators.running import carry_totals
from txnwatch.sources.keyed_table import KeyedTable
from txnwatch.sources.sinks import to_wire_json, write_batch_once
from txnwatch.streaming.jobs import StreamRun, _trigger, latest_snapshot

METRIC = ["win_start", "metric_type", "metric_key"]
COUNTS = ["hits", "rows", "late_hits", "late_rows"]
CORRECTION = [*METRIC, "published_value", "corrected_value", "late_txns"]
CORRECTION_SCHEMA = ("win_start timestamp, metric_type string, metric_key string, published_value double, "
                     "corrected_value double, late_txns long")


def mark_late(tx: DataFrame, seen: DataFrame | None = None, size: str = "1 minute", delay: str = "5 seconds") -> DataFrame:
    """Adds ``win_start`` and ``late``: whether an earlier message, in order of ingest_ts and
    msg_seq, had an event time ``delay`` or more after the end of the row's window.

    ``seen`` holds the largest event time of all messages before these, as ``event_ts``.
    Rows without an event time are in no window and never late.
    """
    window = F.window("event_ts", size)
    rows, w = carry_totals(tx.withColumn("_seen", F.col("event_ts")), [], ["ingest_ts", "msg_seq"], {"_seen": F.max})
    before = F.max("_seen").over(w.rowsBetween(Window.unboundedPreceding, -1))
    if seen is not None:
        before = F.greatest(before, F.lit(seen.agg(F.max("event_ts")).first()[0]).cast("timestamp"))
    late = F.coalesce(F.col("_before") >= window.end + F.expr(f"INTERVAL {delay}"), F.lit(False))
    return (rows.withColumn("_before", before).where(~F.col("_carried")).drop("_seen", "_slice", "_carried", "_whole__seen")
            .withColumns({"win_start": window.start, "late": late}).drop("_before"))


def _value(hits: Column, rows: Column) -> Column:
    """A metric's value from its counts; null where there is no such metric."""
    card = F.col("metric_type") == metrics.CARD_METRIC
    return F.when(card & (rows > 0), metrics.half_up_percentage(hits, rows)).when(~card & (hits > 0), hits.cast("double"))


def start_dashboard_corrections(tx: DataFrame, out_dir: str, checkpoint: str, size: str = "1 minute", delay: str = "5 seconds",
                                once: bool = True, every: str = "5 seconds", t: RiskThresholds = DEFAULTS) -> StreamRun:
    """Stores every late transaction once in ``<out_dir>/late`` and publishes the metrics that it
    changes to ``<out_dir>/corrections``, as JSON messages; one folder per micro-batch.

    The counts behind the metrics are keyed tables beside the checkpoint, so a trigger reads
    and writes those of its own windows, and a batch run again starts from the same counts.
    """
    spark = tx.sparkSession
    cells = KeyedTable(spark, f"{checkpoint}/cells", METRIC, by=["win_start"])
    windows = KeyedTable(spark, f"{checkpoint}/windows", ["win_start"])

    def run(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = mark_late(batch, latest_snapshot(session, f"{checkpoint}/seen", before=batch_id), size, delay).persist()
        try:
            late = rows.where("late")
            write_batch_once(session, late.drop("late"), f"{out_dir}/late/batch_id={batch_id}")

            def added(to: DataFrame, table: KeyedTable, keys: list[str], counts: list[str]) -> DataFrame:
                """This batch's counts and, for its windows, those of the batches before."""
                earlier = table.lookup(to, before=batch_id)
                both = to.withColumn("_new", F.lit(True))
                if earlier is not None:
                    both = both.unionByName(earlier.withColumn("_new", F.lit(False)))
                return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts], F.max("_new").alias("_new"))

            zero = F.lit(0).cast("long")
            in_time, behind = (metrics.metric_cells(r, size, t) for r in (rows.where("not late"), late))
            counted = (in_time.withColumns({"late_hits": zero, "late_rows": zero})
                       .unionByName(behind.withColumnsRenamed({"hits": "late_hits", "rows": "late_rows"}).withColumns({"hits": zero, "rows": zero})))
            now = added(counted, cells, METRIC, COUNTS).persist()
            late_now = added(late.groupBy("win_start").agg(F.count(F.lit(1)).alias("late_txns")), windows, ["win_start"], ["late_txns"]).persist()
            try:
                hits, counts = F.col("hits"), F.col("rows")
                changed = now.where("late_rows > 0").join(late_now, "win_start").select(
                    *METRIC, _value(hits, counts).alias("published_value"),
                    _value(hits + F.col("late_hits"), counts + F.col("late_rows")).alias("corrected_value"), "late_txns")
                message = to_wire_json(changed, [(c, c) for c in CORRECTION])
                write_batch_once(session, changed.select(F.lit(None).cast("string").alias("msg_key"), message.alias("msg_value")),
                                 f"{out_dir}/corrections/batch_id={batch_id}")
                cells.write(now.where("_new").drop("_new"), batch_id)
                windows.write(late_now.drop("_new"), batch_id)
            finally:
                now.unpersist()
                late_now.unpersist()
            newest = rows.agg(F.max("event_ts").alias("event_ts"))
            earlier = latest_snapshot(session, f"{checkpoint}/seen", before=batch_id)
            newest = newest if earlier is None else newest.union(earlier).agg(F.max("event_ts").alias("event_ts"))
            write_batch_once(session, newest, f"{checkpoint}/seen/v={batch_id}")
        finally:
            rows.unpersist()

    w = tx.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return StreamRun(_trigger(w, once, every).start(), out_dir, checkpoint)


def late_transactions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every transaction that came too late for its window, once."""
    return spark.read.parquet(f"{out_dir}/late").drop("batch_id")


def final_corrections(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each metric that late transactions changed, as last published."""
    log = spark.read.parquet(f"{out_dir}/corrections")
    told = log.select("batch_id", F.from_json("msg_value", CORRECTION_SCHEMA, {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS"}).alias("_c"))
    last = told.select("batch_id", "_c.*").groupBy(*METRIC).agg(
        F.max_by(F.struct("published_value", "corrected_value", "late_txns"), "batch_id").alias("_last"))
    return last.select(*METRIC, "_last.*").where(~F.col("published_value").eqNullSafe(F.col("corrected_value")))
