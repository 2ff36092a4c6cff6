"""Operators over raw topic messages: validation, replays, lag, compaction, and
turning messages into serving documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.functions.core import level_rank
from txnwatch.operators.running import carry_totals
from txnwatch.schemas import BLOCKED_COLUMNS, RISK_FIELDS, RISK_COLUMNS
from txnwatch.sources import messages as msg


def decode_outcomes(topics: dict[str, DataFrame]) -> DataFrame:
    """Per (topic, outcome): messages and their share of the topic's messages.

    Outcomes: null, empty (blank), json_null, malformed, not_object, ok.
    """
    parts = [df.select(F.lit(name).alias("topic"), msg.outcome("msg_value").alias("outcome"))
             for name, df in topics.items()]
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    counts = allm.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("messages"))
    # counts has at most six rows per topic, so the per-topic window is tiny.
    return counts.withColumn("share", F.col("messages") / F.sum("messages").over(Window.partitionBy("topic")))


def quarantine(topics: dict[str, DataFrame]) -> DataFrame:
    """Messages with a value that is malformed JSON or not an object, with topic,
    msg_seq, outcome and raw text."""
    parts = [msg.rejected_messages(df, name) for name, df in topics.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replayed_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Messages repeating the exact key and value of an earlier message (by
    ingest_ts, then msg_seq) with a non-null value, with the first copy's msg_seq
    and the number of copies.

    Only a 256-bit digest of key and value is shuffled, never the text. Copies are
    counted per digest with partial sums, so a value replayed for a third of the
    topic costs one row per task; the join back meets one row per digest.
    """
    # The key's length keeps (key, value) pairs apart whose texts join to the same text.
    content = F.concat(F.coalesce(F.length("msg_key"), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce("msg_key", F.lit("")), "msg_value")
    m = messages.where(F.col("msg_value").isNotNull()).select("msg_seq", "ingest_ts", F.unhex(F.sha2(content, 256)).alias("_digest"))
    groups = (m.groupBy("_digest").agg(F.min(F.struct("ingest_ts", "msg_seq")).alias("_first"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1).select("_digest", F.col("_first.msg_seq").alias("first_msg_seq"), "copies"))
    return m.join(groups, "_digest").where(F.col("msg_seq") != F.col("first_msg_seq")).select(
        F.lit(topic).alias("topic"), "msg_seq", "first_msg_seq", "copies")


# Lag buckets: label and lower bound in milliseconds (upper bound is the next one's).
LAG_BUCKETS = [("<0", None), ("0-5s", 0), ("5-60s", 5_000), ("1-10min", 60_000), ("10-60min", 600_000), (">=60min", 3_600_000)]


def event_lag_histogram(tx: DataFrame) -> DataFrame:
    """How far event time trails arrival: rows and largest lag per bucket.

    ``tx`` holds decoded transactions with ``ingest_ts`` and ``event_ts``.
    """
    lag = F.floor((F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1000)).cast("long")
    bucket = F.lit(LAG_BUCKETS[-1][0])
    for (label, lo), (_, hi) in reversed(list(zip(LAG_BUCKETS[:-1], LAG_BUCKETS[1:]))):
        bucket = F.when(F.col("lag_ms") < F.lit(hi), F.lit(label)).otherwise(bucket)
    return (tx.where(F.col("event_ts").isNotNull()).withColumn("lag_ms", lag)
            .withColumn("bucket", bucket)
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.max("lag_ms").alias("max_lag_ms")))


def keyed_by_account(changelog: DataFrame) -> DataFrame:
    """Writes and tombstones of the changelog with the ``account_number`` of their
    JSON key; messages without one and undecodable values are left out."""
    msg.accept_repeated_keys(changelog.sparkSession)
    account = F.variant_get(F.try_parse_json("msg_key"), "$['Account Number']", "variant")
    keyed = changelog.withColumn("account_number", msg.typed_value(account, T.StringType()))
    return keyed.where(F.col("account_number").isNotNull() & (F.col("msg_value").isNull() | msg.is_object("msg_value")))


def compact_changelog(changelog: DataFrame) -> DataFrame:
    """Current risk table from the upsert changelog: per account (from the JSON
    key), the last message by (ingest_ts, msg_seq) wins; a null value deletes the
    key; empty, 'null' and undecodable values and keys without an account are
    ignored. Fields of the kept value are null when absent, null or mistyped.

    The last-write-wins step is a max over a struct per key: an aggregate with a
    partial step, so a hot account costs one row per task before the shuffle.
    """
    p = keyed_by_account(changelog)
    rest = [n for n, _, _ in RISK_FIELDS if n != "account_number"]
    v = msg.wire_values(RISK_FIELDS)
    wire = {n: (w, t) for n, w, t in RISK_FIELDS}
    rows = p.select("account_number", "ingest_ts", "msg_seq", F.col("msg_value").isNotNull().alias("_write"),
                    *[msg.typed_value(v[wire[c][0]], wire[c][1]).alias(c) for c in rest])
    last = rows.groupBy("account_number").agg(
        F.max(F.struct("ingest_ts", "msg_seq", "_write", *rest)).alias("_last"))
    return last.where(F.col("_last._write")).select(
        "account_number", F.col("_last.msg_seq").alias("msg_seq"), *[F.col(f"_last.{c}").alias(c) for c in rest])


def _doc_id(prefix: str) -> F.Column:
    # Stable across reloads and unique per message: derived from the message id.
    return F.sha2(F.concat(F.lit(prefix + ":"), F.col("msg_seq").cast("string")), 256)


def risk_documents(changelog: DataFrame) -> DataFrame:
    """One serving document per risk message holding a JSON object (replays too;
    tombstones and undecodable values give none), with defaults for absent keys."""
    d = msg.decode_risk_documents(changelog)
    return d.select("msg_seq", _doc_id("risk").alias("doc_id"), *RISK_COLUMNS)


def blocked_documents(blocked: DataFrame) -> DataFrame:
    """One serving document per blocked message holding a JSON object, with
    defaults for absent keys."""
    d = msg.decode_blocked_documents(blocked)
    return d.select("msg_seq", _doc_id("blocked").alias("doc_id"), *BLOCKED_COLUMNS)


def late_rows(tx: DataFrame, delay_ms: int = 5000, size: str = "1 minute", partitions: int | None = None) -> DataFrame:
    """Rows a watermark of ``delay_ms`` drops from ``size`` windows when messages
    arrive in (ingest_ts, msg_seq) order and the watermark follows every message:
    a row is late when its window ended at or before the largest event time seen
    in earlier messages minus the delay.

    Output: msg_seq, transaction_id, ingest_ts, event_ts, win_start, watermark,
    late_in_window (late rows of that window).
    """
    timed = (tx.where(F.col("event_ts").isNotNull())
             .select("msg_seq", "transaction_id", "ingest_ts", "event_ts", F.col("event_ts").alias("_newest")))
    rows, w = carry_totals(timed, [], ["ingest_ts", "msg_seq"], {"_newest": F.max}, partitions)
    seen = F.max("_newest").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = (rows.withColumn("watermark", seen - F.expr(f"make_dt_interval(0, 0, 0, {delay_ms / 1000.0})"))
              .where(~F.col("_carried")).withColumn("_win", F.window("event_ts", size)))
    late = marked.where(F.col("_win.end") <= F.col("watermark")).select(
        "msg_seq", "transaction_id", "ingest_ts", "event_ts", F.col("_win.start").alias("win_start"), "watermark")
    per_window = late.groupBy("win_start").agg(F.count(F.lit(1)).alias("late_in_window"))
    return late.join(per_window, "win_start").select(
        "msg_seq", "transaction_id", "ingest_ts", "event_ts", "win_start", "watermark", "late_in_window")


def messages_since(messages: DataFrame, start: str) -> DataFrame:
    """The messages of one topic from a start position: 'earliest' (all), 'latest'
    (none of those already there) or a UTC time.

    With a time, each partition starts at its smallest offset that arrived then or
    later, and gives every message from that offset on, whatever its arrival time.
    """
    if start == "earliest":
        return messages
    if start == "latest":
        return messages.where(F.lit(False))
    first = (messages.where(F.col("ingest_ts") >= F.lit(start).cast("timestamp"))
             .groupBy("topic_partition").agg(F.min("topic_offset").alias("_from")))
    # One row per topic partition: a few thousand at most.
    return (messages.join(F.broadcast(first), "topic_partition").where(F.col("topic_offset") >= F.col("_from"))
            .select(*messages.columns))


def landing_by_day(messages: DataFrame, landed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per day of arrival, the topic's messages against the rows stored for them.

    ``lost`` counts messages stored nowhere, but for the null, empty and 'null' values
    that need no row (``exempt``); ``repeated`` those stored more than once. Stored rows
    whose message the topic doesn't hold are in the row with a null day.
    """
    none = F.lit(0).cast("long")
    no_row = F.coalesce(F.col("msg_value").isin("", "null"), F.lit(True))
    parts = [messages.select("msg_seq", F.to_date("ingest_ts").alias("day"), no_row.alias("exempt"), none.alias("landed"), none.alias("set_aside")),
             landed.select("msg_seq", (none + 1).alias("landed")), quarantined.select("msg_seq", (none + 1).alias("set_aside"))]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    # All three tables meet in one aggregate on the message id; no join.
    per_message = rows.groupBy("msg_seq").agg(
        F.max("day").alias("day"), F.max("exempt").alias("exempt"), F.coalesce(F.sum("landed"), none).alias("landed"),
        F.coalesce(F.sum("set_aside"), none).alias("set_aside"))
    known, stored = F.col("day").isNotNull(), F.col("landed") + F.col("set_aside")
    return per_message.groupBy("day").agg(
        F.count_if(known).alias("messages"), F.sum("landed").alias("landed_rows"), F.sum("set_aside").alias("quarantined_rows"),
        F.count_if(known & F.col("exempt")).alias("exempt"), F.count_if(known & ~F.col("exempt") & (stored == 0)).alias("lost"),
        F.count_if(known & (stored > 1)).alias("repeated"))


def names_overwritten(changelog: DataFrame) -> DataFrame:
    """Accounts that the changelog, keyed by account alone, holds under several names:
    the name and level that the last write left, the highest level among the names'
    last writes, and whether the kept level hides it.

    A tombstone deletes all that was written for the account before it.
    """
    fields = [f for f in RISK_FIELDS if f[0] in ("name", "risk_level")]
    v = msg.wire_values(fields)
    name, level = [msg.typed_value(v[w], t).alias(n) for n, w, t in fields]
    rows = (keyed_by_account(changelog).select("account_number", F.col("msg_value").isNotNull().alias("_write"),
                                               F.struct("ingest_ts", "msg_seq").alias("_at"), name, level))
    # The last write of each name, and the last deletion, are all that counts.
    last = rows.groupBy("account_number", "_write", "name").agg(F.max(F.struct("_at", "risk_level")).alias("_last"))
    deleted = F.max(F.when(~F.col("_write"), F.col("_last._at"))).over(Window.partitionBy("account_number"))
    left = last.withColumn("_deleted", deleted).where(
        F.col("_write") & (F.col("_deleted").isNull() | (F.col("_last._at") > F.col("_deleted"))))
    level = F.col("_last.risk_level")
    per_account = left.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("names"), F.max(F.struct("_last._at", "name", level.alias("level"))).alias("_kept"),
        F.max(F.struct(level_rank(level).alias("rank"), level.alias("level"))).alias("_top"))
    top = F.col("_top.rank")
    return per_account.where(F.col("names") > 1).select(
        "account_number", "names", F.col("_kept.name").alias("kept_name"), F.col("_kept.level").alias("kept_level"),
        F.when(top > 0, F.col("_top.level")).alias("highest_level"), (top > level_rank("_kept.level")).alias("hidden"))
