"""Alert outboxes from blocked messages: e-mail, webhook, the live feed, and
delivery through a caller-supplied sender."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from time import time

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.config import DEFAULTS, RiskThresholds
from txnwatch.functions.core import fixed2, grouped_money
from txnwatch.sources import messages as msg

AMOUNT_KEY = "Current Transaction Amount"

EMAIL_SUBJECT_PREFIX = "🚨 Blocked Customer Alert: "


def _objects(blocked: DataFrame) -> DataFrame:
    return msg.with_parsed(blocked).where(F.col("_outcome") == msg.OK)


def _text_or(key: str, absent: str, null: str) -> Column:
    """A field's text as Python's str() prints ``dict.get(key, absent)``: the
    default when absent, 'None' for JSON null, the text of a string value, and the
    JSON text of any other value."""
    v = msg.field(key)
    as_text = F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string")).otherwise(F.to_json(v))
    return F.when(v.isNull(), F.lit(absent)).when(F.is_variant_null(v), F.lit(null)).otherwise(as_text)


def email_outbox(blocked: DataFrame, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """One alert e-mail per blocked message whose amount is above the alert amount
    or whose reason contains the keyword (case-sensitive). An absent, null or
    non-numeric amount counts as 0, an absent or null reason as ''."""
    p = _objects(blocked)
    amount = F.coalesce(msg.typed(AMOUNT_KEY, T.DoubleType()), F.lit(0.0))
    reason = F.coalesce(msg.typed("Reason", T.StringType()), F.lit(""))
    sel = p.withColumn("_amount", amount).withColumn("_reason", reason).where(
        (F.col("_amount") > F.lit(float(t.alert_amount))) | F.col("_reason").contains(t.alert_keyword))
    amount_text = F.concat(F.lit("$"), grouped_money("_amount"))
    body = F.format_string(
        "%s was stopped on account %s (%s).\nTransaction %s, made at %s, breaks a blocking rule: %s\n",
        amount_text, *[_text_or(k, "None", "None") for k in ("Account Number", "Name", "Transaction ID", "Transaction Time")], F.col("_reason"))
    return sel.select(
        "msg_seq", msg.typed("Name", T.StringType()).alias("name"),
        F.concat(F.lit(EMAIL_SUBJECT_PREFIX), _text_or("Name", "Unknown", "None")).alias("subject"),
        amount_text.alias("amount_text"), body.alias("body"),
    )


def webhook_outbox(blocked: DataFrame) -> DataFrame:
    """Per blocked message holding a JSON object: the payload posted to the blocking
    webhook (the object re-encoded) and the status of the acknowledgement."""
    p = _objects(blocked)
    return p.select("msg_seq", msg.typed("Account Number", T.StringType()).alias("account_number"),
                    F.lit("blocked").alias("status"), F.to_json(F.col(msg.PARSED)).alias("payload"))


def webhook_acknowledgement(outbox: DataFrame) -> Column:
    """The record the webhook returns: {"status": "blocked", "customer": payload}."""
    return F.to_json(F.struct(F.col("status"), F.parse_json(F.col("payload")).alias("customer")))


def feed_rows(blocked: DataFrame) -> DataFrame:
    """Decoded display rows of the live feed, with the arrival order columns."""
    p = _objects(blocked)
    name = msg.typed("Name", T.StringType())
    amount = msg.typed(AMOUNT_KEY, T.DoubleType())
    return p.select(
        "ingest_ts", "msg_seq",
        F.when(F.coalesce(name, F.lit("")) == "", F.lit("Unknown")).otherwise(name).alias("name"),
        msg.typed("Account Number", T.StringType()).alias("account_number"),
        F.when(F.coalesce(amount, F.lit(0.0)) == 0, F.lit("0.00")).otherwise(fixed2(amount, ties="up")).alias("amount_text"),
        msg.typed("Transaction ID", T.StringType()).alias("transaction_id"),
        msg.typed("Transaction Time", T.StringType()).alias("transaction_time"),
    )


FEED_COLUMNS = ["position", "msg_seq", "name", "account_number", "amount_text", "transaction_id", "transaction_time"]


def latest_feed(rows: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` rows by (ingest_ts, msg_seq), oldest first, with position 1..n.
    A per-task top-n then a merge of n rows: nothing else leaves the tasks."""
    last = rows.orderBy(F.col("ingest_ts").desc(), F.col("msg_seq").desc()).limit(n)
    return last.select(F.row_number().over(Window.orderBy("ingest_ts", "msg_seq")).cast("int").alias("position"),
                       *[c for c in rows.columns])


def recent_feed(blocked: DataFrame, n: int = 10) -> DataFrame:
    """The live blocked feed: the ``n`` most recently arrived blocked messages."""
    return latest_feed(feed_rows(blocked), n).select(*FEED_COLUMNS)


# --- delivery -------------------------------------------------------------------

DELIVERY_SCHEMA = "msg_seq long, channel string, status string, error string, attempted_at timestamp"


class Claims:
    """Which alerts of one batch were handed over, on storage that all executors reach.

    An alert is claimed before it is sent, and its outcome noted afterwards. If a task or the
    whole job breaks off, the next attempt takes the noted outcomes over instead of sending
    again. An alert whose attempt broke off in the very act of sending is 'unconfirmed': it is
    not sent twice. Each alert takes a small file, so this is for alerts, not for bulk data.
    Speculative execution would claim an alert from two tasks at once; leave it off here.
    """

    def __init__(self, folder: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.root)
        self.found = {f.base_name for f in self.store.get_file_info(fs.FileSelector(self.root))}

    def earlier(self, name: str) -> list | None:
        """Status, error and time of an earlier attempt, or None if there was none."""
        if f"{name}.done" in self.found:
            with self.store.open_input_stream(f"{self.root}/{name}.done") as f:
                return json.loads(f.readall())
        return ["unconfirmed", "an earlier attempt broke off while sending", time()] if f"{name}.claimed" in self.found else None

    def note(self, name: str, what: list | None = None) -> None:
        with self.store.open_output_stream(f"{self.root}/{name}.{'claimed' if what is None else 'done'}") as f:
            f.write(json.dumps(what).encode())


def deliver(outbox: DataFrame, send: Callable[[dict], None], channel: str, payload_cols: list[str], claims: str) -> DataFrame:
    """Hands each outbox row to ``send`` once, on the executors, and returns one
    status row per alert: 'sent', or 'failed' with the error text. A failure does
    not stop the rest and is not retried. ``send`` must be picklable; it receives a
    dict of ``payload_cols`` plus msg_seq, which doubles as an idempotency key.

    ``claims`` is a folder of this batch's own, on shared storage: what was handed over before a
    crash is not handed over again (see :class:`Claims`).
    """
    from txnwatch.session import ship_package

    ship_package()
    cols = ["msg_seq", *[c for c in payload_cols if c != "msg_seq"]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log = Claims(claims)
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                name = str(int(rec["msg_seq"]))
                outcome = log.earlier(name)
                if outcome is None:
                    log.note(name)
                    try:
                        send(rec)
                        outcome = ["sent", None, time()]
                    except Exception as e:  # a failed send is recorded, never raised
                        outcome = ["failed", f"{type(e).__name__}: {e}", time()]
                    log.note(name, outcome)
                status, error, at = outcome
                out.append((int(rec["msg_seq"]), channel, status, error, datetime.fromtimestamp(at, timezone.utc)))
            yield pd.DataFrame(out, columns=["msg_seq", "channel", "status", "error", "attempted_at"])

    return outbox.select(*cols).mapInPandas(run, DELIVERY_SCHEMA)


class FolderSender:
    """A sender that puts each alert into a spool folder as a JSON file of its own, for a
    mail or webhook relay to pick up. The folder can be mounted or in a remote store that
    all executors reach. An alert sent again replaces its file."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, rec: dict) -> None:
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root)
        with store.open_output_stream(f"{root}/alert-{int(rec['msg_seq'])}.json") as f:
            f.write(json.dumps(rec, default=str, ensure_ascii=False).encode())
