"""Event-time window metrics of the fraud dashboard.

All three metrics come from one aggregation: each row is expanded into at most
three (metric, key) cells, which are counted per window in a single shuffle with
partial aggregation, so the one 'all' key of the high-value metric never lands on
a single task unaggregated. In a stream the watermark sits on the input, before the
expansion, so quiet keys do not hold windows open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.config import DEFAULTS, RULE_PREFIXES, RiskThresholds
from txnwatch.functions.core import is_flagged

DEVICE_METRIC = "fraud_count_by_device"
HIGH_METRIC = "high_risk_txn_count"
CARD_METRIC = "fraud_percentage_by_card"


def half_up_percentage(part: Column | str, whole: Column | str) -> Column:
    """part * 100 / whole rounded half-up to 2 decimals, exactly, as a double.

    Integer arithmetic: round(10000 * p / w) half-up is floor((20000 * p + w) / (2 * w)),
    exact while 20000 * p + w stays below 2**52.
    """
    p = (F.col(part) if isinstance(part, str) else part).cast("long")
    w = (F.col(whole) if isinstance(whole, str) else whole).cast("long")
    return F.floor((p * 20000 + w) / (w * 2)).cast("double") / F.lit(100.0)


def _window_start(ts: Column, size: str) -> Column:
    return F.window(ts, size).start


def metric_cells(tx: DataFrame, size: str = "1 minute", t: RiskThresholds = DEFAULTS,
                 ts: str = "event_ts", keep_window: bool = False) -> DataFrame:
    """Per (window, metric, key): ``hits`` and ``rows``.

    device cells count flagged rows per device; the 'all' cell counts rows above the
    high-value amount; card cells count rows and flagged rows per card type. Rows
    with a null time take no part. With ``keep_window`` the ``window`` struct is
    grouped on (as a streaming aggregation with a watermark needs); otherwise
    ``win_start``.
    """
    flagged = is_flagged("fraud_flags")
    high = F.coalesce(F.col("amount") > F.lit(float(t.high_value_amount)), F.lit(False))
    def cell(metric: str, key: Column, hit: Column, emit: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric_type"), key.cast("string").alias("metric_key"),
                        hit.cast("long").alias("hit"), emit.alias("emit"))

    cells = F.array(
        cell(DEVICE_METRIC, F.col("device"), flagged, flagged),
        cell(HIGH_METRIC, F.lit("all"), high, high),
        cell(CARD_METRIC, F.col("card_type"), flagged, F.lit(True)),
    )
    win = F.window(F.col(ts), size)
    exploded = (
        tx.where(F.col(ts).isNotNull())
        .select((win if keep_window else win.start).alias("window" if keep_window else "win_start"),
                F.inline(F.filter(cells, lambda c: c["emit"])))
    )
    gk = "window" if keep_window else "win_start"
    return exploded.groupBy(gk, "metric_type", "metric_key").agg(
        F.sum("hit").alias("hits"), F.count(F.lit(1)).alias("rows")
    )


def cells_to_metrics(cells: DataFrame, win: Column | None = None) -> DataFrame:
    """Long-form dashboard rows from :func:`metric_cells` output."""
    win = win if win is not None else F.col("win_start")
    value = F.when(F.col("metric_type") == CARD_METRIC, half_up_percentage("hits", "rows")).otherwise(
        F.col("hits").cast("double"))
    return cells.where((F.col("metric_type") == CARD_METRIC) | (F.col("hits") > 0)).select(
        win.alias("win_start"), "metric_type", "metric_key", value.alias("metric_value")
    )


def dashboard_metrics(tx: DataFrame, size: str = "1 minute", t: RiskThresholds = DEFAULTS) -> DataFrame:
    """The three window metrics as (win_start, metric_type, metric_key, metric_value)."""
    return cells_to_metrics(metric_cells(tx, size, t))


def fraud_count_by_device(tx: DataFrame, size: str = "1 minute") -> DataFrame:
    """Flagged rows per window and device, windows with none left out."""
    return (
        tx.where(F.col("event_ts").isNotNull() & is_flagged("fraud_flags"))
        .groupBy(_window_start(F.col("event_ts"), size).alias("win_start"), "device")
        .agg(F.count(F.lit(1)).alias("fraud_count"))
    )


def high_risk_txn_count(tx: DataFrame, size: str = "1 minute", t: RiskThresholds = DEFAULTS) -> DataFrame:
    """Rows above the high-value amount per window, windows with none left out."""
    return (
        tx.where(F.col("event_ts").isNotNull() & (F.col("amount") > F.lit(float(t.high_value_amount))))
        .groupBy(_window_start(F.col("event_ts"), size).alias("win_start"))
        .agg(F.count(F.lit(1)).alias("high_risk_count"))
    )


def fraud_percentage_by_card(tx: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per window and card type: rows, flagged rows and their half-up percentage."""
    agg = (
        tx.where(F.col("event_ts").isNotNull())
        .groupBy(_window_start(F.col("event_ts"), size).alias("win_start"), "card_type")
        .agg(F.count(F.lit(1)).alias("total_txns"), F.count_if(is_flagged("fraud_flags")).alias("fraud_txns"))
    )
    return agg.withColumn("fraud_percentage", half_up_percentage("fraud_txns", "total_txns"))


def wide_from_cells(cells: DataFrame) -> DataFrame:
    """The wide dashboard from metric cells: per window, every device with flagged
    rows joined with the window's high-value count and every card type.

    The join is on the window only, so a window contributes devices x cards rows;
    both sides are already aggregated, so the product is bounded by the distinct
    devices and card types, not by the rows.
    """
    a = cells.where((F.col("metric_type") == DEVICE_METRIC) & (F.col("hits") > 0)).select(
        "win_start", F.col("metric_key").alias("device"), F.col("hits").alias("fraud_count"))
    b = cells.where((F.col("metric_type") == HIGH_METRIC) & (F.col("hits") > 0)).select(
        "win_start", F.col("hits").alias("high_risk_count"))
    c = cells.where(F.col("metric_type") == CARD_METRIC).select(
        "win_start", F.col("metric_key").alias("card_type"), F.col("rows").alias("total_txns"),
        F.col("hits").alias("fraud_txns"), half_up_percentage("hits", "rows").alias("fraud_percentage"))
    return a.join(b, "win_start").join(c, "win_start").select(
        "win_start", "device", "fraud_count", "high_risk_count", "card_type", "total_txns",
        "fraud_txns", "fraud_percentage")


def dashboard_wide(tx: DataFrame, size: str = "10 minutes", t: RiskThresholds = DEFAULTS) -> DataFrame:
    """Device fraud counts x high-value count x card percentages per window; a window
    lacking flagged rows or high-value rows has no rows.

    The three parts read one set of cells. The cells (one row per window and key,
    so small) are checkpointed first; otherwise each part would scan and shuffle
    the transactions again.
    """
    from txnwatch.session import shared_root

    shared_root(tx.sparkSession)
    return wide_from_cells(metric_cells(tx, size, t).checkpoint(eager=True))


def flag_rule(flags: Column | str = "fraud_flags") -> Column:
    """Which rule wrote a flag: the text before its first ': ' when that names a
    rule, 'Other' for any other flagged text, null when not flagged."""
    c = F.col(flags) if isinstance(flags, str) else flags
    head = F.when(F.instr(c, ": ") > 0, F.substring_index(c, ": ", 1))
    names = [p for _, p in RULE_PREFIXES]
    return F.when(is_flagged(c), F.when(head.isin(*names), head).otherwise(F.lit("Other")))


def fraud_flag_reasons(tx: DataFrame, size: str = "1 hour") -> DataFrame:
    """Flagged rows and distinct accounts per window and flag rule."""
    return (
        tx.where(F.col("event_ts").isNotNull())
        .withColumn("flag_rule", flag_rule("fraud_flags"))
        .where(F.col("flag_rule").isNotNull())
        .groupBy(_window_start(F.col("event_ts"), size).alias("win_start"), "flag_rule")
        .agg(F.count(F.lit(1)).alias("txns"), F.count_distinct("account_number").alias("accounts"))
    )
