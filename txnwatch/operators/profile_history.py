"""Customer profiles taken out of the transactions that repeat them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.core import event_time
from txnwatch.operators.running import carry_totals
from txnwatch.schemas import TRANSACTION_COLUMNS

PROFILE = ["name", "address", "email", "city", "state", "country", "phone_number", "ip_address", "login_devices",
           "card_types", "transaction_types", "card_number", "usual_amount"]
SLIM = [c for c in TRANSACTION_COLUMNS if c not in PROFILE]
ACCOUNT = "account_number"


def _digest():
    """The same for profiles that are equal in every column, null equal to null."""
    return F.sha2(F.to_json(F.struct(*PROFILE), {"ignoreNullFields": "false"}), 256).alias("profile_id")


def slim_transactions(tx: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each transaction once, with ``version`` (and the digest ``profile_id``) in place of
    its profile columns.

    An account's rows are taken by event time (nulls last), then id. A version is a run of
    rows with equal profiles; a profile that returns is a new version. Only digests are
    sorted, and accounts of any size are split over tasks.
    """
    order = ["event_ts", "transaction_id"]
    once = tx.dropDuplicates(["transaction_id"]).select(*SLIM, event_time("transaction_time").alias("event_ts"), _digest())
    # The row's place in its account beside its digest: the greatest of earlier rows is the one before.
    place = F.struct(F.col("event_ts").isNull(), "event_ts", "transaction_id", "profile_id")
    rows, w = carry_totals(once.withColumn("_last", place), [ACCOUNT], order, {"_last": F.max}, partitions)
    changed = ~F.lag("_last").over(w)["profile_id"].eqNullSafe(F.col("profile_id"))
    rows = rows.withColumn("_changed", changed.cast("long")).where(~F.col("_carried")).select(*once.columns, "_changed")
    rows, w = carry_totals(rows, [ACCOUNT], order, {"_changed": F.sum}, partitions)
    version = F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("version", version).where(~F.col("_carried")).select(*once.columns, "version")


def profile_versions(slim: DataFrame, tx: DataFrame) -> DataFrame:
    """The versions that ``slim`` points to, each with its span, its number of transactions
    and the profile, looked up in ``tx``. ``valid_to`` is null for an account's last one."""
    spans = slim.groupBy(ACCOUNT, "version").agg(
        F.min("event_ts").alias("valid_from"), F.count(F.lit(1)).alias("txns"), F.first("profile_id").alias("profile_id"))
    following = spans.select(ACCOUNT, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    profiles = tx.groupBy(ACCOUNT, _digest()).agg(F.first(F.struct(*PROFILE)).alias("_profile"))
    return (spans.join(following, [ACCOUNT, "version"], "left").join(profiles, [ACCOUNT, "profile_id"])
            .select(ACCOUNT, "version", "valid_from", "valid_to", "txns", "_profile.*"))
