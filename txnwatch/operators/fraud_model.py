"""How likely a transaction is to be flagged, learned from past ones.

The model is a table of flagged shares: one for unusual and one for ordinary amounts, and
below each of them one for every combination of device, card and transaction type. A
combination seen rarely stays close to the share above it, so rare values can't mislead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import DEFAULTS, RiskThresholds
from txnwatch.functions.core import is_flagged

KINDS = ["device", "card_type", "transaction_type"]


def _with_unusual(tx: DataFrame, t: RiskThresholds) -> DataFrame:
    above = F.col("amount") > F.col("usual_amount") * F.lit(float(t.unusual_amount_factor))
    return tx.withColumn("unusual", F.coalesce(above, F.lit(False)))


def learn_fraud_model(tx: DataFrame, folder: str, weight: float = 200.0, t: RiskThresholds = DEFAULTS) -> str:
    """Learns from ``tx`` and stores the model in ``folder``, which must not exist yet.

    ``weight`` is how many transactions of a combination count as much as the share above
    it. Without any transactions, every probability is one half.
    """
    cells = _with_unusual(tx, t).groupBy("unusual", *KINDS).agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(is_flagged("fraud_flags")).alias("flagged"))
    cells.write.parquet(f"{folder}/counts")
    counts = tx.sparkSession.read.schema(cells.schema).parquet(f"{folder}/counts")

    def total(column: str, unusual: bool | None = None):
        of = F.col(column) if unusual is None else F.when(F.col("unusual") == F.lit(unusual), F.col(column))
        return F.coalesce(F.sum(of), F.lit(0))

    overall = (total("flagged") + 0.5) / (total("txns") + 1)
    shares = counts.agg(F.array(*[
        F.struct(F.lit(u).alias("unusual"), ((total("flagged", u) + overall) / (total("txns", u) + 1)).alias("share"))
        for u in (True, False)]).alias("s"))
    shares.select(F.inline("s")).write.parquet(f"{folder}/shares")
    base = F.broadcast(tx.sparkSession.read.parquet(f"{folder}/shares"))  # two rows
    (counts.join(base, "unusual")
     .select("unusual", *KINDS, ((F.col("flagged") + F.col("share") * weight) / (F.col("txns") + weight)).alias("probability"))
     .write.parquet(f"{folder}/probabilities"))
    return folder


def score_fraud(spark: SparkSession, tx: DataFrame, folder: str, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """``tx`` with ``fraud_probability`` by the model in ``folder``; it is never null."""
    rows = _with_unusual(tx, t).alias("r").join(F.broadcast(spark.read.parquet(f"{folder}/shares")), "unusual").alias("r")
    cells = spark.read.parquet(f"{folder}/probabilities").alias("m")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("unusual", *KINDS)]
    return rows.join(cells, same, "left").select(
        *[F.col(f"r.{c}") for c in tx.columns], F.coalesce("m.probability", "r.share").alias("fraud_probability"))
