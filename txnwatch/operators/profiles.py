"""Customer profiles and card events: enrichment, profile lookup, flag rules and
the wire-format transaction message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.config import DEFAULTS, NO_FRAUD, RULE_PREFIXES, RiskThresholds
from txnwatch.functions.core import fixed2
from txnwatch.schemas import CARD_ACTIVITY_COLUMNS, PROFILE_COLUMNS, TRANSACTION_FIELDS

# Whitespace as Python's str.split() sees it, not only ASCII.
_WS = r"(?U)\s"


def profile_city(address: Column | str = "address") -> Column:
    """Last address line up to its first comma (the whole line without one);
    'Unknown City' for a one-line address; null for a null address."""
    a = F.col(address) if isinstance(address, str) else address
    lines = F.split(a, "\n")
    return F.when(a.isNull(), F.lit(None).cast("string")).when(
        F.size(lines) <= 1, F.lit("Unknown City")
    ).otherwise(F.substring_index(F.element_at(lines, -1), ",", 1))


def profile_state(address: Column | str = "address") -> Column:
    """The two capitals of the first ', XX 99999' in the address, else 'Unknown State'."""
    a = F.col(address) if isinstance(address, str) else address
    found = F.nullif(F.regexp_extract(a, r",\s([A-Z]{2})\s\d{5}", 1), F.lit(""))
    return F.when(a.isNotNull(), F.coalesce(found, F.lit("Unknown State")))


def profile_email(name: Column | str = "name", domain: str = "example.com") -> Column:
    """First two whitespace-separated name tokens joined by '.', or the only one,
    then '@' + domain; case and punctuation kept. Null or blank names give null."""
    n = F.col(name) if isinstance(name, str) else name
    stripped = F.regexp_replace(n, rf"^{_WS}+|{_WS}+$", "")
    tokens = F.split(stripped, rf"{_WS}+")
    local = F.when(F.size(tokens) >= 2, F.concat_ws(".", F.get(tokens, 0), F.get(tokens, 1))).otherwise(F.get(tokens, 0))
    return F.when(stripped != "", F.concat(local, F.lit("@" + domain)))


def enrich_profiles(profiles: DataFrame, domain: str = "example.com") -> DataFrame:
    """Adds city, state and email derived from address and name."""
    return profiles.withColumn("city", profile_city()).withColumn("state", profile_state()).withColumn(
        "email", profile_email(domain=domain))


def attach_profiles(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each card event with its account's profile fields; events of unknown accounts
    are dropped, repeated events kept.

    An inner equi-join on the account. Profiles grow with customers, not events, so
    the planner broadcasts them only when their measured size allows; otherwise both
    sides shuffle on the account, and adaptive skew handling splits an account that
    holds a large share of the events.
    """
    prof = profiles.select("account_number", *PROFILE_COLUMNS)
    return activity.select(*CARD_ACTIVITY_COLUMNS).join(prof, "account_number").select(
        *CARD_ACTIVITY_COLUMNS, *PROFILE_COLUMNS)


def _differs(observed: str, reference: str) -> Column:
    o, r = F.col(observed), F.col(reference)
    return F.coalesce(o.isNotNull() & r.isNotNull() & (o != r), F.lit(False))


def rule_conditions(t: RiskThresholds = DEFAULTS) -> list[tuple[str, Column, Column]]:
    """The five rules in order as (name, fires, flag text).

    Observed values are compared with the profile country and IP, and with the
    event's own device and transaction type; a null on either side never fires.
    """
    unusual = F.coalesce(F.col("amount") > F.col("usual_amount") * F.lit(float(t.unusual_amount_factor)), F.lit(False))
    texts = dict(RULE_PREFIXES)
    return [
        ("country", _differs("observed_country", "country"), F.concat(F.lit(texts["country"] + ": "), F.col("observed_country"))),
        ("ip", _differs("observed_ip", "ip_address"), F.concat(F.lit(texts["ip"] + ": "), F.col("observed_ip"))),
        ("device", _differs("observed_device", "device"), F.concat(F.lit(texts["device"] + ": "), F.col("observed_device"))),
        ("type", _differs("observed_type", "transaction_type"), F.concat(F.lit(texts["type"] + ": "), F.col("observed_type"))),
        ("amount", unusual, F.concat(F.lit(texts["amount"] + ": "), fixed2("amount"))),
    ]


def fraud_flag(t: RiskThresholds = DEFAULTS, extra_rules: list[tuple[str, Column, Column]] = ()) -> Column:
    """The text of the first rule that fires, else 'No Fraud'."""
    rules = [*rule_conditions(t), *extra_rules]
    return F.coalesce(*[F.when(fires, text) for _, fires, text in rules], F.lit(NO_FRAUD))


def flag_transactions(events: DataFrame, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """Adds ``fraud_flags`` to profile-attached card events."""
    return events.withColumn("fraud_flags", fraud_flag(t))


def rule_hit_counts(events: DataFrame, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """Per rule: events where it fires, and where it is the first to fire; plus
    'none' for events where no rule fires. One global aggregate (partial per task)."""
    rules = rule_conditions(t)
    aggs, earlier = [], F.lit(False)
    for name, fires, _ in rules:
        aggs += [F.count_if(fires).alias(f"{name}_fires"), F.count_if(fires & ~earlier).alias(f"{name}_first")]
        earlier = earlier | fires
    aggs += [F.count_if(~earlier).alias("none_fires")]
    totals = events.agg(*aggs)
    cells = [F.struct(F.lit(n).alias("rule"), F.col(f"{n}_fires").alias("fires"), F.col(f"{n}_first").alias("first_fires"))
             for n, _, _ in rules]
    cells.append(F.struct(F.lit("none").alias("rule"), F.col("none_fires").alias("fires"), F.col("none_fires").alias("first_fires")))
    return totals.select(F.inline(F.array(*cells)))


def transaction_message(events: DataFrame, domain: str = "example.com") -> Column:
    """The wire JSON of a flagged, profile-attached event: all 21 wire names, nulls
    written as null."""
    derived = {"city": profile_city(), "state": profile_state(), "email": profile_email(domain=domain)}
    fields = [(derived[n] if n in derived else F.col(n)).alias(w) for n, w, _ in TRANSACTION_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def publish_messages(events: DataFrame, t: RiskThresholds = DEFAULTS, domain: str = "example.com") -> DataFrame:
    """Flags profile-attached events and renders each as a transaction message."""
    flagged = flag_transactions(events, t)
    return flagged.select("transaction_id", "account_number", "fraud_flags",
                          transaction_message(flagged, domain).alias("msg_value"))
