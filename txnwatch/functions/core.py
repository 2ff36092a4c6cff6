"""Column expressions: the flag test, event-time parsing, the risk rating and money text.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnwatch.config import DEFAULTS, HIGH_RISK, LOW_RISK, MODERATE_RISK, NO_FRAUD, RiskThresholds

# A full date and time, optionally with 1 to 9 fraction digits; nothing else parses.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_flagged(flags: Column | str = "fraud_flags") -> Column:
    """True when the flag text is present and is not exactly 'No Fraud'.

    A null flag is not fraud; any other text, even '' or 'no fraud', is.
    """
    c = _col(flags)
    return F.coalesce(c != F.lit(NO_FRAUD), F.lit(False))


def event_time(text: Column | str = "transaction_time") -> Column:
    """Millisecond timestamp from 'YYYY-MM-DD HH:MM:SS[.f{1,9}]' text, else null.

    Read in the session time zone, which the jobs pin to UTC. Text such as
    'Unknown', '2026', '12:30:00' or ISO 'T...Z' gives null rather than a guess.
    """
    c = _col(text)
    # try_cast keeps ANSI mode from raising on impossible dates such as month 13.
    return F.when(
        c.rlike(EVENT_TIME_PATTERN),
        F.date_trunc("millisecond", c.try_cast("timestamp")),
    )


def risk_level(
    fraud_txns: Column | str,
    max_amount: Column | str,
    avg_amount: Column | str,
    t: RiskThresholds = DEFAULTS,
) -> Column:
    """High if flagged >= 3 or the largest amount > 10000; else Moderate if flagged
    is 1 or 2 or the mean > 5000; else Low. Null amounts never satisfy a test."""
    f, mx, av = _col(fraud_txns), _col(max_amount), _col(avg_amount)
    return (
        F.when((f >= t.high_fraud_txns) | (mx > t.high_max_amount), F.lit(HIGH_RISK))
        .when(f.between(1, t.high_fraud_txns - 1) | (av > t.moderate_avg_amount), F.lit(MODERATE_RISK))
        .otherwise(F.lit(LOW_RISK))
    )


def level_rank(level: Column | str) -> Column:
    """Orders risk levels: High 3, Moderate 2, Low 1, anything else 0."""
    c = _col(level)
    return (
        F.when(c == HIGH_RISK, 3).when(c == MODERATE_RISK, 2).when(c == LOW_RISK, 1).otherwise(0)
    )


def fixed2(x: Column | str, ties: str = "even") -> Column:
    """Two-decimal text without grouping, rounded from the exact binary value.

    ``ties='even'`` matches Python's ``f"{x:.2f}"``; ``ties='up'`` matches
    JavaScript's ``toFixed(2)``, which rounds exact ties away from zero. A double
    is an exact tie at two decimals only when 8*x is an odd integer, so only those
    values are nudged before the half-even formatter runs.
    """
    c = _col(x)
    if ties == "up":
        eight = c * 8
        tie = (eight == F.floor(eight)) & (F.pmod(F.floor(eight), F.lit(2)) == 1)
        c = F.when(tie, c + F.signum(c) * F.lit(0.001)).otherwise(c)
    elif ties != "even":
        raise ValueError("ties must be 'even' or 'up'")
    return F.regexp_replace(F.format_number(c, 2), ",", "")


def grouped_money(x: Column | str) -> Column:
    """Two decimals with comma thousands separators, half-even on the exact value
    (Python's ``f"{x:,.2f}"``)."""
    return F.format_number(_col(x), 2)


def or_none(x: Column | str) -> Column:
    """Text of a value as a Python report prints it: 'None' for null."""
    return F.coalesce(_col(x).cast("string"), F.lit("None"))
