"""Column expressions shared by the operators."""

from txnwatch.functions.core import (
    event_time,
    fixed2,
    grouped_money,
    is_flagged,
    level_rank,
    or_none,
    risk_level,
)

__all__ = [
    "event_time",
    "fixed2",
    "grouped_money",
    "is_flagged",
    "level_rank",
    "or_none",
    "risk_level",
]
