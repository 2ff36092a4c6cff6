"""Thresholds and fixed texts of the risk rules, in one place."""

from __future__ import annotations

from dataclasses import dataclass

# The flag text that marks a clean transaction; any other non-null text is a flag.
NO_FRAUD = "No Fraud"

# Risk level labels, highest first.
HIGH_RISK = "High Risk"
MODERATE_RISK = "Moderate Risk"
LOW_RISK = "Low Risk"
RISK_LEVELS = (HIGH_RISK, MODERATE_RISK, LOW_RISK)

# Flag texts written by the five rules, in rule order, each followed by ": <value>".
RULE_PREFIXES = (
    ("country", "Different Country"),
    ("ip", "Different IP Address"),
    ("device", "Different Login Device"),
    ("type", "Different Transaction Type"),
    ("amount", "Unusual Transaction Amount"),
)


@dataclass(frozen=True)
class RiskThresholds:
    """Thresholds of the risk rating, the high-value metric, blocking and alerts."""

    high_fraud_txns: int = 3          # flagged transactions that make a customer High Risk
    high_max_amount: float = 10000.0  # a single amount above this makes High Risk
    moderate_avg_amount: float = 5000.0  # a mean above this makes Moderate Risk
    high_value_amount: float = 10000.0   # "high risk transaction" metric threshold
    block_amount: float = 50000.0        # transactions above this are blocked
    alert_amount: float = 10000.0        # blocked rows above this raise an e-mail alert
    alert_keyword: str = "Fraud"         # ... as does this text in the reason
    unusual_amount_factor: float = 10.0  # amount above usual * factor is unusual

    @property
    def block_reason(self) -> str:
        return f"Amount exceeds ${self.block_amount:,.0f}"


DEFAULTS = RiskThresholds()
