"""Shared fixtures: one local Spark session and helpers to build small inputs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from txnwatch.schemas import TRANSACTION_COLUMNS


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [repo, os.environ.get("PYTHONPATH")]))
    s = (SparkSession.builder.master("local[4]").appName("txnwatch-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", f"{root}/checkpoints")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


TX_SCHEMA = (
    "transaction_id string, transaction_time string, account_number string, name string, address string, "
    "email string, city string, state string, country string, phone_number string, ip_address string, "
    "login_devices array<string>, card_types array<string>, transaction_types array<string>, "
    "card_number string, usual_amount double, device string, card_type string, transaction_type string, "
    "amount double, fraud_flags string"
)


def tx_frame(spark, rows: list[dict]):
    """Transactions from dicts of the columns a test cares about; the rest null."""
    full = [tuple(r.get(c) for c in TRANSACTION_COLUMNS) for r in rows]
    return spark.createDataFrame(full, TX_SCHEMA)


# Made-up golden transactions for the tests, all on 2025-01-01:
# (name, account, time, device, card, amount, flags, level after the row).
GOLDEN = [
    ("Ann", "ACC1", "00:00:00", "phone", "Visa", 5000.0, "No Fraud", "Low Risk"),
    ("Bob", "ACC2", "00:00:10.000001", "phone", "Visa", 10000.0, "No Fraud", "Moderate Risk"),
    ("Cy", "ACC3", "00:00:20.500", "atm", "JCB", 10000.25, "No Fraud", "High Risk"),
    ("Di", "ACC4", "00:00:30", "atm", "Visa", 10.0, "F", "Moderate Risk"),
    ("Di", "ACC4", "00:00:59.999999", "atm", "JCB", 20.0, "F", "Moderate Risk"),
    ("Di", "ACC4", "00:01:00", "phone", "Visa", 30.0, "F", "High Risk"),
    ("Ed", "ACC5", "00:01:10", "phone", "Visa", 50000.0, "F", "High Risk"),
    ("Ed", "ACC5", "00:01:20", "atm", "Visa", 50000.25, "No Fraud", "High Risk"),
    ("Flo", "ACC6", "00:01:30", "phone", "JCB", 6000.0, "No Fraud", "Moderate Risk"),
    ("Flo", "ACC6", "00:02:00", "phone", "JCB", 1000.0, None, "Low Risk"),
    ("Gus", "ACC7", "00:02:10", None, None, None, "F", "Moderate Risk"),
]


@pytest.fixture()
def golden(spark):
    rows = [dict(transaction_id=f"TRN{i:02d}", name=n, account_number=a, transaction_time=f"2025-01-01 {t}",
                 device=d, card_type=c, amount=amt, fraud_flags=f)
            for i, (n, a, t, d, c, amt, f, _) in enumerate(GOLDEN, start=1)]
    return tx_frame(spark, rows)
