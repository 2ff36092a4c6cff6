
from txnwatch.operators import profiles


def test_enrichment_edge_cases(spark):
    # Made-up profiles for the test.
    rows = [
        ("A1", "Ann Lee", "1 Elm St\nSalem, OR 97301"),
        ("A2", "Dr. Ann Lee", "Unit 1 Box 2\nDPO AE 09001"),
        ("A3", "Ann", "1 Elm St, OR 97301"),
        ("A4", "  Ann  Lee  Jr ", "Suite 5\n2 Oak Ave\nBoise ID 83702"),
        ("A5", None, None),
        ("A6", "   ", "x"),
    ]
    df = spark.createDataFrame(rows, "account_number string, name string, address string")
    got = {r.account_number: (r.city, r.state, r.email)
           for r in profiles.enrich_profiles(df, "example.com").collect()}
    assert got["A1"] == ("Salem", "OR", "Ann.Lee@example.com")
    assert got["A2"] == ("DPO AE 09001", "Unknown State", "Dr..Ann@example.com")
    assert got["A3"] == ("Unknown City", "OR", "Ann@example.com")
    assert got["A4"] == ("Boise ID 83702", "Unknown State", "Ann.Lee@example.com")
    assert got["A5"] == (None, None, None)
    assert got["A6"] == ("Unknown City", "Unknown State", None)


def _events(spark, rows):
    schema = ("transaction_id string, account_number string, device string, transaction_type string, amount double, "
              "observed_country string, observed_ip string, observed_device string, observed_type string, "
              "country string, ip_address string, login_devices array<string>, usual_amount double")
    return spark.createDataFrame(rows, schema)


def test_first_rule_wins(spark):
    devs = ["phone", "atm"]
    rows = [
        ("T1", "A", "phone", "buy", 10.0, "DE", "203.0.113.7", None, None, "US", "192.0.2.1", devs, 100.0),
        ("T2", "A", "phone", "buy", 10.0, None, None, "atm", None, "US", "192.0.2.1", devs, 100.0),
        ("T3", "A", "phone", "buy", 1000.0, None, None, None, None, "US", "192.0.2.1", devs, 100.0),
        ("T4", "A", "phone", "buy", 1000.25, None, None, None, None, "US", "192.0.2.1", devs, 100.0),
        ("T5", "A", "phone", "buy", 10.0, "US", "192.0.2.1", "phone", "buy", "US", "192.0.2.1", devs, 100.0),
        ("T6", "A", None, None, None, None, None, "atm", "sell", None, None, devs, None),
        ("T7", "A", "phone", "buy", 10.0, None, None, None, "sell", "US", "192.0.2.1", devs, 100.0),
    ]
    got = {r.transaction_id: r.fraud_flags for r in profiles.flag_transactions(_events(spark, rows)).collect()}
    assert got == {
        "T1": "Different Country: DE",
        "T2": "Different Login Device: atm",
        "T3": "No Fraud",
        "T4": "Unusual Transaction Amount: 1000.25",
        "T5": "No Fraud",
        "T6": "No Fraud",
        "T7": "Different Transaction Type: sell",
    }


def test_rule_hit_counts(spark):
    devs = ["phone"]
    rows = [
        ("T1", "A", "phone", "buy", 10.0, "DE", "203.0.113.7", None, None, "US", "192.0.2.1", devs, 100.0),
        ("T2", "A", "phone", "buy", 10.0, None, "203.0.113.7", None, None, "US", "192.0.2.1", devs, 100.0),
        ("T3", "A", "phone", "buy", 10.0, None, None, None, None, "US", "192.0.2.1", devs, 100.0),
    ]
    got = {r.rule: (r.fires, r.first_fires) for r in profiles.rule_hit_counts(_events(spark, rows)).collect()}
    assert got == {"country": (1, 1), "ip": (2, 1), "device": (0, 0), "type": (0, 0), "amount": (0, 0), "none": (1, 1)}


def test_attach_drops_unknown_and_keeps_repeats(spark, data_dir):
    act = spark.read.parquet(f"{data_dir}/odd/card_activity.parquet")
    prof = spark.read.parquet(f"{data_dir}/odd/customer_profiles.parquet")
    joined = profiles.attach_profiles(act, prof)
    known = act.join(prof.select("account_number"), "account_number", "left_semi").count()
    assert joined.count() == known
    assert len(joined.columns) == 21


def test_published_message_keeps_nulls(spark):
    import json

    rows = [("T1", "ACC1", "2026-03-02 08:00:00", None, "Visa", "buy", 5.0, None, None, None, None,
             "Ann Lee", "1 Elm St\nSalem, OR 97301", None, "US", "192.0.2.1", ["phone"], ["Visa"], ["buy"], "4000", 100.0)]
    schema = ("transaction_id string, account_number string, transaction_time string, device string, card_type string, "
              "transaction_type string, amount double, observed_country string, observed_ip string, observed_device string, "
              "observed_type string, name string, address string, phone_number string, country string, ip_address string, "
              "login_devices array<string>, card_types array<string>, transaction_types array<string>, card_number string, "
              "usual_amount double")
    out = profiles.publish_messages(spark.createDataFrame(rows, schema)).first()
    value = json.loads(out.msg_value)
    assert len(value) == 21 and value["Phone Number"] is None and value["Current Login Device"] is None
    assert value["City"] == "Salem" and value["State"] == "OR" and value["Email"] == "Ann.Lee@example.com"
    assert value["Fraud Flags"] == "No Fraud" and value["Login Devices"] == ["phone"]
