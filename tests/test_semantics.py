"""Hand-built cases for NULL rules, exclusions, rounding, versions, tiers and latest rows."""

import datetime as dt

from pyspark.sql import functions as F

from finlens.functions.periods import Window, month_start
from finlens.functions.rounding import pct_half_even, pct_half_up
from finlens.operators import populations as pop
from finlens.operators.dedupe import latest_per_key
from finlens.plans import adoption, leads, payments, targets

D = dt.date
CUST = ("customer_id string, device_id string, name string, test_tag string, status string, "
        "app_version string, install_date date, registration_date date, assessment_date date, "
        "agreement_date date")


def customers(spark, rows):
    return spark.createDataFrame(rows, CUST)


def test_not_in_null_rules(spark):
    left = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    with_devices = spark.createDataFrame([("a",), (None,)], "k string")
    no_devices = spark.createDataFrame([(None,)], "k string")
    assert sorted(r.k or "-" for r in pop.not_in(left, "k", with_devices).collect()) == ["b"]
    assert sorted(r.k or "-" for r in pop.not_in(left, "k", no_devices).collect()) == ["-", "a", "b"]


def test_shared_device_counts_in_platform_but_not_in_real_installs(spark):
    cust = customers(spark, [
        ("C1", "D1", None, "QA", "Live", "2.5.2", None, None, None, None),
        ("C2", "D1", None, None, "Live", "2.5.2", None, None, None, None),
        ("C3", "D2", None, "QA", "Live", "2.5.2", None, None, None, None),
    ])
    inst = spark.createDataFrame(
        [("D1", "ios", D(2024, 6, 30)), ("D2", "ios", D(2024, 6, 30)), ("D3", "android", D(2024, 6, 30)),
         ("D3", "android", D(2024, 6, 30)), ("D4", "iOS", D(2024, 6, 30))],
        "device_id string, platform string, install_date date")
    w = Window.day(D(2024, 6, 30))
    assert adoption.real_installs(inst, cust, w).first().installs == 2  # D3, D4
    per = {r.platform: r.installs for r in adoption.installs_by_platform(inst, cust, w).collect()}
    assert per == {"ios": 1, "android": 1}  # D1 kept (an untagged owner), D2 dropped, 'iOS' in neither


def test_version_text_order_and_numeric_order(spark):
    from finlens.functions.versions import at_least
    df = spark.createDataFrame([("2.10.0",), ("2.5.0",), ("2.4.1",)], "v string")
    text = sorted(r.v for r in df.filter(at_least("v", "2.5.0")).collect())
    numeric = sorted(r.v for r in df.filter(at_least("v", "2.5.0", numeric=True)).collect())
    assert text == ["2.5.0"]
    assert numeric == ["2.10.0", "2.5.0"]


def test_rounding_halves(spark):
    df = spark.createDataFrame([(1, 8), (27, 200), (1, 0)], "a long, b long")
    even = [r.p for r in df.select(pct_half_even("a", "b").alias("p")).collect()]
    up = [r.p for r in df.select(pct_half_up("a", "b").alias("p")).collect()]
    assert even == [12, 14, None]   # 12.5 -> 12, 13.5 -> 14
    assert up == [13, 14, None]


def test_funnel_same_day_plus_spillover_is_registrations(spark):
    cust = customers(spark, [
        ("C1", "D1", None, None, "Live", "2.5.2", D(2024, 6, 30), D(2024, 6, 30), None, None),
        ("C2", "D2", None, None, "Live", "2.5.2", D(2024, 6, 1), D(2024, 6, 30), D(2024, 6, 30), None),
        ("C3", "D3", None, "QA", "Live", "2.5.2", D(2024, 6, 30), D(2024, 6, 30), None, None),
    ])
    r = adoption.same_day_split(cust, Window.day(D(2024, 6, 30))).first()
    assert (r.registrations, r.same_day, r.spillover) == (2, 1, 1)


def test_payment_tiers_and_labels(spark):
    rows = [(D(2024, 6, 30), 5999.0, 1), (D(2024, 6, 30), 5999.0, 2), (D(2024, 6, 30), 6000.0, 1),
            (D(2024, 6, 30), 2999.0, None), (D(2024, 6, 29), 11999.0, 3)]
    p = spark.createDataFrame(rows, "payment_date date, payment double, current_cycle int")
    out = {r.tier: (r.total, r.label) for r in
           payments.payments_by_cycle(p, Window.day(D(2024, 6, 30))).collect()}
    assert out == {"below": (3, "3 ( C1 - 1 , C2 - 1 )"), "above": (0, "0")}


def test_payment_ledger_keys(spark):
    rows = [(1, "t1", "C1", "m1", "pg_alpha", "credit", "completed", "x", 10.0),
            (2, "t2", "C1", "m2", "pg_alpha", "debit", "completed", "Refund for order R1 / MT123", 10.0),
            (3, "t3", "C1", "m3", "pg_alpha", "debit", "completed", "no key", 10.0),
            (4, "t4", "C1", "m4", "pg_beta", "credit", "completed", "x", 10.0),
            (5, None, "C1", "m5", "pg_beta", "credit", "completed", "x", 10.0),
            (6, "t6", "C1", "m6", "pg_beta", "credit", "COMPLETED", "x", 10.0),
            (7, "t7", "C1", "m7", "pg_beta", "credit", "completed", "x", 0.0)]
    t = spark.createDataFrame(rows, "id long, transaction_id string, customer_id string, "
                              "merchant_transaction_id string, source string, transaction_type string, "
                              "payment_status string, description string, amount double") \
        .withColumn("is_active", F.lit(True)).withColumn("is_success", F.lit(True)) \
        .withColumn("created_at", F.lit(dt.datetime(2024, 6, 30, 18, 30)).cast("timestamp"))
    out = {r.id: (r.pay_key, r.is_refund, r.local_date) for r in payments.payment_ledger(t).collect()}
    assert out == {1: ("m1", False, D(2024, 7, 1)), 2: ("1", True, D(2024, 7, 1)),
                   3: (None, True, D(2024, 7, 1)), 4: ("t4", False, D(2024, 7, 1))}


def test_leads_junk_is_case_sensitive(spark):
    # Made-up callback requests for the test.
    act = spark.createDataFrame([
        (None, 151, "Website - Tax Filing", "9000000001,tEsT", dt.datetime(2024, 6, 30, 10)),
        (None, 151, "Website - Tax Filing", "9000000002,Test", dt.datetime(2024, 6, 30, 10)),
        (None, 151, "Website - Tax Filing", "9000000003", dt.datetime(2024, 6, 30, 10)),
        ("C1", 151, "Website - Tax Filing", "9000000004,Asha", dt.datetime(2024, 6, 30, 10)),
        ("C2", 151, "Website - Tax Filing", "9000000005,Ravi", dt.datetime(2024, 6, 30, 10)),
    ], "customer_id string, category_id int, request string, response string, created_at timestamp")
    cust = customers(spark, [("C1", None, "Asha K", None, "Live", None, None, None, None, None),
                             ("C2", None, None, None, "Live", None, None, None, None, None)])
    assert leads.callback_leads(act, cust, D(2024, 6, 30)).first().leads == 2  # tEsT and Ravi


def test_latest_per_key_tie_break(spark):
    df = spark.createDataFrame([("a", 1, 5, "x"), ("a", 1, 7, "y"), ("b", 2, 1, "z"), ("a", 0, 9, "w")],
                               "k string, t int, id int, v string")
    out = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("t"), F.col("id")], ["v"]).collect()}
    assert out == {"a": "y", "b": "z"}


def test_days_left_and_month_start():
    assert targets.days_left(D(2024, 2, 29)) == 1
    assert targets.days_left(D(2024, 7, 31), holidays=[D(2024, 7, 31)]) == 0
    assert month_start(D(2024, 1, 15), -2) == D(2023, 11, 1)


def test_target_pacing_zero_days_left_gives_null_rate(spark):
    cust = spark.createDataFrame(
        [("C1", None, "Live", D(2024, 7, 31), "Completed", None, None)],
        "customer_id string, test_tag string, status string, discovery_date date, discovery_status string, "
        "consultation_date date, consultation_status string")
    rows = {r.goal: r for r in targets.target_pacing(cust, D(2024, 7, 31), {"discovery": 1},
                                                     holidays=[D(2024, 7, 31)]).collect()}
    assert rows["discovery"].done == 1 and rows["discovery"].remaining == 0
    assert rows["discovery"].per_day is None


def test_lead_response_time(spark):
    t = dt.datetime
    # Made-up callback requests and bookings for the test.
    act = spark.createDataFrame([
        (None, 151, "Website - Tax Filing", "+91 9000000001,Asha", t(2024, 6, 1, 10)),
        (None, 151, "Website - Tax Filing", "9000000001,Asha", t(2024, 6, 3, 10)),
        (None, 151, "Website - Tax Filing", "9000000002,Ravi", t(2024, 6, 2, 10)),
        (None, 151, "Website - Tax Filing", "9000000003,test", t(2024, 6, 2, 10)),
    ], "customer_id string, category_id int, request string, response string, created_at timestamp")
    cust = spark.createDataFrame([("C1", "9000000001", None, None), ("C2", "D9000000002", None, None)],
                                 "customer_id string, mobile string, test_tag string, name string")
    book = spark.createDataFrame([
        ("C1", "Discovery Call", t(2024, 6, 1, 22), False),
        ("C2", "Discovery Call", t(2024, 6, 1, 9), False),
        ("C2", "Discovery Call", t(2024, 6, 5, 10), True),
    ], "customer_id string, meeting_name string, created_at timestamp, is_cancelled boolean")
    r = leads.lead_response_time(act, cust, book).first()
    assert (r.leads, r.booked, r.median_hours) == (2, 1, 12.0)
