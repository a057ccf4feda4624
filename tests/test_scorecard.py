"""The scorecard repeats the figures of the reports it summarises."""

import re

import pytest
from pyspark.sql import functions as F

from finlens.functions.periods import Window
from finlens.plans import adoption, meetings, payments, scorecard
from finlens.sources.tables import Tables

PERCENT = {"Speed", "Outcomes"}


def reports(t, w):
    """Every figure from the report that defines it."""
    customers = t.customers
    share = adoption.platform_share(t.installs, w).first()
    ledger = payments.payment_ledger(t.transactions).filter(~F.col("is_refund") & w.contains("local_date"))
    qualified = payments.qualified_payments(t.transactions, customers, t.payments, w).first()
    out = {("Acquisition", "installs"): adoption.real_installs(t.installs, customers, w).first().installs,
           ("Acquisition", "platform_share"): f"ios {share.ios_pct}%, android {share.android_pct}%" if share.total else None,
           ("Payments", "credits"): ledger.count(), ("Payments", "qualified_payments"): qualified.payments,
           ("Payments", "qualified_payers"): qualified.payers}
    for section, report in {"Funnel": adoption.milestone_counts(customers, w, "plain_live"), "Meetings": meetings.meeting_counts(customers, w),
                            "Speed": meetings.booking_speed(customers, w).drop("registrations"),
                            "Outcomes": meetings.meeting_outcomes(customers, w).drop("appointments"),
                            "Quarterly": meetings.quarterly_status_groups(customers, w), "Portfolio": meetings.portfolio_stats(customers)}.items():
        out |= {(section, name): value for name, value in report.first().asDict().items()}
    return out


@pytest.mark.parametrize("size, lo, hi", [("sf0.01", "2024-06-01", "2024-07-01"), ("odd", "2024-06-01", "2024-07-01"), ("sf0.001", "1999-01-01", "1999-02-01")])
def test_scorecard_matches_reports(spark, data_dir, size, lo, hi):
    t, w = Tables(spark, f"{data_dir}/{size}"), Window.of(lo, hi)
    rows = scorecard.scorecard(t, w).collect()
    positions = {}
    for r in rows:
        positions.setdefault(r.section, []).append(r.position)
    assert all(p == list(range(1, len(p) + 1)) for p in positions.values())
    assert list(positions) == ["Acquisition", "Funnel", "Meetings", "Speed", "Outcomes", "Quarterly", "Portfolio", "Payments"]
    expected = reports(t, w)
    assert {(r.section, r.metric) for r in rows} == set(expected)
    for r in rows:
        value = expected[r.section, r.metric]
        if value is None or isinstance(value, str):
            assert r.value == (value or "0"), r
        else:
            assert r.value.endswith("%") == (r.section in PERCENT)
            assert float(r.value.rstrip("%")) == pytest.approx(value, abs=1e-6), r


def test_scorecard_reads_customers_once_per_key(spark, data_dir):
    """Once by customer for all figures about them, and once by device to leave out test handsets."""
    card = scorecard.scorecard(Tables(spark, f"{data_dir}/sf0.001"))
    card.collect()
    final = re.sub("== Initial Plan ==.*?(?=== |\\Z)", "", card._jdf.queryExecution().executedPlan().toString(), flags=re.S)
    assert len(re.findall(r"InMemoryFileIndex\(1 paths\)\[[^]]*customers.parquet", final)) == 2


def test_number_text(spark):
    df = spark.createDataFrame([(12345678.25,), (3.0,), (None,), (9.38,)], "x double")
    out = [r.t for r in df.select(scorecard._number(df.x).alias("t")).collect()]
    assert out == ["12345678.25", "3", "0", "9.38"]
