"""Plan shape: filters reach the scans, no per-row Python, no cartesian products."""

import pytest

from finlens.functions.periods import Window
from finlens.plans import adoption, analytics, leads, payments, register
from finlens.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.01")


def test_window_reaches_the_scan(tables):
    plan = plan_of(adoption.real_installs(tables.installs, tables.customers, Window.day("2024-06-30")))
    assert "GreaterThanOrEqual(install_date,2024-06-30)" in plan
    assert "LessThan(install_date," in plan


def test_report_reads_only_needed_columns(tables):
    plan = plan_of(adoption.daily_report(tables))
    assert "tax_id" not in plan and "event_props" not in plan


@pytest.mark.parametrize("build", [
    lambda t: adoption.daily_report(t),
    lambda t: adoption.report_history(t, "2024-06-01", "2024-06-30"),
    lambda t: register.member_register(t.customers, t.email_log, t.addresses, t.activity,
                                       t.bookings, t.transactions),
    lambda t: leads.leads_by_form(t.activity, t.customers, "2024-06-30"),
    lambda t: payments.payments_report(t.payments, "2024-07-01"),
    lambda t: analytics.version_adoption_timeline(t.app_events),
])
def test_no_python_and_no_cartesian(tables, build):
    plan = plan_of(build(tables))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
