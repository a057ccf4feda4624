"""Funnels, alerts, erasure and silent installs on small made-up tables with odd rows."""

import datetime as dt
import random

from finlens.plans.alerts import every_day, metric_alerts
from finlens.plans.erasure import PERSONAL, erased_tables
from finlens.plans.funnels import funnel
from finlens.plans.timeline import numbered
from finlens.sources.tables import Tables
from finlens.streaming import silent_installs as silent

from .oracle import assert_same, duck

START = dt.datetime(2024, 6, 1)


def furthest(events, start, steps, within):
    """The most steps after ``start`` over all choices of events."""
    if not steps:
        return 0
    return max((1 + furthest(events, e, steps[1:], within - (e[0] - start[0])) for e in events
                if e[1] == steps[0] and start[0] < e[0] <= start[0] + within), default=0)


def test_funnel_tries_every_start(spark):
    """Also with steps of one name, events at one time, and tries that cross many stretches of time."""
    draw = random.Random(5)
    for steps in (("a", "b", "c"), ("a", "b", "a", "b"), ("a",)):
        rows = [(f"d{draw.randrange(25)}", START + dt.timedelta(hours=draw.randrange(80)), draw.choice("abcx"), draw.choice(["1", "2", None]))
                for _ in range(300)]
        within = dt.timedelta(hours=9)
        reached = {}
        for device, at, name, version in rows:
            if name == steps[0]:
                mine = [(t, n) for d, t, n, _ in rows if d == device]
                depth = 1 + furthest(mine, (at, name), steps[1:], within)
                reached[version, device] = max(depth, reached.get((version, device), 0))
        expected = {(v, k + 1, name, sum(n > k for (w, _), n in reached.items() if w == v)) for v, _ in reached for k, name in enumerate(steps)}
        events = spark.createDataFrame(rows + rows[:50], "device_id string, event_time timestamp, event_name string, app_version string").repartition(4)
        found = funnel(events, "app_version", steps, within).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_alert_needs_enough_days_and_leaves_the_day_out(spark):
    days = [("m", None, START.date() + dt.timedelta(days=d), v) for d, v in ((0, 5), (1, 5), (2, 5), (3, 9), (5, 5))]
    other = [("m", "ads", START.date() + dt.timedelta(days=6), 1)]
    values = every_day(spark.createDataFrame(days + other, "metric string, media_source string, day date, value bigint"))
    rows = [r for r in metric_alerts(values, days=3, limit=1).orderBy("day").collect() if r.media_source is None]
    assert [r.value for r in rows] == [5, 5, 5, 9, 0, 5, 0]
    assert [r.expected for r in rows[:4]] == [None, None, None, 5.0]
    assert [r.alert for r in rows] == [False, False, False, True, True, False, True]


def test_positions_run_on_over_months(spark):
    rows = [("A", START + dt.timedelta(days=20 * d), kind, None) for d in range(6) for kind in ("visit", "call")]
    found = numbered(spark.createDataFrame(rows, "customer_id string, occurred_at timestamp, kind string, record_id bigint"))
    ordered = [(r.occurred_at, r.kind) for r in found.orderBy("position").collect()]
    assert ordered == sorted((at, kind) for _, at, kind, _ in rows)
    assert [r.position for r in found.orderBy("position").collect()] == list(range(1, 13))


def test_erasure_keeps_rows_and_shared_values(spark, scratch):
    """Made-up people: A is deleted and shares a mobile with B, who is not; C has the mark in the mobile."""
    def save(name, rows, schema):
        spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{scratch}/{name}.parquet")

    people = [("C", None, "D+91 70000 00003", "c@x.org"), ("A", "Deleted", "7000000001", "A@x.org"), ("B", "Live", "+91 7000000001", None)]
    spark.createDataFrame([(i, s, i, m, e, i, i, START.date()) for i, s, m, e in people],
                          "customer_id string, status string, name string, mobile string, email string, tax_id string, tax_name string, dob date"
                          ).write.parquet(f"{scratch}/customers.parquet")
    save("payments", [("A", "A", "7000000001", 5), (None, "n", "7000000003", 6), ("B", "B", None, 7)], "customer_id string, name string, mobile string, payment int")
    save("addresses", [("A", *"123", "p", "r", "town")], "customer_id string, line_1 string, line_2 string, line_3 string, postcode string, proof_ref string, city string")
    save("email_log", [("a@X.org", 1), ("b@x.org", 2), (None, 3)], "email string, log_id int")
    save("assessments", [("7000000003",), ("7000000001",), ("03",)], "mobile string")
    save("activity", [(None, 151, "7000000003,C"), ("A", 151, "x"), ("A", 7, "kept"), (None, 151, "7000000001,?"), (None, None, "7000000003")],
         "customer_id string, category_id int, response string")
    found = {name: sorted(map(tuple, df.select(*PERSONAL[name]).collect()), key=str) for name, df in erased_tables(Tables(spark, scratch)).items()}
    nobody = (None,) * 6
    assert found["customers"] == sorted([nobody, nobody, ("B", "+91 7000000001", None, "B", "B", START.date())], key=str)
    assert found["payments"] == sorted([(None, None)] * 2 + [("n", "7000000003"), ("B", None)], key=str)
    assert found["addresses"] == [(None,) * 5] * 2
    assert found["email_log"] == sorted([(None,)] * 3 + [("b@x.org",)], key=str)
    assert found["assessments"] == sorted([(None,)] * 2 + [("7000000001",), ("03",)], key=str)
    assert found["activity"] == sorted([(None,)] * 3 + [("kept",), ("7000000001,?",), ("7000000003",)], key=str)


def test_silent_installs_in_any_order_and_after_a_restart(spark, data_dir, scratch):
    """Both streams arrive in pieces, events first or installs first; the second run resumes from the checkpoint."""
    source = f"{data_dir}/odd"
    read = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in ("installs", "app_events")}
    for first in read:
        tables, work = f"{scratch}/{first}", f"{scratch}/work-{first}"
        for name, rows in read.items():
            part = rows.filter(f"pmod(xxhash64(device_id), 3) {'< 2' if name == first else '= 0'}")
            part.repartition(2).write.parquet(f"{tables}/{name}.parquet")
        silent.stream_silent_installs_job(spark, tables, work, files_per_batch=1).count()
        for name, rows in read.items():
            part = rows.filter(f"NOT coalesce(pmod(xxhash64(device_id), 3) {'< 2' if name == first else '= 0'}, false)")
            part.coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")
        for _ in range(2):
            found = silent.stream_silent_installs_job(spark, tables, work, files_per_batch=1)
            assert_same(found, duck(source), silent.STREAM_SILENT_INSTALLS_SQL)
