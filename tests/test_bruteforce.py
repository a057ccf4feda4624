"""Jobs without expected-result SQL, checked against brute force or held-out quality."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from finlens.plans import analytics, approx, leads, models
from finlens.sources.tables import Tables


def union_find_clusters(pairs, customers):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for c, d in pairs:
        a, b = find(("c", c)), find(("d", d))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    nodes = {("c", c) for c in customers} | {("c", c) for c, _ in pairs}
    for n in nodes:
        members[find(n)].append(n[1])
    out = {}
    for group in members.values():
        for c in group:
            out[c] = (min(group), len(group))
    return {c: out[c] for c in customers}


def test_device_clusters_match_union_find(spark):
    cust = spark.createDataFrame([("C1", "D1"), ("C2", "D1"), ("C3", "D2"), ("C4", None), ("C5", "D3")],
                                 "customer_id string, device_id string")
    ev = spark.createDataFrame([("C3", "D1"), ("C9", "D3"), (None, "D2"), ("C6", "D4")],
                               "customer_id string, device_id string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in analytics.customer_device_clusters(cust, ev).collect()}
    pairs = [("C1", "D1"), ("C2", "D1"), ("C3", "D2"), ("C5", "D3"), ("C3", "D1"), ("C9", "D3"), ("C6", "D4")]
    assert got == union_find_clusters(pairs, ["C1", "C2", "C3", "C4", "C5"])


def test_device_clusters_on_tables(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    t = Tables(spark, path)
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in analytics.customer_device_clusters(t.customers, t.app_events).collect()}
    con = duckdb.connect()
    pairs = con.execute(f"""SELECT DISTINCT customer_id, device_id FROM (
        SELECT customer_id, device_id FROM '{path}/customers.parquet'
        UNION ALL SELECT customer_id, device_id FROM '{path}/app_events.parquet')
        WHERE customer_id IS NOT NULL AND device_id IS NOT NULL""").fetchall()
    listed = [r[0] for r in con.execute(f"SELECT DISTINCT customer_id FROM '{path}/customers.parquet'").fetchall()]
    assert got == union_find_clusters(pairs, listed)


@pytest.fixture(scope="module")
def events_sf01(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.01").app_events


def test_approx_distinct_devices_within_two_percent(spark, data_dir, events_sf01):
    est = {r.day: r.devices_estimate for r in approx.daily_active_devices(events_sf01).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = dict(con.execute(f"""SELECT CAST(timezone('UTC', event_time) AS DATE), count(DISTINCT device_id)
        FROM '{data_dir}/sf0.01/app_events.parquet' WHERE device_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(est) == set(exact)
    outside = sum(1 for d in exact if abs(est[d] - exact[d]) > 0.02 * exact[d])
    assert outside <= max(1, len(exact) // 100)


def test_delay_quantiles_rank_error(spark, data_dir, events_sf01):
    got = {r.event_name: r for r in approx.event_delay_quantiles(events_sf01).collect()}
    con = duckdb.connect()
    delays = con.execute(f"""SELECT event_name, epoch_us(received_at) - epoch_us(event_time)
        FROM '{data_dir}/sf0.01/app_events.parquet'""").fetchall()
    per = defaultdict(list)
    for name, d in delays:
        per[name].append(d / 1e6)
    for name, values in per.items():
        values.sort()
        n = len(values)
        assert got[name].rows == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = max(1, -(-int(q * n * 1000) // 1000))
            v = getattr(got[name], col)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, col)


def test_top_devices_cover_heavy_hitters(spark, data_dir, events_sf01):
    got = {r.device_id: r.events_estimate for r in approx.top_event_devices(events_sf01).collect()}
    con = duckdb.connect()
    counts = dict(con.execute(f"""SELECT device_id, count(*) FROM '{data_dir}/sf0.01/app_events.parquet'
        WHERE device_id IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(counts.values())
    heavy = {d for d, c in counts.items() if c >= 0.01 * total}
    assert heavy <= set(got) and len(got) <= 20
    for d, e in got.items():
        assert abs(e - counts[d]) <= 0.001 * total and counts[d] >= 0.005 * total


def test_approx_lead_mobiles_within_two_percent(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    est = {(r.month, r.request): r.mobiles_estimate for r in leads.approx_distinct_mobiles(t.activity).collect()}
    df = leads.parsed_leads(t.activity).filter("mobile is not null")
    from pyspark.sql import functions as F
    exact = {(r.month, r.request): r.n for r in df.groupBy(F.trunc("day", "month").alias("month"), "request")
             .agg(F.count_distinct("mobile").alias("n")).collect()}
    assert set(est) == set(exact)
    outside = sum(1 for k in exact if abs(est[k] - exact[k]) > 0.02 * exact[k])
    assert outside <= max(1, len(exact) // 100)


def test_models_score_held_out_installs(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    for scored in (models.uninstall_risk(t.installs, t.app_events, t.uninstalls),
                   models.registration_propensity(t.installs, t.app_events, t.customers)):
        rows = scored.collect()
        first = models.first_installs(t.installs)
        may = first.filter("install_date >= date'2024-05-01' and install_date < date'2024-06-01'").count()
        assert len(rows) == may == len({r.device_id for r in rows})
        assert all(0.0 <= r.score <= 1.0 and r.label in (0, 1) for r in rows)
        assert models.auc(scored) > 0.55


def test_forecast_repeats_a_steady_week(spark):
    days = [(dt.date(2024, 6, 1) + dt.timedelta(days=i), "organic", 10 + (i % 7)) for i in range(28)]
    daily = spark.createDataFrame(days, "install_date date, media_source string, installs long")
    out = {r.day: r.forecast for r in models.seasonal_forecast(daily, horizon=7).collect()}
    assert len(out) == 7
    for d, f in out.items():
        i = (d - dt.date(2024, 6, 1)).days
        assert f == 10 + (i % 7)


def test_version_adoption_by_cohort_hand_built(spark):
    t0 = dt.datetime(2024, 6, 3, 10)  # a Monday
    installs = spark.createDataFrame(
        [("D1", t0, t0.date()), ("D1", t0 + dt.timedelta(days=40), (t0 + dt.timedelta(days=40)).date()),
         ("D2", t0 + dt.timedelta(days=1), (t0 + dt.timedelta(days=1)).date()),
         ("D3", t0, t0.date())],
        "device_id string, install_time timestamp, install_date date")
    customers = spark.createDataFrame([("C3", "D3", "QA")], "customer_id string, device_id string, test_tag string")
    events = spark.createDataFrame(
        [("D1", t0 + dt.timedelta(days=1), "2.5.1"), ("D1", t0 + dt.timedelta(days=10), "2.5.2"),
         ("D1", t0 - dt.timedelta(days=1), "2.4.0"), ("D3", t0, "2.5.2")],
        "device_id string, event_time timestamp, app_version string")
    out = {(r.horizon_days, r.app_version): (r.devices, r.share) for r in
           analytics.version_adoption_by_cohort(installs, customers, events).collect()}
    assert out == {(7, "2.5.1"): (1, 0.5), (7, "no events"): (1, 0.5),
                   (14, "2.5.2"): (1, 0.5), (14, "no events"): (1, 0.5),
                   (28, "2.5.2"): (1, 0.5), (28, "no events"): (1, 0.5)}
