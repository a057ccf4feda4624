"""Whole-table analyses: conversion by day, cohorts, funnels by source, version
timelines and upgrade paths, per-device event counts, shared-device clusters
and the app-event quality check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ..functions.periods import Window, utc_date
from ..functions.rounding import pct_half_up
from ..operators import populations as pop
from ..operators.components import connected_components
from ..operators.joins import left_join_nonnull
from ..session import ensure_utc, new_work_path, shared_dir
from ..sinks import overwrite
from ..sources.tables import Tables

DEFAULT_DAY = dt.date(2024, 6, 30)
FLOW_SWITCH_CATEGORY = 134
FLOW_SWITCH_VALUE = "3"


def daily_conversion(installs: DataFrame, customers: DataFrame, w: Window) -> DataFrame:
    """Per date: raw install rows, live registrations, same-day share; 0% without installs."""
    inst = (installs.filter(w.contains("install_date"))
            .groupBy(F.col("install_date").alias("date")).agg(F.count(F.lit(1)).alias("installs")))
    regs = (pop.live(customers).filter(w.contains("registration_date"))
            .groupBy(F.col("registration_date").alias("date"))
            .agg(F.count_distinct("customer_id").alias("registrations"),
                 F.count_distinct(F.when(F.col("install_date") == F.col("registration_date"),
                                         F.col("customer_id"))).alias("same_day")))
    out = inst.join(regs, "date", "full")
    cnt = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("installs", "registrations", "same_day")}
    return out.select(
        "date", cnt["installs"].alias("installs"), cnt["registrations"].alias("registrations"),
        cnt["same_day"].alias("same_day"),
        F.coalesce(pct_half_up(cnt["same_day"], cnt["installs"]), F.lit(0)).cast("bigint").alias("same_day_pct"),
        F.coalesce(pct_half_up(cnt["registrations"], cnt["installs"]), F.lit(0)).cast("bigint")
        .alias("registration_pct"))


def with_flows(cohort: DataFrame, app_events: DataFrame, activity: DataFrame) -> DataFrame:
    """The cohort (customer_id, device_id, ...) with ``in_a`` and ``in_b``; a customer may be in both flows.

    B holds customers whose device's greatest flow is B or who switched to it;
    A holds those whose device has another flow or none.
    """
    device_flow = (app_events.filter(F.col("device_id").isNotNull() & F.col("flow").isNotNull())
                   .groupBy("device_id").agg(F.max("flow").alias("device_flow")))
    switched = (activity.filter((F.col("category_id") == FLOW_SWITCH_CATEGORY)
                                & (F.col("is_active") == F.lit(True))
                                & (F.col("parameters") == FLOW_SWITCH_VALUE)
                                & F.col("customer_id").isNotNull())
                .select("customer_id").distinct().withColumn("switched", F.lit(True)))
    joined = left_join_nonnull(cohort, device_flow, "device_id").join(switched, "customer_id", "left")
    return (joined.withColumn("in_b", F.coalesce(F.col("device_flow") == "B", F.lit(False)) | F.coalesce(F.col("switched"), F.lit(False)))
            .withColumn("in_a", F.coalesce(F.col("device_flow") != "B", F.lit(True))))


def version_flow_split(customers: DataFrame, uninstalls: DataFrame, app_events: DataFrame, activity: DataFrame) -> DataFrame:
    """Active customers on each app version, and those of them in flow A and in flow B."""
    cohort = pop.active(customers, uninstalls).filter(F.col("app_version").isNotNull()).select("customer_id", "device_id", "app_version")
    return with_flows(cohort, app_events, activity).groupBy("app_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), F.count_if("in_a").cast("bigint").alias("flow_a"),
        F.count_if("in_b").cast("bigint").alias("flow_b"))


def app_sessions(app_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per device and session: events no more than ``gap_minutes`` apart, copies counted once.

    Sessions are cut within each day first and then joined across midnight, so
    that a device with a tenth of all events is ordered one day at a time.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")

    def numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        order = W.partitionBy(*keys).orderBy(start)
        before = F.max(end).over(order.rowsBetween(W.unboundedPreceding, -1))
        opens = F.when(before.isNull() | (F.col(start) > before + gap), 1).otherwise(0)
        return rows.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(order.rowsBetween(W.unboundedPreceding, 0)))

    rows = (app_events.filter(F.col("device_id").isNotNull()).groupBy(*app_events.columns).agg(F.lit(1))
            .select("device_id", "event_time", "event_name", F.to_date("event_time").alias("_day")))
    parts = (numbered(rows, ["device_id", "_day"], "event_time", "event_time").groupBy("device_id", "_day", "_session")
             .agg(F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.count(F.lit(1)).alias("events"),
                  F.collect_set("event_name").alias("names")).drop("_day", "_session"))
    return (numbered(parts, ["device_id"], "started_at", "ended_at").groupBy("device_id", "_session")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").cast("bigint").alias("events"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("names")))).cast("bigint").alias("event_names")).drop("_session"))


def flow_split(customers: DataFrame, app_events: DataFrame, activity: DataFrame, w: Window) -> DataFrame:
    """Cohort customers in flow A and in flow B (a customer may be in both)."""
    cohort = (pop.real(customers).filter(w.contains("registration_date") & F.col("customer_id").isNotNull())
              .select("customer_id", "device_id"))
    joined = with_flows(cohort, app_events, activity)
    counts = joined.agg(F.count_distinct(F.when(F.col("in_a"), F.col("customer_id"))).alias("A"),
                        F.count_distinct(F.when(F.col("in_b"), F.col("customer_id"))).alias("B"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("A").alias("flow"), F.col("A").cast("bigint").alias("customers")),
        F.struct(F.lit("B").alias("flow"), F.col("B").cast("bigint").alias("customers")))).alias("r")) \
        .select("r.flow", "r.customers")


def install_registration_cohorts(customers: DataFrame) -> DataFrame:
    """Weekly install cohorts (Monday weeks) by weeks until registration; -1 if before."""
    rows = (pop.real(customers)
            .filter(F.col("install_date").isNotNull() & F.col("registration_date").isNotNull())
            .select("customer_id", F.date_trunc("week", "install_date").cast("date").alias("cohort_week"),
                    "registration_date"))
    weeks = F.when(F.col("registration_date") < F.col("cohort_week"), F.lit(-1)).otherwise(
        F.floor(F.datediff("registration_date", "cohort_week") / 7)).cast("int")
    per = (rows.select("cohort_week", weeks.alias("weeks_to_register"), "customer_id")
           .groupBy("cohort_week", "weeks_to_register")
           .agg(F.count_distinct("customer_id").cast("bigint").alias("customers")))
    size = rows.groupBy("cohort_week").agg(F.count_distinct("customer_id").cast("bigint").alias("cohort_size"))
    return per.join(size, "cohort_week")


def acquisition_funnel_by_source(installs: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly real installs and real customer stages per media source.

    One stack of (month, source, measure, id) rows from both tables, made
    distinct and counted per (month, source); a NULL source is its own group.
    """
    inst = (installs.filter(F.col("install_date").isNotNull())
            .select(F.trunc("install_date", "month").alias("month"), "media_source", "device_id"))
    kept = inst.filter(F.col("device_id").isNotNull()).join(pop.tagged_devices(customers), "device_id", "left_anti")
    inst_rows = kept.select("month", "media_source", F.lit("installs").alias("measure"),
                            F.col("device_id").alias("id"))
    present = inst.select("month", "media_source", F.lit(None).cast("string").alias("measure"),
                          F.lit(None).cast("string").alias("id"))
    stages = {"registrations": "registration_date", "assessments": "assessment_date",
              "agreements": "agreement_date"}
    cust_rows = (pop.real(customers)
                 .select("media_source", "customer_id", F.explode(F.array(*[
                     F.struct(F.lit(m).alias("measure"), F.trunc(c, "month").alias("month"))
                     for m, c in stages.items()])).alias("s"))
                 .filter(F.col("s.month").isNotNull())
                 .select(F.col("s.month").alias("month"), "media_source", F.col("s.measure").alias("measure"),
                         F.col("customer_id").alias("id")))
    stacked = inst_rows.unionByName(present).unionByName(cust_rows).distinct()
    return stacked.groupBy("month", "media_source").agg(
        *[F.count_if((F.col("measure") == m) & F.col("id").isNotNull()).cast("bigint").alias(m)
          for m in ("installs", "registrations", "assessments", "agreements")])


def version_adoption_timeline(app_events: DataFrame) -> DataFrame:
    """Per UTC day and version: distinct devices, rows, and the day's device share.

    Events are read and reduced once, to a row per day, device and version.  A
    device counts for its day with the first of its versions.
    """
    runs = (app_events.filter(F.col("device_id").isNotNull() & F.col("app_version").isNotNull())
            .groupBy(utc_date("event_time").alias("day"), "device_id", "app_version").agg(F.count(F.lit(1)).alias("events")))
    devices = runs.groupBy("day", "device_id").agg(F.collect_list(F.struct("app_version", "events")).alias("versions"))
    per = (devices.select("day", F.posexplode("versions").alias("at", "v")).groupBy("day", "v.app_version")
           .agg(F.count(F.lit(1)).alias("devices"), F.sum("v.events").alias("events"), F.count_if(F.col("at") == 0).alias("_first")))
    total = F.sum("_first").over(W.partitionBy("day"))
    return per.select("day", "app_version", F.col("devices").cast("bigint"), F.col("events").cast("bigint"),
                      (F.col("devices") / total).cast("double").alias("share"))


def version_upgrade_paths(app_events: DataFrame) -> DataFrame:
    """Devices per (origin, target): origin is the highest version below target the device ran.

    Events reduce to distinct (device, version) pairs first, so the window
    runs over a handful of versions per device, heavy devices included.
    """
    pairs = (app_events.filter(F.col("device_id").isNotNull() & F.col("app_version").isNotNull())
             .select("device_id", F.col("app_version").alias("target")).distinct())
    origin = F.lag("target").over(W.partitionBy("device_id").orderBy("target"))
    return (pairs.select("device_id", "target", origin.alias("origin"))
            .filter(F.col("origin").isNotNull())
            .groupBy("origin", "target").agg(F.count(F.lit(1)).cast("bigint").alias("devices")))


def device_daily_event_counts(app_events: DataFrame) -> DataFrame:
    """Events per device, UTC day and event name, with first and last event time."""
    return (app_events.filter(F.col("device_id").isNotNull())
            .groupBy("device_id", utc_date("event_time").alias("day"), "event_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("events"),
                 F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")))


def customer_device_clusters(customers: DataFrame, app_events: DataFrame) -> DataFrame:
    """Connected components of the customer-device graph, labelled by smallest customer id."""
    edges = (customers.select("customer_id", "device_id")
             .unionByName(app_events.select("customer_id", "device_id"))
             .filter(F.col("customer_id").isNotNull() & F.col("device_id").isNotNull()).distinct())
    # The prefixes keep both kinds of id apart and sort every customer before every device.
    found = connected_components(edges.select(F.concat(F.lit("c"), "customer_id").alias("a"), F.concat(F.lit("d"), "device_id").alias("b")))
    tied = (found.filter(F.startswith("node", F.lit("c")))
            .select(F.substr("node", F.lit(2)).alias("customer_id"), F.substr("component", F.lit(2)).alias("label")))
    listed = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    labels = (listed.unionByName(tied.select("customer_id")).distinct().join(tied, "customer_id", "left")
              .select("customer_id", F.coalesce("label", "customer_id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return (listed.join(labels, "customer_id").join(sizes, "label")
            .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size"))


def grouped_events(app_events: DataFrame) -> DataFrame:
    """Whole event rows with their copy count, bad-row reason and event date.

    Range-partitioned by event date, device and time: a day's rows stay in a
    few tasks (few files per date partition later) and a heavy device's day
    is split by time instead of landing in one task.
    """
    reason = (F.when(F.col("device_id").isNull(), F.lit("no_device"))
              .when(F.col("event_time") > F.col("received_at"), F.lit("future_event")))
    flagged = (app_events.withColumn("reason", reason)
               .withColumn("event_date", utc_date("event_time")))
    return (flagged.repartitionByRange("event_date", "device_id", "event_time")
            .groupBy(*app_events.columns, "reason", "event_date")
            .agg(F.count(F.lit(1)).alias("_copies")))


def app_events_quality(app_events: DataFrame, whole: DataFrame | None = None
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(per arrival day summary, quarantine of bad rows with reason, clean distinct rows).

    Bad rows have no device or an event time after arrival.  One grouping of
    whole rows (``grouped_events``) yields both the clean distinct table and
    every summary figure, so the events are shuffled once.
    """
    cols = app_events.columns
    whole = whole if whole is not None else grouped_events(app_events)
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    copies = F.col("_copies")
    summary = whole.groupBy(utc_date("received_at").alias("day")).agg(
        F.sum(copies).alias("rows"),
        (F.sum(copies) - F.count(F.lit(1))).alias("repeats"),
        F.sum(F.when(F.col("device_id").isNull(), copies).otherwise(0)).alias("no_device"),
        F.sum(F.when(F.col("app_version").isNull(), copies).otherwise(0)).alias("no_version"),
        F.sum(F.when(delay > 24 * 3600 * 1_000_000, copies).otherwise(0)).alias("late"),
        F.sum(F.when(F.col("event_time") > F.col("received_at"), copies).otherwise(0)).alias("future"))
    summary = summary.select("day", *[F.col(c).cast("bigint").alias(c)
                                      for c in ("rows", "repeats", "no_device", "no_version", "late", "future")])
    # A bad row that was delivered several times is listed as often.
    quarantine = (whole.filter(F.col("reason").isNotNull())
                  .select(*cols, "reason", F.explode(F.sequence(F.lit(1).cast("bigint"), copies)).alias("_copy")).drop("_copy"))
    clean = whole.filter(F.col("reason").isNull()).select(*cols, "event_date")
    return summary, quarantine, clean


def write_quality_outputs(quarantine: DataFrame, clean: DataFrame, target: str) -> None:
    """Overwrite the quarantine table and the clean table partitioned by event date."""
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    clean.write.mode("overwrite").partitionBy("event_date").parquet(f"{target}/clean")


def version_adoption_by_cohort(installs: DataFrame, customers: DataFrame, app_events: DataFrame,
                               horizons=(7, 14, 28)) -> DataFrame:
    """Share of each weekly install cohort on each app version some days after install.

    A device's version at ``h`` days is the version of its latest event in
    ``[install, install + h days]`` (its first install; real devices only);
    devices without such an event count as ``'no events'``.  Events join one
    row per device, stored first so that adaptive execution can split a heavy
    device's partition, and reduce to one row per (device, horizon) before grouping.
    """
    first = (installs.groupBy("device_id").agg(F.min(F.struct("install_time", "install_date")).alias("f"))
             .select("device_id", F.col("f.install_time").alias("install_time"),
                     F.col("f.install_date").alias("install_date"))
             .join(pop.tagged_devices(customers), "device_id", "left_anti"))
    first = overwrite(first, new_work_path(installs.sparkSession, "first_installs"))
    ev = (app_events.filter(F.col("device_id").isNotNull() & F.col("app_version").isNotNull())
          .select("device_id", "event_time", "app_version"))
    timed = (ev.join(first.select("device_id", "install_time"), "device_id")
             .filter(F.col("event_time") >= F.col("install_time"))
             .select("device_id", "event_time", "app_version",
                     F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_days"),
                     "install_time")
             .filter(F.col("event_time") <= F.col("install_time")
                     + F.make_interval(days=F.col("horizon_days"))))
    latest = (timed.groupBy("device_id", "horizon_days")
              .agg(F.max(F.struct("event_time", "app_version")).getField("app_version").alias("version")))
    grid = first.select("device_id", F.date_trunc("week", "install_date").cast("date").alias("cohort_week"),
                        F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_days"))
    placed = (grid.join(latest, ["device_id", "horizon_days"], "left")
              .withColumn("app_version", F.coalesce(F.col("version"), F.lit("no events"))))
    counts = placed.groupBy("cohort_week", "horizon_days", "app_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("devices"))
    sizes = first.groupBy(F.date_trunc("week", "install_date").cast("date").alias("cohort_week")) \
        .agg(F.count(F.lit(1)).alias("_size"))
    return (counts.join(sizes, "cohort_week")
            .select("cohort_week", F.col("horizon_days").cast("int"), "app_version", "devices",
                    (F.col("devices") / F.col("_size")).cast("double").alias("share")))


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, tables_dir)


def daily_conversion_job(spark, tables_dir, lo=DEFAULT_DAY, hi=None):
    t = _t(spark, tables_dir)
    return daily_conversion(t.installs, t.customers, Window.day(lo) if hi is None else Window.of(lo, hi))


def flow_split_job(spark, tables_dir, lo=DEFAULT_DAY, hi=None):
    t = _t(spark, tables_dir)
    return flow_split(t.customers, t.app_events, t.activity,
                      Window.day(lo) if hi is None else Window.of(lo, hi))


def install_registration_cohorts_job(spark, tables_dir):
    return install_registration_cohorts(_t(spark, tables_dir).customers)


def acquisition_funnel_by_source_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return acquisition_funnel_by_source(t.installs, t.customers)


def version_adoption_timeline_job(spark, tables_dir):
    return version_adoption_timeline(_t(spark, tables_dir).app_events)


def version_upgrade_paths_job(spark, tables_dir):
    return version_upgrade_paths(_t(spark, tables_dir).app_events)


def device_daily_event_counts_job(spark, tables_dir):
    return device_daily_event_counts(_t(spark, tables_dir).app_events)


def version_adoption_by_cohort_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return version_adoption_by_cohort(t.installs, t.customers, t.app_events)


def version_flow_split_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return version_flow_split(t.customers, t.uninstalls, t.app_events, t.activity)


def app_sessions_job(spark, tables_dir, gap_minutes=30):
    return app_sessions(_t(spark, tables_dir).app_events, gap_minutes)


def customer_device_clusters_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return customer_device_clusters(t.customers, t.app_events)


def app_events_quality_check_job(spark, tables_dir, target=None):
    """Write the quarantine, clean and summary tables; return the stored summary.

    The grouped rows are stored once, and all three tables are built from them.
    """
    target = target or new_work_path(spark, "app_events_checked")
    events = _t(spark, tables_dir).app_events
    whole = overwrite(grouped_events(events), new_work_path(spark, "grouped_events"))
    summary, quarantine, clean = app_events_quality(events, whole)
    write_quality_outputs(quarantine, clean, target)
    summary.write.mode("overwrite").parquet(f"{target}/summary")
    return spark.read.parquet(f"{target}/summary")


DAILY_CONVERSION_SQL = """
WITH i AS (SELECT install_date AS date, count(*) AS installs FROM installs
           WHERE install_date >= DATE '2024-06-30' AND install_date < DATE '2024-07-01' GROUP BY 1),
r AS (SELECT registration_date AS date, count(DISTINCT customer_id) AS registrations,
             count(DISTINCT customer_id) FILTER (WHERE install_date = registration_date) AS same_day
      FROM customers WHERE test_tag IS NULL AND status = 'Live'
        AND registration_date >= DATE '2024-06-30' AND registration_date < DATE '2024-07-01' GROUP BY 1),
j AS (SELECT coalesce(i.date, r.date) AS date, coalesce(installs, 0) AS installs,
             coalesce(registrations, 0) AS registrations, coalesce(same_day, 0) AS same_day
      FROM i FULL JOIN r ON i.date = r.date)
SELECT date, CAST(installs AS BIGINT) AS installs, CAST(registrations AS BIGINT) AS registrations,
       CAST(same_day AS BIGINT) AS same_day,
       CAST(coalesce(round(100.0 * same_day / NULLIF(installs, 0)), 0) AS BIGINT) AS same_day_pct,
       CAST(coalesce(round(100.0 * registrations / NULLIF(installs, 0)), 0) AS BIGINT) AS registration_pct
FROM j
"""

FLOW_SPLIT_SQL = """
WITH cohort AS (SELECT customer_id, device_id FROM customers WHERE test_tag IS NULL AND customer_id IS NOT NULL
                AND registration_date >= DATE '2024-06-30' AND registration_date < DATE '2024-07-01'),
df AS (SELECT device_id, max(flow) AS f FROM app_events WHERE device_id IS NOT NULL AND flow IS NOT NULL GROUP BY 1),
sw AS (SELECT DISTINCT customer_id FROM activity WHERE category_id = 134 AND is_active AND parameters = '3'),
j AS (SELECT c.customer_id, df.f, sw.customer_id IS NOT NULL AS switched
      FROM cohort c LEFT JOIN df ON df.device_id = c.device_id LEFT JOIN sw ON sw.customer_id = c.customer_id)
SELECT 'A' AS flow, CAST(count(DISTINCT customer_id) FILTER (WHERE f IS NULL OR f <> 'B') AS BIGINT) AS customers FROM j
UNION ALL
SELECT 'B', CAST(count(DISTINCT customer_id) FILTER (WHERE f = 'B' OR switched) AS BIGINT) FROM j
"""

INSTALL_REGISTRATION_COHORTS_SQL = """
WITH r AS (SELECT customer_id, CAST(date_trunc('week', install_date) AS DATE) AS cw, registration_date AS rd
           FROM customers WHERE test_tag IS NULL AND install_date IS NOT NULL AND registration_date IS NOT NULL),
k AS (SELECT customer_id, cw, CASE WHEN rd < cw THEN -1 ELSE CAST(floor((rd - cw) / 7) AS INTEGER) END AS w FROM r)
SELECT k.cw AS cohort_week, CAST(k.w AS INTEGER) AS weeks_to_register,
       CAST(count(DISTINCT k.customer_id) AS BIGINT) AS customers,
       CAST(any_value(s.n) AS BIGINT) AS cohort_size
FROM k JOIN (SELECT cw, count(DISTINCT customer_id) AS n FROM k GROUP BY cw) s ON s.cw = k.cw
GROUP BY k.cw, k.w
"""

ACQUISITION_FUNNEL_BY_SOURCE_SQL = """
WITH i AS (SELECT CAST(date_trunc('month', install_date) AS DATE) AS month, media_source, device_id
           FROM installs WHERE install_date IS NOT NULL),
ik AS (SELECT month, media_source, count(DISTINCT device_id) AS n FROM i
       WHERE device_id NOT IN (SELECT device_id FROM customers WHERE test_tag IS NOT NULL AND device_id IS NOT NULL)
       GROUP BY ALL),
c AS (SELECT * FROM customers WHERE test_tag IS NULL),
st AS (SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month, media_source, 'r' AS m, customer_id FROM c WHERE registration_date IS NOT NULL
       UNION ALL SELECT CAST(date_trunc('month', assessment_date) AS DATE), media_source, 'a', customer_id FROM c WHERE assessment_date IS NOT NULL
       UNION ALL SELECT CAST(date_trunc('month', agreement_date) AS DATE), media_source, 'g', customer_id FROM c WHERE agreement_date IS NOT NULL),
sc AS (SELECT month, media_source,
              count(DISTINCT customer_id) FILTER (WHERE m = 'r') AS r,
              count(DISTINCT customer_id) FILTER (WHERE m = 'a') AS a,
              count(DISTINCT customer_id) FILTER (WHERE m = 'g') AS g
       FROM st GROUP BY ALL),
keys AS (SELECT DISTINCT month, media_source FROM i UNION SELECT month, media_source FROM sc)
SELECT k.month, k.media_source, CAST(coalesce(ik.n, 0) AS BIGINT) AS installs,
       CAST(coalesce(sc.r, 0) AS BIGINT) AS registrations, CAST(coalesce(sc.a, 0) AS BIGINT) AS assessments,
       CAST(coalesce(sc.g, 0) AS BIGINT) AS agreements
FROM keys k
LEFT JOIN ik ON ik.month = k.month AND ik.media_source IS NOT DISTINCT FROM k.media_source
LEFT JOIN sc ON sc.month = k.month AND sc.media_source IS NOT DISTINCT FROM k.media_source
"""

VERSION_ADOPTION_TIMELINE_SQL = """
WITH e AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, app_version, device_id FROM app_events
           WHERE device_id IS NOT NULL AND app_version IS NOT NULL),
d AS (SELECT day, count(DISTINCT device_id) AS n FROM e GROUP BY day)
SELECT e.day, e.app_version, CAST(count(DISTINCT e.device_id) AS BIGINT) AS devices,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT e.device_id) / any_value(d.n) AS DOUBLE) AS share
FROM e JOIN d ON d.day = e.day GROUP BY e.day, e.app_version
"""

VERSION_UPGRADE_PATHS_SQL = """
WITH p AS (SELECT DISTINCT device_id, app_version AS target FROM app_events
           WHERE device_id IS NOT NULL AND app_version IS NOT NULL),
o AS (SELECT device_id, target, lag(target) OVER (PARTITION BY device_id ORDER BY target) AS origin FROM p)
SELECT origin, target, CAST(count(*) AS BIGINT) AS devices FROM o WHERE origin IS NOT NULL GROUP BY ALL
"""

DEVICE_DAILY_EVENT_COUNTS_SQL = """
SELECT device_id, CAST(timezone('UTC', event_time) AS DATE) AS day, event_name,
       CAST(count(*) AS BIGINT) AS events, min(event_time) AS first_at, max(event_time) AS last_at
FROM app_events WHERE device_id IS NOT NULL GROUP BY ALL
"""

APP_EVENTS_QUALITY_CHECK_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, * FROM app_events),
g AS (SELECT day, count(*) AS n FROM (SELECT DISTINCT * FROM d) GROUP BY day)
SELECT d.day, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - any_value(g.n) AS BIGINT) AS repeats,
       CAST(count(*) FILTER (WHERE device_id IS NULL) AS BIGINT) AS no_device,
       CAST(count(*) FILTER (WHERE app_version IS NULL) AS BIGINT) AS no_version,
       CAST(count(*) FILTER (WHERE received_at - event_time > INTERVAL 24 HOUR) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE event_time > received_at) AS BIGINT) AS future
FROM d JOIN g ON g.day = d.day GROUP BY d.day
"""

VERSION_ADOPTION_BY_COHORT_SQL = """
WITH fi AS (
  SELECT device_id, install_time, install_date FROM installs
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY install_time, install_date) = 1),
f AS (SELECT * FROM fi WHERE device_id NOT IN
        (SELECT device_id FROM customers WHERE test_tag IS NOT NULL AND device_id IS NOT NULL)),
h(horizon_days) AS (VALUES (7), (14), (28)),
ev AS (
  SELECT e.device_id, h.horizon_days, e.app_version,
         row_number() OVER (PARTITION BY e.device_id, h.horizon_days
                            ORDER BY e.event_time DESC, e.app_version DESC) AS rn
  FROM app_events e JOIN f ON f.device_id = e.device_id CROSS JOIN h
  WHERE e.app_version IS NOT NULL AND e.event_time >= f.install_time
    AND e.event_time <= f.install_time + h.horizon_days * INTERVAL 1 DAY),
placed AS (
  SELECT CAST(date_trunc('week', f.install_date) AS DATE) AS cohort_week, h.horizon_days,
         coalesce(ev.app_version, 'no events') AS app_version
  FROM f CROSS JOIN h LEFT JOIN ev ON ev.device_id = f.device_id AND ev.horizon_days = h.horizon_days AND ev.rn = 1),
sizes AS (SELECT CAST(date_trunc('week', install_date) AS DATE) AS cohort_week, count(*) AS n FROM f GROUP BY 1)
SELECT p.cohort_week, CAST(p.horizon_days AS INTEGER) AS horizon_days, p.app_version,
       CAST(count(*) AS BIGINT) AS devices, CAST(count(*) / any_value(s.n) AS DOUBLE) AS share
FROM placed p JOIN sizes s ON s.cohort_week = p.cohort_week
GROUP BY p.cohort_week, p.horizon_days, p.app_version
"""

VERSION_FLOW_SPLIT_SQL = """
WITH gone AS (SELECT DISTINCT device_id FROM uninstalls WHERE device_id IS NOT NULL),
flows AS (SELECT device_id, max(flow) AS flow FROM app_events WHERE device_id IS NOT NULL GROUP BY 1),
moved AS (SELECT DISTINCT customer_id FROM activity WHERE category_id = 134 AND is_active AND parameters = '3')
SELECT app_version, count(*) AS customers, count(*) FILTER (flow IS NULL OR flow <> 'B') AS flow_a,
       count(*) FILTER (flow = 'B' OR m.customer_id IS NOT NULL) AS flow_b
FROM customers c LEFT JOIN flows f ON c.device_id = f.device_id LEFT JOIN moved m ON c.customer_id = m.customer_id
WHERE test_tag IS NULL AND status = 'Live' AND app_version IS NOT NULL AND c.device_id NOT IN (SELECT device_id FROM gone)
GROUP BY 1
"""

APP_SESSIONS_SQL = """
WITH events AS (SELECT DISTINCT * FROM app_events WHERE device_id IS NOT NULL),
cut AS (SELECT *, CASE WHEN event_time <= lag(event_time) OVER o + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
        FROM events WINDOW o AS (PARTITION BY device_id ORDER BY event_time)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY event_time) AS session FROM cut)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(DISTINCT event_name) AS event_names
FROM numbered GROUP BY device_id, session
"""
