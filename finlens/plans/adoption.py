"""Acquisition, funnel and version-adoption KPIs, and the adoption reports.

Every metric is computed per *report period*: a mapping from a row's date
to the report it belongs to.  A single-window report maps every date inside
its window to one report date; the daily backfill maps each date to itself.
The same grouped plans therefore serve the daily report, the Monday
three-day report and a year-long backfill, and the backfill costs one pass
over each table instead of one pass per day.

Exclusion rules (see ``operators.populations``):
installs drop devices of any tagged customer; platform and uninstall counts
drop only devices whose every customer is tagged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import DateLike, Window, to_date, utc_date
from ..functions.rounding import pct_half_even
from ..operators import populations as pop
from ..operators.joins import left_join_nonnull
from ..session import ensure_utc, shared_dir
from ..sources.tables import Tables, path_exists

DEFAULT_DAY = dt.date(2024, 6, 30)
DEFAULT_AS_OF = dt.date(2024, 7, 1)
DEFAULT_VERSION = "2.5.2"
# Versions listed in the adoption report and the floor of the ">=" row.
DEFAULT_VERSIONS = ("2.4.1", "2.5.0", "2.5.1", "2.5.2")
DEFAULT_FLOOR = "2.5.0"


# --------------------------------------------------------------------------
# Report periods
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class Periods:
    """Assigns a date to a report date, or NULL when it is in no report.

    ``window`` + ``report_date``: one report covering the window.
    ``daily=True``: one report per day of ``window`` (the date itself).
    """

    window: Window
    report_date: dt.date | None = None
    daily: bool = False

    @classmethod
    def single(cls, window: Window, report_date: DateLike) -> "Periods":
        return cls(window, to_date(report_date), False)

    @classmethod
    def each_day(cls, first: DateLike, last: DateLike) -> "Periods":
        return cls(Window.of(first, to_date(last) + dt.timedelta(days=1)), None, True)

    def open_end(self) -> "Periods":
        """Same report dates, without the window's upper bound (single window only)."""
        if self.daily:
            return self
        return Periods(self.window.open_end(), self.report_date, False)

    def of(self, date_col: Column | str) -> Column:
        c = F.col(date_col) if isinstance(date_col, str) else date_col
        target = c if self.daily else F.lit(self.report_date)
        return F.when(self.window.contains(c), target).cast("date")

    def rows_in(self, df: DataFrame, *date_cols: str) -> DataFrame:
        """Rows with any of ``date_cols`` inside the window, as a plain range filter.

        Written on the raw columns so that the range reaches the Parquet scan
        (min/max statistics skip row groups), unlike the CASE expression of ``of``.
        """
        cond = F.lit(False)
        for c in date_cols:
            cond = cond | self.window.contains(c)
        return df.filter(cond)

    def calendar(self, spark: SparkSession) -> DataFrame:
        """One row per report date; its size is the number of days, not data.

        Dates come out of ``explode`` so that the optimizer cannot fold them
        into the join condition: joins to the calendar stay hash joins.
        """
        if not self.daily:
            dates = F.array(F.lit(self.report_date))
        else:
            dates = F.sequence(F.lit(self.window.lo), F.lit(self.window.hi - dt.timedelta(days=1)))
        return spark.range(1).select(F.explode(dates).alias("report_date"))


# --------------------------------------------------------------------------
# Shared facts: each table is reduced once and reused by every metric
# --------------------------------------------------------------------------

def device_owners(customers: DataFrame) -> DataFrame:
    """One row per device: whether any, and whether any untagged or live, customer owns it.

    Both device exclusions and the live-device test read this one grouped
    aggregate of customers.
    """
    return (customers.filter(F.col("device_id").isNotNull())
            .groupBy("device_id")
            .agg(F.max(F.col("test_tag").isNotNull()).alias("has_tagged"),
                 F.max(F.col("test_tag").isNull()).alias("has_untagged"),
                 F.max(F.col("test_tag").isNull() & (F.col("status") == "Live")).alias("has_live")))


def installs_by_period(installs: DataFrame, owners: DataFrame, periods: Periods) -> DataFrame:
    """Per report date: real installs, and iOS and Android installs.

    Real installs drop devices with any tagged owner; the platform counts drop
    only devices whose owners are all tagged (a device without owners stays).
    Rows reduce to one per (report date, device) before the owner join.
    """
    per_device = (periods.rows_in(installs, "install_date")
                  .select(periods.of("install_date").alias("report_date"), "platform", "device_id")
                  .filter(F.col("report_date").isNotNull() & F.col("device_id").isNotNull())
                  .groupBy("report_date", "device_id")
                  .agg(F.max(F.col("platform") == "ios").alias("_ios"),
                       F.max(F.col("platform") == "android").alias("_android")))
    owned = per_device.join(owners, "device_id", "left")
    real = ~F.coalesce(F.col("has_tagged"), F.lit(False))
    kept = F.coalesce(F.col("has_untagged"), F.lit(True))
    return owned.groupBy("report_date").agg(
        F.count_if(real).alias("installs"),
        F.count_if(kept & F.col("_ios")).alias("ios_installs"),
        F.count_if(kept & F.col("_android")).alias("android_installs"))


def uninstalls_by_period(uninstalls: DataFrame, owners: DataFrame, periods: Periods) -> DataFrame:
    """Per report date: distinct uninstalled devices (not all-tagged) and rows with a customer."""
    per_device = (periods.rows_in(uninstalls, "event_date")
                  .select(periods.of("event_date").alias("report_date"), "device_id", "customer_id")
                  .filter(F.col("report_date").isNotNull())
                  .groupBy("report_date", "device_id")
                  .agg(F.count("customer_id").alias("_customer_rows")))
    owned = per_device.join(owners, "device_id", "left")
    kept = F.col("device_id").isNotNull() & F.coalesce(F.col("has_untagged"), F.lit(True))
    return owned.groupBy("report_date").agg(
        F.count_if(kept).alias("uninstalls"),
        F.sum("_customer_rows").alias("plain_customer_rows"))


def milestones_by(customers: DataFrame, periods: Periods,
                  same_day_periods: Periods | None = None) -> DataFrame:
    """Distinct real customers per stage: registration, assessment, agreement, same-day.

    Each stage is counted on its own date; same-day needs the install and the
    registration in the same report period.  One scan of customers feeds all
    stages: rows are stacked per stage, made distinct, then counted.
    """
    sd = same_day_periods or periods
    same_day = F.when(sd.of("registration_date") == sd.of("install_date"),
                      sd.of("registration_date"))
    stages = F.array(
        F.struct(F.lit("registrations").alias("stage"), periods.of("registration_date").alias("report_date")),
        F.struct(F.lit("assessments").alias("stage"), periods.of("assessment_date").alias("report_date")),
        F.struct(F.lit("agreements").alias("stage"), periods.of("agreement_date").alias("report_date")),
        F.struct(F.lit("same_day").alias("stage"), same_day.alias("report_date")),
    )
    # The same-day periods are the report's periods or their open-ended superset.
    dated = sd.rows_in(pop.real(customers), "registration_date", "assessment_date", "agreement_date")
    stacked = (dated
               .select("customer_id", F.explode(stages).alias("s"))
               .select("customer_id", "s.stage", "s.report_date")
               .filter(F.col("report_date").isNotNull() & F.col("customer_id").isNotNull())
               .distinct())
    return stacked.groupBy("report_date").agg(
        *[F.count_if(F.col("stage") == s).alias(s)
          for s in ("registrations", "assessments", "agreements", "same_day")])


def device_versions(app_events: DataFrame, v: str) -> DataFrame:
    """One row per device: lowest version, first time on ``v``, highest version below ``v``.

    Map-side partial aggregation collapses a heavy device's rows before the
    shuffle, so a device holding a large share of events is not a hot spot.
    This is the report's only pass over the event table.
    """
    ev = app_events.filter(F.col("device_id").isNotNull() & F.col("app_version").isNotNull())
    return ev.groupBy("device_id").agg(
        F.min("app_version").alias("lowest_version"),
        F.min(F.when(F.col("app_version") == v, F.col("event_time"))).alias("first_on_version"),
        F.max(F.when(F.col("app_version") < v, F.col("app_version"))).alias("origin_version"))


def customer_facts(customers: DataFrame, uninstalls: DataFrame, versions: DataFrame) -> DataFrame:
    """Customers with an ``active`` flag and their device's lowest event version.

    Active: live and the device never uninstalled; a NULL device is active
    only when no uninstall carries a device (SQL ``NOT IN``).  NULL devices
    skip the device joins instead of sharing one shuffle partition.
    """
    gone = (uninstalls.select("device_id").filter(F.col("device_id").isNotNull()).distinct()
            .withColumn("_uninstalled", F.lit(True)))
    none_gone = gone.agg(F.count(F.lit(1)) == 0).scalar()
    needed = customers.select("customer_id", "device_id", "test_tag", "status", "app_version", "install_date")
    facts = left_join_nonnull(needed, gone, "device_id")
    facts = left_join_nonnull(facts, versions.select("device_id", "lowest_version"), "device_id")
    live = F.col("test_tag").isNull() & (F.col("status") == "Live")
    not_gone = F.when(F.col("device_id").isNotNull(), ~F.coalesce(F.col("_uninstalled"), F.lit(False))) \
        .otherwise(none_gone)
    return facts.withColumn("active", live & not_gone)


def fresh_customers(customers: DataFrame, uninstalls: DataFrame, versions: DataFrame,
                    v: str) -> DataFrame:
    """Active customers on ``v`` whose device's lowest event version is ``v``."""
    facts = customer_facts(customers, uninstalls, versions)
    return (facts.filter(F.col("active") & (F.col("app_version") == v) & (F.col("lowest_version") == v)
                         & F.col("customer_id").isNotNull())
            .select("customer_id", "install_date"))


def upgraded_devices(customers: DataFrame, versions: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Devices seen on ``v`` and on a lower version, owned by a live customer."""
    owners = owners if owners is not None else device_owners(customers)
    live_devices = owners.filter(F.col("has_live")).select("device_id")
    return (versions
            .filter(F.col("first_on_version").isNotNull() & F.col("origin_version").isNotNull())
            .join(live_devices, "device_id", "left_semi")
            .select("device_id", utc_date("first_on_version").alias("upgrade_date"),
                    "origin_version"))


def version_stats(facts: DataFrame, upgrades: DataFrame, v: str, periods: Periods,
                  upgrade_periods: Periods) -> tuple[DataFrame, dict]:
    """(per report date: fresh and upgrade additions; the totals as scalar columns).

    One rollup over active customers on ``v`` yields the per-period fresh
    additions and the grand totals (active on ``v``, fresh); one rollup over
    upgraded devices yields upgrades per period and in total.
    """
    on_v = facts.filter(F.col("active") & (F.col("app_version") == v) & F.col("customer_id").isNotNull())
    fresh = F.col("lowest_version") == v
    cust = (on_v.select(periods.of("install_date").alias("report_date"), "customer_id", fresh.alias("_fresh"))
            .rollup("report_date")
            .agg(F.grouping("report_date").alias("_total"),
                 F.count_distinct("customer_id").alias("active_on_version"),
                 F.count_distinct(F.when(F.col("_fresh"), F.col("customer_id"))).alias("fresh")))
    ups = (upgrades.select(upgrade_periods.of("upgrade_date").alias("report_date"), "device_id")
           .rollup("report_date")
           .agg(F.grouping("report_date").alias("_total"), F.count(F.lit(1)).alias("upgrades")))
    per_period = (cust.filter((F.col("_total") == 0) & F.col("report_date").isNotNull())
                  .select("report_date", F.col("fresh").alias("fresh_added"))
                  .join(ups.filter((F.col("_total") == 0) & F.col("report_date").isNotNull())
                        .select("report_date", F.col("upgrades").alias("upgrades_added")),
                        "report_date", "full"))
    cust_total = cust.filter(F.col("_total") == 1).select(
        F.struct(F.col("active_on_version"), F.col("fresh").alias("fresh_total")).alias("t")).scalar()
    ups_total = ups.filter(F.col("_total") == 1).select(F.col("upgrades")).scalar()
    totals = {"active_on_version": cust_total.getField("active_on_version"),
              "fresh_total": cust_total.getField("fresh_total"),
              "upgrades_total": ups_total}
    return per_period, totals


# Single-metric forms used by the one-window reports below.

def real_installs_by(installs: DataFrame, customers: DataFrame, periods: Periods) -> DataFrame:
    return installs_by_period(installs, device_owners(customers), periods).select("report_date", "installs")


def platform_installs_by(installs: DataFrame, customers: DataFrame, periods: Periods) -> DataFrame:
    return installs_by_period(installs, device_owners(customers), periods) \
        .select("report_date", "ios_installs", "android_installs")


def uninstalls_by(uninstalls: DataFrame, customers: DataFrame, periods: Periods) -> DataFrame:
    return uninstalls_by_period(uninstalls, device_owners(customers), periods)


# --------------------------------------------------------------------------
# The adoption report
# --------------------------------------------------------------------------

REPORT_COLUMNS = [
    "report_date", "installs", "ios_installs", "android_installs", "registrations",
    "assessments", "agreements", "same_day", "spillover", "uninstalls", "active_on_version",
    "fresh_total", "fresh_added", "upgrades_total", "upgrades_added", "additions",
    "registration_pct", "same_day_pct", "spillover_pct", "assessment_pct",
]


def adoption_report(installs: DataFrame, customers: DataFrame, uninstalls: DataFrame,
                    app_events: DataFrame, periods: Periods, v: str = DEFAULT_VERSION,
                    open_end: bool = False) -> DataFrame:
    """The adoption report, one row per report date of ``periods``.

    Each input is reduced once: customers to per-device owner flags and to
    customer facts, events to one row per device, installs and uninstalls to
    one row per (report date, device).  Every per-period table holds at most
    one row per report date, so it is broadcast onto the calendar.
    ``open_end`` reproduces the Monday job's unbounded same-day and upgrade
    counts.
    """
    spark = installs.sparkSession
    shared_dir(spark)
    unbounded = periods.open_end() if open_end else periods
    # Both per-device summaries feed several metrics with different column
    # needs; checkpointing them computes each once (one pass over events)
    # and keeps the report's lineage short.
    owners = device_owners(customers).checkpoint()
    versions = device_versions(app_events, v).checkpoint()
    facts = customer_facts(customers, uninstalls, versions)
    per_period, totals = version_stats(facts, upgraded_devices(customers, versions, owners), v,
                                       periods, unbounded)
    return assemble_report(periods.calendar(spark), [
        installs_by_period(installs, owners, periods),
        milestones_by(customers, periods, unbounded),
        uninstalls_by_period(uninstalls, owners, periods).drop("plain_customer_rows"),
        per_period,
    ], totals)


def assemble_report(calendar: DataFrame, parts: list[DataFrame], totals: dict[str, Column]) -> DataFrame:
    """The report's rows from its counts: ``parts`` by report date, and ``totals`` that all dates share."""
    report = reduce(lambda acc, part: acc.join(F.broadcast(part), "report_date", "left"), parts, calendar)
    report = report.select("*", *[col.alias(name) for name, col in totals.items()])
    counts = ["installs", "ios_installs", "android_installs", "registrations", "assessments",
              "agreements", "same_day", "uninstalls", "fresh_added", "upgrades_added",
              "active_on_version", "fresh_total", "upgrades_total"]
    report = report.select("report_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                            for c in counts])
    report = (report
              .withColumn("spillover", F.col("registrations") - F.col("same_day"))
              .withColumn("additions", F.col("fresh_added") + F.col("upgrades_added"))
              .withColumn("registration_pct", pct_half_even("registrations", "installs"))
              .withColumn("same_day_pct", pct_half_even("same_day", "installs"))
              .withColumn("spillover_pct", pct_half_even("spillover", "registrations"))
              .withColumn("assessment_pct", pct_half_even("assessments", "registrations")))
    return report.select(*[F.col(c).cast("date" if c == "report_date" else "bigint")
                           for c in REPORT_COLUMNS])


def daily_report(tables: Tables, as_of: DateLike = DEFAULT_AS_OF, v: str = DEFAULT_VERSION,
                 days: int = 1, open_end: bool = False) -> DataFrame:
    """Report for the ``days`` whole days before ``as_of``; report date is ``as_of - 1``."""
    ensure_utc(tables.spark)
    end = to_date(as_of)
    periods = Periods.single(Window.days_before(end, days), end - dt.timedelta(days=1))
    return adoption_report(tables.installs, tables.customers, tables.uninstalls,
                           tables.app_events, periods, v, open_end)


def report_history(tables: Tables, first: DateLike = dt.date(2023, 7, 1),
                   last: DateLike = DEFAULT_DAY, v: str = DEFAULT_VERSION) -> DataFrame:
    """The daily report for every day of ``[first, last]`` in one grouped pass."""
    ensure_utc(tables.spark)
    return adoption_report(tables.installs, tables.customers, tables.uninstalls,
                           tables.app_events, Periods.each_day(first, last), v)


# --------------------------------------------------------------------------
# Single-window building blocks, as reports of their own
# --------------------------------------------------------------------------

def _one_row(periods: Periods, part: DataFrame, columns: list[str]) -> DataFrame:
    """The one report date's measures; a window without rows gives 0.

    A single-window table has at most one row, so a global sum turns it into
    exactly one row.
    """
    return part.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def real_installs(installs: DataFrame, customers: DataFrame, w: Window) -> DataFrame:
    p = Periods.single(w, w.lo)
    return _one_row(p, real_installs_by(installs, customers, p), ["installs"])


def installs_by_platform(installs: DataFrame, customers: DataFrame, w: Window) -> DataFrame:
    p = Periods.single(w, w.lo)
    row = _one_row(p, platform_installs_by(installs, customers, p),
                   ["ios_installs", "android_installs"])
    return row.select(F.explode(F.array(
        F.struct(F.lit("ios").alias("platform"), F.col("ios_installs").alias("installs")),
        F.struct(F.lit("android").alias("platform"), F.col("android_installs").alias("installs")),
    )).alias("r")).select("r.platform", "r.installs")


def platform_share(installs: DataFrame, w: Window) -> DataFrame:
    """Raw install rows in ``w`` and each platform's whole percent (halves up)."""
    from ..functions.rounding import pct_half_up
    counts = installs.filter(w.contains("install_date")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("platform") == "ios").alias("ios"),
        F.count_if(F.col("platform") == "android").alias("android"))
    return counts.select(
        F.col("total").cast("bigint"), F.col("ios").cast("bigint"), F.col("android").cast("bigint"),
        pct_half_up("ios", "total").alias("ios_pct"),
        pct_half_up("android", "total").alias("android_pct"))


def milestone_counts(customers: DataFrame, w: Window, mode: str = "distinct_real") -> DataFrame:
    """Registrations, assessments and agreements dated in ``w``, each stage on its own."""
    if mode == "plain_live":
        live = pop.live(customers)
        return live.agg(*[F.count_if(w.contains(f"{s}_date")).cast("bigint").alias(f"{s}s")
                          for s in ("registration", "assessment", "agreement")])
    if mode != "distinct_real":
        raise ValueError(f"unknown mode {mode!r}")
    p = Periods.single(w, w.lo)
    return _one_row(p, milestones_by(customers, p), ["registrations", "assessments", "agreements"])


def same_day_split(customers: DataFrame, w: Window) -> DataFrame:
    p = Periods.single(w, w.lo)
    row = _one_row(p, milestones_by(customers, p), ["registrations", "same_day"])
    return row.withColumn("spillover", F.col("registrations") - F.col("same_day"))


def funnel_ratios(installs: DataFrame, customers: DataFrame, w: Window) -> DataFrame:
    split = same_day_split(customers, w)
    counts = installs.sparkSession.range(1).select(
        real_installs(installs, customers, w).select("installs").scalar().alias("installs"),
        split.select("registrations").scalar().alias("registrations"),
        split.select("same_day").scalar().alias("same_day"),
        split.select("spillover").scalar().alias("spillover"),
        milestone_counts(customers, w).select("assessments").scalar().alias("assessments"))
    return counts.select(
        pct_half_even("registrations", "installs").alias("registration_pct"),
        pct_half_even("same_day", "installs").alias("same_day_pct"),
        pct_half_even("spillover", "registrations").alias("spillover_pct"),
        pct_half_even("assessments", "registrations").alias("assessment_pct"))


def uninstalled_devices(uninstalls: DataFrame, customers: DataFrame, w: Window) -> DataFrame:
    p = Periods.single(w, w.lo)
    return _one_row(p, uninstalls_by(uninstalls, customers, p),
                    ["uninstalls", "plain_customer_rows"])


def active_by_version(customers: DataFrame, uninstalls: DataFrame,
                      versions: tuple[str, ...] = DEFAULT_VERSIONS,
                      floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Distinct active customers per listed version, plus an at-or-above-floor row."""
    spark = customers.sparkSession
    listed = spark.createDataFrame([(v, i) for i, v in enumerate(versions)],
                                   "version string, position int")
    act = (pop.active(customers, uninstalls)
           .filter(F.col("app_version").isNotNull() & F.col("customer_id").isNotNull())
           .select("customer_id", "app_version").distinct())
    per_version = (act.groupBy(F.col("app_version").alias("version"))
                   .agg(F.count(F.lit(1)).alias("customers")))
    rows = (listed.join(per_version, "version", "left")
            .select("version", "position", F.coalesce("customers", F.lit(0)).alias("customers")))
    floor_row = act.filter(F.col("app_version") >= floor).agg(
        F.lit(">=" + floor).alias("version"), F.lit(len(versions)).alias("position"),
        F.count_distinct("customer_id").alias("customers"))
    return (rows.unionByName(floor_row).orderBy("position")
            .select("version", F.col("customers").cast("bigint")))


def fresh_installs(customers: DataFrame, app_events: DataFrame, uninstalls: DataFrame,
                   v: str, w: Window) -> DataFrame:
    fresh = fresh_customers(customers, uninstalls, device_versions(app_events, v), v)
    counts = fresh.agg(
        F.count_distinct("customer_id").cast("bigint").alias("total"),
        F.count_distinct(F.when(w.contains("install_date"), F.col("customer_id")))
        .cast("bigint").alias("added"))
    return counts.withColumn("label", F.format_string("%d (+%d)", "total", "added"))


def version_upgrades(app_events: DataFrame, customers: DataFrame, v: str, w: Window) -> DataFrame:
    ups = upgraded_devices(customers, device_versions(app_events, v))
    counts = ups.agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                     F.count_if(w.contains("upgrade_date")).cast("bigint").alias("added"))
    return counts.withColumn("label", F.format_string("%d(+%d)", "total", "added"))


def version_additions(customers: DataFrame, app_events: DataFrame, uninstalls: DataFrame,
                      v: str, w: Window) -> DataFrame:
    versions = device_versions(app_events, v)
    fresh = fresh_customers(customers, uninstalls, versions, v)
    fresh_added = (fresh.filter(w.contains("install_date"))
                   .agg(F.count_distinct("customer_id")).scalar())
    ups_added = (upgraded_devices(customers, versions).filter(w.contains("upgrade_date"))
                 .agg(F.count(F.lit(1))).scalar())
    return customers.sparkSession.range(1).select(
        (fresh_added + ups_added).cast("bigint").alias("additions"))


def release_split(customers: DataFrame, uninstalls: DataFrame, v: str, release: DateLike,
                  w: Window) -> DataFrame:
    r = to_date(release)
    act = (pop.active(customers, uninstalls).filter(F.col("app_version") == v)
           .select("customer_id", "install_date").filter(F.col("customer_id").isNotNull()))
    return act.agg(
        F.count_distinct(F.when(F.col("install_date") >= F.lit(r), F.col("customer_id")))
        .cast("bigint").alias("since_release"),
        F.count_distinct(F.when(F.col("install_date") < F.lit(r), F.col("customer_id")))
        .cast("bigint").alias("before_release"),
        F.count_distinct(F.when(w.contains("install_date"), F.col("customer_id")))
        .cast("bigint").alias("in_window"))


def month_comparison(installs: DataFrame, customers: DataFrame, uninstalls: DataFrame,
                     as_of: DateLike, months_back: int = 2, v: str = DEFAULT_VERSION,
                     release: DateLike = dt.date(2024, 1, 10)) -> DataFrame:
    """Real installs yesterday beside a whole earlier month, plus the release split.

    Both install figures come from one grouped pass: each install date maps to
    'yesterday', to the earlier month, or to neither.
    """
    end = to_date(as_of)
    yesterday = Window.day(end - dt.timedelta(days=1))
    month = Window.calendar_month(end, months_back)
    split = release_split(customers, uninstalls, v, release, Window.month_to_date(end))
    return installs.sparkSession.range(1).select(
        F.lit(end).alias("as_of"),
        real_installs(installs, customers, yesterday).scalar().alias("yesterday_installs"),
        F.lit(month.lo).alias("month_start"),
        real_installs(installs, customers, month).scalar().alias("month_installs"),
        *[split.select(c).scalar().alias(c) for c in ("since_release", "before_release", "in_window")])


# --------------------------------------------------------------------------
# Jobs: (spark, tables_dir) entry points with the reports' default parameters
# --------------------------------------------------------------------------

def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, tables_dir)


def _window(lo: DateLike, hi: DateLike | None) -> Window:
    return Window.day(lo) if hi is None else Window.of(lo, hi)


def real_installs_job(spark, tables_dir, lo=DEFAULT_DAY, hi=None):
    t = _tables(spark, tables_dir)
    return real_installs(t.installs, t.customers, _window(lo, hi))


def installs_by_platform_job(spark, tables_dir, lo=DEFAULT_DAY, hi=None):
    t = _tables(spark, tables_dir)
    return installs_by_platform(t.installs, t.customers, _window(lo, hi))


def platform_share_job(spark, tables_dir, lo=DEFAULT_DAY, hi=None):
    t = _tables(spark, tables_dir)
    return platform_share(t.installs, _window(lo, hi))


def milestone_counts_job(spark, tables_dir, lo=DEFAULT_DAY, hi=None, mode="distinct_real"):
    t = _tables(spark, tables_dir)
    return milestone_counts(t.customers, _window(lo, hi), mode)


def same_day_split_job(spark, tables_dir, lo=DEFAULT_DAY, hi=None):
    t = _tables(spark, tables_dir)
    return same_day_split(t.customers, _window(lo, hi))


def funnel_ratios_job(spark, tables_dir, lo=DEFAULT_DAY, hi=None):
    t = _tables(spark, tables_dir)
    return funnel_ratios(t.installs, t.customers, _window(lo, hi))


def uninstalled_devices_job(spark, tables_dir, lo=DEFAULT_DAY, hi=None):
    t = _tables(spark, tables_dir)
    return uninstalled_devices(t.uninstalls, t.customers, _window(lo, hi))


def active_by_version_job(spark, tables_dir, versions=DEFAULT_VERSIONS, floor=DEFAULT_FLOOR):
    t = _tables(spark, tables_dir)
    return active_by_version(t.customers, t.uninstalls, tuple(versions), floor)


def fresh_installs_job(spark, tables_dir, v=DEFAULT_VERSION, lo=DEFAULT_DAY, hi=None):
    t = _tables(spark, tables_dir)
    return fresh_installs(t.customers, t.app_events, t.uninstalls, v, _window(lo, hi))


def version_upgrades_job(spark, tables_dir, v=DEFAULT_VERSION, lo=DEFAULT_DAY, hi=None):
    t = _tables(spark, tables_dir)
    return version_upgrades(t.app_events, t.customers, v, _window(lo, hi))


def version_additions_job(spark, tables_dir, v=DEFAULT_VERSION, lo=DEFAULT_DAY, hi=None):
    t = _tables(spark, tables_dir)
    return version_additions(t.customers, t.app_events, t.uninstalls, v, _window(lo, hi))


def release_split_job(spark, tables_dir, v=DEFAULT_VERSION, release=dt.date(2024, 1, 10),
                      lo=DEFAULT_DAY, hi=None):
    t = _tables(spark, tables_dir)
    return release_split(t.customers, t.uninstalls, v, release, _window(lo, hi))


def store_reports(reports: DataFrame, target: str, first: DateLike, last: DateLike) -> DataFrame:
    """Write report rows into a table partitioned by month; return the stored ``[first, last]``.

    Only the months of ``reports`` are rewritten, with their other days as they
    were, so a rerun for a date leaves exactly one row for it.  The rows are as
    many as dates, however large the tables behind them.
    """
    from ..session import new_work_path
    from ..sinks import overwrite, replace_partitions
    spark = reports.sparkSession
    month = F.date_format("report_date", "yyyy-MM")
    fresh = overwrite(reports.withColumn("month", month).coalesce(1), new_work_path(spark, "reports"))
    if path_exists(spark, target):
        months = fresh.select("month").distinct()
        kept = spark.read.schema(fresh.schema).parquet(target).join(F.broadcast(months), "month", "left_semi")
        others = kept.join(F.broadcast(fresh.select("report_date")), "report_date", "left_anti").select(fresh.columns)
        # Stored first, because the months that they are read from are about to be replaced.
        fresh = overwrite(fresh.unionByName(others).coalesce(1), new_work_path(spark, "reports"))
    replace_partitions(fresh.coalesce(1), target, "month")
    lo, hi = to_date(first), to_date(last)
    return (spark.read.schema(fresh.schema).parquet(target)
            .filter((F.col("month") >= f"{lo:%Y-%m}") & (F.col("month") <= f"{hi:%Y-%m}") & F.col("report_date").between(lo, hi))
            .select(*[F.col(c).cast("date" if c == "report_date" else "bigint") for c in REPORT_COLUMNS]))


def adoption_daily_report_job(spark, tables_dir, as_of=DEFAULT_AS_OF, v=DEFAULT_VERSION, target=None):
    """The daily report for ``as_of``, stored as that report date's row of the report table."""
    from ..session import new_work_path
    report = daily_report(_tables(spark, tables_dir), as_of, v, days=1)
    day = to_date(as_of) - dt.timedelta(days=1)
    return store_reports(report, target or new_work_path(spark, "adoption_daily_report"), day, day)


def adoption_three_day_report_job(spark, tables_dir, as_of=DEFAULT_AS_OF, v=DEFAULT_VERSION,
                                  open_end=False, target=None):
    """The Monday report over the three days before ``as_of``, stored like the daily one."""
    from ..session import new_work_path
    report = daily_report(_tables(spark, tables_dir), as_of, v, days=3, open_end=open_end)
    day = to_date(as_of) - dt.timedelta(days=1)
    return store_reports(report, target or new_work_path(spark, "adoption_three_day_report"), day, day)


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the default parameters, used in tests
# --------------------------------------------------------------------------

_ACTIVE_CTE = """active AS (
  SELECT * FROM customers c
  WHERE c.test_tag IS NULL AND c.status = 'Live'
    AND c.device_id NOT IN (SELECT device_id FROM uninstalls WHERE device_id IS NOT NULL))"""

REAL_INSTALLS_SQL = """
SELECT CAST(count(DISTINCT i.device_id) AS BIGINT) AS installs
FROM installs i
WHERE i.install_date >= DATE '2024-06-30' AND i.install_date < DATE '2024-07-01'
  AND i.device_id NOT IN (SELECT device_id FROM customers
                          WHERE test_tag IS NOT NULL AND device_id IS NOT NULL)
"""

INSTALLS_BY_PLATFORM_SQL = """
WITH p(platform) AS (VALUES ('ios'), ('android')),
kept AS (
  SELECT DISTINCT i.platform, i.device_id FROM installs i
  WHERE i.install_date >= DATE '2024-06-30' AND i.install_date < DATE '2024-07-01'
    AND (NOT EXISTS (SELECT 1 FROM customers c WHERE c.device_id = i.device_id)
         OR EXISTS (SELECT 1 FROM customers c WHERE c.device_id = i.device_id AND c.test_tag IS NULL)))
SELECT p.platform, CAST(count(k.device_id) AS BIGINT) AS installs
FROM p LEFT JOIN kept k ON k.platform = p.platform
GROUP BY p.platform
"""

PLATFORM_SHARE_SQL = """
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE platform = 'ios') AS ios,
         count(*) FILTER (WHERE platform = 'android') AS android
  FROM installs WHERE install_date >= DATE '2024-06-30' AND install_date < DATE '2024-07-01')
SELECT CAST(total AS BIGINT) AS total, CAST(ios AS BIGINT) AS ios, CAST(android AS BIGINT) AS android,
       CAST(round(100.0 * ios / NULLIF(total, 0)) AS BIGINT) AS ios_pct,
       CAST(round(100.0 * android / NULLIF(total, 0)) AS BIGINT) AS android_pct
FROM c
"""

MILESTONE_COUNTS_SQL = """
SELECT
  CAST(count(DISTINCT customer_id) FILTER (WHERE registration_date >= DATE '2024-06-30' AND registration_date < DATE '2024-07-01') AS BIGINT) AS registrations,
  CAST(count(DISTINCT customer_id) FILTER (WHERE assessment_date >= DATE '2024-06-30' AND assessment_date < DATE '2024-07-01') AS BIGINT) AS assessments,
  CAST(count(DISTINCT customer_id) FILTER (WHERE agreement_date >= DATE '2024-06-30' AND agreement_date < DATE '2024-07-01') AS BIGINT) AS agreements
FROM customers WHERE test_tag IS NULL
"""

SAME_DAY_SPLIT_SQL = """
WITH r AS (
  SELECT count(DISTINCT customer_id) AS registrations,
         count(DISTINCT customer_id) FILTER (WHERE install_date >= DATE '2024-06-30' AND install_date < DATE '2024-07-01') AS same_day
  FROM customers
  WHERE test_tag IS NULL AND registration_date >= DATE '2024-06-30' AND registration_date < DATE '2024-07-01')
SELECT CAST(registrations AS BIGINT) AS registrations, CAST(same_day AS BIGINT) AS same_day,
       CAST(registrations - same_day AS BIGINT) AS spillover
FROM r
"""

FUNNEL_RATIOS_SQL = """
WITH i AS (
  SELECT count(DISTINCT device_id) AS installs FROM installs
  WHERE install_date >= DATE '2024-06-30' AND install_date < DATE '2024-07-01'
    AND device_id NOT IN (SELECT device_id FROM customers WHERE test_tag IS NOT NULL AND device_id IS NOT NULL)),
r AS (
  SELECT count(DISTINCT customer_id) FILTER (WHERE registration_date >= DATE '2024-06-30' AND registration_date < DATE '2024-07-01') AS registrations,
         count(DISTINCT customer_id) FILTER (WHERE registration_date >= DATE '2024-06-30' AND registration_date < DATE '2024-07-01'
                                               AND install_date >= DATE '2024-06-30' AND install_date < DATE '2024-07-01') AS same_day,
         count(DISTINCT customer_id) FILTER (WHERE assessment_date >= DATE '2024-06-30' AND assessment_date < DATE '2024-07-01') AS assessments
  FROM customers WHERE test_tag IS NULL)
SELECT CAST(round_even(100.0 * registrations / NULLIF(installs, 0), 0) AS BIGINT) AS registration_pct,
       CAST(round_even(100.0 * same_day / NULLIF(installs, 0), 0) AS BIGINT) AS same_day_pct,
       CAST(round_even(100.0 * (registrations - same_day) / NULLIF(registrations, 0), 0) AS BIGINT) AS spillover_pct,
       CAST(round_even(100.0 * assessments / NULLIF(registrations, 0), 0) AS BIGINT) AS assessment_pct
FROM i, r
"""

UNINSTALLED_DEVICES_SQL = """
SELECT
  CAST((SELECT count(DISTINCT u.device_id) FROM uninstalls u
        WHERE u.event_date >= DATE '2024-06-30' AND u.event_date < DATE '2024-07-01' AND u.device_id IS NOT NULL
          AND (NOT EXISTS (SELECT 1 FROM customers c WHERE c.device_id = u.device_id)
               OR EXISTS (SELECT 1 FROM customers c WHERE c.device_id = u.device_id AND c.test_tag IS NULL))) AS BIGINT) AS uninstalls,
  CAST((SELECT count(*) FROM uninstalls
        WHERE event_date >= DATE '2024-06-30' AND event_date < DATE '2024-07-01' AND customer_id IS NOT NULL) AS BIGINT) AS plain_customer_rows
"""

ACTIVE_BY_VERSION_SQL = f"""
WITH {_ACTIVE_CTE},
v(version) AS (VALUES ('2.4.1'), ('2.5.0'), ('2.5.1'), ('2.5.2'))
SELECT v.version, CAST(count(DISTINCT a.customer_id) AS BIGINT) AS customers
FROM v LEFT JOIN active a ON a.app_version = v.version
GROUP BY v.version
UNION ALL
SELECT '>=2.5.0', CAST(count(DISTINCT customer_id) AS BIGINT) FROM active WHERE app_version >= '2.5.0'
"""

FRESH_INSTALLS_SQL = f"""
WITH {_ACTIVE_CTE},
lowest AS (
  SELECT device_id, min(app_version) AS low FROM app_events
  WHERE device_id IS NOT NULL AND app_version IS NOT NULL GROUP BY device_id),
f AS (
  SELECT count(DISTINCT a.customer_id) AS total,
         count(DISTINCT a.customer_id) FILTER (WHERE a.install_date >= DATE '2024-06-30' AND a.install_date < DATE '2024-07-01') AS added
  FROM active a JOIN lowest l ON l.device_id = a.device_id
  WHERE a.app_version = '2.5.2' AND l.low = '2.5.2')
SELECT CAST(total AS BIGINT) AS total, CAST(added AS BIGINT) AS added,
       CAST(total AS VARCHAR) || ' (+' || CAST(added AS VARCHAR) || ')' AS label
FROM f
"""

_UPGRADES_CTE = """dev AS (
  SELECT device_id,
         min(CASE WHEN app_version = '2.5.2' THEN event_time END) AS first_v,
         max(CASE WHEN app_version < '2.5.2' THEN app_version END) AS origin
  FROM app_events WHERE device_id IS NOT NULL AND app_version IS NOT NULL GROUP BY device_id),
up AS (
  SELECT device_id, CAST(timezone('UTC', first_v) AS DATE) AS upgrade_date FROM dev
  WHERE first_v IS NOT NULL AND origin IS NOT NULL
    AND device_id IN (SELECT device_id FROM customers WHERE test_tag IS NULL AND status = 'Live'))"""

VERSION_UPGRADES_SQL = f"""
WITH {_UPGRADES_CTE},
c AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE upgrade_date >= DATE '2024-06-30' AND upgrade_date < DATE '2024-07-01') AS added
      FROM up)
SELECT CAST(total AS BIGINT) AS total, CAST(added AS BIGINT) AS added,
       CAST(total AS VARCHAR) || '(+' || CAST(added AS VARCHAR) || ')' AS label
FROM c
"""

VERSION_ADDITIONS_SQL = f"""
WITH {_ACTIVE_CTE}, {_UPGRADES_CTE},
lowest AS (
  SELECT device_id, min(app_version) AS low FROM app_events
  WHERE device_id IS NOT NULL AND app_version IS NOT NULL GROUP BY device_id)
SELECT CAST(
  (SELECT count(DISTINCT a.customer_id) FROM active a JOIN lowest l ON l.device_id = a.device_id
   WHERE a.app_version = '2.5.2' AND l.low = '2.5.2'
     AND a.install_date >= DATE '2024-06-30' AND a.install_date < DATE '2024-07-01')
  + (SELECT count(*) FROM up WHERE upgrade_date >= DATE '2024-06-30' AND upgrade_date < DATE '2024-07-01')
  AS BIGINT) AS additions
"""

RELEASE_SPLIT_SQL = f"""
WITH {_ACTIVE_CTE}
SELECT
  CAST(count(DISTINCT customer_id) FILTER (WHERE install_date >= DATE '2024-01-10') AS BIGINT) AS since_release,
  CAST(count(DISTINCT customer_id) FILTER (WHERE install_date < DATE '2024-01-10') AS BIGINT) AS before_release,
  CAST(count(DISTINCT customer_id) FILTER (WHERE install_date >= DATE '2024-06-30' AND install_date < DATE '2024-07-01') AS BIGINT) AS in_window
FROM active WHERE app_version = '2.5.2'
"""


def _report_sql(lo: str, hi: str, report_date: str, sd_hi: str | None = None,
                up_hi: str | None = None) -> str:
    """Expected-result SQL of the adoption report for one window (bounds are ISO dates)."""
    def within(col: str, upper: str | None = hi) -> str:
        cond = f"{col} >= DATE '{lo}'"
        return cond if upper is None else f"{cond} AND {col} < DATE '{upper}'"
    return f"""
WITH {_ACTIVE_CTE}, {_UPGRADES_CTE},
lowest AS (
  SELECT device_id, min(app_version) AS low FROM app_events
  WHERE device_id IS NOT NULL AND app_version IS NOT NULL GROUP BY device_id),
fresh AS (
  SELECT DISTINCT a.customer_id, a.install_date FROM active a JOIN lowest l ON l.device_id = a.device_id
  WHERE a.app_version = '2.5.2' AND l.low = '2.5.2'),
ri AS (
  SELECT count(DISTINCT device_id) AS installs FROM installs
  WHERE {within('install_date')}
    AND device_id NOT IN (SELECT device_id FROM customers WHERE test_tag IS NOT NULL AND device_id IS NOT NULL)),
pl AS (
  SELECT count(DISTINCT device_id) FILTER (WHERE platform = 'ios') AS ios_installs,
         count(DISTINCT device_id) FILTER (WHERE platform = 'android') AS android_installs
  FROM installs i WHERE {within('install_date')}
    AND (NOT EXISTS (SELECT 1 FROM customers c WHERE c.device_id = i.device_id)
         OR EXISTS (SELECT 1 FROM customers c WHERE c.device_id = i.device_id AND c.test_tag IS NULL))),
ms AS (
  SELECT count(DISTINCT customer_id) FILTER (WHERE {within('registration_date')}) AS registrations,
         count(DISTINCT customer_id) FILTER (WHERE {within('assessment_date')}) AS assessments,
         count(DISTINCT customer_id) FILTER (WHERE {within('agreement_date')}) AS agreements,
         count(DISTINCT customer_id) FILTER (WHERE {within('registration_date', sd_hi)}
                                               AND {within('install_date', sd_hi)}) AS same_day
  FROM customers WHERE test_tag IS NULL),
un AS (
  SELECT count(DISTINCT u.device_id) AS uninstalls FROM uninstalls u
  WHERE {within('u.event_date')} AND u.device_id IS NOT NULL
    AND (NOT EXISTS (SELECT 1 FROM customers c WHERE c.device_id = u.device_id)
         OR EXISTS (SELECT 1 FROM customers c WHERE c.device_id = u.device_id AND c.test_tag IS NULL))),
vs AS (
  SELECT (SELECT count(DISTINCT customer_id) FROM active WHERE app_version = '2.5.2') AS active_on_version,
         (SELECT count(DISTINCT customer_id) FROM fresh) AS fresh_total,
         (SELECT count(DISTINCT customer_id) FROM fresh WHERE {within('install_date')}) AS fresh_added,
         (SELECT count(*) FROM up) AS upgrades_total,
         (SELECT count(*) FROM up WHERE {within('upgrade_date', up_hi)}) AS upgrades_added)
SELECT DATE '{report_date}' AS report_date,
  CAST(installs AS BIGINT) AS installs, CAST(ios_installs AS BIGINT) AS ios_installs,
  CAST(android_installs AS BIGINT) AS android_installs, CAST(registrations AS BIGINT) AS registrations,
  CAST(assessments AS BIGINT) AS assessments, CAST(agreements AS BIGINT) AS agreements,
  CAST(same_day AS BIGINT) AS same_day, CAST(registrations - same_day AS BIGINT) AS spillover,
  CAST(uninstalls AS BIGINT) AS uninstalls, CAST(active_on_version AS BIGINT) AS active_on_version,
  CAST(fresh_total AS BIGINT) AS fresh_total, CAST(fresh_added AS BIGINT) AS fresh_added,
  CAST(upgrades_total AS BIGINT) AS upgrades_total, CAST(upgrades_added AS BIGINT) AS upgrades_added,
  CAST(fresh_added + upgrades_added AS BIGINT) AS additions,
  CAST(round_even(100.0 * registrations / NULLIF(installs, 0), 0) AS BIGINT) AS registration_pct,
  CAST(round_even(100.0 * same_day / NULLIF(installs, 0), 0) AS BIGINT) AS same_day_pct,
  CAST(round_even(100.0 * (registrations - same_day) / NULLIF(registrations, 0), 0) AS BIGINT) AS spillover_pct,
  CAST(round_even(100.0 * assessments / NULLIF(registrations, 0), 0) AS BIGINT) AS assessment_pct
FROM ri, pl, ms, un, vs
"""


ADOPTION_DAILY_REPORT_SQL = _report_sql("2024-06-30", "2024-07-01", "2024-06-30",
                                        sd_hi="2024-07-01", up_hi="2024-07-01")
ADOPTION_THREE_DAY_REPORT_SQL = _report_sql("2024-06-28", "2024-07-01", "2024-06-30",
                                            sd_hi="2024-07-01", up_hi="2024-07-01")


def backfill_reports(tables: Tables, target: str, first: DateLike = dt.date(2023, 7, 1),
                     last: DateLike = DEFAULT_DAY, v: str = DEFAULT_VERSION) -> DataFrame:
    """Write the daily reports of ``[first, last]`` into the report table.

    Only the days of the range are replaced, so backfilling a sub-range
    leaves every other day as it was.  Returns the stored rows of the range.
    """
    return store_reports(report_history(tables, first, last, v), target, first, last)


def adoption_report_history_job(spark, tables_dir, first=dt.date(2023, 7, 1), last=DEFAULT_DAY,
                                v=DEFAULT_VERSION, target=None):
    from ..session import new_work_path
    t = _tables(spark, tables_dir)
    return backfill_reports(t, target or new_work_path(spark, "adoption_report_history"),
                            first, last, v)


def monthly_install_comparison_job(spark, tables_dir, as_of=DEFAULT_AS_OF, months_back=2,
                                   v=DEFAULT_VERSION, release=dt.date(2024, 1, 10)):
    """The monthly job: install comparison, release split and last month's qualified payments."""
    from .payments import qualified_payments
    t = _tables(spark, tables_dir)
    base = month_comparison(t.installs, t.customers, t.uninstalls, as_of, months_back, v, release)
    paid = qualified_payments(t.transactions, t.customers, t.payments,
                              Window.calendar_month(as_of, 1))
    return base.select("*", paid.select("payments").scalar().alias("qualified_payments"),
                       paid.select("payers").scalar().alias("qualified_payers"))


def _history_sql(first: str, last: str) -> str:
    """Expected-result SQL of the report backfill: one grouped count per measure and day."""
    def per_day(date_col: str) -> str:
        return f"{date_col} BETWEEN DATE '{first}' AND DATE '{last}'"
    return f"""
WITH {_ACTIVE_CTE}, {_UPGRADES_CTE},
cal AS (SELECT CAST(d AS DATE) AS report_date FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)),
lowest AS (
  SELECT device_id, min(app_version) AS low FROM app_events
  WHERE device_id IS NOT NULL AND app_version IS NOT NULL GROUP BY device_id),
fresh AS (
  SELECT DISTINCT a.customer_id, a.install_date FROM active a JOIN lowest l ON l.device_id = a.device_id
  WHERE a.app_version = '2.5.2' AND l.low = '2.5.2'),
ri AS (SELECT install_date AS report_date, count(DISTINCT device_id) AS installs FROM installs
       WHERE {per_day('install_date')}
         AND device_id NOT IN (SELECT device_id FROM customers WHERE test_tag IS NOT NULL AND device_id IS NOT NULL)
       GROUP BY 1),
pl AS (SELECT install_date AS report_date,
              count(DISTINCT device_id) FILTER (WHERE platform = 'ios') AS ios_installs,
              count(DISTINCT device_id) FILTER (WHERE platform = 'android') AS android_installs
       FROM installs i WHERE {per_day('install_date')}
         AND (NOT EXISTS (SELECT 1 FROM customers c WHERE c.device_id = i.device_id)
              OR EXISTS (SELECT 1 FROM customers c WHERE c.device_id = i.device_id AND c.test_tag IS NULL))
       GROUP BY 1),
rc AS (SELECT * FROM customers WHERE test_tag IS NULL),
reg AS (SELECT registration_date AS report_date, count(DISTINCT customer_id) AS registrations,
               count(DISTINCT customer_id) FILTER (WHERE install_date = registration_date) AS same_day
        FROM rc WHERE {per_day('registration_date')} GROUP BY 1),
ass AS (SELECT assessment_date AS report_date, count(DISTINCT customer_id) AS assessments
        FROM rc WHERE {per_day('assessment_date')} GROUP BY 1),
agr AS (SELECT agreement_date AS report_date, count(DISTINCT customer_id) AS agreements
        FROM rc WHERE {per_day('agreement_date')} GROUP BY 1),
un AS (SELECT u.event_date AS report_date, count(DISTINCT u.device_id) AS uninstalls FROM uninstalls u
       WHERE {per_day('u.event_date')} AND u.device_id IS NOT NULL
         AND (NOT EXISTS (SELECT 1 FROM customers c WHERE c.device_id = u.device_id)
              OR EXISTS (SELECT 1 FROM customers c WHERE c.device_id = u.device_id AND c.test_tag IS NULL))
       GROUP BY 1),
fa AS (SELECT install_date AS report_date, count(DISTINCT customer_id) AS fresh_added FROM fresh
       WHERE {per_day('install_date')} GROUP BY 1),
ua AS (SELECT upgrade_date AS report_date, count(*) AS upgrades_added FROM up
       WHERE {per_day('upgrade_date')} GROUP BY 1),
vs AS (SELECT (SELECT count(DISTINCT customer_id) FROM active WHERE app_version = '2.5.2') AS active_on_version,
              (SELECT count(DISTINCT customer_id) FROM fresh) AS fresh_total,
              (SELECT count(*) FROM up) AS upgrades_total),
j AS (
  SELECT cal.report_date, coalesce(installs, 0) AS installs, coalesce(ios_installs, 0) AS ios_installs,
         coalesce(android_installs, 0) AS android_installs, coalesce(registrations, 0) AS registrations,
         coalesce(assessments, 0) AS assessments, coalesce(agreements, 0) AS agreements,
         coalesce(same_day, 0) AS same_day, coalesce(uninstalls, 0) AS uninstalls,
         active_on_version, fresh_total, coalesce(fresh_added, 0) AS fresh_added,
         upgrades_total, coalesce(upgrades_added, 0) AS upgrades_added
  FROM cal LEFT JOIN ri USING (report_date) LEFT JOIN pl USING (report_date) LEFT JOIN reg USING (report_date)
  LEFT JOIN ass USING (report_date) LEFT JOIN agr USING (report_date) LEFT JOIN un USING (report_date)
  LEFT JOIN fa USING (report_date) LEFT JOIN ua USING (report_date), vs)
SELECT report_date, CAST(installs AS BIGINT) AS installs, CAST(ios_installs AS BIGINT) AS ios_installs,
  CAST(android_installs AS BIGINT) AS android_installs, CAST(registrations AS BIGINT) AS registrations,
  CAST(assessments AS BIGINT) AS assessments, CAST(agreements AS BIGINT) AS agreements,
  CAST(same_day AS BIGINT) AS same_day, CAST(registrations - same_day AS BIGINT) AS spillover,
  CAST(uninstalls AS BIGINT) AS uninstalls, CAST(active_on_version AS BIGINT) AS active_on_version,
  CAST(fresh_total AS BIGINT) AS fresh_total, CAST(fresh_added AS BIGINT) AS fresh_added,
  CAST(upgrades_total AS BIGINT) AS upgrades_total, CAST(upgrades_added AS BIGINT) AS upgrades_added,
  CAST(fresh_added + upgrades_added AS BIGINT) AS additions,
  CAST(round_even(100.0 * registrations / NULLIF(installs, 0), 0) AS BIGINT) AS registration_pct,
  CAST(round_even(100.0 * same_day / NULLIF(installs, 0), 0) AS BIGINT) AS same_day_pct,
  CAST(round_even(100.0 * (registrations - same_day) / NULLIF(registrations, 0), 0) AS BIGINT) AS spillover_pct,
  CAST(round_even(100.0 * assessments / NULLIF(registrations, 0), 0) AS BIGINT) AS assessment_pct
FROM j
"""


ADOPTION_REPORT_HISTORY_SQL = _history_sql("2023-07-01", "2024-06-30")


def _monthly_sql() -> str:
    """Expected-result SQL of the monthly comparison for as_of 2024-07-01, two months back."""
    from .payments import QUALIFIED_PAYMENTS_SQL
    return f"""
WITH {_ACTIVE_CTE},
real_devices AS (SELECT device_id, install_date FROM installs
                 WHERE device_id NOT IN (SELECT device_id FROM customers
                                         WHERE test_tag IS NOT NULL AND device_id IS NOT NULL)),
q AS ({QUALIFIED_PAYMENTS_SQL})
SELECT DATE '2024-07-01' AS as_of,
  CAST((SELECT count(DISTINCT device_id) FROM real_devices WHERE install_date = DATE '2024-06-30') AS BIGINT)
    AS yesterday_installs,
  DATE '2024-05-01' AS month_start,
  CAST((SELECT count(DISTINCT device_id) FROM real_devices
        WHERE install_date >= DATE '2024-05-01' AND install_date < DATE '2024-06-01') AS BIGINT) AS month_installs,
  CAST((SELECT count(DISTINCT customer_id) FROM active WHERE app_version = '2.5.2'
        AND install_date >= DATE '2024-01-10') AS BIGINT) AS since_release,
  CAST((SELECT count(DISTINCT customer_id) FROM active WHERE app_version = '2.5.2'
        AND install_date < DATE '2024-01-10') AS BIGINT) AS before_release,
  CAST((SELECT count(DISTINCT customer_id) FROM active WHERE app_version = '2.5.2'
        AND install_date >= DATE '2024-07-01' AND install_date < DATE '2024-07-01') AS BIGINT) AS in_window,
  (SELECT payments FROM q) AS qualified_payments,
  (SELECT payers FROM q) AS qualified_payers
"""


MONTHLY_INSTALL_COMPARISON_SQL = _monthly_sql()
