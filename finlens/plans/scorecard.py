"""KPI scorecard: ordered sections of named metrics as one long text table.

The figures equal those of the single reports.  They are computed together, in
one pass over the customers and one over the installs, and then unpivoted into
``(section, position, metric, value)`` rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import Window
from ..functions.rounding import pct_half_up
from ..operators.joins import left_join_nonnull
from ..session import ensure_utc
from ..sources.tables import Tables
from . import adoption, meetings, payments

DEFAULT_WINDOW = Window.of(dt.date(2024, 6, 1), dt.date(2024, 7, 1))


def _number(c: Column) -> Column:
    """Integers without decimals, other numbers in plain notation; no data as '0'."""
    d = c.cast("double")
    plain = F.regexp_replace(d.cast("decimal(38,6)").cast("string"), r"\.?0+$", "")
    text = F.when(d == F.floor(d), F.floor(d).cast("bigint").cast("string")).otherwise(plain)
    return F.coalesce(text, F.lit("0"))


def _percent(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("0")).otherwise(F.concat(_number(c), F.lit("%")))


def customer_figures(customers: DataFrame, credits: DataFrame, masters: DataFrame, w: Window) -> DataFrame:
    """All figures about customers, in one row.

    One pass gives every customer a flag or a number for each figure; the second
    step only adds them up.  ``credits`` and ``masters`` hold a row per customer.
    """
    live = F.col("test_tag").isNull() & (F.col("status") == "Live")
    reviewed = w.contains("latest_quarterly_date")
    once = meetings.meeting_flags(w) | {
        "customers": reviewed, "completed_customers": reviewed & (F.col("latest_quarterly_status") == "Completed")}
    rows = (meetings.speed_flags(w) | meetings.outcome_flags(w)
            | {f"{stage}_rows": w.contains(f"{stage}_date") for stage in ("registration", "assessment", "agreement")})
    amounts = {"vua": F.when(F.col("plan_ready_date").isNotNull(), F.col("vua")), "income": F.col("income"), "age": F.col("age")}
    # The status in an array, so that collect_set keeps NULL, which is a group of its own.
    status = F.when(live & reviewed, F.array("latest_quarterly_status"))
    flagged = customers.groupBy("customer_id").agg(
        F.count_if(F.col("test_tag").isNull()).alias("real"), F.collect_set(status).alias("statuses"),
        *[F.max(F.coalesce(live & flag, F.lit(False))).alias(name) for name, flag in once.items()],
        *[F.count_if(live & flag).alias(name) for name, flag in rows.items()],
        *[f(F.when(live, amount)).alias(f"{name}_{kind}") for name, amount in amounts.items()
          for kind, f in (("sum", F.sum), ("count", F.count))])
    paid = flagged.join(credits, "customer_id", "left").join(masters, "customer_id", "left")
    qualified = F.col("real") * F.col("credits") * F.col("masters")
    sums = paid.agg(
        F.array_distinct(F.flatten(F.collect_set("statuses"))).alias("statuses"),
        F.coalesce(F.sum(qualified), F.lit(0)).alias("qualified_payments"), F.count_if(qualified > 0).alias("qualified_payers"),
        *[F.count_if(F.col(name) & F.col("customer_id").isNotNull()).alias(name) for name in once],
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in rows],
        *[F.sum(f"{name}_{kind}").alias(f"{name}_{kind}") for name in amounts for kind in ("sum", "count")])
    return sums.select(
        "*", *meetings.speed_percents(), *meetings.outcome_percents(), F.size("statuses").alias("status_groups"),
        F.when(F.array_contains("statuses", F.array(F.lit("Completed"))), 1).otherwise(0).alias("completed_groups"),
        F.round("vua_sum", 0).alias("vua_total"),
        *[F.round(F.try_divide(f"{name}_sum", f"{name}_count"), 2).alias(f"{name}_mean") for name in amounts])


def install_figures(installs: DataFrame, customers: DataFrame, w: Window) -> DataFrame:
    """Real installs and the platforms' share of all install rows, in one row from one pass over installs."""
    platforms = ("ios", "android")
    per_device = (installs.filter(w.contains("install_date")).groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col("platform") == p).alias(p) for p in platforms]))
    owned = left_join_nonnull(per_device, adoption.device_owners(customers).select("device_id", "has_tagged"), "device_id")
    real = F.col("device_id").isNotNull() & ~F.coalesce("has_tagged", F.lit(False))
    return (owned.agg(F.count_if(real).alias("installs"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", *platforms)])
            .select("installs", "rows", *[pct_half_up(p, "rows").alias(f"{p}_pct") for p in platforms]))


def scorecard(tables: Tables, w: Window = DEFAULT_WINDOW) -> DataFrame:
    """One row per metric: section, position in it, metric and value as text."""
    t = tables
    credits = payments.credits_by_customer(t.transactions, w)
    share = F.when(F.col("rows") == 0, F.lit("0")).otherwise(F.concat(
        F.lit("ios "), _percent(F.col("ios_pct")), F.lit(", android "), _percent(F.col("android_pct"))))

    def numbers(*names: str) -> dict[str, Column]:
        return {name: _number(F.col(name)) for name in names}

    def percents(*names: str) -> dict[str, Column]:
        return {name: _percent(F.col(name)) for name in names}

    # Each source gives one row, whose figures become rows of the card.
    installs = {"Acquisition": numbers("installs") | {"platform_share": share}}
    customers = {
        "Funnel": {f"{stage}s": _number(F.col(f"{stage}_rows")) for stage in ("registration", "assessment", "agreement")},
        "Meetings": numbers(*meetings.meeting_flags(w)),
        "Speed": percents("same_day_pct", "spillover_pct"),
        "Outcomes": percents("no_show_pct", "cancelled_pct"),
        "Quarterly": numbers("status_groups", "completed_groups", "customers", "completed_customers"),
        "Portfolio": numbers("vua_total", "vua_mean", "income_mean", "age_mean"),
        "Payments": numbers("qualified_payments", "qualified_payers")}
    order = {section: i for i, section in enumerate(installs | customers)}

    def rows(figures: DataFrame, sections: dict[str, dict[str, Column]], after: dict[str, int] = {}) -> DataFrame:
        return figures.select(F.inline(F.array(*[
            F.struct(F.lit(order[section]).alias("order"), F.lit(section).alias("section"), F.lit(i).alias("position"),
                     F.lit(metric).alias("metric"), value.alias("value"))
            for section, metrics in sections.items() for i, (metric, value) in enumerate(metrics.items(), after.get(section, 0) + 1)])))

    figures = customer_figures(t.customers, credits, payments.masters_by_customer(t.payments), w)
    return (rows(install_figures(t.installs, t.customers, w), installs)
            .unionByName(rows(figures, customers, after={"Payments": 1}))
            .unionByName(rows(credits.agg(F.sum("credits").alias("credits")), {"Payments": numbers("credits")}))
            .orderBy("order", "position").drop("order"))


def kpi_scorecard_job(spark, tables_dir, lo=DEFAULT_WINDOW.lo, hi=DEFAULT_WINDOW.hi):
    ensure_utc(spark)
    return scorecard(Tables(spark, tables_dir), Window.of(lo, hi))
