"""Advisory meeting KPIs and portfolio statistics of live customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import Window
from ..functions.rounding import pct_half_up
from ..operators import populations as pop
from ..session import ensure_utc
from ..sources.tables import Tables

DEFAULT_WINDOW = Window.of(dt.date(2024, 6, 1), dt.date(2024, 7, 1))
# Discovery statuses that mean the customer did not show up.
NO_SHOW = ("Not Attended", "Not attended", "No Show")


def meeting_flags(w: Window) -> dict[str, Column]:
    """What makes a live customer count for each meeting figure."""
    return {
        "discovery_booked": w.contains("discovery_booking_date"),
        "discovery_scheduled": w.contains("discovery_date"),
        "discovery_completed": w.contains("discovery_date") & (F.col("discovery_status") == "Completed"),
        "consultation_scheduled": w.contains("consultation_date"),
        "consultation_completed": w.contains("consultation_date") & (F.col("consultation_status") == "Completed"),
        "quarterly_scheduled": w.contains("quarterly_date"),
        "quarterly_completed": w.contains("quarterly_date") & (F.col("quarterly_status") == "Completed"),
    }


def speed_flags(w: Window) -> dict[str, Column]:
    """Registrations in the window, and those booked on the same day or later."""
    registered = w.contains("registration_date")
    return {"registrations": registered,
            "same_day": registered & (F.col("discovery_booking_date") == F.col("registration_date")),
            "spillover": registered & (F.col("discovery_booking_date") > F.col("registration_date"))}


def outcome_flags(w: Window) -> dict[str, Column]:
    """Discovery appointments in the window, and those missed or cancelled."""
    due = w.contains("discovery_date")
    return {"appointments": due, "no_show": due & F.col("discovery_status").isin(list(NO_SHOW)),
            "cancelled": due & (F.col("meeting_remark") == "Cancelled")}


def speed_percents() -> list[Column]:
    return [pct_half_up("same_day", "registrations").alias("same_day_pct"),
            pct_half_up("spillover", "registrations").alias("spillover_pct")]


def outcome_percents() -> list[Column]:
    return [pct_half_up("no_show", "appointments", 2).alias("no_show_pct"),
            pct_half_up("cancelled", "appointments", 2).alias("cancelled_pct")]


def meeting_counts(customers: DataFrame, w: Window = DEFAULT_WINDOW) -> DataFrame:
    return pop.live(customers).agg(*[F.count_distinct(F.when(flag, F.col("customer_id"))).cast("bigint").alias(name)
                                     for name, flag in meeting_flags(w).items()])


def booking_speed(customers: DataFrame, w: Window = DEFAULT_WINDOW) -> DataFrame:
    counts = pop.live(customers).agg(*[F.count_if(flag).alias(name) for name, flag in speed_flags(w).items()])
    return counts.select(F.col("registrations").cast("bigint"), *speed_percents())


def meeting_outcomes(customers: DataFrame, w: Window = DEFAULT_WINDOW) -> DataFrame:
    counts = pop.live(customers).agg(*[F.count_if(flag).alias(name) for name, flag in outcome_flags(w).items()])
    return counts.select(F.col("appointments").cast("bigint"), *outcome_percents())


def quarterly_status_groups(customers: DataFrame, w: Window = DEFAULT_WINDOW) -> DataFrame:
    """Counts status groups (the original figure) beside customer counts."""
    rows = pop.live(customers).filter(w.contains("latest_quarterly_date"))
    per_status = rows.groupBy("latest_quarterly_status").agg(
        F.count_distinct("customer_id").alias("n"))
    groups = per_status.agg(
        F.count(F.lit(1)).cast("bigint").alias("status_groups"),
        F.count_if(F.col("latest_quarterly_status") == "Completed").cast("bigint").alias("completed_groups"))
    return groups.select(
        "status_groups", "completed_groups",
        rows.agg(F.count_distinct("customer_id")).scalar().cast("bigint").alias("customers"),
        rows.filter(F.col("latest_quarterly_status") == "Completed")
        .agg(F.count_distinct("customer_id")).scalar().cast("bigint").alias("completed_customers"))


def portfolio_stats(customers: DataFrame) -> DataFrame:
    live = pop.live(customers)
    ready = F.col("plan_ready_date").isNotNull()
    return live.agg(
        F.round(F.sum(F.when(ready, F.col("vua"))), 0).cast("double").alias("vua_total"),
        F.round(F.avg(F.when(ready, F.col("vua"))), 2).cast("double").alias("vua_mean"),
        F.round(F.avg("income"), 2).cast("double").alias("income_mean"),
        F.round(F.avg("age"), 2).cast("double").alias("age_mean"))


def _c(spark, tables_dir):
    ensure_utc(spark)
    return Tables(spark, tables_dir).customers


def meeting_counts_job(spark, tables_dir):
    return meeting_counts(_c(spark, tables_dir))


def booking_speed_job(spark, tables_dir):
    return booking_speed(_c(spark, tables_dir))


def meeting_outcomes_job(spark, tables_dir):
    return meeting_outcomes(_c(spark, tables_dir))


def quarterly_status_groups_job(spark, tables_dir):
    return quarterly_status_groups(_c(spark, tables_dir))


def portfolio_stats_job(spark, tables_dir):
    return portfolio_stats(_c(spark, tables_dir))


_LIVE = "lc AS (SELECT * FROM customers WHERE test_tag IS NULL AND status = 'Live')"
_W = "{c} >= DATE '2024-06-01' AND {c} < DATE '2024-07-01'"

MEETING_COUNTS_SQL = f"""
WITH {_LIVE}
SELECT
 CAST(count(DISTINCT customer_id) FILTER (WHERE {_W.format(c='discovery_booking_date')}) AS BIGINT) AS discovery_booked,
 CAST(count(DISTINCT customer_id) FILTER (WHERE {_W.format(c='discovery_date')}) AS BIGINT) AS discovery_scheduled,
 CAST(count(DISTINCT customer_id) FILTER (WHERE {_W.format(c='discovery_date')} AND discovery_status = 'Completed') AS BIGINT) AS discovery_completed,
 CAST(count(DISTINCT customer_id) FILTER (WHERE {_W.format(c='consultation_date')}) AS BIGINT) AS consultation_scheduled,
 CAST(count(DISTINCT customer_id) FILTER (WHERE {_W.format(c='consultation_date')} AND consultation_status = 'Completed') AS BIGINT) AS consultation_completed,
 CAST(count(DISTINCT customer_id) FILTER (WHERE {_W.format(c='quarterly_date')}) AS BIGINT) AS quarterly_scheduled,
 CAST(count(DISTINCT customer_id) FILTER (WHERE {_W.format(c='quarterly_date')} AND quarterly_status = 'Completed') AS BIGINT) AS quarterly_completed
FROM lc
"""

BOOKING_SPEED_SQL = f"""
WITH {_LIVE},
r AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE discovery_booking_date = registration_date) AS sd,
             count(*) FILTER (WHERE discovery_booking_date > registration_date) AS so
      FROM lc WHERE {_W.format(c='registration_date')})
SELECT CAST(n AS BIGINT) AS registrations,
       CAST(round(100.0 * sd / NULLIF(n, 0)) AS BIGINT) AS same_day_pct,
       CAST(round(100.0 * so / NULLIF(n, 0)) AS BIGINT) AS spillover_pct
FROM r
"""

MEETING_OUTCOMES_SQL = f"""
WITH {_LIVE},
a AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE discovery_status IN ('Not Attended', 'Not attended', 'No Show')) AS ns,
             count(*) FILTER (WHERE meeting_remark = 'Cancelled') AS cx
      FROM lc WHERE {_W.format(c='discovery_date')})
SELECT CAST(n AS BIGINT) AS appointments,
       CAST(round(100.0 * ns / NULLIF(n, 0), 2) AS DOUBLE) AS no_show_pct,
       CAST(round(100.0 * cx / NULLIF(n, 0), 2) AS DOUBLE) AS cancelled_pct
FROM a
"""

QUARTERLY_STATUS_GROUPS_SQL = f"""
WITH {_LIVE},
q AS (SELECT * FROM lc WHERE {_W.format(c='latest_quarterly_date')})
SELECT CAST((SELECT count(*) FROM (SELECT DISTINCT latest_quarterly_status FROM q)) AS BIGINT) AS status_groups,
       CAST((SELECT count(*) FROM (SELECT DISTINCT latest_quarterly_status FROM q
                                   WHERE latest_quarterly_status = 'Completed')) AS BIGINT) AS completed_groups,
       CAST((SELECT count(DISTINCT customer_id) FROM q) AS BIGINT) AS customers,
       CAST((SELECT count(DISTINCT customer_id) FROM q WHERE latest_quarterly_status = 'Completed') AS BIGINT)
         AS completed_customers
"""

PORTFOLIO_STATS_SQL = f"""
WITH {_LIVE}
SELECT CAST(round(sum(vua) FILTER (WHERE plan_ready_date IS NOT NULL), 0) AS DOUBLE) AS vua_total,
       CAST(round(avg(vua) FILTER (WHERE plan_ready_date IS NOT NULL), 2) AS DOUBLE) AS vua_mean,
       CAST(round(avg(income), 2) AS DOUBLE) AS income_mean,
       CAST(round(avg(age), 2) AS DOUBLE) AS age_mean
FROM lc
"""
