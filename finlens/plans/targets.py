"""Plans sent and monthly target pacing for advisory meetings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import DateLike, Window, month_end, to_date
from ..operators import populations as pop
from ..session import ensure_utc
from ..sources.tables import Tables

DEFAULT_AS_OF = dt.date(2024, 7, 1)
# Monthly meeting goals.
DEFAULT_GOALS = {"discovery": 1048, "consultation": 801}
# Statuses that count a consultation as done.
CONSULTATION_DONE = ("Completed", "completed", "Not Interested", "Future Prospect")


def plans_sent(customers: DataFrame, as_of: DateLike) -> DataFrame:
    """Distinct real customers sent a plan yesterday and month to date (today excluded)."""
    end = to_date(as_of)
    y = Window.day(end - dt.timedelta(days=1))
    mtd = Window.month_to_date(end)
    real = pop.real(customers)
    return real.agg(
        F.count_distinct(F.when(y.contains("plan_sent_date"), F.col("customer_id")))
        .cast("bigint").alias("yesterday"),
        F.count_distinct(F.when(mtd.contains("plan_sent_date"), F.col("customer_id")))
        .cast("bigint").alias("month_to_date"))


def days_left(as_of: DateLike, holidays=()) -> int:
    """Days from ``as_of`` to the month's last day inclusive, minus listed holidays."""
    start = to_date(as_of)
    end = month_end(start)
    skip = {to_date(h) for h in holidays}
    return sum(1 for i in range((end - start).days + 1)
               if start + dt.timedelta(days=i) not in skip)


def target_pacing(customers: DataFrame, as_of: DateLike, goals=None, holidays=()) -> DataFrame:
    """Per goal: done since the month's first day, remaining, days left and daily rate."""
    goals = goals or DEFAULT_GOALS
    start = to_date(as_of).replace(day=1)
    live = pop.live(customers)
    done = live.agg(
        F.count_distinct(F.when((F.col("discovery_date") >= F.lit(start))
                                & (F.col("discovery_status") == "Completed"),
                                F.col("customer_id"))).alias("discovery"),
        F.count_distinct(F.when((F.col("consultation_date") >= F.lit(start))
                                & F.col("consultation_status").isin(list(CONSULTATION_DONE)),
                                F.col("customer_id"))).alias("consultation"))
    left = days_left(as_of, holidays)
    spark = customers.sparkSession
    goal_rows = spark.createDataFrame([(g, int(v), i) for i, (g, v) in enumerate(goals.items())],
                                      "goal string, target bigint, _pos int")
    stacked = done.select(F.explode(F.array(*[
        F.struct(F.lit(g).alias("goal"), F.col(g).alias("done")) for g in ("discovery", "consultation")
    ])).alias("d")).select("d.goal", "d.done")
    out = goal_rows.join(F.broadcast(stacked), "goal", "left")
    return (out.select(
        "goal", "target", F.coalesce("done", F.lit(0)).cast("bigint").alias("done"), "_pos")
        .withColumn("remaining", (F.col("target") - F.col("done")).cast("bigint"))
        .withColumn("days_left", F.lit(left).cast("bigint"))
        .withColumn("per_day", F.when(F.col("days_left") != 0,
                                      F.ceil(F.col("remaining") / F.col("days_left"))).cast("bigint"))
        .orderBy("_pos").drop("_pos"))


def plans_sent_job(spark, tables_dir, as_of=DEFAULT_AS_OF):
    ensure_utc(spark)
    return plans_sent(Tables(spark, tables_dir).customers, as_of)


def target_pacing_job(spark, tables_dir, as_of=DEFAULT_AS_OF, goals=None, holidays=()):
    ensure_utc(spark)
    return target_pacing(Tables(spark, tables_dir).customers, as_of, goals, holidays)


PLANS_SENT_SQL = """
SELECT CAST(count(DISTINCT customer_id) FILTER (WHERE plan_sent_date = DATE '2024-06-30') AS BIGINT) AS yesterday,
       CAST(count(DISTINCT customer_id) FILTER (WHERE plan_sent_date >= DATE '2024-07-01'
                                                  AND plan_sent_date < DATE '2024-07-01') AS BIGINT) AS month_to_date
FROM customers WHERE test_tag IS NULL
"""

TARGET_PACING_SQL = """
WITH lc AS (SELECT * FROM customers WHERE test_tag IS NULL AND status = 'Live'),
d AS (
  SELECT 'discovery' AS goal, CAST(1048 AS BIGINT) AS target,
         (SELECT count(DISTINCT customer_id) FROM lc WHERE discovery_date >= DATE '2024-07-01'
            AND discovery_status = 'Completed') AS done
  UNION ALL
  SELECT 'consultation', CAST(801 AS BIGINT),
         (SELECT count(DISTINCT customer_id) FROM lc WHERE consultation_date >= DATE '2024-07-01'
            AND consultation_status IN ('Completed', 'completed', 'Not Interested', 'Future Prospect'))),
dl AS (SELECT count(*) AS days_left FROM generate_series(DATE '2024-07-01', DATE '2024-07-31', INTERVAL 1 DAY))
SELECT goal, target, CAST(done AS BIGINT) AS done, CAST(target - done AS BIGINT) AS remaining,
       CAST(days_left AS BIGINT) AS days_left,
       CAST(CASE WHEN days_left <> 0 THEN ceil((target - done) / days_left) END AS BIGINT) AS per_day
FROM d, dl
"""
