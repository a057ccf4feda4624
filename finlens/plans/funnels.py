"""Ordered funnels: how many devices take given steps one after the other within a time limit."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ..operators import populations as pop
from ..session import ensure_utc
from ..sources.tables import Tables

PAYMENT_STEPS = ("plan_view", "payment_start", "payment_success")
WITHIN = dt.timedelta(days=7)


def steps_reached(events: DataFrame, by: str, steps: Sequence[str], within: dt.timedelta) -> DataFrame:
    """device_id, ``by`` and reached: the most steps that any try of the device got through.

    A try begins at an event of the first step and belongs to that event's value
    of ``by``.  Each step has to be later than the one before, and all of them at
    most ``within`` after the first.

    Time is cut into stretches as long as the limit.  A try needs only the events
    of its own stretch and the next, so a device with very many events is split
    over tasks, and later steps are sent twice at most.
    """
    length = within // dt.timedelta(microseconds=1)
    at = F.unix_micros("event_time")
    rows = events.filter(F.col("event_name").isin(*steps)).select("device_id", F.col(by).alias("_by"), "event_name", at.alias("_t")).distinct()
    home = F.floor(F.col("_t") / F.lit(length))
    stretches = F.when(F.col("event_name").isin(*steps[1:]), F.array(home, home - 1)).otherwise(F.array(home))
    rows = rows.withColumn("_home", home).withColumn("_stretch", F.explode(stretches))
    # Latest events come first, so "all later events" is a frame that only grows.
    later = W.partitionBy("device_id", "_stretch").orderBy(-F.col("_t")).rangeBetween(W.unboundedPreceding, -1)
    # _end<k>: when step k is reached at the earliest by a row that takes the step worked on.
    for at_step in range(len(steps) - 1, 0, -1):
        taken = F.col("event_name") == steps[at_step]
        ends = {f"_end{at_step}": F.col("_t")} | {f"_end{k}": F.col(f"_end{k}") for k in range(at_step + 1, len(steps))}
        rows = rows.withColumns({name: F.min(F.when(taken, end)).over(later) for name, end in ends.items()})
    reached = F.lit(1)
    for k in range(1, len(steps)):
        reached = reached + F.coalesce((F.col(f"_end{k}") - F.col("_t") <= length).cast("int"), F.lit(0))
    return (rows.filter((F.col("event_name") == steps[0]) & (F.col("_home") == F.col("_stretch")))
            .groupBy("device_id", F.col("_by").alias(by)).agg(F.max(reached).alias("reached")))


def funnel(events: DataFrame, by: str, steps: Sequence[str] = PAYMENT_STEPS, within: dt.timedelta = WITHIN) -> DataFrame:
    """``by``, position, event_name and devices: distinct devices that get as far as each step, 0 if none."""
    counts = steps_reached(events, by, steps, within).groupBy(by).agg(
        *(F.count_if(F.col("reached") > k).alias(f"_n{k}") for k in range(len(steps))))
    rows = F.array(*(F.struct(F.lit(k + 1).alias("position"), F.lit(name).alias("event_name"), F.col(f"_n{k}").alias("devices"))
                     for k, name in enumerate(steps)))
    return counts.select(by, F.inline(rows))


def payment_funnel_by_version(app_events: DataFrame, customers: DataFrame, steps: Sequence[str] = PAYMENT_STEPS,
                              within: dt.timedelta = WITHIN) -> DataFrame:
    """The payment funnel for each app version on which devices began it, without the devices of testers."""
    events = (app_events.filter(F.col("device_id").isNotNull() & F.col("event_name").isin(*steps))
              .join(pop.tagged_devices(customers), "device_id", "left_anti"))
    return funnel(events, "app_version", steps, within)


def payment_funnel_by_version_job(spark, tables_dir):
    ensure_utc(spark)
    t = Tables(spark, tables_dir)
    return payment_funnel_by_version(t.app_events, t.customers)


PAYMENT_FUNNEL_BY_VERSION_SQL = """
WITH e AS (SELECT DISTINCT device_id, app_version, event_name, event_time FROM app_events WHERE device_id IS NOT NULL
             AND device_id NOT IN (SELECT device_id FROM customers WHERE test_tag IS NOT NULL AND device_id IS NOT NULL)),
a AS (FROM e WHERE event_name = 'plan_view'),
b AS (SELECT DISTINCT a.device_id, a.app_version, a.event_time AS began, e.event_time AS t FROM a JOIN e ON e.device_id = a.device_id
        AND e.event_name = 'payment_start' AND e.event_time > a.event_time AND e.event_time <= a.event_time + INTERVAL 7 DAY),
c AS (SELECT b.device_id, b.app_version FROM b JOIN e ON e.device_id = b.device_id
        AND e.event_name = 'payment_success' AND e.event_time > b.t AND e.event_time <= b.began + INTERVAL 7 DAY),
n AS (SELECT 1 AS position, device_id, app_version FROM a UNION ALL SELECT 2, device_id, app_version FROM b
      UNION ALL SELECT 3, device_id, app_version FROM c)
SELECT v.app_version, s.position, s.event_name, count(DISTINCT n.device_id) AS devices
FROM (SELECT DISTINCT app_version FROM a) v
CROSS JOIN (VALUES (1, 'plan_view'), (2, 'payment_start'), (3, 'payment_success')) s(position, event_name)
LEFT JOIN n ON n.position = s.position AND n.app_version IS NOT DISTINCT FROM v.app_version
GROUP BY ALL
"""
