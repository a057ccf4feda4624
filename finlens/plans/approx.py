"""Approximate statistics over app events: distinct devices, delay quantiles, heavy hitters.

Sketches (HyperLogLog and the Greenwald-Khanna quantile summary behind
``percentile_approx``) are merged across partitions, so no group's rows are
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import utc_date
from ..operators.aggregates import distinct_estimate
from ..session import ensure_utc
from ..sources.tables import Tables

# Quantile sketch accuracy: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10000


def daily_active_devices(app_events: DataFrame) -> DataFrame:
    days = app_events.select(utc_date("event_time").alias("day"), "device_id")
    return (distinct_estimate(days, ["day"], "device_id")
            .withColumnRenamed("estimate", "devices_estimate"))


def event_delay_quantiles(app_events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 95th and 99th percentile of arrival delay (seconds) per event name."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    per = app_events.groupBy("event_name").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q"))
    return per.select("event_name", "rows", *[F.col("q")[i].cast("double").alias(n)
                                              for i, n in enumerate(("p50", "p95", "p99"))])


def top_event_devices(app_events: DataFrame, k: int = 20, min_share: float = 0.005) -> DataFrame:
    """Devices with the most events (up to ``k``), each holding at least ``min_share`` of rows.

    Per-device counts come from a grouped count that combines on the map
    side, so they are exact and cheap; the top-k keeps one small heap per
    partition.  The report's limit is its purpose.
    """
    rows = app_events.filter(F.col("device_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("events_estimate"))
    return (counts.filter(F.col("events_estimate") >= total * F.lit(min_share))
            .orderBy(F.col("events_estimate").desc(), F.col("device_id"))
            .limit(k)
            .select("device_id", F.col("events_estimate").cast("bigint")))


def _events(spark, tables_dir) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, tables_dir).app_events


def approx_daily_active_devices_job(spark, tables_dir):
    return daily_active_devices(_events(spark, tables_dir))


def approx_event_delay_quantiles_job(spark, tables_dir):
    return event_delay_quantiles(_events(spark, tables_dir))


def approx_top_event_devices_job(spark, tables_dir):
    return top_event_devices(_events(spark, tables_dir))
