"""Days on which a media source's installs, registrations or uninstalls leave their recent level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ..operators import populations as pop
from ..session import ensure_utc, shared_dir
from ..sources.tables import Tables

DAYS = 28
LIMIT = 3.0


def daily_values(installs: DataFrame, customers: DataFrame, uninstalls: DataFrame) -> DataFrame:
    """metric, media_source, day and value: distinct devices or customers, without those of testers.

    A device is left out if any of its customers is a tester.  Repeats are removed
    before the count, so a source with most of the rows is spread over all tasks.
    """
    def things(table: DataFrame, metric: str, day: str, thing: str) -> DataFrame:
        return table.select(F.lit(metric).alias("metric"), "media_source", F.col(day).alias("day"), F.col(thing).alias("thing"))

    devices = things(installs, "installs", "install_date", "device_id").unionByName(things(uninstalls, "uninstalls", "event_date", "device_id"))
    testers = pop.tagged_devices(customers).withColumnRenamed("device_id", "thing")
    found = (devices.filter(F.col("thing").isNotNull()).join(testers, "thing", "left_anti")
             .unionByName(things(pop.real(customers), "registrations", "registration_date", "customer_id")))
    return (found.filter(F.col("day").isNotNull() & F.col("thing").isNotNull()).distinct()
            .groupBy("metric", "media_source", "day").agg(F.count(F.lit(1)).alias("value")))


def every_day(values: DataFrame) -> DataFrame:
    """``values`` with a row of 0 for each day without one, from the metric's first day in any source to its last."""
    spans = values.groupBy("metric").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = (values.select("metric", "media_source").distinct().join(spans, "metric")
            .select("metric", "media_source", F.explode(F.sequence("first", "last")).alias("day")))
    zeros = grid.withColumn("value", F.lit(0).cast("bigint"))
    return values.unionByName(zeros).groupBy("metric", "media_source", "day").agg(F.sum("value").alias("value"))


def metric_alerts(values: DataFrame, days: int = DAYS, limit: float = LIMIT) -> DataFrame:
    """``values`` with the mean and deviation of the ``days`` days before each, and whether it lies beyond ``limit`` deviations.

    Needs a row for every day.  While fewer days have gone before, there is no
    expectation and no alert.
    """
    before = W.partitionBy("metric", "media_source").orderBy("day").rowsBetween(-days, -1)
    full = F.count(F.lit(1)).over(before) == days
    judged = values.select("*", F.when(full, F.avg("value").over(before)).alias("expected"),
                           F.when(full, F.stddev_samp("value").over(before)).alias("spread"))
    beyond = F.abs(F.col("value") - F.col("expected")) > limit * F.col("spread")
    return judged.withColumn("alert", F.coalesce(beyond, F.lit(False)))


def daily_metric_alerts(installs: DataFrame, customers: DataFrame, uninstalls: DataFrame,
                        days: int = DAYS, limit: float = LIMIT) -> DataFrame:
    """Alerts for all three metrics; the tables are read once, and what follows works on their daily counts."""
    shared_dir(installs.sparkSession)
    values = daily_values(installs, customers, uninstalls).checkpoint()
    return metric_alerts(every_day(values), days, limit)


def daily_metric_alerts_job(spark, tables_dir):
    ensure_utc(spark)
    t = Tables(spark, tables_dir)
    return daily_metric_alerts(t.installs, t.customers, t.uninstalls)


DAILY_METRIC_ALERTS_SQL = """
WITH testers AS (SELECT device_id FROM customers WHERE test_tag IS NOT NULL AND device_id IS NOT NULL),
v AS (SELECT 'installs' AS metric, media_source, install_date AS day, count(DISTINCT device_id) AS value FROM installs
        WHERE device_id NOT IN (FROM testers) AND install_date IS NOT NULL GROUP BY ALL
      UNION ALL SELECT 'uninstalls', media_source, event_date, count(DISTINCT device_id) FROM uninstalls
        WHERE device_id IS NOT NULL AND device_id NOT IN (FROM testers) AND event_date IS NOT NULL GROUP BY ALL
      UNION ALL SELECT 'registrations', media_source, registration_date, count(DISTINCT customer_id) FROM customers
        WHERE test_tag IS NULL AND registration_date IS NOT NULL GROUP BY ALL),
days AS (SELECT metric, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM v GROUP BY metric),
f AS (SELECT d.metric, s.media_source, d.day, coalesce(v.value, 0) AS value
      FROM days d JOIN (SELECT DISTINCT metric, media_source FROM v) s USING (metric)
      LEFT JOIN v ON v.metric = d.metric AND v.day = d.day AND v.media_source IS NOT DISTINCT FROM s.media_source),
w AS (SELECT *, count(*) OVER b AS n, avg(value) OVER b AS a, stddev_samp(value) OVER b AS s FROM f
      WINDOW b AS (PARTITION BY metric, media_source ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT metric, media_source, day, value, CASE WHEN n = 28 THEN a END AS expected, CASE WHEN n = 28 THEN s END AS spread,
       n = 28 AND abs(value - a) > 3 * s AS alert
FROM w
"""
