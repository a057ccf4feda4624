"""Campaign funnels: installs to discovery meetings for chosen sources and campaigns.

A funnel stacks one row per (group, measure, id) from installs, customers
and uninstalls, makes the stack distinct and counts per group, so each
table is scanned once whatever the number of measures.  Campaign lists and
arm definitions are parameters of bounded size; they are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import DateLike, Window, to_date
from ..operators import populations as pop
from ..operators.aggregates import zero_fill
from ..session import ensure_utc
from ..sources.tables import Tables

DEFAULT_AS_OF = dt.date(2024, 7, 1)
# Default media sources and home-page campaigns of the website funnel.
DEFAULT_SOURCES = ("website",)
DEFAULT_CAMPAIGNS = ("WEB_HOME_BANNER_A", "WEB_HOME_BANNER_B", "WEB_HOME_STRIP_A", "WEB_HOME_STRIP_B")
DEFAULT_ARMS = {"A": ("WEB_HOME_BANNER_A", "WEB_HOME_STRIP_A"),
                "B": ("WEB_HOME_BANNER_B", "WEB_HOME_STRIP_B")}

MEASURES = ["installs", "registrations", "assessments", "discovery_booked", "discovery_done",
            "uninstalls"]


def _arm_map(spark: SparkSession, arms: dict[str, tuple[str, ...]]) -> DataFrame:
    rows = [(arm, c) for arm, cs in arms.items() for c in cs]
    return spark.createDataFrame(rows, "arm string, campaign string")


def funnel_by_arm(installs: DataFrame, customers: DataFrame, uninstalls: DataFrame,
                  w: Window, sources, arms: dict[str, tuple[str, ...]]) -> DataFrame:
    """Funnel measures per arm; an arm is a list of campaigns within ``sources``.

    Matching is exact and NULL never matches.  Customer stages count live
    customers by the stage's own date; uninstalls count by event date.
    """
    spark = installs.sparkSession
    arm_map = F.broadcast(_arm_map(spark, arms))
    src = F.col("media_source").isin(list(sources))

    inst = (installs.filter(src & w.contains("install_date"))
            .select("campaign", F.lit("installs").alias("measure"), F.col("device_id").alias("id")))
    stage_dates = {"registrations": "registration_date", "assessments": "assessment_date",
                   "discovery_booked": "discovery_booking_date", "discovery_done": "discovery_date"}
    cust = (pop.live(customers).filter(src)
            .select("campaign", "customer_id", F.explode(F.array(*[
                F.when(w.contains(col), F.lit(m)) for m, col in stage_dates.items()])).alias("measure"))
            .select("campaign", "measure", F.col("customer_id").alias("id")))
    unin = (uninstalls.filter(src & w.contains("event_date"))
            .select("campaign", F.lit("uninstalls").alias("measure"), F.col("device_id").alias("id")))
    stacked = (inst.unionByName(cust).unionByName(unin)
               .filter(F.col("measure").isNotNull() & F.col("id").isNotNull())
               .join(arm_map, "campaign")
               .select("arm", "measure", "id").distinct())
    counts = stacked.groupBy("arm").agg(*[F.count_if(F.col("measure") == m).alias(m)
                                          for m in MEASURES])
    keys = spark.createDataFrame([(a, i) for i, a in enumerate(arms)], "arm string, _pos int")
    return zero_fill(keys, counts, "arm", MEASURES).orderBy("_pos").drop("_pos")


def campaign_funnel(installs: DataFrame, customers: DataFrame, uninstalls: DataFrame,
                    w: Window, sources=DEFAULT_SOURCES, campaigns=DEFAULT_CAMPAIGNS) -> DataFrame:
    """One row: source installs, then the campaign funnel measures."""
    per = funnel_by_arm(installs, customers, uninstalls, w, sources, {"all": tuple(campaigns)})
    source_installs = (installs.filter(F.col("media_source").isin(list(sources))
                                       & w.contains("install_date"))
                       .agg(F.count_distinct("device_id")).scalar())
    return per.select(source_installs.cast("bigint").alias("source_installs"), *MEASURES)


def ab_funnel(installs: DataFrame, customers: DataFrame, uninstalls: DataFrame, w: Window,
              sources=DEFAULT_SOURCES, arms=None) -> DataFrame:
    """The funnel per arm plus a 'Total' row that adds the arm rows."""
    arms = arms or DEFAULT_ARMS
    per = funnel_by_arm(installs, customers, uninstalls, w, sources, arms)
    total = per.agg(F.lit("Total").alias("arm"),
                    *[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
    return per.unionByName(total)


def _yesterday(as_of: DateLike) -> Window:
    return Window.day(to_date(as_of) - dt.timedelta(days=1))


def campaign_funnel_job(spark, tables_dir, as_of=DEFAULT_AS_OF, sources=DEFAULT_SOURCES,
                        campaigns=DEFAULT_CAMPAIGNS):
    ensure_utc(spark)
    t = Tables(spark, tables_dir)
    return campaign_funnel(t.installs, t.customers, t.uninstalls, _yesterday(as_of),
                           sources, campaigns)


def ab_funnel_job(spark, tables_dir, as_of=DEFAULT_AS_OF, sources=DEFAULT_SOURCES, arms=None):
    ensure_utc(spark)
    t = Tables(spark, tables_dir)
    return ab_funnel(t.installs, t.customers, t.uninstalls, _yesterday(as_of), sources, arms)


_W = "{c} >= DATE '2024-06-30' AND {c} < DATE '2024-07-01'"
_CAMP = "('WEB_HOME_BANNER_A','WEB_HOME_BANNER_B','WEB_HOME_STRIP_A','WEB_HOME_STRIP_B')"

CAMPAIGN_FUNNEL_SQL = f"""
WITH lc AS (SELECT * FROM customers WHERE test_tag IS NULL AND status = 'Live'
            AND media_source IN ('website') AND campaign IN {_CAMP})
SELECT
 CAST((SELECT count(DISTINCT device_id) FROM installs WHERE media_source IN ('website') AND {_W.format(c='install_date')}) AS BIGINT) AS source_installs,
 CAST((SELECT count(DISTINCT device_id) FROM installs WHERE media_source IN ('website') AND campaign IN {_CAMP} AND {_W.format(c='install_date')}) AS BIGINT) AS installs,
 CAST((SELECT count(DISTINCT customer_id) FROM lc WHERE {_W.format(c='registration_date')}) AS BIGINT) AS registrations,
 CAST((SELECT count(DISTINCT customer_id) FROM lc WHERE {_W.format(c='assessment_date')}) AS BIGINT) AS assessments,
 CAST((SELECT count(DISTINCT customer_id) FROM lc WHERE {_W.format(c='discovery_booking_date')}) AS BIGINT) AS discovery_booked,
 CAST((SELECT count(DISTINCT customer_id) FROM lc WHERE {_W.format(c='discovery_date')}) AS BIGINT) AS discovery_done,
 CAST((SELECT count(DISTINCT device_id) FROM uninstalls WHERE media_source IN ('website') AND campaign IN {_CAMP} AND {_W.format(c='event_date')}) AS BIGINT) AS uninstalls
"""

AB_FUNNEL_SQL = f"""
WITH arms(arm, campaign, pos) AS (VALUES ('A', 'WEB_HOME_BANNER_A', 1), ('A', 'WEB_HOME_STRIP_A', 1),
                                         ('B', 'WEB_HOME_BANNER_B', 2), ('B', 'WEB_HOME_STRIP_B', 2)),
names AS (SELECT DISTINCT arm FROM arms),
lc AS (SELECT c.*, a.arm FROM customers c JOIN arms a ON a.campaign = c.campaign
       WHERE c.test_tag IS NULL AND c.status = 'Live' AND c.media_source IN ('website')),
per AS (
  SELECT n.arm,
   (SELECT count(DISTINCT i.device_id) FROM installs i JOIN arms a ON a.campaign = i.campaign
    WHERE a.arm = n.arm AND i.media_source IN ('website') AND {_W.format(c='i.install_date')}) AS installs,
   (SELECT count(DISTINCT customer_id) FROM lc WHERE lc.arm = n.arm AND {_W.format(c='registration_date')}) AS registrations,
   (SELECT count(DISTINCT customer_id) FROM lc WHERE lc.arm = n.arm AND {_W.format(c='assessment_date')}) AS assessments,
   (SELECT count(DISTINCT customer_id) FROM lc WHERE lc.arm = n.arm AND {_W.format(c='discovery_booking_date')}) AS discovery_booked,
   (SELECT count(DISTINCT customer_id) FROM lc WHERE lc.arm = n.arm AND {_W.format(c='discovery_date')}) AS discovery_done,
   (SELECT count(DISTINCT u.device_id) FROM uninstalls u JOIN arms a ON a.campaign = u.campaign
    WHERE a.arm = n.arm AND u.media_source IN ('website') AND {_W.format(c='u.event_date')}) AS uninstalls
  FROM names n)
SELECT arm, CAST(installs AS BIGINT) AS installs, CAST(registrations AS BIGINT) AS registrations,
       CAST(assessments AS BIGINT) AS assessments, CAST(discovery_booked AS BIGINT) AS discovery_booked,
       CAST(discovery_done AS BIGINT) AS discovery_done, CAST(uninstalls AS BIGINT) AS uninstalls
FROM per
UNION ALL
SELECT 'Total', CAST(sum(installs) AS BIGINT), CAST(sum(registrations) AS BIGINT), CAST(sum(assessments) AS BIGINT),
       CAST(sum(discovery_booked) AS BIGINT), CAST(sum(discovery_done) AS BIGINT), CAST(sum(uninstalls) AS BIGINT)
FROM per
"""
