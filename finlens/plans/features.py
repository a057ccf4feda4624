"""Document-locker adoption: eligible base, activation, engagement and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import utc_date
from ..functions.rounding import pct_half_even
from ..operators import populations as pop
from ..operators.joins import left_join_nonnull
from ..session import ensure_utc
from ..sources.tables import Tables

# App versions that make up the eligible base, and the feature's minimum version.
DEFAULT_VERSIONS = ("2.5.0", "2.5.1", "2.5.2")
DEFAULT_MIN_VERSION = "2.5.0"
OPEN_EVENT = "doc_locker_open"
# Events that count as using the document locker.
DEFAULT_NAMES = ("doc_upload", "doc_share", "doc_view", "doc_download", "doc_delete",
                 "doc_search", "doc_rename", "doc_folder_create", "doc_locker_open")


def device_use(app_events: DataFrame, names=DEFAULT_NAMES) -> DataFrame:
    """One row per device and day: device_id, day and bits, one bit for each kind of event.

    Bit 0 is the opening of the locker and bit i the i-th of ``names``.  A busy
    device combines on the map side to one row a day.
    """
    name = F.col("event_name")
    bits = F.when(name == OPEN_EVENT, 1).otherwise(0).cast("long")
    for i, listed in enumerate(names, 1):
        bits = bits.bitwiseOR(F.when(name == listed, 1 << i).otherwise(0).cast("long"))
    return (app_events.filter(F.col("device_id").isNotNull() & name.isin(OPEN_EVENT, *names))
            .groupBy("device_id", utc_date("event_time").alias("day")).agg(F.bit_or(bits).alias("bits")))


def locker_use(customers: DataFrame, uninstalls: DataFrame, app_events: DataFrame, versions=DEFAULT_VERSIONS,
               min_v: str = DEFAULT_MIN_VERSION, names=DEFAULT_NAMES) -> DataFrame:
    """base, activated and engaged in one row, from one pass over the events and one over the customers.

    base: active customers, once for each listed version.  activated: days on
    which an eligible customer's device opened the locker.  engaged: eligible
    customers whose device opened it and fired a listed event, on any day.
    """
    opened = F.col("bits").bitwiseAND(F.lit(1)) > 0
    devices = device_use(app_events, names).groupBy("device_id").agg(
        F.collect_set(F.when(opened, F.col("day"))).alias("open_days"), (F.bit_or("bits") > 1).alias("used"))
    known = left_join_nonnull(pop.active(customers, uninstalls).select("customer_id", "device_id", "app_version"), devices, "device_id")
    eligible = F.col("app_version") >= min_v
    per_customer = known.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.size(F.collect_set(F.when(F.col("app_version").isin(list(versions)), F.col("app_version")))).alias("versions"),
        F.size(F.array_distinct(F.flatten(F.collect_list(F.when(eligible, F.col("open_days")))))).alias("days"),
        F.max(F.coalesce(eligible & (F.size("open_days") > 0) & F.col("used"), F.lit(False))).alias("engaged"))
    return per_customer.agg(F.coalesce(F.sum("versions"), F.lit(0)).alias("base"), F.coalesce(F.sum("days"), F.lit(0)).alias("activated"),
                            F.count_if("engaged").alias("engaged"))


def activation(customers: DataFrame, uninstalls: DataFrame, app_events: DataFrame,
               versions=DEFAULT_VERSIONS, min_v: str = DEFAULT_MIN_VERSION) -> DataFrame:
    """Base (active customers summed over versions), activated (customer, open-day) pairs, percent."""
    use = locker_use(customers, uninstalls, app_events, versions, min_v, names=())
    return use.select("base", "activated", pct_half_even("activated", "base").alias("activated_pct"))


def engagement(customers: DataFrame, uninstalls: DataFrame, app_events: DataFrame,
               min_v: str = DEFAULT_MIN_VERSION, names=DEFAULT_NAMES) -> DataFrame:
    """Eligible customers whose device opened the locker and fired a listed event."""
    return locker_use(customers, uninstalls, app_events, (), min_v, names).select("engaged")


def uploads_by_role(uploads: DataFrame) -> DataFrame:
    role = F.lower(F.col("role"))
    user = role.contains("user")
    return uploads.agg(
        F.count("role").cast("bigint").alias("with_role"),
        F.count_if(role.contains("system")).cast("bigint").alias("system_role"),
        F.count_if(role.contains("fc")).cast("bigint").alias("fc_role"),
        F.count_if(user).cast("bigint").alias("user_role"),
        F.count_if(user & (F.col("is_shared") == F.lit(True))).cast("bigint").alias("user_shared"))


def doc_locker_report(customers: DataFrame, uninstalls: DataFrame, app_events: DataFrame,
                      uploads: DataFrame, versions=DEFAULT_VERSIONS,
                      min_v: str = DEFAULT_MIN_VERSION, names=DEFAULT_NAMES) -> DataFrame:
    """All figures in one row; each table is read once."""
    use = locker_use(customers, uninstalls, app_events, versions, min_v, names)
    stacked = use.unionByName(uploads_by_role(uploads), allowMissingColumns=True)
    row = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    return row.select("base", "activated", pct_half_even("activated", "base").alias("activated_pct"), "engaged",
                      "with_role", "system_role", "fc_role", "user_role", "user_shared")


def _t(spark, tables_dir) -> Tables:
    ensure_utc(spark)
    return Tables(spark, tables_dir)


def feature_activation_job(spark, tables_dir, versions=DEFAULT_VERSIONS, min_v=DEFAULT_MIN_VERSION):
    t = _t(spark, tables_dir)
    return activation(t.customers, t.uninstalls, t.app_events, versions, min_v)


def feature_engagement_job(spark, tables_dir, min_v=DEFAULT_MIN_VERSION, names=DEFAULT_NAMES):
    t = _t(spark, tables_dir)
    return engagement(t.customers, t.uninstalls, t.app_events, min_v, names)


def register_uploads(tables: Tables) -> None:
    """Define the SQL table function ``locker_uploads(since, until)`` over the table of uploads.

    Both times are optional, the second is exclusive.  They reach the scan as
    filters, and only the columns that a query names are read.
    """
    path = tables.path("uploads").replace("`", "``")
    tables.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION locker_uploads(since TIMESTAMP DEFAULT NULL, until TIMESTAMP DEFAULT NULL)
        RETURNS TABLE (upload_id BIGINT, customer_id STRING, role STRING, is_shared BOOLEAN, uploaded_at TIMESTAMP)
        RETURN SELECT upload_id, customer_id, role, is_shared, uploaded_at FROM {tables.fmt}.`{path}`
               WHERE (since IS NULL OR uploaded_at >= since) AND (until IS NULL OR uploaded_at < until)""")


def uploads_by_role_job(spark, tables_dir):
    register_uploads(_t(spark, tables_dir))
    return uploads_by_role(spark.sql("SELECT role, is_shared FROM locker_uploads()"))


def doc_locker_report_job(spark, tables_dir, versions=DEFAULT_VERSIONS, min_v=DEFAULT_MIN_VERSION,
                          names=DEFAULT_NAMES):
    t = _t(spark, tables_dir)
    return doc_locker_report(t.customers, t.uninstalls, t.app_events, t.uploads, versions,
                             min_v, names)


_ACTIVE = """active AS (
  SELECT * FROM customers c WHERE c.test_tag IS NULL AND c.status = 'Live'
    AND c.device_id NOT IN (SELECT device_id FROM uninstalls WHERE device_id IS NOT NULL))"""
_NAMES = ("('doc_upload','doc_share','doc_view','doc_download','doc_delete','doc_search',"
          "'doc_rename','doc_folder_create','doc_locker_open')")

FEATURE_ACTIVATION_SQL = f"""
WITH {_ACTIVE},
b AS (SELECT count(*) AS base FROM (SELECT DISTINCT app_version, customer_id FROM active
      WHERE app_version IN ('2.5.0','2.5.1','2.5.2') AND customer_id IS NOT NULL)),
a AS (SELECT count(*) AS activated FROM (
  SELECT DISTINCT ac.customer_id, CAST(timezone('UTC', e.event_time) AS DATE) AS d
  FROM active ac JOIN app_events e ON e.device_id = ac.device_id
  WHERE ac.app_version >= '2.5.0' AND e.event_name = 'doc_locker_open' AND ac.customer_id IS NOT NULL))
SELECT CAST(base AS BIGINT) AS base, CAST(activated AS BIGINT) AS activated,
       CAST(round_even(100.0 * activated / NULLIF(base, 0), 0) AS BIGINT) AS activated_pct
FROM b, a
"""

FEATURE_ENGAGEMENT_SQL = f"""
WITH {_ACTIVE}
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS engaged FROM active
WHERE app_version >= '2.5.0'
  AND device_id IN (SELECT device_id FROM app_events WHERE event_name = 'doc_locker_open')
  AND device_id IN (SELECT device_id FROM app_events WHERE event_name IN {_NAMES})
"""

UPLOADS_BY_ROLE_SQL = """
SELECT CAST(count(role) AS BIGINT) AS with_role,
       CAST(count(*) FILTER (WHERE lower(role) LIKE '%system%') AS BIGINT) AS system_role,
       CAST(count(*) FILTER (WHERE lower(role) LIKE '%fc%') AS BIGINT) AS fc_role,
       CAST(count(*) FILTER (WHERE lower(role) LIKE '%user%') AS BIGINT) AS user_role,
       CAST(count(*) FILTER (WHERE lower(role) LIKE '%user%' AND is_shared) AS BIGINT) AS user_shared
FROM uploads
"""

DOC_LOCKER_REPORT_SQL = f"""
SELECT a.base, a.activated, a.activated_pct, e.engaged, u.*
FROM ({FEATURE_ACTIVATION_SQL}) a, ({FEATURE_ENGAGEMENT_SQL}) e, ({UPLOADS_BY_ROLE_SQL}) u
"""
