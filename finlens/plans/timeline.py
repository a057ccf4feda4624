"""Every customer's dated records from all operational tables in one ordered history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ..functions.text import digits_key
from ..session import ensure_utc
from ..sources.tables import Tables
from .leads import CALLBACK


def customer_links(customers: DataFrame) -> DataFrame:
    """customer_id with each value that records can name the customer by: via (id, device, mobile, email) and link."""
    links = {"id": F.col("customer_id"), "device": F.col("device_id"), "mobile": digits_key(F.col("mobile")), "email": F.lower("email")}
    pairs = F.explode(F.array(*(F.struct(F.lit(via).alias("via"), link.alias("link")) for via, link in links.items())))
    return (customers.filter(F.col("customer_id").isNotNull()).select("customer_id", pairs.alias("_l"))
            .select("customer_id", "_l.*").filter(F.col("link").isNotNull()).distinct())


def dated_records(t: Tables) -> DataFrame:
    """via, link, occurred_at, kind and record_id of every record; each table is read once.

    A callback or uninstall without a customer id is linked by the mobile or the
    device that it names.
    """
    def records(table: DataFrame, kind: str, at: str, record: str | None, via: Column, link: Column) -> DataFrame:
        return table.select(via.alias("via"), link.alias("link"), F.col(at).alias("occurred_at"), F.lit(kind).alias("kind"),
                            (F.col(record) if record else F.lit(None)).cast("bigint").alias("record_id"))

    by_id, no_id, owner = F.lit("id"), F.col("customer_id").isNull(), F.col("customer_id")
    caller = digits_key(F.substring_index("response", ",", 1))
    found = [
        records(t.payments, "payment", "paid_at", "payment_id", by_id, owner),
        records(t.transactions, "transaction", "created_at", "id", by_id, owner),
        records(t.gateway_refunds, "refund", "created_at", "refund_id", by_id, owner),
        records(t.bookings, "meeting", "start_time", "booking_id", by_id, owner),
        records(t.uploads, "upload", "uploaded_at", "upload_id", by_id, owner),
        records(t.activity.filter(F.col("category_id") == CALLBACK), "callback", "created_at", "id",
                F.when(no_id, "mobile").otherwise("id"), F.when(no_id, caller).otherwise(owner)),
        records(t.uninstalls, "uninstall", "event_time", None,
                F.when(no_id, "device").otherwise("id"), F.when(no_id, F.col("device_id")).otherwise(owner)),
        records(t.installs, "install", "install_time", None, F.lit("device"), F.col("device_id")),
        records(t.assessments, "assessment", "generated_at", "assessment_id", F.lit("mobile"), digits_key(F.col("mobile"))),
        records(t.email_log, "email", "created_at", "log_id", F.lit("email"), F.lower("email")),
    ]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.filter(F.col("link").isNotNull() & F.col("occurred_at").isNotNull())


def numbered(history: DataFrame) -> DataFrame:
    """``history`` with position: a customer's rows from 1 by occurred_at, kind and record_id.

    Rows are ordered within each month of a customer and start after the rows of
    the months before, so a customer with very many records is split by month.
    """
    rows = history.withColumn("_month", F.trunc("occurred_at", "month"))
    months = rows.groupBy("customer_id", "_month").agg(F.count(F.lit(1)).alias("_n"))
    before = W.partitionBy("customer_id").orderBy("_month").rowsBetween(W.unboundedPreceding, -1)
    months = months.select("customer_id", "_month", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    order = W.partitionBy("customer_id", "_month").orderBy("occurred_at", "kind", "record_id")
    return (rows.withColumn("_at", F.row_number().over(order)).join(months, ["customer_id", "_month"])
            .withColumn("position", F.col("_before") + F.col("_at")).drop("_month", "_at", "_before"))


def customer_timeline(t: Tables) -> DataFrame:
    """One row per customer and record of theirs, whatever its status.

    All tables meet the customers in one join on what links them.  A record
    that fits several customers appears for each; equal rows appear once.
    """
    history = (dated_records(t).join(customer_links(t.customers), ["via", "link"])
               .select("customer_id", "occurred_at", "kind", "record_id").distinct())
    return numbered(history).select("customer_id", "position", "occurred_at", "kind", "record_id")


def customer_timeline_job(spark, tables_dir):
    ensure_utc(spark)
    return customer_timeline(Tables(spark, tables_dir))


CUSTOMER_TIMELINE_SQL = """
WITH c AS (SELECT *, CASE WHEN length(regexp_replace(mobile, '[^0-9]', '', 'g')) >= 10
                          THEN right(regexp_replace(mobile, '[^0-9]', '', 'g'), 10) END AS m FROM customers),
leads AS (SELECT *, regexp_replace(split_part(response, ',', 1), '[^0-9]', '', 'g') AS d FROM activity WHERE category_id = 151),
asked AS (SELECT *, regexp_replace(mobile, '[^0-9]', '', 'g') AS d FROM assessments),
h AS (
  SELECT c.customer_id, paid_at AS occurred_at, 'payment' AS kind, payment_id AS record_id FROM c JOIN payments r USING (customer_id)
  UNION SELECT c.customer_id, created_at, 'transaction', id FROM c JOIN transactions r USING (customer_id)
  UNION SELECT c.customer_id, created_at, 'refund', refund_id FROM c JOIN gateway_refunds r USING (customer_id)
  UNION SELECT c.customer_id, start_time, 'meeting', booking_id FROM c JOIN bookings r USING (customer_id)
  UNION SELECT c.customer_id, uploaded_at, 'upload', upload_id FROM c JOIN uploads r USING (customer_id)
  UNION SELECT c.customer_id, created_at, 'callback', id FROM c JOIN leads r USING (customer_id)
  UNION SELECT c.customer_id, created_at, 'callback', id FROM c JOIN leads r
    ON r.customer_id IS NULL AND length(d) >= 10 AND right(d, 10) = m
  UNION SELECT c.customer_id, event_time, 'uninstall', NULL FROM c JOIN uninstalls r USING (customer_id)
  UNION SELECT c.customer_id, event_time, 'uninstall', NULL FROM c JOIN uninstalls r
    ON r.customer_id IS NULL AND r.device_id = c.device_id
  UNION SELECT c.customer_id, install_time, 'install', NULL FROM c JOIN installs r USING (device_id)
  UNION SELECT c.customer_id, generated_at, 'assessment', assessment_id FROM c JOIN asked r ON length(d) >= 10 AND right(d, 10) = m
  UNION SELECT c.customer_id, created_at, 'email', log_id FROM c JOIN email_log r ON lower(r.email) = lower(c.email))
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY occurred_at, kind, record_id NULLS FIRST) AS position,
       occurred_at, kind, record_id
FROM h WHERE occurred_at IS NOT NULL
"""
