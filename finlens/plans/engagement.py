"""One wide row per customer from everything they did, for advisors and targeting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import utc_date
from ..operators import populations as pop
from ..session import ensure_utc
from ..sources.tables import Tables

COUNTS = ("active_days", "payments", "paid", "meetings", "uploads")


def event_use(app_events: DataFrame) -> DataFrame:
    """Days with events and the time of the last one, per customer.

    Events reduce to one row per customer and day before they meet in one task,
    so a handset with a tenth of all events stays small.
    """
    daily = (app_events.filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id", utc_date("event_time").alias("day")).agg(F.max("event_time").alias("last_event_at")))
    return daily.groupBy("customer_id").agg(F.count("day").alias("active_days"), F.max("last_event_at").alias("last_event_at"))


def fees_paid(payments: DataFrame) -> DataFrame:
    """Completed payments that are no refunds, each payment once."""
    once = (payments.filter((F.col("payment_status") == "Completed") & ~F.col("is_refund") & F.col("customer_id").isNotNull())
            .groupBy("customer_id", "payment_id").agg(F.max("payment").alias("payment")))
    return once.groupBy("customer_id").agg(F.count("payment_id").alias("payments"), F.sum("payment").alias("paid"))


def meetings_held(bookings: DataFrame) -> DataFrame:
    """Bookings neither cancelled nor rescheduled; a missing mark counts as no."""
    off = F.coalesce("is_cancelled", F.lit(False)) | F.coalesce("is_rescheduled", F.lit(False))
    return (bookings.filter(~off & F.col("customer_id").isNotNull()).select("booking_id", "customer_id", "start_time").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("meetings"), F.max("start_time").alias("last_meeting_at")))


def documents_uploaded(uploads: DataFrame) -> DataFrame:
    return (uploads.filter(F.col("customer_id").isNotNull()).select("upload_id", "customer_id").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("uploads")))


def customer_engagement(customers: DataFrame, app_events: DataFrame, payments: DataFrame, bookings: DataFrame,
                        uploads: DataFrame) -> DataFrame:
    """One row per real customer with figures from each table.

    Every table is reduced to a row per customer before it is joined, so no
    table's rows multiply another's.  Records without a known customer are left
    out.  A customer without records has counts of 0 and no times.
    """
    wide = pop.real(customers).filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    for facts in (event_use(app_events), fees_paid(payments), meetings_held(bookings), documents_uploaded(uploads)):
        wide = wide.join(facts, "customer_id", "left")
    return wide.fillna(0, list(COUNTS)).select(
        "customer_id", "active_days", "last_event_at", "payments", "paid", "meetings", "last_meeting_at", "uploads")


def customer_engagement_job(spark, tables_dir):
    ensure_utc(spark)
    t = Tables(spark, tables_dir)
    return customer_engagement(t.customers, t.app_events, t.payments, t.bookings, t.uploads)


CUSTOMER_ENGAGEMENT_SQL = """
SELECT c.customer_id,
  (SELECT count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) FROM app_events e WHERE e.customer_id = c.customer_id) AS active_days,
  (SELECT max(event_time) FROM app_events e WHERE e.customer_id = c.customer_id) AS last_event_at,
  (SELECT count(DISTINCT payment_id) FROM payments p WHERE p.customer_id = c.customer_id
     AND payment_status = 'Completed' AND NOT is_refund) AS payments,
  (SELECT coalesce(sum(payment), 0) FROM (SELECT DISTINCT customer_id, payment_id, payment FROM payments
     WHERE payment_status = 'Completed' AND NOT is_refund) p WHERE p.customer_id = c.customer_id) AS paid,
  (SELECT count(*) FROM bookings b WHERE b.customer_id = c.customer_id
     AND is_cancelled IS NOT TRUE AND is_rescheduled IS NOT TRUE) AS meetings,
  (SELECT max(start_time) FROM bookings b WHERE b.customer_id = c.customer_id
     AND is_cancelled IS NOT TRUE AND is_rescheduled IS NOT TRUE) AS last_meeting_at,
  (SELECT count(*) FROM uploads u WHERE u.customer_id = c.customer_id) AS uploads
FROM customers c WHERE test_tag IS NULL
"""
