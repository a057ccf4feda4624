"""What the customers of each month and media source have paid since they registered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ..operators import populations as pop
from ..session import ensure_utc
from ..sources.tables import Tables


def month_index(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def revenue_by_signup_cohort(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per cohort, media source and month since registration, up to the month of the latest payment.

    Payments shrink to one row per customer and month before they meet the
    cohorts.  Those from before the cohort's month count in month 0.
    """
    people = (pop.real(customers).filter(F.col("customer_id").isNotNull() & F.col("registration_date").isNotNull())
              .select("customer_id", F.trunc("registration_date", "month").alias("cohort"), "media_source").distinct())
    once = (payments.filter((F.col("payment_status") == "Completed") & ~F.col("is_refund") & F.col("customer_id").isNotNull())
            .groupBy("payment_id").agg(F.max(F.struct("payment_date", "payment", "customer_id")).alias("p")).select("p.*"))
    monthly = once.groupBy("customer_id", month_index(F.col("payment_date")).alias("paid_in")).agg(F.sum("payment").alias("paid"))
    number = F.greatest(F.col("paid_in") - month_index(F.col("cohort")), F.lit(0))
    sums = (people.join(monthly, "customer_id")
            .groupBy("cohort", "media_source", number.alias("month_number"), "customer_id").agg(F.sum("paid").alias("paid"))
            .groupBy("cohort", "media_source", "month_number").agg(F.count(F.lit(1)).alias("payers"), F.sum("paid").alias("revenue")))
    last = payments.agg(F.max(month_index(F.col("payment_date")))).scalar()
    months = F.greatest(last - month_index(F.col("cohort")), F.lit(0))
    every = (people.groupBy("cohort", "media_source").agg(F.count(F.lit(1)).alias("customers"))
             .select("*", F.explode(F.sequence(F.lit(0), months)).alias("month_number")))
    # Sums and empty months share a shape, so NULL sources need no join on NULL.
    rows = (every.withColumns({"payers": F.lit(0).cast("bigint"), "revenue": F.lit(0.0)})
            .unionByName(sums.withColumn("customers", F.lit(0).cast("bigint")))
            .groupBy("cohort", "media_source", "month_number")
            .agg(F.sum("customers").alias("customers"), F.sum("payers").alias("payers"), F.sum("revenue").alias("revenue")))
    so_far = W.partitionBy("cohort", "media_source").orderBy("month_number").rowsBetween(W.unboundedPreceding, 0)
    return rows.withColumn("revenue_to_date", F.sum("revenue").over(so_far))


def revenue_by_signup_cohort_job(spark, tables_dir):
    ensure_utc(spark)
    t = Tables(spark, tables_dir)
    return revenue_by_signup_cohort(t.customers, t.payments)


REVENUE_BY_SIGNUP_COHORT_SQL = """
WITH c AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort, media_source
           FROM customers WHERE test_tag IS NULL AND registration_date IS NOT NULL),
p AS (SELECT DISTINCT payment_id, customer_id, payment_date, payment FROM payments WHERE payment_status = 'Completed' AND NOT is_refund),
paid AS (SELECT cohort, media_source, customer_id, payment, greatest(datediff('month', cohort, payment_date), 0) AS n FROM c JOIN p USING (customer_id)),
g AS (SELECT cohort, media_source, count(*) AS customers,
        unnest(range(0, 1 + greatest(0, datediff('month', cohort, (SELECT max(payment_date) FROM payments))))) AS n FROM c GROUP BY cohort, media_source),
r AS (SELECT cohort, media_source, CAST(g.n AS INT) AS month_number, customers,
        (SELECT count(DISTINCT customer_id) FROM paid WHERE paid.n = g.n AND paid.cohort = g.cohort AND paid.media_source IS NOT DISTINCT FROM g.media_source) AS payers,
        (SELECT coalesce(sum(payment), 0) FROM paid WHERE paid.n = g.n AND paid.cohort = g.cohort AND paid.media_source IS NOT DISTINCT FROM g.media_source) AS revenue
      FROM g)
SELECT *, sum(revenue) OVER (PARTITION BY cohort, media_source ORDER BY month_number) AS revenue_to_date FROM r
"""
