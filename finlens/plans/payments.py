"""Advisory fee payments: daily report, tiers by billing cycle, gateway ledger, payers.

Fee tiers split at a threshold: ``below`` is strictly under it and ``above``
strictly over it; a payment exactly at the threshold is in neither tier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import DateLike, Window, local_date, to_date
from ..operators.joins import left_join_nonnull
from ..operators.populations import not_in
from ..session import ensure_utc
from ..sources.tables import Tables

DEFAULT_DAY = dt.date(2024, 6, 30)
DEFAULT_AS_OF = dt.date(2024, 7, 1)
THRESHOLD = 6000
# Time zone of the business calendar for gateway transactions.
LOCAL_ZONE = "Asia/Kolkata"
# Gateway whose credits reconcile by merchant id and whose refunds carry it in text.
KEYED_GATEWAY = "pg_alpha"
REFUND_KEY_PATTERN = r"MT(\d)"
PLAN_ELIGIBILITY_DAYS = 85


def tier(threshold: float = THRESHOLD):
    return (F.when(F.col("payment") < threshold, F.lit("below"))
            .when(F.col("payment") > threshold, F.lit("above")))


def payments_by_cycle(payments: DataFrame, w: Window, threshold: float = THRESHOLD) -> DataFrame:
    """Rows per tier with a label like ``5 ( C1 - 3 , C2 - 2 )``; an empty tier is ``0``.

    Counts reduce to one row per (tier, cycle) first, so the label is built
    from a handful of rows per tier.
    """
    spark = payments.sparkSession
    per_cycle = (payments.filter(w.contains("payment_date"))
                 .select(tier(threshold).alias("tier"), "current_cycle")
                 .filter(F.col("tier").isNotNull())
                 .groupBy("tier", "current_cycle").agg(F.count(F.lit(1)).alias("n")))
    part = F.when(F.col("current_cycle").isNotNull(),
                  F.struct("current_cycle",
                           F.format_string("C%d - %d", "current_cycle", "n").alias("text")))
    per_tier = per_cycle.groupBy("tier").agg(
        F.sum("n").alias("total"),
        F.array_join(F.transform(F.array_sort(F.collect_list(part)), lambda s: s.getField("text")),
                     " , ").alias("parts"))
    tiers = spark.createDataFrame([("below", 1), ("above", 2)], "tier string, _pos int")
    out = tiers.join(F.broadcast(per_tier), "tier", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    label = F.when(total == 0, F.lit("0")).otherwise(
        F.concat(total.cast("string"), F.lit(" ( "), F.col("parts"), F.lit(" )")))
    return out.select("tier", total.alias("total"), label.alias("label"), "_pos") \
        .orderBy("_pos").drop("_pos")


def payments_report(payments: DataFrame, as_of: DateLike, days: int = 1,
                    threshold: float = THRESHOLD) -> DataFrame:
    """The daily (or Monday three-day) payments report in one row."""
    end = to_date(as_of)
    w = Window.days_before(end, days)
    mtd = Window.month_to_date(end)
    counts = payments.agg(
        F.count_if(w.contains("payment_date")).cast("bigint").alias("in_window"),
        F.count_if(mtd.contains("payment_date")).cast("bigint").alias("month_to_date"),
        F.count_if(mtd.contains("payment_date") & (F.col("payment") > threshold))
        .cast("bigint").alias("mtd_priority"),
        F.count_if((F.col("payment") > threshold) & (F.col("payment_date") < F.lit(end)))
        .cast("bigint").alias("all_priority"))
    tiers = payments_by_cycle(payments, w, threshold)
    below = tiers.filter(F.col("tier") == "below")
    above = tiers.filter(F.col("tier") == "above")
    return counts.select(
        "in_window", "month_to_date", "mtd_priority",
        F.format_string("%d (%d Priority)", "month_to_date", "mtd_priority").alias("mtd_label"),
        "all_priority",
        below.select("total").scalar().alias("below"), below.select("label").scalar().alias("below_label"),
        above.select("total").scalar().alias("above"), above.select("label").scalar().alias("above_label"))


def payment_ledger(transactions: DataFrame, zone: str = LOCAL_ZONE,
                   refund_pattern: str = REFUND_KEY_PATTERN) -> DataFrame:
    """Successful completed gateway transactions with local date, refund flag and key."""
    ok = transactions.filter(
        (F.col("is_active") == F.lit(True)) & (F.col("is_success") == F.lit(True))
        & (F.col("payment_status") == "completed") & F.col("transaction_id").isNotNull()
        & (F.col("amount") > 0))
    refund = F.col("transaction_type") == "debit"
    keyed = F.col("source") == KEYED_GATEWAY
    extracted = F.regexp_extract(F.col("description"), refund_pattern, 1)
    pay_key = (F.when(keyed & (F.col("transaction_type") == "credit"), F.col("merchant_transaction_id"))
               .when(keyed & refund, F.nullif(extracted, F.lit("")))
               .otherwise(F.col("transaction_id")))
    return ok.select("id", "customer_id", "amount", local_date("created_at", zone).alias("local_date"),
                     refund.alias("is_refund"), pay_key.alias("pay_key"))


def credits_by_customer(transactions: DataFrame, w: Window) -> DataFrame:
    """customer_id and credits, the ledger's incoming payments in ``w``; a NULL customer is a row too."""
    return (payment_ledger(transactions).filter(~F.col("is_refund") & w.contains("local_date"))
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("credits")))


def masters_by_customer(payments: DataFrame) -> DataFrame:
    """customer_id and masters, the completed master rows of real customers that are no refunds."""
    return (payments.filter((F.col("payment_status") == "Completed") & F.col("test_tag").isNull()
                            & (F.col("is_refund") == F.lit(False)))
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("masters")))


def qualified_payments(transactions: DataFrame, customers: DataFrame, payments: DataFrame,
                       w: Window, excluded_members=(), test_phones=()) -> DataFrame:
    """Credits in ``w`` from real paying members outside the exclusion lists.

    ``payments`` counts each credit once per matching completed master row
    (the join's fan-out) without materialising it: master rows are counted
    per customer first and the counts summed.  ``payers`` is distinct.
    """
    spark = transactions.sparkSession
    members = customers.filter(F.col("test_tag").isNull()).select("customer_id", "member_id", "mobile")
    if excluded_members:
        members = not_in(members, "member_id",
                         spark.createDataFrame([(m,) for m in excluded_members], "member_id string"))
    if test_phones:
        members = not_in(members, "mobile",
                         spark.createDataFrame([(p,) for p in test_phones], "mobile string"))
    per_customer = (credits_by_customer(transactions, w)
                    .join(members.select("customer_id"), "customer_id")
                    .join(masters_by_customer(payments), "customer_id"))
    return per_customer.agg(
        F.coalesce(F.sum(F.col("credits") * F.col("masters")), F.lit(0)).cast("bigint").alias("payments"),
        F.count_distinct("customer_id").cast("bigint").alias("payers"))


def plan_eligibility(customers: DataFrame) -> DataFrame:
    """Per customer: the date a plan's follow-up payment becomes due."""
    return customers.select("customer_id",
                            F.date_add("plan_sent_date", PLAN_ELIGIBILITY_DAYS).alias("eligible_from"))


def monthly_tier_trend(payments: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    t = (F.when(F.col("payment") < threshold, "below").when(F.col("payment") == threshold, "at")
         .when(F.col("payment") > threshold, "above"))
    return (payments.groupBy(F.trunc("payment_date", "month").alias("month"), t.alias("tier"),
                             "current_cycle")
            .agg(F.count(F.lit(1)).cast("bigint").alias("payments"),
                 F.sum("payment").cast("double").alias("amount")))


def refund_reconciliation(transactions: DataFrame, gateway_refunds: DataFrame) -> DataFrame:
    """Every refund of the keyed gateway beside the credit it belongs to.

    A refund names its credit's merchant transaction id (``MT`` and digits) in
    its description.  ``credit_id`` is the earliest credit with that id, and
    ``credited`` and ``refunded`` add up all credits and refunds that share
    it.  A refund without an id, or whose credit isn't in the ledger, stays in
    the result without a credit.
    """
    ledger = transactions.filter((F.col("source") == KEYED_GATEWAY) & F.col("is_active") & F.col("is_success")
                                 & (F.col("payment_status") == "completed") & F.col("transaction_id").isNotNull() & (F.col("amount") > 0))
    credits = (ledger.filter((F.col("transaction_type") == "credit") & F.col("merchant_transaction_id").isNotNull())
               .groupBy(F.col("merchant_transaction_id").alias("pay_key"))
               .agg(F.min(F.struct("created_at", "id"))["id"].alias("credit_id"), F.sum("amount").alias("credited")))
    issued = gateway_refunds.filter((F.col("payment_status") == "completed") & (F.col("amount") > 0))
    columns = ["description", "amount"]
    refunds = (ledger.filter(F.col("transaction_type") == "debit").select(F.lit("ledger").alias("origin"), F.col("id").alias("refund_id"), *columns)
               .unionByName(issued.select(F.lit("gateway").alias("origin"), "refund_id", *columns))
               .withColumn("pay_key", F.nullif(F.regexp_extract("description", r"MT[0-9]+", 0), F.lit(""))))
    totals = refunds.filter(F.col("pay_key").isNotNull()).groupBy("pay_key").agg(F.sum("amount").alias("refunded"))
    money = "decimal(28,2)"
    return (refunds.transform(lambda d: left_join_nonnull(d, credits, "pay_key")).transform(lambda d: left_join_nonnull(d, totals, "pay_key"))
            .select("origin", "refund_id", "pay_key", "amount", "credit_id", F.coalesce("credited", F.lit(0)).cast(money).alias("credited"),
                    F.coalesce("refunded", "amount").cast(money).alias("refunded")))


def _t(spark, tables_dir) -> Tables:
    ensure_utc(spark)
    return Tables(spark, tables_dir)


def payments_by_cycle_job(spark, tables_dir, lo=DEFAULT_DAY, hi=None, threshold=THRESHOLD):
    w = Window.day(lo) if hi is None else Window.of(lo, hi)
    return payments_by_cycle(_t(spark, tables_dir).payments, w, threshold)


def advisory_payments_report_job(spark, tables_dir, as_of=DEFAULT_AS_OF, days=1, threshold=THRESHOLD):
    return payments_report(_t(spark, tables_dir).payments, as_of, days, threshold)


def advisory_payments_monday_job(spark, tables_dir, as_of=DEFAULT_AS_OF, threshold=THRESHOLD):
    return payments_report(_t(spark, tables_dir).payments, as_of, 3, threshold)


def payment_ledger_job(spark, tables_dir):
    return payment_ledger(_t(spark, tables_dir).transactions)


def qualified_payments_job(spark, tables_dir, lo=dt.date(2024, 6, 1), hi=DEFAULT_AS_OF,
                           excluded_members=(), test_phones=()):
    t = _t(spark, tables_dir)
    return qualified_payments(t.transactions, t.customers, t.payments, Window.of(lo, hi),
                              excluded_members, test_phones)


def payment_tier_monthly_trend_job(spark, tables_dir):
    return monthly_tier_trend(_t(spark, tables_dir).payments)


PAYMENTS_BY_CYCLE_SQL = """
WITH p AS (
  SELECT CASE WHEN payment < 6000 THEN 'below' WHEN payment > 6000 THEN 'above' END AS tier, current_cycle
  FROM payments WHERE payment_date >= DATE '2024-06-30' AND payment_date < DATE '2024-07-01'),
c AS (SELECT tier, current_cycle, count(*) AS n FROM p WHERE tier IS NOT NULL GROUP BY ALL),
t AS (SELECT tier, sum(n) AS total,
             string_agg('C' || current_cycle || ' - ' || n, ' , ' ORDER BY current_cycle)
               FILTER (WHERE current_cycle IS NOT NULL) AS parts
      FROM c GROUP BY tier),
k(tier) AS (VALUES ('below'), ('above'))
SELECT k.tier, CAST(coalesce(t.total, 0) AS BIGINT) AS total,
       CASE WHEN coalesce(t.total, 0) = 0 THEN '0'
            ELSE CAST(t.total AS VARCHAR) || ' ( ' || coalesce(t.parts, '') || ' )' END AS label
FROM k LEFT JOIN t ON t.tier = k.tier
"""

PAYMENT_LEDGER_SQL = """
SELECT id, customer_id, amount,
       CAST(timezone('Asia/Kolkata', created_at) AS DATE) AS local_date,
       transaction_type = 'debit' AS is_refund,
       CASE WHEN source = 'pg_alpha' AND transaction_type = 'credit' THEN merchant_transaction_id
            WHEN source = 'pg_alpha' AND transaction_type = 'debit'
              THEN nullif(regexp_extract(description, 'MT(\\d)', 1), '')
            ELSE transaction_id END AS pay_key
FROM transactions
WHERE is_active AND is_success AND payment_status = 'completed' AND transaction_id IS NOT NULL AND amount > 0
"""

QUALIFIED_PAYMENTS_SQL = f"""
WITH l AS ({PAYMENT_LEDGER_SQL}),
cr AS (SELECT * FROM l WHERE NOT is_refund AND local_date >= DATE '2024-06-01' AND local_date < DATE '2024-07-01'),
j AS (
  SELECT cr.customer_id FROM cr
  JOIN customers c ON c.customer_id = cr.customer_id AND c.test_tag IS NULL
  JOIN payments p ON p.customer_id = cr.customer_id AND p.payment_status = 'Completed'
                  AND p.test_tag IS NULL AND NOT p.is_refund)
SELECT CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT customer_id) AS BIGINT) AS payers FROM j
"""

PAYMENT_TIER_MONTHLY_TREND_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CASE WHEN payment < 6000 THEN 'below' WHEN payment = 6000 THEN 'at' WHEN payment > 6000 THEN 'above' END AS tier,
       current_cycle, CAST(count(*) AS BIGINT) AS payments, CAST(sum(payment) AS DOUBLE) AS amount
FROM payments GROUP BY ALL
"""

ADVISORY_PAYMENTS_REPORT_SQL = f"""
WITH t AS ({PAYMENTS_BY_CYCLE_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE payment_date >= DATE '2024-06-30' AND payment_date < DATE '2024-07-01') AS in_window,
         count(*) FILTER (WHERE payment_date >= DATE '2024-07-01' AND payment_date < DATE '2024-07-01') AS mtd,
         count(*) FILTER (WHERE payment_date >= DATE '2024-07-01' AND payment_date < DATE '2024-07-01' AND payment > 6000) AS mtd_p,
         count(*) FILTER (WHERE payment > 6000 AND payment_date < DATE '2024-07-01') AS all_p
  FROM payments)
SELECT CAST(in_window AS BIGINT) AS in_window, CAST(mtd AS BIGINT) AS month_to_date,
       CAST(mtd_p AS BIGINT) AS mtd_priority, mtd || ' (' || mtd_p || ' Priority)' AS mtd_label,
       CAST(all_p AS BIGINT) AS all_priority,
       (SELECT total FROM t WHERE tier = 'below') AS below, (SELECT label FROM t WHERE tier = 'below') AS below_label,
       (SELECT total FROM t WHERE tier = 'above') AS above, (SELECT label FROM t WHERE tier = 'above') AS above_label
FROM c
"""


def refund_reconciliation_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return refund_reconciliation(t.transactions, t.gateway_refunds)


REFUND_RECONCILIATION_SQL = """
WITH ledger AS (SELECT * FROM transactions WHERE source = 'pg_alpha' AND is_active AND is_success
                AND payment_status = 'completed' AND transaction_id IS NOT NULL AND amount > 0),
refunds AS (
  SELECT 'ledger' AS origin, id AS refund_id, nullif(regexp_extract(description, 'MT[0-9]+'), '') AS pay_key, amount
  FROM ledger WHERE transaction_type = 'debit'
  UNION ALL
  SELECT 'gateway', refund_id, nullif(regexp_extract(description, 'MT[0-9]+'), ''), amount
  FROM gateway_refunds WHERE payment_status = 'completed' AND amount > 0)
SELECT r.*,
  (SELECT arg_min(id, (created_at, id)) FROM ledger c WHERE transaction_type = 'credit' AND merchant_transaction_id = r.pay_key) AS credit_id,
  CAST(coalesce((SELECT sum(amount) FROM ledger c WHERE transaction_type = 'credit' AND merchant_transaction_id = r.pay_key), 0) AS DECIMAL(28,2)) AS credited,
  CAST(coalesce((SELECT sum(amount) FROM refunds o WHERE o.pay_key = r.pay_key), r.amount) AS DECIMAL(28,2)) AS refunded
FROM refunds r
"""
