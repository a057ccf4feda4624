"""Callback leads from website forms.

Activity rows of category 151 are callback requests; ``request`` holds the
form name and ``response`` holds ``mobile,name``.  A lead is dropped when it
belongs to a test-tagged or named customer, or its name is missing or junk.
Most leads carry no customer id, so NULL ids bypass the customer join
instead of piling into one shuffle partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ..functions.periods import DateLike, to_date, utc_date
from ..functions.text import digits_key
from ..operators.aggregates import distinct_estimate
from ..operators.cleaning import exclude_patterns
from ..operators.joins import anti_join_keep_nulls, left_join_nonnull
from ..operators.populations import live
from ..session import ensure_utc
from ..sources.tables import Tables

CALLBACK = 151
DEFAULT_DAY = dt.date(2024, 6, 30)
DEFAULT_AS_OF = dt.date(2024, 7, 1)
# Case-sensitive substrings that mark a junk lead name.
DEFAULT_JUNK = ("test", "TEST", "Test", "dvvfd", "website")
# Prefix removed from form names to make their display labels.
FORM_PREFIX = "Website - "


def parsed_leads(activity: DataFrame) -> DataFrame:
    """Callback rows with ``mobile`` and ``name`` split out of the response."""
    parts = F.split(F.col("response"), ",")
    return (activity.filter(F.col("category_id") == CALLBACK)
            .select("customer_id", "request", utc_date("created_at").alias("day"),
                    F.get(parts, 0).alias("mobile"), F.get(parts, 1).alias("name")))


def clean_leads(leads: DataFrame, customers: DataFrame, junk=DEFAULT_JUNK) -> DataFrame:
    """Drop leads of tagged or named customers, and leads with a missing or junk name.

    A lead is kept when its customer id matches no customer, or at least one
    matching customer is untagged and unnamed.
    """
    excluded = (customers.filter(F.col("customer_id").isNotNull())
                .groupBy("customer_id")
                .agg(F.max((F.col("test_tag").isNull() & F.col("name").isNull()).cast("int"))
                     .alias("_ok"))
                .filter(F.col("_ok") == 0).select("customer_id"))
    kept = anti_join_keep_nulls(leads, excluded, "customer_id")
    return exclude_patterns(kept, "name", junk)


def callback_leads(activity: DataFrame, customers: DataFrame, day: DateLike,
                   forms=None, junk=DEFAULT_JUNK) -> DataFrame:
    leads = parsed_leads(activity).filter(F.col("day") == F.lit(to_date(day)))
    if forms is not None:
        leads = leads.filter(F.col("request").isin(list(forms)))
    return clean_leads(leads, customers, junk).agg(
        F.count_distinct("mobile").cast("bigint").alias("leads"))


def default_forms(activity: DataFrame) -> DataFrame:
    """The distinct callback form names, by name, with a 1-based position.

    The form list is a small dimension (tens of names); the ranking window
    runs over that list only, after the distinct.
    """
    forms = (activity.filter((F.col("category_id") == CALLBACK) & F.col("request").isNotNull())
             .select(F.col("request").alias("form")).distinct())
    return forms.withColumn("position", F.row_number().over(W.orderBy("form")).cast("int"))


def default_label(form: Column) -> Column:
    return F.when(form.startswith(FORM_PREFIX), F.substr(form, F.lit(len(FORM_PREFIX) + 1))) \
        .otherwise(form)


def leads_by_form(activity: DataFrame, customers: DataFrame, day: DateLike, forms=None,
                  labels: dict[str, str] | None = None, junk=DEFAULT_JUNK) -> DataFrame:
    """Leads per form for a day, zero-filled over the form list, plus a Total row."""
    spark = activity.sparkSession
    if forms is None:
        form_list = default_forms(activity)
    else:
        form_list = spark.createDataFrame([(f, i + 1) for i, f in enumerate(forms)],
                                          "form string, position int")
    leads = parsed_leads(activity).filter(F.col("day") == F.lit(to_date(day)))
    counts = (clean_leads(leads, customers, junk)
              .groupBy(F.col("request").alias("form"))
              .agg(F.count_distinct("mobile").alias("count")))
    rows = form_list.join(counts, "form", "left") \
        .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
    if labels:
        mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
        label = F.coalesce(F.element_at(mapping, F.col("form")), F.col("form"))
    else:
        label = default_label(F.col("form"))
    rows = rows.select("form", label.alias("label"), F.col("position").cast("int"), "count")
    total = rows.agg(F.lit("Total").alias("form"), F.lit("Total").alias("label"),
                     F.lit(0).cast("int").alias("position"),
                     F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"))
    return rows.unionByName(total)


def leads_history(activity: DataFrame, customers: DataFrame, junk=DEFAULT_JUNK) -> DataFrame:
    """Leads per day and form over the whole activity table."""
    return (clean_leads(parsed_leads(activity), customers, junk)
            .groupBy("day", "request")
            .agg(F.count_distinct("mobile").cast("bigint").alias("leads")))


def leads_to_customers(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Leads per form, and those whose mobile registered on or after the first lead day.

    Mobiles are compared on their last ten digits.  Leads reduce to one row
    per (form, mobile) and customers to one row per mobile before the join.
    """
    leads = (parsed_leads(activity)
             .select("request", "day", digits_key(F.col("mobile")).alias("key")))
    per_form_key = leads.groupBy("request", "key").agg(F.min("day").alias("first_day"))
    cust = (customers.select(digits_key(F.col("mobile")).alias("key"), "registration_date")
            .filter(F.col("key").isNotNull())
            .groupBy("key").agg(F.max("registration_date").alias("last_registration")))
    joined = per_form_key.join(cust, "key", "left")
    return joined.groupBy("request").agg(
        F.count("key").cast("bigint").alias("leads"),
        F.count_if(F.col("key").isNotNull()
                   & (F.col("last_registration") >= F.col("first_day"))).cast("bigint")
        .alias("converted"))


def approx_distinct_mobiles(activity: DataFrame) -> DataFrame:
    """Approximate distinct callback mobiles per month and form; leads without a form are a group of their own."""
    leads = parsed_leads(activity).select(F.trunc("day", "month").alias("month"), "request", "mobile")
    return (distinct_estimate(leads, ["month", "request"], "mobile")
            .withColumnRenamed("estimate", "mobiles_estimate"))


def assessment_matches(assessments: DataFrame, customers: DataFrame, lo: DateLike | None = None, hi: DateLike | None = None) -> DataFrame:
    """Per day, assessments generated and those taken with a live customer's mobile number.

    Numbers match on their last ten digits.  ``lo`` and ``hi`` (exclusive)
    bound the day; without them all days count.  An assessment that was never
    generated has no day and is left out.
    """
    rows = assessments.filter(F.col("generated_at").isNotNull()).select("assessment_id", utc_date("generated_at").alias("day"), digits_key(F.col("mobile")).alias("key"))
    if lo is not None:
        rows = rows.filter(F.col("day") >= F.lit(to_date(lo)))
    if hi is not None:
        rows = rows.filter(F.col("day") < F.lit(to_date(hi)))
    known = (live(customers).select(digits_key(F.col("mobile")).alias("key")).filter(F.col("key").isNotNull()).distinct()
             .withColumn("known", F.lit(True)))
    return left_join_nonnull(rows.distinct(), known, "key").groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("assessments"), F.count_if("known").cast("bigint").alias("matched"),
        F.count_distinct(F.when(F.col("known"), F.col("key"))).cast("bigint").alias("matched_mobiles"))


def lead_response_time(activity: DataFrame, customers: DataFrame, bookings: DataFrame,
                       meetings=("Discovery Call",), junk=DEFAULT_JUNK) -> DataFrame:
    """Per month and form: leads, leads followed by a discovery booking, and hours to it.

    A lead is a cleaned callback (as in ``callback_leads``) keyed by the last
    ten digits of its mobile; each (month, form, mobile) keeps its first
    request.  Its response is the earliest booking of a listed meeting, not
    cancelled, made at or after the request by a customer with that mobile.
    Leads and bookings are both reduced per mobile before the join, so each
    mobile pairs its few monthly leads with its few bookings.
    """
    parts = F.split(F.col("response"), ",")
    raw = (activity.filter(F.col("category_id") == CALLBACK)
           .select("customer_id", "request", "created_at",
                   F.get(parts, 0).alias("mobile"), F.get(parts, 1).alias("name")))
    cleaned = clean_leads(raw, customers, junk)
    leads = (cleaned.select("request", F.trunc(utc_date("created_at"), "month").alias("month"),
                            digits_key(F.col("mobile")).alias("key"), "created_at")
             .filter(F.col("key").isNotNull())
             .groupBy("month", "request", "key").agg(F.min("created_at").alias("lead_at")))
    owners = (customers.select(digits_key(F.col("mobile")).alias("key"), "customer_id")
              .filter(F.col("key").isNotNull() & F.col("customer_id").isNotNull()).distinct())
    booked = (bookings.filter(F.col("meeting_name").isin(list(meetings))
                              & ~F.coalesce(F.col("is_cancelled"), F.lit(False))
                              & F.col("customer_id").isNotNull())
              .select("customer_id", F.col("created_at").alias("booked_at"))
              .join(owners, "customer_id")
              .select("key", "booked_at").distinct())
    answered = (leads.join(booked, "key")
                .filter(F.col("booked_at") >= F.col("lead_at"))
                .groupBy("month", "request", "key")
                .agg(F.min("booked_at").alias("first_booking")))
    joined = leads.join(answered, ["month", "request", "key"], "left")
    hours = (F.unix_micros("first_booking") - F.unix_micros("lead_at")) / F.lit(3600 * 1_000_000.0)
    return joined.groupBy("month", "request").agg(
        F.count(F.lit(1)).cast("bigint").alias("leads"),
        F.count("first_booking").cast("bigint").alias("booked"),
        F.percentile_approx(hours, 0.5, 10000).cast("double").alias("median_hours"))


def _t(spark, tables_dir) -> Tables:
    ensure_utc(spark)
    return Tables(spark, tables_dir)


def callback_leads_job(spark, tables_dir, day=DEFAULT_DAY, forms=None, junk=DEFAULT_JUNK):
    t = _t(spark, tables_dir)
    return callback_leads(t.activity, t.customers, day, forms, junk)


def callback_leads_by_form_job(spark, tables_dir, as_of=DEFAULT_AS_OF, forms=None, labels=None):
    t = _t(spark, tables_dir)
    return leads_by_form(t.activity, t.customers, to_date(as_of) - dt.timedelta(days=1),
                         forms, labels)


def callback_leads_history_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return leads_history(t.activity, t.customers)


def leads_to_customer_matches_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return leads_to_customers(t.activity, t.customers)


def approx_distinct_lead_mobiles_job(spark, tables_dir):
    return approx_distinct_mobiles(_t(spark, tables_dir).activity)


_LEADS_CTE = """leads AS (
  SELECT a.request, CAST(timezone('UTC', a.created_at) AS DATE) AS day,
         split_part(a.response, ',', 1) AS mobile,
         CASE WHEN strpos(a.response, ',') > 0 THEN split_part(a.response, ',', 2) END AS name
  FROM activity a
  WHERE a.category_id = 151
    AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
   OR a.category_id = 151
    AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id
                AND c.test_tag IS NULL AND c.name IS NULL)),
clean AS (
  SELECT * FROM leads
  WHERE name IS NOT NULL AND name NOT LIKE '%test%' AND name NOT LIKE '%TEST%'
    AND name NOT LIKE '%Test%' AND name NOT LIKE '%dvvfd%' AND name NOT LIKE '%website%')"""

CALLBACK_LEADS_SQL = f"""
WITH {_LEADS_CTE}
SELECT CAST(count(DISTINCT mobile) AS BIGINT) AS leads FROM clean WHERE day = DATE '2024-06-30'
"""

CALLBACK_LEADS_BY_FORM_SQL = f"""
WITH {_LEADS_CTE},
forms AS (SELECT request AS form, CAST(row_number() OVER (ORDER BY request) AS INTEGER) AS position
          FROM (SELECT DISTINCT request FROM activity WHERE category_id = 151 AND request IS NOT NULL)),
per AS (
  SELECT f.form,
         CASE WHEN starts_with(f.form, 'Website - ') THEN substr(f.form, 11) ELSE f.form END AS label,
         f.position,
         CAST((SELECT count(DISTINCT mobile) FROM clean WHERE clean.request = f.form
               AND day = DATE '2024-06-30') AS BIGINT) AS count
  FROM forms f)
SELECT * FROM per
UNION ALL SELECT 'Total', 'Total', CAST(0 AS INTEGER), CAST(sum(count) AS BIGINT) FROM per
"""

CALLBACK_LEADS_HISTORY_SQL = f"""
WITH {_LEADS_CTE}
SELECT day, request, CAST(count(DISTINCT mobile) AS BIGINT) AS leads
FROM clean GROUP BY day, request HAVING count(DISTINCT mobile) > 0
"""

LEADS_TO_CUSTOMER_MATCHES_SQL = """
WITH l AS (
  SELECT request, CAST(timezone('UTC', created_at) AS DATE) AS day,
         CASE WHEN length(regexp_replace(split_part(response, ',', 1), '[^0-9]', '', 'g')) >= 10
              THEN right(regexp_replace(split_part(response, ',', 1), '[^0-9]', '', 'g'), 10) END AS k
  FROM activity WHERE category_id = 151),
fk AS (SELECT request, k, min(day) AS first_day FROM l GROUP BY request, k),
c AS (
  SELECT right(regexp_replace(mobile, '[^0-9]', '', 'g'), 10) AS k, max(registration_date) AS last_reg
  FROM customers WHERE length(regexp_replace(mobile, '[^0-9]', '', 'g')) >= 10 GROUP BY 1)
SELECT fk.request, CAST(count(fk.k) AS BIGINT) AS leads,
       CAST(count(*) FILTER (WHERE fk.k IS NOT NULL AND c.last_reg >= fk.first_day) AS BIGINT) AS converted
FROM fk LEFT JOIN c ON c.k = fk.k GROUP BY fk.request
"""


def lead_response_time_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return lead_response_time(t.activity, t.customers, t.bookings)


LEAD_RESPONSE_TIME_SQL = f"""
WITH {_LEADS_CTE.replace("SELECT a.request, CAST(timezone('UTC', a.created_at) AS DATE) AS day,",
                         "SELECT a.request, a.created_at, CAST(timezone('UTC', a.created_at) AS DATE) AS day,")},
l AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, request,
         right(regexp_replace(mobile, '[^0-9]', '', 'g'), 10) AS k, min(created_at) AS lead_at
  FROM clean WHERE length(regexp_replace(mobile, '[^0-9]', '', 'g')) >= 10 GROUP BY ALL),
o AS (SELECT DISTINCT right(regexp_replace(mobile, '[^0-9]', '', 'g'), 10) AS k, customer_id FROM customers
      WHERE length(regexp_replace(mobile, '[^0-9]', '', 'g')) >= 10 AND customer_id IS NOT NULL),
b AS (SELECT DISTINCT o.k, bk.created_at AS booked_at FROM bookings bk JOIN o ON o.customer_id = bk.customer_id
      WHERE bk.meeting_name IN ('Discovery Call') AND bk.is_cancelled IS NOT TRUE),
a AS (SELECT l.month, l.request, l.k, l.lead_at, min(b.booked_at) AS first_booking
      FROM l LEFT JOIN b ON b.k = l.k AND b.booked_at >= l.lead_at GROUP BY ALL)
SELECT month, request, CAST(count(*) AS BIGINT) AS leads, CAST(count(first_booking) AS BIGINT) AS booked,
       CAST(quantile_disc((epoch_us(first_booking) - epoch_us(lead_at)) / 3600000000.0, 0.5) AS DOUBLE) AS median_hours
FROM a GROUP BY month, request
"""


def assessment_matches_job(spark, tables_dir, lo=None, hi=None):
    ensure_utc(spark)
    t = Tables(spark, tables_dir)
    return assessment_matches(t.assessments, t.customers, lo, hi)
