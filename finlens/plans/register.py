"""The member compliance register and its parts.

Parts: each address's latest welcome-mail status, customers' residency with
their correspondence addresses, each customer's latest signed agreement and
latest discovery meeting.  The register joins them to member profiles and
overwrites its table on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import utc_date
from ..functions.text import clean_names
from ..operators.dedupe import latest_per_key
from ..operators.joins import left_join_nonnull
from ..session import ensure_utc, new_work_path
from ..sources.tables import Tables

# Subject line of the welcome mail.
WELCOME_SUBJECT = "Important: Welcome to the Member Community!"
AGREEMENT_CATEGORIES = (57, 59)
MEMBER_ID_CATEGORY = 64
DEFAULT_MEETINGS = ("Discovery Call",)


def welcome_mail_status(email_log: DataFrame, subject: str = WELCOME_SUBJECT,
                        aliases: dict[str, str] | None = None) -> DataFrame:
    """Latest welcome-mail response per address; a tie goes to 'Sent' over 'bounced'.

    Sent mails with the exact subject are also credited to the address's
    alias.  Copies of a log row count once.
    """
    spark = email_log.sparkSession
    resp = (email_log.filter((F.col("log_type") == "Response")
                             & F.col("subject").contains(subject)
                             & F.col("status").isin("sent", "opened", "bounced"))
            .select("email", "subject", "status", "created_at"))
    mapped = resp.select(
        "email", "created_at",
        F.when(F.col("status").isin("sent", "opened"), F.lit("Sent")).otherwise(F.col("status"))
        .alias("mail_status"))
    if aliases:
        alias_df = F.broadcast(spark.createDataFrame(list(aliases.items()), "email string, alias string"))
        credited = (resp.filter((F.col("status") == "sent") & (F.col("subject") == subject))
                    .join(alias_df, "email")
                    .select(F.col("alias").alias("email"), "created_at", F.lit("Sent").alias("mail_status")))
        mapped = mapped.unionByName(credited)
    rows = mapped.distinct()
    return latest_per_key(rows, ["email"],
                          [F.col("created_at"), (F.col("mail_status") == "Sent").cast("int")],
                          ["mail_status"])


def proof_type(proof) -> F.Column:
    low = F.lower(proof)
    return (F.when(low.contains("aadhaar"), F.lit("Aadhaar"))
            .when(low.contains("voter"), F.lit("Voter ID"))
            .otherwise(proof))


def verified_address(customers: DataFrame, addresses: DataFrame, with_type: bool = False) -> DataFrame:
    """Residents left-joined to their active correspondence addresses, proof normalised."""
    people = customers.filter(F.col("resident_status").isNotNull()).select("customer_id", "resident_status")
    addr = (addresses.filter((F.col("is_active") == F.lit(True))
                             & (F.col("address_type") == "correspondence"))
            .select("customer_id", "address_id", "address_type", "city", "postcode", "proof",
                    "proof_ref", "proof_date"))
    joined = left_join_nonnull(people, addr, "customer_id")
    pt = proof_type(F.col("proof"))
    cols = ["customer_id", "resident_status", "address_id"]
    if with_type:
        cols.append("address_type")
    out = joined.select(
        *cols, "city", "postcode", pt.alias("proof_type"), "proof_ref",
        F.when(pt.isin("Aadhaar", "Voter ID"), F.lit(None).cast("date"))
        .otherwise(F.col("proof_date")).alias("proof_date"))
    return out.distinct()


def latest_agreement(activity: DataFrame) -> DataFrame:
    """Latest active signed agreement per customer: date (UTC) and link."""
    rows = activity.filter((F.col("is_active") == F.lit(True))
                           & F.col("category_id").isin(*AGREEMENT_CATEGORIES)
                           & F.col("customer_id").isNotNull())
    best = latest_per_key(rows, ["customer_id"],
                          [F.col("created_at"), F.col("last_updated_at"), F.col("id")],
                          ["created_at", "parameters"])
    return best.select("customer_id", utc_date("created_at").alias("agreement_date"),
                       F.col("parameters").alias("agreement_link"))


def latest_meeting(bookings: DataFrame, names=DEFAULT_MEETINGS) -> DataFrame:
    """Latest-created listed meeting per customer that was neither cancelled nor rescheduled."""
    rows = bookings.filter(F.col("customer_id").isNotNull() & F.col("meeting_name").isin(list(names))
                           & ~F.coalesce(F.col("is_cancelled"), F.lit(False))
                           & ~F.coalesce(F.col("is_rescheduled"), F.lit(False)))
    best = latest_per_key(rows, ["customer_id"], [F.col("created_at"), F.col("booking_id")],
                          ["created_at", "start_time"])
    return best.select("customer_id", F.col("created_at").alias("booked_at"),
                       F.col("start_time").alias("meeting_at"))


def member_dates(activity: DataFrame) -> DataFrame:
    """UTC date of each customer's latest active member-id record."""
    rows = activity.filter((F.col("is_active") == F.lit(True))
                           & (F.col("category_id") == MEMBER_ID_CATEGORY)
                           & F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(utc_date(F.max("created_at")).alias("member_record_date"))


REGISTER_COLUMNS = [
    "customer_id", "member_id", "name", "mobile", "email", "mail_status", "resident_status",
    "address_type", "city", "proof_type", "proof_date", "agreement_date", "agreement_link",
    "member_date", "meeting_booked_at", "meeting_at", "invoice_link", "remark", "account_status",
]


def member_register(customers: DataFrame, email_log: DataFrame, addresses: DataFrame,
                    activity: DataFrame, bookings: DataFrame, transactions: DataFrame,
                    aliases: dict[str, str] | None = None,
                    test_phones: dict[str, str] | None = None) -> DataFrame:
    """One row per member and address-invoice combination, distinct.

    Every part is keyed by customer (or address) before joining, so the
    joins are one-to-one except for the intended address and invoice
    fan-out.
    """
    spark = customers.sparkSession
    members = customers.filter(F.col("member_id").isNotNull() & (F.col("member_id") != "")) \
        .select("customer_id", "member_id", "name", "mobile", "email")
    # Members match an address in any spelling, so the latest response counts over all spellings.
    mail = (welcome_mail_status(email_log.withColumn("email", F.lower("email")),
                                aliases={k.lower(): v.lower() for k, v in aliases.items()} if aliases else None)
            .filter(F.col("email").isNotNull())
            .select(F.col("email").alias("_email"), "mail_status"))
    addr = (verified_address(customers, addresses, with_type=True)
            .filter(F.col("address_id").isNotNull())
            .select("customer_id", "resident_status", "address_type", "city", "proof_type", "proof_date"))
    residents = customers.filter(F.col("resident_status").isNotNull()).select("customer_id", "resident_status")
    residency = residents.join(addr, ["customer_id", "resident_status"], "left")
    invoices = (transactions.filter((F.col("is_active") == F.lit(True)) & F.col("invoice_link").isNotNull())
                .select("customer_id", "invoice_link"))
    reg = (members.withColumn("_email", F.lower("email"))
           .transform(lambda d: left_join_nonnull(d, mail, "_email"))
           .transform(lambda d: left_join_nonnull(d, residency, "customer_id"))
           .transform(lambda d: left_join_nonnull(d, latest_agreement(activity), "customer_id"))
           .transform(lambda d: left_join_nonnull(d, latest_meeting(bookings), "customer_id"))
           .transform(lambda d: left_join_nonnull(d, member_dates(activity), "customer_id"))
           .transform(lambda d: left_join_nonnull(d, invoices, "customer_id")))
    if test_phones:
        phones = F.broadcast(spark.createDataFrame(list(test_phones.items()), "mobile string, _remark string"))
        reg = reg.join(phones, "mobile", "left")
    else:
        reg = reg.withColumn("_remark", F.lit(None).cast("string"))
    out = reg.select(
        "customer_id", "member_id", "name", "mobile", "email",
        F.coalesce("mail_status", F.lit("Not Sent")).alias("mail_status"),
        "resident_status", "address_type", "city", "proof_type", "proof_date",
        "agreement_date", "agreement_link",
        F.coalesce("member_record_date", "agreement_date").alias("member_date"),
        F.col("booked_at").alias("meeting_booked_at"), "meeting_at", "invoice_link",
        F.coalesce("_remark", F.lit("Member")).alias("remark"),
        F.when(F.col("mobile").contains("D"), F.lit("Deleted")).otherwise(F.lit("Active"))
        .alias("account_status"))
    return out.distinct()


def write_register(register: DataFrame, target: str) -> DataFrame:
    """Overwrite the register table with snake-case column names; return the stored table."""
    named = register.toDF(*clean_names(register.columns, "snake"))
    named.write.mode("overwrite").parquet(target)
    return register.sparkSession.read.parquet(target)


def _t(spark, tables_dir) -> Tables:
    ensure_utc(spark)
    return Tables(spark, tables_dir)


def welcome_mail_status_job(spark, tables_dir, subject=WELCOME_SUBJECT, aliases=None):
    return welcome_mail_status(_t(spark, tables_dir).email_log, subject, aliases)


def verified_address_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return verified_address(t.customers, t.addresses)


def latest_agreement_job(spark, tables_dir):
    return latest_agreement(_t(spark, tables_dir).activity)


def latest_meeting_job(spark, tables_dir, names=DEFAULT_MEETINGS):
    return latest_meeting(_t(spark, tables_dir).bookings, names)


def member_register_job(spark, tables_dir, target=None, aliases=None, test_phones=None):
    """Build the register and overwrite its table (by default under the shared folder)."""
    t = _t(spark, tables_dir)
    reg = member_register(t.customers, t.email_log, t.addresses, t.activity, t.bookings,
                          t.transactions, aliases, test_phones)
    return write_register(reg, target or new_work_path(spark, "member_register"))


WELCOME_MAIL_STATUS_SQL = """
WITH r AS (
  SELECT DISTINCT email, created_at, CASE WHEN status IN ('sent', 'opened') THEN 'Sent' ELSE status END AS mail_status
  FROM email_log
  WHERE log_type = 'Response' AND strpos(subject, 'Important: Welcome to the Member Community!') > 0
    AND status IN ('sent', 'opened', 'bounced')),
k AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at DESC,
                                   CASE WHEN mail_status = 'Sent' THEN 1 ELSE 0 END DESC) AS rn FROM r)
SELECT email, mail_status FROM k WHERE rn = 1
"""

VERIFIED_ADDRESS_SQL = """
SELECT DISTINCT c.customer_id, c.resident_status, a.address_id, a.city, a.postcode,
  CASE WHEN lower(a.proof) LIKE '%aadhaar%' THEN 'Aadhaar' WHEN lower(a.proof) LIKE '%voter%' THEN 'Voter ID'
       ELSE a.proof END AS proof_type,
  a.proof_ref,
  CASE WHEN lower(a.proof) LIKE '%aadhaar%' OR lower(a.proof) LIKE '%voter%' THEN NULL ELSE a.proof_date END AS proof_date
FROM customers c
LEFT JOIN addresses a ON a.customer_id = c.customer_id AND a.is_active AND a.address_type = 'correspondence'
WHERE c.resident_status IS NOT NULL
"""

LATEST_AGREEMENT_SQL = """
WITH k AS (
  SELECT customer_id, created_at, parameters,
         row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, last_updated_at DESC, id DESC,
                            parameters ASC NULLS FIRST) AS rn
  FROM activity WHERE is_active AND category_id IN (57, 59) AND customer_id IS NOT NULL)
SELECT customer_id, CAST(timezone('UTC', created_at) AS DATE) AS agreement_date, parameters AS agreement_link
FROM k WHERE rn = 1
"""

LATEST_MEETING_SQL = """
WITH k AS (
  SELECT customer_id, created_at, start_time,
         row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, booking_id DESC) AS rn
  FROM bookings
  WHERE customer_id IS NOT NULL AND meeting_name IN ('Discovery Call')
    AND is_cancelled IS NOT TRUE AND is_rescheduled IS NOT TRUE)
SELECT customer_id, created_at AS booked_at, start_time AS meeting_at FROM k WHERE rn = 1
"""

MEMBER_REGISTER_SQL = f"""
WITH mail AS ({WELCOME_MAIL_STATUS_SQL}),
addr AS (
  SELECT c.customer_id, c.resident_status, a.address_type, a.city,
    CASE WHEN lower(a.proof) LIKE '%aadhaar%' THEN 'Aadhaar' WHEN lower(a.proof) LIKE '%voter%' THEN 'Voter ID'
         ELSE a.proof END AS proof_type,
    CASE WHEN lower(a.proof) LIKE '%aadhaar%' OR lower(a.proof) LIKE '%voter%' THEN NULL ELSE a.proof_date END AS proof_date
  FROM customers c
  LEFT JOIN addresses a ON a.customer_id = c.customer_id AND a.is_active AND a.address_type = 'correspondence'
  WHERE c.resident_status IS NOT NULL),
agr AS ({LATEST_AGREEMENT_SQL}),
mtg AS ({LATEST_MEETING_SQL}),
mem AS (SELECT customer_id, CAST(timezone('UTC', max(created_at)) AS DATE) AS d FROM activity
        WHERE is_active AND category_id = 64 AND customer_id IS NOT NULL GROUP BY customer_id),
inv AS (SELECT customer_id, invoice_link FROM transactions WHERE is_active AND invoice_link IS NOT NULL)
SELECT DISTINCT c.customer_id, c.member_id, c.name, c.mobile, c.email,
  coalesce(mail.mail_status, 'Not Sent') AS mail_status, addr.resident_status, addr.address_type, addr.city,
  addr.proof_type, addr.proof_date, agr.agreement_date, agr.agreement_link,
  coalesce(mem.d, agr.agreement_date) AS member_date, mtg.booked_at AS meeting_booked_at, mtg.meeting_at,
  inv.invoice_link, 'Member' AS remark,
  CASE WHEN strpos(c.mobile, 'D') > 0 THEN 'Deleted' ELSE 'Active' END AS account_status
FROM customers c
LEFT JOIN mail ON lower(mail.email) = lower(c.email)
LEFT JOIN addr ON addr.customer_id = c.customer_id
LEFT JOIN agr ON agr.customer_id = c.customer_id
LEFT JOIN mtg ON mtg.customer_id = c.customer_id
LEFT JOIN mem ON mem.customer_id = c.customer_id
LEFT JOIN inv ON inv.customer_id = c.customer_id
WHERE c.member_id IS NOT NULL AND c.member_id <> ''
"""
