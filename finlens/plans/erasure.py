"""Copies of the tables in which deleted customers have no personal data left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import digits_key
from ..operators.joins import left_join_nonnull
from ..session import ensure_utc, new_work_path
from ..sinks import overwrite
from ..sources.tables import Tables
from .leads import CALLBACK

#: Personal columns of each table.
PERSONAL = {
    "customers": ("name", "mobile", "email", "tax_id", "tax_name", "dob"),
    "payments": ("name", "mobile"),
    "addresses": ("line_1", "line_2", "line_3", "postcode", "proof_ref"),
    "email_log": ("email",),
    "assessments": ("mobile",),
    "activity": ("response",),
}


def is_deleted() -> Column:
    """The status says so, or the mobile carries the mark D."""
    return F.coalesce(F.col("status") == "Deleted", F.lit(False)) | F.coalesce(F.col("mobile").contains("D"), F.lit(False))


def deleted_links(customers: DataFrame, link: Column) -> DataFrame:
    """Values of ``link``, as ``_link``, that deleted customers have and no other customer has."""
    return (customers.select(link.alias("_link"), is_deleted().alias("_deleted")).filter(F.col("_link").isNotNull())
            .groupBy("_link").agg(F.every("_deleted").alias("_gone")).filter("_gone"))


def erase(table: DataFrame, columns: tuple[str, ...], matches: list[tuple[Column, DataFrame]]) -> DataFrame:
    """The same rows, with ``columns`` NULL where any of the (value, ``deleted_links``) pairs fits.

    Links are distinct, so no row is repeated; rows without a value are spread
    over the join instead of meeting in one task.
    """
    hit, rows = F.lit(False), table
    for i, (value, links) in enumerate(matches):
        found = links.select(F.col("_link").alias(f"_value{i}"), F.col("_gone").alias(f"_gone{i}"))
        rows = left_join_nonnull(rows.withColumn(f"_value{i}", value), found, f"_value{i}")
        hit = hit | F.coalesce(F.col(f"_gone{i}"), F.lit(False))
    kept = [F.when(~hit, F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns]
    return rows.select(*kept)


def erased_tables(t: Tables) -> dict[str, DataFrame]:
    """The cleaned rows of every table in ``PERSONAL``.

    Customers, payments and addresses are matched by customer id, mails by
    address, assessments by mobile, and callback requests by id or mobile.
    """
    ids = deleted_links(t.customers, F.col("customer_id"))
    mobiles = deleted_links(t.customers, digits_key(F.col("mobile")))
    emails = deleted_links(t.customers, F.lower("email"))
    callback = F.col("category_id") == CALLBACK
    matches = {name: [(F.col("customer_id"), ids)] for name in ("customers", "payments", "addresses")} | {
        "email_log": [(F.lower("email"), emails)],
        "assessments": [(digits_key(F.col("mobile")), mobiles)],
        "activity": [(F.when(callback, F.col("customer_id")), ids),
                     (F.when(callback, digits_key(F.substring_index("response", ",", 1))), mobiles)],
    }
    return {name: erase(t.read(name), columns, matches[name]) for name, columns in PERSONAL.items()}


def filled(table: DataFrame, name: str) -> DataFrame:
    """table_name, column_name and filled, the non-NULL values of each personal column; only these are read."""
    counts = table.agg(*(F.count(c).alias(c) for c in PERSONAL[name]))
    return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(
        *(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled")) for c in PERSONAL[name]))))


def erase_deleted_customers(t: Tables, target: str) -> DataFrame:
    """Write the cleaned tables under ``target`` and report values erased and kept, as counted in the written copies."""
    report = None
    for name, cleaned in erased_tables(t).items():
        copy = overwrite(cleaned, f"{target}/{name}.parquet")
        left = filled(copy, name).withColumnRenamed("filled", "kept")
        counts = (filled(t.read(name), name).join(left, ["table_name", "column_name"])
                  .select("table_name", "column_name", (F.col("filled") - F.col("kept")).alias("erased"), "kept"))
        report = counts if report is None else report.unionByName(counts)
    return report


def deleted_customer_erasure_job(spark, tables_dir, target=None):
    ensure_utc(spark)
    return erase_deleted_customers(Tables(spark, tables_dir), target or new_work_path(spark, "erased"))


def _erasure_sql() -> str:
    """Every column's counts, with the rule of its table."""
    last10 = "CASE WHEN length(regexp_replace({0}, '[^0-9]', '', 'g')) >= 10 THEN right(regexp_replace({0}, '[^0-9]', '', 'g'), 10) END"
    gone = "coalesce(status = 'Deleted', false) OR coalesce(contains(mobile, 'D'), false)"
    by_id = "customer_id IN (SELECT customer_id FROM gone)"
    by_mobile = "{0} IN (SELECT m FROM gone WHERE m IS NOT NULL AND m NOT IN (SELECT m FROM here WHERE m IS NOT NULL))"
    rules = dict.fromkeys(("customers", "payments", "addresses"), by_id) | {
        "email_log": "lower(email) IN (SELECT e FROM gone WHERE e IS NOT NULL AND e NOT IN (SELECT e FROM here WHERE e IS NOT NULL))",
        "assessments": by_mobile.format(last10.format("mobile")),
        "activity": f"category_id = 151 AND (coalesce({by_id}, false) OR {by_mobile.format(last10.format('split_part(response, chr(44), 1)'))})",
    }
    people = f"SELECT customer_id, lower(email) AS e, {last10.format('mobile')} AS m, {gone} AS g FROM customers"
    counts = "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) FILTER (coalesce({rules[t]}, false)) AS erased, "
        f"count({c}) FILTER (NOT coalesce({rules[t]}, false)) AS kept FROM {t}" for t, columns in PERSONAL.items() for c in columns)
    return f"WITH people AS ({people}), gone AS (FROM people WHERE g), here AS (FROM people WHERE NOT g)\n{counts}"


DELETED_CUSTOMER_ERASURE_SQL = _erasure_sql()
