"""Table replication: snapshots, stringified copies, day slices, JDBC publishing.

Each table is copied by one distributed write; no rows pass through the
driver.  Writes are idempotent: a rerun replaces what the previous run
wrote, and an empty source leaves an empty target.  Upserted copies are
``sinks.keyed`` tables.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.periods import DateLike, to_date
from ..functions.text import clean_names
from ..operators.cleaning import empty_to_null
from ..session import ensure_utc, new_work_path
from ..sinks import counted_write, overwrite
from ..sources.tables import Tables, path_exists

DEFAULT_AS_OF = dt.date(2024, 7, 1)
# Tables copied by the daily snapshot job.
SNAPSHOT_TABLES = ("customers", "installs", "uninstalls", "activity", "payments", "transactions",
                   "email_log", "bookings", "addresses", "uploads")
# Tables whose row and column counts the load audit reports.
AUDIT_TABLES = ("customers", "installs", "uninstalls", "app_events", "activity", "payments",
                "transactions", "email_log", "bookings", "addresses", "uploads", "landing_files")
# Personal-data columns removed before copying customers to another database.
PII_COLUMNS = ("mobile", "email", "tax_id", "tax_name")


def _copy_one(source: Tables, target_base: str, name: str, narrow: bool):
    spark = source.spark
    if not path_exists(spark, source.path(name)):
        return None if narrow else (name, False, 0, f"source table {name} not found")
    try:
        df = source.read(name)
        df = df.toDF(*clean_names(df.columns, "strip"))
        return (name, True, counted_write(df, f"{target_base}/{name}"), None)
    except Exception as exc:  # a failed table is reported, the others still load
        return (name, False, 0, f"{type(exc).__name__}: {exc}")


def snapshot_tables(source: Tables, target_base: str, names=SNAPSHOT_TABLES,
                    narrow: bool = False, parallel: int = 4) -> DataFrame:
    """Overwrite each target with its source; one failure does not stop the rest.

    Column names are cleaned (``. / , : -`` and white space removed); two
    names cleaning alike fail that table.  Up to ``parallel`` tables are
    copied at once, each by its own distributed write submitted from a driver
    thread.  Returns the load audit in list order: success, rows the target
    holds, and the error.  Absent sources are skipped when ``narrow`` is set.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(lambda n: _copy_one(source, target_base, n, narrow), names))
    audit = [r for r in results if r is not None]
    return source.spark.createDataFrame(audit, "table_name string, ok boolean, rows bigint, error string")


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text; nested values as JSON; NULL stays NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        nested = isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))
        cols.append((F.to_json(c) if nested else c.cast("string")).alias(f.name))
    return df.select(*cols)


def day_slice(df: DataFrame, day: DateLike, columns=("created_at", "last_updated_at")) -> DataFrame:
    """Rows created or updated on ``day`` (UTC), as a half-open range on the raw columns."""
    d = to_date(day)
    lo = F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp")
    hi = F.lit(dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1)).cast("timestamp")
    cond = F.lit(False)
    for c in columns:
        cond = cond | ((F.col(c) >= lo) & (F.col(c) < hi))
    return df.filter(cond)


def append_day(df: DataFrame, target: str, day: DateLike) -> DataFrame:
    """Write ``day``'s slice as partition ``load_date=day``; returns that stored partition.

    The partition's folder is replaced as a whole, so a day without rows
    leaves an empty partition.
    """
    d = to_date(day)
    path = f"{target}/load_date={d}"
    day_slice(df, d).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).withColumn("load_date", F.lit(d))


def loaded_days(spark: SparkSession, target: str) -> set[dt.date]:
    """Days whose partition exists in the day-partitioned ``target``."""
    if not path_exists(spark, target):
        return set()
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(target)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    days = set()
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("load_date="):
            days.add(dt.date.fromisoformat(name.split("=", 1)[1]))
    return days


def append_days(df: DataFrame, target: str, first: DateLike, last: DateLike) -> list[dt.date]:
    """Load every missing day of ``[first, last]``; a restart loads only what is missing."""
    done = loaded_days(df.sparkSession, target)
    start, end = to_date(first), to_date(last)
    loaded = []
    for i in range((end - start).days + 1):
        d = start + dt.timedelta(days=i)
        if d not in done:
            append_day(df, target, d)
            loaded.append(d)
    return loaded


def copy_without_pii(df: DataFrame, drop=PII_COLUMNS) -> DataFrame:
    """All columns but the personal ones, in source order; empty strings become NULL."""
    return empty_to_null(df.drop(*drop))


# --------------------------------------------------------------------------
# JDBC publishing
# --------------------------------------------------------------------------

def jdbc_column_types(schema: T.StructType) -> str:
    """``createTableColumnTypes`` for a new database table from Spark types."""
    def mapped(t: T.DataType) -> str:
        if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return "BIGINT"
        if isinstance(t, (T.DoubleType, T.FloatType)):
            return "DOUBLE"
        if isinstance(t, T.DecimalType):
            return f"DECIMAL({t.precision},{t.scale})"
        if isinstance(t, T.BooleanType):
            return "BOOLEAN"
        if isinstance(t, T.DateType):
            return "DATE"
        if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            return "TIMESTAMP"
        return "STRING"
    return ", ".join(f"{f.name} {mapped(f.dataType)}" for f in schema.fields)


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batchsize: int = 5000) -> None:
    """Create the database table if missing, then replace its rows in one transaction.

    Executors load a staging table in parallel; a single statement batch in
    the database then empties the target and copies the staging rows, so
    readers never see a half-loaded table.
    """
    props = dict(properties or {})
    staging = f"{table}__staging"
    writer = (df.write.format("jdbc").option("url", url).option("batchsize", batchsize)
              .option("createTableColumnTypes", jdbc_column_types(df.schema)))
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.option("dbtable", staging).option("truncate", "true").mode("overwrite").save()
    empty = df.limit(0)
    target_writer = empty.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("createTableColumnTypes", jdbc_column_types(df.schema))
    for k, v in props.items():
        target_writer = target_writer.option(k, v)
    target_writer.mode("append").save()
    jvm = df.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        cols = ", ".join(df.columns)
        stmt.executeUpdate(f"DELETE FROM {table}")
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    finally:
        conn.close()


def read_jdbc(spark: SparkSession, url: str, table: str, split_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table, split into ranges of ``split_column`` read in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_column:
        reader = (reader.option("partitionColumn", split_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


# --------------------------------------------------------------------------
# Audit
# --------------------------------------------------------------------------

def load_audit(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and columns of each table, one aggregate per table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("rows"),
                    F.lit(len(df.columns)).cast("bigint").alias("columns"))
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def _t(spark, tables_dir) -> Tables:
    ensure_utc(spark)
    return Tables(spark, tables_dir)


def table_snapshot_job(spark, tables_dir, names=SNAPSHOT_TABLES, narrow=False, target_base=None):
    t = _t(spark, tables_dir)
    return snapshot_tables(t, target_base or new_work_path(spark, "snapshots"), names, narrow)


def weekly_stringified_snapshot_job(spark, tables_dir, target=None):
    t = _t(spark, tables_dir)
    return overwrite(stringify(t.activity), target or new_work_path(spark, "activity_text"))


def daily_slice_append_job(spark, tables_dir, as_of=DEFAULT_AS_OF, target=None):
    t = _t(spark, tables_dir)
    day = to_date(as_of) - dt.timedelta(days=1)
    return append_day(t.activity, target or new_work_path(spark, "activity_daily"), day)


def customer_copy_without_pii_job(spark, tables_dir, jdbc_url=None, table="customers",
                                  properties=None, target=None):
    """Store the PII-free customer copy and return the stored table; also load it into ``jdbc_url`` if given."""
    copy = overwrite(copy_without_pii(_t(spark, tables_dir).customers), target or new_work_path(spark, "customer_copy"))
    if jdbc_url:
        publish_jdbc(copy, jdbc_url, table, properties)
    return copy


def load_audit_job(spark, tables_dir, names=AUDIT_TABLES):
    t = _t(spark, tables_dir)
    return load_audit({n: t.read(n) for n in names})


TABLE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, true AS ok, CAST(count(*) AS BIGINT) AS rows, CAST(NULL AS VARCHAR) AS error FROM {n}"
    for n in SNAPSHOT_TABLES)

LOAD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = '{n}') AS BIGINT) AS columns FROM {n}"
    for n in AUDIT_TABLES)

WEEKLY_STRINGIFIED_SNAPSHOT_SQL = """
SELECT CAST(id AS VARCHAR) AS id, customer_id, CAST(category_id AS VARCHAR) AS category_id, request, response,
       parameters, CAST(is_active AS VARCHAR) AS is_active,
       CAST(timezone('UTC', created_at) AS VARCHAR) AS created_at,
       CAST(timezone('UTC', last_updated_at) AS VARCHAR) AS last_updated_at
FROM activity
"""

DAILY_SLICE_APPEND_SQL = """
SELECT *, DATE '2024-06-30' AS load_date FROM activity
WHERE (created_at >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
   OR (last_updated_at >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND last_updated_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
"""

CUSTOMER_COPY_WITHOUT_PII_SQL = """
SELECT nullif(customer_id, '') AS customer_id, nullif(device_id, '') AS device_id, nullif(name, '') AS name,
  nullif(member_id, '') AS member_id, nullif(test_tag, '') AS test_tag, nullif(status, '') AS status,
  nullif(app_version, '') AS app_version, nullif(media_source, '') AS media_source, nullif(campaign, '') AS campaign,
  install_date, registration_date, assessment_date, agreement_date, discovery_booking_date, discovery_date,
  nullif(discovery_status, '') AS discovery_status, nullif(meeting_remark, '') AS meeting_remark, consultation_date,
  nullif(consultation_status, '') AS consultation_status, plan_ready_date, plan_sent_date, quarterly_date,
  nullif(quarterly_status, '') AS quarterly_status, latest_quarterly_date,
  nullif(latest_quarterly_status, '') AS latest_quarterly_status, vua, income, age,
  nullif(nationality, '') AS nationality, nullif(resident_status, '') AS resident_status, dob
FROM customers
"""
