"""Structured Streaming jobs over tables read as streams of new files.

Every query is checkpointed, so a restart resumes where the last committed
micro-batch ended.  Latest-row-per-key state lives in Spark's state store: a
streaming aggregate keeps each key's greatest row and, in update mode, emits
only the keys a micro-batch changed.  Each batch's changes are written to
their own folder named by the batch id, so a replayed batch rewrites the
same folder, and a folder is visible only once its write committed.  The
current table is the latest row per key over the change folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import populations as pop
from ..session import ensure_utc, new_work_path
from ..sinks import committed_versions, write_new_version


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream; a single-file table is picked out of its folder."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_to_end(query_builder, checkpoint: str) -> None:
    """Run a streaming query over everything available now, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# --------------------------------------------------------------------------
# Current-state tables merged per micro-batch
# --------------------------------------------------------------------------

def latest_rows(rows: DataFrame, key: str | list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """Greatest row per key by ``order``; works on batch and streaming DataFrames alike.

    The winner is the maximum of a struct (ordering fields, then all columns), so
    rows tied on ``order`` resolve the same way on every run.
    """
    cols = columns or rows.columns
    best = rows.groupBy(key).agg(F.max(F.struct(*[F.col(o).alias(f"_o_{o}") for o in order],
                                                *[F.col(c) for c in cols])).alias("_b"))
    return best.select(*[F.col("_b").getField(c).alias(c) for c in cols])


def write_changes(base: str):
    """A ``foreachBatch`` sink writing each batch's changed rows to ``base/batch=<id>``."""
    def apply(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{base}/batch={batch_id:012d}")
    return apply


def keyed_state(spark: SparkSession, base: str, key: str | list[str], order: list[str], schema) -> DataFrame:
    """The current table: latest row per key over the merged table and the change folders committed since."""
    merged = committed_versions(spark, base)[-1:]
    folders = [f"{base}/v={n:012d}" for n in merged]
    folders += [f"{base}/batch={n:012d}" for n in committed_versions(spark, base, "batch") if not merged or n >= merged[0]]
    if not folders:
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(schema).parquet(*folders)
    return latest_rows(changes, key, order, [f.name for f in schema.fields])


def merge_changes(spark: SparkSession, base: str, key: str | list[str], order: list[str], schema, folders: int = 50) -> bool:
    """Store the current table as a new base once ``folders`` change folders have gathered; tell whether it did.

    Version n holds every batch before n.  Readers use it from the moment its
    write has committed, and then only newer change folders.
    """
    since = committed_versions(spark, base)[-1:] or [0]
    batches = [n for n in committed_versions(spark, base, "batch") if n >= since[0]]
    if len(batches) < folders:
        return False
    write_new_version(keyed_state(spark, base, key, order, schema), base, version=batches[-1] + 1)
    return True


# --------------------------------------------------------------------------
# Tables that only take keys later than their latest
# --------------------------------------------------------------------------

def latest_key(spark: SparkSession, base: str, key: str, before: int) -> Column | None:
    """The greatest key that the batches before number ``before`` stored.

    Every batch holds only keys later than all earlier ones, so the newest batch
    with rows has it.
    """
    for number in reversed([n for n in committed_versions(spark, base, "batch") if n < before]):
        top = spark.read.parquet(f"{base}/batch={number:012d}").agg(F.max(key)).first()[0]
        if top is not None:
            return F.lit(top)
    return None


def append_later(build, base: str, key: str):
    """A ``foreachBatch`` sink that adds what ``build(batch, latest key)`` keeps to the table at ``base``.

    Rows and the mark they leave are one folder under the batch's number.  A
    replayed batch looks only at the batches before it, so it writes the same folder
    again and adds nothing.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        mark = latest_key(batch.sparkSession, base, key, batch_id)
        build(batch, mark).write.mode("overwrite").parquet(f"{base}/batch={batch_id:012d}")
    return apply


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def real_installs_stream(installs: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct real devices per install date and platform, as a streaming aggregate.

    Tagged devices come from the static customers table (stream-static anti
    join).  Device repeats are removed by streaming deduplication, whose
    state holds one key per (date, platform, device); the count state holds
    one row per (date, platform).
    """
    return (installs.join(pop.tagged_devices(customers), "device_id", "left_anti")
            .select("install_date", "platform", "device_id")
            .dropDuplicates(["install_date", "platform", "device_id"])
            .groupBy("install_date", "platform").agg(F.count(F.lit(1)).cast("bigint").alias("installs")))


def late_event_counts_stream(app_events: DataFrame, allowance_hours: int = 48) -> DataFrame:
    """Hourly counts per event name of rows that arrived within the allowance.

    The lateness rule is per row (arrival minus event time), so it is a
    filter; aggregation state is one row per (hour, event name).
    """
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    kept = app_events.filter(delay <= F.lit(allowance_hours * 3600 * 1_000_000))
    return (kept.groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "event_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("events")))


def _growing_counts(counts: DataFrame, keys: list[str], count: str, work: str) -> DataFrame:
    """Run a streaming count; each batch stores only the keys whose count it changed.

    Counts only grow, so the greatest of a key is the current one.
    """
    changes = f"{work}/changes"
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(write_changes(changes)), f"{work}/checkpoint")
    merge_changes(counts.sparkSession, changes, keys, [count], counts.schema)
    return keyed_state(counts.sparkSession, changes, keys, [count], counts.schema)


def stream_real_installs_job(spark, tables_dir, work=None):
    ensure_utc(spark)
    work = work or new_work_path(spark, "stream_real_installs")
    customers = spark.read.parquet(f"{tables_dir}/customers.parquet")
    agg = real_installs_stream(table_stream(spark, tables_dir, "installs"), customers)
    return _growing_counts(agg, ["install_date", "platform"], "installs", work)


def stream_late_event_counts_job(spark, tables_dir, work=None):
    ensure_utc(spark)
    work = work or new_work_path(spark, "stream_late_event_counts")
    agg = late_event_counts_stream(table_stream(spark, tables_dir, "app_events"))
    return _growing_counts(agg, ["window_start", "event_name"], "events", work)


def stream_device_current_version_job(spark, tables_dir, work=None):
    """Each device's current version kept in streaming state; devices counted per version."""
    ensure_utc(spark)
    work = work or new_work_path(spark, "stream_device_version")
    events = (table_stream(spark, tables_dir, "app_events")
              .filter(F.col("device_id").isNotNull() & F.col("app_version").isNotNull())
              .select("device_id", "event_time", "received_at", "app_version"))
    order = ["event_time", "received_at", "app_version"]
    current = latest_rows(events, "device_id", order)
    run_to_end(current.writeStream.outputMode("update").foreachBatch(write_changes(f"{work}/changes")),
               f"{work}/checkpoint")
    merge_changes(spark, f"{work}/changes", "device_id", order, events.schema)
    state = keyed_state(spark, f"{work}/changes", "device_id", order, events.schema)
    return state.groupBy("app_version").agg(F.count(F.lit(1)).cast("bigint").alias("devices"))


def stream_activity_upsert_job(spark, tables_dir, work=None):
    """Upsert activity change rows into a current-state table keyed by id."""
    ensure_utc(spark)
    work = work or new_work_path(spark, "stream_activity_upsert")
    changes = table_stream(spark, tables_dir, "activity")
    current = latest_rows(changes, "id", ["last_updated_at"])
    run_to_end(current.writeStream.outputMode("update").foreachBatch(write_changes(f"{work}/changes")),
               f"{work}/checkpoint")
    merge_changes(spark, f"{work}/changes", "id", ["last_updated_at"], changes.schema)
    return keyed_state(spark, f"{work}/changes", "id", ["last_updated_at"], changes.schema)


STREAM_REAL_INSTALLS_SQL = """
SELECT install_date, platform, CAST(count(DISTINCT device_id) AS BIGINT) AS installs FROM installs
WHERE device_id NOT IN (SELECT device_id FROM customers WHERE test_tag IS NOT NULL AND device_id IS NOT NULL)
GROUP BY ALL
"""

STREAM_LATE_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start, event_name, CAST(count(*) AS BIGINT) AS events
FROM app_events WHERE received_at - event_time <= INTERVAL 48 HOUR GROUP BY ALL
"""

STREAM_DEVICE_CURRENT_VERSION_SQL = """
WITH k AS (SELECT device_id, app_version, row_number() OVER (PARTITION BY device_id
             ORDER BY event_time DESC, received_at DESC, app_version DESC) AS rn
           FROM app_events WHERE device_id IS NOT NULL AND app_version IS NOT NULL)
SELECT app_version, CAST(count(*) AS BIGINT) AS devices FROM k WHERE rn = 1 GROUP BY ALL
"""

STREAM_ACTIVITY_UPSERT_SQL = """
SELECT * FROM activity QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_at DESC) = 1
"""
