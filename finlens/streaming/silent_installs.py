"""Installs whose device sends no event within a day, found while both tables arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_utc, new_work_path
from . import run_to_end, table_stream

INSTALL = ["device_id", "install_time"]


def install_signs(installs: DataFrame, app_events: DataFrame, forget_after: str | None = None) -> DataFrame:
    """Every install as it arrives with ``heard`` false, and again with ``heard`` true for each event that proves its device alive.

    An event counts from the install to 24 hours after it, if received at most 72
    hours after the install.  Whichever side arrives first waits for the other in
    the join's state.  On an endless stream, set ``forget_after`` (such as '7
    days') to drop rows from the state once both streams have passed them by that
    much; rows that arrive later still are then ignored.  Without it nothing is
    ever forgotten, and the result is the same for any order of arrival.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    events = (app_events.filter(F.col("device_id").isNotNull() & (delay <= 72 * 3600 * 1_000_000))
              .select(F.col("device_id").alias("_device"), "event_time", "received_at"))
    joined = installs.select(*INSTALL)
    if forget_after:
        events, joined = events.withWatermark("event_time", forget_after), joined.withWatermark("install_time", forget_after)
    heard = joined.join(events, F.expr("""device_id = _device AND event_time >= install_time
        AND event_time <= install_time + INTERVAL 24 HOURS AND received_at <= install_time + INTERVAL 72 HOURS"""))
    nothing = F.lit(None).cast("string")
    return (installs.select(*INSTALL, "media_source", "campaign", F.lit(False).alias("heard"))
            .unionByName(heard.select(*INSTALL, nothing.alias("media_source"), nothing.alias("campaign"), F.lit(True).alias("heard"))))


def settled(signs: DataFrame) -> DataFrame:
    """One row per install: whether it was heard of, with the source and campaign of one of its rows."""
    origin = F.max(F.when(~F.col("heard"), F.struct("media_source", "campaign")))
    return signs.groupBy(*INSTALL).agg(origin.alias("_from"), F.max("heard").alias("heard")).select(*INSTALL, "_from.*", "heard")


def silent_installs(signs: DataFrame) -> DataFrame:
    """Installs without any proof of life."""
    return settled(signs).filter(~F.col("heard")).drop("heard")


def write_signs(base: str):
    """A ``foreachBatch`` sink with one folder per batch, which a replayed batch replaces; repeats within a batch are stored once."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{base}/batch={batch_id:012d}")
    return apply


def stream_silent_installs_job(spark, tables_dir, work=None, forget_after=None, files_per_batch=None):
    """Run both streams to their end, then give the installs still without a verdict theirs."""
    ensure_utc(spark)
    work = work or new_work_path(spark, "stream_silent_installs")
    signs = install_signs(table_stream(spark, tables_dir, "installs", files_per_batch),
                          table_stream(spark, tables_dir, "app_events", files_per_batch), forget_after)
    run_to_end(signs.writeStream.foreachBatch(write_signs(f"{work}/signs")), f"{work}/checkpoint")
    return silent_installs(spark.read.schema(signs.schema).parquet(f"{work}/signs"))


STREAM_SILENT_INSTALLS_SQL = """
SELECT device_id, install_time, max(media_source) AS media_source, max(campaign) AS campaign FROM installs i
WHERE NOT EXISTS (FROM app_events e WHERE e.device_id = i.device_id AND event_time >= install_time
  AND event_time <= install_time + INTERVAL 24 HOUR AND received_at <= install_time + INTERVAL 72 HOUR)
GROUP BY device_id, install_time
"""
