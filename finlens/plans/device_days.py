"""The adoption report kept up to date day by day, from sets of devices.

Each day's installs, uninstalls and events are stored as sets of devices: per kind
of set, 64 numbered devices share one word, a bit each.  Sets of several days merge
with OR, and differences and intersections are bit operations, so the whole history
follows from the stored words and the current customers.  A new day reads only the
rows that arrived on it.

    <base>/numbers/<batch>      the number of each device, given when it is first seen
    <base>/days/arrived=<date>  day, kind, slot (number / 64) and word of the batch from that date on
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as Frame
from pyspark.sql import functions as F

from ..functions.periods import DateLike, Window, utc_date
from ..operators.joins import left_join_nonnull
from ..session import ensure_utc, new_work_path
from ..sinks import overwrite
from ..sources.tables import Tables, path_exists
from . import adoption

#: Tasks that number new devices side by side.
SHARES = 64


def _word() -> Column:
    """All devices of a group as bits of one word."""
    return F.bit_or(F.expr("shiftleft(1L, cast(number % 64 as int))")).alias("word")


def _slot() -> Column:
    return F.expr("number div 64").alias("slot")


def _size(word: Column) -> Column:
    return F.coalesce(F.sum(F.bit_count(word)), F.lit(0))


class DeviceDays:
    """Stored device sets at ``base``; one writer at a time."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def add(self, installs: DataFrame, uninstalls: DataFrame, app_events: DataFrame, arrived: Window) -> None:
        """Store the rows that arrived on the days of ``arrived`` as one batch.

        Events count by arrival, so late ones join the set of their own day with
        the batch that brings them.  Adding a batch again replaces it.
        """
        received = F.col("received_at") >= F.lit(dt.datetime.combine(arrived.lo, dt.time())).cast("timestamp")
        if arrived.hi is not None:
            received = received & (F.col("received_at") < F.lit(dt.datetime.combine(arrived.hi, dt.time())).cast("timestamp"))
        installed = installs.filter(arrived.contains("install_date")).withColumn("day", F.col("install_date"))
        gone = uninstalls.filter(arrived.contains("event_date")).withColumn("day", F.col("event_date"))
        seen = app_events.filter(received & F.col("app_version").isNotNull())
        kinds = F.explode(F.array(F.lit("installed"), F.concat(F.lit("installed "), "platform")))
        rows = (installed.select("day", kinds.alias("kind"), "device_id")
                .unionByName(gone.select("day", F.lit("uninstalled").alias("kind"), "device_id"))
                .unionByName(seen.select(utc_date("event_time").alias("day"), F.concat(F.lit("version "), "app_version").alias("kind"), "device_id")))
        rows = overwrite(rows.filter(F.col("device_id").isNotNull() & F.col("kind").isNotNull()).distinct(), new_work_path(self.spark, "device_rows"))
        self._number(rows.select("device_id").distinct())
        words = rows.join(self.numbers(), "device_id").groupBy("day", "kind", _slot()).agg(_word())
        overwrite(words, f"{self.base}/days/arrived={arrived.lo}")

    def numbers(self) -> DataFrame:
        path, schema = f"{self.base}/numbers", "device_id string, number long"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def _number(self, devices: DataFrame) -> None:
        """Number the devices that have none, without gaps.

        Shares of them are ranked side by side and placed one behind the other; only
        the sizes of the shares are gathered.
        """
        new = (devices.join(self.numbers(), "device_id", "left_anti").withColumn("share", F.pmod(F.xxhash64("device_id"), F.lit(SHARES)))
               .withColumn("rank", F.row_number().over(Frame.partitionBy("share").orderBy("device_id"))))
        new = overwrite(new, new_work_path(self.spark, "new_devices"))
        start, starts = self.numbers().agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0], []
        for share, size in new.groupBy("share").count().orderBy("share").collect():
            starts.append((share, start))
            start += size
        if starts:
            placed = new.join(F.broadcast(self.spark.createDataFrame(starts, "share long, start long")), "share")
            (placed.select("device_id", (F.col("start") + F.col("rank") - 1).alias("number"))
             .write.parquet(f"{self.base}/numbers/{uuid.uuid4().hex}"))

    def sets(self) -> DataFrame:
        """day, kind, slot and word, over all batches."""
        return self.spark.read.parquet(f"{self.base}/days").groupBy("day", "kind", "slot").agg(F.bit_or("word").alias("word"))

    def report(self, customers: DataFrame, first: DateLike, last: DateLike, v: str = adoption.DEFAULT_VERSION) -> DataFrame:
        """The daily adoption report for every day of ``[first, last]``, as customers are today."""
        periods = adoption.Periods.each_day(first, last)
        sets = overwrite(self.sets(), new_work_path(self.spark, "device_sets"))
        owned = left_join_nonnull(customers.select("customer_id", "device_id", "test_tag", "status", "app_version", "install_date"),
                                  self.numbers(), "device_id").withColumn("slot", F.expr("number div 64"))
        owned = overwrite(owned, new_work_path(self.spark, "numbered_customers"))

        def bits(condition: Column) -> Column:
            return F.coalesce(F.bit_or(F.when(condition, F.expr("shiftleft(1L, cast(number % 64 as int))"))), F.lit(0))

        tagged = F.col("test_tag").isNotNull()
        owners = owned.filter(F.col("number").isNotNull()).groupBy("slot").agg(
            bits(tagged).alias("tagged"), bits(~tagged).alias("untagged"), bits(~tagged & (F.col("status") == "Live")).alias("live"))

        # Over all days: devices on the version, on a lower one, and uninstalled.
        version = F.when(F.col("kind").startswith("version "), F.substring("kind", 9, 1000))
        ever = sets.groupBy("slot").agg(*[F.coalesce(F.bit_or(F.when(c, F.col("word"))), F.lit(0)).alias(name) for name, c in {
            "on_version": version == v, "lower": version < v, "gone": F.col("kind") == "uninstalled"}.items()])
        ever = ever.join(owners, "slot", "full").fillna(0)
        ever = overwrite(ever, new_work_path(self.spark, "device_words"))

        def without(a: str, b: str) -> Column:
            return F.col(a).bitwiseAND(F.bitwise_not(F.col(b)))

        dated = sets.filter(periods.window.contains("day")).join(ever, "slot").withColumnRenamed("day", "report_date")
        # Devices whose owners are all test accounts.
        dated = dated.withColumn("only_tagged", without("tagged", "untagged"))
        counts = dated.groupBy("report_date").agg(*[_size(F.when(F.col("kind") == kind, without("word", out))).alias(name) for name, kind, out in (
            ("installs", "installed", "tagged"), ("ios_installs", "installed ios", "only_tagged"),
            ("android_installs", "installed android", "only_tagged"), ("uninstalls", "uninstalled", "only_tagged"))])

        upgraded = F.col("on_version").bitwiseAND(F.col("lower")).bitwiseAND(F.col("live"))
        before = F.coalesce(F.bit_or("word").over(Frame.partitionBy("slot").orderBy("day").rowsBetween(Frame.unboundedPreceding, -1)), F.lit(0))
        firsts = sets.filter(F.col("kind") == f"version {v}").withColumn("before", before).select("slot", "day", without("word", "before").alias("word"))
        upgrades = (firsts.filter(periods.window.contains("day")).join(ever, "slot").groupBy(F.col("day").alias("report_date"))
                    .agg(_size(F.col("word").bitwiseAND(upgraded)).alias("upgrades_added")))

        none_gone = ever.agg(F.coalesce(F.bit_or("gone"), F.lit(0)) == 0).first()[0]
        flags = left_join_nonnull(owned, ever.select("slot", "gone", without("on_version", "lower").alias("fresh")), "slot")
        place = F.expr("cast(number % 64 as int)")
        kept = F.when(F.col("device_id").isNotNull(), F.coalesce(F.getbit("gone", place), F.lit(0)) == 0).otherwise(F.lit(none_gone))
        on_v = flags.filter(~tagged & (F.col("status") == "Live") & (F.col("app_version") == v) & F.col("customer_id").isNotNull() & kept)
        fresh = on_v.select("customer_id", "install_date", (F.coalesce(F.getbit("fresh", place), F.lit(0)) == 1).alias("fresh"))
        added = (fresh.filter(F.col("fresh") & periods.window.contains("install_date")).groupBy(F.col("install_date").alias("report_date"))
                 .agg(F.count_distinct("customer_id").alias("fresh_added")))

        on_version, all_fresh = fresh.agg(F.count_distinct("customer_id"), F.count_distinct(F.when(F.col("fresh"), F.col("customer_id")))).first()
        totals = {"active_on_version": F.lit(on_version), "fresh_total": F.lit(all_fresh), "upgrades_total": F.lit(ever.agg(_size(upgraded)).first()[0])}
        return adoption.assemble_report(periods.calendar(self.spark), [counts, adoption.milestones_by(customers, periods), upgrades, added], totals)


def adoption_by_device_days_job(spark, tables_dir, first=dt.date(2023, 7, 1), last=adoption.DEFAULT_DAY, v=adoption.DEFAULT_VERSION, base=None):
    """Bring the stored device sets up to date and report the history from them.

    Without a store at ``base`` all past arrivals are added first, then the days since ``last`` as a daily run would.
    """
    ensure_utc(spark)
    t = Tables(spark, tables_dir)
    store = DeviceDays(spark, base or new_work_path(spark, "device_days"))
    if not path_exists(spark, f"{store.base}/days"):
        store.add(t.installs, t.uninstalls, t.app_events, Window.of("1970-01-01", last))
    store.add(t.installs, t.uninstalls, t.app_events, Window.of(last, None))
    return store.report(t.customers, first, last, v)
