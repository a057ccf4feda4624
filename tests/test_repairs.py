"""Jobs on hand-built rows: NULL groups, long chains, empty days, odd JSON, sessions and refunds."""

import datetime as dt

from pyspark.sql import functions as F
from finlens.operators.components import connected_components
from finlens.plans import analytics, models, payments, register, replication
from finlens.streaming import keyed_state, merge_changes
from tests.oracle import assert_same, duck


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_components_of_long_chains(spark):
    chain = spark.range(900).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    more = spark.createDataFrame([(2000, 2001), (3000, 3000), (None, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain.unionByName(more)).collect()}
    assert got == {**{i: 0 for i in range(901)}, 2000: 2000, 2001: 2000, 3000: 3000}


def test_empty_days_leave_empty_partitions(spark, scratch):
    rows = spark.createDataFrame([(1, ts("2024-06-30T05:00:00"), ts("2024-06-30T05:00:00"))], "id long, created_at timestamp, last_updated_at timestamp")
    assert replication.append_day(rows.limit(0), f"{scratch}/t", "2024-06-30").count() == 0
    assert replication.append_day(rows, f"{scratch}/t", "2024-06-30").count() == 1
    assert replication.append_day(rows.limit(0), f"{scratch}/t", "2024-06-30").count() == 0
    assert spark.read.parquet(f"{scratch}/t").count() == 0


def test_unfinished_batches_are_not_read(spark, scratch):
    rows = spark.createDataFrame([("a", 1)], "id string, t int")
    rows.write.parquet(f"{scratch}/s/batch=000000000000")
    rows.withColumn("t", F.lit(2)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/s/batch=000000000001")
    assert [r.t for r in keyed_state(spark, f"{scratch}/s", "id", ["t"], rows.schema).collect()] == [1]


def test_one_mail_status_for_all_spellings(spark, data_dir):
    log = spark.createDataFrame([("A@x", "sent", ts("2024-01-01T00:00:00")), ("a@x", "bounced", ts("2024-01-02T00:00:00"))], "email string, status string, created_at timestamp")
    log = log.select("email", F.lit(register.WELCOME_SUBJECT).alias("subject"), F.lit("Response").alias("log_type"), "status", "created_at", F.lit(1).alias("log_id"))
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    member = read("customers").filter("member_id <> ''").limit(1).withColumn("email", F.lit("a@X")).cache()
    got = register.member_register(member, log, read("addresses").limit(0), read("activity").limit(0), read("bookings").limit(0), read("transactions").limit(0))
    assert [r.mail_status for r in got.collect()] == ["bounced"]


def test_forecast_weighs_the_whole_history(spark):
    first = dt.date(2024, 1, 1)
    rows = [(first + dt.timedelta(days=i), "s", 10 + (i % 7)) for i in range(98)]
    got = models.seasonal_forecast(spark.createDataFrame(rows, "install_date date, media_source string, installs long")).collect()
    assert len(got) == 14 and all(abs(r.forecast - (10 + (r.day - first).days % 7)) < 1e-9 for r in got)


def test_sessions_join_across_midnight(spark):
    rows = [("d", ts(t), n) for t, n in (("2024-01-01T23:40:00", "a"), ("2024-01-01T23:40:00", "a"), ("2024-01-02T00:10:00", "b"), ("2024-01-02T00:40:00", "a"), ("2024-01-02T01:10:01", "c"))] + [(None, ts("2024-01-01T00:00:00"), "a")]
    got = analytics.app_sessions(spark.createDataFrame(rows, "device_id string, event_time timestamp, event_name string")).orderBy("started_at").collect()
    assert [(r.events, r.event_names) for r in got] == [(3, 2), (1, 1)]


def test_refunds_find_their_credit(spark):
    columns = "id long, transaction_id string, source string, transaction_type string, payment_status string, merchant_transaction_id string, description string, amount decimal(18,2), is_active boolean, is_success boolean, created_at timestamp"
    from decimal import Decimal as D
    row = lambda i, kind, key, text, amount, day: (i, "t", "pg_alpha", kind, "completed", key, text, D(amount), True, True, ts(f"2024-01-0{day}T00:00:00"))
    ledger = spark.createDataFrame([row(1, "credit", "MT12", None, 100, 2), row(2, "credit", "MT12", None, 50, 1), row(3, "debit", None, "Refund for order R1 / MT12 late", 30, 3), row(4, "debit", None, "no id", 5, 3)], columns)
    issued = spark.createDataFrame([(9, "Refund / MT12", D(20), "completed"), (10, "Refund / MT1", D(7), "completed"), (11, "MT12", D(1), "failed")], "refund_id long, description string, amount decimal(18,2), payment_status string")
    got = {r.refund_id: (r.pay_key, r.credit_id, int(r.credited), int(r.refunded)) for r in payments.refund_reconciliation(ledger, issued).collect()}
    assert got == {3: ("MT12", 2, 150, 50), 9: ("MT12", 2, 150, 50), 4: (None, None, 0, 5), 10: ("MT1", None, 0, 7)}


def test_new_jobs_match_their_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        path = f"{data_dir}/{folder}"
        for job, sql in ((analytics.version_flow_split_job, analytics.VERSION_FLOW_SPLIT_SQL), (analytics.app_sessions_job, analytics.APP_SESSIONS_SQL),
                         (payments.refund_reconciliation_job, payments.REFUND_RECONCILIATION_SQL)):
            assert_same(job(spark, path), duck(path), sql)


def test_merged_changes_give_the_same_table(spark, scratch):
    base, schema = f"{scratch}/changes", "id long, t long"
    for batch, rows in enumerate([[(1, 1), (2, 1)], [(1, 2)], [(3, 5)]]):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/batch={batch:012d}")
    fields = spark.createDataFrame([], schema).schema

    def table():
        return sorted(tuple(r) for r in keyed_state(spark, base, "id", ["t"], fields).collect())

    before = table()
    assert before == [(1, 2), (2, 1), (3, 5)]
    assert not merge_changes(spark, base, "id", ["t"], fields, folders=4)
    assert merge_changes(spark, base, "id", ["t"], fields, folders=3) and table() == before
    spark.createDataFrame([(2, 7)], schema).write.parquet(f"{base}/batch={3:012d}")
    assert table() == [(1, 2), (2, 7), (3, 5)]


def test_quality_tables_of_repeated_bad_events(spark):
    rows = [("d", 5, 9), ("d", 5, 9), (None, 5, 9), (None, 5, 9), ("e", 10, 9)]
    events = (spark.createDataFrame(rows, "device_id string, e long, r long")
              .selectExpr("device_id", "timestamp_seconds(e) AS event_time", "timestamp_seconds(r) AS received_at", "'1.0' AS app_version"))
    summary, quarantine, clean = analytics.app_events_quality(events)
    assert sorted(r.reason for r in quarantine.collect()) == ["future_event", "no_device", "no_device"]
    assert [r.device_id for r in clean.collect()] == ["d"]
    assert [(r.rows, r.repeats) for r in summary.collect()] == [(5, 2)]


def test_a_heavy_device_is_split_in_the_event_join(spark):
    """With low limits, adaptive execution must split the partition of a device that has most events."""
    installs = spark.range(200).selectExpr("CAST(id AS STRING) AS device_id", "TIMESTAMP '2024-05-01 00:00:00' AS install_time")
    events = (spark.range(60_000).selectExpr("CAST(IF(id % 10 > 0, 0, id % 200) AS STRING) AS device_id", "id",
                                             "TIMESTAMP '2024-05-01 01:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 900) AS event_time")
              .selectExpr("device_id", "event_time", "sha2(CAST(id AS STRING), 256) AS event_name", "CAST(NULL AS STRING) AS customer_id").repartition(8))
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        found = models.early_event_features(installs, events, 24)
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
