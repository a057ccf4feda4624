"""Sinks and replication: reruns change nothing, partitions stay isolated, failures are reported."""

import datetime as dt
import os
from pathlib import Path

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from finlens.plans import replication
from finlens.sinks.keyed import KeyedTable
from finlens.sources.tables import Tables

ACT = ("id long, customer_id string, category_id int, request string, response string, parameters string, "
       "is_active boolean, created_at timestamp, last_updated_at timestamp")


def act_rows(spark, rows):
    full = [(i, c, 1, None, None, p, True, t, u) for i, c, p, t, u in rows]
    return spark.createDataFrame(full, ACT)


def files_of(table):
    return {part: folder and sorted(p.name for p in Path(table.base, folder).glob("*.parquet")) for part, folder in table.part_folders().items()}


def test_upsert_zero_one_and_rerun(spark, scratch):
    t0 = dt.datetime(2024, 6, 1)
    target = act_rows(spark, [(1, "a", "x", t0, t0), (2, "b", "y", t0, t0), (2, "b", "y", t0, t0), (None, "n", "w", t0, t0)])
    changes = act_rows(spark, [(2, "b", "z", t0, dt.datetime(2024, 6, 30)), (None, "n", "v", t0, t0), (7, "c", "new", t0, t0)])
    table = KeyedTable.create(target, os.path.join(scratch, "copy"), ["id"], parts=8)
    assert sorted(r.parameters for r in table.upsert(changes.limit(0)).collect()) == ["w", "x", "y", "y"]
    first = table.upsert(changes)
    again = table.upsert(changes)
    assert sorted(r.parameters for r in first.collect()) == sorted(r.parameters for r in again.collect()) == ["new", "v", "x", "z"]
    empty = KeyedTable.create(target.limit(0), os.path.join(scratch, "empty"), ["id"])
    assert empty.read().columns == target.columns and empty.read().count() == 0
    assert sorted(r.parameters for r in empty.upsert(changes).collect()) == ["new", "v", "z"]


def test_upsert_rewrites_only_changed_parts(spark, scratch):
    t0 = dt.datetime(2024, 6, 1)
    table = KeyedTable.create(act_rows(spark, [(i, "a", "old", t0, t0) for i in range(400)]), os.path.join(scratch, "copy"), ["id"], parts=16)
    before, reader = files_of(table), table.read()
    table.upsert(act_rows(spark, [(11, "a", "new", t0, t0), (11, "a", "new", t0, t0)]))
    after = files_of(table)
    assert sum(before[part] != after[part] for part in range(16)) == 1
    assert table.read().groupBy("parameters").count().orderBy("parameters").collect() == [("new", 2), ("old", 399)]
    # A reader that began before keeps its version; a write that never committed shows nowhere.
    assert reader.filter("parameters = 'old'").count() == 400
    table._write(act_rows(spark, [(12, "a", "lost", t0, t0)]), ["id"], 16)
    assert table.read().filter("parameters = 'lost'").isEmpty()


def test_append_day_replaces_only_its_partition(spark, scratch):
    t = dt.datetime
    df = act_rows(spark, [(1, "a", "x", t(2024, 6, 29, 5), t(2024, 6, 29, 5)),
                          (2, "b", "y", t(2024, 6, 1), t(2024, 6, 30, 23, 59)),
                          (3, "c", "z", t(2024, 6, 30, 0), t(2024, 6, 30, 0))])
    target = os.path.join(scratch, "daily")
    replication.append_day(df, target, dt.date(2024, 6, 29))
    replication.append_day(df, target, dt.date(2024, 6, 30))
    again = replication.append_day(df, target, dt.date(2024, 6, 30))
    assert sorted(r.id for r in again.collect()) == [2, 3]
    stored = spark.read.parquet(target)
    assert stored.count() == 3
    assert replication.append_days(df, target, dt.date(2024, 6, 29), dt.date(2024, 6, 30)) == []


def test_snapshot_continues_past_failures_and_reruns(spark, data_dir, scratch):
    src = Tables(spark, f"{data_dir}/sf0.001")
    names = ["customers", "no_such_table", "payments"]
    audit = {r.table_name: r for r in replication.snapshot_tables(src, scratch, names).collect()}
    assert audit["customers"].ok and audit["payments"].ok
    assert not audit["no_such_table"].ok and audit["no_such_table"].error
    assert audit["customers"].rows == src.customers.count()
    narrow = replication.snapshot_tables(src, scratch, names, narrow=True)
    assert sorted(r.table_name for r in narrow.collect()) == ["customers", "payments"]
    assert spark.read.parquet(f"{scratch}/payments").count() == src.payments.count()


def test_snapshot_reports_name_collision(spark, scratch):
    bad = spark.createDataFrame([(1, 2)], "`a.b` int, ab int")
    base = os.path.join(scratch, "src")
    os.makedirs(base)
    bad.write.parquet(os.path.join(base, "t.parquet"))
    audit = replication.snapshot_tables(Tables(spark, base), os.path.join(scratch, "dst"), ["t"]).first()
    assert not audit.ok and "clean" in audit.error


def test_stringify_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None, True, dt.datetime(2024, 1, 1, 10, 0, 0, 100000))],
                               "a long, b string, c boolean, d timestamp")
    r = replication.stringify(df).first()
    assert (r.a, r.b, r.c, r.d) == ("1", None, "true", "2024-01-01 10:00:00.1")


def test_copy_without_pii_blanks_only_empty_text(spark):
    df = spark.createDataFrame([("C1", "", " ", "9", "e", "t", "n")],
                               "customer_id string, device_id string, name string, mobile string, "
                               "email string, tax_id string, tax_name string")
    out = replication.copy_without_pii(df)
    assert out.columns == ["customer_id", "device_id", "name"]
    assert out.first() == ("C1", None, " ")


def test_jdbc_types_map_wide():
    df_schema = "a long, b int, c double, d decimal(18,2), e boolean, f date, g timestamp, h string"
    from pyspark.sql.types import _parse_datatype_string
    assert replication.jdbc_column_types(_parse_datatype_string(df_schema)) == (
        "a BIGINT, b BIGINT, c DOUBLE, d DECIMAL(18,2), e BOOLEAN, f DATE, g TIMESTAMP, h STRING")


def test_load_audit_counts_repeats(spark):
    df = spark.createDataFrame([(1,), (1,)], "x int")
    r = replication.load_audit({"t": df, "e": df.limit(0)}).collect()
    assert sorted((x.table_name, x.rows, x.columns) for x in r) == [("e", 0, 1), ("t", 2, 1)]
    assert F is not None


def test_counted_write_leaves_the_session_fit_for_models(spark, scratch):
    from finlens.sinks import counted_write
    df = spark.range(1000).union(spark.range(10)).repartition(7)
    assert counted_write(df, f"{scratch}/t") == spark.read.parquet(f"{scratch}/t").count() == 1010
    assert counted_write(df.limit(0), f"{scratch}/t") == 0
    rows = VectorAssembler(inputCols=["a"], outputCol="features").transform(spark.createDataFrame([(float(i), i % 2.0) for i in range(8)], "a double, label double"))
    assert len(LogisticRegression(maxIter=1).fit(rows).transform(rows).select("prediction").collect()) == 8


def test_report_rerun_keeps_one_row_per_date(spark, data_dir, scratch):
    from finlens.plans import adoption
    target = os.path.join(scratch, "reports")
    path = f"{data_dir}/sf0.001"
    adoption.adoption_report_history_job(spark, path, "2024-06-01", "2024-06-30", target=target)
    first = adoption.adoption_daily_report_job(spark, path, "2024-06-16", target=target).collect()
    again = adoption.adoption_daily_report_job(spark, path, "2024-06-16", target=target).collect()
    assert first == again and len(first) == 1
    stored = spark.read.parquet(target)
    assert stored.count() == 30 and stored.select("report_date").distinct().count() == 30
