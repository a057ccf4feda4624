"""Running maxima, code labels, assessments matched by phone and the uploads function, on small made-up rows."""

import datetime as dt
import json
import random
from finlens.plans import features, leads
from finlens.sources.tables import Tables


def test_assessments_match_live_customers_by_phone(spark):
    def at(day):
        return dt.datetime(2024, 6, day, 23, 30)

    assessments = spark.createDataFrame(
        [(1, "9000000001", at(1)), (1, "9000000001", at(1)), (2, "+91 9000000001", at(1)), (3, "90000 00002", at(1)), (4, None, at(1)),
         (5, "9000000003", at(2)), (6, "9000000001", None), (7, "9000000004", at(2))], "assessment_id long, mobile string, generated_at timestamp")
    customers = spark.createDataFrame(
        [("A", "+91 9000000001", None, "Live"), ("B", "9000000001", None, "Live"), ("C", "9000000003", "QA", "Live"), ("D", "9000000004", None, "Deleted"),
         ("E", None, None, "Live"), ("F", "9000000002", None, "Live")], "customer_id string, mobile string, test_tag string, status string")
    days = {r.day.day: (r.assessments, r.matched, r.matched_mobiles) for r in leads.assessment_matches(assessments, customers).collect()}
    assert days == {1: (4, 3, 2), 2: (2, 0, 0)}
    assert [r.day.day for r in leads.assessment_matches(assessments, customers, "2024-06-02").collect()] == [2]


def test_uploads_table_function(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.01")
    features.register_uploads(tables)
    assert spark.sql("SELECT * FROM locker_uploads()").count() == tables.uploads.count()
    june = tables.uploads.filter("uploaded_at >= '2024-06-01' AND uploaded_at < '2024-06-16'").count()
    assert june and spark.sql("SELECT role FROM locker_uploads(TIMESTAMP '2024-06-01', until => TIMESTAMP '2024-06-16')").count() == june
