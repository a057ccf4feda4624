"""The engagement table on small made-up tables with repeated rows in each."""

import datetime as dt

from finlens.plans.engagement import customer_engagement


def test_one_row_per_real_customer(spark):
    def t(day, hour=0):
        return dt.datetime(2024, 6, day, hour)

    def table(rows, schema):
        return spark.createDataFrame(rows + rows[:2], schema).repartition(3)

    customers = table([("A", None), ("B", None), ("Q", "QA"), ("a", None)], "customer_id string, test_tag string")
    events = table([("A", t(1, 23)), ("A", t(2)), ("A", t(2, 5)), ("Q", t(3)), (None, t(4)), ("gone", t(5))], "customer_id string, event_time timestamp")
    payments = table([("A", 1, 100.5, "Completed", False), ("A", 2, 100.5, "Completed", False), ("A", 3, 7.0, "completed", False),
                      ("A", 4, 9.0, "Completed", True), (None, 5, 1.0, "Completed", False)],
                     "customer_id string, payment_id long, payment double, payment_status string, is_refund boolean")
    bookings = table([(1, "A", t(9), None, None), (2, "A", t(10), False, False), (3, "A", t(11), True, None), (4, "A", t(12), None, True), (5, None, t(13), None, None)],
                     "booking_id long, customer_id string, start_time timestamp, is_cancelled boolean, is_rescheduled boolean")
    uploads = table([(1, "A"), (2, "A"), (3, "a"), (4, None)], "upload_id long, customer_id string")
    rows = {r.customer_id: r[1:] for r in customer_engagement(customers, events, payments, bookings, uploads).collect()}
    assert rows == {"A": (2, t(2, 5), 2, 201.0, 2, t(10), 2), "B": (0, None, 0, 0.0, 0, None, 0), "a": (0, None, 0, 0.0, 0, None, 1)}
