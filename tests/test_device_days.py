"""Device sets stored day by day give the same report as a full run, and a new day reads only its own rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from finlens.functions.periods import Window
from finlens.plans import adoption
from finlens.plans.device_days import DeviceDays
from finlens.sources.tables import Tables


def test_days_added_one_by_one_equal_a_full_run(spark, data_dir, scratch):
    t, v = Tables(spark, f"{data_dir}/sf0.01"), "2.5.0"
    days = [dt.date(2024, 6, d) for d in (27, 28, 29, 30)]
    store = DeviceDays(spark, os.path.join(scratch, "days"))
    store.add(t.installs, t.uninstalls, t.app_events, Window.of("1970-01-01", days[0]))
    for day in days:
        today = Window.day(day)
        events = t.app_events.filter(today.contains(F.to_date("received_at")))
        # Only the day's own rows are passed on, and one day comes twice.
        for _ in range(1 + (day == days[1])):
            store.add(t.installs.filter(today.contains("install_date")), t.uninstalls.filter(today.contains("event_date")), events, today)
    store.add(t.installs, t.uninstalls, t.app_events, Window.of("2024-07-01", None))
    numbers = store.numbers().agg(F.count(F.lit(1)), F.count_distinct("device_id"), F.count_distinct("number"), F.max("number") + 1).first()
    assert len(set(numbers)) == 1
    got = store.report(t.customers, "2023-07-01", "2024-06-30", v).orderBy("report_date").collect()
    assert got == adoption.report_history(t, "2023-07-01", "2024-06-30", v).orderBy("report_date").collect()
    assert any(r.upgrades_added for r in got) and any(r.fresh_added for r in got)
