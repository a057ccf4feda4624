"""Install-level models: uninstall risk, registration propensity, and an install forecast.

Models are Spark ML pipelines (indexing, one-hot encoding, logistic
regression) trained on executors; features are grouped aggregates of each
device's first install and its early app events.  Events are joined to one
row per device, which is stored first: only over a stored side can adaptive
execution split the partition of a device with very many events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import Window
from ..operators import populations as pop
from ..session import ensure_utc, new_work_path
from ..sinks import overwrite
from ..sources.tables import Tables

TRAIN_BEFORE = dt.date(2024, 5, 1)
SCORE_WINDOW = Window.of(dt.date(2024, 5, 1), dt.date(2024, 6, 1))
CATEGORICAL = ("platform", "media_source", "country_code", "app_version")
# Event names counted as features.
FEATURE_EVENTS = ("app_open", "screen_view", "login", "logout", "dashboard_view", "plan_view",
                  "goal_created", "doc_upload", "doc_locker_open", "payment_start", "payment_success",
                  "callback_request")


def first_installs(installs: DataFrame) -> DataFrame:
    """Each device's earliest install row by install time."""
    cols = ["install_time", "install_date", *CATEGORICAL]
    first = installs.groupBy("device_id").agg(F.min(F.struct(*cols)).alias("f"))
    return first.select("device_id", *[F.col("f").getField(c).alias(c) for c in cols])


def early_event_features(first: DataFrame, app_events: DataFrame, horizon_hours: int) -> DataFrame:
    """Per device: event counts within ``horizon_hours`` after its first install.

    ``ev_identified`` counts events already carrying a customer id, which
    the app sets once the device's customer has registered.
    """
    first = overwrite(first.select("device_id", "install_time"), new_work_path(first.sparkSession, "first_installs"))
    ev = (app_events.filter(F.col("device_id").isNotNull())
          .select("device_id", "event_time", "event_name", "customer_id"))
    joined = ev.join(first, "device_id")
    within = joined.filter((F.col("event_time") >= F.col("install_time"))
                           & (F.col("event_time") <= F.col("install_time")
                              + F.make_interval(hours=F.lit(horizon_hours))))
    aggs = [F.count(F.lit(1)).alias("ev_total"),
            F.count_distinct(F.to_date("event_time")).alias("ev_days"),
            F.count_distinct("event_name").alias("ev_kinds"),
            F.count_if(F.col("customer_id").isNotNull()).alias("ev_identified")]
    aggs += [F.count_if(F.col("event_name") == e).alias(f"ev_{e}") for e in FEATURE_EVENTS]
    return within.groupBy("device_id").agg(*aggs)


def feature_table(first: DataFrame, app_events: DataFrame, horizon_hours: int) -> DataFrame:
    feats = early_event_features(first, app_events, horizon_hours)
    out = first.join(feats, "device_id", "left")
    numeric = ["ev_total", "ev_days", "ev_kinds", "ev_identified", *[f"ev_{e}" for e in FEATURE_EVENTS]]
    out = out.fillna(0, subset=numeric)
    out = out.fillna("unknown", subset=list(CATEGORICAL))
    return (out.withColumn("install_hour", F.hour("install_time").cast("double"))
            .withColumn("install_dow", F.dayofweek("install_date").cast("double")))


def _pipeline(numeric: list[str]) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*idx, enc, vec, lr])


def train_and_score(table: DataFrame, train_before=TRAIN_BEFORE, score_window: Window = SCORE_WINDOW) -> DataFrame:
    numeric = ["install_hour", "install_dow", "ev_total", "ev_days", "ev_kinds", "ev_identified",
               *[f"ev_{e}" for e in FEATURE_EVENTS]]
    data = table.withColumn("label", F.col("label").cast("double"))
    train = data.filter(F.col("install_date") < F.lit(train_before))
    score = data.filter(score_window.contains("install_date"))
    model = _pipeline(numeric).fit(train)
    scored = model.transform(score)
    return scored.select("device_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].cast("double").alias("score"))


def uninstall_labels(first: DataFrame, uninstalls: DataFrame, days: int = 30) -> DataFrame:
    """1 when the device has an uninstall within ``days`` after its first install."""
    un = uninstalls.filter(F.col("device_id").isNotNull()).select("device_id", "event_time")
    hits = (first.select("device_id", "install_time").join(un, "device_id")
            .filter((F.col("event_time") >= F.col("install_time"))
                    & (F.col("event_time") <= F.col("install_time") + F.make_interval(days=F.lit(days))))
            .select("device_id").distinct().withColumn("label", F.lit(1)))
    return first.join(hits, "device_id", "left").fillna(0, subset=["label"])


def registration_labels(first: DataFrame, customers: DataFrame, days: int = 7) -> DataFrame:
    """1 when a customer with the device registered within ``days`` after the install date."""
    regs = customers.filter(F.col("device_id").isNotNull() & F.col("registration_date").isNotNull()) \
        .select("device_id", "registration_date")
    hits = (first.select("device_id", "install_date").join(regs, "device_id")
            .filter((F.col("registration_date") >= F.col("install_date"))
                    & (F.col("registration_date") <= F.date_add("install_date", days)))
            .select("device_id").distinct().withColumn("label", F.lit(1)))
    return first.join(hits, "device_id", "left").fillna(0, subset=["label"])


def usable_rows(first: DataFrame, app_events: DataFrame, horizon_hours: int,
                score_window: Window = SCORE_WINDOW) -> tuple[DataFrame, DataFrame]:
    """The installs that training or scoring uses, and the events that can lie within their horizon.

    Install dates are local days, so a day's margin covers any time zone.
    """
    last = dt.datetime.combine(score_window.hi, dt.time()) + dt.timedelta(days=1, hours=horizon_hours)
    return first.filter(F.col("install_date") < F.lit(score_window.hi)), app_events.filter(F.col("event_time") < F.lit(last))


def uninstall_risk(installs: DataFrame, app_events: DataFrame, uninstalls: DataFrame) -> DataFrame:
    first = first_installs(installs)
    first, app_events = usable_rows(first, app_events, 7 * 24)
    labelled = uninstall_labels(first, uninstalls)
    return train_and_score(feature_table(labelled, app_events, horizon_hours=7 * 24))


def registration_propensity(installs: DataFrame, app_events: DataFrame, customers: DataFrame) -> DataFrame:
    first = first_installs(installs)
    first, app_events = usable_rows(first, app_events, 24)
    labelled = registration_labels(first, customers)
    return train_and_score(feature_table(labelled, app_events, horizon_hours=24))


def auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label``."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("label", F.col("label").cast("double")))


# --------------------------------------------------------------------------
# Install forecast
# --------------------------------------------------------------------------

def daily_real_installs_by_source(installs: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct real installed devices per install date and media source (NULL is a source)."""
    devices = (installs.select("install_date", "media_source", "device_id").distinct()
               .join(pop.tagged_devices(customers), "device_id", "left_anti"))
    return devices.groupBy("install_date", "media_source").agg(F.count(F.lit(1)).alias("installs"))


def seasonal_forecast(daily: DataFrame, horizon: int = 14, half_life: float = 28.0) -> DataFrame:
    """Per source, each future day's forecast is a mean over all earlier same weekdays.

    Days without installs count as zero.  A day's weight halves every
    ``half_life`` days before the data's last day; only the (source, weekday)
    means are joined to the forecast calendar.  A NULL source is a source of
    its own, so sources are matched NULL-safely.
    """
    end = daily.agg(F.max("install_date")).scalar()
    start = daily.agg(F.min("install_date")).scalar()
    recent = (daily.select(F.col("media_source").alias("_src"), F.col("install_date").alias("_day"), "installs"))
    sources = daily.select("media_source").distinct()
    history_days = sources.select("media_source", F.explode(F.sequence(start, end)).alias("install_date"))
    filled = (history_days.join(recent, F.col("media_source").eqNullSafe(F.col("_src"))
                                & (F.col("install_date") == F.col("_day")), "left")
              .select("media_source", "install_date", F.coalesce("installs", F.lit(0)).alias("installs")))
    weight = F.pow(F.lit(0.5), F.date_diff(end, "install_date") / half_life)
    means = (filled.groupBy("media_source", F.dayofweek("install_date").alias("dow"))
             .agg(F.round(F.sum(F.col("installs") * weight) / F.sum(weight), 6).alias("forecast"))
             .select(F.col("media_source").alias("_src"), F.col("dow").alias("_dow"), "forecast"))
    future = sources.select("media_source", F.explode(F.sequence(
        F.date_add(end, 1), F.date_add(end, horizon))).alias("day"))
    return (future.join(means, F.col("media_source").eqNullSafe(F.col("_src"))
                        & (F.dayofweek("day") == F.col("_dow")), "left")
            .select("day", "media_source", F.coalesce("forecast", F.lit(0.0)).cast("double").alias("forecast")))


def _t(spark, tables_dir) -> Tables:
    ensure_utc(spark)
    return Tables(spark, tables_dir)


def uninstall_risk_model_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return uninstall_risk(t.installs, t.app_events, t.uninstalls)


def registration_propensity_model_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return registration_propensity(t.installs, t.app_events, t.customers)


def install_forecast_job(spark, tables_dir, horizon=14):
    t = _t(spark, tables_dir)
    return seasonal_forecast(daily_real_installs_by_source(t.installs, t.customers), horizon)


INSTALL_FORECAST_SQL = """
WITH real AS (
  SELECT DISTINCT install_date, media_source, device_id FROM installs
  WHERE device_id NOT IN (SELECT device_id FROM customers WHERE test_tag IS NOT NULL AND device_id IS NOT NULL)),
daily AS (SELECT install_date, media_source, count(*) AS n FROM real GROUP BY ALL),
bounds AS (SELECT min(install_date) AS first_day, max(install_date) AS last_day FROM daily),
sources AS (SELECT DISTINCT media_source FROM daily),
history AS (
  SELECT s.media_source, CAST(d AS DATE) AS day FROM sources s, bounds b,
         generate_series(b.first_day, b.last_day, INTERVAL 1 DAY) g(d)),
filled AS (
  SELECT h.media_source, h.day, coalesce(d.n, 0) AS n FROM history h
  LEFT JOIN daily d ON d.install_date = h.day AND d.media_source IS NOT DISTINCT FROM h.media_source),
means AS (SELECT media_source, dayofweek(day) AS dow, round(sum(n * w) / sum(w), 6) AS m
          FROM (SELECT *, power(0.5, (last_day - day) / 28.0) AS w FROM filled, bounds) GROUP BY ALL),
future AS (
  SELECT s.media_source, CAST(d AS DATE) AS day FROM sources s, bounds b,
         generate_series(b.last_day + 1, b.last_day + 14, INTERVAL 1 DAY) g(d))
SELECT f.day, f.media_source, CAST(coalesce(m.m, 0) AS DOUBLE) AS forecast
FROM future f LEFT JOIN means m ON m.media_source IS NOT DISTINCT FROM f.media_source AND m.dow = dayofweek(f.day)
"""
