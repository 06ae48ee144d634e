"""Model-based fleet views: behaviour clusters, alert-type prediction, battery
depletion forecasts and per-reading anomaly scores.

Training data are per-device or per-reading DataFrames built with
aggregates; models are Spark ML estimators, so fitting and scoring run on the
executors.  Per-device and per-site statistics are aggregates with partial
phases and reach the readings through joins, never through windows over a
device's raw rows.  Fitting reads its training data many times, so these are
written to the workspace first and the events are cleaned once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from sitepulse import rules
from sitepulse.plans.fleet import epoch_micros
from sitepulse.sources import staged

DAY_MICROS = 86_400_000_000.0

#: A battery that lasts longer than this gets no replacement date.
MAX_FORECAST_DAYS = 36_500


def _alert() -> Column:
    return F.coalesce(F.col("alert_flag"), F.lit(False))


# -- behaviour clusters ---------------------------------------------------------

CLUSTER_FEATURES = [
    "events_per_day", "alert_rate", "battery_low_share", "temp_high_share", "offline_share",
    "motion_detected_share", "avg_battery_pct", "avg_signal_dbm",
]


def device_features(events: DataFrame) -> DataFrame:
    """One row per reporting device: event rate per reported day, alert
    rate, the mix of alert types, mean measured battery and valid signal."""
    typed = F.col("alert_type").isNotNull()
    agg = events.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.countDistinct("event_date").alias("_days"),
        F.count_if(_alert()).alias("_alerts"),
        F.count_if(typed).alias("_typed"),
        *[F.count_if(F.col("alert_type") == t).alias(f"_{t}") for t in rules.ALERT_TYPES],
        F.avg(F.when(~F.col("battery_pct_is_null"), F.col("battery_pct"))).alias("avg_battery_pct"),
        F.avg(F.when(~F.col("signal_strength_is_invalid"), F.col("signal_strength"))).alias("avg_signal_dbm"),
    )
    shares = {f"{t}_share": F.when(F.col("_typed") > 0, F.col(f"_{t}") / F.col("_typed")).otherwise(F.lit(0.0))
              for t in rules.ALERT_TYPES}
    return agg.select(
        "device_id",
        (F.col("_n") / F.col("_days")).alias("events_per_day"),
        (F.col("_alerts") / F.col("_n")).alias("alert_rate"),
        *[v.alias(k) for k, v in shares.items()],
        "avg_battery_pct", "avg_signal_dbm",
    )


def fit_device_clusters(features: DataFrame, k: int = 5, seed: int = 42) -> PipelineModel:
    """Impute missing means, standardise, and fit k-means."""
    imputed = [f"{c}_f" for c in CLUSTER_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=CLUSTER_FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50),
    ])
    return pipeline.fit(features)


def device_behaviour_clusters(events: DataFrame, devices: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Each reporting device with its behaviour features, its cluster and
    the distance to the cluster centre (in standardised units).  Without
    events there are no rows."""
    features = staged(device_features(events), "models", "device_features")
    if features.isEmpty():
        nothing = features.join(devices.select("device_id", "device_type"), "device_id")
        return nothing.select("device_id", "device_type", F.lit(None).cast("int").alias("cluster"),
                              *CLUSTER_FEATURES, F.lit(None).cast("double").alias("distance_to_center"))
    model = fit_device_clusters(features, k, seed)
    centers = [list(map(float, c)) for c in model.stages[-1].clusterCenters()]
    scored = model.transform(features)
    center = F.element_at(F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers]), F.col("cluster") + 1)
    vec = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(vec, center, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    out = scored.join(devices.select("device_id", "device_type"), "device_id", "left")
    return out.select("device_id", "device_type", F.col("cluster").cast("int").alias("cluster"),
                      *CLUSTER_FEATURES, dist.alias("distance_to_center"))


# -- alert-type classifier ------------------------------------------------------

CLASSIFIER_NUMERIC = ["temperature_c", "battery_pct", "signal_strength", "event_hour"]
CLASSIFIER_INPUTS = [f"{c}_v" for c in CLASSIFIER_NUMERIC] + [f"{c}_missing" for c in CLASSIFIER_NUMERIC] + ["battery_imputed"]


def alert_features(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Flagged readings with model inputs: readings (missing ones as 0 plus a
    missing flag), hour of day and the device's type."""
    flagged = events.where(_alert())
    typed = flagged.join(devices.select("device_id", "device_type"), "device_id", "left")
    cols = {}
    for c in CLASSIFIER_NUMERIC:
        cols[f"{c}_v"] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        cols[f"{c}_missing"] = F.col(c).isNull().cast("double")
    cols["battery_imputed"] = F.col("battery_pct_is_null").cast("double")
    cols["device_type_f"] = F.coalesce(F.col("device_type"), F.lit("unlisted"))
    return typed.withColumns(cols)


def fit_alert_classifier(train: DataFrame, seed: int = 42):
    """Multinomial logistic regression on standardised readings and the
    one-hot device type.  Returns (model, labels); the label index is fitted
    on the training rows only, so scoring needs no label column."""
    indexer = StringIndexer(inputCol="alert_type", outputCol="label").fit(train)
    model = Pipeline(stages=[
        StringIndexer(inputCol="device_type_f", outputCol="_type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_idx"], outputCols=["_type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=CLASSIFIER_INPUTS, outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_num_s", "_type_vec"], outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=100, regParam=0.001, featuresCol="features",
                           labelCol="label"),
    ]).fit(indexer.transform(train))
    return model, list(indexer.labels)


def alert_type_predictions(model: PipelineModel, labels, rows: DataFrame) -> DataFrame:
    """Score rows: predicted type and the probability of that type."""
    scored = model.transform(rows)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_alert_type", labels=labels)
    return to_label.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))


def alert_type_classifier(events: DataFrame, devices: DataFrame, seed: int = 42) -> DataFrame:
    """Predict the alert type of flagged readings whose cleaned type is
    missing, from a model trained on flagged readings with a valid type.
    If none has one, the predictions are null."""
    feats = alert_features(events, devices)
    used = ["event_id", "event_ts", "device_id", "site_id", "alert_type", "device_type_f", *CLASSIFIER_INPUTS]
    feats = staged(feats.select(*used), "models", "alert_features")
    known, unknown = feats.where(F.col("alert_type").isNotNull()), feats.where(F.col("alert_type").isNull())
    if known.isEmpty():
        pred = unknown.withColumns({"predicted_alert_type": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    else:
        pred = alert_type_predictions(*fit_alert_classifier(known, seed), unknown)
    return pred.select("event_id", "event_ts", "device_id", "site_id", "predicted_alert_type", "confidence")


# -- battery depletion ----------------------------------------------------------

def battery_depletion_forecast(events: DataFrame, replace_below: float = 20.0) -> DataFrame:
    """Per device, a least-squares line of measured battery against time and
    the time it crosses ``replace_below``.

    The fit is two aggregates with mergeable state (``regr_slope``,
    ``regr_intercept``).  ``battery_now`` is the line's value at the last
    reading; ``days_to_replacement`` is 0 when it is already below the level
    and null when the battery is not draining.

    Readings from before 2000 (a clock that was reset) and levels outside 0 to
    100 percent (a faulty gauge) are left out: one of them can bend the line.
    ``replacement_due`` is null beyond ``MAX_FORECAST_DAYS``."""
    measured = events.where(
        F.col("device_id").isNotNull() & ~F.col("battery_pct_is_null") & F.col("battery_pct").between(0, 100)
        & (F.col("event_ts") >= F.lit("2000-01-01").cast("timestamp_ntz"))
    )
    x = epoch_micros("event_ts") / F.lit(DAY_MICROS)
    fit = measured.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("event_ts").alias("last_reading_ts"),
        F.max(x).alias("_x_last"),
        F.min(x).alias("_x_first"),
        F.regr_slope(F.col("battery_pct"), x).alias("slope_pct_per_day"),
        F.regr_intercept(F.col("battery_pct"), x).alias("_intercept"),
    ).where(F.col("_x_first") < F.col("_x_last"))
    now = F.col("_intercept") + F.col("slope_pct_per_day") * F.col("_x_last")
    days = F.when(F.col("slope_pct_per_day") < 0,
                  F.greatest(F.lit(0.0), (F.lit(replace_below) - now) / F.col("slope_pct_per_day")))
    near = F.when(days <= MAX_FORECAST_DAYS, days)
    due = F.timestamp_add("SECOND", (near * F.lit(86400.0)).cast("long"), F.col("last_reading_ts"))
    return fit.select(
        "device_id", "readings", "last_reading_ts", "slope_pct_per_day",
        now.alias("battery_now"), days.alias("days_to_replacement"), due.alias("replacement_due"),
    )


# -- reading anomaly scores -----------------------------------------------------

def scored_readings() -> dict[str, Column]:
    """The readings scored: temperature, measured battery, valid signal."""
    return {
        "temperature_c": F.col("temperature_c"),
        "battery_pct": F.when(~F.col("battery_pct_is_null"), F.col("battery_pct")),
        "signal_strength": F.when(~F.col("signal_strength_is_invalid"), F.col("signal_strength")),
    }


def _stats(events: DataFrame, key: str, prefix: str) -> DataFrame:
    aggs = []
    for name, expr in scored_readings().items():
        aggs += [F.avg(expr).alias(f"{prefix}_{name}_mean"), F.stddev_pop(expr).alias(f"{prefix}_{name}_sd")]
    return events.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def reading_anomaly_scores(events: DataFrame) -> DataFrame:
    """Per clean reading: z-scores of temperature, measured battery and valid
    signal against its device's and its site's mean and spread, and
    ``anomaly_score``, the largest absolute z-score (null when none applies).

    The statistics are per-device and per-site aggregates joined back."""
    dev = _stats(events, "device_id", "d")
    site = _stats(events, "site_id", "s")
    x = events.join(dev, "device_id", "left").join(site, "site_id", "left")
    z = {}
    for name, expr in scored_readings().items():
        for p, label in (("d", "device"), ("s", "site")):
            sd = F.col(f"{p}_{name}_sd")
            z[f"{name}_z_{label}"] = F.when(sd > 0, (expr - F.col(f"{p}_{name}_mean")) / sd)
    scored = x.select("event_id", "event_ts", "device_id", "site_id", *[v.alias(k) for k, v in z.items()])
    score = F.greatest(*[F.abs(F.col(k)) for k in z])
    return scored.withColumn("anomaly_score", score)
