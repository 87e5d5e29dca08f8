"""Which incidents will need a crew: a logistic model on object, time and linked events.

Features are what is known when an incident opens: the object's category and
guard status, the hour and weekday of creation, and the codes and categories
of the linked events that happened up to then.  Codes of all kinds are counted
as tokens, whose vocabulary is learned from the training incidents, so no
list of codes has to be kept.  The model is trained on the earlier 80% of
incidents by creation time and scored on the later 20%, so its output is a
held-out prediction for incidents it has not seen.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.functions.text import is_residential
from nightwatch.operators.joins import left_join_per_key
from nightwatch.operators.stats import seconds_between
from nightwatch.plans.archive import Archive
from nightwatch.session import shared_dir

NUMBERS = ("residential", "hour_sin", "hour_cos", "log_linked", "log_linked_alarm")


def incident_features(alarms: DataFrame, objects: DataFrame, links: DataFrame, events: DataFrame,
                      event_types: DataFrame) -> DataFrame:
    """One row per incident: label ``needs_crew``, ``tokens`` for its codes, and numeric columns.

    An incident has at most one token per event code and category, so its
    tokens stay few however many events are linked.
    """
    # Event types are keyed by a smallint code: at most 65,536 rows.
    types = F.broadcast(event_types.select("mess_low", "category_id", "is_alarm"))
    linked = (links.select("alarm_id", "event_id")
              .join(events.select("event_id", "dttm", "mess_low"), "event_id")
              .join(alarms.select("alarm_id", "created"), "alarm_id")
              .where(F.col("dttm") <= F.col("created"))
              .join(types, "mess_low", "left"))
    per_incident = linked.groupBy("alarm_id").agg(
        F.count(F.lit(1)).alias("linked_events"),
        F.count_if(F.coalesce(F.col("is_alarm"), F.lit(False))).alias("linked_alarm_events"),
        F.collect_set(F.concat(F.lit("code "), F.col("mess_low").cast("string"))).alias("codes"),
        F.collect_set(F.concat(F.lit("event category "), F.col("category_id").cast("string"))).alias("categories"))
    objs = objects.select("object_id_anon", "kateg_code", "guard_code", "kateg_name")
    base = alarms.select("alarm_id", "created", "yyyymm", "object_id_anon",
                         F.col("dispatched_at").isNotNull().alias("needs_crew"))
    df = left_join_per_key(base, objs, "object_id_anon").join(per_incident, "alarm_id", "left")
    hour = F.hour("created") + F.minute("created") / 60.0
    token = lambda name, value: F.concat(F.lit(name + " "), F.coalesce(value.cast("string"), F.lit("unknown")))
    own = F.array(token("object category", F.col("kateg_code")), token("guard status", F.col("guard_code")),
                  token("weekday", F.dayofweek("created")))
    none = F.array().cast("array<string>")
    return df.select(
        "alarm_id", "created", "yyyymm", "needs_crew",
        F.concat(own, F.coalesce("codes", none), F.coalesce("categories", none)).alias("tokens"),
        F.coalesce(is_residential(F.col("kateg_name")), F.lit(False)).cast("double").alias("residential"),
        F.sin(hour * (2 * math.pi / 24)).alias("hour_sin"),
        F.cos(hour * (2 * math.pi / 24)).alias("hour_cos"),
        F.log1p(F.coalesce(F.col("linked_events"), F.lit(0))).alias("log_linked"),
        F.log1p(F.coalesce(F.col("linked_alarm_events"), F.lit(0))).alias("log_linked_alarm"))


def fit_and_score(features: DataFrame, train_share: float = 0.8, reg: float = 0.01) -> DataFrame:
    """Train on the earliest ``train_share`` of incidents by creation time; score the rest.

    Returns the held-out incidents with ``crew_probability`` and
    ``predicted_need`` (probability above the training dispatch rate).
    """
    # Optimisation makes many passes; a reliable checkpoint stores the features
    # once in the shared folder, so passes (and lost executors) reread files.
    shared_dir(features.sparkSession)
    feats = features.na.fill(0.0).checkpoint()
    stamp = seconds_between(F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), F.col("created")).cast("double")
    split = feats.agg(F.percentile_approx(stamp, train_share, 10000)).first()[0]
    # Codes are smallints, so the vocabulary that reaches the driver is bounded.
    codes = CountVectorizer(inputCol="tokens", outputCol="code_counts", binary=True).fit(feats.where(stamp <= F.lit(split)))
    assembled = VectorAssembler(inputCols=["code_counts", *NUMBERS], outputCol="features").transform(
        codes.transform(feats.withColumn("label", F.col("needs_crew").cast("double"))))
    train = assembled.where(stamp <= F.lit(split))
    test = assembled.where(stamp > F.lit(split))
    rate = train.agg(F.avg("label")).first()[0] or 0.0
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50).fit(train)
    scored = model.transform(test).withColumn("crew_probability", vector_to_array("probability")[1])
    return scored.select("alarm_id", "created", "yyyymm", "needs_crew", "crew_probability",
                         (F.col("crew_probability") > F.lit(rate)).alias("predicted_need"))


def dispatch_need_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out crew-need predictions for the latest incidents."""
    a = Archive(spark, source_dir)
    feats = incident_features(a.raw_alarms, a.objects_by_key, a.fact_alarm_events, a.raw_events, a.event_types_by_key)
    return fit_and_score(feats)


def evaluate(scored: DataFrame) -> DataFrame:
    """One row of held-out quality: incidents, crew share, ROC AUC, log loss and the base-rate log loss.

    The base rate is the held-out crew share itself, so ``log_loss`` below
    ``baseline_log_loss`` means the model knows more than the rate alone.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    eps = 1e-12
    p = F.least(F.greatest(F.col("crew_probability"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("needs_crew").cast("double")
    stats = scored.agg(F.count(F.lit(1)).alias("incidents"), F.avg(y).alias("crew_share"),
                       F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss")).first()
    rate = min(max(stats.crew_share or 0.0, eps), 1 - eps)
    base = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    auc = None
    if 0 < (stats.crew_share or 0) < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="crew_probability", labelCol="label",
                                            metricName="areaUnderROC").evaluate(scored.withColumn("label", y))
    return scored.sparkSession.createDataFrame(
        [(stats.incidents, stats.crew_share, auc, stats.log_loss, base)],
        "incidents bigint, crew_share double, auc double, log_loss double, baseline_log_loss double")
