"""How many incidents each coming hour will bring, learned from past incidents."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.functions.conform import truncate, ts_literal
from nightwatch.plans.archive import Archive


def forecast_hours(alarm: DataFrame, learn_from: str, forecast_from: str, forecast_until: str) -> DataFrame:
    """Expected and actual incidents of every hour in [``forecast_from``, ``forecast_until``).

    An hour is expected to bring the mean number of incidents on its weekday
    times the share that its hour of the day has of all incidents.  Only
    incidents created in [``learn_from``, ``forecast_from``), both midnights,
    are learned from; days and hours without incidents count as zero.
    """
    spark, created = alarm.sparkSession, F.col("CREATED")
    between = lambda start, end: alarm.where((created >= ts_literal(start)) & (created < ts_literal(end)))
    cells = between(learn_from, forecast_from).groupBy(
        F.weekday(created).alias("weekday"), F.hour(created).alias("hour")).agg(F.count(F.lit(1)).alias("n")).collect()
    by_day, by_hour = Counter(), Counter()
    for c in cells:  # 168 at most
        by_day[c.weekday] += c.n
        by_hour[c.hour] += c.n
    total = max(sum(by_day.values()), 1)
    first = dt.date.fromisoformat(learn_from[:10])
    days = Counter((first + dt.timedelta(k)).weekday() for k in range((dt.date.fromisoformat(forecast_from[:10]) - first).days))
    rates = spark.createDataFrame([(d, h, by_day[d] / max(days[d], 1) * by_hour[h] / total) for d in range(7) for h in range(24)],
                                  "weekday int, hour int, expected double")
    actual = between(forecast_from, forecast_until).groupBy(truncate(created, "hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("incidents"))
    hours = spark.range(1).select(F.explode(F.sequence(
        ts_literal(forecast_from), ts_literal(forecast_until) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    hours = hours.withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
    return hours.join(F.broadcast(rates), ["weekday", "hour"]).join(actual, "hour_start", "left").select(
        "hour_start", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"), "expected")


def incident_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of the archive's last four weeks from all that came before."""
    return forecast_hours(Archive(spark, source_dir).alarm, "2017-01-01 00:00:00", "2019-12-04 00:00:00", "2020-01-01 00:00:00")
