"""What was known about providers on the day it was needed.

A forecast can only profit from scores that were known before it was issued. A
score is known once both its forecast and its observation have landed, so every
scored row is an event on the following day. Questions and events of one key form a
single stream in day order, and running sums over it answer every question in
one pass: no pair of a forecast and an earlier score is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindcast.functions.columns import nan_to_null, utc_date
from hindcast.operators.history import accepted_observations, forecast_history, latest_per_key
from hindcast.schemas import ACTUALS_KEY, FORECAST_KEY


def dated_forecasts(forecast_feed: DataFrame, observation_feed: DataFrame) -> DataFrame:
    """The forecast history with each target day's observation, pending days included.

    Adds ``error_c`` (forecast minus observation) and ``known_on``, the day on which
    the later of the two rows landed; both are null where there is no error.
    """
    f = forecast_history(forecast_feed).alias("f")
    a = latest_per_key(accepted_observations(observation_feed), ACTUALS_KEY, "ingest_seq").alias("a")
    met = (F.col("f.location_id") == F.col("a.location_id")) & (F.col("f.target_date") == F.col("a.date"))
    error = F.col("f.tmax_c") - F.col("a.tmax_c")
    known = F.greatest(utc_date("f.landed_at"), F.col("a.landed_on"))
    return f.join(a, met, "left").select(
        *[F.col(f"f.{c}").alias(c) for c in FORECAST_KEY],
        F.col("f.tmax_c").alias("tmax_c"),
        error.alias("error_c"),
        F.when(error.isNotNull(), known).alias("known_on"),
    )


def _event(day: Column, n: int, value: Column, asks: bool = False) -> Column:
    return F.struct(
        day.alias("day"), F.lit(n).alias("n"), value.cast("double").alias("value"), F.lit(asks).alias("asks")
    )


def _answers(rows: DataFrame, keys: Sequence[str], events: Sequence[Column]) -> DataFrame:
    """Each row that asks, with the sums ``n`` and ``value`` over all events of its keys up to its day.

    Events without a day do not happen. A key holds at most a few events for each
    day of the history, since forecasts are unique per provider and day.
    """
    happen = F.filter(F.array(*events), lambda e: e["day"].isNotNull())
    upto = Window.partitionBy(*keys).orderBy("event.day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stream = rows.withColumn("event", F.explode(happen))
    summed = stream.withColumn("n", F.sum("event.n").over(upto)).withColumn("value", F.sum("event.value").over(upto))
    return summed.filter("event.asks").drop("event")


def bias_corrected_forecast(dated: DataFrame, window: int = 30) -> DataFrame:
    """Every forecast minus its provider's recent mean error at that location and horizon.

    A score serves run days after it is known, until its target day is more than
    ``window`` days back: it is added on the first such day and taken off after the last.
    """
    error = F.coalesce("error_c", F.lit(0.0))
    first, end = F.date_add("known_on", 1), F.date_add("target_date", window + 1)
    events = [
        _event(F.col("run_date"), 0, F.lit(0.0), asks=True),
        _event(F.when(first < end, first), 1, error),
        _event(F.when(first < end, end), -1, -error),
    ]
    asked = _answers(dated, ("location_id", "provider", "horizon_days"), events)
    bias = F.when(F.col("n") > 0, F.col("value") / F.col("n")).otherwise(0.0)
    return asked.select(
        *FORECAST_KEY, "tmax_c", F.col("n").alias("training_rows"), (F.col("tmax_c") - bias).alias("corrected_c")
    )


def provider_choice_backtest(dated: DataFrame) -> DataFrame:
    """Follow the provider with the best record so far, and compare with hindsight.

    A contest is one run day and target day of a location and horizon that two or
    more providers were scored for. The record is a provider's mean absolute error
    there, over the scores known before the run day.
    """
    scored = dated.filter(F.col("error_c").isNotNull()).withColumn("abs_error_c", F.abs("error_c"))
    events = [
        _event(F.col("run_date"), 0, F.lit(0.0), asks=True),
        _event(F.date_add("known_on", 1), 1, F.col("abs_error_c")),
    ]
    asked = _answers(scored, ("location_id", "horizon_days", "provider"), events)
    record = F.when(F.col("n") > 0, F.round(F.col("value") / F.col("n"), 9))
    preference = F.struct(record.isNull(), record, F.col("provider"))
    contests = asked.groupBy("location_id", "horizon_days", "run_date", "target_date").agg(
        F.count(F.lit(1)).alias("providers"),
        F.min_by("abs_error_c", preference).alias("chosen"),
        F.min("abs_error_c").alias("best"),
        F.avg("abs_error_c").alias("average"),
    )
    return contests.filter(F.col("providers") > 1).groupBy("location_id", "horizon_days").agg(
        F.count(F.lit(1)).alias("contests"),
        F.avg("chosen").alias("chosen_mae_c"),
        F.avg("best").alias("hindsight_mae_c"),
        F.avg("average").alias("average_mae_c"),
    )


def blended_forecast(dated: DataFrame) -> DataFrame:
    """One forecast per location, run day and target day, from all providers.

    Each provider's mean error so far, over all locations, is taken off its forecast,
    which then weighs (n + 1) / (s + 1): n scores that deviated from their mean by s,
    the sum of squares. Scores are summed by day before they are put in order, so
    the stream has one row per provider, horizon and day, however many locations.
    """
    members = dated.filter(F.col("tmax_c").isNotNull())
    keys = ("provider", "horizon_days")
    error = F.col("error_c")
    by_day = dated.filter(error.isNotNull()).groupBy(*keys, F.date_add("known_on", 1).alias("run_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(error).alias("total"), F.sum(error * error).alias("squares")
    )
    none = [F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total"), F.lit(0.0).alias("squares")]
    asked = members.select(*keys, "run_date").distinct().select(*keys, "run_date", *none)
    by_day = by_day.union(asked).groupBy(*keys, "run_date").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    upto = Window.partitionBy(*keys).orderBy("run_date")
    n, total, squares = (F.sum(c).over(upto) for c in ("n", "total", "squares"))
    bias = F.when(n > 0, total / n).otherwise(0.0)
    spread = F.greatest(squares - bias * total, F.lit(0.0))
    records = by_day.select(*keys, "run_date", bias.alias("bias"), ((n + 1) / (spread + 1)).alias("weight"))
    weighed = members.join(records, [*keys, "run_date"])
    return weighed.groupBy("location_id", "run_date", "target_date", "horizon_days").agg(
        F.count(F.lit(1)).alias("members"),
        (F.sum((F.col("tmax_c") - F.col("bias")) * F.col("weight")) / F.sum("weight")).alias("forecast_c"),
    )


def _states(rows: DataFrame, keys: Sequence[str], landed: Column, value: str) -> DataFrame:
    """The last arrival of every landing day of a key, as one array ``states``.

    Copies and revisions of one day are merged before rows move, so an array holds
    one entry for each day on which something landed for the key.
    """
    last = rows.groupBy(*keys, landed.alias("landed")).agg(
        F.max("ingest_seq").alias("seq"), F.max_by(value, "ingest_seq").alias("value")
    )
    return last.groupBy(*keys).agg(F.collect_list(F.struct("seq", "landed", "value")).alias("states"))


def score_restatements(forecast_feed: DataFrame, observation_feed: DataFrame) -> DataFrame:
    """Scores as first published beside their final form, per horizon and provider.

    A score is first published on the day by which both a forecast and an observation
    had landed. Its first form takes the last arrivals up to that day, its final
    form those of today.
    """
    forecasts = forecast_feed.withColumn("tmax_c", nan_to_null("tmax_c"))
    f = _states(forecasts, FORECAST_KEY, utc_date("landed_at"), "tmax_c").withColumnRenamed("states", "f")
    o = _states(accepted_observations(observation_feed), ACTUALS_KEY, F.col("landed_on"), "tmax_c")
    o = o.select(F.col("location_id"), F.col("date").alias("target_date"), F.col("states").alias("o"))
    first_day = lambda states: F.array_min(F.transform(states, lambda s: s["landed"]))
    both = f.join(o, ["location_id", "target_date"]).withColumn("day", F.greatest(first_day("f"), first_day("o")))

    def value(states: str, first: bool) -> Column:
        landed = F.filter(states, lambda s: s["landed"] <= F.col("day")) if first else F.col(states)
        return F.array_max(landed)["value"]

    both = both.select(
        "horizon_days", "provider", value("f", True).alias("f1"), value("o", True).alias("o1"), value("f", False).alias("f2"), value("o", False).alias("o2")
    )
    same = F.col("f1").eqNullSafe(F.col("f2")) & F.col("o1").eqNullSafe(F.col("o2"))
    return both.groupBy("horizon_days", "provider").agg(
        F.count(F.lit(1)).alias("scores"),
        F.count_if(~same).alias("restated"),
        F.avg(F.abs(F.col("f1") - F.col("o1"))).alias("first_mae_c"),
        F.avg(F.abs(F.col("f2") - F.col("o2"))).alias("final_mae_c"),
    )
