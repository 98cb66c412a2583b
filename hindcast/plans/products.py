"""Products made from the histories: forecasts for further horizons, a blended forecast,
ranges around forecasts, and lists of what does not fit.

Like the jobs, these functions write under a root and read back what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StructField, StructType

from hindcast.operators import diagnosis as dg
from hindcast.operators import history as hi
from hindcast.operators import payloads as pl
from hindcast.operators import scoring as sc
from hindcast.operators import track_record as tr
from hindcast.schemas import FORECAST_KEY
from hindcast.session import job_dir
from hindcast.sources import files as io
from hindcast.sources.tables import Tables

BLEND = "blend"
BLENDED = StructType([
    StructField("location_id", LongType()),
    StructField("target_date", DateType()),
    StructField("horizon_days", IntegerType()),
    StructField("members", LongType()),
    StructField("forecast_c", DoubleType()),
])


# Further horizons ----------------------------------------------------------------


def backfill_horizons(spark: SparkSession, payloads: DataFrame, registry: DataFrame, root: str, horizons) -> DataFrame:
    """Add forecasts of ``horizons`` to the history under ``root``, from all landed responses.

    Responses are decoded once, into a record or a reject for every horizon. Records
    are folded into the history, which is stored by target month: the last arrival of
    a key wins, so a rerun changes nothing and a later run adds its horizons to what
    is there. Rejects (payload_id, reason) are stored by horizon. Responses of one
    provider never affect another's. Without any record nothing is written to the
    history and an error is raised. Returns the whole history.
    """
    outcomes = spark.read.parquet(io.write_version(pl.horizon_outcomes(payloads, registry, horizons), spark, os.path.join(root, "outcomes")))
    records = outcomes.filter(F.col("reason").isNull()).select(*FORECAST_KEY, "tmax_c", pl.arrival())
    hi.require_rows(records, "forecast record from any provider")
    rejects = outcomes.filter(F.col("reason").isNotNull()).select("payload_id", "horizon_days", "reason")
    io.write_partitions(rejects, os.path.join(root, "rejects"), "horizon_days")
    history = os.path.join(root, "forecast_history")
    io.upsert_months(spark, history, records, FORECAST_KEY, F.trunc("target_date", "month"), order="arrival")
    return io.read_months(spark, history, records.schema)


def horizon_scores(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Providers ranked per horizon, with all their forecasts counted, pending ones too."""
    f, a = forecasts.alias("f"), actuals.alias("a")
    met = (F.col("f.location_id") == F.col("a.location_id")) & (F.col("f.target_date") == F.col("a.date"))
    error = F.col("f.tmax_c") - F.col("a.tmax_c")
    stats = f.join(a, met, "left").groupBy("f.horizon_days", "f.provider").agg(
        F.count(F.lit(1)).alias("forecasts_count"),
        F.count("a.date").alias("observations_count"),
        F.avg(F.abs(error)).alias("mae_c"),
        F.avg(error).alias("bias_c"),
    )
    ranked = sc.rank_providers(stats, ("horizon_days",))
    return ranked.select("horizon_days", "rank", "provider", "forecasts_count", "observations_count", "mae_c", "bias_c")


def horizon_backfill(spark: SparkSession, tables_dir: str, horizons=(1, 3, 5, 7), root: str | None = None) -> DataFrame:
    """Rebuild the forecasts of ``horizons`` and rank the providers at each of them."""
    t = Tables(spark, tables_dir)
    root = root or job_dir(spark, "horizon_backfill")
    history = backfill_horizons(spark, t.provider_payloads, t.provider_registry, root, horizons)
    asked = history.filter(F.col("horizon_days").isin(*[int(h) for h in horizons]))
    return horizon_scores(asked, hi.actuals_history(t.observation_feed))


# Blended forecast ------------------------------------------------------------------


def blend_ranking(dated: DataFrame, blend: DataFrame, actuals: DataFrame) -> DataFrame:
    """Providers and the blend ranked per horizon over the scored forecasts."""
    scored = dated.filter(F.col("error_c").isNotNull()).select("horizon_days", "provider", "error_c")
    b, a = blend.alias("b"), actuals.alias("a")
    met = (F.col("b.location_id") == F.col("a.location_id")) & (F.col("b.target_date") == F.col("a.date"))
    blended = b.join(a, met).select("horizon_days", F.lit(BLEND).alias("provider"), (F.col("forecast_c") - F.col("tmax_c")).alias("error_c"))
    stats = scored.unionByName(blended).groupBy("horizon_days", "provider").agg(
        F.count(F.lit(1)).alias("observations_count"), F.avg(F.abs("error_c")).alias("mae_c"), F.avg("error_c").alias("bias_c")
    )
    return sc.rank_providers(stats, ("horizon_days",)).select("horizon_days", "rank", "provider", "observations_count", "mae_c", "bias_c")


def publish_blend(spark: SparkSession, forecast_feed: DataFrame, observation_feed: DataFrame, root: str, run_dates=None) -> DataFrame:
    """Write the blended forecasts, one part per run date, and the ranking with the blend in it.

    With ``run_dates`` only those parts are written anew; all others keep theirs.
    Returns all current parts.
    """
    dated = spark.read.parquet(io.write_version(tr.dated_forecasts(forecast_feed, observation_feed), spark, os.path.join(root, "dated")))
    blend = tr.blended_forecast(dated)
    if run_dates is not None:
        blend = blend.filter(F.col("run_date").isin(*run_dates))
    parts = os.path.join(root, "blended_forecasts")
    io.write_partitions(blend, parts, "run_date")
    stored = io.read_partitions(spark, parts, BLENDED, "run_date", DateType())
    io.write_version(blend_ranking(dated, stored, hi.actuals_history(observation_feed)), spark, os.path.join(root, "blend_ranking"))
    return stored


def blended_forecast(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One forecast per location, run day and target day from all providers, as published."""
    t = Tables(spark, tables_dir)
    stored = publish_blend(spark, t.forecast_feed, t.observation_feed, root or job_dir(spark, "blended_forecast"))
    return stored.select("location_id", "run_date", "target_date", "horizon_days", "members", "forecast_c")


# Ranges around forecasts -------------------------------------------------------------


def forecast_intervals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every forecast with a 90 percent range; the coverage reached is stored as ``coverage``."""
    t = Tables(spark, tables_dir)
    root = root or job_dir(spark, "forecast_intervals")
    dated = spark.read.parquet(io.write_version(tr.dated_forecasts(t.forecast_feed, t.observation_feed), spark, os.path.join(root, "dated")))
    intervals = spark.read.parquet(io.write_version(dg.forecast_intervals(dated), spark, os.path.join(root, "intervals")))
    io.write_version(dg.interval_coverage(intervals), spark, os.path.join(root, "coverage"))
    return intervals.drop("error_c")


# What does not fit -------------------------------------------------------------------


def payload_reconciliation(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stored forecasts against those that the raw responses give, per provider and horizon.

    The keys that changed or lack a partner are stored as ``differences``, with both temperatures.
    """
    t = Tables(spark, tables_dir)
    root = root or job_dir(spark, "payload_reconciliation")
    outcomes = pl.horizon_outcomes(t.provider_payloads, t.provider_registry, range(16), dedupe=False)
    records = outcomes.filter(F.col("reason").isNull()).select(*FORECAST_KEY, "tmax_c", pl.arrival())
    keys = dg.reconcile(hi.forecast_history(t.forecast_feed), hi.latest_per_key(records, FORECAST_KEY, "arrival"))
    keys = spark.read.parquet(io.write_version(keys, spark, os.path.join(root, "keys")))
    io.write_version(keys.filter("status != 'same'"), spark, os.path.join(root, "differences"))
    return dg.reconciliation_counts(keys)


def suspect_observations(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Station values that the forecasts jointly contradict; ``ranking`` is stored with and without them."""
    t = Tables(spark, tables_dir)
    root = root or job_dir(spark, "suspect_observations")
    detailed = sc.detailed_rows(t.forecast_feed, t.observation_feed)
    detailed = spark.read.parquet(io.write_version(detailed, spark, os.path.join(root, "detailed")))
    suspects = spark.read.parquet(io.write_version(dg.suspect_observations(detailed), spark, os.path.join(root, "suspects")))
    io.write_version(dg.ranking_without(detailed, suspects), spark, os.path.join(root, "ranking"))
    return suspects
