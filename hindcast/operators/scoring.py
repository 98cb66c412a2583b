"""Matching forecasts to observations and scoring providers.

The match join and every per-contest window run on the partitioning the
histories already have (location and target date), so scoring adds no
shuffle of row-level data; the per-provider aggregates shrink to a handful
of rows on the map side before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindcast.operators.history import actuals_history, forecast_history

DETAILED_COLUMNS = (
    "location_id",
    "provider",
    "run_date",
    "target_date",
    "horizon_days",
    "forecast_tmax_c",
    "actual_tmax_c",
    "abs_error_c",
)

# A contest is one location, lead time and target day: the providers that
# forecast it compete for the smallest error.
CONTEST = ("location_id", "horizon_days", "target_date")


def match_actuals(forecasts: DataFrame, actuals: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Inner join of forecasts to the observation of their location and day.

    Null keys never match. Returns forecast and actual temperatures with all
    forecast key columns; ``abs_error`` adds the score. ``also`` names further
    columns of ``actuals`` to keep.
    """
    f = forecasts.alias("f")
    a = actuals.alias("a")
    joined = f.join(
        a,
        (F.col("f.location_id") == F.col("a.location_id")) & (F.col("f.target_date") == F.col("a.date")),
        "inner",
    )
    return joined.select(
        F.col("f.location_id").alias("location_id"),
        F.col("f.provider").alias("provider"),
        F.col("f.run_date").alias("run_date"),
        F.col("f.target_date").alias("target_date"),
        F.col("f.horizon_days").alias("horizon_days"),
        F.col("f.tmax_c").alias("forecast_tmax_c"),
        F.col("a.tmax_c").alias("actual_tmax_c"),
        *[F.col(f"a.{c}").alias(c) for c in also],
    )


def abs_error(matched: DataFrame) -> DataFrame:
    """Add abs_error_c = |forecast - actual|, unrounded; NULL with a NULL forecast."""
    return matched.withColumn("abs_error_c", F.abs(F.col("forecast_tmax_c") - F.col("actual_tmax_c")))


def detailed_rows(forecast_feed: DataFrame, observation_feed: DataFrame) -> DataFrame:
    """Score every forecast-history row that has an observation."""
    return abs_error(match_actuals(forecast_history(forecast_feed), actuals_history(observation_feed)))


def error_stats(err: Column | None = None) -> list[Column]:
    """Row count (NULL forecasts included), MAE and bias over non-NULL forecasts."""
    signed = F.col("forecast_tmax_c") - F.col("actual_tmax_c")
    return [
        F.count(F.lit(1)).alias("observations_count"),
        F.avg(F.abs(signed) if err is None else err).alias("mae_c"),
        F.avg(signed).alias("bias_c"),
    ]


def mae_by_provider(detailed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean absolute error per provider, skipping missing errors."""
    return detailed.groupBy(*by, "provider").agg(F.avg("abs_error_c").alias("mae_c"))


def provider_stats(detailed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count, MAE and mean signed error per provider and slice."""
    return detailed.groupBy(*by, "provider").agg(*error_stats())


def rank_providers(stats: DataFrame, by: Sequence[str] = (), metric: str = "mae_c") -> DataFrame:
    """Number providers from 1 within each slice: lowest metric first,
    missing metrics last, equal metrics by provider name; never shared.

    The window sees one row per provider and slice, so it is small even
    when the slice list is not.
    """
    w = Window.partitionBy(*by).orderBy(F.asc_nulls_last(metric), F.asc("provider"))
    return stats.withColumn("rank", F.row_number().over(w))


def provider_ranking(detailed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The leaderboard: provider_stats ranked by MAE within each slice."""
    ranked = rank_providers(provider_stats(detailed, by), by)
    return ranked.select(*by, "rank", "provider", "observations_count", "mae_c", "bias_c")


def winners(detailed: DataFrame, tolerance: float | None = None, contest: Sequence[str] = CONTEST) -> DataFrame:
    """Rows that have the contest's lowest error; every tied row wins.

    ``tolerance`` None compares exactly; otherwise a row within less than
    ``tolerance`` of the lowest error also wins. The window is partitioned
    by location and target day, which the match join already provides.
    """
    best = F.min("abs_error_c").over(Window.partitionBy(*contest))
    err = F.col("abs_error_c")
    if tolerance is None:
        wins = err == best
    else:
        wins = F.abs(err - best) < F.lit(tolerance)
    return detailed.filter(err.isNotNull()).withColumn("_wins", wins).filter("_wins").drop("_wins")


def daily_wins(
    detailed: DataFrame,
    by: Sequence[str] = ("horizon_days",),
    tolerance: float | None = None,
    contest: Sequence[str] = CONTEST,
) -> DataFrame:
    """Winning rows per provider and slice; providers with no win are absent."""
    won = winners(detailed, tolerance, contest)
    return won.groupBy(*by, "provider").agg(F.count(F.lit(1)).alias("daily_wins"))


def error_trend(detailed: DataFrame, by: Sequence[str] = ("horizon_days",)) -> DataFrame:
    """MAE per provider and target day; days without rows are not filled."""
    return detailed.groupBy(*by, "provider", "target_date").agg(
        F.avg("abs_error_c").alias("abs_error_c"),
        F.count(F.lit(1)).alias("rows"),
    )


def mae_snapshot(detailed: DataFrame, as_of) -> DataFrame:
    """One day of the score history: each provider's MAE and row count, dated."""
    return detailed.groupBy("provider").agg(
        F.lit(as_of).cast("date").alias("evaluation_run_date"),
        F.avg("abs_error_c").alias("mae_c"),
        F.count(F.lit(1)).cast("int").alias("observations_count"),
    )
