"""Further verification statistics over the detailed rows and the feeds.

Skill by season, lead-time decay, uncertainty of MAE, error quantiles,
pairwise comparisons, landing delays and revision counts. All are grouped
aggregates with map-side combining; the few windows run over aggregated
rows or over partitions the match join already provides.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hindcast.functions.columns import is_number, nan_to_null, ntz_date, utc_date
from hindcast.operators.history import landing_window
from hindcast.operators.scoring import CONTEST, error_stats, rank_providers, winners
from hindcast.schemas import FORECAST_KEY

LOC = "location_id"


# Meteorological seasons by month, northern hemisphere; southern sites swap
# winter with summer and spring with autumn.
NORTH_SEASONS = {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring", 5: "spring",
                 6: "summer", 7: "summer", 8: "summer", 9: "autumn", 10: "autumn", 11: "autumn"}
SOUTH_OF = {"winter": "summer", "summer": "winter", "spring": "autumn", "autumn": "spring"}


def season(day: Column, latitude: Column) -> Column:
    """Meteorological season of a day at a latitude; 'unknown' without one."""
    m = F.month(day)
    north = F.lit(None).cast("string")
    south = F.lit(None).cast("string")
    for month, name in NORTH_SEASONS.items():
        north = F.when(m == month, name).otherwise(north)
        south = F.when(m == month, SOUTH_OF[name]).otherwise(south)
    return F.when(latitude.isNull(), "unknown").when(latitude >= 0, north).otherwise(south)


def seasonal_skill(detailed: DataFrame, locations: DataFrame) -> DataFrame:
    """Count, MAE and bias per horizon, provider and season of the target day."""
    lat = locations.select(LOC, "latitude").dropDuplicates([LOC])
    j = detailed.join(lat, LOC, "left").withColumn("season", season(F.col("target_date"), F.col("latitude")))
    return j.groupBy("horizon_days", "provider", "season").agg(*error_stats())


def ranking_by_country(detailed: DataFrame, locations: DataFrame) -> DataFrame:
    """Providers ranked by MAE within each country and horizon."""
    country = locations.select(LOC, "country").dropDuplicates([LOC])
    j = detailed.join(country, LOC, "left")
    stats = j.groupBy("country", "horizon_days", "provider").agg(
        F.count(F.lit(1)).alias("observations_count"), F.avg("abs_error_c").alias("mae_c")
    )
    ranked = rank_providers(stats, ("country", "horizon_days"))
    return ranked.select("country", "horizon_days", "rank", "provider", "observations_count", "mae_c")


def wins_by_location(detailed: DataFrame) -> DataFrame:
    """Wins and contests entered per location, horizon and provider."""
    by = (LOC, "horizon_days", "provider")
    wins = winners(detailed).groupBy(*by).agg(F.count(F.lit(1)).alias("daily_wins"))
    entered = (
        detailed.filter(F.col("abs_error_c").isNotNull())
        .select(*by, "target_date")
        .distinct()
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("contests"))
    )
    return wins.join(entered, list(by), "left").select(*by, "daily_wins", "contests")


def mae_interval(detailed: DataFrame, z: float = 1.96) -> DataFrame:
    """MAE with a normal-approximation interval from the spread of errors."""
    g = detailed.filter(F.col("abs_error_c").isNotNull()).groupBy("horizon_days", "provider")
    agg = g.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_error_c").alias("mae_c"),
        F.stddev_samp("abs_error_c").alias("sd_c"),
    )
    sd = F.when(F.col("n") >= 2, F.col("sd_c"))
    half = F.lit(z) * sd / F.sqrt(F.col("n"))
    return agg.select(
        "horizon_days",
        "provider",
        "n",
        "mae_c",
        sd.alias("sd_c"),
        (F.col("mae_c") - half).alias("lower_c"),
        (F.col("mae_c") + half).alias("upper_c"),
    )


def approx_error_quantiles(detailed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of absolute error, from mergeable
    quantile summaries (relative rank error about 1 / accuracy)."""
    g = detailed.filter(F.col("abs_error_c").isNotNull()).groupBy("horizon_days", "provider")
    agg = g.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("abs_error_c", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "horizon_days", "provider", "n",
        F.col("_q")[0].alias("p50_c"), F.col("_q")[1].alias("p90_c"), F.col("_q")[2].alias("p99_c"),
    )


def approx_coverage_counts(detailed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and sketched distinct locations and contests per provider."""
    contest = F.xxhash64(*[F.col(c) for c in CONTEST])
    return detailed.groupBy("provider").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(LOC, rsd).alias("locations"),
        F.approx_count_distinct(contest, rsd).alias("contests"),
    )


def skill_decay(detailed: DataFrame) -> DataFrame:
    """Least-squares line of per-horizon MAE against horizon, per provider."""
    points = (
        detailed.filter(F.col("abs_error_c").isNotNull())
        .groupBy("provider", "horizon_days")
        .agg(F.avg("abs_error_c").alias("m"))
    )
    agg = points.groupBy("provider").agg(
        F.count(F.lit(1)).alias("horizons"),
        F.regr_slope("m", F.col("horizon_days").cast("double")).alias("slope"),
        F.regr_intercept("m", F.col("horizon_days").cast("double")).alias("intercept"),
    )
    enough = F.col("horizons") >= 2
    return agg.select(
        "provider",
        "horizons",
        F.when(enough, F.col("slope")).alias("slope_c_per_day"),
        F.when(enough, F.col("intercept")).alias("intercept_c"),
    )


def worst_forecasts(detailed: DataFrame, k: int = 10) -> DataFrame:
    """The k largest misses per horizon and provider.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so each task forwards at most k rows per group.
    """
    w = Window.partitionBy("horizon_days", "provider").orderBy(
        F.desc("abs_error_c"), F.asc(LOC), F.asc("run_date")
    )
    ranked = detailed.filter(F.col("abs_error_c").isNotNull()).withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= k).select(
        "horizon_days", "provider", "position", LOC, "run_date", "target_date",
        "forecast_tmax_c", "actual_tmax_c", "abs_error_c",
    )


def landing_delay(forecast_feed: DataFrame) -> DataFrame:
    """Days from run date to landing per provider, and rows that repeat a key.

    One grouped pass per key (combined map-side) gives both the delay sums
    and the repeat count; a second tiny pass sums per provider.
    """
    delay = F.datediff(utc_date("landed_at"), F.col("run_date"))
    per_key = forecast_feed.groupBy(*FORECAST_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(delay >= 1).alias("late"),
        F.max(delay).alias("max_delay"),
        F.sum(delay).alias("sum_delay"),
    )
    agg = per_key.groupBy("provider").agg(
        F.sum("n").alias("rows"),
        F.sum("late").alias("late_rows"),
        F.max("max_delay").cast("int").alias("max_delay_days"),
        (F.sum("sum_delay") / F.sum("n")).alias("mean_delay_days"),
        F.sum(F.col("n") - 1).alias("revisions"),
    )
    return agg.select(
        "provider",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        "max_delay_days",
        "mean_delay_days",
        F.col("revisions").cast("bigint").alias("revisions"),
    )


def observation_landing_delay(observation_feed: DataFrame, days: int = 30) -> DataFrame:
    """Rows per landing delay in days, accepted rows, and share of the feed."""
    delay = F.datediff(F.col("landed_on"), ntz_date("time"))
    accepted = is_number("tmax") & delay.between(1, days)
    agg = observation_feed.groupBy(delay.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(accepted).alias("accepted")
    )
    # One row per distinct delay: the total is a window over a small table.
    total = F.sum("rows").over(Window.partitionBy())
    return agg.select(
        F.col("delay_days").cast("int").alias("delay_days"), "rows", "accepted", (F.col("rows") / total).alias("share")
    )


def observation_rejects(observation_feed: DataFrame, days: int = 30) -> DataFrame:
    """Observation rows the ingestion ignores, with the first reason."""
    d = ntz_date("time")
    reason = (
        F.when(~is_number("tmax") | F.col("tmax").isNull(), "null_tmax")
        .when(d >= F.col("landed_on"), "not_due")
        .when(d < F.date_sub(F.col("landed_on"), days), "outside_window")
    )
    return observation_feed.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def observation_revisions(observation_feed: DataFrame, days: int = 30) -> DataFrame:
    """Observed days whose accepted value arrived more than once."""
    d = ntz_date("time")
    acc = observation_feed.filter(landing_window(d, F.col("landed_on"), days) & is_number("tmax")).withColumn("date", d)
    agg = acc.groupBy(LOC, "date").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.size(F.collect_set("tmax")).cast("bigint").alias("distinct_values"),
        F.min_by("tmax", "ingest_seq").alias("first_tmax_c"),
        F.max_by("tmax", "ingest_seq").alias("final_tmax_c"),
        F.min_by("landed_on", "ingest_seq").alias("first_landed_on"),
        F.max_by("landed_on", "ingest_seq").alias("final_landed_on"),
    )
    return agg.filter(F.col("arrivals") >= 2).select(
        LOC, "date", "arrivals", "distinct_values", "first_tmax_c", "final_tmax_c",
        (F.col("final_tmax_c") - F.col("first_tmax_c")).alias("change_c"),
        "first_landed_on", "final_landed_on",
    )


def forecast_revisions(forecast_feed: DataFrame) -> DataFrame:
    """Re-sends and revisions per provider and horizon.

    A key is revised when its rows hold two distinct values, NULL counting as
    one: either the non-null minimum and maximum differ, or NULL and a
    number both occur. This avoids a distinct count inside the aggregate.
    """
    v = nan_to_null("tmax_c")
    per_key = forecast_feed.groupBy(*FORECAST_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(v).alias("n_values"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
        F.min_by(v, "ingest_seq").alias("first_v"),
        F.max_by(v, "ingest_seq").alias("last_v"),
    )
    revised = (F.col("hi") > F.col("lo")) | ((F.col("n_values") > 0) & (F.col("n_values") < F.col("n")))
    change = F.when(revised, F.abs(F.col("last_v") - F.col("first_v")))
    return per_key.groupBy("provider", "horizon_days").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("n") >= 2).alias("repeated_keys"),
        F.count_if(revised).alias("revised_keys"),
        F.avg(change).alias("mean_abs_change_c"),
    )


# Two-sided sign test -------------------------------------------------------


def binomial_two_sided_p(k: np.ndarray, m: np.ndarray) -> np.ndarray:
    """min(1, 2 P(X <= k)) for X ~ Binomial(m, 1/2); 1 when m is 0.

    The tail is summed in log space from its largest term, i = k, downwards.
    Terms more than ten times sqrt(m) below k no longer count, so memory grows
    with the square root of m only.
    """
    out = np.ones(len(k), dtype="float64")
    for idx, (ki, mi) in enumerate(zip(k, m)):
        if mi is None or ki is None or mi <= 0 or pd.isna(mi) or pd.isna(ki):
            continue
        ki, mi = int(ki), int(mi)
        ki = min(ki, mi)
        if 2 * ki >= mi:
            continue  # half of the tail or more: the doubled value is 1
        i = np.arange(ki, max(0, ki - int(10 * mi**0.5) - 50), -1, dtype="float64")
        steps = np.concatenate(([0.0], np.cumsum(np.log(i / (mi - i + 1)))))
        top = math.lgamma(mi + 1) - math.lgamma(ki + 1) - math.lgamma(mi - ki + 1) - mi * math.log(2.0)
        tail = math.exp(top) * np.exp(steps).sum()
        out[idx] = min(1.0, 2.0 * tail)
    return out


@F.pandas_udf(DoubleType())
def sign_test_p(k: pd.Series, m: pd.Series) -> pd.Series:
    return pd.Series(binomial_two_sided_p(k.to_numpy(), m.to_numpy()))


def pairwise_sign_test(detailed: DataFrame, providers: Sequence[str]) -> DataFrame:
    """Per horizon and provider pair, errors compared on shared contests.

    Contest rows are folded in one aggregate to one row per contest with a
    column per provider (the contest grouping is covered by the match
    partitioning), so a task holds contests, not single scores. Every pair is
    then compared column-wise; pairs of rows are never materialized.
    ``providers`` is the provider list, a handful of names.
    """
    provs = sorted(set(providers))
    rows = detailed.filter(F.col("abs_error_c").isNotNull())
    pairs = [(a, b) for i, a in enumerate(provs) for b in provs[i + 1:]]
    if not pairs:
        return rows.sparkSession.createDataFrame(
            [],
            "horizon_days int, provider_a string, provider_b string, n_common bigint, a_better bigint, "
            "b_better bigint, ties bigint, mean_diff_c double, p_value double",
        )
    errors = [F.first(F.when(F.col("provider") == p, F.col("abs_error_c")), ignorenulls=True).alias(p) for p in provs]
    wide = rows.groupBy(*CONTEST).agg(*errors)
    aggs = []
    for n, (a, b) in enumerate(pairs):
        ea, eb = F.col(f"`{a}`"), F.col(f"`{b}`")
        both = ea.isNotNull() & eb.isNotNull()
        aggs += [
            F.count_if(both).alias(f"n{n}"),
            F.count_if(both & (ea < eb)).alias(f"a{n}"),
            F.count_if(both & (eb < ea)).alias(f"b{n}"),
            F.count_if(both & (ea == eb)).alias(f"t{n}"),
            F.avg(F.when(both, ea - eb)).alias(f"d{n}"),
        ]
    per_h = wide.groupBy("horizon_days").agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', n{n}, a{n}, b{n}, t{n}, d{n}" for n, (a, b) in enumerate(pairs))
    long = per_h.selectExpr(
        "horizon_days",
        f"stack({len(pairs)}, {stack}) as (provider_a, provider_b, n_common, a_better, b_better, ties, mean_diff_c)",
    ).filter(F.col("n_common") > 0)
    k = F.least("a_better", "b_better")
    m = F.col("a_better") + F.col("b_better")
    return long.withColumn("p_value", sign_test_p(k, m))


# Resampled MAE intervals -----------------------------------------------------

def _poisson1(u: Column) -> Column:
    """The Poisson(1) value at quantile ``u``; the chance of more than 18 is below the step between quantiles."""
    chances = [math.exp(-1) / math.factorial(k) for k in range(19)]
    k = F.lit(len(chances))
    for i in reversed(range(len(chances))):
        k = F.when(u < math.fsum(chances[: i + 1]), i).otherwise(k)
    return k


def mae_bootstrap_interval(
    detailed: DataFrame, replicates: int = 200, level: float = 0.95, seed: int = 17
) -> DataFrame:
    """Bootstrap intervals of MAE and rank stability, per horizon.

    A Poisson block bootstrap: a block is one location and target month, so
    errors that are correlated in time are resampled together, and all
    providers of a block share its weight. Errors are first summed per
    (horizon, provider, block), a map-side combined aggregate many times
    smaller than the rows; only those sums are replicated. In replicate b a
    block's weight is drawn from Poisson(1) by hashing the block with b and
    the seed, so a lost task recomputes the same weights. Providers are then
    ranked within each replicate.
    """
    rows = detailed.filter(F.col("abs_error_c").isNotNull())
    month = F.trunc("target_date", "month")
    blocks = rows.groupBy("horizon_days", "provider", LOC, month.alias("block_month")).agg(
        F.sum("abs_error_c").alias("err_sum"), F.count(F.lit(1)).alias("n")
    )
    rep = blocks.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    h = F.xxhash64(F.col(LOC), F.col("horizon_days"), F.col("block_month"), F.col("replicate"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    rep = rep.withColumn("w", _poisson1(u))
    per_rep = rep.groupBy("horizon_days", "provider", "replicate").agg(
        F.try_divide(F.sum(F.col("w") * F.col("err_sum")), F.sum(F.col("w") * F.col("n"))).alias("rep_mae")
    )
    w = Window.partitionBy("horizon_days", "replicate").orderBy(F.asc_nulls_last("rep_mae"), F.asc("provider"))
    ranked = per_rep.withColumn("rep_rank", F.row_number().over(w))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    boot = ranked.groupBy("horizon_days", "provider").agg(
        F.percentile("rep_mae", lo).alias("lower_c"),
        F.percentile("rep_mae", hi).alias("upper_c"),
        F.avg(F.col("rep_rank").cast("double")).alias("mean_rank"),
        F.avg(F.when(F.col("rep_rank") == 1, 1.0).otherwise(0.0)).alias("rank1_share"),
    )
    full = blocks.groupBy("horizon_days", "provider").agg(
        F.sum("n").alias("n"), (F.sum("err_sum") / F.sum("n")).alias("mae_c")
    )
    out = full.join(boot, ["horizon_days", "provider"], "left")
    out = rank_providers(out, ("horizon_days",))
    return out.select(
        "horizon_days", "provider", "n", "mae_c", "lower_c", "upper_c", "rank", "mean_rank", "rank1_share"
    )


# Baselines -------------------------------------------------------------------


def ensemble_skill(detailed: DataFrame, min_members: int = 2) -> DataFrame:
    """How the mean of the providers' forecasts scores against each provider.

    Per horizon, over contests with at least ``min_members`` non-null
    forecasts: the ensemble's MAE (the mean forecast against the actual),
    the mean of the members' own MAEs on the same contests, and the best
    single provider there with its MAE. Contests group on the match
    partitioning, so building them moves no rows.
    """
    rows = detailed.filter(F.col("forecast_tmax_c").isNotNull())
    contests = rows.groupBy(*CONTEST).agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("forecast_tmax_c").alias("mean_forecast"),
        F.first("actual_tmax_c").alias("actual"),
        F.avg("abs_error_c").alias("member_mae"),
    ).filter(F.col("members") >= min_members)
    per_h = contests.groupBy("horizon_days").agg(
        F.count(F.lit(1)).alias("contests"),
        F.avg(F.abs(F.col("mean_forecast") - F.col("actual"))).alias("ensemble_mae_c"),
        F.avg("member_mae").alias("mean_member_mae_c"),
    )
    shared = rows.join(contests.select(*CONTEST), list(CONTEST), "left_semi")
    best = rank_providers(
        shared.groupBy("horizon_days", "provider").agg(F.avg("abs_error_c").alias("mae_c")), ("horizon_days",)
    ).filter(F.col("rank") == 1)
    return per_h.join(
        best.select("horizon_days", F.col("provider").alias("best_provider"), F.col("mae_c").alias("best_provider_mae_c")),
        "horizon_days",
    ).select("horizon_days", "contests", "ensemble_mae_c", "mean_member_mae_c", "best_provider", "best_provider_mae_c")


def persistence_skill(detailed: DataFrame, actuals: DataFrame) -> DataFrame:
    """Skill of each provider against persistence, per horizon.

    Persistence forecasts the target day with the observation of the day
    before the run day, the latest one a forecaster could have had. On the
    rows where that observation exists: MAE of the provider, MAE of
    persistence, and skill = 1 - provider MAE / persistence MAE (NULL when
    persistence is perfect).
    """
    prior = actuals.select(
        "location_id", F.date_add("date", 1).alias("run_date"), F.col("tmax_c").alias("persisted_c")
    )
    j = detailed.filter(F.col("abs_error_c").isNotNull()).join(prior, ["location_id", "run_date"], "inner")
    agg = j.groupBy("horizon_days", "provider").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_error_c").alias("mae_c"),
        F.avg(F.abs(F.col("persisted_c") - F.col("actual_tmax_c"))).alias("persistence_mae_c"),
    )
    skill = F.when(F.col("persistence_mae_c") > 0, 1 - F.col("mae_c") / F.col("persistence_mae_c"))
    return agg.withColumn("skill", skill)


def forecast_stability(forecasts: DataFrame) -> DataFrame:
    """How much a provider's forecast of one day moves between run days.

    For each location, provider and target day, the forecast issued one
    day later (horizon h - 1) is compared with the one issued at horizon h.
    The window holds one row per horizon of a target day, a few rows. Per
    provider and horizon pair: the number of consecutive pairs with both
    forecasts, the mean absolute change, and the share of pairs that moved.
    """
    w = Window.partitionBy(LOC, "provider", "target_date").orderBy(F.desc("horizon_days"))
    rows = forecasts.filter(F.col("tmax_c").isNotNull()).select(
        LOC, "provider", "target_date", "horizon_days", "tmax_c",
        F.lag("horizon_days").over(w).alias("prev_h"), F.lag("tmax_c").over(w).alias("prev_c"),
    )
    pairs = rows.filter(F.col("prev_h") == F.col("horizon_days") + 1)
    change = F.abs(F.col("tmax_c") - F.col("prev_c"))
    return pairs.groupBy("provider", F.col("prev_h").alias("from_horizon"), F.col("horizon_days").alias("to_horizon")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(change).alias("mean_abs_change_c"),
        F.avg(F.when(change > 0, 1.0).otherwise(0.0)).alias("changed_share"),
    )
