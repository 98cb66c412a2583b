"""Queries over a folder of landed feeds.

Each function takes a session and the folder holding the feed tables and
returns a lazy DataFrame. Shared steps (the histories and the detailed
rows) are built by the same functions everywhere, so every query states
the same matching and deduplication rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.functions.columns import is_number
from hindcast.operators import analytics as an
from hindcast.operators import cleaning as cl
from hindcast.operators import diagnosis as dg
from hindcast.operators import history as hi
from hindcast.operators import monitoring as mo
from hindcast.operators import neighbours as nb
from hindcast.operators import scoring as sc
from hindcast.operators import track_record as tr
from hindcast.schemas import DETAILED_KEY
from hindcast.session import shared_dir
from hindcast.sources.tables import Tables

FLAGSHIP_HORIZON = 3


def detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sc.detailed_rows(t.forecast_feed, t.observation_feed)


# Histories -----------------------------------------------------------------


def forecast_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    fh = hi.forecast_history(Tables(spark, tables_dir).forecast_feed)
    return fh.select("location_id", "provider", "run_date", "target_date", "horizon_days", "tmax_c", "ingest_seq", "landed_at")


def observation_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.actuals_history(Tables(spark, tables_dir).observation_feed).select("location_id", "date", "tmax_c")


def trailing_window(spark: SparkSession, tables_dir: str, as_of: str = "2029-06-30", days: int = 30) -> DataFrame:
    return hi.trailing_window(Tables(spark, tables_dir).observation_feed, as_of, days)


def normalize_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = hi.normalize_observations(Tables(spark, tables_dir).observation_feed)
    return hi.require_rows(out, "observations with a temperature")


def observation_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.observation_rejects(Tables(spark, tables_dir).observation_feed)


def observation_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.observation_revisions(Tables(spark, tables_dir).observation_feed)


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.forecast_revisions(Tables(spark, tables_dir).forecast_feed)


def landing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.landing_delay(Tables(spark, tables_dir).forecast_feed)


def observation_landing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.observation_landing_delay(Tables(spark, tables_dir).observation_feed)


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cl.feed_contract_violations(t.forecast_feed, t.observation_feed)


# Scores ----------------------------------------------------------------------


def match_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detailed(spark, tables_dir).select(*sc.DETAILED_COLUMNS)


def provider_ranking(spark: SparkSession, tables_dir: str, horizon: int = FLAGSHIP_HORIZON) -> DataFrame:
    """Which provider is most accurate at one horizon, all locations pooled."""
    det = detailed(spark, tables_dir).filter(F.col("horizon_days") == horizon)
    return sc.provider_ranking(det)


def mae_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.mae_by_provider(detailed(spark, tables_dir))


def provider_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.provider_stats(detailed(spark, tables_dir), ("horizon_days",))


def ranking_by_location_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.provider_ranking(detailed(spark, tables_dir), ("location_id", "horizon_days"))


def daily_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.daily_wins(detailed(spark, tables_dir))


def daily_wins_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.daily_wins(detailed(spark, tables_dir), tolerance=1e-9)


def error_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.error_trend(detailed(spark, tables_dir))


def mae_snapshot(spark: SparkSession, tables_dir: str, as_of: str = "2029-12-31") -> DataFrame:
    return sc.mae_snapshot(detailed(spark, tables_dir), as_of)


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per horizon: leader, provider and row counts, date range."""
    from hindcast.plans.jobs import report_figures

    return report_figures(detailed(spark, tables_dir))


def seasonal_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.seasonal_skill(detailed(spark, tables_dir), Tables(spark, tables_dir).locations)


def ranking_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.ranking_by_country(detailed(spark, tables_dir), Tables(spark, tables_dir).locations)


def wins_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.wins_by_location(detailed(spark, tables_dir))


def mae_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.mae_interval(detailed(spark, tables_dir))


def approx_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_error_quantiles(detailed(spark, tables_dir))


def approx_coverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_coverage_counts(detailed(spark, tables_dir))


def skill_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.skill_decay(detailed(spark, tables_dir))


def worst_forecasts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return an.worst_forecasts(detailed(spark, tables_dir), k)


def pairwise_sign_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign test per horizon and provider pair.

    The provider names are the feed's distinct providers, a handful bounded
    by the provider registry; only those names are collected.
    """
    t = Tables(spark, tables_dir)
    names = [r.provider for r in t.forecast_feed.select("provider").distinct().collect()]
    return an.pairwise_sign_test(detailed(spark, tables_dir), names)


def forecast_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.forecast_stability(hi.forecast_history(Tables(spark, tables_dir).forecast_feed))


def ensemble_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.ensemble_skill(detailed(spark, tables_dir))


def persistence_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    actuals = hi.actuals_history(t.observation_feed)
    det = sc.abs_error(sc.match_actuals(hi.forecast_history(t.forecast_feed), actuals))
    return an.persistence_skill(det, actuals)


def mae_bootstrap_interval(spark: SparkSession, tables_dir: str, replicates: int = 200) -> DataFrame:
    return an.mae_bootstrap_interval(detailed(spark, tables_dir), replicates)


# What was known when, and what is usual -------------------------------------------


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tr.dated_forecasts(t.forecast_feed, t.observation_feed)


def bias_corrected_forecast(spark: SparkSession, tables_dir: str, window: int = 30) -> DataFrame:
    return tr.bias_corrected_forecast(_dated(spark, tables_dir), window)


def provider_choice_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.provider_choice_backtest(_dated(spark, tables_dir))


def score_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tr.score_restatements(t.forecast_feed, t.observation_feed)


# Changes, clocks and new sites ----------------------------------------------------


def accuracy_shift(spark: SparkSession, tables_dir: str, min_rows: int = 30) -> DataFrame:
    return dg.accuracy_shift(detailed(spark, tables_dir), min_rows)


def day_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dg.day_alignment(hi.forecast_history(t.forecast_feed), hi.actuals_history(t.observation_feed), t.locations)


def new_site_choice(spark: SparkSession, tables_dir: str, neighbours: int = 5) -> DataFrame:
    """Sums per site are small and read several times, so they are stored once."""
    shared_dir(spark)
    scores = nb.site_scores(detailed(spark, tables_dir)).checkpoint()
    return nb.new_site_choice(scores, Tables(spark, tables_dir).locations, neighbours)


# Pending and missing observations ----------------------------------------------


def pending_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    fh = hi.forecast_history(t.forecast_feed)
    pend = mo.pending_forecasts(fh, hi.actuals_history(t.observation_feed))
    return pend.select("location_id", "provider", "run_date", "target_date", "horizon_days", "tmax_c")


def overdue_observations(spark: SparkSession, tables_dir: str, as_of: str = "2029-12-31", grace_days: int = 3) -> DataFrame:
    return mo.overdue_observations(pending_forecasts(spark, tables_dir), as_of, grace_days)


def observation_gaps(spark: SparkSession, tables_dir: str, start: str = "2028-01-01", end: str = "2029-12-31") -> DataFrame:
    t = Tables(spark, tables_dir)
    return mo.observation_gaps(t.locations, hi.actuals_history(t.observation_feed), start, end)


# Exported text tables and the dashboard ---------------------------------------


def clean_detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.clean_detailed(Tables(spark, tables_dir).detailed_export)


def detailed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.detailed_rejects(Tables(spark, tables_dir).detailed_export)


def stored_error_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.stored_error_audit(Tables(spark, tables_dir).detailed_export)


def stored_detailed_history(detailed_export: DataFrame) -> DataFrame:
    """Cleaned exported lines, one per detailed key, the last line winning."""
    stored = cl.clean_detailed(detailed_export)
    return hi.latest_per_key(stored, DETAILED_KEY, "line_no")


def merge_detailed_history(stored: DataFrame, run: DataFrame) -> DataFrame:
    """This run's scored rows replace the stored rows of the same key."""
    s = stored.select(
        *DETAILED_KEY,
        F.lit(None).cast("int").alias("horizon_days"),
        "forecast_tmax_c",
        "actual_tmax_c",
        "abs_error_c",
        F.lit("stored").alias("origin"),
    )
    r = run.select(
        *DETAILED_KEY, "horizon_days", "forecast_tmax_c", "actual_tmax_c", "abs_error_c", F.lit("run").alias("origin")
    )
    order = F.when(F.col("origin") == "run", 1).otherwise(0)
    merged = hi.latest_per_key(r.unionByName(s).withColumn("_side", order), DETAILED_KEY, F.col("_side"))
    return merged.drop("_side")


def detailed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    stored = stored_detailed_history(t.detailed_export)
    return merge_detailed_history(stored, sc.detailed_rows(t.forecast_feed, t.observation_feed))


def _dashboard_inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    det = cl.clean_detailed(t.detailed_export)
    universe = mo.provider_universe(t.forecast_feed, det, t.summary_export)
    return t, det, universe


def provider_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard_inputs(spark, tables_dir)[2]


def reconciled_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mo.reconciled_ranking(t.summary_export, cl.clean_detailed(t.detailed_export))


def provider_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, det, universe = _dashboard_inputs(spark, tables_dir)
    fh = hi.forecast_history(t.forecast_feed)
    return mo.provider_coverage(universe, fh, det)


def _numeric_history(t: Tables) -> DataFrame:
    return hi.forecast_history(t.forecast_feed).filter(is_number("tmax_c"))


def readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, det, universe = _dashboard_inputs(spark, tables_dir)
    ranking = mo.reconciled_ranking(t.summary_export, det)
    acc = hi.accepted_observations(t.observation_feed)
    return mo.readiness(_numeric_history(t), acc, det, t.summary_export, universe, ranking)


def summary_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, det, universe = _dashboard_inputs(spark, tables_dir)
    ranking = mo.reconciled_ranking(t.summary_export, det)
    acc = hi.accepted_observations(t.observation_feed)
    locs = (
        t.observation_feed.select("location_id")
        .union(t.detailed_export.select("location_id"))
        .union(t.summary_export.select("location_id"))
    )
    return mo.summary_kpis(locs, hi.forecast_history(t.forecast_feed), acc, det, universe, ranking)


# Payloads ----------------------------------------------------------------------
