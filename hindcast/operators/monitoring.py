"""Monitoring datasets: provider universe, coverage, readiness, headline figures.

Everything is sliced per location. Each input is first aggregated to one
row per (location, provider) or per location on the map side, and only
those small aggregates are joined, so no row-level table is joined twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindcast.functions.columns import clean_provider, is_number, lenient_number
from hindcast.operators.history import latest_per_key
from hindcast.operators.scoring import rank_providers

LOC = "location_id"


def pending_forecasts(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Forecast rows with no observation of their location and target day."""
    obs = actuals.select(LOC, F.col("date").alias("target_date")).distinct()
    return forecasts.join(obs, [LOC, "target_date"], "left_anti")


def overdue_observations(pending: DataFrame, as_of, grace_days: int = 3) -> DataFrame:
    """Per location, pending forecasts whose target day is past the grace period."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), grace_days)
    return (
        pending.filter(F.col("target_date") <= cutoff)
        .groupBy(LOC)
        .agg(
            F.count(F.lit(1)).alias("overdue_rows"),
            F.countDistinct("target_date").alias("overdue_days"),
            F.min("target_date").alias("oldest_target"),
            F.max("target_date").alias("newest_target"),
        )
    )


def observation_gaps(locations: DataFrame, actuals: DataFrame, start, end) -> DataFrame:
    """Per location, days from start to end with no observation.

    Missing days are counted, not listed: the count is the span minus the
    days present, and the first and last missing days are found from the
    neighbours of each present day. Work grows with the observations, not
    with locations times days.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    span = F.datediff(e, s) + 1
    days = actuals.select(LOC, "date").filter(F.col("date").between(s, e)).distinct()
    w = Window.partitionBy(LOC).orderBy("date")
    nxt, prv = F.lead("date").over(w), F.lag("date").over(w)
    marked = days.select(
        LOC,
        "date",
        F.when(nxt.isNull() | (F.datediff(nxt, F.col("date")) > 1), F.date_add("date", 1)).alias("gap_after"),
        F.when(prv.isNull() | (F.datediff(F.col("date"), prv) > 1), F.date_sub("date", 1)).alias("gap_before"),
    )
    present = marked.groupBy(LOC).agg(
        F.count(F.lit(1)).alias("present"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.min(F.when(F.col("gap_after") <= e, F.col("gap_after"))).alias("first_gap"),
        F.max(F.when(F.col("gap_before") >= s, F.col("gap_before"))).alias("last_gap"),
    )
    locs = locations.select(LOC).filter(F.col(LOC).isNotNull()).distinct()
    j = locs.join(present, LOC, "left")
    missing = span - F.coalesce(F.col("present"), F.lit(0))
    first_missing = F.when(F.col("present").isNull() | (F.col("first_day") > s), s).otherwise(F.col("first_gap"))
    last_missing = F.when(F.col("present").isNull() | (F.col("last_day") < e), e).otherwise(F.col("last_gap"))
    return j.select(
        LOC,
        missing.cast("bigint").alias("missing_days"),
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
    ).filter(F.col("missing_days") > 0)


def provider_universe(forecast_feed: DataFrame, detailed: DataFrame, summary: DataFrame) -> DataFrame:
    """Distinct (location, provider) named by forecasts, detail or summary.

    Forecast rows count only with a numeric temperature; every summary line
    counts, readable MAE or not. Empty names never count.
    """
    f = forecast_feed.filter(is_number("tmax_c")).select(LOC, clean_provider("provider").alias("provider"))
    d = detailed.select(LOC, clean_provider("provider").alias("provider"))
    s = summary.select(LOC, clean_provider("provider").alias("provider"))
    return f.union(d).union(s).filter(F.col("provider") != "").distinct()


def detail_stats(detailed: DataFrame) -> DataFrame:
    """Per (location, provider): rows, MAE of the stored errors, bias, last target."""
    return detailed.groupBy(LOC, "provider").agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.avg("abs_error_c").alias("detail_mae_c"),
        F.avg(F.col("forecast_tmax_c") - F.col("actual_tmax_c")).alias("bias_c"),
    )


def reconciled_ranking(summary: DataFrame, detailed: DataFrame) -> DataFrame:
    """Rank the stored summary per location, completed from the detail.

    A location with a usable summary line (named provider, readable MAE)
    ranks its summary providers, the highest line_no of each giving MAE and
    count; a location without one ranks its detail providers. The fallback
    is all or nothing per location. Stored ranks are ignored.
    """
    s = summary.select(
        LOC,
        "line_no",
        clean_provider("provider").alias("provider"),
        lenient_number("mae_c").alias("mae_c"),
        lenient_number("observations_count").alias("stored_count"),
    ).filter((F.col("provider") != "") & F.col("mae_c").isNotNull())
    latest = latest_per_key(s, (LOC, "provider"), "line_no")
    stats = detail_stats(detailed)
    from_summary = latest.join(stats, [LOC, "provider"], "left").select(
        LOC,
        "provider",
        F.coalesce(F.col("stored_count"), F.col("detail_rows").cast("double"), F.lit(0.0)).alias("observations_count"),
        "mae_c",
        "bias_c",
    )
    summarized = latest.select(LOC).distinct()
    from_detail = stats.join(summarized, LOC, "left_anti").select(
        LOC,
        "provider",
        F.col("detail_rows").cast("double").alias("observations_count"),
        F.col("detail_mae_c").alias("mae_c"),
        "bias_c",
    )
    ranked = rank_providers(from_summary.unionByName(from_detail), (LOC,))
    return ranked.select(LOC, "rank", "provider", "observations_count", "mae_c", "bias_c")


def provider_coverage(universe: DataFrame, forecasts: DataFrame, detailed: DataFrame) -> DataFrame:
    """Per location and provider: forecasts collected, latest dates, completed
    scores and status (Evaluated, Collecting or No data)."""
    f = (
        forecasts.filter(is_number("tmax_c"))
        .withColumn("provider", clean_provider("provider"))
        .groupBy(LOC, "provider")
        .agg(
            F.count(F.lit(1)).alias("forecast_rows"),
            F.max("run_date").alias("latest_run"),
            F.max("target_date").alias("latest_target"),
        )
    )
    d = detailed.groupBy(LOC, "provider").agg(F.count(F.lit(1)).alias("completed"))
    j = universe.join(f, [LOC, "provider"], "left").join(d, [LOC, "provider"], "left")
    rows = F.coalesce(F.col("forecast_rows"), F.lit(0))
    done = F.coalesce(F.col("completed"), F.lit(0))
    status = F.when(done > 0, "Evaluated").when(rows > 0, "Collecting").otherwise("No data")
    return j.select(
        LOC,
        "provider",
        rows.alias("forecast_rows"),
        "latest_run",
        "latest_target",
        done.alias("completed"),
        status.alias("status"),
    )


def _one_row_per_location(*parts: DataFrame) -> DataFrame:
    """Bring aggregates together that each have one row per location and columns of their own.

    They are stacked and folded, so no part is read twice to find out which locations there are.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy(LOC).agg(*[F.max(c).alias(c) for c in stacked.columns if c != LOC])


def _count(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)


def readiness(
    forecasts: DataFrame,
    actual_rows: DataFrame,
    detailed: DataFrame,
    summary: DataFrame,
    universe: DataFrame,
    ranking: DataFrame,
) -> DataFrame:
    """Per location: how far evaluation has come.

    ``forecasts`` is the forecast history with numeric temperatures,
    ``actual_rows`` the accepted observation rows (location_id, date).
    Locations that only ``universe`` or ``ranking`` name are not listed.
    """
    listed = F.lit(True).alias("listed")
    days = actual_rows.select(LOC, F.col("date").alias("target_date")).distinct()
    pending = F.col("observed").isNull()
    f = (
        forecasts.join(days.withColumn("observed", F.lit(True)), [LOC, "target_date"], "left")
        .groupBy(LOC)
        .agg(
            F.count(F.lit(1)).alias("forecast_rows"),
            F.count_if(pending).alias("pending_rows"),
            F.min(F.when(pending, F.col("target_date"))).alias("next_target"),
            listed,
        )
    )
    a = days.groupBy(LOC).agg(F.count(F.lit(1)).alias("actual_days"), listed)
    ev = detailed.groupBy(LOC).agg(F.countDistinct("provider").alias("evaluated_providers"), listed)
    pc = universe.groupBy(LOC).agg(F.count(F.lit(1)).alias("provider_count"))
    ready = ranking.select(LOC, F.lit(True).alias("ready"))
    found = _one_row_per_location(f, a, ev, summary.select(LOC, listed), pc, ready).filter("listed")
    share = _count("evaluated_providers") / F.greatest(_count("provider_count"), F.lit(1))
    return found.select(
        LOC,
        _count("forecast_rows"),
        _count("actual_days"),
        _count("pending_rows"),
        "next_target",
        _count("evaluated_providers"),
        _count("provider_count"),
        F.coalesce(F.col("ready"), F.lit(False)).alias("ready"),
        F.round(share * 100).cast("int").alias("percent"),
    )


def summary_kpis(
    locations: DataFrame,
    forecasts: DataFrame,
    actual_rows: DataFrame,
    detailed: DataFrame,
    universe: DataFrame,
    ranking: DataFrame,
) -> DataFrame:
    """Per location: leader, provider and comparison counts, evaluated range,
    and the latest date seen in any input (it may lie in the future).

    ``forecasts`` is the whole forecast history; forecasts without a numeric
    temperature name their location but no date. ``locations`` adds locations
    that none of the other inputs may name.
    """
    best = ranking.filter(F.col("rank") == 1).select(
        LOC,
        F.col("provider").alias("best_provider"),
        F.col("mae_c").alias("best_mae_c"),
        F.col("observations_count").alias("best_observations"),
    )
    pc = universe.groupBy(LOC).agg(F.count(F.lit(1)).alias("provider_count"))
    d = detailed.groupBy(LOC).agg(
        F.count(F.lit(1)).alias("comparison_count"),
        F.min("target_date").alias("first_evaluated"),
        F.max("target_date").alias("last_evaluated"),
        F.max("run_date").alias("latest_data_date"),
    )
    newest = F.when(is_number("tmax_c"), F.greatest("run_date", "target_date"))
    f = forecasts.groupBy(LOC).agg(F.max(newest).alias("latest_data_date"))
    a = actual_rows.groupBy(LOC).agg(F.max("date").alias("latest_data_date"))
    return _one_row_per_location(f, a, d, pc, best, locations.select(LOC)).select(
        LOC,
        "best_provider",
        "best_mae_c",
        "best_observations",
        _count("provider_count"),
        _count("comparison_count"),
        "first_evaluated",
        "last_evaluated",
        "latest_data_date",
    )
