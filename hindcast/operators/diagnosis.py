"""Questions about the scores themselves: how far off, since when, and whose fault.

A forecast can miss because the provider is wrong, because its accuracy has changed,
because it cuts days by another clock, or because the station's value is bad. The
functions here tell these cases apart. All reduce the scored rows to small sums or
counts before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindcast.functions.columns import is_number
from hindcast.operators.scoring import rank_providers
from hindcast.schemas import FORECAST_KEY

MONTH = "run_month"


# Ranges around forecasts -----------------------------------------------------------


def error_limits(dated: DataFrame) -> DataFrame:
    """The earlier errors that bound nine tenths of each provider's errors, per run month.

    ``dated`` is what ``track_record.dated_forecasts`` returns. A month learns from all
    errors known before it began. Equal errors are counted, not kept: a provider and
    horizon has as many distinct ones as temperatures have digits, however many rows
    there are. Returns ``training_rows`` and the k-th smallest and largest error
    (``low_error``, ``high_error``), k being a twentieth of the rows, rounded down.
    """
    keys = ["provider", "horizon_days"]
    asked = dated.select(*keys, F.trunc("run_date", "month").alias(MONTH)).distinct()
    known = dated.filter(F.col("error_c").isNotNull()).groupBy(*keys, "error_c", F.trunc("known_on", "month").alias("known_month"))
    counted = known.agg(F.count(F.lit(1)).alias("n"))
    earlier = counted.join(asked, keys).filter(F.col("known_month") < F.col(MONTH))
    earlier = earlier.groupBy(*keys, MONTH, "error_c").agg(F.sum("n").alias("n"))

    group = Window.partitionBy(*keys, MONTH)
    upto, total = F.sum("n").over(group.orderBy("error_c")), F.sum("n").over(group)
    placed = earlier.withColumns({"upto": upto, "total": total})
    k = F.floor((F.col("total") + 1) / 20)
    from_here = F.col("total") - F.col("upto") + F.col("n")  # errors that are not smaller
    return placed.groupBy(*keys, MONTH).agg(
        F.max("total").alias("training_rows"),
        F.min(F.when((k > 0) & (F.col("upto") >= k), F.col("error_c"))).alias("low_error"),
        F.max(F.when((k > 0) & (from_here >= k), F.col("error_c"))).alias("high_error"),
    )


def forecast_intervals(dated: DataFrame) -> DataFrame:
    """Every forecast with the range that the observation should lie in nine times of ten.

    Keeps ``error_c``, so that the coverage reached can be measured.
    """
    limits = error_limits(dated)
    forecasts = dated.withColumn(MONTH, F.trunc("run_date", "month"))
    return forecasts.join(limits, ["provider", "horizon_days", MONTH], "left").select(
        *FORECAST_KEY,
        "tmax_c",
        F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
        (F.col("tmax_c") - F.col("high_error")).alias("lower_c"),
        (F.col("tmax_c") - F.col("low_error")).alias("upper_c"),
        "error_c",
    )


def interval_coverage(intervals: DataFrame) -> DataFrame:
    """Share of scored forecasts with a range whose observation lies within it, limits included."""
    actual = F.col("tmax_c") - F.col("error_c")
    # The observation is recovered from the error, hence the allowance for rounding.
    inside = actual.between(F.col("lower_c") - 1e-9, F.col("upper_c") + 1e-9)
    scored = intervals.filter(F.col("error_c").isNotNull() & F.col("lower_c").isNotNull())
    return scored.groupBy("provider", "horizon_days").agg(
        F.count(F.lit(1)).alias("scored_rows"), F.avg(inside.cast("double")).alias("coverage")
    )


# Stored history against raw responses ------------------------------------------------


def reconcile(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Every forecast key of either side with both temperatures and a ``status``.

    Both sides hold one row per key, already partitioned by it, so they meet without
    another shuffle. Status is same, changed, stored_only or raw_only.
    """
    s = stored.select(*FORECAST_KEY, F.col("tmax_c").alias("stored_c"), F.lit(True).alias("is_stored"))
    r = raw.select(*FORECAST_KEY, F.col("tmax_c").alias("raw_c"), F.lit(True).alias("is_raw"))
    a, b = F.col("stored_c"), F.col("raw_c")
    same = (a.isNull() & b.isNull()) | F.coalesce(F.abs(a - b) <= 1e-9, F.lit(False))
    status = (
        F.when(F.col("is_raw").isNull(), "stored_only")
        .when(F.col("is_stored").isNull(), "raw_only")
        .when(same, "same")
        .otherwise("changed")
    )
    return s.join(r, list(FORECAST_KEY), "full_outer").select(*FORECAST_KEY, "stored_c", "raw_c", status.alias("status"))


def reconciliation_counts(reconciled: DataFrame) -> DataFrame:
    """How many keys agree, differ or lack a partner, per provider and horizon."""
    status = F.col("status")
    return reconciled.groupBy("provider", "horizon_days").agg(
        *[F.count_if(status == s).alias(s) for s in ("same", "changed", "stored_only", "raw_only")],
        F.avg(F.when(status == "changed", F.abs(F.col("stored_c") - F.col("raw_c")))).alias("mean_change_c"),
    )


# Station values that all forecasts contradict ------------------------------------------


def suspect_observations(detailed: DataFrame, least_providers: int = 3, factor: float = 5.0) -> DataFrame:
    """Observations that depart from the forecasts' median far more than usual for the site.

    Departures are judged against the site's own median and median deviation, so a
    site that all forecasts miss by the same amount is not suspect. A group of the
    first step holds one day's forecasts of a site, one of the second its days.
    """
    day = detailed.filter(F.col("abs_error_c").isNotNull()).groupBy("location_id", F.col("target_date").alias("date")).agg(
        F.first("actual_tmax_c").alias("actual_tmax_c"),
        F.median("forecast_tmax_c").alias("consensus_c"),
        F.count(F.lit(1)).alias("forecasts_count"),
        F.count_distinct("provider").alias("providers"),
    )
    site = Window.partitionBy("location_id")
    departure = F.col("actual_tmax_c") - F.col("consensus_c")
    judged = day.filter(F.col("providers") >= least_providers).withColumn("departure", departure)
    judged = judged.withColumn("off", F.abs(F.col("departure") - F.median("departure").over(site)))
    judged = judged.withColumn("usual", F.median("off").over(site))
    suspect = (F.col("usual") > 1e-6) & (F.col("off") > factor * F.col("usual") + 1e-6)
    return judged.filter(suspect).select(
        "location_id", "date", "actual_tmax_c", "consensus_c", "forecasts_count", (F.col("off") / F.col("usual")).alias("deviation")
    )


def ranking_without(detailed: DataFrame, suspects: DataFrame) -> DataFrame:
    """Providers ranked per horizon over all observations and over those that are not suspect."""
    marks = suspects.select("location_id", F.col("date").alias("target_date"), F.lit(True).alias("suspect"))
    scored = detailed.filter(F.col("abs_error_c").isNotNull()).join(marks, ["location_id", "target_date"], "left")
    trusted = F.when(F.col("suspect").isNull(), F.col("abs_error_c"))
    stats = scored.groupBy("horizon_days", "provider").agg(
        F.count(F.lit(1)).alias("observations_count"),
        F.avg("abs_error_c").alias("mae_c"),
        F.count(trusted).alias("trusted_count"),
        F.avg(trusted).alias("trusted_mae_c"),
    )
    ranked = rank_providers(stats, ("horizon_days",), "trusted_mae_c").withColumnRenamed("rank", "trusted_rank")
    return rank_providers(ranked, ("horizon_days",))


# Change of accuracy ----------------------------------------------------------------------


def accuracy_shift(detailed: DataFrame, min_rows: int = 30) -> DataFrame:
    """The day that best divides a provider's errors into two periods, per horizon.

    Days are judged by the variance between the two periods, from running sums over
    one row per day. ``z`` tells how sure the change is: the difference of the means in
    standard errors.
    """
    keys = ("horizon_days", "provider")
    error = F.col("abs_error_c")
    days = detailed.filter(error.isNotNull()).groupBy(*keys, "target_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(error).alias("s"), F.sum(error * error).alias("q"),
        F.min(error).alias("low"), F.max(error).alias("high"),
    )
    ordered = Window.partitionBy(*keys).orderBy("target_date")
    sides = {"1": ordered.rowsBetween(Window.unboundedPreceding, -1), "2": ordered.rowsBetween(0, Window.unboundedFollowing)}
    sums = {f"{c}{side}": F.sum(c).over(w) for side, w in sides.items() for c in ("n", "s", "q")}
    flat = {f"flat{side}": F.min("low").over(w) == F.max("high").over(w) for side, w in sides.items()}
    split = days.withColumns(sums | flat).filter((F.col("n1") >= min_rows) & (F.col("n2") >= min_rows))

    mean = {side: F.col(f"s{side}") / F.col(f"n{side}") for side in sides}

    def squared_error(side: str) -> Column:
        """Variance of a period's mean; a single row has none."""
        n = F.col(f"n{side}")
        spread = F.greatest(F.col(f"q{side}") - F.col(f"s{side}") * mean[side], F.lit(0.0))
        return F.when(F.col(f"flat{side}"), 0.0).when(n > 1, F.try_divide(spread, n - 1) / n)

    gain = F.col("n1") * F.col("n2") / (F.col("n1") + F.col("n2")) * F.pow(mean["1"] - mean["2"], 2)
    z = F.try_divide(mean["2"] - mean["1"], F.sqrt(squared_error("1") + squared_error("2")))
    row = F.struct(
        F.col("target_date").alias("shift_date"), F.col("n1").alias("rows_before"), F.col("n2").alias("rows_after"),
        mean["1"].alias("mae_before_c"), mean["2"].alias("mae_after_c"), z.alias("z"),
    )
    earliest = -F.unix_date("target_date")
    best = split.groupBy(*keys).agg(F.max_by(row, F.struct(F.round(gain, 9), earliest)).alias("best"))
    return best.select(*keys, "best.*")


# Clocks ------------------------------------------------------------------------------------


def day_alignment(forecasts: DataFrame, actuals: DataFrame, locations: DataFrame) -> DataFrame:
    """Forecast errors against the day before, the same day and the day after, per UTC offset.

    A provider whose days are cut by another clock fits a neighbouring day better.
    Only days with observations on both sides count, so that the three means cover the
    same forecasts. Errors are summed per site before offsets are looked up.
    """
    days = Window.partitionBy("location_id").orderBy("date")
    beside = lambda move, step: F.when(move("date").over(days) == F.date_add("date", step), move("tmax_c").over(days))
    threes = actuals.select(
        "location_id", F.col("date").alias("target_date"), F.col("tmax_c").alias("same"),
        beside(F.lag, -1).alias("before"), beside(F.lead, 1).alias("after"),
    ).filter(F.col("before").isNotNull() & F.col("after").isNotNull())
    sides = ("before", "same", "after")
    met = forecasts.filter(is_number("tmax_c")).join(threes, ["location_id", "target_date"])
    by_site = met.groupBy("provider", "location_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.abs(F.col("tmax_c") - F.col(s))).alias(s) for s in sides]
    )
    offsets = by_site.join(locations.select("location_id", "utc_offset_min"), "location_id")
    sums = offsets.groupBy("provider", "utc_offset_min").agg(
        F.sum("n").alias("forecasts_count"), *[(F.sum(s) / F.sum("n")).alias(f"mae_{s}_c") for s in sides]
    )
    shifts = [("same", 0), ("before", -1), ("after", 1)]  # in order of preference
    tries = [F.struct(F.round(f"mae_{s}_c", 9), F.lit(i), F.lit(d).alias("shift")) for i, (s, d) in enumerate(shifts)]
    return sums.withColumn("best_shift", F.array_min(F.array(*tries))["shift"])
