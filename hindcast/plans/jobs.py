"""Jobs that persist their results: evaluation, leaderboard, daily cycle.

Every job writes under an output root (by default a fresh folder under
the session's shared folder, see ``hindcast.session.job_dir``). Dated
outputs are partitions ``snapshot_date=<day>``; a rerun of a day replaces
that partition only. Rows reused by several outputs are written once and
read back, which also cuts their lineage.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hindcast.functions.columns import is_number, nan_to_null, utc_date
from hindcast.operators import cleaning as cl
from hindcast.operators import history as hi
from hindcast.operators import monitoring as mo
from hindcast.operators import payloads as pl
from hindcast.operators import scoring as sc
from hindcast.plans import queries as q
from hindcast.schemas import ACTUALS, DETAILED, DETAILED_KEY, FORECAST_KEY, FORECASTS
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType
from hindcast.session import job_dir
from hindcast.sources import files as io

DEFAULT_AS_OF = "2029-12-31"
FIRST_CYCLE = "2029-06-30"
MAE_SNAPSHOT = StructType([
    StructField("provider", StringType()),
    StructField("evaluation_run_date", DateType()),
    StructField("mae_c", DoubleType()),
    StructField("observations_count", IntegerType()),
])


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or job_dir(spark, name)


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version under ``path`` and return it read back."""
    return spark.read.parquet(io.write_version(df, spark, path))


# Evaluation -------------------------------------------------------------------


def report_figures(detailed: DataFrame) -> DataFrame:
    """Per horizon: leader and its MAE, provider and comparison counts, date range."""
    ranked = sc.provider_ranking(detailed, ("horizon_days",))
    leader = ranked.filter(F.col("rank") == 1).select(
        "horizon_days", F.col("provider").alias("best_provider"), F.col("mae_c").alias("best_mae_c")
    )
    counts = detailed.groupBy("horizon_days").agg(
        F.count(F.lit(1)).alias("comparison_count"),
        F.min("target_date").alias("first_target_date"),
        F.max("target_date").alias("last_target_date"),
    )
    providers = ranked.groupBy("horizon_days").agg(F.count(F.lit(1)).alias("provider_count"))
    return leader.join(providers, "horizon_days").join(counts, "horizon_days").select(
        "horizon_days", "best_provider", "best_mae_c", "provider_count", "comparison_count",
        "first_target_date", "last_target_date",
    )


def run_evaluation(spark: SparkSession, detailed: DataFrame, root: str, as_of: str) -> dict[str, DataFrame]:
    """Persist one evaluation and rank over the whole detailed history.

    Writes the run's detailed rows as the dated snapshot, upserts them into
    the detailed history stored by target month (a run row replaces the
    stored row of its key; only the months the run reaches are rewritten),
    writes the MAE snapshot and upserts it into the score history,
    then ranks providers per horizon over the history and writes the
    ranking (also as CSV sorted by horizon, rank, provider), the daily wins
    and the report figures.
    """
    det_root = os.path.join(root, "detailed")
    io.write_snapshot(detailed.select(*DETAILED.fieldNames()), det_root, as_of)
    run = io.read_snapshot(spark, det_root, as_of, DETAILED).drop("snapshot_date")
    hist_root = os.path.join(root, "detailed_history")
    # Detailed rows are unique per key by construction (one forecast-history
    # row and one observation per match).
    io.upsert_months(spark, hist_root, run, DETAILED_KEY, F.trunc("target_date", "month"), order=None,
                     batch_unique=True)
    history = io.read_months(spark, hist_root, run.schema)
    mae = sc.mae_snapshot(run, as_of)
    io.write_snapshot(mae, os.path.join(root, "mae"), as_of)
    upsert_score_history(spark, os.path.join(root, "score_history"), io.read_snapshot(
        spark, os.path.join(root, "mae"), as_of, MAE_SNAPSHOT).drop("snapshot_date"))
    ranking = _materialize(spark, sc.provider_ranking(history, ("horizon_days",)), os.path.join(root, "ranking"))
    io.export_sorted_csv(ranking, os.path.join(root, "ranking_csv"), ("horizon_days", "rank", "provider"))
    wins = _materialize(spark, sc.daily_wins(history), os.path.join(root, "daily_wins"))
    figures = _materialize(spark, report_figures(history), os.path.join(root, "report_figures"))
    return {"detailed": history, "ranking": ranking, "daily_wins": wins, "figures": figures}


def evaluation_run(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Score the whole forecast history and rank providers per horizon."""
    root = _root(spark, "evaluation_run", root)
    out = run_evaluation(spark, q.detailed(spark, tables_dir), root, as_of)
    return out["ranking"].select("horizon_days", "rank", "provider", "observations_count", "mae_c", "bias_c")


def mae_snapshot(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """One day of the score history, upserted into the stored score history."""
    root = _root(spark, "mae_snapshot", root)
    history = upsert_score_history(spark, os.path.join(root, "score_history"), q.mae_snapshot(spark, tables_dir, as_of))
    return history.filter(F.col("evaluation_run_date") == F.lit(as_of).cast("date")).select(
        "provider", "evaluation_run_date", "mae_c", "observations_count"
    )


def render_report(ranking_rows, wins_rows) -> str:
    """Markdown text of the report figures (one small table per horizon)."""
    lines = ["# Forecast evaluation", ""]
    by_h: dict = {}
    for r in ranking_rows:
        by_h.setdefault(r["horizon_days"], []).append(r)
    wins = {(w["horizon_days"], w["provider"]): w["daily_wins"] for w in wins_rows}
    for h in sorted(by_h):
        rows = sorted(by_h[h], key=lambda r: r["rank"])
        lines += [f"## Horizon {h} days", "", "| rank | provider | rows | MAE °C | bias °C | wins |", "| --- | --- | --- | --- | --- | --- |"]
        for r in rows:
            mae = "" if r["mae_c"] is None else f"{r['mae_c']:.2f}"
            bias = "" if r["bias_c"] is None else f"{r['bias_c']:.2f}"
            lines.append(
                f"| {r['rank']} | {r['provider']} | {r['observations_count']} | {mae} | {bias} | {wins.get((h, r['provider']), 0)} |"
            )
        lines.append("")
    if not by_h:
        lines.append("No forecast has an observation yet.")
    return "\n".join(lines) + "\n"


def write_report(spark: SparkSession, out: dict[str, DataFrame], root: str) -> str:
    """Write the text report of an evaluation; the ranking and wins it prints have one
    row per horizon and provider, so collecting them is bounded by the provider list."""
    text = render_report(
        [r.asDict() for r in out["ranking"].collect()], [r.asDict() for r in out["daily_wins"].collect()]
    )
    path = io.new_version_path(spark, os.path.join(root, "report"))
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return path


def evaluation_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Evaluate, write ranking, daily wins and the text report, and return the figures per horizon."""
    root = _root(spark, "evaluation_report", root)
    out = run_evaluation(spark, q.detailed(spark, tables_dir), root, as_of)
    write_report(spark, out, root)
    return out["figures"]


def mae_leaderboard(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge this run's scored rows into the stored detailed history, then
    rank providers over the whole merged history."""
    root = _root(spark, "mae_leaderboard", root)
    t = q.Tables(spark, tables_dir)
    merged = q.merge_detailed_history(q.stored_detailed_history(t.detailed_export), q.detailed(spark, tables_dir))
    history = _materialize(spark, merged, os.path.join(root, "detailed_history"))
    stats = history.groupBy("provider").agg(
        F.count(F.lit(1)).alias("observations_count"), F.avg("abs_error_c").alias("mae_c")
    )
    ranking = sc.rank_providers(stats).select("rank", "provider", "observations_count", "mae_c")
    ranking = _materialize(spark, ranking, os.path.join(root, "leaderboard"))
    io.export_sorted_csv(ranking, os.path.join(root, "leaderboard_csv"), ("rank", "provider"))
    return ranking


# Snapshots and exports ---------------------------------------------------------


def landing_rows(observation_feed: DataFrame, as_of: str) -> DataFrame:
    """The accepted rows of one daily landing, as (location_id, date, tmax_c, ingest_seq)."""
    acc = hi.accepted_observations(observation_feed.filter(F.col("landed_on") == F.lit(as_of).cast("date")))
    return acc.select("location_id", "date", "tmax_c", "ingest_seq")


def write_snapshot(spark: SparkSession, tables_dir: str, as_of: str = "2029-06-30", root: str | None = None) -> DataFrame:
    """Write one landing's observations as a dated snapshot and read it back."""
    root = _root(spark, "write_snapshot", root)
    actuals_root = os.path.join(root, "actuals")
    rows = landing_rows(q.Tables(spark, tables_dir).observation_feed, as_of)
    io.write_snapshot(rows, actuals_root, as_of)
    schema = StructType([*ACTUALS.fields, StructField("ingest_seq", LongType())])
    return io.read_snapshot(spark, actuals_root, as_of, schema)


def export_sorted_csv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export the forecast history as one sorted CSV and read its lines back."""
    root = _root(spark, "export_sorted_csv", root)
    fh = hi.forecast_history(q.Tables(spark, tables_dir).forecast_feed)
    cols = FORECASTS.fieldNames()
    folder = io.export_sorted_csv(fh.select(*cols), os.path.join(root, "forecasts_csv"), ("run_date", "target_date", "provider"))
    return io.read_exported_csv(spark, folder, cols)


# Ingestion jobs and score history --------------------------------------------------


def upsert_score_history(spark: SparkSession, root: str, snapshot: DataFrame) -> DataFrame:
    """Upsert an MAE snapshot into the score history by (provider, evaluation date).

    Rows of the same key are replaced whole except ``created_at``, which
    keeps its first insert time. The history is versioned: each upsert
    writes a new version and the previous one stays readable until it
    completes.
    """
    key = ["provider", "evaluation_run_date"]
    now = F.current_timestamp()
    current = io.latest_version(spark, root)
    batch = snapshot.select("provider", "evaluation_run_date", "mae_c", "observations_count")
    if current is None:
        merged = batch.withColumn("created_at", now)
    else:
        old = spark.read.parquet(current)
        kept = old.join(batch.select(*key), key, "left_anti")
        created = old.select(*key, "created_at")
        fresh = batch.join(created, key, "left").withColumn("created_at", F.coalesce("created_at", now))
        merged = kept.unionByName(fresh)
    return spark.read.parquet(io.write_version(merged, spark, root))


def forecast_ingest_run(
    spark: SparkSession,
    payloads: DataFrame,
    registry: DataFrame,
    root: str,
    as_of: str,
    horizons=(3,),
    database_url: str | None = None,
) -> DataFrame:
    """One day's forecast ingestion: records and rejects snapshots, history upsert.

    Writes the rejects (payload_id, horizon_days, reason) and the records of
    payloads run on ``as_of`` as dated snapshots, then folds the records into
    the forecast history, stored by target month: only the months the day's
    records reach are rewritten (last arrival wins). Raises when the day
    yields no record at all. With a database URL the records are also
    mirrored there, best effort. Returns the whole current history.
    """
    todays = payloads.filter(F.col("run_date") == F.lit(as_of).cast("date"))
    if not pl.has_records(todays, registry, horizons):
        raise ValueError(f"no forecast record for {as_of}")
    out_root = os.path.join(root, "outcomes")
    outcomes = spark.read.parquet(io.write_snapshot(pl.horizon_outcomes(todays, registry, horizons), out_root, as_of))
    records = outcomes.filter(F.col("reason").isNull()).select(*FORECAST_KEY, "tmax_c", "ingest_seq")
    io.write_snapshot(records, os.path.join(root, "forecast_records"), as_of)
    io.write_snapshot(outcomes.filter(F.col("reason").isNotNull()).select("payload_id", "horizon_days", "reason"),
                      os.path.join(root, "forecast_rejects"), as_of)
    hist_root = os.path.join(root, "forecast_history")
    io.upsert_months(spark, hist_root, records, FORECAST_KEY, F.trunc("target_date", "month"))
    history = io.read_months(spark, hist_root, records.schema)
    if database_url:
        from hindcast.sources.database import upsert_database

        upsert_database(spark, [(records, "forecasts", list(FORECAST_KEY))], database_url)
    return history


def observation_ingest_run(
    spark: SparkSession,
    observation_feed: DataFrame,
    root: str,
    as_of: str,
    database_url: str | None = None,
) -> DataFrame:
    """One landing's observation ingestion: dated snapshot, history upsert.

    The landing of ``as_of`` keeps its trailing 30-day window with numeric
    temperatures; it is written as the day's snapshot and folded into the
    actuals history, stored by month: only the (at most two) months of the
    window are rewritten, latest arrival per location and day winning. A
    landing without a usable row is an error. Returns the whole current
    history.
    """
    rows = landing_rows(observation_feed, as_of)
    hi.require_rows(rows, f"usable observation in the landing of {as_of}")
    io.write_snapshot(rows, os.path.join(root, "actuals"), as_of)
    snap = spark.read.parquet(io.snapshot_folder(spark, os.path.join(root, "actuals"), as_of))
    hist_root = os.path.join(root, "actuals_history")
    io.upsert_months(spark, hist_root, snap.drop("snapshot_date"), ("location_id", "date"), F.trunc("date", "month"))
    history = io.read_months(spark, hist_root, snap.drop("snapshot_date").schema)
    if database_url:
        from hindcast.sources.database import upsert_database

        upsert_database(spark, [(snap, "actuals", ["location_id", "date"])], database_url)
    return history


def forecast_ingest(spark: SparkSession, tables_dir: str, horizons=(3,), root: str | None = None) -> DataFrame:
    """Ingest all landed responses in one pass, as the daily runs would have done one by one.

    Writes the rejects, each run date's records as its dated snapshot, and the forecast
    history by target month. Raises when there is no record at all. Returns the history.
    """
    from hindcast.plans.products import backfill_horizons

    root = _root(spark, "forecast_ingest", root)
    t = q.Tables(spark, tables_dir)
    history = backfill_horizons(spark, t.provider_payloads, t.provider_registry, root, horizons)
    io.write_partitions(history.withColumn("snapshot_date", F.col("run_date")), os.path.join(root, "forecast_records"), "snapshot_date")
    return history.select(*FORECASTS.fieldNames())


def observation_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest all landings in one pass, as the daily runs would have done one by one.

    Writes each landing's accepted rows as its dated snapshot and the actuals history
    by month. Raises when no landing has a usable row. Returns the history.
    """
    root = _root(spark, "observation_ingest", root)
    accepted = hi.accepted_observations(q.Tables(spark, tables_dir).observation_feed)
    hi.require_rows(accepted, "usable observation in any landing")
    io.write_partitions(accepted.withColumnRenamed("landed_on", "snapshot_date"), os.path.join(root, "actuals"), "snapshot_date")
    rows = accepted.drop("landed_on")
    history = os.path.join(root, "actuals_history")
    io.upsert_months(spark, history, rows, ("location_id", "date"), F.trunc("date", "month"))
    return io.read_months(spark, history, rows.schema).select(*ACTUALS.fieldNames())


# Daily cycle --------------------------------------------------------------------


class Steps:
    """Which steps of a day's attempt are done. A new attempt starts without any; ``resume`` continues the last one."""

    def __init__(self, spark: SparkSession, root: str, as_of: str, resume: bool):
        self.spark = spark
        folder = os.path.join(root, "_steps", f"as_of={as_of}")
        attempts = [int(n.split("=")[1]) for n in io.list_dir(spark, folder) if n.startswith("attempt=")]
        number = max(attempts, default=0)
        if not (resume and attempts):
            number += 1
        self.folder = os.path.join(folder, f"attempt={number}")
        io.touch(spark, os.path.join(self.folder, "started"))

    def done(self, step: str) -> bool:
        return io.path_exists(self.spark, os.path.join(self.folder, step))

    def mark(self, step: str) -> None:
        io.touch(self.spark, os.path.join(self.folder, step))


def first_day_with_records(payloads: DataFrame, registry: DataFrame, start: str, horizons=(3,)) -> str:
    """The earliest run date from ``start`` on for which some response yields a forecast record."""
    later = payloads.filter(F.col("run_date") >= F.lit(start).cast("date"))
    records = pl.horizon_outcomes(later, registry, horizons, dedupe=False).filter(F.col("reason").isNull())
    day = records.agg(F.min("run_date")).first()[0]
    if day is None:
        raise ValueError(f"no forecast record from {start} on")
    return str(day)


def daily_cycle(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | None = None,
    root: str | None = None,
    resume: bool = False,
    horizons=(3,),
) -> DataFrame:
    """One day: ingest forecasts, ingest observations, evaluate.

    ``as_of`` defaults to the first day from ``FIRST_CYCLE`` on that has a forecast
    record; a day without any is an error. Each step writes its dated outputs and
    then a marker of this attempt. With ``resume`` the last attempt goes on where it
    stopped; without it every output of the day is replaced. Returns the day's MAE
    snapshot.
    """
    root = _root(spark, "daily_cycle", root)
    t = q.Tables(spark, tables_dir)
    as_of = as_of or first_day_with_records(t.provider_payloads, t.provider_registry, FIRST_CYCLE, horizons)
    day = F.lit(as_of).cast("date")
    steps = Steps(spark, root, as_of, resume)

    rec_root = os.path.join(root, "forecast_records")
    if not steps.done("forecasts"):
        forecast_ingest_run(spark, t.provider_payloads, t.provider_registry, root, as_of, horizons)
        steps.mark("forecasts")

    act_root = os.path.join(root, "actuals_by_day")
    if not steps.done("observations"):
        io.write_snapshot(landing_rows(t.observation_feed, as_of), os.path.join(root, "actuals"), as_of)
        io.write_snapshot(hi.actuals_history(t.observation_feed.filter(F.col("landed_on") <= day)), act_root, as_of)
        steps.mark("observations")

    mae_root = os.path.join(root, "mae")
    if not steps.done("evaluation"):
        feed = t.forecast_feed.filter(utc_date("landed_at") <= day)
        feed_hist = hi.forecast_history(feed).select(*FORECAST_KEY, "tmax_c", "ingest_seq")
        records = spark.read.parquet(io.snapshot_folder(spark, rec_root, as_of))
        fh = hi.upsert_last_wins(feed_hist, records.select(*FORECAST_KEY, "tmax_c", "ingest_seq"), FORECAST_KEY)
        actuals = spark.read.parquet(io.snapshot_folder(spark, act_root, as_of))
        det = sc.abs_error(sc.match_actuals(fh, actuals))
        io.write_snapshot(sc.mae_snapshot(det, as_of), mae_root, as_of)
        snap = io.read_snapshot(spark, mae_root, as_of, MAE_SNAPSHOT).drop("snapshot_date")
        upsert_score_history(spark, os.path.join(root, "score_history"), snap)
        steps.mark("evaluation")

    schema = "provider string, evaluation_run_date date, mae_c double, observations_count int"
    return spark.read.schema(schema).parquet(io.snapshot_folder(spark, mae_root, as_of))


# Leaderboard history --------------------------------------------------------------


def _segments(rows: DataFrame, key, land: str, start, stop) -> DataFrame:
    """Validity intervals of the winning row of each key over evaluation days.

    At evaluation day E the winner of a key is the highest ingest_seq among
    rows landed on or before E. It can change only on a landing day of the
    key, so each landing day opens an interval that lasts until the key's
    next landing day. The windows are per key, a few rows each.
    """
    per_day = rows.groupBy(*key, land).agg(
        F.max("ingest_seq").alias("seq"), F.max_by("value", "ingest_seq").alias("value")
    )
    upto = Window.partitionBy(*key).orderBy(land).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = Window.partitionBy(*key).orderBy(land)
    seg = per_day.select(
        *key,
        F.max_by("value", "seq").over(upto).alias("value"),
        F.greatest(F.col(land), start).alias("valid_from"),
        F.coalesce(F.lead(land).over(nxt), F.date_add(stop, 1)).alias("valid_to"),
    )
    return seg.filter(F.col("valid_from") < F.least(F.col("valid_to"), F.date_add(stop, 1)))


def leaderboard_history_frame(
    forecast_feed: DataFrame, observation_feed: DataFrame, start: str, end: str
) -> DataFrame:
    """Each evaluation day's per-horizon leaderboard, for every day in [start, end].

    Instead of recomputing the histories once per day, every forecast and
    observation winner gets the interval of days in which it is current; a
    matched pair counts on the overlap of its two intervals. Pair intervals
    become +/- deltas at their ends, summed per day and accumulated per
    horizon and provider, so the work grows with the rows, not with rows
    times days. Error sums are exact decimals, so accumulation adds no
    rounding beyond a direct mean.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    f_rows = forecast_feed.select(
        *FORECAST_KEY, "ingest_seq", nan_to_null("tmax_c").alias("value"), utc_date("landed_at").alias("land")
    )
    f_seg = _segments(f_rows, FORECAST_KEY, "land", s, e)
    acc = hi.accepted_observations(observation_feed).select(
        "location_id", "date", "ingest_seq", F.col("tmax_c").alias("value"), F.col("landed_on").alias("land")
    )
    a_seg = _segments(acc, ("location_id", "date"), "land", s, e)
    f, a = f_seg.alias("f"), a_seg.alias("a")
    pairs = f.join(
        a, (F.col("f.location_id") == F.col("a.location_id")) & (F.col("f.target_date") == F.col("a.date"))
    ).select(
        F.col("f.horizon_days").alias("horizon_days"),
        F.col("f.provider").alias("provider"),
        (F.col("f.value") - F.col("a.value")).alias("diff"),
        F.greatest("f.valid_from", "a.valid_from").alias("lo"),
        F.least("f.valid_to", "a.valid_to").alias("hi"),
    ).filter(F.col("lo") < F.col("hi"))
    err = F.abs(F.col("diff")).cast("decimal(38,18)")
    nn = F.when(F.col("diff").isNotNull(), 1).otherwise(0)
    opens = pairs.select("horizon_days", "provider", F.col("lo").alias("day"), F.lit(1).alias("dn"),
                         nn.alias("dnn"), F.coalesce(err, F.lit(0).cast("decimal(38,18)")).alias("derr"))
    closes = pairs.filter(F.col("hi") <= e).select(
        "horizon_days", "provider", F.col("hi").alias("day"), F.lit(-1).alias("dn"), (-nn).alias("dnn"),
        (-F.coalesce(err, F.lit(0).cast("decimal(38,18)"))).alias("derr"),
    )
    deltas = opens.unionByName(closes).groupBy("horizon_days", "provider", "day").agg(
        F.sum("dn").alias("dn"), F.sum("dnn").alias("dnn"), F.sum("derr").alias("derr")
    )
    first_day = deltas.groupBy("horizon_days", "provider").agg(F.min("day").alias("from_day"))
    # One row per horizon, provider and evaluation day from its first delta on:
    # a grid of slices times days, independent of the row count.
    grid = first_day.select("horizon_days", "provider", F.explode(F.sequence("from_day", e)).alias("day"))
    w = Window.partitionBy("horizon_days", "provider").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    run = grid.join(deltas, ["horizon_days", "provider", "day"], "left").select(
        "horizon_days",
        "provider",
        F.col("day").alias("evaluation_date"),
        F.sum(F.coalesce("dn", F.lit(0))).over(w).alias("observations_count"),
        F.sum(F.coalesce("dnn", F.lit(0))).over(w).alias("nn"),
        F.sum(F.coalesce("derr", F.lit(0).cast("decimal(38,18)"))).over(w).alias("err"),
    ).filter(F.col("observations_count") > 0)
    mae = F.when(F.col("nn") > 0, F.col("err").cast("double") / F.col("nn"))
    stats = run.select(
        "evaluation_date", "horizon_days", "provider",
        F.col("observations_count").cast("bigint").alias("observations_count"), mae.alias("mae_c"),
    )
    ranked = sc.rank_providers(stats, ("evaluation_date", "horizon_days"))
    return ranked.select("evaluation_date", "horizon_days", "provider", "rank", "observations_count", "mae_c")


def leaderboard_history(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2028-01-01",
    end: str = "2029-12-31",
    root: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Every day's leaderboard, stored as one versioned partition per month.

    Each day's snapshot lives in its month's partition, so the store holds
    a few dozen folders rather than one per day. A rerun writes newer
    versions of the months it computes, which readers then take; with
    ``resume`` only the last stored month (which may be partial) and later
    months are computed.
    """
    root = _root(spark, "leaderboard_history", root)
    out_path = os.path.join(root, "leaderboards")
    first = start
    if resume:
        done = io.current_partitions(spark, out_path, "evaluation_month")
        if done:
            first = max(first, max(done))
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in (
            ("evaluation_date", "date"), ("horizon_days", "integer"), ("provider", "string"), ("rank", "integer"),
            ("observations_count", "long"), ("mae_c", "double"))]})
    t = q.Tables(spark, tables_dir)
    if first <= end:
        day, month = F.col("evaluation_date"), F.trunc("evaluation_date", "month")
        frame = leaderboard_history_frame(t.forecast_feed, t.observation_feed, first, end)
        if io.current_partitions(spark, out_path, "evaluation_month"):
            # A month is written whole: its stored days outside this run stay.
            stored = io.read_partitions(spark, out_path, schema, "evaluation_month", DateType())
            outside = stored.filter((day < F.lit(first).cast("date")) | (day > F.lit(end).cast("date"))).filter(
                month.between(F.trunc(F.lit(first).cast("date"), "month"), F.lit(end).cast("date"))
            )
            frame = frame.unionByName(outside.select(*frame.columns))
        io.write_partitions(frame.withColumn("evaluation_month", month), out_path, "evaluation_month")
    back = io.read_partitions(spark, out_path, schema, "evaluation_month", DateType())
    return back.select("evaluation_date", "horizon_days", "provider", "rank", "observations_count", "mae_c")


# Dashboard ----------------------------------------------------------------------------


def dashboard_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild every monitoring dataset and write each under the root.

    Returns one row per dataset with its row count, read from what was
    written.
    """
    root = _root(spark, "dashboard_refresh", root)
    t = q.Tables(spark, tables_dir)
    det = _materialize(spark, cl.clean_detailed(t.detailed_export), os.path.join(root, "clean_detailed"))
    universe = _materialize(
        spark, mo.provider_universe(t.forecast_feed, det, t.summary_export), os.path.join(root, "provider_universe")
    )
    ranking = _materialize(spark, mo.reconciled_ranking(t.summary_export, det), os.path.join(root, "reconciled_ranking"))
    fh = hi.forecast_history(t.forecast_feed)
    numeric = fh.filter(is_number("tmax_c"))
    acc = hi.accepted_observations(t.observation_feed)
    datasets = {
        "clean_detailed": det,
        "provider_universe": universe,
        "reconciled_ranking": ranking,
        "provider_coverage": mo.provider_coverage(universe, fh, det),
        "readiness": mo.readiness(numeric, acc, det, t.summary_export, universe, ranking),
        "error_trend": sc.error_trend(det, ("location_id",)),
        "daily_wins": sc.daily_wins(det, ("location_id",), 1e-9, ("location_id", "target_date")),
    }
    counts = []
    for name, df in datasets.items():
        if name not in ("clean_detailed", "provider_universe", "reconciled_ranking"):
            df = _materialize(spark, df, os.path.join(root, name))
        counts.append(df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
