"""Continuous ingestion and scoring with Structured Streaming.

Feeds are read as file streams. Each micro-batch runs in ``foreachBatch``
and writes its results into a folder named by its batch id, overwriting
it, so a batch replayed after a failure rewrites the same files and
changes nothing. Progress lives in the query's checkpoint folder, so a
restarted query resumes after the last committed batch.

Histories are views over the batch folders: the latest row per key over
everything written so far, which is why arrival order inside or across
batches never matters. Streaming deduplication and stream-stream joins are
not used because they keep the first row and cannot retract a score when a
revision arrives.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hindcast.functions.columns import nan_to_null
from hindcast.operators import history as hi
from hindcast.operators import payloads as pl
from hindcast.operators import scoring as sc
from hindcast.schemas import FORECAST_FEED, OBSERVATION_FEED, PROVIDER_PAYLOADS
from hindcast.sources import files as io


def _write_batch(df: DataFrame, root: str, part: str, batch_id: int, partition_by=()) -> str:
    """Write one batch's output as a new version of ``<part>/batch_id=<id>``.

    A replayed batch writes a newer version of the same id, which readers
    take; nothing is overwritten.
    """
    return io.write_partition(df, os.path.join(root, part), "batch_id", batch_id, partition_by)


def _batches(spark: SparkSession, root: str, part: str) -> dict[int, str]:
    """Batch id -> folder of its current output."""
    cur = io.current_partitions(spark, os.path.join(root, part), "batch_id")
    return {int(k): v for k, v in cur.items()}


def _batch_ids(spark: SparkSession, root: str, part: str) -> list[int]:
    return sorted(_batches(spark, root, part))


def _with_batch_columns(schema: str) -> str:
    return schema + ", batch_id bigint, v int"


def _read_batches(spark: SparkSession, root: str, part: str, schema: str, after: int | None = None,
                  keep_batch_id: bool = False) -> DataFrame:
    """Current outputs of the batches of one output (those after ``after``)."""
    paths = [p for i, p in sorted(_batches(spark, root, part).items()) if after is None or i > after]
    full = _with_batch_columns(schema)
    if not paths:
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).option("basePath", os.path.join(root, part)).parquet(*paths)
    return df.drop("v") if keep_batch_id else df.drop("batch_id", "v")


def _compacted(spark: SparkSession, root: str, part: str) -> tuple[str | None, int | None]:
    """The newest compaction of an output and the last batch it includes."""
    cur = io.current_partitions(spark, os.path.join(root, f"{part}_compacted"), "upto")
    if not cur:
        return None, None
    upto = max(int(k) for k in cur)
    return cur[str(upto)], upto


def _history_rows(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    """The newest compaction plus every batch written after it."""
    path, upto = _compacted(spark, root, part)
    later = _read_batches(spark, root, part, schema, after=upto)
    return later if path is None else spark.read.schema(schema).parquet(path).unionByName(later)


def compact(spark: SparkSession, root: str, part: str, schema: str, key, order: str = "ingest_seq") -> str | None:
    """Fold the batches of an output into one compacted table.

    Keeps the latest row per key over the previous compaction and the
    batches written since, as ``upto=<last batch>``; the history views then
    read it instead of the many small batch folders. Batch folders are left
    in place, so a compaction running beside the stream never removes what
    a reader might still list.
    """
    ids = _batch_ids(spark, root, part)
    if not ids:
        return None
    last = ids[-1]
    path, upto = _compacted(spark, root, part)
    if upto == last:
        return path
    base = _read_batches(spark, root, part, schema, after=upto)
    if path is not None:
        base = spark.read.schema(schema).parquet(path).unionByName(base)
    return io.write_partition(hi.latest_per_key(base, key, order), os.path.join(root, f"{part}_compacted"), "upto", last)


def _stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def _start(df: DataFrame, fn, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


# Forecast payloads ------------------------------------------------------------

FORECAST_RECORDS = (
    "location_id bigint, provider string, run_date date, target_date date, horizon_days int, "
    "tmax_c double, ingest_seq bigint"
)


def forecast_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    registry: DataFrame,
    out_root: str,
    checkpoint: str,
    horizons: Iterable[int] = (3,),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Fold landed payload files into the forecast history as they arrive.

    Each batch writes its records and its rejects (payload_id, horizon_days,
    reason) under its batch id. Runs until the files present are processed.
    """
    hs = tuple(horizons)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes = pl.horizon_outcomes(batch, registry, hs)
        done = batch.sparkSession.read.parquet(_write_batch(outcomes, out_root, "outcomes", batch_id))
        records = done.filter(F.col("reason").isNull()).select(*[c.split()[0] for c in FORECAST_RECORDS.split(", ")])
        _write_batch(records, out_root, "records", batch_id)
        rejects = done.filter(F.col("reason").isNotNull()).select("payload_id", "horizon_days", "reason")
        _write_batch(rejects, out_root, "rejects", batch_id)

    src = _stream(spark, source_dir, PROVIDER_PAYLOADS, max_files_per_trigger)
    return _start(src, per_batch, checkpoint, "forecast_ingest")


FORECAST_RECORD_KEY = ("location_id", "provider", "run_date", "horizon_days")


def forecast_stream_history(spark: SparkSession, out_root: str) -> DataFrame:
    """The forecast history as of the last committed batch."""
    return pl.ingest_records(_history_rows(spark, out_root, "records", FORECAST_RECORDS))


def compact_forecast_stream(spark: SparkSession, out_root: str) -> str | None:
    return compact(spark, out_root, "records", FORECAST_RECORDS, FORECAST_RECORD_KEY)


# Observations -----------------------------------------------------------------

ACTUAL_RECORDS = "location_id bigint, date date, tmax_c double, ingest_seq bigint"


def observation_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Absorb landed observation files into the actuals history."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        acc = hi.accepted_observations(batch).select("location_id", "date", "tmax_c", "ingest_seq")
        _write_batch(acc, out_root, "records", batch_id)

    src = _stream(spark, source_dir, OBSERVATION_FEED, max_files_per_trigger)
    return _start(src, per_batch, checkpoint, "observation_ingest")


def observation_stream_history(spark: SparkSession, out_root: str) -> DataFrame:
    """The actuals history as of the last committed batch."""
    recs = _history_rows(spark, out_root, "records", ACTUAL_RECORDS)
    return hi.latest_per_key(recs, ("location_id", "date"), "ingest_seq").select("location_id", "date", "tmax_c")


def compact_observation_stream(spark: SparkSession, out_root: str) -> str | None:
    return compact(spark, out_root, "records", ACTUAL_RECORDS, ("location_id", "date"))


# Scoring ----------------------------------------------------------------------

FORECAST_STORE = (
    "location_id bigint, provider string, run_date date, target_date date, horizon_days int, "
    "tmax_c double, ingest_seq bigint, day date, month date"
)
ACTUAL_STORE = "location_id bigint, tmax_c double, ingest_seq bigint, day date, month date"
DETAILED_STORE = (
    "location_id bigint, provider string, run_date date, target_date date, horizon_days int, "
    "forecast_tmax_c double, actual_tmax_c double, abs_error_c double"
)
TOUCHED = "location_id bigint, day date, month date"
# Running sums behind the leaderboard; decimals keep repeated additions and
# subtractions exact.
SUMS = "horizon_days int, provider string, n bigint, nn bigint, sum_abs decimal(38,18), sum_signed decimal(38,18)"
LEADERBOARD = "horizon_days int, rank int, provider string, observations_count bigint, mae_c double, bias_c double"


def _feed_union(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Both feeds as one stream of tagged rows, so one checkpoint orders them."""
    f = forecasts.select(
        F.lit("f").alias("kind"), "ingest_seq", "location_id", "provider", "run_date", "target_date",
        "horizon_days", nan_to_null("tmax_c").alias("value"),
        F.lit(None).cast("timestamp_ntz").alias("time"), F.lit(None).cast("date").alias("landed_on"),
    )
    o = observations.select(
        F.lit("o").alias("kind"), "ingest_seq", "location_id", F.lit(None).cast("string").alias("provider"),
        F.lit(None).cast("date").alias("run_date"), F.lit(None).cast("date").alias("target_date"),
        F.lit(None).cast("int").alias("horizon_days"), F.col("tmax").alias("value"), "time", "landed_on",
    )
    return f.unionByName(o)


def _month(day: str = "day"):
    return F.trunc(F.col(day), "month")


def _in_months(spark: SparkSession, root: str, part: str, schema: str, months: list) -> DataFrame:
    """Rows of a batch-partitioned output in the given months only.

    Outputs are partitioned by batch and month, and the month list is a
    literal, so partition pruning skips every other folder.
    """
    rows = _read_batches(spark, root, part, schema)
    return rows.filter(F.col("month").isin(*months)) if months else rows.limit(0)


def _sums(det: DataFrame, sign: int) -> DataFrame:
    diff = F.col("forecast_tmax_c") - F.col("actual_tmax_c")
    dec = "decimal(38,18)"
    return det.groupBy("horizon_days", "provider").agg(
        (F.count(F.lit(1)) * sign).alias("n"),
        (F.count(diff) * sign).alias("nn"),
        (F.coalesce(F.sum(F.abs(diff).cast(dec)), F.lit(0).cast(dec)) * sign).cast(dec).alias("sum_abs"),
        (F.coalesce(F.sum(diff.cast(dec)), F.lit(0).cast(dec)) * sign).cast(dec).alias("sum_signed"),
    )


def leaderboard_from_sums(sums: DataFrame) -> DataFrame:
    """Rank providers per horizon from their running sums."""
    live = sums.filter(F.col("n") > 0)
    mae = F.when(F.col("nn") > 0, F.col("sum_abs").cast("double") / F.col("nn"))
    bias = F.when(F.col("nn") > 0, F.col("sum_signed").cast("double") / F.col("nn"))
    stats = live.select(
        "horizon_days", "provider", F.col("n").alias("observations_count"), mae.alias("mae_c"), bias.alias("bias_c")
    )
    return sc.rank_providers(stats, ("horizon_days",)).select(*[c.split()[0] for c in LEADERBOARD.split(", ")])


def _latest_before(spark: SparkSession, root: str, part: str, batch_id: int) -> str | None:
    earlier = {i: p for i, p in _batches(spark, root, part).items() if i < batch_id}
    return earlier[max(earlier)] if earlier else None


def _rescored(spark: SparkSession, out_root: str, months: list, keys: DataFrame) -> DataFrame:
    """Detailed rows of the (location, day) pairs in ``keys``, from the stores of their months.

    Rows are picked, reduced to the latest and matched by location and day, so
    that large stores are moved once for all three steps.
    """
    fh = hi.latest_per_key(
        _in_months(spark, out_root, "forecast_store", FORECAST_STORE, months)
        .drop("day", "month")
        .join(keys.withColumnRenamed("day", "target_date"), ["location_id", "target_date"], "left_semi"),
        ("location_id", "provider", "run_date", "target_date", "horizon_days"),
        "ingest_seq",
    )
    ah = hi.latest_per_key(
        _in_months(spark, out_root, "actual_store", ACTUAL_STORE, months)
        .select("location_id", F.col("day").alias("date"), "tmax_c", "ingest_seq")
        .join(keys.withColumnRenamed("day", "date"), ["location_id", "date"], "left_semi"),
        ("location_id", "date"),
        "ingest_seq",
    )
    return sc.abs_error(sc.match_actuals(fh, ah))


def evaluation_stream(
    spark: SparkSession,
    forecast_dir: str,
    observation_dir: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score forecasts as observations arrive and rescore after revisions.

    A batch stores its forecast rows and accepted observation rows by month,
    then recomputes every (location, day) it touched from the stores of the
    months it touched and writes those groups' detailed rows under its
    batch id. The detailed history keeps, per group, the rows of the latest
    batch that touched it, so a revision never leaves a stale score.

    The leaderboard is maintained from running sums per horizon and
    provider: a batch adds the sums of its recomputed groups and subtracts
    the sums those groups had before, so a batch costs what it touched, not
    the whole history. Each state is written under its batch id from the
    previous state, so a replayed batch writes the same state again.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch.persist()
        try:
            f = batch.filter(F.col("kind") == "f").select(
                "location_id", "provider", "run_date", "target_date", "horizon_days",
                F.col("value").alias("tmax_c"), "ingest_seq", F.col("target_date").alias("day"),
                _month("target_date").alias("month"),
            )
            o = hi.accepted_observations(
                batch.filter(F.col("kind") == "o").select(
                    "ingest_seq", "location_id", "time", F.col("value").alias("tmax"), "landed_on"
                )
            ).select("location_id", "tmax_c", "ingest_seq", F.col("date").alias("day"), _month("date").alias("month"))
            for df, part in ((f, "forecast_store"), (o, "actual_store")):
                _write_batch(df.hint("rebalance", "month"), out_root, part, batch_id, ("month",))
            touched = f.select("location_id", "day", "month").union(o.select("location_id", "day", "month")).distinct()
            touched_path = _write_batch(touched, out_root, "touched", batch_id)
        finally:
            batch.unpersist()
        touched = s.read.parquet(touched_path)
        # The months of one batch: a handful of dates, bounded by the span it covers.
        months = [r.month for r in touched.select("month").distinct().collect()]
        keys = touched.select("location_id", "day")
        det = _rescored(s, out_root, months, keys).withColumn("month", _month("target_date"))
        # A batch without matches writes no files, so the schema is given.
        stored = _write_batch(det.hint("rebalance", "month"), out_root, "detailed", batch_id, ("month",))
        new = s.read.schema(DETAILED_STORE + ", month date").parquet(stored)
        prev = _current_detailed(s, out_root, months, before=batch_id, keys=keys)
        parts = [_sums(new, 1), _sums(prev, -1)]
        last_state = _latest_before(s, out_root, "sums", batch_id)
        if last_state:
            parts.append(s.read.schema(SUMS).parquet(last_state))
        state = parts[0]
        for p in parts[1:]:
            state = state.unionByName(p)
        state = state.groupBy("horizon_days", "provider").agg(
            F.sum("n").alias("n"), F.sum("nn").alias("nn"),
            F.sum("sum_abs").cast("decimal(38,18)").alias("sum_abs"),
            F.sum("sum_signed").cast("decimal(38,18)").alias("sum_signed"),
        )
        state_path = _write_batch(state.coalesce(1), out_root, "sums", batch_id)
        board = leaderboard_from_sums(s.read.schema(SUMS).parquet(state_path))
        _write_batch(board.coalesce(1), out_root, "leaderboard", batch_id)

    fs = _stream(spark, forecast_dir, FORECAST_FEED, max_files_per_trigger)
    obs = _stream(spark, observation_dir, OBSERVATION_FEED, max_files_per_trigger)
    return _start(_feed_union(fs, obs), per_batch, checkpoint, "evaluation")


def _current_detailed(spark: SparkSession, out_root: str, months: list | None = None, before: int | None = None,
                      keys: DataFrame | None = None) -> DataFrame:
    """Per (location, day), the rows of the latest batch that recomputed it.

    ``months`` restricts the read to those month partitions, ``before`` to
    batches before a given one and ``keys`` to its (location, day) pairs.
    """
    if not _batches(spark, out_root, "detailed"):
        return spark.createDataFrame([], DETAILED_STORE)
    det = _read_batches(spark, out_root, "detailed", DETAILED_STORE + ", month date", keep_batch_id=True)
    touched = _read_batches(spark, out_root, "touched", TOUCHED, keep_batch_id=True)
    if months is not None:
        if not months:
            return spark.createDataFrame([], DETAILED_STORE)
        det = det.filter(F.col("month").isin(*months))
        touched = touched.filter(F.col("month").isin(*months))
    if before is not None:
        det = det.filter(F.col("batch_id") < before)
        touched = touched.filter(F.col("batch_id") < before)
    if keys is not None:
        touched = touched.join(keys, ["location_id", "day"], "left_semi")
    last = touched.groupBy("location_id", "day").agg(F.max("batch_id").alias("batch_id"))
    cur = det.join(
        last.withColumnRenamed("day", "target_date"), ["location_id", "target_date", "batch_id"], "left_semi"
    )
    return cur.select(*[c.split()[0] for c in DETAILED_STORE.split(", ")])


def evaluation_stream_detailed(spark: SparkSession, out_root: str) -> DataFrame:
    """The detailed history as of the last committed batch."""
    return _current_detailed(spark, out_root)


def evaluation_stream_leaderboard(spark: SparkSession, out_root: str) -> DataFrame:
    """The leaderboard written by the last committed batch."""
    boards = _batches(spark, out_root, "leaderboard")
    if not boards:
        return spark.createDataFrame([], LEADERBOARD)
    return spark.read.schema(LEADERBOARD).parquet(boards[max(boards)])


__all__ = [
    "forecast_ingest_stream",
    "forecast_stream_history",
    "observation_ingest_stream",
    "observation_stream_history",
    "compact_forecast_stream",
    "compact_observation_stream",
    "evaluation_stream",
    "evaluation_stream_detailed",
    "evaluation_stream_leaderboard",
    "leaderboard_from_sums",
]
