"""Keyed histories: the last arrival per key wins, whole rows, nulls included.

A history is never rewritten in place. It is the latest row per key over
everything that has landed, computed as one grouped aggregate so that a
key's rows meet in one task no matter how many batches brought them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindcast.functions.columns import is_number, nan_to_null, ntz_date
from hindcast.schemas import ACTUALS_KEY, FORECAST_KEY


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Column | str = "ingest_seq",
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, for every key, the whole row that is greatest in ``order``.

    Null keys form one group, as in the stored histories. Rows are combined
    map-side before they move, so re-sent copies of one key (however many)
    reach its reducer at most once per input task. ``partition_by`` (a
    subset of ``key``) instead hash-partitions the raw rows first, which
    saves a later shuffle on those columns but gives up that combining; use
    it only for inputs without hot keys.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    rest = [c for c in df.columns if c not in key]
    if partition_by:
        df = df.repartition(*partition_by)
    if isinstance(order, str):
        # One max_by per column keeps fixed-width buffers, so Spark can use a
        # hash aggregate with map-side combining instead of sorting. The order
        # column is unique per key (or rows tying on it are copies), so every
        # column comes from the same row.
        aggs = [(F.max(order_col) if c == order else F.max_by(c, order_col)).alias(c) for c in rest]
        return df.groupBy(*key).agg(*aggs).select(*key, *rest)
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*rest), order_col).alias("_latest"))
    return latest.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in rest])


def upsert_last_wins(
    history: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    order: str | None = "ingest_seq",
    batch_first: bool = True,
) -> DataFrame:
    """Append ``batch`` to ``history`` and keep the last row per key.

    With ``batch_first`` a batch row always replaces a history row of the
    same key and the highest ``order`` wins within one side; without it the
    highest ``order`` wins across both, so replaying an older batch never
    undoes a later arrival. Rows are replaced whole and never deleted, and
    replaying the same batch gives the same history.
    """
    missing = [k for k in key if k not in batch.columns]
    if missing:
        raise ValueError(f"key columns missing from batch: {missing}")
    parts = [batch.withColumn("_side", F.lit(1))]
    if history is not None:
        missing = [k for k in key if k not in history.columns]
        if missing:
            raise ValueError(f"key columns missing from history: {missing}")
        parts.append(history.withColumn("_side", F.lit(0)))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    if order is not None and order in combined.columns:
        if not batch_first:
            return latest_per_key(combined.drop("_side"), key, order)
        rank = F.struct(F.col("_side"), F.col(order))
    else:
        rank = F.col("_side")
    out = latest_per_key(combined.withColumn("_rank", rank), key, "_rank")
    return out.drop("_side", "_rank")


def forecast_history(feed: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
    """The forecast history: the highest ingest_seq per forecast key, NaN as NULL.

    Pre-partitioning the raw feed on the match columns would save one
    shuffle, but it would skip the map-side combine of re-sent rows and send
    every copy of a hot key to one task; by default the history is reduced
    first and shuffled for the match join afterwards.
    """
    return latest_per_key(
        feed.withColumn("tmax_c", nan_to_null("tmax_c")),
        FORECAST_KEY,
        "ingest_seq",
        partition_by,
    )


def trailing_window(raw: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Observation rows whose day lies in as_of - days .. as_of - 1."""
    d = ntz_date("time")
    as_of = F.lit(as_of).cast("date")
    return raw.filter(d.between(F.date_sub(as_of, days), F.date_sub(as_of, 1)))


def landing_window(day: Column, landed_on: Column, days: int = 30) -> Column:
    """A day is due in a landing when it lies in landed_on - days .. landed_on - 1."""
    return day.between(F.date_sub(landed_on, days), F.date_sub(landed_on, 1))


def accepted_observations(feed: DataFrame, days: int = 30) -> DataFrame:
    """Observation rows the daily ingestion accepts, typed as actuals.

    Each landing requests the trailing window before its own date, so a row
    counts only when its day is due in that landing and its temperature is a
    number. Returns ingest_seq, location_id, date, tmax_c, landed_on.
    """
    day = ntz_date("time")
    return feed.filter(landing_window(day, F.col("landed_on"), days) & is_number("tmax")).select(
        "ingest_seq",
        "location_id",
        day.alias("date"),
        F.col("tmax").alias("tmax_c"),
        "landed_on",
    )


def actuals_history(feed: DataFrame, days: int = 30) -> DataFrame:
    """The actuals history: the latest accepted observation per location and day."""
    acc = accepted_observations(feed, days).drop("landed_on")
    hist = latest_per_key(acc, ACTUALS_KEY, "ingest_seq")
    return hist.select("location_id", "date", "tmax_c", "ingest_seq")


def normalize_observations(raw: DataFrame) -> DataFrame:
    """Rename and type raw observations; drop missing temperatures; no dedup.

    Ordered by date, location and arrival. The caller's action raises on an
    empty result (see ``require_rows``).
    """
    if "tmax" not in raw.columns:
        raise ValueError("observations have no tmax column")
    return (
        raw.filter(is_number("tmax"))
        .select("ingest_seq", "location_id", ntz_date("time").alias("date"), F.col("tmax").alias("tmax_c"))
        .orderBy("date", "location_id", "ingest_seq")
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise when ``df`` is empty; a job calls this before writing."""
    if df.isEmpty():
        raise ValueError(f"no {what}")
    return df
