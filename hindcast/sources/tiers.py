"""Choosing the storage tier the evaluation reads from.

Histories may live in CSV exports, a relational database or dated Parquet
snapshots. The evaluation takes both tables from the first tier in which
both are present and non-empty, and never mixes tiers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hindcast.operators.history import latest_per_key
from hindcast.schemas import ACTUALS_KEY, FORECAST_KEY

Loader = Callable[[], tuple[DataFrame | None, DataFrame | None]]


def _usable(df: DataFrame | None) -> bool:
    return df is not None and not df.isEmpty()


def resolve_inputs(tiers: Sequence[tuple[str, Loader]]) -> tuple[str, DataFrame | None, DataFrame | None]:
    """Return (tier name, forecasts, actuals) of the first usable tier.

    A tier is usable when both of its tables are present and hold rows
    (probed with a one-row read). When none is, the last tier is used as it
    is. Loaders run lazily, in order, so later tiers are not touched once
    one is chosen.
    """
    if not tiers:
        raise ValueError("no storage tier given")
    for name, load in tiers:
        forecasts, actuals = load()
        if _usable(forecasts) and _usable(actuals):
            return name, forecasts, actuals
    return name, forecasts, actuals


def reduce_snapshots(forecasts: DataFrame, actuals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Snapshots repeat rows across days; keep the latest arrival per key."""
    f = latest_per_key(forecasts.drop("snapshot_date"), FORECAST_KEY, "ingest_seq")
    a = latest_per_key(actuals.drop("snapshot_date"), ACTUALS_KEY, "ingest_seq")
    return f, a
