"""Lenient cleaning of exported text tables, and table-constraint checks.

Exports from older stores hold every value as text. The cleaning rules
read them the way the dashboard does: providers trimmed and lower-cased,
dates only in exact ISO form, numbers as the leading decimal number of the
text. Each rule is one Column expression, so cleaning is a single
projection and filter with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindcast.functions.columns import (
    clean_provider,
    iso_date,
    lenient_number,
    ntz_date,
)
from hindcast.schemas import FORECAST_KEY


def _passthrough(df: DataFrame, cleaned: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in cleaned]


def clean_forecasts(strings: DataFrame) -> DataFrame:
    """Forecast text rows read leniently.

    Requires a provider, a target date and a temperature; run date and
    horizon may be missing. Columns other than the five forecast columns
    pass through unchanged.
    """
    cleaned = ("provider", "run_date", "target_date", "horizon_days", "tmax_c")
    out = strings.select(
        *_passthrough(strings, cleaned),
        clean_provider("provider").alias("provider"),
        iso_date("run_date").alias("run_date"),
        iso_date("target_date").alias("target_date"),
        lenient_number("horizon_days").alias("horizon_days"),
        lenient_number("tmax_c").alias("tmax_c"),
    )
    return out.filter((F.col("provider") != "") & F.col("target_date").isNotNull() & F.col("tmax_c").isNotNull())


def clean_actuals(strings: DataFrame) -> DataFrame:
    """Observation text rows read leniently; duplicates and zeros are kept."""
    cleaned = ("date", "tmax_c")
    out = strings.select(
        *_passthrough(strings, cleaned),
        iso_date("date").alias("date"),
        lenient_number("tmax_c").alias("tmax_c"),
    )
    return out.filter(F.col("date").isNotNull() & F.col("tmax_c").isNotNull())


def read_detailed(strings: DataFrame) -> DataFrame:
    """Apply the detailed-row rules without dropping anything.

    Adds ``stored_error_c``, the readable stored error, and ``reason``, the
    first field that fails (NULL when the line is kept). A readable stored
    error is trusted even when it disagrees with the temperatures.
    """
    f = lenient_number("forecast_tmax_c")
    a = lenient_number("actual_tmax_c")
    out = strings.select(
        *_passthrough(strings, ("provider", "run_date", "target_date", "forecast_tmax_c", "actual_tmax_c", "abs_error_c")),
        clean_provider("provider").alias("provider"),
        iso_date("run_date").alias("run_date"),
        iso_date("target_date").alias("target_date"),
        f.alias("forecast_tmax_c"),
        a.alias("actual_tmax_c"),
        lenient_number("abs_error_c").alias("stored_error_c"),
    )
    err = F.coalesce(F.col("stored_error_c"), F.abs(F.col("forecast_tmax_c") - F.col("actual_tmax_c")))
    reason = (
        F.when(F.col("provider") == "", "provider")
        .when(F.col("target_date").isNull(), "target_date")
        .when(F.col("forecast_tmax_c").isNull(), "forecast")
        .when(F.col("actual_tmax_c").isNull(), "actual")
        .when(err.isNull(), "error")
    )
    return out.withColumn("abs_error_c", err).withColumn("reason", reason)


DETAILED_EXPORT_COLUMNS = (
    "line_no",
    "location_id",
    "provider",
    "run_date",
    "target_date",
    "forecast_tmax_c",
    "actual_tmax_c",
    "abs_error_c",
)


def clean_detailed(strings: DataFrame) -> DataFrame:
    """Detailed score lines kept by lenient cleaning."""
    read = read_detailed(strings)
    cols = [c for c in DETAILED_EXPORT_COLUMNS if c in read.columns]
    return read.filter(F.col("reason").isNull()).select(*cols)


def detailed_rejects(strings: DataFrame) -> DataFrame:
    """Lines that lenient cleaning drops, with the first failing field."""
    read = read_detailed(strings)
    return read.filter(F.col("reason").isNotNull()).select("line_no", "location_id", "reason")


def stored_error_audit(strings: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Lines whose readable stored error disagrees with their own temperatures."""
    read = read_detailed(strings)
    computed = F.abs(F.col("forecast_tmax_c") - F.col("actual_tmax_c"))
    out = read.select(
        "line_no",
        "location_id",
        "provider",
        "stored_error_c",
        computed.alias("computed_error_c"),
        (F.col("stored_error_c") - computed).alias("difference_c"),
    )
    return out.filter(
        F.col("stored_error_c").isNotNull()
        & F.col("computed_error_c").isNotNull()
        & (F.abs(F.col("difference_c")) > F.lit(tolerance))
    )


def contract_violations(df: DataFrame, table_name: str, not_null: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Null counts of the NOT NULL columns and the rows behind duplicate keys.

    Double columns count NaN as null. The key check is one grouped count,
    combined on the map side, so only one row per distinct key moves.
    """
    types = dict(df.dtypes)

    def missing(c):
        return F.col(c).isNull() | F.isnan(c) if types[c] in ("double", "float") else F.col(c).isNull()

    nulls = df.agg(*[F.count_if(missing(c)).alias(c) for c in not_null])
    stack = ", ".join(f"'{c}', `{c}`" for c in not_null)
    null_rows = nulls.selectExpr(f"stack({len(not_null)}, {stack}) as (column_name, rows)").select(
        F.lit(table_name).alias("table_name"), F.lit("not_null").alias("rule"), "column_name", "rows"
    )
    dup = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows"))
    )
    key_rows = dup.select(
        F.lit(table_name).alias("table_name"),
        F.lit("primary_key").alias("rule"),
        F.lit(",".join(key)).alias("column_name"),
        "rows",
    )
    return null_rows.unionByName(key_rows)


def feed_contract_violations(forecast_feed: DataFrame, observation_feed: DataFrame) -> DataFrame:
    """The stored-table constraints checked over both feeds."""
    fc = contract_violations(
        forecast_feed.select(*FORECAST_KEY, "tmax_c"),
        "forecasts",
        ("location_id", "provider", "run_date", "target_date", "horizon_days", "tmax_c"),
        FORECAST_KEY,
    )
    obs = observation_feed.select("location_id", ntz_date("time").alias("date"), "tmax")
    ac = contract_violations(obs, "actuals", ("location_id", "date", "tmax"), ("location_id", "date"))
    return fc.unionByName(ac)
