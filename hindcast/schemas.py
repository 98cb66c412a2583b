"""Declared schemas of the landed feeds and of the tables the engine writes.

Schemas are declared, never inferred: a reader binds columns by name and
types them from here.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


PROVIDER_REGISTRY = _schema(
    ("provider", StringType()),
    ("enabled", BooleanType()),
    ("api_key_env", StringType()),
    ("max_days", IntegerType()),
)

LOCATIONS = _schema(
    ("location_id", LongType()),
    ("site_code", StringType()),
    ("name", StringType()),
    ("country", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("utc_offset_min", IntegerType()),
    ("elevation_m", DoubleType()),
    ("added_on", DateType()),
)

PROVIDER_PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("location_id", LongType()),
    ("provider", StringType()),
    ("run_date", DateType()),
    ("fetched_at", TimestampType()),
    ("ingest_seq", LongType()),
    ("body", StringType()),
)

FORECAST_FEED = _schema(
    ("ingest_seq", LongType()),
    ("location_id", LongType()),
    ("provider", StringType()),
    ("run_date", DateType()),
    ("target_date", DateType()),
    ("horizon_days", IntegerType()),
    ("tmax_c", DoubleType()),
    ("landed_at", TimestampType()),
)

OBSERVATION_FEED = _schema(
    ("ingest_seq", LongType()),
    ("location_id", LongType()),
    ("time", TimestampNTZType()),
    ("tmax", DoubleType()),
    ("landed_on", DateType()),
)

SUMMARY_EXPORT = _schema(
    ("line_no", LongType()),
    ("location_id", LongType()),
    ("rank", StringType()),
    ("provider", StringType()),
    ("observations_count", StringType()),
    ("mae_c", StringType()),
)

DETAILED_EXPORT = _schema(
    ("line_no", LongType()),
    ("location_id", LongType()),
    ("provider", StringType()),
    ("run_date", StringType()),
    ("target_date", StringType()),
    ("forecast_tmax_c", StringType()),
    ("actual_tmax_c", StringType()),
    ("abs_error_c", StringType()),
)

CLIMATE_NORMALS = _schema(
    ("normal_id", LongType()),
    ("location_id", LongType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("tmax_normal_c", DoubleType()),
    ("tmax_p10_c", DoubleType()),
    ("tmax_p90_c", DoubleType()),
)

FEEDS = {
    "provider_registry": PROVIDER_REGISTRY,
    "locations": LOCATIONS,
    "provider_payloads": PROVIDER_PAYLOADS,
    "forecast_feed": FORECAST_FEED,
    "observation_feed": OBSERVATION_FEED,
    "summary_export": SUMMARY_EXPORT,
    "detailed_export": DETAILED_EXPORT,
    "climate_normals": CLIMATE_NORMALS,
}

# Tables the engine produces.
FORECASTS = _schema(
    ("location_id", LongType()),
    ("provider", StringType()),
    ("run_date", DateType()),
    ("target_date", DateType()),
    ("horizon_days", IntegerType()),
    ("tmax_c", DoubleType()),
)

ACTUALS = _schema(
    ("location_id", LongType()),
    ("date", DateType()),
    ("tmax_c", DoubleType()),
)

DETAILED = _schema(
    ("location_id", LongType()),
    ("provider", StringType()),
    ("run_date", DateType()),
    ("target_date", DateType()),
    ("horizon_days", IntegerType()),
    ("forecast_tmax_c", DoubleType()),
    ("actual_tmax_c", DoubleType()),
    ("abs_error_c", DoubleType()),
)

FORECAST_KEY = ("location_id", "provider", "run_date", "target_date", "horizon_days")
ACTUALS_KEY = ("location_id", "date")
DETAILED_KEY = ("location_id", "provider", "run_date", "target_date")
