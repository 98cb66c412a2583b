"""Stored products: further horizons and the blended forecast. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from hindcast.operators.history import actuals_history
from hindcast.plans import products
from hindcast.schemas import PROVIDER_PAYLOADS
from hindcast.sources.tables import Tables

DAY = dt.date(2029, 1, 1)
WHEN = dt.datetime(2029, 1, 1, 6)


def response(number: int, provider: str, temperatures: list, seq: int | None = None) -> tuple:
    days = [(DAY + dt.timedelta(days=i)).isoformat() for i in range(len(temperatures))]
    body = {
        "open-meteo": {"daily": {"time": days, "temperature_2m_max": temperatures}},
        "visualcrossing": {"days": [{"datetime": d, "tempmax": t} for d, t in zip(days, temperatures)]},
    }[provider]
    return number, 7, provider, DAY, WHEN, number if seq is None else seq, json.dumps(body)


@pytest.fixture()
def registry(spark):
    return spark.createDataFrame([("open-meteo", None), ("visualcrossing", True)], "provider string, enabled boolean")


def rows(df) -> list:
    return sorted((r["provider"], r["horizon_days"], r["tmax_c"]) for r in df.collect())


def test_a_later_run_adds_horizons_and_a_rerun_changes_nothing(spark, registry, tmp_path):
    landed = [response(1, "open-meteo", [1.0, 2.0, 3.0, 4.0]), response(2, "visualcrossing", [5.0, "warm"])]
    landed += [response(3, "open-meteo", [1.5, 2.5, 3.5], 9), response(4, "open-meteo", [1.6, 2.6, 3.6], 9)]
    payloads = spark.createDataFrame(landed, PROVIDER_PAYLOADS)
    run = lambda *horizons: rows(products.backfill_horizons(spark, payloads, registry, str(tmp_path), horizons))
    first = [("open-meteo", 0, 1.6), ("visualcrossing", 0, 5.0)]
    assert run(0) == first == run(0)
    both = [("open-meteo", 0, 1.6), ("open-meteo", 3, 4.0), ("visualcrossing", 0, 5.0)]
    assert run(3) == sorted(both)
    rejects = spark.read.parquet(str(tmp_path / "rejects")).select("payload_id", "horizon_days", "reason").distinct()
    assert {tuple(r) for r in rejects.collect()} == {(2, 3, "bad_value"), (3, 3, "no_target"), (4, 3, "no_target")}
    with pytest.raises(ValueError, match="no forecast record"):
        run(9)
    assert run(0) == sorted(both)


def test_a_run_date_of_the_blend_is_replaced_alone(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    root = str(tmp_path)
    before = {tuple(r) for r in products.publish_blend(spark, t.forecast_feed, t.observation_feed, root).collect()}
    day = sorted(r[-1] for r in before)[len(before) // 2]
    warmer = t.forecast_feed.withColumn("tmax_c", F.col("tmax_c") * 1.5)
    after = {tuple(r) for r in products.publish_blend(spark, warmer, t.observation_feed, root, [day]).collect()}
    assert {r for r in before if r[-1] != day} == {r for r in after if r[-1] != day}
    assert {r for r in before if r[-1] == day}.isdisjoint(after) and len(before) == len(after)


def test_the_blend_is_ranked_beside_the_providers(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    products.publish_blend(spark, t.forecast_feed, t.observation_feed, str(tmp_path))
    ranking = spark.read.parquet(str(tmp_path / "blend_ranking" / "v=0")).filter("horizon_days = 3").collect()
    assert sorted(r["rank"] for r in ranking) == list(range(1, len(ranking) + 1))
    assert [r["provider"] for r in ranking].count(products.BLEND) == 1
    assert actuals_history(t.observation_feed).count() > 0
