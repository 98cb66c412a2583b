"""Laws that tie the queries together, checked on the sf0.01 tables."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from hindcast.operators import analytics as an
from hindcast.operators import cleaning as cl
from hindcast.operators import history as hi
from hindcast.operators import scoring as sc
from hindcast.plans import queries as q
from hindcast.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def counts_by_location(df):
    return {r.location_id: r["count"] for r in df.groupBy("location_id").count().collect()}


def test_matched_plus_pending_is_the_history(spark, tables):
    d = data_dir("sf0.01")
    history = counts_by_location(hi.forecast_history(tables.forecast_feed))
    matched = counts_by_location(q.match_actuals(spark, d))
    pending = counts_by_location(q.pending_forecasts(spark, d))
    for loc, n in history.items():
        assert matched.get(loc, 0) + pending.get(loc, 0) == n


def test_observation_rejects_and_accepted_cover_the_feed(tables):
    feed = tables.observation_feed
    rejects = an.observation_rejects(feed)
    accepted = hi.accepted_observations(feed)
    assert rejects.count() + accepted.count() == feed.count()
    assert rejects.join(accepted, "ingest_seq", "inner").count() == 0


def test_detailed_rejects_and_kept_lines_cover_the_export(tables):
    export = tables.detailed_export
    kept = cl.clean_detailed(export).select("line_no")
    dropped = cl.detailed_rejects(export).select("line_no")
    assert kept.count() + dropped.count() == export.count()
    assert kept.union(dropped).distinct().count() == export.count()


def test_repartitioning_changes_nothing(spark, tables):
    det = sc.detailed_rows(tables.forecast_feed, tables.observation_feed)
    a = sorted(sc.provider_stats(det, ("horizon_days",)).collect())
    b = sorted(sc.provider_stats(det.repartition(7, "provider"), ("horizon_days",)).collect())
    assert [(x.horizon_days, x.provider, x.observations_count) for x in a] == [
        (x.horizon_days, x.provider, x.observations_count) for x in b
    ]
    for x, y in zip(a, b):
        assert abs(x.mae_c - y.mae_c) < 1e-9 and abs(x.bias_c - y.bias_c) < 1e-9
        assert x.mae_c >= abs(x.bias_c) - 1e-12


def test_replaying_a_batch_changes_nothing(spark, tables):
    feed = tables.forecast_feed.withColumn("tmax_c", F.nanvl("tmax_c", F.lit(None).cast("double")))
    once = hi.upsert_last_wins(None, feed, ("location_id", "provider", "run_date", "target_date", "horizon_days"),
                               batch_first=False)
    twice = hi.upsert_last_wins(once, feed, ("location_id", "provider", "run_date", "target_date", "horizon_days"),
                                batch_first=False)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
