"""Plan shape: pushed filters, pruned columns, no Python in the hot path,
and no extra shuffle between the histories and the match join."""

import re

from conftest import data_dir

from hindcast.plans import queries as q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_filters_and_prunes_columns(spark):
    df = q.provider_ranking(spark, data_dir("sf0.01"))
    p = plan(df)
    assert "EqualTo(horizon_days,3)" in p
    scans = re.findall(r"ReadSchema: struct<[^>]*>", df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    forecast_scan = [s for s in scans if "horizon_days" in s][0]
    assert "landed_at" not in forecast_scan
    assert "EvalPython" not in p


def test_histories_combine_before_the_join_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        phys = plan(q.match_actuals(spark, data_dir("sf0.01")))
        # Each history is combined map-side and shuffled on its key; the
        # forecast history then moves once more, on the join columns.
        assert "SortMergeJoin" in phys
        assert phys.count("Exchange hashpartitioning") == 3, phys
        assert "partial_max" in phys
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_contest_window_needs_no_shuffle_after_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(q.daily_wins(spark, data_dir("sf0.01")))
        # the histories and the join, then the per-provider aggregate: the
        # contest window runs on the join's partitioning
        assert p.count("Exchange hashpartitioning") == 4, p
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_monitoring_reads_the_forecast_feed_twice_at_most(spark):
    """Once for the history, once for the providers that were ever named."""
    for name in ("readiness", "summary_kpis"):
        p = getattr(q, name)(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan()
        reads = [leaf for leaf in p.collectLeaves().mkString("\n").split("\n") if "horizon_days" in leaf]
        assert len(reads) == 2, name
