"""Streams equal batch after stops, restarts and replays."""

import os
import tempfile

from compare import assert_same_rows
from conftest import data_dir

from hindcast.operators import history as hi
from hindcast.operators import scoring as sc
from hindcast.sources.tables import Tables
from hindcast.streaming import ingest as st


def land(df, path, parts):
    df.repartition(parts).write.mode("append").parquet(path)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_observation_stream_equals_batch_after_restart_and_replay(spark):
    root = tempfile.mkdtemp(prefix="hindcast-stream-")
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))
    feed = Tables(spark, data_dir("sf0.001")).observation_feed
    late, early = feed.filter("landed_on >= '2029-01-01'"), feed.filter("landed_on < '2029-01-01'")
    land(late, src, 3)  # later landings first: arrival order must not matter
    run(st.observation_ingest_stream(spark, src, out, ckpt, max_files_per_trigger=1))
    between = st.observation_stream_history(spark, out).count()
    st.compact_observation_stream(spark, out)
    assert st.observation_stream_history(spark, out).count() == between
    land(early, src, 2)
    land(early.limit(50), src, 1)  # a re-delivered slice
    run(st.observation_ingest_stream(spark, src, out, ckpt, max_files_per_trigger=2))
    assert between > 0
    assert_same_rows(st.observation_stream_history(spark, out),
                     hi.actuals_history(feed).select("location_id", "date", "tmax_c").toPandas())


def test_evaluation_stream_rescoring_equals_recompute(spark):
    root = tempfile.mkdtemp(prefix="hindcast-stream-")
    fsrc, osrc, out, ckpt = (os.path.join(root, p) for p in ("f", "o", "out", "ckpt"))
    t = Tables(spark, data_dir("sf0.001"))
    ff, of = t.forecast_feed, t.observation_feed
    land(ff.filter("ingest_seq % 2 = 0"), fsrc, 2)
    land(of.filter("ingest_seq % 2 = 1"), osrc, 2)
    run(st.evaluation_stream(spark, fsrc, osrc, out, ckpt, max_files_per_trigger=1))
    land(ff.filter("ingest_seq % 2 = 1"), fsrc, 2)
    land(of.filter("ingest_seq % 2 = 0"), osrc, 2)
    run(st.evaluation_stream(spark, fsrc, osrc, out, ckpt, max_files_per_trigger=2))
    want = sc.detailed_rows(ff, of).select(*sc.DETAILED_COLUMNS).toPandas()
    assert_same_rows(st.evaluation_stream_detailed(spark, out), want)
    board = st.evaluation_stream_leaderboard(spark, out)
    assert_same_rows(board.drop("rank"), sc.provider_ranking(sc.detailed_rows(ff, of), ("horizon_days",)).drop("rank").toPandas())


def test_rescoring_moves_each_store_once(spark, capsys):
    root = tempfile.mkdtemp(prefix="hindcast-stream-")
    forecasts = spark.sql(
        "select 1L location_id, 'a' provider, date'2029-01-01' run_date, date'2029-01-02' target_date, 1 horizon_days, "
        "double(v) tmax_c, bigint(v) ingest_seq, date'2029-01-02' day, date'2029-01-01' month from values (3), (5) t(v)"
    )
    actuals = spark.sql("select 1L location_id, 4.5D tmax_c, 1L ingest_seq, date'2029-01-02' day, date'2029-01-01' month")
    for rows, part in ((forecasts, "forecast_store"), (actuals, "actual_store")):
        st._write_batch(rows, root, part, 0, ("month",))
    months = [r.month for r in actuals.select("month").collect()]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large stores
    try:
        touched = st._read_batches(spark, root, "actual_store", st.ACTUAL_STORE).select("location_id", "day")
        rescored = st._rescored(spark, root, months, touched)
        capsys.readouterr()
        rescored.explain()
        plan = capsys.readouterr().out
        assert [(r.forecast_tmax_c, r.abs_error_c) for r in rescored.collect()] == [(5.0, 0.5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Both stores and, for each of them, the touched days.
    assert plan.count("Exchange hashpartitioning") == 4
