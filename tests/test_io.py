"""Sources and sinks: round trips, reruns and absent inputs."""

import datetime as dt
import os
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from hindcast.plans import jobs
from hindcast.schemas import DETAILED_EXPORT, FORECASTS
from hindcast.sources import database, files, tiers


def scratch():
    return tempfile.mkdtemp(prefix="hindcast-io-")


def test_snapshot_rerun_replaces_only_its_date(spark):
    root = os.path.join(scratch(), "actuals")
    a = spark.createDataFrame([(1, dt.date(2030, 1, 1), 1.0, 1)], "location_id bigint, date date, tmax_c double, ingest_seq bigint")
    files.write_snapshot(a, root, "2030-01-02")
    files.write_snapshot(a, root, "2030-01-03")
    files.write_snapshot(a.union(a), root, "2030-01-03")
    assert [n for n in files.list_dir(spark, root) if n.startswith("snapshot_date=")] == [
        "snapshot_date=2030-01-02", "snapshot_date=2030-01-03"]
    schema = a.schema
    assert files.scan_snapshots(spark, root, schema).count() == 3
    assert files.read_snapshot(spark, root, "2030-01-03", schema).count() == 2
    with pytest.raises(FileNotFoundError):
        files.scan_snapshots(spark, os.path.join(scratch(), "empty"), schema)


def test_write_snapshot_job_is_idempotent(spark):
    root = scratch()
    first = jobs.write_snapshot(spark, data_dir("sf0.01"), root=root).collect()
    second = jobs.write_snapshot(spark, data_dir("sf0.01"), root=root).collect()
    assert sorted(first) == sorted(second)


def test_export_sorted_csv_line_order(spark):
    out = jobs.export_sorted_csv(spark, data_dir("sf0.001"), root=scratch()).orderBy("line_no").collect()
    assert [r.line_no for r in out] == list(range(1, len(out) + 1))
    keys = [(r.run_date, r.target_date, r.provider) for r in out]
    assert keys == sorted(keys)


def test_export_parts_concatenate_to_one_csv(spark):
    import csv
    import glob

    from hindcast.operators import history as hi
    from hindcast.sources.tables import Tables

    fh = hi.forecast_history(Tables(spark, data_dir("sf0.001")).forecast_feed).select(*FORECASTS.fieldNames())
    folder = files.export_sorted_csv(fh.repartition(5), os.path.join(scratch(), "csv"), ("run_date", "target_date", "provider"))
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))
    rows = list(csv.reader(text.splitlines()))
    assert rows[0] == FORECASTS.fieldNames() and len(rows) - 1 == fh.count()
    assert all(r != rows[0] for r in rows[1:])
    keys = [(r[2], r[3], r[1]) for r in rows[1:]]
    assert keys == sorted(keys, key=lambda k: tuple((v == "", v) for v in k))
    want = sorted(
        tuple("" if v is None else (v.isoformat() if hasattr(v, "isoformat") else str(v)) for v in r)
        for r in fh.collect()
    )
    got = sorted(tuple(r) for r in rows[1:])
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert all((a == "" and b == "") or float(a) == float(b) for (a, b) in ((g[5], w[5]) for g, w in zip(got, want)))


def test_history_csv_binds_by_name_and_absent_is_none(spark):
    path = os.path.join(scratch(), "f.csv")
    with open(path, "w") as fh:
        fh.write("tmax_c,target_date,provider,horizon_days,run_date,location_id\n")
        fh.write("12.5,2030-03-04,p,3,2030-03-01,7\n,2030-03-05,q,3,2030-03-02,7\n")
    rows = files.scan_history_csv(spark, path, FORECASTS).collect()
    assert rows[0].tmax_c == 12.5 and rows[0].target_date == dt.date(2030, 3, 4) and rows[0].location_id == 7
    assert rows[1].tmax_c is None
    assert files.scan_history_csv(spark, path + ".missing", FORECASTS) is None


def test_lenient_csv_reads_untidy_text(spark):
    path = os.path.join(scratch(), "x.csv")
    # Invented export text with a byte-order mark, CRLF, quoting and ragged rows.
    text = (
        "﻿line_no,location_id,provider,run_date,target_date,forecast_tmax_c,actual_tmax_c,abs_error_c\r\n"
        '1,7," Open-Meteo ","2030-03-01",2030-03-04,"1,5","he said ""hot""",2\r\n'
        "\r\n"
        ",,,,,,,\r\n"
        '2,7,"multi\r\nline",,2030-03-04,1\r\n'
        "3,7,p,,2030-03-04,1,2,3,extra,cells\r\n"
    )
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = files.scan_lenient_csv(spark, path, DETAILED_EXPORT.fieldNames()).collect()
    assert [r.line_no for r in rows] == ["1", "2", "3"]
    assert rows[0].provider == "Open-Meteo" and rows[0].forecast_tmax_c == "1,5"
    assert rows[0].actual_tmax_c == 'he said "hot"'
    assert rows[1].provider == "multi\r\nline" and rows[1].actual_tmax_c == ""
    assert rows[2].abs_error_c == "3"


def test_tiers_never_mix(spark):
    full = spark.createDataFrame([(1,)], "x int")
    empty = spark.createDataFrame([], "x int")
    calls = []

    def tier(name, f, a):
        def load():
            calls.append(name)
            return f, a
        return name, load

    name, f, a = tiers.resolve_inputs([tier("csv", full, empty), tier("database", None, None), tier("parquet", full, full)])
    assert name == "parquet" and calls == ["csv", "database", "parquet"]
    name, _, _ = tiers.resolve_inputs([tier("csv", empty, empty), tier("parquet", empty, full)])
    assert name == "parquet"


def test_database_unavailable_is_absent_or_reported(spark):
    assert database.scan_database(spark, None, "t", ["a"]) is None
    assert database.scan_database(spark, "jdbc:nosuchdriver://nowhere", "t", ["a"]) is None
    batch = spark.createDataFrame([(1, "p", 2.0, 1)], "location_id bigint, provider string, tmax_c double, ingest_seq bigint")
    out = database.upsert_database(spark, [(batch, "forecasts", ["location_id", "provider"])], "jdbc:nosuchdriver://nowhere")
    assert out[0].ok is False and out[0].error
    with pytest.raises(Exception):
        database.upsert_database(spark, [(batch, "forecasts", ["location_id", "provider"])],
                                 "jdbc:nosuchdriver://nowhere", best_effort=False)
    stmt = database.merge_statement("forecasts", "forecasts_staging", ["location_id"], ["location_id", "tmax_c"])
    assert "WHEN MATCHED THEN UPDATE SET tmax_c = s.tmax_c" in stmt and "created_at" in stmt


def test_daily_cycle_resumes_and_reruns(spark):
    root = scratch()
    d = data_dir("sf0.01")
    first = sorted(jobs.daily_cycle(spark, d, root=root).collect())
    again = sorted(jobs.daily_cycle(spark, d, root=root, resume=True).collect())
    rerun = sorted(jobs.daily_cycle(spark, d, root=root).collect())
    assert first == again == rerun and len(first) > 0


def test_ingest_runs_fold_days_and_keep_first_insert_time(spark):
    from hindcast.sources.tables import Tables

    root = scratch()
    t = Tables(spark, data_dir("sf0.01"))
    h1 = jobs.forecast_ingest_run(spark, t.provider_payloads, t.provider_registry, root, "2029-06-30", (3,))
    assert h1.count() >= 1
    obs = jobs.observation_ingest_run(spark, t.observation_feed, root, "2029-06-30")
    again = jobs.observation_ingest_run(spark, t.observation_feed, root, "2029-06-30")
    assert sorted(obs.collect()) == sorted(again.collect())
    with pytest.raises(ValueError):
        jobs.forecast_ingest_run(spark, t.provider_payloads, t.provider_registry, root, "1999-01-01", (3,))
    snap = spark.createDataFrame([("p", dt.date(2030, 1, 1), 1.0, 3)],
                                 "provider string, evaluation_run_date date, mae_c double, observations_count int")
    first = jobs.upsert_score_history(spark, os.path.join(root, "scores"), snap).collect()[0]
    second = jobs.upsert_score_history(spark, os.path.join(root, "scores"), snap.withColumn("mae_c", snap.mae_c + 1)).collect()
    assert len(second) == 1 and second[0].mae_c == 2.0 and second[0].created_at == first.created_at


def test_report_text_and_empty_state(spark):
    text = jobs.render_report([], [])
    assert "No forecast" in text
    rows = [{"horizon_days": 3, "rank": 1, "provider": "p", "observations_count": 2, "mae_c": 1.234, "bias_c": None}]
    assert "| 1 | p | 2 | 1.23 |" in jobs.render_report(rows, [{"horizon_days": 3, "provider": "p", "daily_wins": 2}])


def test_leaderboard_history_resume(spark):
    root = scratch()
    d = data_dir("sf0.001")
    full = jobs.leaderboard_history(spark, d, "2028-01-01", "2028-03-31", root=root).count()
    again = jobs.leaderboard_history(spark, d, "2028-01-01", "2028-03-31", root=root, resume=True).count()
    assert full == again and full > 0


def test_month_tables_rewrite_only_touched_months(spark):
    from pyspark.sql import functions as F

    root = os.path.join(scratch(), "hist")
    schema = "location_id bigint, date date, tmax_c double, ingest_seq bigint"
    first = spark.createDataFrame([(1, dt.date(2030, 1, 5), 1.0, 1), (1, dt.date(2030, 2, 5), 2.0, 2)], schema)
    files.upsert_months(spark, root, first, ("location_id", "date"), F.trunc("date", "month"))
    late = spark.createDataFrame([(1, dt.date(2030, 2, 5), 3.0, 3), (1, dt.date(2030, 2, 5), 9.0, 0)], schema)
    assert files.upsert_months(spark, root, late, ("location_id", "date"), F.trunc("date", "month")) == ["2030-02-01"]
    assert set(files.current_partitions(spark, root, "month")) == {"2030-01-01", "2030-02-01"}
    assert files.current_partitions(spark, root, "month")["2030-01-01"].endswith("v=0")
    assert files.current_partitions(spark, root, "month")["2030-02-01"].endswith("v=1")
    rows = {(r.date, r.tmax_c) for r in files.read_months(spark, root, first.schema).collect()}
    assert rows == {(dt.date(2030, 1, 5), 1.0), (dt.date(2030, 2, 5), 3.0)}


def test_evaluation_report_writes_text(spark):
    root = scratch()
    figures = jobs.evaluation_report(spark, data_dir("sf0.001"), root=root).collect()
    text = "\n".join(r[0] for r in spark.read.text(os.path.join(root, "report", "v=0")).collect())
    assert figures and all(f"## Horizon {r['horizon_days']} days" in text for r in figures)


def test_a_failed_rerun_resumes_to_the_result_of_a_full_one(spark, monkeypatch):
    """The feeds change between the first run and the rerun; nothing of the first run may be left."""
    given, changed, root = data_dir("sf0.001"), scratch(), scratch()
    for name in os.listdir(given):
        if name != "forecast_feed.parquet":
            os.symlink(os.path.join(given, name), os.path.join(changed, name))
    feed = spark.read.parquet(os.path.join(given, "forecast_feed.parquet"))
    feed.withColumn("tmax_c", F.col("tmax_c") + 5).write.parquet(os.path.join(changed, "forecast_feed.parquet"))
    first = sorted(jobs.daily_cycle(spark, given, root=root).collect())

    def fail(*_):
        raise RuntimeError("the landing is not readable")

    with monkeypatch.context() as m:
        m.setattr(jobs, "landing_rows", fail)
        with pytest.raises(RuntimeError, match="not readable"):
            jobs.daily_cycle(spark, changed, root=root)
    resumed = sorted(jobs.daily_cycle(spark, changed, root=root, resume=True).collect())
    assert resumed == sorted(jobs.daily_cycle(spark, changed).collect()) != first


def test_a_day_without_records_is_an_error(spark):
    with pytest.raises(ValueError, match="no forecast record"):
        jobs.daily_cycle(spark, data_dir("sf0.001"), as_of="2031-01-01")


def test_ingestion_stores_snapshots_and_rejects(spark):
    d, root = data_dir("sf0.001"), scratch()
    history = jobs.forecast_ingest(spark, d, root=root)
    stored = spark.read.parquet(os.path.join(root, "forecast_records"))
    assert stored.count() == history.count() and stored.filter("snapshot_date != run_date").isEmpty()
    assert not spark.read.parquet(os.path.join(root, "rejects")).isEmpty()
    actuals = jobs.observation_ingest(spark, d, root=root)
    landed = spark.read.parquet(os.path.join(root, "actuals"))
    assert landed.filter("date >= snapshot_date").isEmpty() and landed.select("location_id", "date").distinct().count() == actuals.count()
