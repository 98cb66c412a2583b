"""Edge cases of the scoring, history and cleaning rules on small invented rows."""

import datetime as dt
import math

import pytest

from hindcast.operators import cleaning as cl
from hindcast.operators import history as hi
from hindcast.operators import monitoring as mo
from hindcast.operators import scoring as sc

D = dt.date(2030, 3, 1)
DETAILED = (
    "location_id bigint, provider string, run_date date, target_date date, horizon_days int, "
    "forecast_tmax_c double, actual_tmax_c double"
)


def detailed(spark, rows):
    return sc.abs_error(spark.createDataFrame(rows, DETAILED))


def test_upsert_last_wins_replaces_whole_rows(spark):
    hist = spark.createDataFrame([("a", 1, 1), ("b", 2, 2), ("c", 3, 3)], "k string, v int, ingest_seq int")
    batch = spark.createDataFrame([("a", 4, 10), ("a", 5, 11), ("b", None, 12)], "k string, v int, ingest_seq int")
    out = {r.k: r.v for r in hi.upsert_last_wins(hist, batch, ["k"]).collect()}
    assert out == {"a": 5, "b": None, "c": 3}
    again = hi.upsert_last_wins(hi.upsert_last_wins(hist, batch, ["k"]), batch, ["k"])
    assert {r.k: r.v for r in again.collect()} == out


def test_upsert_null_keys_compare_equal(spark):
    hist = spark.createDataFrame([(None, 1, 1)], "k string, v int, ingest_seq int")
    batch = spark.createDataFrame([(None, 2, 2)], "k string, v int, ingest_seq int")
    assert [(r.k, r.v) for r in hi.upsert_last_wins(hist, batch, ["k"]).collect()] == [(None, 2)]


def test_upsert_requires_key_columns(spark):
    batch = spark.createDataFrame([(1,)], "v int")
    with pytest.raises(ValueError):
        hi.upsert_last_wins(None, batch, ["k"])


def test_trailing_window_bounds(spark):
    rows = [(i, 1, dt.datetime(2030, 3, 1) + dt.timedelta(days=i), 1.0, D) for i in range(-1, 32)]
    raw = spark.createDataFrame(rows, "ingest_seq bigint, location_id bigint, time timestamp_ntz, tmax double, landed_on date")
    days = sorted(r.time.date() for r in hi.trailing_window(raw, "2030-03-31").collect())
    assert days[0] == dt.date(2030, 3, 1) and days[-1] == dt.date(2030, 3, 30) and len(days) == 30


def test_horizons_pool_unless_sliced(spark):
    det = detailed(spark, [(1, "p", D, D, 1, 11.0, 10.0), (1, "p", D, D + dt.timedelta(3), 3, 13.0, 10.0)])
    assert sc.mae_by_provider(det).collect()[0].mae_c == 2.0
    assert {r.horizon_days: r.mae_c for r in sc.mae_by_provider(det, ("horizon_days",)).collect()} == {1: 1.0, 3: 3.0}


def test_match_keeps_duplicate_observations(spark):
    f = spark.createDataFrame([(1, "p", D, D, 0, 20.0)], "location_id bigint, provider string, run_date date, "
                              "target_date date, horizon_days int, tmax_c double")
    a = spark.createDataFrame([(1, D, 19.0), (1, D, 21.0), (None, D, 5.0)], "location_id bigint, date date, tmax_c double")
    assert sc.match_actuals(f, a).count() == 2


def test_counts_include_null_forecasts(spark):
    det = detailed(spark, [(1, "p", D, D, 0, 11.0, 10.0), (2, "p", D, D, 0, 13.0, 10.0), (3, "p", D, D, 0, None, 10.0)])
    r = sc.provider_stats(det).collect()[0]
    assert (r.observations_count, r.mae_c, r.bias_c) == (3, 2.0, 2.0)


def test_rank_is_a_row_number_with_nulls_last(spark):
    stats = spark.createDataFrame([("b", 1.0), ("c", 1.0), ("a", None)], "provider string, mae_c double")
    assert {r.provider: r.rank for r in sc.rank_providers(stats).collect()} == {"b": 1, "c": 2, "a": 3}


def test_every_tied_row_wins(spark):
    det = detailed(spark, [(1, "a", D, D, 0, 19.0, 20.0), (1, "b", D, D, 0, 21.0, 20.0), (1, "c", D, D, 0, 25.0, 20.0)])
    assert {r.provider: r.daily_wins for r in sc.daily_wins(det).collect()} == {"a": 1, "b": 1}


def test_exact_and_tolerant_wins_differ(spark):
    det = detailed(spark, [(1, "a", D, D, 0, 20.3, 20.1), (1, "b", D, D, 0, 19.9, 20.1)])
    exact = {r.provider for r in sc.daily_wins(det).collect()}
    tolerant = {r.provider for r in sc.daily_wins(det, tolerance=1e-9).collect()}
    assert len(exact) == 1 and tolerant == {"a", "b"}


def test_lenient_numbers_and_dates(spark):
    # Invented export text.
    rows = [("1", "p", "2030-03-01", v) for v in ("12.5C", "1,5", "0", "abc", "1e999", " -3 ", "NaN", "", None)]
    df = spark.createDataFrame(rows, "ingest_seq string, location_id string, date string, tmax_c string")
    got = sorted(r.tmax_c for r in cl.clean_actuals(df).collect())
    assert got == [-3.0, 0.0, 1.0, 12.5]
    dates = spark.createDataFrame([("2029-02-30",), ("2029/01/01",), (" 2029-01-01 ",), ("2029-01-01T00:00",)], "d string")
    from hindcast.functions.columns import iso_date

    assert [r.x for r in dates.select(iso_date("d").alias("x")).collect()] == [None, None, dt.date(2029, 1, 1), None]


def test_cleaning_reads_each_text_with_one_pattern(spark, capsys):
    # Invented export text, with every kind of white space around it.
    spaces = "\t\n\u000b\f\r \u0085\u00a0\u1680\u2000\u2003\u200a\u2028\u2029\u202f\u205f\u3000"
    rows = [
        ("1", f"{spaces}\u00c9 A{spaces}", f"{spaces}2029-01-01\n", f"2029-01-02{spaces}", f"{spaces}3", f"{spaces}1.5C{spaces}"),
        ("2", "b", None, "2029-01-02", None, "-1e1"),
        ("2", "b", None, "2029-01-02", None, "-1e1"),
        ("3", "\u200bc", "2029-1-1", "2029-01-02", "", "0x1p3"),
        ("4", None, "2029-01-01", "2029-01-02", "1", "1"),
        ("5", spaces, "2029-01-01", "2029-01-02", "1", "1"),
        ("6", "d", "2029-01-01", "2029-02-30", "1", "1"),
        ("7", "d", "2029-01-01", None, "1", "1"),
        ("8", "d", "2029-01-01", "2029-01-02", "1", "-1e999"),
        ("9", "d", "2029-01-01", "2029-01-02", "1", None),
    ]
    text = spark.createDataFrame(rows, "id string, provider string, run_date string, target_date string, "
                                 "horizon_days string, tmax_c string")
    clean = cl.clean_forecasts(text)
    day = dt.date(2029, 1, 2)
    assert sorted(map(tuple, clean.collect()), key=lambda r: r[0]) == [
        ("1", "\u00e9 a", dt.date(2029, 1, 1), day, 3.0, 1.5),
        ("2", "b", None, day, None, -10.0),
        ("2", "b", None, day, None, -10.0),
        ("3", "\u200bc", None, day, None, 0.0),
    ]
    capsys.readouterr()
    clean.explain()
    # A second pattern to trim the text would run again for each use of a column.
    assert "regexp_replace" not in capsys.readouterr().out


def test_stored_error_is_trusted(spark):
    # Invented export lines.
    rows = [(1, 1, " P\t", "2030-03-01", "2030-03-04", "10", "12", "9"), (2, 1, "p", "", "2030-03-04", "10", "12", "")]
    df = spark.createDataFrame(rows, "line_no bigint, location_id bigint, provider string, run_date string, "
                               "target_date string, forecast_tmax_c string, actual_tmax_c string, abs_error_c string")
    got = {r.line_no: (r.provider, r.run_date, r.abs_error_c) for r in cl.clean_detailed(df).collect()}
    assert got == {1: ("p", dt.date(2030, 3, 1), 9.0), 2: ("p", None, 2.0)}


def test_reconciled_ranking_fallback_is_all_or_nothing(spark):
    summary = spark.createDataFrame([(1, 7, "", "A", None, "1.5")], "line_no bigint, location_id bigint, rank string, "
                                    "provider string, observations_count string, mae_c string")
    det = spark.createDataFrame([(1, 7, "b", D, D, 10.0, 12.0, 2.0)], "line_no bigint, location_id bigint, provider string, "
                                "run_date date, target_date date, forecast_tmax_c double, actual_tmax_c double, abs_error_c double")
    rows = mo.reconciled_ranking(summary, det).collect()
    assert [(r.provider, r.observations_count, r.bias_c, r.rank) for r in rows] == [("a", 0.0, None, 1)]


def test_coverage_statuses(spark):
    summary = spark.createDataFrame([(1, 7, "", "a", "", "x")], "line_no bigint, location_id bigint, rank string, "
                                    "provider string, observations_count string, mae_c string")
    det = spark.createDataFrame([(1, 7, "b", D, D, 10.0, 12.0, 2.0)], "line_no bigint, location_id bigint, provider string, "
                                "run_date date, target_date date, forecast_tmax_c double, actual_tmax_c double, abs_error_c double")
    feed = spark.createDataFrame([(7, p, D, D, 0, 1.0) for p in ("b", "c")], "location_id bigint, provider string, "
                                 "run_date date, target_date date, horizon_days int, tmax_c double")
    ranking = mo.reconciled_ranking(summary, det)
    assert [r.provider for r in ranking.collect()] == ["b"]
    universe = mo.provider_universe(feed, det, summary)
    status = {r.provider: r.status for r in mo.provider_coverage(universe, feed, det).collect()}
    assert status == {"a": "No data", "b": "Evaluated", "c": "Collecting"}


def test_readiness_percent_and_empty_state(spark):
    empty_f = spark.createDataFrame([], "location_id bigint, provider string, run_date date, target_date date, "
                                    "horizon_days int, tmax_c double")
    empty_a = spark.createDataFrame([], "location_id bigint, date date")
    det = spark.createDataFrame([(7, "p0")], "location_id bigint, provider string")
    summary = spark.createDataFrame([], "location_id bigint")
    universe = spark.createDataFrame([(7, f"p{i}") for i in range(8)], "location_id bigint, provider string")
    ranking = spark.createDataFrame([], "location_id bigint")
    r = mo.readiness(empty_f, empty_a, det, summary, universe, ranking).collect()
    assert [(x.percent, x.ready, x.pending_rows, x.next_target) for x in r] == [(13, False, 0, None)]


def test_observation_gaps_without_listing_days(spark):
    locs = spark.createDataFrame([(1,), (1,), (2,), (3,)], "location_id bigint")
    days = [dt.date(2030, 1, d) for d in (1, 2, 4, 5, 9, 10)]
    acts = spark.createDataFrame([(1, d) for d in days] + [(3, dt.date(2030, 1, d)) for d in range(1, 11)],
                                 "location_id bigint, date date")
    got = {r.location_id: (r.missing_days, r.first_missing, r.last_missing)
           for r in mo.observation_gaps(locs, acts, "2030-01-01", "2030-01-10").collect()}
    assert got == {1: (4, dt.date(2030, 1, 3), dt.date(2030, 1, 8)), 2: (10, dt.date(2030, 1, 1), dt.date(2030, 1, 10))}


def test_normalize_observations_requires_tmax(spark):
    raw = spark.createDataFrame([(1, 1, dt.datetime(2030, 3, 1, 13), float("nan"), D)],
                                "ingest_seq bigint, location_id bigint, time timestamp_ntz, temp double, landed_on date")
    with pytest.raises(ValueError):
        hi.normalize_observations(raw)
    raw = raw.withColumnRenamed("temp", "tmax")
    with pytest.raises(ValueError):
        hi.require_rows(hi.normalize_observations(raw), "observations")


def test_mae_is_at_least_abs_bias(spark):
    det = detailed(spark, [(i % 3, "p", D, D, i % 2, 10.0 + (i * 7 % 5), 11.0) for i in range(40)])
    for r in sc.provider_stats(det, ("horizon_days",)).collect():
        assert r.mae_c >= abs(r.bias_c) - 1e-12
        assert not math.isnan(r.mae_c)


def test_scale_conf_bounds_partitions():
    from hindcast.session import scale_conf

    small = scale_conf(10 << 20, 8)
    big = scale_conf(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_shared_dir_uses_the_session_setting(spark):
    from hindcast.session import job_dir, shared_dir

    d = shared_dir(spark)
    assert d == spark.conf.get("spark.checkpoint.dir")
    assert job_dir(spark, "x").startswith(d) and job_dir(spark, "x") != job_dir(spark, "x")
