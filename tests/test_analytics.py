"""Approximate and statistical queries checked against brute-force answers."""

import math
import re

import pandas as pd
import pytest
from conftest import data_dir

from hindcast.operators import analytics as an
from hindcast.plans import queries as q


@pytest.fixture(scope="module")
def det(spark):
    return q.detailed(spark, data_dir("sf0.01")).toPandas()


def test_error_quantiles_within_allowed_rank_error(spark, det):
    got = q.approx_error_quantiles(spark, data_dir("sf0.01")).toPandas()
    errs = det.dropna(subset=["abs_error_c"])
    for _, r in got.iterrows():
        g = sorted(errs[(errs.horizon_days == r.horizon_days) & (errs.provider == r.provider)].abs_error_c)
        n = len(g)
        assert r.n == n
        for qv, col in ((0.5, "p50_c"), (0.9, "p90_c"), (0.99, "p99_c")):
            ranks = [i + 1 for i, v in enumerate(g) if v == r[col]]
            assert ranks, (col, r[col])
            assert min(abs(rk - qv * n) for rk in ranks) <= 0.01 * n + 1


def test_coverage_counts_within_five_percent(spark, det):
    got = q.approx_coverage_counts(spark, data_dir("sf0.01")).toPandas().set_index("provider")
    for p, g in det.groupby("provider"):
        exact_locs = g.location_id.nunique()
        exact_contests = len(g[["location_id", "horizon_days", "target_date"]].drop_duplicates())
        assert got.loc[p, "rows"] == len(g)
        for exact, approx in ((exact_locs, got.loc[p, "locations"]), (exact_contests, got.loc[p, "contests"])):
            assert abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_sign_test_matches_brute_force(spark, det):
    got = q.pairwise_sign_test(spark, data_dir("sf0.01")).toPandas()
    errs = det.dropna(subset=["abs_error_c"])
    wide = errs.pivot_table(index=["location_id", "horizon_days", "target_date"], columns="provider",
                            values="abs_error_c", aggfunc="first").reset_index()
    checked = 0
    for _, r in got.iterrows():
        w = wide[wide.horizon_days == r.horizon_days][[r.provider_a, r.provider_b]].dropna()
        a, b = w[r.provider_a], w[r.provider_b]
        assert r.n_common == len(w)
        assert r.a_better == (a < b).sum() and r.b_better == (b < a).sum() and r.ties == (a == b).sum()
        assert math.isclose(r.mean_diff_c, (a - b).mean(), rel_tol=1e-9, abs_tol=1e-12)
        k, m = min(r.a_better, r.b_better), r.a_better + r.b_better
        p = 1.0 if m == 0 else min(1.0, 2 * sum(math.comb(m, i) for i in range(k + 1)) / 2**m)
        assert math.isclose(r.p_value, p, rel_tol=1e-6, abs_tol=1e-12)
        checked += 1
    assert checked > 0


def test_binomial_tail_small_cases():
    import numpy as np

    got = an.binomial_two_sided_p(np.array([0, 1, 5, 0]), np.array([1, 4, 10, 0]))
    assert list(np.round(got, 12)) == [1.0, round(2 * 5 / 16, 12), 1.0, 1.0]


def test_bootstrap_interval_is_consistent(spark):
    got = q.mae_bootstrap_interval(spark, data_dir("sf0.001"), replicates=50).toPandas()
    assert len(got) > 0
    for _, r in got.iterrows():
        assert r.lower_c <= r.upper_c
        assert 1 <= r.mean_rank
    shares = got.groupby("horizon_days").rank1_share.sum()
    assert all(math.isclose(s, 1.0, abs_tol=1e-9) for s in shares)


def test_skill_decay_matches_least_squares(spark, det):
    got = q.skill_decay(spark, data_dir("sf0.01")).toPandas().set_index("provider")
    pts = det.dropna(subset=["abs_error_c"]).groupby(["provider", "horizon_days"]).abs_error_c.mean().reset_index()
    for p, g in pts.groupby("provider"):
        x, y = g.horizon_days.astype(float), g.abs_error_c
        slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
        assert math.isclose(got.loc[p, "slope_c_per_day"], slope, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got.loc[p, "intercept_c"], y.mean() - slope * x.mean(), rel_tol=1e-9, abs_tol=1e-12)


def test_sign_test_holds_contests_not_single_scores(spark, capsys):
    rows = [(1, 3, d, p, e) for d, errors in enumerate([(1.0, 2.0), (3.0, 1.0), (2.0, 2.0), (1.0, None)]) for p, e in zip("ab", errors)]
    scores = spark.createDataFrame(rows, "location_id long, horizon_days int, target_date int, provider string, abs_error_c double")
    got = an.pairwise_sign_test(scores, ["b", "a"])
    assert [tuple(r) for r in got.collect()] == [(3, "a", "b", 3, 1, 1, 1, 1 / 3, 1.0)]
    capsys.readouterr()
    got.explain()
    keys = re.findall(r"keys=\[([^\]]*)\]", capsys.readouterr().out)
    assert keys and not [k for k in keys if "provider" in k]
