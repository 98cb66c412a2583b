"""Stored days, large counts and odd payloads that must not be lost or end a job."""

import os

import numpy as np
from conftest import data_dir

from hindcast.operators.analytics import binomial_two_sided_p
from hindcast.plans import jobs


def test_a_shorter_run_keeps_other_stored_days(spark, tmp_path):
    run = lambda start, end: jobs.leaderboard_history(
        spark, data_dir("sf0.001"), start=start, end=end, root=str(tmp_path), resume=False
    )
    days = lambda frame: {r[0] for r in frame.select("evaluation_date").distinct().collect()}
    before = days(run("2029-01-20", "2029-03-15"))
    assert days(run("2029-02-10", "2029-02-20")) == before


def test_sign_test_with_a_billion_wins():
    p = binomial_two_sided_p(np.array([3, 5, 499_970_000]), np.array([20, 10, 1_000_000_000]))
    assert abs(p[0] - 2 * (1 + 20 + 190 + 1140) / 2**20) < 1e-12 and p[1] == 1 and 0.05 < p[2] < 0.06
