"""Every query that has reference SQL returns the same rows as the SQL."""

import pytest
from compare import assert_same_rows, duck_frame
from conftest import data_dir
from library_queries import QUERY_FUNCTIONS

from hindcast.plans.reference_sql import reference_sql_all

SQL = reference_sql_all()
# Slow queries run on the smallest folder only.
SLOW = {"leaderboard_history"}
NAMES = sorted(n for n in SQL if n in QUERY_FUNCTIONS)
CASES = [(n, f) for n in NAMES for f in ("sf0.001", "odd") if not (n in SLOW and f == "odd")]


@pytest.mark.parametrize("name,folder", CASES)
def test_query_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    got = QUERY_FUNCTIONS[name](spark, d)
    want = duck_frame(SQL[name], d)
    if "rank" in got.columns:
        # Ranks of providers whose MAEs agree to the last bits may swap with
        # the order of summation; compare the rows without rank, then check
        # that ranks follow MAE order.
        assert_same_rows(got.drop("rank"), want.drop(columns=["rank"]))
        check_rank_order(got)
    else:
        assert_same_rows(got, want)


def check_rank_order(df):
    slice_cols = [c for c in df.columns if c not in ("rank", "provider", "forecasts_count", "observations_count", "mae_c", "bias_c")]
    groups = {}
    for r in df.collect():
        groups.setdefault(tuple(r[c] for c in slice_cols), []).append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        for a, b in zip(rows, rows[1:]):
            if a["mae_c"] is None:
                assert b["mae_c"] is None
            elif b["mae_c"] is not None:
                assert a["mae_c"] <= b["mae_c"] + 1e-9
