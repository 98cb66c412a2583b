"""Reference SQL for error ranges, changes and misfits, stated for DuckDB.

Earlier errors are listed whole and sorted, and every pair of sites is measured.
Used by the tests only.
"""

from __future__ import annotations

from hindcast.plans.payload_sql import _outcomes
from hindcast.plans.reference_sql import HISTORIES
from hindcast.plans.track_record_sql import KNOWN_SCORES

FORECAST_INTERVALS = KNOWN_SCORES + """,
m AS (SELECT DISTINCT provider, horizon_days, date_trunc('month', run_date) AS month FROM fh),
t AS (
  SELECT m.provider, m.horizon_days, m.month, count(*) AS n, (count(*) + 1) // 20 AS k, list_sort(list(kn.e)) AS errors
  FROM m JOIN kn ON kn.provider = m.provider AND kn.horizon_days = m.horizon_days AND kn.known < m.month
  GROUP BY ALL)
SELECT f.location_id, f.provider, f.run_date, f.target_date, f.horizon_days, f.tmax_c, coalesce(t.n, 0) AS training_rows,
       CASE WHEN k > 0 THEN f.tmax_c - errors[n - k + 1] END AS lower_c, CASE WHEN k > 0 THEN f.tmax_c - errors[k] END AS upper_c
FROM fh f LEFT JOIN t
  ON t.provider = f.provider AND t.horizon_days = f.horizon_days AND t.month = date_trunc('month', f.run_date)
"""

PAYLOAD_RECONCILIATION = HISTORIES + f""",
raw AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, provider, run_date, horizon_days
                                              ORDER BY ingest_seq DESC, payload_id DESC) AS rn
                 FROM ({_outcomes(tuple(range(16)))}) WHERE reason IS NULL) WHERE rn = 1),
j AS (
  SELECT coalesce(s.provider, r.provider) AS provider, coalesce(s.horizon_days, r.horizon_days) AS horizon_days,
         s.location_id IS NOT NULL AS stored, r.location_id IS NOT NULL AS raw, s.tmax_c AS a, r.tmax_c AS b
  FROM fh s FULL JOIN raw r ON s.location_id = r.location_id AND s.provider = r.provider AND s.run_date = r.run_date
                           AND s.target_date = r.target_date AND s.horizon_days = r.horizon_days),
c AS (SELECT *, stored AND raw AS both_sides, coalesce(abs(a - b) <= 1e-9, a IS NULL AND b IS NULL) AS equal FROM j)
SELECT provider, horizon_days, count(*) FILTER (WHERE both_sides AND equal) AS same,
       count(*) FILTER (WHERE both_sides AND NOT equal) AS changed, count(*) FILTER (WHERE NOT raw) AS stored_only,
       count(*) FILTER (WHERE NOT stored) AS raw_only, avg(abs(a - b)) FILTER (WHERE both_sides AND NOT equal) AS mean_change_c
FROM c GROUP BY ALL
"""

SUSPECT_OBSERVATIONS = HISTORIES + """,
o AS (
  SELECT location_id, target_date AS date, any_value(actual_tmax_c) AS actual_tmax_c, median(forecast_tmax_c) AS consensus_c,
         count(*) AS forecasts_count
  FROM det WHERE abs_error_c IS NOT NULL GROUP BY ALL HAVING count(DISTINCT provider) >= 3),
m AS (SELECT location_id, median(actual_tmax_c - consensus_c) AS m FROM o GROUP BY ALL),
p AS (SELECT o.*, abs(actual_tmax_c - consensus_c - m) AS off FROM o JOIN m USING (location_id)),
d AS (SELECT location_id, median(off) AS d FROM p GROUP BY ALL)
SELECT location_id, date, actual_tmax_c, consensus_c, forecasts_count, off / d AS deviation
FROM p JOIN d USING (location_id) WHERE d > 1e-6 AND off > 5 * d + 1e-6
"""

ACCURACY_SHIFT = HISTORIES + """,
e AS (SELECT horizon_days, provider, target_date, abs_error_c AS x FROM det WHERE abs_error_c IS NOT NULL),
c AS (
  SELECT k.horizon_days, k.provider, k.target_date AS shift_date,
         count(*) FILTER (WHERE e.target_date < k.target_date) AS n1, count(*) FILTER (WHERE e.target_date >= k.target_date) AS n2,
         avg(x) FILTER (WHERE e.target_date < k.target_date) AS m1, avg(x) FILTER (WHERE e.target_date >= k.target_date) AS m2,
         var_samp(x) FILTER (WHERE e.target_date < k.target_date) AS v1, var_samp(x) FILTER (WHERE e.target_date >= k.target_date) AS v2
  FROM (SELECT DISTINCT horizon_days, provider, target_date FROM e) k JOIN e USING (horizon_days, provider)
  GROUP BY k.horizon_days, k.provider, k.target_date),
b AS (
  SELECT *, row_number() OVER (PARTITION BY horizon_days, provider
                               ORDER BY round(n1 * n2 / (n1 + n2) * (m1 - m2) ** 2, 9) DESC, shift_date) AS place
  FROM c WHERE n1 >= 30 AND n2 >= 30)
SELECT horizon_days, provider, shift_date, n1 AS rows_before, n2 AS rows_after, m1 AS mae_before_c, m2 AS mae_after_c,
       CASE WHEN v1 + v2 > 0 THEN (m2 - m1) / sqrt(v1 / n1 + v2 / n2) END AS z
FROM b WHERE place = 1
"""

DAY_ALIGNMENT = HISTORIES + """,
t AS MATERIALIZED (
  SELECT location_id, date + d AS day, max(tmax_c) FILTER (WHERE d = 1) AS b, max(tmax_c) FILTER (WHERE d = 0) AS s,
         max(tmax_c) FILTER (WHERE d = -1) AS a
  FROM (SELECT *, unnest([-1, 0, 1]) AS d FROM ah) GROUP BY ALL HAVING count(*) = 3),
g AS (
  SELECT f.provider, l.utc_offset_min, count(*) AS forecasts_count, avg(abs(f.tmax_c - t.b)) AS mae_before_c,
         avg(abs(f.tmax_c - t.s)) AS mae_same_c, avg(abs(f.tmax_c - t.a)) AS mae_after_c
  FROM fh f JOIN locations l ON l.location_id = f.location_id JOIN t ON t.location_id = f.location_id AND t.day = f.target_date
  WHERE f.tmax_c IS NOT NULL GROUP BY ALL),
r AS (SELECT *, round(mae_before_c, 9) AS b, round(mae_same_c, 9) AS s, round(mae_after_c, 9) AS a FROM g)
SELECT provider, utc_offset_min, forecasts_count, mae_before_c, mae_same_c, mae_after_c,
       CASE WHEN s <= b AND s <= a THEN 0 WHEN b <= a THEN -1 ELSE 1 END AS best_shift
FROM r
"""

NEW_SITE_CHOICE = HISTORIES + """,
e AS (SELECT location_id, horizon_days, provider, abs_error_c AS x FROM det WHERE abs_error_c IS NOT NULL),
s AS (
  SELECT location_id, radians(latitude) AS lat, radians(longitude) AS lon FROM locations
  WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND location_id IN (SELECT location_id FROM e)),
p AS (
  SELECT a.location_id, b.location_id AS other,
         row_number() OVER (PARTITION BY a.location_id ORDER BY
           sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2, b.location_id) AS nth
  FROM s a JOIN s b ON a.location_id <> b.location_id),
c AS (
  SELECT p.location_id, horizon_days, provider,
         row_number() OVER (PARTITION BY p.location_id, horizon_days ORDER BY round(avg(x), 9), provider) AS place
  FROM p JOIN e ON e.location_id = p.other WHERE nth <= 5 GROUP BY p.location_id, horizon_days, provider),
o AS (
  SELECT location_id, horizon_days, provider, avg(x) AS mae,
         row_number() OVER (PARTITION BY location_id, horizon_days ORDER BY round(avg(x), 9), provider) AS place
  FROM e WHERE location_id IN (SELECT location_id FROM s) GROUP BY location_id, horizon_days, provider)
SELECT o.location_id, o.horizon_days, c.provider AS chosen_provider, w.mae AS chosen_mae_c, o.provider AS own_provider, o.mae AS own_mae_c
FROM o LEFT JOIN c ON c.location_id = o.location_id AND c.horizon_days = o.horizon_days AND c.place = 1
LEFT JOIN o w ON w.location_id = o.location_id AND w.horizon_days = o.horizon_days AND w.provider = c.provider
WHERE o.place = 1
"""

DIAGNOSIS_SQL = {
    "forecast_intervals": FORECAST_INTERVALS,
    "payload_reconciliation": PAYLOAD_RECONCILIATION,
    "suspect_observations": SUSPECT_OBSERVATIONS,
    "accuracy_shift": ACCURACY_SHIFT,
    "day_alignment": DAY_ALIGNMENT,
    "new_site_choice": NEW_SITE_CHOICE,
}
