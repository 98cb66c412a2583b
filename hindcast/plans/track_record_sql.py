"""Reference SQL for track records, climate and products, stated for DuckDB.

Every forecast is compared with every earlier score by a range join, and every
score's past state is looked up row by row. Used by the tests only.
"""

from __future__ import annotations

from hindcast.plans.payload_sql import _outcomes
from hindcast.plans.reference_sql import HISTORIES

KNOWN_SCORES = HISTORIES + """,
ak AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY ingest_seq DESC) AS rn FROM acc)
       WHERE rn = 1),
kn AS (
  SELECT f.*, f.tmax_c - a.tmax_c AS e, greatest(CAST(timezone('UTC', f.landed_at) AS DATE), a.landed_on) AS known
  FROM fh f JOIN ak a ON f.location_id = a.location_id AND f.target_date = a.date
  WHERE f.tmax_c IS NOT NULL)
"""

BIAS_CORRECTED_FORECAST = KNOWN_SCORES + """
SELECT f.location_id, f.provider, f.run_date, f.target_date, f.horizon_days, f.tmax_c,
       count(k.e) AS training_rows, f.tmax_c - coalesce(avg(k.e), 0) AS corrected_c
FROM fh f LEFT JOIN kn k
  ON k.location_id = f.location_id AND k.provider = f.provider AND k.horizon_days = f.horizon_days
 AND k.known < f.run_date AND k.target_date >= f.run_date - 30
GROUP BY f.location_id, f.provider, f.run_date, f.target_date, f.horizon_days, f.tmax_c
"""

PROVIDER_CHOICE_BACKTEST = KNOWN_SCORES + """,
r AS (
  SELECT q.location_id, q.horizon_days, q.run_date, q.target_date, q.provider, abs(q.e) AS err, round(avg(abs(k.e)), 9) AS record
  FROM kn q LEFT JOIN kn k
    ON k.location_id = q.location_id AND k.provider = q.provider AND k.horizon_days = q.horizon_days AND k.known < q.run_date
  GROUP BY ALL),
c AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, horizon_days, run_date, target_date
                               ORDER BY record ASC NULLS LAST, provider) AS place
  FROM r),
g AS (
  SELECT location_id, horizon_days, run_date, target_date, max(err) FILTER (WHERE place = 1) AS chosen,
         min(err) AS best, avg(err) AS average
  FROM c GROUP BY ALL HAVING count(*) > 1)
SELECT location_id, horizon_days, count(*) AS contests, avg(chosen) AS chosen_mae_c, avg(best) AS hindsight_mae_c,
       avg(average) AS average_mae_c
FROM g GROUP BY ALL
"""

SCORE_RESTATEMENTS = HISTORIES + """,
ff AS (SELECT location_id, provider, run_date, target_date, horizon_days, ingest_seq,
              CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS v, CAST(timezone('UTC', landed_at) AS DATE) AS day
       FROM forecast_feed),
k AS (
  SELECT f.location_id, f.provider, f.run_date, f.target_date, f.horizon_days, greatest(min(f.day), min(a.landed_on)) AS day
  FROM ff f JOIN acc a ON f.location_id = a.location_id AND f.target_date = a.date
  GROUP BY ALL),
s AS (
  SELECT k.horizon_days, k.provider,
    (SELECT list(f.v ORDER BY f.ingest_seq DESC)[1] FROM ff f
     WHERE f.location_id = k.location_id AND f.provider = k.provider AND f.run_date = k.run_date
       AND f.target_date = k.target_date AND f.horizon_days = k.horizon_days AND f.day <= k.day) AS f1,
    (SELECT list(a.tmax_c ORDER BY a.ingest_seq DESC)[1] FROM acc a
     WHERE a.location_id = k.location_id AND a.date = k.target_date AND a.landed_on <= k.day) AS o1,
    h.tmax_c AS f2, o.tmax_c AS o2
  FROM k
  JOIN fh h ON h.location_id = k.location_id AND h.provider = k.provider AND h.run_date = k.run_date
           AND h.target_date = k.target_date AND h.horizon_days = k.horizon_days
  JOIN ah o ON o.location_id = k.location_id AND o.date = k.target_date)
SELECT horizon_days, provider, count(*) AS scores,
       count(*) FILTER (WHERE f1 IS DISTINCT FROM f2 OR o1 IS DISTINCT FROM o2) AS restated,
       avg(abs(f1 - o1)) AS first_mae_c, avg(abs(f2 - o2)) AS final_mae_c
FROM s GROUP BY ALL
"""

NORMALS = HISTORIES + """,
nm AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, month, day ORDER BY normal_id DESC) AS rn
                      FROM climate_normals) WHERE rn = 1),
dn AS (
  SELECT d.*, n.tmax_normal_c AS normal, n.tmax_p10_c AS low, n.tmax_p90_c AS high
  FROM det d JOIN nm n ON n.location_id = d.location_id AND n.month = month(d.target_date) AND n.day = day(d.target_date)
  WHERE d.abs_error_c IS NOT NULL)
"""

CLIMATOLOGY_SKILL = NORMALS + """,
g AS (
  SELECT horizon_days, provider, count(*) AS observations_count, avg(abs_error_c) AS mae_c,
         avg(abs(normal - actual_tmax_c)) AS normal_mae_c,
         max(forecast_tmax_c - normal) - min(forecast_tmax_c - normal) AS fr,
         max(actual_tmax_c - normal) - min(actual_tmax_c - normal) AS ar,
         covar_pop(forecast_tmax_c - normal, actual_tmax_c - normal) AS c,
         stddev_pop(forecast_tmax_c - normal) * stddev_pop(actual_tmax_c - normal) AS s
  FROM dn WHERE normal IS NOT NULL AND NOT isnan(normal) GROUP BY ALL)
SELECT horizon_days, provider, observations_count, mae_c, normal_mae_c,
       CASE WHEN normal_mae_c <> 0 THEN 1 - mae_c / normal_mae_c END AS skill,
       CASE WHEN fr > 1e-9 AND ar > 1e-9 THEN c / s END AS anomaly_correlation
FROM g
"""

TEMPERATURE_REGIMES = NORMALS + """
SELECT horizon_days, provider,
       CASE WHEN actual_tmax_c < low THEN 'cold' WHEN actual_tmax_c > high THEN 'hot' ELSE 'normal' END AS observed_regime,
       CASE WHEN forecast_tmax_c < low THEN 'cold' WHEN forecast_tmax_c > high THEN 'hot' ELSE 'normal' END AS forecast_regime,
       count(*) AS observations_count, avg(abs_error_c) AS mae_c, avg(forecast_tmax_c - actual_tmax_c) AS bias_c
FROM dn WHERE low IS NOT NULL AND high IS NOT NULL AND NOT isnan(low) AND NOT isnan(high)
GROUP BY ALL
"""

BLENDED_FORECAST = KNOWN_SCORES + """,
r AS (
  SELECT f.location_id, f.run_date, f.target_date, f.horizon_days, f.provider, f.tmax_c,
         count(k.e) AS n, coalesce(avg(k.e), 0) AS b, coalesce(var_pop(k.e) * count(k.e), 0) AS s
  FROM fh f LEFT JOIN kn k ON k.provider = f.provider AND k.horizon_days = f.horizon_days AND k.known < f.run_date
  WHERE f.tmax_c IS NOT NULL GROUP BY ALL)
SELECT location_id, run_date, target_date, horizon_days, count(*) AS members,
       sum((tmax_c - b) * (n + 1) / (s + 1)) / sum((n + 1) / (s + 1)) AS forecast_c
FROM r GROUP BY ALL
"""

HORIZON_BACKFILL = f"""
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, provider, run_date, horizon_days
                                              ORDER BY ingest_seq DESC, payload_id DESC) AS rn
                 FROM ({_outcomes((1, 3, 5, 7))}) WHERE reason IS NULL) WHERE rn = 1),
a AS (
  SELECT * FROM (SELECT location_id, CAST(time AS DATE) AS date, tmax,
                        row_number() OVER (PARTITION BY location_id, CAST(time AS DATE) ORDER BY ingest_seq DESC) AS rn
                 FROM observation_feed
                 WHERE CAST(time AS DATE) BETWEEN landed_on - 30 AND landed_on - 1 AND tmax IS NOT NULL AND NOT isnan(tmax))
  WHERE rn = 1),
g AS (
  SELECT rec.horizon_days, rec.provider, count(*) AS forecasts_count, count(a.date) AS observations_count,
         avg(abs(rec.tmax_c - a.tmax)) AS mae_c, avg(rec.tmax_c - a.tmax) AS bias_c
  FROM rec LEFT JOIN a ON a.location_id = rec.location_id AND a.date = rec.target_date GROUP BY ALL)
SELECT horizon_days, CAST(row_number() OVER (PARTITION BY horizon_days ORDER BY mae_c ASC NULLS LAST, provider) AS INTEGER) AS rank,
       provider, forecasts_count, observations_count, mae_c, bias_c
FROM g
"""

TRACK_RECORD_SQL = {
    "bias_corrected_forecast": BIAS_CORRECTED_FORECAST,
    "provider_choice_backtest": PROVIDER_CHOICE_BACKTEST,
    "score_restatements": SCORE_RESTATEMENTS,
    "blended_forecast": BLENDED_FORECAST,
    "horizon_backfill": HORIZON_BACKFILL,
}
