"""Reference SQL for the queries: what each returns, stated for DuckDB.

Tests run these over the same Parquet tables, registered as views under
their names, and compare with the Spark queries. They are a second,
independent statement of each rule (row_number dedup instead of grouped
max_by, date grids instead of running sums) and are not used by the jobs.
"""

from __future__ import annotations

# Histories and detailed rows shared by most statements.
HISTORIES = """
WITH fh AS (
  SELECT location_id, provider, run_date, target_date, horizon_days,
         CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS tmax_c, ingest_seq, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY location_id, provider, run_date, target_date, horizon_days
                                     ORDER BY ingest_seq DESC) AS rn
        FROM forecast_feed)
  WHERE rn = 1),
acc AS (
  SELECT ingest_seq, location_id, CAST(time AS DATE) AS date, tmax AS tmax_c, landed_on
  FROM observation_feed
  WHERE CAST(time AS DATE) BETWEEN landed_on - 30 AND landed_on - 1
    AND tmax IS NOT NULL AND NOT isnan(tmax)),
ah AS (
  SELECT location_id, date, tmax_c, ingest_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY ingest_seq DESC) AS rn FROM acc)
  WHERE rn = 1),
det AS (
  SELECT f.location_id, f.provider, f.run_date, f.target_date, f.horizon_days,
         f.tmax_c AS forecast_tmax_c, a.tmax_c AS actual_tmax_c, abs(f.tmax_c - a.tmax_c) AS abs_error_c
  FROM fh f JOIN ah a ON f.location_id = a.location_id AND f.target_date = a.date)
"""

# Lenient text rules: Unicode white space, ISO dates, leading decimal numbers.
WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUM = r"^([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _provider(x: str) -> str:
    return f"lower({_trim(f'coalesce({x}, {chr(39)}{chr(39)})')})"


def _date(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({t} AS DATE) END)"


def _num(x: str) -> str:
    v = f"TRY_CAST(nullif(regexp_extract({_trim(x)}, '{NUM}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isinf({v}) THEN NULL ELSE {v} END)"


CLEANED_DETAIL = f"""
dr AS (
  SELECT line_no, location_id, {_provider('provider')} AS provider, {_date('run_date')} AS run_date,
         {_date('target_date')} AS target_date, {_num('forecast_tmax_c')} AS forecast_tmax_c,
         {_num('actual_tmax_c')} AS actual_tmax_c, {_num('abs_error_c')} AS stored_error_c
  FROM detailed_export),
dr2 AS (
  SELECT *, coalesce(stored_error_c, abs(forecast_tmax_c - actual_tmax_c)) AS abs_error_c,
         CASE WHEN provider = '' THEN 'provider' WHEN target_date IS NULL THEN 'target_date'
              WHEN forecast_tmax_c IS NULL THEN 'forecast' WHEN actual_tmax_c IS NULL THEN 'actual'
              WHEN coalesce(stored_error_c, abs(forecast_tmax_c - actual_tmax_c)) IS NULL THEN 'error' END AS reason
  FROM dr),
cd AS (
  SELECT line_no, location_id, provider, run_date, target_date, forecast_tmax_c, actual_tmax_c, abs_error_c
  FROM dr2 WHERE reason IS NULL)
"""

SUMMARY = f"""
sm AS (
  SELECT line_no, location_id, {_provider('provider')} AS provider, {_num('mae_c')} AS mae_c,
         {_num('observations_count')} AS stored_count
  FROM summary_export),
universe AS (
  SELECT DISTINCT location_id, provider FROM (
    SELECT location_id, {_provider('provider')} AS provider FROM forecast_feed
    WHERE tmax_c IS NOT NULL AND NOT isnan(tmax_c)
    UNION ALL SELECT location_id, provider FROM cd
    UNION ALL SELECT location_id, provider FROM sm)
  WHERE provider <> ''),
valid AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, provider ORDER BY line_no DESC) AS rn
                 FROM sm WHERE provider <> '' AND mae_c IS NOT NULL) WHERE rn = 1),
dstat AS (
  SELECT location_id, provider, count(*) AS n, avg(abs_error_c) AS mae_c,
         avg(forecast_tmax_c - actual_tmax_c) AS bias_c
  FROM cd GROUP BY location_id, provider),
recon_rows AS (
  SELECT v.location_id, v.provider, coalesce(v.stored_count, CAST(d.n AS DOUBLE), 0.0) AS observations_count,
         v.mae_c, d.bias_c
  FROM valid v LEFT JOIN dstat d ON v.location_id = d.location_id AND v.provider = d.provider
  UNION ALL
  SELECT d.location_id, d.provider, CAST(d.n AS DOUBLE), d.mae_c, d.bias_c
  FROM dstat d WHERE d.location_id NOT IN (SELECT location_id FROM valid)),
recon AS (
  SELECT location_id,
         CAST(row_number() OVER (PARTITION BY location_id ORDER BY mae_c ASC NULLS LAST, provider) AS INTEGER) AS rank,
         provider, observations_count, mae_c, bias_c
  FROM recon_rows)
"""


def _ranked(partition: str, where: str = "", extra_cols: str = "") -> str:
    by = f"{partition}, " if partition else ""
    over = f"PARTITION BY {partition} " if partition else ""
    return f"""
, st AS (
  SELECT {by}provider, count(*) AS observations_count, avg(abs_error_c) AS mae_c,
         avg(forecast_tmax_c - actual_tmax_c) AS bias_c
  FROM det {where} GROUP BY {by}provider)
SELECT {by}CAST(row_number() OVER ({over}ORDER BY mae_c ASC NULLS LAST, provider) AS INTEGER) AS rank,
       provider, observations_count, mae_c, bias_c{extra_cols}
FROM st
"""


WINS = """
, w AS (SELECT *, min(abs_error_c) OVER (PARTITION BY location_id, horizon_days, target_date) AS best
        FROM det WHERE abs_error_c IS NOT NULL)
"""

SQL: dict[str, str] = {
    "forecast_history_rows": HISTORIES
    + "SELECT location_id, provider, run_date, target_date, horizon_days, tmax_c FROM fh",
    "forecast_history": HISTORIES
    + "SELECT location_id, provider, run_date, target_date, horizon_days, tmax_c, ingest_seq, landed_at FROM fh",
    "observation_ingest": HISTORIES + "SELECT location_id, date, tmax_c FROM ah",
    "match_actuals": HISTORIES + "SELECT * FROM det",
    "provider_ranking": HISTORIES + _ranked("", "WHERE horizon_days = 3"),
    "evaluation_run": HISTORIES + _ranked("horizon_days"),
    "ranking_by_location_horizon": HISTORIES + _ranked("location_id, horizon_days"),
    "mae_by_provider": HISTORIES + "SELECT provider, avg(abs_error_c) AS mae_c FROM det GROUP BY provider",
    "provider_stats": HISTORIES
    + """SELECT horizon_days, provider, count(*) AS observations_count, avg(abs_error_c) AS mae_c,
                avg(forecast_tmax_c - actual_tmax_c) AS bias_c
         FROM det GROUP BY horizon_days, provider""",
    "daily_wins": HISTORIES + WINS
    + "SELECT horizon_days, provider, count(*) AS daily_wins FROM w WHERE abs_error_c = best GROUP BY 1, 2",
    "daily_wins_tolerant": HISTORIES + WINS
    + "SELECT horizon_days, provider, count(*) AS daily_wins FROM w WHERE abs(abs_error_c - best) < 1e-9 GROUP BY 1, 2",
    "wins_by_location": HISTORIES + WINS
    + """, won AS (SELECT location_id, horizon_days, provider, count(*) AS daily_wins FROM w
                    WHERE abs_error_c = best GROUP BY 1, 2, 3),
           ent AS (SELECT location_id, horizon_days, provider, count(DISTINCT target_date) AS contests FROM w
                   GROUP BY 1, 2, 3)
         SELECT won.location_id, won.horizon_days, won.provider, won.daily_wins, ent.contests
         FROM won JOIN ent USING (location_id, horizon_days, provider)""",
    "error_trend": HISTORIES
    + """SELECT horizon_days, provider, target_date, avg(abs_error_c) AS abs_error_c, count(*) AS rows
         FROM det GROUP BY 1, 2, 3""",
    "mae_snapshot": HISTORIES
    + """SELECT provider, DATE '2029-12-31' AS evaluation_run_date, avg(abs_error_c) AS mae_c,
                CAST(count(*) AS INTEGER) AS observations_count
         FROM det GROUP BY provider""",
    "evaluation_report": HISTORIES
    + """, st AS (SELECT horizon_days, provider, avg(abs_error_c) AS mae_c FROM det GROUP BY 1, 2),
           r AS (SELECT *, row_number() OVER (PARTITION BY horizon_days ORDER BY mae_c ASC NULLS LAST, provider) AS rk
                 FROM st),
           c AS (SELECT horizon_days, count(DISTINCT provider) AS provider_count, count(*) AS comparison_count,
                        min(target_date) AS first_target_date, max(target_date) AS last_target_date
                 FROM det GROUP BY 1)
         SELECT r.horizon_days, r.provider AS best_provider, r.mae_c AS best_mae_c, c.provider_count,
                c.comparison_count, c.first_target_date, c.last_target_date
         FROM r JOIN c USING (horizon_days) WHERE rk = 1""",
    "seasonal_skill": HISTORIES
    + """, s AS (
           SELECT d.*, CASE WHEN l.latitude IS NULL THEN 'unknown'
             WHEN l.latitude >= 0 THEN CASE WHEN month(d.target_date) IN (12, 1, 2) THEN 'winter'
               WHEN month(d.target_date) IN (3, 4, 5) THEN 'spring' WHEN month(d.target_date) IN (6, 7, 8) THEN 'summer'
               ELSE 'autumn' END
             ELSE CASE WHEN month(d.target_date) IN (12, 1, 2) THEN 'summer'
               WHEN month(d.target_date) IN (3, 4, 5) THEN 'autumn' WHEN month(d.target_date) IN (6, 7, 8) THEN 'winter'
               ELSE 'spring' END END AS season
           FROM det d LEFT JOIN (SELECT DISTINCT ON (location_id) location_id, latitude FROM locations) l
             ON d.location_id = l.location_id)
         SELECT horizon_days, provider, season, count(*) AS observations_count, avg(abs_error_c) AS mae_c,
                avg(forecast_tmax_c - actual_tmax_c) AS bias_c
         FROM s GROUP BY 1, 2, 3""",
    "ranking_by_country": HISTORIES
    + """, s AS (SELECT l.country, d.horizon_days, d.provider, count(*) AS observations_count,
                        avg(d.abs_error_c) AS mae_c
                 FROM det d LEFT JOIN (SELECT DISTINCT ON (location_id) location_id, country FROM locations) l
                   ON d.location_id = l.location_id
                 GROUP BY 1, 2, 3)
         SELECT country, horizon_days,
                CAST(row_number() OVER (PARTITION BY country, horizon_days ORDER BY mae_c ASC NULLS LAST, provider)
                     AS INTEGER) AS rank,
                provider, observations_count, mae_c
         FROM s""",
    "mae_interval": HISTORIES
    + """, s AS (SELECT horizon_days, provider, count(*) AS n, avg(abs_error_c) AS mae_c,
                        CASE WHEN count(*) >= 2 THEN stddev_samp(abs_error_c) END AS sd_c
                 FROM det WHERE abs_error_c IS NOT NULL GROUP BY 1, 2)
         SELECT horizon_days, provider, n, mae_c, sd_c, mae_c - 1.96 * sd_c / sqrt(n) AS lower_c,
                mae_c + 1.96 * sd_c / sqrt(n) AS upper_c
         FROM s""",
    "skill_decay": HISTORIES
    + """, p AS (SELECT provider, horizon_days, avg(abs_error_c) AS m FROM det WHERE abs_error_c IS NOT NULL
                 GROUP BY 1, 2)
         SELECT provider, count(*) AS horizons,
                CASE WHEN count(*) >= 2 THEN regr_slope(m, CAST(horizon_days AS DOUBLE)) END AS slope_c_per_day,
                CASE WHEN count(*) >= 2 THEN regr_intercept(m, CAST(horizon_days AS DOUBLE)) END AS intercept_c
         FROM p GROUP BY provider""",
    "worst_forecasts": HISTORIES
    + """, r AS (SELECT *, row_number() OVER (PARTITION BY horizon_days, provider
                                              ORDER BY abs_error_c DESC, location_id, run_date) AS position
                 FROM det WHERE abs_error_c IS NOT NULL)
         SELECT horizon_days, provider, CAST(position AS INTEGER) AS position, location_id, run_date, target_date,
                forecast_tmax_c, actual_tmax_c, abs_error_c
         FROM r WHERE position <= 10""",
    "pending_forecasts": HISTORIES
    + """SELECT f.location_id, f.provider, f.run_date, f.target_date, f.horizon_days, f.tmax_c FROM fh f
         WHERE NOT EXISTS (SELECT 1 FROM ah a WHERE a.location_id = f.location_id AND a.date = f.target_date)""",
    "overdue_observations": HISTORIES
    + """, p AS (SELECT f.* FROM fh f
                 WHERE NOT EXISTS (SELECT 1 FROM ah a WHERE a.location_id = f.location_id AND a.date = f.target_date)
                   AND f.target_date <= DATE '2029-12-31' - 3)
         SELECT location_id, count(*) AS overdue_rows, count(DISTINCT target_date) AS overdue_days,
                min(target_date) AS oldest_target, max(target_date) AS newest_target
         FROM p GROUP BY location_id""",
    "observation_gaps": HISTORIES
    + """, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2028-01-01', DATE '2030-01-01', INTERVAL 1 DAY) t(d)),
           locs AS (SELECT DISTINCT location_id FROM locations WHERE location_id IS NOT NULL),
           miss AS (SELECT l.location_id, days.day FROM locs l, days
                    WHERE NOT EXISTS (SELECT 1 FROM ah a WHERE a.location_id = l.location_id AND a.date = days.day))
         SELECT location_id, count(*) AS missing_days, min(day) AS first_missing, max(day) AS last_missing
         FROM miss GROUP BY location_id""",
    "ensemble_skill": HISTORIES
    + """, c AS (SELECT location_id, horizon_days, target_date, count(*) AS members, avg(forecast_tmax_c) AS mf,
                        min(actual_tmax_c) AS actual, avg(abs_error_c) AS member_mae
                 FROM det WHERE forecast_tmax_c IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2),
           ph AS (SELECT horizon_days, count(*) AS contests, avg(abs(mf - actual)) AS ensemble_mae_c,
                         avg(member_mae) AS mean_member_mae_c FROM c GROUP BY 1),
           sp AS (SELECT d.horizon_days, d.provider, avg(d.abs_error_c) AS mae_c
                  FROM det d JOIN c USING (location_id, horizon_days, target_date)
                  WHERE d.forecast_tmax_c IS NOT NULL GROUP BY 1, 2),
           b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY horizon_days ORDER BY mae_c, provider) AS rk
                                FROM sp) WHERE rk = 1)
         SELECT ph.horizon_days, ph.contests, ph.ensemble_mae_c, ph.mean_member_mae_c, b.provider AS best_provider,
                b.mae_c AS best_provider_mae_c
         FROM ph JOIN b USING (horizon_days)""",
    "persistence_skill": HISTORIES
    + """, j AS (SELECT d.*, a.tmax_c AS persisted_c FROM det d JOIN ah a
                 ON a.location_id = d.location_id AND a.date + 1 = d.run_date
                 WHERE d.abs_error_c IS NOT NULL),
           g AS (SELECT horizon_days, provider, count(*) AS n, avg(abs_error_c) AS mae_c,
                        avg(abs(persisted_c - actual_tmax_c)) AS persistence_mae_c FROM j GROUP BY 1, 2)
         SELECT *, CASE WHEN persistence_mae_c > 0 THEN 1 - mae_c / persistence_mae_c END AS skill FROM g""",
    "forecast_stability": HISTORIES
    + """, r AS (SELECT *, lag(horizon_days) OVER w AS prev_h, lag(tmax_c) OVER w AS prev_c FROM fh
                 WHERE tmax_c IS NOT NULL
                 WINDOW w AS (PARTITION BY location_id, provider, target_date ORDER BY horizon_days DESC))
         SELECT provider, prev_h AS from_horizon, horizon_days AS to_horizon, count(*) AS pairs,
                avg(abs(tmax_c - prev_c)) AS mean_abs_change_c,
                avg(CASE WHEN abs(tmax_c - prev_c) > 0 THEN 1.0 ELSE 0.0 END) AS changed_share
         FROM r WHERE prev_h = horizon_days + 1 GROUP BY 1, 2, 3""",
    "pairwise_sign_test": HISTORIES
    + """, e AS (SELECT location_id, horizon_days, target_date, provider, abs_error_c FROM det WHERE abs_error_c IS NOT NULL),
           pr AS (SELECT a.horizon_days, a.provider AS provider_a, b.provider AS provider_b, a.abs_error_c AS ea,
                         b.abs_error_c AS eb
                  FROM e a JOIN e b ON a.location_id = b.location_id AND a.horizon_days = b.horizon_days
                   AND a.target_date = b.target_date AND a.provider < b.provider),
           g AS (SELECT horizon_days, provider_a, provider_b, count(*) AS n_common,
                        count(*) FILTER (WHERE ea < eb) AS a_better, count(*) FILTER (WHERE eb < ea) AS b_better,
                        count(*) FILTER (WHERE ea = eb) AS ties, avg(ea - eb) AS mean_diff_c
                 FROM pr GROUP BY 1, 2, 3),
           t AS (SELECT horizon_days, provider_a, provider_b, least(a_better, b_better) AS k, a_better + b_better AS m FROM g),
           p AS (SELECT horizon_days, provider_a, provider_b,
                        CASE WHEN m = 0 THEN 1.0 ELSE least(1.0, 2 * sum(exp(lgamma(m + 1) - lgamma(i + 1)
                             - lgamma(m - i + 1) - m * ln(2)))) END AS p_value
                 FROM t, range(CAST(k + 1 AS BIGINT)) r(i) GROUP BY horizon_days, provider_a, provider_b, m)
         SELECT g.horizon_days, g.provider_a, g.provider_b, g.n_common, g.a_better, g.b_better, g.ties, g.mean_diff_c,
                p.p_value
         FROM g JOIN p USING (horizon_days, provider_a, provider_b)""",
    "dashboard_refresh": HISTORIES + ", " + CLEANED_DETAIL + ", " + SUMMARY
    + """, fn AS (SELECT * FROM fh WHERE tmax_c IS NOT NULL),
           locs AS (SELECT location_id FROM fn UNION SELECT location_id FROM acc UNION SELECT location_id FROM cd
                    UNION SELECT location_id FROM summary_export),
           w AS (SELECT *, min(abs_error_c) OVER (PARTITION BY location_id, target_date) AS best FROM cd),
           wins AS (SELECT DISTINCT location_id, provider FROM w WHERE abs(abs_error_c - best) < 1e-9),
           trend AS (SELECT DISTINCT location_id, provider, target_date FROM cd)
         SELECT 'clean_detailed' AS dataset, count(*) AS rows FROM cd
         UNION ALL SELECT 'provider_universe', count(*) FROM universe
         UNION ALL SELECT 'reconciled_ranking', count(*) FROM recon
         UNION ALL SELECT 'provider_coverage', count(*) FROM universe
         UNION ALL SELECT 'readiness', count(*) FROM locs
         UNION ALL SELECT 'error_trend', count(*) FROM trend
         UNION ALL SELECT 'daily_wins', count(*) FROM wins""",
    "trailing_window": """SELECT * FROM observation_feed
         WHERE CAST(time AS DATE) BETWEEN DATE '2029-06-30' - 30 AND DATE '2029-06-30' - 1""",
    "normalize_observations": """SELECT ingest_seq, location_id, CAST(time AS DATE) AS date, tmax AS tmax_c
         FROM observation_feed WHERE tmax IS NOT NULL AND NOT isnan(tmax)""",
    "observation_rejects": """SELECT *, CASE WHEN tmax IS NULL OR isnan(tmax) THEN 'null_tmax'
           WHEN CAST(time AS DATE) >= landed_on THEN 'not_due' ELSE 'outside_window' END AS reason
         FROM observation_feed
         WHERE tmax IS NULL OR isnan(tmax) OR CAST(time AS DATE) >= landed_on
            OR CAST(time AS DATE) < landed_on - 30""",
    "observation_revisions": HISTORIES
    + """, o AS (SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY ingest_seq) AS first_rn,
                        row_number() OVER (PARTITION BY location_id, date ORDER BY ingest_seq DESC) AS last_rn,
                        count(*) OVER (PARTITION BY location_id, date) AS arrivals,
                        count(DISTINCT tmax_c) OVER (PARTITION BY location_id, date) AS distinct_values
                 FROM acc)
         SELECT f.location_id, f.date, f.arrivals, f.distinct_values, f.tmax_c AS first_tmax_c,
                l.tmax_c AS final_tmax_c, l.tmax_c - f.tmax_c AS change_c, f.landed_on AS first_landed_on,
                l.landed_on AS final_landed_on
         FROM o f JOIN o l ON f.location_id = l.location_id AND f.date = l.date AND l.last_rn = 1
         WHERE f.first_rn = 1 AND f.arrivals >= 2""",
    "forecast_revisions": """
         WITH v AS (SELECT *, CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS v FROM forecast_feed),
         k AS (SELECT location_id, provider, run_date, target_date, horizon_days, count(*) AS n,
                      count(DISTINCT v) + CASE WHEN count(v) < count(*) THEN 1 ELSE 0 END AS nd,
                      max(CASE WHEN first_rn = 1 THEN v END) AS first_v, max(CASE WHEN last_rn = 1 THEN v END) AS last_v
               FROM (SELECT *, row_number() OVER (PARTITION BY location_id, provider, run_date, target_date, horizon_days
                                                  ORDER BY ingest_seq) AS first_rn,
                               row_number() OVER (PARTITION BY location_id, provider, run_date, target_date, horizon_days
                                                  ORDER BY ingest_seq DESC) AS last_rn FROM v)
               GROUP BY 1, 2, 3, 4, 5)
         SELECT provider, horizon_days, count(*) AS keys, count(*) FILTER (WHERE n >= 2) AS repeated_keys,
                count(*) FILTER (WHERE nd >= 2) AS revised_keys,
                avg(CASE WHEN nd >= 2 THEN abs(last_v - first_v) END) AS mean_abs_change_c
         FROM k GROUP BY 1, 2""",
    "landing_delay": """
         WITH d AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) - run_date AS delay,
                           row_number() OVER (PARTITION BY location_id, provider, run_date, target_date, horizon_days
                                              ORDER BY ingest_seq) AS rn
                    FROM forecast_feed)
         SELECT provider, count(*) AS rows, count(*) FILTER (WHERE delay >= 1) AS late_rows,
                CAST(max(delay) AS INTEGER) AS max_delay_days, avg(delay) AS mean_delay_days,
                count(*) FILTER (WHERE rn > 1) AS revisions
         FROM d GROUP BY provider""",
    "observation_landing_delay": """
         WITH d AS (SELECT *, landed_on - CAST(time AS DATE) AS delay_days FROM observation_feed)
         SELECT CAST(delay_days AS INTEGER) AS delay_days, count(*) AS rows,
                count(*) FILTER (WHERE tmax IS NOT NULL AND NOT isnan(tmax) AND delay_days BETWEEN 1 AND 30) AS accepted,
                count(*) / (SELECT count(*) FROM observation_feed) AS share
         FROM d GROUP BY delay_days""",
    "contract_violations": """
         WITH o AS (SELECT location_id, CAST(time AS DATE) AS date, tmax FROM observation_feed)
         SELECT 'forecasts' AS table_name, 'not_null' AS rule, c AS column_name, n AS rows FROM (
           SELECT 'location_id' AS c, count(*) FILTER (WHERE location_id IS NULL) AS n FROM forecast_feed
           UNION ALL SELECT 'provider', count(*) FILTER (WHERE provider IS NULL) FROM forecast_feed
           UNION ALL SELECT 'run_date', count(*) FILTER (WHERE run_date IS NULL) FROM forecast_feed
           UNION ALL SELECT 'target_date', count(*) FILTER (WHERE target_date IS NULL) FROM forecast_feed
           UNION ALL SELECT 'horizon_days', count(*) FILTER (WHERE horizon_days IS NULL) FROM forecast_feed
           UNION ALL SELECT 'tmax_c', count(*) FILTER (WHERE tmax_c IS NULL OR isnan(tmax_c)) FROM forecast_feed)
         UNION ALL
         SELECT 'forecasts', 'primary_key', 'location_id,provider,run_date,target_date,horizon_days',
                coalesce(sum(n) FILTER (WHERE n > 1), 0)
         FROM (SELECT count(*) AS n FROM forecast_feed GROUP BY location_id, provider, run_date, target_date, horizon_days)
         UNION ALL
         SELECT 'actuals', 'not_null', c, n FROM (
           SELECT 'location_id' AS c, count(*) FILTER (WHERE location_id IS NULL) AS n FROM o
           UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM o
           UNION ALL SELECT 'tmax', count(*) FILTER (WHERE tmax IS NULL OR isnan(tmax)) FROM o)
         UNION ALL
         SELECT 'actuals', 'primary_key', 'location_id,date', coalesce(sum(n) FILTER (WHERE n > 1), 0)
         FROM (SELECT count(*) AS n FROM o GROUP BY location_id, date)""",
    "clean_detailed": "WITH " + CLEANED_DETAIL + " SELECT * FROM cd",
    "detailed_rejects": "WITH " + CLEANED_DETAIL + " SELECT line_no, location_id, reason FROM dr2 WHERE reason IS NOT NULL",
    "stored_error_audit": "WITH " + CLEANED_DETAIL
    + """ SELECT line_no, location_id, provider, stored_error_c, abs(forecast_tmax_c - actual_tmax_c) AS computed_error_c,
                 stored_error_c - abs(forecast_tmax_c - actual_tmax_c) AS difference_c
          FROM dr2 WHERE stored_error_c IS NOT NULL AND forecast_tmax_c IS NOT NULL AND actual_tmax_c IS NOT NULL
            AND abs(stored_error_c - abs(forecast_tmax_c - actual_tmax_c)) > 1e-6""",
    "detailed_history": HISTORIES + ", " + CLEANED_DETAIL
    + """, stored AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, provider, run_date, target_date
                                                                   ORDER BY line_no DESC) AS rn FROM cd) WHERE rn = 1)
         SELECT location_id, provider, run_date, target_date, horizon_days, forecast_tmax_c, actual_tmax_c,
                abs_error_c, 'run' AS origin FROM det
         UNION ALL
         SELECT s.location_id, s.provider, s.run_date, s.target_date, CAST(NULL AS INTEGER), s.forecast_tmax_c,
                s.actual_tmax_c, s.abs_error_c, 'stored' FROM stored s
         WHERE NOT EXISTS (SELECT 1 FROM det d WHERE d.location_id = s.location_id AND d.provider = s.provider
                             AND d.run_date IS NOT DISTINCT FROM s.run_date AND d.target_date = s.target_date)""",
    "mae_leaderboard": HISTORIES + ", " + CLEANED_DETAIL
    + """, stored AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, provider, run_date, target_date
                                                                   ORDER BY line_no DESC) AS rn FROM cd) WHERE rn = 1),
           merged AS (
             SELECT provider, abs_error_c FROM det
             UNION ALL
             SELECT s.provider, s.abs_error_c FROM stored s
             WHERE NOT EXISTS (SELECT 1 FROM det d WHERE d.location_id = s.location_id AND d.provider = s.provider
                                 AND d.run_date IS NOT DISTINCT FROM s.run_date AND d.target_date = s.target_date)),
           st AS (SELECT provider, count(*) AS observations_count, avg(abs_error_c) AS mae_c FROM merged GROUP BY 1)
         SELECT CAST(row_number() OVER (ORDER BY mae_c ASC NULLS LAST, provider) AS INTEGER) AS rank, provider,
                observations_count, mae_c FROM st""",
    "provider_universe": "WITH " + CLEANED_DETAIL + ", " + SUMMARY + " SELECT * FROM universe",
    "reconciled_ranking": "WITH " + CLEANED_DETAIL + ", " + SUMMARY + " SELECT * FROM recon",
    "provider_coverage": HISTORIES + ", " + CLEANED_DETAIL + ", " + SUMMARY
    + """, f AS (SELECT location_id, provider, count(*) AS n, max(run_date) AS latest_run, max(target_date) AS latest_target
                 FROM fh WHERE tmax_c IS NOT NULL GROUP BY 1, 2),
           c AS (SELECT location_id, provider, count(*) AS completed FROM cd GROUP BY 1, 2)
         SELECT u.location_id, u.provider, coalesce(f.n, 0) AS forecast_rows, f.latest_run, f.latest_target,
                coalesce(c.completed, 0) AS completed,
                CASE WHEN coalesce(c.completed, 0) > 0 THEN 'Evaluated' WHEN coalesce(f.n, 0) > 0 THEN 'Collecting'
                     ELSE 'No data' END AS status
         FROM universe u LEFT JOIN f USING (location_id, provider) LEFT JOIN c USING (location_id, provider)""",
    "readiness": HISTORIES + ", " + CLEANED_DETAIL + ", " + SUMMARY
    + """, fn AS (SELECT * FROM fh WHERE tmax_c IS NOT NULL),
           locs AS (SELECT location_id FROM fn UNION SELECT location_id FROM acc UNION SELECT location_id FROM cd
                    UNION SELECT location_id FROM summary_export),
           pend AS (SELECT f.location_id, count(*) AS n, min(f.target_date) AS next_target FROM fn f
                    WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.location_id = f.location_id AND a.date = f.target_date)
                    GROUP BY 1),
           x AS (
             SELECT l.location_id,
               (SELECT count(*) FROM fn WHERE fn.location_id = l.location_id) AS forecast_rows,
               (SELECT count(DISTINCT date) FROM acc WHERE acc.location_id = l.location_id) AS actual_days,
               coalesce(p.n, 0) AS pending_rows, p.next_target,
               (SELECT count(DISTINCT provider) FROM cd WHERE cd.location_id = l.location_id) AS evaluated_providers,
               (SELECT count(*) FROM universe u WHERE u.location_id = l.location_id) AS provider_count,
               EXISTS (SELECT 1 FROM recon r WHERE r.location_id = l.location_id) AS ready
             FROM locs l LEFT JOIN pend p USING (location_id))
         SELECT location_id, forecast_rows, actual_days, pending_rows, next_target, evaluated_providers, provider_count,
                ready, CAST(round(evaluated_providers / greatest(provider_count, 1) * 100) AS INTEGER) AS percent
         FROM x""",
    "summary_kpis": HISTORIES + ", " + CLEANED_DETAIL + ", " + SUMMARY
    + """, locs AS (SELECT location_id FROM forecast_feed UNION SELECT location_id FROM observation_feed
                    UNION SELECT location_id FROM detailed_export UNION SELECT location_id FROM summary_export),
           fn AS (SELECT location_id, max(run_date) AS r, max(target_date) AS t FROM fh WHERE tmax_c IS NOT NULL GROUP BY 1),
           an AS (SELECT location_id, max(date) AS d FROM acc GROUP BY 1),
           dn AS (SELECT location_id, count(*) AS n, min(target_date) AS first_evaluated,
                         max(target_date) AS last_evaluated, max(run_date) AS r FROM cd GROUP BY 1),
           pc AS (SELECT location_id, count(*) AS n FROM universe GROUP BY 1),
           best AS (SELECT * FROM recon WHERE rank = 1)
         SELECT l.location_id, b.provider AS best_provider, b.mae_c AS best_mae_c, b.observations_count AS best_observations,
                coalesce(pc.n, 0) AS provider_count, coalesce(dn.n, 0) AS comparison_count, dn.first_evaluated,
                dn.last_evaluated, greatest(fn.r, fn.t, an.d, dn.r) AS latest_data_date
         FROM locs l LEFT JOIN best b USING (location_id) LEFT JOIN pc USING (location_id)
           LEFT JOIN dn USING (location_id) LEFT JOIN fn USING (location_id) LEFT JOIN an USING (location_id)""",
    "write_snapshot": """SELECT location_id, CAST(time AS DATE) AS date, tmax AS tmax_c, ingest_seq,
                DATE '2029-06-30' AS snapshot_date
         FROM observation_feed
         WHERE landed_on = DATE '2029-06-30' AND CAST(time AS DATE) BETWEEN landed_on - 30 AND landed_on - 1
           AND tmax IS NOT NULL AND NOT isnan(tmax)""",
    "leaderboard_history": """
         WITH days AS (SELECT CAST(d AS DATE) AS e FROM range(DATE '2028-01-01', DATE '2030-01-01', INTERVAL 1 DAY) t(d)),
         f AS (SELECT *, CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS v,
                      CAST(timezone('UTC', landed_at) AS DATE) AS land FROM forecast_feed),
         a AS (SELECT location_id, CAST(time AS DATE) AS date, tmax AS v, ingest_seq, landed_on AS land
               FROM observation_feed
               WHERE CAST(time AS DATE) BETWEEN landed_on - 30 AND landed_on - 1 AND tmax IS NOT NULL AND NOT isnan(tmax)),
         fe AS (SELECT * FROM (SELECT days.e, f.*, row_number() OVER (
                   PARTITION BY days.e, location_id, provider, run_date, target_date, horizon_days
                   ORDER BY ingest_seq DESC) AS rn FROM days JOIN f ON f.land <= days.e) WHERE rn = 1),
         ae AS (SELECT * FROM (SELECT days.e, a.*, row_number() OVER (PARTITION BY days.e, location_id, date
                   ORDER BY ingest_seq DESC) AS rn FROM days JOIN a ON a.land <= days.e) WHERE rn = 1),
         d AS (SELECT fe.e, fe.horizon_days, fe.provider, abs(fe.v - ae.v) AS err
               FROM fe JOIN ae ON fe.e = ae.e AND fe.location_id = ae.location_id AND fe.target_date = ae.date),
         s AS (SELECT e, horizon_days, provider, count(*) AS observations_count, avg(err) AS mae_c FROM d GROUP BY 1, 2, 3)
         SELECT e AS evaluation_date, horizon_days, provider,
                CAST(row_number() OVER (PARTITION BY e, horizon_days ORDER BY mae_c ASC NULLS LAST, provider) AS INTEGER) AS rank,
                observations_count, mae_c
         FROM s""",
}


def reference_sql(name: str) -> str:
    return SQL[name]


def reference_sql_all() -> dict[str, str]:
    """Reference SQL of every registered query that has one."""
    from hindcast.plans.diagnosis_sql import DIAGNOSIS_SQL
    from hindcast.plans.payload_sql import PAYLOAD_SQL
    from hindcast.plans.track_record_sql import TRACK_RECORD_SQL

    out = {k: v for k, v in SQL.items() if k != "forecast_history_rows"}
    out.update(PAYLOAD_SQL)
    out.update(TRACK_RECORD_SQL)
    out.update(DIAGNOSIS_SQL)
    return out
