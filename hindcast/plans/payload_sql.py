"""Reference SQL for payload flattening, stated with DuckDB's JSON functions.

An independent statement of the flattening rules: bodies are read with
``json_valid``/``json_extract`` element by element, items are numbered
with ``range`` and each horizon's outcome is an aggregate over its
items. Used by the tests only.
"""

from __future__ import annotations

# JSON leaves as the flattening reads them: decimal numbers (white space
# allowed) and yyyy-mm-dd dates.
NUM_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DATE_RE = r"\d{4}-\d{2}-\d{2}"

def _payload_items(enabled_only: bool = True) -> str:
    """Items of the payloads: position, completeness, readability, day and temperature."""
    registry = (
        "AND provider IN (SELECT provider FROM provider_registry WHERE coalesce(enabled, true))" if enabled_only else ""
    )
    return f"""
WITH p AS (
  SELECT DISTINCT payload_id, location_id, provider, run_date, ingest_seq,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j
  FROM provider_payloads
  WHERE provider IN ('open-meteo', 'weatherapi', 'openweathermap', 'visualcrossing', 'tomorrow')
    {registry}),
a AS (
  SELECT *,
    CASE provider
      WHEN 'open-meteo' THEN json_extract(j, '$.daily.time')
      WHEN 'weatherapi' THEN json_extract(j, '$.forecast.forecastday')
      WHEN 'openweathermap' THEN json_extract(j, '$.daily')
      WHEN 'visualcrossing' THEN json_extract(j, '$.days')
      ELSE json_extract(j, '$.data.timelines[0].intervals') END AS arr,
    json_extract(j, '$.daily.temperature_2m_max') AS temps
  FROM p),
s AS (
  SELECT *,
    CASE WHEN arr IS NULL OR json_type(arr) <> 'ARRAY' OR json_array_length(arr) = 0
              OR (provider = 'open-meteo' AND (temps IS NULL OR json_type(temps) <> 'ARRAY')) THEN 'bad_body'
         WHEN provider = 'open-meteo' AND json_array_length(arr) <> json_array_length(temps) THEN 'length_mismatch'
         ELSE 'ok' END AS state
  FROM a),
e AS (
  SELECT s.payload_id, s.location_id, s.provider, s.run_date, s.ingest_seq, s.state, i + 1 AS pos,
    json_extract(s.arr, '$[' || i || ']') AS el,
    CASE WHEN s.provider = 'open-meteo' THEN json_extract(s.temps, '$[' || i || ']') END AS om_t
  FROM s, range(CAST(CASE WHEN s.state = 'ok' THEN json_array_length(s.arr) ELSE 0 END AS BIGINT)) r(i)),
f AS (
  SELECT *,
    CASE provider
      WHEN 'open-meteo' THEN el
      WHEN 'weatherapi' THEN json_extract(el, '$.date')
      WHEN 'openweathermap' THEN json_extract(el, '$.dt')
      WHEN 'visualcrossing' THEN json_extract(el, '$.datetime')
      ELSE json_extract(el, '$.startTime') END AS d,
    CASE provider
      WHEN 'open-meteo' THEN om_t
      WHEN 'weatherapi' THEN json_extract(el, '$.day.maxtemp_c')
      WHEN 'openweathermap' THEN json_extract(el, '$.temp.max')
      WHEN 'visualcrossing' THEN json_extract(el, '$.tempmax')
      ELSE json_extract(el, '$.values.temperatureMax') END AS t
  FROM e),
g AS (
  SELECT *,
    d IS NOT NULL AND json_type(d) <> 'NULL' AS has_d,
    t IS NOT NULL AND json_type(t) <> 'NULL' AS has_t,
    CASE WHEN t IS NULL OR json_type(t) = 'NULL' THEN NULL
         WHEN json_type(t) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(t, '$') AS DOUBLE)
         WHEN json_type(t) = 'VARCHAR' AND regexp_matches(json_extract_string(t, '$'), '{NUM_RE}')
              THEN TRY_CAST(trim(json_extract_string(t, '$')) AS DOUBLE) END AS t_num,
    CASE WHEN d IS NULL OR json_type(d) = 'NULL' THEN NULL
         WHEN json_type(d) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(d, '$') AS DOUBLE)
         WHEN json_type(d) = 'VARCHAR' AND regexp_matches(json_extract_string(d, '$'), '{NUM_RE}')
              THEN TRY_CAST(trim(json_extract_string(d, '$')) AS DOUBLE) END AS d_num,
    CASE WHEN json_type(d) = 'VARCHAR' THEN json_extract_string(d, '$') END AS d_text
  FROM f),
items AS (
  SELECT payload_id, location_id, provider, run_date, ingest_seq, state, pos,
    CASE WHEN provider = 'open-meteo' THEN true ELSE has_d AND has_t END AS complete,
    CASE provider
      WHEN 'openweathermap' THEN DATE '1970-01-01' + CAST(floor(d_num / 86400) AS INTEGER)
      WHEN 'tomorrow' THEN CASE WHEN regexp_full_match(substr(d_text, 1, 10), '{DATE_RE}') THEN TRY_CAST(substr(d_text, 1, 10) AS DATE) END
      ELSE CASE WHEN regexp_full_match(d_text, '{DATE_RE}') THEN TRY_CAST(d_text AS DATE) END END AS target_date,
    t_num AS tmax_c,
    has_t AND t_num IS NULL AS bad_text
  FROM g),
flagged AS (
  SELECT *, (provider <> 'open-meteo' AND complete AND (target_date IS NULL OR bad_text)) AS bad,
            (provider = 'open-meteo' AND target_date IS NULL) AS bad_date
  FROM items)
"""

def _outcomes(horizons=(1, 3, 7)) -> str:
    """One row per enabled payload and horizon: record temperature or reject reason."""
    hs = ", ".join(f"({h})" for h in horizons)
    return _payload_items() + f""",
hz AS (SELECT * FROM (VALUES {hs}) v(h)),
ph AS (SELECT s.payload_id, s.location_id, s.provider, s.run_date, s.ingest_seq, s.state, hz.h FROM s, hz),
seen AS (
  SELECT ph.payload_id, ph.h, x.pos, x.complete, x.bad, x.bad_text, x.bad_date, x.target_date, x.tmax_c,
         x.target_date = ph.run_date + ph.h AS hit
  FROM ph JOIN flagged x ON x.payload_id = ph.payload_id
  WHERE x.provider = 'open-meteo' OR x.pos <= ph.h + 1),
agg AS (
  SELECT payload_id, h,
    bool_or(bad_date) AS any_bad_date,
    bool_or(complete AND bad) AS any_bad,
    count(*) FILTER (WHERE complete) AS n_complete,
    arg_min(pos, pos) FILTER (WHERE complete AND hit) AS match_pos
  FROM seen GROUP BY 1, 2),
m AS (
  SELECT a.*, s.tmax_c AS match_t, s.bad_text AS match_bad_text
  FROM agg a LEFT JOIN seen s ON s.payload_id = a.payload_id AND s.h = a.h AND s.pos = a.match_pos)
SELECT ph.payload_id, ph.location_id, ph.provider, ph.run_date, ph.ingest_seq, ph.run_date + ph.h AS target_date,
       CAST(ph.h AS INTEGER) AS horizon_days,
  CASE WHEN ph.state <> 'ok' THEN ph.state
       WHEN m.any_bad_date OR m.any_bad OR coalesce(m.match_bad_text, false) THEN 'bad_value'
       WHEN coalesce(m.n_complete, 0) = 0 THEN 'no_items'
       WHEN m.match_pos IS NULL THEN 'no_target' END AS reason,
  CASE WHEN ph.state = 'ok' AND NOT (m.any_bad_date OR m.any_bad OR coalesce(m.match_bad_text, false))
       AND m.match_pos IS NOT NULL THEN m.match_t END AS tmax_c
FROM ph LEFT JOIN m ON m.payload_id = ph.payload_id AND m.h = ph.h
"""


def _flatten(provider: str, n: int = 4) -> str:
    extra = ", bad_text AS bad_value" if provider == "open-meteo" else ""
    return _payload_items(enabled_only=False) + f""",
seen AS (SELECT * FROM flagged WHERE provider = '{provider}'
         AND (provider NOT IN ('openweathermap', 'visualcrossing', 'tomorrow') OR pos <= {n})),
rej AS (
  SELECT payload_id FROM s WHERE provider = '{provider}' AND state <> 'ok'
  UNION
  SELECT payload_id FROM seen GROUP BY payload_id
  HAVING bool_or(bad_date) OR bool_or(complete AND bad) OR count(*) FILTER (WHERE complete) = 0)
SELECT payload_id, location_id, provider, run_date, CAST(pos AS INTEGER) AS pos, target_date, tmax_c{extra}
FROM seen WHERE complete AND payload_id NOT IN (SELECT payload_id FROM rej)
"""


PAYLOAD_SQL = {
    "forecast_ingest": """SELECT location_id, provider, run_date, target_date, horizon_days, tmax_c FROM (
      SELECT *, row_number() OVER (PARTITION BY location_id, provider, run_date, horizon_days ORDER BY ingest_seq DESC) AS rn
      FROM (""" + _outcomes((3,)) + """) WHERE reason IS NULL) WHERE rn = 1""",
    **{f"flatten_{p.replace('-', '_')}": _flatten(p) for p in
       ("open-meteo", "weatherapi", "openweathermap", "visualcrossing", "tomorrow")},
}


def _daily_cycle(start: str = "2029-06-30") -> str:
    """MAE snapshot of the first day with a record: feed landed by the day plus the day's records."""
    day = f"(SELECT min(run_date) FROM o WHERE reason IS NULL AND run_date >= DATE '{start}')"
    return f"""
WITH o AS ({_outcomes((3,))}),
rec AS (SELECT * FROM (
          SELECT location_id, provider, run_date, target_date, horizon_days, tmax_c,
                 row_number() OVER (PARTITION BY location_id, provider, run_date, target_date, horizon_days
                                    ORDER BY ingest_seq DESC) AS rn
          FROM o WHERE reason IS NULL AND run_date = {day}) WHERE rn = 1),
fe AS (SELECT * FROM (
         SELECT location_id, provider, run_date, target_date, horizon_days,
                CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS tmax_c,
                row_number() OVER (PARTITION BY location_id, provider, run_date, target_date, horizon_days
                                   ORDER BY ingest_seq DESC) AS rn
         FROM forecast_feed WHERE CAST(timezone('UTC', landed_at) AS DATE) <= {day}) WHERE rn = 1),
fh AS (SELECT location_id, provider, run_date, target_date, horizon_days, tmax_c FROM rec
       UNION ALL
       SELECT f.location_id, f.provider, f.run_date, f.target_date, f.horizon_days, f.tmax_c FROM fe f
       WHERE NOT EXISTS (SELECT 1 FROM rec r WHERE r.location_id = f.location_id AND r.provider = f.provider
                           AND r.run_date = f.run_date AND r.target_date = f.target_date
                           AND r.horizon_days = f.horizon_days)),
acc AS (SELECT ingest_seq, location_id, CAST(time AS DATE) AS date, tmax AS tmax_c FROM observation_feed
        WHERE landed_on <= {day} AND CAST(time AS DATE) BETWEEN landed_on - 30 AND landed_on - 1
          AND tmax IS NOT NULL AND NOT isnan(tmax)),
ah AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY ingest_seq DESC) AS rn
                      FROM acc) WHERE rn = 1),
det AS (SELECT f.provider, abs(f.tmax_c - a.tmax_c) AS e FROM fh f
        JOIN ah a ON f.location_id = a.location_id AND f.target_date = a.date)
SELECT provider, {day} AS evaluation_run_date, avg(e) AS mae_c, CAST(count(*) AS INTEGER) AS observations_count
FROM det GROUP BY provider
"""


PAYLOAD_SQL["daily_cycle"] = _daily_cycle()
