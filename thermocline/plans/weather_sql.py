"""Reference SQL (DuckDB dialect) for the weather-model jobs.

Each constant states, over views named after the raw tables, what the job
of the same name returns. The test suite runs them in DuckDB and compares
with the Spark jobs. Model statistics are computed in exact decimals and
integer hundredths, quantiles with ``quantile_cont``.
"""

AS_OF = "TIMESTAMPTZ '2025-11-18 20:00:00+00'"

_STAGE = """
stage AS (
  SELECT upper(trim(e.icaoId)) AS station_id,
         make_timestamp(e.obsTime * 1000000) AS obs_ts,
         timezone(s.time_zone, to_timestamp(e.obsTime)) AS obs_time_local,
         CAST(timezone(s.time_zone, to_timestamp(e.obsTime)) AS DATE) AS obs_date_local,
         e.temp AS temp_c, e.dewp AS dewpoint_c, e.rawOb AS raw_ob, e.file_path,
         CAST(e.pos AS INTEGER) AS record_pos, e.wdir, e.wspd, e.fltCat AS flt_cat
  FROM (SELECT file_path, pos, r.icaoId, r.obsTime, r.temp, r.dewp, r.rawOb, r.wdir, r.wspd, r.fltCat
        FROM (SELECT file_path, unnest(records) AS r, generate_subscripts(records, 1) - 1 AS pos
              FROM obs_envelopes
              WHERE (lower(product) = 'metar' OR source = 'bootstrap') {env_filter})) e
  JOIN stations s ON s.station_id = upper(trim(e.icaoId))
  WHERE e.obsTime IS NOT NULL AND e.temp IS NOT NULL
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, obs_ts
                                 ORDER BY file_path DESC, record_pos DESC) AS rn FROM stage)
  WHERE rn = 1
),
prog0 AS (
  SELECT *, hour(obs_time_local) AS hour_local,
         CAST(max(temp_c) OVER (PARTITION BY station_id, obs_date_local ORDER BY obs_ts
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(12,4)) AS run_c,
         CAST(max(temp_c) OVER (PARTITION BY station_id, obs_date_local) AS DECIMAL(12,4)) AS fin_c
  FROM dedup
),
prog AS (
  SELECT station_id, obs_ts, obs_date_local, hour_local,
         round(run_c, 2) AS running_max_c, round(fin_c, 2) AS final_max_c,
         round(run_c * 1.8 + 32, 2) AS running_max_f, round(fin_c * 1.8 + 32, 2) AS final_max_f,
         round((fin_c - run_c) * 1.8, 2) AS remaining_delta_f,
         CAST(round((fin_c - run_c) * 1.8, 2) * 100 AS BIGINT) AS rh,
         CAST(round(run_c * 1.8 + 32, 2) * 100 AS BIGINT) AS runh
  FROM prog0
)"""


def _with(env_filter: str = "") -> str:
    return "WITH " + _STAGE.format(env_filter=env_filter)


_HALF_AWAY_MEAN = "(CASE WHEN sum(rh) < 0 THEN -((-2 * sum(rh) + count(*)) // (2 * count(*))) " \
                  "ELSE (2 * sum(rh) + count(*)) // (2 * count(*)) END)"

_MODELS = f""",
hist AS (
  SELECT station_id, hour_local, {_HALF_AWAY_MEAN} AS a, round(quantile_cont(rh, 0.25)) AS q1,
         round(quantile_cont(rh, 0.5)) AS q2, round(quantile_cont(rh, 0.75)) AS q3, count(*) AS n
  FROM prog GROUP BY ALL
),
latest AS (SELECT station_id, max(obs_date_local) AS d FROM prog GROUP BY ALL),
recent AS (
  SELECT p.station_id, p.hour_local, {_HALF_AWAY_MEAN} AS a, round(quantile_cont(rh, 0.25)) AS q1,
         round(quantile_cont(rh, 0.5)) AS q2, round(quantile_cont(rh, 0.75)) AS q3, count(*) AS n
  FROM prog p JOIN latest l USING (station_id)
  WHERE p.obs_date_local >= l.d - INTERVAL 7 DAY
  GROUP BY ALL HAVING count(*) >= 5
),
bucketed AS (
  SELECT *, CASE WHEN runh < 6000 THEN 0 WHEN runh < 7000 THEN 1 ELSE 2 END AS bucket_id FROM prog
),
buckets AS (
  SELECT station_id, hour_local, bucket_id,
         CASE bucket_id WHEN 0 THEN '<60' WHEN 1 THEN '60-69' ELSE '70+' END AS temp_bucket,
         {_HALF_AWAY_MEAN} AS a, round(quantile_cont(rh, 0.25)) AS q1,
         round(quantile_cont(rh, 0.5)) AS q2, round(quantile_cont(rh, 0.75)) AS q3, count(*) AS n
  FROM bucketed GROUP BY ALL HAVING count(*) >= 10
),
shift AS (
  SELECT h.station_id, h.hour_local,
         CAST(coalesce(r.a - h.a, 0) AS DECIMAL(18,0)) * 0.01 AS sa,
         CAST(coalesce(r.q1 - h.q1, 0) AS DECIMAL(18,0)) * 0.01 AS s1,
         CAST(coalesce(r.q2 - h.q2, 0) AS DECIMAL(18,0)) * 0.01 AS s2,
         CAST(coalesce(r.q3 - h.q3, 0) AS DECIMAL(18,0)) * 0.01 AS s3
  FROM hist h LEFT JOIN recent r USING (station_id, hour_local)
),
blend AS (
  SELECT b.station_id, b.hour_local, b.bucket_id, b.temp_bucket,
         round(CAST(b.a AS DECIMAL(18,2)) * 0.01 + 0.3 * CAST(coalesce(s.sa, 0) AS DECIMAL(18,2)), 2) AS avg_remaining,
         round(CAST(b.q1 AS DECIMAL(18,2)) * 0.01 + 0.3 * CAST(coalesce(s.s1, 0) AS DECIMAL(18,2)), 2) AS p25,
         round(CAST(b.q2 AS DECIMAL(18,2)) * 0.01 + 0.3 * CAST(coalesce(s.s2, 0) AS DECIMAL(18,2)), 2) AS median,
         round(CAST(b.q3 AS DECIMAL(18,2)) * 0.01 + 0.3 * CAST(coalesce(s.s3, 0) AS DECIMAL(18,2)), 2) AS p75,
         b.n AS hist_samples
  FROM buckets b LEFT JOIN shift s USING (station_id, hour_local)
)"""

STAGE_OBSERVATIONS = _with() + """
SELECT station_id, obs_ts, obs_time_local, obs_date_local, temp_c, dewpoint_c, raw_ob, file_path, record_pos
FROM stage"""

DEDUPE_OBSERVATIONS = _with() + """
SELECT station_id, obs_ts, obs_time_local, obs_date_local, temp_c, dewpoint_c, raw_ob, file_path FROM dedup"""

INTRADAY_PROGRESSION = _with() + """
SELECT station_id, obs_ts, obs_date_local, hour_local, running_max_c, final_max_c, running_max_f,
       final_max_f, remaining_delta_f FROM prog"""

HOUR_MODEL = _with() + _MODELS + """
SELECT station_id, hour_local, a / 100.0 AS avg_remaining, q1 / 100.0 AS p25, q2 / 100.0 AS median,
       q3 / 100.0 AS p75, n AS samples FROM hist"""

RECENT_HOUR_MODEL = _with() + _MODELS + """
SELECT station_id, hour_local, a / 100.0 AS avg_remaining, q1 / 100.0 AS p25, q2 / 100.0 AS median,
       q3 / 100.0 AS p75, n AS samples FROM recent"""

BUCKET_MODEL = _with() + _MODELS + """
SELECT station_id, hour_local, bucket_id, temp_bucket, a / 100.0 AS avg_remaining, q1 / 100.0 AS p25,
       q2 / 100.0 AS median, q3 / 100.0 AS p75, n AS hist_samples FROM buckets"""

RECENCY_SHIFT = _with() + _MODELS + """
SELECT station_id, hour_local, sa AS avg_shift, s1 AS p25_shift, s2 AS median_shift, s3 AS p75_shift
FROM shift"""

BLEND_MODEL = _with() + _MODELS + """
SELECT * FROM blend"""

_CONTRACTS = f""",
ev AS (
  SELECT *, try_strptime(regexp_extract(event_ticker, '-(\\d{{2}}[A-Z]{{3}}\\d{{2}})$', 1), '%y%b%d')::DATE AS event_date
  FROM market_events
  WHERE try_strptime(collected_at_utc, '%Y-%m-%dT%H:%M:%SZ') <= CAST({AS_OF} AS TIMESTAMP)
),
ct AS (
  SELECT * FROM market_contracts
  WHERE try_strptime(collected_at_utc, '%Y-%m-%dT%H:%M:%SZ') <= CAST({AS_OF} AS TIMESTAMP)
),
ct_latest AS (
  SELECT DISTINCT c.* FROM ct c
  JOIN (SELECT event_ticker, max(collected_at_utc) AS m FROM ct GROUP BY ALL) l
    ON c.event_ticker = l.event_ticker AND c.collected_at_utc = l.m
),
last_ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_ticker ORDER BY collected_at_utc DESC) AS rn
                 FROM ev WHERE event_date IS NOT NULL) WHERE rn = 1
),
today AS (
  SELECT s.station_id, e.* FROM last_ev e JOIN stations s ON s.series_ticker = e.series_ticker
  WHERE e.event_date = CAST(timezone(s.time_zone, {AS_OF}) AS DATE)
),
nested AS (
  SELECT station_id, event_date, event_ticker, mk.ticker AS market_ticker, mk.yes_sub_title,
         mk.strike_type, mk.floor_strike, mk.cap_strike
  FROM (SELECT station_id, event_date, event_ticker, unnest(markets) AS mk FROM today WHERE len(markets) > 0)
),
listed AS (
  SELECT t.station_id, t.event_date, t.event_ticker, c.ticker AS market_ticker, c.yes_sub_title,
         c.strike_type, c.floor_strike, c.cap_strike
  FROM today t JOIN ct_latest c ON c.event_ticker = t.event_ticker
  WHERE len(t.markets) = 0
),
contracts AS (SELECT * FROM nested UNION ALL SELECT * FROM listed)"""

MARKET_WEATHER_LOOKUP_BUILD = _with(
    f"AND (source = 'bootstrap' OR try_strptime(ingest_ts_utc, '%Y-%m-%dT%H:%M:%SZ') <= CAST({AS_OF} AS TIMESTAMP))"
) + _MODELS + _CONTRACTS + """
SELECT c.station_id, c.event_date, c.event_ticker, c.market_ticker, c.yes_sub_title, c.strike_type,
       c.floor_strike, c.cap_strike, b.hour_local, b.bucket_id, b.temp_bucket, b.avg_remaining, b.p25,
       b.median, b.p75, b.hist_samples
FROM contracts c JOIN blend b USING (station_id)"""

DAILY_RANGE = _with() + """
SELECT station_id, obs_date_local, CAST(round_even(max(temp_c), 0) AS INTEGER) AS high_c,
       CAST(round_even(min(temp_c), 0) AS INTEGER) AS low_c,
       CAST(trunc(max(temp_c) * 9 / 5 + 32 + 0.5) AS INTEGER) AS high_f,
       CAST(trunc(min(temp_c) * 9 / 5 + 32 + 0.5) AS INTEGER) AS low_f, count(*) AS obs_count
FROM dedup GROUP BY ALL"""

OBSERVATION_CONTEXT = _with() + """
SELECT station_id, obs_ts, obs_date_local, temp_c, CAST(trunc(temp_c * 9 / 5 + 32 + 0.5) AS INTEGER) AS temp_f,
       dewpoint_c, CAST(trunc(dewpoint_c * 9 / 5 + 32 + 0.5) AS INTEGER) AS dewpoint_f, wdir, wspd, flt_cat,
       max(temp_c) OVER w AS day_high_c, min(temp_c) OVER w AS day_low_c, count(*) OVER w AS day_count,
       timezone('America/New_York', to_timestamp(epoch(obs_ts))) AS time_eastern,
       timezone('America/Los_Angeles', to_timestamp(epoch(obs_ts))) AS time_pacific
FROM dedup
WINDOW w AS (PARTITION BY station_id, obs_date_local ORDER BY obs_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ROUTE_ENVELOPES = """
WITH env AS (
  SELECT *, CASE WHEN source = 'bootstrap' THEN 'METAR'
                 WHEN lower(trim(product)) = 'metar' THEN 'METAR'
                 WHEN lower(trim(product)) = 'taf' THEN 'TAF' ELSE 'UNKNOWN' END AS kind
  FROM obs_envelopes
),
recs AS (
  SELECT file_path, kind, unnest(records) AS r, CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_pos
  FROM env WHERE kind <> 'UNKNOWN'
)
SELECT file_path, kind, record_pos, upper(trim(r.icaoId)) AS icao_id,
       CASE WHEN kind = 'METAR' THEN make_timestamp(r.obsTime * 1000000)
            ELSE CAST(try_cast(r.issueTime AS TIMESTAMPTZ) AS TIMESTAMP) END AS record_ts,
       CASE WHEN kind = 'METAR' THEN r.rawOb ELSE r.rawTAF END AS raw_text
FROM recs
UNION ALL
SELECT file_path, kind, -1, NULL, NULL, NULL FROM env WHERE kind = 'UNKNOWN'"""
