"""Reference SQL (DuckDB dialect) for the sensor-feed jobs."""

_FILE_TIME = "try_strptime(regexp_extract({f}, '(\\d{{8}}_\\d{{2}})00\\.nc$', 1), '%Y%m%d_%H')"


def _base(as_of: str | None = None) -> str:
    avail = "" if as_of is None else (
        f"WHERE {_FILE_TIME.format(f='source_file')} + INTERVAL 1 HOUR <= TIMESTAMP '{as_of}'")
    return f"""
WITH r AS (
  SELECT *, CASE WHEN scale_factor IS NOT NULL THEN temperature * scale_factor + coalesce(add_offset, 0)
                 ELSE temperature END AS v,
         lower(trim(units)) AS u
  FROM sensor_readings {avail}
),
med AS (SELECT source_file, median(abs(v)) AS m FROM r WHERE v IS NOT NULL GROUP BY ALL),
norm AS (
  SELECT r.source_file, r.stationId, r.observationTime,
         CASE WHEN u IN ('k', 'kelvin') OR contains(u, 'kelvin') THEN v - 273.15
              WHEN u IN ('c', 'degc', 'celsius', 'degree_celsius', 'degrees_celsius') OR contains(u, 'celsius') THEN v
              WHEN m > 200 THEN v - 273.15 WHEN m > 80 THEN v / 10 ELSE v END AS temp_c
  FROM r LEFT JOIN med USING (source_file)
),
sites AS (
  SELECT DISTINCT site, station_id, time_zone FROM (
    SELECT upper(trim(station_id)) AS site, station_id, time_zone FROM stations
    UNION ALL
    SELECT upper(trim(unnest(sensor_aliases))) AS site, station_id, time_zone FROM stations)
),
loc AS (
  SELECT n.source_file, s.station_id, make_timestamp(n.observationTime * 1000000) AS observation_ts,
         CAST(date_trunc('minute', timezone(s.time_zone, to_timestamp(n.observationTime))) AS DATE) AS obs_date_local,
         date_trunc('minute', timezone(s.time_zone, to_timestamp(n.observationTime))) AS valid,
         CAST(floor(n.temp_c * 9 / 5 + 32 + 0.5) AS INTEGER) AS temp_f,
         upper(trim(n.stationId)) AS site, n.observationTime
  FROM norm n JOIN sites s ON s.site = upper(trim(n.stationId))
),
day AS (
  SELECT station_id, obs_date_local, valid, temp_f, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, valid
                                 ORDER BY source_file DESC, observationTime DESC, site DESC) AS rn FROM loc)
  WHERE rn = 1
)"""


NORMALIZE_SENSOR_UNITS = _base() + """
SELECT source_file, stationId, observationTime, temp_c FROM norm"""

LOCALIZE_READINGS = _base() + """
SELECT source_file, station_id, observation_ts, obs_date_local, valid, temp_f FROM loc"""

MERGE_SNAPSHOTS = _base() + """
SELECT * FROM day"""

SENSOR_5MIN_INGEST = MERGE_SNAPSHOTS

DAILY_PEAK = _base() + """,
hi AS (SELECT station_id, obs_date_local, max(temp_f) AS high_f, count(*) AS rows_scanned FROM day GROUP BY ALL)
SELECT h.station_id, h.obs_date_local, h.high_f,
       count(*) FILTER (WHERE d.temp_f = h.high_f) AS occurrence_count,
       list_sort(list(d.valid) FILTER (WHERE d.temp_f = h.high_f)) AS high_times,
       max(d.valid) FILTER (WHERE d.temp_f = h.high_f) AS latest_high_time, h.rows_scanned
FROM hi h JOIN day d USING (station_id, obs_date_local)
WHERE h.high_f IS NOT NULL
GROUP BY h.station_id, h.obs_date_local, h.high_f, h.rows_scanned"""

TREND_SUMMARY = _base("2025-11-18 22:00:00") + """,
today AS (
  SELECT d.* FROM day d JOIN stations s USING (station_id)
  WHERE d.obs_date_local = CAST(timezone(s.time_zone, TIMESTAMPTZ '2025-11-18 22:00:00+00') AS DATE)
    AND d.temp_f IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY valid DESC) AS rn FROM today)
SELECT station_id, any_value(obs_date_local) AS obs_date_local, max(valid) AS latest_valid,
       arg_max(temp_f, valid) AS latest_temp_f, max(temp_f) AS day_high_f,
       list(temp_f ORDER BY valid) FILTER (WHERE rn <= 12) AS recent_temps_f
FROM ranked GROUP BY station_id"""

SENSOR_DAY_FINALIZE = _base("2025-11-19 08:30:00") + """
SELECT d.* FROM day d JOIN stations s USING (station_id)
WHERE d.obs_date_local < CAST(timezone(s.time_zone, TIMESTAMPTZ '2025-11-19 08:30:00+00') AS DATE)"""

NEWEST_SOURCE_FILES = f"""
WITH files AS (
  SELECT DISTINCT source_file, regexp_extract(source_file, '^mesonet/([^/]+)/', 1) AS feed,
         {_FILE_TIME.format(f='source_file')} AS t
  FROM sensor_readings
),
polls AS (
  SELECT unnest(generate_series(min(t), max(t) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS poll_ts FROM files
),
listed AS (
  SELECT p.poll_ts, f.feed, f.source_file,
         row_number() OVER (PARTITION BY p.poll_ts, f.feed ORDER BY f.t DESC, f.source_file DESC) AS rk
  FROM polls p JOIN files f ON f.t + INTERVAL 1 HOUR <= p.poll_ts
)
SELECT poll_ts, feed, source_file, CAST(rk AS INTEGER) AS file_rank FROM listed WHERE rk <= 2"""

COMPARE_DAILY_HIGHS = _base() + f""",
versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, valid, source_file
                                 ORDER BY observationTime DESC, site DESC) AS rn FROM loc) WHERE rn = 1
),
snaps AS (SELECT DISTINCT station_id, obs_date_local, source_file,
                 {_FILE_TIME.format(f='source_file')} + INTERVAL 1 HOUR AS snap_ts FROM loc),
at_snap AS (
  SELECT * FROM (
    SELECT s.station_id, s.obs_date_local, s.source_file, s.snap_ts, v.temp_f,
           row_number() OVER (PARTITION BY s.station_id, s.obs_date_local, s.source_file, v.valid
                              ORDER BY v.source_file DESC) AS k
    FROM snaps s JOIN versions v ON v.station_id = s.station_id AND v.obs_date_local = s.obs_date_local
                                AND v.source_file <= s.source_file) WHERE k = 1
),
snap_hi AS (
  SELECT station_id, obs_date_local, source_file, snap_ts, max(temp_f) AS sensor_high_f FROM at_snap GROUP BY ALL
),
sensor AS (
  SELECT h.station_id, h.obs_date_local, h.source_file, h.snap_ts, h.sensor_high_f,
         count(a.temp_f) AS occurrence_count
  FROM snap_hi h LEFT JOIN at_snap a ON a.station_id = h.station_id AND a.obs_date_local = h.obs_date_local
                                    AND a.source_file = h.source_file AND a.temp_f = h.sensor_high_f
  GROUP BY ALL
),
stage AS (
  SELECT upper(trim(e.icaoId)) AS station_id, e.obsTime, e.temp, e.file_path, e.pos, e.ingest_ts,
         CAST(timezone(s.time_zone, to_timestamp(e.obsTime)) AS DATE) AS obs_date_local
  FROM (SELECT file_path, pos, ingest_ts, r.icaoId, r.obsTime, r.temp
        FROM (SELECT file_path, try_strptime(ingest_ts_utc, '%Y-%m-%dT%H:%M:%SZ') AS ingest_ts,
                     unnest(records) AS r, generate_subscripts(records, 1) AS pos
              FROM obs_envelopes WHERE lower(product) = 'metar' OR source = 'bootstrap')) e
  JOIN stations s ON s.station_id = upper(trim(e.icaoId))
  WHERE e.obsTime IS NOT NULL AND e.temp IS NOT NULL
),
known AS (
  SELECT s.station_id, s.obs_date_local, s.source_file, o.temp,
         row_number() OVER (PARTITION BY s.station_id, s.obs_date_local, s.source_file, o.obsTime
                            ORDER BY o.file_path DESC, o.pos DESC) AS rn
  FROM sensor s JOIN stage o ON o.station_id = s.station_id AND o.obs_date_local = s.obs_date_local
                            AND o.ingest_ts <= s.snap_ts
),
official AS (
  SELECT station_id, obs_date_local, source_file,
         CAST(trunc(max(temp) * 9 / 5 + 32 + 0.5) AS INTEGER) AS official_high_f
  FROM known WHERE rn = 1 GROUP BY ALL
)
SELECT s.station_id, s.obs_date_local, s.source_file, s.sensor_high_f, s.occurrence_count,
       o.official_high_f, s.sensor_high_f - o.official_high_f AS diff_f
FROM sensor s JOIN official o USING (station_id, obs_date_local, source_file)
WHERE s.sensor_high_f IS NOT NULL"""
