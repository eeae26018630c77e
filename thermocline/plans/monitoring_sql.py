"""Reference SQL (DuckDB dialect) for the fleet health jobs."""

_ISSUES = """list_filter([CASE WHEN cpu_percent >= 85 THEN 'cpu' END,
                      CASE WHEN memory_percent >= 85 THEN 'memory' END,
                      CASE WHEN disk_percent >= 85 THEN 'disk' END], lambda x: x IS NOT NULL)"""

HOST_HEALTH_CHECK = f"""
SELECT host, CAST(ts AS TIMESTAMP) AS ts, cpu_percent, memory_percent, disk_percent, {_ISSUES} AS issues,
       CASE WHEN len({_ISSUES}) = 0 THEN 'healthy' ELSE 'warning' END AS status
FROM host_metrics"""

HOST_HEALTH_HOURLY = f"""
WITH s AS (SELECT DISTINCT host, CAST(ts AS TIMESTAMP) AS ts, cpu_percent, memory_percent, disk_percent
           FROM host_metrics),
checks AS (
  SELECT unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS check_ts
  FROM s
),
cand AS (
  SELECT c.check_ts, s.*, row_number() OVER (
           PARTITION BY c.check_ts, s.host
           ORDER BY s.ts DESC, s.cpu_percent DESC NULLS LAST, s.memory_percent DESC NULLS LAST,
                    s.disk_percent DESC NULLS LAST) AS rn
  FROM checks c JOIN s ON s.ts > c.check_ts - INTERVAL 1 HOUR AND s.ts <= c.check_ts
)
SELECT check_ts, host, ts, cpu_percent, memory_percent, disk_percent, {_ISSUES} AS issues,
       CASE WHEN len({_ISSUES}) = 0 THEN 'healthy' ELSE 'warning' END AS status
FROM cand WHERE rn = 1"""
