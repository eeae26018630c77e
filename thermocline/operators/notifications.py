"""Chat outbox: one ``(kind, key, text)`` row per message, keyed so replays never duplicate.

Times are shown in UTC, Eastern and Pacific; missing values read ``N/A``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.functions.timeutil import instant_of_wall, local_wall
from thermocline.operators.sensors import file_time

OUTBOX_COLUMNS = ["kind", "key", "text"]


def na(c: str | Column) -> Column:
    """A value as text, ``N/A`` when missing or blank."""
    v = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.coalesce(F.nullif(F.trim(v), F.lit("")), F.lit("N/A"))


def three_zones(ts: str | Column) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    fmt = "yyyy-MM-dd HH:mm"
    return na(F.when(t.isNotNull(), F.concat(
        F.date_format(t, fmt), F.lit(" UTC / "),
        F.date_format(local_wall(t, F.lit("America/New_York")), fmt), F.lit(" ET / "),
        F.date_format(local_wall(t, F.lit("America/Los_Angeles")), fmt), F.lit(" PT"))))


def brief_messages(briefs: DataFrame) -> DataFrame:
    text = F.concat(
        F.col("kind"), F.lit(" "), na("station_id"), F.lit(" at "), three_zones("latest_ts"), F.lit("\n"),
        na("latest_raw"), F.lit("\nDay so far ("), na("obs_date_local"), F.lit("): high "), na("day_high_c"),
        F.lit(" C, low "), na("day_low_c"), F.lit(" C, "), na("day_count"), F.lit(" observations"))
    return briefs.select(F.lower("kind").alias("kind"), F.col("file_path").alias("key"), text.alias("text"))


def unknown_product_messages(routed: DataFrame) -> DataFrame:
    u = routed.filter(F.col("kind") == "UNKNOWN")
    return u.select(F.lit("unknown_product").alias("kind"), F.col("file_path").alias("key"),
                    F.concat(F.lit("Unrecognised product file "), F.col("file_path")).alias("text"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    text = F.concat(
        F.lit("Sensor spike at "), na("station_id"), F.lit(" on "), na("obs_date_local"), F.lit(": sensor high "),
        na("sensor_high_f"), F.lit(" F seen "), na("occurrence_count"), F.lit(" time(s) vs official "),
        na("official_high_f"), F.lit(" F ("), na("reason"), F.lit("), delivered "),
        three_zones(file_time(F.col("source_file")) + F.expr("INTERVAL 1 HOUR")))
    key = F.concat_ws("|", "station_id", F.col("obs_date_local").cast("string"), "source_file")
    return alerts.select(F.lit("spike_alert").alias("kind"), key.alias("key"), text.alias("text"))


def trend_messages(trends: DataFrame) -> DataFrame:
    """``trends`` carry their station's ``time_zone``."""
    latest = instant_of_wall(F.col("latest_valid"), F.col("time_zone"))
    text = F.concat(
        F.lit("Trend "), na("station_id"), F.lit(" "), na("obs_date_local"), F.lit(": latest "),
        na("latest_temp_f"), F.lit(" F at "), three_zones(latest), F.lit(", high "), na("day_high_f"),
        F.lit(" F, last readings "), na(F.array_join(F.transform("recent_temps_f", lambda x: x.cast("string")), ", ")))
    key = F.concat_ws("|", "station_id", F.col("obs_date_local").cast("string"))
    return trends.select(F.lit("trend").alias("kind"), key.alias("key"), text.alias("text"))


def forecast_messages(edges: DataFrame) -> DataFrame:
    """``edges`` carry the issue time of their discussion, ``issued_at_utc``."""
    line = F.concat(na("label"), F.lit(": fair "), na("fair_cents"), F.lit("c vs mid "), na("mid_cents"),
                    F.lit("c (edge "), na("edge_cents"), F.lit(")"))
    grouped = edges.groupBy("station", "target_event_date", "reply_id").agg(
        F.max("issued_at_utc").alias("_issued"), F.array_join(F.sort_array(F.collect_list(line)), "\n").alias("_lines"))
    text = F.concat(F.lit("Forecast for "), na("station"), F.lit(" on "), na("target_event_date"), F.lit(", issued "),
                    three_zones("_issued"), F.lit("\n"), F.col("_lines"))
    key = F.concat_ws("|", "station", F.col("target_event_date").cast("string"), F.col("reply_id").cast("string"))
    return grouped.select(F.lit("forecast").alias("kind"), key.alias("key"), text.alias("text"))


def health_messages(checks: DataFrame) -> DataFrame:
    w = checks.filter(F.col("status") == "warning")
    text = F.concat(F.lit("Host "), na("host"), F.lit(" warning at "), three_zones("check_ts"), F.lit(": "),
                    F.array_join("issues", ", "), F.lit(" (cpu "), na("cpu_percent"), F.lit("%, memory "),
                    na("memory_percent"), F.lit("%, disk "), na("disk_percent"), F.lit("%)"))
    key = F.concat_ws("|", "host", F.col("check_ts").cast("string"))
    return w.select(F.lit("health").alias("kind"), key.alias("key"), text.alias("text"))


def general_alerts(events: DataFrame) -> DataFrame:
    """Any event worth a look, given as ``key`` and ``message``."""
    return events.select(F.lit("alert").alias("kind"), "key", F.concat(F.lit("Alert:\n"), na("message")).alias("text"))


def missing_report_events(failed_runs: DataFrame) -> DataFrame:
    """Climate report runs that found no report for the day before, as alert events."""
    day = F.date_sub("run_date", 1).cast("string")
    return failed_runs.select(
        F.concat_ws("|", F.lit("climate_report"), "station", day).alias("key"),
        F.concat(F.lit("No climate report for "), na("station"), F.lit(" on "), day).alias("message"))
