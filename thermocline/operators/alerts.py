"""Spike alerts: tell when the sensor's high beats the official high, once per step.

Per station and local day, deliveries are taken in file-name order with a
small state (the last alerted high and its occurrence count):

* ``repeat``: same high as the last alert, that alert had count 1, and the
  count is now at least 2;
* a delivery qualifies when the sensor high is above the official high, or
  on ``repeat``;
* a qualifying delivery alerts ``first_alert`` without state, ``new_high``
  above the last alerted high, ``high_tied_again`` on ``repeat``;
* the state changes only when an alert fires.

The same fold serves the batch job (one pandas group per station-day) and
the streaming job (state kept by Spark between micro-batches).
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocline.functions import numeric as N

ALERT_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("obs_date_local", T.DateType()),
    T.StructField("source_file", T.StringType()), T.StructField("sensor_high_f", T.IntegerType()),
    T.StructField("occurrence_count", T.LongType()), T.StructField("official_high_f", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def alert_reason(high: int, count: int, official: int,
                 last_high: int | None, last_count: int | None) -> str | None:
    """The alert a delivery raises given the last alert's high and count, or None."""
    repeat = last_high is not None and high == last_high and last_count == 1 and count >= 2
    if not (high > official or repeat):
        return None
    if last_high is None:
        return "first_alert"
    if high > last_high:
        return "new_high"
    if repeat:
        return "high_tied_again"
    return None


def fold_alerts(rows: Iterable[tuple], last_high: int | None, last_count: int | None):
    """Fold ``(source_file, high, count, official)`` rows in order; return alerts and state."""
    out = []
    for source_file, high, count, official in rows:
        reason = alert_reason(int(high), int(count), int(official), last_high, last_count)
        if reason is not None:
            out.append((source_file, int(high), int(count), int(official), reason))
            last_high, last_count = int(high), int(count)
    return out, last_high, last_count


def _alerts_for_day(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("source_file", kind="mergesort")
    rows = zip(pdf["source_file"], pdf["sensor_high_f"], pdf["occurrence_count"], pdf["official_high_f"])
    alerts, _, _ = fold_alerts(rows, None, None)
    station, day = pdf["station_id"].iloc[0], pdf["obs_date_local"].iloc[0]
    return pd.DataFrame(
        [(station, day, *a[:4], a[4]) for a in alerts],
        columns=[f.name for f in ALERT_SCHEMA.fields])


def spike_alerts(comparisons: DataFrame) -> DataFrame:
    """Alerts over delivery comparisons; one pandas group per station and local day."""
    cols = comparisons.select("station_id", "obs_date_local", "source_file", "sensor_high_f",
                              "occurrence_count", "official_high_f")
    return cols.groupBy("station_id", "obs_date_local").applyInPandas(_alerts_for_day, ALERT_SCHEMA)


def alert_outcomes(alerts: DataFrame, observations: DataFrame) -> DataFrame:
    """Whether and when the official observations of each alert's day reached the sensor's high.

    ``observations`` are deduplicated ones, of all files. The moment may lie before the alert, as
    observations can come late.
    """
    day = ["station_id", "obs_date_local"]
    official = observations.select(*day, "obs_ts", N.official_f("temp_c").alias("_f"))
    rows = alerts.select(*day, "source_file", "reason", "sensor_high_f").join(official, day, "left")
    seen = rows.groupBy(*day, "source_file", "reason", "sensor_high_f").agg(
        F.max("_f").alias("final_official_high_f"), F.min(F.when(F.col("_f") >= F.col("sensor_high_f"), F.col("obs_ts"))).alias("reached_at"))
    return seen.select(*day, "source_file", "reason", "sensor_high_f", "final_official_high_f",
                       F.col("reached_at").isNotNull().alias("confirmed"), "reached_at")
