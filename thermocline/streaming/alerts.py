"""Spike alerts from two streams: the sensor's highs per delivery, and the official observations as they land.

Both feed one state per station and local day. A delivery is judged by the official high
known an hour after the time it is named for, so it waits in the state until both feeds
have passed that moment: the watermark, the slower feed's newest time less ``DELAY``, tells.
A timer wakes a state whose deliveries have waited long enough, and removes it ``CLOSE_HOURS``
after its day. Ticks, moments up to which everything has landed, move the clock on when a
feed is silent.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thermocline.functions import numeric as N
from thermocline.functions.timeutil import iso_instant
from thermocline.operators import observations as O
from thermocline.operators.alerts import alert_reason
from thermocline.operators.notifications import alert_messages
from thermocline.operators.sensors import HIGHS_SCHEMA, file_time
from thermocline.schemas import OBS_ENVELOPES

DELAY = "10 minutes"
# A day's readings may come up to 30 hours late; in the westernmost zone it ends 12 hours after the UTC day.
CLOSE_HOURS = 24 + 12 + 36
ALERT_COLUMNS = ["station_id", "obs_date_local", "source_file", "sensor_high_f", "occurrence_count", "official_high_f", "reason"]
JUDGED_SCHEMA = ("station_id string, obs_date_local date, source_file string, sensor_high_f int, "
                 "occurrence_count bigint, official_high_f int, diff_f int, reason string")


def judge_deliveries(held: dict, now: int) -> list[tuple]:
    """Take the deliveries due by ``now`` from ``held`` and compare each with the official high of its moment.

    ``held`` has waiting (due, source_file, high, count), landed (since, observation time, file,
    position, °F), known (the newest delivery of each observation so far) and last (high and count
    of the last alert). Of an observation's deliveries the one in the greatest file counts.
    """
    out, due = [], sorted(w for w in held["waiting"] if w[0] <= now)
    held["waiting"] = [w for w in held["waiting"] if w[0] > now]
    for moment, source_file, high, count in due:
        later = []
        for since, observed, *value in sorted(held["landed"]):
            if since > moment:
                later.append([since, observed, *value])
            elif value > held["known"].get(str(observed), []):
                held["known"][str(observed)] = value
        held["landed"] = later
        official = max((f for _, _, f in held["known"].values()), default=None)
        if official is not None:
            reason = alert_reason(high, count, official, *held["last"])
            if reason:
                held["last"] = [high, count]
            out.append((source_file, high, count, official, high - official, reason))
    return out


def _station_day(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    station, day = key
    rows = []
    if station is not None:
        held = json.loads(state.get[0]) if state.exists else {"waiting": [], "landed": [], "known": {}, "last": [None, None]}
        for frame in frames:
            for t, file, pos, observed, high, count, official in frame[["at", "file", "pos", "observed", "high", "count", "official"]].itertuples(index=False):
                if pd.isna(official):
                    held["waiting"].append([int(t), file, int(high), int(count)])
                else:
                    held["landed"].append([int(t), int(observed), file, int(pos), int(official)])
        now = state.getCurrentWatermarkMs()
        rows = judge_deliveries(held, now * 1000)
        closes = int(pd.Timestamp(day, tz="UTC").timestamp() * 1000) + CLOSE_HOURS * 3_600_000
        wake = min((w[0] // 1000 for w in held["waiting"]), default=closes)
        if held["waiting"] or now < closes:
            state.update((json.dumps(held),))
            state.setTimeoutTimestamp(max(wake - 1, now + 1))
        elif state.exists:
            state.remove()
    yield pd.DataFrame([(station, day, *r) for r in rows], columns=[*ALERT_COLUMNS[:-1], "diff_f", "reason"])


def _sink(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, judged = batch.sparkSession, f"{out_dir}/comparisons/batch={batch_id}"
        batch.write.mode("overwrite").parquet(judged)
        alerts = spark.read.schema(JUDGED_SCHEMA).parquet(judged).where("reason is not null").select(*ALERT_COLUMNS)
        alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
        alert_messages(alerts).write.mode("overwrite").parquet(f"{out_dir}/outbox/batch={batch_id}")
    return write


def add_tick(spark: SparkSession, out_dir: str, landed_until: str) -> None:
    """Note that both feeds have landed everything up to ``landed_until`` (ISO instant)."""
    tick = spark.range(1).select(iso_instant(F.lit(landed_until)).alias("event_ts"))
    tick.write.parquet(f"{out_dir}/ticks/tick={uuid.uuid4().hex}")


def run_spike_alerts(spark: SparkSession, highs_dir: str, envelopes_dir: str, stations: DataFrame, out_dir: str, checkpoint_dir: str,
                     landed_until: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Judge what has landed in both feeds since the last run; return every alert so far.

    ``highs_dir`` is what :func:`~thermocline.streaming.sensors.run_sensor_ingest` writes,
    ``envelopes_dir`` holds landed poll files. Comparisons, alerts and outbox messages are
    written under ``out_dir`` by micro-batch, so that a replayed one replaces its own.
    Without ``landed_until`` the newest deliveries wait for the feeds to move on.
    """
    if landed_until:
        add_tick(spark, out_dir, landed_until)
    files = lambda schema: spark.readStream.schema(schema).option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_per_batch)
    highs = files(HIGHS_SCHEMA).parquet(highs_dir).where("sensor_high_f is not null").select(
        "station_id", "obs_date_local", (file_time(F.col("source_file")) + F.expr("INTERVAL 1 HOUR")).alias("event_ts"), F.col("source_file").alias("file"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("long").alias("observed"), F.col("sensor_high_f").alias("high"),
        F.col("occurrence_count").alias("count"), F.lit(None).cast("int").alias("official"))
    observed = O.stage_observations(O.with_ingest_ts(files(OBS_ENVELOPES).parquet(envelopes_dir)), stations).select(
        "station_id", "obs_date_local", F.col("ingest_ts").alias("event_ts"), F.col("file_path").alias("file"), F.col("record_pos").alias("pos"),
        F.unix_micros("obs_ts").alias("observed"), F.lit(None).cast("int").alias("high"), F.lit(None).cast("long").alias("count"),
        N.official_f("temp_c").alias("official"))

    def clocked(feed: DataFrame) -> DataFrame:
        feed = feed.where("event_ts is not null")
        if landed_until:
            ticks = files("event_ts timestamp").parquet(f"{out_dir}/ticks")
            feed = feed.unionByName(ticks, allowMissingColumns=True)
        return feed.withWatermark("event_ts", DELAY)

    both = clocked(highs).unionByName(clocked(observed)).withColumn("at", F.unix_micros("event_ts"))
    judged = both.groupBy("station_id", "obs_date_local").applyInPandasWithState(
        _station_day, JUDGED_SCHEMA, "held STRING", "append", GroupStateTimeout.EventTimeTimeout)
    query = judged.writeStream.foreachBatch(_sink(out_dir)).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/alerts").select(*ALERT_COLUMNS)
