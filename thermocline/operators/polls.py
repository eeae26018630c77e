"""Admission of polled records: keep only new or revised records from overlapping polls.

Per station, polls are taken in landing order. A mark holds the newest
record time admitted so far and the ids admitted at that time. The first
poll (while the mark is empty) admits everything; later polls admit records
newer than the mark, or at the mark with an id not seen yet.

Because the mark only moves forward, it equals the newest record time of all
earlier polls, and an id at the mark is unseen exactly when this poll is the
first to carry it. That gives a batch form with windows over one summary row
per poll and a per-id minimum, with no record-by-record loop. The streaming
form keeps the mark in Spark state between micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from thermocline.functions.timeutil import iso_instant
from thermocline.operators.observations import envelope_records, with_ingest_ts


def poll_records(envelopes: DataFrame, product: str) -> DataFrame:
    """Records of landed polls of ``product`` (not bootstrap history), with time and id."""
    env = with_ingest_ts(envelopes).filter(
        (F.coalesce(F.col("source"), F.lit("")) != "bootstrap")
        & (F.lower(F.trim(F.col("product"))) == product))
    rec = F.col("rec")
    time_text = rec.reportTime if product == "metar" else rec.issueTime
    raw = rec.rawOb if product == "metar" else rec.rawTAF
    return envelope_records(env).select(
        "station", "file_path", "ingest_ts", "source", "request_url", "ingest_ts_utc", F.col("record_pos").cast("int").alias("record_pos"),
        iso_instant(time_text).alias("record_ts"),
        F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in (rec.icaoId, time_text, raw)]).alias("record_id"),
        "rec")


def admit_new_records(records: DataFrame) -> DataFrame:
    """Batch form: the records each poll admits (see module notes).

    The mark before a poll is the newest record time of all earlier polls of
    its station, computed in two levels so no window spans a station's whole
    history of polls: the newest time of each earlier landing day (one row per
    station and day), then of earlier polls the same day. A record at the mark
    is new when this poll is the first, in landing order, to carry its id.
    """
    # Keys that a join can match where the station or the landing time is missing; such polls come first.
    records = (records.withColumn("_station", F.coalesce("station", F.lit("")))
               .withColumn("_day", F.coalesce(F.to_date("ingest_ts"), F.lit("0001-01-01").cast("date"))))
    polls = (records.groupBy("_station", "_day", "file_path", "ingest_ts").agg(F.max("record_ts").alias("_poll_max"))
             .withColumn("_order", F.struct("ingest_ts", "file_path")))
    days = polls.groupBy("_station", "_day").agg(F.max("_poll_max").alias("_day_max"))
    earlier_days = Window.partitionBy("_station").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before_day", F.max("_day_max").over(earlier_days)).drop("_day_max")
    same_day = (Window.partitionBy("_station", "_day").orderBy("ingest_ts", "file_path")
                .rowsBetween(Window.unboundedPreceding, -1))
    polls = (polls.join(days, ["_station", "_day"])
             .withColumn("_mark", F.greatest(F.col("_before_day"), F.max("_poll_max").over(same_day))))
    r = records.join(polls.select("_station", "file_path", "_order", "_mark"), ["_station", "file_path"])
    first = r.groupBy("_station", "record_id").agg(F.min("_order").alias("_first"))
    r = r.join(first, ["_station", "record_id"])
    admitted = (F.col("_mark").isNull()
                | (F.col("record_ts") > F.col("_mark"))
                | ((F.col("record_ts") == F.col("_mark")) & (F.col("_first") == F.col("_order"))))
    return r.filter(admitted).drop("_station", "_day", "_order", "_mark", "_first")


def metar_columns(admitted: DataFrame) -> DataFrame:
    rec = F.col("rec")
    return admitted.select("station", "file_path", "ingest_ts", "record_pos",
                           F.col("record_ts").alias("report_ts"), F.timestamp_seconds(rec.obsTime).alias("obs_ts"),
                           rec.rawOb.alias("raw_ob"), rec.temp.alias("temp_c"))


def taf_columns(admitted: DataFrame) -> DataFrame:
    rec = F.col("rec")
    return admitted.select("station", "file_path", "ingest_ts", "record_pos",
                           F.col("record_ts").alias("issue_ts"),
                           F.timestamp_seconds(rec.validTimeFrom).alias("valid_from"),
                           F.timestamp_seconds(rec.validTimeTo).alias("valid_to"), rec.rawTAF.alias("raw_taf"))


def envelopes_of(admitted: DataFrame, product: str) -> DataFrame:
    """One envelope per poll: what it asked, where and when, and its admitted records, oldest first and whole.

    Records without a time come first, records of one time in the poll's order. Polls without a
    landing time are filed under 1970.
    """
    item = F.struct(F.col("record_ts").isNotNull().alias("_timed"), F.col("record_ts").alias("_t"), F.col("record_pos").alias("_p"), F.col("rec").alias("r"))
    return (admitted.groupBy("file_path", "station", "source", "request_url", "ingest_ts_utc", "ingest_ts")
            .agg(F.array_sort(F.collect_list(item)).alias("_items"))
            .select(F.col("file_path").alias("poll_file"), F.lit(product).alias("product"), "station", "source", "request_url", "ingest_ts_utc",
                    F.size("_items").cast("int").alias("new_record_count"), F.transform("_items", lambda x: x["r"]).alias("records"),
                    F.coalesce(F.to_date("ingest_ts"), F.lit("1970-01-01").cast("date")).alias("landed_on")))


# Streaming form -------------------------------------------------------------------

STATE_SCHEMA = "mark_us LONG, ids ARRAY<STRING>"
ADMIT_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("file_path", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()), T.StructField("source", T.StringType()),
    T.StructField("request_url", T.StringType()), T.StructField("ingest_ts_utc", T.StringType()), T.StructField("record_pos", T.IntegerType()),
    T.StructField("record_ts", T.TimestampType()), T.StructField("record_id", T.StringType()),
    T.StructField("rec_json", T.StringType()),
])


def _fold_station(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (station,) = key
    pdf = pd.concat(list(batches), ignore_index=True)
    mark, ids = (None, set())
    if state.exists:
        mark_us, seen = state.get
        mark = None if mark_us is None or pd.isna(mark_us) else int(mark_us)
        ids = set(seen or [])
    pdf = pdf.sort_values(["ingest_ts", "file_path", "record_pos"], kind="mergesort", na_position="first")
    t_us = pdf["record_ts"].map(lambda t: None if pd.isna(t) else int(pd.Timestamp(t).value // 1000))
    pdf = pdf.assign(_t=t_us)
    keep = []
    for _, poll in pdf.groupby(["ingest_ts", "file_path"], sort=False, dropna=False):
        admitted = []
        for idx, t, rid in zip(poll.index, poll["_t"], poll["record_id"]):
            if mark is None:
                admitted.append(idx)
            elif t is not None and (t > mark or (t == mark and rid not in ids)):
                admitted.append(idx)
        if not admitted:
            continue
        keep.extend(admitted)
        times = [pdf.at[i, "_t"] for i in admitted if pdf.at[i, "_t"] is not None]
        if times:
            new_mark = max(times)
            new_ids = {pdf.at[i, "record_id"] for i in admitted if pdf.at[i, "_t"] == new_mark}
            ids = (ids | new_ids) if new_mark == mark else new_ids
            mark = new_mark
    state.update((mark, sorted(ids)))
    out = pdf.loc[keep, [f.name for f in ADMIT_SCHEMA.fields]]
    yield out.assign(station=station)


def admit_stream(records: DataFrame) -> DataFrame:
    """Streaming form: the mark per station lives in Spark state across micro-batches."""
    from pyspark.sql.streaming.state import GroupStateTimeout
    cols = records.withColumn("rec_json", F.to_json("rec")).select(*[f.name for f in ADMIT_SCHEMA.fields])
    return cols.groupBy("station").applyInPandasWithState(
        _fold_station, ADMIT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
