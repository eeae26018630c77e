"""Rows whose keys are missing or lie outside a window must not disappear."""

import datetime as dt

from thermocline.operators import polls as P
from thermocline.plans import ingest, markets


def test_every_planned_candle_request_is_fetched(spark, root_mid):
    planned = {r.market_ticker for r in markets.candle_request_plan(spark, root_mid).collect()}
    fetched = {r.market_ticker for r in ingest.candle_requests_with_history(spark, root_mid).collect()}
    assert fetched == planned


def test_polls_without_station_or_landing_time_are_admitted(spark):
    day = dt.datetime(2025, 11, 3, 12)
    rows = [(None, "a", day, 0, day, "x"), (None, "b", day + dt.timedelta(hours=1), 0, day, "x"),
            ("KSFO", "c", None, 0, day, "y"), ("KSFO", "d", day, 0, day, "y"), ("KSFO", "d", day, 1, day + dt.timedelta(hours=1), "z")]
    records = spark.createDataFrame(rows, "station string, file_path string, ingest_ts timestamp, record_pos int, record_ts timestamp, record_id string")
    got = {(r.file_path, r.record_pos) for r in P.admit_new_records(records).collect()}
    assert got == {("a", 0), ("c", 0), ("d", 1)}
