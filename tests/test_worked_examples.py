"""Small made-up inputs with hand-worked results for the column rules."""

import datetime as dt

from pyspark.sql import functions as F

from thermocline.functions import numeric as N
from thermocline.operators import markets as MK
from thermocline.operators import models as M
from thermocline.operators import observations as O


def test_roundings(spark):
    df = spark.createDataFrame([(22.5,), (-20.5,)], "c double")
    got = [tuple(r) for r in df.select(N.whole_c("c"), N.official_f("c"), N.sensor_f("c")).collect()]
    assert got == [(22, 73, 73), (-20, -4, -5)]


def test_prices(spark):
    df = spark.createDataFrame([("0.46", "0.47", None), ("0.47", "0.48", None), ("", "0.50", "0.40"),
                                ("0", "0.02", None)], "b string, a string, l string")
    got = [r[0] for r in df.select(N.mid_cents(N.cents("b"), N.cents("a"), N.cents("l"))).collect()]
    assert got == [46, 48, 40, 1]


def test_ticker_dates(spark):
    df = spark.createDataFrame([("S-26JAN31",), ("S-26FEB30",), ("S-26JA31",), ("S-26jan31",)], "t string")
    got = [r[0] for r in df.select(MK.event_date_of(F.col("t"))).collect()]
    assert got == [dt.date(2026, 1, 31), None, None, None]


def test_progression_and_buckets(spark):
    rows = [("QAAA", dt.datetime(2025, 11, 3, 10 + i), dt.date(2025, 11, 3), dt.datetime(2025, 11, 3, 2 + i), c)
            for i, c in enumerate([10.0, 15.0, 12.0, 20.0, 18.0])]
    df = spark.createDataFrame(rows, "station_id string, obs_ts timestamp, obs_date_local date, "
                                     "obs_time_local timestamp_ntz, temp_c double")
    p = O.intraday_progression(df).orderBy("obs_ts").collect()
    assert [r.running_max_f for r in p] == [50.0, 59.0, 59.0, 68.0, 68.0]
    assert [r.remaining_delta_f for r in p] == [18.0, 9.0, 9.0, 0.0, 0.0]
    b = spark.createDataFrame([(5999,), (6000,), (6999,), (7000,)], "h long")
    assert [r[0] for r in b.select(M.bucket_id(F.col("h"))).collect()] == [0, 1, 1, 2]


def test_blend_example(spark):
    buckets = spark.createDataFrame([("Q", 5, 0, "<60", 400, 400, 400, 400, 20)],
                                    "station_id string, hour_local int, bucket_id int, temp_bucket string, "
                                    "avg_h long, p25_h long, median_h long, p75_h long, hist_samples long")
    hist = spark.createDataFrame([("Q", 5, 500, 500, 500, 500)], "station_id string, hour_local int, avg_h long, "
                                 "p25_h long, median_h long, p75_h long")
    recent = spark.createDataFrame([("Q", 5, 700, 700, 700, 700)], hist.schema)
    with_recent = M.blend_model(buckets, M.recency_shift_h(hist, recent)).first()
    without = M.blend_model(buckets, M.recency_shift_h(hist, recent.limit(0))).first()
    assert (with_recent.avg_remaining, without.avg_remaining) == (4.6, 4.0)


def test_recent_window_and_frontier(spark):
    rows = [("Q", dt.date(2026, 3, d), 0, 0, 0) for d in (15, 16, 23)]
    df = spark.createDataFrame(rows, "station_id string, obs_date_local date, hour_local int, remaining_h long, "
                                     "running_max_f_h long")
    assert sorted(r.obs_date_local.day for r in M.recent_rows(df).collect()) == [16, 23]
    stored = spark.createDataFrame([("S", dt.date(2026, 3, d), f) for d, f in
                                    ((20, False), (21, True), (22, False), (23, False))],
                                   "series_ticker string, event_date date, all_markets_finalized boolean")
    assert sorted(r.event_date.day for r in MK.refresh_frontier(stored).collect()) == [22, 23]
