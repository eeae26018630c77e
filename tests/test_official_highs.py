"""The official high that was known when each sensor file came in, on made-up observations."""

import datetime as dt

from thermocline.plans.sensors import highs_against_official

DAY = dt.date(2025, 11, 18)


def at(hour, minute=0):
    return dt.datetime(2025, 11, 18, hour, minute)


def test_later_deliveries_do_not_change_what_was_known(spark):
    files = [f"mesonet/a/20251118_{h:02d}00.nc" for h in (8, 10, 12, 14)]
    sensor = spark.createDataFrame(
        [("KSFO", DAY, f, 70, 1) for f in files],
        "station_id string, obs_date_local date, source_file string, sensor_high_f int, occurrence_count long")
    observations = spark.createDataFrame([
        ("KSFO", DAY, at(9), at(10, 10), "b", 1, 20.0),
        ("KSFO", DAY, at(9), at(12, 10), "c", 1, 18.0),   # corrected
        ("KSFO", DAY, at(9), at(14, 10), "a", 1, 25.0),   # an older file that came in late
        ("KSFO", DAY, at(9), None, "z", 1, 30.0),         # no landing time
        ("KSFO", DAY, at(10), at(14, 20), "d", 1, 19.0),
        ("KSFO", DAY, at(10), at(14, 20), "d", 2, 19.5),  # twice in one file
    ], "station_id string, obs_date_local date, obs_ts timestamp, ingest_ts timestamp, file_path string, "
       "record_pos int, temp_c double")
    rows = highs_against_official(sensor, observations).orderBy("source_file").collect()
    assert [(r.source_file[-7:-5], r.official_high_f, r.diff_f) for r in rows] == [
        ("10", 68, 2), ("12", 64, 6), ("14", 67, 3)]
