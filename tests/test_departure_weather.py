"""Departure weather on a few flights, made up for these tests."""

from thermocline.functions.timeutil import iso_instant
from thermocline.operators import flights as FL

FLIGHTS = """flight_status string, dep_iata string, dep_scheduled_utc timestamp, dep_delay long, airline_name string,
airline_iata string, airline_icao string, flight_number string, flight_iata string, flight_icao string"""


def test_delays_by_category_before_departure(spark):
    def flight(time, delay, number="1", status="active", iata="SFO"):
        return status, iata, time and f"2025-11-01 {time}", delay, "A", "A", "A", number, number, number
    flights = [flight("10:00:00", 10), flight("10:00:00", 10, "2"), flight("10:00:00", 10),   # a codeshare and a refetch
               flight("10:00:00", 20), flight("11:59:59", None, status="Cancelled"),
               flight("12:00:00", 5), flight("14:00:00", 7), flight("14:00:01", 9), flight(None, 3), flight("10:00:00", 1, iata="XXX")]
    seen = [("S", "2025-11-01 09:10:00", "IFR"), ("S", "2025-11-01 10:00:00", "VFR"), ("S", "2025-11-01 12:00:00", None)]
    silver = spark.createDataFrame(flights, FLIGHTS.replace("timestamp", "string")).withColumn(
        "dep_scheduled_utc", iso_instant("dep_scheduled_utc"))
    obs = spark.createDataFrame(seen, "station_id string, obs_ts string, flt_cat string").withColumn(
        "obs_ts", iso_instant("obs_ts"))
    stations = spark.createDataFrame([("S", "SFO"), ("S", "SFO"), ("T", None)], "station_id string, iata string")
    got = {tuple(r) for r in FL.delays_by_weather(silver, obs, stations).collect()}
    assert got == {("S", "VFR", 3, 1, 2, 15.0, 20), ("S", None, 4, 0, 4, 6.0, 9)}


def test_weather_up_to_two_hours_old_counts(spark):
    times = ["12:00:00", "12:00:01", "09:59:59"]
    silver = spark.createDataFrame([("active", "SFO", f"2025-11-01 {t}", None, *"AAA111") for t in times],
                                   FLIGHTS.replace("timestamp", "string")).withColumn(
        "dep_scheduled_utc", iso_instant("dep_scheduled_utc"))
    obs = spark.createDataFrame([("S", "2025-11-01 10:00:00", "VFR")], "station_id string, obs_ts string, flt_cat string"
                                ).withColumn("obs_ts", iso_instant("obs_ts"))
    stations = spark.createDataFrame([("S", "SFO")], "station_id string, iata string")
    got = {tuple(r) for r in FL.delays_by_weather(silver, obs, stations).collect()}
    assert got == {("S", "VFR", 1, 0, 0, None, None), ("S", None, 2, 0, 0, None, None)}
