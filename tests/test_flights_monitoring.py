import pytest

from tests.oracle import assert_same, duck
from thermocline.plans import flights, flights_sql, monitoring, monitoring_sql

JOBS = [
    ("departures_silver_build", flights.departures_silver_build, flights_sql.DEPARTURES_SILVER_BUILD),
    ("departures_gold_build", flights.departures_gold_build, flights_sql.DEPARTURES_GOLD_BUILD),
    ("departure_weather_delays", flights.departure_weather_delays, flights_sql.DEPARTURE_WEATHER_DELAYS),
    ("host_health_check", monitoring.host_health_check, monitoring_sql.HOST_HEALTH_CHECK),
    ("host_health_hourly", monitoring.host_health_hourly, monitoring_sql.HOST_HEALTH_HOURLY),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_reference_sql(spark, root_mid, name, job, sql):
    assert assert_same(job(spark, root_mid), duck(root_mid), sql) > 0


def test_silver_then_gold_replace_tables(spark, root_small, scratch):
    silver, gold = f"{scratch}/silver", f"{scratch}/gold"
    first = flights.run_departures(spark, root_small, silver, gold).count()
    again = flights.run_departures(spark, root_small, silver, gold).count()
    assert first == again == flights.departures_gold_build(spark, root_small).count()
    assert spark.read.parquet(silver).count() == flights.departures_silver_build(spark, root_small).count()
