import pytest

from tests.oracle import assert_same, duck
from thermocline.plans import sensors as SP
from thermocline.plans import sensors_sql as SQL

JOBS = [
    ("normalize_sensor_units", SP.normalize_sensor_units, SQL.NORMALIZE_SENSOR_UNITS),
    ("localize_readings", SP.localize_readings, SQL.LOCALIZE_READINGS),
    ("merge_snapshots", SP.merge_snapshots, SQL.MERGE_SNAPSHOTS),
    ("daily_peak", SP.daily_peak, SQL.DAILY_PEAK),
    ("trend_summary", SP.trend_summary, SQL.TREND_SUMMARY),
    ("sensor_day_finalize", SP.sensor_day_finalize, SQL.SENSOR_DAY_FINALIZE),
    ("newest_source_files", SP.newest_source_files, SQL.NEWEST_SOURCE_FILES),
    ("compare_daily_highs", SP.compare_daily_highs, SQL.COMPARE_DAILY_HIGHS),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_reference_sql(spark, root_small, name, job, sql):
    assert assert_same(job(spark, root_small), duck(root_small), sql) > 0
