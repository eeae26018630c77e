"""The daily choice of climate reports, and alerts for days without one."""

import datetime as dt

import pytest
from thermocline.operators import notifications as NO

ROWS = [("A", dt.date(2025, 11, 2), "America/Los_Angeles"), ("A", dt.date(2025, 11, 3), "America/Los_Angeles"),
        ("B", dt.date(2025, 11, 3), "America/New_York"), ("B", None, "America/New_York")]


def test_missing_report_alert(spark):
    failed = spark.createDataFrame([("A", dt.date(2025, 11, 4))], "station string, run_date date")
    assert [tuple(r) for r in NO.general_alerts(NO.missing_report_events(failed)).collect()] == [
        ("alert", "climate_report|A|2025-11-03", "Alert:\nNo climate report for A on 2025-11-03")]
    blank = spark.createDataFrame([("k", None)], "key string, message string")
    assert NO.general_alerts(blank).first().text == "Alert:\nN/A"
