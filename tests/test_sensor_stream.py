"""Sensor ingest and alerts as streams, in several deliveries with restarts, against the batch jobs."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from thermocline.streaming.alerts import judge_deliveries


def thirds(df, column):
    """The rows in three parts by time, each cut between two values of ``column``."""
    values = sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())
    a, b = values[len(values) // 3], values[2 * len(values) // 3]
    c = F.coalesce(F.col(column), F.lit(""))
    return [df.filter(c <= a), df.filter((c > a) & (c <= b)), df.filter(c > b)]


def test_official_high_is_the_one_known_then():
    # An observation lands as 68 °F at 10 and is corrected to 64 °F at 12.
    held = {"waiting": [[11, "f1", 70, 1], [13, "f2", 70, 2], [20, "f3", 75, 1]], "known": {}, "last": [None, None],
            "landed": [[12, 5, "b", 0, 64], [10, 5, "a", 0, 68]]}
    assert judge_deliveries(held, 15) == [("f1", 70, 1, 68, 2, "first_alert"), ("f2", 70, 2, 64, 6, "high_tied_again")]
    assert held["waiting"] == [[20, "f3", 75, 1]] and json.loads(json.dumps(held)) == held
    assert judge_deliveries(held, 20) == [("f3", 75, 1, 64, 11, "new_high")]
