"""Sinks and lake readers: round trips, partial replacement, first write wins, reruns."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from thermocline.plans import documents as D
from thermocline.plans import sensors as SP


def test_climate_scrape_stores_once(spark, root_small, scratch):
    store = f"{scratch}/cli"
    written, failed = D.run_climate_report_scrape(spark, root_small, store)
    n = written.count()
    again, _ = D.run_climate_report_scrape(spark, root_small, store)
    assert n > 0 and again.count() == 0
    assert spark.read.parquet(store).count() == D.climate_report_scrape(spark, root_small).count()
    assert failed.filter(F.col("reason").isNull()).count() == 0


def test_day_finalize_rerun_is_noop(spark, root_small, scratch):
    store = f"{scratch}/sensor"
    first = sorted(SP.run_day_finalize(spark, root_small, store).collect())
    second = sorted(SP.run_day_finalize(spark, root_small, store).collect())
    assert first == second and first
    retired = spark.read.parquet(f"{store}/retired")
    assert retired.count() == retired.select("station_id", "obs_date_local").distinct().count()
