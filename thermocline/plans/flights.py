"""Departures jobs: bronze batches to the silver flight table to gold route metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.timeutil import iso_instant
from thermocline.operators import flights as FL
from thermocline.plans.weather import deduped
from thermocline.session import use_utc
from thermocline.sources.sinks import publish_table
from thermocline.sources.tables import read_table

DEFAULT_LOADED_AT = "2025-11-20T01:00:00Z"


def departures_silver_build(spark: SparkSession, root: str, loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """One row per listed flight of every fetched batch, times parsed to instants."""
    use_utc(spark)
    return FL.flatten_departures(read_table(spark, root, "departure_batches"), iso_instant(F.lit(loaded_at)))


def departures_gold_build(spark: SparkSession, root: str, loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """Hourly route metrics over the silver rows."""
    return FL.departure_metrics(departures_silver_build(spark, root, loaded_at))


def departure_weather_delays(spark: SparkSession, root: str) -> DataFrame:
    """How departures fared at each station, by the flight category observed before them."""
    return FL.delays_by_weather(departures_silver_build(spark, root), deduped(spark, root),
                                read_table(spark, root, "stations"))


def run_departures(spark: SparkSession, root: str, silver_path: str, gold_path: str,
                   loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """Replace the silver table, then rebuild gold from what silver now holds."""
    silver = publish_table(departures_silver_build(spark, root, loaded_at), silver_path)
    return publish_table(FL.departure_metrics(silver), gold_path)
