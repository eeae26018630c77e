"""Departures: nested fetch batches to a flat silver table to hourly gold route metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.functions.timeutil import iso_instant

_ENDPOINT_FIELDS = ["airport", "timezone", "iata", "icao", "terminal", "gate", "delay"]
_TIMES = ["scheduled", "estimated", "actual"]


def flatten_departures(batches: DataFrame, loaded_at: Column) -> DataFrame:
    """One row per listed flight (no dedupe: refetches and codeshares repeat).

    A generator over each batch's ``data`` array: no shuffle, so the silver
    build scales with the number of input files.
    """
    f = F.col("f")
    cols = [f.flight_date.alias("flight_date"), f.flight_status.alias("flight_status")]
    for side, prefix in (("departure", "dep"), ("arrival", "arr")):
        for name in _ENDPOINT_FIELDS:
            cols.append(f[side][name].alias(f"{prefix}_{name}"))
        for name in _TIMES:
            cols.append(iso_instant(f[side][name]).alias(f"{prefix}_{name}_utc"))
    for struct, names in (("airline", ["name", "iata", "icao"]), ("flight", ["number", "iata", "icao"]),
                          ("aircraft", ["registration", "iata", "icao", "icao24"])):
        for name in names:
            cols.append(f[struct][name].alias(f"{struct}_{name}"))
    cols.append(loaded_at.alias("silver_loaded_at"))
    return batches.select(F.explode("data").alias("f")).select(*cols)


def departure_metrics(silver: DataFrame) -> DataFrame:
    """Per flight date, scheduled UTC hour, airline and route: count, mean and max delay.

    NULL keys form their own groups; NULL delays are ignored by the mean and
    max. The aggregate is partial on the map side, so one shuffle of small
    partial rows.
    """
    return (silver.groupBy(
                F.try_to_date("flight_date").alias("flight_date"),
                F.hour("dep_scheduled_utc").alias("dep_hour_utc"),
                "airline_name", "dep_iata", "arr_iata")
            .agg(F.count("*").alias("scheduled_departure_count"),
                 F.avg("dep_delay").alias("avg_dep_delay_minutes"),
                 F.max("dep_delay").alias("max_dep_delay_minutes")))


CODESHARE_FIELDS = ["airline_name", "airline_iata", "airline_icao", "flight_number", "flight_iata", "flight_icao"]
WEATHER_AGE = 2 * 3600


def physical_departures(silver: DataFrame) -> DataFrame:
    """Each departure once, however many codeshares list it and however often it was fetched."""
    return silver.drop(*CODESHARE_FIELDS).distinct()


def delays_by_weather(silver: DataFrame, observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures, cancellations and delays per station and flight category observed before departure.

    The weather is the latest observation of the two hours up to the scheduled
    time; without one, or without a category or a schedule, the group is NULL.
    Departures are added up per station and scheduled time first. Observations
    are then looked up inside blocks of two hours, each observation standing in
    its own block and the next, so no group outgrows four hours of one station.
    """
    airports = stations.select("station_id", F.col("iata").alias("dep_iata")).distinct()
    cancelled = F.lower("flight_status") == "cancelled"
    times = (physical_departures(silver).join(airports, "dep_iata")
             .groupBy("station_id", F.col("dep_scheduled_utc").alias("ts"))
             .agg(F.count("*").alias("departures"), F.count_if(cancelled).alias("cancelled"),
                  F.count("dep_delay").alias("delays"), F.sum("dep_delay").alias("minutes"),
                  F.max("dep_delay").alias("longest")))

    def block(ts: str) -> Column:
        return F.floor(F.unix_seconds(ts) / WEATHER_AGE)

    seen = observations.select("station_id", F.col("obs_ts").alias("ts"), F.struct("obs_ts", "flt_cat").alias("weather"),
                               F.explode(F.array(block("obs_ts"), block("obs_ts") + 1)).alias("block"))
    upto = Window.partitionBy("station_id", "block").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = times.withColumn("block", block("ts")).unionByName(seen, allowMissingColumns=True)
    dated = both.withColumn("weather", F.last("weather", ignorenulls=True).over(upto)).filter("departures IS NOT NULL")
    fresh = F.col("weather.obs_ts") >= F.col("ts") - F.make_dt_interval(secs=F.lit(WEATHER_AGE))
    return (dated.groupBy("station_id", F.when(fresh, F.col("weather.flt_cat")).alias("flt_cat"))
            .agg(F.sum("departures").alias("departure_count"), F.sum("cancelled").alias("cancelled_count"),
                 F.sum("delays").alias("delay_count"),
                 F.try_divide(F.sum("minutes").cast("double"), F.sum("delays").cast("double")).alias("avg_dep_delay_minutes"),
                 F.max("longest").cast("long").alias("max_dep_delay_minutes")))
