"""Sensor-feed jobs over a data root: decoding, day tables, peaks, trends and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.functions import numeric as N
from thermocline.functions.timeutil import iso_instant, local_wall
from thermocline.operators import alerts as AL
from thermocline.operators import observations as O
from thermocline.operators import sensors as SN
from thermocline.session import sized_broadcast, use_utc
from thermocline.sources.sinks import insert_if_absent, read_if_exists, upsert_partitions
from thermocline.sources.tables import read_table

TREND_AS_OF = "2025-11-18T22:00:00Z"
FINALIZE_AS_OF = "2025-11-19T08:30:00Z"


# A local day starts at most this long before any moment of it in any zone
# (24 hours plus the widest zone offset).
TODAY_LOOKBACK_HOURS = 40


def localized(spark: SparkSession, root: str, as_of: Column | None = None,
              lookback_hours: int | None = None) -> DataFrame:
    use_utc(spark)
    readings = read_table(spark, root, "sensor_readings")
    if as_of is not None:
        readings = SN.available_by(readings, as_of)
        if lookback_hours is not None:
            # Whole files, as their units follow from all their readings; a late file may have an old name.
            since = F.unix_seconds(as_of) - lookback_hours * 3600
            recent = readings.filter(F.col("observationTime") >= since).select("source_file").distinct()
            readings = readings.join(recent, "source_file", "left_semi")
    return SN.localize_readings(SN.normalize_sensor_units(readings), read_table(spark, root, "stations"))


def day_tables(spark: SparkSession, root: str, as_of: Column | None = None,
               lookback_hours: int | None = None) -> DataFrame:
    return SN.merge_snapshots(localized(spark, root, as_of, lookback_hours))


def normalize_sensor_units(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return SN.normalize_sensor_units(read_table(spark, root, "sensor_readings")).select(
        "source_file", "stationId", "observationTime", "temp_c")


def localize_readings(spark: SparkSession, root: str) -> DataFrame:
    return localized(spark, root).select(*SN.LOCALIZED_COLUMNS)


def merge_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return day_tables(spark, root)


def sensor_5min_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The day tables over every delivered file (the batch form of the streaming ingest)."""
    return day_tables(spark, root)


def daily_peak(spark: SparkSession, root: str) -> DataFrame:
    return SN.daily_peak(day_tables(spark, root))


def _local_today(stations: DataFrame, as_of: Column) -> DataFrame:
    return stations.select("station_id", F.to_date(local_wall(as_of, F.col("time_zone"))).alias("_today"))


def trend_summary(spark: SparkSession, root: str, as_of: str = TREND_AS_OF, n: int = 12) -> DataFrame:
    """Per station: the latest usable reading, today's high and the last ``n`` temperatures."""
    t = iso_instant(F.lit(as_of))
    days = day_tables(spark, root, t, TODAY_LOOKBACK_HOURS)
    today = sized_broadcast(_local_today(read_table(spark, root, "stations"), t))
    days = days.join(today, "station_id").filter(F.col("obs_date_local") == F.col("_today")).drop("_today")
    return SN.trend_summary(days, n).select(
        "station_id", "obs_date_local", "latest_valid", "latest_temp_f", "day_high_f", "recent_temps_f")


def newest_source_files(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return SN.newest_source_files(read_table(spark, root, "sensor_readings"))


def sensor_day_finalize(spark: SparkSession, root: str, as_of: str = FINALIZE_AS_OF) -> DataFrame:
    """Final day tables of every station's local days before its local date of ``as_of``."""
    t = iso_instant(F.lit(as_of))
    days = day_tables(spark, root, t)
    today = sized_broadcast(_local_today(read_table(spark, root, "stations"), t))
    return (days.join(today, "station_id").filter(F.col("obs_date_local") < F.col("_today"))
                .select(*SN.DAY_KEY, "valid", "temp_f", "source_file"))


def highs_against_official(sensor: DataFrame, observations: DataFrame) -> DataFrame:
    """Each delivery's sensor high next to the official high known an hour after the time it is named for.

    ``observations`` are staged ones, re-deliveries included. Of an observation's
    deliveries landed by some moment, the one in the greatest file counts, so
    each value holds from one landing to the next. A station-day's values and
    their times travel as one array, bounded by the day's deliveries. Files
    without a landing time are known at no moment.
    """
    landings = Window.partitionBy(*SN.DAY_KEY, "obs_ts").orderBy("ingest_ts")
    newest = F.max(F.struct("file_path", "record_pos", "temp_c")).over(landings)
    held = observations.filter(F.col("ingest_ts").isNotNull()).select(
        *SN.DAY_KEY, F.struct(F.col("ingest_ts").alias("since"), F.lead("ingest_ts").over(landings).alias("until"),
                              newest["temp_c"].alias("temp_c")).alias("held"))
    days = held.groupBy(*SN.DAY_KEY).agg(F.collect_list("held").alias("_held"))
    t = SN.file_time(F.col("source_file")) + F.expr("INTERVAL 1 HOUR")
    known = F.filter("_held", lambda h: (h["since"] <= F.col("_t")) & (h["until"].isNull() | (F.col("_t") < h["until"])))
    high = F.array_max(F.transform(known, lambda h: h["temp_c"]))
    return (sensor.filter(F.col("sensor_high_f").isNotNull()).withColumn("_t", t).join(days, SN.DAY_KEY)
            .withColumn("_high_c", high).withColumn("official_high_f", N.official_f("_high_c"))
            .filter(F.col("official_high_f").isNotNull())
            .select(*SN.DAY_KEY, "source_file", "sensor_high_f", "occurrence_count", "official_high_f",
                    (F.col("sensor_high_f") - F.col("official_high_f")).alias("diff_f")))


def compare_highs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    envelopes = O.with_ingest_ts(read_table(spark, root, "obs_envelopes"))
    observations = O.stage_observations(envelopes, read_table(spark, root, "stations"))
    return highs_against_official(SN.sensor_highs_by_delivery(localized(spark, root)), observations)


def compare_daily_highs(spark: SparkSession, root: str) -> DataFrame:
    return compare_highs(spark, root)


def spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts from the delivery-by-delivery comparison (batch form of the alert stream)."""
    return AL.spike_alerts(compare_highs(spark, root))


def spike_alert_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For every alert, whether and when the official observations caught up with the sensor."""
    staged = O.stage_observations(read_table(spark, root, "obs_envelopes"), read_table(spark, root, "stations"))
    return AL.alert_outcomes(spike_alerts(spark, root), O.dedupe_observations(staged))


def run_day_finalize(spark: SparkSession, root: str, store_dir: str, as_of: str = FINALIZE_AS_OF) -> DataFrame:
    """Write the final table of every finished station-day, then retire its snapshots.

    Final tables replace only their own ``(station_id, obs_date_local)``
    partitions under ``store_dir/final``. Once they are written, their days are
    listed in ``store_dir/retired``, and :func:`live_snapshots` leaves these
    out; the files themselves are left to the store's retention. Both steps are
    keyed, so a rerun with the same ``as_of`` changes nothing.
    """
    final = sensor_day_finalize(spark, root, as_of)
    upsert_partitions(final, f"{store_dir}/final", SN.DAY_KEY)
    written = spark.read.parquet(f"{store_dir}/final").select(*SN.DAY_KEY).distinct()
    insert_if_absent(written.withColumn("retired_as_of", F.lit(as_of)), f"{store_dir}/retired", SN.DAY_KEY)
    return spark.read.parquet(f"{store_dir}/final")


def live_snapshots(spark: SparkSession, snapshots_dir: str, store_dir: str) -> DataFrame:
    """Snapshot rows of the days that have no final table yet."""
    snapshots = spark.read.option("header", True).csv(snapshots_dir)
    retired = read_if_exists(spark, f"{store_dir}/retired")
    if retired is None:
        return snapshots
    snapshots = snapshots.withColumn("obs_date_local", F.col("obs_date_local").cast("date"))
    return snapshots.join(retired.select(*SN.DAY_KEY), SN.DAY_KEY, "left_anti")
