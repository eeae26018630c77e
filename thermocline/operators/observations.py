"""Official observations: routing landed files, staging, dedupe and day statistics.

Envelope files carry a ``records`` array; bootstrap files carry the same
records with NULL envelope fields. Everything below is keyed by
``(station_id, obs_date_local)`` so that dedupe, running maxima and day
ranges share one hash partitioning and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.functions import numeric as N
from thermocline.functions.timeutil import iso_instant, local_wall
from thermocline.session import sized_broadcast

DAY_KEY = ["station_id", "obs_date_local"]


def with_ingest_ts(envelopes: DataFrame) -> DataFrame:
    """Parse ``ingest_ts_utc`` (ISO text) to ``ingest_ts``."""
    return envelopes.withColumn("ingest_ts", iso_instant("ingest_ts_utc"))


def known_at(envelopes: DataFrame, as_of: Column | None) -> DataFrame:
    """Envelope files landed by ``as_of``; bootstrap history always counts."""
    env = with_ingest_ts(envelopes)
    if as_of is None:
        return env
    return env.filter((F.col("source") == "bootstrap") | (F.col("ingest_ts") <= as_of))


def envelope_records(envelopes: DataFrame) -> DataFrame:
    """One row per record with its 0-based position; files without records vanish."""
    return envelopes.select(
        "*", F.posexplode("records").alias("record_pos", "rec")
    ).drop("records")


def route_kind(product: Column, source: Column) -> Column:
    p = F.lower(F.trim(product))
    return (F.when(source == "bootstrap", "METAR")
            .when(p == "metar", "METAR").when(p == "taf", "TAF").otherwise("UNKNOWN"))


def route_envelopes(envelopes: DataFrame, first_record_only: bool = False) -> DataFrame:
    """Classify landed files and emit their records.

    METAR and TAF files give one row per record (all of them, unless
    ``first_record_only``); empty ones are dropped. An unknown product gives a
    single row with ``record_pos = -1`` and NULL record fields.
    """
    env = envelopes.withColumn("kind", route_kind(F.col("product"), F.col("source")))
    known = env.filter(F.col("kind") != "UNKNOWN")
    recs = envelope_records(known)
    if first_record_only:
        recs = recs.filter(F.col("record_pos") == 0)
    rec = F.col("rec")
    routed = recs.select(
        "file_path", "kind", F.col("record_pos").cast("int").alias("record_pos"),
        F.upper(F.trim(rec.icaoId)).alias("icao_id"),
        F.when(F.col("kind") == "METAR", F.timestamp_seconds(rec.obsTime))
         .otherwise(iso_instant(rec.issueTime)).alias("record_ts"),
        F.when(F.col("kind") == "METAR", rec.rawOb).otherwise(rec.rawTAF).alias("raw_text"),
    )
    unknown = env.filter(F.col("kind") == "UNKNOWN").select(
        "file_path", "kind", F.lit(-1).alias("record_pos"), F.lit(None).cast("string").alias("icao_id"),
        F.lit(None).cast("timestamp").alias("record_ts"), F.lit(None).cast("string").alias("raw_text"),
    )
    return routed.unionByName(unknown)


def station_zones(stations: DataFrame) -> DataFrame:
    """``station_id -> time_zone``, broadcast when the dimension is small."""
    return sized_broadcast(stations.select("station_id", "time_zone").dropDuplicates(["station_id"]))


def stage_observations(envelopes: DataFrame, stations: DataFrame) -> DataFrame:
    """METAR records (and bootstrap history) as rows with instant, wall time and local date.

    Keeps records with a time and a temperature whose trimmed, upper-cased
    ``icaoId`` is a known station. The result is a bag: re-deliveries stay.
    Extra record fields (wind, category, ingest time) ride along for later jobs.
    """
    metar = envelopes.filter((F.lower(F.col("product")) == "metar") | (F.col("source") == "bootstrap"))
    if "ingest_ts" not in metar.columns:
        metar = with_ingest_ts(metar)
    rec = F.col("rec")
    rows = (envelope_records(metar)
            .filter(rec.obsTime.isNotNull() & rec.temp.isNotNull())
            .select(
                F.upper(F.trim(rec.icaoId)).alias("station_id"),
                F.timestamp_seconds(rec.obsTime).alias("obs_ts"),
                rec.temp.alias("temp_c"), rec.dewp.alias("dewpoint_c"), rec.rawOb.alias("raw_ob"),
                "file_path", F.col("record_pos").cast("int").alias("record_pos"),
                rec.wdir.alias("wdir"), rec.wspd.alias("wspd"), rec.fltCat.alias("flt_cat"),
                "ingest_ts", "source",
            ))
    staged = rows.join(station_zones(stations), "station_id")
    staged = staged.withColumn("obs_time_local", local_wall("obs_ts", "time_zone"))
    return staged.withColumn("obs_date_local", F.to_date("obs_time_local"))


STAGE_COLUMNS = ["station_id", "obs_ts", "obs_time_local", "obs_date_local", "temp_c",
                 "dewpoint_c", "raw_ob", "file_path", "record_pos"]


def dedupe_observations(staged: DataFrame, day_key: Sequence[str] = DAY_KEY) -> DataFrame:
    """One row per ``(station_id, obs_ts)``: greatest file path, then later record.

    The window partitions by station and local date (a function of the key),
    so the shuffle and sort here are reused by the running-max windows that
    follow. The winner is the first row of each instant in
    ``obs_ts, file_path desc, record_pos desc`` order.
    """
    w = Window.partitionBy(*day_key).orderBy(
        F.col("obs_ts"), F.col("file_path").desc(), F.col("record_pos").desc())
    prev = F.lag("obs_ts").over(w)
    return (staged.withColumn("_prev_ts", prev)
            .filter(F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("obs_ts")))
            .drop("_prev_ts"))


DEDUPE_COLUMNS = ["station_id", "obs_ts", "obs_time_local", "obs_date_local", "temp_c",
                  "dewpoint_c", "raw_ob", "file_path"]


def intraday_progression(observations: DataFrame, day_key: Sequence[str] = DAY_KEY) -> DataFrame:
    """Running and final maximum of each local day, and the rise still to come.

    Adds exact decimals ``running_max_c``, ``final_max_c`` and the derived °F
    values, rounded half away from zero to 2 places, plus ``remaining_h`` and
    ``running_max_f_h`` in integer hundredths for the models.
    """
    day = Window.partitionBy(*day_key)
    upto = day.orderBy("obs_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = (observations
          .withColumn("hour_local", F.hour("obs_time_local"))
          .withColumn("_run", F.max("temp_c").over(upto))
          .withColumn("_fin", F.max("temp_c").over(day)))
    run, fin = N.exact("_run"), N.exact("_fin")
    remaining = F.round((fin - run) * 9 / 5, 2)
    running_f = F.round(run * 9 / 5 + 32, 2)
    return (df
            .withColumn("running_max_c", N.round2(run))
            .withColumn("final_max_c", N.round2(fin))
            .withColumn("running_max_f", running_f.cast("double"))
            .withColumn("final_max_f", F.round(fin * 9 / 5 + 32, 2).cast("double"))
            .withColumn("remaining_delta_f", remaining.cast("double"))
            .withColumn("remaining_h", N.hundredths(remaining))
            .withColumn("running_max_f_h", N.hundredths(running_f))
            .drop("_run", "_fin"))


PROGRESSION_COLUMNS = ["station_id", "obs_ts", "obs_date_local", "hour_local", "running_max_c",
                       "final_max_c", "running_max_f", "final_max_f", "remaining_delta_f"]


def daily_range(observations: DataFrame) -> DataFrame:
    """Per station and local day: high and low in whole °C and °F, and the count."""
    agg = observations.groupBy(*DAY_KEY).agg(
        F.max("temp_c").alias("_hi"), F.min("temp_c").alias("_lo"), F.count("*").alias("obs_count"))
    return agg.select(
        *DAY_KEY, N.whole_c("_hi").alias("high_c"), N.whole_c("_lo").alias("low_c"),
        N.official_f("_hi").alias("high_f"), N.official_f("_lo").alias("low_f"), "obs_count")


def observation_context(observations: DataFrame) -> DataFrame:
    """Each observation with the day's high, low and count so far and its renderings."""
    upto = (Window.partitionBy(*DAY_KEY).orderBy("obs_ts")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return observations.select(
        "station_id", "obs_ts", "obs_date_local", "temp_c",
        N.official_f("temp_c").alias("temp_f"), "dewpoint_c",
        N.official_f("dewpoint_c").alias("dewpoint_f"), "wdir", "wspd", "flt_cat",
        F.max("temp_c").over(upto).alias("day_high_c"),
        F.min("temp_c").over(upto).alias("day_low_c"),
        F.count("*").over(upto).alias("day_count"),
        local_wall("obs_ts", F.lit("America/New_York")).alias("time_eastern"),
        local_wall("obs_ts", F.lit("America/Los_Angeles")).alias("time_pacific"),
    )
