"""Weather-model jobs over a data root: observations to the contract lookup.

Each public function takes ``(spark, root)`` (``root`` holds one Parquet
dataset per table) plus keyword parameters, and returns a lazy DataFrame.
The flagship is :func:`market_weather_lookup_build`: for each station's
contracts of the local day, how much the day's high usually still rises,
by local hour and by bucket of the running maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions import numeric as N
from thermocline.functions.timeutil import iso_instant, local_midnight, local_wall
from thermocline.operators import history as H
from thermocline.operators import markets as MK
from thermocline.operators import models as M
from thermocline.operators import observations as O
from thermocline.session import use_utc
from thermocline.sources.sinks import export_lookup
from thermocline.sources.tables import read_table

DEFAULT_AS_OF = "2025-11-18T20:00:00Z"

LOOKUP_COLUMNS = ["station_id", "event_date", "event_ticker", "market_ticker", "yes_sub_title",
                  "strike_type", "floor_strike", "cap_strike", "hour_local", "bucket_id",
                  "temp_bucket", "avg_remaining", "p25", "median", "p75", "hist_samples"]


def _ts(text: str | None) -> Column | None:
    return None if text is None else iso_instant(F.lit(text))


def staged(spark: SparkSession, root: str, as_of: Column | None = None) -> DataFrame:
    use_utc(spark)
    env = O.known_at(read_table(spark, root, "obs_envelopes"), as_of)
    return O.stage_observations(env, read_table(spark, root, "stations"))


def deduped(spark: SparkSession, root: str, as_of: Column | None = None) -> DataFrame:
    return O.dedupe_observations(staged(spark, root, as_of))


def progression(spark: SparkSession, root: str, as_of: Column | None = None) -> DataFrame:
    return O.intraday_progression(deduped(spark, root, as_of))


# Registered jobs -----------------------------------------------------------------


def stage_observations(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root).select(*O.STAGE_COLUMNS)


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    return deduped(spark, root).select(*O.DEDUPE_COLUMNS)


def intraday_progression(spark: SparkSession, root: str) -> DataFrame:
    return progression(spark, root).select(*O.PROGRESSION_COLUMNS)


def hour_model(spark: SparkSession, root: str, approx: bool = False) -> DataFrame:
    return M.hour_model(progression(spark, root), approx)


def hour_model_approx(spark: SparkSession, root: str) -> DataFrame:
    return hour_model(spark, root, approx=True)


def recent_hour_model(spark: SparkSession, root: str, days: int = 7, min_samples: int = 5) -> DataFrame:
    return M.recent_hour_model(progression(spark, root), days, min_samples)


def bucket_model(spark: SparkSession, root: str, edges: tuple[int, int] = (60, 70),
                 min_samples: int = 10) -> DataFrame:
    return M.bucket_model(progression(spark, root), edges, min_samples)


def recency_shift(spark: SparkSession, root: str, days: int = 7, min_samples: int = 5) -> DataFrame:
    p = progression(spark, root)
    return M.recency_shift(M.hour_model_h(p), M.recent_hour_model_h(p, days, min_samples))


def blend_model(spark: SparkSession, root: str, weight: float = 0.3) -> DataFrame:
    return M._to_degrees(blended_h(progression(spark, root), weight=weight),
                         ["station_id", "hour_local", "bucket_id"], "hist_samples", ["temp_bucket"])


def blended_h(prog: DataFrame, approx: bool = False, days: int = 7, recent_min: int = 5,
              edges: tuple[int, int] = (60, 70), bucket_min: int = 10, weight: float = 0.3) -> DataFrame:
    """The blended bucket model (hundredths) from progression rows, in one aggregation pass."""
    return M.blended_model_h(prog, days, recent_min, edges, bucket_min, M.weight_in_tenths(weight), approx)


def lookup_contracts(events: DataFrame, contracts: DataFrame, stations: DataFrame,
                     as_of: Column) -> DataFrame:
    """Contracts of each station's events dated its local day of ``as_of``, known by then."""
    ev = events.filter(iso_instant("collected_at_utc") <= as_of)
    ct = contracts.filter(iso_instant("collected_at_utc") <= as_of)
    docs = MK.build_event_documents(ev, ct)
    return MK.current_contracts(docs, stations, as_of)


def join_lookup(contracts_today: DataFrame, blended: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Every contract of a station times every blended (hour, bucket) row of it.

    Both sides are keyed by station (and date, for models of many dates): a station has a handful of contracts a
    day and at most 24 x 3 model rows, so this equi-join stays small.
    """
    b = M._to_degrees(blended, [*keys, "hour_local", "bucket_id"], "hist_samples", ["temp_bucket"])
    return contracts_today.join(b, list(keys)).select(*LOOKUP_COLUMNS)


def lookup_at(spark: SparkSession, root: str, as_of: Column, approx: bool = False) -> DataFrame:
    prog = progression(spark, root, as_of)
    today = lookup_contracts(read_table(spark, root, "market_events"),
                             read_table(spark, root, "market_contracts"),
                             read_table(spark, root, "stations"), as_of)
    return join_lookup(today, blended_h(prog, approx))


def market_weather_lookup_build(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Flagship: the blended remaining-rise model for each of today's contracts."""
    use_utc(spark)
    return lookup_at(spark, root, _ts(as_of))


def run_lookup_build(spark: SparkSession, root: str, out_dir: str, lookup: Callable[..., DataFrame] = market_weather_lookup_build,
                     **params: str) -> DataFrame:
    """Build a lookup and store it by event date; a rerun replaces only its own dates.

    ``lookup`` is this one, :func:`market_weather_lookup_approx` or :func:`lookup_backfill`, and ``params`` are its own.
    """
    export_lookup(lookup(spark, root, **params), out_dir)
    return spark.read.parquet(out_dir)


def market_weather_lookup_approx(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The flagship lookup with approximate quantiles, for very long histories."""
    use_utc(spark)
    return lookup_at(spark, root, _ts(as_of), approx=True)


def current_market_projection(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each of today's contracts: its price, and the day's high projected from the latest observation.

    The projection adds the model's usual remaining rise to the running
    maximum. Contracts stay without it where there is no observation or model row.
    """
    use_utc(spark)
    now = _ts(as_of)
    prog = progression(spark, root, now)
    docs = MK.build_event_documents(*[t.filter(iso_instant("collected_at_utc") <= now) for t in (
        read_table(spark, root, "market_events"), read_table(spark, root, "market_contracts"))])
    contracts = MK.with_prices(MK.todays_contracts(docs, read_table(spark, root, "stations"), now), F.col("m"))
    today = F.to_date(local_wall(now, F.col("time_zone")))
    latest = (prog.filter((F.col("obs_date_local") == today) & (F.col("obs_ts") <= now)).groupBy("station_id")
              .agg(F.max(F.struct("obs_ts", "hour_local", "running_max_f", "running_max_f_h")).alias("_now"))
              .select("station_id", "_now.*").withColumn("bucket_id", M.bucket_id(F.col("running_max_f_h"))))
    state = latest.join(blended_h(prog), ["station_id", "hour_local", "bucket_id"], "left")
    high = F.col("running_max_f_h") + F.col("median_h")
    return contracts.select("station_id", "event_date", "m", "mid_cents").join(state, "station_id", "left").select(
        "station_id", "event_date", F.col("m.ticker").alias("market_ticker"), "m.yes_sub_title", "obs_ts", "hour_local",
        "running_max_f", N.from_hundredths(F.col("running_max_f_h") + F.col("p25_h")).alias("projected_p25_f"),
        N.from_hundredths(high).alias("projected_high_f"),
        N.from_hundredths(F.col("running_max_f_h") + F.col("p75_h")).alias("projected_p75_f"),
        MK.fits_strikes(F.floor((high + 50) / 100), F.col("m")).alias("in_bracket"), "mid_cents")


def daily_range(spark: SparkSession, root: str) -> DataFrame:
    return O.daily_range(deduped(spark, root))


def observation_context(spark: SparkSession, root: str) -> DataFrame:
    return O.observation_context(deduped(spark, root))


def route_envelopes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return O.route_envelopes(read_table(spark, root, "obs_envelopes"))


def _end_of_local_day(d: Column, tz: Column) -> Column:
    """Last second of local date ``d`` in zone ``tz``."""
    return local_midnight(F.date_add(d, 1), tz) - F.expr("INTERVAL 1 SECOND")


def lookup_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The contract lookup as the scheduled job would have built it at the end of each event date.

    An observation counts from the first date by whose end it was made and
    landed; :mod:`thermocline.operators.history` keeps the models of all dates
    from there. An event only ever uses collections made by the end of its date.
    """
    use_utc(spark)
    stations = read_table(spark, root, "stations")
    events = read_table(spark, root, "market_events")
    contracts = read_table(spark, root, "market_contracts")
    zones = MK.series_zones(stations)

    # Contracts of each event as known at the end of its own date.
    ev = events.withColumn("event_date", MK.event_date_of(F.col("event_ticker"))).join(zones, "series_ticker")
    ev = ev.filter(iso_instant("collected_at_utc") <= _end_of_local_day(F.col("event_date"), F.col("time_zone")))
    ct = (contracts.withColumn("_d", MK.event_date_of(F.col("event_ticker")))
          .withColumn("series_ticker", F.regexp_extract("event_ticker", r"^(.*)-\d{2}[A-Z]{3}\d{2}$", 1))
          .join(zones.select("series_ticker", "time_zone"), "series_ticker")
          .filter(iso_instant("collected_at_utc") <= _end_of_local_day(F.col("_d"), F.col("time_zone")))
          .drop("_d", "time_zone", "series_ticker"))
    docs = MK.latest_documents(MK.build_event_documents(ev.drop("event_date", "station_id", "time_zone"), ct))
    docs = docs.join(zones, "series_ticker")
    m = F.col("m")
    today = MK.explode_contracts(docs).select(
        "station_id", "event_date", "event_ticker", m.ticker.alias("market_ticker"),
        m.yes_sub_title.alias("yes_sub_title"), m.strike_type.alias("strike_type"),
        m.floor_strike.alias("floor_strike"), m.cap_strike.alias("cap_strike"))

    dates = today.select("station_id", F.col("event_date").alias("model_date")).distinct()
    models = H.blended_models_h(staged(spark, root), H.known_by_day_end(), dates)
    return join_lookup(today, models.withColumnRenamed("model_date", "event_date"), ["station_id", "event_date"])


def lookup_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well the model known at each midnight foretold the rest of that day's rise, per station and local hour.

    Every observation of a day is held against the model row of its hour and
    bucket, built only from what had landed when the day began.
    """
    use_utc(spark)
    rows = staged(spark, root)
    seen = (O.intraday_progression(O.dedupe_observations(rows))
            .withColumn("bucket_id", M.bucket_id(F.col("running_max_f_h")))
            .withColumnRenamed("obs_date_local", "model_date"))
    dates = rows.select("station_id", F.col("obs_date_local").alias("model_date")).distinct()
    models = H.blended_models_h(rows, H.known_by_midnight(), dates)
    error = F.col("median_h") - F.col("remaining_h")
    scored = seen.join(models, ["station_id", "model_date", "hour_local", "bucket_id"], "left")
    agg = scored.groupBy("station_id", "hour_local").agg(
        F.count("*").alias("observation_count"), F.count("median_h").alias("forecast_count"),
        F.sum(error).alias("_error"), F.sum(F.abs(error)).alias("_abs_error"),
        F.count_if(F.col("remaining_h").between(F.col("p25_h"), F.col("p75_h"))).alias("within_quartiles"))

    def mean(total: str) -> Column:
        return F.when(F.col("forecast_count") > 0, N.from_hundredths(N.div_half_away(total, "forecast_count")))

    return agg.select("station_id", "hour_local", "observation_count", "forecast_count",
                      mean("_error").alias("mean_error"), mean("_abs_error").alias("mean_abs_error"), "within_quartiles")
