"""Remaining-rise models: how much a day's high still climbs after each hour.

All statistics are computed on integer hundredths of a °F. Exact quantiles
use Spark's ``percentile`` (linear interpolation at rank q*(n-1)); on integer
inputs its result is a multiple of 0.25 and therefore exact in a double, so
rounding it half away from zero is exact too. Means are rounded with integer
arithmetic from the sum and count. ``percentile`` and ``percentile_approx``
both aggregate partially on the map side, so a hot station or hour does not
land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.functions import numeric as N

QUANTILES = (0.25, 0.5, 0.75)
STATS = ("avg_remaining", "p25", "median", "p75")


def _quantiles(h: Column, approx: bool) -> Column:
    if approx:
        return F.percentile_approx(h, list(QUANTILES), 10000)
    return F.percentile(h, list(QUANTILES))


def _distribution(deltas: DataFrame, keys: list[str], count_name: str, approx: bool) -> DataFrame:
    agg = deltas.groupBy(*keys).agg(
        F.count("*").alias(count_name),
        F.sum("remaining_h").alias("_sum_h"),
        _quantiles(F.col("remaining_h"), approx).alias("_q"),
    )
    out = [*keys,
           N.div_half_away("_sum_h", count_name).alias("avg_h")]
    for i, name in enumerate(("p25_h", "median_h", "p75_h")):
        out.append(F.round(F.col("_q")[i], 0).cast("long").alias(name))
    return agg.select(*out, count_name)


def _to_degrees(df: DataFrame, keys: list[str], count_name: str, extra: list[str] = ()) -> DataFrame:
    return df.select(
        *keys, *extra,
        N.from_hundredths("avg_h").alias("avg_remaining"),
        N.from_hundredths("p25_h").alias("p25"),
        N.from_hundredths("median_h").alias("median"),
        N.from_hundredths("p75_h").alias("p75"),
        count_name,
    )


def hour_model_h(deltas: DataFrame, approx: bool = False) -> DataFrame:
    """Per station and local hour: mean and quartiles of the remaining rise (hundredths)."""
    return _distribution(deltas, ["station_id", "hour_local"], "samples", approx)


def hour_model(deltas: DataFrame, approx: bool = False) -> DataFrame:
    return _to_degrees(hour_model_h(deltas, approx), ["station_id", "hour_local"], "samples")


def recent_rows(deltas: DataFrame, days: int = 7) -> DataFrame:
    """Rows dated on or after each station's latest local date minus ``days`` (inclusive).

    The per-station latest date is a small aggregate (one row per station);
    adaptive execution broadcasts it at runtime once its size is known.
    """
    latest = deltas.groupBy("station_id").agg(F.max("obs_date_local").alias("_latest"))
    return (deltas.join(latest, "station_id")
            .filter(F.col("obs_date_local") >= F.date_sub("_latest", days)).drop("_latest"))


def recent_hour_model_h(deltas: DataFrame, days: int = 7, min_samples: int = 5,
                        approx: bool = False) -> DataFrame:
    return (hour_model_h(recent_rows(deltas, days), approx)
            .filter(F.col("samples") >= min_samples))


def recent_hour_model(deltas: DataFrame, days: int = 7, min_samples: int = 5,
                      approx: bool = False) -> DataFrame:
    return _to_degrees(recent_hour_model_h(deltas, days, min_samples, approx),
                       ["station_id", "hour_local"], "samples")


def bucket_id(running_f_h: Column, edges: tuple[int, int] = (60, 70)) -> Column:
    """0 below the first edge, 1 up to the second, 2 from the second (°F hundredths in)."""
    return F.when(running_f_h < edges[0] * 100, 0).when(running_f_h < edges[1] * 100, 1).otherwise(2)


def bucket_label(bid: Column, edges: tuple[int, int] = (60, 70)) -> Column:
    return (F.when(bid == 0, f"<{edges[0]}").when(bid == 1, f"{edges[0]}-{edges[1] - 1}")
            .otherwise(f"{edges[1]}+"))


def bucket_model_h(deltas: DataFrame, edges: tuple[int, int] = (60, 70), min_samples: int = 10,
                   approx: bool = False) -> DataFrame:
    rows = deltas.withColumn("bucket_id", bucket_id(F.col("running_max_f_h"), edges))
    dist = _distribution(rows, ["station_id", "hour_local", "bucket_id"], "hist_samples", approx)
    return (dist.filter(F.col("hist_samples") >= min_samples)
            .withColumn("temp_bucket", bucket_label(F.col("bucket_id"), edges)))


def bucket_model(deltas: DataFrame, edges: tuple[int, int] = (60, 70), min_samples: int = 10,
                 approx: bool = False) -> DataFrame:
    return _to_degrees(bucket_model_h(deltas, edges, min_samples, approx),
                       ["station_id", "hour_local", "bucket_id"], "hist_samples", ["temp_bucket"])


def recency_shift_h(hist_h: DataFrame, recent_h: DataFrame) -> DataFrame:
    """Recent minus full-history statistic per station and hour; 0 without a recent row."""
    r = recent_h.select("station_id", "hour_local",
                        *[F.col(f"{s}_h").alias(f"r_{s}") for s in ("avg", "p25", "median", "p75")])
    j = hist_h.join(r, ["station_id", "hour_local"], "left")
    return j.select("station_id", "hour_local", *[
        F.coalesce(F.col(f"r_{s}") - F.col(f"{s}_h"), F.lit(0).cast("long")).alias(f"{s}_shift_h")
        for s in ("avg", "p25", "median", "p75")])


def recency_shift(hist_h: DataFrame, recent_h: DataFrame) -> DataFrame:
    s = recency_shift_h(hist_h, recent_h)
    return s.select("station_id", "hour_local", *[
        N.from_hundredths(f"{k}_shift_h").alias(f"{k}_shift") for k in ("avg", "p25", "median", "p75")])


def blend_model_h(buckets_h: DataFrame, shift_h: DataFrame, weight_tenths: int = 3) -> DataFrame:
    """Bucket statistic plus ``weight_tenths / 10`` of the hour's shift, half away from zero."""
    j = buckets_h.join(shift_h, ["station_id", "hour_local"], "left")
    out = []
    for s in ("avg", "p25", "median", "p75"):
        shift = F.coalesce(F.col(f"{s}_shift_h"), F.lit(0).cast("long"))
        out.append(N.div_half_away(F.col(f"{s}_h") * 10 + shift * weight_tenths, F.lit(10)).alias(f"{s}_h"))
    return j.select("station_id", "hour_local", "bucket_id", "temp_bucket", *out, "hist_samples")


def blend_model(buckets_h: DataFrame, shift_h: DataFrame, weight_tenths: int = 3) -> DataFrame:
    return _to_degrees(blend_model_h(buckets_h, shift_h, weight_tenths),
                       ["station_id", "hour_local", "bucket_id"], "hist_samples", ["temp_bucket"])


def weight_in_tenths(weight: float) -> int:
    t = round(weight * 10)
    if abs(t - weight * 10) > 1e-9:
        raise ValueError("blend weight must be a multiple of 0.1")
    return int(t)


def blended_model_h(deltas: DataFrame, days: int = 7, recent_min: int = 5, edges: tuple[int, int] = (60, 70),
                    bucket_min: int = 10, weight_tenths: int = 3, approx: bool = False) -> DataFrame:
    """The blended bucket model in one aggregation pass over the progression rows.

    The full-history hour model, the recent hour model and the bucket model
    are three grouping sets of one aggregate, so the deduplicated progression
    is scanned and shuffled once (partial aggregation happens before the
    shuffle). Only the per-station latest date is a separate, tiny aggregate.
    """
    latest = deltas.groupBy("station_id").agg(F.max("obs_date_local").alias("_latest"))
    rows = (deltas.join(latest, "station_id")
            .withColumn("_recent", F.col("obs_date_local") >= F.date_sub("_latest", days))
            .withColumn("bucket_id", bucket_id(F.col("running_max_f_h"), edges))
            .select("station_id", "hour_local", "_recent", "bucket_id", "remaining_h"))
    keys = ["station_id", "hour_local", "_recent", "bucket_id"]
    agg = rows.groupingSets(
        [["station_id", "hour_local"], ["station_id", "hour_local", "_recent"],
         ["station_id", "hour_local", "bucket_id"]], *keys).agg(
        F.grouping_id().alias("_set"), F.count("*").alias("n"), F.sum("remaining_h").alias("_sum_h"),
        _quantiles(F.col("remaining_h"), approx).alias("_q"))
    stats = agg.select(*keys, "_set", "n", N.div_half_away("_sum_h", "n").alias("avg_h"), *quantile_columns())
    level = F.col("_set")
    return blend_statistics(stats, ["station_id", "hour_local"], level == 3, (level == 1) & F.col("_recent"), level == 2,
                            recent_min, edges, bucket_min, weight_tenths)


def quantile_columns() -> list[Column]:
    """The quantile array ``_q`` as whole hundredths."""
    return [F.round(F.col("_q")[i], 0).cast("long").alias(name) for i, name in enumerate(("p25_h", "median_h", "p75_h"))]


def blend_statistics(stats: DataFrame, hour_keys: list[str], is_whole: Column, is_recent: Column, is_bucket: Column,
                     recent_min: int, edges: tuple[int, int], bucket_min: int, weight_tenths: int) -> DataFrame:
    """Shift each bucket's statistics by its hour's recent change.

    ``stats`` holds the hour's statistics over the whole history and over the
    recent days beside those of its buckets; the three conditions tell them apart.
    """
    values = F.struct("avg_h", "p25_h", "median_h", "p75_h")
    hour = Window.partitionBy(*hour_keys)
    whole = F.max(F.when(is_whole, values)).over(hour)
    recent = F.max(F.when(is_recent & (F.col("n") >= recent_min), values)).over(hour)
    shifted = [N.div_half_away(F.col(s) * 10 + F.coalesce(F.col("_recent_h")[s] - F.col("_whole_h")[s], F.lit(0))
                               * weight_tenths, F.lit(10)).alias(s) for s in ("avg_h", "p25_h", "median_h", "p75_h")]
    return (stats.withColumns({"_whole_h": whole, "_recent_h": recent})
            .filter(is_bucket & (F.col("n") >= bucket_min))
            .select(*hour_keys, "bucket_id", bucket_label(F.col("bucket_id"), edges).alias("temp_bucket"),
                    *shifted, F.col("n").alias("hist_samples")))
