"""Fleet health: flag CPU, memory and disk use at or above a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocline.functions.timeutil import hour_ceiling

METRICS = (("cpu", "cpu_percent"), ("memory", "memory_percent"), ("disk", "disk_percent"))


def flag_host_health(metrics: DataFrame, threshold: float = 85.0) -> DataFrame:
    """Each sample with its issues (cpu, memory, disk order) and a status."""
    issues = F.array_compact(F.array(*[
        F.when(F.col(c) >= threshold, F.lit(name)) for name, c in METRICS]))
    return (metrics.withColumn("issues", issues)
            .withColumn("status", F.when(F.size("issues") == 0, "healthy").otherwise("warning")))


def hourly_fleet_status(metrics: DataFrame, threshold: float = 85.0) -> DataFrame:
    """At each whole UTC hour H, every host's latest sample in (H - 1 hour, H].

    Each sample belongs to exactly one check (the ceiling of its time to the
    hour), so checks need no expansion. Checks run from the first sample's
    hour to the last sample's hour. The last-hour bound is a one-row global
    aggregate joined on a constant key.
    """
    # Identical repeated rows need no dedupe: the ordering below ties them and either one wins.
    samples = metrics.withColumn("check_ts", hour_ceiling("ts"))
    bound = F.broadcast(metrics.agg(F.date_trunc("hour", F.max("ts")).alias("_last_check"))
                        .withColumn("_k", F.lit(1)))
    samples = (samples.withColumn("_k", F.lit(1)).join(bound, "_k")
               .filter(F.col("check_ts") <= F.col("_last_check")).drop("_k", "_last_check"))
    w = Window.partitionBy("check_ts", "host").orderBy(
        F.col("ts").desc(), F.col("cpu_percent").desc_nulls_last(),
        F.col("memory_percent").desc_nulls_last(), F.col("disk_percent").desc_nulls_last())
    latest = samples.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return flag_host_health(latest, threshold).select(
        "check_ts", "host", "ts", "cpu_percent", "memory_percent", "disk_percent", "issues", "status")
