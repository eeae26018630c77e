"""Fleet health jobs over host metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocline.operators import monitoring as MO
from thermocline.session import use_utc
from thermocline.sources.tables import read_table


def host_health_check(spark: SparkSession, root: str, threshold: float = 85.0) -> DataFrame:
    use_utc(spark)
    return MO.flag_host_health(read_table(spark, root, "host_metrics"), threshold)


def host_health_hourly(spark: SparkSession, root: str, threshold: float = 85.0) -> DataFrame:
    use_utc(spark)
    return MO.hourly_fleet_status(read_table(spark, root, "host_metrics"), threshold)
