"""Poll-ingest jobs over a data root (batch form over all landed polls)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators import polls as P
from thermocline.session import use_utc, work_dir
from thermocline.sources.sinks import land_envelopes
from thermocline.sources.tables import read_table


def metar_poll_ingest(spark: SparkSession, root: str) -> DataFrame:
    """METAR records each poll admits as new or revised, per station in landing order."""
    use_utc(spark)
    return P.metar_columns(P.admit_new_records(P.poll_records(read_table(spark, root, "obs_envelopes"), "metar")))


def taf_poll_ingest(spark: SparkSession, root: str) -> DataFrame:
    """TAF forecasts each poll admits as new or amended, per station in landing order."""
    use_utc(spark)
    return P.taf_columns(P.admit_new_records(P.poll_records(read_table(spark, root, "obs_envelopes"), "taf")))


def landed_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Land what all polls admit in a fresh lake folder and read it back: one envelope per poll with its raw texts."""
    use_utc(spark)
    lake = work_dir(spark, "envelopes")
    for product in ("metar", "taf"):
        admitted = P.admit_new_records(P.poll_records(read_table(spark, root, "obs_envelopes"), product))
        land_envelopes(P.envelopes_of(admitted, product), lake)
    raw = lambda r: F.when(F.col("product") == "metar", r["rawOb"]).otherwise(r["rawTAF"])
    return spark.read.parquet(lake).select("poll_file", "product", "station", "source", "request_url", "ingest_ts_utc", "new_record_count",
                                           F.transform("records", raw).alias("raw_texts"))
