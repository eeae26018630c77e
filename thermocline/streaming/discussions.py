"""Streaming discussion ingest: status per polled page, stored texts keyed by station and issue time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators import bulletins as BU
from thermocline.operators import discussions as DI
from thermocline.schemas import BULLETIN_PAGES
from thermocline.sources.sinks import upsert_partitions


def _sink(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # written to two tables; the state step must run once
        batch.select(*DI.STATUS_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/statuses/batch={batch_id}")
        stored = (batch.filter(F.col("status") == "stored")
                  .select("station", F.date_format("issued_at_utc", "yyyyMMdd'T'HHmm'Z'").alias("issued"),
                          "page_id", "issued_at_utc", "text"))
        upsert_partitions(stored, f"{out_dir}/bulletins", ["station", "issued"])
        batch.unpersist()
    return write


def run_discussion_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Process every page file now in ``source_dir``; return all statuses so far."""
    pages = (spark.readStream.schema(BULLETIN_PAGES).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source_dir).filter(F.col("product") == "AFD"))
    polled = BU.discussion_fields(pages).withColumn(
        "reject_reason", F.coalesce(F.col("clean_reason"), F.col("stamp_reason")))
    statuses = DI.poll_statuses_stream(polled)
    query = (statuses.writeStream.foreachBatch(_sink(out_dir)).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/statuses").drop("batch")
