"""Streaming forecast recommendations: each stored discussion becomes a checked, priced forecast.

The source is the status files written by the discussion ingest. For every
page stored in a micro-batch (and reading only those pages and their replies)
the runner records the outcome (recommended
with its reply, or the first failing stage), upserts the audit snapshot of
recommended pages by target date and page, and writes one outbox message per
recommendation keyed by page. Model replies are read from the persisted
reply table, so recomputing a batch never calls the model again. Outputs are
keyed by the micro-batch id, so a replay overwrites rather than duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators.discussions import STATUS_SCHEMA
from thermocline.plans import forecasts as FP
from thermocline.plans.documents import parsed_discussions
from thermocline.sources.sinks import upsert_partitions


def _sink(spark: SparkSession, root: str, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        stored = batch.filter(F.col("status") == "stored").select("page_id", "station", "issued_at_utc")
        ids = stored.select("page_id")
        parsed = parsed_discussions(spark, root, ids)
        path = f"{out_dir}/recommendations/batch={batch_id}"
        FP.recommendations(spark, root, stored, parsed, ids).write.mode("overwrite").parquet(path)
        recs = spark.read.parquet(path)
        chosen = recs.filter(F.col("outcome") == "recommended").select("page_id", "reply_id")
        snaps = FP.snapshots(spark, root, parsed, ids).join(chosen, ["page_id", "reply_id"], "left_semi")
        upsert_partitions(snaps, f"{out_dir}/snapshots", ["target_event_date", "page_id"])
        text = F.concat(F.lit("Forecast for "), F.col("station"), F.lit(" from discussion "),
                        F.col("page_id").cast("string"), F.lit(": target "),
                        F.coalesce(F.col("target_event_date").cast("string"), F.lit("N/A")),
                        F.lit(" ("), F.col("outcome"), F.lit(")"))
        outbox = recs.filter(F.col("outcome") == "recommended").select(
            F.lit("forecast").alias("kind"), F.col("page_id").cast("string").alias("key"), text.alias("text"))
        outbox.write.mode("overwrite").parquet(f"{out_dir}/outbox/batch={batch_id}")
    return write


def run_forecast_stream(spark: SparkSession, root: str, statuses_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 100) -> DataFrame:
    """Turn every stored discussion in ``statuses_dir`` into an outcome; return all outcomes so far.

    Status files are small and the ingest writes several at a time, so a batch takes many.
    """
    schema = STATUS_SCHEMA
    stream = (spark.readStream.schema(schema).option("recursiveFileLookup", True)
              .option("maxFilesPerTrigger", files_per_batch).parquet(statuses_dir))
    query = (stream.writeStream.foreachBatch(_sink(spark, root, out_dir)).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/recommendations").drop("batch")
