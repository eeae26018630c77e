"""Streaming poll ingest: admit new or revised records as poll files land, then land envelopes.

Each micro-batch admits records against the per-station mark held in Spark
state, then writes (1) one envelope per station and poll with its admitted
records oldest first and (2) the admitted record rows. Envelopes land once and never
change; record rows are keyed by the micro-batch id, so a batch replayed after a
failure overwrites its own rows instead of duplicating them; the state (the mark) is committed by Spark
only after the batch's writes succeed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators import polls as P
from thermocline.schemas import OBS_ENVELOPES, OBS_RECORD
from thermocline.sources.sinks import land_envelopes


def _sink(out_dir: str, product: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # written to two tables; the state step must run once
        admitted = batch.withColumn("rec", F.from_json("rec_json", OBS_RECORD)).drop("rec_json")
        shaped = P.metar_columns(admitted) if product == "metar" else P.taf_columns(admitted)
        shaped.write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch_id}")
        land_envelopes(P.envelopes_of(admitted, product), f"{out_dir}/envelopes")
        batch.unpersist()
    return write


def run_poll_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                    product: str = "metar", files_per_batch: int = 1) -> DataFrame:
    """Process every poll file now in ``source_dir`` and return all admitted records so far.

    Restarting with the same ``checkpoint_dir`` resumes after the last
    committed batch, so records are neither lost nor repeated.
    """
    stream = (spark.readStream.schema(OBS_ENVELOPES).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    admitted = P.admit_stream(P.poll_records(stream, product))
    query = (admitted.writeStream.foreachBatch(_sink(out_dir, product))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/records").drop("batch")
