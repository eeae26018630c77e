"""Streaming observation briefs: one brief and one outbox message per landed file.

Each micro-batch stages the new files' observations into a store partitioned
by station and local date (re-staging a replayed file only repeats rows that
deduplication collapses), then computes the briefs of the batch's files from
the stored observations of the station-days they touch, and writes briefs and
outbox messages keyed by the micro-batch id, so replays overwrite instead of
duplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators import briefs as BR
from thermocline.operators import observations as O
from thermocline.operators.notifications import brief_messages
from thermocline.schemas import OBS_ENVELOPES

OBS_COLUMNS = ["station_id", "obs_date_local", "obs_ts", "temp_c", "file_path", "record_pos", "ingest_ts"]


def _sink(stations: DataFrame, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = O.stage_observations(O.with_ingest_ts(batch), stations).select(*OBS_COLUMNS)
        staged.write.mode("append").partitionBy("station_id", "obs_date_local").parquet(f"{out_dir}/obs")
        briefs = BR.latest_records(batch, stations)
        touched = briefs.select("station_id", "obs_date_local").filter(F.col("obs_date_local").isNotNull())
        obs = spark.read.parquet(f"{out_dir}/obs").join(F.broadcast(touched.distinct()),
                                                       ["station_id", "obs_date_local"], "left_semi")
        done = BR.attach_ranges(briefs, obs)
        done.write.mode("overwrite").parquet(f"{out_dir}/briefs/batch={batch_id}")
        brief_messages(done).write.mode("overwrite").parquet(f"{out_dir}/outbox/batch={batch_id}")
    return write


def run_brief_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     stations: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Brief every observation file now in ``source_dir``; return all briefs so far."""
    stream = (spark.readStream.schema(OBS_ENVELOPES).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    query = (stream.writeStream.foreachBatch(_sink(stations, out_dir)).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/briefs").select(*BR.BRIEF_COLUMNS)
