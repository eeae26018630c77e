"""Session-level helpers: the UTC clock, shared work folders and sized broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (stations, per-station aggregates, today's contracts) stay far
# below this many rows; above it a join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def use_utc(spark: SparkSession) -> SparkSession:
    """All instants in the data are UTC; wall-clock conversions assume a UTC session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory); jobs never fall back to a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/thermocline/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from the stored rows."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``limit`` rows.

    Used for dimension-sized sides (stations, per-series aggregates). A side
    that turns out larger is returned unchanged, so the planner picks a
    shuffle join instead of shipping it to every executor.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
