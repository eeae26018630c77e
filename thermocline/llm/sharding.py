"""Sharding a corpus into ranges of nearly equal bytes with a histogram sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.llm.common import boxed, cut_lineage, documents

# The key's upper bits hash the text, so equal texts lie side by side; its lower
# bits hash the id, so that a group of copies larger than a shard can be divided.
ID_BITS = 24
PROBES = 32


def spread_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    low = (1 << ID_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def count_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows below each probe; every task sends one sum per interval."""
    n = len(probes) + 1

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for frame in frames:
            at = np.searchsorted(probes, frame["key"].to_numpy(), side="right")
            np.add.at(size, at, frame["size"].to_numpy())
            rows += np.bincount(at, minlength=n)
        at = np.flatnonzero(rows)
        yield pd.DataFrame({"at": at, "size": size[at], "n": rows[at]})

    total = keys.mapInPandas(tally, "at long, size long, n long").groupBy("at").agg(F.sum("size"), F.sum("n")).collect()
    out = np.zeros((2, n), np.int64)
    for at, size, rows in total:
        out[:, at] = size, rows
    size, rows = np.cumsum(out, axis=1)[:, :-1]
    return size, rows


def find_splitters(keys: DataFrame, shares: np.ndarray, tolerance: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys below which the given shares of all bytes lie, within ``tolerance`` bytes each.

    Each pass counts below a few probes inside every interval that still holds
    an open splitter. A splitter is settled when it is near enough, or when no
    more than one row lies between its neighbours. Returns the splitters, the rows
    below each, and the number of passes.
    """
    size, n = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    low, high = -(1 << 63), (1 << 63) - 1
    known, below, rows = np.array([low, high]), np.array([0, size]), np.array([0, n])
    goals, passes = shares * size, 0
    while True:
        right = np.clip(np.searchsorted(below, goals, side="right"), 1, len(known) - 1)
        left = right - 1
        best = np.where(goals - below[left] <= below[right] - goals, left, right)
        far = (np.abs(below[best] - goals) > tolerance) & (rows[right] - rows[left] > 1)
        probes: set[int] = set()
        for a, b in {(int(known[i]), int(known[i + 1])) for i in left[far]}:
            count = PROBES if passes else PROBES * (len(shares) + 1)
            grain = 1 << ID_BITS if b - a > 2 << ID_BITS else 1
            probes |= {(a + (b - a) * k // count) // grain * grain for k in range(1, count)} - {a, b}
        probes = {p for p in probes if low < p < high} - set(known.tolist())
        if not probes:
            return known[best], rows[best], passes
        new = np.array(sorted(probes))
        counted = count_below(keys, new)
        order = np.argsort(np.concatenate([known, new]), kind="stable")
        known, below, rows = (np.concatenate(pair)[order] for pair in ((known, new), (below, counted[0]), (rows, counted[1])))
        passes += 1


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = 0.002, ranges: int | None = None) -> DataFrame:
    """Deal documents into ``shards`` of nearly equal bytes, each in one fixed order.

    Adds size (UTF-8 bytes of the text plus one), shard and slot, the gapless
    place in the shard. Equal texts stay together unless that would unbalance
    the shards by more than ``tolerance`` of a shard. Rows with equal text and
    equal id always share a shard. Texts and all other columns move once, into
    ``ranges`` key ranges (by default the session's shuffle partitions); since the
    rows below every range are known, places need no second pass.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    wide = boxed(docs, "size", "shard", "slot", size=size, key=spread_key(), id=F.col("doc_id"))
    keys = cut_lineage(wide.select("key", "size"))
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_shard = -(-ranges // shards)
    shares = np.arange(1, shards * per_shard) / (shards * per_shard)
    outer = np.arange(1, len(shares) + 1) % per_shard == 0
    size = keys.agg(F.sum("size")).first()[0] or 0
    room = np.where(outer, tolerance * size / shards, 0.2 * size / (shards * per_shard))
    splitters, below, _ = find_splitters(keys, shares, room)
    splitters, below = np.maximum.accumulate(splitters), np.maximum.accumulate(below)
    first = np.concatenate([[0], below])
    shard_start = np.concatenate([[0], below[outer]])

    @F.pandas_udf("range int, shard int, base long")
    def locate(key: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(splitters, key.to_numpy(), side="right")
        shard = np.searchsorted(splitters[outer], key.to_numpy(), side="right")
        return pd.DataFrame({"range": at, "shard": shard, "base": first[at] - shard_start[shard]})

    order = Window.partitionBy("place.range").orderBy("key", "id")
    slot = F.row_number().over(order) - 1 + F.col("place.base")
    return wide.withColumn("place", locate("key")).select("row.*", "size", "place.shard", slot.cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with a digest of each text."""
    placed = shard_by_bytes(documents(spark, root), shards=8)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
