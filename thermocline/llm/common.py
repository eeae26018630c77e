"""Helpers shared by the corpus operators: cutting lineage, stable samples and word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def shared_folder(spark: SparkSession) -> str:
    """Where all executors can write: the session's ``spark.checkpoint.dir``, or its warehouse where that is unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints").rstrip("/")


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send Python workers at most ``rows`` documents at a time; the usual 10,000 rows are meant for short values."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a working folder that the caller made itself, in whatever store it is."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def replace_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns``; an input column whose name differs only in case is replaced too."""
    taken = {name.lower() for name in columns}
    return df.select(*[df[f"`{name}`"] for name in df.columns if name.lower() not in taken],
                     *[value.alias(name) for name, value in columns.items()])


def boxed(df: DataFrame, *results: str, **columns: Column) -> DataFrame:
    """Working ``columns`` beside ``row``, which holds the columns of ``df`` except those named like one of ``results``.

    So no name of the caller's can clash with a working one; ``row.*`` gives them back.
    """
    taken = {name.lower() for name in results}
    own = F.struct(*[df[f"`{name}`"] for name in df.columns if name.lower() not in taken])
    return df.select(own.alias("row"), *[value.alias(name) for name, value in columns.items()])


def unit_hash(*columns: str) -> Column:
    """A number in [0, 1) that depends on the values alone, for samples that a rerun draws again."""
    return (F.xxhash64(*columns).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SLICE_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 65_536), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"]


@dataclass
class Words:
    """The words of some consecutive texts: where each lies in ``raw``, its hash, and where the texts' words end."""

    first: int
    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_ends: np.ndarray


def split_words(texts: list[str | None], between: np.ndarray = _SPACE) -> Iterator[Words]:
    """All words of all texts, in slices of about ``SLICE_BYTES``.

    Words are the runs of bytes outside ``between``, by default ASCII white space, with A-Z in lower case. The words
    of a slice's k-th text begin at ``text_ends[k]`` and end before
    ``text_ends[k + 1]``; the slice's first text is number ``first``. Memory follows
    the slice, or the longest text where that is longer.
    """
    first, size, part = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if part and size + len(data) > SLICE_BYTES:
            yield _split_slice(first, part, between)
            first, size, part = i, 0, []
        part.append(data)
        size += len(data) + 1
    if part:
        yield _split_slice(first, part, between)


def _split_slice(first: int, part: list[bytes], between: np.ndarray) -> Words:
    raw = _LOWER[np.frombuffer(b" " + b" ".join(part) + b" ", np.uint8)]
    space = between[raw]
    turn = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = turn[::2], turn[1::2]
    up, down = _power_tables(len(raw))
    sums = np.add.accumulate(_BYTE[raw] * up)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    edges = np.cumsum([0] + [len(x) + 1 for x in part])
    return Words(first, raw, starts, ends, hashes, np.searchsorted(starts, edges + 1))


def word_hashes(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first, hashes, text_ends) of each slice of ``split_words``."""
    for words in split_words(texts):
        yield words.first, words.hashes, words.text_ends


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, is kept from training and measures what was learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_by_group(rows: DataFrame, group: str, per_group: int, *draw_by: str) -> DataFrame:
    """About ``per_group`` rows of every group (all of a smaller one); the values of ``draw_by`` decide which."""
    sizes = rows.groupBy(group).count().withColumnRenamed(group, "_of").withColumnRenamed("count", "_size")
    drawn = rows.join(F.broadcast(sizes), rows[group].eqNullSafe(sizes["_of"])).where(unit_hash(*draw_by) * F.col("_size") < per_group)
    return drawn.drop("_of", "_size")
