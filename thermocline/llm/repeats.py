"""Removing long passages that occur more than once anywhere in a corpus.

A passage repeats where a window of ``length`` bytes has an equal one elsewhere. Equal
windows have the same least hash of a short run of bytes in them. So texts are cut into pieces, the
stretches of windows with one least hash, and only pieces that share it are compared: equal
ones as wholes, different ones by a suffix array with common prefixes over all of them.
Where too many pieces share a hash, as around a common passage, they are cut again into strips of a few
windows that lie alike around that run of bytes, and only strips with the same bytes in all their windows
are compared. Where even those are too many, single windows are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.llm.common import cut_lineage, documents, mix, small_batches
from thermocline.llm.suffixes import sort_suffixes

LENGTH = 400
RUN_STEPS = 6
SHARD_BYTES = 1_000_000
# Windows in a strip, when pieces are cut again. A single window needs no comparison: equal ones are copies.
STRIPS = (16, 1)
# Pieces in a batch from a Python worker.
_ROWS = 50_000
MARK_BITS = 24
# Small enough for the working arrays to stay in a core's cache.
_SLICE = 50_000
# UTF-8 never has this byte.
_BORDER = b"\xff"


def least_hashes(data: np.ndarray, length: int, run_steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of 2^``run_steps`` bytes, and for every window of ``length`` bytes the least of those in it."""
    hashes = mix(np.arange(1, 257, dtype=np.uint64))[data]
    for k in range(run_steps):
        hashes = hashes[:-(1 << k)] * np.uint64(0x9E3779B97F4A7C15 + 2 * k) + hashes[1 << k:]
    hashes = mix(hashes)
    width, n = length - (1 << run_steps) + 1, len(data) - length + 1
    blocks = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    blocks[:len(hashes)] = hashes
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return hashes, np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def cut_pieces(texts: list[bytes], length: int, run_steps: int, strip: int = 0) -> Iterator[tuple[int, int, int, int, bool, bytes]]:
    """(text number, first window, windows, least hash, whether that occurs again inside, digest) of every piece.

    Texts below ``length`` have none. With ``strip``, each text is such a piece itself and is cut into strips of at most so many
    windows; instead of the least hash they have one of the bytes that all windows of the whole strip share.
    """
    part, starts, size = [], [], 0
    for k, text in enumerate(texts):
        for a in range(0, max(len(text) - length + 1, 0), _SLICE):
            part.append(text[a:a + _SLICE + length - 1])
            starts.append((k, a))
            size += len(part[-1])
            if size > _SLICE:
                yield from _cut_slice(part, starts, length, run_steps, strip)
                part, starts, size = [], [], 0
    if part:
        yield from _cut_slice(part, starts, length, run_steps, strip)


def _cut_slice(part: list[bytes], starts: list[tuple[int, int]], length: int, run_steps: int, strip: int) -> Iterator[tuple[int, int, int, int, bool, bytes]]:
    data = b"".join(part)
    hashes, least = least_hashes(np.frombuffer(data, np.uint8), length, run_steps)
    ends = np.cumsum([len(p) for p in part])
    begins = ends - [len(p) for p in part]
    new = np.append(True, least[1:] != least[:-1])
    new[begins] = True
    if strip:
        # Equal windows have the first run with the least hash in the same place, so they fall into the same strip.
        window = np.arange(len(least))
        runs = np.flatnonzero(hashes == np.repeat(least[begins], ends - begins)[:len(hashes)])
        run = runs[np.minimum(np.searchsorted(runs, window), len(runs) - 1)]
        shared = run - (run - window) // strip * strip
        new[1:] |= (run[1:] != run[:-1]) | (shared[1:] != shared[:-1])
    first = np.flatnonzero(new)
    owner = np.searchsorted(ends, first, side="right")
    stop = np.minimum(np.append(first[1:], len(least)), ends[owner] - length + 1)
    keys, width = least.view(np.int64), length - (1 << run_steps)
    for a, b, k in zip(first.tolist(), stop.tolist(), owner.tolist()):
        if a < b:
            text, start = starts[k]
            if strip:
                key, again = int.from_bytes(hashlib.blake2b(data[shared[a]:shared[a] + length - strip + 1], digest_size=8).digest(), "little", signed=True), False
            else:
                key, again = int(keys[a]), np.count_nonzero(hashes[a:b + width] == least[a]) > 1
            yield text, a - int(begins[k]) + start, b - a, key, again, hashlib.blake2b(data[a:b + length - 1], digest_size=16).digest()


def only_marked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` without most of those whose id isn't among ``ids``, by a bitmap of 2 MB, so that fewer texts move to a join."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << MARK_BITS)) + 1
    marked = ids.select(place("id").alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for bucket, bits in marked.toLocalIterator():
        marks[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("boolean")
    def is_marked(at: pd.Series) -> pd.Series:
        bit = at.to_numpy() - 1
        return pd.Series(shared.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0)

    return texts.where(is_marked(place("id")))


def repeated_windows(texts: DataFrame, length: int = LENGTH, run_steps: int = RUN_STEPS, shard_bytes: int = SHARD_BYTES, strips: tuple[int, ...] = (0, *STRIPS)) -> DataFrame:
    """Stretches (id, first, end) of windows in ``texts`` (id, data) that begin an equal passage elsewhere too.

    Rows with one id must have one text; they count as copies of each other.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = cut_pieces(frame["data"].tolist(), length, run_steps, strips[0])
            while part := list(islice(found, _ROWS)):
                out = pd.DataFrame(part, columns=["row", "at", "n", "key", "again", "piece"])
                out["id"] = frame["id"].to_numpy()[out.pop("row").to_numpy(int)]
                yield out[["id", "at", "n", "key", "again", "piece"]]

    pieces = cut_lineage(texts.mapInPandas(cut, "id binary, at long, n long, key long, again boolean, piece binary").withColumn("line", F.monotonically_increasing_id()))
    kinds = pieces.groupBy("key", "piece").agg(F.count("*").alias("copies"), F.first("n").alias("n"), F.first("again").alias("again"), F.min("line").alias("line"))
    size = F.sum(F.col("n") + length).alias("bytes")
    shared = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("copies").alias("all"), F.max("again").alias("any"), size).where("all > 1 or any")
    kinds = cut_lineage(kinds.join(shared, "key"))
    whole = kinds.where("copies > 1").select("piece", F.lit(0).cast("long").alias("first"), F.col("n").alias("end"))

    if len(strips) == 1:
        return placed(pieces, whole)
    compared = kinds.where("kinds > 1 or again")
    ones = compared.select("line", "bytes").join(pieces, "line")
    places = ones.groupBy("id").agg(F.collect_list(F.struct("at", "n", "piece", "key", "bytes")).alias("places"))
    wanted = only_marked(texts, ones).join(places.select("id"), "id", "left_semi").groupBy("id").agg(F.first("data").alias("data")).join(places, "id")
    apart = wanted.select("data", F.explode("places").alias("p"))
    data = F.substring("data", F.col("p.at").cast("int") + 1, (F.col("p.n") + length - 1).cast("int"))
    small = F.col("p.bytes") <= shard_bytes
    cold, hot = apart.where(small), apart.where(~small)
    total = compared.where(F.col("bytes") <= shard_bytes).agg(size).first()[0] or 0
    shards = total // shard_bytes + 1

    def compare(table: pa.Table) -> pa.Table:
        owned, first, end = _repeated_in(table["data"].to_pylist(), length)
        return pa.table({"piece": table["piece"].take(pa.array(owned)), "first": first, "end": end})

    dealt = cold.select(F.pmod(F.xxhash64("p.key"), F.lit(shards)).alias("shard"), "p.piece", data.alias("data"))
    found = whole.unionByName(dealt.groupBy("shard").applyInArrow(compare, "piece binary, first long, end long"))
    if not compared.where(F.col("bytes") > shard_bytes).isEmpty():
        again = cut_lineage(hot.select(F.col("p.piece").alias("id"), data.alias("data")))
        found = found.unionByName(repeated_windows(again, length, run_steps, shard_bytes, strips[1:]).withColumnRenamed("id", "piece"))
    return placed(pieces, found)


def merged(found: DataFrame) -> DataFrame:
    """Stretches (piece, first, end) with those that overlap or adjoin made one."""
    rising = Window.partitionBy("piece").orderBy("first", "end")
    before = F.max("end").over(rising.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("new", F.when(F.col("first") <= before, 0).otherwise(1)).withColumn("run", F.sum("new").over(rising.rowsBetween(Window.unboundedPreceding, 0)))
    return apart.groupBy("piece", "run").agg(F.min("first").alias("first"), F.max("end").alias("end")).drop("run")


def placed(pieces: DataFrame, found: DataFrame) -> DataFrame:
    """Stretches ``found`` in pieces (piece, first, end), as they lie in the texts that the pieces are from.

    A piece with copies repeats as a whole, so once merged it has one stretch, and each copy gets one row.
    """
    return pieces.select("id", "at", "piece").join(merged(found), "piece").select("id", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("end")).alias("end"))


def _repeated_in(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(part number, first, end) of the stretches of windows that occur twice or more in all ``parts`` together."""
    text = np.frombuffer(_BORDER.join(parts) + _BORDER, np.uint8)
    order, prefixes = sort_suffixes(text, cap=length)
    near = prefixes >= length
    repeated = np.zeros(len(text) + 1, bool)
    repeated[order[near[:-1] | near[1:]]] = True
    ends = np.cumsum([len(p) + 1 for p in parts])
    begins = ends - [len(p) + 1 for p in parts]
    for end in ends:
        repeated[max(end - length, 0):end] = False
    turns = np.flatnonzero(np.diff(repeated, prepend=False))
    owner = np.searchsorted(ends, turns[::2], side="right")
    return owner, turns[::2] - begins[owner], turns[1::2] - begins[owner]


def without(data: pd.Series, windows: pd.Series, length: int) -> pd.DataFrame:
    """Texts without the passages that begin in the given windows, and where those lay."""
    out = []
    for text, found in zip(data, windows):
        spans: list[list[int]] = []
        for w in sorted((w["first"], w["end"]) for w in (found if found is not None else ())):
            if spans and w[0] <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], w[1] + length - 1)
            else:
                spans.append([w[0], w[1] + length - 1])
        edges = [0, *(x for s in spans for x in s), len(text)]
        out.append((b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), [{"start": a, "end": b} for a, b in spans]))
    return pd.DataFrame(out, columns=["kept", "removed"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, run_steps: int = RUN_STEPS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Cut every passage of ``length`` bytes or more that starts anywhere else too, the same text included.

    Texts count as UTF-8 bytes (null: none), each by itself; all occurrences go, and what
    counts as repeated is judged before anything is cut. Adds kept, the bytes that are left,
    and removed, the (start, end) of every stretch cut out. Repeated rows are copies and lose all
    such passages. Other input columns stay as they are.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("kept binary, removed array<struct<start:long,end:long>>")
    def cut(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        return without(texts, windows, length)

    text = lambda name: F.coalesce(F.col(name).cast("binary"), F.lit(b""))
    name = F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")).cast("binary"), F.lit(b":"), text("text"))))
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("kept", "removed")]
    windows = repeated_windows(docs.select(name.alias("id"), text("text").alias("data")), length, run_steps, shard_bytes)
    by_row = windows.groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("windows"))
    rows = docs.select(F.struct(*own).alias("row"), name.alias("id")).join(by_row, "id", "left")
    return rows.select("row", cut(text("row.text"), "windows").alias("cut")).select("row.*", "cut.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs elsewhere too, and a digest of the rest."""
    cut = remove_repeats(documents(spark, root).select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
