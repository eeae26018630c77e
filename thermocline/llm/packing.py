"""Best-fit packing of documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm.common import cut_lineage, documents, small_batches
from thermocline.llm.tokens import encoder, vocabulary, word_runs

SEQUENCE = 2048
SEPARATOR = 0
LONG_TEXT = 100_000


def token_pieces(docs: DataFrame, length: int = SEQUENCE, keep_ids: bool = False, vocabulary_path: str | None = None) -> DataFrame:
    """Tokenize documents and cut the long ones into pieces of ``length`` tokens.

    Every document ends with the separator id; a null text is the separator
    alone. Only a document's first piece may be shorter than ``length``. Returns
    doc_id, piece, start (ids before it), length and ids_crc32; with
    ``keep_ids`` also the ids, as little-endian 32-bit integers.
    """
    small_batches(docs.sparkSession)
    ranks = vocabulary(docs.sparkSession, vocabulary_path)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode_to_numpy
        for batch in batches:
            rows, owner = [], []
            for k, text in enumerate(batch.column("text")):
                runs = word_runs(text.as_py() or "", LONG_TEXT)
                ids = np.concatenate([*(encode(r, allowed_special="all") for r in runs), [SEPARATOR]]).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    data = ids[a:b].tobytes()
                    rows.append((n, a, b - a, zlib.crc32(data), data if keep_ids else None))
                    owner.append(k)
            own = batch.column("doc_id").take(pa.array(owner, pa.int64()))
            n, start, size, crc, data = zip(*rows) if rows else [()] * 5
            columns = [own, pa.array(n, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(data, pa.binary())] * keep_ids, names + ["ids"] * keep_ids)

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put the largest items first, each into the fullest bin that still holds it.

    Returns each item's bin and offset, and each bin's fill. ``spaces`` has bit k
    set while a bin with k free places exists, so a lookup costs no search.
    """
    bins, offsets, fill = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), []
    free: list[list[int]] = [[] for _ in range(length + 1)]
    spaces = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = spaces >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            k = free[space].pop()
            if not free[space]:
                spaces ^= 1 << space
        else:
            space, k = length, len(fill)
            fill.append(0)
        bins[i], offsets[i] = k, fill[k]
        fill[k] += size
        left = space - size
        if left:
            free[left].append(k)
            spaces |= 1 << left
    return bins, offsets, np.array(fill, np.int64)


def pack(pieces: DataFrame, length: int = SEQUENCE, nearly_full: float = 0.998, items_per_task: int = 200_000) -> DataFrame:
    """Place pieces (a column ``length``, at most the sequence length) into few sequences.

    Each partition packs its own pieces best-fit. Its nearly full sequences are
    final; the others become items of a next round over fewer partitions, and so
    on until one partition has seen all that is left or a round joins nothing.
    An item keeps the list of partial sequences inside it, at most ``length``.
    Adds sequence_id and offset. Pieces must be at least 1 long.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "fill")]
    full = int(length * nearly_full)

    def base() -> int:
        return TaskContext.get().partitionId() << 33

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, held, n = base(), [], 0
        for frame in chain(frames, [None]):
            if frame is not None:
                held.append(frame)
                n += len(frame)
            if held and (frame is None or n >= items_per_task):
                rows = pd.concat(held, ignore_index=True)
                bins, offsets, fill = best_fit(rows["length"].to_numpy(), length)
                yield rows.assign(sequence_id=start + bins, offset=offsets, fill=fill[bins])
                start, held, n = start + len(fill), [], 0

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"fill": [], "parts": []}), *frames], ignore_index=True)
        bins, offsets, fill = best_fit(rows["fill"].to_numpy(np.int64), length)
        joined: list[list[dict]] = [[] for _ in fill]
        for k, offset, parts in zip(bins, offsets, rows["parts"]):
            joined[k] += [{"part": p["part"], "shift": p["shift"] + int(offset)} for p in parts]
        yield pd.DataFrame({"fill": fill, "parts": joined})

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in names)
    placed = cut_lineage(pieces.select(names).mapInPandas(place, f"{kinds}, sequence_id long, offset long, fill long"))
    part = F.struct(F.col("sequence_id").alias("part"), F.lit(0).cast("long").alias("shift"))
    items = placed.where((F.col("offset") == 0) & (F.col("fill") < full)).select("fill", F.array(part).alias("parts"))
    done, left = None, items.count()
    while left > 1:
        tasks = -(-left // items_per_task)
        merged = cut_lineage(items.repartition(tasks).mapInPandas(merge, items.schema))
        ready = merged.where(F.col("fill") >= full)
        items = merged.where(F.col("fill") < full)
        before, left = left, items.count()
        last = tasks == 1 or merged.count() == before
        final = merged if last else ready
        done = final if done is None else done.unionByName(final)
        if last:
            break
    else:
        # What the last round joined counts, even if it is no full sequence.
        done = done if done is None else done.unionByName(items)
    if done is None:
        return placed.drop("fill")
    moves = done.select(F.explode("parts").alias("p"), F.element_at("parts", 1)["part"].alias("joined")).select("p.part", "p.shift", "joined")
    moved = placed.join(moves, placed["sequence_id"] == moves["part"], "left")
    return moved.select(*[placed[f"`{c}`"] for c in names], F.coalesce("joined", "sequence_id").alias("sequence_id"),
                        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces placed into sequences of 2048 tokens."""
    return pack(token_pieces(documents(spark, root)))
