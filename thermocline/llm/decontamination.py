"""Finding benchmark passages in documents, edited ones included, by the q-gram lemma.

Benchmark items are cut into segments: long ones side by side, which leave room for
edits, and short ones that overlap, so that a quote of a part of an item holds a
whole one too. If a segment occurs in a text with at most
e edits, both share at least length + 1 - q(e + 1) q-grams, on diagonals that lie
at most e apart. Shared q-grams are therefore counted in overlapping bands of
diagonals; bands below that bound cannot hold a match, the others are verified by
an alignment inside the band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm.common import documents, small_batches

Q = 10
SEGMENT = 100
# A quote of at least WINDOW + STEP - 1 characters holds a whole short segment, wherever it begins.
WINDOW, STEP = 60, 20
EDIT_SHARE = 0.06
SHARED = 8
BLOCK_CHARS = 2_000_000
_SLICE_CHARS = 500_000
_FILTER_BITS = 22
# Lower case for the letters that keep their length, all white space as a blank.
_FOLD = np.array([32 if chr(c).isspace() else ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in range(0x600)], np.uint32)


def folded(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < len(_FOLD), _FOLD[np.minimum(codes, len(_FOLD) - 1)], codes)


def grams(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``Q`` characters from each place on, by joining ever longer neighbours."""
    codes = codes.astype(np.uint32)
    two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    four = two[:-2] * np.uint32(0x85EBCA77) + two[2:]
    eight = four[:-4] * np.uint32(0xC2B2AE3D) + four[4:]
    ten = eight[:-2] * np.uint32(0x27D4EB2F) + two[8:]
    return (ten ^ (ten >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


@dataclass
class Index:
    """The different segments of one block of benchmark items and a sorted list of their q-grams.

    ``owners`` has the items of each segment and where it begins in them, ``size`` the length of
    each item, and ``short`` the items too short for a q-gram by their text.
    """

    owners: list[dict[int, int]]
    size: dict[int, int]
    short: dict[bytes, int]
    codes: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    gram: np.ndarray
    segment: np.ndarray
    place: np.ndarray
    seen: np.ndarray


def index_items(items: list[tuple[int, str]], segment: int = SEGMENT, edit_share: float = EDIT_SHARE) -> Index:
    """Cut items into segments and index them.

    The long segments have ``segment`` to twice as many characters, the short ones
    ``WINDOW`` and begin every ``STEP``; a shorter item is one segment.
    A segment's edits are ``edit_share`` of its length, or fewer where the lemma
    would ask for no common q-gram. Segments that items share are kept once,
    and those that hold much of what others have allow fewer edits.
    """
    known, owners, codes, length, short = {}, [], [], {}, {}
    for item, text in items:
        whole = folded(text)
        length[item] = len(whole)
        if len(whole) < Q:
            short.setdefault(whole.tobytes(), item)
        for a, b in _cuts(len(whole), segment):
            if b - a >= Q:
                k = known.setdefault(whole[a:b].tobytes(), len(codes))
                if k == len(codes):
                    codes.append(whole[a:b])
                    owners.append({})
                owners[k].setdefault(item, a)
    each = [grams(c) for c in codes]
    gram = np.concatenate([np.empty(0, np.uint32), *each])
    segment = np.repeat(np.arange(len(codes)), [len(g) for g in each])
    place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in each)])
    # What many items share says nothing about one of them: a segment goes by its other q-grams, if it has any.
    own = ~np.isin(gram, _shared_grams([grams(folded(text)) for _, text in items if len(text) >= Q]))
    telling = np.bincount(segment, own, len(codes)).astype(np.int64)
    own |= telling[segment] == 0
    telling = np.bincount(segment, own, len(codes)).astype(np.int64)
    size = np.array([len(c) for c in codes], np.int64)
    edits = np.minimum(np.minimum((edit_share * size).astype(np.int64), size // Q - 1), (telling - 1) // Q)
    gram, segment, place = gram[own], segment[own], place[own]
    order = np.argsort(gram, kind="stable")
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[gram >> np.uint32(32 - _FILTER_BITS)] = True
    return Index(owners, length, short, codes, edits, telling - Q * edits, gram[order], segment[order], place[order], seen)


def _shared_grams(items: list[np.ndarray]) -> np.ndarray:
    """The q-grams that more than ``SHARED`` items have."""
    found, count = np.unique(np.concatenate([np.empty(0, np.uint32), *map(np.unique, items)]), return_counts=True)
    return found[count > SHARED]


def _cuts(size: int, segment: int) -> list[tuple[int, int]]:
    """Where the segments of an item of ``size`` characters begin and end, the long ones first."""
    parts = max(1, size // segment)
    edges = [k * (size // parts) + min(k, size % parts) for k in range(parts + 1)]
    last = max(size - WINDOW, 0)
    return list(dict.fromkeys([*zip(edges, edges[1:]), *((a, min(a + WINDOW, size)) for a in [*range(0, last, STEP), last])]))


def align(segments: list[np.ndarray], text: np.ndarray, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each segment into some part of ``text``, and where that part ends.

    Only diagonals ``low`` to ``low + width - 1`` are tried, for all segments at once.
    """
    n, longest = len(segments), max(map(len, segments))
    size = np.array([len(s) for s in segments])
    table = np.full((n, longest), 0xFFFFFFFF, np.uint32)
    for k, s in enumerate(segments):
        table[k, :len(s)] = s
    steps = np.arange(width)
    cost, ends = np.zeros((n, width), np.int64), np.zeros((n, 2), np.int64)
    for i in range(longest):
        at = low[:, None] + steps + i
        inside = (at >= 0) & (at < len(text))
        same = inside & (text[np.clip(at, 0, len(text) - 1)] == table[:, i, None])
        skipped = np.concatenate([cost[:, 1:], np.full((n, 1), 1 << 30)], axis=1) + 1
        best = np.minimum(cost + ~same, skipped)
        cost = np.minimum.accumulate(best - steps, axis=1) + steps
        done = size == i + 1
        if done.any():
            where = cost[done].argmin(1)
            ends[done] = np.stack([cost[done].min(1), low[done] + where + i + 1], axis=1)
    return ends[:, 0], ends[:, 1]


def search(texts: list[str | None], index: Index) -> Iterator[tuple[int, int, int, int, int]]:
    """All (text number, segment, start, end, edits) where a segment occurs within its edits."""
    part, first, size = [], 0, 0
    for k, text in enumerate([*texts, None]):
        if part and (k == len(texts) or size + len(text or "") > _SLICE_CHARS):
            yield from _search_slice(part, first, index)
            part, first, size = [], k, 0
        part.append(text or "")
        size += len(text or "")


def _search_slice(part: list[str], first: int, index: Index) -> Iterator[tuple[int, int, int, int, int]]:
    text = folded(("\0" * Q).join(part) + "\0" * Q)
    starts = np.cumsum([0] + [len(t) + Q for t in part])
    hashed = grams(text)
    at = np.flatnonzero(index.seen[hashed >> np.uint32(32 - _FILTER_BITS)])
    left, right = (np.searchsorted(index.gram, hashed[at], side) for side in ("left", "right"))
    count = right - left
    at, left, count = at[count > 0], left[count > 0], count[count > 0]
    if not len(at):
        return
    hit = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
    segment, diagonal = index.segment[hit], np.repeat(at, count) - index.place[hit] + (1 << 20)
    step = np.maximum(index.edits[segment], 1)
    band = diagonal // step
    keys = np.concatenate([segment << 40 | band, segment << 40 | (band - 1)])
    keys, shared = np.unique(keys, return_counts=True)
    segment, band = keys >> 40, keys & ((1 << 40) - 1)
    keep = shared >= index.least[segment]
    segment, band = segment[keep], band[keep]
    if not len(segment):
        return
    low = band * np.maximum(index.edits[segment], 1) - (1 << 20)
    edits, ends = align([index.codes[s] for s in segment], text, low, 2 * int(max(index.edits[segment].max(), 1)) + 1)
    for s, e, end in {(int(s), int(e), int(end)) for s, e, end in zip(segment, edits, ends) if e <= index.edits[s]}:
        owner = int(np.searchsorted(starts, end - 1, side="right")) - 1
        yield first + owner, s, max(end - len(index.codes[s]) - int(starts[owner]), 0), end - int(starts[owner]), e


def _covered(spans: Iterable[tuple[int, int, int]]) -> tuple[int, int]:
    """Characters of an item under any of its matching (start, end, edits), and the edits in them.

    Where segments overlap, the longer one's edits count.
    """
    inside, edits, counted = set(), 0, set()
    for start, end, n in sorted(spans, key=lambda s: (s[0] - s[1], s[0])):
        place = range(start, end)
        if counted.isdisjoint(place):
            counted.update(place)
            edits += n
        inside.update(place)
    return len(inside), edits


def name_items(found: pd.DataFrame, index: Index) -> pd.DataFrame:
    """The items that matching segments (row, segment, ...) stand for.

    A segment that several items share counts for those of them that a segment of their
    own has shown to be in the same text, or else for the least of them.
    """
    shown: dict[int, set[int]] = {}
    for row, segment in zip(found["row"], found["segment"]):
        if len(index.owners[segment]) == 1:
            shown.setdefault(row, set()).update(index.owners[segment])
    items = []
    for row, segment in zip(found["row"], found["segment"]):
        owners = index.owners[segment]
        items.append([i for i in shown.get(row, ()) if i in owners] or [min(owners)])
    return found.assign(item_id=pd.Series(items, index=found.index, dtype=object)).explode("item_id")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``benchmark`` has item_id and text. An item counts as found when one of its
    segments occurs, upper or lower case and kinds of white space aside; so every
    verbatim quote of 79 characters or more is found, and shorter items as a whole.
    Returns doc_id, item_id, start and end of the region from the first to the last
    matching segment, matched_share of the item's characters that matching segments
    hold, and the edits in them, counted once where segments overlap. A passage that several
    items share doesn't tell them apart: a text that holds nothing else of them is reported
    for the least one. Items below ten characters are found where they are the whole text.
    Null texts and items match nothing, and repeated rows are reported each. The
    items go through in blocks of a bounded size, each against all documents.
    """
    small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, start long, end long, matched_share double, edits long"
    found = None
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index_items(block))

        def leaks(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = shared.value
            for frame in frames:
                rows = pd.DataFrame(search(frame["text"].tolist(), index), columns=["row", "segment", "start", "end", "edits"])
                rows = rows.sort_values(["edits", "start"]).drop_duplicates(["row", "segment"])
                rows = name_items(rows, index)
                offsets = [index.owners[s][i] for s, i in zip(rows["segment"], rows["item_id"])]
                rows["span"] = [(a, a + len(index.codes[s]), e) for a, s, e in zip(offsets, rows["segment"], rows["edits"])]
                merged = rows.groupby(["row", "item_id"], as_index=False).agg(start=("start", "min"), end=("end", "max"), spans=("span", list))
                covered = [_covered(s) for s in merged["spans"]]
                merged["matched_share"] = [n / index.size[i] for (n, _), i in zip(covered, merged["item_id"])]
                merged["edits"] = [e for _, e in covered]
                merged["doc_id"] = frame["doc_id"].to_numpy()[merged["row"].to_numpy(int)]
                yield merged[["doc_id", "item_id", "start", "end", "matched_share", "edits"]]
                if index.short:
                    whole = [(k, len(t), index.short.get(folded(t).tobytes())) for k, t in enumerate(frame["text"]) if t is not None and len(t) < Q]
                    same = [(frame["doc_id"].iloc[k], item, 0, n, 1.0, 0) for k, n, item in whole if item is not None]
                    yield pd.DataFrame(same, columns=["doc_id", "item_id", "start", "end", "matched_share", "edits"])

        part = docs.select("doc_id", "text").mapInPandas(leaks, schema)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
