"""Near-duplicate documents by a multi-index join of b-bit MinHash signatures.

A signature has 8 chunks of 5 slots of 16 bits. Two signatures that differ in at
most 15 slots have, by the pigeonhole principle, a chunk that differs in at most
one. So every chunk is indexed five times, each time without one of its slots, and
all such pairs share a key. Documents at a Jaccard similarity of 0.8 share none in
about 2 of 100,000 cases. Whatever shares a key is compared by signature, and what is
near enough there is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm.common import cut_lineage, documents, mix, small_batches, word_hashes

CHUNKS, SLOTS = 8, 5
WIDTH = CHUNKS * SLOTS
# Pairs at a similarity of 0.8 differ in 8 of 40 slots on average; more than half never happens.
MOST_DIFFERING = 20
BUCKET_ROWS = 20_000
BLOCK_SHINGLES = 2_000_000
_SALTS = mix(np.arange(1, WIDTH + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_FACTORS = mix(_SALTS) | np.uint64(1)


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``words`` words; a shorter text is one run, a wordless one none."""
    for _, hashes, ends in word_hashes(texts):
        runs = hashes[:max(len(hashes) - words + 1, 0)]
        for k in range(1, words):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(runs)]
        runs = mix(runs)
        for a, b in zip(ends, ends[1:]):
            if 0 < b - a < words:
                yield mix(mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64)).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.unique(runs[a:max(b - words + 1, a)])


def signature(shingles: np.ndarray) -> bytes:
    """For each slot the top 16 bits of the least salted hash."""
    least = np.full(WIDTH, np.iinfo(np.uint64).max)
    for a in range(0, len(shingles), 2048):
        np.minimum(least, ((shingles[a:a + 2048, None] ^ _SALTS) * _FACTORS).min(0), out=least)
    return (mix(least) >> np.uint64(48)).astype("<u2").tobytes()


def slots(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), "<u2").reshape(len(signatures), WIDTH)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The 40 keys of each signature: every chunk without one of its slots."""
    each = mix(signatures.astype(np.uint64).reshape(-1, CHUNKS, SLOTS) + _SALTS.reshape(CHUNKS, SLOTS))
    return mix(each.sum(2, keepdims=True) - each + _SALTS.reshape(CHUNKS, SLOTS)).reshape(-1, WIDTH).view(np.int64)


def groups(frames: Iterator[pd.DataFrame], *by: str) -> Iterator[pd.DataFrame]:
    """Frames of sorted rows, cut anew so that no group of equal ``by`` is divided."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = (frame[list(by)] == frame[list(by)].iloc[-1]).all(axis=1).to_numpy()
        cut = len(frame) - int(np.argmin(last[::-1])) if not last.all() else 0
        if cut or held and (held[-1][list(by)].iloc[-1] != frame[list(by)].iloc[0]).any():
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = []
        held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def runs(frame: pd.DataFrame, *by: str) -> list[tuple[int, int]]:
    """Begin and end of each group of at least two rows."""
    new = (frame[list(by)] != frame[list(by)].shift()).any(axis=1).to_numpy()
    cuts = np.append(np.flatnonzero(new), len(frame))
    wide = np.diff(cuts) > 1
    return list(zip(cuts[:-1][wide].tolist(), cuts[1:][wide].tolist()))


def spread(near, n: int) -> np.ndarray:
    """The first member of each item's component, where ``near(i, others)`` tells which others item i is linked with."""
    root, left = np.arange(n), np.arange(n)
    while len(left):
        first, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            i = queue.pop()
            linked = near(i, left)
            root[left[linked]] = first
            queue += left[linked].tolist()
            left = left[~linked]
    return root


def linked_sets(sets: list[np.ndarray], percent: int):
    """A ``near`` for ``spread``: whether 100 * shared >= percent * union, on the full sets."""
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    own = np.split(flat, np.cumsum(sizes)[:-1])
    inside = np.zeros(len(names), bool)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        out = 100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])
        tried = np.flatnonzero(out)
        if len(tried):
            inside[own[i]] = True
            starts = np.cumsum(sizes[others[tried]]) - sizes[others[tried]]
            shared = np.add.reduceat(inside[np.concatenate([own[k] for k in others[tried]])], starts, dtype=np.int64)
            inside[own[i]] = False
            out[tried] = 100 * shared >= percent * (sizes[i] + sizes[others[tried]] - shared)
        return out

    return near


def components(links: DataFrame) -> DataFrame:
    """The least node that each node of ``links`` (a, b) can reach, as (node, component).

    Every round takes the least label among the neighbours, then that label's own
    label, so that long chains need few rounds.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    labels = cut_lineage(least.select(F.col("a").alias("node"), F.least("a", "least").alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        ahead = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        new = cut_lineage(lower.join(ahead, lower["next"] == ahead["via"]).select("node", "old", F.least("next", "further").alias("component")))
        labels = new.select("node", "component")
        if new.where("old != component").isEmpty():
            return labels


def candidate_links(classes: DataFrame) -> DataFrame:
    """Links (a, b) that join all classes (node, slots) with similar signatures, a few per class."""

    @F.pandas_udf("array<long>")
    def keys(signatures: pd.Series) -> pd.Series:
        return pd.Series(list(index_keys(slots(signatures))))

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in groups(frames, "key"):
            marks, nodes, first, then = slots(frame["slots"]), frame["node"].to_numpy(), [], []
            for a, b in runs(frame, "key"):
                own = marks[a:b]
                root = spread(lambda i, others: (own[others] != own[i]).sum(1) <= MOST_DIFFERING, b - a)
                moved = np.flatnonzero(root != np.arange(b - a))
                first.append(nodes[a + root[moved]])
                then.append(nodes[a + moved])
            yield pd.DataFrame({"a": np.concatenate([nodes[:0], *first]), "b": np.concatenate([nodes[:0], *then])})

    indexed = classes.select("node", F.explode(keys("slots")).alias("key"))
    shared = indexed.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(indexed.join(shared, "key"))
    kind = classes.schema["node"].dataType.simpleString()
    # A bucket too large for one task counts as linked throughout; the full sets decide later.
    large = members.where(F.col("n") > BUCKET_ROWS).select(F.col("hub").alias("a"), F.col("node").alias("b"))
    small = members.where(F.col("n") <= BUCKET_ROWS).join(classes.select("node", "slots"), "node").select("key", "node", "slots")
    return small.repartition("key").sortWithinPartitions("key", "node").mapInPandas(near, f"a {kind}, b {kind}").union(large)


def confirmed_links(docs: DataFrame, clusters: DataFrame, words: int, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (a, b), confirmed on full sets, that join what is linked inside each cluster.

    ``clusters`` has node, cluster and n_shingles. A cluster whose sets fit one task is
    settled there. A larger one is dealt to blocks. Then some of its documents are
    compared with all blocks: first one of each component, then, until none is left,
    every document outside the cluster's largest component. Two documents of different
    components have thus always been compared, without comparing all pairs.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = lambda c: F.ceil(F.sum(c) / block_shingles)
    sizes = clusters.groupBy("cluster").agg(blocks("n_shingles").alias("blocks")).withColumnRenamed("cluster", "of")
    dealt = clusters.join(sizes, clusters["cluster"] == sizes["of"]).select(
        "cluster", "node", "n_shingles", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    members = docs.select("doc_id", "text").join(dealt, docs["doc_id"] == dealt["node"]).drop("doc_id")

    def inside(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in groups(frames, "cluster", "block"):
            nodes, first, then = frame["node"].to_numpy(), [], []
            for a, b in runs(frame, "cluster", "block"):
                sets = list(shingle_sets(frame["text"].iloc[a:b].tolist(), words))
                root = spread(linked_sets(sets, percent), b - a)
                first.append(nodes[a + root])
                then.append(nodes[a:b])
            yield pd.DataFrame({"a": np.concatenate([nodes[:0], *first]), "b": np.concatenate([nodes[:0], *then])})

    near = members.select("cluster", "block", "node", "text").repartition("cluster", "block").sortWithinPartitions("cluster", "block", "node")
    links = cut_lineage(near.mapInPandas(inside, f"a {kind}, b {kind}").where("a != b"))
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    large, asked = cut_lineage(large), None
    texts = cut_lineage(members.where("blocks > 1").select("cluster", "block", "node", "text"))
    while True:
        found = components(links)
        labelled = large.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        sized = labelled.groupBy("cluster", "component").agg(F.count("*").alias("n"), F.min("node").alias("first"))
        main = sized.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
        open_ = labelled.join(main, "cluster").where("component != main")
        first_of = labelled.groupBy("cluster", "block", "component").agg(F.min("node").alias("node")).select("node")
        asking = labelled.join(first_of, "node", "left_semi") if asked is None else open_.join(asked, "node", "left_anti")
        asking = cut_lineage(asking.select("cluster", "node", "n_shingles"))
        if asking.isEmpty():
            return links
        links = cut_lineage(links.union(_ask(texts, labelled, asking, words, percent, block_shingles, kind)))
        asked = asking.select("node") if asked is None else cut_lineage(asked.union(asking.select("node")))


def _ask(texts: DataFrame, labelled: DataFrame, asking: DataFrame, words: int, percent: int, block_shingles: int, kind: str) -> DataFrame:
    """Compare the asking documents with every block of their cluster; one link per component that they meet there."""
    batches = asking.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("batches"))
    places = labelled.select("cluster", "block").distinct()
    own = texts.join(labelled.select("node", "component"), "node")
    here = own.join(batches, "cluster").select("cluster", "block", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)).alias("batch"), F.lit(1).alias("role"),
                                               "node", "component", "text")
    there = own.drop("block").join(asking.select("node"), "node", "left_semi").join(batches, "cluster").join(places, "cluster").select(
        "cluster", "block", F.pmod(F.xxhash64("node"), "batches").alias("batch"), F.lit(0).alias("role"), "node", "component", "text")

    def across(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by = ("cluster", "block", "batch")
        for frame in groups(frames, *by):
            out = []
            for a, b in runs(frame, *by):
                part = frame.iloc[a:b]
                near = linked_sets(list(shingle_sets(part["text"].tolist(), words)), percent)
                asks = int((part["role"] == 0).sum())
                others = np.arange(asks, b - a)
                for i in range(asks if len(others) else 0):
                    met = part.iloc[others[near(i, others)]].drop_duplicates("component")
                    out += [(part["node"].iloc[i], node) for node in met["node"]]
            yield pd.DataFrame(out, columns=["a", "b"])

    rows = here.union(there.select(here.columns)).repartition("cluster", "block", "batch").sortWithinPartitions("cluster", "block", "batch", "role")
    return rows.mapInPandas(across, f"a {kind}, b {kind}").where("a != b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the least
    id that links lead to) and kept (whether it is the row's own). Equal sets are one
    class and are compared once. Texts without words have no links, and neither have
    rows without an id, which are kept. Rows that repeat an id are linked by their own texts.
    """

    small_batches(docs.sparkSession)
    @F.pandas_udf("n_shingles long, set_id binary, slots binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), signature(s)) for s in shingle_sets(texts.tolist(), words)]
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "slots"])

    sketches = cut_lineage(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"))
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = cut_lineage(usable.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("slots").alias("slots"), F.first("n_shingles").alias("n_shingles")))
    clusters = components(candidate_links(classes)).withColumnRenamed("component", "cluster")
    clusters = cut_lineage(clusters.join(classes.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles")), "node"))
    firsts = classes.select("set_id", "node")
    joined = components(confirmed_links(docs, clusters, words, percent, block_shingles))
    named = firsts.join(joined, "node", "left").select(F.col("set_id").alias("of"), F.coalesce("component", "node").alias("found"))
    out = sketches.join(named, (F.col("set_id") == F.col("of")) & (F.col("n_shingles") > 0), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all documents by pairs of words."""
    return near_duplicates(documents(spark, root), words=2)
