"""Phrases whose words occur together more often than their parts explain.

Only phrases with a least number of occurrences matter, but most word runs of a corpus
occur once. A run can't be more frequent than its parts. So the words are counted first, then
runs of two frequent words, then runs of three whose first and last two words are frequent, and so on.
Runs are dealt by hash as numbers of frequent words, so each is counted, exactly, in one place,
and only the frequent ones ever become text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.llm.common import Words, cut_lineage, documents, mix, small_batches, split_words

UNKNOWN = "und"
PART_RUNS = 4_000_000
MARKS = (16, 27)
_HELD = 4_000_000
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[list(b" \t")] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def placed_words(frame: pd.DataFrame) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """The words of the texts in ``frame`` (lang, text), slice by slice.

    Yields the words, the row and the hash of each, and whether the next word follows it in the same
    piece of text. Words of different languages never share a hash.
    """
    salts = pd.util.hash_array(frame["lang"].to_numpy(object), categorize=True)
    for words in split_words(frame["text"].tolist(), _BETWEEN):
        row = np.repeat(np.arange(len(words.text_ends) - 1), np.diff(words.text_ends)) + words.first
        stops = np.cumsum(_BREAK[words.raw])
        joined = np.zeros(len(row), bool)
        joined[:-1] = (row[1:] == row[:-1]) & (stops[words.starts[1:]] == stops[words.ends[:-1] - 1])
        yield words, row, mix(words.hashes ^ salts[row]), joined


def run_hashes(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of runs from those of their first words, their second words and so on."""
    hashes = words[0]
    for following in words[1:]:
        hashes = mix(hashes * _FACTOR + following)
    return hashes


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Deal hashes to parts; greater hashes never go to lower parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word in a language: lang, word, hash, n."""

    def table(keys: np.ndarray, counts: np.ndarray, at: np.ndarray, said: list[tuple[str, str]]) -> pd.DataFrame:
        order = np.argsort(at)
        return pd.DataFrame(said, columns=["lang", "word"]).assign(hash=keys[order].view(np.int64), n=counts[order])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts, at, said = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), []
        for frame in frames:
            langs = frame["lang"].tolist()
            for words, row, hashes, _ in placed_words(frame):
                text = words.raw.tobytes()
                own, where, n = np.unique(hashes, return_index=True, return_counts=True)
                near = np.searchsorted(keys, own)
                known = np.zeros(len(own), bool)
                inside = near < len(keys)
                known[inside] = keys[near[inside]] == own[inside]
                counts[near[known]] += n[known]
                begin = where[~known]
                new = np.arange(len(said), len(said) + len(begin))
                said += [(langs[r], text[a:b].decode("utf-8", "replace")) for r, a, b in zip(row[begin].tolist(), words.starts[begin].tolist(), words.ends[begin].tolist())]
                keys, counts, at = (np.insert(old, near[~known], x) for old, x in ((keys, own[~known]), (counts, n[~known]), (at, new)))
            if len(said) > _HELD // 8:
                yield table(keys, counts, at, said)
                keys, counts, at, said = keys[:0], counts[:0], at[:0], []
        yield table(keys, counts, at, said)

    counted = texts.mapInPandas(count, "lang string, word string, hash long, n long")
    return counted.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


class Summary:
    """A Misra-Gries summary: no count is too high, and none is too low by more than ``error``.

    With room for all keys the counts are exact.
    """

    def __init__(self, capacity: int, kind: type | str = np.uint64):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.empty(0, kind), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > max(min(self.capacity, PART_RUNS), 100_000):
            self.merge()

    def merge(self) -> None:
        """Take in what is waiting; where that leaves too many counters, all lose what the first one beyond has."""
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        self.keys, self.counts, self.waiting = keys[new], np.add.reduceat(counts, new) if len(new) else counts, []
        if len(self.keys) > self.capacity:
            least = np.partition(self.counts, len(self.counts) - self.capacity - 1)[len(self.counts) - self.capacity - 1]
            kept = self.counts > least
            self.keys, self.counts, self.error = self.keys[kept], self.counts[kept] - least, self.error + int(least)


def longer_runs(texts: DataFrame, size: int, least: int, known: Broadcast, shorter: Broadcast | None, parts: int) -> DataFrame:
    """Runs of ``size`` words with ``least`` occurrences or more: the words' hashes w0, w1 and so on, the run's own hash, n.

    ``known`` has the hashes of all frequent words in order, ``shorter`` a bitmap of the frequent runs with one word less
    (None: single words).
    """
    kind = np.uint64 if size == 2 else f"S{4 * size}"

    def numbers(frame: pd.DataFrame) -> Iterator[np.ndarray]:
        """For each run that can be frequent, the places of its words in ``known``."""
        for _, _, hashes, joined in placed_words(frame):
            place = np.minimum(np.searchsorted(known.value, hashes), len(known.value) - 1)
            frequent = known.value[place] == hashes
            on = joined & frequent
            on[:-1] &= frequent[1:]
            first = np.flatnonzero(on)
            for k in range(2, size):
                if k == size - 1:
                    first = first[is_marked(run_hashes([hashes[first + i] for i in range(k)]), shorter.value)]
                first = first[:-1][np.diff(first) == 1]
            yield np.stack([place[first + i] for i in range(size)], axis=1).astype(np.uint32)

    def send(held: list[np.ndarray]) -> pd.DataFrame:
        keys, counts = np.unique(np.concatenate(held).view(kind).ravel(), return_counts=True)
        part = part_of(run_hashes(list(known.value[keys.view(np.uint32).reshape(-1, size).T])), parts)
        order = np.argsort(part, kind="stable")
        part, keys, counts = part[order], keys[order], counts[order]
        cuts, rows = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part)), []
        for a, b in zip(cuts[:-1], cuts[1:]):
            once = counts[a:b] == 1
            rows.append((part[a], keys[a:b][once].tobytes(), keys[a:b][~once].tobytes(), counts[a:b][~once].astype(np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["part", "once", "keys", "counts"])

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for frame in frames:
            for runs in numbers(frame):
                held.append(runs)
                if sum(map(len, held)) > _HELD // 2:
                    yield send(held)
                    held = []
        if held:
            yield send(held)

    def frequent(summary: Summary) -> pd.DataFrame:
        summary.merge()
        found = summary.counts >= least
        words = known.value[summary.keys[found].view(np.uint32).reshape(-1, size).T]
        return pd.DataFrame({f"w{i}": w.view(np.int64) for i, w in enumerate(words)} | {"run": run_hashes(list(words)).view(np.int64), "n": summary.counts[found]})

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, summary = None, None
        for frame in frames:
            for of, once, keys, counts in frame.itertuples(index=False):
                if of != part:
                    if summary:
                        yield frequent(summary)
                    part, summary = of, Summary(sys.maxsize, kind)
                once = np.frombuffer(once, kind)
                summary.add(once, np.ones(len(once), np.int64))
                summary.add(np.frombuffer(keys, kind), np.frombuffer(counts, np.uint32).astype(np.int64))
        if summary:
            yield frequent(summary)

    dealt = texts.mapInPandas(deal, "part long, once binary, keys binary, counts binary")
    schema = ", ".join(f"w{i} long" for i in range(size)) + ", run long, n long"
    return cut_lineage(dealt.repartition(parts, "part").sortWithinPartitions("part").mapInPandas(add_up, schema))


def mark(runs: DataFrame) -> np.ndarray:
    """A bitmap over the upper bits of the runs' hashes."""
    bits = int(np.clip((16 * runs.count()).bit_length(), *MARKS))
    at = runs.select((F.shiftrightunsigned("run", 64 - bits) + 1).alias("at"))
    marked = at.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for bucket, part in marked.toLocalIterator():
        bitmap[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bitmap


def is_marked(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(65 - (len(bitmap) * 8).bit_length())).astype(np.int64)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1) > 0


def frequent_runs(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Runs of 1 to ``longest`` words found ``least`` times or more in a language, and all words of each language.

    The first table has lang, words, phrase and n, the second lang and n. The hashes of the frequent words, 8 bytes
    each, are sent to all tasks.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = cut_lineage(count_words(texts))
    said = words.groupBy("lang").agg(F.sum("n").alias("n"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (words.agg(F.sum("n")).first()[0] or 0) // PART_RUNS + 1)
    words = words.where(F.col("n") >= least)
    hashes = np.sort(words.select("hash").toArrow()["hash"].to_numpy().view(np.uint64))
    found = words.select("lang", F.lit(1).alias("words"), F.col("word").alias("phrase"), "n")
    known, shorter = spark.sparkContext.broadcast(hashes), None
    for size in range(2, longest + 1 if len(hashes) else 2):
        runs = longer_runs(texts, size, least, known, shorter, parts)
        named = runs
        for i in range(size):
            named = named.join(words.select(F.col("hash").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("lang").alias(f"lang{i}")), f"w{i}")
        found = found.unionByName(named.select(F.col("lang0").alias("lang"), F.lit(size).alias("words"), F.concat_ws(" ", *[f"word{i}" for i in range(size)]).alias("phrase"), "n"))
        if size < longest:
            shorter = spark.sparkContext.broadcast(mark(runs))
    return cut_lineage(found), said


def score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * whole^2 / (left * right)), exact up to 10^14 occurrences."""
    wide = lambda c: c.cast("decimal(14,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide(whole) * wide(whole)), wide(left) * wide(right))


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language (null: "und") by how well their words hold together.

    ``docs`` has text and lang. Texts count whole, A-Z in lower case; phrases don't cross
    ``.,;:!?`` or line breaks. A phrase with a occurrences (``least`` or more) is cut where
    a^2 / (l * r) is lowest, l and r being the occurrences of its two parts. Phrases inside a
    longer one with ``inside_percent`` of their occurrences or more are left out. Returns
    lang, rank, phrase, a, l, r, n (the language's words) and score, in millionths. Null and
    empty texts have no words; repeated rows count each time.
    """
    runs, said = frequent_runs(docs, longest, least)
    phrases = runs.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
    part = lambda side, name: runs.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn("score", score(F.col("a"), F.col("l"), F.col("r")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = "flatten(transform(sequence(2, words - 1), m -> transform(sequence(0, words - m), i -> array_join(slice(split(phrase, ' '), i + 1, m), ' '))))"
    longer = phrases.where("words > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), F.col("a").alias("longer"))
    free = weakest.join(longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left")
    free = free.where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(said, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two and three words in all documents, by language."""
    return mine_phrases(documents(spark, root))
