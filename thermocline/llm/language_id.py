"""Language identification by prediction by partial matching.

For each language a context tree over bytes, of order 0 to 4, is counted once and
then frozen. A byte's code length follows from the longest context that has seen
the byte; every longer context that has not adds the cost of its escape. A text
belongs to the language that codes it in the fewest bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm.common import boxed, documents, is_held_out, small_batches, unit_hash

ORDER = 4
# Strings that a tree keeps of each length, the most frequent first; a context is deep only where it is common.
CAPACITY = 20_000
UNKNOWN = "und"
_SLICE = 1_000_000


@dataclass
class Level:
    """Strings of one length, numbered from 1; 0 is a string that the trees do not hold.

    ``child[parent * width + symbol]`` is the string that adds a symbol to one of the level before.
    ``bits`` has the code length of each string's last byte after the others, by language, and
    ``escape`` what it costs to leave each context of the level before.
    """

    child: np.ndarray
    bits: np.ndarray
    escape: np.ndarray


@dataclass
class Model:
    languages: list[str]
    symbol: np.ndarray
    levels: list[Level]


def learn(texts: dict[str, list[str]], capacity: int = CAPACITY) -> Model:
    """Count the trees of all languages over common strings.

    Escapes have the weight of the number of different bytes seen in a context. Below
    order 0 all bytes are equally likely.
    """
    languages = sorted(texts)
    pad = " " * ORDER
    joined = [np.frombuffer(pad.join(["", *texts[x]]).encode("utf-8", "surrogatepass"), np.uint8) for x in languages]
    present = np.unique(np.concatenate([np.empty(0, np.uint8), *joined]))
    symbol, width = np.zeros(256, np.int32), len(present) + 1
    symbol[present] = np.arange(1, width)
    codes = [symbol[x] for x in joined]
    nodes = [np.ones(len(x) + 1, np.int32) for x in codes]
    bits = np.array([[0.0], [8.0]]).repeat(len(languages), axis=1)
    child, suffix, floor, levels = None, None, 1, []
    for length in range(1, ORDER + 2):
        keys, size = [n[:-1] * width + c[length - 1:] for n, c in zip(nodes, codes)], len(bits) * width
        total = sum((np.bincount(k, minlength=size) for k in keys), np.zeros(size, np.int64))
        total[:width] = 0
        if np.count_nonzero(total) > capacity:
            # The bound never falls from one length to the next, so the end of a string that is kept is kept too.
            floor = max(floor, int(np.partition(total, -capacity - 1)[-capacity - 1]) + 1)
        kept = np.flatnonzero(total >= floor)
        parent, last = kept // width, kept % width
        counts = np.stack([np.bincount(k, minlength=size)[kept] for k in keys], axis=1) if keys else np.zeros((len(kept), 0))
        by_context = lambda x: np.stack([np.bincount(parent, column, len(bits)) for column in x.T], axis=1) if keys else np.zeros((len(bits), 0))
        kinds = by_context(counts > 0)
        weight = np.maximum(by_context(counts) + kinds, 1)
        escape = np.where(kinds > 0, np.log2(weight / np.maximum(kinds, 1)), 0)
        shorter = np.ones(len(kept), np.int64) if child is None else child[suffix[parent] * width + last]
        own = np.where(counts > 0, np.log2(weight[parent] / np.maximum(counts, 1)), escape[parent] + bits[shorter])
        child, suffix = np.zeros(size, np.int32), np.append(0, shorter)
        child[kept] = np.arange(1, len(kept) + 1)
        nodes = [child[k] for k in keys]
        bits = np.concatenate([np.zeros((1, len(languages))), own])
        levels.append(Level(child, bits.astype(np.float32), escape.astype(np.float32)))
    return Model(languages, symbol, levels)


def text_bits(text: str, model: Model) -> np.ndarray:
    """The whole text's code length under every language."""
    data = np.frombuffer(b" " * ORDER + text.encode("utf-8", "surrogatepass"), np.uint8)
    return sum((_slice_bits(model.symbol[data[a:a + _SLICE + ORDER]], model) for a in range(0, len(data) - ORDER, _SLICE)), np.zeros(len(model.languages)))


def _slice_bits(codes: np.ndarray, model: Model) -> np.ndarray:
    """The code length of all bytes but the first ``ORDER``, which are context."""
    width = len(model.levels[0].child) // 2
    nodes = np.ones(len(codes) + 1, np.int32)
    found = nodes[:len(codes) - ORDER]
    bits, sums = np.array([[0.0], [8.0]]).repeat(len(model.languages), axis=1), np.zeros(len(model.languages))
    for length, level in enumerate(model.levels, 1):
        longer = level.child[nodes[:-1] * width + codes[length - 1:]]
        first = ORDER + 1 - length
        missing = longer[first:] == 0
        sums += level.escape[nodes[:-1][first:][missing]].sum(0, dtype=np.float64) + bits[found[missing]].sum(0, dtype=np.float64)
        nodes, found, bits = longer, longer[first:], level.bits
    return sums + bits[found].sum(0, dtype=np.float64)


def training_texts(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` different texts of every language; copies of a text count once."""
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("size"))
    drawn = known.join(F.broadcast(sizes), "lang").where(unit_hash("text") * F.col("size") < per_language)
    return drawn.select("text", "lang").distinct()


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 400) -> DataFrame:
    """Add lang_pred and score, the chosen language's probability if all were equally likely before.

    ``labelled`` (text, lang) teaches the languages, each from about
    ``per_language`` texts. A text that is null or has no letter is "und" with
    score 0, and so is every text when nothing was labelled.
    """
    small_batches(docs.sparkSession)
    texts: dict[str, list[str]] = {}
    for text, lang in training_texts(labelled, per_language).collect():
        texts.setdefault(lang, []).append(text)
    model = docs.sparkSession.sparkContext.broadcast(learn(texts))

    @F.pandas_udf("lang_pred string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        trees = model.value
        out = []
        for text in column:
            if text is None or not trees.languages:
                out.append((UNKNOWN, 0.0))
                continue
            bits = text_bits(text, trees)
            odds = np.exp2(np.maximum(bits.min() - bits, -1000))
            out.append((trees.languages[int(bits.argmin())], float(1 / odds.sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return boxed(docs, "lang_pred", "score", guess=predict(lettered)).select("row.*", "guess.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents, learned from the four in five that are not held out."""
    docs = documents(spark, root)
    guessed = identify_languages(docs.select("doc_id", "text"), docs.where(~is_held_out()))
    return guessed.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
