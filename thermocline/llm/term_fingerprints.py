"""Document fingerprints over mid-frequency terms (I-Match with randomised lexicons).

A lexicon keeps the terms found in a chosen share of all documents. A fingerprint
hashes the document's distinct lexicon terms once per random subset of the
lexicon. An edit changes the hash of those subsets only that hold a changed term,
so the share of equal hashes tells how alike two documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from thermocline.llm.common import mix, small_batches, word_hashes

SUBSETS = 64
RAREST, COMMONEST = 0.002, 0.5
_SALTS = mix(np.arange(1, SUBSETS + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
_HELD = 500_000


def distinct_terms(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct term hashes of each text."""
    for _, hashes, ends in word_hashes(texts):
        for a, b in zip(ends, ends[1:]):
            yield np.unique(hashes[a:b])


def lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Hashes of the terms that between ``rarest`` and ``commonest`` of all documents hold.

    Tasks first propose the terms that at least half of ``rarest`` of their own
    documents hold. What they leave out adds up to less than that share of all
    documents, so a term of the band still reaches half of ``rarest`` in the sum that
    Spark makes of the proposals. A second pass counts exactly those terms. There can
    be no more of them than a document has on average, divided by half of
    ``rarest``, however large the corpus is and however it is partitioned.
    """
    small_batches(docs.sparkSession)
    texts, total, half = docs.select("text"), docs.count(), rarest / 2

    def propose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, counts, held, size, n = np.empty(0, np.uint64), np.empty(0, np.int64), [], 0, 0
        for frame in frames:
            for part in distinct_terms(frame["text"].tolist()):
                held.append(part)
                size, n = size + len(part), n + 1
                if size > _HELD:
                    terms, counts = _add(terms, counts, held)
                    held, size = [], 0
        terms, counts = _add(terms, counts, held)
        common = counts >= half * n
        yield pd.DataFrame({"term": terms[common].view(np.int64), "n": counts[common]})

    proposed = texts.mapInPandas(propose, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= half * total)
    candidates = docs.sparkSession.sparkContext.broadcast(np.sort(proposed.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64)))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = candidates.value
        seen = np.zeros(len(known), np.int64)
        for frame in frames:
            for part in distinct_terms(frame["text"].tolist()):
                seen[places(known, part)] += 1
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"at": at, "n": seen[at]})

    counted = texts.mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    band = counted.where((F.col("n") >= rarest * total) & (F.col("n") <= commonest * total)).toPandas()["at"].to_numpy(np.int64)
    return candidates.value[np.sort(band)]


def _add(terms: np.ndarray, counts: np.ndarray, held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    new, n = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
    every, at = np.unique(np.concatenate([terms, new]), return_inverse=True)
    return every, np.bincount(at, np.concatenate([counts, n]), len(every)).astype(np.int64)


def places(known: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Where ``terms`` stand in the sorted ``known``; only those that do."""
    at = np.searchsorted(known, terms)
    at[at == len(known)] = 0
    return at[known[at] == terms] if len(known) else at[:0]


def fingerprint(terms: np.ndarray, known: np.ndarray) -> str:
    """The level and two rows of subset hashes.

    At level k a subset holds one term in 2^k. The level leaves about one of the
    document's terms in a subset, so that the share of equal hashes is close to the
    share of common terms. The next level is written too, for documents of somewhat
    different size. A document without
    lexicon terms uses all its terms.
    """
    chosen = known[places(known, terms)]
    chosen = chosen if len(chosen) else terms
    level = len(chosen).bit_length()
    drawn = mix(chosen[:, None] ^ _SALTS)
    rows = []
    for k in (level, level + 1):
        inside = drawn >> np.uint64(64 - k) == 0 if k else np.ones(drawn.shape, bool)
        rows.append(np.where(inside.any(0), mix(np.where(inside, drawn, 0).sum(0, dtype=np.uint64)) >> np.uint64(48) | np.uint64(1), 0))
    return f"{level:02x}" + np.concatenate(rows).astype(">u2").tobytes().hex()


def fingerprints(text: str | Column, terms: Broadcast) -> Column:
    """The fingerprint of every text under a broadcast ``lexicon``. Null and wordless texts share one."""

    @F.pandas_udf("string")
    def hashed(texts: pd.Series) -> pd.Series:
        known = terms.value
        return pd.Series([fingerprint(t, known) for t in distinct_terms(texts.tolist())], dtype=object)

    return hashed(text)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal subset hashes, 0 to 1, of two columns of fingerprints; null counts as unlike."""
    return pd.Series([0.0 if x is None or y is None else alike(x, y) for x, y in zip(a, b)])


def alike(x: str, y: str) -> float:
    """Compare at the higher level of the two; documents whose sizes are further apart than that are unlike."""
    level = max(int(x[:2], 16), int(y[:2], 16))
    if x == y or level - min(int(x[:2], 16), int(y[:2], 16)) > 1:
        return float(x == y)
    left, right = (np.frombuffer(bytes.fromhex(m[2:]), ">u2").reshape(2, SUBSETS)[level - int(m[:2], 16)] for m in (x, y))
    filled = (left > 0) | (right > 0)
    return float((left == right)[filled].mean()) if filled.any() else 0.0
