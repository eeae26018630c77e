"""Phrases against plain counting, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocline.llm import phrases


def plain_phrases(rows, longest, least, percent, top):
    counts, words, out = Counter(), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            said = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(said)
            counts.update((lang, *said[i:i + n]) for n in range(1, longest + 1) for i in range(len(said) - n + 1))
    common = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    inside = {(p[0], *p[i:j]): 0 for p in common for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)}
    for p, n in common.items():
        for part in {(p[0], *p[i:j]) for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
            inside[part] = max(inside[part], n)
    for lang in words:
        own = []
        for p, a in common.items():
            if p[0] == lang and not 0 < percent * a <= 100 * inside[p]:
                cuts = [(10**6 * a * a // (counts[p[:k]] * counts[lang, *p[k:]]), k, counts[p[:k]], counts[lang, *p[k:]]) for k in range(2, len(p))]
                worth, _, left, right = min(cuts)
                own.append((-worth, -a, " ".join(p[1:]).encode(), left, right))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(own)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest,least,top", [(3, 5, 2000), (4, 3, 40)])
def test_phrases_equal_plain_counts(spark, longest, least, top):
    draw = random.Random(3)
    vocabulary = ["the", "The", "new", "york", "York", "city", "é", "É", " x", "a\0b", *(f"w{i}" for i in range(60))]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]
    texts = ["".join(draw.choice(vocabulary) + draw.choice(gaps) for _ in range(draw.choice([0, 3, 400]))) for _ in range(60)]
    texts += [None, "", " ", "new york city " * 200, "the the the the " * 300, "one two.three"] + ["same words again here"] * 9
    rows = [(draw.choice(["en", "fr", None]), t, "x") for t in texts]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string").repartition(7)
    got = phrases.mine_phrases(docs, longest=longest, least=least, top=top).collect()
    assert sorted(map(tuple, got)) == plain_phrases([r[:2] for r in rows], longest, least, 50, top)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(50, dtype=np.uint64), 10), draw.integers(1000, 10**9, 20_000).astype(np.uint64)])
    draw.shuffle(keys)
    summary = phrases.Summary(len(keys) // 10 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    assert len(summary.keys) <= summary.capacity and 0 < summary.error < 10
    assert set(range(50)) <= set(summary.keys[summary.counts + summary.error >= 10].tolist())


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 99_999_999_999_999, 99_999_999_999_999, 99_999_999_999_998
    found = spark.range(1).select(phrases.score(F.lit(a), F.lit(l), F.lit(r))).first()[0]
    assert found == 10**6 * a * a // (l * r)


def test_frequent_runs_are_counted_in_one_place(spark):
    rows = [("en", f"new york city w{i}. new york x{i}") for i in range(60)] + [("fr", "new york city")] * 9
    texts = spark.createDataFrame(rows, "lang string, text string").repartition(12)
    words = phrases.count_words(texts).where("n >= 10").toPandas()
    known = np.sort(words["hash"].to_numpy().view(np.uint64))
    share = spark.sparkContext.broadcast
    pairs = phrases.longer_runs(texts, 2, 10, share(known), None, 5)
    triples = phrases.longer_runs(texts, 3, 10, share(known), share(phrases.mark(pairs)), 5)
    name = dict(zip(words["hash"], words["word"]))
    assert sorted((name[r.w0], name[r.w1], r.n) for r in pairs.collect()) == [("new", "york", 120), ("york", "city", 60)]
    assert [(name[r.w0], name[r.w1], name[r.w2], r.n) for r in triples.collect()] == [("new", "york", "city", 60)]
