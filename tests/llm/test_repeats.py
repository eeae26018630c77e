"""Suffix arrays and the removal of repeated passages against brute force, on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from thermocline.llm import repeats, suffixes


def test_suffixes_and_common_prefixes_equal_plain_sorting(monkeypatch):
    monkeypatch.setattr(suffixes, "MEMORY_BYTES", 600)
    draw = random.Random(1)
    for _ in range(400):
        data = bytes(draw.choices(range(90, 90 + draw.choice([1, 2, 4, 100])), k=draw.choice([1, 2, 9, 60, 300])))
        data = data[:7] * draw.choice([0, 0, 5, 40]) + data
        cap = draw.choice([3, 9, 400])
        order, prefixes = suffixes.sort_suffixes(np.frombuffer(data, np.uint8), cap=cap)
        want = sorted(range(len(data)), key=lambda i: data[i:])
        assert order.tolist() == want
        shared = lambda a, b: next((k for k in range(cap) if max(a, b) + k >= len(data) or data[a + k] != data[b + k]), cap)
        assert prefixes.tolist() == [0, *(shared(a, b) for a, b in zip(want, want[1:])), 0]


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2).tolist()
        out.append((bytes(b for b, g in zip(d, gone) if not g), edges))
    return out


@pytest.mark.parametrize("length,shard_bytes", [(24, repeats.SHARD_BYTES), (24, 900), (60, 900)])
def test_repeated_passages_go(spark, length, shard_bytes):
    draw = random.Random(6)
    sentence = lambda n: " ".join(draw.choice(["sun", "moon", "été", "stone", "a", "river"]) + str(draw.randint(0, 60)) for _ in range(n))
    line, texts = sentence(9), [None, "", "short", "w" * 300, "w" * 80, "ab" * 90, sentence(40)]
    texts += [texts[-1]] * 3 + [sentence(draw.randint(1, 9)) + line + sentence(draw.randint(1, 9)) for _ in range(25)]
    texts += [t[:draw.randint(0, 90)] + draw.choice("xyz") + t[draw.randint(0, 90):] for t in texts[6:20]]
    rows = [(i if i % 9 else 3, t, "own") for i, t in enumerate(texts)] + [(None, texts[6], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, data string").repartition(4)
    got = repeats.remove_repeats(docs, length, run_steps=3, shard_bytes=shard_bytes).where("data = 'own'").collect()
    want = [(r[0], r[1], kept, edges) for r, (kept, edges) in zip(rows, plain_removal([r[1] for r in rows], length))]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.text, bytes(r.kept), [[s.start, s.end] for s in r.removed])) for r in got)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_marked_texts_are_all_kept(spark):
    texts = spark.range(3000).selectExpr("unhex(md5(string(id))) AS id", "id AS data")
    kept = {r.data for r in repeats.only_marked(texts, texts.where("data % 7 = 0")).collect()}
    assert set(range(0, 3000, 7)) <= kept and len(kept) < 500


def test_passage_in_many_texts_is_settled_in_three_cuts(spark, monkeypatch):
    cuts, cut = [], repeats.repeated_windows
    monkeypatch.setattr(repeats, "repeated_windows", lambda *a, **k: cuts.append(a) or cut(*a, **k))
    draw = random.Random(2)
    word = lambda n: "".join(draw.choices("abcdefgh", k=n))
    passage = word(90)
    texts = [word(draw.randint(0, 50)) + passage[draw.randint(0, 3):] + word(draw.randint(0, 50)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = repeats.remove_repeats(docs, 40, run_steps=3, shard_bytes=900).orderBy("doc_id").collect()
    assert [(bytes(r.kept), [[s.start, s.end] for s in r.removed]) for r in got] == plain_removal(texts, 40)
    assert len(cuts) == 3


def test_copies_of_a_piece_get_one_stretch_each(spark):
    pieces = spark.range(50).selectExpr("id", "id * 10 AS at", "'common' AS piece").union(spark.sql("SELECT 99L, 7L, 'single'"))
    windows = [("common", k, k + 1) for k in range(30)] + [("common", 0, 30), ("single", 0, 2), ("single", 1, 5), ("single", 6, 8)]
    found = spark.createDataFrame(windows, "piece string, first long, end long")
    want = [(k, k * 10, k * 10 + 30) for k in range(50)] + [(99, 7, 12), (99, 13, 15)]
    assert sorted(map(tuple, repeats.placed(pieces, found).collect())) == want
