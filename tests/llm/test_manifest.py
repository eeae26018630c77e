"""The Merkle manifest against trees hashed one node at a time, on small made-up rows."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocline.llm import manifest


def hashed(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes, paths):
    """Hash (digest, members) nodes in threes up to one; every member's path gets its left and right siblings."""
    while len(nodes) > 1:
        runs = [nodes[a:a + 3] for a in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
        nodes = [(hashed("".join(d for d, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return nodes[0]


def test_stored_trees_have_one_place_for_each_node():
    for levels in range(1, 8):
        places = [manifest.address(levels, d, np.arange(3 ** d)) for d in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(manifest.tree_size(levels)))
    # A tree of four levels keeps its upper two together, then each of the nine lower trees.
    assert manifest.address(4, 2, np.arange(3)).tolist() == [4, 8, 12] and manifest.address(4, 3, np.arange(4)).tolist() == [5, 6, 7, 9]


@pytest.mark.parametrize("height", [2, 3, manifest.LEVELS])
def test_proofs_equal_plain_trees(spark, height):
    sizes = {None: 2, "": 1, "a": 30, "b": 3, "é": 9, "z": 82}
    rows = [(i, s, f"text {i}\n" if i % 7 else None, "own") for s, n in sizes.items() for i in range(n)] + [(5, "a", "text 5\n", "own"), (None, "a", "", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, at string").repartition(5)
    leaf = manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    out = manifest.prove_rows(docs.withColumn("leaf", leaf), F.col("source"), F.col("doc_id"), F.col("leaf"), height)
    got = sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in out.withColumn("whole", manifest.fold("leaf", "path") == F.col("root")).where("whole and at = 'own'").collect())

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = [hashed("".join(map(written, r[:3]))) for r in rows]
    paths, tops, subroots = {i: [] for i in range(len(rows))}, [], {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((i for i, r in enumerate(rows) if r[1] == source), key=lambda i: (rows[i][0] is not None, rows[i][0]))
        tops.append(climb([(leaves[i], [i]) for i in own], paths))
        subroots |= {i: tops[-1][0] for i in own}
    root = climb(tops, paths)[0]
    assert got == sorted((leaves[i], subroots[i], root, tuple(paths[i])) for i in paths)


def test_tables_with_one_row_or_none(spark):
    one = spark.createDataFrame([(1, None)], "doc_id long, source string")
    prove = lambda df: manifest.prove_rows(df.withColumn("leaf", F.sha2(F.lit("x"), 256)), F.col("source"), F.col("doc_id"), F.col("leaf")).collect()
    assert [(r.subroot, r.root, r.path) for r in prove(one)] == [(hashed("x"), hashed("x"), [])]
    assert prove(one.limit(0)) == []
