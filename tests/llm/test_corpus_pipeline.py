"""Pipeline stages and operators on rows with repeated and missing ids and columns named like working ones."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from thermocline.llm import edit_counts, language_id, private_data, sharding

NAMES = ["key", "place", "edited", "spans", "guess", "score", "private_spans", "fill", "row", "id"]


def sentence(draw, n):
    return " ".join(draw.choice("sun moon river stone green house slow bright old tree bird water".split()) + str(draw.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: two different texts with one id, a repeated row, texts without an id, toxic ones and a benchmark passage."""
    draw, root = random.Random(7), str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, sentence(draw, 60)) for i in range(120)]
    copy = sentence(draw, 60)
    texts += [(200, copy), (201, copy + " end"), (201, sentence(draw, 60)), (202, sentence(draw, 50)), (None, sentence(draw, 50)), (None, None), (203, "")]
    texts += [texts[-4]]
    # "grumble" stands in for insults.
    texts += [(300 + i, sentence(draw, 30) + " grumble " + sentence(draw, 10) + " grumble") for i in range(80)]
    item = sentence(draw, 20)
    texts += [(400, sentence(draw, 20) + " " + item), (400, "write to a.b@example.com now")]
    rows = [(i, t, -1, *[f"{k}{n}" for k in NAMES]) for n, (i, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, " + ", ".join(f"`{k}` string" for k in NAMES))
    docs.repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 300)) for i in [*range(100), *range(300, 370)]], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, rows


def test_stages_keep_all_columns_and_other_rows(spark, corpus):
    root, rows = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    number = lambda df: sorted(int(r.key[3:]) for r in df.select("key").collect())
    whole = set(range(len(rows)))
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: stages[name](spark, docs, root) for name in ("toxicity", "near_duplicates", "decontamination", "private_data")}
    assert all(df.schema == docs.schema for df in kept.values())
    toxic = {n for n, r in enumerate(rows) if r[1] and "grumble" in r[1]}
    assert number(kept["toxicity"]) == sorted(whole - toxic)
    twins = [{n for n, r in enumerate(rows) if r[1] and r[1].startswith(rows[k][1])} for k in (120, 123)]
    left = set(number(kept["near_duplicates"]))
    assert [len(t) for t in twins] == [2, 2] and all(len(t & left) == 1 for t in twins) and left | twins[0] | twins[1] == whole
    assert number(kept["decontamination"]) == sorted(whole - {len(rows) - 2})
    masked = {r.key: r for r in kept["private_data"].collect()}
    for n, r in enumerate(rows):
        text = "write to [EMAIL] now" if n == len(rows) - 1 else r[1]
        assert tuple(masked[f"key{n}"]) == (r[0], text, None if text is None else len(text), *r[3:])


def test_whole_pipeline_packs_what_is_left(spark, corpus):
    root, rows = corpus
    packed = corpus_pipeline.run(spark, root)
    ids = {r.doc_id for r in packed.select("doc_id").collect()}
    assert ids == {r[0] for r in rows if r[0] is None or r[0] < 300 or r[0] == 400}


def test_operators_keep_columns_named_like_working_ones(spark, corpus):
    root, rows = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    edits = F.expr("array(named_struct('start', 0, 'end', 0, 'text', 'x'))")
    results = {"shards": (sharding.shard_by_bytes(docs, 2), ()), "edits": (edit_counts.recount_edited(edit_counts.count_tokens(docs).withColumn("edits", edits)), ()),
               "languages": (language_id.identify_languages(docs, docs.select("text", F.lit("en").alias("lang"))), ("score",)),
               "private": (private_data.redact(private_data.find_private_data(docs)), ("private_spans",))}
    for name, (df, replaced) in results.items():
        own = [k for k in NAMES if k not in replaced]
        got = sorted(tuple(r) for r in df.select(*[f"`{k}`" for k in own]).collect())
        assert got == sorted(tuple(f"{k}{n}" for k in own) for n in range(len(rows))), name
