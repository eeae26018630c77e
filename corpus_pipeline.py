"""A training corpus from raw documents, in five stages that each work on what the one before kept."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm.common import remove_folder, shared_folder
from thermocline.llm.decontamination import find_leaks
from thermocline.llm.near_duplicates import near_duplicates
from thermocline.llm.packing import pack, token_pieces
from thermocline.llm.private_data import find_private_data, redact
from thermocline.llm.toxicity import score_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def beside(docs: DataFrame, *working: Column) -> DataFrame:
    """Each document as one column, row, beside the ``working`` ones, so that no column of it can be lost or mistaken."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *working)


def by_number(docs: DataFrame) -> DataFrame:
    """Documents named by their place in the table, since ids may repeat or be missing. Stages read stored tables, where places stay."""
    return beside(docs, F.monotonically_increasing_id().alias("doc_id"), F.col("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the network, trained on the labelled ones among them, calls toxic. Those without words stay."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return score_toxicity(beside(docs, F.col("doc_id"), F.col("text")), labels).where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs; repeated rows are such a group."""
    rows = by_number(docs)
    dropped = near_duplicates(rows).where(~F.col("kept")).select("doc_id")
    return rows.join(dropped, "doc_id", "left_anti").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    rows = by_number(docs)
    leaks = find_leaks(rows, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id").distinct()
    return rows.join(leaks, "doc_id", "left_anti").select("row.*")


def mask_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind, and count the characters anew."""
    clean = redact(find_private_data(beside(docs, F.col("text"))))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return clean.select(*[(new[f.name].cast(f.dataType) if f.name in new else F.col(f"row.`{f.name}`")).alias(f.name) for f in docs.schema])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and place it into sequences of 2048 tokens."""
    return pack(token_pieces(docs))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("private_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes a table that the next one reads and that is removed after that."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs, read = spark.read.parquet(f"{root}/documents.parquet"), None
    for name, stage in STAGES:
        written = f"{folder}/{name}"
        stage(spark, docs, root).write.parquet(written)
        docs = spark.read.parquet(written)
        if read:
            remove_folder(spark, read)
        read = written
    return docs
