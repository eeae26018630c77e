"""Readers for the raw tables of a data root (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocline import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """Table ``name`` for a file stream: a pattern, since a stream can't be given a single file by its name."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"
