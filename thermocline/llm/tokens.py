"""Byte-level BPE encoding inside tasks, from a vocabulary file of token ranks."""

from __future__ import annotations

import base64
import functools
import os
import re

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# The split pattern that belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The one token outside the ranks; it is recognised inside texts too.
SPECIAL = {"<|endoftext|>": 50256}


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The rank file's content for all tasks: one file of a fixed size, under 1 MB."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The vocabulary's encoding; texts need ``allowed_special="all"``."""
    return tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens=SPECIAL,
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})


@functools.cache
def _run(chars: int) -> re.Pattern:
    return re.compile(rf".{{{chars}}}.*?\S(?=[ \n])", re.DOTALL)


def word_runs(text: str, chars: int) -> list[str]:
    """Cut ``text`` into runs of whole words of at least ``chars`` characters (the last may be shorter).

    A cut lies between a visible character and a blank or line feed. The split
    pattern never joins the two, nor looks across them, and the special token holds
    no such place, so the runs' tokens, one after the other, are the text's tokens.
    """
    cuts = [0, *(m.end() for m in _run(chars).finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]
