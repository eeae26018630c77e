"""Token counts that follow edits without encoding whole documents again.

Each document keeps a segment tree whose leaves are runs of whole pre-tokens.
A node holds the characters and the tokens below it. An edit encodes the runs
that it touches, plus neighbours where it moved a word's edge, and updates the
sums on the way to the root.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.llm.common import boxed, replace_columns, small_batches
from thermocline.llm.tokens import encoder, vocabulary, word_runs

RUN_CHARS = 512
TREE = "chars array<int>, tokens array<int>"
Count = Callable[[str], int]


def build(leaves: list[int]) -> np.ndarray:
    """Sums of a complete binary tree over ``leaves``; node 1 is the root, node k has children 2k and 2k + 1."""
    half = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * half, np.int32)
    tree[half:half + len(leaves)] = leaves
    while half > 1:
        tree[half // 2:half] = tree[half:2 * half:2] + tree[half + 1:2 * half:2]
        half //= 2
    return tree


def leaf_at(tree: np.ndarray, place: int) -> tuple[int, int]:
    """The leaf that holds character ``place``, and where that leaf begins."""
    node, start, half = 1, 0, len(tree) // 2
    while node < half:
        node *= 2
        if place - start >= tree[node] and tree[node + 1]:
            start += int(tree[node])
            node += 1
    return node - half, start


def put(tree: np.ndarray, leaf: int, value: int) -> None:
    node = leaf + len(tree) // 2
    change = value - int(tree[node])
    while node:
        tree[node] += change
        node //= 2


def is_edge(text: str, place: int) -> bool:
    """Whether a word surely ends at ``place``, whatever follows or precedes."""
    return place in (0, len(text)) or text[place] in " \n" and not text[place - 1].isspace()


def edit_tree(text: str, chars: np.ndarray, tokens: np.ndarray, start: int, end: int, new: str, count: Count) -> tuple[str, np.ndarray, np.ndarray, int]:
    """Replace ``text[start:end]`` by ``new``; returns text, both trees and the characters encoded."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    half = len(chars) // 2
    first, left = leaf_at(chars, start)
    last, right = leaf_at(chars, max(start, end - 1))
    right += int(chars[half + last])
    shift = len(new) - (end - start)
    text = text[:start] + new + text[end:]
    while left and (left >= start or not is_edge(text, left)):
        first, left = leaf_at(chars, left - 1)
    while right + shift < len(text) and (right <= end or not is_edge(text, right + shift)):
        last, right = leaf_at(chars, right)
        right += int(chars[half + last])
    region = text[left:right + shift]
    if len(region) <= 4 * RUN_CHARS:
        for leaf in range(first, last + 1):
            put(chars, leaf, len(region) if leaf == first else 0)
            put(tokens, leaf, count(region) if leaf == first else 0)
        return text, chars, tokens, len(region)
    runs = word_runs(region, RUN_CHARS)
    keep = [(int(c), int(t)) for c, t in zip(chars[half:], tokens[half:])]
    leaves = keep[:first] + [(len(r), count(r)) for r in runs] + keep[last + 1:]
    leaves = [x for x in leaves if x[0]] or [(0, 0)]
    return text, build([c for c, _ in leaves]), build([t for _, t in leaves]), len(region)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add n_tokens and token_tree (chars, tokens), the state that later edits update. A null text has no tokens."""
    small_batches(docs.sparkSession)
    ranks = vocabulary(docs.sparkSession, vocabulary_path)

    @F.pandas_udf(TREE)
    def trees(texts: pd.Series) -> pd.DataFrame:
        encode = encoder(ranks.value).encode_to_numpy
        out = []
        for text in texts:
            runs = word_runs(text or "", RUN_CHARS) or [""]
            out.append((build([len(r) for r in runs]), build([len(encode(r, allowed_special="all")) for r in runs])))
        return pd.DataFrame(out, columns=["chars", "tokens"])

    counted = replace_columns(docs, token_tree=trees("text"))
    return replace_columns(counted, n_tokens=F.col("token_tree.tokens")[1].cast("long"))


def recount_edited(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Apply each document's edits and bring its token count up to date.

    ``docs`` comes from ``count_tokens`` and has a column edits, an array of
    (start, end, text): each replaces characters start to end of the text as the
    edits before it left it. Places outside the text are moved to its ends; a null
    list or null replacement means none. Changes text, n_tokens and token_tree,
    and adds encoded_chars, the characters that had to be encoded again.
    """
    ranks = vocabulary(docs.sparkSession, vocabulary_path)

    @F.pandas_udf(f"text string, {TREE}, encoded_chars long")
    def apply(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        encode = encoder(ranks.value).encode_to_numpy
        out = []
        for text, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], edits):
            chars, tokens, done = np.array(chars, np.int32), np.array(tokens, np.int32), 0
            for change in changes if changes is not None else ():
                start, end, new = change["start"], change["end"], change["text"]
                text, chars, tokens, n = edit_tree(text or "", chars, tokens, start, end, new or "", lambda s: len(encode(s, allowed_special="all")))
                done += n
            out.append((text, chars, tokens, done))
        return pd.DataFrame(out, columns=["text", "chars", "tokens", "encoded_chars"])

    edited = boxed(docs, "text", "n_tokens", "token_tree", "encoded_chars", edited=apply("text", "token_tree", "edits"))
    return edited.select("row.*", "edited.text", F.col("edited.tokens")[1].cast("long").alias("n_tokens"),
                         F.struct("edited.chars", "edited.tokens").alias("token_tree"), "edited.encoded_chars")
