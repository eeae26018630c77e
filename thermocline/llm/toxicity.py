"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters as a whole and by its characters: how much more often toxic texts hold
the word, and the mean, greatest and least such value of its byte sequences of three
lengths, word edges included. Both
directions of the network read windows of 40 words that overlap by 8; attention
pools their states to one value, and a text is as toxic as its worst window.
The network is trained here with numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm.common import Words, documents, is_held_out, replace_columns, sample_by_group, small_batches, split_words

WINDOW, STRIDE = 40, 32
HIDDEN, FEATURES = 8, 4
WORD_ROWS, CHAR_BITS = 1 << 16, 17
GRAMS = (4, 6, 8)
BATCH = 2048
LEAST_TEXTS = 4
NEUTRAL_TEXTS = 10

Weights = dict[str, np.ndarray]


@dataclass
class Inputs:
    """The windows of some texts as numbers of distinct words; number ``len(word)`` is padding."""

    window: np.ndarray
    text: np.ndarray
    word: np.ndarray
    chars: np.ndarray
    char_starts: np.ndarray


def byte_grams(raw: np.ndarray) -> list[np.ndarray]:
    """For each place and each length in ``GRAMS`` the row of the bytes from there on; row 0 stands for none."""
    codes = np.append(raw, np.zeros(8, np.uint8)).astype(np.uint32)
    two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    four = two[:-2] * np.uint32(0x85EBCA77) + two[2:]
    six, eight = four[:-2] * np.uint32(0x27D4EB2F) + two[4:], four[:-4] * np.uint32(0xC2B2AE3D) + four[4:]
    return [np.maximum(((g ^ (g >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - CHAR_BITS), 1) for g in (four, six, eight)]


def chars_of(given: Inputs, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The character rows of the given words, one word after the other, and how many each has."""
    ends = np.append(given.char_starts, len(given.chars))
    size = ends[numbers + 1] - ends[numbers]
    return given.chars[np.repeat(ends[numbers] - np.cumsum(size) + size, size) + np.arange(size.sum())], size


def inputs(words: Words) -> Inputs:
    distinct, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    size = words.ends[first] - words.starts[first] + 2
    char_starts = np.cumsum(size) - size
    at = np.repeat(words.starts[first] - 1 - char_starts, size) + np.arange(size.sum())
    room = np.repeat(words.ends[first] + 1, size) - at
    chars = np.stack([np.where(room >= n, g[at], 0) for n, g in zip(GRAMS, byte_grams(words.raw))], axis=1).reshape(-1)
    char_starts *= len(GRAMS)
    count = np.diff(words.text_ends)
    windows = np.where(count > 0, np.maximum(-(-(count - (WINDOW - STRIDE)) // STRIDE), 1), 0)
    text = np.repeat(np.arange(len(count)), windows)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE + words.text_ends[text]
    at = place[:, None] + np.arange(WINDOW)
    inside = at < words.text_ends[text + 1][:, None]
    number = np.append(number, len(distinct)) if len(text) else number
    return Inputs(np.where(inside, number[np.minimum(at, len(number) - 1)], len(distinct)), text + words.first, (distinct >> np.uint64(48)).astype(np.int64), chars, char_starts)


def features(w: Weights, given: Inputs) -> np.ndarray:
    """One row per distinct word, and a last row of zeros for padding."""
    out = np.zeros((len(given.word) + 1, FEATURES), np.float32)
    if len(given.word):
        chars = w["char"][given.chars]
        out[:-1, 0] = w["word"][given.word]
        out[:-1, 1] = np.add.reduceat(chars, given.char_starts) / np.diff(np.append(given.char_starts, len(chars)))
        out[:-1, 2] = np.maximum.reduceat(chars, given.char_starts)
        out[:-1, 3] = np.minimum.reduceat(chars, given.char_starts)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read(w: Weights, gates: np.ndarray, filled: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of both directions. ``gates`` [2, time, window, 3 * HIDDEN] are the inputs' shares, the second direction reversed."""
    state = np.zeros((2, gates.shape[2], HIDDEN), np.float32)
    states = np.empty((2, *gates.shape[1:3], HIDDEN), np.float32)
    for t in range(gates.shape[1]):
        own = state @ w["state"]
        both = sigmoid(gates[:, t, :, :2 * HIDDEN] + own[..., :2 * HIDDEN])
        update, reset = both[..., :HIDDEN], both[..., HIDDEN:]
        new = np.tanh(gates[:, t, :, 2 * HIDDEN:] + reset * own[..., 2 * HIDDEN:])
        if keep is not None:
            keep.append((state, own[..., 2 * HIDDEN:], update, reset, new))
        state = state + update * filled[:, t, :, None] * (new - state)
        states[:, t] = state
    return states


def pool(w: Weights, states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, ...]:
    """Attention over the words of each window: (logit, joined states, shares, pooled state)."""
    joined = np.concatenate([states[0], states[1, ::-1]], axis=-1)
    weight = joined @ w["attention"] - 1e9 * (1 - filled[0])
    share = np.exp(weight - weight.max(0))
    share /= share.sum(0)
    pooled = (share[..., None] * joined).sum(0)
    return pooled @ w["out"] + w["bias"], joined, share, pooled


def arrange(windows: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.stack([windows.T, windows.T[::-1]])
    return numbers, (numbers < padding).astype(np.float32)


def window_logits(w: Weights, given: Inputs, words: np.ndarray) -> np.ndarray:
    share = np.stack([words @ w["input"][d] + w["gate"][d] for d in range(2)])
    out = [np.empty(0, np.float32)]
    for a in range(0, len(given.window), BATCH):
        numbers, filled = arrange(given.window[a:a + BATCH], len(given.word))
        gates = np.stack([share[d][numbers[d]] for d in range(2)])
        out.append(pool(w, read(w, gates, filled), filled)[0])
    return np.concatenate(out)


def gradients(w: Weights, given: Inputs, words: np.ndarray, chosen: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradients of the mean cross entropy over the ``chosen`` windows."""
    numbers, filled = arrange(given.window[chosen], len(given.word))
    x, steps = words[numbers], []
    states = read(w, x @ w["input"][:, None] + w["gate"][:, None, None], filled, steps)
    logit, joined, share, pooled = pool(w, states, filled)
    error = ((sigmoid(logit) - labels) / len(labels)).astype(np.float32)
    to_pooled = error[:, None] * w["out"]
    to_share = (joined * to_pooled).sum(-1)
    to_weight = share * (to_share - (share * to_share).sum(0))
    to_joined = share[..., None] * to_pooled + to_weight[..., None] * w["attention"]
    to_states = np.stack([to_joined[..., :HIDDEN], to_joined[::-1, :, HIDDEN:]])
    g = {"out": error @ pooled, "bias": error.sum(keepdims=True), "attention": np.einsum("tn,tnh->h", to_weight, joined), "state": np.zeros_like(w["state"])}
    to_gates, carried = np.empty((*x.shape[:3], 3 * HIDDEN), np.float32), np.zeros_like(states[:, 0])
    for t in reversed(range(WINDOW)):
        before, own, update, reset, new = steps[t]
        carried = carried + to_states[:, t]
        open_ = filled[:, t, :, None]
        to_new = carried * update * open_ * (1 - new**2)
        to_update = carried * (new - before) * open_ * update * (1 - update)
        to_reset = to_new * own * reset * (1 - reset)
        to_own = np.concatenate([to_update, to_reset, to_new * reset], axis=-1)
        to_gates[:, t] = np.concatenate([to_update, to_reset, to_new], axis=-1)
        g["state"] += before.transpose(0, 2, 1) @ to_own
        carried = carried * (1 - update * open_) + to_own @ w["state"].transpose(0, 2, 1)
    g["gate"] = to_gates.sum((1, 2))
    g["input"] = np.einsum("dtnx,dtng->dxg", x, to_gates, optimize=True)
    return g


def first_weights(given: Inputs, labels: np.ndarray, draw: np.random.Generator) -> Weights:
    """Small random weights, and the evidence of words and byte sequences, which training leaves as it is.

    Evidence is the logarithm of how much likelier a toxic text is to hold the row
    than a clean one, drawn towards none as if ``NEUTRAL_TEXTS`` more texts held it
    without a difference. What fewer than ``LEAST_TEXTS`` texts hold has none.
    """
    small = lambda *shape: (draw.standard_normal(shape) * 0.3).astype(np.float32)
    filled = given.window.reshape(-1) < len(given.word)
    pairs = np.unique(np.repeat(given.text, WINDOW)[filled] * len(given.word) + given.window.reshape(-1)[filled])
    texts, numbers = pairs // max(len(given.word), 1), pairs % max(len(given.word), 1)
    seen = {"word": np.zeros((2, WORD_ROWS), np.int64), "char": np.zeros((2, 1 << CHAR_BITS), np.int64)}
    for text in np.unique(texts[labels[texts] >= 0]):
        own = numbers[slice(*np.searchsorted(texts, (text, text + 1)))]
        seen["word"][labels[text], np.unique(given.word[own])] += 1
        seen["char"][labels[text], np.unique(chars_of(given, own)[0])] += 1

    clean, toxic = (max((labels == k).sum(), 1) / max((labels >= 0).sum(), 1) for k in (0, 1))

    def evidence(no: np.ndarray, yes: np.ndarray) -> np.ndarray:
        ratio = (yes / toxic + NEUTRAL_TEXTS) / (no / clean + NEUTRAL_TEXTS)
        return np.where(no + yes < LEAST_TEXTS, 0, np.log(ratio)).astype(np.float32)

    char = evidence(*seen["char"])
    char[0] = 0
    return {"word": evidence(*seen["word"]), "char": char,
            "input": small(2, FEATURES, 3 * HIDDEN), "gate": np.zeros((2, 3 * HIDDEN), np.float32),
            "state": small(2, HIDDEN, 3 * HIDDEN), "attention": small(2 * HIDDEN), "out": small(2 * HIDDEN), "bias": np.zeros(1, np.float32)}


def train(texts: list[str], labels: list[int], rounds: int = 5, steps: int = 40, batch: int = 256, rate: float = 0.02, seed: int = 7) -> Weights:
    """Learn from whole texts whose toxic places are not marked.

    Each round picks the worst window of every toxic text as an example of
    toxicity, and the worst and random others of clean texts as counterexamples.
    A fifth of the texts only serves to set the bias, so that a score of 0.5 parts
    toxic from clean texts; the share of clean texts called toxic counts four times.
    """
    draw = np.random.default_rng(seed)
    truth = np.array(labels)
    slices = [inputs(x) for x in split_words(texts)]
    if not len(truth) or truth.min() == truth.max():
        share = float(truth.mean()) if len(truth) else 0.0
        flat = first_weights(join(slices), truth, draw)
        return flat | {"out": flat["out"] * 0, "bias": np.float32([9 if share == 1 else -9])}
    given = join(slices)
    held = np.arange(len(truth)) % 5 == 4
    known = ~held[given.text]
    w = first_weights(Inputs(given.window[known], given.text[known], given.word, given.chars, given.char_starts), np.where(held, -1, truth), draw)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    words = features(w, given)
    worst = words[:, [0, 2]].sum(1)[given.window].max(1)
    toxic = truth[given.text] == 1
    for step in range(rounds * steps):
        if step % steps == 0:
            worst = window_logits(w, given, words) if step else worst
            order = np.lexsort((-worst, given.text))
            top = order[np.append(True, given.text[order][1:] != given.text[order][:-1])]
            yes, hard = top[toxic[top] & known[top]], top[~toxic[top] & known[top]]
            easy = np.flatnonzero(~toxic & known)
        chosen = np.concatenate([draw.choice(yes, batch // 2), draw.choice(hard, batch // 4), draw.choice(easy, batch // 4)])
        for k, g in gradients(w, given, words, chosen, toxic[chosen].astype(np.float32)).items():
            mean, square = moments[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            n = step + 1
            w[k] -= (rate * mean / (1 - 0.9**n) / (np.sqrt(square / (1 - 0.99**n)) + 1e-6)).astype(np.float32)
    logits = np.full(len(truth), -np.inf)
    np.maximum.at(logits, given.text, window_logits(w, given, words))
    return w | {"bias": w["bias"] - np.float32(best_cut(logits[held], truth[held]))}


def join(slices: list[Inputs]) -> Inputs:
    """One set of inputs from several; words that slices share appear more than once."""
    words, chars = np.cumsum([0] + [len(s.word) for s in slices]), np.cumsum([0] + [len(s.chars) for s in slices])
    window = [np.where(s.window < len(s.word), s.window + a, words[-1]) for s, a in zip(slices, words)]
    return Inputs(np.concatenate([np.empty((0, WINDOW), np.int64), *window]), np.concatenate([np.empty(0, np.int64), *(s.text for s in slices)]),
                  np.concatenate([np.empty(0, np.int64), *(s.word for s in slices)]), np.concatenate([np.empty(0, np.uint32), *(s.chars for s in slices)]),
                  np.concatenate([np.empty(0, np.int64), *(s.char_starts + a for s, a in zip(slices, chars))]))


def best_cut(logits: np.ndarray, truth: np.ndarray) -> float:
    """The value midway in the widest gap among those that part the classes with the least error, false alarms counting four times."""
    usable = np.isfinite(logits)
    logits, truth = logits[usable], truth[usable]
    if not len(truth) or truth.min() == truth.max():
        return 0.0
    order = np.argsort(logits)
    values, toxic = logits[order], truth[order] == 1
    missed = np.cumsum(toxic)[:-1] / toxic.sum()
    false = 1 - np.cumsum(~toxic)[:-1] / (~toxic).sum()
    errors = missed + 4 * false
    gaps = np.where(errors <= errors.min() + 1e-9, np.diff(values), -1)
    k = int(gaps.argmax())
    return float((values[k] + values[k + 1]) / 2)


def score_texts(w: Weights, texts: list[str | None]) -> np.ndarray:
    """The sigmoid of each text's worst window; 0 for a text without words."""
    logits = np.full(len(texts), -np.inf)
    for words in split_words(texts):
        given = inputs(words)
        np.maximum.at(logits, given.text, window_logits(w, given, features(w, given)))
    return np.where(np.isfinite(logits), 1 / (1 + np.exp(-np.clip(logits, -700, 700))), 0.0)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on), from whole texts.

    ``labels`` (doc_id, toxic 0 or 1) marks some documents, and the network learns from
    about ``per_label`` of each label, or all where there are fewer. Those ids are drawn
    first, so only their texts move. Null and wordless texts score 0. If only one label
    occurs, that is what every other text gets.
    """
    small_batches(docs.sparkSession)
    drawn = sample_by_group(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)"), "toxic", per_label, "doc_id")
    known = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
    rows = sorted({row["text"]: row["toxic"] for row in known.orderBy("doc_id").collect()}.items(), key=lambda r: zlib.crc32(r[0].encode()))
    model = docs.sparkSession.sparkContext.broadcast(train([r[0] for r in rows], [r[1] for r in rows]))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(model.value, texts.tolist()))

    scored = replace_columns(docs, score=score("text"))
    return replace_columns(scored, predicted=(F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from labelled ones among the four in five that are not held out."""
    known = spark.read.parquet(f"{root}/labels.parquet").where(~is_held_out())
    return score_toxicity(documents(spark, root).select("doc_id", "text"), known).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
