"""Document quality from a linear-chain conditional random field over lines.

Every line gets a good or a bad label from features of itself and its two
neighbours, and labels of adjacent lines influence each other. A document's
score is the mean probability of "good" over its lines, from forward-backward
marginals, weighted by line length.

Fitting takes a bounded sample of labelled documents, whose lines inherit the
document's label; scoring reads every line of every text.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import release_memory, unused

#: Kinds of characters that are counted per line.
UPPER, LETTER, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(6)
SENTENCE_MARKS = ".,;:'\"!?-()"
#: Characters that are counted at once, which bounds memory for very long texts.
BLOCK = 1 << 19
OWN_FEATURES = 9


def _kinds() -> np.ndarray:
    """Kind of every code point."""
    kinds = np.full(sys.maxunicode + 1, LETTER, dtype=np.uint8)
    for code in range(0x3000):
        c = chr(code)
        category = unicodedata.category(c)
        if c.isspace():
            kinds[code] = SPACE
        elif c in SENTENCE_MARKS:
            kinds[code] = PUNCTUATION
        elif category == "Lu":
            kinds[code] = UPPER
        elif category[0] == "N":
            kinds[code] = DIGIT
        elif category[0] not in "LM":
            kinds[code] = SYMBOL
    return kinds


_KINDS = _kinds()


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows of all lines, length of each line, and number of lines per text."""
    counts = np.array([t.count("\n") + 1 for t in texts])
    joined = "\n".join(texts)
    n_lines = int(counts.sum())
    kinds = np.zeros(n_lines * 6)
    line = 0
    for at in range(0, len(joined), BLOCK):
        codes = np.frombuffer(joined[at:at + BLOCK].encode("utf-32-le", "replace"), dtype=np.uint32)
        breaks = codes == 10
        of = line + np.cumsum(breaks) - breaks
        first, last = line, int(of[-1])
        kinds[first * 6:(last + 1) * 6] += np.bincount(
            (of - first) * 6 + _KINDS[codes], minlength=(last - first + 1) * 6)
        line = last + int(breaks[-1])
    kinds = kinds.reshape(-1, 6)
    length = kinds.sum(axis=1)
    repeated, n_words = np.zeros(n_lines), np.zeros(n_lines)
    for i, content in enumerate(joined.split("\n")):
        if words := content.split():
            n_words[i] = len(words)
            repeated[i] = 1 - len(set(words)) / len(words)
    some = np.maximum(length, 1)[:, None]
    own = np.hstack([
        np.log1p(length)[:, None] / 8, np.sqrt(kinds[:, [DIGIT, SPACE, PUNCTUATION, SYMBOL]] / some) * 2,
        (kinds[:, UPPER] / np.maximum(kinds[:, UPPER] + kinds[:, LETTER], 1))[:, None],
        repeated[:, None], np.minimum(length / np.maximum(n_words, 1), 40)[:, None] / 10,
        (length == 0)[:, None].astype(float)])
    starts = np.zeros(n_lines, dtype=bool)
    starts[np.cumsum(counts)[:-1]] = starts[0] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[starts] = 0
    after[np.roll(starts, -1)] = 0
    return np.hstack([own, before, after, np.ones((n_lines, 1))]), length, counts


@dataclass(frozen=True)
class LineModel:
    """Weights for the log-odds of "good" and log potentials of label pairs (bad, good)."""

    weights: np.ndarray
    pairs: np.ndarray


def marginals(odds: np.ndarray, counts: np.ndarray, pairs: np.ndarray,
              vote: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line and the expected number of each label pair.

    All chains advance together, one line a step; ``counts`` has their lengths and
    ``vote`` what each chain's pairs count (1 if not given).
    """
    node = np.stack([np.ones_like(odds), np.exp(np.clip(odds, -30, 30))], axis=1)
    node /= node.sum(axis=1, keepdims=True)
    step = np.exp(pairs)
    order = np.argsort(-counts, kind="stable")
    start, length = (np.cumsum(counts) - counts)[order], counts[order]
    vote = np.ones(len(counts)) if vote is None else vote[order]
    active = [start[:k] + t for t, k in
              enumerate(np.searchsorted(-length, -np.arange(length[0]), side="left"))]
    forward, backward = node.copy(), np.ones_like(node)
    for at in active[1:]:
        reached = (forward[at - 1] @ step) * node[at]
        forward[at] = reached / reached.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for at in reversed(active[1:]):
        onward = node[at] * backward[at]
        both = forward[at - 1][:, :, None] * step * onward[:, None, :]
        expected += np.tensordot(vote[:len(at)], both / both.sum(axis=(1, 2), keepdims=True), 1)
        left = onward @ step.T
        backward[at - 1] = left / left.sum(axis=1, keepdims=True)
    joint = forward * backward
    return joint[:, 1] / joint.sum(axis=1), expected


def fit_lines(texts: list[str], good: np.ndarray, rounds: int = 400, ridge: float = 1e-4) -> LineModel:
    """Maximum likelihood by gradient ascent (Adam) with a ridge penalty.

    Each text has one vote, and both labels have the same weight in total. Without
    examples of both labels every line is taken as good.
    """
    model = LineModel(np.zeros(3 * OWN_FEATURES + 1), np.zeros((2, 2)))
    if len(set(good.tolist())) < 2:
        model.weights[-1] = 5.0
        return model
    features, _, counts = line_features(texts)
    label = np.repeat(good.astype(float), counts)
    vote = np.where(good == 1, 0.5 / (good == 1).mean(), 0.5 / (good == 0).mean()) / counts
    weight = np.repeat(vote, counts)
    seen = np.diag([((counts - 1) * vote)[good == g].sum() for g in (0, 1)])
    flat = np.zeros(features.shape[1] + 4)
    mean, spread = np.zeros_like(flat), np.zeros_like(flat)
    total = len(texts)
    for k in range(1, rounds + 1):
        weights, pairs = flat[:-4], flat[-4:].reshape(2, 2)
        p, expected = marginals(features @ weights, counts, pairs, vote)
        slope = np.concatenate([features.T @ ((label - p) * weight) / total,
                                ((seen - expected) / total).ravel()])
        slope -= ridge * flat
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        flat = flat + 0.1 * (mean / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.99 ** k)) + 1e-8)
    return LineModel(flat[:-4].copy(), flat[-4:].reshape(2, 2).copy())


def score_texts(texts: list[str], model: LineModel) -> np.ndarray:
    """Length-weighted mean probability of "good" of each text's lines."""
    features, length, counts = line_features(texts)
    p, _ = marginals(features @ model.weights, counts, model.pairs)
    starts = np.cumsum(counts) - counts
    weight = length + 1e-6
    return np.add.reduceat(p * weight, starts) / np.add.reduceat(weight, starts)


def in_pieces(texts: list[str], chars: int) -> Iterator[list[str]]:
    """Runs of texts that hold about ``chars`` characters; a longer text comes alone."""
    piece, held = [], 0
    for t in texts:
        if piece and held + len(t) > chars:
            yield piece
            piece, held = [], 0
        piece.append(t)
        held += len(t)
    if piece:
        yield piece


def quality_score(text: Column, model: LineModel) -> Column:
    """Score from 0 (bad) to 1 (good); a NULL text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        pieces = [score_texts(p, model) for p in in_pieces(texts.fillna("").tolist(), BLOCK)]
        release_memory()
        return pd.Series(np.concatenate(pieces) if pieces else np.zeros(0))

    return score(text)


def held_out() -> Column:
    """Documents whose label is never learned from: a third, chosen by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 6000,
                lines: int = 200, chars: int = 20_000) -> LineModel:
    """A model from at most ``sample`` labelled documents outside the held-out third.

    Half of the sample is of either label, chosen by a hash of doc_id; of each of
    these documents the first ``lines`` lines are learned from, as far as they lie in
    its first ``chars`` characters. That bounds what the driver gets, however long a
    line is. Labels that are NULL or contradict each other are left out.
    """
    known = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("_most"))
             .filter("good = _most").select("doc_id", "good"))
    chosen = None
    for good in (0, 1):
        part = known.filter(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("good", F.substring_index(F.left(F.coalesce("text", F.lit("")), F.lit(chars)), "\n", lines).alias("text"),
                    F.xxhash64("doc_id", "text").alias("_order"))
            .orderBy("_order", "text").limit(sample).collect())
    return fit_lines([r.text for r in rows], np.array([r.good for r in rows], dtype=int))


def with_quality(documents: DataFrame, labels: DataFrame, name: str = "score") -> DataFrame:
    """``documents`` with a quality score, fitted on ``labels`` (doc_id, quality 0 or 1).

    Only the text is scored. A column of the same name is replaced; repeated rows
    get equal scores; an empty table stays empty.
    """
    return documents.withColumn(name, quality_score(F.col("text"), fit_quality(documents, labels)))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``documents`` that score at least 0.5, with all their columns.

    A NULL text is scored like an empty one; repeated rows stay or go together.
    """
    score = unused(documents, "score")
    return with_quality(documents, labels, score).filter(F.col(score) >= 0.5).drop(score)
