"""Document quality from a conditional random field over lines.

Each line is good or bad. Its own features and those of its neighbours speak for
either, and neighbouring lines tend to agree. Forward and backward messages give
each line's probability of being good; their mean, weighted by line length, is
mapped to the probability that a reader would call the document good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.textscan import mix, scan_words


@dataclass(frozen=True)
class QualityConfig:
    """The field is fitted on ``sample`` labelled documents at most, chosen by a hash of their id."""

    sample: int = 4000
    steps: int = 150
    rate: float = 0.1
    penalty: float = 1e-3


def _classes(data: np.ndarray) -> list[np.ndarray]:
    """Capitals, small letters, digits, white space, vertical bars and bytes outside ASCII."""
    return [(data - np.uint8(65)) < 26, (data - np.uint8(97)) < 26, (data - np.uint8(48)) < 10,
            (data == 32) | ((data - np.uint8(9)) < 5), data == 124, data >= 128]


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line of each text, its length in bytes and the number of lines of each text."""
    features, lengths, counts = [], [], []
    for words in scan_words(column):
        breaks = np.flatnonzero(words.data == 10)
        # A line begins with its text or after a line break; empty texts have a line too.
        text = np.concatenate([np.arange(len(words.offsets) - 1), np.searchsorted(words.offsets, breaks, "right") - 1])
        start = np.concatenate([words.offsets[:-1], breaks + 1])
        order = np.lexsort((start, text))
        text, start = text[order], start[order]
        last = np.append(text[1:] != text[:-1], True)
        end = np.where(last, words.offsets[text + 1], np.append(start[1:], 0) - 1)
        size = end - start
        total = np.zeros(len(words.data) + 1, np.int32)
        shares = []
        for own in _classes(words.data):
            np.cumsum(own, out=total[1:], dtype=np.int32)
            shares.append((total[end] - total[start]) / np.maximum(size, 1))
        line = np.searchsorted(start, words.start, "right") - 1
        n_words = np.bincount(line, minlength=len(start))
        _, first = np.unique(mix(words.hash + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
        distinct = np.bincount(line[first], minlength=len(start)) / np.maximum(n_words, 1)
        again = np.bincount(line[1:][(words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])], minlength=len(start)) / np.maximum(n_words, 1)
        symbols = 1 - np.sum([shares[k] for k in (0, 1, 2, 3, 5)], axis=0)
        features.append(np.column_stack([*shares, symbols, distinct, again, np.log1p(size) / 5, np.log1p(n_words) / 4, size / np.maximum(n_words, 1) / 10, size == 0]))
        lengths.append(size)
        counts.append(np.bincount(text, minlength=len(words.offsets) - 1))
    if not features:
        return np.zeros((0, 13)), np.zeros(0), np.zeros(0, np.int64)
    return np.concatenate(features), np.concatenate(lengths), np.concatenate(counts)


def _with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it, and whether there is one."""
    first = np.cumsum(counts) - counts
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[first] = after[first + counts - 1] = 0
    inside = np.ones((len(features), 2))
    inside[first, 0] = inside[first + counts - 1, 1] = 0
    return np.hstack([features, before, after, inside, np.ones((len(features), 1))])


class Field:
    """Chains of lines laid side by side, the longest first, so that one step serves all."""

    def __init__(self, counts: np.ndarray):
        self.order = np.argsort(-counts, kind="stable")
        first = (np.cumsum(counts) - counts)[self.order]
        alive = np.searchsorted(-counts[self.order], -np.arange(counts.max(initial=0)), "left")
        self.steps = [first[:n] + t for t, n in enumerate(alive)]

    def messages(self, logit: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of "good" at each line from the lines up to it, and from those after it."""
        passed = lambda x: np.logaddexp(x + stay[1], 0) - np.logaddexp(x, stay[0])
        forward, backward = logit.copy(), np.zeros_like(logit)
        for one, two in zip(self.steps, self.steps[1:], strict=False):
            forward[two] += passed(forward[one[: len(two)]])
        for one, two in zip(self.steps[-2::-1], self.steps[:0:-1], strict=False):
            backward[one[: len(two)]] = passed(backward[two] + logit[two])
        return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """weights: of a line's features; stay: of two bad and of two good lines in a row; scale: from log odds to score."""

    weights: np.ndarray
    stay: np.ndarray
    scale: np.ndarray

    def document_odds(self, column: pa.Array) -> np.ndarray:
        features, lengths, counts = line_features(column)
        return _document_odds(_with_neighbours(features, counts) @ self.weights, self.stay, lengths, counts) if len(counts) else np.zeros(0)

    def score(self, column: pa.Array) -> np.ndarray:
        return _sigmoid(self.scale[0] * self.document_odds(column) + self.scale[1])


def _document_odds(logit: np.ndarray, stay: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log odds of the mean probability of a document's lines, weighted by their length."""
    forward, backward = Field(counts).messages(logit, stay)
    weight, first = lengths + 1e-3, np.cumsum(counts) - counts
    good = np.add.reduceat(weight * _sigmoid(forward + backward), first) / np.add.reduceat(weight, first)
    good = np.clip(good, 1e-6, 1 - 1e-6)
    return np.log(good / (1 - good))


class _Ascent:
    """Steps along a gradient, each scaled by the gradient's usual size."""

    def __init__(self, size: int, rate: float):
        self.mean, self.square, self.rate, self.n = np.zeros(size), np.zeros(size), rate, 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.n += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        return self.rate * (self.mean / (1 - 0.9**self.n)) / (np.sqrt(self.square / (1 - 0.99**self.n)) + 1e-8)


def fit_quality(column: pa.Array, good: np.ndarray, config: QualityConfig = QualityConfig()) -> QualityModel:
    """Fit on texts whose every line takes the document's label. One class only gives its smoothed share as score."""
    width = 13 * 3 + 3
    if len(good) == 0 or good.min() == good.max():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(width), np.zeros(2), np.array([0, np.log(share / (1 - share))]))
    features, lengths, counts = line_features(column)
    features = _with_neighbours(features, counts)
    label, field = np.repeat(good.astype(float), counts), Field(counts)
    first = np.cumsum(counts) - counts
    pairs = np.ones(len(label), bool)
    pairs[first + counts - 1] = False
    pairs = np.flatnonzero(pairs)
    # Every document counts alike, however many lines it has.
    share = np.repeat(1 / counts, counts) / len(counts)
    theta, ascent = np.zeros(width + 2), _Ascent(width + 2, config.rate)
    for _ in range(config.steps):
        stay, logit = theta[-2:], features @ theta[:-2]
        forward, backward = field.messages(logit, stay)
        gradient = features.T @ (share * (label - _sigmoid(forward + backward)))
        after = backward[pairs + 1] + logit[pairs + 1]
        both_bad, both_good = np.full(len(pairs), stay[0]), forward[pairs] + after + stay[1]
        every = np.logaddexp(np.logaddexp(both_bad, both_good), np.logaddexp(forward[pairs], after))
        stays = [(share[pairs] * (wanted - np.exp(x - every))).sum() for wanted, x in ((1 - label[pairs], both_bad), (label[pairs], both_good))]
        theta += ascent.step(np.append(gradient, stays) - config.penalty * theta)
    odds = _document_odds(features @ theta[:-2], theta[-2:], lengths, counts)
    scale, ascent = np.array([1.0, 0.0]), _Ascent(2, 0.05)
    for _ in range(400):
        error = good - _sigmoid(scale[0] * odds + scale[1])
        scale = scale + ascent.step(np.array([(error * odds).mean(), error.mean()]) - config.penalty * scale)
    return QualityModel(theta[:-2], theta[-2:], scale)


def train_quality(labelled: DataFrame, config: QualityConfig = QualityConfig()) -> QualityModel:
    """Fit on a sample of rows with doc_id, text and quality (0 or 1; others are left out)."""
    rows = labelled.where("quality in (0, 1)").select("doc_id", "text", "quality")
    chosen = rows.select(F.xxhash64("doc_id").alias("place")).orderBy("place").limit(config.sample).agg(F.max("place")).first()[0]
    rows = (rows.where(F.xxhash64("doc_id") <= F.lit(chosen)).orderBy("doc_id") if chosen is not None else rows).toArrow()
    return fit_quality(rows["text"].combine_chunks(), np.asarray(rows["quality"]), config)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a text is good. A null or empty text is one empty line."""

    def run(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column), pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(text)
