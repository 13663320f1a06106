"""Language of a text by error-correcting output codes.

Every language has a codeword. For each bit, a binary classifier over hashed
byte trigrams predicts from a text whether its language has the bit set. The
codeword with the least loss wins; clear bits weigh more than doubtful ones. A
runner-up with almost the same loss makes the answer ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.textscan import chunks, text_bytes

UNKNOWN = "und"
_BUCKETS = 1 << 16


@dataclass(frozen=True)
class LanguageConfig:
    """Learns from about ``per_language`` labelled documents of each language, all if it has fewer, chosen by a hash of their id.

    ambiguous: least lead in probability over the second language.
    """

    per_language: int = 1000
    sharpness: float = 12.0
    ambiguous: float = 0.2


def _grams(column: pa.Array):
    """For a run of texts at a time: the trigram buckets, the first of each text, its letters and raw bytes.

    Capitals of ASCII count as small letters; digits and signs as spaces. Trigrams
    across two texts or within white space are left out, as bucket -1.
    """
    data, offsets = text_bytes(column)
    for rows in chunks(offsets):
        own = offsets[rows.start: rows.stop + 1]
        part, own = data[own[0]: own[-1]], own - own[0]
        small = part | np.uint8(0x20)
        letter = (small - np.uint8(97)) < 26
        plain = np.where(letter, small, np.where(part >= 128, part, np.uint8(32))).astype(np.uint32)
        padded = np.concatenate([plain, np.full(2, 32, np.uint32)])
        code = padded[:-2] << np.uint32(16) | padded[1:-1] << np.uint32(8) | padded[2:]
        bucket = ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)
        bucket[code == 0x202020] = -1
        for back in (1, 2):
            bucket[np.maximum(own[1:] - back, 0)[own[1:] > own[:-1]]] = -1
        yield bucket, own, letter, part


def _counts(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Trigram counts of each language; a task returns one row for each language that it meets."""

    def run(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = batch.column(0).to_pylist(), 0
            for bucket, own, _, _ in _grams(batch.column(1)):
                for a, b in zip(own[:-1], own[1:], strict=True):
                    here = bucket[a:b]
                    found.setdefault(langs[at], np.zeros(_BUCKETS, np.int64))
                    found[langs[at]] += np.bincount(here[here >= 0], minlength=_BUCKETS)
                    at += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([x.tobytes() for x in found.values()], pa.binary())], ["lang", "counts"])

    def add_up(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[lang] = total.get(lang, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["lang", "counts"])

    schema = "lang string, counts binary"
    found = labelled.select("lang", "text").mapInArrow(run, schema).repartition("lang").mapInArrow(add_up, schema).collect()
    return {x.lang: np.frombuffer(x.counts, np.int64) for x in sorted(found, key=lambda x: x.lang)}


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: all splits for up to six, else random ones far apart."""
    if languages <= 6:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, bits, best, code = np.random.default_rng(15), int(15 * np.log2(languages)), -1, None
    for _ in range(200):
        new = rng.choice([-1, 1], (languages, bits))
        apart = (bits - new @ new.T) // 2 + bits * np.eye(languages, dtype=int)
        if apart.min() > best and (abs(new.sum(axis=0)) < languages).all():
            best, code = apart.min(), new
    return code


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    config: LanguageConfig

    def predict(self, column: pa.Array) -> pa.Array:
        """language, score (its probability) and whether it is ambiguous, for each text."""
        names, scores, doubts = [], [], []
        for bucket, own, letter, part in _grams(column):
            used = np.flatnonzero(bucket >= 0)
            text = np.searchsorted(own, used, "right") - 1
            n = np.bincount(text, minlength=len(own) - 1)
            margin = np.column_stack([np.bincount(text, w[bucket[used]], len(own) - 1) for w in self.weights]) / np.maximum(n, 1)[:, None]
            # The loss of a bit falls with the margin by which its classifier agrees.
            loss = np.logaddexp(0, -self.config.sharpness * margin[:, None, :] * self.code[None]) @ self.trust
            chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
            chance /= chance.sum(axis=1, keepdims=True)
            order = np.sort(chance, axis=1)
            lead = order[:, -1] - (order[:, -2] if chance.shape[1] > 1 else 0)
            letters = np.concatenate([[0], np.cumsum(letter)])
            for i, (a, b) in enumerate(zip(own[:-1], own[1:], strict=True)):
                known = letters[b] > letters[a] or any(x.isalpha() for x in part[a:b].tobytes().decode())
                names.append(self.languages[int(chance[i].argmax())] if known else UNKNOWN)
                scores.append(float(chance[i].max()) if known else 0.0)
                doubts.append(bool(lead[i] < self.config.ambiguous) if known else True)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(doubts, pa.bool_())], ["lang", "score", "ambiguous"])


def train_language(labelled: DataFrame, config: LanguageConfig = LanguageConfig()) -> LanguageModel:
    """Learn from rows with doc_id, text and lang; rows without lang or text are left out."""
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    # A model has a codeword for each language, so their number is small.
    sizes = F.broadcast(rows.groupBy("lang").agg(F.count("*").alias("size")))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("size") < float(config.per_language << 30)
    counts = _counts(rows.join(sizes, "lang").where(chosen))
    code = codewords(len(counts))
    # Languages count alike, however much text each has.
    share = np.array([(x + 0.05) / (x + 0.05).sum() for x in counts.values()]).reshape(len(counts), _BUCKETS)
    weights, trust = [], []
    for bit in code.T if len(counts) > 1 else ():
        weight = np.log(share[bit > 0].mean(axis=0)) - np.log(share[bit < 0].mean(axis=0))
        weights.append(weight)
        trust.append(max(1e-3, (bit * (share @ weight)).min()))
    trust = np.array(trust) / max(np.mean(trust), 1e-9) if trust else np.ones(1)
    return LanguageModel(list(counts) or [UNKNOWN], code if len(counts) > 1 else np.ones((1, 1)), np.array(weights or [np.zeros(_BUCKETS)]), trust, config)


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """Struct of lang, score (0 to 1) and ambiguous. A text that is null or has no letter is ``und`` with score 0."""
    held = model

    def run(column: pa.Array) -> pa.Array:
        return held.predict(column)

    return F.arrow_udf(run, "lang string, score double, ambiguous boolean").asNondeterministic()(text)
