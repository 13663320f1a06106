"""Quality of made-up good and bad documents that the model has not seen."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from roadrisk.llm.quality import fit_quality, line_features, quality_score, train_quality


def written(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(300)]
    lines = []
    for _ in range(rng.randint(1, 8)):
        own = rng.choices(words, k=rng.randint(5, 30))
        lines.append(" ".join(own).capitalize() + "." if good else rng.choice([" | ".join(own), " ".join(own[:2] * 9), " ".join(own).upper() + "!!"]))
    return "\n".join(lines)


def test_held_out_documents(spark):
    rng = random.Random(1)
    rows = [(i, written(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(800)]
    model = train_quality(spark.createDataFrame(rows[:500] + [(900, "x", None), (901, None, 1)], "doc_id long, text string, quality int"))
    test = spark.createDataFrame(rows[500:], "doc_id long, text string, quality int").select("quality", quality_score("text", model).alias("score"))
    got = test.collect()
    assert np.mean([(x.score >= 0.5) == bool(x.quality) for x in got]) > 0.97


def test_every_line_counts_once():
    column = pa.array(["a\n\nB c", None, "", "\n", "x" * 400_000 + "\ny"])
    features, lengths, counts = line_features(column)
    assert counts.tolist() == [3, 1, 1, 2, 2] and lengths.tolist() == [1, 0, 3, 0, 0, 0, 0, 400_000, 1]
    assert len(features) == 9 and np.isfinite(features).all()


def test_one_class_or_none(spark):
    for rows, low, high in (([], 0.5, 0.5), ([(1, "a", 1), (2, "b", 1)], 0.7, 0.8)):
        model = train_quality(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
        assert all(low <= x <= high for x in model.score(pa.array(["text", None, ""])))
    assert len(fit_quality(pa.array(["a"]), np.array([1])).score(pa.array([], pa.string()))) == 0
