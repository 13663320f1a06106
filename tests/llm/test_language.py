"""Language prediction on texts of made-up languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadrisk.llm.language import codewords, language_of, train_language


def speak(rng: random.Random, lang: int) -> str:
    sounds = ["ba", "lo", "éa", "sch", "tu", "ño", "ri", "ke", "wo", "пр", "ст", "al"][lang: lang + 5]
    return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(rng.randint(4, 60)))


@pytest.mark.parametrize("languages", [1, 2, 4, 8])
def test_held_out_texts(spark, languages):
    rng = random.Random(languages)
    rows = [(i, speak(rng, i % languages), f"l{i % languages}") for i in range(900)]
    model = train_language(spark.createDataFrame(rows[:600] + [(1000, None, "l0"), (1001, "x", None)], "doc_id long, text string, lang string"))
    test = spark.createDataFrame(rows[600:], "doc_id long, text string, lang string").select("lang", language_of("text", model).alias("got"))
    got = test.collect()
    assert np.mean([x.lang == x.got.lang for x in got]) > 0.97
    assert all(0 <= x.got.score <= 1 for x in got)


def test_texts_without_letters_and_no_training(spark):
    texts = spark.createDataFrame([(None,), ("",), ("12 ... !",), ("×÷",), ("ok",)], "text string")
    model = train_language(spark.createDataFrame([(1, "ok then", "en"), (2, "gut so", "de")], "doc_id long, text string, lang string"))
    assert [x.got.lang == "und" for x in texts.select(language_of("text", model).alias("got")).collect()] == [True] * 4 + [False]
    none = train_language(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {x.got.lang for x in texts.select(language_of("text", none).alias("got")).collect()} == {"und"}


def test_codewords_differ_in_many_bits():
    code = codewords(30)
    apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert min(apart) > code.shape[1] / 5
