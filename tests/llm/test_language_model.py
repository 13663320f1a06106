"""Word model against its formulas, and probabilities that sum to one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from texts import invented

from roadrisk.llm.language_model import LanguageModelConfig, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), 0]


def test_base_score_is_the_smoothed_unigram_formula(spark):
    texts = invented(300, seed=9)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(4)
    config = LanguageModelConfig(block_bytes=5000, range_bytes=9000)
    got = {x.doc_id: x for x in score_texts(docs.withColumn("learn", F.expr("doc_id % 3 != 0")), config).collect()}
    count = Counter(w for i, t in enumerate(texts) if i % 3 for w in tokens(t))
    total = sum(count.values())
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in count for w in own), total)
        assert math.isclose(got[i].base_score, base, abs_tol=1e-6)


def plain_model(texts):
    """Chance of a word after two others, from counts of all sequences."""
    alone, follow = Counter(w for t in texts for w in tokens(t)), defaultdict(Counter)
    for text in texts:
        own = ["start", "start", *tokens(text)]
        for i in range(2, len(own)):
            follow[own[i - 1],][own[i]] += 1
            follow[own[i - 2], own[i - 1]][own[i]] += 1

    def chance(word, past):
        if not past:
            return (alone[word] + 0.1) / (sum(alone.values()) + 0.1 * (len(alone) + 1))
        own = follow.get(past, Counter())
        return (own[word] + 2 * chance(word, past[1:])) / (sum(own.values()) + 2)

    return chance, [*alone, "a word that no text has"]


def test_rare_sequences_count_in_a_large_corpus(spark):
    texts = invented(400, seed=12, vocabulary=60)
    docs = spark.createDataFrame([(i // 2 if i % 9 else None, t, i < 300 or None) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean").repartition(4)
    chance, words = plain_model(texts[:300])
    for past in (("start", "start"), (words[1], words[2]), ("start", words[3]), ("new", words[4])):
        assert math.isclose(sum(chance(w, past) for w in words), 1)
    wanted = []
    for i, text in enumerate(texts):
        own = ["start", "start", *tokens(text)]
        wanted.append((i // 2 if i % 9 else -1, sum(math.log10(chance(own[k], (own[k - 2], own[k - 1]))) for k in range(2, len(own)))))
    for config in (LanguageModelConfig(), LanguageModelConfig(block_bytes=3000, range_bytes=2000), LanguageModelConfig(block_bytes=1)):
        got = sorted((-1 if x.doc_id is None else x.doc_id, x.score) for x in score_texts(docs, config).collect())
        assert [x[0] for x in got] == [x[0] for x in sorted(wanted)]
        assert np.allclose([x[1] for x in got], [x[1] for x in sorted(wanted)])


def test_context_helps_on_held_out_texts(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["red green blue", "one two three", "up down"]) for _ in range(30)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, i < 40) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    got = score_texts(docs).where("doc_id >= 40").collect()
    assert len(got) == 20 and all(x.score > 0.8 * x.base_score for x in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, None, None)], "doc_id long, text string, learn boolean")
    assert score_texts(docs.limit(0)).count() == 0
    assert sorted((x.doc_id, x.n_tokens, x.n_known, round(x.score, 9)) for x in score_texts(docs).collect()) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
