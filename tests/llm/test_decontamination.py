"""Benchmark windows against a search in plain Python."""

from __future__ import annotations

import random
import re

import pytest
from texts import ODD, invented

from roadrisk.llm.decontamination import WindowConfig, find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(x.lower() if x.isascii() else x for x in text or ""))


def brute(texts, items):
    out = []
    for text in texts:
        own, hit, ids = words(text), set(), set()
        for item, passage in items:
            of = words(passage)
            n = min(13, len(of))
            windows = {tuple(of[i: i + n]) for i in range(len(of) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i: i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids.add(item)
        out.append((len(own), sorted(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(own)))
    return out


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(1), invented(200, seed=8)
    passages = [" ".join(rng.choices("alpha beta gamma delta é 42 eps".split(), k=n)) for n in (3, 12, 13, 14, 40)]
    items = [*enumerate(passages), (7, None), (8, "..."), (9, passages[4].upper()), (10, "one")]
    for _ in range(60):
        own = (rng.choice(texts) or "").split(" ")
        part = rng.choice(passages).split(" ")
        part = part[rng.randrange(len(part)):] if rng.random() < 0.3 else part
        own[rng.randrange(len(own)):0] = [", ".join(part)]
        texts.append(" ".join(own))
    return texts, items


@pytest.mark.parametrize("block_items", [1000, 3])
def test_same_hits_as_plain_search(spark, rows, block_items):
    texts, items = rows
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, Places int")
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), WindowConfig(block_items=block_items))
    found = [(x.n_words, sorted(x.hit_places), x.item_ids, x.contaminated) for x in got.orderBy("doc_id").collect()]
    assert found == brute(texts, items)
    assert any(x[3] for x in found) and not all(x[3] for x in found)


def test_long_items_are_split_without_losing_windows(spark, rows):
    texts, items = rows
    items = [*items, (11, " ".join(x for x in texts if x)), (12, "é" * 300 + " " + items[4][1])]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), WindowConfig(item_chars=150, block_chars=40_000))
    assert [(x.n_words, sorted(x.hit_places), x.item_ids, x.contaminated) for x in got.orderBy("doc_id").collect()] == brute(texts, items)


def test_removal_of_documents_and_spans(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, f"Before {passage}, after."), (2, "clean text"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {x.doc_id for x in remove_contamination(docs, items).collect()} == {2, 3}
    cut = {x.doc_id: x.text for x in remove_contamination(docs, items, spans=True).collect()}
    assert words(cut[1]) == ["before", "after"] and cut[2] == "clean text"


def test_empty_tables(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, none).where("contaminated or size(hit_places) > 0").count() == 0
    assert find_contamination(docs.limit(0), none).count() == 0
