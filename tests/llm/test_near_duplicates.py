"""Near duplicates against all pairs compared in plain Python."""

from __future__ import annotations

import re

import numpy as np
import pytest
from texts import invented

from roadrisk.llm import near_duplicates as nd
from roadrisk.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute(texts: list[str | None]) -> tuple[list[int], list[int]]:
    sets = [shingles(x) for x in texts]
    top = list(range(len(sets)))

    def root(x: int) -> int:
        while top[x] != x:
            x = top[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                top[max(x, y)] = min(x, y)
    return [len(x) for x in sets], [root(x) for x in range(len(sets))]


@pytest.mark.parametrize("block", [1000, 3])
def test_same_components_as_all_pairs(spark, block):
    texts = invented(400, seed=3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = nd.near_duplicates(docs, nd.SketchConfig(block=block)).toPandas().sort_values("doc_id")
    sizes, groups = brute(texts)
    assert got["n_shingles"].tolist() == sizes
    assert got["component_id"].tolist() == groups
    assert got["kept"].tolist() == [i == g for i, g in enumerate(groups)]


def test_one_text_much_longer_than_a_work_block(spark):
    long = " ".join(str(i) for i in range(120_000))
    docs = spark.createDataFrame([(5, long), (9, long + " end"), (2, "other words stand here now")], "doc_id long, text string")
    got = {x.doc_id: x.component_id for x in nd.near_duplicates(docs).collect()}
    assert got == {5: 5, 9: 5, 2: 2}


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_merge_by_maximum():
    config, rng = nd.SketchConfig(), np.random.default_rng(1)
    one, other = (np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in (300, 500))
    merged = np.maximum(nd.sketch(one, config), nd.sketch(other, config))
    assert (merged == nd.sketch(np.union1d(one, other), config)).all()


def test_likelihood_tells_similar_from_dissimilar_sets():
    config, rng = nd.SketchConfig(), np.random.default_rng(2)
    for similarity, expected in ((0.85, True), (0.3, False)):
        right = 0
        for _ in range(50):
            pool = rng.integers(0, 2**63, 1000).astype(np.uint64)
            own = int(1000 * (1 - similarity) / 2)
            one, other = pool[: 1000 - own], pool[own:]
            right += bool(nd.likely_similar(nd.sketch(one, config), nd.sketch(other, config), np.array(len(one)), np.array(len(other)), 0.58)) == expected
        assert right >= 49


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 400)]
    star = [(7, i) for i in range(1000, 1300)]
    links = spark.createDataFrame(path + star + [(3, 3), (101, 100)], "a long, b long").repartition(7)
    got = {x.node: x.component for x in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(100, 401), 100), **dict.fromkeys([7, *range(1000, 1300)], 7)}
