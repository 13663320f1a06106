"""Near embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from roadrisk.llm.embedding_links import EmbeddingConfig, near_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, Component_id string"


def made_up() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = []
    for i in range(700):
        vector = centres[rng.integers(12)] + rng.normal(size=16) * rng.choice([0.05, 0.25, 0.3, 2])
        rows.append([i * 3, vector.astype("float32").tolist(), int(rng.integers(3)) if rng.random() < 0.95 else None, "x"])
    for i in range(0, 200, 2):
        rows[i + 1][1:3] = rows[i - i % 40][1:3]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0], [1e30, 2e30]]
    return [tuple(x) for x in rows] + [(5000 + i, x, 1, "x") for i, x in enumerate(odd)]


def brute(rows):
    links, top = {}, {r[0]: r[0] for r in rows}

    def root(x):
        while top[x] != x:
            x = top[x]
        return x

    usable = {r[0]: np.array(r[1], float) for r in rows
              if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])}
    label = {r[0]: r[2] for r in rows}
    for a, x in usable.items():
        for b, y in usable.items():
            if a != b and label[a] == label[b] and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                links[a] = links.get(a, 0) + 1
                p, q = root(a), root(b)
                top[max(p, q)] = min(p, q)
    return {r[0]: (links.get(r[0], 0), root(r[0])) for r in rows}


@pytest.mark.parametrize("config", [EmbeddingConfig(), EmbeddingConfig(cell=40, leaf=8)])
def test_same_links_as_all_pairs(spark, config):
    rows = made_up()
    got = near_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(5), config).collect()
    assert len(got) == len(rows)
    assert {x.vec_id: (x.n_links, x.component_id) for x in got} == brute(rows)
    assert all(x.kept == (x.vec_id == x.component_id) for x in got)


def test_large_label_for_which_the_hash_picks_no_centre(spark):
    rng = np.random.default_rng(4)
    first = rng.normal(size=(2500, 16))
    vectors = np.concatenate([first, first + 0.1 * rng.normal(size=first.shape)])
    got = near_embeddings(spark.createDataFrame([(i, x, 1, "x") for i, x in enumerate(vectors.tolist())], SCHEMA)).collect()
    units = vectors.astype("float32").astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near, component = units @ units.T >= 0.93, np.arange(5000, dtype=np.int32)
    while (least := np.where(near, component, 5000).min(axis=1)).tolist() != component.tolist():
        component = least.astype(np.int32)
    wanted = {i: (int(n) - 1, int(c)) for i, (n, c) in enumerate(zip(near.sum(axis=1), component, strict=True))}
    wrong = [x.vec_id for x in got if (x.n_links, x.component_id) != wanted[x.vec_id]]
    assert len(got) == 5000 and len(wrong) == 0


def test_no_vectors(spark):
    assert near_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
