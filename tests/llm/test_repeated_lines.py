"""Repeated lines against counts in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from texts import invented

from roadrisk.llm.repeated_lines import LineConfig, drop_repeated_lines


def key(line: str) -> str:
    return "".join(x.lower() if x.isascii() else x for x in line.strip(" \t\n\r\x0b\x0c"))


def brute(texts: list[str | None], least: int) -> list[tuple[str, int, int]]:
    held = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or held[key(x)] < least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("bits", [1 << 22, 1 << 19])
@pytest.mark.parametrize("least", [2, 10])
def test_same_lines_as_plain_counts(spark, bits, least):
    texts = [*invented(500, seed=5), "İx\nYes", "i̇x\nyes", "once\nonce\nonce"]
    docs = spark.createDataFrame([(i, t, i, "k") for i, t in enumerate(texts)], "doc_id long, text string, N_lines int, keys string").repartition(6)
    got = drop_repeated_lines(docs, LineConfig(min_documents=least, filter_bits=bits)).orderBy("doc_id")
    rows = [x.asDict() for x in got.collect()]
    assert [(x["text"], x["n_lines"], x["n_dropped"]) for x in rows] == brute(texts, least)
    assert {x["keys"] for x in rows} == {"k"}


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_ids_and_very_many_repeated_lines(spark):
    many = "\n".join(f"Line {k} " for k in range(100_000))
    docs = spark.createDataFrame([(None if i % 3 else 7, f"{many}\nown {i % 6}") for i in range(12)], "doc_id long, text string")
    found = drop_repeated_lines(docs).collect()
    assert sorted(x.text for x in found) == sorted(f"own {i % 6}" for i in range(12))
    assert all((x.n_lines, x.n_dropped) == (100_001, 100_000) for x in found)
