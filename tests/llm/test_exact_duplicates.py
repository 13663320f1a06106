"""Exact duplicates against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from texts import invented

from roadrisk.llm.exact_duplicates import exact_duplicates, without_exact_duplicates


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 16), (9, 2), (40, 16)])
def test_same_groups_as_plain_python(spark, partitions, fan_in):
    texts = [*invented(300, seed=3), *["same  text", "same text", "sam etext\n"] * 40, "x" * 100_000, "x" * 100_000 + " "]
    rows = list(enumerate(texts, 100))
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions), fan_in).collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[plain(text)].append((-len(text or ""), doc_id))
    expected = {doc_id: (min(groups[plain(text)])[1], len(groups[plain(text)]), min(groups[plain(text)])[1] == doc_id,
                         hashlib.sha256(plain(text).encode()).digest()) for doc_id, text in rows}
    assert {x.doc_id: (x.keep_id, x.group_size, x.kept, bytes(x.digest)) for x in found} == expected
    assert len(found) == len(rows)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (None, "a", 5), (None, "b", 5), (2, None, 5), (3, "", 5)], "doc_id long, text string, kept int")
    found = exact_duplicates(docs)
    assert found.where("kept").count() == 3
    assert {(x.doc_id, x.keep_id, x.group_size) for x in found.collect()} == {(1, 1, 3), (None, 1, 3), (None, None, 1), (2, 2, 2), (3, 2, 2)}
    assert sorted(x.doc_id for x in without_exact_duplicates(docs.where("doc_id > 1")).collect()) == [2]


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
