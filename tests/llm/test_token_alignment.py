"""Token alignment against the tokenizers' own output and plain loops."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from texts import invented
from tokenizers import Tokenizer

from roadrisk.llm.perfect_hash import PerfectHash
from roadrisk.llm.token_alignment import PieceTokenizer, align_tokens


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def test_perfect_hash():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2**62, 50_000).astype(np.uint64))
    table = PerfectHash(keys)
    assert sorted(table.find(keys)) == list(range(len(keys)))
    others = np.setdiff1d(rng.integers(0, 2**62, 1000).astype(np.uint64), keys)
    assert (table.find(others) == -1).all()
    assert len(PerfectHash(keys[:0])) == 0 and table.find(keys[:0]).size == 0


def test_word_by_word_ids_are_those_of_the_model(paths):
    rng, own, whole = random.Random(3), PieceTokenizer(paths[1]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    parts = ["a", "word", "Ünï", " ", " ", "  ", "\n", "\t", "▁", "日本", "é́", "1", "...", "\x00", "<s>", "\U0001F600"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    for k in range(0, 5000, 100):
        assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts[k: k + 100])] == whole.encode(texts[k: k + 100])


def plain_alignment(texts: list[str | None], paths: tuple[str, str]) -> list[tuple]:
    one, two = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {chr(x): x for x in visible} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in visible)}

    def second_bytes(x: int) -> bytes:
        piece = two.id_to_piece(x)
        return bytes([int(piece[3:5], 16)]) if two.is_byte(x) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        cut = [[bytes(symbols[c] for c in one.id_to_token(x)) for x in a], [second_bytes(x) for x in b]]
        if not text or any(b"".join(x) != (" " + text).encode() for x in cut):
            found.append(([], [], "", []))
            continue
        ends = [np.cumsum([len(x) for x in own]).tolist() for own in cut]
        links = [(x, y) for i, x in enumerate(a) for y in (b[j] for j, end in enumerate(ends[1]) if end == ends[0][i])]
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, own, strict=True) if last < e <= end) for ids, own in zip((a, b), ends, strict=True)))
            last = end
        found.append((a, b, ";".join(groups), links))
    counts = Counter(x for *_, links in found for x in links)
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [(len(a), len(b), groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
            for a, b, groups, links in found]


def test_same_as_plain_loops(spark, paths):
    texts = [*invented(150, seed=9), "a▁b", "<|endoftext|> <s> x", " lead", "trail ", "smile \U0001F600\U0001F600 日本語", "naïve\r\n\r\n  tab\t\tend"]
    docs = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, n_a int").repartition(6)
    found = {x.doc_id: tuple(x)[1:] for x in align_tokens(docs, *paths).collect()}
    for i, expected in enumerate(plain_alignment(texts, paths)):
        assert found[i] == expected, texts[i]


def test_long_texts_repeated_rows_and_no_rows(spark, paths):
    docs = spark.createDataFrame([(None, "b"), (1, "b"), (1, "b"), (2, " " * 1_000_000), (3, "ab" * 300_000)], "doc_id long, text string")
    found = align_tokens(docs, *paths).orderBy("doc_id").collect()
    assert [(x.doc_id, x.count_sum) for x in found[:3]] == [(None, 3), (1, 3), (1, 3)] and all(x.n_links > 0 for x in found)
    assert align_tokens(docs.where("doc_id > 5"), *paths).count() == 0
