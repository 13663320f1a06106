"""Packing: an exact round trip from sequences back to every document's tokens."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from texts import invented
from tokenizers import Tokenizer

from roadrisk.llm.packing import PackingConfig, TextTokenizer, pack_documents, packed_sequences, packing_patterns


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_those_of_the_tokenizer_file(path):
    rng, whole = random.Random(4), Tokenizer.from_file(path)
    texts = ["".join(rng.choices(["a", "Bc", " ", " ", "\n", "\t", "'s", "é", "12", "<|endoftext|>", "!", " ", "　", "ok"], k=30)) for _ in range(3000)]
    own = TextTokenizer(path)
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_white_space(path):
    text = "a" + " " * 2_000_000 + "b"
    ids = np.frombuffer(TextTokenizer(path).encode(text), "<u4")
    whole = Tokenizer.from_file(path)
    assert whole.decode(ids.tolist()) == text and ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_names_of_special_tokens_as_text(path):
    own, text = TextTokenizer(path, special=False), " a<|endoftext|>b"
    ids = np.frombuffer(own.encode(text), "<u4").tolist()
    assert 50256 not in ids and b"".join(own.token_bytes[x] for x in ids) == text.encode()


def test_every_token_lies_in_one_place(spark, path):
    config = PackingConfig(sequence_tokens=64, shares=3)
    texts = [*invented(300, seed=6), "long " * 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs, path, config)
    sequences = {x.sequence_id: x.input_ids for x in packed_sequences(docs, pieces, path, config).collect()}
    by_doc, filled = defaultdict(dict), defaultdict(int)
    for x in pieces.collect():
        ids = sequences[x.sequence_id][x.offset: x.offset + x.length]
        assert len(ids) == x.length and zlib.crc32(np.array(ids, "<u4").tobytes()) == x.ids_crc32
        by_doc[x.doc_id][x.start] = ids
        filled[x.sequence_id] += x.length
    assert all(len(ids) == filled[k] <= 64 for k, ids in sequences.items())
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert [t for _, ids in sorted(by_doc[i].items()) for t in ids] == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    assert sum(filled.values()) / (64 * len(sequences)) > 0.93


def test_patterns_hold_every_piece_once():
    rng = random.Random(2)
    for _ in range(200):
        size = rng.choice([8, 100, 2048])
        counts = {rng.randint(1, size): rng.choice([1, 3, 50, 10**9]) for _ in range(rng.randint(1, 60))}
        held = defaultdict(int)
        for pattern, packs in packing_patterns(counts, size):
            assert packs > 0 and sum(pattern) <= size and list(pattern) == sorted(pattern, reverse=True)
            for length in pattern:
                held[length] += packs
        assert held == counts


def test_no_documents(spark, path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
