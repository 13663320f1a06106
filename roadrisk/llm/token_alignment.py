"""Alignment of the tokens of two tokenizers, with counts over all documents.

Both tokenizers cut the same bytes, so their tokens can be matched by where they
end. Two tokens that end together are linked: one then ends with the other's
bytes. That bounds the distinct pairs by the two vocabularies, however many
documents there are. A minimal perfect hash numbers these pairs, so counts are a
dense vector of a few megabytes; each task fills its own, and these are added up
in two steps. A second pass aligns the documents again and looks up the counts.
Texts are encoded once; both passes read the ids, which take less room than texts.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from roadrisk.llm.packing import TextTokenizer
from roadrisk.llm.perfect_hash import PerfectHash
from roadrisk.session import work_path

SEGMENT = 1 << 13
CHUNK_ROWS = 512
#: Tasks whose vectors are added up together first.
LANES = 64


class PieceTokenizer:
    """Token ids of whole texts by a SentencePiece file.

    If no piece goes on after a word's end, words are encoded apart, and each
    common word only once, with the same ids.
    """

    SPACE = "▁"
    WORDS = re.compile(" +[^ ]*")
    WORDS_HELD, LONGEST_HELD = 300_000, 64

    def __init__(self, path: str):
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {x: model.id_to_piece(x) for x in range(model.get_piece_size())
                  if not (model.is_control(x) or model.is_unknown(x) or model.is_unused(x))}
        #: The bytes of each id.
        self.token_bytes = {x: bytes([int(piece[3:-1], 16)]) if model.is_byte(x) else piece.replace(self.SPACE, " ").encode()
                            for x, piece in pieces.items()}
        # Pieces only begin with spaces, and the text is taken as it is, with a space before it.
        self._by_word = not any(self.SPACE in x.lstrip(self.SPACE) for x in pieces.values()) and model.normalize(" ﬁ  a ") == "▁▁ﬁ▁▁a▁"
        # A text that ends with one space more ends with this id more.
        self._held = {" ": self._whole(["a "])[0][len(self._whole(["a"])[0]):]}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", x).tobytes() for x in self._model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit numbers."""
        if not self._by_word:
            return self._whole(texts)
        words = [self.WORDS.findall(" " + x.replace(self.SPACE, " ")) if x else [] for x in texts]
        held = self._held
        new = list({x for own in words for x in own} - held.keys())
        # The model itself puts one of the spaces before a word.
        ids = dict(zip(new, self._whole([x[1:] for x in new]), strict=True))
        found = [b"".join([held.get(x) or ids[x] for x in own]) for own in words]
        if len(held) > self.WORDS_HELD:
            self._held = {" ": held[" "]}
        self._held.update((k, x) for k, x in ids.items() if len(k) <= self.LONGEST_HELD)
        return found


def _linkable(first: dict[int, bytes], second: dict[int, bytes]) -> np.ndarray:
    """All pairs of ids, as first << 32 | second, of which one ends with the other's bytes."""
    pairs = []
    for one, two, order in ((first, second, 1), (second, first, -1)):
        by_bytes = defaultdict(list)
        for x, own in two.items():
            by_bytes[own].append(x)
        for x, own in one.items():
            for at in range(len(own)):
                pairs += [(x, y)[::order] for y in by_bytes.get(own[at:], ())]
    a, b = np.unique(np.array(pairs, np.uint64).reshape(-1, 2), axis=0).T
    return a << np.uint64(32) | b


class Aligned(NamedTuple):
    """Ids of both tokenizers, and the places in them of the tokens that end together."""

    first: np.ndarray
    second: np.ndarray
    first_ends: np.ndarray
    second_ends: np.ndarray

    def pairs(self) -> np.ndarray:
        return self.first[self.first_ends].astype(np.uint64) << np.uint64(32) | self.second[self.second_ends].astype(np.uint64)


class Aligner:
    """Aligns texts by a byte-level BPE file and a SentencePiece file."""

    def __init__(self, byte_path: str, piece_path: str):
        self._first, self._second = TextTokenizer(byte_path, special=False), PieceTokenizer(piece_path)
        tables = self._first.token_bytes, self._second.token_bytes
        self._bytes = [[x.get(k, b"") for k in range(max(x) + 1)] for x in tables]
        self._lengths = [np.array([len(x) for x in own]) for own in self._bytes]
        #: Ids are stored in as few bytes as the vocabularies allow.
        self._stored = ["<u2" if len(x) <= 1 << 16 else "<u4" for x in self._bytes]
        # Each id as text, before a token of its group or as the last one.
        names = [f"{k}{end}" for own, ends in zip(self._bytes, (",|", ",;"), strict=True) for k in range(len(own)) for end in ends]
        self._names = np.array(names, object)

    def linkable_pairs(self) -> np.ndarray:
        return _linkable(self._first.token_bytes, self._second.token_bytes)

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """The ids of each text by both tokenizers; none for texts that are null or empty or that a tokenizer alters."""
        texts = [x or "" for x in texts]
        for text, second in zip(texts, self._second.encode(texts), strict=True):
            ids = [np.frombuffer(x, "<u4") for x in (self._first.encode(" " + text), second)]
            whole = b" " + text.encode()
            same = all(b"".join(map(own.__getitem__, x.tolist())) == whole for own, x in zip(self._bytes, ids, strict=True))
            yield tuple(x.astype(kind).tobytes() if text and same else b"" for x, kind in zip(ids, self._stored, strict=True))

    def align(self, first: pa.Scalar, second: pa.Scalar) -> Aligned:
        """Match the stored ids of a text."""
        ids = [np.frombuffer(x.as_buffer(), kind) for x, kind in zip((first, second), self._stored, strict=True)]
        ends = [np.cumsum(own[x]) for own, x in zip(self._lengths, ids, strict=True)]
        near = np.searchsorted(ends[1], ends[0])
        both = np.flatnonzero(ends[1][near] == ends[0]) if len(near) else near
        return Aligned(*ids, both, near[both])

    def groups(self, found: Aligned) -> str:
        """Ids between common ends, as ``a1,a2|b1;a3|b2,b3``."""
        if not len(found.first):
            return ""
        # In each group, the tokens of the first come before those of the second.
        before_second, before_first = found.first_ends + 1, np.r_[0, found.second_ends[:-1] + 1]
        order = np.zeros(len(found.first) + len(found.second), np.int64)
        at = np.arange(len(found.first)) + np.repeat(before_first, np.diff(found.first_ends, prepend=-1))
        own = 2 * found.first.astype(np.int64)
        own[found.first_ends] += 1
        order[at] = own
        at = np.arange(len(found.second)) + np.repeat(before_second, np.diff(found.second_ends, prepend=-1))
        own = 2 * (found.second.astype(np.int64) + len(self._bytes[0]))
        own[found.second_ends] += 1
        order[at] = own
        return "".join(self._names[order].tolist())[:-1]


@functools.cache
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """One for each worker process."""
    return Aligner(byte_path, piece_path)


def _added_up(parts: DataFrame, *by: str) -> DataFrame:
    """Add up the vectors that agree in ``by``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([at[0]]), pa.array([at[-1]]), pa.array([total.tobytes()], pa.binary())], ["segment", "lane", "counts"])

        for batch in batches:
            for segment, lane, counts in zip(*batch.columns, strict=True):
                own, counts = tuple({"segment": segment, "lane": lane}[x].as_py() for x in by), np.frombuffer(counts.as_buffer(), np.int64)
                if own == at:
                    total += counts
                else:
                    if at is not None:
                        yield done()
                    at, total = own, counts.copy()
        if at is not None:
            yield done()

    return parts.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, "segment long, lane long, counts binary")


def encoded(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(doc_id, first, second): the ids of each text by both tokenizers, written to a table so that texts are encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                first, second = zip(*aligner.encode(part.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), pa.array(first, pa.binary()), pa.array(second, pa.binary())],
                                                 ["doc_id", "first", "second"])

    path = work_path(docs.sparkSession, "token-ids") + "/ids"
    docs.select("doc_id", "text").mapInArrow(run, "doc_id long, first binary, second binary").write.parquet(path, compression="zstd")
    return docs.sparkSession.read.parquet(path)


def count_links(ids: DataFrame, byte_path: str, piece_path: str, pairs: Broadcast) -> np.ndarray:
    """How often each pair of the perfect hash ``pairs`` is linked in all texts of ``encoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, counts = _aligner(byte_path, piece_path), np.zeros(len(pairs.value), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                linked = [aligner.align(*x).pairs() for x in zip(part.column(0), part.column(1), strict=True)]
                counts += np.bincount(pairs.value.find(np.concatenate(linked)), minlength=len(counts))
        lane = TaskContext.get().partitionId() % LANES
        for at in range(0, len(counts), SEGMENT):
            if (part := counts[at: at + SEGMENT]).any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([lane]), pa.array([part.tobytes()], pa.binary())], ["segment", "lane", "counts"])

    parts = ids.select("first", "second").mapInArrow(run, "segment long, lane long, counts binary")
    counts = np.zeros(len(pairs.value), np.int64)
    for x in _added_up(_added_up(parts, "segment", "lane"), "segment").collect():
        own = np.frombuffer(x.counts, np.int64)
        counts[x.segment: x.segment + len(own)] = own
    return counts


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of each text by a byte-level BPE file and by a SentencePiece file.

    docs: doc_id (long) and text; other columns are ignored. The first tokenizer gets a
    space and the text, the second adds that space itself; special tokens have no
    meaning in texts. Tokens that end at the same byte are linked. A text has no
    tokens if it is null or empty, or if a tokenizer's bytes differ from it.
    Repeated rows count each.

    Returns one row for each document: doc_id, n_a and n_b (its tokens), groups (their
    ids between common ends, as ``a1,a2|b1;a3|b2,b3``), n_links, n_best (links to the
    id that the second one's id is linked to most often in all documents, or to one
    as frequent) and count_sum (over its links, how often all documents hold them).
    No documents give no rows.
    """
    spark = docs.sparkSession
    pairs = spark.sparkContext.broadcast(PerfectHash(Aligner(byte_path, piece_path).linkable_pairs()))
    ids = encoded(docs, byte_path, piece_path)
    counts = count_links(ids, byte_path, piece_path, pairs)
    second = (pairs.value.keys & np.uint64(2**32 - 1)).astype(np.int64)
    highest = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    known = spark.sparkContext.broadcast((counts, counts == highest[second]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (counts, best) = _aligner(byte_path, piece_path), known.value
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part, rows = batch.slice(at, CHUNK_ROWS), []
                for first, second in zip(part.column(1), part.column(2), strict=True):
                    found = aligner.align(first, second)
                    numbers = pairs.value.find(found.pairs())
                    rows.append((len(found.first), len(found.second), aligner.groups(found), len(numbers), int(best[numbers].sum()), int(counts[numbers].sum())))
                names = ["n_a", "n_b", "groups", "n_links", "n_best", "count_sum"]
                columns = [pa.array([x[k] for x in rows], pa.string() if name == "groups" else pa.int64()) for k, name in enumerate(names)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *names])

    return ids.mapInArrow(run, "doc_id long, n_a long, n_b long, groups string, n_links long, n_best long, count_sum long")
