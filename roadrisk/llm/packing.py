"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut into pieces of at most one sequence. Shortest-pack-first
packing works on the histogram of piece lengths, which has at most one entry for
each length however many documents there are: from the longest length down,
pieces join the packs with the most room left, and packs that look alike are one
pattern with a count. Pieces then find their place by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import functools
import heapq
import json
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadrisk.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class PackingConfig:
    """end_id closes each document. Ranks are counted in ``shares`` parts of each length, so that a common length needs no single task."""

    sequence_tokens: int = 2048
    end_id: int = 1
    shares: int = 64


def _bytes_of_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for themselves, all other bytes for the
    characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(others)}


class TextTokenizer:
    """Token ids of whole texts by a byte-level BPE file, as little-endian unsigned 32-bit numbers.

    If ids follow the order of the file's merges, as in most such files, the merges
    run by rank, several times as fast and with the same ids. Texts that this way
    refuses, such as a million spaces in a row, take the usual one. With
    ``special`` false, the names of special tokens in a text are ordinary text.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str, special: bool = True):
        self._path, self._special = path, special
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, symbols = content["model"], _bytes_of_symbols()
        added = {x["content"]: x["id"] for x in content["added_tokens"]}
        vocabulary = {k: x for k, x in model["vocab"].items() if k not in added}
        merges = ["".join(x) if isinstance(x, list) else x.replace(" ", "") for x in model["merges"]]
        first = content["pre_tokenizer"] or {}
        by_rank = content["normalizer"] is None and first.get("type") == "ByteLevel" and (
            first.get("use_regex", True) and not first["add_prefix_space"] and [vocabulary.get(x) for x in merges] == [*range(256, 256 + len(merges))])
        #: The bytes of each id.
        self.token_bytes = {x: bytes(map(symbols.__getitem__, k)) for k, x in vocabulary.items()} if set("".join(vocabulary)) <= symbols.keys() else {}
        self._by_rank = None
        if by_rank:
            ranks = {k: x for x, k in self.token_bytes.items()}
            self._by_rank = tiktoken.Encoding("text", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=added if special else {})

    @functools.cached_property
    def _usual(self) -> Tokenizer:
        usual = Tokenizer.from_file(self._path)
        usual.encode_special_tokens = not self._special
        return usual

    def encode(self, text: str) -> bytes:
        if self._by_rank:
            try:
                return self._by_rank.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
            except ValueError:
                pass
        return np.array(self._usual.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.cache
def _tokenizer(path: str) -> TextTokenizer:
    """One for each worker process."""
    return TextTokenizer(path)


def cut_documents(docs: DataFrame, tokenizer: str, config: PackingConfig) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) of each piece."""

    def run(batches):
        encode, end, most = _tokenizer(tokenizer).encode, np.array([config.end_id], "<u4").tobytes(), 4 * config.sequence_tokens
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                rows += [(doc_id, k // 4, min(most, len(ids) - k) // 4, zlib.crc32(ids[k: k + most]), len(ids) // 4) for k in range(0, len(ids), most)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], pa.int64()) for k in range(5)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def packing_patterns(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, longest first, that fit into ``size``, with the number of packs of each.

    counts: number of pieces of each length. Every piece is in one pack.
    """
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    most: list[int] = []

    def put(pattern: tuple[int, ...], packs: int) -> None:
        left = size - sum(pattern)
        if left not in room:
            heapq.heappush(most, -left)
        room.setdefault(left, []).append((pattern, packs))

    for length in sorted(counts, reverse=True):
        pieces, grown = counts[length], []
        while pieces and most and -most[0] >= length:
            pattern, packs = room[-most[0]].pop()
            if not room[-most[0]]:
                del room[-heapq.heappop(most)]
            # As many pieces go into each such pack as the pieces and its room allow.
            each = max(1, min((size - sum(pattern)) // length, pieces // packs))
            used = min(packs, pieces)
            grown.append((pattern + (length,) * each, used))
            if packs > used:
                grown.append((pattern, packs - used))
            pieces -= used * each
        if pieces:
            each = min(size // length, pieces)
            grown.append(((length,) * each, pieces // each))
            if pieces % each:
                grown.append(((length,) * (pieces % each), 1))
        for x in grown:
            put(*x)
    return [x for same in room.values() for x in same]


def pack_documents(docs: DataFrame, tokenizer: str, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Lay out the tokens of all documents in sequences of at most ``sequence_tokens``.

    docs: doc_id (long, not null) and text; other columns are ignored. tokenizer: path
    of a byte-level BPE file. A null text is empty; every document ends with end_id,
    so each has a piece. Repeated doc_ids are separate documents.

    Returns one row for each piece: doc_id, start (tokens of the document before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id and offset (tokens before it in the sequence). No documents give no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    share = F.pmod(F.xxhash64("doc_id", "start"), F.lit(config.shares))
    pieces = cut_documents(docs, tokenizer, config).withColumn("share", share).checkpoint()
    sizes = pieces.groupBy("length", "share").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("length", "share", "pieces", F.coalesce(before, F.lit(0)).alias("before")).checkpoint()
    counts = {x.length: x.n for x in sizes.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}

    # Places by length: from which rank on, in which sequences, how many in each and from which offset.
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    taken, sequence = dict.fromkeys(counts, 0), 0
    for pattern, packs in packing_patterns(counts, config.sequence_tokens):
        for length in dict.fromkeys(pattern):
            each = pattern.count(length)
            places.setdefault(length, []).append((taken[length], sequence, each, sum(x for x in pattern if x > length)))
            taken[length] += each * packs
        sequence += packs
    table = spark.sparkContext.broadcast({k: np.array(x, np.int64) for k, x in places.items()})

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = np.asarray(length), np.asarray(rank)
        found = np.zeros((2, len(length)), np.int64)
        for own in np.unique(length):
            at, rows = np.flatnonzero(length == own), table.value[own]
            first, sequence, each, offset = rows[np.searchsorted(rows[:, 0], rank[at], "right") - 1].T
            found[:, at] = sequence + (rank[at] - first) // each, offset + (rank[at] - first) % each * own
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    own = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "start")) - 1
    ranked = pieces.withColumn("own", own).join(sizes.select("length", "share", "before"), ["length", "share"])
    found = F.arrow_udf(place, "sequence_id long, offset long").asNondeterministic()("length", (F.col("before") + F.col("own")).cast("long"))
    return (ranked.withColumn("place", found)
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset"))


def packed_sequences(docs: DataFrame, pieces: DataFrame, tokenizer: str, config: PackingConfig = PackingConfig()) -> DataFrame:
    """The sequences themselves: sequence_id and input_ids, without padding.

    docs and pieces: as given to and returned by ``pack_documents``; doc_ids must be unique here.
    """

    def run(text: pa.Array) -> pa.Array:
        encode, end = _tokenizer(tokenizer).encode, np.array([config.end_id], "<u4").tobytes()
        return pa.array([np.frombuffer(encode(x.as_py() or "") + end, "<u4").astype(np.int32) for x in text], pa.list_(pa.int32()))

    ids = docs.select("doc_id", F.arrow_udf(run, "array<int>")("text").alias("ids"))
    parts = pieces.join(ids, "doc_id").select("sequence_id", "offset", F.slice("ids", (F.col("start") + 1).cast("int"), F.col("length").cast("int")).alias("ids"))
    rows = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(rows, lambda x: x["ids"])).alias("input_ids"))
