"""Removal of lines that many documents share.

Two Bloom filters hold the lines seen once and those seen again. Each task
fills its own pair; filters of different tasks combine by "and" and "or" alone.
Only lines that the second filter knows are then exchanged between tasks, with
their full text, to count the documents that really hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.frames import with_results
from roadrisk.session import ensure_checkpoint_dir

SEGMENT_BYTES = 1 << 16


@dataclass(frozen=True)
class LineConfig:
    """A line is dropped everywhere once ``min_documents`` documents hold it.

    filter_bits (a power of two, 2**19 at least) sizes each filter; about ten bits
    for each distinct line keep needless exchange below one in a hundred. A filter
    that is too small costs exchange, never results.
    """

    min_documents: int = 10
    filter_bits: int = 1 << 26
    probes: int = 3


def _key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends, A-Z in lower case."""
    return line.strip().lower()


def _keys(text: str | None) -> list[bytes]:
    """The distinct keys of a text, without the empty one."""
    return list({_key(x) for x in (text or "").encode().split(b"\n")} - {b""})


def _places(keys: list[bytes], config: LineConfig) -> np.ndarray:
    """The bits of each key."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes[:, None] + np.arange(config.probes, dtype=np.uint64) * step[:, None]) & np.uint64(config.filter_bits - 1)


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).astype(bool).all(axis=1)


def _put(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def _seen_again(texts: DataFrame, config: LineConfig) -> np.ndarray:
    """The filter of keys that two documents or more hold, and of a few others."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = (np.zeros(config.filter_bits // 8, np.uint8) for _ in range(2))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                keys = [k for text in batch.column(0)[at: at + 1000].to_pylist() for k in _keys(text)]
                places = _places(keys, config)
                _, first = np.unique(places, axis=0, return_index=True) if len(keys) else (None, np.zeros(0, np.int64))
                repeated = np.ones(len(keys), bool)
                repeated[first] = _has(once, places[first])
                _put(again, places[repeated])
                _put(once, places)
        for k in range(0, len(once), SEGMENT_BYTES):
            parts = [x[k: k + SEGMENT_BYTES] for x in (once, again)]
            if parts[0].any():
                yield pa.RecordBatch.from_arrays([pa.array([k]), *(pa.array([x.tobytes()], pa.binary()) for x in parts)], ["at", "once", "again"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, once, again = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([at]), pa.array([again.tobytes()], pa.binary())], ["at", "again"])

        for batch in batches:
            for k, one, two in zip(*batch.columns, strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint8) for x in (one, two))
                if k.as_py() != at:
                    if at is not None and again.any():
                        yield done()
                    at, once, again = k.as_py(), one.copy(), two.copy()
                else:
                    again |= two | (once & one)
                    once |= one
        if at is not None and again.any():
            yield done()

    # A task fills one pair of filters from up to 16 splits, or from more where the cores are too few.
    tasks = max(2 * texts.sparkSession.sparkContext.defaultParallelism, -(-texts.rdd.getNumPartitions() // 16))
    found = (texts.coalesce(tasks).mapInArrow(fill, "at long, once binary, again binary")
             .repartition("at").sortWithinPartitions("at").mapInArrow(combine, "at long, again binary"))
    bits = np.zeros(config.filter_bits // 8, np.uint8)
    for at, part in found.toLocalIterator():
        bits[at: at + len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _without(text: pa.Array, keys: pa.Array) -> pa.Array:
    """Each text without the lines of its keys, and their number; null where there are no keys."""
    rows = []
    for own, drop in zip(text, keys.to_pylist(), strict=True):
        if drop is not None:
            drop, lines = {x.encode() for x in drop}, (own.as_py() or "").encode().split(b"\n")
            left = [x for x in lines if _key(x) not in drop]
            rows.append({"text": b"\n".join(left).decode(), "dropped": len(lines) - len(left)})
        else:
            rows.append(None)
    return pa.array(rows, pa.struct([("text", pa.string()), ("dropped", pa.int64())]))


def drop_repeated_lines(docs: DataFrame, config: LineConfig = LineConfig()) -> DataFrame:
    """Drop every line whose key ``min_documents`` documents or more hold, wherever it stands.

    docs: doc_id, text and any other columns. Each row is a document, also where its
    doc_id is null or repeated. Lines end at ``\\n``; a line's key is the line without
    ASCII white space at both ends, A-Z in lower case. Lines with an empty key always stay.

    Returns the columns of docs, with the other lines joined by ``\\n`` as text, and
    n_lines (before dropping) and n_dropped, which replace input columns of those
    names. A null or empty text is one empty line and comes back empty. A text
    that loses all its lines is empty. No documents give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    again = docs.sparkSession.sparkContext.broadcast(_seen_again(docs.select("text"), config))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if keys := _keys(text):
                    own = [keys[i] for i in np.flatnonzero(_has(again.value, _places(keys, config)))]
                    found += own
                    names += [name] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(found, pa.binary()).cast(pa.string())], ["name", "key"])

    # Documents that share a name only share the list of lines to look for, which are dropped everywhere anyway.
    name = F.xxhash64("doc_id", "text").alias("name")
    held = docs.select(name, "text").mapInArrow(suspects, "name long, key string")
    # Written apart, so that the join below deals its rows anew and can split those of a very common line.
    repeated = (held.groupBy("key").agg(F.count("*").alias("documents")).where(F.col("documents") >= config.min_documents)
                .select("key").checkpoint())
    drops = held.join(repeated, "key").groupBy("name").agg(F.collect_set("key").alias("keys"))

    joined = docs.select(name, F.struct(*docs.columns).alias("row")).join(drops, "name", "left")
    text = F.coalesce("row.text", F.lit(""))
    changed = joined.select("row", F.arrow_udf(_without, "text string, dropped long")(F.when(F.col("keys").isNotNull(), text), "keys").alias("changed"))
    out = with_results(changed, {"text": F.coalesce("changed.text", text), "n_lines": F.size(F.split(text, "\n", -1)).cast("long"),
                                 "n_dropped": F.coalesce("changed.dropped", F.lit(0).cast("long"))})
    return out.select(*docs.columns, *(x for x in ("n_lines", "n_dropped") if x not in docs.columns))
