"""Training documents that contain passages of benchmark items.

The windows of 13 consecutive words of all benchmark items form a hash set that
every task gets. A task slides the same window over each document; what matches
by hash is verified word by word.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.frames import with_results
from roadrisk.llm.textscan import alphanumeric, scan_words, sequence_hash


@dataclass(frozen=True)
class WindowConfig:
    """A document is contaminated if 1 / ``share`` of its words or more lie in benchmark windows.

    About ``block_items`` items or ``block_chars`` characters make up one broadcast set;
    a larger benchmark is compared one block after another, each with all documents. An
    item longer than ``item_chars`` characters is split into parts that share their windows.
    """

    words: int = 13
    share: int = 20
    block_items: int = 50_000
    block_chars: int = 10_000_000
    item_chars: int = 1_000_000


def _spelled(words, at: int, size: int) -> bytes:
    """Some consecutive words in lower case, one space apart."""
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.start[at: at + size], words.end[at: at + size], strict=True)).lower()


def _parts(items: DataFrame, config: WindowConfig) -> DataFrame:
    """Long items in parts; each but the first begins with the last words of the one before, so no window is lost."""

    def run(batches):
        for batch in batches:
            ids, parts = [], []
            for row in range(batch.num_rows):
                for words in scan_words(batch.column(1).slice(row, 1), alphanumeric):
                    at, n = 0, len(words.start)
                    while at < n:
                        to = int(np.searchsorted(words.end, words.start[at] + config.item_chars, "right"))
                        to = min(n, max(to, at + config.words))
                        ids.append(batch.column(0)[row].as_py())
                        parts.append(words.data[words.start[at]: words.end[to - 1]].tobytes().decode())
                        at = n if to == n else to - config.words + 1
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.string())], ["item_id", "text"])

    return items.mapInArrow(run, "item_id long, text string")


def benchmark_windows(ids: list[int | None], texts: list[str | None], size: int) -> dict[int, tuple[np.ndarray, dict]]:
    """By window length: the sorted window hashes, and for each hash its items by spelled window."""
    found: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for words in scan_words(pa.array(texts, pa.string()), alphanumeric):
        for i, a, b in zip(range(words.rows.start, words.rows.stop), words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if length := min(size, b - a):
                for k, code in enumerate(sequence_hash(words.hash[a:b], length).tolist()):
                    found[length][code][_spelled(words, a + k, length)].add(ids[i])
    return {n: (np.sort(np.fromiter(x, np.uint64, len(x))), {code: dict(y) for code, y in x.items()}) for n, x in found.items()}


def _hits(column: pa.Array, windows: dict[int, tuple[np.ndarray, dict]]) -> pa.Array:
    """Number of words, places of the words in benchmark windows and the items, for each text."""
    n_words, places, items = [], [], []
    for words in scan_words(column, alphanumeric):
        hit, own = np.zeros(len(words.start), bool), defaultdict(set)
        for length, (codes, spelled) in windows.items():
            here = sequence_hash(words.hash, length)
            near = codes[np.minimum(np.searchsorted(codes, here), len(codes) - 1)] == here
            for at in np.flatnonzero(near).tolist():
                text = int(np.searchsorted(words.first, at, "right")) - 1
                if at + length <= words.first[text + 1] and (found := spelled[int(here[at])].get(_spelled(words, at, length))):
                    hit[at: at + length] = True
                    own[text] |= found
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            n_words.append(b - a)
            places.append(np.flatnonzero(hit[a:b]) if i in own else ())
            items.append([x for x in own[i] if x is not None] if i in own else ())
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(places, pa.list_(pa.int64())),
                                       pa.array(items, pa.list_(pa.int64()))], ["n_words", "places", "items"])


def _scanner(windows: Broadcast):
    def scan(text: pa.Array) -> pa.Array:
        return _hits(text, windows.value)

    return F.arrow_udf(scan, "n_words long, places array<long>, items array<long>").asNondeterministic()


def find_contamination(docs: DataFrame, benchmark: DataFrame, config: WindowConfig = WindowConfig()) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    docs: text and any other columns; benchmark: item_id and text. Words are runs of
    letters, digits and characters outside ASCII, A-Z in lower case. An item of fewer
    than 13 words is one window; one without words has none.

    Returns the columns of docs with n_words, hit_places (word numbers from 0),
    item_ids (distinct, ascending) and contaminated, which replace input columns of
    those names. Null and wordless texts have no hits. Items without id mark words
    but are not listed. An empty benchmark marks nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    long = F.length("text") > config.item_chars
    if items.where(long).limit(1).count():
        items = items.where(~long).unionByName(_parts(items.where(long), config))
    count, chars = items.agg(F.count("*"), F.sum(F.length("text").cast("long"))).first()
    blocks = max(1, -(-count // config.block_items), -(-(chars or 0) // config.block_chars))
    items = items.withColumn("block", F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)))
    out, found = docs.select(F.struct(*docs.columns).alias("row")), []
    for k in range(blocks):
        rows = items.where(F.col("block") == k).select("item_id", "text").toPandas()
        own = rows["item_id"].astype("Int64")
        windows = docs.sparkSession.sparkContext.broadcast(
            benchmark_windows([None if x is None else int(x) for x in own.astype(object).where(own.notna(), None)], rows["text"].tolist(), config.words))
        out = out.withColumn(f"found_{k}", _scanner(windows)("row.text"))
        found.append(F.col(f"found_{k}"))
    places = F.array_distinct(F.flatten(F.array(*(x["places"] for x in found))))
    ids = F.array_sort(F.array_distinct(F.flatten(F.array(*(x["items"] for x in found)))))
    out = out.select("row", found[0]["n_words"].alias("n"), places.alias("places"), ids.alias("ids"))
    return with_results(out, {"n_words": F.col("n"), "hit_places": F.col("places"), "item_ids": F.col("ids"),
                              "contaminated": (F.size("places") > 0) & (config.share * F.size("places") >= F.col("n"))})


def cut_hits(text: pa.Array, places: pa.Array) -> pa.Array:
    """The texts without the words at those places; what stands between words stays."""
    out = []
    for words in scan_words(text, alphanumeric):
        for i, row in enumerate(range(words.rows.start, words.rows.stop)):
            own, kept, at = places[row].as_py() or (), [], int(words.offsets[i])
            for place in sorted(own):
                k = int(words.first[i]) + place
                kept.append(words.data[at: words.start[k]].tobytes())
                at = int(words.end[k])
            kept.append(words.data[at: words.offsets[i + 1]].tobytes())
            out.append(b"".join(kept).decode())
    return pa.array(out, pa.string())


def remove_contamination(docs: DataFrame, benchmark: DataFrame, config: WindowConfig = WindowConfig(), spans: bool = False) -> DataFrame:
    """docs without contaminated documents or, with ``spans``, all documents without the words that were hit."""
    found = find_contamination(docs.select(F.struct(*docs.columns).alias("own"), "text"), benchmark, config)
    if not spans:
        return found.where("not contaminated").select("own.*")
    cut = F.arrow_udf(cut_hits, "string")("text", "hit_places")
    return with_results(found.select(F.col("own").alias("row"), cut.alias("cut")), {"text": F.col("cut")}).select(*docs.columns)
