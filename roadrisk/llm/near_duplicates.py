"""Near-duplicate documents by SetSketch registers over word shingles.

A document is the set of its five-word shingles. Each set is summarised by a
SetSketch: registers that hold exponentially spaced, truncated minima of hashed
elements. Sketches of equal parameters merge by register maximum, and registers
of similar sets agree often, so bands of a few registers serve as buckets.
Pairs from a shared bucket are first judged by a joint likelihood estimate from
their registers and set sizes, then confirmed on the full sets.

Equal sets are collapsed before anything is compared. Within a bucket, members
are compared with one pivot at first. Only where that leaves a bucket in several
groups are the stragglers compared with all others there, inside the task that
holds the bucket (or a pair of blocks of a large one), which returns no more
links than it has members. So no list of pairs is ever written, and no link
between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.components import connected_components
from roadrisk.llm.frames import runs
from roadrisk.llm.textscan import mix, scan_words, sequence_hash
from roadrisk.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class SketchConfig:
    """bands x band_size registers; 24 x 4 misses a pair of similarity 0.75 once in 9,000.

    base and rate space the register values. Pairs go to the exact comparison
    unless their most likely similarity is below ``unlikely``. A bucket of more
    than ``block`` members is worked on as pairs of blocks.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 24
    band_size: int = 4
    base: float = 1.001
    rate: float = 20.0
    unlikely: float = 0.58
    block: int = 1000

    @property
    def registers(self) -> int:
        return self.bands * self.band_size


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, no words give none."""
    for part in scan_words(column):
        runs = sequence_hash(part.hash, words)
        for a, b in zip(part.first[:-1].tolist(), part.first[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(runs[a: b - words + 1])
            else:
                yield sequence_hash(part.hash[a:b], b - a) if b > a else runs[:0]


def _hash_functions(config: SketchConfig) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(96)
    factor = rng.integers(0, 2**31, config.registers, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factor, rng.integers(0, 2**32, config.registers, dtype=np.uint32)


def sketch(elements: np.ndarray, config: SketchConfig) -> np.ndarray:
    """Register values of a non-empty set of 64-bit hashes."""
    return _registers(elements, *_hash_functions(config), config)


def _registers(elements: np.ndarray, factor: np.ndarray, shift: np.ndarray, config: SketchConfig) -> np.ndarray:
    short = (elements >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factor), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (np.multiply.outer(factor, short[at: at + 2048]) + shift[:, None]).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / config.rate
    return np.clip(np.floor(1 - np.log(exponential) / np.log(config.base)), 0, 65535).astype(np.uint16)


def sketch_documents(docs: DataFrame, config: SketchConfig) -> DataFrame:
    """(doc_id, n_shingles, set_key, registers, bands) of each document; set_key is equal for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor, shift = _hash_functions(config)
        for batch in batches:
            sizes, keys, registers = [], [], np.zeros((batch.num_rows, config.registers), np.uint16)
            for i, elements in enumerate(shingle_sets(batch.column(1), config.shingle_words)):
                sizes.append(len(elements))
                keys.append(elements.sum(dtype=np.uint64).tobytes() + mix(elements).sum(dtype=np.uint64).tobytes())
                if len(elements):
                    registers[i] = _registers(elements, factor, shift, config)
            bands = sequence_of_bands(registers, config)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.array([r.tobytes() for r in registers], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, config.bands, dtype=np.int32), bands.view(np.int64).ravel()),
            ], ["doc_id", "n_shingles", "set_key", "registers", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>")


def sequence_of_bands(registers: np.ndarray, config: SketchConfig) -> np.ndarray:
    """One bucket key for each band of each row of registers."""
    parts = registers.reshape(len(registers), config.bands, config.band_size).astype(np.uint64)
    key = np.broadcast_to(np.arange(config.bands, dtype=np.uint64), parts.shape[:2])
    for k in range(config.band_size):
        key = mix(key * np.uint64(65537) + parts[:, :, k] + np.uint64(1))
    return np.ascontiguousarray(key)


def likely_similar(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely Jaccard similarity of sketched sets is ``least`` or more.

    Registers are on the last axis; sizes of the sets are known. For a base near 1,
    a register of one set is the greater with a chance equal to the share of the
    union that only this set holds. The joint likelihood of the numbers of greater,
    smaller and equal registers has one peak over the similarity, so its slope at
    ``least`` tells on which side the peak lies.
    """
    more, less = (one > other).sum(axis=-1), (one < other).sum(axis=-1)
    n_one, n_other = n_one.astype(float), n_other.astype(float)
    outside_other = n_one + n_other - n_other * (1 + least)
    outside_one = n_one + n_other - n_one * (1 + least)
    possible = (outside_one > 0) & (outside_other > 0)
    slope = ((one.shape[-1] - more - less) / least - more * n_other / np.where(possible, outside_other, 1)
             - less * n_one / np.where(possible, outside_one, 1))
    return possible & (slope >= 0)


def _likeliest(pairs: DataFrame, sketches: DataFrame, config: SketchConfig) -> DataFrame:
    """For each b of the pairs (a, b), the likeliest a, if any is likely at all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n_a, n_b, one, other = batch.columns
            one, other = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, config.registers) for x in (one, other))
            keep = pa.array(likely_similar(one, other, np.asarray(n_a), np.asarray(n_b), config.unlikely))
            equal = pa.array((one == other).sum(axis=1), pa.int64())
            yield pa.RecordBatch.from_arrays([x.filter(keep) for x in (a, b, equal)], ["a", "b", "equal"])

    side = lambda x: sketches.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "r_a", "r_b")
            .mapInArrow(run, "a long, b long, equal long")
            .groupBy("b").agg(F.max_by("a", F.struct("equal", -F.col("a"))).alias("a")).select("a", "b"))


def _full_sets(docs: DataFrame, needed: DataFrame, config: SketchConfig) -> DataFrame:
    """(doc_id, elements) of the needed documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tobytes() for x in shingle_sets(batch.column(1), config.shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "elements"])

    return (docs.select("doc_id", "text").join(needed.select("doc_id").distinct(), "doc_id", "left_semi")
            .mapInArrow(run, "doc_id long, elements binary"))


def _confirmed(pairs: DataFrame, full: DataFrame, config: SketchConfig) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough. full: (doc_id, elements)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                union = len(np.union1d(one, other))
                keep.append(100 * (len(one) + len(other) - union) >= config.percent * union)
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([x.filter(keep) for x in batch.columns[:2]], ["a", "b"])

    side = lambda x: full.select(F.col("doc_id").alias(x), F.col("elements").alias(f"set_{x}"))
    return (pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "set_a", "set_b")
            .mapInArrow(run, "a long, b long"))


def _dealt(members: DataFrame, config: SketchConfig) -> DataFrame:
    """Members of each bucket brought together, as the first column ``task`` tells; size: of the bucket."""
    blocks = F.ceil(F.col("size") / config.block).cast("long")
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    tasks = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: F.xxhash64("bucket", F.least(own, k), F.greatest(own, k)))
    return (members.select(F.explode(tasks).alias("task"), *(x for x in members.columns if x != "size"))
            .repartition("task").sortWithinPartitions("task"))


def _stragglers(component: np.ndarray) -> np.ndarray:
    """Places of the members outside the largest component."""
    names, at, sizes = np.unique(component, return_inverse=True, return_counts=True)
    return np.flatnonzero(at != sizes.argmax()) if len(names) > 1 else np.zeros(0, np.int64)


def _with_likely_partner(members: DataFrame, config: SketchConfig) -> DataFrame:
    """(bucket, doc_id, component) of members that are probably similar to one of another component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            component, sizes = np.asarray(rows["component"]), np.asarray(rows["n_shingles"])
            registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(-1, config.registers)
            found = np.zeros(len(component), bool)
            for x in _stragglers(component):
                hit = (component != component[x]) & likely_similar(registers[x], registers, sizes[x], sizes, config.unlikely)
                found |= hit
                found[x] |= hit.any()
            yield from rows.select(["bucket", "doc_id", "component"]).filter(pa.array(found)).combine_chunks().to_batches()

    return _dealt(members, config).mapInArrow(run, "bucket long, doc_id long, component long").distinct()


def _links_between_components(members: DataFrame, config: SketchConfig) -> DataFrame:
    """Enough links (a, b) between components to connect those of which any members in a bucket are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            component = np.asarray(rows["component"]).copy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for chunk in rows["elements"].chunks for x in chunk]
            sizes = np.array([len(x) for x in sets])
            start = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            names, place = np.unique(np.concatenate(sets), return_inverse=True)
            links = []
            for x in _stragglers(component):
                mark = np.zeros(len(names), np.int64)
                mark[place[start[x]: start[x] + sizes[x]]] = 1
                common = np.add.reduceat(mark[place], start)
                near = (component != component[x]) & (100 * common >= config.percent * (sizes + sizes[x] - common))
                for other in np.unique(component[near]):
                    links.append((component[x], other))
                    component[component == other] = component[x]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return _dealt(members, config).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, config: SketchConfig = SketchConfig()) -> DataFrame:
    """Group documents that similar shingle sets connect.

    docs: doc_id (long, unique, not null) and text; other columns are ignored.
    Returns one row for each document: doc_id, n_shingles (size of its set),
    component_id (smallest doc_id that links lead to, its own included) and kept
    (whether it is that document). Null, empty and blank texts have no shingles
    and link with nothing; a text of fewer than five words is one shingle. Equal
    texts always link. No documents give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = sketch_documents(docs, config).checkpoint()
    filled = sketches.where("n_shingles > 0")
    first = filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    distinct = filled.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    rows = distinct.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size"), F.min("doc_id").alias("pivot")).where("size > 1")
    crowd = rows.join(shared, "bucket").checkpoint()
    full = _full_sets(docs, crowd, config).checkpoint()

    # First each member against the likeliest of its buckets' smallest members.
    stars = crowd.where("doc_id != pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _confirmed(_likeliest(stars, distinct, config).checkpoint(), full, config).checkpoint()

    # Then the buckets that still hold several components.
    group = connected_components(links)
    placed = (crowd.join(group, crowd.doc_id == group.node, "left")
              .select("bucket", "size", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_ = placed.join(mixed.select("bucket"), "bucket", "left_semi").join(distinct.select("doc_id", "n_shingles", "registers"), "doc_id")
    likely = _with_likely_partner(open_, config).checkpoint()
    likely = likely.join(likely.groupBy("bucket").agg(F.count("*").alias("size")), "bucket")
    wider = connected_components(_links_between_components(likely.join(full, "doc_id"), config))
    wider = wider.select(F.col("node").alias("component"), F.col("component").alias("wider"))
    found = (first.join(group, first.first_id == group.node, "left").select("set_key", F.coalesce("component", "first_id").alias("component"))
             .join(wider, "component", "left").select("set_key", F.coalesce("wider", "component").alias("component")))
    return (sketches.join(found, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
