"""Exact duplicates by merging sorted runs of digests in a tree.

Each partition of the documents has a run: its distinct digests in order, each
with the best document that holds it. In every round, groups of ``fan_in`` runs
are merged into one, digest by digest, until a single range-parted run is left.
The answers then go back the same way. A digest occurs at most once in a run,
so texts with very many copies burden no task, on the way up or down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.session import ensure_checkpoint_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Partition numbers stand in the upper bits of monotonically increasing ids.
PARTITION_BITS = 33


def _digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, size, chars, place) of each document.

    digest and size are those of the text without white space; both must agree for
    texts to count as equal. chars counts the whole text. place differs for all rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes = [], []
            for text in batch.column(1):
                own = (text.as_buffer() or b"") if text.is_valid else b""
                own = bytes(own).translate(None, WHITE_SPACE)
                digests.append(hashlib.sha256(own).digest())
                sizes.append(len(own))
            chars = pc.fill_null(pc.utf8_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), chars],
                                             ["doc_id", "digest", "size", "chars"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, digest binary, size long, chars long")
    return found.withColumn("place", F.monotonically_increasing_id())


def _merged(runs: DataFrame, run: Column) -> DataFrame:
    """Merge the runs that get the same number: of equal digests, the best document and the number of copies stay."""
    return runs.groupBy("digest", "size", run.alias("run")).agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    docs: doc_id (any type that has an order) and text; other columns are ignored.
    Of each group the document with the most characters stays, white space included;
    then the one with the smallest doc_id. A null text is an empty one, and all empty
    texts are one group. A null doc_id comes after all others. Of repeated rows
    with one doc_id, one stays.

    Returns one row for each document: doc_id, keep_id (the doc_id of the one that
    stays), group_size, kept (whether it is that one) and digest (SHA-256 of the text
    without white space). No documents give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _digests(docs).checkpoint()
    own_run = F.shiftright("place", PARTITION_BITS)
    best = F.struct((-F.col("chars")).alias("rank"), F.isnull("doc_id").alias("unnamed"), "doc_id", "place")
    runs = 1 + (rows.select(F.max(own_run)).first()[0] or 0)

    levels = [rows.select("digest", "size", own_run.alias("run"), best.alias("best"), F.lit(1).cast("long").alias("copies"))]
    while runs > 1 or len(levels) == 1:
        levels.append(_merged(levels[-1], F.floor(F.col("run") / fan_in)).checkpoint())
        runs = -(-runs // fan_in)

    # Only digests of several documents have anything to tell the runs below.
    key = ["digest", "size", "run"]
    answers = levels[-1].where("copies > 1")
    for level in reversed(levels[1:-1]):
        below = level.select("digest", "size", F.col("run").alias("own"), F.floor(F.col("run") / fan_in).alias("run"))
        answers = below.join(answers, key).drop("run").withColumnRenamed("own", "run")
    marked = rows.withColumn("run", F.floor(own_run / fan_in)).join(answers, key, "left")
    alone = F.isnull("copies")
    return marked.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
                         F.coalesce("copies", F.lit(1)).alias("group_size"), (alone | (F.col("best.place") == F.col("place"))).alias("kept"), "digest")


def without_exact_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """The documents that stay, with all their columns. doc_id must be unique here; documents without one stay."""
    dropped = exact_duplicates(docs, fan_in).where("not kept and doc_id is not null").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
