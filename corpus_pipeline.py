"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where folder holds the label and benchmark
tables, and returns the documents that it keeps, with the columns of docs. The
last returns the pieces of the packed sequences. Stages are written as Parquet
and read again, so a lost executor never repeats more than one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import decontamination, near_duplicates, packing, quality, repeated_lines
from roadrisk.llm.frames import with_results
from roadrisk.llm.queries import in_fold, tokenizer_path
from roadrisk.session import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality model gives less than 0.3."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = quality.train_quality(docs.select("doc_id", "text").where(~in_fold("doc_id", 5)).join(labels, "doc_id"))
    return docs.where(quality.quality_score("text", model) >= 0.3)


def told_apart(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row): each document with an own doc_id, and the row that it came as.

    Rows with equal doc_id and text are one document, and one of them stays. Documents
    without doc_id, or with one that several rows have, get a number of 2**62 or more from
    a hash of both; so of near duplicates, those with an own doc_id come first.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select("doc_id").checkpoint()
    docs = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    if shared.isEmpty():
        return docs
    others = docs.where("doc_id is null").unionByName(docs.join(shared, "doc_id", "left_semi"))
    number = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"), 2) + F.lit(1 << 62)
    others = others.withColumn("doc_id", number).dropDuplicates(["doc_id"])
    return docs.where("doc_id is not null").join(shared, "doc_id", "left_anti").unionByName(others)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten documents or more hold; n_chars follows the text."""
    kept = repeated_lines.drop_repeated_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    new = {"text": F.col("text")} | ({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})
    return with_results(kept, new).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    own = told_apart(docs)
    kept = near_duplicates.near_duplicates(own).where("kept").select("doc_id")
    return own.join(kept, "doc_id", "left_semi").select("row.*")


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents contaminated with benchmark items."""
    return decontamination.remove_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay out the tokens of all documents in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("repeated_lines", drop_lines),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
