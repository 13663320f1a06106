"""Jobs over the text tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import (centroids, decontamination, embedding_links, exact_duplicates, html_text, labelled_urls, language, language_model, near_duplicates, packing,
                          quality, repeated_lines, token_alignment, urls)

#: Sites and parts of sites that are blocked or allowed outright.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(doc_id: str, folds: int) -> Column:
    """Whether a document belongs to the part, one in ``folds``, that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == 0


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A file, by default the byte-level BPE, of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to three quarters."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def labelled_for_training(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a quality label outside the held-out fifth."""
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    return _table(spark, folder, "documents").select("doc_id", "text").where(~in_fold("doc_id", 5)).join(labels, "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled ones; predicted 0 marks documents to leave out."""
    model = quality.train_quality(labelled_for_training(spark, folder))
    docs = _table(spark, folder, "documents")
    return (docs.select("doc_id", in_fold("doc_id", 5).alias("held_out"), quality.quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items that it holds."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    ids = F.concat_ws(",", F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))))
    return found.select("doc_id", "n_words", F.size("hit_places").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because ten documents or more hold them, and a digest of the rest."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return embedding_links.near_embeddings(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    model = language.train_language(docs.where(~in_fold("doc_id", 5)))
    return (docs.select("doc_id", in_fold("doc_id", 5).alias("held_out"), language.language_of("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a word model of nine tenths of them."""
    docs = _table(spark, folder, "documents")
    scores = language_model.score_texts(docs.select("doc_id", "text", (~in_fold("doc_id", 10)).alias("learn")))
    return scores.select("doc_id", in_fold("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages to crawl or not, by rules and by a small table of labelled addresses."""
    labelled = spark.createDataFrame(labelled_urls.labelled_addresses(), "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES, labelled)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return _table(spark, folder, "pages").select("page_id", html_text.page_text("html").alias("text"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for each embedding, how far it is, and a digest of that centroid."""
    placed, clusters = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return (placed.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common its matches are."""
    found = token_alignment.align_tokens(_table(spark, folder, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    groups = F.when(F.col("groups") != "", F.size(F.split("groups", ";"))).otherwise(0).cast("long").alias("n_groups")
    return found.select("doc_id", "n_a", "n_b", groups, "n_links", "n_best", "count_sum", digest)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and which one stays."""
    found = exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
