"""The corpus operators with their production settings, over the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns its whole result. Token ids come from the
vocabulary files in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.llm import (
    contamination,
    divergence,
    filters,
    lengths,
    packing,
    quality,
    repeats,
    simhash,
    topk,
    toxicity,
    vector_copies,
    warc,
)
from episcope.sources.storage import work_folder

REPEATED_BYTES = 400
TOXIC_FROM = 0.3
GOOD_FROM = 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold of a document, from the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out for evaluation."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(fold("doc_id", 4) != 2))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a third of the labels is held out for evaluation."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.where(fold("doc_id", 3) != 1))
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return contamination.leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, by integer inner product."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(1024) * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), whole.alias("v"))
    return topk.top_inner_products(vectors.where("id % 100 = 0"), vectors, 10)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the group of near duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, most_bits=2)
    return groups.select("doc_id", "fingerprint", "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in WARC files and read them back, one row per record."""
    folder = work_folder(spark, "warc")
    files = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, files)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every possible context limit keeps and cuts of the corpus, in documents and tokens."""
    histogram = lengths.length_histogram(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return lengths.context_limits(histogram)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing every repeated string of 400 bytes does to each document."""
    return repeats.repeat_report(_table(spark, data_dir, "documents"), REPEATED_BYTES)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove per language, in every order they can run in."""
    failed = filters.failed_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return filters.interaction_audit(failed)


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal embeddings of one label: number of links and group of every vector."""
    return vector_copies.near_equal_groups(_table(spark, data_dir, "embeddings"), cosine=0.93)


def source_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's vocabulary lies from the other sources of its language, and why."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
