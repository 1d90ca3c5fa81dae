"""Exact token-length statistics of a corpus, for choosing a context limit.

Documents are counted per encoded length. Sums over that histogram, from the longest length
down, answer every question about a limit without touching the documents again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episcope.llm.encoding import corpus_encoder
from episcope.sources.storage import stored


def length_histogram(docs: DataFrame, tokenizer_dir: str, text_col: str = "text") -> DataFrame:
    """Number of documents per encoded length (``tokens``, ``documents``).

    The length counts the end-of-document id, so a null or empty text has length 1. Every row
    counts, repeated ones too. An empty table gives no rows.
    """

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = corpus_encoder(tokenizer_dir)
        for batch in batches:
            lengths = pd.Series([len(encoder.encode(t)) for t in batch["text"]], dtype="int64")
            counts = lengths.value_counts()
            yield pd.DataFrame({"tokens": counts.index, "documents": counts.to_numpy()})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(
        count, "tokens long, documents long"
    )
    return counted.groupBy("tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame, width: int = 4096) -> DataFrame:
    """For each length in the histogram, what a context limit of that length means.

    - ``fitting``: documents of at most that length; ``quantile``: their share of all documents
    - ``longer``: documents that the limit would truncate
    - ``total_tokens``: tokens of all documents; ``kept_tokens``: those left after truncation

    Lengths are summed in ranges of ``width`` first, so no task sorts the whole histogram. The
    histogram is written once: it is small, and counting it again would encode every text again.
    """
    histogram = stored(histogram, "lengths")
    ranged = histogram.withColumn("range", F.floor(F.col("tokens") / width))
    tokens = F.col("tokens") * F.col("documents")
    ranges = ranged.groupBy("range").agg(
        F.sum("documents").alias("range_documents"), F.sum(tokens).alias("range_tokens")
    )
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("range")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = ranges.select(
        "range",
        F.coalesce(F.sum("range_documents").over(above), F.lit(0)).alias("above_documents"),
        F.sum("range_documents").over(everything).alias("all_documents"),
        F.sum("range_tokens").over(everything).alias("total_tokens"),
        F.coalesce(F.sum("range_tokens").over(above), F.lit(0)).alias("above_tokens"),
    )
    longer = (
        Window.partitionBy("range")
        .orderBy(F.desc("tokens"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix = ranged.join(offsets, "range").select(
        "tokens",
        "documents",
        (F.col("above_documents") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("longer"),
        (F.col("above_tokens") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("longer_tokens"),
        "all_documents",
        "total_tokens",
    )
    return suffix.select(
        "tokens",
        "documents",
        (F.col("all_documents") - F.col("longer")).alias("fitting"),
        "longer",
        ((F.col("all_documents") - F.col("longer")) / F.col("all_documents")).alias("quantile"),
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("tokens") * F.col("longer")).alias("kept_tokens"),
        "total_tokens",
    )


def at_limits(table: DataFrame, limits: Iterable[int]) -> DataFrame:
    """What each of ``limits`` means, whether or not a document has that length.

    ``table`` is the result of ``context_limits``. A limit is answered from the row of the largest
    length not above it; below the shortest document, every document is truncated. Columns:
    ``context_limit``, ``fitting``, ``longer``, ``quantile``, ``kept_tokens``, ``total_tokens``.
    An empty table gives no rows.
    """
    wanted = table.sparkSession.createDataFrame([(n,) for n in sorted(set(limits))], "context_limit long")
    below = F.when(F.col("tokens") <= F.col("context_limit"), F.col("tokens"))
    rows = table.crossJoin(F.broadcast(wanted)).groupBy("context_limit").agg(
        F.max_by(F.struct("tokens", "fitting", "kept_tokens"), below).alias("row"),
        F.max(F.col("fitting") + F.col("longer")).alias("documents"),
        F.max("total_tokens").alias("total_tokens"),
    )
    value = lambda name: F.coalesce(F.col(f"row.{name}"), F.lit(0))
    longer = F.col("documents") - value("fitting")
    return rows.select(
        "context_limit",
        value("fitting").alias("fitting"),
        longer.alias("longer"),
        (value("fitting") / F.col("documents")).alias("quantile"),
        (value("kept_tokens") + (F.col("context_limit") - value("tokens")) * longer).alias("kept_tokens"),
        "total_tokens",
    )
