"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes the majority of each bit over the hashes of all word shingles. Fingerprints
within a few bits agree on at least one of a few fixed bit blocks, so each one is looked up only
among those that share a block. There they are kept in Gray order, in which equal leading bits
stay together: shared bit patterns form the upper nodes of an index, and a search drops a whole
node as soon as the differences added up on the way to it exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.operators.graph import connected_components
from episcope.llm.work import fresh_name
from episcope.sources.storage import stored

HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of lower-cased word shingles; 0 without words.

    Words are runs of anything but ASCII white space; only A-Z is lower-cased. A text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :], strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        octets = hashes[i : i + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit integer (the same bits)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        bits = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(bits, np.uint64).view(np.int64))

    return simhash(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index of distinct patterns in Gray order; a node's patterns share their leading bits."""

    #: Leading bits that the patterns below a node share, level by level.
    LEVELS = (8, 16, 24, 32, 40, 48, 56, 64)

    def __init__(self, codes: np.ndarray, bucket_bits: int):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        self.depths = [bucket_bits, *(d for d in self.LEVELS if d > bucket_bits)]
        self.starts = []  # first pattern of each node, and the end
        for depth in self.depths:
            top = self.codes >> np.uint64(64 - depth)
            cuts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
            self.starts.append(np.append(cuts, len(codes)))

    def near(self, most_bits: int, at_once: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in ``codes`` within ``most_bits``, among equal first bucket bits."""
        for first in range(0, len(self.codes), at_once):
            query = np.arange(first, min(first + at_once, len(self.codes)))
            node = np.searchsorted(self.starts[0], query, side="right") - 1
            apart = np.zeros(len(query), np.uint8)
            for level in range(1, len(self.depths)):
                above, below = self.starts[level - 1], self.starts[level]
                low = np.searchsorted(below, above[node])
                count = np.searchsorted(below, above[node + 1]) - low
                node = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                query, apart = np.repeat(query, count), np.repeat(apart, count)
                differ = self.codes[query] ^ self.codes[below[node]]
                width = self.depths[level] - self.depths[level - 1]
                segment = (differ >> np.uint64(64 - self.depths[level])) & np.uint64((1 << width) - 1)
                apart = apart + np.bitwise_count(segment)
                kept = (apart <= most_bits) & (below[node + 1] > query + 1)
                query, node, apart = query[kept], node[kept], apart[kept]
            yield query, self.starts[-1][node]


def _roots(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest position linked to each position, directly or through others."""
    parent = np.arange(size)

    def settle() -> None:
        while not np.array_equal(parent, parent[parent]):
            parent[:] = parent[parent]

    for a, b in pairs:
        while len(a):
            settle()
            ra, rb = parent[a], parent[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
    settle()
    return parent


def fingerprint_links(fingerprints: DataFrame, most_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` within ``most_bits`` of each other.

    Only links to the smallest member of a locally connected group come out, not every pair.
    """
    blocks = most_bits + 1
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    width = min(b - a for a, b in zip(cuts, cuts[1:], strict=False))

    def turned(by: int) -> Column:
        fp = F.col("fp")
        return F.shiftleft(fp, by).bitwiseOR(F.shiftrightunsigned(fp, 64 - by)) if by else fp

    turns = F.array(*[F.struct(F.lit(c).alias("by"), turned(c).alias("code")) for c in cuts[:-1]])
    buckets = (
        fingerprints.select(F.explode(turns).alias("t"))
        .select("t.by", "t.code", F.shiftrightunsigned("t.code", 64 - width).alias("bucket"))
        .repartition("by", "bucket")
        .sortWithinPartitions("by", "bucket")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            shared = rows[rows.duplicated(["by", "bucket"], keep=False)]
            for by, group in shared.groupby("by"):
                index = GrayIndex(group["code"].to_numpy().view(np.uint64), width)
                root = _roots(len(group), index.near(most_bits))
                linked = np.flatnonzero(root != np.arange(len(root)))
                back = [index.codes[i] for i in (linked, root[linked])]
                if by:
                    back = [(c >> np.uint64(by)) | (c << np.uint64(64 - by)) for c in back]
                yield pd.DataFrame({"a": back[0].view(np.int64), "b": back[1].view(np.int64)})

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            last = (rows["by"] == rows["by"].iloc[-1]) & (rows["bucket"] == rows["bucket"].iloc[-1])
            held = rows[last]  # the next batch may go on with this bucket
            yield from links(rows[~last])
        if held is not None:
            yield from links(held)

    return buckets.mapInPandas(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    most_bits: int = 2,
) -> DataFrame:
    """Each row's id, SimHash and group of near duplicates.

    Columns: the id, ``text_hash``, ``fingerprint`` (16 hex digits), ``component_id`` (smallest id
    in the group, nulls last) and ``component_hash`` (the text hash of that row). Fingerprints at
    most ``most_bits`` apart are linked, and links chain. Null and empty texts have fingerprint 0
    and are linked like any other. Every input row comes out once; an empty table gives no rows.
    """
    prints = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_hash"),
            fingerprint_column(text_col, shingle_words).alias("fp"),
        ),
        "fingerprints",
    )
    first = F.min(F.struct(F.isnull("id").alias("none"), "id", "text_hash")).alias("first")
    distinct = prints.groupBy("fp").agg(first)
    roots = connected_components(fingerprint_links(distinct.select("fp"), most_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("least"))
    of_print = rooted.join(groups, "root").select("fp", "least")
    return prints.join(of_print, "fp").select(
        F.col("id").alias(id_col),
        "text_hash",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("least.id").alias("component_id"),
        F.col("least.text_hash").alias("component_hash"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    most_bits: int = 2,
) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    All columns stay as they are. Of rows equal in id and text, one stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, most_bits)
    kept = groups.select(
        F.col("component_id").alias("kept_id"), F.col("component_hash").alias("kept_hash")
    ).distinct()
    digest, place = (fresh_name(n, docs.columns) for n in ("text_hash", "place"))
    rows = docs.withColumn(digest, F.xxhash64(text_col))
    rows = rows.join(
        kept, rows[id_col].eqNullSafe(kept["kept_id"]) & (rows[digest] == kept["kept_hash"]), "left_semi"
    )
    same = Window.partitionBy(id_col, digest).orderBy(F.lit(0))
    return rows.withColumn(place, F.row_number().over(same)).where(F.col(place) == 1).select(*docs.columns)
