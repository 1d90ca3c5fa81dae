"""Exact nearest vectors by inner product, with block-at-a-time pruning.

Vectors lie in shards of document ranges. A shard keeps, per block of similar vectors, the largest
and smallest value of every component, and the vectors themselves as a forward index. A query
bounds each block by the sum of its best component products, takes the blocks from the highest
bound down, and stops when a bound falls below its k-th score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episcope.sources.storage import stored

SHARD = 1 << 22  # components of one shard, 65,536 vectors of 64
BLOCK = 128
_QUERIES = 1 << 18  # components of one block of queries
_PACKED = "ids binary, vectors binary, width int, kind string"


def _smallest_kind(matrix: np.ndarray) -> str:
    """The narrowest number type that holds every component as it is."""
    for kind in ("<i2", "<i4"):
        limits = np.iinfo(kind)
        if limits.min <= matrix.min(initial=0) and matrix.max(initial=0) <= limits.max and (matrix == np.rint(matrix)).all():
            return kind
    return "<f8"


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of many vectors as little-endian binary, of up to ``size`` components with their padding."""

    def row(held: list[tuple[int, np.ndarray]], width: int) -> pd.DataFrame:
        matrix = np.zeros((len(held), width))
        for i, (_, v) in enumerate(held):
            matrix[i, : len(v)] = v
        kind = _smallest_kind(matrix)
        ids = np.array([i for i, _ in held], "<i8")
        return pd.DataFrame({"ids": [ids.tobytes()], "vectors": [matrix.astype(kind).tobytes()], "width": [width], "kind": [kind]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int, np.ndarray]] = []
        width = 1
        for batch in batches:
            for i, v in zip(batch["id"], batch["v"], strict=True):
                if held and (len(held) + 1) * max(width, len(v)) > size:
                    yield row(held, width)
                    held, width = [], 1
                held.append((i, v))
                width = max(width, len(v))
        if held:
            yield row(held, width)

    return vectors.mapInPandas(pack, _PACKED)


def _unpacked(ids: bytes, vectors: bytes, width: int, kind: str, to_width: int) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.frombuffer(vectors, kind).reshape(-1, width).astype(float)
    return np.frombuffer(ids, "<i8"), np.pad(matrix, ((0, 0), (0, to_width - width)))


def _exact_in_single(queries: np.ndarray, vectors: np.ndarray) -> bool:
    """Whether single precision gives every inner product of these whole numbers exactly."""
    longest = [np.sqrt((m * m).sum(axis=1).max(initial=0)) for m in (queries, vectors)]
    whole = all((m == np.rint(m)).all() for m in (queries, vectors))
    return whole and max(*longest, longest[0] * longest[1]) < 1 << 24


def search_shard(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors per query; missing places have score -inf."""
    pivots = vectors[:: max(1, len(vectors) // 64)]
    order = np.argsort((vectors @ pivots.T).argmax(axis=1), kind="stable")
    short = -len(order) % BLOCK
    ids = np.append(ids[order], np.zeros(short, ids.dtype)).reshape(-1, BLOCK)
    real = np.append(np.ones(len(order), bool), np.zeros(short, bool)).reshape(-1, BLOCK)
    index = np.concatenate([vectors[order], np.repeat(vectors[order[-1:]], short, axis=0)]).reshape(-1, BLOCK, vectors.shape[1])
    bounds = np.maximum(queries, 0) @ index.max(axis=1).T + np.minimum(queries, 0) @ index.min(axis=1).T
    ranked = np.argsort(-bounds, axis=1)
    if _exact_in_single(queries, vectors):
        queries, index = queries.astype(np.float32), index.astype(np.float32)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), -np.inf)
    for place in range(len(index)):
        block = ranked[:, place]
        going = np.flatnonzero(bounds[np.arange(len(queries)), block] >= best[:, -1])
        if not len(going):
            break
        for some in np.array_split(going, len(going) // 256 + 1):
            own = block[some]
            scores = np.matmul(index[own], queries[some][:, :, None])[:, :, 0]
            scores[~real[own] | (ids[own] == query_ids[some][:, None])] = -np.inf
            better = (scores >= best[some][:, -1:]).any(axis=1)
            some, own, scores = some[better], own[better], scores[better]
            all_ids = np.concatenate([best_ids[some], ids[own]], axis=1)
            scores = np.concatenate([best[some], scores], axis=1)
            first = np.lexsort((all_ids, -scores), axis=1)[:, :k]
            best_ids[some] = np.take_along_axis(all_ids, first, axis=1)
            best[some] = np.take_along_axis(scores, first, axis=1)
    return best_ids, best


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id, rank, vec_id, score``.

    Both tables hold ``id`` and ``v``, an array of whole numbers as doubles. A candidate with the
    query's own id takes no part; ties go to the smaller id; with fewer candidates all come out.
    Null arrays and arrays with null, infinite or NaN components take no part. A shorter or
    empty vector counts as padded with zeros. Scores are exact up to 2^53.

    The query set is dealt to all shards in blocks; no task holds more than one of each. Vectors
    without near neighbours rule out no shard, so large shards of narrow numbers keep the copies few.
    """
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = lambda rows: rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & F.coalesce(whole, F.lit(False)))
    shards = stored(_packed(usable(candidates), SHARD).withColumn("shard", F.monotonically_increasing_id()), "shards")
    blocks = _packed(usable(queries).coalesce(1 + queries.rdd.getNumPartitions() // 8), _QUERIES)
    blocks = blocks.select(*(F.col(c).alias(f"query_{c}") for c in blocks.columns))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                width = max(r.width, r.query_width)
                query_ids, own = _unpacked(r.query_ids, r.query_vectors, r.query_width, r.query_kind, width)
                found, scores = search_shard(query_ids, own, *_unpacked(r.ids, r.vectors, r.width, r.kind, width), k)
                kept = np.isfinite(scores)
                yield pd.DataFrame(
                    {"query_id": np.repeat(query_ids, k)[kept.ravel()], "vec_id": found[kept], "score": scores[kept].astype(np.int64)}
                )

    dealt = blocks.join(shards.select(F.col("shard").alias("of_shard")), F.lit(True)).repartition("of_shard")
    pairs = dealt.join(shards, dealt["of_shard"] == shards["shard"]).drop("shard", "of_shard")
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
