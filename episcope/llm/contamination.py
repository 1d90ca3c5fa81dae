"""Find benchmark items that leaked into documents, also when they were reworded.

Benchmark passages are embedded by latent semantic analysis: TF-IDF vectors over hashed words,
weighted by counts over all documents, and projected on the leading singular vectors of all
passages, which a randomised SVD finds in a few distributed passes. Every passage of every document
is projected the same way. Directions are compared within the latent space, so neither what the
projection leaves out nor foreign words around a leak count against it. Passages close to one of
the benchmark are then compared word by word. An item counts as leaked if enough of its words
appear in order, and enough of its answer does too.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.llm.work import fresh_name

FEATURES = 1 << 18
BLOCK = 16  # words; a passage is two neighbouring blocks
COMMON = 1 / 200
TEXTS_AT_ONCE = 1 << 24  # characters
_SENTENCE_END = re.compile(r"(?<=[.?!:])\s+")
_SLICE = 1 << 20
LEAK = "array<struct<item_id:long,cosine:double,words_in_order:double,answer_in_order:double>>"


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash value per byte (0: not part of a word; A-Z as a-z), powers of an odd base, inverses."""
    values = np.random.default_rng(11).integers(1, 1 << 64, 256, np.uint64)
    values[65:91] = values[97:123]
    for byte in range(128):
        if not chr(byte).isalnum():
            values[byte] = 0
    base = 0x9E3779B97F4A7C15
    powers = [np.full(2 * _SLICE, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
        np.cumprod(p, out=p)
    return values, *powers


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit code per word; words are runs of letters and digits, in any case."""
    values, powers, inverse = _tables()
    data = (text or "").encode("utf-8", "surrogatepass")
    codes = [np.zeros(0, np.uint64)]
    while data:
        cut = len(data)
        if cut > _SLICE:  # at a space, so that no word is split
            cut = data.rfind(b" ", 1, _SLICE) + 1 or min(cut, _SLICE)
        octets = values[np.frombuffer(data, np.uint8, cut)]
        data = data[cut:]
        inside = np.zeros(cut + 2, bool)
        inside[1:-1] = octets != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if len(edges):
            starts = edges[::2]
            code = np.add.reduceat(octets * powers[:cut], starts) * inverse[starts]
            codes.append((code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))
    return np.concatenate(codes)


def features_of(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - 18)).astype(np.int64)


def feature_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weight of every hashed word: the logarithm of its inverse frequency in all documents.

    Words above ``COMMON`` weigh a quarter of that. They still count, so an item whose words
    became common because many documents copied it is found all the same.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            found = [features_of(word_codes(t)) for t in batch["text"]]
            total += np.bincount(np.concatenate(found), minlength=FEATURES)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"feature": used, "n": total[used]})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "feature int, n long")
    counts = counted.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    every = np.zeros(FEATURES)
    every[counts["feature"].to_numpy()] = counts["n"].to_numpy()
    return inverse_frequency(every)


def inverse_frequency(counts: np.ndarray) -> np.ndarray:
    share = (counts + 1) / (counts.sum() + 1)
    return (-np.log(share) * np.where(share > COMMON, 0.25, 1)).clip(0).astype(np.float32)


def _windows(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Passages of a benchmark item: two blocks long, half a block apart."""
    last = max(0, len(codes) - 2 * BLOCK)
    for start in sorted({*range(0, last, BLOCK // 2), last}):
        yield codes[start : start + 2 * BLOCK]


def _unit_rows(text: str, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for window in _windows(word_codes(text)):
        used, times = np.unique(features_of(window), return_counts=True)
        values = times * weights[used]
        if norm := math.sqrt(float(values @ values)):
            yield used, values / norm


def latent_rank(items: float) -> int:
    """Dimensions that keep chance cosines low and still separate this many items."""
    return 128 + int(4 * math.sqrt(items))


def singular_vectors(items: DataFrame, weights: np.ndarray, rank: int, passes: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Features used by ``items`` (``text``) and their rows in the leading right singular vectors.

    Randomised subspace iteration: each pass multiplies the TF-IDF matrix and its transpose with
    the current basis, partition by partition. The basis has a row per word that occurs in
    ``items``, ``FEATURES`` at most, and only its sums reach the driver.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features_of(word_codes(t)) for t in batch["text"]]
            yield pd.DataFrame({"feature": np.unique(np.concatenate(found))})

    found = items.select("text").mapInPandas(features, "feature int").distinct().toArrow()
    used = np.sort(found["feature"].to_numpy().astype(np.int64))
    rank = min(rank, len(used))
    basis = np.random.default_rng(3).standard_normal((len(used), rank)).astype(np.float32)
    for _ in range(passes if rank else 0):

        def multiply(batches: Iterator[pd.DataFrame], basis: np.ndarray = basis) -> Iterator[pd.DataFrame]:
            total, seen = np.zeros(basis.shape), np.zeros(len(basis), bool)
            for batch in batches:
                for text in batch["text"]:
                    for own, values in _unit_rows(text, weights):
                        at = np.searchsorted(used, own)
                        total[at] += np.outer(values, values @ basis[at])
                        seen[at] = True
            at = np.flatnonzero(seen)
            yield pd.DataFrame({"row": np.repeat(at, rank), "k": np.tile(np.arange(rank), len(at)), "v": total[at].ravel()})

        product = items.select("text").mapInPandas(multiply, "row int, k int, v double")
        sums = product.groupBy("row", "k").agg(F.sum("v").alias("v")).toArrow()
        dense = np.zeros(basis.shape)
        dense[sums["row"].to_numpy(), sums["k"].to_numpy()] = sums["v"].to_numpy()
        basis = np.linalg.qr(dense)[0].astype(np.float32)
    return used, basis


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-9)[:, None]


def in_order(wanted: np.ndarray, found: list[int]) -> float:
    """Share of ``wanted`` in its longest common subsequence with ``found``."""
    places: dict[int, int] = {}
    for i, code in enumerate(wanted.tolist()):
        places[code] = places.get(code, 0) | 1 << i
    full = (1 << len(wanted)) - 1
    row = full
    for code in found:
        if match := row & places.get(code, 0):
            row = (row + match | row - match) & full
    return (full & ~row).bit_count() / len(wanted)


@dataclass
class LeakIndex:
    """Benchmark items in the latent space, with the words that confirm a match.

    ``vectors`` holds a row of the singular vectors for every feature of ``used``.
    """

    weights: np.ndarray
    used: np.ndarray
    vectors: np.ndarray
    item_ids: list[int] = field(default_factory=list)
    words: list[np.ndarray] = field(default_factory=list)
    answers: list[np.ndarray] = field(default_factory=list)
    least_known: float = 0.16
    least_cosine: float = 0.5
    least_in_order: float = 0.6
    least_answer: float = 0.5

    def add(self, item_id: int, text: str) -> None:
        """Add an item; its answer is its last sentence."""
        words = word_codes(text)
        if len(words):
            answer = [a for s in _SENTENCE_END.split(text) if len(a := word_codes(s))]
            self.item_ids.append(item_id)
            self.words.append(words)
            self.answers.append(answer[-1] if answer else words)

    def __post_init__(self) -> None:
        """A last feature without weight stands for what lies beyond the end of a text, a last vector
        of zeros for every word that no item has."""
        self._weight = np.append(self.weights, np.float32(0))
        self._vectors = np.append(self.vectors, np.zeros((1, self.vectors.shape[1]), np.float32), axis=0)
        self._row_of = np.full(FEATURES + 1, len(self.used), np.int32)
        self._row_of[self.used] = np.arange(len(self.used))

    def _latent(self, features: np.ndarray) -> np.ndarray:
        """Sums of the weighted vectors of every row of ``features``."""
        return np.matmul(self._weight[features][:, None, :], self._vectors[self._row_of[features]])[:, 0]

    @functools.cached_property
    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Latent unit vectors of all item passages, and the item of each."""
        windows = [(i, features_of(w)) for i, words in enumerate(self.words) for w in _windows(words)]
        grid = np.full((len(windows), 2 * BLOCK), FEATURES, np.int64)
        for row, (_, own) in zip(grid, windows, strict=True):
            row[: len(own)] = own
        parts = [self._latent(some) for some in np.array_split(grid, len(grid) // 256 + 1)]
        return _unit(np.concatenate(parts)), np.array([i for i, _ in windows], np.int64)

    def leaks(self, texts: Iterable[str | None]) -> list[list[tuple[int, float, float, float]]]:
        """Items found in each text: id, cosine, share of words and of answer words in order."""
        codes = [word_codes(t) for t in texts]
        best: list[dict[int, float]] = [{} for _ in codes]
        where: list[dict[int, set[int]]] = [{} for _ in codes]
        if not codes or not self.item_ids:
            return [[] for _ in codes]
        # All texts in one grid of word blocks, with an empty block after each text.
        ends = np.cumsum([-(-len(c) // BLOCK) + 1 for c in codes], dtype=np.int64)
        grid = np.full((int(ends[-1]), BLOCK), FEATURES, np.int32)
        starts = np.append(0, ends)
        for start, own in zip(starts.tolist(), codes, strict=False):
            grid.reshape(-1)[start * BLOCK : start * BLOCK + len(own)] = features_of(own)
        pair = lambda per_block: per_block + np.append(per_block[1:], np.float32(0))
        squares = np.square(self._weight)
        norms = pair(squares[grid].sum(axis=1))
        norms[ends - 1] = 0  # what begins at an empty block is no passage
        squares[self._row_of == len(self.used)] = 0
        known = pair(squares[grid].sum(axis=1))
        # Most passages end here: too little of their weight lies in words that any item has.
        near = np.flatnonzero((known >= self.least_known * norms) & (norms > 0))
        latent, owner = self.passages
        for some in np.array_split(near, len(near) // 256 + 1):
            own = np.union1d(some, some + 1)  # neighbouring passages share a word block
            vectors, at = self._latent(grid[own]), np.searchsorted(own, some)
            cosines = _unit(vectors[at] + vectors[at + 1]) @ latent.T
            for i, p in np.argwhere(cosines >= self.least_cosine).tolist():
                item, text = int(owner[p]), int(np.searchsorted(ends, some[i], "right"))
                best[text][item] = max(best[text].get(item, 0.0), min(1.0, float(cosines[i, p])))
                where[text].setdefault(item, set()).add(int(some[i] - starts[text]))
        return [self._confirmed(*found) for found in zip(codes, best, where, strict=True)]

    def _confirmed(self, codes: np.ndarray, best: dict[int, float], where: dict[int, set[int]]) -> list[tuple[int, float, float, float]]:
        """Those of the items near some passages of a text whose words are there in order."""
        out = []
        for item, hits in where.items():
            words, answer, shares = self.words[item], self.answers[item], (0.0, 0.0)
            wanted = words.tolist()
            for b in hits:
                region = codes[max(0, b * BLOCK - len(words)) : (b + 2) * BLOCK + len(words)].tolist()
                if sum(map(set(region).__contains__, wanted)) >= self.least_in_order * len(words):
                    shares = max(shares, (in_order(words, region), in_order(answer, region)))
            if shares[0] >= self.least_in_order and shares[1] >= self.least_answer:
                out.append((self.item_ids[item], best[item], *shares))
        return sorted(out)


def _search(index: Broadcast) -> Callable[[Column], Column]:
    names = ("item_id", "cosine", "words_in_order", "answer_in_order")

    @F.pandas_udf(LEAK)
    def leaks(texts: pd.Series) -> pd.Series:
        part = np.cumsum([len(t or "") for t in texts], dtype=np.int64) // TEXTS_AT_ONCE
        found = [own for _, some in texts.groupby(part) for own in index.value.leaks(some)]
        return pd.Series([[dict(zip(names, x, strict=True)) for x in own] for own in found], dtype=object)

    return leaks


def leak_column(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    items_at_once: int = 10_000,
) -> Column:
    """Leaked items of each text, as an array of structs (see ``LEAK``); empty if clean.

    The benchmark is a query set: it is sent out in parts of ``items_at_once`` items, each small
    enough for every task to hold. The rank of the latent space grows with the root of the number of
    items. Items without words match nothing; null and empty texts are clean.
    """
    spark = docs.sparkSession
    weights = feature_weights(docs, text_col)
    items = benchmark.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    items = items.where("text is not null")
    count = items.count()
    blocks = max(1, math.ceil(count / items_at_once))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = LeakIndex(weights, *singular_vectors(own, weights, latent_rank(count / blocks)))
        for row in own.orderBy("item_id", "text").toLocalIterator():
            index.add(row["item_id"], row["text"])
        found.append(_search(spark.sparkContext.broadcast(index))(F.col(text_col)))
    return F.concat(*found)


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it, with the evidence."""
    leaks = leak_column(docs, benchmark, text_col)
    return docs.select(id_col, F.explode(leaks).alias("leak")).select(id_col, "leak.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; the columns stay as they are."""
    mark = fresh_name("leaks", docs.columns)
    marked = docs.withColumn(mark, leak_column(docs, benchmark, text_col))
    return marked.where(F.size(mark) == 0).select(*docs.columns)
