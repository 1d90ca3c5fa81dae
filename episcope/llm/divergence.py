"""How the vocabulary of each source differs from the other sources of its language.

Term counts of a source are kept as bitmaps: for every count, the set of terms that occur so often.
What two sources differ by depends only on a term's two counts, so the terms of a pair are not
walked: two bitmaps are intersected and their common bits counted, once per pair of counts. Terms
that a source lacks are the complement of its bitmaps. Bitmaps cover slices of the vocabulary, so a
task holds one slice of one language however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.operators.joins import broadcast_summary
from episcope.sources.storage import stored

#: Everything but letters: ASCII characters that are none. All other characters belong to terms.
NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SLICE = 2048
_MOST_WORDS = 1 << 22
_GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of every term per source.

    Terms are runs of letters and non-ASCII characters, with A to Z in lower case. Nulls count as
    empty. Each task adds its counts up before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pd.MultiIndex.from_arrays([batch.column("lang").to_pandas(), batch.column("source").to_pandas()])
            group, kinds = pd.factorize(groups)
            words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), NO_LETTERS)
            codes = pc.list_flatten(words).dictionary_encode()
            if not len(codes.dictionary):
                continue
            doc = pc.list_parent_indices(words).to_numpy()
            pair, n = np.unique(doc * len(codes.dictionary) + codes.indices.to_numpy(), return_counts=True)
            doc, term = np.divmod(pair, len(codes.dictionary))
            key, at = np.unique(group[doc] * len(codes.dictionary) + term, return_inverse=True)
            group_of, term = np.divmod(key, len(codes.dictionary))
            out = {
                "lang": pa.array(kinds.get_level_values(0)[group_of], pa.string()),
                "source": pa.array(kinds.get_level_values(1)[group_of], pa.string()),
                "term": codes.dictionary.take(pa.array(term)).cast(pa.string()),
                "n": pa.array(np.bincount(at, n).astype("int64")),
                "docs": pa.array(np.bincount(at)),
            }
            found = pa.RecordBatch.from_pydict(out)
            yield found.filter(pc.not_equal(found.column("term"), ""))

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*_GROUP, "text")])
    parts = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str) -> Column:
    """Smoothed share of a term in billionths, from 1 on: 1 + floor(10^9 (n + 1) / (total + terms))."""
    whole = f"(1000000000 * cast({n} + 1 as decimal(28, 0))) div cast({total} + terms as decimal(28, 0))"
    return F.expr(f"1 + {whole}")


def _difference(p: str, q: str) -> Column:
    """floor((p - q)^2 / q)."""
    return F.expr(f"cast(({p} - {q}) as decimal(19, 0)) * ({p} - {q}) div {q}")


def _common_terms(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common bits of every bitmap of ``a`` with every one of ``b``."""
    out = np.empty((len(a), len(b)), np.int64)
    step = max(1, _MOST_WORDS // max(1, b.size))
    for at in range(0, len(a), step):
        out[at : at + step] = np.bitwise_count(a[at : at + step, None] & b).sum(axis=2, dtype=np.int64)
    return out


def slice_differences(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Sums of floor((p - q)^2 / q) over a slice of terms for every ordered pair of sources.

    ``terms`` holds ``source, id, p`` for terms that occur, ids counting from 0 without gaps;
    ``sources`` holds each source once, with ``p`` as the share of a term that it lacks.
    """
    size = int(terms["id"].max()) + 1
    every = np.zeros(-(-size // 64) * 64, np.uint8)
    every[:size] = 1
    every = np.packbits(every, bitorder="little").view("<u8")
    own = dict(tuple(terms.groupby("source")))
    maps = []
    for source, lacking in zip(sources["source"], sources["p"]):
        found = own.get(source, terms[:0])
        # One bitmap per share, which stands for one count of this source.
        level, at = np.unique(found["p"].to_numpy(np.int64), return_inverse=True)
        bits = np.zeros((len(level), len(every) * 64), np.uint8)
        bits[at, found["id"].to_numpy(np.int64)] = 1
        bits = np.packbits(bits, axis=1, bitorder="little").view("<u8").reshape(len(level), len(every))
        rest = every & ~np.bitwise_or.reduce(bits, axis=0, initial=0)
        maps.append((np.append(level, lacking), np.vstack([bits, rest])))
    rows = []
    for i, (p, a) in enumerate(maps):
        for j in range(i):
            q, b = maps[j]
            both = _common_terms(a, b)
            x, y = np.nonzero(both)
            square, n = (p[x] - q[y]) ** 2, both[x, y]
            rows.append((sources["source"][i], sources["source"][j], int((square // q[y] * n).sum())))
            rows.append((sources["source"][j], sources["source"][i], int((square // p[x] * n).sum())))
    return pd.DataFrame(rows, columns=["source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets every source apart.

    A language keeps the terms of at least ``least_docs`` of its documents. In part ``pair`` the
    items are the other sources of the language, all of them, with the summed difference of their
    term shares. In part ``term`` the items are the terms that the source uses more than its
    language does, the ``most_terms`` highest differences. Differences are exact whole numbers;
    equal ones are ranked by item. Null texts, languages and sources count as empty; repeated rows
    are documents of their own. No documents give no rows.
    """
    counts = stored(term_counts(docs), "terms")
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in _GROUP]).distinct()
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    # Terms are dealt to slices by hash and numbered within each.
    in_slice = Window.partitionBy("lang", "slice").orderBy("term")
    kept = kept.drop("docs").join(broadcast_summary(langs), "lang").withColumn("slice", F.expr(f"pmod(xxhash64(term), 1 + terms div {SLICE})"))
    kept = kept.withColumn("id", F.row_number().over(in_slice) - 1)
    used = stored(counts.drop("docs").join(kept, ["lang", "term"]), "used")

    totals = used.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = groups.join(totals, _GROUP, "left").join(langs.drop("lang_total"), "lang", "left").na.fill(0, ["total", "terms"])
    groups = stored(groups, "sources")
    used = used.join(groups.select(*_GROUP, "total"), _GROUP).withColumn("p", _share("n", "total"))

    above = used.withColumn("q", _share("lang_n", "lang_total")).where("p > q")
    best = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    top = above.select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))
    top = top.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most_terms)

    slices = groups.where("terms > 0").withColumn("slice", F.explode(F.expr(f"sequence(0L, terms div {SLICE})")))
    lacking = slices.select(*_GROUP, "slice", F.lit(-1).alias("id"), _share("0", "total").alias("p"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = rows["id"] >= 0
        if not found.any():
            return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
        out = slice_differences(rows[found], rows[~found].reset_index(drop=True))
        out.insert(0, "lang", rows["lang"].iloc[0])
        return out

    sliced = used.select(*_GROUP, "slice", "id", "p").unionByName(lacking)
    parts = sliced.groupBy("lang", "slice").applyInPandas(compare, "lang string, source string, item string, value long")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select(*_GROUP).join(others, "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    pairs = parts.unionByName(pairs).groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select(*_GROUP, F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(best))
    return pairs.unionByName(top)
