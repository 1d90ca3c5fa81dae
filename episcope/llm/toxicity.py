"""Toxicity scores from boosted trees over a few dense text features.

Toxic words are learned as word beginnings that occur almost only in texts labelled toxic, which
also covers inflected forms in every language of the corpus. The trees see how dense such words
are, how close they stand to a second-person pronoun, and how the text uses capitals, punctuation
and symbols inside words. Isotonic regression turns tree scores into probabilities. Lexicon, trees
and calibration each learn from their own part of the labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.llm.work import fresh_name
from episcope.sources.storage import stored

FEATURES = ["words", "hits", "density", "peak_density", "near_you", "capitals", "punctuation", "exclamations", "symbols", "obfuscated"]
#: Second-person pronouns of the supported languages.
PRONOUNS = frozenset("you your yours yourself u du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
_STEM_LENGTHS = range(4, 11)
_OBFUSCATED = re.compile(r"[^\W\d_][@$*#%0-9][^\W\d_]")
_UPPER, _PUNCTUATION, _SYMBOLS = (np.isin(np.arange(256), list(c)) for c in (bytes(range(65, 91)), b".,;:!?'\"()-", b"@#$%^&*_~|<>=+/\\"))


def words_of(text: str) -> list[str]:
    return text.lower().replace('"', " ").replace("(", " ").replace("'", " ").split()


def stems_of(text: str | None) -> set[str]:
    """Beginnings of all words of four letters or more."""
    words = {w.strip(".,;:!?)#$%&*") for w in words_of(text or "")}
    return {w[:n] for w in words for n in _STEM_LENGTHS if len(w) >= n}


def text_features(text: str | None, stems: frozenset[str], heads: frozenset[str]) -> list[float]:
    """The values named in ``FEATURES``; all zero for a null or empty text."""
    words = words_of(text or "")
    if not words:
        return [0.0] * len(FEATURES)
    at = [i for i, w in enumerate(words) if w[:4] in heads and any(w[:n] in stems for n in _STEM_LENGTHS)]
    near = peak = 0
    for k, i in enumerate(at):
        near += not PRONOUNS.isdisjoint(words[max(0, i - 5) : i + 6])
        peak = max(peak, sum(1 for j in at[k : k + 50] if j < i + 50))
    octets = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    size, n = float(octets.sum()), float(len(words))
    return [
        float(np.log1p(n)),
        float(np.log1p(len(at))),
        len(at) / n,
        peak / min(n, 50.0),
        near / n,
        float(octets[_UPPER].sum()) / size,
        float(octets[_PUNCTUATION].sum()) / size,
        float(octets[33]) / n,
        float(octets[_SYMBOLS].sum()) / size,
        len(_OBFUSCATED.findall(text)) / n if octets[_SYMBOLS].any() or octets[48:58].any() else 0.0,
    ]


def _feature_column(text: Column, stems: frozenset[str]) -> Column:
    heads = frozenset(s[:4] for s in stems)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, stems, heads) for t in texts], dtype=object)

    return array_to_vector(features(text))


def _lowest_shingle(text: str) -> Column:
    """Lowest hash of five words in a row: most near copies of a text share it."""

    @F.pandas_udf("long")
    def lowest(texts: pd.Series) -> pd.Series:
        found = []
        for own in texts:
            words = (own or "").encode("utf-8", "surrogatepass").split()
            shingles = (b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
            found.append(min(map(xxhash.xxh3_64_intdigest, shingles)) >> 1)
        return pd.Series(found, dtype="int64")

    return lowest(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, id_col: str = "doc_id") -> DataFrame:
    """Texts with a 0/1 ``label``: up to ``most_rows`` of each class, chosen by a hash of the id.

    Near copies of one text are counted once: of texts that share their lowest shingle hash, one
    stays. The chosen labels are bounded, so the documents need no shuffle to find them.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null")
    order = F.xxhash64("id", F.lit(17))
    chosen = [known.where(F.col("label") == c).orderBy(order).limit(most_rows) for c in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col("text"))
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id")
    return stored(sample.withColumn("copy", _lowest_shingle("text")).dropDuplicates(["copy"]).drop("copy"), "labelled")


def learn_stems(sample: DataFrame, least_texts: int = 5, least_ratio: float = 20.0, most: int = 5000) -> frozenset[str]:
    """Word beginnings in at least ``least_texts`` toxic texts, and far more often than in others."""

    def stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(s, y) for t, y in zip(batch["text"], batch["label"], strict=True) for s in stems_of(t)]
            yield pd.DataFrame(found, columns=["stem", "label"]).groupby("stem")["label"].agg(["sum", "count"]).reset_index()

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    counts = sample.select("text", "label").mapInPandas(stems, "stem string, sum long, count long")
    counts = counts.groupBy("stem").agg(F.sum("sum").alias("toxic"), F.sum("count").alias("all"))
    odds = (F.col("toxic") / sizes.get(1, 1)) / ((F.col("all") - F.col("toxic") + 0.5) / sizes.get(0, 1))
    kept = counts.where((F.col("toxic") >= least_texts) & (odds >= least_ratio))
    return frozenset(r["stem"] for r in kept.orderBy(F.desc("toxic"), "stem").limit(most).collect())


@dataclass
class ToxicityModel:
    """A fitted scorer. Without both classes among its labels it scores every text alike."""

    stems: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0

    def score(self, docs: DataFrame, name: str = "score", text_col: str = "text") -> DataFrame:
        """``docs`` with the probability of toxicity in a new column ``name``."""
        if self.trees is None or self.calibration is None:
            return docs.withColumn(name, F.lit(self.constant))
        names = [fresh_name(n, docs.columns) for n in ("features", "rawPrediction", "probability", "prediction", "margin", "calibrated")]
        features, raw, probability, prediction, margin, calibrated = names
        trees = self.trees.copy().setFeaturesCol(features).setRawPredictionCol(raw).setPredictionCol(prediction)
        scored = trees.setProbabilityCol(probability).transform(docs.withColumn(features, _feature_column(F.col(text_col), self.stems)))
        scored = scored.withColumn(margin, vector_to_array(probability)[1])
        scored = self.calibration.copy().setFeaturesCol(margin).setPredictionCol(calibrated).transform(scored)
        # Calibration is flat in places; the tree score keeps the order of texts inside them.
        blended = F.col(calibrated) * 0.99 + F.col(margin) * 0.01
        return scored.select(*docs.columns, F.greatest(F.lit(0.0), F.least(F.lit(1.0), blended)).alias(name))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 8000, id_col: str = "doc_id") -> ToxicityModel:
    """Learn from up to ``most_rows`` labelled documents of each class (``labels``: id, ``toxic``)."""
    sample = labelled_sample(docs, labels, "toxic", most_rows, id_col)
    part = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(10))
    words, grown, held = (sample.where(part.between(a, b)) for a, b in ((0, 4), (5, 7), (8, 9)))
    rates = [p.agg(F.avg("label")).first()[0] for p in (words, grown, held)]
    if any(r in (None, 0.0, 1.0) for r in rates):
        return ToxicityModel(frozenset(), None, None, sample.agg(F.avg("label")).first()[0] or 0.0)
    stems = learn_stems(words)
    featured = lambda rows: rows.select(F.col("label").cast("double").alias("label"), _feature_column(F.col("text"), stems).alias("features"))
    table = stored(featured(grown), "features")
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1, checkpointInterval=-1).fit(table)
    margins = trees.transform(featured(held)).select("label", vector_to_array("probability")[1].alias("features"))
    return ToxicityModel(stems, trees, IsotonicRegression().fit(margins))
