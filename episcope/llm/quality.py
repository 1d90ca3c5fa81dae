"""Quality scores by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded by how it uses letters, symbols, lines
and repetition. A small network learns, from document labels alone, an embedding of passages and a
gated attention that says which of them decide; a document's score comes from the attention-
weighted mean of its passages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.llm.toxicity import labelled_sample

PASSAGE_BYTES = 1000
_CLASSES = [
    bytes(range(97, 123)),
    bytes(range(65, 91)),
    b"0123456789",
    b" ",
    b"\n\r\t",
    b".,;:?'\"()-",
    b"!",
    b"#$%&*@^~_=+<>/\\{}[]",
    b"|",
    bytes(range(128, 256)),
]
_CLASS_OF = np.full(256, len(_CLASSES), np.int64)
for _number, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _number


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features per passage of about ``PASSAGE_BYTES``; at least one row."""
    data = (text or "").encode("utf-8", "surrogatepass")
    count = max(1, round(len(data) / PASSAGE_BYTES))
    cuts = np.linspace(0, len(data), count + 1).astype(np.int64)
    octets = np.frombuffer(data, np.uint8)
    width = len(_CLASSES) + 1
    passage = np.repeat(np.arange(count), np.diff(cuts))
    shares = np.bincount(passage * width + _CLASS_OF[octets], minlength=count * width).reshape(count, width)
    sizes = np.maximum(np.diff(cuts), 1)[:, None]
    squeezed = [len(zlib.compress(data[a:b], 1)) for a, b in zip(cuts, cuts[1:], strict=False)]
    whole = len(zlib.compress(data, 1)) / len(data) if count > 1 else squeezed[0] / sizes[0, 0]
    spaces = np.maximum(shares[:, [3]] + shares[:, [4]], 1)
    return np.hstack(
        [
            np.sqrt(shares / sizes),
            np.minimum(np.array(squeezed)[:, None] / sizes, 2),
            np.full((count, 1), min(whole, 2)),
            np.log1p(sizes / spaces),
            np.full((count, 1), np.log1p(len(data)) / 10),
        ]
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention over passage embeddings (weights by name)."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags of ``rows``; each bag begins at one of ``starts``."""
        w = self.weights
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        h = np.tanh(x @ w["embed"] + w["embed_bias"])
        gate, value = _sigmoid(h @ w["gate"]), np.tanh(h @ w["value"])
        energy = (gate * value) @ w["attend"]
        energy = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        attention = energy / np.add.reduceat(energy, starts)[bag]
        pooled = np.add.reduceat(attention[:, None] * h, starts)
        score = _sigmoid(pooled @ w["out"] + w["out_bias"][0])
        return {"x": x, "bag": bag, "h": h, "gate": gate, "value": value, "attention": attention, "pooled": pooled, "score": score}

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(rows, starts)
        loss = (f["score"] - labels) / len(labels)
        pooled = np.outer(loss, w["out"])[f["bag"]]
        a, h = f["attention"], f["h"]
        toward = a * (h * pooled).sum(axis=1)
        energy = toward - a * np.add.reduceat(toward, starts)[f["bag"]]
        joint = np.outer(energy, w["attend"])
        gate = joint * f["value"] * f["gate"] * (1 - f["gate"])
        value = joint * f["gate"] * (1 - f["value"] ** 2)
        inner = (a[:, None] * pooled + gate @ w["gate"].T + value @ w["value"].T) * (1 - h**2)
        return {
            "embed": f["x"].T @ inner,
            "embed_bias": inner.sum(axis=0),
            "gate": h.T @ gate,
            "value": h.T @ value,
            "attend": (f["gate"] * f["value"]).T @ energy,
            "out": f["pooled"].T @ loss,
            "out_bias": np.array([loss.sum()]),
        }

    def score(self, text: str | None) -> float:
        return float(self.forward(encode_passages(text), np.zeros(1, np.int64))["score"][0])

    def column(self, text: Column | str) -> Column:
        """Probability that a text is of good quality."""

        @F.pandas_udf("double")
        def quality(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(t) for t in texts], dtype="float64")

        return quality(text)


def train_attention(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, steps: int = 600, seed: int = 0) -> AttentionModel:
    """Fit by Adam on random batches of bags."""
    random = np.random.default_rng(seed)
    rows = np.concatenate(bags)
    width = rows.shape[1]
    shapes = {"embed": (width, hidden), "embed_bias": (hidden,), "gate": (hidden, hidden), "value": (hidden, hidden), "attend": (hidden,), "out": (hidden,), "out_bias": (1,)}
    weights = {k: random.standard_normal(s) / np.sqrt(s[0]) for k, s in shapes.items()}
    model = AttentionModel(weights, rows.mean(axis=0), rows.std(axis=0) + 1e-3)
    moment, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = random.choice(len(bags), min(512, len(bags)), replace=False)
        picked = [bags[i] for i in chosen]
        starts = np.cumsum([0, *(len(b) for b in picked[:-1])])
        rate = 0.02 * (1 - step / (steps + 1))
        for k, g in model.gradients(np.concatenate(picked), starts, labels[chosen]).items():
            moment[k] = 0.9 * moment[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            weights[k] -= rate * (moment[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 4000, id_col: str = "doc_id") -> AttentionModel:
    """Learn from up to ``most_rows`` labelled documents of each class (``labels``: id, ``quality``).

    Every passage of these documents takes part, as in scoring. Without any label every text scores
    about one half.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [encode_passages(t) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "rows": [b.astype("<f8").tobytes() for b in bags]})

    sample = labelled_sample(docs, labels, "quality", most_rows, id_col)
    found = sample.orderBy("id").select("text", "label").mapInPandas(encode, "label int, rows binary").toPandas()
    width = encode_passages("").shape[1]
    bags = [np.frombuffer(r, "<f8").reshape(-1, width) for r in found["rows"]]
    return train_attention(bags or [encode_passages("")], found["label"].to_numpy(float) if bags else np.array([0.5]))
