"""Groups of near-equal vectors, found by counting collisions of one-dimensional projections.

Every vector is projected onto many random lines. Around each vector lies a window on every line;
a vector in most of these windows is a likely neighbour, and only those have their cosine computed.
How many windows must be shared follows from the wanted recall.

The first lines also sort the vectors into cells, cut at their medians, so that a vector meets only
its own cell. Vectors whose window reaches across a cut visit the cell behind it as guests. Larger
classes are cut more often. Cells are worked off in blocks: no task holds a whole cell, and links
are counted where they are found, never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.operators.graph import connected_components
from episcope.operators.joins import broadcast_summary
from episcope.sources.storage import stored

LINES = 32
CELL = 4096
BLOCK = 4096
_TILE = 1024
_MOST_CUTS = 16
_SEED = 20


def window_and_count(cosine: float, lines: int = LINES, recall: float = 0.999) -> tuple[float, int]:
    """Half the width of a window, and in how many of ``lines`` windows two vectors must meet.

    On a random line, unit vectors of this cosine lie a normally distributed distance apart. The
    window holds 2.5 deviations; the count is the largest that ``recall`` of such pairs reach.
    """
    apart = sqrt(2 - 2 * cosine)
    hit = erf(2.5 / sqrt(2))
    chance, least = 0.0, lines + 1
    while chance < recall:
        least -= 1
        chance += comb(lines, least) * hit**least * (1 - hit) ** (lines - least)
    return 2.5 * apart, least


def _lines(width: int) -> np.ndarray:
    return np.random.default_rng([_SEED, width]).standard_normal((width, LINES))


def _project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors and their places on all lines."""
    for batch in batches:
        for width, rows in batch.groupby(batch["v"].map(len)):
            vectors = np.stack(rows["v"].to_numpy()).astype(np.float64)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            places = (vectors @ _lines(width)).astype("<f4")
            yield pd.DataFrame(
                {
                    "label": rows["label"].to_numpy(),
                    "width": width,
                    "node": rows["node"].to_numpy(),
                    "copies": rows["copies"].to_numpy(),
                    "unit": [v.astype("<f8").tobytes() for v in vectors],
                    "x": list(places),
                }
            )


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows of up to BLOCK vectors of one cell, in columns of binary."""
    cell = ["label", "width", "cell"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        key, count = None, 0

        def block() -> pd.DataFrame:
            part = pd.concat(held)
            columns = {c: part[c].to_numpy("<i8").tobytes() for c in ("node", "copies", "home")}
            columns |= {"unit": b"".join(part["unit"]), "x": np.stack(part["x"].to_numpy()).astype("<f4").tobytes()}
            return pd.DataFrame([dict(zip(cell, key)) | columns])

        for batch in batches:
            for now, rows in batch.groupby(cell, sort=False):
                for start in range(0, len(rows), BLOCK):
                    part = rows.iloc[start : start + BLOCK]
                    if held and (now != key or count + len(part) > BLOCK):
                        yield block()
                        held, count = [], 0
                    key, count = now, count + len(part)
                    held.append(part)
        if held:
            yield block()

    kind = dict(rows.dtypes)["label"]
    schema = f"label {kind}, width int, cell long, node binary, copies binary, home binary, unit binary, x binary"
    dealt = rows.repartitionByRange(*cell, "node").sortWithinPartitions(*cell)
    return stored(dealt.mapInPandas(pack, schema).withColumn("block", F.monotonically_increasing_id()), "blocks")


def _unpack(row, side: str) -> tuple[np.ndarray, ...]:
    part = lambda name, kind: np.frombuffer(getattr(row, f"{name}_{side}"), kind)
    node = part("node", "<i8")
    return node, part("copies", "<i8"), part("home", "<i8"), part("unit", "<f8").reshape(len(node), -1), part("x", "<f4").reshape(len(node), -1)


def linked_pairs(own: tuple, guests: tuple, cosine: float, window: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs that share ``least`` windows and reach ``cosine``."""
    (a, _, cell_a, unit_a, x_a), (b, _, cell_b, unit_b, x_b) = own, guests
    shared = np.zeros((len(a), len(b)), np.int8)
    for line in range(x_a.shape[1]):
        shared += np.abs(x_a[:, line, None] - x_b[:, line]) <= np.float32(window)
    i, j = np.nonzero(shared >= least)
    kept = []
    for at in range(0, len(i), 1 << 16):
        p, q = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
        # Across a cut, each of the two visits the other's cell only if they share the cut line's window.
        apart = np.abs(x_a[p, :_MOST_CUTS] - x_b[q, :_MOST_CUTS]) > np.float32(window)
        missed = (apart << np.arange(apart.shape[1])).sum(axis=1) & (cell_a[p] ^ cell_b[q])
        kept.append((a[p] != b[q]) & (missed == 0) & (np.einsum("ij,ij->i", unit_a[p], unit_b[q]) >= cosine))
    kept = np.concatenate(kept) if kept else np.zeros(0, bool)
    return i[kept], j[kept]


def _least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links and the smallest node that it reaches through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        now = root.copy()
        np.minimum.at(now, i, low)
        np.minimum.at(now, j, low)
        now = now[now]
        if (now == root).all():
            return nodes, nodes[root]
        root = now


def near_equal_groups(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked if their labels and lengths are equal and their cosine is at least
    ``cosine``. ``n_links`` counts a vector's links, ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the vector of that id. Null, empty and zero vectors, those with null
    or non-finite components, and rows without label or id have no links. Rows that repeat an id
    count as vectors of their own. Every link found is right; of pairs just at the limit about one
    in a thousand may be missed, and half a percent more with every doubling of a class beyond CELL.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), "label")
    number = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(number & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    # Equal vectors are one node, so a vector that very many rows share is compared once.
    nodes = rows.where(usable).groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    kind = dict(rows.dtypes)["label"]
    placed = nodes.mapInPandas(_project, f"label {kind}, width int, node long, copies long, unit binary, x array<float>")
    placed = stored(placed, "projections")

    window, least = window_and_count(cosine)
    cuts = F.ceil(F.log2(F.count("*") / CELL)).cast("int")
    medians = [F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(_MOST_CUTS)]
    classes = placed.groupBy("label", "width").agg(F.greatest(F.lit(0), F.least(F.lit(_MOST_CUTS), cuts)).alias("cuts"), F.array(*medians).alias("cut"))
    visits = f"""aggregate(sequence(0, cuts - 1), array(home), (cells, i) ->
        if(abs(x[i] - cut[i]) <= {window}D, concat(cells, transform(cells, c -> c ^ shiftleft(1L, i))), cells))"""
    placed = placed.join(broadcast_summary(classes), ["label", "width"])
    side = "aggregate(sequence(0, cuts - 1), 0L, (cell, i) -> cell + if(x[i] > cut[i], shiftleft(1L, i), 0L))"
    placed = placed.withColumn("home", F.when(F.col("cuts") > 0, F.expr(side)).otherwise(0))
    placed = placed.withColumn("cells", F.when(F.col("cuts") > 0, F.expr(visits)).otherwise(F.array("home"))).drop("cuts", "cut")
    own = _blocks(placed.withColumn("cell", F.col("home")).drop("cells"))
    guests = _blocks(placed.withColumn("cell", F.explode("cells")).drop("cells"))

    cell = ["label", "width", "cell"]
    pairs = own.select(*cell, F.col("block").alias("block_a")).join(guests.select(*cell, F.col("block").alias("block_b")), cell)
    for side, blocks in (("a", own), ("b", guests)):
        renamed = blocks.drop(*cell).select(*[F.col(c).alias(f"{c}_{side}") for c in blocks.columns if c not in cell])
        pairs = pairs.join(renamed, f"block_{side}")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                a, b = _unpack(row, "a"), _unpack(row, "b")
                for i in range(0, len(a[0]), _TILE):
                    for j in range(0, len(b[0]), _TILE):
                        left, right = tuple(c[i : i + _TILE] for c in a), tuple(c[j : j + _TILE] for c in b)
                        p, q = linked_pairs(left, right, cosine, window, least)
                        if len(p):
                            links = np.bincount(p, right[1][q], len(left[0])).astype(np.int64)
                            yield pd.DataFrame({"node": left[0], "links": links, "root": left[0]})[links > 0]
                            node, root = _least_reachable(left[0][p], right[0][q])
                            yield pd.DataFrame({"node": node, "links": 0, "root": root})[node != root]

    found = stored(pairs.mapInPandas(compare, "node long, links long, root long"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).select("node", "root")
    nodes = nodes.join(links, "node", "left").join(roots, "node", "left")
    nodes = nodes.select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    linked = rows.where(usable).join(nodes, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
