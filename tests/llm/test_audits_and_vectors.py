"""Filter audit, source divergence and near-equal vectors against brute force, on invented rows."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from episcope.llm import divergence, filters, vector_copies

DOCS = "doc_id long, text string, lang string, source string, n int, term string, part string, mask int"


def _documents(rng):
    """Made-up texts of common and rare words, with copies, nulls, odd white space and capitals."""
    words = ["the", "of", "Straße", "été", "x\x85y", "NASA", "don't", "a1b", " ", "cat", "dog"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \t\n ", "en", "b"), (4, "#", "fr", None), (5, "A" * 3000, "en", "only")]
    for i in range(6, 120):
        size = rng.choice([1, 30, 99, 100, 101, 400])
        text = rng.choice([" ", "\t\n", "\x0b"]).join(rng.choice(words[: rng.choice([12, 40, 92])]) for _ in range(size))
        if rng.random() < 0.3:
            text = rng.choice(rows)[1]
        rows.append((i, text, rng.choice(["en", "en", "de", None]), rng.choice("abc") if i % 9 else None))
    rng.shuffle(rows)
    return rows


def _fails(rows):
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search("[#$%&*|]", text)),
            doc_id > first[text],
        ]
        yield doc_id, lang or "", dict(zip("ABCDE", fails))


def test_audit_equals_running_every_order(spark):
    rows = _documents(random.Random(3))
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(1, 90)] + [(7, 0, 1), (None, 1, 1)]
    quality = {i for i, q, _ in labels if q}
    toxic = {i for i, _, t in labels if t}
    want, shares = {}, Counter()
    docs = list(_fails(rows))
    for part in {d[1] for d in docs}:
        own = [(i, f) for i, p, f in docs if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, c in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[c]]
                left = [(i, f) for i, f in left if not f[c]]
                shares[part, c] += len(gone)
                alone = sum(f[c] and sum(f.values()) == 1 for _, f in own)
                redundant = sum(f[c] for _, f in own) - len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), redundant, alone, sum(i in quality for i, _ in gone), sum(i in toxic for i, _ in gone), c,
                )
    table = spark.createDataFrame([(*r, 0, "", "x", 9) for r in rows], DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filters.interaction_audit(filters.failed_filters(table, marks)).collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r["filter"]) for r in got} == want
    assert all(r.shapley == shares[r.part, r["filter"]] for r in got)
    assert filters.interaction_audit(filters.failed_filters(table.limit(0), marks)).count() == 0


def _divergence(rows, least_docs, most_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    want = set()
    kept = {lang: [t for t, n in docs[lang].items() if n >= least_docs] for lang, _ in counts}
    total = defaultdict(Counter)
    for (lang, _), own in counts.items():
        total[lang].update(own)
    for (lang, source), own in counts.items():
        terms = kept[lang]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[u] for u in terms) + len(terms)) for t in terms}
        p = share(own)
        apart = lambda q, t: (p[t] - q[t]) ** 2 // q[t]
        pairs = [(s, sum(apart(share(c), t) for t in terms)) for (other, s), c in counts.items() if other == lang and s != source]
        q = share(total[lang])
        top = [(t, apart(q, t)) for t in terms if own[t] and p[t] > q[t]]
        for part, items, most in (("pair", pairs, len(pairs)), ("term", top, most_terms)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            want |= {(lang, source, part, *item, rank) for rank, item in enumerate(items[:most], 1)}
    return want


@pytest.mark.parametrize("size", [16, divergence.SLICE])
def test_divergence_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(divergence, "SLICE", size)
    rows = _documents(random.Random(4)) + [(900, "alone", "xx", "a"), (901, "", "xx", "b")]
    table = spark.createDataFrame([(*r, 0, "", "x", 9) for r in rows], DOCS)
    got = {tuple(r) for r in divergence.source_divergence(table, 3, 20).select("lang", "source", "part", "item", "value", "rank").collect()}
    assert got == _divergence(rows, 3, 20)
    assert divergence.source_divergence(table.limit(0)).count() == 0


def _vectors(rng, groups, alone, width=24):
    """Made-up vectors: groups of near copies around random centres, chains, and random ones."""
    rows = [rng.standard_normal(width) for _ in range(alone)]
    for size in groups:
        centre = rng.standard_normal(width)
        rows += [centre * rng.uniform(0.5, 2) + rng.standard_normal(width) * rng.uniform(0, 0.3) for _ in range(size)]
    return rows


@pytest.mark.parametrize("cell", [4096, 40])
def test_groups_of_vectors_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_copies, "CELL", cell)
    monkeypatch.setattr(vector_copies, "_TILE", 37)
    rng = np.random.default_rng(5)
    vectors = [v.astype("f4").astype(float).tolist() for v in _vectors(rng, [30, 60, 2, 2, 5], 150)]
    vectors += vectors[-3:] * 4
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf")] + [0.0] * 23, [3.0], [5.0], [1e300, 1e300], [1.0, 1.0]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None), (2001, vectors[0], 0)]
    usable = [(i, np.array(v, float) / max(map(abs, v)), k) for i, v, k in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = defaultdict(set)
    for i, v, k in usable:
        for j, w, m in usable:
            if i != j and k == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links[i].add(j)
    root = {i: i for i, *_ in rows}
    for _ in rows:
        root = {i: min([r, *[root[j] for j in links[i]]]) for i, r in root.items()}
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, node string, copies int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_copies.near_equal_groups(table).collect()}
    assert set(got) == set(root)
    if cell == 4096:
        assert got == {i: (len(links[i]), r, r == i) for i, r in root.items()}
    else:  # with cuts, a few links at the limit may be missed, and none may be made up
        assert all(got[i][0] <= len(links[i]) for i in got)
        assert sum(n for n, *_ in got.values()) >= 0.97 * sum(map(len, links.values()))


def test_vectors_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_copies.near_equal_groups(empty).count() == 0
