"""Scoring, leak search, vector search, page text and archives: held-out accuracy, brute force, round trips."""

import base64
import hashlib
import random

import numpy as np
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from episcope.llm.contamination import drop_leaks, leaked_items
from episcope.llm.quality import fit_quality
from episcope.llm.queries import quality_scores, toxicity_scores
from episcope.llm.topk import top_inner_products
from episcope.llm.toxicity import fit_toxicity
from episcope.llm.warc import read_archives, write_archives
from episcope.sources.storage import work_folder


def held_out_auc(scores, labels, label):
    rows = scores.where("held_out").join(labels, "doc_id").select("score", label).toPandas()
    ranks = rows["score"].rank()
    positive = rows[label] == 1
    n = int(positive.sum())
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))


@pytest.mark.parametrize(("query", "label", "least"), [(toxicity_scores, "toxic", 0.85), (quality_scores, "quality", 0.9)])
def test_scores_rank_held_out_documents(spark, query, label, least):
    folder = f"{data_root()}/sf0.1"
    scores = query(spark, folder).cache()
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
    assert held_out_auc(scores, spark.read.parquet(f"{folder}/labels.parquet"), label) >= least


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (1, "word " * 30_000, "z")], "doc_id long, text string, features string")
    labels = spark.createDataFrame([(1, 1, None), (None, 0, 0)], "doc_id long, toxic int, quality int")
    for some in (labels, labels.limit(0)):
        scored = fit_toxicity(docs, some).score(docs)
        assert scored.columns == [*docs.columns, "score"] and scored.where("score between 0 and 1").count() == 3
        model = fit_quality(docs, some)
        assert docs.select(model.column("text").alias("s")).where("s between 0 and 1").count() == 3


def test_leaks_are_found_verbatim_and_reworded(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(4000)]
    words = lambda n: rng.choices(vocabulary, k=n)
    items = [words(rng.randint(15, 60)) for _ in range(30)]
    benchmark = [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, ""), (None, "?")]
    docs, expected = [(1000, None, 0), (1001, "", 0)], set()
    for d in range(200):
        text = words(rng.randint(5, 400))
        if d % 4 == 0:
            own = list(items[d % 30])
            if d % 8 == 0 and len(own) > 30:  # made-up rewording: every ninth word differs
                own[::9] = words(len(own[::9]))
            at = rng.randint(0, len(text))
            text[at:at] = own
            expected.add((d, d % 30))
        docs.append((d, " ".join(text), d))
    docs = spark.createDataFrame(docs, "doc_id long, text string, leaks int")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()} == expected
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len(expected)
    assert leaked_items(docs.limit(0), benchmark).count() == 0 and leaked_items(docs, benchmark.limit(0)).count() == 0


def test_verbatim_leaks_of_a_large_benchmark_are_all_found(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(20_000)]
    words = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, words(rng.randint(15, 59))) for i in range(3000)]
    rows = [(i, f"{words(rng.randint(1, 150))} {text} {words(rng.randint(1, 150))}") for i, text in items[::10]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i, _ in rows]


def test_reworded_leaks_among_foreign_words_are_found(spark):
    # Made-up items of 16 words; each leak keeps 10 of them, between words that no item has.
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=8))
    items = [(i, " ".join(word() for _ in range(16))) for i in range(400)]
    rows = []
    for i, text in items[:60]:
        own = [w if j % 3 else word() for j, w in enumerate(text.split())]
        rows.append((i, " ".join([*(word() for _ in range(24)), *own, *(word() for _ in range(24))])))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()) == [(i, i) for i, _ in rows]


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (700, 6)).astype(float)
    rows = [(i * 7, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [1.0, None]), (5002, [float("nan")] * 6), (5003, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "id long, v array<double>").repartition(3)
    got = top_inner_products(table.where("id % 5 = 0"), table, 10).orderBy("query_id", "rank").collect()
    expected = []
    for q, v in rows:
        if q % 5 == 0:
            best = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q)[:10]
            expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == expected
    few = table.where("id < 21")
    assert top_inner_products(few, few, 10).count() == 6
    assert top_inner_products(few, few.limit(0), 10).count() == 0


@pytest.mark.parametrize("largest", [100, 30_000, 2_000_000, 5_000_000_000])
def test_inner_products_are_exact_for_small_and_large_numbers(spark, largest):
    rng = np.random.default_rng(largest)
    # Nearly equal vectors, whose products differ in their last digits only.
    base = rng.integers(-largest // 1000, largest // 1000 + 1, 3)
    vectors = [[int(x) for x in base + rng.integers(-2, 3, 3)] for _ in range(300)]
    vectors[7] = [largest // 1000] * 2  # a shorter one
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id long, v array<double>")
    got = top_inner_products(table.where("id < 9"), table, 4).orderBy("query_id", "rank").collect()
    for q in range(9):
        scores = sorted((-sum(x * y for x, y in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:4]
        assert [(-r.score, r.vec_id) for r in got if r.query_id == q] == scores


@pytest.mark.parametrize("least", [0, 5])
def test_archives_return_what_was_written(spark, least):
    rows = [(i, f"http://a.org/{i}\n", f"<p>page {i % 40} é</p>" * (i % 9)) for i in range(300)] + [(900, None, None), (901, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    folder = work_folder(spark, "warc-test")
    got = {r.page_id: r for r in read_archives(spark, folder, write_archives(pages, folder, least)).collect()}
    holder = {}
    for i, _, html in rows:
        holder[html or ""] = max(i, holder.get(html or "", i))
    for i, _, html in rows:
        payload, r = (html or "").encode(), got[i]
        own = len(payload) < least or holder[html or ""] == i
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to, r.html) == (("response", None, html or "") if own else ("revisit", holder[html or ""], None))
    assert len(got) == len(rows)
    empty = work_folder(spark, "warc-test")
    assert read_archives(spark, empty, write_archives(pages.where(F.lit(False)), empty)).count() == 0
