"""Repeated-string removal, near duplicates, packing and lengths against brute force."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from episcope.llm.lengths import at_limits, context_limits, length_histogram
from episcope.llm.packing import pack_documents
from episcope.llm.repeats import remove_repeated_passages, remove_repeats, repeat_report
from episcope.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups

DOCS = "doc_id long, text string, note string"


def made_up_docs(seed: int, count: int = 60) -> list[tuple]:
    """Random words with shared passages at random places, copies, periodic and empty texts."""
    rng = random.Random(seed)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(n))
    shared = [words(rng.randint(25, 120)) for _ in range(6)]
    rows = []
    for i in range(count):
        parts = [words(rng.randint(1, 150))]
        for passage in rng.sample(shared, rng.randint(0, 3)):
            cut = rng.randint(0, len(passage) // 2)
            parts += [passage[cut:], words(rng.randint(1, 80))]
        rows.append((i, rng.choice(["", " ", "\n"]).join(parts), None))
    rows += [(count, rows[3][1], "copy"), (count + 1, rows[3][1] + " tail", None), (count + 2, None, None)]
    rows += [(count + 3, "", None), (count + 4, "ab " * 400, None), (count + 5, "x" * 401, None)]
    return rows


def brute_force_report(rows: list[tuple], length: int) -> dict:
    data = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for key, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(c for c, g in zip(b, gone, strict=False) if not g)
        out[key] = (len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length", [400, 150])
def test_repeats_match_brute_force(spark, length):
    rows = made_up_docs(length)
    got = {r[0]: tuple(r[1:]) for r in repeat_report(spark.createDataFrame(rows, DOCS), length).collect()}
    assert got == brute_force_report(rows, length)


def test_repeats_are_cut_from_odd_rows(spark):
    text = "é" * 300
    rows = [(None, text, "a"), (None, text, "b"), (1, None, "c"), (2, "short", "d"), (2, "short", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    cleaned = remove_repeats(docs, 400)
    assert cleaned.columns == docs.columns
    assert sorted(map(str, cleaned.collect())) == sorted(
        map(str, spark.createDataFrame([(None, "", "a"), (None, "", "b"), *rows[2:]], docs.schema).collect())
    )
    assert repeat_report(docs.limit(0), 400).count() == 0


def test_repeated_passages_are_counted_in_words(spark):
    rng = random.Random(8)
    words = lambda n, most=2: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, most))) for _ in range(n)]
    rows, expected = [(900, None, None), (901, "", None)], {900: None, 901: ""}
    for i in range(40):
        shared, cut = words(49 + i % 4, most=1 + i % 9), i % 4 > 1  # 49 to 52 words, some of one letter each
        for key in (i, 100 + i):
            before, after = [f"a{key}", *words(key % 7)], [f"b{key}", *words(key % 90)]
            before.append(f"c{key}")
            rows.append((key, " ".join(before) + " " + "\n ".join(shared) + " " + " ".join(after), None))
            expected[key] = before + ([] if cut else shared) + after
    cleaned = remove_repeated_passages(spark.createDataFrame(rows, DOCS), 51).collect()
    assert {r.doc_id: r.text.split() if r.text else r.text for r in cleaned} == expected


def slow_groups(prints: dict[int, int], most_bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most_bits and group[b] > group[a]:
                    group[b], changed = group[a], True
    return group


@pytest.mark.parametrize("most_bits", [1, 2, 3])
def test_near_duplicate_groups_match_brute_force(spark, most_bits):
    rng = random.Random(most_bits)
    base = "".join(rng.choices("abc ", k=3000)).split()
    rows = [(i, " ".join(w for w in base if rng.random() > 0.002 * (i % 7)), None) for i in range(150)]
    rows += [(1000 + r[0], r[1], r[2]) for r in made_up_docs(5, 30)]
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS), most_bits=most_bits).collect()
    prints = {r[0]: fingerprint(r[1], 3) for r in rows}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == slow_groups(prints, most_bits)


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(5, text, 0), (3, text, 1), (3, text, 1), (None, text, 2), (9, "something else entirely here", 3)]
    rows += [(7, None, 4), (8, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r[2] for r in kept.collect()) == [1, 3, 4]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_packing_holds_every_id_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rows = made_up_docs(9, 80) + [(500, "long words " * 5000, None), (None, "no id", None), (501, "a <|endoftext|> b", None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(1)
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, folder).collect():
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert zlib.crc32(own.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for found, total in [(p, len(ids[d])) for d, p in pieces.items()] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(found):
            assert start == end and length > 0
            end += length
        assert end == total or total is None and (end == 2048 or end & (end - 1) == 0)
    assert pieces.keys() == ids.keys()
    assert pack_documents(docs.limit(0), folder).count() == 0


def test_context_limits_match_direct_counts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rows = made_up_docs(2, 40)
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    lengths = [len(tokenizer.encode(r[1] or "").ids) + 1 for r in rows]
    got = context_limits(length_histogram(spark.createDataFrame(rows, DOCS), folder), width=64).collect()
    assert sorted(r.tokens for r in got) == sorted(set(lengths))
    for r in got:
        assert r.documents == lengths.count(r.tokens)
        assert r.fitting == sum(n <= r.tokens for n in lengths) == len(lengths) - r.longer
        assert r.kept_tokens == sum(min(n, r.tokens) for n in lengths)
        assert r.total_tokens == sum(lengths) and r.quantile == pytest.approx(r.fitting / len(lengths))


def test_any_context_limit_has_an_answer(spark):
    lengths = [3, 3, 10, 500, 5000]
    histogram = spark.createDataFrame(sorted(Counter(lengths).items()), "tokens long, documents long")
    table = context_limits(histogram, width=64)
    got = {r.context_limit: tuple(r)[1:] for r in at_limits(table, [1, 3, 2048, 4096, 9000]).collect()}
    for limit in (1, 3, 2048, 4096, 9000):
        fitting = sum(n <= limit for n in lengths)
        assert got[limit] == (fitting, 5 - fitting, fitting / 5, sum(min(n, limit) for n in lengths), sum(lengths))
    assert at_limits(table.limit(0), [2048]).count() == 0
