"""Find and remove byte strings, or passages of so many words, that occur more than once in a corpus.

The question is which suffixes agree in their first ``length`` bytes (a window). They are sorted
by most-significant-digit passes that stop at that depth and never look at an unshared suffix
again:

1. Each window picks one anchor: the position inside it whose following ``DIGIT`` bytes hash
   lowest. Equal windows pick the same anchor, so only one position in about 170 is compared.
   Neighbouring windows with the same anchor form a range.
2. Ranges are grouped by the digit at their anchor. A range whose digit is unique holds no
   repeated window. A range whose whole string occurs again holds only repeated ones.
3. What is left undecided, near the ends of repeated passages, is cut into finer ranges that are
   compared by longer digits, until the ranges are single windows.

Passages counted in words are found the same way, in strings that hold a hash of each word.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.llm.work import fresh_name
from episcope.sources.storage import stored

DIGIT = 64
_CHUNK = 1 << 20
_STEPS = (32, 1)
_WORD = re.compile(r"\S+")
_WORD_BYTES = 8
_RANGE = "array<struct<first:int,end:int,anchor:int,wanted:boolean>>"


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _word_hashes(text: str | None) -> bytes:
    """``_WORD_BYTES`` per word; words are what white space separates."""
    return b"".join([xxhash.xxh3_64_digest(_utf8(w)) for w in _WORD.findall(text or "")])


@functools.cache
def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random 64-bit value per byte, and the powers of an odd base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    values = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    powers = [np.full(2 * _CHUNK, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
        np.cumprod(p, out=p)
    return values, *powers


def digit_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each position on."""
    values, powers, inverse = _hash_tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    hashes = (sums[width:] - sums[:-width]) * inverse[: len(data) - width + 1]
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, from running minima of fixed blocks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchored_ranges(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(first window, end, anchor, hash at the anchor) of runs of windows with one anchor."""
    octets = np.frombuffer(data, np.uint8)
    index_bits = np.uint64((2 * _CHUNK).bit_length())
    places = np.uint64((1 << int(index_bits)) - 1)
    for offset in range(0, len(data) - length + 1, _CHUNK):
        hashes = digit_hashes(octets[offset : offset + _CHUNK + length - 1], DIGIT)
        # The hash in the high bits decides; among equal ones, the first position.
        order = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (sliding_minimum(order, length - DIGIT + 1) & places).astype(np.int64)
        firsts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        ends = np.append(firsts[1:], len(anchors))
        anchors = anchors[firsts]
        yield from zip(
            (firsts + offset).tolist(),
            (ends + offset).tolist(),
            (anchors + offset).tolist(),
            hashes[anchors].view(np.int64).tolist(),
            strict=True,
        )


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _finer_ranges(ranges: list, step: int) -> Iterator[tuple[int, int, int, bool]]:
    """Cut ranges at fixed distances from their anchors: (first, end, shared distance, wanted)."""
    for r in ranges:
        first, end, anchor, wanted = r["first"], r["end"], r["anchor"], r["wanted"]
        for block in range((anchor - end + 1) // step, (anchor - first) // step + 1):
            nearest = anchor - block * step
            yield max(first, nearest - step + 1), min(end, nearest + 1), anchor, nearest, wanted


def _compared(texts: DataFrame, length: int, step: int | None, encode: Callable[[str | None], bytes]) -> DataFrame:
    """One row per range of windows: its place, its digit and its whole string, as hashes."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                data = encode(row.text)
                if step is None:
                    found = ((a, b, c, digit, True) for a, b, c, digit in anchored_ranges(data, length))
                else:  # the bytes that all windows of the uncut range share
                    found = (
                        (a, b, c, _signed(xxhash.xxh3_64_intdigest(data[near : near - step + 1 + length])), w)
                        for a, b, c, near, w in _finer_ranges(row.ranges, step)
                    )
                for first, end, anchor, digit, wanted in found:
                    whole = xxhash.xxh3_128_intdigest(data[first : end - 1 + length])
                    high, low = _signed(whole >> 64), _signed(whole & (1 << 64) - 1)
                    rows.append((row.id, row.text_hash, first, end, anchor, wanted, digit, high, low))
                if len(rows) > 200_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    id_type = texts.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, text_hash long, first int, end int, anchor int, wanted boolean, "
        "digit long, whole_high long, whole_low long"
    )
    names = [c.split()[0] for c in schema.split(", ")]
    return texts.mapInPandas(compare, schema)


def repeated_spans(
    docs: DataFrame,
    length: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    encode: Callable[[str | None], bytes] = _utf8,
) -> DataFrame:
    """Byte ranges of each text that are covered by strings of ``length`` bytes occurring again.

    Columns: ``id``, ``text_hash`` (the text's xxhash64) and ``spans``, an array of
    (``first``, ``end``) that may overlap. Texts without such a string have no row. Strings may
    repeat within a text and overlap each other, but never cross from one text to the next. Bytes are
    those that ``encode`` makes of a text.
    """
    if length < 2 * DIGIT:
        raise ValueError(f"length must be at least {2 * DIGIT} bytes")
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )
    covered, todo = [], texts
    for step in (None, *_STEPS):
        ranges = stored(_compared(todo, length, step, encode), "ranges")
        # An unwanted range stands for at least two equal ones that were decided earlier.
        weight = F.when(F.col("wanted"), 1).otherwise(2)
        # Written digits leave both sides of a join plain, so Spark can split a very common one.
        digits = ranges.groupBy("digit").agg(F.sum(weight).alias("n")).where("n > 1").select("digit")
        shared = stored(ranges.join(stored(digits, "digits"), "digit"), "ranges")
        whole = ["digit", "whole_high", "whole_low"]
        place = F.struct("id", "text_hash", "first", "end", "anchor")
        strings = stored(
            shared.groupBy(whole).agg(F.sum(weight).alias("n"), F.min(place).alias("place")), "strings"
        )
        again = shared.where("wanted").join(strings.where("n > 1").select(whole), whole)
        covered.append(again.select("id", "text_hash", "first", (F.col("end") - 1 + length).alias("end")))
        if step == 1:
            break
        undecided = stored(strings.where("n = 1").select("digit").distinct(), "digits")
        following = strings.join(undecided, "digit").select(
            F.col("place.id").alias("range_id"),
            F.col("place.text_hash").alias("range_hash"),
            F.struct("place.first", "place.end", "place.anchor", (F.col("n") == 1).alias("wanted")).alias("r"),
        )
        following = following.groupBy("range_id", "range_hash").agg(F.collect_list("r").cast(_RANGE).alias("ranges"))
        same = texts["id"].eqNullSafe(F.col("range_id")) & (texts["text_hash"] == F.col("range_hash"))
        todo = texts.join(following, same).select("id", "text_hash", "text", "ranges")
    spans = functools.reduce(DataFrame.union, covered)
    return spans.groupBy("id", "text_hash").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def _merged(spans: list | None) -> list[tuple[int, int]]:
    """Maximal covered runs, in order."""
    runs: list[tuple[int, int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in (spans if spans is not None else ())):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((first, end))
    return runs


def _kept(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    starts = [0, *(end for _, end in runs)]
    ends = [*(first for first, _ in runs), len(data)]
    return b"".join(data[a:b] for a, b in zip(starts, ends, strict=True))


def _with_spans(
    docs: DataFrame, length: int, id_col: str, text_col: str, encode: Callable[[str | None], bytes] = _utf8
) -> tuple[DataFrame, str]:
    digest, spans = (fresh_name(n, docs.columns) for n in ("text_hash", "spans"))
    found = repeated_spans(docs, length, id_col, text_col, encode).select(
        F.col("id").alias("span_id"), F.col("text_hash").alias("span_hash"), F.col("spans").alias(spans)
    )
    rows = docs.withColumn(digest, F.xxhash64(text_col))
    same = rows[id_col].eqNullSafe(found["span_id"]) & (rows[digest] == found["span_hash"])
    rows = rows.join(found, same, "left")
    return rows.select(*[rows[c] for c in docs.columns], found[spans]), spans


def repeat_report(docs: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What removal does to each row: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.

    A null text counts as empty. Every row comes out once, repeated rows too.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            data, runs = (text or "").encode("utf-8", "surrogatepass"), _merged(own)
            kept = _kept(data, runs)
            rows.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows, spans = _with_spans(docs, length, id_col, text_col)
    return rows.select(id_col, report(text_col, spans).alias("r")).select(id_col, "r.*")


def remove_repeats(docs: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated string cut out of its text; all other columns stay.

    A character that a cut leaves incomplete goes too. Null texts stay null, and a text that was
    repeated as a whole becomes empty.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [
                t if own is None or t is None else _kept(t.encode("utf-8", "surrogatepass"), _merged(own)).decode("utf-8", "ignore")
                for t, own in zip(texts, spans, strict=True)
            ],
            dtype=object,
        )

    rows, spans = _with_spans(docs, length, id_col, text_col)
    cleaned: Column = cut(F.col(text_col), F.col(spans))
    return rows.withColumn(text_col, cleaned).select(*docs.columns)


def _without_words(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` without the words whose hashes ``runs`` cover; a word covered in part stays."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in runs:
        first, end = -(-first // _WORD_BYTES), end // _WORD_BYTES
        kept.append(text[at : places[first][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_repeated_passages(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every passage of at least ``words`` words that occurs again cut out of its text.

    Words are what white space separates, however long they are, and passages that differ only in
    white space are equal. All other columns and null texts stay.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        pairs = zip(texts, spans, strict=True)
        return pd.Series([t if own is None or t is None else _without_words(t, _merged(own)) for t, own in pairs], dtype=object)

    rows, spans = _with_spans(docs, words * _WORD_BYTES, id_col, text_col, _word_hashes)
    return rows.withColumn(text_col, cut(F.col(text_col), F.col(spans))).select(*docs.columns)
