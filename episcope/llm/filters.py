"""What each of several document filters removes, alone and together with the others.

A document's failed filters form a small bit mask. Documents are counted per part and mask, which
gives the number removed by any coalition of filters. The order in which filters run then only
decides how a coalition grows: the differences between coalitions are the counts of every step.
A filter's fair share of all removals (its Shapley value) is the exact solution of a least squares
problem over the coalitions, with the kernel weights of KernelSHAP and the constraint that the
shares add up to all removals.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Which rules a text breaks: A too short, B repetitive, C capitals, D special characters."""
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 100,
        "B": F.lit(100) * F.size(F.array_distinct(words)) < F.lit(80) * F.size(words),
        "C": F.lit(100) * F.regexp_count(text, F.lit("[A-Z]")) > F.lit(10) * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (language) and ``mask`` of failed filters: ``docs, good, toxic``.

    Bits 0 to 3 stand for the rules of ``text_failures``, bit 4 for a text that a smaller ``doc_id``
    has too. One row of each text is the first, that with the smallest id; a row without id is first
    only if all are. Rows that repeat both id and text count as copies. A null text is empty, a null language is ''.
    Documents with several labels count as good or toxic if one of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    rules = enumerate(text_failures(text).values())
    mask = reduce(lambda a, b: a + b, [F.when(fails, 1 << i).otherwise(0) for i, fails in rules])
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"), F.sha2(text, 256).alias("same"))
    marks = labels.where("doc_id is not null").groupBy("doc_id")
    marks = marks.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])

    # One row per text and kind of document; only the first document of each text isn't a copy.
    kind = ["part", "mask", "good", "toxic"]
    texts = rows.groupBy("same").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *kind)).alias("first"),
    )
    firsts = texts.select("first.*").groupBy(*kind).agg(F.count("*").alias("n"))
    every = rows.groupBy(*kind).agg(F.count("*").alias("n"))
    copies = every.unionByName(firsts.withColumn("n", -F.col("n")))
    counts = copies.withColumn("mask", F.col("mask") + 16).unionByName(firsts)
    sums = [F.sum("n").alias("docs"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")]]
    return counts.groupBy("part", "mask").agg(*sums).where("docs > 0")


def shapley_weights(players: int) -> list[list[int]]:
    """Whole numbers c[i][S] for which the sum of c[i][S] * v(S) is ``players!`` times the Shapley
    value of player i, for any game v with v(empty) = 0.

    They solve: minimise the sum over coalitions S of k(S) * (v(S) - sum of shares in S)^2, where
    the shares add up to v(all). The normal equations with their multiplier are eliminated in
    rationals, with every coalition's value as a right-hand side of its own.
    """
    n, full = players, (1 << players) - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, full)}
    rows = []
    for i in range(n):
        left = [sum((k for s, k in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)]
        rows.append([*left, Fraction(1), *[kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(full + 1)]])
    rows.append([*[Fraction(1)] * n, Fraction(0), *[Fraction(int(s == full)) for s in range(full + 1)]])
    for at in range(n + 1):
        pivot = next(r for r in range(at, n + 1) if rows[r][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(n + 1):
            if r != at and rows[r][at]:
                by = rows[r][at]
                rows[r] = [x - by * y for x, y in zip(rows[r], rows[at])]
    shares = [[x * factorial(n) for x in row[n + 1 :]] for row in rows[:n]]
    assert all(x.denominator == 1 for row in shares for x in row)
    return [[int(x) for x in row] for row in shares]


def interaction_audit(failed: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Every order of the filters, step by step, per part of ``failed`` (from ``failed_filters``).

    Bit i of ``mask`` belongs to letter i of ``filters``. Returns ``part, filter_order, step,
    kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley, filter``, where
    ``shapley`` is the filter's removals summed over all orders. No documents give no rows.
    """
    n, full = len(filters), (1 << len(filters)) - 1
    removed = lambda count: ", ".join(f"sum(if(mask & {s} != 0, {count}, 0L))" for s in range(full + 1))
    counts = [F.expr(f"array({removed(c)})").alias(c) for c in ("docs", "good", "toxic")]
    shares = [" + ".join(f"{c} * docs[{s}]" for s, c in enumerate(row) if c) for row in shapley_weights(n)]
    games = failed.groupBy("part").agg(F.sum("docs").alias("all"), *counts).withColumn("shares", F.expr(f"array({', '.join(shares)})"))

    orders = " ".join("".join(order) for order in permutations(filters))
    steps = games.withColumn("filter_order", F.explode(F.split(F.lit(orders), " "))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    place = lambda letter: F.instr("filter_order", letter)
    chosen = lambda keep: reduce(lambda a, b: a + b, [F.when(keep(place(c)), 1 << i).otherwise(0) for i, c in enumerate(filters)])
    rows = steps.withColumns(
        {
            "filter": F.substring("filter_order", F.col("step"), F.lit(1)),
            "alone": chosen(lambda at: at == F.col("step")),
            "after": chosen(lambda at: at <= F.col("step")),
        }
    )
    grown = lambda count: F.get(count, F.col("after")) - F.get(count, F.col("after") - F.col("alone"))
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("all") - F.get("docs", F.col("after"))).alias("kept"),
        grown("docs").alias("removed"),
        (F.get("docs", F.col("alone")) - grown("docs")).alias("redundant"),
        (F.get("docs", F.lit(full)) - F.get("docs", F.lit(full) - F.col("alone"))).alias("unique_fails"),
        grown("good").alias("good_lost"),
        grown("toxic").alias("toxic_lost"),
        F.get("shares", F.instr(F.lit(filters), F.col("filter")) - 1).alias("shapley"),
        "filter",
    )
