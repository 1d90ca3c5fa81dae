"""Space-time scan statistic: where and when a disease had more cases than chance explains.

Candidates are cylinders: the districts within some radius of one of them, over a few months in a
row. Reports are first added up per district, month and case count. That small table is all that a
scan needs, and also all that a random reshuffle of report dates needs, so every disease and set of
reshuffles is a task of its own whose size doesn't grow with the number of reports.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.operators.places import EARTH_KM
from episcope.sources.storage import stored

_EQUAL = 1 - 1e-12  # scores this close are equal
_MANY = 64  # reports alike from which on their months are drawn together
_PER_TASK = 9


def circles(latitude: np.ndarray, longitude: np.ndarray, km: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per centre: the districts within ``km``, nearest first, and where a circle can end.

    A circle never holds only one of two districts that are equally far away.
    """
    north, east = np.radians(latitude), np.radians(longitude)
    half = np.sin((north[:, None] - north) / 2) ** 2
    half += np.cos(north)[:, None] * np.cos(north) * np.sin((east[:, None] - east) / 2) ** 2
    apart = 2 * EARTH_KM * np.arcsin(np.minimum(1, np.sqrt(half)))
    found = []
    for row in apart:
        order = np.argsort(row, kind="stable")[: (row <= km).sum()]
        found.append((order, np.append(row[order[1:]] > row[order[:-1]], True)))
    return found


class Scanner:
    """Scans tables of cases per district and month for the cylinder that stands out most."""

    def __init__(self, latitude: np.ndarray, longitude: np.ndarray, months: np.ndarray, km: float, most_months: int):
        self.circles = circles(latitude, longitude, km)
        # Spans of months, shortest and earliest first; those with an empty end add nothing.
        last = {m: i for i, m in enumerate(months)}
        spans = [(i, last[m + w]) for w in range(most_months) for i, m in enumerate(months) if m + w in last]
        self.first, self.last = np.array(spans).T

    def scores(self, cases: np.ndarray):
        """Per centre: cases, expected cases and score of every circle and span."""
        total, per_month, per_district = cases.sum(), cases.sum(axis=0), cases.sum(axis=1)
        sums = np.append(0, per_month.cumsum())
        in_span = sums[self.last + 1] - sums[self.first]
        for order, ends in self.circles:
            inside = np.pad(cases[order].cumsum(axis=0)[ends].cumsum(axis=1), ((0, 0), (1, 0)))
            c = inside[:, self.last + 1] - inside[:, self.first]
            product = per_district[order].cumsum()[ends][:, None] * in_span
            e, out = product / total, total - c
            high = c * total > product
            with np.errstate(divide="ignore", invalid="ignore"):
                rest = np.where(out > 0, out * np.log(out / (total - e)), 0)
                yield c, e, np.where(high, c * np.log(c / e) + rest, 0)

    def highest(self, cases: np.ndarray) -> float:
        return max(score.max() for *_, score in self.scores(cases))

    def best(self, cases: np.ndarray, names: np.ndarray) -> tuple:
        """Score, cases, expected cases, first and last month (places) and districts of the best candidate.

        Of equal scores the shortest span wins, then the earliest, then the first list of districts.
        """
        least, found = self.highest(cases) * _EQUAL, []
        for (order, ends), (c, e, score) in zip(self.circles, self.scores(cases), strict=True):
            size = np.flatnonzero(ends) + 1
            for i, span in zip(*np.nonzero(score >= least), strict=True):
                found.append((span, sorted(names[order[: size[i]]]), score[i, span], c[i, span], e[i, span]))
        span, districts, score, c, e = min(found, key=lambda f: f[:2])
        return float(score), float(c), float(e), self.first[span], self.last[span], districts


def reshuffled(random: np.random.Generator, district: np.ndarray, cases: np.ndarray, n: np.ndarray, per_month: np.ndarray, districts: int) -> np.ndarray:
    """Cases per district and month after dealing the months of all reports anew.

    ``n`` reports of ``district`` have ``cases`` each; ``per_month`` is the number of reports a month.
    Large groups of reports alike draw how many fall into each month, the others one by one.
    """
    left, table = per_month.copy(), np.zeros((districts, len(per_month)))
    for i in np.flatnonzero(n >= _MANY):
        drawn = random.multivariate_hypergeometric(left, n[i])
        left -= drawn
        table[district[i]] += drawn * cases[i]
    few = n < _MANY
    month = random.permutation(np.repeat(np.arange(len(left)), left))
    place = np.repeat(district[few], n[few]) * len(left) + month
    return table + np.bincount(place, np.repeat(cases[few], n[few]), table.size).reshape(table.shape)


def space_time_scan(reports: DataFrame, km: float = 200.0, most_months: int = 3, reshuffles: int = 99) -> DataFrame:
    """The most unusual group of districts and months of every disease, with its p-value.

    ``reports``: ``disease, district_key, latitude, longitude, date, cases``, none NULL, cases above 0
    and one place per district. Diseases whose cases lie as expected everywhere are left out.
    """
    key = ["disease", "district_key", "latitude", "longitude"]
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    table = stored(reports.groupBy(*key, month, "cases").agg(F.count(F.lit(1)).alias("n")), "cases")
    tasks = -(-reshuffles // _PER_TASK)
    dealt = table.select("*", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"))

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        disease, task = rows["disease"].iloc[0], int(rows["task"].iloc[0])
        places = rows.drop_duplicates("district_key").sort_values("district_key")
        names = places["district_key"].to_numpy()
        months, when = np.unique(rows["month"], return_inverse=True)
        where = np.searchsorted(names, rows["district_key"])
        scanner = Scanner(places["latitude"].to_numpy(), places["longitude"].to_numpy(), months, km, most_months)
        n, cases = rows["n"].to_numpy(), rows["cases"].to_numpy()
        table = np.zeros((len(names), len(months)))
        np.add.at(table, (where, when), n * cases)
        score, inside, expected, first, last, districts = scanner.best(table, names)
        if score <= 0:
            return pd.DataFrame(columns=columns)
        alike = pd.DataFrame({"district": where, "cases": cases, "n": n}).groupby(["district", "cases"])["n"].sum().reset_index()
        per_month = np.bincount(when, n).astype(np.int64)
        random = np.random.default_rng([crc32(disease.encode()), task])
        count = min(_PER_TASK, reshuffles - task * _PER_TASK)
        deal = lambda: reshuffled(random, *(alike[c].to_numpy() for c in ("district", "cases", "n")), per_month, len(names))
        reached = sum(scanner.highest(deal()) >= score * _EQUAL for _ in range(count))
        return pd.DataFrame([(disease, districts, int(months[first]), int(months[last]), inside, expected, score, int(reached))], columns=columns)

    schema = "disease string, districts array<string>, first int, last int, cases double, expected double, score double, reached int"
    columns = [c.split()[0] for c in schema.split(", ")]
    found = dealt.groupBy("disease", "task").applyInPandas(scan, schema)
    best = found.groupBy("disease").agg(F.any_value(F.struct(*columns[1:-1])).alias("best"), F.sum("reached").alias("reached"))
    best = best.select("disease", "best.*", "reached")
    day = lambda c: F.expr(f"make_date({c} div 12, {c} % 12 + 1, 1)")
    p_value = (1 + F.col("reached")) / F.lit(reshuffles + 1.0)
    return best.select(
        "disease", "districts", day("first").alias("first_month"), day("last").alias("last_month"), "cases", "expected", "score", p_value.alias("p_value")
    )
