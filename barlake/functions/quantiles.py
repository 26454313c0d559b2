"""Exact quantiles of whole columns without sorting them.

Approximate quantiles bracket each exact one. Counting the values below and inside a bracket tells
where in it the wanted order statistics lie. Brackets are narrowed, each time some thousandfold,
until few enough values are left inside to be put in order. Every step is an aggregate that reads
the columns once, so nothing but the last few values is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Bracket:
    """Two neighbouring order statistics of ``column`` lie between ``low`` and ``high``, included.

    ``at`` is the quantile's position, 0-based; ``before`` counts the values up to ``low`` and
    ``inside`` those between the two bounds.
    """

    column: str
    at: float
    low: float
    high: float
    before: int = 0
    inside: int = 0

    def holds(self) -> Column:
        return (F.col(self.column) > self.low) & (F.col(self.column) < self.high)

    def ranks(self) -> tuple[int, int]:
        """Places of the two order statistics among the inside values; outside 0 to ``inside`` - 1 they
        equal a bound."""
        return math.floor(self.at) - self.before, math.ceil(self.at) - self.before


def _count(rows: DataFrame, brackets: list[Bracket], lowest: dict, highest: dict) -> None:
    """Fill in the brackets' counts; one that misses its place is opened to the whole column."""
    counts = rows.agg(*[F.count_if(c) for b in brackets for c in (
        F.col(b.column) < b.low, F.col(b.column) <= b.low, b.holds(), F.col(b.column) <= b.high)]).first()
    missed = []
    for i, b in enumerate(brackets):
        below, b.before, b.inside, upto = counts[4 * i:4 * i + 4]
        if below > math.floor(b.at) or upto <= math.ceil(b.at):
            b.low, b.high = lowest[b.column], highest[b.column]
            missed.append(b)
    if missed:
        _count(rows, missed, lowest, highest)


def _narrow(rows: DataFrame, brackets: list[Bracket], accuracy: int) -> None:
    margin = 2 / accuracy
    spans = [[(r + side * 0.5) / b.inside + side * margin for r, side in zip(b.ranks(), (-1, 1))] for b in brackets]
    found = rows.agg(*[F.percentile_approx(F.when(b.holds(), F.col(b.column)),
                                           [min(max(p, 0.0), 1.0) for p in span], accuracy)
                       for b, span in zip(brackets, spans)]).first()
    for b, (first, last), (low, high) in zip(brackets, spans, found):
        b.low, b.high = (low if first > 0 else b.low), (high if last < 1 else b.high)


def _inside_values(rows: DataFrame, brackets: list[Bracket]) -> dict[int, tuple]:
    """Per bracket, the inside values at its two ranks (null for a rank that is not inside)."""
    tagged = F.array_compact(F.array(*[F.when(b.holds(), F.struct(F.lit(i).alias("i"), F.col(b.column).alias("value")))
                                       for i, b in enumerate(brackets)]))
    ranks = F.array(*[F.array(*[F.lit(r) for r in b.ranks()]) for b in brackets])
    upto = F.sum("n").over(Window.partitionBy("i").orderBy("value"))
    counted = rows.select(F.inline(tagged)).groupBy("i", "value").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("upto", upto).withColumn("ranks", F.element_at(ranks, F.col("i") + 1))
    picked = counted.groupBy("i").agg(*[F.min(F.when(F.col("upto") > F.col("ranks")[k], F.col("value")))
                                        for k in (0, 1)])
    return {r[0]: (r[1], r[2]) for r in picked.collect()}


def exact_quantiles(rows: DataFrame, columns: list[str], quantiles: list[float], few: int = 1_000_000,
                    accuracy: int = 10_000) -> dict[str, list[float | None]]:
    """The ``quantiles`` of each of ``columns``, interpolated linearly between order statistics.

    Nulls are skipped; a column without values has null quantiles. About ``few`` values per
    quantile at most are put in order.
    """
    ends = rows.agg(*[f(c) for c in columns for f in (F.count, F.min, F.max)]).first()
    counts, lowest, highest = [dict(zip(columns, ends[k::3])) for k in range(3)]
    brackets = [Bracket(c, q * (counts[c] - 1), lowest[c], highest[c]) for c in columns if counts[c] for q in quantiles]
    wide = brackets
    while wide:
        sizes = {id(b): b.inside or math.inf for b in wide}
        _count(rows, wide, lowest, highest)
        wide = [b for b in wide if few < b.inside < sizes[id(b)]]  # one that shrinks no more is small enough
        if wide:
            _narrow(rows, wide, accuracy)
    inside = _inside_values(rows, brackets) if any(b.inside for b in brackets) else {}
    result: dict[str, list[float | None]] = {c: [] if counts[c] else [None] * len(quantiles) for c in columns}
    for i, b in enumerate(brackets):
        first, second = [b.low if r < 0 else b.high if r >= b.inside else inside[i][k]
                         for k, r in enumerate(b.ranks())]
        result[b.column].append(first + (b.at - math.floor(b.at)) * (second - first))
    return result
