"""Exact order statistics (medians, cut points) without sorting or gathering all values."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places in a column at which it is probed while narrowing the search.
_PROBES = 1000


def _bound(limits: dict[str, tuple[float, float]], side: int) -> Column:
    return F.coalesce(*[F.when(F.col("name") == F.lit(c), F.lit(pair[side])) for c, pair in limits.items()])


def values_at(df: DataFrame, cols: Sequence[str], ranks: Callable[[int], Sequence[int]], *,
              most: int = 50_000) -> dict[str, list[float]]:
    """The values that stand at one rank or at neighbouring ranks of each numeric column, exactly.

    ``ranks`` gives the ranks (from 0, ascending) for a number of values; nulls
    don't count, and a column without values gets an empty list.

    Values are counted where they lie. While the columns hold more than ``most``
    different values, only those around the wanted ranks stay apart, and all
    smaller and all larger ones are counted together. So no task and no driver
    holds more than that, however many different values there are. ``df`` is
    read once if it has few different values, and twice more for each narrowing.
    ``most`` must leave room for about ten values a column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols])
    rows = df.select(F.inline(pairs)).where("value is not null")
    limits = {c: (-math.inf, math.inf) for c in cols}
    while True:
        low, high = _bound(limits, 0), _bound(limits, 1)
        near = F.when(F.col("value") < low, -math.inf).when(F.col("value") > high, math.inf).otherwise(F.col("value"))
        counts = rows.groupBy("name", near.alias("value")).count().limit(most + 1).collect()
        if len(counts) <= most:
            return {c: _pick(sorted((r["value"], r["count"]) for r in counts if r["name"] == c), ranks) for c in cols}
        probes = rows.groupBy("name").agg(
            F.count("*").alias("n"), F.count_if(F.col("value") < low).alias("below"), F.count_if(F.col("value").between(low, high)).alias("inside"),
            F.percentile_approx(F.when(F.col("value").between(low, high), F.col("value")),
                                [i / _PROBES for i in range(_PROBES + 1)], 100 * _PROBES).alias("at"))
        most *= 2  # Ends the search even if it can't be narrowed.
        for row in probes.collect():
            wanted = [(rank - row["below"]) / max(row["inside"], 1) * _PROBES for rank in ranks(row["n"])]
            if wanted:
                # Two probes more on each side cover the error of the approximation.
                first, last = max(math.floor(wanted[0]) - 2, 0), min(math.ceil(wanted[-1]) + 2, _PROBES)
                limits[row["name"]] = (row["at"][first], row["at"][last])


def _pick(counts: list[tuple[float, int]], ranks: Callable[[int], Sequence[int]]) -> list[float]:
    ends = list(accumulate(n for _, n in counts))
    return [next(value for (value, _), end in zip(counts, ends, strict=True) if rank < end) for rank in ranks(ends[-1])] if ends else []


def medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians, middle values averaged; None for a column without values."""
    middle = values_at(df, cols, lambda n: [(n - 1) // 2, n // 2])
    return {c: sum(pair) / 2 if pair else None for c, pair in middle.items()}
