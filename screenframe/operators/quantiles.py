"""Exact order statistics of one numeric column, without a global sort.

Selection narrows value ranges with distributed histograms: one pass counts
the values in 4,096 equal bins (a grouped aggregate, combined map-side) and
locates the bin of every wanted rank; a bin of at most ``fetch_limit``
values is then fetched and the ranks read from it.  A bin holding more
(heavily repeated data) is narrowed again the same way, so the driver only
ever sees bin counts and bounded bins.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.functions.cells import is_finite

BINS = 4096
FETCH_LIMIT = 200_000


def _locate(values: DataFrame, ranks: list[int], lo: float, hi: float, below: int, bins: int):
    """For each rank (0-based, counted from ``below``), (bin_lo, bin_hi, below_bin, n_bin) of its bin in [lo, hi]."""
    x = F.col("x")
    width = (hi - lo) / bins
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    hist = (
        values.where((x >= F.lit(lo)) & (x <= F.lit(hi)))
        .groupBy(b.alias("b"))
        .agg(F.sum("n").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        .orderBy("b")
        .collect()
    )
    out = {}
    for rank in ranks:
        acc = below
        for row in hist:
            if acc + row["n"] > rank:
                out[rank] = (float(row["lo"]), float(row["hi"]), acc, int(row["n"]))
                break
            acc += row["n"]
    return out


def _select(values: DataFrame, ranks: list[int], lo: float, hi: float, below: int, n_range: int,
            fetch_limit: int, bins: int) -> dict[int, float]:
    if lo == hi:
        return {r: lo for r in ranks}
    if n_range <= fetch_limit:
        x = F.col("x")
        inside = sorted((r["x"], r["n"]) for r in values.where((x >= F.lit(lo)) & (x <= F.lit(hi))).collect())
        ends = list(accumulate(n for _, n in inside))
        return {r: float(inside[bisect_right(ends, r - below)][0]) for r in ranks}
    found: dict[int, float] = {}
    groups: dict[tuple, list[int]] = {}
    for rank, where in _locate(values, ranks, lo, hi, below, bins).items():
        groups.setdefault(where, []).append(rank)
    for (blo, bhi, bbelow, bn), rs in groups.items():
        found.update(_select(values, rs, blo, bhi, bbelow, bn, fetch_limit, bins))
    return found


def exact_quantiles(df: DataFrame, column: str, probs, fetch_limit: int = FETCH_LIMIT,
                    bins: int = BINS, counts: str | None = None) -> tuple[int, list[float | None]]:
    """(n, quantiles) of the finite values of ``column`` (NULL, NaN and infinities dropped).

    The p-quantile is taken at 0-based position p * (n - 1) of the sorted
    values, interpolating linearly between neighbours.  ``counts`` names a
    column that says how often each row's value occurs.
    """
    values = (
        df.select(F.col(column).cast("double").alias("x"), (F.lit(1) if counts is None else F.col(counts)).cast("long").alias("n"))
        .where(is_finite(F.col("x")))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        stats = values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
        n = int(stats["n"])
        if n == 0:
            return 0, [None for _ in probs]
        positions = [p * (n - 1) for p in probs]
        ranks = sorted({r for pos in positions for r in (math.floor(pos), min(math.floor(pos) + 1, n - 1))})
        at = _select(values, ranks, float(stats["lo"]), float(stats["hi"]), 0, n, fetch_limit, bins)
        out = []
        for pos in positions:
            r = math.floor(pos)
            frac = pos - r
            v = at[r]
            if frac > 0 and r + 1 < n:
                v = v + (at[r + 1] - v) * frac
            out.append(v)
        return n, out
    finally:
        values.unpersist()
