"""Score distributions: equal-width histograms, automatic bins and Gaussian kernel density.

Scalar statistics (count, range, spread, quartiles) are one aggregate each
and travel to the driver as numbers; the per-value work (binning, kernel
sums) works on the distinct scores and their counts, so a score that occurs a
million times is weighted, not repeated.  The kernel density is one pass in
which each task adds its values' contributions at the grid points within
reach with NumPy, so no value is ever paired with the grid in rows.
"""

from __future__ import annotations

import math
from contextlib import contextmanager

import numpy as np
import pandas as pd

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.functions.cells import is_finite
from screenframe.operators.quantiles import exact_quantiles

HIST_BINS = 50
DENSITY_POINTS = 200
# Beyond this many bandwidths a Gaussian kernel is exactly 0 in double precision.
KERNEL_REACH = 39.0


@contextmanager
def counted_scores(df: DataFrame, column: str = "dependency_score"):
    """The finite values of ``column``, each once (``x``) with how often it occurs (``n``).

    Kept (memory, then disk) inside the block, because every distribution
    makes several passes over them; a lost executor recomputes its part from
    lineage.  Scores have few decimals, so the distinct ones are far fewer.
    """
    x = F.col(column)
    counted = df.where(is_finite(x)).groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield counted
    finally:
        counted.unpersist()


def value_stats(counted: DataFrame) -> tuple[int, float | None, float | None]:
    """Count, minimum and maximum."""
    return tuple(counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.min("x"), F.max("x")).first())


def sample_deviation(counted: DataFrame, n: int) -> float | None:
    """The sample standard deviation, from the squared distances to the mean; None for fewer than two values."""
    if n < 2:
        return None
    mean = counted.agg(F.sum(F.col("x") * F.col("n"))).first()[0] / n
    return math.sqrt(counted.agg(F.sum(F.pow(F.col("x") - F.lit(mean), F.lit(2)) * F.col("n"))).first()[0] / (n - 1))


def bin_index(x: Column, lo: float, width: float, k: int) -> Column:
    """Bin of value x: min(floor((x - lo) / width), k - 1); bin 0 when width is 0."""
    if width == 0:
        return F.lit(0)
    return F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(k - 1)).cast("int")


def bin_counts(counted: DataFrame, k: int, lo: float, width: float) -> list[int]:
    """How many values each of the k bins holds."""
    found = counted.groupBy(bin_index(F.col("x"), lo, width, k).alias("bin")).agg(F.sum("n").alias("n")).collect()
    counts = {r["bin"]: r["n"] for r in found}
    return [counts.get(b, 0) for b in range(k)]


def score_histogram(df: DataFrame, k: int = HIST_BINS, column: str = "dependency_score") -> DataFrame:
    """k equal bins over [min, max] of the finite scores, empty bins included; no values, no rows."""
    with counted_scores(df, column) as counted:
        n, lo, hi = value_stats(counted)
        if n == 0:
            rows = []
        elif lo == hi:
            rows = [(0, lo, hi, n)]
        else:
            width = (hi - lo) / k
            rows = [(b, lo + b * width, lo + (b + 1) * width, c) for b, c in enumerate(bin_counts(counted, k, lo, width))]
    return df.sparkSession.createDataFrame(rows, "bin INT, lo_edge DOUBLE, hi_edge DOUBLE, n BIGINT")


def score_histogram_by(df: DataFrame, key: str, k: int = HIST_BINS, column: str = "dependency_score",
                       bins_from: DataFrame | None = None) -> DataFrame:
    """Histograms per ``key`` value on one shared set of bins (from ``bins_from``, default ``df``)."""
    source = bins_from if bins_from is not None else df
    st = source.where(is_finite(F.col(column))).agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    spark = df.sparkSession
    if st["lo"] is None:
        return spark.createDataFrame([], f"{key} STRING, bin INT, lo_edge DOUBLE, hi_edge DOUBLE, n BIGINT")
    lo, hi = float(st["lo"]), float(st["hi"])
    width = (hi - lo) / k
    k_eff = 1 if lo == hi else k
    values = df.select(key, F.col(column).alias("x")).where(is_finite(F.col("x")))
    counts = values.groupBy(key, bin_index(F.col("x"), lo, width, k_eff).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = values.select(key).distinct().select(key, F.explode(F.sequence(F.lit(0), F.lit(k_eff - 1))).alias("bin"))
    hi_edge = F.lit(hi) if lo == hi else F.lit(lo) + (grid["bin"] + 1) * F.lit(width)
    cond = grid[key].eqNullSafe(counts[key]) & (grid["bin"] == counts["bin"])
    return grid.join(counts, cond, "left").select(
        grid[key].alias(key),
        grid["bin"].cast("int").alias("bin"),
        (F.lit(lo) + grid["bin"] * F.lit(width)).alias("lo_edge"),
        hi_edge.alias("hi_edge"),
        F.coalesce(counts["n"], F.lit(0)).alias("n"),
    )


def _kernel_partials(points: list[float], h: float):
    grid = np.asarray(points, dtype="float64")

    def run(batches):
        total = np.zeros(len(grid))
        for pdf in batches:
            pdf = pdf.sort_values("x")
            x, n = pdf["x"].to_numpy(dtype="float64"), pdf["n"].to_numpy(dtype="float64")
            first = np.searchsorted(x, grid - KERNEL_REACH * h)
            end = np.searchsorted(x, grid + KERNEL_REACH * h, side="right")
            for i, point in enumerate(grid):
                z = (point - x[first[i]:end[i]]) / h
                total[i] += np.exp(-0.5 * z * z) @ n[first[i]:end[i]]
        yield pd.DataFrame({"point": np.arange(len(grid)), "total": total})

    return run


def kernel_means(counted: DataFrame, n: int, points: list[float]) -> list[float | None]:
    """The Gaussian kernel density (Scott's bandwidth) of the n values at each point; None where they don't vary.

    One pass: every task adds up its batches with NumPy and returns one row
    per point, and Spark adds the rows of all tasks.
    """
    sd = sample_deviation(counted, n)
    if not sd:
        return [None] * len(points)
    h = sd * n ** (-0.2)
    partials = counted.mapInPandas(_kernel_partials(points, h), "point INT, total DOUBLE")
    sums = {r["point"]: r["total"] for r in partials.groupBy("point").agg(F.sum("total").alias("total")).collect()}
    return [sums[i] / (n * h * math.sqrt(2.0 * math.pi)) for i in range(len(points))]


def score_density(df: DataFrame, m: int = DENSITY_POINTS, column: str = "dependency_score") -> DataFrame:
    """Gaussian kernel density on m even points from min to max; no rows unless the scores vary."""
    with counted_scores(df, column) as counted:
        n, lo, hi = value_stats(counted)
        grid = [] if n < 2 or lo == hi else [lo + i * (hi - lo) / (m - 1) for i in range(m)]
        rows = list(zip(range(m), grid, kernel_means(counted, n, grid))) if grid else []
    return df.sparkSession.createDataFrame(rows, "point INT, grid_x DOUBLE, density DOUBLE")


def auto_bins(n: int, lo: float, hi: float, q1: float, q3: float) -> tuple[int, float]:
    """(k, width): the smaller of the Sturges and Freedman-Diaconis widths, Sturges when IQR = 0."""
    sturges = (hi - lo) / (math.log2(n) + 1)
    iqr = q3 - q1
    width = sturges if iqr == 0 else min(sturges, 2 * iqr * n ** (-1 / 3))
    if width <= 0:
        return 1, 0.0
    k = max(1, math.ceil((hi - lo) / width))
    return k, (hi - lo) / k


def score_distribution(df: DataFrame, column: str = "dependency_score") -> DataFrame:
    """Histogram with automatic bins plus the kernel density at each bin centre."""
    schema = "bin INT, lo DOUBLE, hi DOUBLE, n BIGINT, density DOUBLE"
    with counted_scores(df, column) as counted:
        n, lo, hi = value_stats(counted)
        if n == 0:
            return df.sparkSession.createDataFrame([], schema)
        _, (q1, q3) = exact_quantiles(counted, "x", [0.25, 0.75], counts="n")
        k, width = auto_bins(n, lo, hi, q1, q3)
        edges = [(lo + b * width, lo + (b + 1) * width if b < k - 1 else hi) for b in range(k)]
        density = kernel_means(counted, n, [(a + b) / 2 for a, b in edges])
        rows = [(b, *edges[b], count, density[b]) for b, count in enumerate(bin_counts(counted, k, lo, width))]
    return df.sparkSession.createDataFrame(rows, schema)
