"""Rankings: global top-k and top-k per group.

Per-group top-k is a ``row_number() <= k`` filter over a window.  Spark plans
that with a partial group limit before the shuffle (each map task keeps at
most k rows per group) and a final one after it, so a hot group reaches the
final sort as at most k rows per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenframe.config import TOP_K


def mean_by_gene(effects: DataFrame, score: str = "dependency_score") -> DataFrame:
    """Mean of the non-NULL scores per gene_symbol (NaN if any is NaN, NULL if none)."""
    return effects.groupBy("gene_symbol").agg(F.avg(score).alias("avg_score"))


def lowest(df: DataFrame, order: Sequence[Column], k: int = TOP_K) -> DataFrame:
    """The k first rows by ``order`` (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def lowest_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int = TOP_K,
    rank: str = "result_rank",
) -> DataFrame:
    """The k first rows of every group by ``order``, numbered from 1 in ``rank``."""
    by_group = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(by_group))
    return ranked.where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("int"))


def essential_genes(effects: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k genes with the lowest mean score; NaN after numbers, NULL last, ties by symbol."""
    means = mean_by_gene(effects)
    return lowest(means, [F.asc_nulls_last("avg_score"), F.asc("gene_symbol")], k)
