"""Grouped score summaries over effect rows (and enriched rows).

All are single ``groupBy`` aggregations, combined map-side before the
shuffle, so a hot model or gene is summed by every map task instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.config import ESSENTIAL_THRESHOLD
from screenframe.functions.cells import finite_or_null, is_finite



def _fraction(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def _score() -> Column:
    return F.col("dependency_score")


def _finite_stats(score: Column | None = None) -> list[Column]:
    score = _score() if score is None else score
    finite = finite_or_null(score)
    return [
        F.min(finite).alias("min_score"),
        F.max(finite).alias("max_score"),
        F.avg(finite).alias("mean_score"),
        F.stddev_samp(finite).alias("sd_score"),
    ]


def _counts(score: Column | None = None) -> list[Column]:
    score = _score() if score is None else score
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(score.isNull()).alias("n_null"),
        F.count_if(F.isnan(score)).alias("n_nan"),
    ]


def models_per_gene(effects: DataFrame) -> DataFrame:
    """Per gene_symbol: n_models.  Counts of different models can be added up."""
    return effects.groupBy("gene_symbol").agg(F.count_distinct("model_id").alias("n_models"))


def gene_score_summary(effects: DataFrame, models: DataFrame) -> DataFrame:
    """Per gene_symbol: models, rows, NULL and NaN counts, finite min/max/mean/sd.

    ``models`` has the rows of ``models_per_gene``, apart because a distinct
    count over the effect rows would shuffle them all.
    """
    scores = effects.groupBy("gene_symbol").agg(*_counts(), *_finite_stats())
    return scores.join(models.groupBy("gene_symbol").agg(F.sum("n_models").alias("n_models")), "gene_symbol")


def model_score_summary(effects: DataFrame) -> DataFrame:
    """Per model_id: genes, rows, NULL and NaN counts, finite min/max/mean/sd."""
    return effects.groupBy("model_id").agg(F.count_distinct("gene_symbol").alias("n_genes"), *_counts(), *_finite_stats())


def with_file_counts(scores: DataFrame, screened: DataFrame) -> DataFrame:
    """Adds n_files to rows per model.

    Files are counted on ``screened`` (one row per file and model), as a second
    distinct count over the effect rows would multiply them all.
    """
    return scores.join(screened.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_files")), "model_id")


def essential_share(df: DataFrame, keys: Sequence[str], threshold: float = ESSENTIAL_THRESHOLD) -> DataFrame:
    """Per key: finite scores, those at or below ``threshold``, and their share."""
    finite = is_finite(_score())
    return (
        df.groupBy(*keys)
        .agg(
            F.count_if(finite).alias("n_finite"),
            F.count_if(finite & (_score() <= F.lit(threshold))).alias("n_essential"),
        )
        .withColumn("fraction", _fraction(F.col("n_essential"), F.col("n_finite")))
    )


def pair_means(effects: DataFrame) -> DataFrame:
    """Per (model_id, gene_symbol): observations, files, finite scores and their mean."""
    return effects.groupBy("model_id", "gene_symbol").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_distinct("file_id").alias("n_files"),
        F.count_if(is_finite(_score())).alias("n_finite"),
        F.avg(finite_or_null(_score())).alias("mean_score"),
    )


def essential_count_by_model(effects: DataFrame, threshold: float = ESSENTIAL_THRESHOLD) -> DataFrame:
    """Per model: pairs with a finite mean, those at or below ``threshold``, and their share."""
    means = effects.groupBy("model_id", "gene_symbol").agg(F.avg(finite_or_null(_score())).alias("m"))
    m = F.col("m")
    return (
        means.where(m.isNotNull())
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("n_genes"), F.count_if(m <= F.lit(threshold)).alias("n_essential"))
        .withColumn("fraction", F.col("n_essential") / F.col("n_genes"))
    )


def replicate_spread(effects: DataFrame) -> DataFrame:
    """Pairs measured at least twice (finite scores): range, spread and sample sd."""
    finite = effects.where(is_finite(_score()))
    return (
        finite.groupBy("model_id", "gene_symbol")
        .agg(
            F.count(F.lit(1)).alias("n_finite"),
            F.min(_score()).alias("min_score"),
            F.max(_score()).alias("max_score"),
            F.stddev_samp(_score()).alias("sd_score"),
        )
        .where(F.col("n_finite") >= 2)
        .select(
            "model_id",
            "gene_symbol",
            "n_finite",
            "min_score",
            "max_score",
            (F.col("max_score") - F.col("min_score")).alias("spread"),
            "sd_score",
        )
    )


def lineage_gene_means(enriched: DataFrame) -> DataFrame:
    """Per (lineage, gene): distinct models, finite scores and their mean."""
    return enriched.groupBy("OncotreeLineage", "gene_symbol").agg(
        F.count_distinct("model_id").alias("n_models"),
        F.count_if(is_finite(_score())).alias("n_finite"),
        F.avg(finite_or_null(_score())).alias("mean_score"),
    )
