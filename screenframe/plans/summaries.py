"""Summary jobs: per-gene, per-model, per-pair and per-lineage score statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.functions.cells import is_finite
from screenframe.operators import summaries
from screenframe.plans.effects import enriched_rows
from screenframe.plans.screen import SCREEN_TABLES_SQL, Screen


def gene_coverage_of(catalog: DataFrame, files: DataFrame, effects: DataFrame) -> DataFrame:
    """Per header symbol: files, genome-wide files, models and rows with a finite score."""
    headed = catalog.join(files.select("file_id", "release"), "file_id")
    per_header = headed.groupBy("gene_symbol").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count_distinct(F.when(F.col("release").isNotNull(), F.col("file_id"))).alias("n_genome_wide"),
    )
    measured = (
        effects.where(is_finite(F.col("dependency_score")))
        .groupBy("gene_symbol")
        .agg(F.count_distinct("model_id").alias("n_models"), F.count(F.lit(1)).alias("n_finite"))
    )
    return per_header.join(measured, "gene_symbol", "left").select(
        "gene_symbol",
        "n_files",
        "n_genome_wide",
        F.coalesce("n_models", F.lit(0)).alias("n_models"),
        F.coalesce("n_finite", F.lit(0)).alias("n_finite"),
    )


# -- jobs over a data folder ---------------------------------------------------


def gene_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: counts, missing values, range, mean and spread of its scores."""
    screen = Screen(spark, data_dir)
    s = summaries.gene_score_summary(screen.effects, screen.by_model(summaries.models_per_gene))
    return s.select("gene_symbol", "n_models", "n_rows", "n_null", "n_nan",
                    "min_score", "max_score", "mean_score", "sd_score")


def model_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: counts, missing values, range, mean and spread of its scores."""
    screen = Screen(spark, data_dir)
    s = summaries.with_file_counts(screen.by_model(summaries.model_score_summary), screen.screened)
    return s.select("model_id", "n_genes", "n_files", "n_rows", "n_null", "n_nan",
                    "min_score", "max_score", "mean_score", "sd_score")


def essential_fraction_by_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene, the share of its finite scores at or below -1.0."""
    return summaries.essential_share(Screen(spark, data_dir).effects, ["gene_symbol"])


def essential_fraction_by_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lineage and gene, the share of finite scores at or below -1.0."""
    return summaries.essential_share(enriched_rows(Screen(spark, data_dir)), ["OncotreeLineage", "gene_symbol"])


def essential_count_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, how many genes it depends on (per-gene mean at or below -1.0)."""
    return Screen(spark, data_dir).by_model(summaries.essential_count_by_model)


def consolidate_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per model and gene from all replicate lines and repeated screens."""
    return Screen(spark, data_dir).by_model(summaries.pair_means).select(
        "model_id", "gene_symbol", "n_obs", "n_files", "n_finite", "mean_score"
    )


def replicate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far replicate measurements of one model and gene disagree."""
    return Screen(spark, data_dir).by_model(summaries.replicate_spread)


def lineage_gene_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of every gene within every lineage."""
    return summaries.lineage_gene_means(enriched_rows(Screen(spark, data_dir)))


def gene_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: in how many current files, genome-wide files and distinct models it was measured."""
    screen = Screen(spark, data_dir)
    return gene_coverage_of(screen.catalog, screen.effect_files, screen.effects)


# -- reference SQL (DuckDB) ----------------------------------------------------

_FINITE = "CASE WHEN NOT isnan(dependency_score) AND NOT isinf(dependency_score) THEN dependency_score END"

GENE_SCORE_SUMMARY_SQL = SCREEN_TABLES_SQL + f"""
SELECT gene_symbol, count(DISTINCT model_id) AS n_models, count(*) AS n_rows,
       count(*) FILTER (WHERE dependency_score IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(dependency_score)) AS n_nan,
       min({_FINITE}) AS min_score, max({_FINITE}) AS max_score, avg({_FINITE}) AS mean_score,
       stddev_samp({_FINITE}) AS sd_score
FROM effects GROUP BY gene_symbol
"""

MODEL_SCORE_SUMMARY_SQL = SCREEN_TABLES_SQL + f"""
SELECT model_id, count(DISTINCT gene_symbol) AS n_genes, count(DISTINCT file_id) AS n_files, count(*) AS n_rows,
       count(*) FILTER (WHERE dependency_score IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(dependency_score)) AS n_nan,
       min({_FINITE}) AS min_score, max({_FINITE}) AS max_score, avg({_FINITE}) AS mean_score,
       stddev_samp({_FINITE}) AS sd_score
FROM effects GROUP BY model_id
"""

ESSENTIAL_FRACTION_BY_GENE_SQL = SCREEN_TABLES_SQL + f"""
SELECT gene_symbol, count({_FINITE}) AS n_finite, count(*) FILTER (WHERE {_FINITE} <= -1.0) AS n_essential,
       CASE WHEN count({_FINITE}) > 0 THEN (count(*) FILTER (WHERE {_FINITE} <= -1.0)) / count({_FINITE}) END AS fraction
FROM effects GROUP BY gene_symbol
"""

ESSENTIAL_FRACTION_BY_LINEAGE_SQL = SCREEN_TABLES_SQL + f"""
SELECT OncotreeLineage, gene_symbol, count({_FINITE}) AS n_finite,
       count(*) FILTER (WHERE {_FINITE} <= -1.0) AS n_essential,
       CASE WHEN count({_FINITE}) > 0 THEN (count(*) FILTER (WHERE {_FINITE} <= -1.0)) / count({_FINITE}) END AS fraction
FROM enriched GROUP BY OncotreeLineage, gene_symbol
"""

ESSENTIAL_COUNT_BY_MODEL_SQL = SCREEN_TABLES_SQL + """
SELECT model_id, count(*) AS n_genes, count(*) FILTER (WHERE m <= -1.0) AS n_essential,
       (count(*) FILTER (WHERE m <= -1.0)) / count(*) AS fraction
FROM (SELECT model_id, gene_symbol, avg(dependency_score) AS m FROM finite GROUP BY ALL) GROUP BY model_id
"""

CONSOLIDATE_REPLICATES_SQL = SCREEN_TABLES_SQL + f"""
SELECT model_id, gene_symbol, count(*) AS n_obs, count(DISTINCT file_id) AS n_files,
       count({_FINITE}) AS n_finite, avg({_FINITE}) AS mean_score
FROM effects GROUP BY model_id, gene_symbol
"""

REPLICATE_SPREAD_SQL = SCREEN_TABLES_SQL + """
SELECT model_id, gene_symbol, count(*) AS n_finite, min(dependency_score) AS min_score,
       max(dependency_score) AS max_score, max(dependency_score) - min(dependency_score) AS spread,
       stddev_samp(dependency_score) AS sd_score
FROM finite GROUP BY model_id, gene_symbol HAVING count(*) >= 2
"""

LINEAGE_GENE_MEANS_SQL = SCREEN_TABLES_SQL + f"""
SELECT OncotreeLineage, gene_symbol, count(DISTINCT model_id) AS n_models, count({_FINITE}) AS n_finite,
       avg({_FINITE}) AS mean_score
FROM enriched GROUP BY OncotreeLineage, gene_symbol
"""

GENE_COVERAGE_SQL = SCREEN_TABLES_SQL + """
SELECT h.gene_symbol, h.n_files, h.n_genome_wide, coalesce(m.n_models, 0) AS n_models, coalesce(m.n_finite, 0) AS n_finite
FROM (SELECT gene_symbol, count(DISTINCT file_id) AS n_files,
             count(DISTINCT file_id) FILTER (WHERE release IS NOT NULL) AS n_genome_wide
      FROM catalog JOIN cur USING (file_id) GROUP BY gene_symbol) h
LEFT JOIN (SELECT gene_symbol, count(DISTINCT model_id) AS n_models, count(*) AS n_finite FROM finite GROUP BY gene_symbol) m
  ON h.gene_symbol = m.gene_symbol
"""
