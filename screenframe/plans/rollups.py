"""Essential genes at every level of the tumour classification, in one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.config import ESSENTIAL_THRESHOLD, LINEAGE_COLUMNS
from screenframe.functions.cells import finite_or_null
from screenframe.plans.effects import enriched_rows
from screenframe.plans.screen import SCREEN_TABLES_SQL, Screen


def at_all_levels(rows: DataFrame) -> DataFrame:
    """Each row once for every level: with all lineage columns (3), without the last ones, and with none (0)."""
    keys = [
        F.struct(F.lit(level).alias("level"), *((F.col(c) if i < level else F.lit(None).cast("string")).alias(c) for i, c in enumerate(LINEAGE_COLUMNS)))
        for level in range(len(LINEAGE_COLUMNS) + 1)
    ]
    return rows.select(F.inline(F.array(*keys)), *(c for c in rows.columns if c not in LINEAGE_COLUMNS))


def essential_rollup_of(enriched: DataFrame, threshold: float = ESSENTIAL_THRESHOLD) -> DataFrame:
    """Per level and group: distinct models, genes with a finite score, and those whose mean is at or below ``threshold``.

    Scores are summed per subtype and gene first, so that only these sums are
    repeated for the levels, not the effect rows.
    """
    keys = ["level", *LINEAGE_COLUMNS]
    score = finite_or_null(F.col("dependency_score"))
    sums = enriched.groupBy(*LINEAGE_COLUMNS, "gene_symbol").agg(F.sum(score).alias("total"), F.count(score).alias("n"))
    genes = at_all_levels(sums).groupBy(*keys, "gene_symbol").agg((F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("mean"))
    models = at_all_levels(enriched.select(*LINEAGE_COLUMNS, "model_id").distinct()).distinct()
    counted = genes.groupBy(*keys).agg(
        F.lit(0).alias("n_models"), F.count(F.when(F.col("gene_symbol").isNotNull(), F.col("mean"))).alias("n_genes"),
        F.count_if(F.col("gene_symbol").isNotNull() & (F.col("mean") <= threshold)).alias("n_essential"),
    )
    screened = models.groupBy(*keys).agg(F.count("model_id").alias("n_models"), F.lit(0).alias("n_genes"), F.lit(0).alias("n_essential"))
    return counted.unionByName(screened).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("n_models", "n_genes", "n_essential")))


def essential_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many genes the models of each subtype, disease and lineage depend on, with subtotals and a grand total."""
    return essential_rollup_of(enriched_rows(Screen(spark, data_dir)))


ESSENTIAL_ROLLUP_SQL = SCREEN_TABLES_SQL + """
, levels AS (
  SELECT l AS level, CASE WHEN l >= 1 THEN OncotreeLineage END AS OncotreeLineage, CASE WHEN l >= 2 THEN OncotreePrimaryDisease END AS OncotreePrimaryDisease,
         CASE WHEN l = 3 THEN OncotreeSubtype END AS OncotreeSubtype, model_id, gene_symbol, dependency_score
  FROM enriched, (VALUES (0), (1), (2), (3)) AS v(l)
),
means AS (
  SELECT level, OncotreeLineage, OncotreePrimaryDisease, OncotreeSubtype, gene_symbol,
         avg(dependency_score) FILTER (WHERE isfinite(dependency_score)) AS mean, list(DISTINCT model_id) AS models
  FROM levels GROUP BY ALL
)
SELECT level, OncotreeLineage, OncotreePrimaryDisease, OncotreeSubtype, len(list_distinct(flatten(list(models)))) AS n_models,
       count(mean) AS n_genes, count(*) FILTER (WHERE mean <= -1.0) AS n_essential
FROM means GROUP BY ALL
"""
