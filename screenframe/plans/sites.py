"""Comparing the delivering sites by the control line that all of them screen.

A file's site is the first folder of its path.  Delivered files and the
release archive count together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenframe.config import CONTROL_MODEL, ESSENTIAL_THRESHOLD, TOP_K
from screenframe.functions.cells import is_finite, parse_cell
from screenframe.operators.ranking import lowest_per_group
from screenframe.plans.screen import Screen, both_listings_sql
from screenframe.sources import matrix


def _site_files(screen: Screen) -> DataFrame:
    return screen.effect_files.select("file_id", F.substring_index("path", "/", 1).alias("site"), "release")


def control_scores(screen: Screen, control: str = CONTROL_MODEL) -> DataFrame:
    """The control line's effect rows: site, release, gene_symbol, dependency_score.  No other line is split into cells."""
    cells = matrix.long_cells(screen.parsed.where(F.col("model_id") == control))
    return cells.join(_site_files(screen), "file_id").select("site", "release", "gene_symbol", "dependency_score")


def _line_counts(screen: Screen, threshold: float) -> DataFrame:
    """Effect rows and essential scores per site, file and model, counted within the lines."""
    essential = F.filter("cells", lambda cell: parse_cell(cell) <= threshold)
    lines = screen.parsed.select("file_id", "model_id", matrix.kept_values().alias("cells"))
    counted = lines.select("file_id", "model_id", F.size("cells").alias("n"), F.size(essential).alias("essential"))
    per_model = counted.groupBy("file_id", "model_id").agg(F.sum("n").alias("n_rows"), F.sum("essential").alias("n_essential"))
    return per_model.where("n_rows > 0").join(_site_files(screen).drop("release"), "file_id")


def compare_sites(screens: dict[str, Screen], k: int = TOP_K, threshold: float = ESSENTIAL_THRESHOLD) -> DataFrame:
    """Per site its row, model and essential-score counts, and its ``k`` genes with the lowest mean score of the control line.

    Genes that the control line lacks rank last, so a site without the
    control still shows its genes, with a NULL score.
    """
    per_file = reduce(DataFrame.unionByName, (
        _line_counts(screen, threshold).withColumn("listing", F.lit(listing)) for listing, screen in screens.items()
    )).checkpoint()
    per_model = per_file.groupBy("site", "model_id").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_essential").alias("n_essential"))
    totals = per_model.groupBy("site").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_models"), F.sum("n_essential").alias("n_essential")
    )

    measured = per_file.select("listing", "file_id", "site").distinct()
    genes = reduce(DataFrame.unionByName, (
        screen.headers.join(measured.where(F.col("listing") == listing), "file_id").select("site", F.explode("symbols").alias("gene_symbol"))
        for listing, screen in screens.items()
    )).distinct()
    control = reduce(DataFrame.unionByName, map(control_scores, screens.values()))
    means = control.groupBy("site", "gene_symbol").agg(F.avg("dependency_score").alias("control_score"))
    ranked = lowest_per_group(
        genes.join(means, ["site", "gene_symbol"], "left"), ["site"], [F.asc_nulls_last("control_score"), F.asc("gene_symbol")], k
    )
    return ranked.join(totals, "site").select("site", "result_rank", "gene_symbol", "control_score", "n_rows", "n_models", "n_essential")


def drift(scores: DataFrame) -> DataFrame:
    """Mean control score per gene, site and release, against the other sites and against the site's release before."""
    means = scores.where(is_finite(F.col("dependency_score"))).groupBy("gene_symbol", "site", "release").agg(
        F.count(F.lit(1)).alias("n_finite"), F.avg("dependency_score").alias("mean_score")
    )
    sites = Window.partitionBy("gene_symbol", "release")
    others = (F.sum("mean_score").over(sites) - F.col("mean_score")) / F.nullif(F.count(F.lit(1)).over(sites) - 1, F.lit(0))
    # Rows without a release stand apart, so that none is taken for an earlier release.
    history = Window.partitionBy("gene_symbol", "site", F.col("release").isNull()).orderBy("release")
    change = F.col("mean_score") - F.lag("mean_score").over(history)
    return means.select("*", (F.col("mean_score") - others).alias("site_gap"), change.alias("release_change"))


# -- jobs over a data folder ---------------------------------------------------


def effect_table_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every site and its most essential genes on the shared control line."""
    return compare_sites(Screen.with_archive(spark, data_dir))


def control_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the control line's scores differ between sites and between releases, gene by gene."""
    return drift(reduce(DataFrame.unionByName, map(control_scores, Screen.with_archive(spark, data_dir).values())))


# -- reference SQL (DuckDB) ----------------------------------------------------

_SITE_EFFECTS = "WITH " + both_listings_sql(
    "site_effects",
    "SELECT split_part(path, '/', 1) AS site, release, model_id, gene_symbol, dependency_score FROM effects JOIN cur USING (file_id)",
)

EFFECT_TABLE_BY_SITE_SQL = _SITE_EFFECTS + """,
totals AS (
  SELECT site, count(*) AS n_rows, count(DISTINCT model_id) AS n_models, count(*) FILTER (WHERE dependency_score <= -1.0) AS n_essential
  FROM site_effects GROUP BY site
),
ranked AS (
  SELECT site, gene_symbol, avg(dependency_score) FILTER (WHERE model_id = 'MDL-0000007') AS control_score,
         row_number() OVER (PARTITION BY site ORDER BY control_score NULLS LAST, gene_symbol) AS result_rank
  FROM site_effects GROUP BY site, gene_symbol
)
SELECT site, CAST(result_rank AS INTEGER) AS result_rank, gene_symbol, control_score, n_rows, n_models, n_essential
FROM ranked JOIN totals USING (site) WHERE result_rank <= 10
"""

CONTROL_MODEL_DRIFT_SQL = _SITE_EFFECTS + """,
means AS (
  SELECT gene_symbol, site, release, count(*) AS n_finite, avg(dependency_score) AS mean_score
  FROM site_effects WHERE model_id = 'MDL-0000007' AND isfinite(dependency_score) GROUP BY ALL
),
others AS (
  SELECT a.gene_symbol, a.site, a.release, avg(b.mean_score) AS mean_score
  FROM means a JOIN means b ON a.gene_symbol = b.gene_symbol AND a.release IS NOT DISTINCT FROM b.release AND a.site <> b.site GROUP BY ALL
),
earlier AS (
  SELECT a.gene_symbol, a.site, a.release, arg_max(b.mean_score, b.release) AS mean_score
  FROM means a JOIN means b ON a.gene_symbol = b.gene_symbol AND a.site = b.site AND b.release < a.release GROUP BY ALL
)
SELECT m.*, m.mean_score - o.mean_score AS site_gap, m.mean_score - e.mean_score AS release_change
FROM means m
LEFT JOIN others o ON m.gene_symbol = o.gene_symbol AND m.site = o.site AND m.release IS NOT DISTINCT FROM o.release
LEFT JOIN earlier e ON m.gene_symbol = e.gene_symbol AND m.site = e.site AND m.release = e.release
"""
