"""Distribution jobs: histograms, kernel density, quantiles, previews and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.functions.cells import is_finite
from screenframe.operators import distribution as dist
from screenframe.plans.effects import enriched_rows
from screenframe.plans.screen import SCREEN_TABLES_SQL, Screen

PREVIEW_ROWS = 50_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
# Rank accuracy of the approximate quantiles: error at most n / 1000.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def preview(effects: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any n scores (NULLs included) for a quick local look; not a random sample."""
    return effects.select("dependency_score").limit(n)


def sample_rows(cells: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each effect row kept independently with probability ``fraction``.

    The coin of a row is a hash of the seed and the row's position (file,
    line, column), so a rerun with the same seed keeps the same rows however
    the data is partitioned.
    """
    h = F.xxhash64(F.lit(seed), "file_id", "line_no", "gene_pos")
    unit = (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    return cells.where(unit < F.lit(fraction)).select(
        "file_id", "model_id", "gene_symbol", "entrez_id", "dependency_score"
    )


def approx_gene_quantiles_of(effects: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and median of every gene's finite scores, exact finite counts."""
    score = F.col("dependency_score")
    finite = F.when(is_finite(score), score)
    q = F.percentile_approx(finite, [0.25, 0.5, 0.75], accuracy)
    return effects.groupBy("gene_symbol").agg(F.count(finite).alias("n_finite"), q.alias("q")).select(
        "gene_symbol", "n_finite",
        F.get("q", 0).alias("q25"), F.get("q", 1).alias("median"), F.get("q", 2).alias("q75"),
    )


def approx_distinct_models_of(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per lineage: exact row count and a HyperLogLog++ estimate of distinct models."""
    return enriched.groupBy("OncotreeLineage").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("model_id", rsd).alias("approx_models"),
    )


# -- jobs over a data folder ---------------------------------------------------


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of all finite scores in 50 equal-width bins over the observed range."""
    return dist.score_histogram(Screen(spark, data_dir).effects)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of all finite scores on 200 even points."""
    return dist.score_density(Screen(spark, data_dir).effects)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-bin histogram of all finite scores with the density at each bin centre."""
    return dist.score_distribution(Screen(spark, data_dir).effects)


def score_histogram_by_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-lineage histograms on the shared 50 bins of all finite scores."""
    screen = Screen(spark, data_dir)
    return dist.score_histogram_by(enriched_rows(screen), "OncotreeLineage", bins_from=screen.effects)


def preview_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 50,000 dependency scores."""
    return preview(Screen(spark, data_dir).effects)


def sample_effect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of the effect rows."""
    return sample_rows(Screen(spark, data_dir).cells)


def approx_gene_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of every gene's scores."""
    return approx_gene_quantiles_of(Screen(spark, data_dir).effects)


def approx_distinct_models_per_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct models per lineage in the enriched rows."""
    return approx_distinct_models_of(enriched_rows(Screen(spark, data_dir)))


# -- reference SQL (DuckDB) ----------------------------------------------------

SCORE_HISTOGRAM_SQL = SCREEN_TABLES_SQL + """
, st AS (SELECT min(dependency_score) AS lo, max(dependency_score) AS hi, (max(dependency_score) - min(dependency_score)) / 50 AS w FROM finite),
b AS (SELECT CASE WHEN st.w = 0 THEN 0 ELSE least(CAST(floor((dependency_score - st.lo) / st.w) AS INTEGER), 49) END AS bin
      FROM finite, st)
SELECT CAST(g.bin AS INTEGER) AS bin, st.lo + g.bin * st.w AS lo_edge,
       CASE WHEN st.w = 0 THEN st.hi ELSE st.lo + (g.bin + 1) * st.w END AS hi_edge,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n
FROM st, range(50) g(bin) WHERE st.lo IS NOT NULL AND (st.w > 0 OR g.bin = 0)
"""

SCORE_DENSITY_SQL = SCREEN_TABLES_SQL + """
, st AS (SELECT count(*) AS n, min(dependency_score) AS lo, max(dependency_score) AS hi,
                stddev_samp(dependency_score) * pow(count(*), -0.2) AS h FROM finite),
grid AS (SELECT CAST(i AS INTEGER) AS point, st.lo + i * (st.hi - st.lo) / 199 AS grid_x FROM st, range(200) r(i)
         WHERE st.n >= 2 AND st.h > 0)
SELECT g.point, g.grid_x, avg(exp(-pow((g.grid_x - f.dependency_score) / st.h, 2) / 2)) / (st.h * sqrt(2 * pi())) AS density
FROM grid g, finite f, st GROUP BY g.point, g.grid_x, st.h
"""

SCORE_HISTOGRAM_BY_LINEAGE_SQL = SCREEN_TABLES_SQL + """
, st AS (SELECT min(dependency_score) AS lo, max(dependency_score) AS hi, (max(dependency_score) - min(dependency_score)) / 50 AS w FROM finite),
rows AS (SELECT OncotreeLineage,
                CASE WHEN st.w = 0 THEN 0 ELSE least(CAST(floor((dependency_score - st.lo) / st.w) AS INTEGER), 49) END AS bin
         FROM enriched, st WHERE dependency_score IS NOT NULL AND NOT isnan(dependency_score) AND NOT isinf(dependency_score)),
lin AS (SELECT DISTINCT OncotreeLineage FROM rows),
counts AS (SELECT OncotreeLineage, bin, count(*) AS n FROM rows GROUP BY ALL)
SELECT l.OncotreeLineage, CAST(g.bin AS INTEGER) AS bin, st.lo + g.bin * st.w AS lo_edge,
       CASE WHEN st.w = 0 THEN st.hi ELSE st.lo + (g.bin + 1) * st.w END AS hi_edge, coalesce(c.n, 0) AS n
FROM lin l CROSS JOIN st CROSS JOIN range(50) g(bin)
LEFT JOIN counts c ON c.OncotreeLineage IS NOT DISTINCT FROM l.OncotreeLineage AND c.bin = g.bin
WHERE st.w > 0 OR g.bin = 0
"""

SCORE_DISTRIBUTION_SQL = SCREEN_TABLES_SQL + """
, st AS (SELECT count(*) AS n, min(dependency_score) AS lo, max(dependency_score) AS hi,
                quantile_cont(dependency_score, 0.75) - quantile_cont(dependency_score, 0.25) AS iqr,
                stddev_samp(dependency_score) * pow(count(*), -0.2) AS h FROM finite),
wd AS (SELECT *, CASE WHEN iqr = 0 THEN (hi - lo) / (log2(n) + 1)
                      ELSE least((hi - lo) / (log2(n) + 1), 2 * iqr * pow(n, -1.0 / 3)) END AS w0 FROM st WHERE n > 0),
k AS (SELECT *, CASE WHEN w0 > 0 THEN greatest(1, CAST(ceil((hi - lo) / w0) AS INTEGER)) ELSE 1 END AS k FROM wd),
kw AS (SELECT *, CASE WHEN w0 > 0 THEN (hi - lo) / k ELSE 0 END AS w FROM k),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + b * w AS blo, CASE WHEN b = k - 1 THEN hi ELSE lo + (b + 1) * w END AS bhi
         FROM kw, range(k) r(b)),
vals AS (SELECT CASE WHEN kw.w = 0 THEN 0 ELSE least(CAST(floor((dependency_score - kw.lo) / kw.w) AS INTEGER), kw.k - 1) END AS bin,
                dependency_score AS x FROM finite, kw)
SELECT b.bin, b.blo AS lo, b.bhi AS hi, (SELECT count(*) FROM vals v WHERE v.bin = b.bin) AS n,
       (SELECT avg(exp(-pow(((b.blo + b.bhi) / 2 - v.x) / kw.h, 2) / 2)) / (kw.h * sqrt(2 * pi())) FROM vals v) AS density
FROM bins b, kw
"""
