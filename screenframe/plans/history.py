"""Listing jobs: version history of delivered files, stale ledger paths, and
cell-level changes between a file's current and previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.config import GENE_EFFECT, MAX_BROADCAST_ROWS
from screenframe.operators.joins import broadcast_if_within
from screenframe.plans.screen import ALL_VERSIONS_TABLES_SQL, SCREEN_TABLES_SQL, Screen
from screenframe.sources import listing, matrix


def stale_ledger_entries_of(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Ledger paths equal to no listed path, with their record counts and latest record."""
    listed = files.select("path").distinct()
    gone = ledger.join(broadcast_if_within(listed, MAX_BROADCAST_ROWS), "path", "left_anti")
    return gone.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.max(F.struct("recorded_at", "modification_time")).alias("latest"),
    ).select("path", "n_records", "last_recorded_at", F.col("latest.modification_time").alias("last_modification_time"))


def version_cells(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Accepted cells of the given file versions: file_id, line_no, header, model_id, dependency_score."""
    headers = matrix.measured_headers(matrix.file_headers(lines, versions))
    cells = matrix.long_cells(matrix.parsed_lines(lines, headers))
    return cells.select("file_id", "line_no", "header", "model_id", "dependency_score")


def score_changes_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Cells that changed, appeared or disappeared between each path's current and previous version."""
    pairs = broadcast_if_within(listing.previous_versions(files, GENE_EFFECT), MAX_BROADCAST_ROWS)
    wanted = pairs.select(F.col("new_file_id").alias("file_id")).union(
        pairs.select(F.col("old_file_id").alias("file_id"))
    ).distinct()
    cells = version_cells(lines, wanted)
    key = ["path", "line_no", "header"]
    new = cells.join(pairs.select("path", F.col("new_file_id").alias("file_id")), "file_id").select(
        *key, F.col("model_id").alias("new_model"), F.col("dependency_score").alias("new_score"), F.lit(True).alias("in_new")
    )
    old = cells.join(pairs.select("path", F.col("old_file_id").alias("file_id")), "file_id").select(
        *key, F.col("model_id").alias("old_model"), F.col("dependency_score").alias("old_score"), F.lit(True).alias("in_old")
    )
    both = new.join(old, key, "full_outer")
    in_new = F.coalesce("in_new", F.lit(False))
    in_old = F.coalesce("in_old", F.lit(False))
    change = (
        F.when(in_new & in_old & ~F.col("old_score").eqNullSafe(F.col("new_score")), F.lit("changed"))
        .when(in_new & ~in_old, F.lit("added"))
        .when(in_old & ~in_new, F.lit("removed"))
    )
    return both.select(
        *key,
        F.coalesce("new_model", "old_model").alias("model_id"),
        "old_score",
        "new_score",
        change.alias("change"),
    ).where(F.col("change").isNotNull())


# -- jobs over a data folder ---------------------------------------------------


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file version with its place in its path's history."""
    return listing.version_history(Screen(spark, data_dir).files)


def stale_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh-ledger paths that no longer exist in the file listing."""
    s = Screen(spark, data_dir)
    return stale_ledger_entries_of(s.ledger, s.files)


def score_changes_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each re-delivered score file, the cells whose values changed, appeared or disappeared."""
    s = Screen(spark, data_dir)
    return score_changes_of(s.lines, s.files)


# -- reference SQL (DuckDB) ----------------------------------------------------

FILE_VERSION_HISTORY_SQL = SCREEN_TABLES_SQL + """
SELECT file_id, path, kind, modification_time, length,
       CAST(row_number() OVER w AS INTEGER) AS version,
       CAST(count(*) OVER (PARTITION BY path) AS INTEGER) AS n_versions,
       row_number() OVER w = count(*) OVER (PARTITION BY path) AS is_current,
       coalesce(row_number() OVER w > 1 AND modification_time < lag(modification_time) OVER w, false) AS restored
FROM versions WINDOW w AS (PARTITION BY path ORDER BY listed_at, file_id)
"""

STALE_LEDGER_ENTRIES_SQL = """
SELECT path, count(*) AS n_records, max(recorded_at) AS last_recorded_at,
       arg_max(modification_time, (recorded_at, modification_time)) AS last_modification_time
FROM refresh_ledger WHERE path NOT IN (SELECT path FROM screen_files) GROUP BY path
"""

SCORE_CHANGES_BETWEEN_VERSIONS_SQL = ALL_VERSIONS_TABLES_SQL + """
, ranked AS (
  SELECT file_id, path, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, file_id DESC) AS r,
         count(*) OVER (PARTITION BY path) AS n
  FROM versions WHERE kind = 'gene_effect'
),
pairs AS (SELECT a.path, a.file_id AS new_id, b.file_id AS old_id FROM ranked a JOIN ranked b
          ON a.path = b.path AND a.r = 1 AND b.r = 2),
nc AS (SELECT p.path, e.line_no, e.header, e.model_id, e.dependency_score FROM pairs p JOIN effects e ON e.file_id = p.new_id),
oc AS (SELECT p.path, e.line_no, e.header, e.model_id, e.dependency_score FROM pairs p JOIN effects e ON e.file_id = p.old_id)
SELECT coalesce(nc.path, oc.path) AS path, CAST(coalesce(nc.line_no, oc.line_no) AS INTEGER) AS line_no,
       coalesce(nc.header, oc.header) AS header, coalesce(nc.model_id, oc.model_id) AS model_id,
       oc.dependency_score AS old_score, nc.dependency_score AS new_score,
       CASE WHEN nc.path IS NOT NULL AND oc.path IS NOT NULL THEN 'changed'
            WHEN nc.path IS NOT NULL THEN 'added' ELSE 'removed' END AS change
FROM nc FULL OUTER JOIN oc ON nc.path = oc.path AND nc.line_no = oc.line_no AND nc.header = oc.header
WHERE nc.path IS NULL OR oc.path IS NULL
   OR nc.dependency_score IS DISTINCT FROM oc.dependency_score
"""
