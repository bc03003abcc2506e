"""Structured Streaming jobs over the file listing.

The listing is read as a stream; every gene-effect version (file_id) is
kept once by streaming de-duplication, whose state lives in the query's
checkpoint, so a version listed twice or again after a restart is not
seen again.  Each micro-batch adds its versions to a stored log.

A version is built from the log, not from the batch: once, as soon as its
lines are there.  One whose lines come after its listing waits in the log and
is tried again with every batch and every run.  The lines of a version are
taken to arrive together.

* :func:`stream_releases` keeps the log of non-empty versions and rebuilds
  the effect table from the newest release when it changes; a failed rebuild
  is retried from the log on the next run.
* :func:`stream_effects_append` appends the long rows (and the quarantine)
  of every version once to an effect history.
* :func:`stream_file_quality` appends one inventory row per version.
* :func:`stream_gene_means` keeps per-version partial sums per gene; the
  means take those of the latest-listed version of every path, whatever the
  arrival order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.config import GENE_EFFECT, MAX_BROADCAST_ROWS
from screenframe.operators.joins import broadcast_if_within, measured_scope
from screenframe.plans.quality import file_inventory_of
from screenframe.plans.quality import FILE_INVENTORY_SELECT
from screenframe.plans.screen import ALL_VERSIONS_TABLES_SQL, SCREEN_TABLES_SQL, Screen
from screenframe.sources import matrix
from screenframe.sources.listing import read_table
from screenframe.sources.store import TableStore, new_part, read_parts, recorded_rows, write_part
from screenframe.streaming.sources import run_available, table_stream

LISTED_SCHEMA = "file_id BIGINT, path STRING, modification_time TIMESTAMP, length BIGINT, listed_at TIMESTAMP"
RELEASE_COLUMNS = ("file_id", "path", "modification_time", "length")
EFFECT_SCHEMA = "file_id BIGINT, model_id STRING, gene_symbol STRING, entrez_id STRING, dependency_score DOUBLE"
QUALITY_SCHEMA = (
    "file_id BIGINT, path STRING, n_genes INT, n_lines BIGINT, n_rejected BIGINT, n_models BIGINT, "
    "n_cells BIGINT, n_null BIGINT, n_nan BIGINT, has_bom BOOLEAN, crlf BOOLEAN"
)
PARTIAL_SCHEMA = "file_id BIGINT, gene_symbol STRING, n_nonnull BIGINT, total DOUBLE, n_nan BIGINT"


def version_stream(spark: SparkSession, data_dir: str, non_empty: bool = False) -> DataFrame:
    """Each gene-effect version of the listing stream, once."""
    stream = table_stream(spark, data_dir, "screen_files").where(F.col("kind") == GENE_EFFECT)
    if non_empty:
        stream = stream.where(F.col("length") > 0)
    return stream.dropDuplicates(["file_id"]).select(*RELEASE_COLUMNS, "listed_at")


def _versions_effects(lines: DataFrame, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    headers = matrix.measured_headers(matrix.file_headers(lines, versions))
    parsed = matrix.parsed_lines(lines, headers)
    return matrix.effect_rows(matrix.long_cells(parsed)), matrix.rejected_lines(parsed)


# -- the log of versions, and building from it ------------------------------------


def listed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version that the stream has brought so far, once, also if a batch was repeated after a failure."""
    return read_parts(spark, f"{root}/listed", LISTED_SCHEMA).drop("part").dropDuplicates(["file_id"])


def built_versions(spark: SparkSession, root: str) -> DataFrame:
    """The versions that were built, with the step (``part``) that did it."""
    return read_parts(spark, f"{root}/built", "file_id BIGINT")


def with_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """The ``versions`` whose lines are there; an empty file has none to wait for."""
    waiting = broadcast_if_within(versions, MAX_BROADCAST_ROWS)
    there = lines.select("file_id").join(waiting.select("file_id"), "file_id", "left_semi").distinct()
    found = waiting.join(there.withColumn("is_there", F.lit(True)), "file_id", "left")
    return found.where(F.col("is_there") | (F.coalesce("length", F.lit(0)) == 0)).drop("is_there")


def build_waiting(spark: SparkSession, data_dir: str, root: str, build: Callable[[DataFrame, DataFrame, int], None]) -> None:
    """Call ``build(lines, versions, part)`` for the logged versions that can be built and were not.

    They are recorded as built when it has ended, and readers take only the
    rows of recorded versions.
    """
    built = built_versions(spark, root)
    waiting = listed_versions(spark, root).join(built, "file_id", "left_anti")
    if waiting.isEmpty():
        return
    lines = read_table(spark, data_dir, "file_lines")
    # Fixed here, so that lines arriving meanwhile cannot mark a version that was built without them.
    ready = with_lines(lines, waiting).checkpoint()
    if ready.isEmpty():
        return
    part = new_part()
    build(lines, broadcast_if_within(ready, MAX_BROADCAST_ROWS), part)
    write_part(ready.select("file_id"), f"{root}/built", part)


def follow_listing(spark: SparkSession, data_dir: str, root: str, then: Callable[[], None], non_empty: bool = False) -> None:
    """Log all versions that the listing stream has now; ``then`` runs after each batch, and once when all are logged."""

    def step() -> None:
        # Sides measured in one step are released, so that the next one sees new files.
        with measured_scope():
            then()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, f"{root}/listed", new_part())
        step()

    run_available(version_stream(spark, data_dir, non_empty).writeStream.foreachBatch(handle), f"{root}/_checkpoints/listing")
    step()


# -- releases -------------------------------------------------------------------


def rebuild_newest(spark: SparkSession, data_dir: str, root: str) -> int | None:
    """Rebuild the effect table from the newest logged release that has its lines.

    Newest = latest modification_time, ties to the larger file_id.  Returns
    the file_id rebuilt, or None when the table is already current.
    """
    log = listed_versions(spark, root).withColumn("age_key", F.struct(F.unix_micros("modification_time").alias("at"), "file_id"))
    last = log.join(built_versions(spark, root), "file_id", "left_semi").agg(F.max("age_key").alias("k")).first()["k"]
    newer = log
    if last is not None:
        newer = log.where(F.col("age_key") > F.struct(F.lit(last["at"]).cast("long").alias("at"), F.lit(last["file_id"]).cast("long").alias("file_id")))
    if newer.isEmpty():
        return None
    lines = read_table(spark, data_dir, "file_lines")
    newest = with_lines(lines, newer).agg(F.max("age_key").alias("k")).first()["k"]
    if newest is None:
        return None
    version = log.where(F.col("file_id") == newest["file_id"]).select("file_id", "path")
    effects, _ = _versions_effects(lines, F.broadcast(version))
    TableStore(spark, f"{root}/gene_effects").write(effects)
    write_part(version.select("file_id"), f"{root}/built", new_part())
    return newest["file_id"]


def stream_releases_into(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    follow_listing(spark, data_dir, root, lambda: rebuild_newest(spark, data_dir, root), non_empty=True)
    return listed_versions(spark, root).select(*RELEASE_COLUMNS)


# -- effect history and quality -------------------------------------------------


def stream_effects_append_into(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    def build(lines: DataFrame, versions: DataFrame, part: int) -> None:
        effects, rejected = _versions_effects(lines, versions)
        write_part(rejected, f"{root}/rejected_lines", part)
        write_part(effects, f"{root}/effect_history", part)

    follow_listing(spark, data_dir, root, lambda: build_waiting(spark, data_dir, root, build))
    return recorded_rows(read_parts(spark, f"{root}/effect_history", EFFECT_SCHEMA), built_versions(spark, root))


def stream_file_quality_into(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    def build(lines: DataFrame, versions: DataFrame, part: int) -> None:
        headers = matrix.measured_headers(matrix.file_headers(lines, versions))
        parsed = matrix.parsed_lines(lines, headers)
        write_part(file_inventory_of(versions.select("file_id", "path"), lines, headers, parsed), f"{root}/file_quality", part)

    follow_listing(spark, data_dir, root, lambda: build_waiting(spark, data_dir, root, build))
    return recorded_rows(read_parts(spark, f"{root}/file_quality", QUALITY_SCHEMA), built_versions(spark, root))


# -- gene means -------------------------------------------------------------------


def _gene_partials(effects: DataFrame) -> DataFrame:
    score = F.col("dependency_score")
    return effects.groupBy("file_id", "gene_symbol").agg(
        F.count(score).alias("n_nonnull"),
        F.sum(F.when(~F.isnan(score), score)).alias("total"),
        F.count_if(F.isnan(score)).alias("n_nan"),
    )


def current_gene_means(spark: SparkSession, root: str) -> DataFrame:
    """Per gene over the latest-listed built version of every path: non-NULL count and mean (NaN if any NaN)."""
    built = listed_versions(spark, root).join(built_versions(spark, root), "file_id", "left_semi")
    current = built.groupBy("path").agg(F.max(F.struct("listed_at", "file_id")).alias("v")).select("v.file_id")
    partials = recorded_rows(read_parts(spark, f"{root}/gene_partials", PARTIAL_SCHEMA), built_versions(spark, root))
    live = partials.join(broadcast_if_within(current, MAX_BROADCAST_ROWS), "file_id", "left_semi")
    sums = live.groupBy("gene_symbol").agg(
        F.sum("n_nonnull").alias("n_nonnull"), F.sum("total").alias("total"), F.sum("n_nan").alias("n_nan")
    )
    avg = (
        F.when(F.col("n_nan") > 0, F.lit(float("nan")))
        .when(F.col("n_nonnull") > 0, F.col("total") / F.col("n_nonnull"))
    )
    return sums.select("gene_symbol", F.col("n_nonnull").cast("bigint").alias("n_nonnull"), avg.alias("avg_score"))


def stream_gene_means_into(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    def build(lines: DataFrame, versions: DataFrame, part: int) -> None:
        effects, _ = _versions_effects(lines, versions)
        write_part(_gene_partials(effects), f"{root}/gene_partials", part)

    follow_listing(spark, data_dir, root, lambda: build_waiting(spark, data_dir, root, build))
    with measured_scope():  # a later run in this session has to see new versions
        return current_gene_means(spark, root)


# -- jobs over a data folder ---------------------------------------------------


def _root(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new run folder: each call is a first start; restarts reuse a folder via the ``*_into`` functions."""
    return f"{Screen(spark, data_dir).output_root}/{name}-{uuid.uuid4().hex[:12]}"


def stream_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover each non-empty score-file version once; return the release log."""
    return stream_releases_into(spark, data_dir, _root(spark, data_dir, "stream_releases"))


def stream_effects_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the long rows of each score-file version once; return the effect history."""
    return stream_effects_append_into(spark, data_dir, _root(spark, data_dir, "stream_effects_append"))


def stream_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each score-file version once; return the stored quality table."""
    return stream_file_quality_into(spark, data_dir, _root(spark, data_dir, "stream_file_quality"))


def stream_gene_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gene means kept current as versions arrive; return the means."""
    return stream_gene_means_into(spark, data_dir, _root(spark, data_dir, "stream_gene_means"))


# -- reference SQL (DuckDB) ----------------------------------------------------

STREAM_RELEASES_SQL = """
SELECT DISTINCT file_id, path, modification_time, length FROM screen_files WHERE kind = 'gene_effect' AND length > 0
"""

STREAM_EFFECTS_APPEND_SQL = ALL_VERSIONS_TABLES_SQL + """
SELECT file_id, model_id, gene_symbol, entrez_id, dependency_score FROM effects
"""

STREAM_FILE_QUALITY_SQL = ALL_VERSIONS_TABLES_SQL + FILE_INVENTORY_SELECT

STREAM_GENE_MEANS_SQL = SCREEN_TABLES_SQL + """
SELECT gene_symbol, count(dependency_score) AS n_nonnull, avg(dependency_score) AS avg_score FROM effects GROUP BY gene_symbol
"""
