"""Change-driven refresh: rebuild the effect and enriched tables for score
files whose current version was never processed, then record them.

A path is changed when its current version (latest listed) is non-empty and
the ledger holds no row with the same path and the same modification time
to the microsecond: a newer or older time both differ, so a restored copy
is rebuilt, and a legacy row cut to whole seconds does not match.  The
ledger is appended only after both rebuilds succeed, so a failed run is
retried by the next one; with no changed path nothing is rebuilt or written.
A run writes only the rows of the paths it rebuilds, and readers take each
path's last written version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.config import GENE_EFFECT, MAX_BROADCAST_ROWS
from screenframe.operators.enrich import left_join_metadata
from screenframe.operators.joins import broadcast_if_within, measured_scope
from screenframe.plans.screen import SCREEN_TABLES_SQL, Screen
from screenframe.sources import listing, matrix
from screenframe.sources.store import TableStore, new_part, read_parts, recorded_rows, write_part

LEDGER_SCHEMA = "path STRING, modification_time TIMESTAMP, length BIGINT, recorded_at TIMESTAMP"
EFFECT_SCHEMA = "file_id BIGINT, model_id STRING, gene_symbol STRING, entrez_id STRING, dependency_score DOUBLE"
CHANGED_COLUMNS = ("path", "file_id", "modification_time", "length")


def changed_versions(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Current non-empty gene-effect versions whose (path, modification_time) the ledger lacks."""
    current = listing.current_versions(files, GENE_EFFECT).where(F.col("length") > 0)
    recorded = ledger.select("path", "modification_time").distinct()
    return current.join(recorded, ["path", "modification_time"], "left_anti").select(*CHANGED_COLUMNS)


def refresh(screen: Screen, root: str, given_ledger: DataFrame | None = None) -> DataFrame:
    """Run one refresh over ``screen``; stored tables and the appended ledger live under ``root``.

    Returns the changed versions found (and rebuilt) by this run.
    """
    spark = screen.spark
    ledger = read_parts(spark, f"{root}/refresh_ledger", LEDGER_SCHEMA).drop("part")
    if given_ledger is not None:
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ledger.schema.fields]
        ledger = given_ledger.select(*typed).unionByName(ledger)
    changed = changed_versions(screen.files, ledger).checkpoint()
    if not changed.isEmpty():
        # What is measured here must not outlive the run: a later one in this session has to see new files.
        with measured_scope():
            _rebuild(screen, root, changed)
        entries = changed.select("path", "modification_time", "length", F.current_timestamp().alias("recorded_at"))
        write_part(entries, f"{root}/refresh_ledger", new_part())
    return changed


def stored_versions(spark: SparkSession, root: str) -> DataFrame:
    """The version of each path that the table at ``root`` holds (file_id, path, part): the one written last."""
    last = read_parts(spark, f"{root}/versions", "file_id BIGINT, path STRING").groupBy("path").agg(F.max(F.struct("part", "file_id")).alias("v"))
    return last.select("v.file_id", "path", "v.part")


def stored_effects(spark: SparkSession, root: str, extra: str = "") -> DataFrame:
    """The rows of the stored table at ``root``; ``extra`` declares columns beside those of the effect rows."""
    return recorded_rows(read_parts(spark, f"{root}/rows", EFFECT_SCHEMA + extra), stored_versions(spark, root))


def _replace(rows: DataFrame, versions: DataFrame, root: str) -> None:
    """Store ``rows``, those of ``versions``, in place of what their paths held; other paths' rows are not touched."""
    part = new_part()
    write_part(rows, f"{root}/rows", part)
    write_part(versions.select("file_id", "path"), f"{root}/versions", part)


def _rebuild(screen: Screen, root: str, changed: DataFrame) -> None:
    """Replace the effect and enriched rows of the files that changed."""
    spark = screen.spark
    effects, enriched = f"{root}/gene_effects", f"{root}/enriched_gene_effects"
    # Besides the changed versions, build those that the ledger knows but this store lacks.
    current = listing.current_versions(screen.files, GENE_EFFECT).where(F.col("length") > 0).select("file_id", "path")
    absent = current.join(stored_versions(spark, effects), "file_id", "left_anti")
    to_build = broadcast_if_within(absent.unionByName(changed.select("file_id", "path")).distinct().checkpoint(), MAX_BROADCAST_ROWS)
    headers = matrix.measured_headers(matrix.file_headers(screen.lines, to_build))
    _replace(matrix.effect_rows(matrix.long_cells(matrix.parsed_lines(screen.lines, headers))), to_build, effects)

    # New model sheets concern every file.  Otherwise only the files rebuilt now need new enriched rows,
    # and those that an earlier run rebuilt but did not get to enrich.
    sheets = TableStore(spark, f"{root}/model_metadata")
    stale = stored_versions(spark, effects)
    if sheets.exists() and _same_rows(sheets.read(), screen.metadata):
        done = stored_versions(spark, enriched).join(to_build, "file_id", "left_anti")
        stale = stale.join(done, "file_id", "left_anti")
    stale = broadcast_if_within(stale.checkpoint(), MAX_BROADCAST_ROWS)
    rows = recorded_rows(read_parts(spark, f"{effects}/rows", EFFECT_SCHEMA), stale)
    _replace(left_join_metadata(rows, screen.metadata), stale, enriched)
    sheets.write(screen.metadata)


def _same_rows(one: DataFrame, other: DataFrame) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


# -- jobs over a data folder ---------------------------------------------------


def refresh_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh run over the folder's listing and ledger; returns the changed paths it rebuilt.

    Each call works in a new run folder, so it starts from the given ledger.
    """
    screen = Screen(spark, data_dir)
    root = f"{screen.output_root}/refresh-{uuid.uuid4().hex[:12]}"
    return refresh(screen, root, given_ledger=screen.ledger)


# -- reference SQL (DuckDB) ----------------------------------------------------

REFRESH_CHANGED_SQL = SCREEN_TABLES_SQL + """
SELECT c.path, c.file_id, c.modification_time, c.length FROM cur c
WHERE c.length > 0 AND NOT EXISTS (
  SELECT 1 FROM refresh_ledger r WHERE r.path = c.path AND r.modification_time = c.modification_time)
"""
