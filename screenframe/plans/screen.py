"""One data folder's tables and the derived DataFrames every job builds on.

A :class:`Screen` is a lazy view of a folder holding ``screen_files``,
``file_lines``, ``refresh_ledger`` and ``search_log``.  Its properties build
each derived DataFrame once per job; nothing is computed until an action.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.config import GENE_EFFECT, MAX_BROADCAST_HEADER_CELLS, MAX_BROADCAST_ROWS, MODEL_SHEET
from screenframe.operators.joins import broadcast_if_within, measured_scope
from screenframe.sources import listing, matrix, sheets


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the stored tables of jobs run over ``data_dir``.

    It lies in the shared folder the session names in ``spark.checkpoint.dir``
    (or the SparkContext checkpoint directory), one subfolder per input.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/screenframe-{digest}"


# Reference SQL (DuckDB, over views named after the tables) for the derived
# tables every job builds on: current versions, parsed lines, header catalog,
# effect rows, metadata rows, enriched rows and normalized search requests.
# Query references append one SELECT to it.
SCREEN_TABLES_SQL = r"""
WITH
versions AS (SELECT DISTINCT * FROM screen_files),
cur AS (
  SELECT * FROM versions WHERE kind = 'gene_effect'
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, file_id DESC) = 1
),
raw AS (
  SELECT l.file_id, l.line_no, l.line,
         regexp_replace(regexp_replace(l.line, '^' || chr(65279), ''), chr(13) || '$', '') AS text
  FROM file_lines l JOIN cur USING (file_id)
),
tok AS (
  SELECT file_id, line_no, text,
         list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                     THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM raw WHERE text <> ''
),
hdr AS (SELECT file_id, fields[2:] AS genes, len(fields) AS n_fields FROM tok WHERE line_no = 0),
catalog AS (
  SELECT file_id, CAST(i AS INTEGER) AS gene_pos, genes[i] AS header,
         split_part(genes[i], ' (', 1) AS gene_symbol,
         regexp_extract(genes[i], '\((\d+)\)', 1) AS entrez_id,
         regexp_extract(genes[i], '\((.*)\)', 1) AS entrez_greedy
  FROM hdr, generate_series(1, len(genes)) AS g(i)
),
parsed AS (
  SELECT t.file_id, t.line_no, t.fields[1] AS model_id, t.fields[2:] AS vals, len(t.fields) AS n, h.n_fields,
         CASE WHEN len(t.fields) < h.n_fields THEN 'too_few_fields'
              WHEN len(t.fields) > h.n_fields THEN 'too_many_fields'
              WHEN NOT list_bool_and(list_transform(t.fields[2:], lambda c: c IN ('', 'NA', 'NaN')
                     OR regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) THEN 'bad_cell'
         END AS reason
  FROM tok t JOIN hdr h USING (file_id) WHERE t.line_no > 0
),
cells AS (
  SELECT p.file_id, p.line_no, CAST(i AS INTEGER) AS gene_pos, p.model_id, p.vals[i] AS cell,
         CASE WHEN p.vals[i] IN ('', 'NA') THEN NULL WHEN p.vals[i] = 'NaN' THEN CAST('NaN' AS DOUBLE)
              ELSE CAST(p.vals[i] AS DOUBLE) END AS dependency_score
  FROM parsed p, generate_series(1, len(p.vals)) AS g(i) WHERE p.reason IS NULL
),
effects AS (
  SELECT c.file_id, c.line_no, c.gene_pos, c.model_id, k.header, k.gene_symbol, k.entrez_id, k.entrez_greedy, c.dependency_score
  FROM cells c JOIN catalog k USING (file_id, gene_pos)
),
sheets AS (
  SELECT * FROM versions WHERE kind = 'model_sheet'
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, file_id DESC) = 1
),
sheet_tok AS (
  SELECT l.file_id, l.line_no,
         list_transform(
           regexp_extract_all(',' || regexp_replace(regexp_replace(l.line, '^' || chr(65279), ''), chr(13) || '$', ''),
                              ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                     THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields,
         regexp_replace(regexp_replace(l.line, '^' || chr(65279), ''), chr(13) || '$', '') AS text
  FROM file_lines l JOIN sheets USING (file_id)
),
sheet_hdr AS (SELECT file_id, fields AS names FROM sheet_tok WHERE line_no = 0),
metadata AS (
  SELECT nullif(t.fields[list_position(h.names, 'ModelID')], '') AS ModelID,
         nullif(t.fields[list_position(h.names, 'CellLineName')], '') AS CellLineName,
         nullif(t.fields[list_position(h.names, 'StrippedCellLineName')], '') AS StrippedCellLineName,
         nullif(t.fields[list_position(h.names, 'Age')], '') AS Age,
         nullif(t.fields[list_position(h.names, 'Sex')], '') AS Sex,
         nullif(t.fields[list_position(h.names, 'OncotreeLineage')], '') AS OncotreeLineage,
         nullif(t.fields[list_position(h.names, 'OncotreePrimaryDisease')], '') AS OncotreePrimaryDisease,
         nullif(t.fields[list_position(h.names, 'OncotreeSubtype')], '') AS OncotreeSubtype,
         nullif(t.fields[list_position(h.names, 'PrimaryOrMetastasis')], '') AS PrimaryOrMetastasis,
         nullif(t.fields[list_position(h.names, 'SourceNote')], '') AS SourceNote
  FROM sheet_tok t JOIN sheet_hdr h USING (file_id) WHERE t.line_no > 0 AND t.text <> ''
),
enriched AS (
  SELECT e.file_id, e.model_id, e.gene_symbol, e.entrez_id, e.dependency_score,
         m.OncotreeLineage, m.OncotreePrimaryDisease, m.OncotreeSubtype
  FROM effects e LEFT JOIN metadata m ON e.model_id = m.ModelID
),
requests AS (
  SELECT query_id, asked_at,
         upper(regexp_replace(term, '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) AS normalized
  FROM (SELECT DISTINCT ON (query_id) * FROM search_log ORDER BY query_id)
),
terms AS (
  SELECT r.query_id, r.asked_at, r.normalized,
         coalesce(r.normalized <> '', false) AS runs,
         coalesce(r.normalized <> '', false) AND r.normalized IN (SELECT gene_symbol FROM effects WHERE gene_symbol IS NOT NULL) AS matched
  FROM requests r
),
finite AS (SELECT * FROM effects WHERE dependency_score IS NOT NULL AND NOT isnan(dependency_score) AND NOT isinf(dependency_score))
"""


class Screen:
    """The tables of one data folder, with the score files and model sheets of one of its listings."""

    def __init__(self, spark: SparkSession, data_dir: str, files: str = "screen_files", lines: str = "file_lines"):
        self.spark = spark
        self.data_dir = data_dir
        self._files, self._lines = files, lines

    @classmethod
    def with_archive(cls, spark: SparkSession, data_dir: str) -> dict[str, Screen]:
        """The delivered files (``screen``) and the release archive (``archive``), each with its own listing."""
        return {"screen": cls(spark, data_dir), "archive": cls(spark, data_dir, "archive_files", "archive_lines")}

    def table(self, name: str) -> DataFrame:
        return listing.read_table(self.spark, self.data_dir, name)

    @cached_property
    def files(self) -> DataFrame:
        return self.table(self._files)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table(self._lines)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("refresh_ledger")

    @cached_property
    def searches(self) -> DataFrame:
        return self.table("search_log")

    @cached_property
    def output_root(self) -> str:
        return output_root(self.spark, self.data_dir)

    # -- score files -------------------------------------------------------

    @cached_property
    def effect_files(self) -> DataFrame:
        """Current gene-effect versions, broadcast when the listing is within bounds."""
        return broadcast_if_within(listing.current_versions(self.files, GENE_EFFECT), MAX_BROADCAST_ROWS)

    @cached_property
    def headers(self) -> DataFrame:
        """Parsed header rows of the current gene-effect files (measured for broadcast)."""
        return matrix.measured_headers(matrix.file_headers(self.lines, self.effect_files))

    @cached_property
    def parsed(self) -> DataFrame:
        return matrix.parsed_lines(self.lines, self.headers)

    @cached_property
    def cells(self) -> DataFrame:
        """Internal long table with line_no, gene_pos, header and cell text."""
        return matrix.long_cells(self.parsed)

    @cached_property
    def effects(self) -> DataFrame:
        """The effect rows: file_id, model_id, gene_symbol, entrez_id, dependency_score."""
        return matrix.effect_rows(self.cells)

    def by_model(self, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``summarise`` of the effect rows, dealt out by model (see ``matrix.by_model``).

        Its joins take one of the headers' four texts per gene, so four times as many fit in a broadcast.
        """
        headers = matrix.file_headers(self.lines, self.effect_files)
        return matrix.by_model(self.lines, matrix.measured_headers(headers, 4 * MAX_BROADCAST_HEADER_CELLS), summarise)

    def lines_id(self) -> str:
        """A name for the lines of the current score files; new, replaced or late lines change it.

        Only the lines' ids and numbers are read.  Files that came since other
        jobs of this session listed the folder count too.
        """
        self.spark.catalog.refreshByPath(self.data_dir)
        with measured_scope():
            current = broadcast_if_within(listing.current_versions(self.files, GENE_EFFECT), MAX_BROADCAST_ROWS)
            place = F.xxhash64("file_id", "line_no").cast("decimal(38,0)")
            n, total = matrix.lines_of(self.lines, current).agg(F.count(F.lit(1)), F.sum(place)).first()
        return f"lines-{n}-{total or 0}"

    @cached_property
    def screened(self) -> DataFrame:
        """Accepted lines and effect rows per file and model, counted without exploding cells."""
        return matrix.screened_lines(self.parsed)

    @cached_property
    def symbols(self) -> DataFrame:
        """The distinct gene symbols of the effect rows."""
        return matrix.screened_symbols(self.headers, self.screened)

    @cached_property
    def catalog(self) -> DataFrame:
        return matrix.header_catalog(self.headers)

    # -- model sheets ------------------------------------------------------

    @cached_property
    def sheet_files(self) -> DataFrame:
        return broadcast_if_within(listing.current_versions(self.files, MODEL_SHEET), MAX_BROADCAST_ROWS)

    @cached_property
    def metadata(self) -> DataFrame:
        """The metadata rows of the current model sheets (ten text columns)."""
        rows = sheets.metadata_rows(self.lines, self.sheet_files)
        return rows.drop("file_id", "line_no")


# The same derived tables over every listed gene-effect version, not only
# the current one (what the listing streams process).
ALL_VERSIONS_TABLES_SQL = SCREEN_TABLES_SQL.replace(
    """cur AS (
  SELECT * FROM versions WHERE kind = 'gene_effect'
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, file_id DESC) = 1
),""",
    """cur AS (SELECT * FROM versions WHERE kind = 'gene_effect'),""",
)


def both_listings_sql(name: str, select: str) -> str:
    """A CTE ``name``: the rows of ``select`` over the delivered files and over the archive, told apart by ``listing``."""
    archive = SCREEN_TABLES_SQL.replace("screen_files", "archive_files").replace("file_lines", "archive_lines")
    return f"""{name} AS (
  SELECT 'screen' AS listing, * FROM ({SCREEN_TABLES_SQL} {select})
  UNION ALL SELECT 'archive' AS listing, * FROM ({archive} {select})
)"""
