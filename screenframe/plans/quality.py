"""Data-quality jobs: checks on the effect table, per-file inventories, the
quarantine of unparseable lines, repeated lines and ids, empty gene columns,
and the agreement between screened models and model sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.config import CONTROL_GENES, ESSENTIAL_THRESHOLD, MAX_BROADCAST_ROWS, MODEL_SHEET_COLUMNS
from screenframe.functions.cells import MISSING_TOKENS, NAN_TOKEN
from screenframe.functions.csv_fields import BOM, clean_line, first_field, unquote
from screenframe.operators.joins import broadcast_if_within
from screenframe.operators.ranking import mean_by_gene
from screenframe.plans.screen import SCREEN_TABLES_SQL, Screen
from screenframe.sources import matrix


def check_null_symbols_of(headers: DataFrame, screened: DataFrame) -> DataFrame:
    """Exactly one row: effect rows, those with a NULL gene_symbol, and whether there are none.

    Every accepted line has one effect row for each symbol of its header, so
    lines (``matrix.screened_lines``) times symbols gives the counts.
    """
    per_file = screened.groupBy("file_id").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_rows").alias("n_rows"))
    nulls = F.size(F.filter("symbols", lambda s: s.isNull()))
    return headers.select("file_id", nulls.alias("nulls")).join(per_file, "file_id").agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.col("n_lines") * F.col("nulls")), F.lit(0)).alias("n_null"),
    ).withColumn("passed", F.col("n_null") == 0)


def check_control_genes_of(effects: DataFrame, controls: Sequence[str] = CONTROL_GENES,
                           threshold: float = ESSENTIAL_THRESHOLD) -> DataFrame:
    """One row per control: its mean score and whether it meets the essential threshold.

    A control absent from the data, or with a NaN mean, fails.
    """
    spark = effects.sparkSession
    wanted = spark.createDataFrame([(c,) for c in controls], "gene_symbol STRING")
    means = mean_by_gene(effects.join(F.broadcast(wanted), "gene_symbol", "left_semi"))
    avg = F.col("avg_score")
    return wanted.join(means, "gene_symbol", "left").select(
        "gene_symbol", "avg_score", F.coalesce(avg <= F.lit(threshold), F.lit(False)).alias("passed")
    )


def file_inventory_of(files: DataFrame, lines: DataFrame, headers: DataFrame, parsed: DataFrame) -> DataFrame:
    """One quality row per listed file version in ``files``, empty and header-only files included."""
    own = matrix.lines_of(lines, files)
    text = clean_line(F.col("line"))
    line_stats = own.groupBy("file_id").agg(
        F.count_if((F.col("line_no") > 0) & (text != "")).alias("n_lines"),
        F.coalesce(F.bool_or((F.col("line_no") == 0) & F.col("line").startswith(BOM)), F.lit(False)).alias("has_bom"),
        F.coalesce(F.bool_or(F.col("line").endswith("\r")), F.lit(False)).alias("crlf"),
    )
    accepted = F.col("reason").isNull()
    parse_stats = parsed.groupBy("file_id").agg(
        F.count_if(~accepted).alias("n_rejected"),
        F.count_if(accepted).alias("n_accepted"),
        F.count_distinct(F.when(accepted, F.col("model_id"))).alias("n_models"),
        F.sum(F.size(F.filter(matrix.kept_values(), lambda c: c.isin(*MISSING_TOKENS)))).alias("n_null"),
        F.sum(F.size(F.filter(matrix.kept_values(), lambda c: c == NAN_TOKEN))).alias("n_nan"),
    )
    n_genes = F.coalesce(F.col("n_fields") - 1, F.lit(0)).cast("int")
    zero = F.lit(0).cast("bigint")
    return (
        files.select("file_id", "path")
        .join(headers.select("file_id", "n_fields"), "file_id", "left")
        .join(line_stats, "file_id", "left")
        .join(parse_stats, "file_id", "left")
        .select(
            "file_id",
            "path",
            n_genes.alias("n_genes"),
            F.coalesce("n_lines", zero).alias("n_lines"),
            F.coalesce("n_rejected", zero).alias("n_rejected"),
            F.coalesce("n_models", zero).alias("n_models"),
            (F.coalesce("n_accepted", zero) * n_genes).cast("bigint").alias("n_cells"),
            F.coalesce("n_null", zero).alias("n_null"),
            F.coalesce("n_nan", zero).alias("n_nan"),
            F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
            F.coalesce("crlf", F.lit(False)).alias("crlf"),
        )
    )


def duplicate_lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines repeating an earlier line of the same file character for character.

    Lines are keyed by file and a SHA-256 digest plus length of their text,
    so shuffles carry 40 bytes per line instead of the line.  The earliest
    line of each key is a map-side-combined minimum, joined back on the key;
    a key repeated on very many lines is split by adaptive skew handling
    instead of landing in one window partition.
    """
    text = clean_line(F.col("line"))
    data = (
        matrix.lines_of(lines.where(F.col("line_no") > 0), files)
        .select("file_id", "line_no", text.alias("text"))
        .where(F.col("text") != "")
        .select(
            "file_id",
            "line_no",
            F.sha2("text", 256).alias("digest"),
            F.length("text").alias("n_chars"),
            unquote(first_field(F.col("text"))).alias("model_id"),
        )
    )
    key = ["file_id", "digest", "n_chars"]
    firsts = data.groupBy(*key).agg(F.min("line_no").alias("first_line_no"))
    return (
        data.join(firsts, key)
        .where(F.col("line_no") > F.col("first_line_no"))
        .select("file_id", "line_no", F.col("first_line_no").cast("int").alias("first_line_no"), "model_id")
    )


def empty_gene_columns_of(cells: DataFrame, catalog: DataFrame, parsed: DataFrame) -> DataFrame:
    """Gene columns whose cells are NULL in every accepted line of a file."""
    n_lines = parsed.where(F.col("reason").isNull()).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    empty = (
        cells.groupBy("file_id", "gene_pos")
        .agg(F.bool_and(F.col("dependency_score").isNull()).alias("all_null"))
        .where("all_null")
    )
    return empty.join(catalog, ["file_id", "gene_pos"]).join(n_lines, "file_id").select(
        "file_id", "gene_pos", "header", "gene_symbol", "n_lines"
    )


def duplicate_model_ids_of(metadata: DataFrame, columns=MODEL_SHEET_COLUMNS) -> DataFrame:
    """ModelIDs on more than one metadata row; ``differing`` when the rows are not all equal."""
    return (
        metadata.where(F.col("ModelID").isNotNull())
        .groupBy("ModelID")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*columns)).alias("variants"),
        )
        .where(F.col("copies") > 1)
        .select("ModelID", "copies", (F.col("variants") > 1).alias("differing"))
    )


def models_without_metadata_of(screened: DataFrame, metadata: DataFrame) -> DataFrame:
    """Model ids of ``matrix.screened_lines`` equal to no ModelID, with their effect rows and files."""
    per_model = screened.groupBy("model_id").agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))
    described = metadata.where(F.col("ModelID").isNotNull()).select(F.col("ModelID").alias("model_id")).distinct()
    return per_model.join(broadcast_if_within(described, MAX_BROADCAST_ROWS), "model_id", "left_anti")


def unscreened_models_of(screened: DataFrame, metadata: DataFrame) -> DataFrame:
    """ModelIDs of the sheets that are no model_id of ``screened``, with their row counts."""
    listed = metadata.where(F.col("ModelID").isNotNull()).groupBy("ModelID").agg(F.count(F.lit(1)).alias("n_rows"))
    return listed.join(screened.select(F.col("model_id").alias("ModelID")).distinct(), "ModelID", "left_anti")


def lineage_model_counts_of(metadata: DataFrame, screened: DataFrame) -> DataFrame:
    """Per lineage (NULL as its own group): listed ModelIDs and those that are a model_id of ``screened``."""
    pairs = metadata.select("OncotreeLineage", "ModelID").distinct()
    models = screened.select(F.col("model_id").alias("ModelID")).distinct().withColumn("screened", F.lit(True))
    flagged = pairs.join(models, "ModelID", "left")
    return flagged.groupBy("OncotreeLineage").agg(
        F.count("ModelID").alias("n_listed"),
        F.count("screened").alias("n_screened"),
    )


def symbol_entrez_conflicts_of(catalog: DataFrame) -> DataFrame:
    """Symbols seen with more than one Entrez id across current headers."""
    return (
        catalog.groupBy("gene_symbol")
        .agg(
            F.count_distinct("entrez_id").alias("n_ids"),
            F.array_sort(F.collect_set("entrez_id")).alias("entrez_ids"),
            F.count_distinct("file_id").alias("n_files"),
        )
        .where(F.col("n_ids") > 1)
    )


# -- jobs over a data folder ---------------------------------------------------


def check_null_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no effect row lacks a gene symbol."""
    s = Screen(spark, data_dir)
    return check_null_symbols_of(s.headers, s.screened)


def check_control_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the control genes SNRPD3 and RPL15 score as essential on average."""
    s = Screen(spark, data_dir)
    controls = s.catalog.where(F.col("gene_symbol").isin(*CONTROL_GENES))
    return check_control_genes_of(matrix.effects_of_genes(s.lines, s.headers, controls))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality summary per current score file."""
    s = Screen(spark, data_dir)
    return file_inventory_of(s.effect_files, s.lines, s.headers, s.parsed)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of score-file lines that cannot be parsed, with the reason."""
    return matrix.rejected_lines(Screen(spark, data_dir).parsed)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines repeating an earlier line of the same current score file."""
    s = Screen(spark, data_dir)
    return duplicate_lines_of(s.lines, s.effect_files)


def empty_gene_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene columns holding no usable score in a current score file."""
    s = Screen(spark, data_dir)
    return empty_gene_columns_of(s.cells, s.catalog, s.parsed)


def duplicate_model_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model ids listed more than once across the current model sheets."""
    return duplicate_model_ids_of(Screen(spark, data_dir).metadata)


def models_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened model ids that no model sheet describes."""
    s = Screen(spark, data_dir)
    return models_without_metadata_of(s.screened, s.metadata)


def unscreened_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models listed in the current sheets that no current score file screens."""
    s = Screen(spark, data_dir)
    return unscreened_models_of(s.screened, s.metadata)


def lineage_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lineage, listed models and how many of them were screened."""
    s = Screen(spark, data_dir)
    return lineage_model_counts_of(s.metadata, s.screened)


def symbol_entrez_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene symbols appearing with more than one Entrez id."""
    return symbol_entrez_conflicts_of(Screen(spark, data_dir).catalog)


def header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gene column of every current score file with both Entrez parsing rules."""
    return Screen(spark, data_dir).catalog


# -- reference SQL (DuckDB) ----------------------------------------------------

CHECK_NULL_SYMBOLS_SQL = SCREEN_TABLES_SQL + """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE gene_symbol IS NULL) AS n_null,
       count(*) FILTER (WHERE gene_symbol IS NULL) = 0 AS passed
FROM effects
"""

CHECK_CONTROL_GENES_SQL = SCREEN_TABLES_SQL + """
SELECT c.gene_symbol, m.avg_score, coalesce(m.avg_score <= -1.0, false) AS passed
FROM (VALUES ('SNRPD3'), ('RPL15')) c(gene_symbol)
LEFT JOIN (SELECT gene_symbol, avg(dependency_score) AS avg_score FROM effects GROUP BY gene_symbol) m USING (gene_symbol)
"""

FILE_INVENTORY_SELECT = """
SELECT c.file_id, c.path,
       CAST(coalesce(h.n_fields - 1, 0) AS INTEGER) AS n_genes,
       coalesce(l.n_lines, 0) AS n_lines,
       coalesce(p.n_rejected, 0) AS n_rejected,
       coalesce(p.n_models, 0) AS n_models,
       coalesce(p.n_accepted, 0) * coalesce(h.n_fields - 1, 0) AS n_cells,
       coalesce(x.n_null, 0) AS n_null,
       coalesce(x.n_nan, 0) AS n_nan,
       coalesce(l.has_bom, false) AS has_bom,
       coalesce(l.crlf, false) AS crlf
FROM cur c
LEFT JOIN hdr h USING (file_id)
LEFT JOIN (SELECT file_id, count(*) FILTER (WHERE line_no > 0 AND text <> '') AS n_lines,
                  bool_or(line_no = 0 AND starts_with(line, chr(65279))) AS has_bom,
                  bool_or(ends_with(line, chr(13))) AS crlf
           FROM raw GROUP BY file_id) l USING (file_id)
LEFT JOIN (SELECT file_id, count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
                  count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
                  count(DISTINCT model_id) FILTER (WHERE reason IS NULL) AS n_models
           FROM parsed GROUP BY file_id) p USING (file_id)
LEFT JOIN (SELECT file_id, count(*) FILTER (WHERE dependency_score IS NULL) AS n_null,
                  count(*) FILTER (WHERE isnan(dependency_score)) AS n_nan
           FROM cells GROUP BY file_id) x USING (file_id)
"""

FILE_INVENTORY_SQL = SCREEN_TABLES_SQL + FILE_INVENTORY_SELECT

REJECTED_LINES_SQL = SCREEN_TABLES_SQL + """
SELECT file_id, line_no, model_id, reason FROM parsed WHERE reason IS NOT NULL
"""

DUPLICATE_LINES_SQL = SCREEN_TABLES_SQL + """
SELECT file_id, line_no, first_line_no, model_id FROM (
  SELECT r.file_id, r.line_no, t.fields[1] AS model_id,
         CAST(min(r.line_no) OVER (PARTITION BY r.file_id, r.text) AS INTEGER) AS first_line_no
  FROM raw r JOIN tok t USING (file_id, line_no) WHERE r.line_no > 0 AND r.text <> ''
) WHERE line_no > first_line_no
"""

EMPTY_GENE_COLUMNS_SQL = SCREEN_TABLES_SQL + """
SELECT e.file_id, e.gene_pos, k.header, k.gene_symbol, n.n_lines
FROM (SELECT file_id, gene_pos FROM cells GROUP BY ALL HAVING bool_and(dependency_score IS NULL)) e
JOIN catalog k USING (file_id, gene_pos)
JOIN (SELECT file_id, count(*) AS n_lines FROM parsed WHERE reason IS NULL GROUP BY file_id) n USING (file_id)
"""

DUPLICATE_MODEL_IDS_SQL = SCREEN_TABLES_SQL + """
SELECT ModelID, count(*) AS copies,
       count(DISTINCT (CellLineName, StrippedCellLineName, Age, Sex, OncotreeLineage, OncotreePrimaryDisease,
                       OncotreeSubtype, PrimaryOrMetastasis, SourceNote)) > 1 AS differing
FROM metadata WHERE ModelID IS NOT NULL GROUP BY ModelID HAVING count(*) > 1
"""

MODELS_WITHOUT_METADATA_SQL = SCREEN_TABLES_SQL + """
SELECT model_id, count(*) AS n_rows, count(DISTINCT file_id) AS n_files FROM effects
WHERE model_id NOT IN (SELECT ModelID FROM metadata WHERE ModelID IS NOT NULL) GROUP BY model_id
"""

UNSCREENED_MODELS_SQL = SCREEN_TABLES_SQL + """
SELECT ModelID, count(*) AS n_rows FROM metadata
WHERE ModelID IS NOT NULL AND ModelID NOT IN (SELECT model_id FROM effects WHERE model_id IS NOT NULL) GROUP BY ModelID
"""

LINEAGE_MODEL_COUNTS_SQL = SCREEN_TABLES_SQL + """
SELECT OncotreeLineage, count(DISTINCT ModelID) AS n_listed,
       count(DISTINCT ModelID) FILTER (WHERE ModelID IN (SELECT model_id FROM effects WHERE model_id IS NOT NULL)) AS n_screened
FROM metadata GROUP BY OncotreeLineage
"""

SYMBOL_ENTREZ_CONFLICTS_SQL = SCREEN_TABLES_SQL + """
SELECT gene_symbol, count(DISTINCT entrez_id) AS n_ids, list_sort(list_distinct(list(entrez_id))) AS entrez_ids,
       count(DISTINCT file_id) AS n_files
FROM catalog GROUP BY gene_symbol HAVING count(DISTINCT entrez_id) > 1
"""

HEADER_CATALOG_SQL = SCREEN_TABLES_SQL + """
SELECT file_id, gene_pos, header, gene_symbol, entrez_id, entrez_greedy FROM catalog
"""
