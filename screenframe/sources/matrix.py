"""Score matrices stored as CSV text lines: headers, line parsing and the long effect table.

Input is a DataFrame of ``(file_id, line_no, line)`` holding the raw lines of
every file, plus a DataFrame of the file versions to read.  Line 0 of a file
is its header: an id column, then one column per gene.  Every other
non-blank line is a model line.

Plan shape: the header lines are parsed once per file into arrays (symbol,
Entrez id, raw header per position).  Each data line is joined to its file's
header row, split into cells, validated against the header's field count and
the cell grammar, and only then exploded, so the header is parsed once per
gene rather than once per cell and no SQL text is ever built from a header.
The header side is broadcast when its measured size is within a bound, else
the join is a shuffle join on ``file_id`` with adaptive skew splitting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.config import MAX_BROADCAST_HEADER_CELLS, MAX_BROADCAST_ROWS, TASK_CHARS
from screenframe.functions.cells import VALUES_PATTERN, parse_cell
from screenframe.functions.csv_fields import clean_line, csv_field_count, csv_fields, first_field, unquote
from screenframe.functions.headers import entrez_digits, entrez_greedy, symbol_split
from screenframe.operators.joins import broadcast_if_within, persist_measured

REJECT_TOO_FEW = "too_few_fields"
REJECT_TOO_MANY = "too_many_fields"
REJECT_BAD_CELL = "bad_cell"

EFFECT_COLUMNS = ("file_id", "model_id", "gene_symbol", "entrez_id", "dependency_score")


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the given file versions (a semi-join on file_id)."""
    return lines.join(files.select("file_id"), "file_id", "left_semi")


def file_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file version that has a line 0.

    Columns: file_id, n_fields (fields in the header, id column included),
    headers, symbols, entrez_ids, entrez_greedy (arrays, one entry per gene
    column, in column order), has_bom.
    """
    head = lines_of(lines.where(F.col("line_no") == 0), files)
    fields = head.select(
        "file_id",
        F.col("line").startswith("\ufeff").alias("has_bom"),
        csv_fields(clean_line(F.col("line"))).alias("fields"),
    )
    genes = F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(0)))
    return fields.select(
        "file_id",
        F.size("fields").cast("int").alias("n_fields"),
        genes.alias("headers"),
        "has_bom",
    ).select(
        "file_id",
        "n_fields",
        "headers",
        F.transform("headers", symbol_split).alias("symbols"),
        F.transform("headers", entrez_digits).alias("entrez_ids"),
        F.transform("headers", entrez_greedy).alias("entrez_greedy"),
        "has_bom",
    )


def header_catalog(headers: DataFrame) -> DataFrame:
    """One row per gene column: file_id, gene_pos (1-based), header, gene_symbol, entrez_id, entrez_greedy."""
    return headers.select(
        "file_id",
        F.posexplode(F.arrays_zip("headers", "symbols", "entrez_ids", "entrez_greedy")).alias("pos", "h"),
    ).select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("gene_pos"),
        F.col("h.headers").alias("header"),
        F.col("h.symbols").alias("gene_symbol"),
        F.col("h.entrez_ids").alias("entrez_id"),
        F.col("h.entrez_greedy").alias("entrez_greedy"),
    )


def measured_headers(headers: DataFrame, limit: int = MAX_BROADCAST_HEADER_CELLS) -> DataFrame:
    """The header rows, broadcast for the line join when their total width is within ``limit`` cells."""
    return broadcast_if_within(headers, limit, weight="n_fields")


def spread(lines: DataFrame) -> DataFrame:
    """Deal the lines out evenly, wherever they are stored.

    One task reads a Parquet row group, and a single one may hold most of a
    table's text, however many tasks the scan has.  The lines are shuffled as
    text, before they become many times larger.
    """
    return lines.repartition("file_id", "line_no")


def count_cells(lines: DataFrame, headers: DataFrame) -> int:
    """At most how many effect rows the files in ``headers`` have, from the numbers of their lines and genes.

    No text is read.
    """
    per_file = lines_of(lines.where(F.col("line_no") > 0), headers).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    cells = per_file.join(headers.select("file_id", "n_fields"), "file_id").agg(F.sum(F.col("n_lines") * (F.col("n_fields") - 1)))
    return int(cells.first()[0] or 0)


def by_file(data: DataFrame) -> DataFrame:
    """Deal ``data_lines`` out by file, and those of a large file in runs of about ``TASK_CHARS``.

    So the rows that a task makes of its lines belong to few files, and fit in memory to be sorted.
    """
    n_chars = data.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    tasks = max(data.sparkSession.sparkContext.defaultParallelism, -(-n_chars // TASK_CHARS))
    # Lines of one file have about the same length, so this counts the text before a line.
    run = F.floor(F.col("line_no") * F.length("text") / TASK_CHARS)
    return data.repartition(tasks, "file_id", run)


def data_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line after the header: file_id, line_no, text, and model_id (the first field, unquoted)."""
    text = F.col("text")
    return (
        lines.where(F.col("line_no") > 0)
        .select("file_id", "line_no", clean_line(F.col("line")).alias("text"))
        .where(text != "")
        .select("*", unquote(first_field(text)).alias("model_id"))
    )


def parsed_lines(lines: DataFrame, headers: DataFrame, deal: Callable[[DataFrame], DataFrame] = spread) -> DataFrame:
    """Every non-blank data line of the files in ``headers``, split and validated.

    Columns: file_id, line_no, model_id (first field as written, unquoted),
    n_fields (of the line), values (cell texts after unquoting), reason
    (NULL for an accepted line, else too_few_fields, too_many_fields or
    bad_cell), plus the file's other columns of ``headers``, its arrays.

    The whole parse is plain codegen'd expressions (no per-field lambdas):
    one possessive regex over the value part proves every cell valid, and
    the field count is its commas plus two; only lines that fail it have
    their fields counted with the quote-aware tokenizer, to tell a wrong
    field count from a bad cell.  ``deal`` spreads the ``data_lines`` over tasks.
    """
    joined = deal(data_lines(lines)).join(headers.withColumnRenamed("n_fields", "header_fields"), "file_id")
    text = F.col("text")
    first = first_field(text)
    with_first = joined.select(
        "*",
        first.alias("first"),
        (F.length(text) > F.length(first)).alias("has_rest"),
    )
    rest = F.substr(F.col("text"), F.length("first") + 2)
    fast = with_first.select(
        "*",
        F.when(F.col("has_rest"), rest).alias("rest"),
    ).select(
        "*",
        F.when(~F.col("has_rest"), F.lit(True)).otherwise(F.col("rest").rlike(VALUES_PATTERN)).alias("cells_ok"),
        F.when(
            F.col("has_rest"),
            F.length("rest") - F.length(F.replace(F.col("rest"), F.lit(","), F.lit(""))) + 2,
        )
        .otherwise(F.lit(1))
        .alias("fast_fields"),
    )
    n = F.when(F.col("cells_ok"), F.col("fast_fields")).otherwise(csv_field_count(F.col("text")))
    counted = fast.select("*", n.cast("int").alias("n_fields"))
    reason = (
        F.when(F.col("n_fields") < F.col("header_fields"), F.lit(REJECT_TOO_FEW))
        .when(F.col("n_fields") > F.col("header_fields"), F.lit(REJECT_TOO_MANY))
        .when(~F.col("cells_ok"), F.lit(REJECT_BAD_CELL))
    )
    values = F.when(
        F.col("has_rest") & F.col("cells_ok"),
        F.split(F.replace(F.col("rest"), F.lit('"'), F.lit("")), ",", -1),
    ).otherwise(F.array().cast("array<string>"))
    return counted.select(
        "file_id",
        "line_no",
        "model_id",
        "n_fields",
        values.alias("values"),
        reason.alias("reason"),
        *[c for c in headers.columns if c not in ("file_id", "n_fields", "has_bom")],
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine list: file_id, line_no, model_id, reason.

    The reason passes through an outer explode, as a plain filter on it would
    evaluate the line grammar twice.
    """
    reasons = parsed.select("file_id", "line_no", "model_id", F.explode_outer(F.array("reason")).alias("reason"))
    return reasons.where(F.col("reason").isNotNull())


def long_cells(parsed: DataFrame) -> DataFrame:
    """Accepted lines exploded to one row per gene column.

    Columns: file_id, line_no, gene_pos (1-based), model_id, header,
    gene_symbol, entrez_id, entrez_greedy, cell (text), dependency_score.

    Rejected lines explode to nothing: the array to explode is emptied for
    them instead of filtering on the reason, and an outer explode is used, so
    the optimizer has no predicate to copy below the shuffle (which would
    evaluate the line grammar twice).
    """
    cells = parsed.select(
        "file_id",
        "line_no",
        "model_id",
        "headers",
        "symbols",
        "entrez_ids",
        "entrez_greedy",
        F.posexplode_outer(kept_values()).alias("pos", "cell"),
    ).where(F.col("pos").isNotNull())
    return cells.select(
        "file_id",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("gene_pos"),
        "model_id",
        F.get("headers", F.col("pos")).alias("header"),
        F.get("symbols", F.col("pos")).alias("gene_symbol"),
        F.get("entrez_ids", F.col("pos")).alias("entrez_id"),
        F.get("entrez_greedy", F.col("pos")).alias("entrez_greedy"),
        "cell",
        parse_cell(F.col("cell")).alias("dependency_score"),
    )


def effect_rows(cells: DataFrame) -> DataFrame:
    """The four-column fact table plus file_id: one row per accepted line and gene column."""
    return cells.select(*EFFECT_COLUMNS)


def by_model(lines: DataFrame, headers: DataFrame, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``summarise`` applied to the effect rows with all rows of a model in one task.

    The lines are dealt out before they are taken apart.  So ``summarise`` can
    group by model and gene without a shuffle of single scores, which are many
    times larger than their text.  A model with more text than a task should
    take, such as a control line, is left where it is, and Spark combines its
    scores before a shuffle.  These models are summarised apart, so the rows of
    ``summarise`` must not depend on other models, or be added up afterwards.
    """
    sizes = data_lines(lines_of(lines, headers)).groupBy("model_id").agg(F.sum(F.length("text")).alias("n_chars"))
    sizes, n_chars = persist_measured(sizes, "n_chars")
    large = sizes.where(F.col("n_chars") > TASK_CHARS).select("model_id")
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-n_chars // TASK_CHARS))

    def effects(deal: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return effect_rows(long_cells(parsed_lines(lines, headers, deal)))

    if large.isEmpty():
        return summarise(effects(lambda data: data.repartition(tasks, "model_id")))
    large = broadcast_if_within(large, MAX_BROADCAST_ROWS)
    others = summarise(effects(lambda data: data.join(large, "model_id", "left_anti").repartition(tasks, "model_id")))
    return others.unionByName(summarise(effects(lambda data: spread(data.join(large, "model_id", "left_semi")))))


def effects_of_genes(lines: DataFrame, headers: DataFrame, genes: DataFrame) -> DataFrame:
    """The effect rows of some gene columns only, given as rows of ``header_catalog``.

    Their places are known from the headers, so each line gives up just these
    cells, and files without any of the genes are not parsed.
    """
    columns = genes.groupBy("file_id").agg(F.collect_list(F.struct("gene_pos", "gene_symbol", "entrez_id")).alias("genes"))
    wanted = headers.select("file_id", "n_fields").join(columns, "file_id").withColumn("n_genes", F.size("genes"))
    parsed = parsed_lines(lines, broadcast_if_within(wanted, MAX_BROADCAST_HEADER_CELLS, weight="n_genes"))
    # As in long_cells, rejected lines explode to nothing instead of being filtered.
    gene = F.explode_outer(F.when(F.col("reason").isNull(), F.col("genes"))).alias("gene")
    return parsed.select("file_id", "model_id", "values", gene).where(F.col("gene").isNotNull()).select(
        "file_id",
        "model_id",
        "gene.gene_symbol",
        "gene.entrez_id",
        parse_cell(F.get("values", F.col("gene.gene_pos") - 1)).alias("dependency_score"),
    )


def screened_lines(parsed: DataFrame) -> DataFrame:
    """Per file and model with effect rows: n_lines accepted lines and the n_rows effect rows they hold.

    Counted from the lines and the width of their headers, without a look at single cells.
    """
    width = F.when(F.col("reason").isNull(), F.size("headers")).otherwise(0)
    return (
        parsed.groupBy("file_id", "model_id")
        .agg(F.count_if(width > 0).alias("n_lines"), F.sum(width).alias("n_rows"))
        .where(F.col("n_rows") > 0)
    )


def screened_symbols(headers: DataFrame, screened: DataFrame) -> DataFrame:
    """The gene symbols that occur in effect rows: those of the headers of files with accepted lines."""
    filled = headers.join(screened.select("file_id").distinct(), "file_id", "left_semi")
    return filled.select(F.explode("symbols").alias("gene_symbol")).distinct()


def kept_values(reason: str = "reason", values: str = "values") -> Column:
    """The cell texts of an accepted line; no cells for a rejected one."""
    return F.when(F.col(reason).isNull(), F.col(values)).otherwise(F.array().cast("array<string>"))


def score_arrays(parsed: DataFrame) -> DataFrame:
    """Accepted lines in id + array form: file_id, line_no, model_id, scores ARRAY<DOUBLE>.

    The compact wide layout for full-width matrices; the gene of position i
    is entry i of the file's header arrays.
    """
    return parsed.where(F.col("reason").isNull()).select(
        "file_id", "line_no", "model_id", F.transform("values", parse_cell).alias("scores")
    )
