"""One metadata table from the model sheets of all sites and releases, whatever columns they carry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.config import LINEAGE_COLUMNS, MAX_BROADCAST_ROWS, MODEL_SHEET_COLUMNS
from screenframe.functions.csv_fields import clean_line, csv_fields
from screenframe.operators.joins import broadcast_if_within
from screenframe.plans.screen import Screen, both_listings_sql
from screenframe.sources import matrix
from screenframe.sources.store import TableStore

# A sheet without one of these columns is of no use and refused.
REQUIRED_COLUMNS = ("ModelID", *LINEAGE_COLUMNS)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _text_lines(screen: Screen) -> DataFrame:
    lines = matrix.lines_of(screen.lines, screen.sheet_files)
    return lines.select("file_id", "line_no", clean_line(F.col("line")).alias("text")).where(F.col("text") != "")


def sheet_layouts(screen: Screen) -> DataFrame:
    """One row per current sheet: where its header is, the names in it, and the known columns it lacks or repeats.

    The header is the first line that is not blank.  Names compare without
    regard to ASCII case; white space counts.
    """
    head = _text_lines(screen).groupBy("file_id").agg(F.min(F.struct("line_no", "text")).alias("head"))
    names = F.transform(csv_fields(F.col("head.text")), lambda name: F.translate(name, _UPPER, _LOWER))
    layouts = screen.sheet_files.select("file_id", "path", "release").join(head, "file_id", "left").select(
        "file_id", "path", "release", F.col("head.line_no").alias("header_line"),
        F.coalesce(names, F.array().cast("array<string>")).alias("names"),
    )

    def times(column: str) -> Column:
        return F.size(F.filter("names", lambda name: name == column.lower()))

    lacks = F.array_compact(F.array(*(F.when(times(c) == 0, F.lit(c)) for c in REQUIRED_COLUMNS)))
    repeats = F.array_compact(F.array(*(F.when(times(c) > 1, F.lit(c)) for c in MODEL_SHEET_COLUMNS)))
    return layouts.select("*", lacks.alias("lacks"), repeats.alias("repeats"))


def merged_rows(screen: Screen, layouts: DataFrame) -> DataFrame:
    """Every data line of the accepted sheets under the ten fixed columns; what a sheet or line lacks is NULL."""
    accepted = layouts.where((F.size("lacks") == 0) & (F.size("repeats") == 0))
    rows = _text_lines(screen).join(broadcast_if_within(accepted, MAX_BROADCAST_ROWS), "file_id").where("line_no > header_line")
    values = [
        F.nullif(F.get("fields", F.array_position("names", c.lower()).cast("int") - 1), F.lit("")).alias(c) for c in MODEL_SHEET_COLUMNS
    ]
    return rows.select("path", "release", "names", csv_fields(F.col("text")).alias("fields")).select("path", "release", *values)


def merge(screens: dict[str, Screen], root: str) -> DataFrame:
    """Replace the merged metadata table and the list of refused sheets; returns the merged table.

    A stored table whose columns or types would change is left as it was, and the job fails.
    """
    layouts = {listing: sheet_layouts(screen) for listing, screen in screens.items()}
    refused = reduce(DataFrame.unionByName, layouts.values()).where((F.size("lacks") > 0) | (F.size("repeats") > 0))
    spark = refused.sparkSession
    merged = TableStore(spark, f"{root}/merged_metadata")
    merged.write(reduce(DataFrame.unionByName, (merged_rows(screen, layouts[n]) for n, screen in screens.items())))
    TableStore(spark, f"{root}/refused_sheets").write(refused.select("path", "release", "lacks", "repeats"))
    return merged.read()


# -- jobs over a data folder ---------------------------------------------------


def merge_model_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model sheets of all sites and releases as one stored metadata table."""
    screens = Screen.with_archive(spark, data_dir)
    return merge(screens, screens["screen"].output_root)


# -- reference SQL (DuckDB) ----------------------------------------------------

_PICKED = ",\n       ".join(f"nullif(fields[list_position(names, lower('{c}'))], '') AS {c}" for c in MODEL_SHEET_COLUMNS)
_LACKING = " AND ".join(f"list_contains(names, lower('{c}'))" for c in REQUIRED_COLUMNS)
_SINGLE = " AND ".join(f"len(list_filter(names, lambda n: n = lower('{c}'))) <= 1" for c in MODEL_SHEET_COLUMNS)

MERGE_MODEL_SHEETS_SQL = "WITH " + both_listings_sql(
    "sheet_lines", "SELECT file_id, path, release, line_no, fields FROM sheet_tok JOIN sheets USING (file_id) WHERE text <> ''"
) + f""",
heads AS (
  SELECT listing, file_id, min(line_no) AS header_line, list_transform(arg_min(fields, line_no), lambda n: lower(n)) AS names
  FROM sheet_lines GROUP BY ALL
)
SELECT path, release,
       {_PICKED}
FROM sheet_lines JOIN heads USING (listing, file_id)
WHERE line_no > header_line AND {_LACKING} AND {_SINGLE}
"""
