"""Wide-to-long reshaping of DataFrames that already have one column per gene.

For score files the long table is built from the text lines directly (see
``sources.matrix``); these helpers serve narrow wide DataFrames such as a
focused screen read with :func:`screenframe.plans.scans.wide_matrix`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.functions.headers import entrez_digits, symbol_split


def quoted(name: str) -> str:
    """A column name in backticks, so that dots and backticks in headers are plain text."""
    return "`" + name.replace("`", "``") + "`"


def value_columns(df: DataFrame, id_col: str | None = None) -> list[str]:
    """Every column but the id column (the first column when none is named)."""
    id_col = df.columns[0] if id_col is None else id_col
    return [c for c in df.columns if c != id_col]


def unpivot(df: DataFrame, id_col: str | None = None, keep_nulls: bool = True) -> DataFrame:
    """(model_id, gene_symbol_raw, dependency_score): one row per row and value column.

    Every value is cast to DOUBLE first, so whole-number or all-empty columns
    never change the type.  ``keep_nulls=False`` omits empty cells.
    """
    id_col = df.columns[0] if id_col is None else id_col
    values = value_columns(df, id_col)
    typed = df.select(
        F.col(quoted(id_col)).alias("model_id"),
        *[F.col(quoted(c)).cast("double").alias(c) for c in values],
    )
    long = typed.unpivot("model_id", [F.col(quoted(c)) for c in values], "gene_symbol_raw", "dependency_score")
    return long if keep_nulls else long.where(F.col("dependency_score").isNotNull())


def parse_long(long: DataFrame) -> DataFrame:
    """Adds gene_symbol and entrez_id parsed from ``gene_symbol_raw``."""
    raw = F.col("gene_symbol_raw")
    return long.select(
        "model_id",
        symbol_split(raw).alias("gene_symbol"),
        entrez_digits(raw).alias("entrez_id"),
        "dependency_score",
    )
