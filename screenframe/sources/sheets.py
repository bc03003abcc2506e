"""Model sheets (cell-line metadata CSV files) stored as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.config import MAX_BROADCAST_ROWS, MODEL_SHEET_COLUMNS
from screenframe.functions.csv_fields import clean_line, csv_fields
from screenframe.operators.joins import broadcast_if_within
from screenframe.sources.matrix import lines_of

_INT = r"^[+-]?\d{1,18}$"
_DOUBLE = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"
_BOOL = r"^(?i)(?:true|false)$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?)?$"


class MissingSheetError(FileNotFoundError):
    """No model sheet is listed, so there is no metadata to store."""


def metadata_rows(lines: DataFrame, sheets: DataFrame, columns=MODEL_SHEET_COLUMNS) -> DataFrame:
    """One row per non-blank data line of the given sheets, every value as text.

    Fields are matched to ``columns`` by the names in each sheet's header
    line, so sheets may order their columns differently.  Values are kept
    exactly as written after unquoting; an empty field is NULL.
    """
    text = lines_of(lines, sheets).select(
        "file_id", "line_no", clean_line(F.col("line")).alias("text")
    )
    header = text.where(F.col("line_no") == 0).select("file_id", csv_fields(F.col("text")).alias("names"))
    data = text.where((F.col("line_no") > 0) & (F.col("text") != "")).select(
        "file_id", "line_no", csv_fields(F.col("text")).alias("fields")
    )
    joined = data.join(broadcast_if_within(header, MAX_BROADCAST_ROWS), "file_id")
    picked = [
        F.nullif(F.get("fields", F.array_position("names", name).cast("int") - 1), F.lit("")).alias(name)
        for name in columns
    ]
    return joined.select("file_id", "line_no", *picked)


def infer_types(rows: DataFrame, columns) -> DataFrame:
    """Cast text columns to the narrowest type all their non-NULL values fit.

    INT, BIGINT, DOUBLE, BOOLEAN, DATE, TIMESTAMP or STRING, decided by one
    aggregate pass.  A column without values stays STRING.
    """
    checks = []
    for name in columns:
        c = F.col(name)
        present = c.isNotNull()
        checks.append(F.count(c).alias(f"{name}__values"))
        for tag, pattern in (("int", _INT), ("double", _DOUBLE), ("bool", _BOOL)):
            checks.append(F.bool_and(~present | c.rlike(pattern)).alias(f"{name}__{tag}"))
        for tag, pattern in (("date", _DATE), ("timestamp", _TIMESTAMP)):
            checks.append(F.bool_and(~present | (c.rlike(pattern) & c.try_cast(tag).isNotNull())).alias(f"{name}__{tag}"))
        checks.append(
            F.bool_and(~present | (c.try_cast("int").isNotNull() & c.rlike(_INT))).alias(f"{name}__small")
        )
    fits = rows.agg(*checks).first()
    out = []
    for name in columns:
        if not fits[f"{name}__values"]:
            dtype = "string"
        elif fits[f"{name}__small"]:
            dtype = "int"
        elif fits[f"{name}__int"]:
            dtype = "bigint"
        elif fits[f"{name}__double"]:
            dtype = "double"
        elif fits[f"{name}__bool"]:
            dtype = "boolean"
        elif fits[f"{name}__date"]:
            dtype = "date"
        elif fits[f"{name}__timestamp"]:
            dtype = "timestamp"
        else:
            dtype = "string"
        out.append(F.col(name).cast(dtype).alias(name) if dtype != "string" else F.col(name))
    return rows.select(*out)
