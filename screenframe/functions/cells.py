"""Score cells: validation, typed parsing and the essential flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenframe.config import ESSENTIAL_THRESHOLD

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Whole numbers and exponent forms are numbers.
DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"

# The value part of a line (after the model id) whose every cell is valid:
# comma separated cells, each empty, NA, NaN or a decimal number, optionally
# wrapped in one pair of quotes.  Possessive quantifiers keep it linear.  Runs
# of plain decimal fractions, which most cells are, are tried first.
_CELL = r"(?:[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|NA)?+"
_QUOTED_OR_BARE = rf'(?:"{_CELL}"|{_CELL})'
VALUES_PATTERN = rf"^(?:(?:-?+\d++\.\d++,)++|{_QUOTED_OR_BARE},)*+{_QUOTED_OR_BARE}\z"

# Cell texts meaning "no value".
MISSING_TOKENS = ("", "NA")
NAN_TOKEN = "NaN"


def cell_is_valid(cell: Column) -> Column:
    """True when the (unquoted) cell is empty, NA, NaN or a decimal number."""
    return cell.isin(*MISSING_TOKENS) | (cell == NAN_TOKEN) | cell.rlike(DECIMAL_PATTERN)


def parse_cell(cell: Column) -> Column:
    """DOUBLE value of a valid cell: empty and NA are NULL, NaN is NaN."""
    return (
        F.when(cell.isin(*MISSING_TOKENS), F.lit(None).cast("double"))
        .when(cell == NAN_TOKEN, F.lit(float("nan")))
        .otherwise(cell.try_cast("double"))
    )


def parse_cell_lenient(cell: Column) -> Column:
    """DOUBLE value of any cell; text that is no number becomes NULL."""
    return F.when(cell_is_valid(cell), parse_cell(cell)).otherwise(F.lit(None).cast("double"))


def is_finite(score: Column) -> Column:
    """True for a non-NULL score that is neither NaN nor infinite."""
    return (
        score.isNotNull()
        & ~F.isnan(score)
        & (score != float("inf"))
        & (score != float("-inf"))
    )


def finite_or_null(score: Column) -> Column:
    """The score where finite, else NULL (so aggregates skip NaN)."""
    return F.when(is_finite(score), score)


def flag_essential(score: Column, threshold: float = ESSENTIAL_THRESHOLD) -> Column:
    """``score <= threshold``, the bound included; NaN, which is larger than every number, and NULL give false."""
    return F.coalesce(score <= F.lit(threshold), F.lit(False))
