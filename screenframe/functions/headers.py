"""Gene header parsing.  A header such as ``KRX12 (40417)`` holds a symbol and an Entrez id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def symbol_split(header: Column) -> Column:
    """Text before the first `` (``; the whole header when there is none.

    Matches a regex split on `` \\(`` taking element 0.
    """
    return F.get(F.split(header, r" \(", -1), 0)


def symbol_split_part(header: Column) -> Column:
    """Field 1 of a literal split on `` (`` (same result as :func:`symbol_split`)."""
    return F.substring_index(header, " (", 1)


def entrez_digits(header: Column) -> Column:
    """Digits of the first parenthesised all-digit group, else ``''``; leading zeros kept."""
    return F.regexp_extract(header, r"\((\d+)\)", 1)


def entrez_greedy(header: Column) -> Column:
    """Everything between the first ``(`` and the last ``)``, else ``''``."""
    return F.regexp_extract(header, r"\((.*)\)", 1)
