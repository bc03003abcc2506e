"""CSV field splitting as Spark column expressions.

Lines are comma separated with double-quote quoting (a doubled quote inside a
quoted field is one quote).  A line without any quote is split with a plain
``split``; a line holding quotes goes through a regex tokenizer whose
possessive quantifiers keep it linear on long lines.  Both run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match of this pattern against "," + line: a quoted field
# (possibly followed by stray text up to the next comma) or an unquoted run.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*|[^,]*)'

# The first field of a line (same grammar as one field above).
FIRST_FIELD_PATTERN = r'^("(?:[^"]++|"")*+"[^,]*|[^,]*)'

BOM = "\ufeff"


def clean_line(line: Column) -> Column:
    """Drop a leading U+FEFF and a trailing CR."""
    no_cr = F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(no_cr.startswith(BOM), F.substr(no_cr, F.lit(2))).otherwise(no_cr)


def first_field(line: Column) -> Column:
    """The raw (still quoted) first field of a line."""
    return F.when(line.startswith('"'), F.regexp_extract(line, FIRST_FIELD_PATTERN, 1)).otherwise(
        F.substring_index(line, ",", 1)
    )


def unquote(field: Column) -> Column:
    """Remove the surrounding quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def csv_field_count(line: Column) -> Column:
    """Number of CSV fields of a line (quoted commas do not split), without per-field lambdas."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    return F.when(F.instr(line, '"') > 0, F.size(tokens)).otherwise(
        F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1
    )


def csv_fields(line: Column) -> Column:
    """ARRAY<STRING> of the unquoted fields of one CSV line."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    return F.when(F.instr(line, '"') > 0, F.transform(tokens, unquote)).otherwise(
        F.split(line, ",", -1)
    )
