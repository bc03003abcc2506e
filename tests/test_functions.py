"""Column functions: CSV fields, header parsing, cells, terms and formatting."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from screenframe.functions.cells import VALUES_PATTERN, cell_is_valid, parse_cell
from screenframe.functions.csv_fields import clean_line, csv_fields
from screenframe.functions.headers import entrez_digits, entrez_greedy, symbol_split, symbol_split_part


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_csv_fields_quotes_and_commas(spark):
    line = 'x,"a,b","say ""hi""",,"",end'
    assert _one(spark, csv_fields, line) == ["x", "a,b", 'say "hi"', "", "", "end"]
    assert _one(spark, csv_fields, "a,b,") == ["a", "b", ""]
    assert _one(spark, csv_fields, ",a") == ["", "a"]


def test_clean_line_drops_bom_and_one_cr(spark):
    assert _one(spark, clean_line, "\ufeff,A (1)\r") == ",A (1)"
    assert _one(spark, clean_line, "x\r\r") == "x\r"


# Field texts for the round trip: printable text including quotes, commas
# and spaces, no line breaks (records are single lines).
FIELD = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"), max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(FIELD, min_size=1, max_size=8))
def test_csv_fields_round_trip_python_writer(spark, fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    assert _one(spark, csv_fields, buf.getvalue()) == fields


def test_header_rules(spark):
    cases = {
        "A1BG (1)": ("A1BG", "1", "1"),
        "NOID": ("NOID", "", ""),
        "ODD (Unknown)": ("ODD", "", "Unknown"),
        "X (a) (12)": ("X", "12", "a) (12"),
        "TIGHT(7)": ("TIGHT(7)", "7", "7"),
        "Z (007)": ("Z", "007", "007"),
        "KRX  (9)": ("KRX ", "9", "9"),
    }
    for header, (symbol, digits, greedy) in cases.items():
        assert _one(spark, symbol_split, header) == symbol
        assert _one(spark, symbol_split_part, header) == symbol
        assert _one(spark, entrez_digits, header) == digits
        assert _one(spark, entrez_greedy, header) == greedy


def test_cell_grammar(spark):
    good = {"": None, "NA": None, "-1": -1.0, "2.5e-1": 0.25, "+.5": 0.5, "3.": 3.0, "1E3": 1000.0}
    for text, value in good.items():
        assert _one(spark, cell_is_valid, text) is True
        assert _one(spark, parse_cell, text) == value
    assert str(_one(spark, parse_cell, "NaN")) == "nan"
    for bad in ["abc", "1d", " 1", "Infinity", "nan", "1e", ".", "-", "0x10", "1,5"]:
        assert _one(spark, cell_is_valid, bad) is False


def test_values_pattern_matches_cell_grammar(spark):
    ok = '-0.5,"0.25",,NA,NaN,1e-3,""'
    bad = ["-0.5,abc", '"1,5"', "1;2", "NAN", '"1"x']
    df = spark.createDataFrame([(ok,)] + [(b,) for b in bad], "v string")
    got = [r[0] for r in df.select(F.col("v").rlike(VALUES_PATTERN)).collect()]
    assert got == [True] + [False] * len(bad)


def test_values_pattern_accepts_exactly_valid_cells(spark):
    good = ["", "NA", "NaN", "-0.25", "1.5", "+1.5", "7", "-7", "1.", ".5", "-.5", "1e5", "-1.25E-3", '"0.5"', '""', '"NA"']
    bad = ["x", "-", ".", "1.5.2", "--1.5", "1.5e", "nan", "1.5 ", " 1.5", "NA1", '"1.5', '1.5"', "0x1", "1.5\n"]
    places = ["{}", "{},0.5", "0.5,{}", "-0.5,1.25,{},0.5,-2.0"]
    rows = [(p.format(c), c in good) for c in good + bad for p in places]
    long = "-0.1234," * 20_000
    rows += [(long, True), (long + "x", False), ("1.5,", True), (",", True)]
    cells = spark.createDataFrame(rows, "text string, valid boolean")
    assert cells.where(F.col("text").rlike(VALUES_PATTERN) != F.col("valid")).collect() == []
