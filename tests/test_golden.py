"""Golden results on a hand-written 4 x 8 matrix and its model sheet."""

from __future__ import annotations

import math

import pytest

from screenframe.operators import distribution, ranking
from screenframe.plans import quality
from screenframe.plans.screen import Screen
from screenframe.sources import matrix
from tests.fixtures import golden_folder, ts


@pytest.fixture(scope="module")
def golden(spark):
    searches_log = [
        (1, " rpl15 ", ts(3)),
        (2, "TP53", ts(3)),
        (3, "C1orf9", ts(4)),
        (4, "c1orf9", ts(4)),
        (5, "   ", ts(4)),
        (6, None, ts(5)),
        (6, None, ts(5)),
    ]
    return Screen(spark, golden_folder(searches=searches_log))


def test_long_rows_keep_and_drop_empty_cells(golden):
    effects = golden.effects
    assert effects.count() == 32
    assert effects.where("dependency_score IS NOT NULL").count() == 26


def test_header_parsing(golden):
    rows = {r.header: (r.gene_symbol, r.entrez_id, r.entrez_greedy) for r in golden.catalog.collect()}
    assert rows["A1BG (1)"] == ("A1BG", "1", "1")
    assert rows["NOID"] == ("NOID", "", "")
    assert rows["ODD (Unknown)"] == ("ODD", "", "Unknown")


def test_essential_flag_is_inclusive(golden):
    from screenframe.functions.cells import flag_essential
    from pyspark.sql import functions as F

    flagged = golden.effects.where(flag_essential(F.col("dependency_score")))
    assert flagged.count() == 7
    assert flagged.where("gene_symbol = 'SNRPD3' AND dependency_score = -1.0").count() == 1


def test_essential_genes_ranking(golden):
    rows = [(r.gene_symbol, r.avg_score) for r in ranking.essential_genes(golden.effects).collect()]
    assert rows == [
        ("RPL15", -2.0), ("SNRPD3", -1.25), ("C1orf9", -0.5), ("A1BG", 0.0),
        ("NOID", 0.25), ("ODD", 0.25), ("TP53", 0.5), ("EMPTY", None),
    ]


def test_histogram_with_seven_bins(golden):
    rows = distribution.score_histogram(golden.effects, k=7).orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 3, 2, 2, 5, 10, 3]
    assert rows[0].lo_edge == -2.5 and math.isclose(rows[0].hi_edge, -2.0)


def test_quality_checks(golden):
    q1 = quality.check_null_symbols_of(golden.headers, golden.screened).first()
    assert (q1.n_rows, q1.n_null, q1.passed) == (32, 0, True)
    q2 = {r.gene_symbol: r.passed for r in
          quality.check_control_genes_of(golden.effects, ["RPL15", "SNRPD3", "TP53", "ABSENT"]).collect()}
    assert q2 == {"RPL15": True, "SNRPD3": True, "TP53": False, "ABSENT": False}


def test_inventory_counts_cells(golden):
    row = quality.file_inventory_of(golden.effect_files, golden.lines, golden.headers, golden.parsed).first()
    assert (row.n_genes, row.n_lines, row.n_rejected, row.n_models, row.n_cells, row.n_null, row.n_nan) == (8, 4, 0, 4, 32, 6, 0)


def test_only_searched_genes_leave_the_lines(golden):
    genes = golden.catalog.where("gene_symbol = 'TP53'")
    rows = matrix.effects_of_genes(golden.lines, golden.headers, genes)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, golden.effects.where("gene_symbol = 'TP53'").collect()))


def test_metadata_is_text_and_empty_fields_are_null(golden):
    rows = {r.ModelID: r for r in golden.metadata.collect()}
    assert rows["ACH-000001"].Age == "60"
    assert rows["ACH-000003"].Age is None
    assert rows["ACH-000002"].OncotreeSubtype is None
