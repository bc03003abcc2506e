"""Approximate, preview and sampling queries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import bisect
import collections
import math

import pytest

from screenframe.plans import distributions
from screenframe.plans.screen import SCREEN_TABLES_SQL
from tests.conftest import duck_rows


@pytest.fixture(scope="module")
def exact_scores(sf001):
    _, rows = duck_rows(sf001, SCREEN_TABLES_SQL + " SELECT gene_symbol, dependency_score FROM effects")
    return rows


def test_approx_gene_quantiles_rank_error(spark, sf001, exact_scores):
    finite = collections.defaultdict(list)
    for g, x in exact_scores:
        if x is not None and not math.isnan(x):
            finite[g].append(x)
    got = {r.gene_symbol: r for r in distributions.approx_gene_quantiles(spark, sf001).collect()}
    assert set(got) == {g for g, _ in exact_scores}
    for g, row in got.items():
        xs = sorted(finite.get(g, []))
        assert row.n_finite == len(xs)
        if not xs:
            assert row.q25 is None and row.median is None
            continue
        for p, q in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            lo, hi = bisect.bisect_left(xs, q), bisect.bisect_right(xs, q)
            target = p * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def test_approx_distinct_models_within_five_percent(spark, sf001):
    _, exact = duck_rows(sf001, SCREEN_TABLES_SQL +
                         " SELECT OncotreeLineage, count(*), count(DISTINCT model_id) FROM enriched GROUP BY 1")
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = {r.OncotreeLineage: (r.n_rows, r.approx_models)
           for r in distributions.approx_distinct_models_per_lineage(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (n, d) in want.items():
        assert got[k][0] == n
        assert abs(got[k][1] - d) <= 0.05 * d + 0.5


def test_preview_is_contained_in_scores(spark, sf001, exact_scores):
    pool = collections.Counter("nan" if x is not None and math.isnan(x) else x for _, x in exact_scores)
    got = collections.Counter(
        "nan" if x is not None and math.isnan(x) else x
        for (x,) in distributions.preview_scores(spark, sf001).collect()
    )
    assert sum(got.values()) == min(50_000, sum(pool.values()))
    assert all(pool[k] >= v for k, v in got.items())
