"""The rank-decay fit agrees with a brute-force minimization over the same labelled rows."""

import math

import numpy as np
import pytest

from pharmalloc import jobs
from pharmalloc.operators.allocation import allocate_by_rank
from pharmalloc.sources.staged import StagedData


def _brute_force(alloc_rows, own_rows, category=None):
    markets = {}
    for r in alloc_rows:
        if r.rank is not None:
            markets.setdefault((r.country_id, r.quarter, r.category_id), []).append(r.rank)
    revenue = {(r.country_id, r.quarter, r.drug_id): (r.category_id, r.rank, r.total_revenue) for r in alloc_rows}
    labelled = []
    for o in own_rows:
        hit = revenue.get((o.country_id, o.quarter, o.drug_id))
        if hit is None or o.revenue is None or o.revenue <= 0:
            continue
        cat, rank, total = hit
        if rank is None or total is None or total <= 0 or (category is not None and cat != category):
            continue
        labelled.append((math.log(float(o.revenue) / float(total)), rank, markets[(o.country_id, o.quarter, cat)]))

    def loss(alpha):
        return sum((a + alpha * math.log(r) + math.log(sum(x ** -alpha for x in ranks))) ** 2 for a, r, ranks in labelled)

    grid = np.arange(0.0, 3.0001, 0.001)
    values = [loss(a) for a in grid]
    return float(grid[int(np.argmin(values))]), len(labelled)


def test_fit_matches_brute_force(spark, small_dir):
    d = StagedData(spark, small_dir)
    alloc = allocate_by_rank(d.current("drug_rankings"), d.current("category_sales"), per_quarter=True).collect()
    own = d.current("sales_our_company").collect()
    fit = {r.category_id: r for r in jobs.fit_rank_decay(spark, small_dir).collect()}
    alpha, n = _brute_force(alloc, own)
    assert fit[None].rows == n
    assert fit[None].alpha == pytest.approx(alpha, abs=0.01)
    for cat, row in fit.items():
        if cat is not None:
            a, m = _brute_force(alloc, own, cat)
            assert row.rows == m and m >= 30
            assert row.alpha == pytest.approx(a, abs=0.01)
