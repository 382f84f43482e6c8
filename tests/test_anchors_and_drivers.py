"""Anchored estimates and the drivers of their change, on small made-up markets with hand-made results."""

from decimal import Decimal

import pytest

from pharmalloc.operators.allocation import allocate_by_rank, anchored_estimates

RANKINGS = "country_id long, quarter string, category_id long, drug_id long, rank int"
SALES = "country_id long, quarter string, category_id long, total_revenue decimal(18,2)"
OWN = "country_id long, quarter string, drug_id long, revenue decimal(18,2)"


def allocation(spark, rankings, sales):
    sales = [(*s[:3], None if s[3] is None else Decimal(s[3])) for s in sales]
    return allocate_by_rank(spark.createDataFrame(rankings, RANKINGS), spark.createDataFrame(sales, SALES), True)


def test_anchored_estimates(spark):
    q = "2024Q1"
    rankings = [(1, q, 1, 10, 1), (1, q, 1, 11, 2), (1, q, 1, 12, 3), (1, q, 1, 13, None)]
    rankings += [(1, q, 2, 20, 1), (1, q, 2, 21, 2), (1, q, 3, 30, 1), (1, q, 3, 31, 2), (1, q, 4, 40, 1), (1, q, 4, 41, 1)]
    sales = [(1, q, 1, 1100), (1, q, 2, 100), (1, q, 3, 90), (1, q, 4, None)]
    own = [(1, q, 10, Decimal(600)), (1, q, 20, Decimal(150)), (1, q, 31, None), (1, q, 41, Decimal(5)), (2, q, 30, Decimal(7))]
    got = anchored_estimates(allocation(spark, rankings, sales), spark.createDataFrame(own, OWN)).collect()
    found = {r.drug_id: (r.source, r.estimate if r.estimate is None else round(r.estimate, 6), r.overdrawn) for r in got}
    assert found == {
        10: ("actual", 600, False), 11: ("estimated", 300, False), 12: ("estimated", 200, False), 13: ("estimated", None, False),
        20: ("actual", 150, True), 21: ("estimated", 0, True),
        30: ("estimated", 60, False), 31: ("estimated", 30, False),
        40: ("estimated", None, False), 41: ("actual", 5, False),
    }
    assert {r.drug_id: r.rank_estimate for r in got}[11] == pytest.approx(300)
