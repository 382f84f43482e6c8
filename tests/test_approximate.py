"""Approximate distinct counts and quantiles stay within their stated error of the exact answers."""

import math
import os

import duckdb

from pharmalloc import jobs


def test_distinct_ranked_drugs_within_bound(spark, mid_dir):
    got = {(r.country_id, r.quarter): (r.distinct_drugs, r.rows) for r in jobs.approx_distinct_ranked_drugs(spark, mid_dir).collect()}
    exact = duckdb.sql(
        f"SELECT country_id, quarter, count(DISTINCT drug_id), count(*) "
        f"FROM '{os.path.join(mid_dir, 'drug_rankings.parquet')}' GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for c, q, n, rows in exact:
        approx, got_rows = got[(c, q)]
        assert got_rows == rows
        assert abs(approx - n) <= 0.1 * n + 2


def test_revenue_quantiles_within_rank_bound(spark, mid_dir):
    from pharmalloc.sources.staged import StagedData

    sales = StagedData(spark, mid_dir).current("category_sales").where("total_revenue IS NOT NULL")
    values = {}
    for r in sales.select("category_id", "total_revenue").collect():
        values.setdefault(r.category_id, []).append(float(r.total_revenue))
    for r in jobs.approx_revenue_quantiles(spark, mid_dir).collect():
        v = sorted(values[r.category_id])
        n = len(v)
        assert r.markets == n
        for got, p in ((r.median, 0.5), (r.p90, 0.9)):
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            target = math.ceil(p * n)
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1
