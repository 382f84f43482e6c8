"""Rank-based allocation on the hand-made delivery: golden values and edge cases."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pharmalloc.operators.allocation import allocate_by_rank, add_names, rankings_category_fallback
from pharmalloc.operators.upsert import current_rows
from tests import golden


def _cur(spark, name, rows=None):
    return golden.staged(spark, name, rows).drop("batch_id", "row_no")


def _estimates(df):
    return {(r.country_id, r.quarter, r.drug_id): r.estimate for r in df.collect()}


def test_golden_allocation_both_modes(spark):
    for per_quarter in (False, True):
        out = _estimates(allocate_by_rank(_cur(spark, "drug_rankings"), _cur(spark, "category_sales"), per_quarter))
        assert len(out) == 7  # the 2024Q2 ranking has no sales row
        expected = {(1, 1): 600, (1, 2): 300, (1, 3): 200, (1, 4): 450, (1, 5): 450, (2, 2): 400, (2, 1): 100}
        for (c, d), v in expected.items():
            assert out[(c, "2024Q1", d)] == pytest.approx(v)


def test_across_quarters_under_allocates_unless_per_quarter(spark):
    sales = golden.ROWS["category_sales"] + [(1, "2024Q2", 10, 170, Decimal("1700"))]
    r, s = _cur(spark, "drug_rankings"), _cur(spark, "category_sales", sales)
    ref = _estimates(allocate_by_rank(r, s, per_quarter=False))
    assert ref[(1, "2024Q1", 1)] == pytest.approx(388.2353, abs=1e-4)
    assert ref[(1, "2024Q1", 2)] == pytest.approx(194.1176, abs=1e-4)
    assert ref[(1, "2024Q1", 3)] == pytest.approx(129.4118, abs=1e-4)
    assert ref[(1, "2024Q2", 1)] == pytest.approx(600, abs=1e-4)
    pq = _estimates(allocate_by_rank(r, s, per_quarter=True))
    assert [pq[(1, "2024Q1", d)] for d in (1, 2, 3)] == pytest.approx([600, 300, 200])
    assert pq[(1, "2024Q2", 1)] == pytest.approx(1700)


def test_null_rank_is_skipped_and_zero_rank_fails(spark):
    rows = [r if r[3] != 3 else (*r[:4], None) for r in golden.ROWS["drug_rankings"]]
    out = _estimates(allocate_by_rank(_cur(spark, "drug_rankings", rows), _cur(spark, "category_sales"), True))
    assert out[(1, "2024Q1", 1)] == pytest.approx(733.3333, abs=1e-4)
    assert out[(1, "2024Q1", 2)] == pytest.approx(366.6667, abs=1e-4)
    assert out[(1, "2024Q1", 3)] is None
    zero = [r if r[3] != 3 else (*r[:4], 0) for r in golden.ROWS["drug_rankings"]]
    with pytest.raises(PySparkException):
        allocate_by_rank(_cur(spark, "drug_rankings", zero), _cur(spark, "category_sales"), True).collect()


def test_better_rank_never_gets_less(spark):
    a = allocate_by_rank(_cur(spark, "drug_rankings"), _cur(spark, "category_sales"), True).collect()
    by_market = {}
    for r in a:
        by_market.setdefault((r.country_id, r.quarter, r.category_id), []).append((r.rank, r.estimate))
    for rows in by_market.values():
        rows.sort()
        assert all(x[1] >= y[1] - 1e-9 for x, y in zip(rows, rows[1:]))


def test_names_keep_unknown_drugs(spark):
    rankings = golden.ROWS["drug_rankings"] + [(1, "2024Q1", 20, 99, 2)]  # drug 99 is unknown
    a = allocate_by_rank(_cur(spark, "drug_rankings", rankings), _cur(spark, "category_sales"), True)
    names = add_names(a, _cur(spark, "drugs"), _cur(spark, "categories"), _cur(spark, "companies"), _cur(spark, "countries"))
    row = names.where(F.col("drug_id") == 99).first()
    assert row.drug_name is None and row.company_name is None and row.category_name == "Antibiotics"


def test_category_fallback_flags_source(spark):
    rankings = [(1, "2024Q1", None, 4, 1), (1, "2024Q1", 10, 5, 1), (1, "2024Q1", None, 77, 1)]
    out = {r.drug_id: r for r in rankings_category_fallback(_cur(spark, "drug_rankings", rankings), _cur(spark, "drugs")).collect()}
    assert (out[4].category_id, out[4].source, out[4].mismatch) == (20, "drug", False)
    assert (out[5].category_id, out[5].source, out[5].mismatch) == (10, "ranking", True)
    assert (out[77].category_id, out[77].source) == (None, "none")


def test_upsert_keeps_last_delivery_and_is_idempotent(spark):
    import datetime as dt

    first = golden.staged(spark, "companies", batch="a_2024Q1.zip")
    second = golden.staged(spark, "companies", [(100, "Company A2", False)], batch="b_2024Q2.zip")
    cat = golden.catalog(spark, [("a_2024Q1.zip", dt.datetime(2024, 1, 1), 1), ("b_2024Q2.zip", dt.datetime(2024, 4, 1), 1)])
    rows = first.unionByName(second)
    once = sorted(current_rows(rows, cat, ["company_id"]).collect())
    twice = sorted(current_rows(rows.unionByName(rows), cat, ["company_id"]).collect())
    assert once == twice
    assert {r.company_id: r.company_name for r in once} == {100: "Company A2", 200: "Company B"}


def test_upsert_sets_aside_rows_with_a_null_key(spark):
    import tempfile

    from pharmalloc.sinks.tables import KeyedStore

    rows = golden.ROWS["companies"] + [(None, "No Id Pharma", True)]  # made-up row with a missing key
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="keyed-"), golden.catalog(spark))
    stored = store.upsert("companies", golden.staged(spark, "companies", rows))
    assert sorted(r.company_id for r in stored.collect()) == [100, 200]
    rejected = spark.read.parquet(store.rejected_path("companies")).collect()
    assert [r.company_name for r in rejected] == ["No Id Pharma"]
