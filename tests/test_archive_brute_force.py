"""The latest-archive run and the ingest counts against plain-Python versions of the same rules."""

from collections import Counter

from pyspark.sql import functions as F

from pharmalloc import jobs
from pharmalloc.sources.staged import StagedData
from tests.test_landing_brute_force import brute_force


def test_latest_archive_run_matches_python_allocation(spark, small_dir):
    d = StagedData(spark, small_dir)
    key = jobs.latest_archive(spark, small_dir).first().archive_key
    _, accepted, _ = brute_force([r for r in d.lines.collect() if r.archive_key == key])
    rank_rows = [r for r in accepted["drug_rankings"] if r[0] == key]
    sales_rows = [r for r in accepted["category_sales"] if r[0] == key]
    # Row layouts: (archive_key, row_no, *table columns in stored order).
    joined = [
        (rk[2], rk[3], rk[4], rk[5], rk[6], s[6])
        for rk in rank_rows
        for s in sales_rows
        if (rk[2], rk[3], rk[4]) == (s[2], s[3], s[4])
    ]
    totals = Counter()
    for country, quarter, category, drug, rank, revenue in joined:
        if rank is not None:
            totals[(country, category)] += 1.0 / rank
    # Names multiply rows whose key repeats in the archive's own drug list.
    drug_copies = Counter(r[2] for r in accepted["drugs"] if r[0] == key)
    expected = []
    for country, quarter, category, drug, rank, revenue in joined:
        mu = None
        if rank is not None and revenue is not None:
            mu = (1.0 / rank) / totals[(country, category)] * float(revenue)
        expected += [((country, quarter, category, drug, rank), mu)] * max(1, drug_copies[drug])
    got = [((r.country_id, r.quarter, r.category_id, r.drug_id, r.rank), r.mean_sales)
           for r in jobs.latest_archive_run(spark, small_dir).collect()]
    assert Counter(k for k, _ in got) == Counter(k for k, _ in expected)

    def order(pairs):
        return sorted(pairs, key=lambda p: (str(p[0]), -1 if p[1] is None else p[1]))

    for (k1, mean), (k2, mu) in zip(order(got), order(expected)):
        assert k1 == k2
        if mu is None:
            assert mean is None
        else:
            assert abs(mean - mu) <= 0.006 * abs(mu) + 1e-9
