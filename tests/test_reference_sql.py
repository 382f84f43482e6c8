"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

import os

import duckdb
import pytest

from pharmalloc import jobs
from pharmalloc.sql import reference_sql
from tests.conftest import same_rows

TABLES = [
    "regions", "countries", "categories", "companies", "drugs", "drug_rankings", "category_sales",
    "sales_our_company", "archive_catalog", "archive_lines", "run_events",
]
SQL = reference_sql()


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(jobs, name)(spark, data_dir)
    expected = duck(data_dir).execute(SQL[name])
    exp_cols = [d[0] for d in expected.description]
    assert got.columns == exp_cols
    ok, why = same_rows([tuple(r) for r in got.collect()], expected.fetchall())
    assert ok, why
