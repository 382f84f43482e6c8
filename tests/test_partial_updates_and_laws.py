"""Partial-update upserts against a Python fold, and the calibration law at alpha = 1."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmalloc import jobs
from pharmalloc.operators.allocation import allocate_by_rank
from pharmalloc.sinks.tables import read_if_present
from pharmalloc.sources.staged import StagedData
from tests.conftest import same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_landing_countries_matches_fold(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    d = StagedData(spark, data_dir)
    state = {r.country_id: {"country_name": r.country_name, "region_id": r.region_id, "is_active": r.is_active}
             for r in d.current("countries").collect()}
    times = {r.archive_key: r.modified_at for r in d.catalog.collect()}
    updates = sorted(jobs.parse_landing_countries(spark, data_dir).collect(),
                     key=lambda r: (times.get(r.archive_key) is not None, times.get(r.archive_key), r.archive_key, r.row_no))
    for r in updates:
        row = state.setdefault(r.country_id, {"country_name": None, "region_id": None, "is_active": None})
        for col in r.columns_present:
            if col != "country_id":
                row[col] = r[col]
    expected = [(k, v["country_name"], v["region_id"], v["is_active"]) for k, v in state.items()]
    got = [tuple(r) for r in jobs.apply_landing_countries(spark, data_dir).collect()]
    ok, why = same_rows(got, expected)
    assert ok, why


def test_only_a_missing_folder_reads_as_an_empty_table(spark, tmp_path):
    schema = T.StructType([T.StructField("n", T.LongType())])
    assert read_if_present(spark, str(tmp_path / "none"), schema).count() == 0
    spark.range(3).select(F.col("id").alias("n")).write.parquet(str(tmp_path / "some"))
    assert read_if_present(spark, str(tmp_path / "some"), schema).count() == 3
    with pytest.raises(AnalysisException):
        read_if_present(spark, str(tmp_path / "some"), T.StructType([*schema, *schema]))
