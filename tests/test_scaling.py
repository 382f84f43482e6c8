"""Steps whose memory or shuffles must not outgrow their tables."""

import re
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pharmalloc.operators.allocation import allocate_by_rank
from pharmalloc.operators.upsert import current_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_are_dealt_before_they_are_sorted(spark):
    rows = spark.createDataFrame([(1, "2024Q1", 5, 1, "a.zip", 1)], "country_id long, quarter string, drug_id long, rank int, batch_id string, row_no long")
    catalog = spark.createDataFrame([("a.zip", None)], "archive_key string, modified_at timestamp")
    plan = _plan(current_rows(rows, catalog, ["country_id", "quarter", "drug_id"]))
    # A plan reads upwards: nothing below the shuffle picks rows, for which it would sort a whole input file.
    assert "WindowGroupLimit" in plan and "WindowGroupLimit" not in plan[plan.index("Exchange hashpartitioning(drug_id") :]


def test_archives_of_the_same_time_apply_in_the_order_of_their_keys(spark):
    time = datetime(2024, 1, 1)
    catalog = spark.createDataFrame([("a", time), ("b", time), ("c", datetime(2024, 2, 1)), ("d", None)], "archive_key string, modified_at timestamp")
    staged = [(1, "b", 1), (1, "a", 9), (2, "c", 1), (2, "b", 5), (2, "x", 7), (3, "d", 8), (3, "x", 1), (3, "x", 2), (4, "c", 1), (4, "c", 3), (5, "d", 1), (5, "a", 1)]
    rows = spark.createDataFrame(staged, "drug_id long, batch_id string, row_no long")
    assert sorted(map(tuple, current_rows(rows, catalog, ["drug_id"]).collect())) == [(1, "b", 1), (2, "c", 1), (3, "x", 2), (4, "c", 3), (5, "a", 1)]
