"""Sampled bands, landing-record parsing, catalog choices, run history and partial updates."""

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pharmalloc.operators.runs import run_history
from pharmalloc.operators.upsert import apply_partial_updates
from pharmalloc.sources import catalog as catalog_ops


def _lines(spark, member, lines):
    rows = [("a_2024Q1.zip", member, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "archive_key string, member string, line_no long, line string")


def test_latest_archive_ties_and_labels(spark):
    cat = spark.createDataFrame(
        [
            ("a_2024Q2.zip", dt.datetime(2024, 1, 1), 1),
            ("c_2024Q1.zip", dt.datetime(2024, 2, 1), 1),
            ("b_2024Q1.zip", dt.datetime(2024, 2, 1), 1),
            ("d_2024Q3.ZIP", dt.datetime(2024, 3, 1), 1),
        ],
        "archive_key string, modified_at timestamp, size_bytes long",
    )
    assert catalog_ops.latest_archive(spark, cat).first().archive_key == "b_2024Q1.zip"
    labels = spark.createDataFrame(
        [("2023Q9/a_2024Q1.zip", dt.datetime(2024, 1, 1), 1), ("x.zip", dt.datetime(2024, 2, 1), 1)],
        "archive_key string, modified_at timestamp, size_bytes long",
    )
    got = {r.archive_key: r.quarter for r in catalog_ops.archive_labels(labels).collect()}
    assert got == {"2023Q9/a_2024Q1.zip": "2023Q9", "x.zip": None}
    with pytest.raises(PySparkException):
        catalog_ops.latest_archive(spark, labels).collect()


def test_run_history_folds_events(spark):
    t = [dt.datetime(2024, 1, 1, h) for h in range(5)]
    events = spark.createDataFrame(
        [
            (1, "2024Q1", "Failed", "lost", t[0]),
            (2, "2024Q1", "In Progress", None, t[1]),
            (3, "2024Q1", "In Progress", None, t[2]),
            (4, "2024Q1", "Success", "ok", t[3]),
            (5, "2024Q1", "Failed", "boom\nline two", t[4]),
        ],
        "event_id long, quarter string, status string, message string, ts timestamp",
    )
    runs = {r.id: r for r in run_history(events).collect()}
    assert set(runs) == {2, 3}
    assert runs[2].status == "In Progress" and runs[2].completed_at is None
    assert runs[3].status == "Failed" and runs[3].message == "boom\nline two" and runs[3].completed_at == t[4]


def test_partial_updates_touch_only_carried_columns(spark):
    base = spark.createDataFrame([(1, "India", 1, True), (2, "Germany", 2, True)], "country_id long, country_name string, region_id long, is_active boolean")
    upd = spark.createDataFrame(
        [(2, "DE", None, None, ["country_id", "country_name"], 1), (2, "Deutschland", None, None, ["country_id", "country_name"], 2),
         (3, "Kenya", None, None, ["country_id", "country_name"], 3)],
        "country_id long, country_name string, region_id long, is_active boolean, columns_present array<string>, row_no long",
    )
    out = {r.country_id: r for r in apply_partial_updates(base, upd, ["country_id"], ["country_name", "region_id", "is_active"], [F.col("row_no")]).collect()}
    assert out[1].country_name == "India"
    assert (out[2].country_name, out[2].region_id) == ("Deutschland", 2)
    assert (out[3].country_name, out[3].region_id) == ("Kenya", None)
