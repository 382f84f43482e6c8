"""Streams fed in several micro-batches, in shuffled order, and restarted from their checkpoint."""

import os
import tempfile

from pyspark.sql import functions as F

from pharmalloc import jobs
from pharmalloc.operators.runs import run_history
from pharmalloc.sources.staged import StagedData
from pharmalloc.streaming import jobs as stream_jobs
from pharmalloc.streaming.state import folder_stream
from tests.conftest import same_rows


def _split_into_files(df, folder, parts, seed):
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part-{p}"))
    return [os.path.join(folder, f"part-{p}") for p in range(parts)]


def _feed(spark, src_parts, inbox, upto):
    for i, p in enumerate(src_parts[:upto]):
        target = os.path.join(inbox, f"arrival-{i}.parquet")
        if not os.path.exists(target):
            f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
            os.link(os.path.join(p, f), target)


def test_country_revenue_stream_restarts_without_double_counting(spark, small_dir):
    d = StagedData(spark, small_dir)
    scratch = tempfile.mkdtemp(prefix="stream-country-")
    sales = d.staged("category_sales")
    parts = _split_into_files(sales, os.path.join(scratch, "src"), 4, seed=7)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    job = stream_jobs.CountryRevenueStream(spark, os.path.join(scratch, "state"), d.catalog, d.current("countries"))
    _feed(spark, parts, inbox, 2)
    job.run(folder_stream(spark, inbox, sales.schema))
    _feed(spark, parts, inbox, 4)
    # A new run over the same checkpoint picks up only the files it has not seen.
    result = job.run(folder_stream(spark, inbox, sales.schema))
    expected = jobs.country_revenue_summary(spark, small_dir)
    ok, why = same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_run_status_stream_tolerates_out_of_order_events(spark, small_dir):
    d = StagedData(spark, small_dir)
    scratch = tempfile.mkdtemp(prefix="stream-runs-")
    events = d.run_events
    parts = _split_into_files(events, os.path.join(scratch, "src"), 3, seed=11)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    job = stream_jobs.RunStatusStream(spark, os.path.join(scratch, "state"))
    _feed(spark, parts, inbox, 1)
    job.run(folder_stream(spark, inbox, events.schema))
    _feed(spark, parts, inbox, 3)
    result = job.run(folder_stream(spark, inbox, events.schema))
    ok, why = same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in run_history(events).collect()])
    assert ok, why
