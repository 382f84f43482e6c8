"""The command-line runner lists the jobs and writes a job's result."""

import os
import tempfile

from pharmalloc.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "estimate_sales" in listed and listed == job_names()


def test_writes_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "country_revenue")
    assert main(["country_revenue_summary", small_dir, out, "--partition-by", "quarter"]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and "quarter" in written.columns
