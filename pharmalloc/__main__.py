"""Run one job from the command line and store its result as Parquet.

    python -m pharmalloc estimate_sales /data/pharma /results/estimated_pharma_sales
    python -m pharmalloc --list

The session comes from ``SparkSession.builder.getOrCreate()``, so settings
given to ``spark-submit`` (master, ``spark.checkpoint.dir`` and so on) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pharmalloc import jobs
from pharmalloc.session import RECOMMENDED_CONF


def job_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pharmalloc", description="Run a pharmalloc job and write its result.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--partition-by", default=None, help="result column to partition the output by")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in job_names():
        parser.error("give a job from --list, a data folder and an output folder")
    builder = SparkSession.builder.appName(f"pharmalloc-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.partition_by:
        writer = writer.partitionBy(args.partition_by)
    writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
