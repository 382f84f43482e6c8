"""Read the staged input tables, the archive catalog and the run events.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Staged input tables carry ``batch_id`` (the key of the archive a row came from)
and ``row_no`` (its 1-based data-row position in that archive's CSV).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmalloc.schemas import SPECS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_staged(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A staged input table, its columns cast to the declared types."""
    spec = SPECS[name]
    df = read_table(spark, data_dir, name)
    cols = [F.col(c).cast(t).alias(c) for c, t in spec.columns]
    return df.select(*cols, F.col("batch_id").cast("string"), F.col("row_no").cast("bigint"))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing-area listing: ``archive_key``, ``modified_at``, ``size_bytes``."""
    return read_table(spark, data_dir, "archive_catalog")


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV records of not-yet-staged archives, one row per record."""
    return read_table(spark, data_dir, "archive_lines")


def read_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status events of estimation runs."""
    return read_table(spark, data_dir, "run_events")


class StagedData:
    """Lazy access to the staged tables and catalog of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def staged(self, name: str) -> DataFrame:
        return read_staged(self.spark, self.data_dir, name)

    @property
    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.data_dir)

    @property
    def lines(self) -> DataFrame:
        return read_archive_lines(self.spark, self.data_dir)

    @property
    def run_events(self) -> DataFrame:
        return read_run_events(self.spark, self.data_dir)

    def current(self, name: str) -> DataFrame:
        """Current rows of a staged table: the last delivered row per upsert key."""
        from pharmalloc.operators.upsert import current_rows

        return current_rows(self.staged(name), self.catalog, SPECS[name].keys)
