"""Parquet storage for keyed input tables and append-only result tables.

Dimension tables are small and replaced whole: each run writes a new snapshot
folder and then records it in the table's manifest, and readers take the
newest snapshot the manifest lists, so a reader never sees a half-written
table. Fact tables and result tables are partitioned by ``quarter``; a run
rewrites only the quarters it touches (dynamic partition overwrite).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmalloc.operators.upsert import current_rows
from pharmalloc.schemas import BATCH_COLUMNS, SPECS
from pharmalloc.session import checkpoint_root


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path`` read with ``schema``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        # Any other error must not pass for a missing table: an upsert would drop the stored rows.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_schema(name: str) -> T.StructType:
    spec = SPECS[name]
    fields = list(spec.schema.fields) + [
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("row_no", T.LongType(), True),
    ]
    return T.StructType(fields)


_MANIFEST = T.StructType([T.StructField("snapshot", T.StringType(), False)])


def write_snapshot(df: DataFrame, path: str) -> str:
    """Writes ``df`` as a new snapshot of the table at ``path``; returns the snapshot folder.

    The snapshot's name is appended to the table's manifest only after its
    data is completely written, so readers never see a partial snapshot.
    """
    root = path.rstrip("/")
    name = f"snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{root}/snapshots/{name}"
    df.write.mode("errorifexists").parquet(target)
    df.sparkSession.createDataFrame([(name,)], _MANIFEST).write.mode("append").parquet(f"{root}/manifest")
    return target


def latest_snapshot(spark: SparkSession, path: str) -> str | None:
    """The newest completely written snapshot folder of the table at ``path``, if any."""
    root = path.rstrip("/")
    # The manifest has one row per snapshot ever written: a single value comes back.
    row = read_if_present(spark, f"{root}/manifest", _MANIFEST).agg(F.max("snapshot").alias("s")).first()
    return f"{root}/snapshots/{row['s']}" if row is not None and row["s"] is not None else None


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    folder = latest_snapshot(spark, path)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A quarter-partitioned table, or an empty one when nothing was written yet."""
    return read_if_present(spark, path, schema)


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """``df`` regrouped by ``column`` into evenly sized tasks before a partitioned write.

    The rebalance hint lets adaptive execution split a hot value over several
    tasks and merge small ones, so each output partition gets a few files of
    the advisory size, not one file per task and value.
    """
    return df.hint("rebalance", column)


def write_partitions(df: DataFrame, path: str, replace: bool) -> None:
    """Writes ``df`` partitioned by quarter: appends, or replaces exactly the quarters it holds."""
    writer = rebalanced(df, "quarter").write.partitionBy("quarter")
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


class KeyedStore:
    """The eight input tables kept current by key under one root folder.

    ``upsert`` merges staged rows into a stored table: the stored rows and the
    new rows are deduplicated together by key in delivery order, so applying the
    same rows twice equals applying them once, and no key is ever removed.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        schema = stored_schema(name)
        if "quarter" in SPECS[name].names:
            return read_partitioned(self.spark, self.path(name), schema)
        return read_snapshot(self.spark, self.path(name), schema)

    def rejected_path(self, name: str) -> str:
        return f"{self.root}/rejected/{name}"

    def upsert(self, name: str, staged: DataFrame) -> DataFrame:
        """Merges ``staged`` rows of table ``name`` into storage; returns the rows written.

        Rows with a NULL key column cannot be keyed: they are appended to the
        table's rejected rows (``rejected/<name>``) instead of being stored.
        """
        spec = SPECS[name]
        cols = spec.names + list(BATCH_COLUMNS)
        keyed = F.lit(True)
        for k in spec.keys:
            keyed = keyed & F.col(k).isNotNull()
        rows = staged.select(*cols)
        rows.where(~keyed).write.mode("append").parquet(self.rejected_path(name))
        new = rows.where(keyed)
        stored = self.read(name)
        if "quarter" in spec.names:
            quarters = new.select("quarter").distinct()
            stored = stored.join(quarters, "quarter", "left_semi")
            merged = current_rows(stored.unionByName(new), self.catalog, spec.keys).select(*cols)
            # The merge reads the partitions it replaces: materialize it first.
            checkpoint_root(self.spark)
            merged = merged.checkpoint()
            write_partitions(merged, self.path(name), replace=True)
        else:
            merged = current_rows(stored.unionByName(new), self.catalog, spec.keys).select(*cols)
            write_snapshot(merged, self.path(name))
        return self.read(name)


def write_result_table(df: DataFrame, root: str, name: str, columns: Sequence[str], replace: bool) -> str:
    """Stores one result table partitioned by quarter; returns its folder."""
    path = f"{root.rstrip('/')}/{name}"
    write_partitions(df.select(*columns), path, replace=replace)
    return path
