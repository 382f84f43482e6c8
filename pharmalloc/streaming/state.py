"""Micro-batch state kept in partitioned Parquet tables.

Each micro-batch merges its rows into a state table, rewriting only the
partitions the batch touches (dynamic partition overwrite). The merge is a
keyed deduplication over the stored rows of those partitions and the batch, so
replaying a micro-batch after a restart gives the same state: nothing is
counted twice and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pharmalloc.operators.upsert import last_per_key
from pharmalloc.session import checkpoint_root
from pharmalloc.sinks.tables import read_if_present, rebalanced


def read_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_if_present(spark, path, schema)


def merge_into(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    partition: str,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Merges ``batch`` into the state table at ``path``; returns the touched partitions' new rows."""
    schema = batch.schema
    touched = batch.select(partition).distinct()
    stored = read_state(spark, path, schema).join(touched, partition, "left_semi")
    merged = last_per_key(stored.unionByName(batch), keys, order)
    # The merge reads the partitions it replaces: materialize it first.
    checkpoint_root(spark)
    merged = merged.checkpoint()
    replace_partitions(merged, path, partition)
    return merged


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Writes ``df`` partitioned by ``partition``, replacing exactly the partitions it holds."""
    writer = rebalanced(df, partition).write.partitionBy(partition).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def run_available(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None
) -> StreamingQuery:
    """Processes everything available now in micro-batches, then stops; restartable from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    return q


def file_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, files_per_batch: int = 100) -> DataFrame:
    """A Parquet table of a data folder, one file or a folder of part files, read as a stream of its files."""
    files = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet").inputFiles()
    if any(not f.endswith(f"/{name}.parquet") for f in files):
        return folder_stream(spark, f"{data_dir}/{name}.parquet", schema, files_per_batch)
    # A stream can't be opened on a single file, only on the folder that holds it.
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{name}.parquet")
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(data_dir)
    )


def folder_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """All Parquet files arriving in ``folder``, read as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
