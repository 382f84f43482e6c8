"""Running totals within groups of any size.

A window over a group sorts the whole group in one task. Here Spark sorts all rows
by ranges instead, so that a group spreads over as many tasks as it needs: the
totals of the ranges before a row, one number each, are added to those within its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmalloc.session import run_folder


def running_total(df: DataFrame, group: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same group that come before.

    Rows are in ascending order of ``order``, nulls first, and nulls form a group of their own.
    Rows that are equal in ``order`` follow each other in any order. The rows are written
    once to the run's shared folder, because their ranges must not change between two readings.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "ranges")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumn("_value", value).repartitionByRange(parts, group, *order)
    rows.withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    # One row per range and group.
    sums = rows.groupBy(F.col(group).alias("_in"), F.col("_range").alias("_at")).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_in").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_in", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    joined = placed.join(sums, F.col(group).eqNullSafe(F.col("_in")) & (F.col("_range") == F.col("_at")))
    return joined.select(*df.columns, (F.col("_before") + F.col("_within")).alias(name))
