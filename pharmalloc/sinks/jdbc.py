"""Export to a relational database through Spark's JDBC data source.

Connection settings (URL, user, password, driver class) always come from the
caller; nothing is read from files or the environment. The database must be
reachable from every executor and its JDBC driver jar must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pharmalloc.operators.upsert import current_rows
from pharmalloc.schemas import RESULT_TABLES, SPECS


def append_results(results: Mapping[str, DataFrame], url: str, properties: Mapping[str, str], batchsize: int = 10_000) -> None:
    """Appends the result tables, one parallel batched insert per executor task.

    Values travel as typed parameters, so NULLs, apostrophes and non-ASCII text
    are stored unchanged. A failed write raises.
    """
    for name, cols in RESULT_TABLES.items():
        if name in results:
            results[name].select(*cols).write.option("batchsize", batchsize).jdbc(
                url, name, mode="append", properties=dict(properties)
            )


def upsert_inputs(
    spark: SparkSession,
    staged: Mapping[str, DataFrame],
    catalog: DataFrame,
    url: str,
    properties: Mapping[str, str],
    batchsize: int = 10_000,
) -> None:
    """Upserts the eight input tables into the database by their keys.

    For each table the stored rows are read in parallel, merged with the new
    rows by key in delivery order (stored rows first), and written back by
    truncate-and-insert, table by table, dimensions first. A failure stops at
    the failing table and raises. Stored tables must carry ``batch_id`` and
    ``row_no`` so that delivery order can be kept.
    """
    for spec in SPECS.values():
        if spec.name not in staged:
            continue
        cols = [*spec.names, "batch_id", "row_no"]
        new = staged[spec.name].select(*cols)
        stored = spark.read.jdbc(url, spec.name, properties=dict(properties)).select(*cols)
        merged = current_rows(stored.unionByName(new), catalog, spec.keys).select(*cols)
        # The merge reads the table it replaces: materialize it before truncating.
        merged = merged.checkpoint()
        merged.write.option("truncate", "true").option("batchsize", batchsize).jdbc(
            url, spec.name, mode="overwrite", properties=dict(properties)
        )
