"""Joins of all texts with something that only some of them have.

A join by key shuffles every text, even those that find no partner. Here the keys of the
small side are hashed to a fixed number of slots, and the taken slots are broadcast: at most
``SLOTS`` numbers, whatever the size of the table. Rows in other slots have no partner for
certain and stay where they are. A row that shares a slot by chance only takes the longer way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmalloc.session import run_folder

SLOTS = 1 << 20


def slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def split_rows(rows: DataFrame, wanted: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among those of ``wanted``, and the others."""
    taken = F.broadcast(wanted.select(slot(wanted[key]).alias("_slot")).distinct())
    same = slot(rows[key]) == taken["_slot"]
    return rows.join(taken, same, "left_semi"), rows.join(taken, same, "left_anti")


def with_spans(df: DataFrame, spans: DataFrame, text: str, key: str, keep: list[str]) -> DataFrame:
    """Every row of ``df`` as ``row``, a struct of its columns ``keep``, and ``marked``: its text and the spans in it.

    ``spans`` has id, version (the hash of the text), first and last; it is written to the run's shared folder first.
    """
    folder = run_folder(df.sparkSession, "spans")
    spans.write.parquet(folder)
    spans = df.sparkSession.read.parquet(folder)
    rows = df.select(F.struct(*[df[c] for c in keep]).alias("row"), df[key].alias("id"), df[text].alias("text"))
    some, others = split_rows(rows, spans)
    # A document's spans are at most as many as its words or bytes.
    gathered = spans.groupBy("id", "version").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    found = some.withColumn("version", F.xxhash64("text")).join(gathered, ["id", "version"], "left")
    none = F.lit(None).cast(gathered.schema["spans"].dataType)
    return found.select("row", F.struct("text", "spans").alias("marked")).union(others.select("row", F.struct("text", none.alias("spans")).alias("marked")))
