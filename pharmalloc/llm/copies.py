"""Exact duplicates through an extendible-hash index kept as files on shared storage.

Texts count as equal when they differ in white space alone. The index has one
entry per distinct text: its 64-bit key, its digest, the smallest document id and
the number of copies. Entries lie in buckets by the leading bits of their key.
A directory maps those bits to buckets: where a bucket holds too much text it is split
in two, and the directory doubles when the split needs another bit.

One task owns each bucket. It reads the texts of its key range in order of their keys,
chains those with the same key, compares their bytes, and writes one sorted file.
It holds one chain at a time. Copies are merged batch by batch before they are
shuffled, so a text that fills a third of the table arrives as one row per batch.
Every document then finds its entry through the directory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pharmalloc.llm import arrays
from pharmalloc.session import run_folder

# Text that a bucket holds before it is split. An entry without text counts a little too.
BUCKET_BYTES = 64 << 20
ENTRY_BYTES = 100
# A directory has at most 2**16 slots. Beyond 4 TB of text the buckets grow instead; their owners stream them.
MOST_BITS = 16


def normalized(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def hash_key(text: Column) -> Column:
    """The 64-bit key of a text. Different texts may share one."""
    return F.xxhash64(text)


def directory(sizes: Mapping[int, int], capacity: int = BUCKET_BYTES) -> list[int]:
    """The bucket of each directory slot, from the size of what lies under each ``MOST_BITS``-bit prefix.

    Starts with one slot and one bucket. An overfull bucket is split by its
    next bit; if it has only one slot, the directory doubles first.
    """
    slots, depth = [0], {0: 0}
    total = [0] * ((1 << MOST_BITS) + 1)
    for prefix in range(1 << MOST_BITS):
        total[prefix + 1] = total[prefix] + sizes.get(prefix, 0)
    waiting = [(0, 0)]  # (bucket, its prefix)
    while waiting:
        bucket, prefix = waiting.pop()
        width = MOST_BITS - depth[bucket]
        if width == 0 or total[(prefix + 1) << width] - total[prefix << width] <= capacity:
            continue
        if len(slots) == 1 << depth[bucket]:
            slots = [b for b in slots for _ in range(2)]
        new = len(depth)
        depth[bucket] = depth[new] = depth[bucket] + 1
        share = len(slots) >> depth[new]
        upper = (2 * prefix + 1) * share
        slots[upper : upper + share] = [new] * share
        waiting += [(bucket, 2 * prefix), (new, 2 * prefix + 1)]
    return slots


def dealt(rows: DataFrame, slots: list[int]) -> DataFrame:
    """``rows`` with the bucket of their ``_key``, looked up in the directory."""
    bits = len(slots).bit_length() - 1
    if not bits:
        return rows.withColumn("bucket", F.lit(slots[0]))
    # At most 2**MOST_BITS rows.
    table = rows.sparkSession.createDataFrame(list(enumerate(slots)), "_slot long, bucket int")
    slot = F.shiftrightunsigned("_key", 64 - bits)
    return rows.withColumn("_slot", slot).join(F.broadcast(table), "_slot").drop("_slot")


def merged(rows: Iterable[tuple]) -> dict[bytes, list]:
    """One entry per text, told apart by its bytes, of rows (text, bucket, key, smallest id, copies). Null ids come last."""
    chain: dict[bytes, list] = {}
    for text, bucket, key, least, copies in rows:
        entry = chain.setdefault(text, [bucket, key, least, 0])
        entry[3] += copies
        if entry[2] is None or (least is not None and least < entry[2]):
            entry[2] = least
    return chain


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch, of which a few megabytes at a time become Python objects."""
    for part in arrays.parts(batch):
        yield from zip(*[column.to_pylist() for column in part.columns])


def split_repeated(batch: pa.RecordBatch, key: int) -> tuple[Iterator[pa.RecordBatch], pa.RecordBatch]:
    """The rows whose key occurs once in the batch, part by part, and the others."""
    _, place, count = np.unique(batch.column(key).to_numpy(), return_inverse=True, return_counts=True)
    once = pa.array(count[place] == 1)
    marked = pa.RecordBatch.from_arrays([*batch.columns, once], names=[*map(str, range(batch.num_columns)), "once"])
    alone = (part.filter(part.column("once")).select(marked.schema.names[:-1]) for part in arrays.parts(marked))
    return alone, batch.filter(pc.invert(once))


def build_index(df: DataFrame, text: str = "text", key: str = "doc_id", capacity: int = BUCKET_BYTES) -> tuple[DataFrame, DataFrame]:
    """The index of all texts, and every row of ``df`` with its place there.

    The index has text_sha256, bucket, _key, keep_id and group_size; the rows have id, text_sha256, bucket and _key.
    """
    spark = df.sparkSession
    arrays.ship_code(spark)
    folder = run_folder(spark, "exact-index")
    texts = df.select(df[key].alias("id"), normalized(df[text]).alias("_text")).withColumn("_key", hash_key(F.col("_text")))
    size = (F.octet_length("_text") + ENTRY_BYTES).cast("long").alias("size")
    texts.select("id", F.sha2("_text", 256).alias("text_sha256"), "_key", size).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # Copies count once. At most 2**MOST_BITS sizes reach the driver.
    once = rows.groupBy("_key").agg(F.max("size").alias("size"))
    sizes = once.groupBy(F.shiftrightunsigned("_key", 64 - MOST_BITS)).agg(F.sum("size")).collect()
    slots = directory({r[0]: r[1] for r in sizes}, capacity)

    rest = [
        T.StructField("bucket", T.IntegerType()),
        T.StructField("_key", T.LongType()),
        T.StructField("keep_id", df.schema[key].dataType),
        T.StructField("group_size", T.LongType()),
    ]
    sent = T.StructType([T.StructField("_text", T.BinaryType()), *rest])
    kept = T.StructType([T.StructField("text_sha256", T.StringType()), *rest])

    def batch_of(entries: Iterable[tuple], schema: T.StructType) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, e)) for e in entries], to_arrow_schema(schema))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone, repeated = split_repeated(batch, 2)
            for part in alone:
                yield pa.RecordBatch.from_arrays(part.columns, names=sent.names)
            yield batch_of(((t, *entry) for t, entry in merged(rows_of(repeated)).items()), sent)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains = groupby((row for batch in batches for row in rows_of(batch)), itemgetter(2))
        entries = ((hashlib.sha256(t).hexdigest(), *entry) for _, chain in chains for t, entry in merged(chain).items())
        for some in batched(entries, 10_000):
            yield batch_of(some, kept)

    binary = dealt(texts, slots).select(F.col("_text").cast("binary"), "bucket", "_key", "id", F.lit(1).cast("long"))
    owned = binary.mapInArrow(combine, sent).repartitionById(max(slots) + 1, "bucket").sortWithinPartitions("_key")
    owned.mapInArrow(own, kept).write.parquet(f"{folder}/buckets")
    return spark.read.schema(kept).parquet(f"{folder}/buckets"), dealt(rows.drop("size"), slots)


def find_copies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row: key, keep_id (the copy with the smallest key), group_size, kept and text_sha256.

    Null texts are copies of empty ones. Rows that repeat a key and a text stay or go together.
    """
    index, rows = build_index(df, text, key)
    found = rows.join(index, ["bucket", "_key", "text_sha256"])
    return found.select(F.col("id").alias(key), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``df`` whose text has no copy with a smaller key. Of rows that repeat key and text, one stays."""
    spark = df.sparkSession
    folder = run_folder(spark, "copies")
    find_copies(df, text, key).select(key, "kept", F.col("text_sha256").alias("_digest")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    keys = found.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.bool_and("kept").alias("kept"))
    once = df.join(keys.where("n > 1 or not kept").select(key), key, "left_anti").select(df.columns)
    # A key of several rows does not tell which of its texts is a copy.
    several = df.join(keys.where("n > 1").select(key), key, "left_semi").withColumn("_digest", F.sha2(normalized(F.col(text)), 256))
    first = several.join(found.where("kept").select(key, "_digest"), [key, "_digest"], "left_semi").dropDuplicates([key, "_digest"])
    return once.unionByName(first.select(df.columns))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
