"""Near-duplicate documents with one-permutation MinHash.

A document is the set of its word shingles. One hash function deals the shingles
to bins, and the smallest hash of each bin is the signature. Empty bins borrow
from a bin drawn by a hash of their own number, the same for every document
(optimal densification). Bands of the signature put similar documents into one
bucket. A bucket is not expanded into pairs: its members are linked to a single
centre, the one that shares most buckets with others, so candidates grow with
the documents and not with the square of a group. Every candidate is confirmed on
the full shingle sets, and linked documents are gathered into components.

Members can be similar to each other but not to a centre, as in a large family made
from one template. So where a bucket's members are not all in one component
afterwards, all its pairs are compared, a block of shingle sets with another at a time.

Copies of one shingle set are one node from the start.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmalloc.llm import arrays
from pharmalloc.llm.few import split_rows
from pharmalloc.session import run_folder

BANDS, BAND_BINS = 25, 6
BINS = BANDS * BAND_BINS
# Most documents and shingles, on average, in one part of a bucket whose pairs are all compared.
PART_SETS, PART_SHINGLES = 500, 500_000
# Shingles that are compared at once.
COLUMNS = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def shingle_sets(raw: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first hash of each row) of the distinct shingles, sorted within a row.

    A row with fewer words than ``size`` has one shingle, one without words none.
    """
    w = arrays.words(raw, at, _LOWER)
    count = np.diff(w.first)
    grams = arrays.ngrams(w.hash, size)
    inside = np.arange(len(grams)) + size <= w.first[w.row[: len(grams)] + 1]
    rows, hashes = w.row[: len(grams)][inside], grams[inside]
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        rows = np.concatenate([rows, short])
        hashes = np.concatenate([hashes, arrays.ngrams(w.hash, n)[w.first[short]]])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(at)))


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of each non-empty set, a row of ``BINS`` values."""
    n, top = len(first) - 1, np.iinfo(np.uint64).max
    rows = np.repeat(np.arange(n), np.diff(first))
    spread = arrays.mix(hashes)
    place = rows * BINS + (spread % np.uint64(BINS)).astype(np.int64)
    order = np.lexsort((spread, place))
    place, spread = place[order], spread[order]
    lead = np.ones(len(place), bool)
    lead[1:] = place[1:] != place[:-1]
    low = np.full(n * BINS, top, np.uint64)
    low[place[lead]] = spread[lead]
    low = low.reshape(n, BINS)
    out, empty, attempt = low.copy(), low == top, 1
    empty[np.diff(first) == 0] = False
    while empty.any():
        source = (arrays.mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt << 20)) % np.uint64(BINS)).astype(np.int64)
        drawn = low[:, source]
        fill = empty & (drawn != top)
        out[fill] = drawn[fill]
        empty &= ~fill
        attempt += 1
    return out


def sketch(texts: pa.Array, size: int) -> list:
    """(number of shingles, 128-bit digest of the set, band keys) of every text."""
    counts, digests, bands = [], [], []
    for _, _, raw, at in arrays.slices(texts):
        hashes, first = shingle_sets(raw, at, size)
        counts.append(np.diff(first))
        sums = np.stack([arrays.row_sums(arrays.mix(hashes ^ np.uint64(s)).view(np.int64), first) for s in (1, 2)], 1)
        digests += [s.tobytes() for s in sums]
        signs = signatures(hashes, first).reshape(-1, BANDS, BAND_BINS)
        key = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(signs), 0)
        for k in range(BAND_BINS):
            key = arrays.mix(key * np.uint64(0x9E3779B97F4A7C15) + signs[:, :, k])
        bands += list(key.view(np.int64))
    return [np.concatenate(counts) if counts else [], digests, bands]


def similar(pairs: pa.StructArray, size: int, percent: int) -> list:
    """Whether 100 * intersection >= percent * union, for pairs of texts."""
    out, known = [], (None, None)

    def shingles(text: str) -> np.ndarray:
        return shingle_sets(*arrays.flat(pa.array([text], pa.large_string())), size)[0]

    for a, b in zip(pairs.field("a"), pairs.field("b")):
        a, b = a.as_py() or "", b.as_py() or ""
        if known[0] != a:
            known = (a, shingles(a))
        left, right = known[1], shingles(b)
        both = len(np.intersect1d(left, right, assume_unique=True))
        out.append(100 * both >= percent * (len(left) + len(right) - both))
    return [out]


def stars(bands: DataFrame) -> DataFrame:
    """Candidate links (a, b): each bucket's members with its centre. ``bands`` has id and band.

    The centre is the member whose buckets hold most documents. The buckets of a group mostly
    have the same one, so a document meets few centres, however large its group is.
    """
    crowd = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = bands.join(crowd, "band")
    weight = shared.groupBy("id").agg(F.sum("n").alias("weight"))
    weighed = shared.join(weight, "id")
    heaviest = F.max(F.struct("weight", F.bitwise_not("id").alias("id")))
    centres = weighed.groupBy("band").agg(F.bitwise_not(heaviest["id"]).alias("centre"))
    links = shared.join(centres, "band").where("id != centre")
    return links.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component_id) of every linked node, the smallest id that it reaches.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest of them. Every step's links
    are written to ``folder``, which cuts the lineage.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{folder}/{name}")
        out = spark.read.parquet(f"{folder}/{name}")
        return out, tuple(out.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())

    now, state = stored(links.select("a", "b"), "links-0")
    step = 0
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("low").alias("a"), "b")
        large = large.distinct()
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(low, "b").select(F.explode(F.array(F.struct("low", F.col("a").alias("b")), F.struct("low", "b"))).alias("x"))
        step += 1
        now, after = stored(small.select(F.col("x.low").alias("a"), F.col("x.b").alias("b")).where("a != b"), f"links-{step}")
        if after == state:
            return now.groupBy("b").agg(F.min("a").alias("component_id")).withColumnRenamed("b", "id")
        state = after


def packed_sets(texts: pa.Array, size: int) -> list:
    """The shingle hashes of every text as bytes."""
    out = []
    for _, _, raw, at in arrays.slices(texts):
        hashes, first = shingle_sets(raw, at, size)
        out += [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
    return [out]


def compare_parts(table: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) between the components of similar sets, from all pairs across two parts or within one.

    Each component is linked with the smallest it reaches, so links do not grow with the pairs.
    """
    component, part = table["component_id"].to_numpy(), table["part"].to_numpy()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
    count = np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What one set alone has is in no intersection.
    number = np.cumsum(holders > 1) - 1
    shared = holders[column] > 1
    row, column = np.repeat(np.arange(len(sets)), count)[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        both += has[left] @ has[right].T
    both = both.astype(np.int64)
    linked = 100 * both >= percent * (count[left][:, None] + count[right] - both)
    top = np.iinfo(component.dtype).max
    low, before = component.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        low[left] = np.minimum(low[left], np.where(linked, low[right], top).min(1))
        low[right] = np.minimum(low[right], np.where(linked, low[left][:, None], top).min(0))
    return pa.table({"a": low, "b": component}).filter(pa.array(low != component))


def remaining_links(bands: DataFrame, reached: DataFrame, texts: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """Links (a, b) between components that share a bucket, from all pairs of its members.

    ``bands`` has id, n_shingles and band, ``reached`` the components found so far.
    Large buckets are dealt into parts, and every two parts meet in a group of their own.
    """
    known = bands.join(reached, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART_SETS, F.sum("n_shingles") / PART_SHINGLES)).cast("int")
    buckets = known.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"), parts.alias("parts"),
        F.min("component_id").alias("low"), F.max("component_id").alias("high"),
    )
    # Two members have met as member and centre. Of buckets with the same members one is enough.
    buckets = buckets.where("n > 2 and low < high").groupBy("n", "members", "parts").agg(F.min("band").alias("band"))
    dealt = known.join(buckets, "band").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt.select("band", "id", "component_id", "part", "parts").write.parquet(f"{folder}/remaining")
    dealt = bands.sparkSession.read.parquet(f"{folder}/remaining")
    sets = split_rows(texts, dealt)[0].join(dealt.select("id").distinct(), "id")
    sets = arrays.add_columns(sets, "text", [T.StructField("shingles", T.BinaryType())], partial(packed_sets, size=size), ["id"])
    # A part meets every other one, and itself.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("band", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "id", "component_id", "part")
    kind = reached.schema["component_id"].dataType.simpleString()
    return met.join(sets, "id").groupBy("band", "one", "two").applyInArrow(lambda t: compare_parts(t, percent), f"a {kind}, b {kind}").distinct()


def find_groups(df: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """For every row: key, n_shingles, component_id (the smallest key it is linked with) and kept.

    ``size`` words make a shingle; ``percent`` is the least similarity (Jaccard).
    Texts without words, empty and null ones among them, are linked with nothing. Keys are whole numbers.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "near-duplicates")
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]
    narrow = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    arrays.add_columns(narrow, "text", fields, partial(sketch, size=size), ["id"]).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("node"), F.min("bands").alias("bands"), F.min("n_shingles").alias("n_shingles"))
    bands = sets.select(F.col("node").alias("id"), "n_shingles", F.explode("bands").alias("band"))
    stars(bands.select("id", "band")).write.parquet(f"{folder}/candidates")
    pairs = spark.read.parquet(f"{folder}/candidates")
    for side in ("a", "b"):
        texts = split_rows(narrow, pairs.select(F.col(side).alias("id")))[0]
        pairs = pairs.join(texts.withColumnsRenamed({"id": side, "text": f"t{side}"}), side)
    pairs = pairs.select("a", "b", F.struct(F.col("ta").alias("a"), F.col("tb").alias("b")).alias("texts"))
    same = arrays.add_columns(pairs, "texts", [T.StructField("same", T.BooleanType())], partial(similar, size=size, percent=percent), ["a", "b"])
    reached = components(same.where("same"), folder)
    rest = remaining_links(bands, reached, narrow, folder, size, percent)
    links = reached.select(F.col("component_id").alias("a"), F.col("id").alias("b")).union(rest)
    reached = components(links, f"{folder}/all").withColumnRenamed("id", "node")
    members = sketches.select("id", "n_shingles", "set_id").join(sets.select("set_id", "node"), "set_id", "left")
    out = members.join(reached, "node", "left")
    component = F.coalesce("component_id", "node", "id")
    return out.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def drop_near_copies(df: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``df`` without those linked with a smaller key."""
    gone = find_groups(df, text, key, size, percent).where("not kept").select(key).distinct()
    return df.join(gone, key, "left_anti").select(df.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 85% of their three-word shingles in common."""
    return find_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=85)
