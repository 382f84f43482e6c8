"""Exact top-k search by inner product over quantized vectors, with MaxScore pruning.

Every dimension is a query term. Its postings hold the component of every vector of a
shard, and a term can add at most the query's component times the largest (or smallest)
one there. The k-th best score found so far splits a query's terms: those whose bounds
together stay well below it are non-essential. Only the essential postings are
traversed for all vectors. The other terms are looked up just for vectors that can still
reach the k-th best score.

A task meets one shard and one block of queries at a time, whatever the size of the tables. It
carries each query's best hits from shard to shard, so the threshold rises as it
goes on, and hands on ``k`` hits per query. A final step merges those of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmalloc.llm import arrays
from pharmalloc.session import run_folder

SCALE = 1024
SHARD_ROWS = 16384
QUERY_ROWS = 1024
# Vectors of a shard that are scored at once. The threshold rises from one part to the next.
PART_ROWS = 2048
K = 10
# Share of the k-th best score that the non-essential terms may add up to.
# Any share gives the same hits: a larger one leaves fewer postings to traverse, but more vectors to look up.
SLACK = 0.25


def usable(vector) -> "F.Column":
    """Whether a vector is there and all its components are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.coalesce(F.exists(vector, bad), F.lit(True))


def packed(rows: DataFrame, size: int, block: str) -> DataFrame:
    """Rows (id, v) packed into one row per block of about ``size``: ids, and the postings of each dimension, as bytes.

    Blocks are hash classes of the id, as many as the exact row count asks for. Each is
    one file in the run's shared folder. Components take 32 bits where all of a block fit.
    """
    blocks = max(1, -(-rows.count() // size))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        width = max(1, *map(len, part["v"]))
        postings = np.zeros((width, len(part)), np.int64)
        for i, x in enumerate(part["v"]):
            postings[: len(x), i] = x
        if np.abs(postings).max() < 1 << 31:
            postings = postings.astype(np.int32)
        ids = part["id"].to_numpy(np.int64).tobytes()
        return pd.DataFrame({block: part[block].iloc[:1], "kind": [postings.dtype.str], "ids": [ids], "v": [postings.tobytes()]})

    folder = run_folder(rows.sparkSession, block)
    keyed = rows.withColumn(block, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    made = keyed.groupBy(block).applyInPandas(pack, f"{block} int, kind string, ids binary, v binary")
    made.repartitionById(blocks, block).write.parquet(folder)
    return rows.sparkSession.read.schema(made.schema).parquet(folder)


def unpacked(ids: bytes, kind: str, v: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block and its postings, one line per dimension."""
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(v, kind).reshape(-1, len(numbers)).astype(np.float64)


class Best:
    """The ``k`` best hits so far of every query in a block."""

    def __init__(self, own: np.ndarray, k: int):
        self.own, self.k = own, k
        self.threshold = np.full(len(own), -np.inf)
        self.query, self.ids, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Merges new hits; ties go to the smaller id."""
        query, ids, score = (np.concatenate(x) for x in [(self.query, query), (self.ids, ids), (self.score, score)])
        order = np.lexsort((ids, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, place = order[place < self.k], place[place < self.k]
        self.query, self.ids, self.score = query[order], ids[order], score[order]
        last = place == self.k - 1
        self.threshold[self.query[last]] = self.score[last]

    def search(self, q: np.ndarray, ids: np.ndarray, postings: np.ndarray) -> None:
        """Looks for better hits among some vectors. ``q`` has a line per query, ``postings`` one per dimension."""
        low, high = postings.min(1), postings.max(1)
        bound = np.maximum(q * low, q * high)
        order = np.argsort(bound, axis=1)
        total = np.cumsum(np.take_along_axis(bound, order, 1), axis=1)
        spare = np.zeros(q.shape, bool)
        np.put_along_axis(spare, order, np.logical_and.accumulate(total < SLACK * self.threshold[:, None], axis=1), 1)
        score = np.where(spare, 0, q) @ postings
        score[self.own[:, None] == ids] = -np.inf
        needed = self.threshold - np.where(spare, bound, 0).sum(1)
        if len(ids) > self.k:
            # Queries without k hits yet have no spare terms, so these scores are final.
            new = np.isneginf(self.threshold)
            needed[new] = np.partition(score[new], -self.k, axis=1)[:, -self.k]
        query, hit = np.nonzero((score >= needed[:, None]) & (score > -np.inf))
        rest = np.einsum("ij,ij->i", np.where(spare, q, 0)[query], postings.T[hit])
        self.add(query, ids[hit], score[query, hit] + rest)


def search(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` vectors of highest inner product for every query: query_id, rank, vec_id, score.

    Both tables have id (long, unique) and v (array of long). A vector is never
    its own result: all rows with the query's id are left out. Ties go to the smaller id. Where lengths
    differ, missing components count as 0. Sums beyond 2**53 are not exact.
    """
    arrays.ship_code(vectors.sparkSession)
    shards = packed(vectors, SHARD_ROWS, "shard")
    blocks = packed(queries, QUERY_ROWS, "block").withColumnsRenamed({"ids": "q_ids", "v": "q", "kind": "q_kind"})
    part = PART_ROWS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Best] = {}
        for batch in batches:
            for i in range(len(batch)):
                r = batch.slice(i, 1).to_pylist()[0]
                ids, postings = unpacked(r["ids"], r["kind"], r["v"])
                own, q = unpacked(r["q_ids"], r["q_kind"], r["q"])
                same = min(len(postings), len(q))
                best = found.setdefault(r["block"], Best(own, k))
                for at in range(0, len(ids), part):
                    best.search(q[:same].T, ids[at : at + part], postings[:same, at : at + part])
        for best in found.values():
            hits = [pa.array(best.own[best.query]), pa.array(best.ids), pa.array(best.score.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(hits, names=["query_id", "vec_id", "score"])

    # Every block of queries meets every shard: rows of about a million numbers, not single vectors.
    pairs = shards.join(blocks, F.lit(True)).select("ids", "kind", "v", "block", "q_ids", "q_kind", "q")
    scored = pairs.mapInArrow(score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors by inner product for one in a hundred embeddings, among all the others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = rows.select(F.col("vec_id").alias("id"), quantized.alias("v"))
    return search(vectors.where(F.col("id") % 100 == 0), vectors)
