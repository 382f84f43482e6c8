"""Document quality scored by a factorization machine.

A text is a sparse vector: its distinct words, hashed, plus statistics of its
structure (length, share of capitals, digits, punctuation, repeated words and
so on), each as one bin out of several. Beside a weight per feature, the model
has a short vector per feature whose inner products weigh every pair of
features, for example a word together with a high share of capitals. The sum
over all pairs is half the squared sum minus the sum of squares, so scoring is
linear in the length of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmalloc.llm import arrays

WORD_FEATURES = 1 << 15
BINS = 12
FACTORS = 8
SAMPLE_ROWS = 8000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_b = np.arange(256)
_CLASSES = {
    "capital": (_b >= 0x41) & (_b <= 0x5A),
    "letter": ((_b | 0x20) >= 0x61) & ((_b | 0x20) <= 0x7A),
    "digit": (_b >= 0x30) & (_b <= 0x39),
    "line": _b == 0x0A,
    "other": _b >= 0x80,
    "stop": np.isin(_b, [0x2E, 0x2C]),
    "space": arrays.IS_SPACE,
}
STATISTICS = ("words", "word_length", "distinct", "length", *(_CLASSES), "mark")
FEATURES = WORD_FEATURES + BINS * len(STATISTICS)


def features(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature ids, values, first id of each row) of a run of texts. Empty texts have statistics alone."""
    n = len(at) - 1
    w = arrays.words(raw, at, _LOWER)
    pair = np.unique(w.row.astype(np.int64) * WORD_FEATURES + (w.hash % np.uint64(WORD_FEATURES)).astype(np.int64))
    row, word = pair // WORD_FEATURES, pair % WORD_FEATURES
    distinct = np.bincount(row, minlength=n)
    size, count = np.maximum(np.diff(at), 1), np.diff(w.first)
    share = {k: arrays.row_sums(lut[raw].astype(np.int8), at) / size for k, lut in _CLASSES.items()}
    share["mark"] = 1 - share["letter"] - share["digit"] - share["other"] - share["space"] - share["stop"]
    share["words"] = np.log2(count + 1) / 16
    share["length"] = np.log2(size) / 20
    share["word_length"] = np.log2(1 + size / np.maximum(count, 1)) / 8
    share["distinct"] = distinct / np.maximum(count, 1)
    # Small shares matter most, so the bins are even in the square root.
    bins = np.stack([np.clip(np.sqrt(np.clip(share[k], 0, 1)) * BINS, 0, BINS - 1).astype(np.int64) for k in STATISTICS], 1)
    bins += WORD_FEATURES + BINS * np.arange(len(STATISTICS))
    ids = np.concatenate([word, bins.ravel()])
    owner = np.concatenate([row, np.repeat(np.arange(n), len(STATISTICS))])
    values = np.concatenate([1 / np.sqrt(distinct[row]), np.full(bins.size, 1 / np.sqrt(len(STATISTICS)))])
    order = np.argsort(owner, kind="stable")
    first = np.concatenate([[0], np.cumsum(distinct + len(STATISTICS))])
    return ids[order], values[order].astype(np.float32), first


@dataclass
class QualityModel:
    """``table``: for each feature its weight, then its factors."""

    bias: float
    table: np.ndarray

    def margin(self, ids: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        part = self.table[ids] * values[:, None]
        total, squares = arrays.row_sums(part, first), arrays.row_sums(part[:, 1:] ** 2, first)
        return self.bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2) - squares).sum(1)

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        out = np.zeros(len(texts))
        for a, b, raw, at in arrays.slices(texts):
            out[a:b] = 1 / (1 + np.exp(-np.clip(self.margin(*features(raw, at)), -30, 30)))
        return [out]


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 500) -> QualityModel:
    """Fits by mini-batch gradient steps (Adam) on the logistic loss. One label alone gives a constant score."""
    rate = (labels.sum() + 1) / (len(labels) + 2)
    rng = np.random.default_rng(11)
    table = np.zeros((FEATURES, 1 + FACTORS), np.float32)
    table[:, 1:] = rng.normal(0, 0.05, (FEATURES, FACTORS))
    model = QualityModel(float(np.log(rate / (1 - rate))), table)
    if len(set(labels.tolist())) < 2:
        table[:] = 0
        return model
    mean, var, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), batch):
            part = order[i : i + batch]
            ids, x = (np.concatenate([rows[j][k] for j in part]) for k in (0, 1))
            sizes = np.array([len(rows[j][0]) for j in part])
            first = np.concatenate([[0], np.cumsum(sizes)])
            error = 1 / (1 + np.exp(-np.clip(model.margin(ids, x, first), -30, 30))) - labels[part]
            factors = table[ids, 1:] * x[:, None]
            total = arrays.row_sums(factors, first)
            pull = np.repeat(error / len(part), sizes)[:, None] * x[:, None]
            slope = np.concatenate([pull, pull * (np.repeat(total, sizes, axis=0) - factors)], 1)
            used, place = np.unique(ids, return_inverse=True)
            grad = np.stack([np.bincount(place, slope[:, k], len(used)) for k in range(1 + FACTORS)], 1) + 1e-5 * table[used]
            step += 1
            mean[used] += 0.1 * (grad - mean[used])
            var[used] += 0.01 * (grad**2 - var[used])
            table[used] -= 0.02 * mean[used] / (1 - 0.9**step) / (np.sqrt(var[used] / (1 - 0.99**step)) + 1e-8)
            model.bias -= 0.1 * float(error.mean())
    return model


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> QualityModel:
    """Learns from at most ``SAMPLE_ROWS`` labelled documents, chosen by a hash of the key.

    Executors turn the sampled texts into sparse vectors, and only those reach
    the driver.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("_label"))
    chosen = known.dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS)
    # At most SAMPLE_ROWS narrow rows.
    sample = docs.select(key, text).join(F.broadcast(chosen), key)

    def vectors(texts: pa.Array) -> list[list]:
        ids, values = [], []
        for _, _, raw, at in arrays.slices(texts):
            i, x, first = features(raw, at)
            ids += [i[a:b].astype(np.int32).tobytes() for a, b in zip(first, first[1:])]
            values += [x[a:b].tobytes() for a, b in zip(first, first[1:])]
        return [ids, values]

    fields = [T.StructField("ids", T.BinaryType()), T.StructField("vals", T.BinaryType())]
    got = arrays.add_columns(sample, text, fields, vectors, [key, "_label"]).collect()
    got.sort(key=lambda r: r[key])
    rows = [(np.frombuffer(r["ids"], np.int32), np.frombuffer(r["vals"], np.float32)) for r in got]
    return train(rows, np.array([r["_label"] for r in got]))


def score(df: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """Adds the probability (0 to 1) that a text is of good quality; null and empty texts are scored by their statistics."""
    return arrays.add_columns(df, text, [T.StructField(name, T.DoubleType())], model.score, keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones.

    Rows with ``held_out`` took no part in learning. ``predicted`` is 1 from a score of 0.5.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs, labels.where(~held_out))
    out = score(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
