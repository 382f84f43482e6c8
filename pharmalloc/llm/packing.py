"""Packing of tokenized documents into training sequences along a space-filling curve.

Each document's tokens are counted into a hashed vector, which is projected to
three dimensions. The Hilbert key of that point orders the documents so that
similar ones lie near each other. Spark sorts by key range, and each task fills
sequences one after another along its stretch of the curve, cutting documents at
sequence ends. Only the end of a stretch is left over. It is cut into sequences
whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmalloc.llm import arrays, bpe
from pharmalloc.session import run_folder

SEQUENCE = 2048
END_ID = 1
VECTOR = 256
DIMENSIONS, BITS = 3, 10


# Between a run of white space and other text, the last white space belongs to what follows.
BLANKS = re.compile(rf"[{bpe.SPACE}]{{2,}}")
BLANK = [c for c in map(chr, range(0x3001)) if re.match(f"[{bpe.SPACE}]", c)]
# The split pattern without its look ahead at the end of such runs, which makes all matching slow.
PRETOKEN = bpe.PRETOKEN.pattern.replace(rf"[{bpe.SPACE}]+(?![^{bpe.SPACE}])|", "")


@cache
def native(source: str) -> tiktoken.Encoding:
    """A compiled encoder with the same merges, for texts of ordinary length that are cut within runs of white space."""
    v = bpe.loaded(source)
    ranks = {raw: i for i, raw in enumerate(v.bytes_of) if i not in v.special.values()}
    return tiktoken.Encoding("packing", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens=v.special)


def has_blanks(text: str) -> bool:
    """Whether ``BLANKS`` matches anywhere, found faster."""
    held = [c for c in BLANK if c in text]
    return any(a + b in text for a in held for b in held)


def token_ids(text: str, source: str) -> np.ndarray:
    cuts = [m.end() - 1 for m in BLANKS.finditer(text) if m.end() < len(text)] if len(text) <= bpe.CHUNK and has_blanks(text) else []
    # White space before a special token is not cut.
    if len(text) > bpe.CHUNK or (cuts and any(t in text for t in bpe.loaded(source).special)):
        return np.frombuffer(bpe.loaded(source).encode(text), "<u4")
    pieces = [native(source).encode_to_numpy(text[a:b], allowed_special="all") for a, b in pairwise([0, *cuts, len(text)])]
    return np.concatenate(pieces) if cuts else pieces[0]


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with ``bits``-bit whole coordinates, one row per point."""
    x = [c.astype(np.int64) for c in points.T]
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(n):
            flip = (x[i] & level) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
        level >>= 1
    for i in range(1, n):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn = np.where(x[-1] & level, turn ^ (level - 1), turn)
        level >>= 1
    key = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for c in x:
            key = (key << 1) | (((c ^ turn) >> b) & 1)
    return key


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """The Hilbert key of each document's projected token vector."""
    plane = np.random.default_rng(5).normal(size=(VECTOR, DIMENSIONS))
    counts = np.array([np.bincount((i * np.uint32(2654435761)) >> np.uint32(24), minlength=VECTOR) for i in ids]).reshape(-1, VECTOR)
    # Square roots keep the commonest tokens from deciding alone.
    unit = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    spread = 1 / (1 + np.exp(-3 * unit @ plane))
    return hilbert_key((spread * ((1 << BITS) - 1)).astype(np.int64))


def tokenized(df: DataFrame, source: str, text: str, key: str) -> DataFrame:
    """Rows of key, curve and ids (16-bit if the vocabulary allows), each document closed by ``END_ID``."""

    def encode(texts: pa.Array) -> list:
        narrow = np.uint16 if len(bpe.loaded(source).bytes_of) <= 1 << 16 else np.uint32
        ids = [np.append(token_ids(t.as_py() or "", source), np.uint32(END_ID)) for t in texts]
        return [curve_keys(ids), [len(i) for i in ids], [i.astype(narrow).tobytes() for i in ids]]

    fields = [T.StructField("curve", T.LongType()), T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]
    return arrays.add_columns(df, text, fields, encode, [key])


def cut(documents: Iterator[tuple[int, np.ndarray]], size: int, task: int) -> Iterator[tuple]:
    """Fills sequences of ``size`` in order: (key, start, ids, document tokens, sequence, offset) of every piece."""
    sequence, room, open_pieces = task << 32, size, []
    for key, ids in documents:
        start = 0
        while start < len(ids):
            part = ids[start : start + room]
            open_pieces.append((key, start, part, len(ids)))
            start, room = start + len(part), room - len(part)
            if room == 0:
                offset = 0
                for piece in open_pieces:
                    yield (*piece, sequence, offset)
                    offset += len(piece[2])
                sequence, room, open_pieces = sequence + 1, size, []
    left = size - room
    offset, length = 0, 1 << max(left.bit_length() - 1, 0)
    for key, start, ids, total in open_pieces:
        while len(ids):
            part = ids[: length - offset]
            yield key, start, part, total, sequence, offset
            start, ids, offset = start + len(part), ids[len(part) :], offset + len(part)
            if offset == length:
                left -= length
                sequence, offset, length = sequence + 1, 0, 1 << max(left.bit_length() - 1, 0)


def pack(df: DataFrame, source: str, text: str = "text", key: str = "doc_id", size: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Packs every row's tokens into sequences of ``size`` tokens, a power of two.

    One row per piece of a document: the key, start (the document's tokens
    before it), length, ids_crc32, doc_tokens, sequence_id, offset, and on
    request the ids themselves as little-endian 32-bit integers. Null and empty
    texts are a lone end token. Rows with one key are packed as separate
    documents. The tokens are written once to the run's shared folder, because
    range sorting reads its input twice.
    """
    if size & (size - 1):
        raise ValueError("the sequence length must be a power of two")
    spark = df.sparkSession
    folder = run_folder(spark, "packing")
    tokenized(df, source, text, key).write.option("compression", "zstd").parquet(folder)
    wide = len(bpe.loaded(source).bytes_of) > 1 << 16
    # Equal keys of the curve, such as copies, are spread by the row's own key.
    ordered = spark.read.parquet(folder).repartitionByRange("curve", key, "doc_tokens").sortWithinPartitions("curve", key, "doc_tokens")
    columns = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for k, ids in zip(batch.column(0), batch.column(1)):
                yield k.as_py(), np.frombuffer(ids.as_py(), np.uint32 if wide else np.uint16).astype("<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []

        def batch() -> pa.RecordBatch:
            values = [pa.array(c, t) for c, t in zip(zip(*made), kinds)]
            return pa.RecordBatch.from_arrays(values, names=names)

        for k, start, ids, total, sequence, offset in cut(rows(batches), size, TaskContext.get().partitionId()):
            made.append((k, start, len(ids), zlib.crc32(ids), total, sequence, offset) + ((ids.tobytes(),) if with_ids else ()))
            if len(made) == 2000:
                yield batch()
                made.clear()
        if made:
            yield batch()

    schema = T.StructType([df.schema[key]] + [T.StructField(c, T.LongType()) for c in columns[1:]])
    if with_ids:
        schema = schema.add("ids", T.BinaryType())
    arrow = arrays.to_arrow_schema(schema)
    names, kinds = arrow.names, arrow.types
    return ordered.select(key, "ids").mapInArrow(run, schema)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, neighbours on the curve packed together."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, bpe.tokenizer_source(), with_ids=False)
