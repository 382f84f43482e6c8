"""Vectorized text primitives shared by the corpus operators.

Spark hands a partition to Python as Arrow batches. The functions here view a
batch's strings as one flat byte array and work on it with NumPy, a few
megabytes at a time, so memory stays bounded whatever the number of rows. One
text is never split, so the largest single text sets the lower limit.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 20
# The part of a batch that is turned into Python objects and sent back at once.
PART_BYTES = 4 << 20
_shipped: set[str] = set()

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_rng.integers(1, 1 << 60, dtype=np.uint64)) * 8 + 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base & (2**64 - 1), np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values whose every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary array; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive runs of rows of about ``limit`` bytes: (first row, end row, bytes, offsets)."""
    raw, at = flat(texts)
    row, n = 0, len(at) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, end, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def parts(batch: pa.RecordBatch, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in equal runs of rows of about ``limit`` bytes, without copying them."""
    step = max(1, batch.num_rows * limit // max(batch.nbytes, 1))
    return (batch.slice(row, step) for row in range(0, batch.num_rows, step))


@dataclass
class Words:
    """The words of a run of texts: byte ranges, the row each lies in, and a 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each row's first word, and the number of words at the end


def words(raw: np.ndarray, at: np.ndarray, fold: np.ndarray | None = None) -> Words:
    """Splits at ASCII white space. ``fold`` maps bytes before hashing, for example to lower case."""
    n = len(raw)
    inner = np.zeros(n + 1, bool)
    np.logical_not(IS_SPACE[raw], out=inner[:n])
    opens = inner[:n].copy()
    opens[1:] &= ~inner[: n - 1]
    edges = at[(at > 0) & (at < n)]
    opens[edges] = inner[edges]
    closes = inner[:n] & ~inner[1:]
    closes[edges - 1] = inner[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    code = _BYTE_CODE if fold is None else _BYTE_CODE[fold]
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(code[raw] * powers(_BASE, n + 1)[:n], out=total[1:])
    h = mix((total[end] - total[start]) * powers(_BASE_INVERSE, n + 1)[start] + (end - start).astype(np.uint64))
    first = np.searchsorted(start, at)
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    return Words(start, end, row, h, first)


def polynomial(raw: np.ndarray) -> Callable[[np.ndarray, int | np.ndarray], np.ndarray]:
    """A function (starts, lengths) that gives the 64-bit hash of any piece of ``raw`` in constant time."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[raw] * powers(_BASE, len(raw) + 1)[:-1], out=total[1:])
    back = powers(_BASE_INVERSE, len(raw) + 1)
    return lambda start, size: mix((total[start + size] - total[start]) * back[start] + np.asarray(size).astype(np.uint64))


def ngrams(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive values of ``h``; the last n-1 places have none."""
    size = max(0, len(h) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[k : k + size]
    return mix(out)


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of values[first[i]:first[i+1]] along the first axis; zero for empty rows."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(first) > 0)
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0, dtype=out.dtype)
    return out


def ship_code(spark: SparkSession) -> None:
    """Sends this package to the executors, once per Spark application, so it need not be installed there."""
    if spark.sparkContext.applicationId in _shipped:
        return
    _shipped.add(spark.sparkContext.applicationId)
    root = Path(__file__).resolve().parents[1]
    # The driver serves this small file to the executors, so it may lie in the driver's own folder.
    name = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="corpus-code-")), "corpus_code.zip")
    with zipfile.ZipFile(name, "w") as z:
        for p in root.rglob("*.py"):
            z.write(p, p.relative_to(root.parent))
    spark.sparkContext.addPyFile(name)


def add_columns(
    df: DataFrame,
    text: str,
    fields: Sequence[T.StructField],
    compute: Callable[[pa.Array], Sequence],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with columns that ``compute`` derives from the text column, a few megabytes at a time.

    ``keep`` names the columns to return besides (all by default). A column of
    ``df`` named like a new one is replaced.
    """
    ship_code(df.sparkSession)
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    # A text that is kept anyway is sent once.
    place = kept.index(text) if text in kept else len(kept)
    rows = df.select(*[df[c] for c in kept], *([] if text in kept else [df[text].alias("_source_text")]))
    schema = T.StructType([df.schema[c] for c in kept] + list(fields))
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in (part for whole in batches for part in parts(whole)):
            made = compute(batch.column(place))
            columns = [batch.column(i) for i in range(len(kept))]
            columns += [pa.array(v, arrow.field(len(kept) + i).type) for i, v in enumerate(made)]
            yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return rows.mapInArrow(run, schema)
