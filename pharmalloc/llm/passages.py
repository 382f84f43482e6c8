"""Passages that documents share, found by super-k-mer partitioning.

A window is a fixed number of consecutive words. Its minimiser is the smallest hash
among the word triples in it. Neighbouring windows mostly share their minimiser,
so a run of them travels as one packed string to the minimiser's bucket, and equal
windows always meet there. The bucket's task sorts all its windows and finds, for
each, whether a smaller document has it too.

Where several documents of one batch hold the same run, only the smallest one's
travels; the others are decided on the spot. A passage that a third of all
documents share therefore reaches its bucket once per batch.

Runs of a very common minimiser can still differ at their edges, too many for one
task. Their windows travel one by one instead, each to a bucket drawn by its
content, again only the smallest document's of each batch. Equal windows have equal
minimisers, so all of them take the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmalloc.llm import arrays
from pharmalloc.llm.few import with_spans

WINDOW = 13
GRAM = 3
BATCH_BYTES = 3 << 20
# Text per bucket; its windows take some thirty times as much memory.
BUCKET_BYTES = 2 << 20
# A minimiser with more runs has its windows dealt one by one. Runs are counted in one
# of SAMPLE documents: the count decides the way that windows take, not the result.
MANY_RUNS = 4000
SAMPLE = 16
_TO_SPACE = dict.fromkeys(range(0x09, 0x0E), " ")

RUNS = "id long, version long, bucket int, places binary, strings binary, first int, last int"


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def window_runs(w: arrays.Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, minimiser, content hash) of every run of windows with one minimiser."""
    none = np.zeros(0, np.int64)
    if len(w.hash) < width:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    low = smallest_ahead(arrays.ngrams(w.hash, GRAM), width - GRAM + 1)
    whole = arrays.ngrams(w.hash, width)
    inside = np.arange(len(whole)) + width <= w.first[w.row[: len(whole)] + 1]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (low[1:] != low[:-1])
    start = np.flatnonzero(new)
    if not len(start):
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    run = np.cumsum(new) - 1
    count = np.bincount(run[inside], minlength=len(start))
    place = np.arange(len(whole)) - start[np.maximum(run, 0)]
    parts = np.where(inside, arrays.mix(whole + place.astype(np.uint64)), np.uint64(0))
    return start, count, low[start], np.add.reduceat(parts, start)


def common_minimisers(df: DataFrame, width: int) -> np.ndarray:
    """The minimisers, sorted, of more than about ``MANY_RUNS`` runs in the texts of ``df``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, raw, at in arrays.slices(batch.column(0), BATCH_BYTES):
                low, n = np.unique(window_runs(arrays.words(raw, at), width)[2], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(low.view(np.int64)), pa.array(n.astype(np.int64))], names=["low", "n"])

    sample = df.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0).select("text").mapInArrow(count, "low long, n long")
    # Fewer than one for every MANY_RUNS runs.
    rows = sample.groupBy("low").agg(F.sum("n").alias("n")).where(F.col("n") * SAMPLE > MANY_RUNS).select("low").collect()
    return np.sort(np.array([r.low for r in rows], np.int64).view(np.uint64))


def joined_spans(keys: np.ndarray, word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first word, end) of the spans that windows at ``word`` cover, neighbours in one; sorted by key and word."""
    opens = np.ones(len(word), bool)
    opens[1:] = (np.diff(word) != 1) | (keys[1:] != keys[:-1])
    closes = np.append(opens[1:], True)[: len(word)]
    return keys[opens], word[opens], word[closes] + width


def deal(ids: np.ndarray, versions: np.ndarray, raw: np.ndarray, at: np.ndarray, width: int, buckets: int, common: np.ndarray) -> Iterator[tuple]:
    """What one batch of texts sends out, per bucket: packed runs, single windows of ``common`` minimisers, and settled spans of words."""
    w = arrays.words(raw, at)
    start, count, low, content = window_runs(w, width)
    if not len(start):
        return
    owner = w.row[start]
    order = np.lexsort((ids[owner], content))
    same = np.zeros(len(order), bool)
    same[1:] = content[order[1:]] == content[order[:-1]]
    lead = ids[owner[order]][np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    settled = order[ids[owner[order]] > lead]
    word = start - w.first[owner]
    single = np.isin(low, common)
    settled = settled[~single[settled]]
    yield from deal_windows(ids, versions, w, start[single], count[single], width, buckets)
    for i in settled:
        yield int(ids[owner[i]]), int(versions[owner[i]]), int(i % buckets), None, None, int(word[i]), int(word[i] + count[i] + width - 1)
    send = ~single
    send[settled] = False
    send = np.flatnonzero(send)
    bucket = (arrays.mix(low[send]) % np.uint64(buckets)).astype(np.int64)
    send = send[np.argsort(bucket, kind="stable")]
    bucket = np.sort(bucket)
    data, pack = raw.tobytes(), zstandard.ZstdCompressor(level=3).compress
    begin, end = w.start[start], w.end[start + count + width - 2]
    for part in np.split(send, np.flatnonzero(np.diff(bucket)) + 1):
        if len(part):
            places = np.stack([ids[owner[part]], versions[owner[part]], word[part], end[part] - begin[part]], 1).astype("<i8")
            strings = b"".join(data[a:b] for a, b in zip(begin[part], end[part]))
            yield None, None, int(arrays.mix(low[part[:1]])[0] % np.uint64(buckets)), pack(places.T.tobytes()), pack(strings), None, None


def deal_windows(ids: np.ndarray, versions: np.ndarray, w: arrays.Words, start: np.ndarray, count: np.ndarray, width: int, buckets: int) -> Iterator[tuple]:
    """The windows of some runs, each to the bucket of its content, and spans of those that a smaller document of the batch has too."""
    if not len(start):
        return
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    whole, owner = arrays.ngrams(w.hash, width)[at], w.row[at]
    order = np.lexsort((ids[owner], whole))
    new = np.ones(len(order), bool)
    new[1:] = whole[order[1:]] != whole[order[:-1]]
    smallest = ids[owner[order]][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    known = np.sort(order[ids[owner[order]] > smallest])
    for row, first, last in zip(*joined_spans(owner[known], at[known] - w.first[owner[known]], width)):
        yield int(ids[row]), int(versions[row]), int((row + first) % buckets), None, None, int(first), int(last)
    # Of one document's equal windows all travel: each is a place to cut.
    send = np.setdiff1d(np.arange(len(at)), known)
    bucket = (arrays.mix(whole[send]) % np.uint64(buckets)).astype(np.int64)
    send, bucket = send[np.argsort(bucket, kind="stable")], np.sort(bucket)
    pack = zstandard.ZstdCompressor(level=3).compress
    for part, place in zip(np.split(send, np.flatnonzero(np.diff(bucket)) + 1), np.unique(bucket)):
        row = owner[part]
        places = np.stack([ids[row], versions[row], at[part] - w.first[row], whole[part].view(np.int64)]).astype("<i8")
        yield None, None, int(place), pack(places.tobytes()), None, None, None


def judge_windows(table: pa.Table, width: int) -> dict:
    """The spans covered by single windows that a smaller document has too."""
    unpack = zstandard.ZstdDecompressor().decompress
    ids, versions, word, whole = np.concatenate([np.frombuffer(unpack(p.as_py()), "<i8").reshape(4, -1) for p in table["places"]], 1)
    order = np.lexsort((ids, whole))
    new = np.ones(len(order), bool)
    new[1:] = whole[order[1:]] != whole[order[:-1]]
    smallest = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    hit = order[ids[order] > smallest]
    return {"id": ids[hit], "version": versions[hit], "first": word[hit].astype(np.int32), "last": (word[hit] + width).astype(np.int32)}


def judge_bucket(table: pa.Table, width: int) -> pa.Table:
    """The spans of words, in one bucket's runs, covered by windows that a smaller document has too.

    Spans that were settled before pass through.
    """
    settled = table.filter(pc.is_null(table["places"])).select(["id", "version", "first", "last"])
    table = table.filter(pc.is_valid(table["places"]))
    single = table.filter(pc.is_null(table["strings"]))
    if len(single):
        settled = pa.concat_tables([settled, pa.table(judge_windows(single, width), settled.schema)])
    table = table.filter(pc.is_valid(table["strings"]))
    if not len(table):
        return settled
    unpack = zstandard.ZstdDecompressor().decompress
    places = np.concatenate([np.frombuffer(unpack(p.as_py()), "<i8").reshape(4, -1) for p in table["places"]], 1)
    edges = np.append(0, np.cumsum(places[3]))
    packed = pa.py_buffer(b"".join(unpack(part.as_py()) for part in table["strings"]))
    strings = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), packed])
    parts = [(a, arrays.words(raw, at)) for a, _, raw, at in arrays.slices(strings)]
    words = np.concatenate([w.hash for _, w in parts])
    rows = np.concatenate([w.row + a for a, w in parts])
    begin = np.searchsorted(rows, np.arange(len(strings) + 1))
    whole = arrays.ngrams(words, width)
    first = np.flatnonzero(np.arange(len(whole)) + width <= begin[rows[: len(whole)] + 1])
    row, whole = rows[first], whole[first]
    ids = places[0][row]
    order = np.lexsort((ids, whole))
    new = np.ones(len(order), bool)
    new[1:] = whole[order[1:]] != whole[order[:-1]]
    smallest = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    hit = np.sort(order[ids[order] > smallest])
    # Neighbouring windows of one run become one span.
    opens = np.ones(len(hit), bool)
    opens[1:] = (np.diff(hit) != 1) | (row[hit[1:]] != row[hit[:-1]])
    closes = np.append(opens[1:], True)[: len(hit)]
    a, b = hit[opens], hit[closes]
    word = lambda i: places[2][row[i]] + first[i] - begin[row[i]]
    found = {"id": ids[a], "version": places[1][row[a]], "first": word(a).astype(np.int32), "last": (word(b) + width).astype(np.int32)}
    return pa.concat_tables([settled, pa.table(found, settled.schema)])


def repeated_spans(df: DataFrame, width: int = WINDOW) -> DataFrame:
    """Word spans (id, version, first, last) to remove. ``df`` has id, version and text."""
    arrays.ship_code(df.sparkSession)
    size = df.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(8, size // BUCKET_BYTES)
    common = common_minimisers(df, width)
    schema = arrays.to_arrow_schema(T.StructType.fromDDL(RUNS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for a, b, raw, at in arrays.slices(batch.column(2), BATCH_BYTES):
                rows = list(deal(ids[a:b], versions[a:b], raw, at, width, buckets, common))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], names=schema.names)

    sent = df.select("id", "version", "text").mapInArrow(send, RUNS)
    return sent.groupBy("bucket").applyInArrow(lambda t: judge_bucket(t, width), "id long, version long, first int, last int")


def without_spans(rows: pa.StructArray) -> list:
    """(words, words removed, the words left joined by one space) of every text."""
    total, gone, left = [], [], []
    for text, spans in zip(rows.field("text"), rows.field("spans")):
        words = [x for x in (text.as_py() or "").translate(_TO_SPACE).split(" ") if x]
        keep = np.ones(len(words), bool)
        for s in spans.as_py() or ():
            keep[s["first"] : s["last"]] = False
        total.append(len(words))
        gone.append(len(words) - int(keep.sum()))
        left.append(" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
    return [total, gone, left]


def remove_repeats(df: DataFrame, text: str = "text", key: str = "doc_id", width: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """Removes every word covered by a window of ``width`` words that a document with a smaller key has too.

    Adds n_words, n_removed and kept_text, the remaining words joined by one
    space. Null and empty texts have no words. Windows are judged on the input.
    Rows that repeat a key are one document, each with its own text. Keys are whole numbers.
    """
    narrow = df.select(F.col(key).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    spans = repeated_spans(narrow.where(F.col("text").isNotNull()), width)
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    names = [f.name for f in fields]
    rows = with_spans(df, spans, text, key, [c for c in keep or df.columns if c not in names])
    return arrays.add_columns(rows, "marked", fields, without_spans, ["row"]).select("row.*", *names)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 13 words known from earlier documents are removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    out = remove_repeats(docs, keep=["doc_id"])
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
