"""Repeated byte strings, found by suffix sorting of the places where texts may agree.

Every string of ``width`` bytes has an anchor: the piece of ``GRAM`` bytes with
the smallest hash in it. Neighbouring strings mostly share theirs, and form a run.
Equal strings have equal anchors, so

- a run whose anchor occurs nowhere else repeats nothing;
- runs with the same bytes all repeat. This settles whole copies by counting
  alone, however many there are, and one of them stands for all in what follows;
- where an anchor has very many differing runs, as at the edge of a passage that
  a large part of all texts share, their strings are counted one by one, spread
  by content, so that no task has to hold them all;
- the other differing runs, mostly at the edges of copied passages, are sent to the
  anchor's bucket, whose suffixes are sorted in two stages. Suffixes smaller than
  their successor are sorted directly. The others follow from them in one scan
  over the first bytes, smallest first. Neighbours in that order with a common
  prefix of ``width`` bytes repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmalloc.llm import arrays
from pharmalloc.llm.few import split_rows, with_spans
from pharmalloc.llm.passages import smallest_ahead
from pharmalloc.session import run_folder

WIDTH = 200
GRAM = 32
# Sorting takes about two hundred times the bytes of a bucket.
BUCKET_BYTES = 1 << 19
# Places of hashed strings per bucket; sorting them takes a few times as much memory.
HASHED_BYTES = 1 << 23
# An anchor with more differing runs than this is settled by counting its strings.
MANY_RUNS = 1000
_PLACE = np.uint64((1 << 24) - 1)


def byte_runs(raw: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first byte, number of strings, anchor, content hash) of every run; bytes count from the row's start."""
    none = np.zeros(0, np.int64)
    if len(raw) < width:
        return none, none, none, none, none
    code = arrays.polynomial(raw)
    gram = code(np.arange(len(raw) - GRAM + 1), GRAM)
    # Of equal pieces the leftmost counts, so a run never holds one string twice.
    ranked = (gram & ~_PLACE) | (np.arange(len(gram), dtype=np.uint64) & _PLACE)
    low = smallest_ahead(ranked, width - GRAM + 1)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(low)]
    inside = np.arange(len(low)) + width <= at[row + 1]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (low[1:] != low[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(new)
    if not len(start):
        return none, none, none, none, none
    count = np.bincount(np.cumsum(new)[inside] - 1, minlength=len(start))
    anchor = start + ((low[start] - start.astype(np.uint64)) & _PLACE).astype(np.int64)
    return row[start], start - at[row[start]], count, gram[anchor].view(np.int64), code(start, count + width - 1).view(np.int64)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes, sorted by their first ``depth`` bytes at least."""
    n = len(text)
    # The end counts as smaller than any byte. In a row of equal bytes the next other byte decides.
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    other = np.where(step != 0, np.arange(n), n)
    rising = step[np.minimum.accumulate(other[::-1])[::-1]] > 0
    direct = np.flatnonzero(rising)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(prefixes).view(f"V{depth}").ravel(), kind="stable")]
    order, rank = np.zeros(n, np.int64), np.full(n + 1, -1, np.int64)
    falling = np.flatnonzero(~rising)
    falling = falling[np.argsort(text[falling], kind="stable")]
    edges = np.arange(257)
    fall_at, direct_at = np.searchsorted(text[falling], edges), np.searchsorted(text[direct], edges)
    done = 0
    for byte in np.unique(text).tolist():
        own = falling[fall_at[byte] : fall_at[byte + 1]]
        after = np.where(own + 1 < n, text[np.minimum(own + 1, n - 1)], 0)
        wave = own[(after < byte) | (own + 1 == n)]
        wave = wave[np.argsort(rank[wave + 1], kind="stable")]
        while len(wave):
            order[done : done + len(wave)] = wave
            rank[wave] = np.arange(done, done + len(wave))
            done += len(wave)
            # Those whose successor was just placed come next, in its order.
            before = wave[wave > 0] - 1
            wave = before[(text[before] == byte) & ~rising[before]]
        own = direct[direct_at[byte] : direct_at[byte + 1]]
        order[done : done + len(own)] = own
        rank[own] = np.arange(done, done + len(own))
        done += len(own)
    return order


def repeats(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, first byte, end) of the spans covered by ``width`` bytes that also start elsewhere in ``strings``."""
    raw, at = arrays.flat(strings)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = suffix_order(raw, width)
    order = order[order + width <= at[row[order] + 1]]
    equal = np.zeros(len(order) + 1, bool)
    windows = np.lib.stride_tricks.sliding_window_view(raw, width) if len(raw) >= width else raw
    for i in range(0, len(order) - 1, 1 << 16):
        part = order[i : i + (1 << 16) + 1]
        equal[i + 1 : i + len(part)] = (windows[part[1:]] == windows[part[:-1]]).all(1)
    hit = np.sort(order[equal[:-1] | equal[1:]])
    opens = np.ones(len(hit), bool)
    opens[1:] = (np.diff(hit) != 1) | (row[hit[1:]] != row[hit[:-1]])
    closes = np.append(opens[1:], True)[: len(hit)]
    a, b = hit[opens], hit[closes]
    return row[a], a - at[row[a]], b - at[row[b]] + width


def deal_hashes(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The hashed strings of some runs (id, version, first, hashes), packed for the bucket of each hash."""
    for batch in batches:
        ids, versions, first = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        count = np.diff(batch.column(3).offsets.to_numpy())
        h = batch.column(3).flatten().to_numpy()
        run = np.repeat(np.arange(len(count)), count)
        start = first[run] + np.arange(len(h)) - np.repeat(np.cumsum(count) - count, count)
        bucket = (arrays.mix(h.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        places = np.stack([ids[run], versions[run], start, h], 1)[order].astype("<i8")
        filled, edges = np.unique(bucket[order], return_index=True)
        parts = [places[a:b].tobytes() for a, b in zip(edges, np.append(edges[1:], len(h)))]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(parts, pa.binary())], names=["bucket", "places"])


def judge_hashes(table: pa.Table, width: int) -> pa.Table:
    """The spans (id, version, first, last) of the strings in one bucket whose hash occurs more than once.

    Strings of one document that overlap or touch make one span.
    """
    places = np.concatenate([np.frombuffer(p.as_py(), "<i8").reshape(-1, 4) for p in table["places"]])
    _, kind, n = np.unique(places[:, 3], return_inverse=True, return_counts=True)
    ids, versions, first, _ = places[n[kind] > 1].T
    order = np.lexsort((first, versions, ids))
    ids, versions, first = ids[order], versions[order], first[order]
    opens = np.ones(len(first), bool)
    opens[1:] = (np.diff(first) > width) | (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1])
    last = first[np.append(opens[1:], True)[: len(first)]] + width
    return pa.table({"id": ids[opens], "version": versions[opens], "first": first[opens].astype(np.int32), "last": last.astype(np.int32)})


def repeated_spans(df: DataFrame, width: int = WIDTH) -> DataFrame:
    """Byte spans (id, version, first, last) to remove. ``df`` has id, version and text."""
    spark = df.sparkSession
    folder = run_folder(spark, "repeated-bytes")

    def anchors(texts: pa.Array) -> list[list]:
        lows, contents = [], []
        for _, _, raw, at in arrays.slices(texts):
            row, _, _, low, content = byte_runs(raw, at, width)
            edges = np.searchsorted(row, np.arange(len(at)))
            lows += [low[a:b] for a, b in zip(edges, edges[1:])]
            contents += [content[a:b] for a, b in zip(edges, edges[1:])]
        return [lows, contents]

    longs = T.ArrayType(T.LongType())
    arrays.add_columns(df, "text", [T.StructField("lows", longs), T.StructField("contents", longs)], anchors, ["id", "version"]).write.parquet(f"{folder}/anchors")
    kept = spark.read.parquet(f"{folder}/anchors")
    each = kept.select("id", "version", F.posexplode(F.arrays_zip("lows", "contents")).alias("place", "run")).select("id", "version", "place", "run.*")
    ticket = F.xxhash64("id", "version", "place")
    same = each.groupBy("lows", "contents").agg(F.count(F.lit(1)).alias("n"), F.min(ticket).alias("sample"))
    differing = same.groupBy("lows").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("runs")).where("runs > 1").select("lows", "kinds")
    places = each.join(same.join(differing, "lows"), ["lows", "contents"]).select(
        "id",
        "version",
        "place",
        (F.col("n") > 1).alias("repeated"),
        ((F.col("kinds") > 1) & (ticket == F.col("sample"))).alias("compare"),
        (F.col("kinds") > MANY_RUNS).alias("many"),
    )
    # At most as many as the document has runs.
    marks = places.groupBy("id", "version").agg(F.collect_list(F.struct("place", "repeated", "compare", "many")).alias("marks"))
    marks.write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")
    marked = split_rows(df, marks)[0].join(marks, ["id", "version"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, version, text, found in zip(*(batch.column(i) for i in range(4))):
                raw = np.frombuffer(text.as_py().encode(), np.uint8)
                _, first, count, low, _ = byte_runs(raw, np.array([0, len(raw)]), width)
                found = found.as_py()
                code = arrays.polynomial(raw) if any(m["compare"] and m["many"] for m in found) else None
                for m in found:
                    i = m["place"]
                    a, b = int(first[i]), int(first[i] + count[i] + width - 1)
                    run = (k.as_py(), version.as_py(), a, b, int(low[i]))
                    if m["repeated"]:
                        rows.append((*run, None, None))
                    if m["compare"] and m["many"]:
                        rows.append((*run, None, code(np.arange(a, a + count[i]), width).view(np.int64)))
                    elif m["compare"]:
                        rows.append((*run, raw[a:b].tobytes(), None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], names=schema.names)

    runs = "id long, version long, first int, last int, anchor long, string binary, hashes array<long>"
    schema = arrays.to_arrow_schema(T.StructType.fromDDL(runs))
    marked.select("id", "version", "text", "marks").mapInArrow(send, runs).write.option("compression", "zstd").parquet(f"{folder}/runs")
    sent = spark.read.parquet(f"{folder}/runs")
    unsure = sent.where(F.col("string").isNotNull())
    size = unsure.agg(F.coalesce(F.sum(F.octet_length("string")), F.lit(0))).first()[0]

    def judge(table: pa.Table) -> pa.Table:
        string, first, last = repeats(table["string"].cast(pa.large_binary()).combine_chunks(), width)
        ids, versions, begin = (table[c].to_numpy() for c in ("id", "version", "first"))
        return pa.table({"id": ids[string], "version": versions[string], "first": (begin[string] + first).astype(np.int32), "last": (begin[string] + last).astype(np.int32)})

    bucket = F.pmod(F.xxhash64("anchor"), F.lit(max(8, size // BUCKET_BYTES))).alias("bucket")
    spans = "id long, version long, first int, last int"
    judged = unsure.select("id", "version", "first", "string", bucket).groupBy("bucket").applyInArrow(judge, spans)
    settled = sent.where("string is null and hashes is null").select("id", "version", "first", "last")
    single = sent.where("hashes is not null")
    strings = single.agg(F.coalesce(F.sum(F.size("hashes")), F.lit(0))).first()[0]
    buckets = max(8, strings * 32 // HASHED_BYTES)
    packed = single.select("id", "version", "first", "hashes").mapInArrow(lambda batches: deal_hashes(batches, buckets), "bucket long, places binary")
    counted = packed.groupBy("bucket").applyInArrow(lambda t: judge_hashes(t, width), spans)
    return judged.union(settled).union(counted)


def without_spans(rows: pa.StructArray) -> list[list]:
    """(bytes, bytes removed, spans removed, remaining bytes) of every text."""
    out = []
    for text, spans in zip(rows.field("text"), rows.field("spans")):
        raw = (text.as_py() or "").encode()
        found = spans.as_py()
        if not found:
            out.append((len(raw), 0, 0, raw))
            continue
        keep = np.ones(len(raw) + 1, bool)
        for s in found:
            keep[s["first"] : s["last"]] = False
        gone = ~keep[:-1]
        out.append((len(raw), int(gone.sum()), int((gone & keep[1:]).sum()), np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    return [list(c) for c in zip(*out)] if out else [[]] * 4


def remove_repeats(df: DataFrame, text: str = "text", key: str = "doc_id", width: int = WIDTH, keep: list[str] | None = None) -> DataFrame:
    """Removes every byte covered by a string of ``width`` bytes that also starts anywhere else in the table.

    Adds n_bytes, n_removed, n_spans (removed stretches) and kept_bytes, the rest
    joined. A cut may fall within a character. Null and empty texts have no
    bytes. Strings are judged on the input and never cross texts. Rows that repeat
    both key and text are copies of each other. Keys are whole numbers.
    """
    narrow = df.select(F.col(key).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    spans = repeated_spans(narrow.where(F.octet_length("text") >= width), width)
    fields = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept_bytes", T.BinaryType())]
    names = [f.name for f in fields]
    rows = with_spans(df, spans, text, key, [c for c in keep or df.columns if c not in names])
    return arrays.add_columns(rows, "marked", fields, without_spans, ["row"]).select("row.*", *names)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur more than once are removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    out = remove_repeats(docs, keep=["doc_id"])
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
