"""Duplicate, passage and packing operators against brute force on small tables that the tests build."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import corpus_pipeline
from pharmalloc.llm import arrays, bpe, copies, neighbours, packing, passages, suffixes

SCHEMA = "doc_id long, text string, id string, version int"
UNSIGNED = "lpad(hex(_key), 16, '0')"
SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def built_texts():
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 9 == 0 else f"word{i}" for i in range(400)]
    shared = " ".join(rng.choices(words, k=60))
    base = rng.choices(words, k=120)
    texts = [None, "", " \n", "one", "two words", "Two  words", "x" * 700, "ab " * 300, "\0" * 450, "", "one"]
    for i in range(30):
        own = rng.choices(words, k=40)
        texts += [" ".join(own + [shared] + own[:5]), " ".join(base[:i] + ["changed"] + base[i + 1 :]), "\t".join(base)]
    texts.append(" ".join(rng.choices(words, k=30_000)) + " " + shared)
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in built_texts()], SCHEMA).repartition(3)


def test_copies(spark, docs):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in built_texts()}
    groups = {}
    for i, t in plain.items():
        groups.setdefault(t, []).append(i)
    want = [(i, groups[t][0], len(groups[t]), groups[t][0] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()]
    assert sorted(map(tuple, copies.find_copies(docs).collect())) == want
    assert copies.drop_copies(docs).count() == len(groups)
    assert copies.find_copies(docs.limit(0)).count() == 0
    assert copies.build_index(docs, capacity=5)[0].select("bucket").distinct().count() > 4


def test_copies_with_colliding_keys(docs, monkeypatch):
    """Different texts share a key here, so only their bytes tell them apart."""
    want = sorted(map(tuple, copies.find_copies(docs).collect()))
    monkeypatch.setattr(copies, "hash_key", lambda text: F.shiftleft((F.length(text) % 3).cast("long"), 61))
    assert sorted(map(tuple, copies.find_copies(docs).collect())) == want
    index, _ = copies.build_index(docs, capacity=10)
    assert index.select("_key").distinct().count() == index.select("bucket").distinct().count() == 3


def test_each_bucket_owns_one_range_of_keys_and_one_file(docs):
    index, _ = copies.build_index(docs, capacity=5_000)
    ranges = [(r.low, r.high) for r in index.groupBy("bucket").agg(F.min(F.expr(UNSIGNED)).alias("low"), F.max(F.expr(UNSIGNED)).alias("high")).collect()]
    ranges.sort()
    assert len(ranges) > 4 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert index.select("bucket", F.input_file_name()).distinct().count() == len(ranges)


def test_texts_are_handled_a_few_megabytes_at_a_time(spark):
    rows = spark.range(0, 40, 1, 1).selectExpr("id as doc_id", "if(id % 9 = 0, null, repeat(cast(id as string), 500000)) as text")
    size = T.StructField("most", T.LongType())
    got = arrays.add_columns(rows, "text", [size], lambda texts: [[texts.nbytes] * len(texts)]).collect()
    assert [r.doc_id for r in got] == list(range(40)) and max(r.most for r in got) < 2 * arrays.PART_BYTES
    assert all(r.text == (None if r.doc_id % 9 == 0 else str(r.doc_id) * 500000) for r in got)


def test_only_repeated_texts_are_merged():
    batch = pa.RecordBatch.from_pydict({"text": [b"a", b"b", b"a", b"c"], "key": [1, 2, 1, 3]})
    alone, repeated = copies.split_repeated(batch, 1)
    assert [r for part in alone for r in copies.rows_of(part)] == [(b"b", 2), (b"c", 3)]
    assert list(copies.rows_of(repeated)) == [(b"a", 1), (b"a", 1)]


def test_copies_with_repeated_keys(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (4, "d")]
    got = copies.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_directory_splits_only_overfull_buckets():
    assert copies.directory({}) == [0]
    slots = copies.directory({0: 6, 1: 6, 1 << 15: 3}, capacity=10)
    assert len(slots) == 1 << 16 and slots[0] != slots[1] and len(set(slots[1 << 15 :])) == 1


def test_near_copies(docs):
    sets = {}
    for i, t in built_texts():
        w = SPLIT.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]))[::-1]
                component = {k: new if v == old else v for k, v in component.items()}
    want = [(i, len(s), component[i], component[i] == i) for i, s in sets.items()]
    assert sorted(map(tuple, neighbours.find_groups(docs, size=3, percent=85).collect())) == want
    assert neighbours.find_groups(docs.limit(0)).count() == 0


def test_near_copies_meet_few_centres(spark):
    """Made-up group whose documents share every bucket: each has one candidate link, not some for every bucket."""
    bands = spark.range(200).select("id", F.explode(F.sequence(F.lit(1), F.lit(25))).alias("band"))
    assert sorted(map(tuple, neighbours.stars(bands).collect())) == [(0, i) for i in range(1, 200)]


def test_near_copies_in_a_large_family(spark, monkeypatch):
    """Made-up family of one template: pairs are similar, but not to the other members."""
    monkeypatch.setattr(neighbours, "PART_SETS", 60)
    rng, rows = random.Random(5), []
    template = [f"t{i}" for i in range(1000)]
    for pair in range(100):
        own = list(template)
        for k in rng.sample(range(1000), 20):
            own[k] = f"p{pair}k{k}"
        for n in range(2):
            twin = list(own)
            for k in rng.sample(range(1000), 48):
                twin[k] = f"p{pair}n{n}k{k}"
            rows.append((2 * pair + n, " ".join(twin)))
    sets = [set(t.split()) for _, t in rows]
    close = {(a, b) for b in range(200) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert close == {(a, a + 1) for a in range(0, 200, 2)}
    family = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in neighbours.find_groups(family, size=1, percent=80).collect()}
    assert got == {i: i - i % 2 for i in range(200)}


@pytest.mark.parametrize("many", [passages.MANY_RUNS, 0])
def test_shared_passages(docs, monkeypatch, many):
    monkeypatch.setattr(passages, "MANY_RUNS", many)
    monkeypatch.setattr(passages, "SAMPLE", 2)
    words = {i: SPLIT.findall(t or "") for i, t in built_texts()}
    seen, want = {}, []
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if seen.setdefault(tuple(w[k : k + 13]), i) < i for j in range(13)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sorted(map(tuple, passages.remove_repeats(docs, keep=["doc_id"]).collect())) == want
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_windows_of_a_common_minimiser_are_spread(spark, monkeypatch):
    """Made-up texts with three words in common and others around them: no bucket gets most of them."""
    monkeypatch.setattr(passages, "MANY_RUNS", 100)
    monkeypatch.setattr(passages, "SAMPLE", 1)
    code = lambda text: int(arrays.ngrams(arrays.words(*arrays.flat(pa.array([text]))).hash, 3)[0])
    triple = min((f"the {i} words" for i in range(3000)), key=code)
    own = lambda i, side: " ".join(f"{side}{i}x{k}" for k in range(12))
    texts = [f"{own(i, 'a')} {triple} {own(i, 'b')}" for i in range(400)]
    common = passages.common_minimisers(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), 13)
    assert common.tolist() == [code(triple)]
    ids, sizes = np.arange(400), {}
    for _, _, bucket, places, strings, _, _ in passages.deal(ids, ids, *arrays.flat(pa.array(texts)), 13, 50, common):
        sizes[bucket] = sizes.get(bucket, 0) + len(places) + len(strings or b"")
    assert max(sizes.values()) < sum(sizes.values()) / 10


@pytest.mark.parametrize("many", [suffixes.MANY_RUNS, 1])
def test_suffix_order_and_repeated_bytes(docs, monkeypatch, many):
    monkeypatch.setattr(suffixes, "MANY_RUNS", many)
    rng = np.random.default_rng(1)
    for n, top in ((1, 2), (7, 1), (300, 2), (400, 256)):
        x = rng.integers(0, top, n).astype(np.uint8)
        assert suffixes.suffix_order(x, 500).tolist() == sorted(range(n), key=lambda i: x.tobytes()[i:])
    raw, count, want = {i: (t or "").encode() for i, t in built_texts()}, {}, []
    for b in raw.values():
        for k in range(len(b) - 199):
            count[b[k : k + 200]] = count.get(b[k : k + 200], 0) + 1
    for i, b in raw.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if count[b[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        want.append((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(x for x, g in zip(b, gone) if not g)))
    assert [(*r[:4], bytes(r[4])) for r in sorted(suffixes.remove_repeats(docs, keep=["doc_id"]).collect())] == want
    assert suffixes.remove_repeats(docs.limit(0)).count() == 0


def test_tokens_match_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER))
    known.no_truncation()
    known.no_padding()
    ids = {i: known.encode(t or "", add_special_tokens=False).ids for i, t in built_texts()}
    got = bpe.round_trip(docs, bpe.tokenizer_source(), keep=["doc_id"]).collect()
    assert all(r.restored and r.ids_sha256 == hashlib.sha256(np.array(ids[r.doc_id], "<u4").tobytes()).hexdigest() for r in got)
    pieces = sorted(packing.pack(docs, bpe.tokenizer_source()).collect(), key=lambda r: (r.doc_id, r.start))
    for i, want in ids.items():
        assert np.frombuffer(b"".join(r.ids for r in pieces if r.doc_id == i), "<u4").tolist() == [*want, packing.END_ID]
    lengths = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths.values())


def test_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).schema.names == docs.schema.names


def test_large_ids_and_extra_columns(spark):
    """Made-up near copies whose ids lie at both ends of what fits, in a table with clashing column names."""
    words = [f"w{i}" for i in range(60)]
    ids = [2**63 - 1 - i for i in range(4)] + [-(2**63) + i for i in range(3)]
    rows = [(k, " ".join(words + [f"end{i}"]), 1, "s", "v", "r", 2) for i, k in enumerate(ids)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _id int, _spans string, _version string, row string, n_words int")
    assert {r["component_id"] for r in neighbours.find_groups(table).collect()} == {-(2**63)}
    for made, count in ((passages.remove_repeats(table), 60), (suffixes.remove_repeats(table, width=100), None)):
        kept = {r["doc_id"]: r for r in made.collect()}
        assert set(kept) == set(ids) and {(r["_id"], r["_spans"], r["_version"], r["row"]) for r in kept.values()} == {(1, "s", "v", "r")}
        if count:
            assert {k: r["n_removed"] for k, r in kept.items()} == {k: 0 if k == min(ids) else count for k in ids}


def test_nul_characters_are_part_of_words(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [(i * 20 + j, " ".join(words[:i] + [odd] + words[i:])) for i in range(13) for j, odd in enumerate(["x\0y", "x\1y", "xy", "\0"])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert passages.remove_repeats(table).where("n_removed > 0").count() == 0
    assert passages.remove_repeats(table.union(table.selectExpr("doc_id + 1000", "text"))).where("n_removed = 13").count() == len(rows)
