"""Collocations, source mixes and Merkle manifests against plain Python, on small made-up tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pharmalloc.llm import manifest, mixing, phrases, ranges

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _group string, rank int"


def built_rows():
    """Made-up documents: fixed phrases, repeats, punctuation, nulls, empty texts and a very long one."""
    rng = random.Random(11)
    words = ["the", "of", "New", "york", "é", "a\0b", "data", "set", "x"] + [f"w{i}" for i in range(40)]
    texts = [None, "", " ", "...", "one", "New York, new york; NEW\tyork", "la la la la", "a b\nc d\r\ne f"]
    for _ in range(120):
        part = rng.choices(words, k=rng.randint(1, 60))
        part[rng.randrange(len(part))] = "machine learning model"
        texts.append(rng.choice([" ", "  ", "\t"]).join(part) + rng.choice([".", "! new york", ""]))
    texts.append(" ".join(rng.choices(words, k=40_000)))
    langs, sources = ["en", "en", "en", None, "de", ""], ["big", "big", "big", None, "", "é", "z"]
    return [(i * 7 - 40, t, rng.choice(langs), rng.choice(sources) if i else "lone", len(t or ""), "g", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(built_rows(), SCHEMA).repartition(4)


def plain_collocations(rows, top, least):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for row in rows:
        lang = "und" if row[2] is None else row[2]
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        best = []
        for p in candidates.keys() - covered:
            a = f[p]
            value, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-value, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (value, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -value))
    return sorted(out)


# The small limits leave most phrases below the first border, or need a second one.
@pytest.mark.parametrize("top,least", [(2000, 10), (3, 10), (1, 2), (40, 3)])
def test_collocations(docs, top, least):
    got = phrases.collocations(docs, top=top, least_count=least).collect()
    assert sorted(map(tuple, got)) == plain_collocations(built_rows(), top, least)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 999_999_999_999, 999_999_999_999_999, 999_999_999_998
    row = spark.range(1).select(phrases.score(F.lit(a), F.lit(left), F.lit(right))).first()
    assert row[0] == 10**6 * a * a // (left * right)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert phrases.collocations(none).count() == 0
    assert mixing.mix(none).count() == 0
    made = manifest.build(none.select("doc_id", "source", F.lit("").alias("digest")), "doc_id", "source")
    assert made.root is None and made.leaves.count() == 0


def test_running_totals(docs):
    rows = ranges.running_total(docs.select("doc_id", "source", "n_chars"), "source", ["doc_id"], F.col("n_chars"), "before").collect()
    total = Counter()
    for key, source, size, before in sorted(rows):
        assert before == total[source]
        total[source] += size
    assert len(rows) == len(built_rows())


def filled(sizes, weights, wanted):
    """Targets by handing out what is left by weight until no source is above its limit."""
    full, share = set(), {}
    while True:
        rest = wanted - sum(2 * sizes[i] for i in full)
        weight = sum(weights[i] for i in range(len(sizes)) if i not in full)
        share = {i: 2 * sizes[i] if i in full else rest * weights[i] / weight for i in range(len(sizes))}
        above = {i for i in share if i not in full and share[i] > 2 * sizes[i]}
        if not above:
            return [share[i] for i in range(len(sizes))]
        full |= above


def test_source_targets(spark):
    rng = random.Random(2)
    for n in (1, 2, 3, 9):
        sizes = [rng.choice([0, 1, 10, 1000, 50_000]) + rng.randrange(5) + (i == 0) for i in range(n)]
        rows = spark.createDataFrame([(f"s{i}" if i < n - 1 else None, s) for i, s in enumerate(sizes)], "source string, source_size long")
        got = mixing.source_targets(rows).orderBy(F.asc_nulls_last("source")).collect()
        assert [r["target"] for r in got] == pytest.approx(filled(sizes, [(5, 2, 1)[i % 3] for i in range(n)], 1.5 * sum(sizes)))


def test_mix(docs):
    rows = mixing.mix(docs).collect()
    sizes = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in built_rows()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    assert sorted(rows, key=str) == sorted(mixing.mix(docs.repartition(7)).collect(), key=str)


def test_mixed_texts_hold_the_words_of_the_plan(docs):
    plan = mixing.mix(docs, seed=3).cache()
    made = mixing.mixed_texts(docs, plan).select("doc_id", "text", "epoch").collect()
    words = Counter()
    for key, text, _ in made:
        words[key] += len(re.findall(r"[^\x20\x09-\x0D]+", text))
    assert words == Counter({r["doc_id"]: r["taken"] for r in plan.collect() if r["taken"]})


def test_good_documents_come_first(spark):
    rows = spark.createDataFrame([(i, "one two", "s") for i in range(4000)], "doc_id long, text string, source string")
    quality = rows.select("doc_id", F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0).alias("weight"))
    plan = mixing.mix(rows, quality=quality, share_percent=20).groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.sum("taken").alias("n"))
    even, odd = [r["n"] for r in plan.orderBy("odd").collect()]
    assert even + odd == 1600 and 2.2 < even / odd < 3.2


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root of ``nodes``, and each one's siblings (left, right) on the way there."""
    ways, level = [[] for _ in nodes], [(n, [i]) for i, n in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start : start + 16]
            for j, (_, members) in enumerate(run):
                for m in members:
                    ways[m].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1 :])))
            above.append((digest("".join(d for d, _ in run)), [m for _, members in run for m in members]))
        level = above
    return level[0][0], ways


@pytest.mark.parametrize("count,sources", [(1, 1), (16, 1), (17, 1), (300, 1), (400, 2), (130, 40)])
def test_manifest(spark, count, sources):
    rows = [(i, None if i % sources == 0 else f"s{i % sources}", digest(str(i))) for i in range(count)]
    made = manifest.build(spark.createDataFrame(rows, "doc_id long, source string, digest string"), "doc_id", "source")
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, s or ""))
    trees = {s: plain_tree([r[2] for r in groups[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    want = [
        (r[0], trees[s][0], trees[s][1][i] + above[names.index(s)]) for s in names for i, r in enumerate(groups[s])
    ]
    got = made.leaves.select("doc_id", "subroot", "siblings").collect()
    assert made.root == root
    assert sorted((r[0], r[1], [tuple(s) for s in r[2]]) for r in got) == sorted(want)


def test_leaves_tell_nulls_lengths_and_columns_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "abc"), ("", "abc"), ("é", None)], "x string, y string")
    got = [r[0] for r in rows.select(manifest.leaf_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [digest("1:a2:bc"), digest("2:ab1:c"), digest("-3:abc"), digest("0:3:abc"), digest("2:é-")]
