"""Language, quality, URL and search operators on small tables that the tests build."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pharmalloc.llm import arrays, hosts, language, quality, search

ENGLISH = ["the house on the hill was old and the door would not open", "they were walking with the dog through the wood"]
FRENCH = ["la maison sur la colline était vieille et la porte ne voulait pas", "ils marchaient avec le chien dans la forêt sans parler"]


def test_words_match_a_plain_split():
    texts = ["a  bc\n", None, "", "é x y", "   ", "last\x0bword" * 50, "x"]
    for limit in (1, 10, 10_000):
        seen = {}
        for a, _, raw, at in arrays.slices(pa.array(texts), limit):
            w = arrays.words(raw, at)
            for r, s, e, h in zip(w.row, w.start, w.end, w.hash):
                seen.setdefault(a + int(r), []).append((raw[s:e].tobytes().decode(), int(h)))
        plain = [[x for x in __import__("re").split(r"[\x20\x09-\x0D]+", t or "") if x] for t in texts]
        assert [[x for x, _ in seen.get(i, [])] for i in range(len(texts))] == plain
        codes = dict(p for words in seen.values() for p in words)
        assert len(set(codes.values())) == len(codes)
        assert all(codes[x] == h for words in seen.values() for x, h in words)


@pytest.mark.parametrize("n", [2, 3, 4, 9, 30])
def test_codewords_are_distinct_and_columns_split(n):
    codes = language.codewords(n)
    assert len({tuple(c) for c in codes}) == n
    assert (np.abs(codes.sum(0)) < n).all()


def test_languages_and_texts_without_letters(spark):
    rows = [(i, t * (1 + i % 3), lang, "x") for i, (t, lang) in enumerate([(t, "en") for t in ENGLISH * 10] + [(t, "fr") for t in FRENCH * 10])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.fit(docs)
    odd = spark.createDataFrame([(1, "the dog was old"), (2, "la porte était vieille"), (3, None), (4, ""), (5, "12 ?! 3"), (6, "the wood " * 200_000), (6, "the wood")], "doc_id long, text string")
    got = [(r.doc_id, r.lang_pred) for r in language.identify(odd, model).collect()]
    assert got == [(1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en")]
    assert all(0 <= r.score <= 1 for r in language.identify(docs, model).collect())
    assert language.identify(docs.limit(0), model).count() == 0
    unlearned = language.fit(docs.where("false"))
    assert {r.lang_pred for r in language.identify(odd, unlearned).collect()} == {"und"}


def test_factorization_matches_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    ids, x = np.array([3, 9, 40, 41]), rng.normal(size=4).astype(np.float32)
    table = np.zeros((quality.FEATURES, 1 + quality.FACTORS), np.float32)
    table[ids] = rng.normal(size=(4, 1 + quality.FACTORS))
    pairs = sum(table[ids[i], 1:] @ table[ids[j], 1:] * x[i] * x[j] for i in range(4) for j in range(i))
    margin = quality.QualityModel(0.5, table).margin(ids, x, np.array([0, 4]))
    assert margin[0] == pytest.approx(0.5 + table[ids, 0] @ x + pairs, rel=1e-4)


def test_quality_learns_and_scores_odd_texts(spark):
    good, bad = "a calm sentence about the sea and its birds", "BUY!!! NOW!!! $$$ 999 CLICK!!!"
    docs = spark.createDataFrame([(i, (good if i % 2 else bad) + f" w{i}", i) for i in range(200)] + [(200, None, 0), (201, "", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5000, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels.where("doc_id % 5 != 0"))
    got = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(got) == 202 and all(0 <= v <= 1 for v in got.values())
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(0, 200, 5))
    constant = quality.fit(docs, labels.where("false"))
    assert {r.score for r in quality.score(docs, constant).collect()} == {0.5}


def test_url_rules_and_reputation(spark):
    urls = [
        (1, "http://A.Example.COM/en/x?y", "example.com/en/", "block"),
        (2, "http://www.example.com/en/", "www.example.com/en/", "allow"),
        (3, "http://x.com", None, "allow"),
        (4, "http://x.com/", "com/", "allow"),
        (5, "http://xexample.com/en/", "com/", "allow"),
        (6, "nothing", None, "allow"),
        (7, None, None, "allow"),
        (8, "http://bad.net/en/", None, "block"),
        (9, "http://n.org/a#b", None, "allow"),
    ]
    bad = [(100 + i, f"http://bad.net/{'es' if i % 2 else 'fr'}/{i}", 1) for i in range(60)]
    fine = [(1000 + i, f"http://h{i % 7}.org/{i}", 1) for i in range(300)]
    pages = spark.createDataFrame([(i, u, 1) for i, u, *_ in urls] + bad + fine, "page_id long, url string, verdict int")
    got = {r.page_id: r for r in hosts.judge(pages).collect()}
    assert len(got) == pages.count()
    assert [(got[i].rule, got[i].verdict) for i, *_ in urls] == [(r, v) for *_, r, v in urls]
    assert (got[1].host, got[1].path) == ("a.example.com", "/en/x") and (got[7].host, got[7].path) == ("", "")
    assert hosts.judge(pages.limit(0)).count() == 0


def test_pages_without_a_rule_are_no_evidence(spark):
    ruled = [(i, f"http://h{i % 5}.net/es/{i}") for i in range(50)]
    unruled = [(100 + i, f"http://h{i % 10}.net/en/{i}") for i in range(300)]
    unknown = [(1000 + i, f"http://h{i}.org/") for i in range(5)]
    pages = spark.createDataFrame(ruled + unruled + unknown, "page_id long, url string")
    got = {r.page_id: r.verdict for r in hosts.judge(pages).collect()}
    assert got == {i: "allow" if i >= 1000 else "block" for i, _ in ruled + unruled + unknown}


@pytest.mark.parametrize("rows", [1, 5, 400])
def test_search_matches_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 90)
    monkeypatch.setattr(search, "PART_ROWS", 25)
    rng = np.random.default_rng(rows)
    v = rng.integers(-40, 40, (rows, 6))
    v[rows // 3 : 2 * rows // 3] = v[0]  # a third of all vectors are one and the same
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id long, v array<long>")
    got = sorted(map(tuple, search.search(table.where("id % 20 = 0"), table).collect()))
    want = []
    for q in range(0, rows, 20):
        near = sorted((-int(v[q] @ v[i]), i) for i in range(rows) if i != q)[:10]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(near)]
    assert got == want


def test_search_leaves_out_unusable_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, []), (6, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    assert [r.id for r in table.where(search.usable(F.col("v"))).collect()] == [0, 5, 6]
    uneven = spark.createDataFrame([(0, [2, 1]), (1, []), (2, [3]), (3, [1, 1 << 33])], "id long, v array<long>")
    got = sorted(map(tuple, search.search(uneven.where("id < 2"), uneven).collect()))
    assert got == [(0, 1, 3, 2 + (1 << 33)), (0, 2, 2, 6), (0, 3, 1, 0), (1, 1, 0, 0), (1, 2, 2, 0), (1, 3, 3, 0)]
    empty = spark.createDataFrame([], "id long, v array<long>")
    assert search.search(empty, empty).count() == 0
