"""Collocations: phrases of two or three words that occur together more than by chance.

A phrase scores floor(10**6 * a * a / (l * r)) for its count a and the counts l and r
of its two parts, at the cut where that is lowest. Counting every phrase of a large
corpus is costly, so phrases are grown from their beginnings, best first. No phrase
is more frequent than a part of it, which gives two bounds:

* a phrase of frequent words only can be frequent itself;
* a three-word phrase scores at most 10**6 * f(first two words) / f(first word).

Pairs of frequent words are counted first. Then a border is drawn in each language
below the best pairs, and only those pairs grow whose bound reaches it. Above the border
all scores are now known, and so are the longer phrases that make a pair redundant.
If too few phrases survive there, the border is lowered.

Words are counted slice by slice as integers, and only the distinct phrases of a slice
become strings. Which words and pairs may grow is told by hashed marks in an
array of fixed size. Two phrases with the same mark cost time only: counts are kept by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmalloc.llm import arrays
from pharmalloc.session import run_folder

LEAST_COUNT = 10
TOP = 2000
# A phrase goes if its words lie in a longer one with this share of its occurrences.
COVERED_PERCENT = 50
NO_LANGUAGE = "und"
MARK_BITS = 23
COUNTS = "lang string, phrase string, f long"

# Lower case for A-Z, and one line break for everything that ends a piece.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 10


class Marks:
    """A set of phrases as bits of an array: may take a stranger for a member, never the reverse."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - MARK_BITS)
        return (self.bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """The hash of every two words that follow each other."""
    return arrays.mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


def gathered(hashes: DataFrame) -> Marks:
    """The marks of a table of hashes ``h``. At most 2**(MARK_BITS - 6) numbers reach the driver."""
    slot = F.shiftrightunsigned("h", 64 - MARK_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    found = hashes.groupBy(F.shiftright(slot, 6).alias("block")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (MARK_BITS - 6), np.int64)
    bits[found["block"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return Marks(bits.view(np.uint64))


def marks(phrases: DataFrame) -> Marks:
    """The marks of the words or pairs of words in column ``phrase``."""
    arrays.ship_code(phrases.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, raw, at in arrays.slices(batch.column(0)):
                w = arrays.words(raw, at)
                h = w.hash[w.first[:-1]]
                two = np.flatnonzero(np.diff(w.first) == 2)
                if len(two):
                    h[two] = pair_hashes(w.hash)[w.first[two]]
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64))], names=["h"])

    return gathered(phrases.select("phrase").mapInArrow(hashed, "h long"))


class Slice:
    """The words of some texts: numbers of equal words, hashes, and where phrases may start."""

    def __init__(self, raw: np.ndarray, at: np.ndarray, lang: pa.Array):
        raw = FOLD[raw]
        w = arrays.words(raw, at)
        letters = ~arrays.IS_SPACE[raw]
        ends = np.zeros(len(w.start) + 1, np.int64)
        np.cumsum(w.end - w.start, out=ends[1:])
        text = pa.LargeStringArray.from_buffers(len(w.start), pa.py_buffer(ends), pa.py_buffer(raw[letters]))
        coded = text.dictionary_encode()
        self.texts = coded.dictionary
        self.word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.hash = w.hash
        self.langs = pc.unique(lang)
        self.lang = pc.index_in(lang, self.langs).to_numpy(zero_copy_only=False).astype(np.int64)[w.row]
        # Number of piece ends before each word: two words with equal numbers are in one piece.
        breaks = np.zeros(len(raw) + 1, np.int64)
        np.cumsum(raw == 10, out=breaks[1:])
        self.piece = breaks[w.start] + w.row

    def starts(self, size: int) -> np.ndarray:
        """Where ``size`` consecutive words of one piece begin."""
        n = max(len(self.word) - size + 1, 0)
        return np.flatnonzero(self.piece[:n] == self.piece[size - 1 : size - 1 + n])

    def counts(self, start: np.ndarray, size: int) -> pa.RecordBatch:
        """The distinct phrases that begin at ``start``, per language, and how often each occurs."""
        code, top = self.lang[start], len(self.langs)
        for k in range(size):
            if top > (1 << 62) // max(len(self.texts), 1):
                distinct, code = np.unique(code, return_inverse=True)
                top = len(distinct)
            code, top = code * len(self.texts) + self.word[start + k], top * len(self.texts)
        _, where, n = np.unique(code, return_index=True, return_counts=True)
        where = start[where]
        parts = [self.texts.take(pa.array(self.word[where + k])) for k in range(size)]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size > 1 else parts[0]
        columns = [self.langs.take(pa.array(self.lang[where])).cast(pa.string()), phrase.cast(pa.string()), pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "f"])


def slices_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    for batch in batches:
        for row, end, raw, at in arrays.slices(batch.column(1)):
            yield Slice(raw, at, batch.column(0).slice(row, end - row))


def frequent_pairs(texts: DataFrame, words: Marks, least_count: int) -> Marks:
    """Marks pairs that may occur ``least_count`` times, by counting the hashes of pairs of marked words.

    Most pairs are rare. Their hashes take a fraction of the room and time of their texts.
    """
    spark = texts.sparkSession
    arrays.ship_code(spark)
    shared = spark.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_of(batches):
            start, known = part.starts(2), shared.value.has(part.hash)
            start = start[known[start] & known[start + 1]]
            h, n = np.unique(pair_hashes(part.hash)[start].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(h), pa.array(n.astype(np.int64))], names=["h", "n"])

    return gathered(texts.mapInArrow(run, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def count_phrases(texts: DataFrame, size: int, pairs: Marks | None = None, ahead: Marks | None = None, behind: Marks | None = None) -> DataFrame:
    """Counts phrases of ``size`` words in rows of (lang, text).

    Longer phrases count only if all pairs of words in them are marked by ``pairs``, and those of three words
    only if their first pair is marked by ``ahead`` or their last by ``behind``. What counts
    depends on a phrase's words alone, so counts are whole.
    """
    spark = texts.sparkSession
    arrays.ship_code(spark)
    shared = spark.sparkContext.broadcast((pairs, ahead, behind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, ahead, behind = shared.value
        for part in slices_of(batches):
            start = part.starts(size)
            if size > 1 and len(start):
                h = pair_hashes(part.hash)
                known = pairs.has(h)
                start = start[known[start]]
                if size == 3:
                    start = start[known[start + 1]]
                    start = start[ahead.has(h[start]) | behind.has(h[start + 1])]
            if len(start):
                yield part.counts(start, size)

    return texts.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(10**6 * a * a / (left * right)), exact for counts below 10**15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def scored(phrases: DataFrame, cuts: list[tuple[DataFrame, Column, DataFrame, Column]]) -> DataFrame:
    """``phrases`` (lang, phrase, f) as lang, phrase, a, l, r and score at their lowest cut, the first of equal ones.

    Every cut names the counts of the first part and that part's text, then those of the rest.
    """
    rows = phrases.withColumnRenamed("f", "a")
    for k, (heads, head, tails, tail) in enumerate(cuts):
        for name, counts, part in ((f"_l{k}", heads, head), (f"_r{k}", tails, tail)):
            known = counts.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("f").alias(name))
            rows = rows.join(known, (F.col("lang") == F.col("_lang")) & (part == F.col("_part"))).drop("_lang", "_part")
    made = [F.struct(score(F.col("a"), F.col(f"_l{k}"), F.col(f"_r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"_l{k}").alias("l"), F.col(f"_r{k}").alias("r")) for k in range(len(cuts))]
    best = F.least(*made) if len(made) > 1 else made[0]
    return rows.withColumn("_cut", best).select("lang", "phrase", "a", F.col("_cut.l").alias("l"), F.col("_cut.r").alias("r"), F.col("_cut.score").alias("score"))


def words_of(first: int, count: int) -> Column:
    """``count`` words of the phrase from word ``first`` on, counting from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(
    df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    top: int = TOP,
    least_count: int = LEAST_COUNT,
    covered_percent: int = COVERED_PERCENT,
) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, a, l, r, n (the language's words) and score.

    Order is by score, count and text. Texts are in lower case (A-Z only); null texts are
    empty, and a null language is "und". A phrase may repeat a word and overlap itself; it never crosses
    punctuation or a line break. A language without phrases of ``least_count`` occurrences has no rows.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "phrases")
    texts = df.select(F.coalesce(df[lang], F.lit(NO_LANGUAGE)).alias("lang"), df[text].alias("text"))

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = kept(count_phrases(texts, 1), "words")
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.where(F.col("f") >= least_count)
    pairs = kept(count_phrases(texts, 2, frequent_pairs(texts, marks(words), least_count)).where(F.col("f") >= least_count), "pairs")
    pair_scores = kept(scored(pairs, [(words, words_of(1, 1), words, words_of(2, 1))]), "pair_scores")
    # An upper limit for three-word phrases by their first two words, as (score, count).
    bound = F.struct(score(F.col("a"), F.col("a"), F.col("l")).alias("score"), "a")
    place = F.struct("score", "a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    frequent = marks(pairs)
    width, wave = 2 * top, 0
    while True:
        border = pair_scores.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= width)
        border = border.groupBy("lang").agg(F.min(place).alias("_least"), F.count(F.lit(1)).alias("_pairs"))
        # A language that has no more pairs has no border either.
        border = kept(border.select(F.col("lang").alias("_of"), F.when(F.col("_pairs") == width, F.col("_least")).alias("border")), f"border{wave}")
        placed = pair_scores.join(border, F.col("lang") == F.col("_of"))
        above = F.col("border").isNull() | (place >= F.col("border"))
        ahead = marks(placed.where(F.col("border").isNull() | (bound >= F.col("border"))))
        triples = count_phrases(texts, 3, frequent, ahead, marks(placed.where(above))).where(F.col("f") >= least_count)
        triples = kept(triples, f"triples{wave}")
        cuts = [(words, words_of(1, 1), pairs, words_of(2, 2)), (pairs, words_of(1, 2), words, words_of(3, 1))]
        parts = triples.select("lang", "f", F.explode(F.array(words_of(1, 2), words_of(2, 2))).alias("phrase"))
        parts = parts.groupBy("lang", "phrase").agg(F.max("f").alias("_longer"))
        single = placed.where(above).join(parts, ["lang", "phrase"], "left")
        single = single.where(F.col("_longer").isNull() | (F.col("_longer") * 100 < F.col("a") * covered_percent))
        grown = scored(triples, cuts).join(border, F.col("lang") == F.col("_of")).where(above)
        columns = ["lang", "phrase", "a", "l", "r", "score", "border"]
        settled = kept(single.select(columns).unionByName(grown.select(columns)), f"settled{wave}")
        found = border.join(settled.groupBy("lang").agg(F.count(F.lit(1)).alias("_found")), F.col("_of") == F.col("lang"), "left")
        if found.where(F.col("border").isNotNull() & (F.coalesce("_found", F.lit(0)) < top)).isEmpty():
            break
        width, wave = 4 * width, wave + 1
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = settled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
