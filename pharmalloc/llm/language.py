"""Language identification with error-correcting output codes.

Every language gets a codeword of bits that lie far apart from each other. One
binary classifier per bit, a linear model over byte trigrams, votes for 0 or 1
with a strength. A text gets the language whose codeword fits all the votes
best, each vote weighted by the loss it causes, so a few wrong bits are
corrected. Where the runner-up fits nearly as well, the text is marked
ambiguous.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmalloc.llm import arrays

UNDETERMINED = "und"
FEATURES = 1 << 16
SAMPLE_PER_LANGUAGE = 1500
# Trigrams overlap and repeat, so a text counts as at most this many independent ones.
EVIDENCE = 25

# Letters in lower case and bytes of non-ASCII characters stay; all else reads as a space.
_FOLD = np.full(256, 0x20, np.uint32)
_FOLD[0x80:] = np.arange(0x80, 0x100)
for _a in range(26):
    _FOLD[0x41 + _a] = _FOLD[0x61 + _a] = 0x61 + _a


def trigram_codes(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The feature of the trigram at each byte; ``FEATURES`` where it would leave the text or holds no letter."""
    out = np.full(len(raw), FEATURES, np.int64)
    if len(raw) < 3:
        return out
    b = _FOLD[raw]
    gram = b[:-2] | (b[1:-1] << np.uint32(8)) | (b[2:] << np.uint32(16))
    hashed = (gram * np.uint32(2654435761)) >> np.uint32(16)
    out[:-2] = np.where(gram == 0x202020, FEATURES, hashed)
    ends = at[1:]
    for back in (1, 2):
        inside = ends - back
        out[inside[inside >= 0]] = FEATURES
    return out


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of -1/+1 bits, no column constant and no two columns alike or opposite.

    Up to five languages take every such column. More take the best of many
    random codes, judged by the smallest distance between two codewords.
    """
    if n <= 5:
        columns = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(columns, np.float32).reshape(-1, n).T
    rng, bits = np.random.default_rng(7), 8 * int(np.ceil(np.log2(n)))
    best, distance = None, -1
    for _ in range(200):
        code = rng.choice((-1.0, 1.0), (n, bits)).astype(np.float32)
        agree = code @ code.T
        np.fill_diagonal(agree, -bits)
        constant = (np.abs(code.sum(0)) == n).any()
        if not constant and bits - agree.max() > distance:
            best, distance = code, bits - agree.max()
    return best


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    out = np.zeros(len(texts), bool)
    for a, b, raw, at in arrays.slices(texts):
        out[a:b] = arrays.row_sums(((raw | 0x20) - 0x61 < 26).astype(np.int8), at) > 0
    for i in np.flatnonzero(~out):
        out[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
    return out


@dataclass
class LanguageModel:
    """``weights``: a row of bit votes per trigram feature; ``codes``: a codeword per language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def votes(self, texts: pa.Array) -> np.ndarray:
        """The strength of each bit's vote, for every text as a whole."""
        out = np.zeros((len(texts), self.codes.shape[1]))
        for a, b, raw, at in arrays.slices(texts, 1 << 19):
            codes = trigram_codes(raw, at)
            used = arrays.row_sums((codes < FEATURES).astype(np.int32), at)
            out[a:b] = EVIDENCE * arrays.row_sums(self.weights[codes], at) / np.maximum(used, EVIDENCE)[:, None]
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, score, ambiguous) of every text."""
        lettered = has_letter(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), lettered
        votes = self.votes(texts)
        loss = np.stack([np.logaddexp(0, -votes * c).sum(1) for c in self.codes], 1)
        fit = np.exp(loss.min(1, keepdims=True) - loss)
        share = fit / fit.sum(1, keepdims=True)
        best = share.argmax(1)
        score = np.where(lettered, share.max(1), 0.0)
        runner_up = np.sort(share, 1)[:, -2] if len(self.languages) > 1 else np.zeros(len(texts))
        names = [self.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
        return names, score, lettered & (share.max(1) < 2 * runner_up)


def fit(df: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learns from at most ``SAMPLE_PER_LANGUAGE`` texts of each language, chosen by a hash of the key.

    Each language's sample is counted by one task. The driver receives one
    vector of ``FEATURES`` trigram frequencies per language, from which the
    votes of every bit follow in closed form: the log ratio of a trigram's mean
    frequency in the languages on either side of the bit.
    """
    arrays.ship_code(df.sparkSession)
    known = df.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    # The first of each part, then the first of those: no task ranks all texts of a common language.
    chosen = known.select(key, lang, F.pmod(F.xxhash64(key, F.lit("part")), F.lit(256)).alias("_part"))
    for group in ([lang, "_part"], [lang]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64(key), key)
        chosen = chosen.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SAMPLE_PER_LANGUAGE)
    # Bounded by the number of languages times the sample size.
    sample = known.select(key, F.col(text).alias("text")).join(F.broadcast(chosen.select(key, F.col(lang).alias("lang"))), key)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(FEATURES + 1, np.int64)
        for _, _, raw, at in arrays.slices(pa.array(rows["text"], pa.large_string())):
            total += np.bincount(trigram_codes(raw, at), minlength=FEATURES + 1)
        share = total[:FEATURES] / max(1, total[:FEATURES].sum())
        return pd.DataFrame({"lang": rows["lang"][:1], "share": [share.astype(np.float32).tobytes()]})

    counted = sample.select("lang", "text").groupBy("lang").applyInPandas(count, "lang string, share binary").collect()
    counted.sort(key=lambda r: r["lang"])
    names = [r["lang"] for r in counted]
    if not names:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((FEATURES + 1, 0), np.float32))
    share = np.array([np.frombuffer(r["share"], np.float32) for r in counted])
    codes = codewords(len(names))
    side = [(share * (codes == s).T[:, :, None]).sum(1) / np.maximum((codes == s).sum(0), 1)[:, None] for s in (1, -1)]
    weights = np.zeros((FEATURES + 1, codes.shape[1]), np.float32)
    weights[:FEATURES] = np.log((side[0] + 1e-6) / (side[1] + 1e-6)).T
    return LanguageModel(names, codes, weights)


def identify(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds lang_pred, score (0 to 1) and ambiguous to every row.

    A text without any letter, empty or null, gets ``und`` with score 0.
    """
    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("ambiguous", T.BooleanType()),
    ]
    return arrays.add_columns(df, text, fields, model.predict, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents that state one.

    Rows with ``held_out`` took no part in learning, so their ``lang`` column
    measures the accuracy.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = docs.withColumn("held_out", held_out)
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs, model, keep=["doc_id", "held_out"])
