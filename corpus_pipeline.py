"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir) and returns what it keeps. ``run`` writes
each result as Parquet to the shared folder and hands the reread table to the next.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmalloc.llm import bpe, copies, neighbours, packing, passages, quality
from pharmalloc.session import run_folder

# A shared passage of so many words is cut from all documents but the first.
PASSAGE_WORDS = 50


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that a classifier, learned from the labelled ones, takes for bad."""
    model = quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score(docs, model, name="_quality").where("_quality >= 0.5").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first of all documents whose texts differ in white space alone."""
    return copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word shingles."""
    return neighbours.drop_near_copies(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts long passages that an earlier document has too. Texts without any stay as they are."""
    cut = passages.remove_repeats(docs, width=PASSAGE_WORDS)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    size = F.when(changed, F.length("kept_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumns({"text": text, "n_chars": size}).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences, one row per piece with its ids."""
    return packing.pack(docs, bpe.tokenizer_source())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("shared passages", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
