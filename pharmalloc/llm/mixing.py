"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words from its weight. A source whose budget exceeds
its size is first read whole, as many times as fit. For the rest, its documents are
put in random order by exponential keys, -ln(u) / weight, which lets a document with
twice the weight come first twice as often (Efraimidis and Spirakis), and are taken
until the budget is spent. The last one is cut, so that a source gives its budget exactly.

The number u comes from a hash of the document's id: equal tables give equal mixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmalloc.llm.ranges import running_total

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
# Words of the mix for every 100 words of the table, and how often a document may be read.
SHARE_PERCENT = 150
MOST_EPOCHS = 2
# How much likelier than an unlabelled document a good or bad one comes first.
LABEL_WEIGHTS = {1: 4.0, 0: 0.25}


def source_targets(
    sizes: DataFrame,
    source: str = "source",
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share_percent: int = SHARE_PERCENT,
    most_epochs: int = MOST_EPOCHS,
) -> DataFrame:
    """Adds ``target`` to a table of one row per source with its ``source_size``.

    Sources in ascending order, null last, take ``weights`` in turn and share
    ``share_percent`` of all words by them. No target exceeds ``most_epochs`` times its source's
    size; what is left over goes to the others by weight. So every target is the smaller of
    that limit and weight x level, with one level for all: sources are sorted by
    the level at which they fill up, and the first that does not fill gives the level.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col(source).asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most_epochs
    rows = sizes.withColumn("_weight", weight).withColumns({"_limit": limit, "_fills_at": limit / F.col("_weight")})
    filling = everything.orderBy("_fills_at", source)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(everything) * F.lit(share_percent) / 100
    rows = rows.withColumns(
        {
            "_left": wanted - F.coalesce(F.sum("_limit").over(before), F.lit(0)),
            "_weights": F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)),
        }
    )
    # Past the first source that does not fill, this quotient only falls.
    level = F.max(F.when(F.col("_left") / F.col("_weights") <= F.col("_fills_at"), F.col("_left") / F.col("_weights"))).over(everything)
    target = F.least(F.col("_limit").cast("double"), F.col("_weight") * F.coalesce(level, F.lit(float("inf"))))
    return rows.withColumn("target", target).select(*sizes.columns, "target")


def mix(
    df: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
    quality: DataFrame | None = None,
    seed: int = 0,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share_percent: int = SHARE_PERCENT,
    most_epochs: int = MOST_EPOCHS,
) -> DataFrame:
    """For every row: key, source, size, source_size, target and taken, the words the mix reads of it.

    Sizes are numbers of words; a null text has none. ``quality`` is a table of distinct keys and
    their ``weight``; without one, or where it is not a positive number, a document weighs 1.
    A document is read taken / size times; a fraction stands for its first words. Rows with
    one key are separate documents with neighbouring places in the order.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), df[key]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    size = F.coalesce(F.regexp_count(df[text], F.lit(WORD)), F.lit(0)).cast("long")
    rows = df.select(df[key].alias("_id"), df[source].alias("_source"), size.alias("size"), (-F.log(u)).alias("_place"))
    if quality is not None:
        favour = F.when((F.col("_weight") > 0) & (F.col("_weight") < float("inf")), F.col("_weight")).otherwise(1.0)
        weighed = quality.select(F.col(key).alias("_weighed"), F.col("weight").cast("double").alias("_weight"))
        rows = rows.join(weighed, F.col("_id") == F.col("_weighed"), "left").withColumn("_place", F.col("_place") / favour)
        rows = rows.drop("_weighed", "_weight")
    rows = running_total(rows, "_source", ["_place", "_id", "size"], F.col("size"), "_before")
    # One row per source.
    sizes = rows.groupBy("_source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, "_source", weights, share_percent, most_epochs).withColumnRenamed("_source", "_of")
    joined = rows.join(targets, F.col("_source").eqNullSafe(F.col("_of")))
    budget = F.floor(F.col("target") + 0.5)
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return joined.select(
        F.col("_id").alias(key), F.col("_source").alias(source), "size", "source_size", "target",
        (epochs * F.col("size") + part).cast("long").alias("taken"),
    )


def mixed_texts(df: DataFrame, plan: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The mix itself: every row of ``df`` as often as ``plan`` reads it, with ``epoch`` counting from 0.

    ``plan`` is the result of :func:`mix`; keys must be unique. A document that is read in part
    has its first words, joined by single spaces. Documents that are not read are left out.
    """
    taken = plan.where("taken > 0").select(F.col(key).alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    times = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    read = df.join(taken, df[key] == F.col("_id")).withColumn("epoch", F.explode(F.sequence(F.lit(0), times - 1)))
    room = F.col("_taken") - F.col("epoch") * F.col("_size")
    words = F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))
    first = F.array_join(F.slice(words, F.lit(1), room.cast("int")), " ")
    return read.withColumn(text, F.when(room < F.col("_size"), first).otherwise(F.col(text))).select(*df.columns, "epoch")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of every document, good ones first and bad ones last."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    weight = F.when(F.col("quality") == 1, LABEL_WEIGHTS[1]).when(F.col("quality") == 0, LABEL_WEIGHTS[0])
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"), quality=labels.select("doc_id", weight.alias("weight")))
