"""The landing-area catalog: which archives exist, their labels and which one runs next.

``archive_catalog`` lists every object of the landing area with its key,
modification time and size. Archives are the keys ending in ``.zip``
(case-sensitive). An archive's quarter label is the first ``YYYYQn`` substring
of its key; its folder is the key without ``.zip``, and it must hold the eight
CSV members under that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmalloc.functions.quarters import quarter_from_index, quarter_index, quarter_label
from pharmalloc.schemas import ARCHIVE_MEMBER_ORDER


def is_archive(key: str = "archive_key"):
    return F.col(key).endswith(".zip")


def archives(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose key ends in ``.zip``."""
    return catalog.where(is_archive())


def archive_folder(key: str = "archive_key"):
    """The key with every ``.zip`` removed."""
    return F.replace(F.col(key), F.lit(".zip"), F.lit(""))


def archive_labels(catalog: DataFrame) -> DataFrame:
    """Each archive with its quarter label, folder and the paths of its eight members."""
    a = archives(catalog)
    folder = archive_folder()
    members = F.array(*[F.concat(folder, F.lit(f"/{m}.csv")) for m in ARCHIVE_MEMBER_ORDER])
    return a.select(
        "archive_key",
        "modified_at",
        quarter_label("archive_key").alias("quarter"),
        folder.alias("folder"),
        members.alias("members"),
    )


def latest_archive(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """The most recently modified archive (ties to the smallest key) and its quarter label.

    Fails when there is no archive, or when the chosen key has no label. The
    top-1 runs as a partial top-k per partition, never a global sort.
    """
    top = archives(catalog).orderBy(F.col("modified_at").desc(), F.col("archive_key").asc()).limit(1)
    anchor = spark.range(1).select(F.lit(1).alias("_one"))
    picked = anchor.join(top.withColumn("_one", F.lit(1)), "_one", "left")
    key = F.col("archive_key")
    label = quarter_label("archive_key")
    checked = (
        F.when(key.isNull(), F.raise_error(F.lit("no .zip archive in the landing area")))
        .when(label.isNull(), F.raise_error(F.concat(F.lit("archive key has no YYYYQn label: "), key)))
        .otherwise(label)
    )
    return picked.select(key.alias("archive_key"), checked.alias("quarter"), "modified_at")


def archive_quarter_coverage(catalog: DataFrame) -> DataFrame:
    """Archives per delivery feed and calendar quarter, including quarters with none."""
    a = archives(catalog).select(
        F.try_element_at(F.split("archive_key", "/"), F.lit(2)).alias("feed"),
        quarter_label("archive_key").alias("quarter"),
        "modified_at",
    )
    a = a.withColumn("qi", quarter_index("quarter"))
    counts = a.where(F.col("qi").isNotNull()).groupBy("feed", "qi").agg(
        F.count(F.lit(1)).alias("archives"), F.max("modified_at").alias("last_modified")
    )
    feeds = a.groupBy("feed").agg(F.min("qi").alias("_lo"), F.max("qi").alias("_hi"))
    # One row per feed: the global range is a window over a table as small as the feed list.
    everywhere = Window.partitionBy()
    bounds = feeds.select("feed", F.min("_lo").over(everywhere).alias("_lo"), F.max("_hi").over(everywhere).alias("_hi"))
    grid = bounds.where(F.col("_lo").isNotNull()).select("feed", F.explode(F.sequence("_lo", "_hi")).alias("qi"))
    j = grid.join(counts, ["feed", "qi"], "left")
    return j.select(
        "feed",
        quarter_from_index(F.col("qi")).alias("quarter"),
        F.coalesce(F.col("archives"), F.lit(0)).cast("long").alias("archives"),
        "last_modified",
    )
