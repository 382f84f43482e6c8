"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Every row becomes a leaf digest. Per source, runs of 16 consecutive nodes are hashed
into one until a single subroot is left, and the subroots are hashed into the
root in the same way. A row's proof is the list of sibling digests on its way up:
with it, anyone who knows the root can check that row without the others.

Proofs are built by pointer jumping. Each node starts with the siblings in its own run
and a pointer to its parent. A self-join then gives it the pointer and the siblings of the
node it points to, which doubles the distance; after log2(height) joins all
pointers end at the root. Leaves share the way up from their run, so it is joined to
them once, at the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmalloc.llm.ranges import running_total
from pharmalloc.session import run_folder

RUN = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree above the subroots; those of the sources count from 0.
TOP = -1
NODE = ["tree", "level", "place"]
CHILDREN = "array<struct<place:bigint,digest:string>>"
SIBLINGS = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values' lengths in bytes and their texts, so that no two lists of values look alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent_digest(left: Column, own: Column, right: Column) -> Column:
    return F.sha2(F.concat(left, own, right), 256)


def folded(start: Column, siblings: Column) -> Column:
    """The digest at the end of the way up from ``start`` along its siblings."""
    return F.aggregate(siblings, start, lambda own, s: parent_digest(s["left"], own, s["right"]))


def joined_digests(children: Column) -> Column:
    return F.array_join(F.transform(children, lambda c: c["digest"]), "")


@dataclass
class Manifest:
    """The root digest, and one row per leaf with its subroot and the siblings on its way up."""

    root: str | None
    leaves: DataFrame


def hashed_runs(spark: SparkSession, nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The levels above ``nodes`` (tree, place, digest, width), each written to ``folder``.

    ``width`` is the number of nodes of a tree on a level; trees of one node are finished.
    """
    levels: list[DataFrame] = []
    while (nodes.agg(F.max("width")).first()[0] or 0) > 1:
        child = F.struct("place", "digest")
        runs = nodes.where("width > 1").groupBy("tree", F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("width") / RUN).alias("width"))
        runs = runs.agg(F.array_sort(F.collect_list(child)).alias("children"))
        level = runs.withColumns({"digest": F.sha2(joined_digests(F.col("children")), 256), "level": F.lit(len(levels) + 1)})
        level.write.parquet(f"{folder}/{len(levels) + 1}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels) + 1}"))
        nodes = levels[-1]
    return levels


def with_siblings(runs: DataFrame) -> DataFrame:
    """One row per child of each run: its place, the run as its parent, and the siblings on either side."""
    rows = runs.select(F.struct(*NODE).alias("up"), "tree", (F.col("level") - 1).alias("level"), "children", F.explode("children").alias("child"))
    return rows.select("tree", "level", F.col("child.place").alias("place"), "up", siblings_of(F.col("child.place")).alias("siblings"))


def siblings_of(place: Column) -> Column:
    """The siblings of one node among the ``children`` of its run, as an array of one step."""
    left = joined_digests(F.filter("children", lambda c: c["place"] < place))
    right = joined_digests(F.filter("children", lambda c: c["place"] > place))
    return F.array(F.struct(left.alias("left"), right.alias("right")))


def ways_up(edges: DataFrame, height: int, folder: str) -> DataFrame:
    """For every node but the root: the siblings on its whole way up. ``edges`` has those of the first step.

    A node whose pointer is at the root finds no row to join and keeps what it has.
    """
    spark = edges.sparkSession
    reach = 1
    while True:
        edges.write.parquet(f"{folder}/{reach}")
        edges = spark.read.parquet(f"{folder}/{reach}")
        if reach >= height:
            return edges
        further = edges.select(F.struct(*NODE).alias("_node"), F.col("up").alias("_up"), F.col("siblings").alias("_more"))
        edges = edges.join(further, F.col("up") == F.col("_node"), "left").select(
            *NODE,
            F.coalesce("_up", "up").alias("up"),
            F.concat("siblings", F.coalesce("_more", F.array().cast(SIBLINGS))).alias("siblings"),
        )
        reach *= 2


def build(leaves: DataFrame, order: str, group: str) -> Manifest:
    """The manifest of a table with a ``digest`` per row.

    Per ``group`` (null is one too, and the first), leaves ascend by ``order``, then by digest. The result keeps
    the columns of ``leaves`` and adds subroot and siblings: an array of one (left, right)
    pair per hash on the way to the root, empty for a lone leaf of a lone group. An empty
    table has no root.
    """
    spark = leaves.sparkSession
    folder = run_folder(spark, "manifest")
    placed = running_total(leaves.withColumn("_group", F.col(group)), "_group", [order, "digest"], F.lit(1), "place")
    groups = placed.groupBy("_group").agg(F.count(F.lit(1)).alias("width"))
    groups = running_total(groups.withColumn("_all", F.lit(0)), "_all", ["_group"], F.lit(1), "tree")
    groups.select(F.col("_group").alias("_of"), "width", "tree").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    placed.join(groups, F.col("_group").eqNullSafe(F.col("_of"))).drop("_group", "_of").write.parquet(f"{folder}/leaves")
    placed = spark.read.parquet(f"{folder}/leaves")

    lower = hashed_runs(spark, placed.select("tree", "place", "digest", "width"), f"{folder}/lower")
    tops = [placed.select("tree", F.lit(0).alias("level"), "digest", "width"), *[r.select("tree", "level", "digest", "width") for r in lower]]
    subroots = reduce(DataFrame.unionByName, tops).where("width = 1")
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(groups.count()).alias("width"))
    upper = hashed_runs(spark, top, f"{folder}/upper")
    last = upper[-1] if upper else subroots
    root = last.select("digest").first()

    # The children of the top tree's first level are the subroots themselves.
    subroot = subroots.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"), F.col("digest").alias("subroot"))
    steps = [with_siblings(r) for r in lower[1:] + upper[1:]]
    if upper:
        first = with_siblings(upper[0]).join(subroot, F.col("place") == F.col("_tree"))
        steps.append(first.select(F.col("_tree").alias("tree"), F.col("_level").alias("level"), F.lit(0).cast("long").alias("place"), "up", "siblings"))
    none = F.array().cast(SIBLINGS)
    # A leaf that is its source's only one has no run of its own: it is the subroot.
    alone = placed.where("width = 1").select("tree", F.lit(0).alias("level"), F.lit(0).cast("long").alias("place"), F.lit(None).cast(CHILDREN).alias("children"))
    runs = alone.unionByName(lower[0].select(*NODE, "children")) if lower else alone
    if steps:
        ways = ways_up(reduce(DataFrame.unionByName, steps), len(lower) + len(upper), f"{folder}/ways").drop("up")
        runs = runs.join(ways, NODE, "left")
    else:
        runs = runs.withColumn("siblings", none)
    runs = runs.join(subroot, F.col("tree") == F.col("_tree")).select(
        F.col("tree").alias("_tree"), F.col("place").alias("_run"), "children", F.coalesce("siblings", none).alias("_above"), "subroot"
    )
    found = placed.join(runs, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / RUN) == F.col("_run")))
    own = F.when(F.col("children").isNull(), none).otherwise(siblings_of(F.col("place")))
    return Manifest(root and root[0], found.select(*leaves.columns, "subroot", F.concat(own, "_above").alias("siblings")))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents, and a check that finds those whose text was put in lower case since.

    Every fifth document, by a checksum of its id, is changed that way. Its proof must then lead to another root.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    values = [F.col(c) for c in LEAF_COLUMNS]
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select(
        "doc_id", "source", leaf_digest(*values).alias("digest"), F.when(changed, leaf_digest(*values[:-1], lower)).alias("found")
    )
    made = build(leaves, "doc_id", "source")
    all_siblings = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    root = F.lit(made.root).cast("string")
    proofs = made.leaves.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), F.sha2(all_siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("found", "digest"), F.col("siblings")).alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
