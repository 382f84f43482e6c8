"""URL filtering by host reputation, learned with empirical Bayes.

Rules decide part of the pages outright. Whether a rule blocks a page is that
page's labelled outcome, and from these every host gets a reputation: the share
of its pages that are blocked. A host with few pages tells little, so its share
is shrunk towards that of its registered domain, which is shrunk towards its
public suffix, which is shrunk towards the mean of all suffixes. Each level's beta prior has a
weight estimated from how widely shares differ below it. A page without a rule
is blocked when the posterior says with some confidence that most of its host's
pages deserve it. Where no page under its public suffix has a rule, nothing speaks
for blocking, and it is allowed.

All of it is DataFrame expressions: two passes over the URLs, one small table
of counts per host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (verdict, host/path): a rule holds for the host, its subdomains and paths that start with the path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz", "co.za")
# Standard deviations that the expected share of pages to block must lie above one half.
CONFIDENCE = 1.0

_AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _AUTHORITY, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _AUTHORITY, 2), F.lit(""))


def first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, its verdict) of the longest rule that fits; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def levels(host: Column) -> tuple[Column, Column]:
    """(registered domain, public suffix) of a host name."""
    labels = F.split(host, r"\.")
    suffix_size = F.when(F.substring_index(host, ".", -2).isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    tail = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    return tail(suffix_size + 1), tail(suffix_size)


def shrunk(counts: DataFrame) -> DataFrame:
    """Posterior (a, b) of the share to block for every row of ``counts``.

    ``counts`` has n (labelled pages), k (those blocked) and ``prior`` (the
    posterior mean of the level above). The prior's weight comes from the method of
    moments: the less the shares scatter beyond chance, the heavier it is.
    """
    p = F.col("prior")
    chance = F.sum(F.col("n") * p * (1 - p))
    scatter = F.sum(F.pow(F.col("k") - F.col("n") * p, 2))
    pairs = F.sum(F.col("n") * (F.col("n") - 1) * p * (1 - p))
    # Correlation between two pages of one key; 0 is chance alone, 1 is full agreement.
    rho = F.least(F.greatest(F.try_divide(scatter - chance, pairs), F.lit(0.001)), F.lit(0.9))
    weight = counts.agg(F.coalesce((1 - rho) / rho, F.lit(1.0)).alias("weight"))
    # One row of one number.
    out = counts.join(F.broadcast(weight), F.lit(True))
    return out.withColumns({"a": F.col("k") + F.col("weight") * p, "b": F.col("n") - F.col("k") + F.col("weight") * (1 - p)}).drop("weight", "prior", "n", "k")


def reputations(labelled: DataFrame) -> DataFrame:
    """The posterior (a, b) of every host, and whether any page under its suffix is labelled.

    ``labelled`` has host and ``blocked``, null where unlabelled.

    A host without labelled pages keeps its domain's, suffix's or the overall
    mean with the weight of the prior alone. Without any label at all the
    overall mean is one half.
    """
    counts = lambda df, *keys: df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    hosts = labelled.groupBy("host").agg(F.count("blocked").alias("n"), F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("k"))
    domain, suffix = levels(F.col("host"))
    hosts = hosts.withColumns({"domain": domain, "suffix": suffix})
    mean = (F.col("a") / (F.col("a") + F.col("b"))).alias("prior")
    # Pages of one suffix agree, so every suffix counts alike, however many labelled pages it has.
    labelled_suffixes = counts(hosts, "suffix").where("n > 0")
    overall = labelled_suffixes.agg(F.coalesce(F.avg((F.col("k") + 1) / (F.col("n") + 2)), F.lit(0.5)).alias("prior"))
    suffixes = shrunk(counts(hosts, "suffix").withColumn("informed", F.col("n") > 0).join(F.broadcast(overall), F.lit(True)))
    domains = shrunk(counts(hosts, "domain", "suffix").join(suffixes.select("suffix", mean, "informed"), "suffix"))
    return shrunk(hosts.join(domains.select("domain", mean, "informed"), "domain")).select("host", "a", "b", "informed")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url", confidence: float = CONFIDENCE) -> DataFrame:
    """Adds host, path, rule and verdict (allow or block) to every row.

    Existing columns of those names are replaced. A null URL, or one without
    ``://``, has an empty host and path, fits no rule and shares one reputation
    with its like.
    """
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "_ruled", "_a", "_b", "_informed")]
    located = pages.select(*rest, host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    rule, ruled = first_rule(F.col("host"), F.col("path"), rules)
    ruled_pages = located.withColumns({"rule": rule, "_ruled": ruled})
    # Null without a rule: such a page is no evidence for either verdict.
    known = reputations(ruled_pages.select("host", (F.col("_ruled") == "block").alias("blocked")))
    total = F.col("_a") + F.col("_b")
    mean = F.col("_a") / total
    doubt = F.sqrt(mean * (1 - mean) / (total + 1))
    learned = F.when(F.col("_informed") & (mean - confidence * doubt > 0.5), "block").otherwise("allow")
    joined = ruled_pages.join(known.withColumnsRenamed({"a": "_a", "b": "_b", "informed": "_informed"}), "host", "left")
    return joined.select(*rest, "host", "path", "rule", F.coalesce("_ruled", learned).alias("verdict"), F.round(mean, 6).alias("blocked_share"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL: that of the longest fitting rule, else by its host's reputation."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge(pages).drop("url")
