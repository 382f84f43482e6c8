"""Rank-based revenue allocation and the dimension lookups of the estimate table.

A market is (country, quarter, category). ``category_sales`` gives its total
revenue and ``drug_rankings`` ranks the drugs sold in it. Each ranked drug gets
the share ``(1/rank) / sum(1/rank)`` of its market's revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmalloc.session import dealt

MARKET = ["country_id", "quarter", "category_id"]


def inverse_rank_weight(rank: Column | str = "rank") -> Column:
    """Weight ``1/rank`` as double; NULL for a NULL rank. A rank of 0 or less fails the job."""
    r = F.col(rank) if isinstance(rank, str) else rank
    return (
        F.when(r.isNull(), F.lit(None).cast("double"))
        .when(r <= 0, F.raise_error(F.concat(F.lit("rank must be positive, got "), r.cast("string"))))
        .otherwise(F.lit(1.0) / r.cast("double"))
    )


def rankings_with_sales(rankings: DataFrame, sales: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Pairs each ranking with its market's revenue (inner join; NULL keys never match).

    ``scope`` columns (for example an archive key) are added to the market key.
    """
    keys = [*scope, *MARKET]
    market_sales = sales.select(*keys, "total_revenue")
    return rankings.join(market_sales, keys, "inner")


def normalize(df: DataFrame, weight: str, group: list[str], out: str) -> DataFrame:
    """Adds ``out = weight / sum(weight)`` over rows with the same ``group`` values.

    The group totals come from a grouped aggregate (combined map-side, so a hot
    group costs one row per partition in the shuffle) and are joined back. That
    avoids a window, which would pull every row of a hot group into one task.
    """
    totals = df.groupBy(*group).agg(F.sum(weight).alias("_weight_total"))
    joined = df.join(totals, group, "left")
    return joined.withColumn(out, F.try_divide(F.col(weight), F.col("_weight_total"))).drop("_weight_total")


def allocate_by_rank(
    rankings: DataFrame, sales: DataFrame, per_quarter: bool = False, scope: Sequence[str] = ()
) -> DataFrame:
    """Splits each market's revenue over its ranked drugs in proportion to 1/rank.

    With ``per_quarter=False`` shares are normalized over all joined rows of the
    same country and category, every quarter together, which under-allocates a
    market when the tables hold several quarters. ``per_quarter=True`` normalizes
    within each market, so a market's estimates add up to its revenue.

    Returns the ranking columns plus ``total_revenue``, ``weight``, ``share`` and
    ``estimate`` (all double except the inputs).
    """
    if per_quarter:
        rankings = dealt(rankings, *scope, *MARKET)
    return split_revenue(rankings_with_sales(rankings, sales, scope), per_quarter, scope)


def split_revenue(joined: DataFrame, per_quarter: bool = False, scope: Sequence[str] = ()) -> DataFrame:
    """The allocation of rankings that have their market's ``total_revenue``; see :func:`allocate_by_rank`."""
    joined = joined.withColumn("weight", inverse_rank_weight("rank"))
    if per_quarter:
        # The join output is already hash-partitioned by market, so a window over
        # the market adds no shuffle and reads the deduplicated rankings once.
        market = Window.partitionBy(*scope, *MARKET)
        shared = joined.withColumn("share", F.try_divide(F.col("weight"), F.sum("weight").over(market)))
    else:
        # Groups span quarters: pre-aggregate and join the totals back.
        shared = normalize(joined, "weight", [*scope, "country_id", "category_id"], "share")
    return shared.withColumn("estimate", F.col("share") * F.col("total_revenue").cast("double"))


def resolve_category(ranking_category: Column | str, drug_category: Column | str) -> Column:
    """The ranking's category, else the ranked drug's own category."""
    return F.coalesce(F.col(ranking_category) if isinstance(ranking_category, str) else ranking_category,
                      F.col(drug_category) if isinstance(drug_category, str) else drug_category)


def rankings_category_fallback(rankings: DataFrame, drugs: DataFrame) -> DataFrame:
    """Resolves each ranking's category and tells which source supplied it."""
    drug_cat = drugs.select("drug_id", F.col("category_id").alias("drug_category_id"))
    j = rankings.join(drug_cat, "drug_id", "left")
    rc, dc = F.col("category_id"), F.col("drug_category_id")
    return j.select(
        "country_id",
        "quarter",
        "drug_id",
        resolve_category(rc, dc).alias("category_id"),
        "drug_category_id",
        F.when(rc.isNotNull(), "ranking").when(dc.isNotNull(), "drug").otherwise("none").alias("source"),
        F.coalesce(rc.isNotNull() & dc.isNotNull() & (rc != dc), F.lit(False)).alias("mismatch"),
    )


def add_names(
    estimates: DataFrame,
    drugs: DataFrame,
    categories: DataFrame,
    companies: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Adds drug, company, category and country names by left joins; unknown keys give NULLs.

    The drug lookup also supplies ``company_id`` and, through
    :func:`resolve_category`, a category for rankings that lack one. The four
    dimensions are small next to the rankings, so Spark broadcasts each of them
    after measuring it, and falls back to a shuffle join when one is too big.
    """
    d = drugs.select("drug_id", "drug_name", "company_id", F.col("category_id").alias("drug_category_id"))
    j = estimates.join(d, "drug_id", "left")
    j = j.withColumn("category_id", resolve_category("category_id", "drug_category_id")).drop("drug_category_id")
    j = j.join(categories.select("category_id", "category_name"), "category_id", "left")
    j = j.join(companies.select("company_id", "company_name"), "company_id", "left")
    j = j.join(countries.select("country_id", "country_name"), "country_id", "left")
    return j


def reconcile_allocation(allocation: DataFrame) -> DataFrame:
    """Per market: revenue against the sum of its estimates, and how many drugs share it."""
    return allocation.groupBy(*MARKET).agg(
        F.first(F.col("total_revenue").cast("double")).alias("total_revenue"),
        F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("allocated"),
        F.count(F.lit(1)).alias("ranked_drugs"),
    ).withColumn(
        "ratio",
        F.when(F.col("total_revenue").isNull() | (F.col("total_revenue") == 0), None).otherwise(
            F.col("allocated") / F.col("total_revenue")
        ),
    ).select(*MARKET, "total_revenue", "allocated", "ratio", "ranked_drugs")


def with_actual_sales(rankings: DataFrame, own_sales: DataFrame) -> DataFrame:
    """Adds the own company's revenue for each ranked drug as ``actual_revenue``, NULL where unknown."""
    if "actual_revenue" in rankings.columns:
        return rankings
    actual = own_sales.where("revenue IS NOT NULL").select("country_id", "quarter", "drug_id", F.col("revenue").alias("actual_revenue"))
    return rankings.join(actual, ["country_id", "quarter", "drug_id"], "left")


def anchored_estimates(allocation: DataFrame, own_sales: DataFrame) -> DataFrame:
    """Own drugs with their actual revenue, and the rest of each market's revenue split over the other drugs by rank.

    Where the own revenues exceed the market's, it is ``overdrawn`` and nothing is left for the others.
    Own sales without a ranking in that market don't count. An allocation whose rankings have
    their actual sales from the start need not be shuffled by drug and back.
    """
    rows = with_actual_sales(allocation, own_sales)
    # A market has several hundred drugs at most.
    market = Window.partitionBy(*MARKET)
    known, weight = F.col("actual_revenue").isNotNull(), inverse_rank_weight("rank")
    rows = rows.withColumns(
        {"_known": F.sum("actual_revenue").over(market), "_weights": F.sum(F.when(~known, weight)).over(market)}
    ).withColumn("overdrawn", F.coalesce(F.col("_known") > F.col("total_revenue"), F.lit(False)))
    left = F.when(F.col("overdrawn"), 0.0).otherwise((F.col("total_revenue") - F.coalesce("_known", F.lit(0))).cast("double"))
    return rows.select(
        *MARKET, "drug_id", "rank",
        F.when(known, "actual").otherwise("estimated").alias("source"),
        F.when(known, F.col("actual_revenue").cast("double")).otherwise(left * (weight / F.col("_weights"))).alias("estimate"),
        F.col("estimate").alias("rank_estimate"),
        "overdrawn",
    )
