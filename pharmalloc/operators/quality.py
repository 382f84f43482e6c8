"""Data-quality reports over the staged and current tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmalloc.functions.quarters import quarter_label
from pharmalloc.operators.upsert import with_delivery_time

MARKET = ["country_id", "quarter", "category_id"]

# Every reference from a table column to a dimension key: (table, column, dimension, key).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("drug_rankings", "drug_id", "drugs", "drug_id"),
    ("drug_rankings", "country_id", "countries", "country_id"),
    ("drug_rankings", "category_id", "categories", "category_id"),
    ("category_sales", "country_id", "countries", "country_id"),
    ("category_sales", "category_id", "categories", "category_id"),
    ("sales_our_company", "drug_id", "drugs", "drug_id"),
    ("sales_our_company", "country_id", "countries", "country_id"),
    ("drugs", "company_id", "companies", "company_id"),
    ("drugs", "category_id", "categories", "category_id"),
    ("countries", "region_id", "regions", "region_id"),
)


def orphan_markets(rankings: DataFrame, sales: DataFrame) -> DataFrame:
    """Markets present in exactly one of the rankings and the sales."""
    r = rankings.where(F.col("category_id").isNotNull()).groupBy(*MARKET).agg(F.count(F.lit(1)).alias("_n"))
    s = sales.select(*MARKET, F.col("total_revenue").cast("double").alias("_rev"), F.lit(True).alias("_sold"))
    j = r.join(s, MARKET, "full_outer").where(F.col("_n").isNull() | F.col("_sold").isNull())
    return j.select(
        *MARKET,
        F.when(F.col("_sold").isNull(), "rankings_only").otherwise("sales_only").alias("side"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("ranked_drugs"),
        F.when(F.col("_sold").isNotNull(), F.col("_rev")).alias("total_revenue"),
    )


def referential_integrity(current: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference: rows checked, rows whose key has no dimension row, and distinct missing keys."""
    parts = []
    for table, column, dim, key in REFERENCES:
        refs = current[table].select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull())
        keys = current[dim].select(F.col(key).alias("_ref"), F.lit(True).alias("_found")).distinct()
        j = refs.join(keys, "_ref", "left")
        missing = F.col("_found").isNull()
        parts.append(
            j.agg(
                F.count(F.lit(1)).alias("checked_rows"),
                F.count(F.when(missing, 1)).alias("missing_rows"),
                F.count_distinct(F.when(missing, F.col("_ref"))).alias("missing_keys"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(staged: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """How often upsert keys repeat in one staged table, how many repeats are exact copies, and conflicts."""
    payload = [c for c in staged.columns if c not in keys and c not in ("batch_id", "row_no")]
    distinct_rows = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_c"))
    rows_part = distinct_rows.agg(
        F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("_distinct")
    )
    versions = staged.groupBy(*keys, *payload).agg(F.count(F.lit(1)).alias("_c"))
    per_key = versions.groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_c").alias("_rows"))
    key_part = per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_keys"),
        F.count(F.when(F.col("_versions") > 1, 1)).alias("conflicting_keys"),
    )
    # Two one-row aggregates side by side.
    both = rows_part.withColumn("_one", F.lit(1)).join(key_part.withColumn("_one", F.lit(1)), "_one")
    return both.select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "keys",
        "repeated_keys",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("exact_repeats"),
        "conflicting_keys",
    )


def restatements(staged_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Markets whose revenue changed between their first and their current delivery."""
    t = with_delivery_time(staged_sales, catalog)
    order = F.struct("modified_at", "batch_id", "row_no")
    value = F.struct("batch_id", "total_revenue")
    agg = t.groupBy(*MARKET).agg(F.min_by(value, order).alias("f"), F.max_by(value, order).alias("c"))
    changed = agg.where(~F.col("f.total_revenue").eqNullSafe(F.col("c.total_revenue")))
    return changed.select(
        *MARKET,
        F.col("f.batch_id").alias("first_batch"),
        F.col("f.total_revenue").cast("double").alias("first_revenue"),
        F.col("c.batch_id").alias("current_batch"),
        F.col("c.total_revenue").cast("double").alias("current_revenue"),
        (F.col("c.total_revenue") - F.col("f.total_revenue")).cast("double").alias("change"),
    )


def late_rows(staged: DataFrame, table: str) -> DataFrame:
    """Per archive, the fact rows whose quarter differs from the archive's quarter label."""
    t = staged.select("batch_id", "quarter", quarter_label("batch_id").alias("label"))
    late = t.where(~F.col("quarter").eqNullSafe(F.col("label")))
    return late.groupBy("batch_id", "label").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.array_sort(F.collect_set("quarter")).alias("quarters"),
    ).select(F.lit(table).alias("table_name"), "batch_id", "label", "late_rows", "quarters")


def versions(staged: DataFrame, catalog: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Slowly changing history: one row per run of identical tracked values in delivery order."""
    t = with_delivery_time(staged, catalog)
    w = Window.partitionBy(key).orderBy(
        F.col("modified_at").asc_nulls_first(), F.col("batch_id").asc(), F.col("row_no").asc()
    )
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = t.withColumn("_prev_exists", F.lag(F.lit(1)).over(w).isNotNull()).withColumn(
        "_start", ~F.col("_prev_exists") | changed
    ).where(F.col("_start"))
    wv = Window.partitionBy(key).orderBy(
        F.col("modified_at").asc_nulls_first(), F.col("batch_id").asc(), F.col("row_no").asc()
    )
    v = starts.select(
        key,
        F.row_number().over(wv).cast("int").alias("version"),
        *tracked,
        F.col("modified_at").alias("valid_from"),
        F.lead("modified_at").over(wv).alias("valid_to"),
    )
    return v


def column_profile(staged: DataFrame, table: str) -> DataFrame:
    """Null, distinct and blank-text counts of every column of one staged table."""
    types = dict(staged.dtypes)
    cols = list(staged.columns)
    text = [c for c in cols if types[c] == "string"]
    long = staged.select(
        *[
            F.struct(F.col(c).cast("string").alias("v"), F.lit(c in text).alias("t")).alias(f"c{i}")
            for i, c in enumerate(cols)
        ]
    ).unpivot([], [f"c{i}" for i in range(len(cols))], "_col", "_val")
    names = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"c{i}"), F.lit(c))])
    per = long.select(
        names[F.col("_col")].alias("column_name"), F.col("_val.v").alias("v"), F.col("_val.t").alias("is_text")
    )
    blank = F.col("v").rlike(r"^\s*$")
    agg = per.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("nulls"),
        F.count_distinct("v").alias("distinct_values"),
        F.max("is_text").alias("_text"),
        F.count(F.when(blank, 1)).alias("_blank"),
    )
    return agg.select(
        F.lit(table).alias("table_name"),
        "column_name",
        "rows",
        "nulls",
        "distinct_values",
        F.when(F.col("_text"), F.col("_blank")).cast(T.LongType()).alias("blank_text"),
    )
