"""Forecasts of every market's revenue, with bands learned from how earlier forecasts missed.

A market's logarithmic revenue is expected at the average of its earlier quarters, where
older ones may count less, drawn towards the average of its category as long as the market has few.
How fast the past fades and how strong that pull is are not assumed: every choice forecasts all
earlier quarters, each from what was known before it, and the one with the smallest errors
is taken. The spread of its errors gives the band.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmalloc.functions.quarters import quarter_from_index, quarter_index

MARKET = ["country_id", "category_id"]
CHOICE = ["memory", "pull"]
# What a quarter counts compared with the one after it.
MEMORIES = (1.0, 0.9, 0.7, 0.4)
# How many quarters of its own the category's average is worth to a market.
PULLS = (0.0, 2.0, 6.0)
BAND = (0.05, 0.5, 0.95)
# Half to double the forecast, while there is no earlier forecast to learn from.
UNKNOWN_ERRORS = (-math.log(2), 0.0, math.log(2))


def earlier_average(rows: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Adds the weights (``out``_weight) and weighted logarithms (``out``_sum) of all quarters before each row's own."""
    before = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns({f"{out}_weight": F.sum("weight").over(before), f"{out}_sum": F.sum("weighted").over(before)})


def forecasts(rows: DataFrame, latest: int) -> DataFrame:
    """For each market and quarter (``at``) with earlier revenue, the expected logarithm under every memory and pull."""
    def fade(quarters):
        return F.greatest(F.pow("memory", quarters), F.lit(1e-100))  # never 0, however long ago

    spread = rows.withColumn("memory", F.explode(F.array(*map(F.lit, MEMORIES))))
    weight = F.when(F.col("revenue").isNotNull(), fade(F.lit(latest + 1) - F.col("at")))
    spread = spread.withColumn("weight", weight).withColumn("weighted", weight * F.ln("revenue"))
    # One row per category and quarter, so that no window has a category's rows.
    per_category = spread.groupBy("category_id", "memory", "at").agg(F.sum("weight").alias("weight"), F.sum("weighted").alias("weighted"))
    category = earlier_average(per_category, ["category_id", "memory"], "category").drop("weight", "weighted")
    own = earlier_average(spread, [*MARKET, "memory"], "own").where("own_weight IS NOT NULL")
    both = own.join(category, ["category_id", "memory", "at"]).withColumn("pull", F.explode(F.array(*map(F.lit, PULLS))))
    # The weights are relative to the latest quarter; here the quarter before the forecast counts as one.
    pull = F.col("pull") * fade(F.lit(latest + 2) - F.col("at"))
    expected = (F.col("own_sum") + pull * F.col("category_sum") / F.col("category_weight")) / (F.col("own_weight") + pull)
    return both.select(*MARKET, "at", "revenue", *CHOICE, expected.alias("expected"))


def forecast_market_revenue(sales: DataFrame) -> DataFrame:
    """Each market's forecast with its 5% to 95% band, for the latest quarter in ``sales`` and the one after it.

    ``sales`` has one row per market and quarter. Rows without positive revenue or a calendar quarter
    don't count, and a market needs a quarter before the one forecast. ``actual`` is the revenue if it is known.
    No forecast depends on its own quarter or a later one. Without usable rows the result is empty.
    """
    usable = sales.select(*MARKET, quarter_index("quarter").alias("at"), F.col("total_revenue").cast("double").alias("revenue"))
    usable = usable.where("at IS NOT NULL AND revenue > 0")
    latest = usable.agg(F.max("at")).first()[0] or 0
    due = F.array(F.lit(latest), F.lit(latest + 1))
    asked = usable.select(*MARKET).distinct().select(*MARKET, F.explode(due).alias("at"), F.lit(None).cast("double").alias("revenue"))
    rows = usable.unionByName(asked).groupBy(*MARKET, "at").agg(F.max("revenue").alias("revenue"))
    made = forecasts(rows, latest)

    error = F.ln("revenue") - F.col("expected")
    past = made.where("revenue IS NOT NULL").withColumn("due", F.explode(F.filter(due, lambda q: q > F.col("at"))))
    judged = past.groupBy("due", *CHOICE).agg(F.avg(F.abs(error)).alias("miss"), F.percentile_approx(error, list(BAND)).alias("errors"))
    untried = [(q, MEMORIES[0], PULLS[1], math.inf, list(UNKNOWN_ERRORS)) for q in (latest, latest + 1)]
    judged = judged.unionByName(sales.sparkSession.createDataFrame(untried, judged.schema))
    best = judged.groupBy("due").agg(F.min_by(F.struct(*CHOICE, "errors"), F.struct("miss", *CHOICE)).alias("best"))

    chosen = made.join(best.select(F.col("due").alias("at"), "best.*"), ["at", *CHOICE])
    low, middle, high = [F.exp(F.col("expected") + F.col("errors")[i]) for i in range(3)]
    return chosen.select(
        *MARKET, quarter_from_index("at").alias("quarter"), middle.alias("forecast"), low.alias("low"), high.alias("high"),
        F.col("revenue").alias("actual"),
    )
