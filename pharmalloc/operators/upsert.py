"""Keyed upserts: which staged row is current for each key.

Deliveries restate rows: a later archive (a revision, or a later quarter's
archive) overwrites earlier values, and one file may list a key twice. A staged
row's delivery order is its archive's ``modified_at`` from the catalog, then its
``batch_id``, then its ``row_no``; the last row per key is current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmalloc.session import dealt

ORDER_COLUMNS = ("modified_at", "batch_id", "row_no")


def with_delivery_time(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds ``modified_at``: the catalog time of the archive each staged row came from.

    The catalog has one row per landing object, a tiny table next to the staged
    rows, so Spark broadcasts it by its measured size and the staged side is
    never shuffled for this join.
    """
    times = catalog.select(F.col("archive_key").alias("batch_id"), "modified_at")
    return staged.join(times, "batch_id", "left")


def delivery_order_desc() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in ORDER_COLUMNS]


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order``.

    Planned as a partial top-1 before the shuffle (``WindowGroupLimit``), so a
    key that holds a large share of the rows is cut to one row per input
    partition before any data moves. Rows that are already dealt by ``keys``, or by some of
    them, are sorted where they lie.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def dealt_for_upsert(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows, dealt over the tasks before they are sorted by key.

    Few fact rows repeat a key, so sorting each file's rows first would cost a task the memory of its whole file
    and save nothing. Rankings and own sales are dealt by drug: its rows are bounded by countries and quarters,
    and lookups by drug then need no further shuffle. Tables with a single key column repeat it
    with every delivery; they stay as they are.
    """
    if len(keys) == 1:
        return rows
    return dealt(rows, "drug_id") if "drug_id" in keys else dealt(rows, *keys)


def current_rows(staged: DataFrame, catalog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert every staged row by ``keys``: the last delivered row per key wins whole.

    All columns of the winning row are taken as they are, nulls included. Rows
    with a null key column cannot be keyed and are rejected.

    Archive keys are long, and most archives have a delivery time of their own. Only where
    it is missing or shared does the archive's key take part in the order.
    """
    cols = staged.columns
    valid = staged.where(_not_null(keys))
    alone = F.count(F.lit(1)).over(Window.partitionBy("modified_at")) == 1
    times = catalog.select(F.col("archive_key").alias("batch_id"), "modified_at", (alone & F.col("modified_at").isNotNull()).alias("_alone"))
    timed = valid.join(times, "batch_id", "left").withColumn("_archive", F.when(~F.coalesce("_alone", F.lit(False)), F.col("batch_id")))
    order = [F.col(c).desc_nulls_last() for c in ("modified_at", "_archive", "row_no")]
    return last_per_key(dealt_for_upsert(timed.drop("_alone"), keys), keys, order).select(*cols)


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def apply_partial_updates(
    base: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    order: Sequence[Column],
    present_column: str = "columns_present",
) -> DataFrame:
    """Applies update rows in ``order`` onto ``base``, overwriting only carried columns.

    Each update row names the columns its file carried in ``present_column``.
    For every value column the last update row that carried it sets the value,
    an explicit NULL included; a column no update carried keeps the base value,
    and a new key gets NULL for it. Rows are never removed.

    One aggregation per key resolves all columns at once: for each column,
    ``max_by`` over the update order, restricted to rows that carried it.
    """
    ranked = updates.withColumn("_order", F.struct(*order))
    aggs = []
    for c in value_columns:
        carried = F.array_contains(F.col(present_column), F.lit(c))
        aggs.append(
            F.max_by(F.struct(F.col(c).alias("v")), F.when(carried, F.col("_order"))).alias(f"_u_{c}")
        )
    latest = ranked.groupBy(*keys).agg(*aggs)
    merged = base.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in value_columns]).join(
        latest, list(keys), "full_outer"
    )
    out = [F.col(k) for k in keys]
    for c in value_columns:
        upd = F.col(f"_u_{c}")
        out.append(F.when(upd.isNotNull(), upd["v"]).otherwise(F.col(f"_b_{c}")).alias(c))
    return merged.select(*out)


def merge_columns(
    stored: DataFrame | None, updates: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Upserts rows that may lack columns, and remembers for every value which delivery set it.

    ``updates`` has the keys, the values, ``columns_present`` (what the row's file
    carried), ``modified_at``, ``archive_key`` and ``row_no``. Each value is that of the last row
    in this order whose file had its column, an explicit NULL included; a column that no file had is NULL.
    ``set_by`` holds the order of the row that set each value, so ``stored``, an
    earlier result, merges with new rows in the same way: applying rows twice, in several steps
    or out of order gives the same table. One grouped aggregate, combined before the shuffle.
    """
    order = F.struct("modified_at", "archive_key", "row_no")

    def written(column: str) -> Column:
        carried = F.array_contains("columns_present", F.lit(column))
        return F.when(carried, F.struct(order.alias("at"), F.col(column).alias("value"))).alias(f"_w_{column}")

    rows = updates.select(*keys, *[written(c) for c in value_columns])
    if stored is not None:
        kept = [
            F.when(F.col("set_by")[c].isNotNull(), F.struct(F.col("set_by")[c].alias("at"), F.col(c).alias("value"))).alias(f"_w_{c}")
            for c in value_columns
        ]
        rows = stored.select(*keys, *kept).unionByName(rows)
    last = rows.groupBy(*keys).agg(*[F.max(f"_w_{c}").alias(f"_w_{c}") for c in value_columns])
    return last.select(
        *keys,
        *[F.col(f"_w_{c}")["value"].alias(c) for c in value_columns],
        F.struct(*[F.col(f"_w_{c}")["at"].alias(c) for c in value_columns]).alias("set_by"),
    )
