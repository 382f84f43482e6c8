"""Taking back a delivery: rankings and market revenue with every version of every row.

An upsert keeps only the last value of a key, so the one before is lost. Here the delivered
rows themselves are stored by quarter, each with its delivery, and the current rows and estimates
derive from those not withdrawn. Withdrawing a delivery, or loading it again, derives
anew only the quarters in which it has rows. All tables of a step change in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmalloc.operators.allocation import allocate_by_rank
from pharmalloc.operators.upsert import dealt_for_upsert, delivery_order_desc, last_per_key, with_delivery_time
from pharmalloc.schemas import SPECS
from pharmalloc.sinks.commits import Change, TableStore
from pharmalloc.sinks.tables import stored_schema

FACTS = ("drug_rankings", "category_sales")
ESTIMATE_SCHEMA = "country_id bigint, quarter string, category_id bigint, drug_id bigint, rank int, estimate double"
WITHDRAWN_SCHEMA = "batch_id string"


def versions_schema(name: str) -> T.StructType:
    return T.StructType([*stored_schema(name), T.StructField("modified_at", T.TimestampType())])


def latest_delivery(tables: dict[str, DataFrame], catalog: DataFrame) -> str | None:
    """The catalogued archive with rows in the fact tables that was modified last; of equal times, the greatest key."""
    keys = tables[FACTS[0]].select("batch_id").unionByName(tables[FACTS[1]].select("batch_id")).distinct()
    row = with_delivery_time(keys, catalog).where(F.col("modified_at").isNotNull()).agg(F.max(F.struct("modified_at", "batch_id")).alias("m")).first()
    return row["m"]["batch_id"] if row["m"] else None


class DeliveredFacts:
    """Rankings, market revenue and exact estimates in ``store``, from which deliveries can be withdrawn."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark, self.store = spark, store

    def load(self, tables: dict[str, DataFrame], catalog: DataFrame) -> None:
        """Stores every delivered row of the two fact tables, in place of what was there, and derives the rest."""
        change, quarters = self.store.change(), set()
        for name in FACTS:
            rows = with_delivery_time(tables[name], catalog).select(*versions_schema(name).fieldNames())
            held = [r["quarter"] for r in rows.select("quarter").distinct().collect()]
            change.replace_quarters(f"{name}_versions", rows, held)
            quarters |= set(held)
        change.replace("withdrawn", self.spark.createDataFrame([], WITHDRAWN_SCHEMA))
        change.commit()
        self._derive(self.store.change(), quarters, [])

    def withdrawn(self) -> list[str]:
        return [r["batch_id"] for r in self.store.read("withdrawn", WITHDRAWN_SCHEMA).collect()]

    def quarters_of(self, archive_key: str) -> set[str]:
        """The quarters in which a delivery has rows."""
        found: set[str] = set()
        for name in FACTS:
            rows = self.store.read(f"{name}_versions", versions_schema(name)).where(F.col("batch_id") == archive_key)
            found |= {r["quarter"] for r in rows.select("quarter").distinct().collect()}
        return found

    def withdraw(self, archive_key: str) -> None:
        """Current rows and estimates become as if the delivery had never arrived. Withdrawing it twice equals once."""
        self._mark(archive_key, sorted({*self.withdrawn(), archive_key}))

    def restore(self, archive_key: str) -> None:
        """Counts a withdrawn delivery again."""
        self._mark(archive_key, [k for k in self.withdrawn() if k != archive_key])

    def _mark(self, archive_key: str, withdrawn: list[str]) -> None:
        change = self.store.change()
        change.replace("withdrawn", self.spark.createDataFrame([(k,) for k in withdrawn], WITHDRAWN_SCHEMA))
        self._derive(change, self.quarters_of(archive_key), withdrawn)

    def _derive(self, change: Change, quarters: set[str], withdrawn: list[str]) -> None:
        out = self.spark.createDataFrame([(k,) for k in withdrawn], WITHDRAWN_SCHEMA)
        for name in FACTS:
            versions = self.store.read(f"{name}_versions", versions_schema(name), quarters).join(out, "batch_id", "left_anti")
            rows = last_per_key(dealt_for_upsert(versions, SPECS[name].keys), SPECS[name].keys, delivery_order_desc())
            change.replace_quarters(name, rows.select(*stored_schema(name).fieldNames()), quarters)
        after = change.after()
        rankings, sales = (after.read(name, stored_schema(name), quarters).select(*SPECS[name].names) for name in FACTS)
        estimates = allocate_by_rank(rankings, sales, per_quarter=True)
        change.replace_quarters("estimates", estimates.select(*T._parse_datatype_string(ESTIMATE_SCHEMA).fieldNames()), quarters)
        change.commit()

    def estimates(self, quarters: set[str] | None = None) -> DataFrame:
        return self.store.read("estimates", ESTIMATE_SCHEMA, quarters)


def before_and_after(facts: DeliveredFacts, archive_key: str) -> DataFrame:
    """Withdraws a delivery; returns the estimates of its quarters before and after, one row per ranked drug."""
    quarters, key = facts.quarters_of(archive_key), ["country_id", "quarter", "drug_id"]
    before = facts.estimates(quarters).select(*key, F.col("estimate").alias("estimate_before"))
    facts.withdraw(archive_key)
    after = facts.estimates(quarters).select(*key, F.col("estimate").alias("estimate_after"))
    return before.join(after, key, "full_outer").select(F.lit(archive_key).alias("archive_key"), *key, "estimate_before", "estimate_after")
