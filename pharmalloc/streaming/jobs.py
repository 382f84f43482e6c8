"""Streaming jobs: country revenue, run status and landing rankings kept current as data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmalloc.operators.runs import run_history
from pharmalloc.operators.summaries import country_revenue_summary
from pharmalloc.operators.upsert import with_delivery_time
from pharmalloc.schemas import SPECS
from pharmalloc.sources import landing
from pharmalloc.streaming.state import merge_into, read_state, replace_partitions, run_available

MARKET = ["country_id", "quarter", "category_id"]

COUNTRY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("country_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("quarter", T.StringType()),
    ]
)
RUN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("quarter", T.StringType()),
    ]
)
RANKING_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        *[T.StructField(c, t) for c, t in SPECS["drug_rankings"].columns],
        T.StructField("archive_key", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("archive_key", T.StringType()),
    ]
)


class CountryRevenueStream:
    """Country revenue per quarter from a stream of category_sales deliveries.

    State: one current row per market (the last delivered, by archive time,
    batch and row), partitioned by quarter. Each micro-batch updates the markets
    it carries and recomputes the country totals of the quarters it touched,
    so a restated market replaces its earlier value instead of adding to it.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame, countries: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.catalog, self.countries = catalog, countries

    @property
    def markets_path(self) -> str:
        return f"{self.root}/markets"

    @property
    def result_path(self) -> str:
        return f"{self.root}/country_revenue"

    def handle(self, batch: DataFrame, epoch: int) -> None:
        rows = with_delivery_time(batch, self.catalog)
        order = [F.col(c).desc_nulls_last() for c in ("modified_at", "batch_id", "row_no")]
        markets = merge_into(self.spark, self.markets_path, rows, "quarter", MARKET, order)
        totals = country_revenue_summary(markets, self.countries)
        replace_partitions(totals.select(*COUNTRY_REVENUE_SCHEMA.fieldNames()), self.result_path, "quarter")

    def run(self, stream: DataFrame) -> DataFrame:
        run_available(stream, self.handle, f"{self.root}/_checkpoint")
        return self.result()

    def result(self) -> DataFrame:
        df = read_state(self.spark, self.result_path, COUNTRY_REVENUE_SCHEMA)
        return df.select("country_id", "country_name", "quarter", "total_revenue")


class RunStatusStream:
    """The run status table from a stream of status events, in any arrival order.

    State: every event seen, partitioned by quarter and unique by event_id.
    Each micro-batch refolds the runs of the quarters it touched from all their
    events in time order, so late events land where they belong.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def handle(self, batch: DataFrame, epoch: int) -> None:
        events = merge_into(
            self.spark, f"{self.root}/events", batch, "quarter", ["event_id"], [F.col("ts").desc()]
        )
        runs = run_history(events)
        replace_partitions(runs.select(*RUN_SCHEMA.fieldNames()), f"{self.root}/runs", "quarter")

    def run(self, stream: DataFrame) -> DataFrame:
        run_available(stream, self.handle, f"{self.root}/_checkpoint")
        return self.result()

    def result(self) -> DataFrame:
        df = read_state(self.spark, f"{self.root}/runs", RUN_SCHEMA)
        return df.select("id", "quarter", "status", "message", "started_at", "completed_at")


class LandingRankingsStream:
    """Typed drug rankings from a stream of raw archive lines, with rejects quarantined.

    A header may arrive before or after its records. State: every
    drug_rankings.csv line seen, partitioned by archive. Each micro-batch
    re-parses the archives it touched from all their stored lines and replaces
    their staged rows and quarantined records, so each record lands once.
    """

    member = "drug_rankings.csv"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def handle(self, batch: DataFrame, epoch: int) -> None:
        mine = batch.where(F.col("member") == self.member)
        lines = merge_into(
            self.spark,
            f"{self.root}/lines",
            mine,
            "archive_key",
            ["archive_key", "member", "line_no"],
            [F.col("line").asc()],
        )
        # Records whose header has not come yet wait among the stored lines.
        records = landing.split_lines(lines).where(F.col("names").isNotNull())
        ok = landing.accepted_rows(records, "drug_rankings").select(*RANKING_ROWS_SCHEMA.fieldNames())
        bad = landing.rejected_rows(records).select("member", "line_no", "reason", "line", "archive_key")
        replace_partitions(ok, f"{self.root}/drug_rankings", "archive_key")
        replace_partitions(bad, f"{self.root}/quarantine", "archive_key")

    def run(self, stream: DataFrame) -> DataFrame:
        run_available(stream, self.handle, f"{self.root}/_checkpoint")
        return self.result()

    def result(self) -> DataFrame:
        df = read_state(self.spark, f"{self.root}/drug_rankings", RANKING_ROWS_SCHEMA)
        return df.select("archive_key", "row_no", *SPECS["drug_rankings"].names)

    def quarantine(self) -> DataFrame:
        return read_state(self.spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA)
