"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the staged input tables (``regions`` ... ``sales_our_company``),
the landing-area ``archive_catalog``, the raw ``archive_lines`` of archives not
yet staged and the ``run_events`` of estimation runs, one Parquet table each.
Jobs that store tables write them under a fresh folder inside the session's
checkpoint folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from functools import reduce
from hashlib import md5
from itertools import count, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmalloc.operators import allocation as alloc
from pharmalloc.operators import analytics, calibration, forecasts, quality, rivals, runs, summaries
from pharmalloc.operators.uncertainty import uncertainty_bands as _bands
from pharmalloc.functions.quarters import quarter_label
from pharmalloc.operators.upsert import apply_partial_updates
from pharmalloc.plans import batch, deliveries, estimation, incremental, rebuild, withdrawal
from pharmalloc.schemas import ESTIMATE_COLUMNS, SPECS
from pharmalloc.session import checkpoint_root, run_concurrently, run_folder
from pharmalloc.sinks.commits import TableStore
from pharmalloc.sinks.tables import KeyedStore, read_snapshot, write_snapshot
from pharmalloc.sources import catalog as catalog_ops
from pharmalloc.sources import landing
from pharmalloc.sources.staged import StagedData, read_table
from pharmalloc.streaming import jobs as stream_jobs
from pharmalloc.streaming import state as stream_state

ESTIMATE_SCHEMA = (
    "country_id bigint, country_name string, quarter string, category_id bigint, category_name string, "
    "drug_id bigint, drug_name string, company_id bigint, company_name string, rank int, "
    "mean_sales double, min_sales double, max_sales double"
)

ALLOCATION_COLUMNS = ["country_id", "quarter", "category_id", "drug_id", "rank", "share", "estimate"]


def _allocation(data: StagedData, per_quarter: bool) -> DataFrame:
    return alloc.allocate_by_rank(data.current("drug_rankings"), data.current("category_sales"), per_quarter)


def _company_allocation(data: StagedData) -> DataFrame:
    """The per-quarter allocation with each drug's company."""
    rankings = analytics.with_company(data.current("drug_rankings"), data.current("drugs"))
    return alloc.allocate_by_rank(rankings, data.current("category_sales"), per_quarter=True)


# --- summaries -------------------------------------------------------------


def category_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current market revenue row with its country and category names."""
    d = StagedData(spark, data_dir)
    return summaries.category_revenue_summary(d.current("category_sales"), d.current("categories"), d.current("countries"))


def country_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per named country and quarter."""
    d = StagedData(spark, data_dir)
    return summaries.country_revenue_summary(d.current("category_sales"), d.current("countries"))


def region_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region and quarter through each country's current region."""
    d = StagedData(spark, data_dir)
    return summaries.region_revenue_summary(d.current("category_sales"), d.current("countries"), d.current("regions"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per quarter by category, country, region and overall."""
    d = StagedData(spark, data_dir)
    return summaries.revenue_rollup(d.current("category_sales"), d.current("countries"))


def unit_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average revenue per unit sold for each category and quarter."""
    d = StagedData(spark, data_dir)
    return summaries.unit_price_by_category(d.current("category_sales"))


# --- allocation -------------------------------------------------------------


def allocate_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """1/rank shares normalized by country and category over all quarters."""
    return _allocation(StagedData(spark, data_dir), per_quarter=False).select(*ALLOCATION_COLUMNS)


def allocate_by_rank_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """1/rank shares normalized within each market (country, quarter, category)."""
    return _allocation(StagedData(spark, data_dir), per_quarter=True).select(*ALLOCATION_COLUMNS)


def allocation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market revenue against the sum of its across-quarter-normalized estimates."""
    return alloc.reconcile_allocation(_allocation(StagedData(spark, data_dir), per_quarter=False))


def rankings_category_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current ranking's category, falling back to the drug's own category."""
    d = StagedData(spark, data_dir)
    return alloc.rankings_category_fallback(d.current("drug_rankings"), d.current("drugs"))


def uncertainty_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monte Carlo mean and 5th/95th percentile band for every per-quarter estimate."""
    a = _allocation(StagedData(spark, data_dir), per_quarter=True)
    key = ["country_id", "quarter", "drug_id"]
    return _bands(a.select(*key, "estimate"), "estimate", key)


def estimate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13-column estimated sales table over all current rows."""
    d = StagedData(spark, data_dir)
    return estimation.estimate_sales(
        d.current("drug_rankings"),
        d.current("category_sales"),
        d.current("drugs"),
        d.current("categories"),
        d.current("companies"),
        d.current("countries"),
    )


def quarter_drug_sales(spark: SparkSession, data_dir: str, quarter: str = "2024Q2") -> DataFrame:
    """Exact rank-based estimates of one quarter with drug and company names."""
    d = StagedData(spark, data_dir)
    rankings = d.current("drug_rankings").where(F.col("quarter") == quarter)
    sales = d.current("category_sales").where(F.col("quarter") == quarter)
    a = alloc.allocate_by_rank(rankings, sales, per_quarter=True)
    drugs = d.current("drugs").select("drug_id", "drug_name", "company_id")
    companies = d.current("companies").select("company_id", "company_name")
    j = a.join(drugs, "drug_id", "left").join(companies, "company_id", "left")
    return j.select(
        "country_id",
        "quarter",
        "category_id",
        "drug_id",
        "drug_name",
        "company_id",
        "company_name",
        "rank",
        F.round("estimate", 2).alias("estimate"),
    )


def inactive_drug_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates that go to inactive or not-approved drugs, for review."""
    d = StagedData(spark, data_dir)
    a = _allocation(d, per_quarter=True)
    drugs = d.current("drugs").select("drug_id", "approval_status", "is_active")
    j = a.join(drugs, "drug_id", "inner")
    inactive = F.col("is_active") == F.lit(False)
    approved = F.coalesce(F.lower(F.trim(F.col("approval_status"))) == "approved", F.lit(False))
    flagged = j.where(F.coalesce(inactive, F.lit(False)) | ~approved)
    reason = (
        F.when(F.coalesce(inactive, F.lit(False)) & ~approved, "both")
        .when(F.coalesce(inactive, F.lit(False)), "inactive")
        .otherwise("not_approved")
    )
    return flagged.select(
        "country_id", "quarter", "drug_id", "approval_status", "is_active", reason.alias("reason"), "estimate"
    )


# --- keyed storage ----------------------------------------------------------


def _upsert_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    d = StagedData(spark, data_dir)
    store = KeyedStore(spark, run_folder(spark, f"upsert-{name}"), d.catalog)
    spec = SPECS[name]
    written = store.upsert(name, d.staged(name))
    return written.select(*spec.keys, *[c for c in spec.names if c not in spec.keys], "batch_id", "row_no")


def upsert_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current regions, stored as a keyed table."""
    return _upsert_job(spark, data_dir, "regions")


def upsert_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current countries, stored as a keyed table."""
    return _upsert_job(spark, data_dir, "countries")


def upsert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current categories, stored as a keyed table."""
    return _upsert_job(spark, data_dir, "categories")


def upsert_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current companies, stored as a keyed table."""
    return _upsert_job(spark, data_dir, "companies")


def upsert_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current drugs, stored as a keyed table."""
    return _upsert_job(spark, data_dir, "drugs")


def upsert_drug_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current drug rankings, stored partitioned by quarter."""
    return _upsert_job(spark, data_dir, "drug_rankings")


def upsert_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current category sales, stored partitioned by quarter."""
    return _upsert_job(spark, data_dir, "category_sales")


def upsert_sales_our_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current own-company sales, stored partitioned by quarter."""
    return _upsert_job(spark, data_dir, "sales_our_company")


# --- market analytics -------------------------------------------------------



def company_estimated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated sales per company, country and quarter, with its country share."""
    d = StagedData(spark, data_dir)
    return analytics.company_estimated_sales(_company_allocation(d), d.current("drugs"), d.current("companies"))


def company_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's share of each market."""
    d = StagedData(spark, data_dir)
    return analytics.company_category_share(_company_allocation(d), d.current("drugs"))


def top_drugs_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling drugs (by estimate) per country and quarter."""
    d = StagedData(spark, data_dir)
    return analytics.top_drugs_per_country(_allocation(d, True), d.current("drugs"))


def top_companies_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling companies (by estimate) per country and quarter."""
    return analytics.top_companies_per_country(company_estimated_sales(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl index, top share and effective number of drugs per market."""
    return analytics.market_concentration(_allocation(StagedData(spark, data_dir), True))


def drug_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ranking with the drug's previous ranked quarter in the country."""
    return analytics.drug_rank_history(StagedData(spark, data_dir).current("drug_rankings"))


def market_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs entering or leaving a market's ranking between consecutive quarters."""
    return analytics.market_entries_exits(StagedData(spark, data_dir).current("drug_rankings"))


def category_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-over-quarter and year-over-year growth of every market's revenue."""
    return analytics.category_revenue_growth(StagedData(spark, data_dir).current("category_sales"))


def approx_distinct_ranked_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ranked drugs per country and quarter over all staged rankings."""
    return analytics.approx_distinct_ranked_drugs(StagedData(spark, data_dir).staged("drug_rankings"))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of market revenue per category."""
    return analytics.approx_revenue_quantiles(StagedData(spark, data_dir).current("category_sales"))


# --- own-company comparisons and calibration -----------------------------------


def _own_comparison(d: StagedData) -> DataFrame:
    return calibration.own_sales_vs_estimate(d.current("sales_our_company"), _allocation(d, True))


def own_sales_vs_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The own company's actual sales against the rank-based estimates."""
    return _own_comparison(StagedData(spark, data_dir))


def own_accuracy_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error against actual own sales, by rank band."""
    return calibration.own_accuracy_by_rank(_own_comparison(StagedData(spark, data_dir)))


def own_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The own company's share of each country's market revenue per quarter."""
    d = StagedData(spark, data_dir)
    return calibration.own_market_share(d.current("sales_our_company"), d.current("category_sales"))


def estimate_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter of actual own sales around the estimates and coverage of the 10% band."""
    return calibration.estimate_variability(_own_comparison(StagedData(spark, data_dir)))


def fit_rank_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank decay exponent that best explains the own company's actual shares."""
    d = StagedData(spark, data_dir)
    return calibration.fit_rank_decay(d.current("sales_our_company"), _allocation(d, True))


def calibrated_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates re-allocated with the fitted rank decay instead of 1/rank."""
    d = StagedData(spark, data_dir)
    allocation = _allocation(d, True)
    fit = calibration.fit_rank_decay(d.current("sales_our_company"), allocation)
    # A single fitted number comes back to the driver and parameterizes the re-allocation.
    row = fit.where(F.col("category_id").isNull()).select("alpha").first()
    alpha = float(row["alpha"]) if row is not None and row["alpha"] is not None else 1.0
    return calibration.calibrated_allocation(allocation, alpha)


# --- data quality -----------------------------------------------------------


def orphan_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets with rankings but no sales, or sales but no rankings."""
    d = StagedData(spark, data_dir)
    return quality.orphan_markets(d.current("drug_rankings"), d.current("category_sales"))


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows whose dimension reference has no current dimension row."""
    d = StagedData(spark, data_dir)
    names = {t for ref in quality.REFERENCES for t in (ref[0], ref[2])}
    return quality.referential_integrity({n: d.current(n) for n in names})


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, copied and conflicting upsert keys per staged table."""
    d = StagedData(spark, data_dir)
    parts = [quality.duplicate_keys(d.staged(s.name), s.name, s.keys) for s in SPECS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets whose revenue a later delivery restated: first value against current."""
    d = StagedData(spark, data_dir)
    return quality.restatements(d.staged("category_sales"), d.catalog)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows delivered in an archive labelled with another quarter."""
    d = StagedData(spark, data_dir)
    parts = [quality.late_rows(d.staged(n), n) for n in ("drug_rankings", "category_sales", "sales_our_company")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def company_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each company's name and active flag with their validity times."""
    d = StagedData(spark, data_dir)
    v = quality.versions(d.staged("companies"), d.catalog, "company_id", ["company_name", "is_active"])
    return v.withColumn("is_current", F.col("valid_to").isNull())


def drug_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each drug's name, category, company, approval status and active flag."""
    d = StagedData(spark, data_dir)
    tracked = ["drug_name", "category_id", "company_id", "approval_status", "is_active"]
    return quality.versions(d.staged("drugs"), d.catalog, "drug_id", tracked)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, distinct and blank counts of every column of every staged table."""
    d = StagedData(spark, data_dir)
    parts = [quality.column_profile(d.staged(n), n) for n in SPECS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- runs and the landing catalog ---------------------------------------------


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimation status table, one row per run, folded from status events."""
    return runs.run_history(StagedData(spark, data_dir).run_events)


def latest_run_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's most recently started run and its outcome."""
    return runs.latest_run_per_quarter(run_history(spark, data_dir))


def interrupted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs never closed, with the number of later runs of their quarter."""
    return runs.interrupted_runs(run_history(spark, data_dir))


def resume_pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled archives whose processing never finished with Success."""
    d = StagedData(spark, data_dir)
    labelled = catalog_ops.archive_labels(d.catalog).where(F.col("quarter").isNotNull())
    status = runs.last_status_per_archive(d.run_events)
    j = labelled.select("archive_key", "modified_at").join(status, "archive_key", "left")
    return j.where(F.col("last_status").isNull() | (F.col("last_status") != runs.SUCCESS)).select(
        "archive_key", "modified_at", "last_status", F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events")
    )


def latest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive the next run processes, with its quarter label."""
    return catalog_ops.latest_archive(spark, StagedData(spark, data_dir).catalog)


def archive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive with its quarter, folder and member paths."""
    return catalog_ops.archive_labels(StagedData(spark, data_dir).catalog)


def archive_quarter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives per delivery feed and quarter, exposing missing quarters."""
    return catalog_ops.archive_quarter_coverage(StagedData(spark, data_dir).catalog)


# --- landing archives --------------------------------------------------------


def landing_member_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header report per landing archive and expected member."""
    return landing.member_headers(StagedData(spark, data_dir).lines)


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing records that cannot be loaded, with the reason; stored as a quarantine table."""
    d = StagedData(spark, data_dir)
    rejected = landing.rejected_records(d.lines)
    path = f"{run_folder(spark, 'quarantine')}/quarantine"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_landing_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed drug rankings from the landing archives."""
    return landing.parse_member(StagedData(spark, data_dir).lines, "drug_rankings")


def parse_landing_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed category sales from the landing archives."""
    return landing.parse_member(StagedData(spark, data_dir).lines, "category_sales")


def parse_landing_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed drug master rows from the landing archives."""
    return landing.parse_member(StagedData(spark, data_dir).lines, "drugs")


def parse_landing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed country rows from the landing archives, with the columns each file carried."""
    return landing.parse_countries(StagedData(spark, data_dir).lines)


def company_sales_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's quarterly sales with the band of their simulated total."""
    d = StagedData(spark, data_dir)
    return analytics.company_sales_bands(_company_allocation(d), d.current("drugs"), d.current("companies"))


def merger_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a merger of two companies would cut competition: their common markets, sales there and the rise in concentration."""
    return analytics.merger_overlaps(company_category_share(spark, data_dir))


def forecast_market_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's revenue to expect in the coming quarter, and how the same forecast did in the last one."""
    return forecasts.forecast_market_revenue(StagedData(spark, data_dir).current("category_sales"))


def own_drug_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rivals of each own drug in each market, those ahead of it, and the strongest one's sales."""
    d = StagedData(spark, data_dir)
    return rivals.own_drug_rivals(_allocation(d, per_quarter=True), d.current("sales_our_company"), d.current("drugs"))


def anchored_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates that keep to the own company's actual sales and split only the rest of each market."""
    d = StagedData(spark, data_dir)
    own = d.current("sales_our_company")
    rankings = alloc.with_actual_sales(d.current("drug_rankings"), own)
    return alloc.anchored_estimates(alloc.allocate_by_rank(rankings, d.current("category_sales"), per_quarter=True), own)


def estimate_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each estimate's change since the quarter before came from the market, the drug's rank and its rivals."""
    return analytics.estimate_change_drivers(_allocation(StagedData(spark, data_dir), per_quarter=True))


def withdraw_archive(spark: SparkSession, data_dir: str, archive_key: str | None = None) -> DataFrame:
    """Takes back a delivery, by default the latest; returns the estimates of its quarters before and after."""
    d = StagedData(spark, data_dir)
    tables = {name: d.staged(name) for name in withdrawal.FACTS}
    archive_key = archive_key or withdrawal.latest_delivery(tables, d.catalog)
    facts = withdrawal.DeliveredFacts(spark, TableStore(spark, run_folder(spark, "withdrawal")))
    facts.load(tables, d.catalog)
    return withdrawal.before_and_after(facts, archive_key or "")


# --- archive processing --------------------------------------------------------


def apply_landing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current countries with landing rows applied, each file overwriting only the columns it carried."""
    d = StagedData(spark, data_dir)
    spec = SPECS["countries"]
    base = d.current("countries").select(*spec.names)
    updates = landing.parse_countries(d.lines).join(d.catalog.select("archive_key", "modified_at"), "archive_key", "left")
    values = [c for c in spec.names if c not in spec.keys]
    merged = apply_partial_updates(
        base, updates, spec.keys, values, [F.col("modified_at"), F.col("archive_key"), F.col("row_no")]
    )
    path = f"{run_folder(spark, 'countries')}/countries"
    write_snapshot(merged, path)
    return read_snapshot(spark, path, spec.schema).select(*spec.names)


def ingest_landing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every landing archive into staged tables; returns per-member load counts."""
    d = StagedData(spark, data_dir)
    root = run_folder(spark, "ingest")
    return batch.ingest_archives(spark, d.lines, f"{root}/staged", f"{root}/quarantine")


def _empty_estimates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], deliveries.ESTIMATE_SCHEMA)


def process_archives(
    spark: SparkSession,
    d: StagedData,
    keys: list[tuple[str, str]],
    store: TableStore,
    unusable: list[tuple[str, str | None, str]] | None = None,
) -> DataFrame:
    """Runs the quarterly job for the given (archive_key, quarter) pairs, oldest first, as one plan.

    Every archive gets a run of its own: an ``In Progress`` event and a closing
    one, ``Success`` or ``Failed`` with the reason. A closing event applies to
    the latest run of its quarter, so only the first archive of each quarter is
    opened before the work; the others' runs are opened and closed after it, in
    order. ``unusable`` archives (key, quarter, reason) get a failed run.

    The eight tables (merged column by column with what was staged before), the rejected
    records, the results and the closing events enter ``store`` in one commit. If any
    step raises, none of them does: every archive of the run is recorded as
    ``Failed`` with the error text and the error propagates. Returns the store's estimates.
    """
    known = store.read(deliveries.EVENTS, batch.RUN_EVENT_SCHEMA).select("event_id").unionByName(d.run_events.select("event_id"))
    event_ids = count(int(known.agg(F.max("event_id")).first()[0] or 0) + 1)

    def frame(events: list[tuple[str, str | None, str, str | None]]) -> DataFrame:
        rows = [(next(event_ids), q, status, message, batch.now(), k) for k, q, status, message in events]
        return batch.run_events_frame(spark, rows)

    def record(events: list[tuple[str, str | None, str, str | None]]) -> None:
        if events:
            change = store.change()
            change.append(deliveries.EVENTS, frame(events))
            change.commit()

    opened: dict[str, str] = {}
    for k, q in keys:
        opened.setdefault(q, k)
    failures = [((k, q, runs.START, None), (k, q, "Failed", reason)) for k, q, reason in unusable or []]
    record([event for pair in failures for event in pair] + [(k, q, runs.START, None) for q, k in opened.items()])
    if not keys:
        return store.read(deliveries.ESTIMATES, deliveries.ESTIMATE_SCHEMA)

    def closing(statuses: dict[str, tuple[str, str]]) -> list[tuple[str, str | None, str, str | None]]:
        events = []
        for k, q in keys:
            if opened[q] != k:
                events.append((k, q, runs.START, None))
            events.append((k, q, *statuses[k]))
        return events

    try:
        chosen = spark.createDataFrame([(k,) for k, _ in keys], "archive_key string")
        archives = chosen.join(d.catalog.select("archive_key", "modified_at"), "archive_key", "left")
        new = deliveries.Deliveries(archives, d.lines.join(chosen, "archive_key", "left_semi"), run_folder(spark, "archives"))
        change = store.change()
        new.merge_into(store, change, {n: deliveries.staged_updates(d.staged(n), d.catalog, spec) for n, spec in SPECS.items()})
        new.reject_into(store, change)
        results = batch.archive_results({n: new.rows(n).drop("modified_at") for n in SPECS}, new.usable.select("archive_key"))
        failed = {r["archive_key"] for r in results.pop("failed").collect()}
        for name, rows in results.items():
            change.append(name, rows)
        change.after()
        bad, good = ("Failed", "rank must be positive and estimates non-negative"), (runs.SUCCESS, "Estimation completed successfully.")
        change.append(deliveries.EVENTS, frame(closing({k: bad if k in failed else good for k, _ in keys})))
        change.commit()
    except Exception as error:
        record(closing({k: ("Failed", str(error)) for k, _ in keys}))
        raise
    return store.read(deliveries.ESTIMATES, deliveries.ESTIMATE_SCHEMA)


def latest_archive_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly job on the newest archive: store its tables, write summaries and estimates."""
    d, store = StagedData(spark, data_dir), TableStore(spark, run_folder(spark, "latest-run"))
    top = (
        catalog_ops.archives(d.catalog)
        .orderBy(F.col("modified_at").desc(), F.col("archive_key").asc())
        .select("archive_key", quarter_label("archive_key").alias("quarter"))
        .first()
    )
    if top is None:
        return _empty_estimates(spark)
    present = batch.member_status(d.lines.where(F.col("archive_key") == top["archive_key"])).first()
    complete = present is not None and present["members_present"] == len(SPECS)
    if top["quarter"] is None or not complete:
        reason = "archive lacks a member" if top["quarter"] else "archive has no quarter label"
        return process_archives(spark, d, [], store, unusable=[(top["archive_key"], top["quarter"], reason)])
    return process_archives(spark, d, [(top["archive_key"], top["quarter"])], store)


def _backfill(spark: SparkSession, d: StagedData, only: DataFrame | None, store: TableStore) -> DataFrame:
    """Processes landing archives oldest first, each as if alone; records a failed run for unusable ones."""
    present = d.lines.select("archive_key").distinct().join(batch.member_status(d.lines), "archive_key", "left")
    if only is not None:
        present = present.join(only, "archive_key", "left_semi")
    usable = (
        F.col("archive_key").endswith(".zip")
        & quarter_label("archive_key").isNotNull()
        & (F.coalesce(F.col("members_present"), F.lit(0)) == len(SPECS))
    )
    listed = (
        present.join(d.catalog.select("archive_key", "modified_at"), "archive_key", "left")
        .orderBy(F.col("modified_at").asc_nulls_first(), "archive_key")
        .select("archive_key", quarter_label("archive_key").alias("quarter"), usable.alias("usable"))
    )
    # The archive list is catalog metadata, one row per archive.
    archives = listed.collect()
    reason = "not a labelled .zip archive with all eight members"
    unusable = [(r["archive_key"], r["quarter"], reason) for r in archives if not r["usable"]]
    keys = [(r["archive_key"], r["quarter"]) for r in archives if r["usable"]]
    return process_archives(spark, d, keys, store, unusable=unusable)


def backfill_landing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete, labelled landing archive processed oldest first, each as if alone."""
    return _backfill(spark, StagedData(spark, data_dir), None, TableStore(spark, run_folder(spark, "backfill")))


def _lasting_store(spark: SparkSession, data_dir: str, name: str, root: str | None) -> TableStore:
    """The store at ``root``; by default one under the session's checkpoint folder that belongs to ``data_dir``."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/{name}-{md5(data_dir.rstrip('/').encode()).hexdigest()}"
    return TableStore(spark, root or folder)


def process_pending_archives(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Restart after a stop: feeds the landing archives that never finished with Success, oldest first, to the backfill.

    ``store`` is the folder that lasts between runs. It remembers what earlier calls finished, so a further call
    takes only the rest. Returns all estimates in it.
    """
    d, kept = StagedData(spark, data_dir), _lasting_store(spark, data_dir, "archives", store)
    done = runs.last_status_per_archive(kept.read(deliveries.EVENTS, batch.RUN_EVENT_SCHEMA)).where(F.col("last_status") == runs.SUCCESS)
    pending = resume_pending_archives(spark, data_dir).select("archive_key").join(done, "archive_key", "left_anti")
    return _backfill(spark, d, pending, kept)


def run_zip_deliveries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The estimates of all ZIP deliveries, after running those not yet done.

    ``store`` is the folder that lasts between runs; by default one under the
    session's checkpoint folder that belongs to ``data_dir``.
    """
    return deliveries.run_new_deliveries(read_table(spark, data_dir, "archive_files"), _lasting_store(spark, data_dir, "deliveries", store))


def rebuild_from_deliveries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The estimated sales table after rebuilding all tables from staged, raw and zipped deliveries.

    ``store`` is the folder whose tables are replaced; by default a new one.
    """
    d = StagedData(spark, data_dir)
    target = TableStore(spark, store or run_folder(spark, "rebuilt"))
    return rebuild.rebuild({n: d.staged(n) for n in SPECS}, d.catalog, d.lines, read_table(spark, data_dir, "archive_files"), target)


def merge_partial_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of the eight tables after upserting all ZIP deliveries, and the delivery that set it."""
    store = TableStore(spark, run_folder(spark, "merged-deliveries"))
    deliveries.merge_deliveries(read_table(spark, data_dir, "archive_files"), store)
    return deliveries.values_and_deliveries(store)


def write_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores both summaries and the estimates partitioned by quarter; returns the stored estimates."""
    d = StagedData(spark, data_dir)
    root = run_folder(spark, "results")
    sales, countries = d.current("category_sales"), d.current("countries")
    checkpoint_root(spark)
    estimates = estimate_sales(spark, data_dir).checkpoint()
    results = {
        "country_category_revenue_summary": summaries.category_revenue_summary(sales, d.current("categories"), countries),
        "country_revenue_summary": summaries.country_revenue_summary(sales, countries),
        "estimated_pharma_sales": estimates,
    }
    batch.write_results(results, root, replace=True)
    return spark.read.schema(ESTIMATE_SCHEMA).parquet(f"{root}/estimated_pharma_sales").select(*ESTIMATE_COLUMNS)


def estimates_as_of_each_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each staged archive, the exact estimates of its quarter from the state stored then."""
    d = StagedData(spark, data_dir)
    return incremental.estimates_as_of_each_archive(d.staged("drug_rankings"), d.staged("category_sales"), d.catalog)


# --- streams -------------------------------------------------------------------


def _stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = StagedData(spark, data_dir).staged(name).schema if name in SPECS else None
    if schema is None:
        schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    return stream_state.file_stream(spark, data_dir, name, schema)


def stream_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country revenue per quarter maintained from a stream of category_sales deliveries."""
    d = StagedData(spark, data_dir)
    job = stream_jobs.CountryRevenueStream(spark, run_folder(spark, "country-revenue-stream"), d.catalog, d.current("countries"))
    source = _stream_of(spark, data_dir, "category_sales")
    cols = [F.col(c).cast(t).alias(c) for c, t in SPECS["category_sales"].columns]
    return job.run(source.select(*cols, "batch_id", "row_no"))


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run status table maintained from a stream of status events."""
    job = stream_jobs.RunStatusStream(spark, run_folder(spark, "run-status-stream"))
    return job.run(_stream_of(spark, data_dir, "run_events"))


def stream_landing_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rankings ingested from a stream of raw archive lines, rejects quarantined."""
    job = stream_jobs.LandingRankingsStream(spark, run_folder(spark, "landing-rankings-stream"))
    return job.run(_stream_of(spark, data_dir, "archive_lines"))


def incremental_estimates_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the staged archives in delivery order through the incremental estimate refresher.

    Each step takes the archives that arrived in one calendar quarter, as a
    scheduler does that runs the refresh once a quarter. The staged rows are first
    sorted by archive, so that a step skips the rows of all others.
    """
    d, folder = StagedData(spark, data_dir), run_folder(spark, "staged-by-archive")
    dealt = {name: d.staged(name).repartitionByRange("batch_id").sortWithinPartitions("batch_id") for name in SPECS}
    written = run_concurrently([lambda n=name, rows=rows: deliveries.written(rows, f"{folder}/{n}") for name, rows in dealt.items()])
    staged = dict(zip(dealt, written))
    ids = reduce(DataFrame.unionByName, [rows.select("batch_id") for rows in staged.values()])
    order = incremental.archive_order(ids, d.catalog).select("archive_key", F.date_trunc("quarter", "modified_at").alias("arrived"), "ord")
    # The archive list is catalog metadata, one row per archive.
    archives = order.orderBy("ord").collect()
    refresher = incremental.EstimateRefresher(spark, run_folder(spark, "estimates-refresh"), d.catalog)
    for _, together in groupby(archives, key=lambda r: r["arrived"]):
        keys = [r["archive_key"] for r in together]
        refresher.run(staged, keys, len(keys))
    return refresher.result()


def category_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its country's revenue per quarter."""
    return analytics.category_revenue_mix(StagedData(spark, data_dir).current("category_sales"))


def company_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-over-quarter change in each company's share of its country's estimated sales."""
    return analytics.company_share_change(company_estimated_sales(spark, data_dir))
