"""Names, types and upsert keys of the eight input tables and three result tables.

Every quarterly delivery carries the same eight headed CSV files. Their stored
form uses snake_case column names; the CSV headers use CamelCase. The stored
types are declared here once so that every reader and writer casts the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 6)


@dataclass(frozen=True)
class TableSpec:
    """A keyed input table: its stored columns in order, their types and its upsert key."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    keys: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def member(self) -> str:
        """File name of the table inside a delivery archive."""
        return f"{self.name}.csv"

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()

REGIONS = TableSpec(
    "regions",
    (("region_id", _L), ("region_name", _S), ("is_active", _B)),
    ("region_id",),
)
COUNTRIES = TableSpec(
    "countries",
    (("country_id", _L), ("country_name", _S), ("region_id", _L), ("is_active", _B)),
    ("country_id",),
)
COMPANIES = TableSpec(
    "companies",
    (("company_id", _L), ("company_name", _S), ("is_active", _B)),
    ("company_id",),
)
CATEGORIES = TableSpec(
    "categories",
    (("category_id", _L), ("category_name", _S), ("is_active", _B)),
    ("category_id",),
)
DRUGS = TableSpec(
    "drugs",
    (
        ("drug_id", _L),
        ("drug_name", _S),
        ("category_id", _L),
        ("company_id", _L),
        ("active_ingredient", _S),
        ("dosage_form", _S),
        ("strength", _S),
        ("approval_status", _S),
        ("market_launch_year", _I),
        ("side_effects", _S),
        ("prescription_required", _B),
        ("is_active", _B),
    ),
    ("drug_id",),
)
DRUG_RANKINGS = TableSpec(
    "drug_rankings",
    (("country_id", _L), ("quarter", _S), ("category_id", _L), ("drug_id", _L), ("rank", _I)),
    ("country_id", "quarter", "drug_id"),
)
CATEGORY_SALES = TableSpec(
    "category_sales",
    (
        ("country_id", _L),
        ("quarter", _S),
        ("category_id", _L),
        ("total_units_sold", _L),
        ("total_revenue", MONEY),
    ),
    ("country_id", "quarter", "category_id"),
)
SALES_OUR_COMPANY = TableSpec(
    "sales_our_company",
    (("drug_id", _L), ("country_id", _L), ("quarter", _S), ("units_sold", _L), ("revenue", MONEY)),
    ("drug_id", "country_id", "quarter"),
)

# Dimensions first, then facts: the order in which a delivery is stored.
INPUT_TABLES: tuple[TableSpec, ...] = (
    REGIONS,
    COUNTRIES,
    COMPANIES,
    CATEGORIES,
    DRUGS,
    DRUG_RANKINGS,
    CATEGORY_SALES,
    SALES_OUR_COMPANY,
)
SPECS: dict[str, TableSpec] = {s.name: s for s in INPUT_TABLES}

# CSV header names of each delivery file and the stored column each one maps to.
HEADER_NAMES: dict[str, dict[str, str]] = {
    "regions": {"RegionID": "region_id", "RegionName": "region_name", "IsActive": "is_active"},
    "countries": {
        "CountryID": "country_id",
        "CountryName": "country_name",
        "RegionID": "region_id",
        "IsActive": "is_active",
    },
    "companies": {"CompanyID": "company_id", "CompanyName": "company_name", "IsActive": "is_active"},
    "categories": {
        "CategoryID": "category_id",
        "CategoryName": "category_name",
        "IsActive": "is_active",
    },
    "drugs": {
        "DrugID": "drug_id",
        "DrugName": "drug_name",
        "CategoryID": "category_id",
        "CompanyID": "company_id",
        "ActiveIngredient": "active_ingredient",
        "DosageForm": "dosage_form",
        "Strength": "strength",
        "ApprovalStatus": "approval_status",
        "MarketLaunchYear": "market_launch_year",
        "SideEffects": "side_effects",
        "PrescriptionRequired": "prescription_required",
        "IsActive": "is_active",
    },
    "drug_rankings": {
        "CountryID": "country_id",
        "Quarter": "quarter",
        "CategoryID": "category_id",
        "DrugID": "drug_id",
        "Rank": "rank",
    },
    "category_sales": {
        "CountryID": "country_id",
        "Quarter": "quarter",
        "CategoryID": "category_id",
        "TotalUnitsSold": "total_units_sold",
        "TotalRevenue": "total_revenue",
    },
    "sales_our_company": {
        "DrugID": "drug_id",
        "CountryID": "country_id",
        "Quarter": "quarter",
        "UnitsSold": "units_sold",
        "Revenue": "revenue",
    },
}

# Member files every archive must hold, in the order archive labels list them.
ARCHIVE_MEMBER_ORDER: tuple[str, ...] = (
    "regions",
    "countries",
    "categories",
    "companies",
    "drugs",
    "category_sales",
    "drug_rankings",
    "sales_our_company",
)

# Staging columns added to every stored input row: the archive it came from and
# its 1-based data-row position in that archive's CSV.
BATCH_COLUMNS: tuple[str, ...] = ("batch_id", "row_no")

# Result tables and their columns, in stored order.
CATEGORY_SUMMARY_COLUMNS = (
    "country_id",
    "country_name",
    "quarter",
    "category_id",
    "category_name",
    "total_revenue",
)
COUNTRY_SUMMARY_COLUMNS = ("country_id", "country_name", "quarter", "total_revenue")
ESTIMATE_COLUMNS = (
    "country_id",
    "country_name",
    "quarter",
    "category_id",
    "category_name",
    "drug_id",
    "drug_name",
    "company_id",
    "company_name",
    "rank",
    "mean_sales",
    "min_sales",
    "max_sales",
)
RESULT_TABLES: dict[str, tuple[str, ...]] = {
    "country_category_revenue_summary": CATEGORY_SUMMARY_COLUMNS,
    "country_revenue_summary": COUNTRY_SUMMARY_COLUMNS,
    "estimated_pharma_sales": ESTIMATE_COLUMNS,
}
