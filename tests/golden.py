"""A small hand-made delivery with known answers (rows invented for the tests)."""

from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from pharmalloc.schemas import SPECS

BATCH = "landing/feed-00/2024Q1/batch_2024Q1.zip"

ROWS = {
    "regions": [(1, "Asia", True), (2, "Europe", True)],
    "countries": [(1, "India", 1, True), (2, "Germany", 2, True)],
    "companies": [(100, "Company A", True), (200, "Company B", True)],
    "categories": [(10, "Analgesics", True), (20, "Antibiotics", True)],
    "drugs": [
        (1, "Alfa", 10, 100, "a", "Tablet", "500mg", "Approved", 2001, "Nausea, rash", False, True),
        (2, "Bravo", 10, 200, "b", "Tablet", "200mg", "Approved", 2005, "Headache", False, True),
        (3, "Charlie", 10, 200, "c", "Syrup", "5mg/ml", "Approved", 2010, None, True, False),
        (4, "Delta", 20, 100, "d", "Capsule", "250mg", "Approved", 2015, "Rash", True, True),
        (5, "Echo", 20, 200, "e", "Injection", "1g", "Pending", 2020, "Fever", True, True),
    ],
    "category_sales": [
        (1, "2024Q1", 10, 110, Decimal("1100.00")),
        (1, "2024Q1", 20, 90, Decimal("900.00")),
        (2, "2024Q1", 10, 50, Decimal("500.00")),
        (2, "2024Q1", 20, 25, Decimal("250.00")),
    ],
    "drug_rankings": [
        (1, "2024Q1", 10, 1, 1),
        (1, "2024Q1", 10, 2, 2),
        (1, "2024Q1", 10, 3, 3),
        (1, "2024Q1", 20, 4, 1),
        (1, "2024Q1", 20, 5, 1),
        (2, "2024Q1", 10, 2, 1),
        (2, "2024Q1", 10, 1, 4),
        (1, "2024Q2", 10, 1, 1),
    ],
    "sales_our_company": [(1, 1, "2024Q1", 55, Decimal("555.00"))],
}


def staged(spark: SparkSession, name: str, rows=None, batch: str = BATCH):
    spec = SPECS[name]
    data = [(*r, batch, i + 1) for i, r in enumerate(rows if rows is not None else ROWS[name])]
    schema = spec.schema.add("batch_id", T.StringType()).add("row_no", T.LongType())
    return spark.createDataFrame(data, schema)


def catalog(spark: SparkSession, entries=None):
    import datetime as dt

    entries = entries or [(BATCH, dt.datetime(2024, 4, 20), 100)]
    return spark.createDataFrame(entries, "archive_key string, modified_at timestamp, size_bytes bigint")
