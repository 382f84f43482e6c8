"""ZIP deliveries into a lasting store: results, restarts, partial files and failures, on small made-up archives."""

import csv
import datetime as dt
import io
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest

from pharmalloc import jobs
from pharmalloc.schemas import HEADER_NAMES, SPECS

FILES = "archive_key string, modified_at timestamp, content binary"
TABLES = {
    "regions": [["RegionID", "RegionName", "IsActive"], [1, "North", "True"]],
    "countries": [["CountryID", "CountryName", "RegionID", "IsActive"], [5, "Aland", 1, "true"]],
    "categories": [["CategoryID", "CategoryName", "IsActive"], [7, "Heart", "TRUE"]],
    "companies": [["CompanyID", "CompanyName", "IsActive"], [1, "Own", "True"], [2, "Rival", "False"]],
    "drugs": [["DrugID", "DrugName", "CategoryID", "CompanyID", "MarketLaunchYear"], [10, 'a "b"\nc', 7, 1, "2001.0"], [11, "d", 7, 2, "NA"]],
    "drug_rankings": [["CountryID", "Quarter", "CategoryID", "DrugID", "Rank"], [5, "2025Q1", 7, 10, 1], [5, "2025Q1", 7, 11, "3.0"]],
    "category_sales": [["CountryID", "Quarter", "CategoryID", "TotalRevenue"], [5, "2025Q1", 7, 400]],
    "sales_our_company": [["DrugID", "CountryID", "Quarter", "UnitsSold", "Revenue"], [10, 5, "2025Q1", 3, "1.5"]],
}


def archive(key, changes=None, end="\r\n"):
    """The bytes of a made-up delivery: the tables above, with some replaced or, if None, left out."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("notes/drugs.csv", "not,a,member\n")
        for name, rows in {**TABLES, **(changes or {})}.items():
            if rows is not None:
                text = io.StringIO()
                csv.writer(text, lineterminator=end).writerows(rows)
                z.writestr(f"{key[:-4]}/{name}.csv", text.getvalue())
    return bytearray(out.getvalue())


def day(n):
    return dt.datetime(2025, 4, n)


FIRST, SECOND = "in/a/2025Q1/b.zip", "in/a/2025Q1/b_r1.zip"


def made_files():
    revised = {
        "companies": [["CompanyName", "CompanyID"], ["", 1], ["Rival Inc", 2], ["Rival & Co", 2], ["New", 3]],
        "drug_rankings": [["Rank", "CountryID", "Quarter", "CategoryID", "DrugID"], ["", 5, "2025Q1", 7, 10], [1, 5, "2025Q1", 7, 11], [2, 5, "2025Q1", 7, "x"]],
    }
    return [
        (SECOND, day(3), archive(SECOND, revised, "\n")),
        (FIRST, day(2), archive(FIRST)),
        ("in/b/2025Q2/cut.zip", day(4), archive("in/b/2025Q2/cut.zip")[:700]),
        ("in/b/2025Q2/less.zip", day(4), archive("in/b/2025Q2/less.zip", {"regions": None})),
        ("in/b/unlabelled.zip", day(4), archive("in/b/unlabelled.zip")),
        ("in/b/2025Q2/rank.zip", day(5), archive("in/b/2025Q2/rank.zip", {"drug_rankings": [TABLES["drug_rankings"][0], [5, "2025Q1", 7, 10, 0]]})),
    ]


def parsed(kind, raw):
    if raw is None or str(raw).lower() in ("", "na", "n/a", "null", "nan", "none"):
        return None
    if kind in ("bigint", "int"):
        return str(int(float(raw)))
    if kind.startswith("decimal"):
        return f"{Decimal(raw):.6f}"
    return str(raw).lower() if kind == "boolean" else str(raw)


def folded(files):
    """The stored values and who set them, by applying one record after the other."""
    cells = {}
    for key, _, content in sorted(files, key=lambda f: (f[1], f[0])):
        with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
            for name, spec in SPECS.items():
                rows = list(csv.reader(io.StringIO(z.read(f"{key[:-4]}/{name}.csv").decode("utf-8-sig"), newline="")))
                names = [HEADER_NAMES[name].get(c, c) for c in rows[0]]
                for row in rows[1:]:
                    kinds = {c: t.simpleString() for c, t in spec.columns}
                    try:
                        values = {c: parsed(kinds[c], v) for c, v in zip(names, row) if c in kinds}
                    except ValueError:
                        continue
                    if len(row) != len(names) or any(values.get(k) is None for k in spec.keys):
                        continue
                    stored = cells.setdefault((name, "|".join(values[k] for k in spec.keys)), {c: (None, None) for c in kinds if c not in spec.keys})
                    stored.update({c: (v, key) for c, v in values.items() if c in stored})
    return sorted((t, k, c, v, by) for (t, k), row in cells.items() for c, (v, by) in row.items())


def plain(rows):
    return sorted(map(tuple, rows.collect()), key=str)


def test_merge_of_the_landing_area(spark, mid_dir):
    files = spark.read.parquet(os.path.join(mid_dir, "archive_files.parquet")).collect()
    usable = []
    for f in files:
        try:
            with zipfile.ZipFile(io.BytesIO(f["content"])) as z:
                members = {f"{f['archive_key'][:-4]}/{name}.csv" for name in SPECS}
                if members <= set(z.namelist()) and "Q" in f["archive_key"]:
                    usable.append(tuple(f))
        except zipfile.BadZipFile:
            pass
    assert len(usable) < len(files)
    assert plain(jobs.merge_partial_deliveries(spark, mid_dir)) == sorted(folded(usable), key=str)


def test_the_store_lasts_between_runs(spark, small_dir):
    first = jobs.run_zip_deliveries(spark, small_dir)
    assert first.count() > 0
    assert plain(jobs.run_zip_deliveries(spark, small_dir)) == plain(first)
