"""Landing parsing agrees, record for record, with a plain-Python parser written from the same rules."""

import csv
import io
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from pharmalloc import jobs
from pharmalloc.schemas import HEADER_NAMES, INPUT_TABLES
from pharmalloc.sources.staged import StagedData

NULLS = {"", "na", "n/a", "null", "nan", "none"}
NAMES = {k: v for m in HEADER_NAMES.values() for k, v in m.items()}


def fields(line):
    return next(csv.reader(io.StringIO(line)), [])


def parse(value, kind):
    """(value, failed) under the landing rules."""
    if value is None or value.lower() in NULLS:
        return None, False
    try:
        if kind in ("bigint", "int"):
            d = Decimal(value.strip())
            if d != d.to_integral_value():
                return None, True
            return int(d), False
        if kind.startswith("decimal"):
            return Decimal(value.strip()).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP), False
    except InvalidOperation:
        return None, True
    if kind == "boolean":
        low = value.lower()
        return (low == "true", False) if low in ("true", "false") else (None, True)
    return value, False


def brute_force(lines):
    headers, records = {}, []
    for r in lines:
        if r.line_no == 0:
            text = r.line[1:] if r.line.startswith("﻿") else r.line
            headers[(r.archive_key, r.member)] = ([NAMES.get(n, n) for n in fields(text)], r.line.startswith("﻿"))
        else:
            records.append(r)
    accepted, rejected = {}, set()
    for spec in INPUT_TABLES:
        for r in (x for x in records if x.member == spec.member):
            names = headers.get((r.archive_key, r.member), (None, False))[0]
            f = fields(r.line)
            if names is None or len(f) != len(names):
                rejected.add((r.archive_key, r.member, r.line_no, "field_count"))
                continue
            row, key_bad, value_bad = [], False, False
            for col, dtype in spec.columns:
                raw = f[names.index(col)] if col in names else None
                val, failed = parse(raw, dtype.simpleString())
                row.append(val)
                if col in spec.keys:
                    key_bad |= val is None
                else:
                    value_bad |= failed
            if key_bad or value_bad:
                rejected.add((r.archive_key, r.member, r.line_no, "bad_key" if key_bad else "bad_value"))
            else:
                accepted.setdefault(spec.name, set()).add((r.archive_key, r.line_no, *row))
    return headers, accepted, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parsing_matches_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = StagedData(spark, data_dir).lines.collect()
    headers, accepted, rejected = brute_force(lines)
    got_rejected = {(r.archive_key, r.member, r.line_no, r.reason) for r in jobs.quarantine_rejected_records(spark, data_dir).collect()}
    assert got_rejected == rejected
    for name, job in (
        ("drug_rankings", jobs.parse_landing_rankings),
        ("category_sales", jobs.parse_landing_category_sales),
        ("drugs", jobs.parse_landing_drugs),
    ):
        got = {tuple(r) for r in job(spark, data_dir).collect()}
        assert got == accepted.get(name, set()), name
    countries = {tuple(r)[:-1] for r in jobs.parse_landing_countries(spark, data_dir).collect()}
    assert countries == accepted.get("countries", set())
    report = {(r.archive_key, r.member): r for r in jobs.landing_member_headers(spark, data_dir).collect()}
    for (key, member), (names, bom) in headers.items():
        if member in {s.member for s in INPUT_TABLES}:
            assert report[(key, member)].present and report[(key, member)].columns == names
            assert report[(key, member)].had_bom == bom
