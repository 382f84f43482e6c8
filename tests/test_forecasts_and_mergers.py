"""Revenue forecasts against a plain version and their laws; overlaps of companies with hand-made results."""

import math
import random

import numpy as np
import pytest

from pharmalloc import jobs
from pharmalloc.operators.forecasts import MEMORIES, PULLS, forecast_market_revenue

SALES = "country_id long, category_id long, quarter string, total_revenue double"


def label(at):
    return f"{at // 4:04d}Q{at % 4 + 1}"


def plain_forecasts(series, latest):
    """(market, quarter) -> expected logarithm under the best choice, by plain loops over {market: {quarter: revenue}}."""

    def expected(market, at, memory, pull):
        def average(markets):
            seen = [(memory ** (at - 1 - q), math.log(v)) for m in markets for q, v in series[m].items() if q < at]
            return sum(w for w, _ in seen), sum(w * x for w, x in seen)

        weight, total = average([market])
        all_weight, all_total = average([m for m in series if m[1] == market[1]])
        return (total + pull * all_total / all_weight) / (weight + pull)

    out = {}
    for due in (latest, latest + 1):
        missed = {}
        for memory in MEMORIES:
            for pull in PULLS:
                errors = [
                    math.log(v) - expected(m, q, memory, pull)
                    for m, rows in series.items() for q, v in rows.items() if q < due and min(rows) < q
                ]
                missed[memory, pull] = np.mean(np.abs(errors))
        best = min(missed, key=missed.get)
        out |= {(m, due): expected(m, due, *best) for m, rows in series.items() if min(rows) < due}
    return out


def test_forecasts_equal_plain_loops(spark):
    rng, latest = random.Random(4), 2024 * 4 + 1
    series = {}
    for country in range(8):
        for category in range(3):
            kept = [latest - a for a in range(12) if rng.random() < 0.6] or [latest]
            series[country, category] = {q: math.exp(rng.gauss(8 + category, 0.8)) for q in kept}
    rows = [(*m, label(q), v) for m, values in series.items() for q, v in values.items()]
    odd = [(1, 1, "2025Q1", 0.0), (1, 1, "2025Q2", None), (1, 1, "2024Q7", 5.0), (1, 1, "soon", 5.0), (99, 1, "2024Q1", -3.0)]
    got = forecast_market_revenue(spark.createDataFrame(rows + odd, SALES)).collect()
    expected = plain_forecasts(series, latest)
    assert {((r.country_id, r.category_id), r.quarter) for r in got} == {(m, label(q)) for m, q in expected}
    # All forecasts of a quarter are moved by the same middle error.
    for due in (latest, latest + 1):
        moved = [math.log(r.forecast) - expected[(r.country_id, r.category_id), due] for r in got if r.quarter == label(due)]
        assert max(moved) - min(moved) < 1e-9
    for r in got:
        assert 0 < r.low <= r.forecast <= r.high
        assert r.actual == (series[r.country_id, r.category_id].get(latest) if r.quarter == label(latest) else None)
    # Other revenues in the latest quarter leave its forecasts as they are.
    changed = [(*r[:3], r[3] * 50 if r[2] == label(latest) else r[3]) for r in rows]
    again = forecast_market_revenue(spark.createDataFrame(changed, SALES)).where(f"quarter = '{label(latest)}'").collect()
    assert {tuple(r)[:3]: r.forecast for r in again} == pytest.approx({tuple(r)[:3]: r.forecast for r in got if r.quarter == label(latest)})


def test_forecasts_with_little_to_learn_from(spark):
    assert forecast_market_revenue(spark.createDataFrame([], SALES)).collect() == []
    (only,) = forecast_market_revenue(spark.createDataFrame([(1, 1, "2023Q4", 80.0)], SALES)).collect()
    assert tuple(only)[2:] == pytest.approx(("2024Q1", 80, 40, 160, None))
    ancient = forecast_market_revenue(spark.createDataFrame([(1, 1, "0001Q1", 80.0), (2, 1, "2023Q4", 70.0)], SALES)).collect()
    assert sorted((r.country_id, r.quarter) for r in ancient) == [(1, "2023Q4"), (1, "2024Q1"), (2, "2024Q1")]


def test_forecasts_beat_the_last_known_revenue(spark, mid_dir):
    got = jobs.forecast_market_revenue(spark, mid_dir).where("actual IS NOT NULL").toPandas()
    sales = jobs.upsert_category_sales(spark, mid_dir).where("total_revenue > 0 AND quarter RLIKE '^[0-9]{4}Q[1-4]$'")
    known = sales.selectExpr("country_id", "category_id", "quarter", "double(total_revenue) AS last").toPandas()
    last = known[known.quarter < got.quarter.iloc[0]].sort_values("quarter").groupby(["country_id", "category_id"]).tail(1)
    both = got.merge(last.drop(columns="quarter"), on=["country_id", "category_id"])
    assert len(both) == len(got) >= 200
    assert np.abs(np.log(both.forecast / both.actual)).mean() <= 0.9 * np.abs(np.log(both["last"] / both.actual)).mean()
    assert 0.8 <= ((both.low <= both.actual) & (both.actual <= both.high)).mean() <= 0.99
