"""Physical plans: small dimensions broadcast, keyed top-1 before the shuffle, Arrow-batched sampling only."""

import contextlib
import io

from pharmalloc import jobs


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_estimate_plan_shape(spark, small_dir):
    plan = executed_plan(jobs.estimate_sales(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = executed_plan(jobs.country_revenue_summary(spark, small_dir))
    sales_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "total_revenue" in line]
    assert sales_scans and all("total_units_sold" not in line for line in sales_scans)
