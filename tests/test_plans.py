"""Physical plans: no shuffle where none is needed, no Python evaluation, no cartesian product."""

from __future__ import annotations

import pytest

from starling.jobs import snowflake_jobs, star_marts
from starling.operators.star import star_fact_sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_full_match_fact_is_one_narrow_stage(spark, small):
    sales = spark.read.parquet(f"{small}/sale_records.parquet")
    plan = _plan(star_fact_sales(sales))
    assert "Exchange" not in plan and "Join" not in plan


JOBS = [(star_marts, "mart_sales_by_customers"), (star_marts, "report_customers_by_country"),
        (star_marts, "report_period_comparison"), (star_marts, "approx_customers_by_country"),
        (snowflake_jobs, "snow_dim_product"), (snowflake_jobs, "check_type_bounds"),
        (snowflake_jobs, "staging_load"), (snowflake_jobs, "insert_if_absent")]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_or_cartesian_in_plans(spark, small, module, name):
    plan = _plan(getattr(module, name)(spark, small))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name}: {forbidden}"
