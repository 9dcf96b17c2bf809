"""Physical plans: no Python UDF anywhere, no keyed shuffle in the layers."""

import pytest

from larder import jobs
from larder.plans import layers
from larder.schemas import ENTITIES
from larder.sources.stage import open_stage

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

REPORTS = [
    "sales_by_month", "sales_by_category", "top_products_per_month", "product_pairs", "customer_rfm",
    "restated_monthly_net", "moving_avg_daily_net", "fact_orphans", "key_violations", "dim_customers_replay",
    "customer_change_actions", "late_shipments", "duplicate_delivery_report", "approx_top_products",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


@pytest.mark.parametrize("entity", sorted(ENTITIES))
def test_bronze_and_silver_never_shuffle_by_key(spark, small, entity):
    stage = open_stage(spark, small)
    plan = _plan(layers.silver(layers.bronze(stage, ENTITIES[entity], "2024-08-01 00:00:00"), entity))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan, plan
    assert not any(op in plan for op in PYTHON_OPERATORS), plan
