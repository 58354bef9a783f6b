"""Plan shape: no Python evaluation anywhere, no unpartitioned window over
customer or sale rows, and filters and column pruning reach the scan."""

import os
import re

import pytest

from basketlens.plans import jobs
from support import data_root

ROW_LEVEL = ["customer_features", "order_stats", "rfm_scores", "predict_clv", "sales_mart",
             "product_performance", "orphan_rows", "row_rule_violations", "repair_order_dates",
             "purchase_feed_upsert", "amount_mismatches", "sales_before_launch", "customer_overview"]
SUMMARIES = ["rfm_summary", "monthly_trends", "value_distribution", "category_overview", "quality_assessment"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_LEVEL + SUMMARIES)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.01")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_no_unpartitioned_window_on_rows(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.01")))
    assert not re.search(r"Window \[.*\], \[\], \[", plan)


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.order_stats(spark, os.path.join(data_root(), "sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "purchases" in line][0]
    assert "EqualTo(order_status,completed)" in scan and "IsNotNull(customer_id)" in scan
    read = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert "shipping_address" not in read and "payment_method" not in read and "sale_id" in read
