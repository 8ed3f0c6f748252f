"""Physical plans: filters reach the scan, no Python in the hot path, scans are pruned."""

import re

import pytest

from larder.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_path_plans_have_no_python_evaluation(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ("clean_orders", "fact_orders_full", "revenue_by_zone", "top_menu_items_by_revenue",
                 "restaurant_monthly_scorecard", "check_foreign_keys"):
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "PythonEval" not in plan and "ArrowEval" not in plan, name


def test_scans_read_only_needed_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    plan = _plan(jobs.orders_by_status(spark, root))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "note" not in scan and "items_amount" not in scan


def test_orders_move_to_their_key_with_typed_times(spark, data_dir):
    after_move, before_move = _plan(jobs.clean_orders(spark, f"{data_dir}/sf0.001")).split("Exchange hashpartitioning")
    assert "as timestamp_ntz" in before_move and "as timestamp_ntz" not in after_move


def test_menu_search_filter_is_not_reading_other_tables(spark, data_dir):
    plan = _plan(jobs.search_menu(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan") == 1


VERSION = {"updated_at", "landing_run"}
# The columns that each report needs of its widest table, besides those that order versions.
NEEDED = {
    "kpi_total_revenue": {"order_id", "status", "total_amount"},
    "kpi_average_ticket": {"order_id", "total_amount"},
    "kpi_cancellation_rate": {"order_id", "status", "total_amount"},
    "kpi_items_sold": {"order_item_id", "quantity"},
    "orders_by_period": {"order_id", "ordered_at", "total_amount"},
    "order_totals": {"order_id", "delivery_fee", "discount", "total_amount", "order_item_id", "unit_price", "quantity"},
    "search_menu": {"item_id", "restaurant_id", "name", "price"},
    "derive_payments": {"order_id", "status", "total_amount", "ordered_at"},
}


@pytest.mark.parametrize("name", NEEDED)
def test_reports_read_only_the_columns_they_use(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    scans = [re.findall(r"(\w+)#", columns) for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)]
    assert scans
    assert {column for scan in scans for column in scan} <= NEEDED[name] | VERSION
