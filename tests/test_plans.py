"""Physical plan checks: the journal reads each feed once and pairs rows only by keys."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ledgerloom.operators.profitability import explain_profit_change
from ledgerloom.plans import journal, profitability, reconciliation, statements

FEEDS = ["settlement_lines", "bank_lines", "card_lines", "agency_lines", "manual_entries", "inventory_events",
         "products", "cost_history"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> Counter:
    return Counter(re.findall(r"FileScan parquet[^\n]*?/(\w+)\.parquet\]", plan))


@pytest.mark.parametrize("job", [journal.journal, statements.net_income_by_year,
                                 statements.monthly_balance_sheet])
def test_each_feed_is_scanned_once(spark, small_dir, job):
    scans = _scans(_plan(job(spark, small_dir)))
    assert all(scans[f] == 1 for f in FEEDS), scans


@pytest.mark.parametrize("job", [statements.net_income_by_year, statements.clearing_trace,
                                 reconciliation.match_nearest_transfers, reconciliation.match_refunds])
def test_no_cartesian_or_unpartitioned_window(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), "window without a partition key"


def test_sku_fact_moves_no_descriptions_and_only_what_was_sold(spark, small_dir):
    plan = _plan(profitability.monthly_sku_fact(spark, small_dir))
    assert not re.search(r"first\((transaction|amount)_(type|description)", plan), plan
    # a plan reads from the bottom up: rows without sales are gone before costs are joined and chosen
    assert plan.index("max_by(") < plan.index("Filter ((qty#"), plan


def test_profit_change_does_not_double_the_fact(spark):
    fact = spark.createDataFrame([], "seller_id long, month date, sku string, qty long, sales long, fees long, points long, "
                                     "promotions long, refunds long, ad_cost double, unit_cost double, net_profit_after_refund double")
    plan = _plan(explain_profit_change(spark.createDataFrame(fact.rdd, fact.schema)))
    assert "Window" in plan and "Generate" not in plan, plan
