"""The marketplace account from settlement to balance, cost of sales and filed income, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import inventory as inv
from ledgerloom.operators import settlements as se
from ledgerloom.operators.journal import SETTLEMENT_BUCKETS
from ledgerloom.plans import reconciliation, settlements

JAN, FEB = dt.date(2024, 1, 31), dt.date(2024, 2, 10)


@pytest.fixture(scope="module")
def chart(spark):
    names = [("marketplace_receivable", "current_assets", 1), ("sales", "income", 2), ("sales_returns", "income", 3),
             ("selling_fees", "expense", 4), ("payment_fees", "expense", None)]
    return spark.createDataFrame([(k, name, small, None, None, ext, 10 * k)
                                  for k, (name, small, ext) in enumerate(names)], schemas.ACCOUNTS)


@pytest.fixture(scope="module")
def summary(spark):
    """One settlement that pays out 800 and one that takes 300 back."""
    rows = [(7, JAN, {"sales_product": 1000, "expense_commission": -150, "expense_other": -50}),
            (8, FEB, {"sales_refunds": -300})]
    columns = "".join(f", {b} long" for b in SETTLEMENT_BUCKETS)
    return spark.createDataFrame(
        [(1, sid, day, day, sum(b.values()), *[b.get(name, 0) for name in SETTLEMENT_BUCKETS]) for sid, day, b in rows],
        "seller_id long, settlement_id long, booking_date date, deposit_date date, net_amount_check long" + columns)


def _bank(spark, *rows):
    return spark.createDataFrame([(k, 1, "bank_a", day, amount, text, None, None, None)
                                  for k, (day, amount, text) in enumerate(rows)], schemas.BANK_LINES)


def test_payload_has_a_leg_per_bucket_and_a_net_leg(summary, chart):
    found = {r["settlement_id"]: r for r in se.settlement_payload(summary, chart).collect()}
    assert found[7]["issue_date"] == JAN
    assert {tuple(d) for d in found[7]["details"]} == {
        ("credit", 2, 1000, 10, "sales_product"), ("debit", 4, 150, 30, "expense_commission"),
        ("debit", None, 50, 40, "expense_other"), ("debit", 1, 800, 0, "net")}
    assert {tuple(d) for d in found[8]["details"]} == {("debit", 3, 300, 20, "sales_refunds"), ("credit", 1, 300, 0, "net")}


def test_movements_running_balance_and_months(spark, summary, chart):
    movements = se.payload_to_statement(se.settlement_payload(summary, chart), chart)
    assert {tuple(r) for r in movements.select("settlement_id", "entry_type", "amount").collect()} == {
        (7, "REVENUE", 1000), (7, "EXPENSE", -150), (7, "DEPOSIT", -800), (8, "EXPENSE", -300), (8, "DEPOSIT", -300)}
    totals = summary.select("seller_id", "settlement_id", F.col("net_amount_check").alias("total"))
    balance = se.marketplace_running_balance(movements, _bank(spark, ("2024-02-02", 800, "MKTPL PAYOUT 7")), totals)
    found = balance.select("settlement_id", "entry_type", "counted_amount", "running_balance", "excluded_reason")
    assert {tuple(r) for r in found.collect()} == {
        (7, "REVENUE", 1000, 1000, None), (7, "EXPENSE", -150, 850, None), (7, "DEPOSIT", -800, 50, None),
        (8, "EXPENSE", -300, -250, None), (8, "DEPOSIT", 0, -250, "clawback")}
    months = {r["month"].month: tuple(r)[2:] for r in se.marketplace_balance_monthly(balance).collect()}
    # movements, net, closing, peak, excluded deposits and their amount
    assert months == {1: (3, 50, 50, 1000, 0, 0), 2: (2, -300, -250, -250, 1, -300)}


def test_settlements_are_reconciled_within_the_window(spark, summary):
    extra = summary.filter("settlement_id = 7").withColumn("settlement_id", F.lit(9).cast("long")) \
        .withColumn("net_amount_check", F.lit(900).cast("long"))
    bank = _bank(spark, ("2024-01-31", 800, "a"), ("2024-02-14", 800, "b"), ("2024-02-14", 800, "c"),
                 ("2024-02-15", 800, "late"), ("2024-01-30", 800, "early"), ("soon", 800, "undated"),
                 ("2024-02-01", 900, "d"))
    found = se.reconcile_settlements(summary.unionByName(extra), bank)
    assert {tuple(r)[1:] for r in found.collect()} == {
        (7, 800, 800, "equal", 3, "received"), (8, -300, -300, "equal", 0, "negative"),
        (9, 900, 800, "differs", 1, "differs")}


def test_reconciling_settlements_scans_their_lines_once(spark, small_dir):
    plan = settlements.reconcile_settlements(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("settlement_lines.parquet]") == 1


def test_closed_years_reach_their_target_in_december(spark):
    day = dt.date
    periodic = spark.createDataFrame(
        [(1, day(2023, 1, 1), 60), (1, day(2023, 2, 1), -5), (1, day(2023, 11, 1), 70), (1, day(2023, 12, 1), 30),
         (1, day(2024, 1, 1), 40), (1, day(2024, 2, 1), -7)], "seller_id long, month date, cogs long")
    targets = spark.createDataFrame([(1, 2023, 100)], "seller_id long, fiscal_year long, target long")
    found = inv.post_cogs(periodic, targets).filter("account_name = 'purchases'")
    assert {tuple(r) for r in found.select("source_id", "journal_date", "entry_side", "amount_jpy").collect()} == {
        ("inv_2023_01_cogs", day(2023, 1, 31), "debit", 60), ("inv_2023_11_cogs", day(2023, 11, 30), "debit", 70),
        ("inv_2023_12_cogs", day(2023, 12, 31), "credit", 30), ("inv_2024_01_cogs", day(2024, 1, 31), "debit", 40)}


def test_income_of_rejected_vouchers_is_missing_from_the_filing_ledger(spark, chart):
    def voucher(name, debit, credit, amount):
        return [(1, "manual", name, side, JAN, 2024, account, amount, None, name)
                for side, account in (("debit", debit), ("credit", credit))]

    rows = (voucher("sale", "marketplace_receivable", "sales", 100) + voucher("fee", "selling_fees", "marketplace_receivable", 30)
            + voucher("unmapped", "payment_fees", "marketplace_receivable", 20))
    found = reconciliation.compared_with_filed(spark.createDataFrame(rows, schemas.JOURNAL), chart)
    income = found.filter("measure = 'net_income'").first()
    assert (income["fiscal_year"], income["our_balance"], income["their_balance"], income["agrees"]) == (2024, 50, 70, False)
    receivable = found.filter("external_id = 1").first()
    assert (receivable["our_balance"], receivable["their_balance"]) == (50, 70)
