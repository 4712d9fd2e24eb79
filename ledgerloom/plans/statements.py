"""Statement and year-end jobs over the journal.

Each job builds the journal from the landed feeds as part of one lazy plan
(see :func:`ledgerloom.plans.journal.journal_from_feeds`), so Catalyst prunes
the columns and feeds a statement does not need.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import statements as st
from ledgerloom.operators import vouchers as vo
from ledgerloom.plans.journal import inventory_values, journal_from_feeds
from ledgerloom.session import checkpointed, job_root
from ledgerloom.sources.sinks import read_snapshot, write_snapshot
from ledgerloom.sources.tables import Feeds


def _ctx(spark: SparkSession, data_dir: str):
    feeds = Feeds(spark, data_dir)
    return feeds, journal_from_feeds(feeds)


def pl_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return st.pl_contribution(journal, feeds.chart)


def net_income_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return st.net_income(journal, feeds.chart)


def monthly_pl(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return st.monthly_pl(journal, feeds.chart)


def pl_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return st.pl_breakdown(journal, feeds.chart)


def gross_margin_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return st.gross_margin(journal, feeds.chart)


def trial_balance(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    _, journal = _ctx(spark, data_dir)
    return st.trial_balance(journal, _dt.date.fromisoformat(as_of))


def general_ledger(spark: SparkSession, data_dir: str, account: str = "card_payable",
                   year: int = 2025) -> DataFrame:
    _, journal = _ctx(spark, data_dir)
    return st.general_ledger(journal, account, year)


def account_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    _, journal = _ctx(spark, data_dir)
    return st.account_rollforward(journal)


def monthly_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return st.monthly_balance_sheet(journal, feeds.chart)


def monthly_cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return st.monthly_cash_balance(st.monthly_balance_sheet(journal, feeds.chart), feeds.chart)


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return st.monthly_cash_flow(journal, feeds.chart)


def pl_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return st.pl_subtotals(journal, feeds.chart)


def top_pl_contributors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return st.top_pl_contributors(journal, feeds.chart, k)


def clearing_trace(spark: SparkSession, data_dir: str, account: str = "marketplace_receivable") -> DataFrame:
    """Running balance of the marketplace receivable, flagging returns to zero and negatives.

    The account's legs are stored once, since the two-level running balance
    reads them twice (day totals and running sums within a day).
    """
    _, journal = _ctx(spark, data_dir)
    legs = checkpointed(journal.filter(F.col("account_name") == account))
    return st.clearing_trace(legs, account)


def check_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    _, journal = _ctx(spark, data_dir)
    return vo.check_balanced(journal)


def check_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return vo.check_accounts(journal, feeds.chart)


def self_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    _, journal = _ctx(spark, data_dir)
    return vo.self_postings(journal)


def normalize_negative_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    _, journal = _ctx(spark, data_dir)
    return vo.normalize_negative_legs(journal)


def opening_balances(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    _, journal = _ctx(spark, data_dir)
    return vo.opening_balances(journal, year)


def build_vouchers(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    feeds, journal = _ctx(spark, data_dir)
    return vo.build_vouchers(journal, feeds.chart, year)


def export_vouchers(spark: SparkSession, data_dir: str, year: int = 2025,
                    destination: str | None = None) -> DataFrame:
    """Validate a year's vouchers, then replace that year at the destination.

    Validation runs to the end first: the status of every voucher is written
    (and so fully computed) before the destination is touched. The written
    vouchers then become a new committed version of ``fiscal_year=Y`` at the
    destination; other years are not touched. Rejects and the counts of both go
    to tables of their own. ``read_snapshot`` reads the version in force.
    A rerun commits an identical version.
    """
    feeds, journal = _ctx(spark, data_dir)
    root = destination or job_root(spark, "voucher_export", data_dir)
    status = vo.validate_vouchers(journal, feeds.chart, year)
    status_path = f"{root}/_status/fiscal_year={year}"
    write_snapshot(status.select("seller_id", "fiscal_year", "source_table", "source_id",
                                 "issue_date", "details", "debit_total", "credit_total",
                                 "status", "reason"), status_path)
    checked = read_snapshot(spark, status_path)
    written = checked.filter(F.col("status") == "written").select(
        "seller_id", "fiscal_year", "source_table", "source_id", "issue_date",
        F.col("details").cast(vo.DETAIL_TYPE).alias("details"), "debit_total", "credit_total")
    rejected = checked.filter(F.col("status") == "rejected")
    write_snapshot(written, f"{root}/vouchers/fiscal_year={year}", fmt="json")
    write_snapshot(rejected, f"{root}/rejects/fiscal_year={year}")
    write_snapshot(export_counts(checked), f"{root}/counts/fiscal_year={year}")
    return checked.select("seller_id", "fiscal_year", "source_table", "source_id", "status",
                          "reason")


def export_counts(status: DataFrame) -> DataFrame:
    """Written and rejected voucher counts of an export."""
    return status.groupBy("fiscal_year", "status").agg(F.count(F.lit(1)).alias("vouchers"))


def true_up_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory true-up against each year's December stock value."""
    feeds = Feeds(spark, data_dir)
    values = checkpointed(inventory_values(feeds))
    journal = journal_from_feeds(feeds, values=values)
    targets = values.filter(F.month("month") == 12).select(
        "seller_id", F.year("month").cast("bigint").alias("fiscal_year"),
        F.col("inventory_value").alias("target"))
    return vo.true_up(journal, targets, "inventory")


# Manual entries whose description starts with this text are year-end
# adjustments that bring net income to the filed figure ("year-end adjustment").
INCOME_ADJUSTMENT_PREFIX = "年末調整"


def income_true_up(spark: SparkSession, data_dir: str, last_closed_year: int = 2024,
                   filed: DataFrame | None = None) -> DataFrame:
    """Entries that make each closed year's net income equal its filed figure.

    ``filed`` holds ``seller_id, fiscal_year, filed_net_income``. When it is
    not given, the filed figures are those of the books as they were kept
    before settlements moved to deposit-date booking: the same journal with
    settlements booked at period end. Net income is measured without the
    existing year-end adjustment entries, so the result is the entry those
    adjustments should hold.
    """
    feeds = Feeds(spark, data_dir)
    values = checkpointed(inventory_values(feeds))
    # read by two branches below: measured income and the existing adjustment
    journal = checkpointed(journal_from_feeds(feeds, values=values))
    if filed is None:
        before = st.net_income(journal_from_feeds(feeds, basis="period_end", values=values), feeds.chart)
        filed = before.filter(F.col("fiscal_year") <= last_closed_year).select(
            "seller_id", "fiscal_year", F.col("net_income").alias("filed_net_income"))
    is_adjustment = (F.col("source_table") == "manual") & F.col("description").startswith(
        INCOME_ADJUSTMENT_PREFIX)
    return vo.income_true_up(journal, feeds.chart, filed, is_adjustment)
