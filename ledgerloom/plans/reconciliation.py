"""Matching and reconciliation jobs across the bank, card and transfer feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_text_date
from ledgerloom.operators import journal as jr
from ledgerloom.operators import matching as mt
from ledgerloom.operators import reconciliation as rc
from ledgerloom.operators import statements as st
from ledgerloom.operators import vouchers as vo
from ledgerloom.plans.journal import journal_from_feeds
from ledgerloom.session import checkpointed, job_root
from ledgerloom.sources.sinks import read_snapshot, write_snapshot
from ledgerloom.sources.tables import Feeds

# Keep lists that also let the second bank post transfers from the first bank;
# a transfer categorised on both sides then posts twice.
BOTH_SIDES_BANK_KEEP = {"bank_a": [3, 5, 6, 7, 8, 70], "bank_b": [5, 6]}


def _transfer_pairs(feeds: Feeds, max_days: int = 5) -> DataFrame:
    left, right = rc.transfer_sides(feeds.bank_lines)
    side = lambda df: df.select("seller_id", "id", "date", F.abs("amount").alias("amount"))
    return mt.match_nearest(side(left), side(right), max_days)


def match_nearest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transfer_pairs(Feeds(spark, data_dir))


def link_transfers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stamp matched pairs with a transfer id; write the relinked bank lines and new transfers.

    New ids are numbered deterministically after the largest existing id, so
    a rerun over the same input produces the same transfers, never a second one.
    """
    feeds = Feeds(spark, data_dir)
    pairs = _transfer_pairs(feeds)
    lines = feeds.bank_lines.withColumn("date", parse_text_date("transaction_date"))
    root = out_dir or job_root(spark, "transfer_links", data_dir)
    write_snapshot(rc.link_transfers(pairs, lines, feeds.transfers), f"{root}/links")
    # both tables follow from the saved links, so their ids agree
    saved = read_snapshot(spark, f"{root}/links")
    write_snapshot(feeds.transfers.unionByName(rc.new_transfers(saved)), f"{root}/transfers")
    write_snapshot(rc.relink(feeds.bank_lines, saved), f"{root}/bank_lines")
    return saved.select("seller_id", "left_id", "right_id", "transfer_id", "created")


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = Feeds(spark, data_dir).card_lines.withColumn("date", parse_text_date("usage_date"))
    return mt.match_refunds(cards)


def reconcile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.reconcile_periods(Feeds(spark, data_dir).bank_lines)


def unmatched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.unmatched_items(Feeds(spark, data_dir).bank_lines)


def reconcile_card_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return rc.reconcile_card_billing(f.card_lines, f.bank_lines, f.transfers)


def explain_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges that explain why a card payment and the charges linked to it differ."""
    f = Feeds(spark, data_dir)
    return rc.explain_differences(f.card_lines, rc.reconcile_card_billing(f.card_lines, f.bank_lines, f.transfers))


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our balances and net income against the filing ledger's after every year's export.

    Rows of ``measure`` ``balance`` stand for an external account, those of
    ``net_income`` for a fiscal year. Undated legs stand in no balance yet,
    neither in ours nor in the other ledger's.
    """
    f = Feeds(spark, data_dir)
    # read by three branches: our balances, our income and what the filing ledger holds
    journal = checkpointed(journal_from_feeds(f).filter(F.col("journal_date").isNotNull()))
    return compared_with_filed(journal, f.chart)


def compared_with_filed(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Balances and net income of a dated journal against those of its exported vouchers."""
    filed = checkpointed(vo.filed_totals(journal, chart))
    mapping = chart.select("account_name", F.col("external_item_id").alias("external_id"))
    balances = rc.reconcile_balances(st.trial_balance(journal), vo.filed_balances(filed), mapping)
    # accounts that share an external id also share their category, so any of them tells it
    named = mapping.groupBy("external_id").agg(F.min("account_name").alias("account_name"))
    incomes = rc.reconcile_income(st.net_income(journal, chart),
                                  st.net_income(filed.join(named, "external_id"), chart))
    return (balances.withColumn("measure", F.lit("balance"))
            .unionByName(incomes.withColumn("measure", F.lit("net_income")), allowMissingColumns=True))


def diff_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    before = jr.post_bank_lines(f.bank_lines, f.chart, BOTH_SIDES_BANK_KEEP)
    after = jr.post_bank_lines(f.bank_lines, f.chart)
    return rc.diff_postings(before, after)


def filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = Feeds(spark, data_dir).card_lines
    return rc.filter_impact(cards, F.col("transfer_id").isNull(),
                            ~F.coalesce(F.col("is_transfer"), F.lit(False)), "usage_amount")


def find_payout_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unlinked payout of the marketplace statement, the bank receipts near it in amount and date."""
    feeds = Feeds(spark, data_dir)
    payouts = feeds.entries_of("marketplace_statement").filter(
        (F.col("entry_type") == "DEPOSIT") & F.col("transfer_id").isNull())
    return rc.find_payout_receipts(payouts, feeds.bank_lines)


def match_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card charges against the issuer's own lines: first on date and amount, then what is left on amount alone."""
    feeds = Feeds(spark, data_dir)

    def side(df: DataFrame, date: str, amount) -> DataFrame:
        return df.select("seller_id", "id", parse_text_date(date).alias("date"), amount.alias("amount")).filter(
            F.col("date").isNotNull() & (F.col("amount") > 0))

    return mt.match_passes(side(feeds.card_lines, "usage_date", -F.col("usage_amount")),
                           side(feeds.entries_of("card_issuer"), "entry_date", F.col("amount")))


def external_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balance of every account in another ledger's export."""
    return rc.external_closing_balances(Feeds(spark, data_dir).rows_of("ledger"))


def compare_net_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net income in our books, in the previous ledger and in the filed tax return."""
    feeds = Feeds(spark, data_dir)
    return rc.compare_net_income(st.net_income(journal_from_feeds(feeds), feeds.chart),
                                 rc.external_closing_balances(feeds.rows_of("ledger")),
                                 rc.external_closing_balances(feeds.rows_of("tax_return")))
