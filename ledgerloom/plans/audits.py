"""Audit jobs over the feeds and the journal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_text_date
from ledgerloom.operators import audits as au
from ledgerloom.operators import statements as st
from ledgerloom.plans.journal import journal_from_feeds
from ledgerloom.session import job_root
from ledgerloom.sources.sinks import list_commits, read_snapshot, write_snapshot
from ledgerloom.sources.tables import Feeds


def link_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly-close audit of every statement line; open (unclassified) lines go to an open-items table."""
    f = Feeds(spark, data_dir)
    lines = au.statement_lines(f.bank_lines, f.card_lines, f.agency_lines)
    root = out_dir or job_root(spark, "close_audit", data_dir)
    open_items = au.link_state(lines).filter(F.col("status") == "unclassified")
    write_snapshot(open_items, f"{root}/open_items")
    return au.link_status(lines)


def check_transfer_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return au.check_transfer_amounts(f.transfers, f.bank_lines, f.card_lines, f.agency_lines)


def orphan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return au.orphan_transfers(f.transfers, f.bank_lines, f.card_lines, f.agency_lines)


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    parts = [
        f.bank_lines.select("seller_id", F.col("bank").alias("feed"), parse_text_date("transaction_date").alias("date")),
        f.card_lines.select("seller_id", F.lit("card").alias("feed"), parse_text_date("usage_date").alias("date")),
        f.agency_lines.select("seller_id", F.lit("agency").alias("feed"),
                              parse_text_date("transaction_date").alias("date")),
        f.settlement_lines.select("seller_id", F.lit("settlement").alias("feed"), F.col("posted_date").alias("date")),
        f.traffic.select("seller_id", F.lit("traffic").alias("feed"), F.col("report_date").alias("date")),
        f.inventory_events.select("seller_id", F.lit("inventory").alias("feed"), F.col("event_date").alias("date")),
    ]
    return au.feed_coverage(reduce(lambda a, b: a.unionByName(b), parts))


FILED_MEASURES = ["revenue", "expenses", "net_income"]


def closed_figures(spark: SparkSession, data_dir: str, last_closed_year: int) -> DataFrame:
    f = Feeds(spark, data_dir)
    return st.net_income(journal_from_feeds(f), f.chart).filter(F.col("fiscal_year") <= last_closed_year)


def file_figures(spark: SparkSession, data_dir: str, last_closed_year: int = 2024, out_dir: str | None = None) -> None:
    """Store the closed years' figures as they are filed, for :func:`check_expected` to hold later books against."""
    closed = closed_figures(spark, data_dir, last_closed_year)
    filed = closed.select("seller_id", "fiscal_year", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("expected")) for m in FILED_MEASURES])))
    write_snapshot(filed, out_dir or job_root(spark, "filed_figures", data_dir))


def check_expected(spark: SparkSession, data_dir: str, last_closed_year: int = 2024,
                   out_dir: str | None = None) -> DataFrame:
    """Closed-year revenue, expenses and net income against the figures filed for them.

    The filed figures are those :func:`file_figures` stored when a year was
    filed; figures of a closed year that were never filed are reported so.
    """
    closed = closed_figures(spark, data_dir, last_closed_year)
    path = out_dir or job_root(spark, "filed_figures", data_dir)
    expected = (read_snapshot(spark, path) if list_commits(spark, path)
                else spark.createDataFrame([], "seller_id long, fiscal_year long, measure string, expected long"))
    return au.check_expected(closed, expected, ["seller_id", "fiscal_year"], FILED_MEASURES)


PROFILED = ["settlement_lines", "bank_lines", "card_lines", "agency_lines", "manual_entries",
            "inventory_events", "products", "cost_history", "accounts"]


#: Columns with few values, whose every value is worth a count.
CATEGORIES = ["transaction_type", "amount_type", "bank", "payment_account", "is_transfer", "disposition", "event_type",
              "small_category", "large_category", "cf_category"]


def profile_feeds(spark: SparkSession, data_dir: str, tables=None, categories=CATEGORIES) -> DataFrame:
    """Fill rates, extremes, sums and means of every column of the feeds, and the values of category columns."""
    f = Feeds(spark, data_dir)
    parts = [au.profile(f.table(t), t, categories) for t in (tables or PROFILED)]
    return reduce(lambda a, b: a.unionByName(b), parts)


TEXT_COLUMNS = ["description", "merchant_name", "memo", "cost_category"]


def keyword_search(spark: SparkSession, data_dir: str, patterns=("%CLOUDNEST%",)) -> DataFrame:
    f = Feeds(spark, data_dir)
    p = list(patterns)
    parts = [
        au.keyword_hits(f.bank_lines, "bank_lines", TEXT_COLUMNS, parse_text_date("transaction_date"), "amount", p),
        au.keyword_hits(f.card_lines, "card_lines", TEXT_COLUMNS, parse_text_date("usage_date"), "usage_amount", p),
        au.keyword_hits(f.agency_lines, "agency_lines", TEXT_COLUMNS, parse_text_date("transaction_date"),
                        "amount_foreign", p),
        au.keyword_hits(f.manual_entries, "manual_entries", TEXT_COLUMNS, parse_text_date("journal_date"),
                        "amount", p),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
