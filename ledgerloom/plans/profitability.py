"""Profitability jobs: daily product and parent facts, monthly SKU fact, funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import journal as jr
from ledgerloom.operators import profitability as pf
from ledgerloom.operators.statements import with_pl_contribution
from ledgerloom.plans.journal import journal_from_feeds
from ledgerloom.session import checkpointed, job_root
from ledgerloom.sources.sinks import read_snapshot, write_snapshot
from ledgerloom.sources.tables import Feeds


def daily_product_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return pf.daily_product_fact(f.traffic, f.products, f.ads, f.cost_history)


def daily_parent_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.daily_parent_fact(daily_product_fact(spark, data_dir))


def nightly_product_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the per-ASIN fact table in full, then the per-parent table from the written one.

    Both are new committed snapshot versions: a run that stops midway leaves
    the previous versions readable, and a rerun writes identical tables.
    """
    root = out_dir or job_root(spark, "product_facts", data_dir)
    write_snapshot(daily_product_fact(spark, data_dir), f"{root}/daily_product_fact",
                   partition_by=None)
    written = read_snapshot(spark, f"{root}/daily_product_fact")
    write_snapshot(pf.daily_parent_fact(written), f"{root}/daily_parent_fact")
    return read_snapshot(spark, f"{root}/daily_parent_fact")


def monthly_sku_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return pf.monthly_sku_fact(f.settlement_lines, f.ads, f.cost_history, f.products)


def profit_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel split of daily profit; fixed cost is the month's storage and subscription fees."""
    f = Feeds(spark, data_dir)
    daily = pf.daily_product_fact(f.traffic, f.products, f.ads, f.cost_history)
    summary = jr.summarize_settlements(f.settlement_lines)
    fixed = summary.groupBy("seller_id", F.trunc("booking_date", "month").alias("month")).agg(
        (-F.sum(F.col("expense_storage") + F.col("expense_subscription"))).alias("fixed_cost"))
    return pf.profit_drivers(daily, fixed)


def check_join_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return pf.check_join_integrity(f.products, f.traffic, f.cost_history)


def explain_profit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each SKU's profit changed from one month to the next."""
    return pf.explain_profit_change(checkpointed(monthly_sku_fact(spark, data_dir)))


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of the marketplace and every second channel, with each channel's share."""
    f = Feeds(spark, data_dir)
    return pf.sales_by_channel(jr.summarize_settlements(f.settlement_lines), f.entries_of("channel_sales"))


def channel_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-channel sales by category, channel and month."""
    return pf.channel_sales_summary(Feeds(spark, data_dir).entries_of("channel_sales"))


def bridge_sku_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the profit of all SKUs becomes the profit in the books, month by month."""
    f = Feeds(spark, data_dir)
    return pf.bridge_sku_profit(monthly_sku_fact(spark, data_dir), with_pl_contribution(journal_from_feeds(f), f.chart))
