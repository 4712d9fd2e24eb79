"""Foreign-currency jobs over the agent deposit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import fx
from ledgerloom.plans.journal import journal_from_feeds
from ledgerloom.sources.tables import Feeds


def agent_foreign_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.foreign_balance(Feeds(spark, data_dir).agency_lines)


def apply_funding_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.funding_rates(Feeds(spark, data_dir).agency_lines).select(
        "id", "seller_id", "funding_rate", "funding_jpy")


def realized_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.realized_fx(fx.funding_rates(Feeds(spark, data_dir).agency_lines))


def fx_revaluation(spark: SparkSession, data_dir: str, year: int = 2025, reverse: bool = True) -> DataFrame:
    """Year-end revaluation legs of every agent deposit, reversed on 1 January when asked."""
    feeds = Feeds(spark, data_dir)
    reval = fx.year_end_revaluation(feeds.agency_lines, journal_from_feeds(feeds), year)
    return fx.post_revaluation(reval, reverse)


def repair_fx_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return fx.repair_fx_rounding(feeds.agency_lines, feeds.transfers)
