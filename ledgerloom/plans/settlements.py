"""Settlement jobs: reports, cut-off, payloads and reconciliation with the bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import journal as jr
from ledgerloom.operators import settlements as se
from ledgerloom.session import checkpointed
from ledgerloom.sources.tables import Feeds


def settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.settlement_report(Feeds(spark, data_dir).settlement_lines)


def cutoff_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.cutoff_impact(jr.summarize_settlements(Feeds(spark, data_dir).settlement_lines))


def reconcile_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return se.reconcile_settlements(jr.summarize_settlements(feeds.settlement_lines), feeds.bank_lines)


def unlinked_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return se.unlinked_exposure(feeds.bank_lines, feeds.settlement_lines)


def settlement_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return se.settlement_payload(jr.summarize_settlements(feeds.settlement_lines), feeds.chart)


def payload_to_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    payload = se.settlement_payload(jr.summarize_settlements(feeds.settlement_lines), feeds.chart)
    return se.payload_to_statement(payload, feeds.chart)


def _balance(feeds: Feeds) -> DataFrame:
    # one row per settlement, read by four branches: computed once
    summary = checkpointed(jr.summarize_settlements(feeds.settlement_lines))
    movements = se.payload_to_statement(se.settlement_payload(summary, feeds.chart), feeds.chart)
    totals = summary.select("seller_id", "settlement_id", F.col("net_amount_check").alias("total"))
    return se.marketplace_running_balance(movements, feeds.bank_lines, totals)


def marketplace_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _balance(Feeds(spark, data_dir))


def marketplace_balance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.marketplace_balance_monthly(_balance(Feeds(spark, data_dir)))
