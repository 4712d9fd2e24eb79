"""Purchase order jobs: filling orders from receipts, and the standard costs of the next year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import orders as od
from ledgerloom.session import job_root
from ledgerloom.sources.sinks import read_snapshot, write_snapshot
from ledgerloom.sources.tables import Feeds


def fill_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each order line the warehouse has received, and what is still to come."""
    feeds = Feeds(spark, data_dir)
    lines = feeds.purchase_order_lines.filter(F.col("sku").isNotNull() & (F.col("quantity") > 0))
    receipts = feeds.inventory_events.filter(F.col("event_type") == "Receipts").select(
        "seller_id", F.col("msku").alias("sku"), F.col("event_date").alias("date"), "quantity")
    return od.fill_orders(lines, receipts)


def next_standard_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU's standard cost for the year after its orders: mean price x exchange rate x overhead factor."""
    feeds = Feeds(spark, data_dir)
    costs = od.standard_costs(feeds.purchase_order_lines, feeds.agency_lines)
    return costs.select("seller_id", (F.col("year") + 1).alias("for_year"), "sku", "quantity",
                        F.round("price", 4).alias("mean_unit_price"), "rate", F.round("overhead_factor", 6).alias("overhead_factor"),
                        F.round("standard_cost", 4).alias("standard_cost"))


def renew_standard_costs(spark: SparkSession, data_dir: str, year: int = 2025, out_dir: str | None = None,
                         history: DataFrame | None = None) -> DataFrame:
    """Enter the costs that follow from a year's orders in the cost history, from 1 January on, and write it.

    ``history`` is the cost history so far (none: the landed one). Run again on
    its own output, the job changes nothing.
    """
    feeds = Feeds(spark, data_dir)
    costs = od.standard_costs(feeds.purchase_order_lines, feeds.agency_lines).filter(F.col("year") == year)
    renewed = od.renew_costs(feeds.cost_history if history is None else history, feeds.products, costs,
                             dt.date(year + 1, 1, 1))
    table = f"{out_dir or job_root(spark, 'standard_costs', data_dir)}/cost_history"
    write_snapshot(renewed, table)
    return read_snapshot(spark, table)
