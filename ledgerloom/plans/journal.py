"""Journal jobs: settlements, the feed posters and the whole journal.

Each job takes a session and the folder of landed tables and returns a
DataFrame; ``build_journal`` also writes the journal as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import inventory as inv
from ledgerloom.operators import journal as jr
from ledgerloom.session import job_root
from ledgerloom.sources.sinks import publish_views, read_snapshot, write_snapshot
from ledgerloom.schemas import JOURNAL
from ledgerloom.sources.tables import Feeds, conform


def inventory_values(feeds: Feeds) -> DataFrame:
    roll = inv.roll_forward(feeds.inventory_events)
    return inv.value_inventory(roll, feeds.products, feeds.cost_history)


def journal_parts(feeds: Feeds, bank_keep: dict | None = None, basis: str = "deposit",
                  values: DataFrame | None = None) -> dict:
    """The posted legs of every feed, keyed by feed.

    ``basis`` books settlements on their deposit date (``deposit``) or on the
    end of their period (``period_end``). ``values`` are month-end inventory
    values already computed by the caller, if any.
    """
    return {
        "settlement": jr.post_settlements(jr.summarize_settlements(feeds.settlement_lines, basis=basis)),
        "bank": jr.post_bank_lines(feeds.bank_lines, feeds.chart, bank_keep),
        "card": jr.post_card_lines(feeds.card_lines, feeds.chart),
        "agency": jr.post_agency_lines(feeds.agency_lines, feeds.chart),
        "manual": jr.post_manual_entries(feeds.manual_entries, feeds.chart),
        "inventory_adjustment": jr.post_inventory_change(values if values is not None else inventory_values(feeds)),
    }


def journal_from_feeds(feeds: Feeds, basis: str = "deposit", values: DataFrame | None = None) -> DataFrame:
    """The whole journal as one lazy plan: one scan per feed, unioned."""
    return jr.union_journal(journal_parts(feeds, basis=basis, values=values).values())


def journal(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal_from_feeds(Feeds(spark, data_dir))


def classify_settlement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.classify_settlement_lines(Feeds(spark, data_dir).settlement_lines)


def summarize_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.summarize_settlements(Feeds(spark, data_dir).settlement_lines)


def post_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.post_settlements(jr.summarize_settlements(Feeds(spark, data_dir).settlement_lines))


def post_bank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return jr.post_bank_lines(feeds.bank_lines, feeds.chart)


def post_card_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return jr.post_card_lines(feeds.card_lines, feeds.chart)


def post_agency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return jr.post_agency_lines(feeds.agency_lines, feeds.chart)


def post_manual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return jr.post_manual_entries(feeds.manual_entries, feeds.chart)


def post_owner_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return jr.post_owner_contributions(feeds.entries_of("owner_contribution"), feeds.chart)


def post_marketplace_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return jr.post_marketplace_statement(feeds.entries_of("marketplace_statement"), feeds.chart)


def post_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales reports of the second channels as journal legs."""
    return jr.post_channel_sales(Feeds(spark, data_dir).entries_of("channel_sales"))


def post_inventory_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.post_inventory_change(inventory_values(Feeds(spark, data_dir)))


def build_journal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post every feed of every seller, write the journal by fiscal year, publish it.

    Inputs are conformed to their declared schemas before anything is written,
    so a feed missing a column fails the run. The journal is written as a new
    snapshot version partitioned by ``fiscal_year`` and committed only when
    complete; a rerun writes an identical version. The committed snapshot is
    published as the view ``journal`` and returned.
    """
    feeds = Feeds(spark, data_dir)
    legs = journal_from_feeds(feeds)
    table = out_dir or f"{job_root(spark, 'journal', data_dir)}"
    write_snapshot(legs, table, partition_by=["fiscal_year"])
    written = conform(read_snapshot(spark, table), JOURNAL, "journal")
    publish_views({"journal": written})
    return written


def apply_merchant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise card lines from exact merchant rules learned from the seller's own history.

    Returns every card line with its account after the rules, whether a rule
    applied, and the account it carried before.
    """
    cards = Feeds(spark, data_dir).card_lines
    rules = jr.learn_merchant_rules(cards)
    out = jr.apply_merchant_rules(cards.withColumnRenamed("account_id", "_before").withColumn(
        "account_id", F.col("_before")), rules, by=["seller_id"])
    return out.select("id", "seller_id", "merchant_name", F.col("_before").alias("account_id_before"),
                      "account_id", "rule_applied", "description")
