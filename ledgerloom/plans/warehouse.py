"""Copying the entry tables to the warehouse as full-replace snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import job_root
from ledgerloom.sources.sinks import sync_snapshots
from ledgerloom.sources.tables import Feeds

# Entry tables copied on every sync, each under its warehouse name.
SYNCED_TABLES = {
    "bank_lines": "bank_lines",
    "card_lines": "card_lines",
    "agency_lines": "agency_lines",
    "manual_entries": "manual_entries",
    "transfers": "transfers",
    "accounts": "accounts",
}


def snapshot_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   tables: dict | None = None, skip: dict | None = None) -> DataFrame:
    """Write each entry table whole to its warehouse name, replacing the previous copy.

    ``tables`` maps source names to target names; ``skip`` maps a source
    name to columns left out of the copy. Key columns (the first column and
    any ``*_id``) are never skipped. Returns one row per table with the rows
    and columns written.
    """
    feeds = Feeds(spark, data_dir)
    tables = tables or SYNCED_TABLES
    frames = {target: (feeds.table(source), (skip or {}).get(source, ())) for source, target in tables.items()}
    root = out_dir or job_root(spark, "warehouse", data_dir)
    return sync_snapshots(spark, frames, root)
