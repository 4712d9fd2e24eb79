"""Correction jobs: deduplicated imports, reclassification, merges and moves between feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_text_date
from ledgerloom.operators import audits as au
from ledgerloom.operators import corrections as co
from ledgerloom.operators import settlements as se
from ledgerloom.operators import vouchers as vo
from ledgerloom.plans.journal import inventory_values, journal_from_feeds
from ledgerloom.session import checkpointed, job_root
from ledgerloom.sources.sinks import read_snapshot, write_snapshot
from ledgerloom.sources.tables import Feeds

BANK_DUPLICATE_KEY = ["seller_id", "bank", "transaction_date", "amount", "description"]


def append_new_bank_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          target: DataFrame | None = None) -> DataFrame:
    """Import the bank feed so that a statement loaded twice adds nothing.

    ``target`` is the bank table so far (none: a first import); lines that it
    holds are not added again. Writes the target with the new lines and returns
    one row per added line with the number of its repeats that were dropped.
    """
    lines = Feeds(spark, data_dir).bank_lines
    root = out_dir or job_root(spark, "bank_import", data_dir)
    kept = co.dedupe_lines(lines, BANK_DUPLICATE_KEY)
    if target is not None:
        kept = co.not_in_target(kept, target, BANK_DUPLICATE_KEY)
    added = kept.drop("dropped")
    write_snapshot(added if target is None else target.unionByName(added), f"{root}/bank_lines")
    return kept.select("id", "seller_id", "bank", "dropped")


def reclassify_accounts(spark: SparkSession, data_dir: str, from_account: int = 109,
                        to_account: int = 17) -> DataFrame:
    """Move agent purchases (outflows) from purchases to inventory, or back with the ids swapped."""
    agency = Feeds(spark, data_dir).agency_lines
    out = co.reclassify(agency, {from_account: to_account}, F.col("amount_foreign") < 0)
    return out.select("id", "old_account_id", "new_account_id")


def clamp_dates(spark: SparkSession, data_dir: str, floor: str = "2022-01-01") -> DataFrame:
    entries = Feeds(spark, data_dir).manual_entries
    return co.clamp_dates(entries, "journal_date", floor).select("id", "journal_date")


def merge_transfers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge transfers typed twice; write the transfers and the repointed feeds."""
    f = Feeds(spark, data_dir)
    refs = au.transfer_references(f.transfers, f.bank_lines, f.card_lines, f.agency_lines)
    merged = co.merge_transfers(refs)
    root = out_dir or job_root(spark, "transfer_merge", data_dir)
    write_snapshot(merged, f"{root}/merges")
    merges = read_snapshot(spark, f"{root}/merges")
    write_snapshot(f.transfers.join(merges.select(F.col("transfer_id").alias("id")), "id", "left_anti"),
                   f"{root}/transfers")
    for name, feed in (("bank_lines", f.bank_lines), ("card_lines", f.card_lines), ("agency_lines", f.agency_lines)):
        write_snapshot(co.repoint(feed, merges), f"{root}/{name}")
    return merges


def apply_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply a change set to the bank feed: categorise payouts, delete repeated imports.

    Payout lines (``MKTPL PAYOUT <id>``) without an account are updated to the
    marketplace receivable; lines imported twice are deleted, keeping the
    smallest id. Returns the changed bank table, which is also written.
    """
    lines = Feeds(spark, data_dir).bank_lines
    payouts = se.payout_lines(lines).filter(F.col("account_id").isNull())
    updates = payouts.select("id", *[F.lit(9).cast("bigint").alias(c) if c == "account_id"
                                     else F.lit(None).cast(t).alias(c)
                                     for c, t in lines.dtypes if c != "id"], F.lit("update").alias("op"))
    kept = co.dedupe_lines(lines, BANK_DUPLICATE_KEY).select("id")
    deletes = lines.join(kept, "id", "left_anti").select(
        "id", *[F.lit(None).cast(t).alias(c) for c, t in lines.dtypes if c != "id"], F.lit("delete").alias("op"))
    changes = updates.join(deletes.select("id"), "id", "left_anti").unionByName(deletes)
    out = co.apply_changes(lines, changes, "id")
    root = out_dir or job_root(spark, "bank_changes", data_dir)
    write_snapshot(out, f"{root}/bank_lines")
    return read_snapshot(spark, f"{root}/bank_lines")


TRUE_UP_MARK = "generated: inventory true-up"


def with_fresh_true_ups(f: Feeds) -> DataFrame:
    """The manual feed with its generated true-up entries computed anew.

    Entries carrying the generated mark are removed, also from the books the
    true-up is measured on, and the new year-end inventory true-ups (debit
    inventory 17, credit purchases 109, or reversed) are inserted with ids after
    the largest of the others, so the job run on its own output changes nothing.
    """
    entries = f.manual_entries
    mark = F.col("description").startswith(TRUE_UP_MARK)
    base = entries.filter(~F.coalesce(mark, F.lit(False)))
    values = checkpointed(inventory_values(f))
    targets = values.filter(F.month("month") == 12).select(
        "seller_id", F.year("month").cast("bigint").alias("fiscal_year"), F.col("inventory_value").alias("target"))
    journal = journal_from_feeds(f.replaced(manual_entries=base), values=values)
    ups = vo.true_up(journal, targets).filter(F.col("entry") != 0)
    rows = ups.select(
        "seller_id", F.concat(F.col("fiscal_year").cast("string"), F.lit("-12-31")).alias("journal_date"),
        F.when(F.col("entry") > 0, F.lit(17)).otherwise(F.lit(109)).cast("bigint").alias("debit_account_id"),
        F.when(F.col("entry") > 0, F.lit(109)).otherwise(F.lit(17)).cast("bigint").alias("credit_account_id"),
        F.abs("entry").cast("bigint").alias("amount"),
        F.concat(F.lit(TRUE_UP_MARK + " "), F.col("fiscal_year").cast("string")).alias("description"))
    new = co.assign_ids(rows, base, ["seller_id", "journal_date"], "id", "id")
    return co.replace_where(entries, mark, new.select(*entries.columns))


def replace_generated_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace earlier generated true-up entries in the manual feed, and write the feed."""
    root = out_dir or job_root(spark, "manual_entries", data_dir)
    write_snapshot(with_fresh_true_ups(Feeds(spark, data_dir)), f"{root}/manual_entries")
    return read_snapshot(spark, f"{root}/manual_entries")


BANK_ACCOUNTS = {6: "bank_a", 8: "bank_b"}


def move_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move manual entries that touch a bank account into that bank's feed.

    A debit on the bank becomes a deposit (+amount) against the credit
    account; a credit on the bank becomes a withdrawal (-amount) against the
    debit account. A date that does not parse stays as typed. Moved rows get bank ids after the current maximum; both
    feeds are written. Returns the moved rows with old and new ids.
    """
    f = Feeds(spark, data_dir)
    entries = f.manual_entries.filter(F.col("amount").isNotNull())
    bank_ids = list(BANK_ACCOUNTS)
    names = F.create_map(*[F.lit(x) for kv in BANK_ACCOUNTS.items() for x in kv])
    on_debit = F.col("debit_account_id").isin(bank_ids)
    on_credit = F.col("credit_account_id").isin(bank_ids) & ~on_debit
    movable = entries.filter(on_debit | on_credit)
    moved = movable.select(
        F.col("id").alias("old_id"), "seller_id",
        F.when(on_debit, names[F.col("debit_account_id")]).otherwise(names[F.col("credit_account_id")]).alias("bank"),
        F.coalesce(F.date_format(parse_text_date("journal_date"), "yyyy-MM-dd"), "journal_date").alias("transaction_date"),
        F.when(on_debit, F.col("amount")).otherwise(-F.col("amount")).cast("bigint").alias("amount"),
        F.col("description"),
        F.when(on_debit, F.col("credit_account_id")).otherwise(F.col("debit_account_id")).alias("account_id"))
    moved = co.assign_ids(moved, f.bank_lines, ["old_id"], "id", "new_id")
    root = out_dir or job_root(spark, "moved_entries", data_dir)
    write_snapshot(moved, f"{root}/moves")
    saved = read_snapshot(spark, f"{root}/moves")
    bank_rows = saved.select(F.col("new_id").alias("id"), "seller_id", "bank", "transaction_date", "amount",
                             "description", "account_id", F.lit(None).cast("bigint").alias("transfer_id"),
                             F.lit(None).cast("bigint").alias("balance"))
    write_snapshot(f.bank_lines.unionByName(bank_rows.select(*f.bank_lines.columns)), f"{root}/bank_lines")
    write_snapshot(f.manual_entries.join(saved.select(F.col("old_id").alias("id")), "id", "left_anti"),
                   f"{root}/manual_entries")
    return saved.select("old_id", "new_id", "seller_id", "bank", "transaction_date", "amount", "account_id")


def restore_bank_links(current: DataFrame, backup: DataFrame, root: str) -> DataFrame:
    """Bring back lost account and transfer links of bank lines from a backup.

    Writes the whole table to ``bank_lines`` and, to ``restored_values``, how many
    values of each column came back. Returns the links of every line.
    """
    spark, links = current.sparkSession, ["account_id", "transfer_id"]
    write_snapshot(co.restore_links(current, backup, links), f"{root}/_restored")
    saved = read_snapshot(spark, f"{root}/_restored")
    write_snapshot(saved.select(*current.columns), f"{root}/bank_lines")
    write_snapshot(saved.select(F.explode("restored").alias("column")).groupBy("column").agg(
        F.count(F.lit(1)).alias("values")), f"{root}/restored_values")
    return saved.select("id", *links, (F.size("restored") > 0).alias("restored"))
