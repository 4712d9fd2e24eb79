"""Import jobs: bring downloaded lines and retired feeds into the existing tables, once each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_text_date
from ledgerloom.operators import corrections as co
from ledgerloom.session import job_root
from ledgerloom.sources.sinks import read_snapshot, write_snapshot
from ledgerloom.sources.tables import Feeds


def _write_import(judged: DataFrame, target: DataFrame, new_rows, root: str, table: str, aside: str,
                  aside_status: str, id_col: str) -> DataFrame:
    """Number the added rows, write the enlarged table, the rows set aside and the counts; return the statuses.

    ``new_rows`` turns added rows with a ``new_id`` into rows of the table.
    """
    spark = judged.sparkSession
    # stored once, so that ids and the enlarged table come from the same rows
    write_snapshot(judged, f"{root}/_judged")
    judged = read_snapshot(spark, f"{root}/_judged")
    numbered = co.assign_ids(judged.filter("status = 'added'"), target, [id_col], "id", "new_id")
    write_snapshot(numbered.select(id_col, "new_id"), f"{root}/_ids")
    ids = read_snapshot(spark, f"{root}/_ids")
    out = judged.join(ids, id_col, "left")
    write_snapshot(target.unionByName(new_rows(out.filter("new_id is not null")).select(*target.columns)), f"{root}/{table}")
    write_snapshot(judged.filter(F.col("status") == aside_status), f"{root}/{aside}")
    write_snapshot(judged.groupBy("status").agg(F.count(F.lit(1)).alias("rows")), f"{root}/counts")
    return out


def _digits(column: str) -> Column:
    """The text of a number without surrounding spaces; NULL if there is none."""
    return F.expr(f"nullif(trim({column}), '')")


def load_bank_statements(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         target: DataFrame | None = None) -> DataFrame:
    """Load downloaded statements of bank_b into the bank table: only new lines, numbered in file order.

    ``target`` is the bank table so far (none: the landed one). Writes the table
    with the added lines, rows that can't be read to ``quarantine``, and the number
    of rows per status to ``counts``. Run again with its own output as ``target``, it
    adds nothing.
    """
    feeds = Feeds(spark, data_dir)
    bank = feeds.bank_lines if target is None else target
    year, month, day, deposit, withdrawal = map(_digits, ["op_year", "op_month", "op_day", "deposit", "withdrawal"])
    number = lambda text: F.when(text.rlike("^[0-9]+$"), text).try_cast("bigint")
    unread = lambda text: text.isNotNull() & number(text).isNull()
    rows = feeds.rows_of("bank_b").select(
        "row_id", "seller_id", parse_text_date(F.concat(year, F.lit("-"), month, F.lit("-"), day)).alias("transaction_date"),
        F.coalesce(number(deposit), -number(withdrawal), F.lit(0)).cast("bigint").alias("amount"), "description",
        (unread(deposit) | unread(withdrawal)).alias("_unread"), number(_digits("balance")).alias("balance"))
    rejected = F.col("transaction_date").isNull() | F.col("_unread")
    rows = rows.withColumn("amount", F.when(~rejected, F.col("amount"))).withColumn("_rejected", rejected).withColumn(
        "transaction_date", F.when(~F.col("_rejected"), F.col("transaction_date")))
    held = bank.filter(F.col("bank") == "bank_b").select(
        "seller_id", parse_text_date("transaction_date").alias("transaction_date"), "amount", "description").filter(
        "transaction_date is not null")
    judged = co.import_status(rows, held, ["seller_id", "transaction_date", "amount", "description"], F.col("_rejected"),
                              id_col="row_id").drop("_unread", "_rejected")

    def bank_rows(added: DataFrame) -> DataFrame:
        nothing = F.lit(None).cast("bigint")
        return added.select(
            F.col("new_id").alias("id"), "seller_id", F.lit("bank_b").alias("bank"),
            F.date_format("transaction_date", "yyyy-MM-dd").alias("transaction_date"), "amount", "description",
            nothing.alias("account_id"), nothing.alias("transfer_id"), "balance")

    root = out_dir or job_root(spark, "bank_statements", data_dir)
    return _write_import(judged, bank, bank_rows, root, "bank_lines", "quarantine", "rejected", "row_id").select(
        "row_id", "new_id", "transaction_date", "amount", "status")


OWNER_ACCOUNT = 80


def merge_owner_contributions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              target: DataFrame | None = None) -> DataFrame:
    """Retire the older owner-money feed: append its entries to the manual entries, but those already there.

    ``target`` is the manual feed so far (none: the landed one). Writes the
    enlarged feed, entries without an account to ``review``, and the counts. Run
    again with its own output as ``target``, it adds nothing.
    """
    feeds = Feeds(spark, data_dir)
    manual = feeds.manual_entries if target is None else target
    entries = feeds.entries_of("owner_contribution").select(
        F.col("id").alias("old_id"), "seller_id", F.col("entry_date").alias("journal_date"),
        F.col("account_id").alias("debit_account_id"), F.lit(OWNER_ACCOUNT).cast("bigint").alias("credit_account_id"),
        "amount", "description")
    judged = co.import_status(
        entries, manual, ["seller_id", "journal_date", "amount", "debit_account_id", "credit_account_id"],
        F.col("debit_account_id").isNull(), "incomplete", "old_id")
    root = out_dir or job_root(spark, "owner_contributions", data_dir)
    return _write_import(judged, manual, lambda added: added.withColumnRenamed("new_id", "id"), root, "manual_entries",
                         "review", "incomplete", "old_id").select(F.col("old_id").alias("id"), "new_id", "status")
