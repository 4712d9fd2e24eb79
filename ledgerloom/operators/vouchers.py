"""Journal checks, year-end entries and vouchers for the filing ledger."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import signed
from ledgerloom.schemas import JOURNAL_COLUMNS

VOUCHER_KEY = ["seller_id", "source_table", "source_id"]


def side_totals(journal: DataFrame, keys) -> DataFrame:
    return journal.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("entry_side") == "debit", F.col("amount_jpy"))), F.lit(0))
        .cast("bigint").alias("debit_total"),
        F.coalesce(F.sum(F.when(F.col("entry_side") == "credit", F.col("amount_jpy"))), F.lit(0))
        .cast("bigint").alias("credit_total"))


def check_balanced(journal: DataFrame, keys=None) -> DataFrame:
    """Vouchers (or any grouping) whose debit and credit totals differ."""
    totals = side_totals(journal, keys or VOUCHER_KEY)
    return totals.filter(F.col("debit_total") != F.col("credit_total"))


def check_accounts(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Legs whose account is NULL, not in the chart, or not mapped for export."""
    dims = chart.select(F.col("account_name").alias("_acct"), "external_item_id",
                        F.lit(True).alias("_known"))
    legs = journal.join(dims, journal["account_name"] == dims["_acct"], "left")
    problem = (F.when(F.col("account_name").isNull(), "null_account")
               .when(F.col("_known").isNull(), "not_in_chart")
               .when(F.col("external_item_id").isNull(), "unmapped"))
    return legs.select("seller_id", "source_table", "source_id", "entry_side", "account_name",
                       problem.alias("problem")).filter(F.col("problem").isNotNull())


def self_postings(journal: DataFrame) -> DataFrame:
    """Voucher and account pairs carrying both a debit and a credit leg."""
    totals = journal.groupBy(*VOUCHER_KEY, "account_name").agg(
        F.sum(F.when(F.col("entry_side") == "debit", F.col("amount_jpy"))).cast("bigint")
        .alias("debit_total"),
        F.sum(F.when(F.col("entry_side") == "credit", F.col("amount_jpy"))).cast("bigint")
        .alias("credit_total"),
        F.max(F.when(F.col("entry_side") == "debit", 1).otherwise(0)).alias("_d"),
        F.max(F.when(F.col("entry_side") == "credit", 1).otherwise(0)).alias("_c"))
    return totals.filter((F.col("_d") == 1) & (F.col("_c") == 1)).drop("_d", "_c")


def normalize_negative_legs(journal: DataFrame) -> DataFrame:
    """A negative leg moves to the other side with a positive amount."""
    neg = F.col("amount_jpy") < 0
    flipped = F.when(F.col("entry_side") == "debit", "credit").otherwise("debit")
    return journal.select(*[
        F.when(neg, flipped).otherwise(F.col("entry_side")).alias("entry_side") if c == "entry_side"
        else F.when(neg, -F.col("amount_jpy")).otherwise(F.col("amount_jpy")).alias("amount_jpy")
        if c == "amount_jpy" else F.col(c) for c in JOURNAL_COLUMNS])


def opening_balances(journal: DataFrame, year: int) -> DataFrame:
    """All balances before ``year`` as one 1 January voucher per seller."""
    start = _dt.date(year, 1, 1)
    legs = journal.filter(F.col("journal_date").isNotNull() & (F.col("journal_date") < F.lit(start)))
    bal = legs.groupBy("seller_id", "account_name").agg(
        F.sum(signed("entry_side", "amount_jpy")).cast("bigint").alias("_b"))
    bal = bal.filter(F.col("_b") != 0)
    return bal.select(
        "seller_id", F.lit("opening").alias("source_table"),
        F.lit(f"opening_{year}").alias("source_id"),
        F.when(F.col("_b") > 0, "debit").otherwise("credit").alias("entry_side"),
        F.lit(start).alias("journal_date"), F.lit(year).cast("bigint").alias("fiscal_year"),
        "account_name", F.abs("_b").cast("bigint").alias("amount_jpy"),
        F.lit(None).cast("bigint").alias("tax_code"),
        F.lit(f"opening balance {year}").alias("description"))


DETAIL_TYPE = ("array<struct<entry_side:string,account_item_id:bigint,tax_code:bigint,"
               "amount:bigint,description:string>>")


def voucher_rows(journal: DataFrame, chart: DataFrame, year: int | None) -> DataFrame:
    """Group a year's (or, with ``year=None``, every year's) normalised legs into vouchers.

    Adds ``unmapped`` (some leg has no external id) and the side totals.
    """
    scoped = journal if year is None else journal.filter(F.col("fiscal_year") == year)
    legs = normalize_negative_legs(scoped)
    dims = chart.select(F.col("account_name").alias("_acct"), "external_item_id",
                        F.col("tax_code").alias("_tax"))
    legs = legs.join(dims, legs["account_name"] == dims["_acct"], "left")
    detail = F.struct(
        F.col("entry_side").alias("entry_side"),
        F.col("external_item_id").alias("account_item_id"),
        F.col("_tax").alias("tax_code"),
        F.col("amount_jpy").alias("amount"),
        F.substring(F.col("description"), 1, 255).alias("description"))
    return legs.groupBy(*VOUCHER_KEY).agg(
        (F.max("fiscal_year") if year is None else F.lit(year)).cast("bigint").alias("fiscal_year"),
        F.min("journal_date").alias("issue_date"),
        F.sort_array(F.collect_list(detail)).alias("details"),
        F.coalesce(F.sum(F.when(F.col("entry_side") == "debit", F.col("amount_jpy"))), F.lit(0))
        .cast("bigint").alias("debit_total"),
        F.coalesce(F.sum(F.when(F.col("entry_side") == "credit", F.col("amount_jpy"))), F.lit(0))
        .cast("bigint").alias("credit_total"),
        F.max(F.col("external_item_id").isNull().cast("int")).alias("_unmapped"))


def build_vouchers(journal: DataFrame, chart: DataFrame, year: int) -> DataFrame:
    """Vouchers ready for export; those with an unmapped leg are left out."""
    v = voucher_rows(journal, chart, year).filter(F.col("_unmapped") == 0)
    return v.select("seller_id", "fiscal_year", "source_table", "source_id", "issue_date",
                    F.col("details").cast(DETAIL_TYPE).alias("details"), "debit_total",
                    "credit_total")


def validate_vouchers(journal: DataFrame, chart: DataFrame, year: int) -> DataFrame:
    """Every voucher of ``year`` with status ``written`` or ``rejected`` and a reason."""
    v = voucher_rows(journal, chart, year)
    reason = (F.when(F.col("debit_total") != F.col("credit_total"), "unbalanced")
              .when(F.col("_unmapped") == 1, "unmapped_account"))
    return v.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "written").otherwise("rejected"))


def true_up(journal: DataFrame, targets: DataFrame, account: str = "inventory") -> DataFrame:
    """Year-end entries bringing ``account``'s cumulative balance to a target.

    ``targets``: ``seller_id, fiscal_year, target``. ``gap = target - cumulative``
    and ``entry = gap - gap of the previous year`` (0 before the first target).
    """
    legs = journal.filter((F.col("account_name") == account) & F.col("fiscal_year").isNotNull()
                          & F.col("journal_date").isNotNull())
    yearly = legs.groupBy("seller_id", "fiscal_year").agg(
        F.sum(signed("entry_side", "amount_jpy")).alias("_net"))
    t = targets.select("seller_id", "fiscal_year", F.col("target").cast("bigint"))
    # cumulative through each target year: sum of yearly nets up to that year
    cum = (t.join(yearly.withColumnRenamed("fiscal_year", "_y"), "seller_id", "left")
           .groupBy("seller_id", "fiscal_year", "target")
           .agg(F.coalesce(F.sum(F.when(F.col("_y") <= F.col("fiscal_year"), F.col("_net"))),
                           F.lit(0)).cast("bigint").alias("cumulative")))
    cum = cum.withColumn("gap", (F.col("target") - F.col("cumulative")).cast("bigint"))
    prev = cum.select("seller_id", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                      F.col("gap").alias("_prev_gap"))
    out = cum.join(prev, ["seller_id", "fiscal_year"], "left")
    return out.select("seller_id", "fiscal_year", "target", "cumulative", "gap",
                      (F.col("gap") - F.coalesce("_prev_gap", F.lit(0))).cast("bigint").alias("entry"))


def filed_totals(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Totals per year, external account id and side as the filing ledger holds them.

    Only vouchers that export (balanced and fully mapped) reach the filing
    ledger, so this is what the other ledger shows after every export.
    """
    v = validate_vouchers(journal, chart, None).filter(F.col("status") == "written")
    legs = v.select("seller_id", "fiscal_year", F.inline("details"))
    return legs.groupBy("seller_id", "fiscal_year", F.col("account_item_id").alias("external_id"), "entry_side").agg(
        F.sum("amount").cast("bigint").alias("amount_jpy"))


def filed_balances(totals: DataFrame) -> DataFrame:
    """Balances per external account id from the filing ledger's totals."""
    return totals.groupBy("seller_id", "external_id").agg(
        F.sum(signed("entry_side", "amount_jpy")).cast("bigint").alias("balance"))


def income_true_up(journal: DataFrame, chart: DataFrame, filed: DataFrame, is_adjustment,
                   pl_account: str = "sundry_expense", offset_account: str = "owner_contribution") -> DataFrame:
    """Year-end entry that makes net income equal the filed figure.

    Net income is measured without the legs marked by ``is_adjustment`` (the
    earlier true-up), so rerunning gives the same entry rather than stacking
    corrections. ``filed``: ``seller_id, fiscal_year, filed_net_income``.
    A positive ``entry`` raises income: debit ``offset_account``, credit
    ``pl_account``; a negative one reverses. Zero posts nothing.
    """
    from ledgerloom.operators.statements import net_income

    measured = net_income(journal.filter(~F.coalesce(is_adjustment, F.lit(False))), chart).select(
        "seller_id", "fiscal_year", F.col("net_income").alias("measured_net_income"))
    existing = net_income(journal.filter(F.coalesce(is_adjustment, F.lit(False))), chart).select(
        "seller_id", "fiscal_year", F.col("net_income").alias("existing_adjustment"))
    out = (filed.select("seller_id", F.col("fiscal_year").cast("bigint"),
                        F.col("filed_net_income").cast("bigint"))
           .join(measured, ["seller_id", "fiscal_year"], "left")
           .join(existing, ["seller_id", "fiscal_year"], "left"))
    measured_c = F.coalesce("measured_net_income", F.lit(0))
    entry = (F.col("filed_net_income") - measured_c).cast("bigint")
    return out.select(
        "seller_id", "fiscal_year", "filed_net_income", measured_c.cast("bigint").alias("measured_net_income"),
        F.coalesce("existing_adjustment", F.lit(0)).cast("bigint").alias("existing_adjustment"),
        entry.alias("entry"),
        F.make_date(F.col("fiscal_year").cast("int"), F.lit(12), F.lit(31)).alias("journal_date"),
        F.when(entry > 0, F.lit(offset_account)).when(entry < 0, F.lit(pl_account)).alias("debit_account"),
        F.when(entry > 0, F.lit(pl_account)).when(entry < 0, F.lit(offset_account)).alias("credit_account"),
        F.abs(entry).alias("amount_jpy"))
