"""Turning a signed movement into the two legs of a double-entry posting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import fiscal_year
from ledgerloom.schemas import JOURNAL_COLUMNS


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    return F.col(x)


def _account(name=None, account_id=None) -> Column:
    """Struct naming an account either by name or by chart id (resolved later)."""
    name_col = F.lit(None).cast("string") if name is None else _c(name)
    id_col = F.lit(None).cast("bigint") if account_id is None else _c(account_id)
    return F.struct(name_col.cast("string").alias("name"), id_col.cast("bigint").alias("id"))


def account_by_name(name) -> Column:
    """Account reference by name; a plain string is a literal account name."""
    return _account(name=F.lit(name) if isinstance(name, str) else name)


def account_by_id(account_id) -> Column:
    """Account reference by chart id, resolved to a name against the chart."""
    return _account(account_id=account_id)


def two_legs(df: DataFrame, *, seller_id, source_table, source_id, journal_date,
             description, amount, first, second, swap=None, keep_sign: bool = False) -> DataFrame:
    """Emit a debit leg and a credit leg for every input row from one scan.

    ``first`` is debited and ``second`` credited; where ``swap`` is true the
    sides are exchanged. The leg amount is ``|amount|``, or ``amount`` itself
    when ``keep_sign``. Account references come from :func:`account_by_name` or
    :func:`account_by_id`; ids are resolved by :func:`resolve_accounts`.
    The result has the journal columns plus ``_account_id``.
    """
    amt = _c(amount).cast("bigint")
    leg_amount = amt if keep_sign else F.abs(amt)
    swap_col = F.coalesce(_c(swap), F.lit(False)) if swap is not None else F.lit(False)
    first_c, second_c = first, second
    debit_acc = F.when(swap_col, second_c).otherwise(first_c)
    credit_acc = F.when(swap_col, first_c).otherwise(second_c)

    def leg(side: str, acc: Column) -> Column:
        return F.struct(F.lit(side).alias("entry_side"),
                        acc.getField("name").alias("account_name"),
                        acc.getField("id").alias("_account_id"))

    base = df.select(
        _c(seller_id).cast("bigint").alias("seller_id"),
        (F.lit(source_table) if isinstance(source_table, str) else source_table)
        .cast("string").alias("source_table"),
        _c(source_id).cast("string").alias("source_id"),
        _c(journal_date).cast("date").alias("journal_date"),
        leg_amount.alias("amount_jpy"),
        _c(description).cast("string").alias("description"),
        F.inline(F.array(leg("debit", debit_acc), leg("credit", credit_acc))),
    )
    return base.select(
        "seller_id", "source_table", "source_id", "entry_side", "journal_date",
        fiscal_year("journal_date").alias("fiscal_year"), "account_name", "amount_jpy",
        F.lit(None).cast("bigint").alias("tax_code"), "description", "_account_id")


def resolve_accounts(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fill ``account_name`` of legs that name their account by chart id.

    An id missing from the chart leaves the name NULL.
    """
    chart = accounts.select(F.col("id").alias("_chart_id"),
                            F.col("account_name").alias("_chart_name"))
    joined = legs.join(chart, legs["_account_id"] == chart["_chart_id"], "left")
    return joined.select(
        *[F.coalesce(F.col("account_name"), F.col("_chart_name")).alias("account_name")
          if c == "account_name" else F.col(c) for c in JOURNAL_COLUMNS])
