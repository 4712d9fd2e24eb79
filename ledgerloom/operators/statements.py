"""Financial statements from the journal: P&L, balances, cash flow, ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import BOOKS_END, month_start
from ledgerloom.functions.money import signed
from ledgerloom.operators.windows import running_total
from ledgerloom.schemas import JOURNAL_COLUMNS

PL_CATEGORIES = ["income", "cost_of_sales", "expense", "provision"]
COST_CATEGORIES = ["cost_of_sales", "expense", "provision"]
BALANCE_SHEET_CLASSES = ["assets", "liabilities", "equity"]


def with_accounts(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Attach the chart columns of each leg's account (NULL when not in the chart)."""
    dims = chart.select(F.col("account_name").alias("_acct"), "small_category", "large_category",
                        "cf_category", "external_item_id", F.col("tax_code").alias("account_tax_code"))
    out = journal.join(dims, journal["account_name"] == dims["_acct"], "left").drop("_acct")
    return out


def pl_contribution_col():
    return F.when(F.col("small_category").isin(PL_CATEGORIES),
                  F.when(F.col("entry_side") == "credit", F.col("amount_jpy"))
                  .otherwise(-F.col("amount_jpy"))).cast("bigint")


def with_pl_contribution(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Every leg with ``pl_contribution``: credit minus debit on P&L accounts, NULL otherwise."""
    return with_accounts(journal, chart).withColumn("pl_contribution", pl_contribution_col())


def pl_contribution(journal: DataFrame, chart: DataFrame) -> DataFrame:
    return with_pl_contribution(journal, chart).select(*JOURNAL_COLUMNS, "pl_contribution")


def net_income(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Revenue, expenses and net income per seller and fiscal year."""
    pl = with_pl_contribution(journal, chart).filter(
        F.col("pl_contribution").isNotNull() & F.col("fiscal_year").isNotNull())
    out = pl.groupBy("seller_id", "fiscal_year").agg(
        F.coalesce(F.sum(F.when(F.col("small_category") == "income", F.col("pl_contribution"))),
                   F.lit(0)).alias("revenue"),
        F.coalesce(-F.sum(F.when(F.col("small_category").isin(COST_CATEGORIES),
                                 F.col("pl_contribution"))), F.lit(0)).alias("expenses"),
        F.sum("pl_contribution").alias("net_income"))
    return out.select("seller_id", "fiscal_year", *[F.col(c).cast("bigint")
                                                    for c in ["revenue", "expenses", "net_income"]])


def monthly_pl(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Monthly revenue (positive contributions) and expense (negative ones), leg by leg."""
    pl = with_pl_contribution(journal, chart).filter(
        F.col("pl_contribution").isNotNull() & F.col("journal_date").isNotNull())
    c = F.col("pl_contribution")
    out = pl.groupBy("seller_id", month_start("journal_date").alias("month")).agg(
        F.coalesce(F.sum(F.when(c > 0, c)), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.sum(F.when(c < 0, -c)), F.lit(0)).cast("bigint").alias("expense"))
    return out.withColumn("profit", (F.col("revenue") - F.col("expense")).cast("bigint"))


def pl_breakdown(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Contribution and leg count by year, feed, account and side."""
    pl = with_pl_contribution(journal, chart).filter(F.col("pl_contribution").isNotNull())
    return pl.groupBy("seller_id", "fiscal_year", "source_table", "account_name", "entry_side").agg(
        F.sum("pl_contribution").cast("bigint").alias("contribution"),
        F.count(F.lit(1)).cast("bigint").alias("legs"))


SALES_ACCOUNTS = ["sales", "sales_returns", "sales_discounts"]
COGS_ACCOUNT = "purchases"


def gross_margin(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Monthly net sales, cost of sales, gross margin and margin percent (0 without sales)."""
    pl = with_pl_contribution(journal, chart).filter(
        F.col("journal_date").isNotNull()
        & F.col("account_name").isin(SALES_ACCOUNTS + [COGS_ACCOUNT]))
    c = F.coalesce(F.col("pl_contribution"), F.lit(0))
    out = pl.groupBy("seller_id", month_start("journal_date").alias("month")).agg(
        F.sum(F.when(F.col("account_name").isin(SALES_ACCOUNTS), c).otherwise(0)).cast("bigint")
        .alias("net_sales"),
        (-F.sum(F.when(F.col("account_name") == COGS_ACCOUNT, c).otherwise(0))).cast("bigint")
        .alias("cogs"))
    out = out.withColumn("gross_margin", (F.col("net_sales") - F.col("cogs")).cast("bigint"))
    return out.withColumn("margin_pct", F.when(F.col("net_sales") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("gross_margin").cast("double") / F.col("net_sales").cast("double")))


def with_signed(journal: DataFrame) -> DataFrame:
    return journal.withColumn("signed_amount", signed("entry_side", "amount_jpy").cast("bigint"))


def trial_balance(journal: DataFrame, as_of=BOOKS_END) -> DataFrame:
    """Cumulative signed balance per account up to ``as_of``; non-zero only."""
    legs = with_signed(journal).filter(F.col("journal_date").isNotNull()
                                       & (F.col("journal_date") <= F.lit(as_of)))
    out = legs.groupBy("seller_id", "account_name").agg(
        F.sum("signed_amount").cast("bigint").alias("balance"))
    return out.filter(F.col("balance") != 0)


def general_ledger(journal: DataFrame, account: str = "card_payable", year: int = 2025) -> DataFrame:
    """Legs of one account in one fiscal year with their signed amounts."""
    legs = journal.filter((F.col("account_name") == account) & (F.col("fiscal_year") == year))
    return with_signed(legs).select(*JOURNAL_COLUMNS, "signed_amount")


def account_rollforward(journal: DataFrame) -> DataFrame:
    """Monthly debits, credits, net and closing balance per account."""
    legs = journal.filter(F.col("journal_date").isNotNull())
    out = legs.groupBy("seller_id", "account_name", month_start("journal_date").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("entry_side") == "debit", F.col("amount_jpy"))), F.lit(0))
        .cast("bigint").alias("debit"),
        F.coalesce(F.sum(F.when(F.col("entry_side") == "credit", F.col("amount_jpy"))), F.lit(0))
        .cast("bigint").alias("credit"))
    out = out.withColumn("net", (F.col("debit") - F.col("credit")).cast("bigint"))
    w = (Window.partitionBy("seller_id", "account_name").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return out.withColumn("closing_balance", F.sum("net").over(w).cast("bigint"))


def monthly_balance_sheet(journal: DataFrame, chart: DataFrame, books_end=BOOKS_END) -> DataFrame:
    """Month-end balance of every balance-sheet account, idle months included.

    Balances are summed per account and month, accumulated per account, and
    each active month is expanded forward to the next active month (or the
    end of the books) to fill idle months.
    """
    last = month_start(F.lit(books_end))
    legs = with_signed(with_accounts(journal, chart)).filter(
        F.col("large_category").isin(BALANCE_SHEET_CLASSES) & F.col("journal_date").isNotNull())
    monthly = (legs.withColumn("month", month_start("journal_date"))
               .filter(F.col("month") <= last)
               .groupBy("seller_id", "account_name", "month")
               .agg(F.sum("signed_amount").alias("_net")))
    w = Window.partitionBy("seller_id", "account_name").orderBy("month")
    running = monthly.select(
        "seller_id", "account_name", "month",
        F.sum("_net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint").alias("balance"),
        F.lead("month").over(w).alias("_next"))
    stop = F.coalesce(F.add_months("_next", -1), last)
    return running.select(
        "seller_id", "account_name",
        F.explode(F.sequence("month", stop, F.expr("interval 1 month"))).alias("month"), "balance")


def monthly_cash_balance(balance_sheet: DataFrame, chart: DataFrame) -> DataFrame:
    """Rows of the balance sheet on cash accounts (banks and agent deposits)."""
    cash = chart.filter(F.col("cf_category") == "cash").select(F.col("account_name").alias("_cash"))
    return balance_sheet.join(cash, balance_sheet["account_name"] == cash["_cash"], "left_semi")


def monthly_cash_flow(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """Cash movement by cash-flow class: the non-cash side of every voucher touching cash."""
    legs = with_signed(with_accounts(journal, chart))
    is_cash = F.coalesce(F.col("cf_category") == "cash", F.lit(False))
    voucher = Window.partitionBy("seller_id", "source_table", "source_id")
    legs = legs.withColumn("_is_cash", is_cash).withColumn(
        "_touches_cash", F.max(F.col("_is_cash").cast("int")).over(voucher) == 1)
    flows = legs.filter(F.col("_touches_cash") & ~F.col("_is_cash") & F.col("journal_date").isNotNull())
    return flows.groupBy("seller_id", month_start("journal_date").alias("month"), "cf_category").agg(
        (-F.sum("signed_amount")).cast("bigint").alias("cash_flow"))


def pl_subtotals(journal: DataFrame, chart: DataFrame) -> DataFrame:
    """P&L by account with category subtotals and a yearly total (one ROLLUP)."""
    pl = with_pl_contribution(journal, chart).filter(F.col("pl_contribution").isNotNull())
    out = pl.rollup("seller_id", "fiscal_year", "small_category", "account_name").agg(
        F.sum("pl_contribution").cast("bigint").alias("contribution"),
        F.grouping_id("seller_id", "fiscal_year", "small_category", "account_name").alias("_g"))
    level = (F.when(F.col("_g") == 0, "account").when(F.col("_g") == 1, "category")
             .when(F.col("_g") == 3, "total"))
    out = out.withColumn("level", level).filter(F.col("level").isNotNull())
    return out.select("seller_id", "fiscal_year", "level", "small_category", "account_name",
                      "contribution")


def top_pl_contributors(journal: DataFrame, chart: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the largest absolute contribution per seller and year."""
    pl = with_pl_contribution(journal, chart).filter(F.col("pl_contribution").isNotNull())
    sums = pl.groupBy("seller_id", "fiscal_year", "account_name").agg(
        F.sum("pl_contribution").cast("bigint").alias("contribution"))
    w = Window.partitionBy("seller_id", "fiscal_year").orderBy(
        F.abs("contribution").desc(), F.col("account_name").asc_nulls_last())
    ranked = sums.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("seller_id", "fiscal_year", F.col("rank").cast("int"), "account_name",
                         "contribution")


def clearing_trace(journal: DataFrame, account: str = "marketplace_receivable") -> DataFrame:
    """Running balance of one account per seller, flagging zeros and negatives."""
    legs = with_signed(journal.filter((F.col("account_name") == account)
                                      & F.col("journal_date").isNotNull()))
    run = running_total(legs, ["seller_id"], "journal_date", ["source_id", "entry_side"],
                        "signed_amount", "running")
    return run.select("seller_id", "source_table", "source_id", "entry_side", "journal_date",
                      F.col("running").cast("bigint").alias("running"),
                      (F.col("running") == 0).alias("at_zero"),
                      (F.col("running") < 0).alias("negative"))
