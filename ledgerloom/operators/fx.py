"""Foreign-currency deposits held by import agents: balances, rates, gains and repairs."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import OPEN_END, month_start, parse_text_date
from ledgerloom.functions.money import round_yen, signed
from ledgerloom.operators.legs import account_by_name, two_legs
from ledgerloom.operators.windows import running_total
from ledgerloom.schemas import JOURNAL_COLUMNS

AGENT_KEYS = ["seller_id", "payment_account"]


def _dated(agency: DataFrame) -> DataFrame:
    d = parse_text_date("transaction_date")
    return agency.withColumn("_date", d).withColumn("_bucket", F.coalesce(d, F.lit(OPEN_END)))


def foreign_balance(agency: DataFrame) -> DataFrame:
    """Running foreign balance per agent deposit, its yen value, and the gap to the typed balance.

    Rows run in (date, id) order with unparseable dates last. The running sum
    is two-level (per date, then within the date) so a busy agent never sits
    in one task.
    """
    rows = _dated(agency)
    run = running_total(rows, AGENT_KEYS, "_bucket", ["id"], "amount_foreign", "_running")
    running = F.col("_running").cast("decimal(38,10)")
    # narrow enough that the product keeps all its digits until it is rounded to yen
    factor = running.cast("decimal(25,10)")
    diff = F.round(F.col("balance_foreign") - running, 6).cast("decimal(38,6)")
    return run.select(
        "id", "seller_id", "payment_account", running.alias("running_foreign"),
        F.when(F.col("exchange_rate").isNotNull(), round_yen(factor * F.col("exchange_rate")))
        .alias("running_jpy_at_rate"),
        diff.alias("difference"),
        F.coalesce(F.abs(diff) > F.lit(0.01), F.lit(False)).alias("flagged"))


def funding_rates(agency: DataFrame) -> DataFrame:
    """Each spending row with the rate of the latest funding row at or before it.

    Funding rows are inflows linked to a transfer with a rate. The carry is
    two-level: the last funding rate within each date, then carried across
    dates on one small row per date.
    """
    rows = _dated(agency)
    is_funding = ((F.col("amount_foreign") > 0) & F.col("transfer_id").isNotNull()
                  & F.col("exchange_rate").isNotNull())
    rows = rows.withColumn("_fund_rate", F.when(is_funding, F.col("exchange_rate")))
    within = (Window.partitionBy(*AGENT_KEYS, "_bucket").orderBy("id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_rate_today", F.last("_fund_rate", ignorenulls=True).over(within))
    per_day = (rows.filter(F.col("_fund_rate").isNotNull()).groupBy(*AGENT_KEYS, "_bucket")
               .agg(F.max_by("_fund_rate", "id").alias("_day_rate")))
    # one small row per (agent, date): carry the last funding rate of earlier dates
    day_keys = rows.select(*AGENT_KEYS, "_bucket").distinct()
    marks = day_keys.join(per_day, AGENT_KEYS + ["_bucket"], "left")
    earlier = (Window.partitionBy(*AGENT_KEYS).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    marks = marks.select(*AGENT_KEYS, "_bucket",
                         F.last("_day_rate", ignorenulls=True).over(earlier).alias("_carried"))
    spend = rows.filter(F.col("amount_foreign") < 0).join(marks, AGENT_KEYS + ["_bucket"], "left")
    rate = F.coalesce("_rate_today", "_carried").cast("decimal(12,6)")
    return spend.select(
        "id", "seller_id", "payment_account", "_date", "amount_foreign", "exchange_rate",
        rate.alias("funding_rate"),
        round_yen(F.abs("amount_foreign") * rate).alias("funding_jpy"))


def realized_fx(rates: DataFrame) -> DataFrame:
    """Monthly gain when money funded at one rate is spent at another.

    ``gain = round(|amount| x (spending rate - funding rate))``; funding 100 at
    20 and spending 100 at 21 gives 100.
    """
    r = rates.filter(F.col("funding_rate").isNotNull() & F.col("exchange_rate").isNotNull()
                     & F.col("_date").isNotNull())
    gain = round_yen(F.abs("amount_foreign") * (F.col("exchange_rate") - F.col("funding_rate")))
    return r.groupBy("seller_id", month_start("_date").alias("month")).agg(
        F.sum(gain).cast("bigint").alias("gain"))


FX_ACCOUNT = "fx_gain_loss"


def year_end_revaluation(agency: DataFrame, journal: DataFrame, year: int,
                         closing_rates: DataFrame | None = None) -> DataFrame:
    """Foreign balance at year end x closing rate, against the deposit's yen book value.

    ``closing_rates`` (``payment_account, rate``) defaults to the last rate the
    agent used up to the year's end, so a deposit that lay idle is revalued too;
    one that never had a rate has no yen value and is left out. Book value is the signed journal balance of the
    deposit account through 31 December.
    """
    end = _dt.date(year, 12, 31)
    rows = _dated(agency).filter(F.col("_date").isNotNull() & (F.col("_date") <= F.lit(end)))
    bal = rows.groupBy(*AGENT_KEYS).agg(F.sum("amount_foreign").alias("foreign_balance"))
    if closing_rates is None:
        last = (rows.filter(F.col("exchange_rate").isNotNull())
                .groupBy(*AGENT_KEYS).agg(F.max_by("exchange_rate", F.struct("_date", "id")).alias("closing_rate")))
    else:
        last = closing_rates.select("payment_account", F.col("rate").alias("closing_rate"))
    book = (journal.filter(F.col("journal_date").isNotNull() & (F.col("journal_date") <= F.lit(end)))
            .groupBy("seller_id", F.col("account_name").alias("payment_account"))
            .agg(F.sum(signed("entry_side", "amount_jpy")).alias("book_value")))
    keys = AGENT_KEYS if closing_rates is None else ["payment_account"]
    out = bal.join(last, keys, "inner").join(book, AGENT_KEYS, "left")
    revalued = round_yen(F.col("foreign_balance") * F.col("closing_rate"))
    return out.select(*AGENT_KEYS, F.lit(year).cast("bigint").alias("fiscal_year"),
                      F.col("foreign_balance").cast("decimal(38,10)"), "closing_rate",
                      F.coalesce("book_value", F.lit(0)).cast("bigint").alias("book_value"),
                      revalued.alias("revalued_value"),
                      (revalued - F.coalesce("book_value", F.lit(0))).cast("bigint").alias("gain"))


def post_revaluation(reval: DataFrame, reverse: bool = True) -> DataFrame:
    """A loss debits FX and credits the deposit; a gain reverses; optionally undone on 1 January."""
    rows = reval.filter(F.col("gain") != 0)
    y = F.col("fiscal_year").cast("int")
    sid = F.concat(F.lit("fxrev_"), F.col("payment_account"), F.lit("_"), y.cast("string"))
    legs = two_legs(
        rows, seller_id="seller_id", source_table="fx_revaluation", source_id=sid,
        journal_date=F.make_date(y, F.lit(12), F.lit(31)),
        description=F.concat(F.lit("year-end revaluation "), y.cast("string")),
        amount="gain", first=account_by_name(F.col("payment_account")),
        second=account_by_name(FX_ACCOUNT), swap=F.col("gain") < 0).select(*JOURNAL_COLUMNS)
    if not reverse:
        return legs
    back = two_legs(
        rows, seller_id="seller_id", source_table="fx_revaluation",
        source_id=F.concat(sid, F.lit("_reversal")), journal_date=F.make_date(y + 1, F.lit(1), F.lit(1)),
        description=F.concat(F.lit("reversal of year-end revaluation "), y.cast("string")),
        amount="gain", first=account_by_name(FX_ACCOUNT),
        second=account_by_name(F.col("payment_account")), swap=F.col("gain") < 0).select(*JOURNAL_COLUMNS)
    return legs.unionByName(back)


def repair_fx_rounding(agency: DataFrame, transfers: DataFrame) -> DataFrame:
    """Linked inflows whose rounded yen differs from the transfer: foreign amount = transfer / rate."""
    t = transfers.select(F.col("id").alias("transfer_id"), F.col("amount").alias("_t_amount"))
    rows = agency.filter(F.col("transfer_id").isNotNull() & F.col("exchange_rate").isNotNull()).join(
        t, "transfer_id", "inner")
    yen = round_yen(F.col("amount_foreign") * F.col("exchange_rate"))
    bad = rows.filter(F.abs(yen) != F.col("_t_amount"))
    paid, rate = F.col("_t_amount").cast("decimal(20,0)"), F.col("exchange_rate")
    new = F.round(paid / rate, 10).cast("decimal(24,10)")
    # the quotient was already rounded once, which may have lifted it over the half
    below = (new - F.lit(Decimal("0.0000000001"))).cast("decimal(24,10)")
    new = F.when(F.abs(paid - below * rate) < F.abs(new * rate - paid), below).otherwise(new)
    return bad.select("id", "transfer_id", F.col("amount_foreign").alias("old_amount_foreign"),
                      new.alias("new_amount_foreign"))
