"""Settlement reports, payloads, cut-off and reconciliation against the bank."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start, parse_text_date
from ledgerloom.operators.journal import (BUCKET_ACCOUNTS, MARKETPLACE_ACCOUNT, SETTLEMENT_BUCKETS,
                                          distinct_lines, unpivot_buckets)
from ledgerloom.operators.windows import running_total

PL_BUCKETS = [b for b in SETTLEMENT_BUCKETS if b not in ("reserve_withheld", "reserve_released")]

# Payout lines in the bank name the settlement they pay: 'MKTPL PAYOUT <settlement_id>'.
PAYOUT_PATTERN = r"^MKTPL PAYOUT ([0-9]+)$"


def settlement_report(lines: DataFrame) -> DataFrame:
    """Per settlement: posted date span, line and SKU counts, net, revenue, expenses, shortfall."""
    d = distinct_lines(lines)
    out = d.groupBy("seller_id", "settlement_id").agg(
        F.min("posted_date").alias("first_posted"), F.max("posted_date").alias("last_posted"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("sku").cast("bigint").alias("skus"),
        F.sum("amount").cast("bigint").alias("net"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0)).cast("bigint").alias("expenses"))
    return out.withColumn("shortfall", F.col("net") < 0)


def cutoff_impact(summary: DataFrame) -> DataFrame:
    """Settlements whose period end and deposit fall in different months, with the profit that moves."""
    profit = sum((F.col(b) for b in PL_BUCKETS[1:]), F.col(PL_BUCKETS[0]))
    s = summary.select("seller_id", "settlement_id",
                       month_start("settlement_end_date").alias("end_month"),
                       month_start("deposit_date").alias("deposit_month"),
                       profit.cast("bigint").alias("profit"))
    return s.filter(F.col("end_month") != F.col("deposit_month")).withColumn(
        "crosses_year", F.year("end_month") != F.year("deposit_month"))


def cutoff_moves(impact: DataFrame) -> DataFrame:
    """The minus and plus rows that booking at period end moves between months."""
    return impact.select("seller_id", "settlement_id", F.inline(F.array(
        F.struct(F.col("deposit_month").alias("month"), (-F.col("profit")).alias("profit_change")),
        F.struct(F.col("end_month").alias("month"), F.col("profit").alias("profit_change")))))


def payout_lines(bank_lines: DataFrame) -> DataFrame:
    """Bank lines naming a settlement, with the named ``settlement_id``."""
    return bank_lines.filter(F.col("description").rlike(PAYOUT_PATTERN)).withColumn(
        "settlement_id", F.regexp_extract("description", PAYOUT_PATTERN, 1).cast("bigint"))


def reconcile_settlements(summary: DataFrame, bank_lines: DataFrame, window_days: int = 14) -> DataFrame:
    """Raw total against journal net against bank receipts within ``window_days`` of the deposit.

    The summary holds everything needed from the lines. Bank lines are counted
    per seller, amount and day first, so a very common amount adds at most one
    row per day of the window to a settlement.
    """
    posted = [F.coalesce(F.col(b), F.lit(0)) for b in SETTLEMENT_BUCKETS]
    raw = summary.select(
        "seller_id", "settlement_id", "deposit_date", F.col("net_amount_check").alias("raw_total"),
        F.when(reduce(lambda a, b: a | b, [p != 0 for p in posted]), reduce(lambda a, b: a + b, posted))
        .cast("bigint").alias("journal_net"))
    bank = (bank_lines.select(F.col("seller_id").alias("_bs"), F.col("amount").alias("_ba"),
                              parse_text_date("transaction_date").alias("_bd"))
            .filter(F.col("_bd").isNotNull()).groupBy("_bs", "_ba", "_bd").agg(F.count(F.lit(1)).alias("_n")))
    # band join: equal seller and amount, date within the window after the deposit
    out = (raw.join(bank, (raw["seller_id"] == bank["_bs"]) & (raw["raw_total"] == bank["_ba"])
                    & (bank["_bd"] >= raw["deposit_date"])
                    & (bank["_bd"] <= F.date_add(raw["deposit_date"], window_days)), "left")
           .groupBy("seller_id", "settlement_id", "raw_total", "journal_net")
           .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("candidates")))
    journal_status = (F.when(F.col("journal_net").isNull(), "missing")
                      .when(F.col("journal_net") == F.col("raw_total"), "equal").otherwise("differs"))
    out = out.withColumn("journal_status", journal_status)
    bank_status = (F.when(F.col("raw_total") <= 0, "negative")
                   .when((F.col("candidates") > 0) & (F.col("journal_status") == "equal"), "received")
                   .when(F.col("candidates") > 0, "differs").otherwise("unpaid"))
    return out.select("seller_id", "settlement_id", "raw_total", "journal_net", "journal_status",
                      "candidates", bank_status.alias("bank_status"))


def unlinked_exposure(bank_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Uncategorised payouts in the bank, and positive settlements no payout names."""
    payouts = payout_lines(bank_lines)
    uncategorised = payouts.filter(F.col("account_id").isNull()).select(
        "seller_id", F.lit("uncategorised_payout").alias("kind"), F.col("id").alias("ref_id"),
        F.col("amount").cast("bigint").alias("amount"))
    totals = (distinct_lines(lines).groupBy("seller_id", "settlement_id")
              .agg(F.sum("amount").cast("bigint").alias("amount")).filter(F.col("amount") > 0))
    named = payouts.select("seller_id", "settlement_id")
    unpaid = totals.join(named, ["seller_id", "settlement_id"], "left_anti").select(
        "seller_id", F.lit("no_payout").alias("kind"), F.col("settlement_id").alias("ref_id"), "amount")
    return uncategorised.unionByName(unpaid)


# The payload's own account map differs from the journal's for the fallback bucket.
PAYLOAD_BUCKET_ACCOUNTS = dict(BUCKET_ACCOUNTS, expense_other="payment_fees")

PAYLOAD_DETAIL = ("array<struct<entry_side:string,account_item_id:bigint,amount:bigint,"
                  "tax_code:bigint,description:string>>")


def settlement_payload(summary: DataFrame, chart: DataFrame, bucket_accounts=None) -> DataFrame:
    """Nested voucher per settlement: one detail leg per non-zero bucket and a net leg.

    A positive bucket credits its account, a negative one debits it; the net
    leg on the marketplace account is a debit when the net is positive.
    """
    bucket_accounts = bucket_accounts or PAYLOAD_BUCKET_ACCOUNTS
    mapping = F.create_map(*[F.lit(x) for kv in bucket_accounts.items() for x in kv])
    long = unpivot_buckets(summary, list(bucket_accounts)).withColumn("account_name", mapping[F.col("bucket")])
    net = (long.groupBy("seller_id", "settlement_id", "booking_date")
           .agg(F.sum("amount").alias("amount"))
           .select("seller_id", "settlement_id", "booking_date", F.lit("net").alias("bucket"), "amount",
                   F.lit(MARKETPLACE_ACCOUNT).alias("account_name")))
    legs = long.unionByName(net)
    ext = chart.select(F.col("account_name").alias("_a"), "external_item_id", F.col("tax_code").alias("_t"))
    legs = legs.join(ext, legs["account_name"] == ext["_a"], "left")
    is_net = F.col("bucket") == "net"
    side = (F.when(is_net, F.when(F.col("amount") > 0, "debit").otherwise("credit"))
            .otherwise(F.when(F.col("amount") > 0, "credit").otherwise("debit")))
    detail = F.struct(side.alias("entry_side"), F.col("external_item_id").alias("account_item_id"),
                      F.abs("amount").cast("bigint").alias("amount"), F.col("_t").alias("tax_code"),
                      F.col("bucket").alias("description"))
    return legs.groupBy("seller_id", "settlement_id").agg(
        F.max("booking_date").alias("issue_date"),
        F.sort_array(F.collect_list(detail)).cast(PAYLOAD_DETAIL).alias("details"))


def payload_to_statement(payload: DataFrame, chart: DataFrame) -> DataFrame:
    """Payload legs as marketplace account movements.

    The net leg is a ``DEPOSIT`` (money leaves the account: minus its amount),
    other credits are ``REVENUE`` (plus) and other debits ``EXPENSE`` (minus).
    Legs whose account id is not in the chart are skipped.
    """
    legs = payload.select("seller_id", "settlement_id", "issue_date", F.inline("details"))
    ids = chart.select(F.col("external_item_id").alias("account_item_id"),
                       F.col("account_name")).filter(F.col("account_item_id").isNotNull())
    legs = legs.join(ids, "account_item_id", "inner")
    is_net = F.col("description") == "net"
    entry_type = (F.when(is_net, "DEPOSIT").when(F.col("entry_side") == "credit", "REVENUE")
                  .otherwise("EXPENSE"))
    amount = F.when(entry_type == "REVENUE", F.col("amount")).otherwise(-F.col("amount"))
    return legs.select("seller_id", "settlement_id", F.col("issue_date").alias("transaction_date"),
                       entry_type.alias("entry_type"), amount.cast("bigint").alias("amount"),
                       "account_name", F.col("description").alias("bucket"))


def marketplace_running_balance(movements: DataFrame, bank_lines: DataFrame,
                                totals: DataFrame) -> DataFrame:
    """Running balance of the marketplace account; a deposit counts only when the bank shows it.

    ``totals``: ``seller_id, settlement_id, total``. Unlinked deposits carry a
    reason from the settlement total's sign: ``clawback`` (negative),
    ``bank_data_missing`` (positive) or ``zero``.
    """
    named = payout_lines(bank_lines).select("seller_id", "settlement_id").distinct() \
        .withColumn("_linked", F.lit(True))
    m = (movements.join(named, ["seller_id", "settlement_id"], "left")
         .join(totals, ["seller_id", "settlement_id"], "left"))
    is_dep = F.col("entry_type") == "DEPOSIT"
    linked = F.coalesce(F.col("_linked"), F.lit(False))
    counted = F.when(is_dep & ~linked, F.lit(0)).otherwise(F.col("amount"))
    reason = F.when(is_dep & ~linked, F.when(F.col("total") < 0, "clawback")
                    .when(F.col("total") > 0, "bank_data_missing").otherwise("zero"))
    m = m.withColumn("counted_amount", counted.cast("bigint")).withColumn("excluded_reason", reason) \
        .withColumn("linked", F.when(is_dep, linked))
    # within a settlement: revenue, then expenses, then the deposit that empties the account
    m = m.withColumn("_type_order", F.when(F.col("entry_type") == "REVENUE", 0)
                     .when(F.col("entry_type") == "EXPENSE", 1).otherwise(2))
    run = running_total(m, ["seller_id"], "transaction_date", ["settlement_id", "_type_order", "bucket"],
                        "counted_amount", "running_balance")
    return run.select("seller_id", "settlement_id", "transaction_date", "entry_type", "bucket", "amount",
                      "linked", "counted_amount", F.col("running_balance").cast("bigint"),
                      "excluded_reason")


def marketplace_balance_monthly(balance: DataFrame) -> DataFrame:
    """Per month: movements, net, true closing and peak balance, and excluded deposits."""
    order = F.struct("transaction_date", "settlement_id",
                     F.when(F.col("entry_type") == "REVENUE", 0).when(F.col("entry_type") == "EXPENSE", 1)
                     .otherwise(2), "bucket")
    return balance.groupBy("seller_id", month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("movements"),
        F.sum("counted_amount").cast("bigint").alias("net"),
        F.max_by("running_balance", order).alias("closing_balance"),
        F.max("running_balance").alias("peak_balance"),
        F.count_if(F.col("excluded_reason").isNotNull()).cast("bigint").alias("excluded_deposits"),
        F.coalesce(F.sum(F.when(F.col("excluded_reason").isNotNull(), F.col("amount"))), F.lit(0))
        .cast("bigint").alias("excluded_amount"))
