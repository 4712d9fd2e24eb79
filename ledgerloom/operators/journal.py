"""Posting the feeds into a double-entry journal.

Every poster reads its feed once and emits both legs of each posting in the
same pass (``inline`` of a two-element array), so the journal costs one scan
per feed plus a broadcast lookup in the chart of accounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_end, parse_text_date
from ledgerloom.functions.money import foreign_to_yen
from ledgerloom.operators.joins import previous_period
from ledgerloom.operators.legs import account_by_id, account_by_name, resolve_accounts, two_legs
from ledgerloom.schemas import JOURNAL_COLUMNS

# --------------------------------------------------------------------------
# Settlements
# --------------------------------------------------------------------------

# The fourteen posting buckets of a settlement, in report order.
SETTLEMENT_BUCKETS = [
    "sales_product", "sales_shipping", "sales_refunds", "sales_promotions", "expense_points",
    "income_reimbursement", "expense_commission", "expense_fba_shipping", "expense_advertising",
    "expense_storage", "expense_subscription", "expense_other", "reserve_withheld",
    "reserve_released",
]

# Lines that only adjust the balance (failed transfers, micro deposits) and never post.
BALANCE_ADJUSTMENT = "balance_adjustment"
FALLBACK_BUCKET = "expense_other"

# Classification rules, first match wins. Each rule is
# (transaction_type, amount_type, amount_description, description_prefix, bucket);
# None matches anything. Comparisons are exact and case-sensitive.
DEFAULT_SETTLEMENT_RULES = [
    ("Refund", "ItemPrice", None, None, "sales_refunds"),
    ("Refund", "ItemFees", None, None, "expense_commission"),
    ("Refund", "Promotion", None, None, "sales_promotions"),
    (None, None, "Shipping", None, "sales_shipping"),
    (None, "ItemPrice", None, None, "sales_product"),
    (None, None, "Commission", None, "expense_commission"),
    (None, "Promotion", None, None, "sales_promotions"),
    (None, "Points", None, None, "expense_points"),
    (None, None, "FBAPerUnitFulfillmentFee", None, "expense_fba_shipping"),
    (None, None, "GiftwrapChargeback", None, "expense_fba_shipping"),
    (None, None, "CODFee", None, "expense_fba_shipping"),
    (None, None, "DisposalComplete", None, "expense_fba_shipping"),
    (None, None, "RemovalComplete", None, "expense_fba_shipping"),
    (None, None, "FBA Inbound Transportation Fee", None, "expense_fba_shipping"),
    (None, None, None, "Fee Adjustment", "expense_fba_shipping"),
    (None, None, "Storage Fee", None, "expense_storage"),
    (None, None, "Subscription Fee", None, "expense_subscription"),
    (None, "Cost of Advertising", None, None, "expense_advertising"),
    (None, None, "Current Reserve Amount", None, "reserve_withheld"),
    (None, None, "Previous Reserve Amount Balance", None, "reserve_released"),
    (None, None, None, "Reimbursement", "income_reimbursement"),
    (None, None, None, "Transfer of funds unsuccessful", BALANCE_ADJUSTMENT),
    (None, None, "Micro Deposit", None, BALANCE_ADJUSTMENT),
]

# Counter-account of each bucket when it is posted against the marketplace receivable.
BUCKET_ACCOUNTS = {
    "sales_product": "sales",
    "sales_shipping": "sales",
    "sales_refunds": "sales_returns",
    "sales_promotions": "sales_discounts",
    "expense_points": "sales_discounts",
    "income_reimbursement": "other_income",
    "expense_commission": "selling_fees",
    "expense_fba_shipping": "packing_freight",
    "expense_advertising": "advertising",
    "expense_storage": "rent",
    "expense_subscription": "dues",
    "expense_other": "sundry_expense",
    "reserve_withheld": "reserve",
    "reserve_released": "reserve",
}

MARKETPLACE_ACCOUNT = "marketplace_receivable"


def settlement_bucket(rules=None) -> Column:
    """Fold the rules into one ``CASE`` expression; unmatched lines fall back."""
    rules = DEFAULT_SETTLEMENT_RULES if rules is None else rules
    expr = None
    for tt, at, desc, prefix, bucket in rules:
        conds = []
        if tt is not None:
            conds.append(F.col("transaction_type") == tt)
        if at is not None:
            conds.append(F.col("amount_type") == at)
        if desc is not None:
            conds.append(F.col("amount_description") == desc)
        if prefix is not None:
            conds.append(F.col("amount_description").startswith(prefix))
        cond = reduce(lambda a, b: a & b, conds) if conds else F.lit(True)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, bucket) if expr is None else expr.when(cond, bucket)
    return expr.otherwise(FALLBACK_BUCKET) if expr is not None else F.lit(FALLBACK_BUCKET)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop exact re-landed repeats: one row per ``line_id``.

    The shuffle is keyed by line id, which spreads even a settlement holding a
    large share of all lines across tasks.
    """
    return lines.dropDuplicates(["line_id"])


def classify_settlement_lines(lines: DataFrame, rules=None) -> DataFrame:
    """One row per distinct line with the bucket its first matching rule names."""
    return distinct_lines(lines).select(
        "line_id", "seller_id", "settlement_id", "amount",
        settlement_bucket(rules).alias("bucket"))


def summarize_settlements(lines: DataFrame, rules=None, basis: str = "deposit") -> DataFrame:
    """One row per settlement: the fourteen bucket totals, a net check and the booking date.

    ``basis`` is ``deposit`` (book on the deposit date) or ``period_end``.
    Partial sums are formed before the shuffle, so only one small row per
    settlement and task crosses the network.
    """
    # buckets become numbers before repeats are dropped, so that no text crosses the network
    number = F.array_position(F.array(*[F.lit(b) for b in SETTLEMENT_BUCKETS]), settlement_bucket(rules))
    classified = distinct_lines(lines.select(
        "line_id", "seller_id", "settlement_id", "settlement_end_date", "deposit_date", "amount",
        number.alias("bucket")))
    sums = [F.coalesce(F.sum(F.when(F.col("bucket") == k, F.col("amount"))), F.lit(0))
            .cast("bigint").alias(b) for k, b in enumerate(SETTLEMENT_BUCKETS, 1)]
    summary = classified.groupBy("seller_id", "settlement_id").agg(
        F.max("settlement_end_date").alias("settlement_end_date"),
        F.max("deposit_date").alias("deposit_date"),
        F.sum("amount").cast("bigint").alias("net_amount_check"),
        *sums)
    booking = F.col("deposit_date") if basis == "deposit" else F.col("settlement_end_date")
    return summary.select(
        "seller_id", "settlement_id", "settlement_end_date", "deposit_date",
        booking.alias("booking_date"), "net_amount_check", *SETTLEMENT_BUCKETS)


def unpivot_buckets(summary: DataFrame, buckets=None) -> DataFrame:
    """Wide bucket columns to ``(bucket, amount)`` rows, dropping zero and NULL."""
    buckets = buckets or SETTLEMENT_BUCKETS
    pairs = F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(b).cast("bigint").alias("amount"))
                      for b in buckets])
    long = summary.select("seller_id", "settlement_id", "booking_date", F.inline(pairs))
    return long.filter(F.col("amount").isNotNull() & (F.col("amount") != 0))


def post_settlements(summary: DataFrame, bucket_accounts=None) -> DataFrame:
    """Each non-zero bucket: positive debits the receivable, negative credits it."""
    bucket_accounts = bucket_accounts or BUCKET_ACCOUNTS
    long = unpivot_buckets(summary, list(bucket_accounts))
    mapping = F.create_map(*[F.lit(x) for kv in bucket_accounts.items() for x in kv])
    sid = F.col("settlement_id").cast("string")
    legs = two_legs(
        long.withColumn("_counter", mapping[F.col("bucket")]),
        seller_id="seller_id", source_table="settlement",
        source_id=F.concat(F.lit("settlement_"), sid, F.lit("_"), F.col("bucket")),
        journal_date="booking_date",
        description=F.concat(F.lit("settlement "), sid, F.lit(": "), F.col("bucket")),
        amount="amount", first=account_by_name(MARKETPLACE_ACCOUNT),
        second=account_by_name(F.col("_counter")), swap=F.col("amount") < 0)
    return legs.select(*JOURNAL_COLUMNS)


# --------------------------------------------------------------------------
# Bank, card, agent and manual feeds
# --------------------------------------------------------------------------

# Counter-accounts whose linked (transfer) lines still post from this bank's side.
# The other bank appears on one side only, so a transfer between the banks posts once.
DEFAULT_BANK_KEEP = {"bank_a": [3, 5, 6, 7, 8, 70], "bank_b": [5]}


def _keep_linked(keep: dict) -> Column:
    cond = F.lit(False)
    for bank, ids in keep.items():
        if ids:
            cond = cond | ((F.col("bank") == bank) & F.col("account_id").isin(list(ids)))
    return cond


def exclude_transfers(lines: DataFrame, keep: dict) -> DataFrame:
    """Keep unlinked lines, and linked lines whose counter-account is on the keep list."""
    return lines.filter(F.col("transfer_id").isNull() | _keep_linked(keep))


def post_bank_lines(bank_lines: DataFrame, chart: DataFrame, keep: dict | None = None) -> DataFrame:
    """Categorised bank lines: a deposit debits the bank and credits the counter-account."""
    keep = DEFAULT_BANK_KEEP if keep is None else keep
    lines = exclude_transfers(
        bank_lines.filter(F.col("amount").isNotNull() & F.col("account_id").isNotNull()), keep)
    legs = two_legs(
        lines, seller_id="seller_id", source_table=F.col("bank"), source_id="id",
        journal_date=parse_text_date("transaction_date"), description="description",
        amount="amount", first=account_by_name(F.col("bank")),
        second=account_by_id(F.col("account_id")), swap=F.col("amount") < 0)
    return resolve_accounts(legs, chart)


CARD_PAYABLE = "card_payable"


def apply_merchant_rules(card_lines: DataFrame, rules: DataFrame | None,
                         feed: str = "card", by=()) -> DataFrame:
    """An ``EXACT`` merchant rule for this feed overrides the line's account and memo.

    ``rules`` has ``source_table, match_type, match_value, account_id, memo``
    plus the ``by`` columns (a seller id, say) when rules differ per seller. A
    matching rule sets ``account_id``; a rule memo is appended to the
    description as `` [memo]``. Lines without a rule keep their own values.
    Rule tables are broadcast only when they are small.
    """
    if rules is None:
        return card_lines
    by = list(by)
    exact = (rules.filter((F.col("match_type") == "EXACT") & (F.col("source_table") == feed))
             .dropDuplicates(by + ["match_value"])
             .select(*[F.col(b).alias(f"_rule_{b}") for b in by],
                     F.col("match_value").alias("_rule_merchant"),
                     F.col("account_id").alias("_rule_account"),
                     F.col("memo").alias("_rule_memo")))
    cond = card_lines["merchant_name"] == exact["_rule_merchant"]
    for b in by:
        cond = cond & (card_lines[b] == exact[f"_rule_{b}"])
    joined = card_lines.join(exact, cond, "left")
    base_desc = F.coalesce(F.col("merchant_name"), F.col("description"))
    return joined.select(
        *[c for c in card_lines.columns if c not in ("account_id", "description")],
        F.coalesce(F.col("_rule_account"), F.col("account_id")).alias("account_id"),
        F.when(F.col("_rule_memo").isNotNull() & (F.col("_rule_memo") != ""),
               F.concat(base_desc, F.lit(" ["), F.col("_rule_memo"), F.lit("]")))
        .otherwise(F.col("description")).alias("description"),
        F.col("_rule_account").isNotNull().alias("rule_applied"))


def learn_merchant_rules(card_lines: DataFrame, min_lines: int = 2, feed: str = "card") -> DataFrame:
    """Exact merchant rules learned from lines already categorised, per seller.

    A merchant gets a rule when at least ``min_lines`` of its categorised lines
    share one account and no other account was used for it; the rule's memo
    is NULL. The counts are combined map-side, so a very common merchant
    costs one small row per task.
    """
    used = (card_lines.filter(F.col("merchant_name").isNotNull() & F.col("account_id").isNotNull())
            .groupBy("seller_id", "merchant_name", "account_id").agg(F.count(F.lit(1)).alias("_n")))
    per_merchant = used.groupBy("seller_id", "merchant_name").agg(
        F.count(F.lit(1)).alias("_accounts"), F.sum("_n").alias("_lines"), F.min("account_id").alias("account_id"))
    return per_merchant.filter((F.col("_accounts") == 1) & (F.col("_lines") >= min_lines)).select(
        "seller_id", F.lit(feed).alias("source_table"), F.lit("EXACT").alias("match_type"),
        F.col("merchant_name").alias("match_value"), "account_id", F.lit(None).cast("string").alias("memo"),
        F.col("_lines").cast("bigint").alias("evidence_lines"))


def post_card_lines(card_lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Card charges debit the expense and credit the card payable; refunds reverse."""
    lines = card_lines.filter(
        ~F.coalesce(F.col("is_transfer"), F.lit(False))
        & F.col("usage_amount").isNotNull() & F.col("account_id").isNotNull())
    legs = two_legs(
        lines, seller_id="seller_id", source_table="card", source_id="id",
        journal_date=parse_text_date("usage_date"),
        description=F.coalesce(F.col("merchant_name"), F.col("description")),
        amount="usage_amount", first=account_by_id(F.col("account_id")),
        second=account_by_name(CARD_PAYABLE), swap=F.col("usage_amount") >= 0)
    return resolve_accounts(legs, chart)


def post_agency_lines(agency_lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Agent spending in yen: debit the expense, credit the agent deposit; refunds reverse."""
    lines = agency_lines.filter(
        F.col("amount_foreign").isNotNull() & F.col("account_id").isNotNull()
        & F.col("transfer_id").isNull())
    legs = two_legs(
        lines, seller_id="seller_id", source_table="agency", source_id="id",
        journal_date=parse_text_date("transaction_date"),
        description=F.trim(F.concat(F.col("cost_category"), F.lit(" "),
                                    F.coalesce(F.col("memo"), F.lit("")))),
        amount=foreign_to_yen("amount_foreign", "exchange_rate"),
        first=account_by_id(F.col("account_id")),
        second=account_by_name(F.col("payment_account")),
        swap=F.col("amount_foreign") >= 0)
    return resolve_accounts(legs, chart)


def post_manual_entries(entries: DataFrame, chart: DataFrame) -> DataFrame:
    """Typed-in entries with explicit accounts; the amount keeps its sign."""
    dated = entries.withColumn("_date", parse_text_date("journal_date"))
    lines = dated.filter(F.col("amount").isNotNull() & F.col("_date").isNotNull())
    legs = two_legs(
        lines, seller_id="seller_id", source_table="manual",
        source_id=F.concat(F.lit("manual_"), F.col("id").cast("string")),
        journal_date="_date", description="description", amount="amount",
        first=account_by_id(F.col("debit_account_id")),
        second=account_by_id(F.col("credit_account_id")), keep_sign=True)
    return resolve_accounts(legs, chart)


OWNER_CONTRIBUTION = "owner_contribution"


def post_owner_contributions(entries: DataFrame, chart: DataFrame) -> DataFrame:
    """Older owner-money feed: the typed account is debited, owner contribution credited; the amount keeps its sign."""
    dated = entries.withColumn("_date", parse_text_date("entry_date"))
    lines = dated.filter(F.col("amount").isNotNull() & F.col("_date").isNotNull())
    legs = two_legs(
        lines, seller_id="seller_id", source_table=OWNER_CONTRIBUTION,
        source_id=F.concat(F.lit("oc_"), F.col("id").cast("string")),
        journal_date="_date", description="description", amount="amount",
        first=account_by_id(F.col("account_id")),
        second=account_by_name(OWNER_CONTRIBUTION), keep_sign=True)
    return resolve_accounts(legs, chart)


def post_marketplace_statement(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Older marketplace account statement, posted like a bank: unlinked lines against their counter-accounts.

    A line without a readable date posts without one.
    """
    open_lines = lines.filter(F.col("transfer_id").isNull() & F.col("amount").isNotNull() & F.col("entry_date").isNotNull())
    legs = two_legs(
        open_lines, seller_id="seller_id", source_table="marketplace_statement",
        source_id=F.concat(F.lit("marketplace_"), F.col("id").cast("string")),
        journal_date=parse_text_date("entry_date"), description="description", amount="amount",
        first=account_by_name("marketplace_receivable"), second=account_by_id(F.col("account_id")),
        swap=F.col("amount") < 0)
    return resolve_accounts(legs, chart)


SALES_CATEGORY = "販売売上"


def post_channel_sales(reports: DataFrame, channel_account: str = "marketplace_receivable",
                       sales_account: str = "sales") -> DataFrame:
    """Second-channel sales reports: the sales category debits the channel, others reverse.

    ``reports`` has ``id, seller_id, entry_date, entry_type, marketplace,
    description, amount``. The amount's sign is ignored; rows need a date and an
    amount.
    """
    dated = reports.withColumn("_date", parse_text_date("entry_date"))
    lines = dated.filter(F.col("_date").isNotNull() & F.col("amount").isNotNull())
    is_sale = F.coalesce(F.col("entry_type") == SALES_CATEGORY, F.lit(False))
    legs = two_legs(
        lines, seller_id="seller_id", source_table="channel_sales",
        source_id=F.concat(F.lit("sm_"), F.col("id").cast("string")), journal_date="_date",
        description=F.concat_ws(" ", F.trim("marketplace"), "description"),
        amount="amount", first=account_by_name(channel_account),
        second=account_by_name(sales_account), swap=~is_sale)
    return legs.select(*JOURNAL_COLUMNS)


# --------------------------------------------------------------------------
# Inventory change (periodic method)
# --------------------------------------------------------------------------

INVENTORY_ACCOUNT = "inventory"
PURCHASES_ACCOUNT = "purchases"


def inventory_change(values: DataFrame) -> DataFrame:
    """Monthly change in inventory value; a missing previous month counts as 0."""
    joined = previous_period(values, ["seller_id"], "month", "inventory_value", "previous_value")
    return joined.select(
        "seller_id", "month", "inventory_value", "previous_value",
        (F.col("inventory_value") - F.col("previous_value")).cast("bigint").alias("change"))


def post_inventory_change(values: DataFrame) -> DataFrame:
    """A rise debits inventory and credits purchases; a fall reverses; zero posts nothing."""
    change = inventory_change(values).filter(F.col("change") != 0)
    ym = F.date_format("month", "yyyy_MM")
    legs = two_legs(
        change, seller_id="seller_id", source_table="inventory_adjustment",
        source_id=F.concat(F.lit("inv_"), ym, F.lit("_adj")),
        journal_date=month_end("month"),
        description=F.concat(F.lit("inventory change "), F.date_format("month", "yyyy-MM")),
        amount="change", first=account_by_name(INVENTORY_ACCOUNT),
        second=account_by_name(PURCHASES_ACCOUNT), swap=F.col("change") < 0)
    return legs.select(*JOURNAL_COLUMNS)


def union_journal(parts) -> DataFrame:
    """Bag union of posted legs in the journal column order."""
    parts = [p.select(*JOURNAL_COLUMNS) for p in parts]
    return reduce(lambda a, b: a.unionByName(b), parts)
