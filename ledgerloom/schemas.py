"""Declared schemas of the landed feeds and of the journal.

Every reader applies these explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DateType()
B = T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("id", L), ("account_name", S), ("small_category", S), ("large_category", S),
    ("cf_category", S), ("external_item_id", L), ("tax_code", L))

PRODUCTS = _schema(
    ("id", L), ("seller_id", L), ("asin", S), ("sku", S), ("parent_asin", S), ("name", S))

COST_HISTORY = _schema(
    ("product_id", L), ("standard_cost", T.DecimalType(18, 4)), ("effective_start_date", D),
    ("effective_end_date", D), ("memo", S))

SETTLEMENT_LINES = _schema(
    ("line_id", L), ("seller_id", L), ("settlement_id", L), ("settlement_start_date", D),
    ("settlement_end_date", D), ("deposit_date", D), ("posted_date", D), ("sku", S),
    ("transaction_type", S), ("amount_type", S), ("amount_description", S), ("amount", L),
    ("quantity_purchased", L), ("ingested_at", T.TimestampNTZType()))

BANK_LINES = _schema(
    ("id", L), ("seller_id", L), ("bank", S), ("transaction_date", S), ("amount", L),
    ("description", S), ("account_id", L), ("transfer_id", L), ("balance", L))

CARD_LINES = _schema(
    ("id", L), ("seller_id", L), ("usage_date", S), ("merchant_name", S), ("description", S),
    ("usage_amount", L), ("payment_date", S), ("is_transfer", B), ("account_id", L),
    ("transfer_id", L))

AGENCY_LINES = _schema(
    ("id", L), ("seller_id", L), ("transaction_date", S), ("payment_account", S),
    ("amount_foreign", T.DecimalType(24, 10)), ("exchange_rate", T.DecimalType(12, 6)),
    ("balance_foreign", T.DecimalType(24, 10)), ("cost_category", S), ("memo", S),
    ("account_id", L), ("transfer_id", L))

TRANSFERS = _schema(
    ("id", L), ("seller_id", L), ("transfer_date", D), ("amount", L), ("memo", S))

MANUAL_ENTRIES = _schema(
    ("id", L), ("seller_id", L), ("journal_date", S), ("debit_account_id", L),
    ("credit_account_id", L), ("amount", L), ("description", S))

TRAFFIC = _schema(
    ("report_date", D), ("seller_id", L), ("child_asin", S), ("parent_asin", S),
    ("units_ordered", L), ("ordered_product_sales", T.DecimalType(18, 2)),
    ("total_order_items", L), ("sessions", L), ("page_views", L))

ADS = _schema(
    ("report_date", D), ("seller_id", L), ("advertised_asin", S), ("advertised_sku", S),
    ("impressions", L), ("clicks", L), ("ad_cost", T.DecimalType(18, 2)),
    ("ad_sales_7d", T.DecimalType(18, 2)), ("ad_purchases_7d", L), ("ad_units_sold_7d", L),
    ("fetched_at", T.TimestampNTZType()))

INVENTORY_EVENTS = _schema(
    ("event_date", D), ("seller_id", L), ("fnsku", S), ("asin", S), ("msku", S), ("title", S),
    ("disposition", S), ("event_type", S), ("quantity", L), ("reason", S))

# Entries of four smaller feeds in one table; ``feed`` names the feed.
OTHER_ENTRIES = _schema(
    ("id", L), ("seller_id", L), ("feed", S), ("entry_date", S), ("account_id", L), ("amount", L),
    ("description", S), ("entry_type", S), ("settlement_id", L), ("transfer_id", L), ("marketplace", S))

# Rows of downloaded files as text; ``file_kind`` names the kind of file.
LANDED_ROWS = _schema(
    ("row_id", L), ("seller_id", L), ("file_kind", S), ("file_name", S), ("op_year", S), ("op_month", S),
    ("op_day", S), ("op_hour", S), ("op_minute", S), ("op_second", S), ("description", S), ("withdrawal", S),
    ("deposit", S), ("balance", S), ("memo", S), ("fiscal_year", L), ("entry_date", S), ("account_label", S),
    ("debit", S), ("credit", S))

PURCHASE_ORDER_LINES = _schema(
    ("id", L), ("seller_id", L), ("order_date", S), ("payment_account", S), ("sku", S), ("item_kind", S),
    ("quantity", L), ("unit_price", T.DecimalType(18, 4)))

# Hand-kept monthly stock sheets. The columns from in_transit to other_events are the month's changes.
SHEET_CHANGES = ["in_transit", "receipts", "customer_shipments", "customer_returns", "vendor_returns",
                 "warehouse_transfers", "found", "lost", "damaged", "disposed", "other_events"]
INVENTORY_SHEETS = _schema(
    ("row_id", L), ("seller_id", L), ("month_text", S), ("fnsku", S), ("asin", S), ("msku", S), ("title", S),
    ("status", S), ("starting_balance", L), *[(name, L) for name in SHEET_CHANGES], ("ending_balance", L),
    ("location", S))

FEEDS = {
    "accounts": ACCOUNTS,
    "products": PRODUCTS,
    "cost_history": COST_HISTORY,
    "settlement_lines": SETTLEMENT_LINES,
    "bank_lines": BANK_LINES,
    "card_lines": CARD_LINES,
    "agency_lines": AGENCY_LINES,
    "transfers": TRANSFERS,
    "manual_entries": MANUAL_ENTRIES,
    "traffic": TRAFFIC,
    "ads": ADS,
    "inventory_events": INVENTORY_EVENTS,
    "other_entries": OTHER_ENTRIES,
    "landed_rows": LANDED_ROWS,
    "purchase_order_lines": PURCHASE_ORDER_LINES,
    "inventory_sheets": INVENTORY_SHEETS,
}

# One side of a posting. Key: (seller_id, source_table, source_id, entry_side).
JOURNAL = _schema(
    ("seller_id", L), ("source_table", S), ("source_id", S), ("entry_side", S),
    ("journal_date", D), ("fiscal_year", L), ("account_name", S), ("amount_jpy", L),
    ("tax_code", L), ("description", S))

JOURNAL_COLUMNS = [f.name for f in JOURNAL.fields]
