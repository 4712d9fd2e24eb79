"""Plain SQL (DuckDB dialect) stating what the journal jobs return.

Each constant reads the landed tables as views under their own names. They
are written independently of the DataFrame code and serve as its test oracle.
"""

TEXT_DATE_RE = "^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$"


def text_date(col: str) -> str:
    """SQL for a hand-typed text date: y-m-d with '-' or '/', else NULL."""
    r = TEXT_DATE_RE
    return (f"(CASE WHEN regexp_matches({col}, '{r}') THEN TRY_CAST("
            f"regexp_extract({col}, '{r}', 1) || '-' || lpad(regexp_extract({col}, '{r}', 2), 2, '0')"
            f" || '-' || lpad(regexp_extract({col}, '{r}', 3), 2, '0') AS DATE) END)")


def yen(amount: str, rate: str) -> str:
    return f"CAST(round({amount} * coalesce({rate}, CAST(1 AS DECIMAL(12,6))), 0) AS BIGINT)"


BUCKET_CASE = """CASE
  WHEN transaction_type = 'Refund' AND amount_type = 'ItemPrice' THEN 'sales_refunds'
  WHEN transaction_type = 'Refund' AND amount_type = 'ItemFees' THEN 'expense_commission'
  WHEN transaction_type = 'Refund' AND amount_type = 'Promotion' THEN 'sales_promotions'
  WHEN amount_description = 'Shipping' THEN 'sales_shipping'
  WHEN amount_type = 'ItemPrice' THEN 'sales_product'
  WHEN amount_description = 'Commission' THEN 'expense_commission'
  WHEN amount_type = 'Promotion' THEN 'sales_promotions'
  WHEN amount_type = 'Points' THEN 'expense_points'
  WHEN amount_description IN ('FBAPerUnitFulfillmentFee', 'GiftwrapChargeback', 'CODFee',
       'DisposalComplete', 'RemovalComplete', 'FBA Inbound Transportation Fee')
       OR starts_with(amount_description, 'Fee Adjustment') THEN 'expense_fba_shipping'
  WHEN amount_description = 'Storage Fee' THEN 'expense_storage'
  WHEN amount_description = 'Subscription Fee' THEN 'expense_subscription'
  WHEN amount_type = 'Cost of Advertising' THEN 'expense_advertising'
  WHEN amount_description = 'Current Reserve Amount' THEN 'reserve_withheld'
  WHEN amount_description = 'Previous Reserve Amount Balance' THEN 'reserve_released'
  WHEN starts_with(amount_description, 'Reimbursement') THEN 'income_reimbursement'
  WHEN starts_with(amount_description, 'Transfer of funds unsuccessful')
       OR amount_description = 'Micro Deposit' THEN 'balance_adjustment'
  ELSE 'expense_other' END"""

BUCKETS = ["sales_product", "sales_shipping", "sales_refunds", "sales_promotions",
           "expense_points", "income_reimbursement", "expense_commission",
           "expense_fba_shipping", "expense_advertising", "expense_storage",
           "expense_subscription", "expense_other", "reserve_withheld", "reserve_released"]

COUNTERPARTS = {
    "sales_product": "sales", "sales_shipping": "sales", "sales_refunds": "sales_returns",
    "sales_promotions": "sales_discounts", "expense_points": "sales_discounts",
    "income_reimbursement": "other_income", "expense_commission": "selling_fees",
    "expense_fba_shipping": "packing_freight", "expense_advertising": "advertising",
    "expense_storage": "rent", "expense_subscription": "dues", "expense_other": "sundry_expense",
    "reserve_withheld": "reserve", "reserve_released": "reserve",
}

DISTINCT_LINES_SQL = "(SELECT DISTINCT ON (line_id) * FROM settlement_lines ORDER BY line_id)"

CLASSIFY_SETTLEMENT_LINES_SQL = f"""
SELECT line_id, seller_id, settlement_id, amount, {BUCKET_CASE} AS bucket
FROM {DISTINCT_LINES_SQL} l
"""

_bucket_sums = ",\n  ".join(
    f"CAST(coalesce(sum(CASE WHEN bucket = '{b}' THEN amount END), 0) AS BIGINT) AS {b}"
    for b in BUCKETS)

SUMMARIZE_SETTLEMENTS_SQL = f"""
SELECT seller_id, settlement_id, max(settlement_end_date) AS settlement_end_date,
  max(deposit_date) AS deposit_date, max(deposit_date) AS booking_date,
  CAST(sum(amount) AS BIGINT) AS net_amount_check,
  {_bucket_sums}
FROM (SELECT *, {BUCKET_CASE} AS bucket FROM {DISTINCT_LINES_SQL} l) c
GROUP BY seller_id, settlement_id
"""

_unpivot = "\n  UNION ALL ".join(
    f"SELECT seller_id, settlement_id, booking_date, '{b}' AS bucket, {b} AS x, "
    f"'{COUNTERPARTS[b]}' AS counter FROM s" for b in BUCKETS)

LEG_COLUMNS = ("seller_id, source_table, source_id, entry_side, journal_date, fiscal_year, "
               "account_name, amount_jpy, tax_code, description")


def _legs(src: str, debit_first: str, credit_first: str, swap: str, amount: str,
          source_table: str, source_id: str, date: str, description: str) -> str:
    """Two legs per row of ``src``: debit ``debit_first`` and credit ``credit_first``, or swapped."""
    return f"""
SELECT seller_id, {source_table} AS source_table, {source_id} AS source_id, 'debit' AS entry_side,
  {date} AS journal_date, CAST(year({date}) AS BIGINT) AS fiscal_year,
  CASE WHEN {swap} THEN {credit_first} ELSE {debit_first} END AS account_name,
  CAST({amount} AS BIGINT) AS amount_jpy, CAST(NULL AS BIGINT) AS tax_code,
  CAST({description} AS VARCHAR) AS description
FROM {src}
UNION ALL
SELECT seller_id, {source_table}, {source_id}, 'credit', {date}, CAST(year({date}) AS BIGINT),
  CASE WHEN {swap} THEN {debit_first} ELSE {credit_first} END,
  CAST({amount} AS BIGINT), CAST(NULL AS BIGINT), CAST({description} AS VARCHAR)
FROM {src}"""


POST_SETTLEMENTS_SQL = f"""
WITH s AS ({SUMMARIZE_SETTLEMENTS_SQL}),
u AS (SELECT * FROM ({_unpivot}) WHERE x IS NOT NULL AND x <> 0)
{_legs('u', "'marketplace_receivable'", 'counter', 'x < 0', 'abs(x)', "'settlement'",
       "'settlement_' || CAST(settlement_id AS VARCHAR) || '_' || bucket", 'booking_date',
       "'settlement ' || CAST(settlement_id AS VARCHAR) || ': ' || bucket")}
"""

BANK_KEEP_SQL = ("(bank = 'bank_a' AND account_id IN (3, 5, 6, 7, 8, 70)) "
                 "OR (bank = 'bank_b' AND account_id IN (5))")


def post_bank_lines_sql(keep: str = BANK_KEEP_SQL) -> str:
    return f"""
WITH b AS (
  SELECT l.*, a.account_name AS counter, {text_date('l.transaction_date')} AS d
  FROM bank_lines l LEFT JOIN accounts a ON a.id = l.account_id
  WHERE l.amount IS NOT NULL AND l.account_id IS NOT NULL
    AND (l.transfer_id IS NULL OR {keep}))
{_legs('b', 'bank', 'counter', 'amount < 0', 'abs(amount)', 'bank', 'CAST(id AS VARCHAR)', 'd',
       'description')}
"""


POST_BANK_LINES_SQL = post_bank_lines_sql()

POST_CARD_LINES_SQL = f"""
WITH c AS (
  SELECT l.*, a.account_name AS acct, {text_date('l.usage_date')} AS d
  FROM card_lines l LEFT JOIN accounts a ON a.id = l.account_id
  WHERE coalesce(l.is_transfer, false) = false AND l.usage_amount IS NOT NULL
    AND l.account_id IS NOT NULL)
{_legs('c', 'acct', "'card_payable'", 'usage_amount >= 0', 'abs(usage_amount)', "'card'",
       'CAST(id AS VARCHAR)', 'd', 'coalesce(merchant_name, description)')}
"""

POST_AGENCY_LINES_SQL = f"""
WITH g AS (
  SELECT l.*, a.account_name AS acct, {text_date('l.transaction_date')} AS d,
    abs({yen('l.amount_foreign', 'l.exchange_rate')}) AS yen
  FROM agency_lines l LEFT JOIN accounts a ON a.id = l.account_id
  WHERE l.amount_foreign IS NOT NULL AND l.account_id IS NOT NULL AND l.transfer_id IS NULL)
{_legs('g', 'acct', 'payment_account', 'amount_foreign >= 0', 'yen', "'agency'",
       'CAST(id AS VARCHAR)', 'd', "trim(cost_category || ' ' || coalesce(memo, ''))")}
"""

POST_MANUAL_ENTRIES_SQL = f"""
WITH m AS (
  SELECT e.*, da.account_name AS dr, ca.account_name AS cr, {text_date('e.journal_date')} AS d
  FROM manual_entries e
  LEFT JOIN accounts da ON da.id = e.debit_account_id
  LEFT JOIN accounts ca ON ca.id = e.credit_account_id
  WHERE e.amount IS NOT NULL AND {text_date('e.journal_date')} IS NOT NULL)
{_legs('m', 'dr', 'cr', 'false', 'amount', "'manual'", "'manual_' || CAST(id AS VARCHAR)", 'd',
       'description')}
"""

# Month spine per item from its first event month to December 2025, running balance,
# rows kept where the item moved or its opening is non-zero.
INVENTORY_ROLL_FORWARD_SQL = """
WITH ev AS (
  SELECT seller_id, fnsku, asin, msku, disposition, CAST(date_trunc('month', event_date) AS DATE) AS month,
    coalesce(quantity, 0) AS q
  FROM inventory_events WHERE event_date <= DATE '2025-12-31'),
net AS (
  SELECT seller_id, fnsku, asin, msku, disposition, month, sum(q) AS net_change, true AS moved
  FROM ev GROUP BY ALL),
items AS (
  SELECT seller_id, fnsku, asin, msku, disposition, min(month) AS first_month FROM net GROUP BY ALL),
spine AS (
  SELECT seller_id, fnsku, asin, msku, disposition,
    CAST(unnest(generate_series(first_month, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM items),
filled AS (
  SELECT s.*, coalesce(n.net_change, 0) AS net_change, coalesce(n.moved, false) AS moved,
    sum(coalesce(n.net_change, 0)) OVER (PARTITION BY s.seller_id, s.fnsku, s.asin, s.msku, s.disposition
      ORDER BY s.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ending_balance
  FROM spine s LEFT JOIN net n
    ON s.seller_id = n.seller_id AND s.fnsku = n.fnsku AND s.asin = n.asin AND s.msku = n.msku
   AND s.disposition = n.disposition AND s.month = n.month)
SELECT seller_id, month, fnsku, asin, msku, disposition,
  CAST(ending_balance - net_change AS BIGINT) AS starting_balance, CAST(net_change AS BIGINT) AS net_change,
  CAST(ending_balance AS BIGINT) AS ending_balance
FROM filled WHERE moved OR ending_balance - net_change <> 0
"""

UNIT_COST_SQL = """(SELECT p.seller_id, p.sku, c.effective_start_date AS s,
  coalesce(c.effective_end_date, DATE '9999-12-31') AS e,
  CAST(round(c.standard_cost, 0) AS BIGINT) AS unit_cost
  FROM products p JOIN cost_history c ON c.product_id = p.id)"""

VALUE_INVENTORY_SQL = f"""
WITH r AS ({INVENTORY_ROLL_FORWARD_SQL})
SELECT r.seller_id, r.month, CAST(sum(r.ending_balance * u.unit_cost) AS BIGINT) AS inventory_value
FROM r JOIN {UNIT_COST_SQL} u
  ON u.seller_id = r.seller_id AND u.sku = r.msku
 AND u.s <= last_day(r.month) AND u.e >= last_day(r.month)
WHERE r.disposition = 'SELLABLE'
GROUP BY r.seller_id, r.month
"""

POST_INVENTORY_CHANGE_SQL = f"""
WITH v AS ({VALUE_INVENTORY_SQL}),
ch AS (
  SELECT v.seller_id, v.month, v.inventory_value - coalesce(p.inventory_value, 0) AS change
  FROM v LEFT JOIN v p ON p.seller_id = v.seller_id AND p.month = v.month - INTERVAL 1 MONTH),
x AS (SELECT * FROM ch WHERE change <> 0)
{_legs('x', "'inventory'", "'purchases'", 'change < 0', 'abs(change)', "'inventory_adjustment'",
       "'inv_' || strftime(month, '%Y_%m') || '_adj'", 'last_day(month)',
       "'inventory change ' || strftime(month, '%Y-%m')")}
"""

JOURNAL_SQL = f"""
SELECT {LEG_COLUMNS} FROM ({POST_SETTLEMENTS_SQL})
UNION ALL SELECT {LEG_COLUMNS} FROM ({POST_BANK_LINES_SQL})
UNION ALL SELECT {LEG_COLUMNS} FROM ({POST_CARD_LINES_SQL})
UNION ALL SELECT {LEG_COLUMNS} FROM ({POST_AGENCY_LINES_SQL})
UNION ALL SELECT {LEG_COLUMNS} FROM ({POST_MANUAL_ENTRIES_SQL})
UNION ALL SELECT {LEG_COLUMNS} FROM ({POST_INVENTORY_CHANGE_SQL})
"""

BUILD_JOURNAL_SQL = JOURNAL_SQL

POST_OWNER_CONTRIBUTIONS_SQL = f"""
WITH o AS (SELECT e.*, a.account_name AS acct, {text_date('entry_date')} AS d
  FROM other_entries e LEFT JOIN accounts a ON a.id = e.account_id
  WHERE feed = 'owner_contribution' AND amount IS NOT NULL AND {text_date('entry_date')} IS NOT NULL)
{_legs('o', 'acct', "'owner_contribution'", 'false', 'amount', "'owner_contribution'", "'oc_' || CAST(id AS VARCHAR)", 'd',
       'description')}
"""

POST_MARKETPLACE_STATEMENT_SQL = f"""
WITH m AS (SELECT e.*, a.account_name AS acct, {text_date('entry_date')} AS d
  FROM other_entries e LEFT JOIN accounts a ON a.id = e.account_id
  WHERE feed = 'marketplace_statement' AND transfer_id IS NULL AND amount IS NOT NULL AND entry_date IS NOT NULL)
{_legs('m', "'marketplace_receivable'", 'acct', 'amount < 0', 'abs(amount)', "'marketplace_statement'",
       "'marketplace_' || CAST(id AS VARCHAR)", 'd', 'description')}
"""
