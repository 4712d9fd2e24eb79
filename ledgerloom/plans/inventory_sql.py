"""Plain SQL (DuckDB dialect) for the inventory jobs."""

from ledgerloom.plans.journal_sql import (INVENTORY_ROLL_FORWARD_SQL, UNIT_COST_SQL,
                                          VALUE_INVENTORY_SQL, text_date, yen)

INVENTORY_ROLL_FORWARD_SQL = INVENTORY_ROLL_FORWARD_SQL
VALUE_INVENTORY_SQL = VALUE_INVENTORY_SQL

_KINDS = {
    "receipts": "event_type = 'Receipts'",
    "customer_shipments": "event_type = 'Shipments'",
    "customer_returns": "event_type = 'CustomerReturns'",
    "vendor_returns": "event_type = 'VendorReturns'",
    "warehouse_transfers": "event_type = 'WhseTransfers'",
    "found": "event_type = 'Adjustments' AND reason = 'F'",
    "lost": "event_type = 'Adjustments' AND reason = 'M'",
    "damaged": "event_type = 'Adjustments' AND reason = 'D'",
    "disposed": "event_type = 'Adjustments' AND reason = 'E'",
    "other_events": "event_type = 'Adjustments' AND (reason IS NULL OR reason NOT IN ('F', 'M', 'D', 'E'))",
}

_sums = ",\n  ".join(f"CAST(coalesce(sum(CASE WHEN {cond} THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS {k}"
                     for k, cond in _KINDS.items())

SUMMARIZE_INVENTORY_MOVEMENTS_SQL = f"""
SELECT seller_id, CAST(date_trunc('month', event_date) AS DATE) AS month, fnsku, asin, msku, disposition,
  {_sums}
FROM inventory_events GROUP BY 1, 2, 3, 4, 5, 6"""

_PURCHASE_ROWS = f"""(SELECT seller_id, amount_foreign, {text_date('transaction_date')} AS d,
  abs({yen('amount_foreign', 'exchange_rate')}) AS y
  FROM agency_lines WHERE transfer_id IS NULL AND account_id = 109 AND amount_foreign IS NOT NULL)"""

MONTHLY_PURCHASES_SQL = f"""
SELECT seller_id, CAST(date_trunc('month', d) AS DATE) AS month, CAST(sum(y) AS BIGINT) AS purchases
FROM {_PURCHASE_ROWS} p WHERE amount_foreign < 0 AND d IS NOT NULL GROUP BY 1, 2"""

SHIPMENT_COGS_SQL = f"""
WITH m AS ({SUMMARIZE_INVENTORY_MOVEMENTS_SQL}),
s AS (SELECT seller_id, month, msku, CAST(abs(sum(customer_shipments)) AS BIGINT) AS shipped_units
      FROM m GROUP BY 1, 2, 3 HAVING abs(sum(customer_shipments)) <> 0)
SELECT s.seller_id, s.month, s.msku, s.shipped_units, u.unit_cost,
  CAST(s.shipped_units * u.unit_cost AS BIGINT) AS cogs
FROM s JOIN {UNIT_COST_SQL} u ON u.seller_id = s.seller_id AND u.sku = s.msku
  AND u.s <= s.month AND u.e >= last_day(s.month)"""

PERIODIC_COGS_SQL = f"""
WITH v AS ({VALUE_INVENTORY_SQL}), p AS ({MONTHLY_PURCHASES_SQL}),
k AS (SELECT seller_id, month FROM v UNION SELECT seller_id, month FROM p),
x AS (
  SELECT k.seller_id, k.month,
    CAST(coalesce(o.inventory_value, 0) AS BIGINT) AS opening,
    CAST(coalesce(p.purchases, 0) AS BIGINT) AS purchases,
    CAST(coalesce(c.inventory_value, 0) AS BIGINT) AS closing
  FROM k LEFT JOIN v o ON o.seller_id = k.seller_id AND o.month = k.month - INTERVAL 1 MONTH
  LEFT JOIN p ON p.seller_id = k.seller_id AND p.month = k.month
  LEFT JOIN v c ON c.seller_id = k.seller_id AND c.month = k.month)
SELECT *, opening + purchases - closing AS cogs, opening + purchases - closing > 0 AS postable FROM x"""

_ROLL = INVENTORY_ROLL_FORWARD_SQL

POST_ANNUAL_INVENTORY_SQL = f"""
WITH r AS ({_ROLL}),
q AS (SELECT seller_id, CAST(year(month) AS BIGINT) AS y, msku, sum(ending_balance) AS qty
      FROM r WHERE disposition = 'SELLABLE' AND month(month) = 12 GROUP BY 1, 2, 3),
yrs AS (SELECT DISTINCT seller_id, y FROM q),
both_years AS (SELECT a.seller_id, a.y FROM yrs a JOIN yrs b ON b.seller_id = a.seller_id AND b.y = a.y - 1),
cl AS (SELECT q.seller_id, q.y, sum(q.qty * u.unit_cost) AS v FROM q JOIN {UNIT_COST_SQL} u
       ON u.seller_id = q.seller_id AND u.sku = q.msku AND u.s <= make_date(CAST(q.y AS INT), 12, 31)
       AND u.e >= make_date(CAST(q.y AS INT), 12, 31) GROUP BY 1, 2),
op AS (SELECT q.seller_id, q.y + 1 AS y, sum(q.qty * u.unit_cost) AS v FROM q JOIN {UNIT_COST_SQL} u
       ON u.seller_id = q.seller_id AND u.sku = q.msku AND u.s <= make_date(CAST(q.y + 1 AS INT), 1, 1)
       AND u.e >= make_date(CAST(q.y + 1 AS INT), 1, 1) GROUP BY 1, 2)
SELECT b.seller_id, b.y AS fiscal_year, CAST(coalesce(op.v, 0) AS BIGINT) AS opening_value,
  CAST(coalesce(cl.v, 0) AS BIGINT) AS closing_value,
  CAST(coalesce(cl.v, 0) - coalesce(op.v, 0) AS BIGINT) AS profit_effect
FROM both_years b LEFT JOIN op ON op.seller_id = b.seller_id AND op.y = b.y
LEFT JOIN cl ON cl.seller_id = b.seller_id AND cl.y = b.y"""

COGS_SCHEDULE_SQL = f"""
WITH v AS ({VALUE_INVENTORY_SQL}),
dec AS (SELECT seller_id, CAST(year(month) AS BIGINT) AS y, inventory_value AS val FROM v WHERE month(month) = 12),
p AS (SELECT * FROM {_PURCHASE_ROWS} x WHERE d IS NOT NULL),
f AS (SELECT seller_id, CAST(year(d) AS BIGINT) AS y,
        coalesce(sum(CASE WHEN amount_foreign < 0 THEN y END), 0) AS spent,
        coalesce(sum(CASE WHEN amount_foreign > 0 THEN y END), 0) AS refunded
      FROM p GROUP BY 1, 2),
s AS (SELECT seller_id FROM v UNION SELECT seller_id FROM p),
g AS (SELECT seller_id, CAST(unnest(range(2022, 2026)) AS BIGINT) AS y FROM s)
SELECT g.seller_id, g.y AS fiscal_year, CAST(coalesce(o.val, 0) AS BIGINT) AS opening,
  CAST(coalesce(f.spent, 0) AS BIGINT) AS spent, CAST(coalesce(f.refunded, 0) AS BIGINT) AS refunded,
  CAST(coalesce(c.val, 0) AS BIGINT) AS closing,
  CAST(coalesce(o.val, 0) + coalesce(f.spent, 0) - coalesce(f.refunded, 0) - coalesce(c.val, 0) AS BIGINT) AS cogs
FROM g LEFT JOIN dec o ON o.seller_id = g.seller_id AND o.y = g.y - 1
LEFT JOIN f ON f.seller_id = g.seller_id AND f.y = g.y
LEFT JOIN dec c ON c.seller_id = g.seller_id AND c.y = g.y"""

COST_VALIDITY_INTERVALS_SQL = """
SELECT product_id, effective_start_date,
  coalesce(CAST(lead(effective_start_date) OVER (PARTITION BY product_id ORDER BY effective_start_date) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS derived_end,
  effective_end_date,
  coalesce(effective_end_date, DATE '9999-12-31') <> coalesce(CAST(lead(effective_start_date) OVER (PARTITION BY product_id ORDER BY effective_start_date) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS mismatch
FROM cost_history"""

COST_COVERAGE_SQL = """
WITH c AS (SELECT product_id, arg_max(standard_cost, effective_start_date) AS cost FROM cost_history
           WHERE effective_start_date <= DATE '2025-12-31' AND coalesce(effective_end_date, DATE '9999-12-31') >= DATE '2025-12-31'
           GROUP BY 1),
s AS (SELECT seller_id, msku, abs(sum(coalesce(quantity, 0))) AS shipped FROM inventory_events
      WHERE event_type = 'Shipments' AND event_date <= DATE '2025-12-31' GROUP BY 1, 2)
SELECT p.id AS product_id, p.seller_id, p.sku,
  CASE WHEN c.cost IS NULL THEN 'missing' WHEN c.cost = 0 THEN 'zero' ELSE 'ok' END AS status,
  CAST(coalesce(s.shipped, 0) AS BIGINT) AS shipped_units
FROM products p LEFT JOIN c ON c.product_id = p.id LEFT JOIN s ON s.seller_id = p.seller_id AND s.msku = p.sku"""

EXPORT_INVENTORY_SUMMARY_SQL = f"""WITH r AS ({_ROLL})
SELECT seller_id, month, count(*) AS row_count FROM r GROUP BY 1, 2"""

_CHANGES = ["in_transit", "receipts", "customer_shipments", "customer_returns", "vendor_returns", "warehouse_transfers",
            "found", "lost", "damaged", "disposed", "other_events"]

# Months from 2023 on are built one by one from the calendar, unlike in the job.
BACKFILL_INVENTORY_LEDGER_SQL = f"""
WITH s AS (SELECT DISTINCT ON (seller_id, month, fnsku, asin, msku, disposition) * FROM (
    SELECT row_id, seller_id, TRY_CAST(right(month_text, 4) || '-' || left(month_text, 2) || '-01' AS DATE) AS month, fnsku, asin, msku,
      CASE WHEN status = '販売可' THEN 'SELLABLE' WHEN status IN ('欠陥品・不良品', '欠陥品', '不良品') THEN 'DEFECTIVE' ELSE status END
        AS disposition, coalesce(starting_balance, 0) AS starting_balance,
      {' + '.join(f'coalesce({c}, 0)' for c in _CHANGES)} AS net_change, coalesce(ending_balance, 0) AS ending_balance
    FROM inventory_sheets WHERE regexp_full_match(month_text, '[0-9]{{2}}/[0-9]{{4}}')) WHERE month < DATE '2023-01-01'
  ORDER BY seller_id, month, fnsku, asin, msku, disposition, row_id DESC),
e AS (SELECT seller_id, fnsku, asin, msku, disposition, CAST(date_trunc('month', event_date) AS DATE) AS month,
        CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS q
      FROM inventory_events WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY ALL),
o AS (SELECT * FROM s WHERE month = DATE '2022-12-01'),
i AS (SELECT seller_id, fnsku, asin, msku, disposition FROM e UNION SELECT seller_id, fnsku, asin, msku, disposition FROM o),
g AS (SELECT i.*, CAST(m AS DATE) AS month FROM i, generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)),
r AS (SELECT g.*, e.q, coalesce(o.ending_balance, 0) + coalesce(sum(e.q) OVER (
        PARTITION BY g.seller_id, g.fnsku, g.asin, g.msku, g.disposition ORDER BY g.month), 0) AS ending
      FROM g LEFT JOIN e USING (seller_id, fnsku, asin, msku, disposition, month)
      LEFT JOIN o USING (seller_id, fnsku, asin, msku, disposition))
SELECT seller_id, month, fnsku, asin, msku, disposition, starting_balance, CAST(net_change AS BIGINT) AS net_change, ending_balance,
  'sheet' AS source FROM s
UNION ALL SELECT seller_id, month, fnsku, asin, msku, disposition, CAST(ending - coalesce(q, 0) AS BIGINT), coalesce(q, 0),
  CAST(ending AS BIGINT), 'events' FROM r WHERE q IS NOT NULL OR ending <> 0"""
