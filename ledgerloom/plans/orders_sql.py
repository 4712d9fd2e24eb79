"""Plain SQL (DuckDB dialect) for the purchase order jobs."""

from ledgerloom.plans.journal_sql import text_date

FILL_PURCHASE_ORDERS_SQL = f"""
WITH o AS (SELECT *, {text_date('order_date')} AS d FROM purchase_order_lines WHERE sku IS NOT NULL AND quantity > 0),
r AS (SELECT seller_id, msku, event_date, sum(sum(coalesce(quantity, 0))) OVER (
        PARTITION BY seller_id, msku ORDER BY event_date) AS so_far
      FROM inventory_events WHERE event_type = 'Receipts' GROUP BY 1, 2, 3),
t AS (SELECT seller_id, msku, sum(coalesce(quantity, 0)) AS total FROM inventory_events
      WHERE event_type = 'Receipts' GROUP BY 1, 2),
n AS (SELECT o.*, sum(quantity) OVER (PARTITION BY seller_id, sku ORDER BY d NULLS LAST, id ROWS UNBOUNDED PRECEDING) AS upto
      FROM o),
f AS (SELECT n.*, CAST(least(greatest(coalesce(t.total, 0) - (upto - quantity), 0), quantity) AS BIGINT) AS got
      FROM n LEFT JOIN t ON t.seller_id = n.seller_id AND t.msku = n.sku)
SELECT id, seller_id, sku, quantity, got AS received_quantity, quantity - got AS open_quantity,
  CASE WHEN got = quantity THEN (SELECT min(event_date) FROM r
    WHERE r.seller_id = f.seller_id AND r.msku = f.sku AND r.so_far >= f.upto) END AS filled_on
FROM f"""

RENEW_STANDARD_COSTS_SQL = f"""
WITH p AS (SELECT seller_id, sku, CAST(sum(quantity * unit_price) AS DOUBLE) / sum(quantity) AS price
           FROM purchase_order_lines WHERE item_kind = '商品本体' AND quantity > 0 AND unit_price IS NOT NULL
             AND year({text_date('order_date')}) = 2025 GROUP BY 1, 2),
a AS (SELECT *, {text_date('transaction_date')} AS d FROM agency_lines WHERE year({text_date('transaction_date')}) = 2025),
s AS (SELECT seller_id, CAST(sum(amount_foreign) FILTER (transfer_id IS NOT NULL) AS DOUBLE) AS funded,
             CAST(-sum(amount_foreign) FILTER (cost_category = '商品代金') AS DOUBLE) AS goods FROM a GROUP BY 1),
r AS (SELECT DISTINCT ON (seller_id) seller_id, CAST(exchange_rate AS DOUBLE) AS rate FROM a
      WHERE transfer_id IS NOT NULL AND exchange_rate IS NOT NULL ORDER BY seller_id, d DESC, id DESC),
c AS (SELECT q.id AS product_id, price * rate * funded / goods AS cost
      FROM p JOIN s USING (seller_id) JOIN r USING (seller_id) JOIN products q ON q.seller_id = p.seller_id AND q.sku = p.sku
      WHERE price > 0 AND rate > 0 AND funded > 0 AND goods > 0)
SELECT h.product_id, effective_start_date,
  CASE WHEN c.cost IS NOT NULL AND effective_start_date < DATE '2026-01-01'
         AND coalesce(effective_end_date, DATE '9999-12-31') >= DATE '2026-01-01' THEN DATE '2025-12-31'
       ELSE effective_end_date END AS effective_end_date,
  CAST(standard_cost AS DOUBLE) AS standard_cost,
  CASE WHEN c.cost IS NOT NULL AND effective_start_date < DATE '2026-01-01'
         AND coalesce(effective_end_date, DATE '9999-12-31') >= DATE '2026-01-01' THEN 'closed' ELSE 'kept' END AS action
FROM cost_history h LEFT JOIN c ON c.product_id = h.product_id
WHERE NOT (c.cost IS NOT NULL AND effective_start_date = DATE '2026-01-01')
UNION ALL
SELECT product_id, DATE '2026-01-01', (SELECT min(effective_start_date) - 1 FROM cost_history h
  WHERE h.product_id = c.product_id AND effective_start_date > DATE '2026-01-01')::DATE, cost, 'new' FROM c"""
