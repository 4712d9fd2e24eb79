"""Plain SQL (DuckDB dialect) for the profitability jobs."""

from ledgerloom.plans.journal_sql import DISTINCT_LINES_SQL, SUMMARIZE_SETTLEMENTS_SQL, text_date
from ledgerloom.plans.statements_sql import PL_CONTRIBUTION_SQL

_RATIOS = """,
  CASE WHEN sales <> 0 THEN ad_cost / sales END AS tacos,
  CASE WHEN ad_sales <> 0 THEN ad_cost / ad_sales END AS acos,
  CASE WHEN sessions <> 0 THEN units / sessions END AS total_cvr,
  CASE WHEN clicks <> 0 THEN ad_units / clicks END AS ad_cvr,
  CASE WHEN organic_sessions <> 0 THEN organic_units / organic_sessions END AS organic_cvr,
  CASE WHEN clicks <> 0 THEN ad_cost / clicks END AS cpc"""

DAILY_PRODUCT_FACT_SQL = f"""
WITH a AS (SELECT seller_id, report_date, advertised_asin AS asin, sum(impressions) AS impressions,
             sum(clicks) AS clicks, CAST(sum(ad_cost) AS DOUBLE) AS ad_cost,
             CAST(sum(ad_sales_7d) AS DOUBLE) AS ad_sales, sum(ad_units_sold_7d) AS ad_units
           FROM ads GROUP BY 1, 2, 3),
p AS (SELECT seller_id, asin, min(name) AS product_name, min(id) AS product_id FROM products GROUP BY 1, 2),
t AS (
  SELECT t.seller_id, t.report_date, t.child_asin, t.parent_asin, coalesce(p.product_name, '') AS product_name,
    t.sessions, t.units_ordered AS units, CAST(t.ordered_product_sales AS DOUBLE) AS sales,
    CAST(coalesce(a.impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(a.clicks, 0) AS BIGINT) AS clicks,
    coalesce(a.ad_cost, 0.0) AS ad_cost, coalesce(a.ad_sales, 0.0) AS ad_sales,
    CAST(coalesce(a.ad_units, 0) AS BIGINT) AS ad_units,
    coalesce((SELECT arg_max(CAST(c.standard_cost AS DOUBLE), c.effective_start_date) FROM cost_history c
      WHERE c.product_id = p.product_id AND c.effective_start_date <= t.report_date
        AND coalesce(c.effective_end_date, DATE '9999-12-31') >= t.report_date), 0.0) AS unit_cost
  FROM traffic t LEFT JOIN a ON a.seller_id = t.seller_id AND a.report_date = t.report_date AND a.asin = t.child_asin
  LEFT JOIN p ON p.seller_id = t.seller_id AND p.asin = t.child_asin),
o AS (SELECT *, CAST(greatest(sessions - clicks, 0) AS BIGINT) AS organic_sessions,
        CAST(greatest(units - ad_units, 0) AS BIGINT) AS organic_units, greatest(sales - ad_sales, 0.0) AS organic_sales,
        units * unit_cost AS estimated_cogs, sales - units * unit_cost - ad_cost AS estimated_profit FROM t)
SELECT seller_id, report_date, child_asin, parent_asin, product_name, sessions, units, sales, impressions, clicks,
  ad_cost, ad_sales, ad_units, organic_sessions, organic_units, organic_sales, unit_cost, estimated_cogs,
  estimated_profit{_RATIOS}
FROM o"""

DAILY_PARENT_FACT_SQL = f"""
WITH d AS ({DAILY_PRODUCT_FACT_SQL}),
s AS (SELECT seller_id, report_date, parent_asin, min(product_name) AS product_name,
  CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(units) AS BIGINT) AS units, sum(sales) AS sales,
  CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, sum(ad_cost) AS ad_cost,
  sum(ad_sales) AS ad_sales, CAST(sum(ad_units) AS BIGINT) AS ad_units,
  CAST(sum(organic_sessions) AS BIGINT) AS organic_sessions, CAST(sum(organic_units) AS BIGINT) AS organic_units,
  sum(organic_sales) AS organic_sales, sum(estimated_cogs) AS estimated_cogs, sum(estimated_profit) AS estimated_profit
  FROM d GROUP BY 1, 2, 3)
SELECT *{_RATIOS} FROM s"""

NIGHTLY_PRODUCT_FACTS_SQL = DAILY_PARENT_FACT_SQL

MONTHLY_SKU_FACT_SQL = f"""
WITH l AS (SELECT * FROM {DISTINCT_LINES_SQL} x WHERE sku IS NOT NULL AND posted_date IS NOT NULL),
pv AS (
  SELECT seller_id, CAST(date_trunc('month', posted_date) AS DATE) AS month, sku,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'Order' AND amount_type = 'ItemPrice' AND amount_description = 'Principal' THEN quantity_purchased END), 0) AS BIGINT) AS qty,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'Order' AND amount_type = 'ItemPrice' AND amount_description = 'Principal' THEN amount END), 0) AS BIGINT) AS sales,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'Order' AND amount_type = 'ItemPrice' AND amount_description = 'Tax' THEN amount END), 0) AS BIGINT) AS tax,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'Order' AND amount_type = 'ItemFees' THEN amount END), 0) AS BIGINT) AS fees,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'Order' AND amount_type = 'Points' THEN amount END), 0) AS BIGINT) AS points,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'Order' AND amount_type = 'Promotion' THEN amount END), 0) AS BIGINT) AS promotions,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'Refund' THEN amount END), 0) AS BIGINT) AS refunds
  FROM l GROUP BY 1, 2, 3),
m AS (SELECT seller_id, asin, arg_min(sku, id) AS msku FROM products GROUP BY 1, 2),
ac AS (SELECT a.seller_id, CAST(date_trunc('month', a.report_date) AS DATE) AS month,
         coalesce(m.msku, a.advertised_sku) AS sku, CAST(sum(a.ad_cost) AS DOUBLE) AS ad_cost
       FROM ads a LEFT JOIN m ON m.seller_id = a.seller_id AND m.asin = a.advertised_asin GROUP BY 1, 2, 3),
uc AS (SELECT pv.seller_id, pv.month, pv.sku,
         arg_max(CAST(c.standard_cost AS DOUBLE), (c.effective_start_date, p.id)) AS unit_cost
       FROM pv JOIN products p ON p.seller_id = pv.seller_id AND p.sku = pv.sku
       JOIN cost_history c ON c.product_id = p.id
        AND date_trunc('month', c.effective_start_date) <= pv.month
        AND date_trunc('month', coalesce(c.effective_end_date, DATE '9999-12-31')) >= pv.month
       GROUP BY 1, 2, 3),
x AS (SELECT pv.*, coalesce(ac.ad_cost, 0.0) AS ad_cost, coalesce(uc.unit_cost, 0.0) AS unit_cost
      FROM pv LEFT JOIN ac USING (seller_id, month, sku) LEFT JOIN uc USING (seller_id, month, sku))
SELECT seller_id, month, sku, qty, sales, tax, fees, points, promotions, refunds, ad_cost, unit_cost,
  sales - qty * unit_cost AS gross_profit, sales - qty * unit_cost + fees AS gross_profit_after_fees,
  sales - qty * unit_cost + fees + points + promotions - ad_cost AS net_profit,
  sales - qty * unit_cost + fees + points + promotions - ad_cost + refunds AS net_profit_after_refund
FROM x WHERE qty > 0 OR sales <> 0"""

CHECK_JOIN_INTEGRITY_SQL = """
SELECT seller_id, 'duplicate_asin' AS "check", asin, count(*) AS n FROM products GROUP BY 1, 3 HAVING count(*) > 1
UNION ALL
SELECT t.seller_id, 'no_product', t.child_asin, count(*) FROM traffic t
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.seller_id = t.seller_id AND p.asin = t.child_asin) GROUP BY 1, 3
UNION ALL
SELECT seller_id, 'no_cost', asin, count(*) FROM products p
WHERE NOT EXISTS (SELECT 1 FROM cost_history c WHERE c.product_id = p.id) GROUP BY 1, 3"""

EXPLAIN_PROFIT_CHANGE_SQL = f"""
WITH f AS ({MONTHLY_SKU_FACT_SQL}),
v AS (SELECT seller_id, month, sku, CAST(qty AS DOUBLE) AS q, net_profit_after_refund AS p, sales AS s, qty * unit_cost AS c,
        fees + points + promotions AS e, ad_cost AS a, refunds AS r FROM f),
k AS (SELECT seller_id, month, sku FROM v UNION SELECT seller_id, CAST(month + INTERVAL 1 MONTH AS DATE), sku FROM v),
x AS (SELECT k.*, coalesce(v.q, 0) AS q1, coalesce(v.p, 0) AS p1, coalesce(v.s, 0) AS s1, coalesce(v.c, 0) AS c1,
        coalesce(v.e, 0) AS e1, coalesce(v.a, 0) AS a1, coalesce(v.r, 0) AS r1,
        coalesce(o.q, 0) AS q0, coalesce(o.p, 0) AS p0, coalesce(o.s, 0) AS s0, coalesce(o.c, 0) AS c0,
        coalesce(o.e, 0) AS e0, coalesce(o.a, 0) AS a0, coalesce(o.r, 0) AS r0
      FROM k LEFT JOIN v USING (seller_id, month, sku)
      LEFT JOIN v o ON o.seller_id = k.seller_id AND o.sku = k.sku AND o.month = k.month - INTERVAL 1 MONTH
      WHERE (k.seller_id, k.month) IN (SELECT (seller_id, month) FROM v))
SELECT seller_id, month, sku, round(p1 - p0, 6) AS profit_change,
  round(CASE WHEN q0 = 0 THEN p1 - p0 ELSE p0 * q1 / q0 - p0 END, 6) AS volume_effect,
  round(CASE WHEN q0 = 0 THEN 0 ELSE s1 - s0 * q1 / q0 END, 6) AS price_effect,
  round(CASE WHEN q0 = 0 THEN 0 ELSE c0 * q1 / q0 - c1 END, 6) AS cost_effect,
  round(CASE WHEN q0 = 0 THEN 0 ELSE e1 - e0 * q1 / q0 END, 6) AS fee_effect,
  round(CASE WHEN q0 = 0 THEN 0 ELSE a0 * q1 / q0 - a1 END, 6) AS ad_effect,
  round(CASE WHEN q0 = 0 THEN 0 ELSE r1 - r0 * q1 / q0 END, 6) AS refund_effect
FROM x"""

SALES_BY_CHANNEL_SQL = f"""
WITH o AS (SELECT seller_id, {text_date('entry_date')} AS d, coalesce(nullif(upper(trim(marketplace)), ''), 'UNKNOWN') AS channel,
             CASE WHEN entry_type = '販売売上' THEN abs(amount) ELSE -abs(amount) END AS s
           FROM other_entries WHERE feed = 'channel_sales' AND amount IS NOT NULL),
u AS (SELECT seller_id, booking_date AS d, 'MARKETPLACE' AS channel, sales_product + sales_shipping + sales_refunds AS s
      FROM ({SUMMARIZE_SETTLEMENTS_SQL}) UNION ALL SELECT * FROM o WHERE d IS NOT NULL),
g AS (SELECT seller_id, CAST(date_trunc('month', d) AS DATE) AS month, channel, CAST(sum(s) AS BIGINT) AS sales FROM u GROUP BY 1, 2, 3)
SELECT *, sales / nullif(CAST(sum(sales) OVER (PARTITION BY seller_id, month) AS DOUBLE), 0) AS share FROM g"""

BRIDGE_SKU_PROFIT_SQL = f"""
WITH f AS (SELECT seller_id, month, sum(net_profit_after_refund) AS p, sum(qty * unit_cost) AS c, sum(ad_cost) AS a,
             sum(sales + fees + points + promotions + refunds) AS s FROM ({MONTHLY_SKU_FACT_SQL}) GROUP BY 1, 2),
l AS (SELECT *, CASE account_name WHEN 'purchases' THEN 'g' WHEN 'advertising' THEN 'a' ELSE
        CASE WHEN source_table = 'settlement' THEN 's' ELSE 'o' END END AS part FROM ({PL_CONTRIBUTION_SQL})),
j AS (SELECT seller_id, CAST(date_trunc('month', journal_date) AS DATE) AS month, sum(pl_contribution) AS b,
        coalesce(sum(pl_contribution) FILTER (part = 'g'), 0) AS g, coalesce(sum(pl_contribution) FILTER (part = 'a'), 0) AS ads,
        coalesce(sum(pl_contribution) FILTER (part = 's'), 0) AS st, coalesce(sum(pl_contribution) FILTER (part = 'o'), 0) AS o
      FROM l WHERE pl_contribution IS NOT NULL AND journal_date IS NOT NULL GROUP BY 1, 2)
SELECT seller_id, month, round(coalesce(p, 0), 4) AS sku_profit, CAST(coalesce(st, 0) - coalesce(s, 0) AS BIGINT) AS settlement_effect,
  round(CAST(coalesce(c, 0) + coalesce(g, 0) AS DOUBLE), 4) AS goods_cost_effect,
  round(CAST(coalesce(a, 0) + coalesce(ads, 0) AS DOUBLE), 4) AS ad_effect,
  CAST(coalesce(o, 0) AS BIGINT) AS overhead, CAST(coalesce(b, 0) AS BIGINT) AS book_profit
FROM f FULL JOIN j USING (seller_id, month)"""
