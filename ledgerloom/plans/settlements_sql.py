"""Plain SQL (DuckDB dialect) for the settlement jobs."""

from ledgerloom.plans.journal_sql import (BUCKETS, DISTINCT_LINES_SQL, SUMMARIZE_SETTLEMENTS_SQL,
                                          text_date)

SETTLEMENT_REPORT_SQL = f"""
SELECT seller_id, settlement_id, min(posted_date) AS first_posted, max(posted_date) AS last_posted,
  count(*) AS lines, count(DISTINCT sku) AS skus, CAST(sum(amount) AS BIGINT) AS net,
  CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS BIGINT) AS expenses,
  sum(amount) < 0 AS shortfall
FROM {DISTINCT_LINES_SQL} l GROUP BY 1, 2"""

_profit = " + ".join(b for b in BUCKETS if b not in ("reserve_withheld", "reserve_released"))

CUTOFF_IMPACT_SQL = f"""
WITH s AS ({SUMMARIZE_SETTLEMENTS_SQL})
SELECT seller_id, settlement_id, CAST(date_trunc('month', settlement_end_date) AS DATE) AS end_month,
  CAST(date_trunc('month', deposit_date) AS DATE) AS deposit_month, CAST({_profit} AS BIGINT) AS profit,
  year(settlement_end_date) <> year(deposit_date) AS crosses_year
FROM s WHERE date_trunc('month', settlement_end_date) <> date_trunc('month', deposit_date)"""

_nonzero = " + ".join(f"CASE WHEN {b} <> 0 THEN 1 ELSE 0 END" for b in BUCKETS)
_bucket_total = " + ".join(BUCKETS)

RECONCILE_SETTLEMENTS_SQL = f"""
WITH s AS ({SUMMARIZE_SETTLEMENTS_SQL}),
b AS (SELECT seller_id, amount, {text_date('transaction_date')} AS d FROM bank_lines),
r AS (SELECT seller_id, settlement_id, net_amount_check AS raw_total, deposit_date,
        CASE WHEN ({_nonzero}) > 0 THEN CAST({_bucket_total} AS BIGINT) END AS journal_net FROM s),
c AS (SELECT r.*, (SELECT count(*) FROM b WHERE b.seller_id = r.seller_id AND b.amount = r.raw_total
        AND b.d IS NOT NULL AND b.d >= r.deposit_date AND b.d <= r.deposit_date + INTERVAL 14 DAY) AS candidates FROM r),
j AS (SELECT *, CASE WHEN journal_net IS NULL THEN 'missing' WHEN journal_net = raw_total THEN 'equal' ELSE 'differs' END AS journal_status FROM c)
SELECT seller_id, settlement_id, raw_total, journal_net, journal_status, candidates,
  CASE WHEN raw_total <= 0 THEN 'negative' WHEN candidates > 0 AND journal_status = 'equal' THEN 'received'
       WHEN candidates > 0 THEN 'differs' ELSE 'unpaid' END AS bank_status
FROM j"""

UNLINKED_EXPOSURE_SQL = f"""
WITH p AS (SELECT *, CAST(regexp_extract(description, '^MKTPL PAYOUT ([0-9]+)$', 1) AS BIGINT) AS sid
           FROM bank_lines WHERE regexp_matches(description, '^MKTPL PAYOUT ([0-9]+)$')),
t AS (SELECT seller_id, settlement_id, CAST(sum(amount) AS BIGINT) AS total FROM {DISTINCT_LINES_SQL} l GROUP BY 1, 2)
SELECT seller_id, 'uncategorised_payout' AS kind, id AS ref_id, CAST(amount AS BIGINT) AS amount FROM p WHERE account_id IS NULL
UNION ALL
SELECT seller_id, 'no_payout', settlement_id, total FROM t
WHERE total > 0 AND NOT EXISTS (SELECT 1 FROM p WHERE p.seller_id = t.seller_id AND p.sid = t.settlement_id)"""
