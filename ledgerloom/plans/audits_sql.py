"""Plain SQL (DuckDB dialect) for the audit jobs."""

from ledgerloom.plans.journal_sql import text_date, yen

LINK_STATUS_SQL = """
WITH l AS (
  SELECT seller_id, bank AS feed, CAST(amount AS DOUBLE) AS amount, account_id, transfer_id FROM bank_lines
  UNION ALL SELECT seller_id, 'card', CAST(usage_amount AS DOUBLE), account_id, transfer_id FROM card_lines
  UNION ALL SELECT seller_id, 'agency', CAST(amount_foreign AS DOUBLE), account_id, transfer_id FROM agency_lines)
SELECT seller_id, feed, CASE WHEN transfer_id IS NOT NULL THEN 'linked' WHEN account_id IS NOT NULL THEN 'categorised'
  ELSE 'unclassified' END AS status, count(*) AS lines, sum(amount) AS total
FROM l GROUP BY 1, 2, 3"""

CHECK_TRANSFER_AMOUNTS_SQL = f"""
WITH v AS (
  SELECT transfer_id, abs(amount) AS value FROM bank_lines WHERE transfer_id IS NOT NULL
  UNION ALL SELECT transfer_id, abs({yen('amount_foreign', 'exchange_rate')}) FROM agency_lines WHERE transfer_id IS NOT NULL
  UNION ALL SELECT transfer_id, abs(sum(usage_amount)) FROM card_lines WHERE transfer_id IS NOT NULL GROUP BY 1),
c AS (SELECT t.id AS transfer_id, t.seller_id, t.amount, count(v.value) AS links,
        bool_and(v.value = t.amount) AS all_eq
      FROM transfers t LEFT JOIN v ON v.transfer_id = t.id GROUP BY 1, 2, 3)
SELECT transfer_id, seller_id, amount, links,
  CASE WHEN links = 0 THEN 'no_link' WHEN all_eq THEN 'matched' WHEN links = 1 THEN 'single_link_mismatch'
       ELSE 'mismatch' END AS outcome
FROM c"""

ORPHAN_TRANSFERS_SQL = """
WITH r AS (SELECT transfer_id FROM bank_lines WHERE transfer_id IS NOT NULL
           UNION ALL SELECT transfer_id FROM card_lines WHERE transfer_id IS NOT NULL
           UNION ALL SELECT transfer_id FROM agency_lines WHERE transfer_id IS NOT NULL),
c AS (SELECT t.id AS transfer_id, t.seller_id, count(r.transfer_id) AS "references"
      FROM transfers t LEFT JOIN r ON r.transfer_id = t.id GROUP BY 1, 2)
SELECT * FROM c WHERE "references" < 2"""

FEED_COVERAGE_SQL = f"""
WITH d AS (
  SELECT seller_id, bank AS feed, {text_date('transaction_date')} AS dt FROM bank_lines
  UNION ALL SELECT seller_id, 'card', {text_date('usage_date')} FROM card_lines
  UNION ALL SELECT seller_id, 'agency', {text_date('transaction_date')} FROM agency_lines
  UNION ALL SELECT seller_id, 'settlement', posted_date FROM settlement_lines
  UNION ALL SELECT seller_id, 'traffic', report_date FROM traffic
  UNION ALL SELECT seller_id, 'inventory', event_date FROM inventory_events),
g AS (SELECT seller_id, feed, min(dt) AS first_date, max(dt) AS last_date, count(*) AS rows FROM d GROUP BY 1, 2),
present AS (SELECT DISTINCT seller_id, feed, CAST(date_trunc('month', dt) AS DATE) AS m FROM d WHERE dt IS NOT NULL),
spine AS (SELECT seller_id, feed, CAST(unnest(generate_series(CAST(date_trunc('month', first_date) AS DATE),
            CAST(date_trunc('month', last_date) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS m FROM g WHERE first_date IS NOT NULL),
miss AS (SELECT s.seller_id, s.feed, list(s.m ORDER BY s.m) AS missing FROM spine s
         WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.seller_id = s.seller_id AND p.feed = s.feed AND p.m = s.m)
         GROUP BY 1, 2)
SELECT g.seller_id, g.feed, g.first_date, g.last_date, g.rows, coalesce(miss.missing, []) AS missing_months
FROM g LEFT JOIN miss USING (seller_id, feed)"""

_kw = lambda cols: " OR ".join(f"coalesce({c} ILIKE '%CLOUDNEST%', false)" for c in cols)

KEYWORD_SEARCH_SQL = f"""
SELECT 'bank_lines' AS table_name, CAST(year({text_date('transaction_date')}) AS INTEGER) AS year, count(*) AS hits,
  CAST(round(sum(amount), 0) AS BIGINT) AS amount FROM bank_lines WHERE {_kw(['description'])} GROUP BY 1, 2
UNION ALL
SELECT 'card_lines', CAST(year({text_date('usage_date')}) AS INTEGER), count(*), CAST(round(sum(usage_amount), 0) AS BIGINT)
FROM card_lines WHERE {_kw(['description', 'merchant_name'])} GROUP BY 1, 2
UNION ALL
SELECT 'agency_lines', CAST(year({text_date('transaction_date')}) AS INTEGER), count(*), CAST(round(sum(amount_foreign), 0) AS BIGINT)
FROM agency_lines WHERE {_kw(['memo', 'cost_category'])} GROUP BY 1, 2
UNION ALL
SELECT 'manual_entries', CAST(year({text_date('journal_date')}) AS INTEGER), count(*), CAST(round(sum(amount), 0) AS BIGINT)
FROM manual_entries WHERE {_kw(['description'])} GROUP BY 1, 2"""
