"""Plain SQL (DuckDB dialect) for the correction jobs."""

from ledgerloom.plans.journal_sql import text_date

APPEND_NEW_BANK_LINES_SQL = """
SELECT min(id) AS id, seller_id, bank, count(*) - 1 AS dropped
FROM bank_lines GROUP BY seller_id, bank, transaction_date, amount, description"""

RECLASSIFY_ACCOUNTS_SQL = """
SELECT id, account_id AS old_account_id,
  CASE WHEN account_id = 109 AND amount_foreign < 0 THEN 17 ELSE account_id END AS new_account_id
FROM agency_lines"""

CLAMP_DATES_SQL = f"""
SELECT id, CASE WHEN {text_date('journal_date')} < DATE '2022-01-01' THEN DATE '2022-01-01'
  ELSE {text_date('journal_date')} END AS journal_date FROM manual_entries"""

MERGE_TRANSFERS_SQL = """
WITH r AS (SELECT transfer_id FROM bank_lines WHERE transfer_id IS NOT NULL
           UNION ALL SELECT transfer_id FROM card_lines WHERE transfer_id IS NOT NULL
           UNION ALL SELECT transfer_id FROM agency_lines WHERE transfer_id IS NOT NULL),
c AS (SELECT t.id, t.seller_id, t.transfer_date, t.amount, count(r.transfer_id) AS n
      FROM transfers t LEFT JOIN r ON r.transfer_id = t.id GROUP BY 1, 2, 3, 4),
k AS (SELECT *, row_number() OVER w AS rk, first_value(id) OVER w AS survivor FROM c
      WINDOW w AS (PARTITION BY seller_id, transfer_date, amount ORDER BY n DESC, id))
SELECT id AS transfer_id, survivor AS merged_into, n AS relinked FROM k WHERE rk > 1"""
