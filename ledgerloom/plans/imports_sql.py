"""Plain SQL (DuckDB dialect) for the import jobs."""

from ledgerloom.plans.journal_sql import text_date

LOAD_BANK_STATEMENTS_SQL = f"""
WITH t AS (SELECT *, nullif(trim(op_year), '') || '-' || nullif(trim(op_month), '') || '-' || nullif(trim(op_day), '') AS day,
             nullif(trim(deposit), '') AS dep, nullif(trim(withdrawal), '') AS wd FROM landed_rows WHERE file_kind = 'bank_b'),
l AS (SELECT row_id, seller_id, {text_date('day')} AS d, description,
             coalesce(TRY_CAST(dep AS BIGINT), -TRY_CAST(wd AS BIGINT), 0) AS amount,
             {text_date('day')} IS NULL OR coalesce(NOT regexp_matches(dep, '^[0-9]+$'), false)
               OR coalesce(NOT regexp_matches(wd, '^[0-9]+$'), false) AS bad FROM t),
s AS (SELECT *, CASE WHEN bad THEN 'rejected'
        WHEN EXISTS (SELECT 1 FROM bank_lines b WHERE b.bank = 'bank_b' AND b.seller_id = l.seller_id
          AND {text_date('b.transaction_date')} = l.d AND b.amount = l.amount
          AND b.description IS NOT DISTINCT FROM l.description) THEN 'exists'
        WHEN row_id = min(row_id) OVER (PARTITION BY bad, seller_id, d, amount, description) THEN 'added'
        ELSE 'repeated' END AS status FROM l)
SELECT row_id, CASE WHEN status = 'added' THEN (SELECT max(id) FROM bank_lines)
         + row_number() OVER (PARTITION BY status ORDER BY row_id) END AS new_id,
  CASE WHEN NOT bad THEN d END AS transaction_date, CASE WHEN NOT bad THEN amount END AS amount, status FROM s"""

MERGE_OWNER_CONTRIBUTIONS_SQL = """
WITH o AS (SELECT * FROM other_entries WHERE feed = 'owner_contribution'),
s AS (SELECT *, CASE WHEN account_id IS NULL THEN 'incomplete'
        WHEN EXISTS (SELECT 1 FROM manual_entries m WHERE m.seller_id = o.seller_id AND m.credit_account_id = 80
          AND m.debit_account_id = o.account_id AND m.journal_date IS NOT DISTINCT FROM o.entry_date
          AND m.amount IS NOT DISTINCT FROM o.amount) THEN 'exists'
        WHEN id = min(id) OVER (PARTITION BY seller_id, entry_date, amount, account_id) THEN 'added'
        ELSE 'repeated' END AS status FROM o)
SELECT id, CASE WHEN status = 'added' THEN (SELECT max(id) FROM manual_entries)
         + row_number() OVER (PARTITION BY status ORDER BY id) END AS new_id, status FROM s"""
