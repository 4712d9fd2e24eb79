"""Plain SQL (DuckDB dialect) for the reconciliation jobs."""

from ledgerloom.plans.journal_sql import LEG_COLUMNS, post_bank_lines_sql, text_date
from ledgerloom.plans.statements_sql import NET_INCOME_BY_YEAR_SQL

_SIDES = f"""
d AS (SELECT *, {text_date('transaction_date')} AS dt FROM bank_lines),
a AS (SELECT * FROM d WHERE bank = 'bank_a' AND account_id = 8 AND dt IS NOT NULL AND amount IS NOT NULL),
b AS (SELECT * FROM d WHERE bank = 'bank_b' AND account_id = 6 AND dt IS NOT NULL AND amount IS NOT NULL)"""

RECONCILE_PERIODS_SQL = f"""
WITH {_SIDES},
x AS (SELECT seller_id, CAST(date_trunc('month', dt) AS DATE) AS month, -sum(amount) AS o FROM a GROUP BY 1, 2),
y AS (SELECT seller_id, CAST(date_trunc('month', dt) AS DATE) AS month, sum(amount) AS i FROM b GROUP BY 1, 2)
SELECT coalesce(x.seller_id, y.seller_id) AS seller_id, coalesce(x.month, y.month) AS month,
  CAST(coalesce(o, 0) AS BIGINT) AS bank_a_out, CAST(coalesce(i, 0) AS BIGINT) AS bank_b_in,
  CAST(coalesce(o, 0) - coalesce(i, 0) AS BIGINT) AS difference
FROM x FULL JOIN y ON x.seller_id = y.seller_id AND x.month = y.month"""

UNMATCHED_ITEMS_SQL = f"""
WITH p AS ({RECONCILE_PERIODS_SQL}), {_SIDES},
ca AS (SELECT seller_id, CAST(date_trunc('month', dt) AS DATE) AS month, abs(amount) AS amount, count(*) AS n FROM a GROUP BY 1, 2, 3),
cb AS (SELECT seller_id, CAST(date_trunc('month', dt) AS DATE) AS month, abs(amount) AS amount, count(*) AS n FROM b GROUP BY 1, 2, 3),
j AS (SELECT coalesce(ca.seller_id, cb.seller_id) AS seller_id, coalesce(ca.month, cb.month) AS month,
        coalesce(ca.amount, cb.amount) AS amount, coalesce(ca.n, 0) AS na, coalesce(cb.n, 0) AS nb
      FROM ca FULL JOIN cb ON ca.seller_id = cb.seller_id AND ca.month = cb.month AND ca.amount = cb.amount),
k AS (SELECT j.* FROM j JOIN p ON p.seller_id = j.seller_id AND p.month = j.month WHERE p.difference <> 0)
SELECT seller_id, month, 'bank_a' AS side, CAST(amount AS BIGINT) AS amount, CAST(na - nb AS BIGINT) AS count FROM k WHERE na > nb
UNION ALL
SELECT seller_id, month, 'bank_b', CAST(amount AS BIGINT), CAST(nb - na AS BIGINT) FROM k WHERE nb > na"""

RECONCILE_CARD_BILLING_SQL = """
WITH c AS (SELECT transfer_id, max(seller_id) AS seller_id, CAST(coalesce(sum(-usage_amount), 0) AS BIGINT) AS card_total
           FROM card_lines WHERE transfer_id IS NOT NULL GROUP BY 1),
b AS (SELECT transfer_id, CAST(sum(-amount) AS BIGINT) AS bank_debit FROM bank_lines WHERE transfer_id IS NOT NULL GROUP BY 1)
SELECT c.seller_id, c.transfer_id, c.card_total, b.bank_debit,
  CASE WHEN b.bank_debit > 0 THEN 'bank' ELSE 'transfer' END AS source,
  CAST(CASE WHEN b.bank_debit > 0 THEN b.bank_debit ELSE coalesce(t.amount, 0) END AS BIGINT) AS paid,
  CAST(c.card_total - CASE WHEN b.bank_debit > 0 THEN b.bank_debit ELSE coalesce(t.amount, 0) END AS BIGINT) AS residual
FROM c LEFT JOIN b USING (transfer_id) LEFT JOIN transfers t ON t.id = c.transfer_id"""

_BEFORE = post_bank_lines_sql("(bank = 'bank_a' AND account_id IN (3, 5, 6, 7, 8, 70)) "
                              "OR (bank = 'bank_b' AND account_id IN (5, 6))")
_AFTER = post_bank_lines_sql()

DIFF_JOURNALS_SQL = f"""
WITH b0 AS ({_BEFORE}), b1 AS ({_AFTER}),
t0 AS (SELECT seller_id, source_table, account_name,
         coalesce(sum(CASE WHEN entry_side = 'debit' THEN amount_jpy END), 0) AS d,
         coalesce(sum(CASE WHEN entry_side = 'credit' THEN amount_jpy END), 0) AS c, count(*) AS n FROM b0 GROUP BY 1, 2, 3),
t1 AS (SELECT seller_id, source_table, account_name,
         coalesce(sum(CASE WHEN entry_side = 'debit' THEN amount_jpy END), 0) AS d,
         coalesce(sum(CASE WHEN entry_side = 'credit' THEN amount_jpy END), 0) AS c, count(*) AS n FROM b1 GROUP BY 1, 2, 3)
SELECT coalesce(t1.seller_id, t0.seller_id) AS seller_id, coalesce(t1.source_table, t0.source_table) AS source_table,
  coalesce(t1.account_name, t0.account_name) AS account_name,
  CAST(coalesce(t1.d, 0) - coalesce(t0.d, 0) AS BIGINT) AS debit_change,
  CAST(coalesce(t1.c, 0) - coalesce(t0.c, 0) AS BIGINT) AS credit_change,
  CAST(coalesce(t1.n, 0) - coalesce(t0.n, 0) AS BIGINT) AS legs_change
FROM t0 FULL JOIN t1 ON t0.seller_id = t1.seller_id AND t0.source_table = t1.source_table
  AND t0.account_name IS NOT DISTINCT FROM t1.account_name"""

FILTER_IMPACT_SQL = """
WITH f AS (SELECT seller_id, usage_amount, transfer_id IS NULL AS o, NOT coalesce(is_transfer, false) AS n FROM card_lines)
SELECT seller_id, count(*) FILTER (WHERE o AND n) AS kept, count(*) FILTER (WHERE o AND NOT n) AS lost,
  count(*) FILTER (WHERE NOT o AND n) AS gained,
  CAST(coalesce(sum(usage_amount) FILTER (WHERE o AND n), 0) AS BIGINT) AS kept_amount,
  CAST(coalesce(sum(usage_amount) FILTER (WHERE o AND NOT n), 0) AS BIGINT) AS lost_amount,
  CAST(coalesce(sum(usage_amount) FILTER (WHERE NOT o AND n), 0) AS BIGINT) AS gained_amount
FROM f GROUP BY 1"""

FIND_PAYOUT_RECEIPTS_SQL = f"""
WITH p AS (SELECT seller_id, id, abs(amount) AS amount, {text_date('entry_date')} AS d FROM other_entries
           WHERE feed = 'marketplace_statement' AND entry_type = 'DEPOSIT' AND transfer_id IS NULL),
b AS (SELECT seller_id, id, amount, {text_date('transaction_date')} AS d FROM bank_lines WHERE amount > 0)
SELECT p.seller_id, p.id AS payout_id, b.id AS bank_id, b.amount - p.amount AS amount_gap, CAST(b.d - p.d AS INTEGER) AS day_gap
FROM p LEFT JOIN b ON b.seller_id = p.seller_id AND abs(b.amount - p.amount) <= 1 AND abs(b.d - p.d) <= 7"""


def _closing(kind: str) -> str:
    return f"""
SELECT seller_id, fiscal_year, account_label,
  CAST(arg_max(replace(trim(balance), ',', ''), row_id) AS BIGINT) AS closing_balance, max(row_id) AS line_no
FROM landed_rows WHERE file_kind = '{kind}' AND fiscal_year IS NOT NULL AND account_label <> ''
  AND regexp_full_match(trim(replace(balance, ',', '')), '-?[0-9]+') GROUP BY 1, 2, 3"""


EXTERNAL_CLOSING_BALANCES_SQL = _closing("ledger")

COMPARE_NET_INCOME_SQL = f"""
WITH l AS (SELECT seller_id, fiscal_year, CAST(sum(CASE WHEN account_label IN ('sales', 'sundry income') THEN closing_balance
             ELSE -closing_balance END) AS BIGINT) AS ledger_income FROM ({EXTERNAL_CLOSING_BALANCES_SQL})
           WHERE account_label NOT IN ('ordinary deposits', 'agent deposits', 'receivables', 'merchandise', 'startup cost',
             'payables', 'owner money') GROUP BY 1, 2),
t AS (SELECT seller_id, fiscal_year, closing_balance AS filed_income FROM ({_closing('tax_return')})
      WHERE account_label = 'net_income'),
b AS (SELECT seller_id, fiscal_year, net_income AS book_income FROM ({NET_INCOME_BY_YEAR_SQL}))
SELECT seller_id, fiscal_year, book_income, ledger_income, filed_income, book_income - ledger_income AS ledger_difference,
  book_income - filed_income AS filed_difference
FROM (l FULL JOIN t USING (seller_id, fiscal_year)) LEFT JOIN b USING (seller_id, fiscal_year)"""

MATCH_PASSES_SQL = f"""
WITH l AS (SELECT seller_id, id, {text_date('usage_date')} AS date, -usage_amount AS amount FROM card_lines
           WHERE usage_amount < 0 AND {text_date('usage_date')} IS NOT NULL),
r AS (SELECT seller_id, id, {text_date('entry_date')} AS date, amount FROM other_entries
      WHERE feed = 'card_issuer' AND amount > 0 AND {text_date('entry_date')} IS NOT NULL),
l1 AS (SELECT *, row_number() OVER (PARTITION BY seller_id, date, amount ORDER BY id) AS k FROM l),
r1 AS (SELECT *, row_number() OVER (PARTITION BY seller_id, date, amount ORDER BY id) AS k FROM r),
p1 AS (SELECT l1.id AS left_id, r1.id AS right_id FROM l1 JOIN r1
       ON l1.seller_id = r1.seller_id AND l1.date = r1.date AND l1.amount = r1.amount AND l1.k = r1.k),
l2 AS (SELECT *, row_number() OVER (PARTITION BY seller_id, amount ORDER BY date, id) AS k
       FROM l WHERE id NOT IN (SELECT left_id FROM p1)),
r2 AS (SELECT *, row_number() OVER (PARTITION BY seller_id, amount ORDER BY date, id) AS k
       FROM r WHERE id NOT IN (SELECT right_id FROM p1)),
p2 AS (SELECT l2.id AS left_id, r2.id AS right_id FROM l2 JOIN r2
       ON l2.seller_id = r2.seller_id AND l2.amount = r2.amount AND l2.k = r2.k)
SELECT l.seller_id, l.id AS card_id, coalesce(p1.right_id, p2.right_id) AS statement_id,
  CASE WHEN p1.left_id IS NOT NULL THEN 'exact' WHEN p2.left_id IS NOT NULL THEN 'fuzzy' ELSE 'unmatched' END AS pass
FROM l LEFT JOIN p1 ON p1.left_id = l.id LEFT JOIN p2 ON p2.left_id = l.id"""
