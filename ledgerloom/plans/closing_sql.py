"""Plain SQL (DuckDB dialect) for the closing jobs."""

from ledgerloom.plans.journal_sql import JOURNAL_SQL, SUMMARIZE_SETTLEMENTS_SQL, VALUE_INVENTORY_SQL, text_date
from ledgerloom.plans.settlements_sql import RECONCILE_SETTLEMENTS_SQL
from ledgerloom.plans.statements_sql import MONTHLY_PL_SQL, PL_CONTRIBUTION_SQL

MONTHLY_CLOSE_SQL = f"""
WITH t AS (SELECT seller_id, {text_date('transaction_date')} AS d, account_id, transfer_id FROM bank_lines
  UNION ALL SELECT seller_id, {text_date('usage_date')}, account_id, transfer_id FROM card_lines
  UNION ALL SELECT seller_id, {text_date('transaction_date')}, account_id, transfer_id FROM agency_lines),
l AS (SELECT seller_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS lines,
        count(*) FILTER (account_id IS NULL AND transfer_id IS NULL) AS open_lines FROM t WHERE d IS NOT NULL GROUP BY 1, 2),
s AS (SELECT x.seller_id, CAST(date_trunc('month', deposit_date) AS DATE) AS month, count(*) AS settlements,
        count(*) FILTER (bank_status = 'unpaid') AS unpaid_settlements
      FROM ({SUMMARIZE_SETTLEMENTS_SQL}) x JOIN ({RECONCILE_SETTLEMENTS_SQL}) r USING (seller_id, settlement_id) GROUP BY 1, 2)
SELECT seller_id, month, coalesce(lines, 0) AS lines, coalesce(open_lines, 0) AS open_lines,
  coalesce(settlements, 0) AS settlements, coalesce(unpaid_settlements, 0) AS unpaid_settlements,
  coalesce(revenue, 0) AS revenue, coalesce(expense, 0) AS expense, coalesce(profit, 0) AS profit,
  CASE WHEN open_lines > 0 OR unpaid_settlements > 0 THEN 'open' ELSE 'ready' END AS status
FROM l FULL JOIN s USING (seller_id, month) FULL JOIN ({MONTHLY_PL_SQL}) p USING (seller_id, month)"""

SCORE_UNUSUAL_MONTHS_SQL = f"""
WITH m AS (SELECT seller_id, account_name, CAST(date_trunc('month', journal_date) AS DATE) AS month, sum(pl_contribution) AS c
  FROM ({PL_CONTRIBUTION_SQL}) WHERE pl_contribution IS NOT NULL AND journal_date IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT seller_id, account_name, CAST(unnest(generate_series(min(month), DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m GROUP BY 1, 2),
f AS (SELECT g.*, CAST(coalesce(c, 0) AS BIGINT) AS amount FROM g LEFT JOIN m USING (seller_id, account_name, month)),
w AS (SELECT *, count(*) OVER b AS n, avg(amount) OVER b AS usual, stddev_samp(amount) OVER b AS spread FROM f
      WINDOW b AS (PARTITION BY seller_id, account_name ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT seller_id, account_name, month, amount, round(usual, 6) AS usual, round((amount - usual) / nullif(spread, 0), 6) AS score
FROM w WHERE n = 12"""

PREPARE_TAX_RETURN_SQL = f"""
WITH j AS (SELECT p.*, a.small_category AS small, a.large_category AS large,
             CASE WHEN entry_side = 'debit' THEN amount_jpy ELSE -amount_jpy END AS m
           FROM ({PL_CONTRIBUTION_SQL}) p LEFT JOIN accounts a ON a.account_name = p.account_name WHERE fiscal_year IS NOT NULL),
y AS (SELECT DISTINCT seller_id, fiscal_year AS fy FROM j),
b AS (SELECT y.seller_id, fy, account_name, any_value(large) AS large, sum(m) AS closing,
        coalesce(sum(m) FILTER (fiscal_year < fy), 0) AS opening
      FROM y JOIN j ON j.seller_id = y.seller_id AND j.fiscal_year <= y.fy GROUP BY 1, 2, 3),
t AS (SELECT fy, y.seller_id, coalesce((SELECT closing FROM b WHERE b.seller_id = y.seller_id AND b.fy = y.fy AND account_name = 'inventory'), 0) AS c,
        coalesce((SELECT opening FROM b WHERE b.seller_id = y.seller_id AND b.fy = y.fy AND account_name = 'inventory'), 0) AS o,
        coalesce((SELECT -sum(pl_contribution) FROM j WHERE j.seller_id = y.seller_id AND fiscal_year = fy AND small = 'cost_of_sales'), 0) AS g,
        coalesce((SELECT sum(pl_contribution) FROM j WHERE j.seller_id = y.seller_id AND fiscal_year = fy), 0) AS n FROM y),
r AS (SELECT seller_id, fiscal_year, CASE WHEN small = 'income' THEN 'revenue' ELSE 'expenses' END AS section, account_name AS line,
        sum(CASE WHEN small = 'income' THEN pl_contribution ELSE -pl_contribution END) AS amount
      FROM j WHERE small IN ('income', 'expense', 'provision') GROUP BY 1, 2, 3, 4
  UNION ALL SELECT seller_id, fy, 'balance', account_name, closing FROM b WHERE large IN ('assets', 'liabilities', 'equity') AND closing <> 0
  UNION ALL SELECT seller_id, fy, 'cost_of_sales', 'closing_stock', c FROM t
  UNION ALL SELECT seller_id, fy, 'cost_of_sales', 'opening_stock', o FROM t
  UNION ALL SELECT seller_id, fy, 'cost_of_sales', 'cogs', g FROM t
  UNION ALL SELECT seller_id, fy, 'cost_of_sales', 'purchases', g - o + c FROM t
  UNION ALL SELECT seller_id, fy, 'result', 'net_income', n FROM t)
SELECT seller_id, fiscal_year, section, line, CAST(amount AS BIGINT) AS amount FROM r"""

_BANK_DATE, _PAID = text_date("transaction_date"), text_date("b.transaction_date")

PROVE_YEAR_END_BALANCES_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
k AS (SELECT seller_id, fy, account FROM (SELECT DISTINCT seller_id FROM j), generate_series(2022, 2025) t(fy),
        (SELECT unnest(['bank_a', 'bank_b', 'agent_deposit_1', 'agent_deposit_2', 'agent_deposit_3', 'inventory',
                        'marketplace_receivable', 'card_payable']) AS account)),
v AS ({VALUE_INVENTORY_SQL}), s AS ({SUMMARIZE_SETTLEMENTS_SQL}),
e AS (SELECT k.*,
  coalesce((SELECT sum(CASE WHEN entry_side = 'debit' THEN amount_jpy ELSE -amount_jpy END) FROM j
            WHERE j.seller_id = k.seller_id AND account_name = account AND fiscal_year <= fy), 0) AS book,
  CASE WHEN account IN ('bank_a', 'bank_b') THEN
    (SELECT arg_max(balance, ({_BANK_DATE}, id)) FROM bank_lines b WHERE b.seller_id = k.seller_id AND bank = account
       AND balance IS NOT NULL AND year({_BANK_DATE}) <= fy)
  WHEN account LIKE 'agent%' THEN
    (SELECT round(CAST(sum(amount_foreign) AS DECIMAL(22,4)) * arg_max(exchange_rate, ({_BANK_DATE}, id)) FILTER (exchange_rate IS NOT NULL), 0)
       FROM agency_lines a WHERE a.seller_id = k.seller_id AND payment_account = account AND year({_BANK_DATE}) <= fy)
  WHEN account = 'inventory' THEN
    coalesce((SELECT sum(inventory_value) FROM v WHERE v.seller_id = k.seller_id AND month = make_date(CAST(fy AS INTEGER), 12, 1)), 0)
  WHEN account = 'card_payable' THEN 0
  ELSE coalesce((SELECT sum(net_amount_check) FROM s WHERE s.seller_id = k.seller_id AND year(deposit_date) <= fy
         AND NOT EXISTS (SELECT 1 FROM bank_lines b WHERE b.seller_id = s.seller_id AND year({_PAID}) <= fy
           AND b.description = 'MKTPL PAYOUT ' || CAST(s.settlement_id AS VARCHAR))), 0) END AS ev FROM k)
SELECT seller_id, fy AS fiscal_year, account AS account_name, CAST(book AS BIGINT) AS book_balance, CAST(ev AS BIGINT) AS evidence,
  CAST(book - ev AS BIGINT) AS difference FROM e"""
