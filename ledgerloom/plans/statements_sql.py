"""Plain SQL (DuckDB dialect) for the statement jobs, over the journal SQL."""

from ledgerloom.plans.journal_sql import JOURNAL_SQL, VALUE_INVENTORY_SQL

_J = f"journal AS ({JOURNAL_SQL})"
_PL = f"""{_J},
pl AS (
  SELECT j.*, a.small_category,
    CASE WHEN a.small_category IN ('income', 'cost_of_sales', 'expense', 'provision')
      THEN CASE WHEN j.entry_side = 'credit' THEN j.amount_jpy ELSE -j.amount_jpy END END AS c
  FROM journal j LEFT JOIN accounts a ON a.account_name = j.account_name)"""
_S = f"""{_J},
sg AS (SELECT j.*, CASE WHEN entry_side = 'debit' THEN amount_jpy ELSE -amount_jpy END AS sa
       FROM journal j)"""

PL_CONTRIBUTION_SQL = f"""WITH {_PL}
SELECT seller_id, source_table, source_id, entry_side, journal_date, fiscal_year, account_name,
  amount_jpy, tax_code, description, CAST(c AS BIGINT) AS pl_contribution FROM pl"""

NET_INCOME_BY_YEAR_SQL = f"""WITH {_PL}
SELECT seller_id, fiscal_year,
  CAST(coalesce(sum(CASE WHEN small_category = 'income' THEN c END), 0) AS BIGINT) AS revenue,
  CAST(coalesce(-sum(CASE WHEN small_category <> 'income' THEN c END), 0) AS BIGINT) AS expenses,
  CAST(sum(c) AS BIGINT) AS net_income
FROM pl WHERE c IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY seller_id, fiscal_year"""

MONTHLY_PL_SQL = f"""WITH {_PL}
SELECT seller_id, CAST(date_trunc('month', journal_date) AS DATE) AS month,
  CAST(coalesce(sum(CASE WHEN c > 0 THEN c END), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(CASE WHEN c < 0 THEN -c END), 0) AS BIGINT) AS expense,
  CAST(coalesce(sum(CASE WHEN c > 0 THEN c END), 0) - coalesce(sum(CASE WHEN c < 0 THEN -c END), 0) AS BIGINT) AS profit
FROM pl WHERE c IS NOT NULL AND journal_date IS NOT NULL GROUP BY 1, 2"""

PL_BREAKDOWN_SQL = f"""WITH {_PL}
SELECT seller_id, fiscal_year, source_table, account_name, entry_side,
  CAST(sum(c) AS BIGINT) AS contribution, count(*) AS legs
FROM pl WHERE c IS NOT NULL GROUP BY ALL"""

GROSS_MARGIN_MONTHLY_SQL = f"""WITH {_PL},
g AS (
  SELECT seller_id, CAST(date_trunc('month', journal_date) AS DATE) AS month,
    CAST(coalesce(sum(CASE WHEN account_name IN ('sales', 'sales_returns', 'sales_discounts') THEN c END), 0) AS BIGINT) AS net_sales,
    CAST(coalesce(-sum(CASE WHEN account_name = 'purchases' THEN c END), 0) AS BIGINT) AS cogs
  FROM pl WHERE journal_date IS NOT NULL
    AND account_name IN ('sales', 'sales_returns', 'sales_discounts', 'purchases')
  GROUP BY 1, 2)
SELECT seller_id, month, net_sales, cogs, net_sales - cogs AS gross_margin,
  CASE WHEN net_sales = 0 THEN 0.0 ELSE 100.0 * (net_sales - cogs) / net_sales END AS margin_pct
FROM g"""

TRIAL_BALANCE_SQL = f"""WITH {_S}
SELECT seller_id, account_name, CAST(sum(sa) AS BIGINT) AS balance
FROM sg WHERE journal_date IS NOT NULL AND journal_date <= DATE '2025-12-31'
GROUP BY 1, 2 HAVING sum(sa) <> 0"""

GENERAL_LEDGER_SQL = f"""WITH {_S}
SELECT seller_id, source_table, source_id, entry_side, journal_date, fiscal_year, account_name,
  amount_jpy, tax_code, description, CAST(sa AS BIGINT) AS signed_amount
FROM sg WHERE account_name = 'card_payable' AND fiscal_year = 2025"""

ACCOUNT_ROLLFORWARD_SQL = f"""WITH {_J},
m AS (
  SELECT seller_id, account_name, CAST(date_trunc('month', journal_date) AS DATE) AS month,
    CAST(coalesce(sum(CASE WHEN entry_side = 'debit' THEN amount_jpy END), 0) AS BIGINT) AS debit,
    CAST(coalesce(sum(CASE WHEN entry_side = 'credit' THEN amount_jpy END), 0) AS BIGINT) AS credit
  FROM journal WHERE journal_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT seller_id, account_name, month, debit, credit, debit - credit AS net,
  CAST(sum(debit - credit) OVER (PARTITION BY seller_id, account_name ORDER BY month
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_balance
FROM m"""

MONTHLY_BALANCE_SHEET_SQL = f"""WITH {_S},
bs AS (
  SELECT sg.* FROM sg JOIN accounts a ON a.account_name = sg.account_name
  WHERE a.large_category IN ('assets', 'liabilities', 'equity') AND sg.journal_date IS NOT NULL),
firsts AS (
  SELECT seller_id, account_name, CAST(date_trunc('month', min(journal_date)) AS DATE) AS m0
  FROM bs GROUP BY 1, 2 HAVING min(journal_date) <= DATE '2025-12-31'),
spine AS (
  SELECT seller_id, account_name,
    CAST(unnest(generate_series(m0, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM firsts)
SELECT s.seller_id, s.account_name, s.month,
  CAST((SELECT coalesce(sum(sa), 0) FROM bs WHERE bs.seller_id = s.seller_id
        AND bs.account_name = s.account_name AND bs.journal_date <= last_day(s.month)) AS BIGINT) AS balance
FROM spine s"""

MONTHLY_CASH_BALANCE_SQL = f"""WITH bsheet AS ({MONTHLY_BALANCE_SHEET_SQL})
SELECT b.* FROM bsheet b WHERE b.account_name IN (SELECT account_name FROM accounts WHERE cf_category = 'cash')"""

MONTHLY_CASH_FLOW_SQL = f"""WITH {_S},
t AS (SELECT sg.*, coalesce(a.cf_category = 'cash', false) AS is_cash, a.cf_category
      FROM sg LEFT JOIN accounts a ON a.account_name = sg.account_name),
v AS (SELECT seller_id, source_table, source_id FROM t GROUP BY ALL HAVING bool_or(is_cash))
SELECT t.seller_id, CAST(date_trunc('month', t.journal_date) AS DATE) AS month, t.cf_category,
  CAST(-sum(t.sa) AS BIGINT) AS cash_flow
FROM t JOIN v USING (seller_id, source_table, source_id)
WHERE NOT t.is_cash AND t.journal_date IS NOT NULL
GROUP BY 1, 2, 3"""

PL_SUBTOTALS_SQL = f"""WITH {_PL}
SELECT seller_id, fiscal_year, 'account' AS level, small_category, account_name, CAST(sum(c) AS BIGINT) AS contribution
FROM pl WHERE c IS NOT NULL GROUP BY seller_id, fiscal_year, small_category, account_name
UNION ALL
SELECT seller_id, fiscal_year, 'category', small_category, NULL, CAST(sum(c) AS BIGINT)
FROM pl WHERE c IS NOT NULL GROUP BY seller_id, fiscal_year, small_category
UNION ALL
SELECT seller_id, fiscal_year, 'total', NULL, NULL, CAST(sum(c) AS BIGINT)
FROM pl WHERE c IS NOT NULL GROUP BY seller_id, fiscal_year"""

TOP_PL_CONTRIBUTORS_SQL = f"""WITH {_PL},
s AS (SELECT seller_id, fiscal_year, account_name, CAST(sum(c) AS BIGINT) AS contribution
      FROM pl WHERE c IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY seller_id, fiscal_year
        ORDER BY abs(contribution) DESC, account_name ASC NULLS LAST) AS INTEGER) AS rank FROM s)
SELECT seller_id, fiscal_year, rank, account_name, contribution FROM r WHERE rank <= 10"""

CLEARING_TRACE_SQL = f"""WITH {_S}
SELECT seller_id, source_table, source_id, entry_side, journal_date,
  CAST(sum(sa) OVER w AS BIGINT) AS running, sum(sa) OVER w = 0 AS at_zero, sum(sa) OVER w < 0 AS negative
FROM sg WHERE account_name = 'marketplace_receivable' AND journal_date IS NOT NULL
WINDOW w AS (PARTITION BY seller_id ORDER BY journal_date, source_id, entry_side
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CHECK_BALANCED_SQL = f"""WITH {_J}
SELECT seller_id, source_table, source_id,
  CAST(coalesce(sum(CASE WHEN entry_side = 'debit' THEN amount_jpy END), 0) AS BIGINT) AS debit_total,
  CAST(coalesce(sum(CASE WHEN entry_side = 'credit' THEN amount_jpy END), 0) AS BIGINT) AS credit_total
FROM journal GROUP BY 1, 2, 3
HAVING coalesce(sum(CASE WHEN entry_side = 'debit' THEN amount_jpy END), 0)
    <> coalesce(sum(CASE WHEN entry_side = 'credit' THEN amount_jpy END), 0)"""

CHECK_ACCOUNTS_SQL = f"""WITH {_J},
x AS (
  SELECT j.seller_id, j.source_table, j.source_id, j.entry_side, j.account_name,
    CASE WHEN j.account_name IS NULL THEN 'null_account'
         WHEN a.account_name IS NULL THEN 'not_in_chart'
         WHEN a.external_item_id IS NULL THEN 'unmapped' END AS problem
  FROM journal j LEFT JOIN accounts a ON a.account_name = j.account_name)
SELECT * FROM x WHERE problem IS NOT NULL"""

SELF_POSTINGS_SQL = f"""WITH {_J}
SELECT seller_id, source_table, source_id, account_name,
  CAST(sum(CASE WHEN entry_side = 'debit' THEN amount_jpy END) AS BIGINT) AS debit_total,
  CAST(sum(CASE WHEN entry_side = 'credit' THEN amount_jpy END) AS BIGINT) AS credit_total
FROM journal GROUP BY 1, 2, 3, 4
HAVING count(CASE WHEN entry_side = 'debit' THEN 1 END) > 0 AND count(CASE WHEN entry_side = 'credit' THEN 1 END) > 0"""

NORMALIZE_NEGATIVE_LEGS_SQL = f"""WITH {_J}
SELECT seller_id, source_table, source_id,
  CASE WHEN amount_jpy < 0 THEN CASE WHEN entry_side = 'debit' THEN 'credit' ELSE 'debit' END ELSE entry_side END AS entry_side,
  journal_date, fiscal_year, account_name,
  CASE WHEN amount_jpy < 0 THEN -amount_jpy ELSE amount_jpy END AS amount_jpy, tax_code, description
FROM journal"""

OPENING_BALANCES_SQL = f"""WITH {_S},
b AS (SELECT seller_id, account_name, sum(sa) AS b FROM sg
      WHERE journal_date IS NOT NULL AND journal_date < DATE '2025-01-01' GROUP BY 1, 2 HAVING sum(sa) <> 0)
SELECT seller_id, 'opening' AS source_table, 'opening_2025' AS source_id,
  CASE WHEN b > 0 THEN 'debit' ELSE 'credit' END AS entry_side, DATE '2025-01-01' AS journal_date,
  CAST(2025 AS BIGINT) AS fiscal_year, account_name, CAST(abs(b) AS BIGINT) AS amount_jpy,
  CAST(NULL AS BIGINT) AS tax_code, 'opening balance 2025' AS description
FROM b"""

BUILD_VOUCHERS_SQL = f"""WITH n AS ({NORMALIZE_NEGATIVE_LEGS_SQL}),
l AS (SELECT n.*, a.external_item_id, a.tax_code AS atax FROM n LEFT JOIN accounts a ON a.account_name = n.account_name
      WHERE n.fiscal_year = 2025),
v AS (
  SELECT seller_id, source_table, source_id, min(journal_date) AS issue_date,
    list({{'entry_side': entry_side, 'account_item_id': external_item_id, 'tax_code': atax,
           'amount': amount_jpy, 'description': substr(description, 1, 255)}}
         ORDER BY entry_side, external_item_id, amount_jpy, substr(description, 1, 255)) AS details,
    CAST(coalesce(sum(CASE WHEN entry_side = 'debit' THEN amount_jpy END), 0) AS BIGINT) AS debit_total,
    CAST(coalesce(sum(CASE WHEN entry_side = 'credit' THEN amount_jpy END), 0) AS BIGINT) AS credit_total,
    bool_or(external_item_id IS NULL) AS unmapped
  FROM l GROUP BY 1, 2, 3)
SELECT seller_id, CAST(2025 AS BIGINT) AS fiscal_year, source_table, source_id, issue_date, details,
  debit_total, credit_total
FROM v WHERE NOT unmapped"""

EXPORT_VOUCHERS_SQL = f"""WITH n AS ({NORMALIZE_NEGATIVE_LEGS_SQL}),
l AS (SELECT n.*, a.external_item_id FROM n LEFT JOIN accounts a ON a.account_name = n.account_name
      WHERE n.fiscal_year = 2025),
v AS (
  SELECT seller_id, source_table, source_id,
    coalesce(sum(CASE WHEN entry_side = 'debit' THEN amount_jpy END), 0) AS d,
    coalesce(sum(CASE WHEN entry_side = 'credit' THEN amount_jpy END), 0) AS c,
    bool_or(external_item_id IS NULL) AS unmapped
  FROM l GROUP BY 1, 2, 3)
SELECT seller_id, CAST(2025 AS BIGINT) AS fiscal_year, source_table, source_id,
  CASE WHEN d <> c OR unmapped THEN 'rejected' ELSE 'written' END AS status,
  CASE WHEN d <> c THEN 'unbalanced' WHEN unmapped THEN 'unmapped_account' END AS reason
FROM v"""

TRUE_UP_BALANCE_SQL = f"""WITH {_S},
v AS ({VALUE_INVENTORY_SQL}),
t AS (SELECT seller_id, CAST(year(month) AS BIGINT) AS fiscal_year, inventory_value AS target
      FROM v WHERE month(month) = 12),
c AS (SELECT t.*, CAST(coalesce((SELECT sum(sa) FROM sg WHERE sg.seller_id = t.seller_id
        AND sg.account_name = 'inventory' AND sg.journal_date IS NOT NULL
        AND sg.fiscal_year <= t.fiscal_year), 0) AS BIGINT) AS cumulative FROM t),
g AS (SELECT *, target - cumulative AS gap FROM c)
SELECT g.seller_id, g.fiscal_year, g.target, g.cumulative, g.gap,
  CAST(g.gap - coalesce(p.gap, 0) AS BIGINT) AS entry
FROM g LEFT JOIN g p ON p.seller_id = g.seller_id AND p.fiscal_year = g.fiscal_year - 1"""
