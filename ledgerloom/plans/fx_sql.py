"""Plain SQL (DuckDB dialect) for the foreign-currency jobs."""

from ledgerloom.plans.journal_sql import text_date

_D = text_date("transaction_date")

AGENT_FOREIGN_BALANCE_SQL = f"""
WITH r AS (SELECT *, {_D} AS d FROM agency_lines),
w AS (SELECT *, CAST(sum(amount_foreign) OVER (PARTITION BY seller_id, payment_account
        ORDER BY d NULLS LAST, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,10)) AS running_foreign FROM r)
SELECT id, seller_id, payment_account, running_foreign,
  CASE WHEN exchange_rate IS NOT NULL THEN CAST(round(running_foreign * exchange_rate, 0) AS BIGINT) END AS running_jpy_at_rate,
  CAST(round(balance_foreign - running_foreign, 6) AS DECIMAL(38,6)) AS difference,
  coalesce(abs(round(balance_foreign - running_foreign, 6)) > 0.01, false) AS flagged
FROM w"""

_FUND = f"""
WITH r AS (SELECT *, {_D} AS d FROM agency_lines),
f AS (SELECT * FROM r WHERE amount_foreign > 0 AND transfer_id IS NOT NULL AND exchange_rate IS NOT NULL),
s AS (SELECT r.*, (SELECT arg_max(f.exchange_rate, (coalesce(f.d, DATE '9999-12-31'), f.id)) FROM f
        WHERE f.seller_id = r.seller_id AND f.payment_account = r.payment_account
          AND (coalesce(f.d, DATE '9999-12-31') < coalesce(r.d, DATE '9999-12-31')
               OR (coalesce(f.d, DATE '9999-12-31') = coalesce(r.d, DATE '9999-12-31') AND f.id <= r.id))) AS funding_rate
      FROM r WHERE amount_foreign < 0)"""

APPLY_FUNDING_RATE_SQL = f"""{_FUND}
SELECT id, seller_id, funding_rate, CAST(round(abs(amount_foreign) * funding_rate, 0) AS BIGINT) AS funding_jpy FROM s"""

REALIZED_FX_SQL = f"""{_FUND}
SELECT seller_id, CAST(date_trunc('month', d) AS DATE) AS month,
  CAST(sum(round(abs(amount_foreign) * (exchange_rate - funding_rate), 0)) AS BIGINT) AS gain
FROM s WHERE funding_rate IS NOT NULL AND exchange_rate IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2"""

REPAIR_FX_ROUNDING_SQL = """
SELECT a.id, a.transfer_id, a.amount_foreign AS old_amount_foreign,
  round(CAST(t.amount AS DOUBLE) / CAST(a.exchange_rate AS DOUBLE), 10) AS new_amount_foreign
FROM agency_lines a JOIN transfers t ON t.id = a.transfer_id
WHERE a.exchange_rate IS NOT NULL AND abs(CAST(round(a.amount_foreign * a.exchange_rate, 0) AS BIGINT)) <> t.amount"""
