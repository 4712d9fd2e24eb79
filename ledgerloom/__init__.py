"""ledgerloom: double-entry bookkeeping, inventory costing, financial statements,
product profitability and cross-ledger reconciliation for online sellers, written
as Spark DataFrame jobs.

Layout:
  functions/  column expressions (text dates, yen rounding, signs)
  sources/    readers and writers for landed tables and statement files
  operators/  reusable relational building blocks (posting legs, as-of joins,
              two-level running totals, one-to-one matchers)
  plans/      the bookkeeping jobs themselves, one module per domain
  streaming/  incremental ingestion and fact refresh with Structured Streaming
"""

__version__ = "0.1.0"
