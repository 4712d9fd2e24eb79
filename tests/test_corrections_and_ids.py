"""Ids on inputs large enough to be range-partitioned, keyed change sets, and yen rounding."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.operators.corrections import apply_changes
from ledgerloom.operators.fx import foreign_balance


def test_change_sets_insert_update_and_delete_only_known_rows(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", None), (3, "c", 7)], "id long, name string, amount long")
    changes = spark.createDataFrame([(1, "update", None, 6), (3, "delete", None, None), (4, "insert", "d", 8),
                                     (5, "update", "e", 9), (6, "delete", None, None)],
                                    "id long, op string, name string, amount long")
    found = sorted(tuple(row) for row in apply_changes(target, changes).collect())
    assert found == [(1, "a", 6), (2, "b", None), (4, "d", 8)]


def test_foreign_balance_is_rounded_to_yen_once(spark):
    rows = spark.createDataFrame([(1, 1, "agent_deposit_1", "2024-01-01", "0.4999996", "1", None)],
                                 "id long, seller_id long, payment_account string, transaction_date string, "
                                 "amount_foreign string, exchange_rate string, balance_foreign string")
    rows = rows.withColumns({"amount_foreign": F.col("amount_foreign").cast("decimal(24,10)"),
                             "exchange_rate": F.col("exchange_rate").cast("decimal(12,6)"),
                             "balance_foreign": F.col("balance_foreign").cast("decimal(24,10)")})
    assert foreign_balance(rows).first()["running_jpy_at_rate"] == 0
