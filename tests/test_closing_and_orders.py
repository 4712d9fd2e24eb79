"""Imports, orders, closing proposals and range joins on small rows, worked out by hand or by nested loops."""

from __future__ import annotations

import datetime as dt
import random

from ledgerloom import schemas
from ledgerloom.operators import orders as od
from ledgerloom.operators.joins import band_join
from ledgerloom.plans import imports
from ledgerloom.sources.sinks import read_snapshot

DAY = dt.date


def test_band_join_equals_nested_loops(spark):
    rng = random.Random(1)

    def side(n):
        return [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([None, *range(-12, 13)]), rng.randint(-9, 9)) for i in range(n)]

    left, right = side(120), side(150)
    found = band_join(spark.createDataFrame(left, "i long, k long, a long, d long"),
                      spark.createDataFrame(right, "j long, l long, b long, e long"),
                      [("k", "l")], [("a", "b", 1), ("d", "e", 4)], "left").select("i", "j").collect()
    want = []
    for i, k, a, d in left:
        near = [j for j, l, b, e in right if None not in (k, l, a, b) and k == l and abs(a - b) <= 1 and abs(d - e) <= 4]
        want += [(i, j) for j in near or [None]]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_orders_are_filled_oldest_first(spark):
    lines = spark.createDataFrame(
        [(1, 1, "A", "2024/2/1", 10), (2, 1, "A", "2024-01-05", 5), (3, 1, "A", "soon", 4), (4, 1, "B", "2024-01-01", 3)],
        "id long, seller_id long, sku string, order_date string, quantity long")
    receipts = spark.createDataFrame(
        [(1, "A", DAY(2024, 1, 20), 6), (1, "A", DAY(2024, 2, 1), -2), (1, "A", DAY(2024, 3, 1), 12), (2, "B", DAY(2024, 1, 1), 9),
         (1, "A", DAY(2024, 3, 2), None)], "seller_id long, sku string, date date, quantity long")
    found = {r["id"]: (r["received_quantity"], r["open_quantity"], r["filled_on"]) for r in od.fill_orders(lines, receipts).collect()}
    assert found == {2: (5, 0, DAY(2024, 1, 20)), 1: (10, 0, DAY(2024, 3, 1)), 3: (1, 3, None), 4: (0, 3, None)}


def test_new_costs_end_the_versions_before_them_and_stay_on_a_second_run(spark):
    history = spark.createDataFrame(
        [(1, DAY(2024, 1, 1), None, 10.0), (1, DAY(2027, 1, 1), None, 30.0), (2, DAY(2024, 1, 1), None, 5.0)],
        "product_id long, effective_start_date date, effective_end_date date, standard_cost double")
    products = spark.createDataFrame([(1, 1, "A"), (2, 1, "B")], "id long, seller_id long, sku string")
    costs = spark.createDataFrame([(1, "A", 20.0), (1, "B", None)], "seller_id long, sku string, standard_cost double")
    once = od.renew_costs(history, products, costs, DAY(2026, 1, 1))
    assert {tuple(r) for r in once.collect()} == {
        (1, DAY(2024, 1, 1), DAY(2025, 12, 31), 10.0, "closed"), (1, DAY(2026, 1, 1), DAY(2026, 12, 31), 20.0, "new"),
        (1, DAY(2027, 1, 1), None, 30.0, "kept"), (2, DAY(2024, 1, 1), None, 5.0, "kept")}
    again = od.renew_costs(once.drop("action"), products, costs, DAY(2026, 1, 1))
    assert sorted(map(str, again.drop("action").collect())) == sorted(map(str, once.drop("action").collect()))


def test_loading_statements_again_adds_nothing(spark, odd_dir, out_dir):
    first = imports.load_bank_statements(spark, odd_dir, out_dir)
    added = first.filter("status = 'added'").count()
    assert added > 0
    loaded = read_snapshot(spark, f"{out_dir}/bank_lines", schemas.BANK_LINES)
    again = imports.load_bank_statements(spark, odd_dir, f"{out_dir}/again", target=loaded)
    assert again.filter("status in ('added', 'repeated')").count() == 0
    assert read_snapshot(spark, f"{out_dir}/again/bank_lines").count() == loaded.count()
    assert read_snapshot(spark, f"{out_dir}/quarantine").count() == first.filter("status = 'rejected'").count()
