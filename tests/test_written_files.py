"""Files written one per folder hold what Spark's own writer puts there."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from ledgerloom.operators import inventory as inv
from ledgerloom.sources.sinks import write_files


def _contents(root):
    return {str(f.parent.relative_to(root)): f.read_bytes() for f in Path(root).rglob("part-*")}


def _same_as_spark(rows, root, **options):
    write_files(rows, f"{root}/ours", ["seller_id", "bank"], ["n"], options=options)
    (rows.repartition("seller_id", "bank").sortWithinPartitions("seller_id", "bank", "n")
     .write.partitionBy("seller_id", "bank").options(**options).csv(f"{root}/spark"))
    ours = _contents(f"{root}/ours")
    assert ours == _contents(f"{root}/spark")
    return ours


def test_continuity_reads_the_landed_files_once_and_checks_every_repeated_row(spark, tmp_path):
    month = lambda m: dt.date(2024, m, 1)
    item = ("X1", "B1", "SKU", "SELLABLE")
    rows = [(1, month(1), *item, 0, 5), (1, month(2), *item, 5, 7), (1, month(2), *item, 4, 8), (1, month(3), *item, 7, 7),
            (1, month(5), *item, 7, 7), (1, month(6), "X1", None, "SKU", "SELLABLE", 1, 1)]
    columns = "seller_id long, month date, fnsku string, asin string, msku string, disposition string, " \
              "starting_balance long, ending_balance long"
    spark.createDataFrame(rows, columns).write.csv(str(tmp_path / "landed"))
    found = inv.inventory_continuity(spark.read.schema(columns).csv(str(tmp_path / "landed")))
    assert sorted((r["month"].month, r["starting_balance"], r["previous_closing"], r["continuous"]) for r in found.collect()) == [
        (2, 4, 5, False), (2, 5, 5, True), (3, 7, 7, True), (3, 7, 8, False), (5, 7, 0, False)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
