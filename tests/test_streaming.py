"""Streaming jobs stopped and restarted from their checkpoint equal one run over everything."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import profitability as pf
from ledgerloom.sources.sinks import list_commits, list_partitions, read_partitions, write_partitions
from ledgerloom.sources.tables import Feeds
from ledgerloom.streaming import ingest


def _split(feeds):
    """Reports landed before 2024, and those landed later plus a late copy of earlier ones."""
    lines = feeds.settlement_lines
    cut = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    first = lines.filter(F.col("ingested_at") < cut)
    later = lines.filter(F.col("ingested_at") >= cut)
    return first, later.unionByName(first.orderBy("line_id").limit(50))


def _same_bag(a, b):
    key = lambda r: tuple((v is None, str(v)) for v in r)
    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_ingest_restart_equals_one_run(spark, small_dir, tmp_path):
    feeds = Feeds(spark, small_dir)
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    first, rest = _split(feeds)
    first.repartition(3).write.parquet(landing)
    ingest.ingest_settlement_reports(spark, landing, table, checkpoint)
    rest.repartition(2).write.mode("append").parquet(landing)
    out = ingest.ingest_settlement_reports(spark, landing, table, checkpoint)
    want = feeds.settlement_lines.dropDuplicates(["line_id"]).select(*ingest.INGESTED_COLUMNS)
    assert _same_bag(out, want)
    assert not os.path.exists(f"{checkpoint}/state")


def test_replayed_batch_changes_nothing_and_late_repeat_adds_nothing(spark, tmp_path):
    table, columns = str(tmp_path / "lines"), "line_id long, posted_date date"
    day = lambda month: dt.date(2024, month, 5)
    for _ in range(2):
        ingest.store_batch(spark.createDataFrame([(1, day(1)), (2, day(2)), (3, None)], columns), table, 0)
    ingest.store_batch(spark.createDataFrame([(4, day(2))], columns), table, 1)
    schema = spark.createDataFrame([], columns).schema
    ids = lambda *args: sorted(r.line_id for r in ingest.stored_lines(spark, table, schema, *args).collect())
    assert ids() == [1, 2, 3, 4]
    assert ids([day(2).replace(day=1)]) == [2, 4]
    assert ids([day(1).replace(day=1), None]) == [1, 3]
    assert ids([day(2).replace(day=1)], 1) == [2]


def test_only_touched_months_are_read(spark, tmp_path):
    lines = spark.createDataFrame([(n, dt.date(2024, 1 + n % 12, 5)) for n in range(24)], "line_id long, posted_date date")
    table = str(tmp_path / "lines")
    ingest.store_batch(lines, table, 0)
    plan = ingest.stored_lines(spark, table, lines.schema, [dt.date(2024, 3, 1)])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ = ", plan), plan


def test_touched_months_are_replaced_together_and_others_stay(spark, tmp_path):
    table, columns = str(tmp_path / "facts"), "month date, qty long"
    march, april, may = (dt.date(2024, m, 1) for m in (3, 4, 5))
    write_partitions(spark.createDataFrame([(march, 1), (april, 2), (may, 3)], columns), table, "month", [march, april, may])
    # only April and May are replaced, and May has no rows any more
    write_partitions(spark.createDataFrame([(march, 9), (april, 8), (april, 7)], columns), table, "month", [april, may])
    schema = spark.createDataFrame([], columns).schema
    found = read_partitions(spark, table, "month", schema, inner=True).select("month", "qty").collect()
    assert sorted(map(tuple, found)) == [(march, 1), (april, 7), (april, 8)]


def test_fact_refresh_equals_rebuild(spark, small_dir, tmp_path):
    feeds = Feeds(spark, small_dir)
    landing, facts = str(tmp_path / "landing"), str(tmp_path / "facts")
    first, rest = _split(feeds)
    first.repartition(3).write.parquet(landing)
    static = dict(ads=feeds.ads, products=feeds.products, costs=feeds.cost_history)
    ingest.refresh_sku_facts(spark, landing, facts, files_per_batch=2, **static)
    rest.repartition(2).write.mode("append").parquet(landing)
    out = ingest.refresh_sku_facts(spark, landing, facts, files_per_batch=2, **static)
    want = pf.monthly_sku_fact(feeds.settlement_lines, feeds.ads, feeds.cost_history, feeds.products)
    assert _same_bag(out.select(*want.columns), want)


def test_each_month_is_restated_once_a_run_and_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    feeds = Feeds(spark, small_dir)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "facts")
    static = dict(ads=feeds.ads, products=feeds.products, costs=feeds.cost_history)
    first, rest = _split(feeds)
    versions = lambda: {m: len(list_commits(spark, f"{root}/facts/{m}")) for m in list_partitions(spark, f"{root}/facts", "month")}
    first.repartition(3).write.parquet(landing)  # every batch touches most months
    ingest.refresh_sku_facts(spark, landing, root, files_per_batch=1, **static)
    before = versions()
    assert set(before.values()) == {1}

    def stop(*_):
        raise OSError("no space left")

    rest.repartition(2).write.mode("append").parquet(landing)
    with monkeypatch.context() as m:
        m.setattr(ingest, "write_partitions", stop)
        with pytest.raises(OSError):
            ingest.refresh_sku_facts(spark, landing, root, **static)
    out = ingest.refresh_sku_facts(spark, landing, root, **static)  # nothing new has landed
    want = pf.monthly_sku_fact(feeds.settlement_lines, feeds.ads, feeds.cost_history, feeds.products)
    assert _same_bag(out.select(*want.columns), want)
    after = versions()
    assert any(after[m] == n for m, n in before.items()) and max(after.values()) == 2
    ingest.refresh_sku_facts(spark, landing, root, **static)
    assert versions() == after
