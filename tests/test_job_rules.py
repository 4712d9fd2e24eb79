"""Rules of the jobs that SQL does not state: repairs, filed figures, landed files, reruns on a job's own output."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import fx
from ledgerloom.operators import profitability as pf
from ledgerloom.operators import audits as au
from ledgerloom.plans import audits, corrections, reconciliation, statements
from ledgerloom.sources.sinks import read_snapshot
from ledgerloom.sources.tables import Feeds
from ledgerloom.streaming import ingest


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _agency(spark, *rows):
    """Rows of (id, date, foreign amount, rate, transfer id) of one agent deposit."""
    return spark.createDataFrame(
        [(i, 1, day, "agent_deposit_1", Decimal(amount), rate and Decimal(rate), None, None, None, None, transfer)
         for i, day, amount, rate, transfer in rows], schemas.AGENCY_LINES)


def test_repaired_foreign_amount_is_rounded_once(spark):
    cases = [(k * 7919 + 1, Decimal(1_000_003 + 37 * k).scaleb(-6)) for k in range(3000)]
    agency = _agency(spark, *[(k, "2024-01-01", "9999999", str(rate), k) for k, (_, rate) in enumerate(cases)])
    transfers = spark.createDataFrame([(k, 1, dt.date(2024, 1, 1), paid, None) for k, (paid, _) in enumerate(cases)],
                                      schemas.TRANSFERS)
    found = {r["id"]: r["new_amount_foreign"] for r in fx.repair_fx_rounding(agency, transfers).collect()}
    assert len(found) == len(cases)
    for k, (paid, rate) in enumerate(cases):
        units = int(rate.scaleb(6))
        whole, rest = divmod(paid * 10 ** 16, units)
        assert found[k] == Decimal(whole + (2 * rest >= units)).scaleb(-10)


def test_a_deposit_idle_in_the_closing_year_is_revalued_at_its_last_rate(spark):
    agency = _agency(spark, (1, "2023-05-01", "100", "20", None), (2, "2023-06-01", "50", "21", None))
    journal = spark.createDataFrame([], schemas.JOURNAL)
    found = fx.year_end_revaluation(agency, journal, 2024).first()
    assert (found["closing_rate"], found["revalued_value"], found["gain"]) == (21, 3150, 3150)


def test_no_fixed_cost_is_lost(spark):
    day = dt.date
    traffic = spark.createDataFrame(
        [(day(2024, 1, 5), 1, "A", "P", 3, Decimal(300), 3, 10, 10), (day(2024, 1, 6), 1, "B", "P", 1, Decimal(90), 1, 5, 5),
         (day(2024, 2, 5), 1, "A", "P", 0, Decimal(0), 0, 4, 4), (day(2024, 2, 6), 1, "B", "P", 0, Decimal(0), 0, 4, 4)],
        schemas.TRAFFIC)
    empty = lambda schema: spark.createDataFrame([], schema)
    daily = pf.daily_product_fact(traffic, empty(schemas.PRODUCTS), empty(schemas.ADS), empty(schemas.COST_HISTORY))
    fixed = spark.createDataFrame([(1, day(2024, m, 1), 400 * m) for m in (1, 2, 3)],
                                  "seller_id long, month date, fixed_cost long")
    found = {(r["report_date"], r["child_asin"]): r["fixed_cost"] for r in pf.profit_drivers(daily, fixed).collect()}
    assert found == {(day(2024, 1, 5), "A"): 300, (day(2024, 1, 6), "B"): 100, (day(2024, 2, 5), "A"): 400,
                     (day(2024, 2, 6), "B"): 400, (day(2024, 3, 1), None): 1200}


def test_a_column_profile_counts_every_category_value(spark):
    df = spark.createDataFrame([(k, f"v{k % 9}" if k else None) for k in range(90)], "n long, kind string")
    found = {(r["column_name"], r["value"]): r for r in au.profile(df, "t", ["kind"]).collect()}
    assert len(found) == 11 and found["kind", None]["value_count"] == 1 and found["kind", "v8"]["value_count"] == 10
    assert found["n", None]["sum"] == 4005 and found["kind", "v1"]["fill_rate"] == 89 / 90


def test_a_column_profile_adds_up_ids_beyond_the_range_of_a_long(spark):
    df = spark.createDataFrame([(2**62, "a"), (2**62, "b"), (2**62 - 1, None)], "id long, kind string")
    profile = au.profile(df, "t", ["kind"])
    assert [(r["sum"], r["distinct_values"]) for r in profile.collect() if r["column_name"] == "id"] == [(3.0 * 2**62, 2)]
    assert "Broadcast" not in profile._jdf.queryExecution().executedPlan().toString()


def test_a_column_profile_counts_distinct_values_exactly(spark):
    df = spark.range(50_000).selectExpr("id", "id % 49999 as nearly", "if(id % 2 = 0, 0.0D, -0.0D) as zero",
                                        "cast(null as string) as nothing")
    found = {r["column_name"]: r["distinct_values"] for r in au.profile(df, "t").collect()}
    assert found == {"id": 50_000, "nearly": 49_999, "zero": 1, "nothing": 0}


def test_figures_are_reported_unfiled_until_they_are_filed(spark, small_dir, out_dir):
    first = audits.check_expected(spark, small_dir, out_dir=out_dir)
    assert {r["outcome"] for r in first.collect()} == {"not_filed"}
    audits.file_figures(spark, small_dir, out_dir=out_dir)
    assert {r["outcome"] for r in audits.check_expected(spark, small_dir, out_dir=out_dir).collect()} == {"ok"}
    filed = read_snapshot(spark, out_dir).withColumn("expected", F.col("expected") + 1)
    keys = ["seller_id", "fiscal_year"]
    found = au.check_expected(audits.closed_figures(spark, small_dir, 2024), filed, keys, audits.FILED_MEASURES)
    assert {(r["difference"], r["outcome"]) for r in found.collect()} == {(-1, "differs")}


def test_generated_entries_computed_from_their_own_output_stay(spark, small_dir, out_dir):
    first = corrections.replace_generated_entries(spark, small_dir, out_dir)
    assert first.filter(F.col("description").startswith(corrections.TRUE_UP_MARK)).count()
    again = corrections.with_fresh_true_ups(Feeds(spark, small_dir).replaced(manual_entries=first))
    assert _rows(again) == _rows(first)


def test_a_second_import_adds_only_new_lines(spark, odd_dir, tmp_path):
    corrections.append_new_bank_lines(spark, odd_dir, str(tmp_path / "first"))
    full = read_snapshot(spark, str(tmp_path / "first/bank_lines"))
    gone = [r["id"] for r in full.select("id").orderBy("id").limit(3).collect()]
    target = full.filter(~F.col("id").isin(gone))
    added = corrections.append_new_bank_lines(spark, odd_dir, str(tmp_path / "second"), target)
    assert sorted(r["id"] for r in added.collect()) == gone
    assert _rows(read_snapshot(spark, str(tmp_path / "second/bank_lines"))) == _rows(full)


def test_moved_entries_keep_dates_that_do_not_parse(spark, odd_dir, out_dir):
    moved = corrections.move_entries(spark, odd_dir, out_dir)
    typed = Feeds(spark, odd_dir).manual_entries.select(F.col("id").alias("old_id"), "journal_date")
    joined = moved.join(typed, "old_id")
    assert not joined.filter(F.col("journal_date").isNotNull() & F.col("transaction_date").isNull()).count()
    banks = read_snapshot(spark, f"{out_dir}/bank_lines").select(F.col("id").alias("new_id"))
    assert moved.join(banks, "new_id").count() == moved.count() == moved.select("new_id").distinct().count()


def test_balances_agree_with_the_filing_ledger_but_for_what_was_rejected(spark, small_dir, out_dir):
    found = reconciliation.reconcile_balances(spark, small_dir).filter("measure = 'balance'")
    assert found.filter("agrees").count()
    feeds, journal = statements._ctx(spark, small_dir)
    undated = journal.filter(F.col("journal_date").isNull()).count()
    sums = found.agg(F.sum("our_balance"), F.sum("their_balance")).first()
    assert undated and sums[1] == 0  # every filed voucher balances


def test_changed_costs_restate_all_months_without_new_files(spark, small_dir, tmp_path):
    feeds = Feeds(spark, small_dir)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "facts")
    feeds.settlement_lines.coalesce(2).write.parquet(landing)
    ingest.refresh_sku_facts(spark, landing, root, feeds.ads, feeds.products, feeds.cost_history)
    dearer = feeds.cost_history.withColumn("standard_cost", (F.col("standard_cost") * 2).cast("decimal(18,4)"))
    found = ingest.refresh_sku_facts(spark, landing, root, feeds.ads, feeds.products, dearer)
    want = pf.monthly_sku_fact(feeds.settlement_lines, feeds.ads, dearer, feeds.products)
    assert _rows(found.select(*want.columns)) == _rows(want)
