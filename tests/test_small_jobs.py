"""Jobs on small rows built here, each with odd rows (NULLs, repeats, bad dates, zero amounts).

Expected results come from plain Python over the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerloom import schemas
from ledgerloom.operators import journal as jr
from ledgerloom.operators import profitability as pf
from ledgerloom.operators import vouchers as vo
from ledgerloom.sources.sinks import KeyColumnSkipped, read_snapshot, sync_snapshots

CHART = [
    (6, "bank_a", "current_assets", "assets", "cash", 5006, 0),
    (8, "bank_b", "current_assets", "assets", "cash", 5008, 0),
    (9, "marketplace_receivable", "current_assets", "assets", "operating", 5009, 0),
    (70, "card_payable", "current_liabilities", "liabilities", "operating", 5070, 0),
    (80, "owner_contribution", "equity", "equity", "financing", 5080, 0),
    (101, "sales", "income", "revenue", "operating", 5101, 21),
    (110, "selling_fees", "expense", "expenses", "operating", 5110, 34),
    (115, "sundry_expense", "expense", "expenses", "operating", 5115, 34),
    (118, "supplies", "expense", "expenses", "operating", 5118, 34),
]


@pytest.fixture(scope="module")
def chart(spark):
    return spark.createDataFrame(CHART, schemas.ACCOUNTS)


def _totals(legs):
    per = defaultdict(lambda: [0, 0])
    for r in legs:
        per[(r["seller_id"], r["source_table"], r["source_id"])][r["entry_side"] == "credit"] += r["amount_jpy"]
    return per


def test_settlement_posting_balances_and_skips_repeats(spark):
    ts = dt.datetime(2024, 3, 20, 9, 0)
    start, end, dep = dt.date(2024, 3, 1), dt.date(2024, 3, 14), dt.date(2024, 3, 16)
    rows = [
        (1, 1, 100, start, end, dep, dep, "SKU1", "Order", "ItemPrice", "Principal", 1000, 1, ts),
        (1, 1, 100, start, end, dep, dep, "SKU1", "Order", "ItemPrice", "Principal", 1000, 1, ts),  # re-landed copy
        (2, 1, 100, start, end, dep, dep, "SKU1", "Order", "ItemFees", "Commission", -150, None, ts),
        (3, 1, 100, start, end, dep, None, None, "other-transaction", "other-transaction",
         "Transfer of funds unsuccessful", 500, None, ts),
        (4, 1, 100, start, end, dep, dep, "SKU1", "Order", "ItemFees", "FBAPerUnitFulfillmentFee", 0, None, ts),
    ]
    lines = spark.createDataFrame(rows, schemas.SETTLEMENT_LINES)
    summary = jr.summarize_settlements(lines).collect()
    assert len(summary) == 1
    legs = jr.post_settlements(jr.summarize_settlements(lines)).collect()
    per = _totals(legs)
    assert all(d == c for d, c in per.values())
    # the repeated line counts once; the failed transfer stays out of the posted buckets
    posted = sum(r["amount_jpy"] for r in legs if r["entry_side"] == "debit")
    assert posted == 1000 + 150
    assert {r["journal_date"] for r in legs} == {dep}


def test_bank_posting_follows_sign_and_skips_uncategorised(spark, chart):
    rows = [
        (1, 1, "bank_a", "2024-01-05", 5000, "MKTPL PAYOUT 100", 9, None, None),
        (2, 1, "bank_a", "2024/1/6", -1200, "supplies", 118, None, None),
        (3, 1, "bank_a", "2024-02-30", -300, "bad date still posts", 118, None, None),
        (4, 1, "bank_a", "2024-01-07", -700, "not yet categorised", None, None, None),
        (5, 1, "bank_b", "2024-01-08", 0, "zero amount posts", 80, None, None),
    ]
    legs = jr.post_bank_lines(spark.createDataFrame(rows, schemas.BANK_LINES), chart).collect()
    by_id = defaultdict(dict)
    for r in legs:
        by_id[r["source_id"]][r["entry_side"]] = (r["account_name"], r["amount_jpy"], r["journal_date"])
    assert set(by_id) == {"1", "2", "3", "5"}
    assert by_id["1"]["debit"][0] == "bank_a" and by_id["1"]["credit"][0] == "marketplace_receivable"
    assert by_id["2"]["debit"][:2] == ("supplies", 1200) and by_id["2"]["credit"][0] == "bank_a"
    assert by_id["2"]["debit"][2] == dt.date(2024, 1, 6)
    assert by_id["3"]["debit"][2] is None
    assert all(d == c for d, c in _totals(legs).values())


def test_learned_merchant_rules_match_python(spark):
    rows = [
        (1, 1, "2024-01-01", "COFFEE, INC", "coffee", -500, "2024-02-10", None, 118, 7),
        (2, 1, "2024-01-02", "COFFEE, INC", "coffee", -450, "2024-02-10", None, 118, 7),
        (3, 1, "2024-01-03", "COFFEE, INC", "coffee", -400, "2024-02-10", None, None, 7),
        (4, 1, "2024-01-04", "SHOP", "shop", -100, "2024-02-10", None, 118, 7),
        (5, 1, "2024-01-05", "SHOP", "shop", -100, "2024-02-10", None, 115, 7),
        (6, 1, "2024-01-06", "SHOP", "shop", -100, "2024-02-10", None, None, 7),
        (7, 2, "2024-01-07", "COFFEE, INC", "coffee", -300, "2024-02-10", None, None, 8),
        (8, 2, "2024-01-08", None, "no merchant", -300, "2024-02-10", False, None, 8),
    ]
    cards = spark.createDataFrame(rows, schemas.CARD_LINES)
    rules = jr.learn_merchant_rules(cards).collect()
    assert [(r["seller_id"], r["match_value"], r["account_id"]) for r in rules] == [(1, "COFFEE, INC", 118)]
    out = {r["id"]: (r["account_id"], r["rule_applied"])
           for r in jr.apply_merchant_rules(cards, jr.learn_merchant_rules(cards), by=["seller_id"]).collect()}
    assert out[3] == (118, True)      # filled from the seller's own history
    assert out[6] == (None, False)    # two accounts used for SHOP, so no rule
    assert out[7] == (None, False)    # another seller's history does not apply
    assert out[8] == (None, False)


def test_snapshots_refuse_key_columns_and_round_trip(spark, out_dir):
    df = spark.createDataFrame([(1, 1, "a", 10), (2, 1, None, 20)], "id long, seller_id long, memo string, amount long")
    with pytest.raises(KeyColumnSkipped):
        sync_snapshots(spark, {"t": (df, ["seller_id"])}, out_dir)
    report = sync_snapshots(spark, {"t": (df, ["memo"])}, out_dir).collect()
    assert [(r["table_name"], r["rows_written"], r["columns_written"]) for r in report] == [("t", 2, 3)]
    again = sync_snapshots(spark, {"t": (df, ["memo"])}, out_dir).collect()
    assert again == report
    assert sorted(read_snapshot(spark, f"{out_dir}/t").collect()) == sorted(df.drop("memo").collect())


def test_income_true_up_ignores_existing_adjustment(spark, chart):
    journal = spark.createDataFrame([
        (1, "bank", "1", "credit", dt.date(2023, 5, 1), 2023, "sales", 10000, None, "sale"),
        (1, "bank", "1", "debit", dt.date(2023, 5, 1), 2023, "bank_a", 10000, None, "sale"),
        (1, "card", "2", "debit", dt.date(2023, 6, 1), 2023, "supplies", 3000, None, "pens"),
        (1, "card", "2", "credit", dt.date(2023, 6, 1), 2023, "card_payable", 3000, None, "pens"),
        (1, "manual", "manual_9", "debit", dt.date(2023, 12, 31), 2023, "sundry_expense", 500, None, "ADJ 2023"),
        (1, "manual", "manual_9", "credit", dt.date(2023, 12, 31), 2023, "owner_contribution", 500, None, "ADJ 2023"),
    ], schemas.JOURNAL)
    filed = spark.createDataFrame([(1, 2023, 7600), (2, 2023, 100)],
                                  "seller_id long, fiscal_year long, filed_net_income long")
    is_adj = journal["description"].startswith("ADJ")
    out = {r["seller_id"]: r for r in vo.income_true_up(journal, chart, filed, is_adj).collect()}
    assert out[1]["measured_net_income"] == 7000 and out[1]["existing_adjustment"] == -500
    assert out[1]["entry"] == 600
    assert (out[1]["debit_account"], out[1]["credit_account"], out[1]["amount_jpy"]) == (
        "owner_contribution", "sundry_expense", 600)
    assert out[2]["entry"] == 100


def test_channel_summary_matches_python(spark):
    rows = [(1, 1, "2024/1/5", "販売売上", "STORE A", "x", 1000),
            (2, 1, "2024-01-20", "返品", "STORE A", "x", 300),
            (3, 1, "2024/2/1", "販売売上", "STORE B", None, 700),
            (4, 1, "n/a", None, "STORE B", "y", 50),
            (5, 2, "2024/2/1", "販売売上", "STORE C", "z", 10)]
    typed = [r[:4] + (f" {r[4].title()} ",) + r[5:] for r in rows]  # case and blanks of a channel don't matter
    reports = spark.createDataFrame(typed, "id long, seller_id long, entry_date string, entry_type string, "
                                           "marketplace string, description string, amount long")
    got = Counter((r["seller_id"], r["level"], r["sale_category"], r["marketplace"], r["month"],
                   r["sales_count"], r["total_amount"]) for r in pf.channel_sales_summary(reports).collect())
    want = Counter()
    months = {1: dt.date(2024, 1, 1), 2: dt.date(2024, 1, 1), 3: dt.date(2024, 2, 1), 4: None, 5: dt.date(2024, 2, 1)}
    for level, pick in (("category", lambda r: (r[3], None, None)), ("marketplace", lambda r: (None, r[4], None)),
                        ("month", lambda r: (None, None, months[r[0]])), ("overall", lambda r: (None, None, None))):
        groups = defaultdict(list)
        for r in rows:
            groups[(r[1],) + pick(r)].append(r[6])
        for key, amounts in groups.items():
            want[(key[0], level) + key[1:] + (len(amounts), sum(amounts))] += 1
    assert got == want


def test_sku_fact_of_odd_lines(spark):
    ts, day, month = dt.datetime(2024, 3, 20, 9, 0), dt.date(2024, 3, 5), dt.date(2024, 3, 1)

    def line(n, sku, kind, amount, quantity=None, seller=1, posted=day):
        return (n, seller, 100, day, day, day, posted, sku, *kind, amount, quantity, ts)

    sale, fee = ("Order", "ItemPrice", "Principal"), ("Order", "ItemFees", "Commission")
    rows = [
        line(1, "A", sale, 1000, 2), line(1, "A", sale, 1000, 2),  # the line landed twice
        line(2, "A", fee, -150), line(3, "A", ("Order", "ItemPrice", None), 70), line(4, "A", ("Refund", None, None), -300, 1),
        line(5, "A", ("Order", "ItemPrice", "Shipping"), 500, 2),  # in no sum
        line(6, "B", fee, -20), line(7, "C", ("Order", "ItemPrice", "Shipping"), 500, 1),  # nothing sold
        line(8, None, sale, 900, 1), line(9, "A", sale, 900, 1, posted=None),
        line(10, "A", sale, 80, 1, seller=None), line(11, "", sale, 60, None),
    ]
    products = [(1, 1, "A", "X1"), (2, 1, "A2", "X1"), (3, 1, "", None)]
    costs = [(1, dt.date(2024, 1, 1), dt.date(2024, 3, 9), Decimal(100)), (1, dt.date(2024, 3, 10), None, Decimal(120))]
    ads = [(day, 1, "X1", "A2", Decimal("10.50")), (day, 1, "X1", None, Decimal("0.25")), (day, None, "X1", "A", Decimal(7))]

    def table(name, rows, *columns):
        schema = schemas.FEEDS[name]
        whole = [tuple(dict(zip(columns, r)).get(c) for c in schema.names) for r in rows]
        return spark.createDataFrame(whole, schema)

    fact = pf.monthly_sku_fact(
        spark.createDataFrame(rows, schemas.SETTLEMENT_LINES),
        table("ads", ads, "report_date", "seller_id", "advertised_asin", "advertised_sku", "ad_cost"),
        table("cost_history", costs, "product_id", "effective_start_date", "effective_end_date", "standard_cost"),
        table("products", products, "id", "seller_id", "sku", "asin"))
    found = {(r.seller_id, r.sku): r for r in fact.collect()}
    assert set(found) == {(1, "A"), (None, "A"), (1, "")} and fact.count() == 3
    a = found[1, "A"]
    assert (a.month, a.qty, a.sales, a.tax, a.fees, a.points, a.promotions, a.refunds) == (month, 2, 1000, 0, -150, 0, 0, -300)
    assert (a.ad_cost, a.unit_cost, a.net_profit_after_refund) == (10.75, 120.0, 1000 - 240 - 150 - 10.75 - 300)
    assert (found[None, "A"].ad_cost, found[None, "A"].unit_cost, found[1, ""].qty) == (0.0, 0.0, 0)


def test_profit_change_of_gaps_returns_and_unknown_sellers(spark):
    month = lambda m: dt.date(2024, m, 1)
    columns = ("seller_id long, month date, sku string, qty long, sales long, fees long, points long, promotions long, "
               "refunds long, ad_cost double, unit_cost double, net_profit_after_refund double")
    fact = spark.createDataFrame([
        (1, month(1), "A", 2, 200, -20, 0, 0, 0, 10.0, 30.0, 110.0), (1, month(2), "A", 4, 300, -40, 0, 0, -50, 10.0, 30.0, 80.0),
        (1, month(4), "A", 1, 100, 0, 0, 0, 0, 0.0, 0.0, 100.0),  # nothing of the seller in March and May
        (1, month(1), "B", 0, 50, 0, 0, 0, 0, 0.0, 0.0, 50.0),  # sales without a quantity, then none
        (1, month(1), "C", 0, 5, 0, 0, 0, 0, 0.0, 0.0, 5.0), (1, month(2), "C", 1, 9, 0, 0, 0, 0, 0.0, 0.0, 9.0),
        (None, month(1), "A", 1, 7, 0, 0, 0, 0, 0.0, 0.0, 7.0)], columns)
    found = {(r.month.month, r.sku): tuple(r)[3:] for r in pf.explain_profit_change(fact).collect()}
    assert found == {
        (1, "A"): (110.0, 110.0, 0, 0, 0, 0, 0), (1, "B"): (50.0, 50.0, 0, 0, 0, 0, 0), (1, "C"): (5.0, 5.0, 0, 0, 0, 0, 0),
        (2, "A"): (-30.0, 110.0, -100.0, 0, 0, 10.0, -50.0), (2, "B"): (-50.0, -50.0, 0, 0, 0, 0, 0),
        (2, "C"): (4.0, 4.0, 0, 0, 0, 0, 0), (4, "A"): (100.0, 100.0, 0, 0, 0, 0, 0)}
