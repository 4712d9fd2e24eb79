"""Inventory ledger, valuation at standard cost, and cost of goods sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import BOOKS_END, month_end, month_start, parse_text_date
from ledgerloom.functions.money import foreign_to_yen, round_yen
from ledgerloom.operators.joins import covering_join, effective_join
from ledgerloom.operators.legs import account_by_name, two_legs
from ledgerloom.operators.windows import latest_per_key
from ledgerloom.schemas import JOURNAL_COLUMNS, SHEET_CHANGES

ITEM_KEYS = ["seller_id", "fnsku", "asin", "msku", "disposition"]

# Event types that map straight to a movement column.
EVENT_COLUMNS = {
    "Receipts": "receipts",
    "Shipments": "customer_shipments",
    "CustomerReturns": "customer_returns",
    "VendorReturns": "vendor_returns",
    "WhseTransfers": "warehouse_transfers",
}
# Adjustment reason codes: F found, M lost, D damaged, E disposed; anything else is other.
ADJUSTMENT_REASONS = {"F": "found", "M": "lost", "D": "damaged", "E": "disposed"}
MOVEMENT_COLUMNS = ["receipts", "customer_shipments", "customer_returns", "vendor_returns",
                    "warehouse_transfers", "found", "lost", "damaged", "disposed", "other_events"]


def movement_kind():
    kind = None
    for event, col in EVENT_COLUMNS.items():
        cond = F.col("event_type") == event
        kind = F.when(cond, col) if kind is None else kind.when(cond, col)
    adj = F.col("event_type") == "Adjustments"
    for reason, col in ADJUSTMENT_REASONS.items():
        kind = kind.when(adj & (F.col("reason") == reason), col)
    return kind.when(adj, "other_events")


def summarize_movements(events: DataFrame) -> DataFrame:
    """Monthly movement totals per item and disposition; signs kept as given."""
    tagged = events.select(*ITEM_KEYS, month_start("event_date").alias("month"),
                           movement_kind().alias("_kind"),
                           F.coalesce("quantity", F.lit(0)).alias("_qty"))
    sums = [F.coalesce(F.sum(F.when(F.col("_kind") == c, F.col("_qty"))), F.lit(0))
            .cast("bigint").alias(c) for c in MOVEMENT_COLUMNS]
    out = tagged.groupBy("seller_id", "month", "fnsku", "asin", "msku", "disposition").agg(*sums)
    return out.select("seller_id", "month", "fnsku", "asin", "msku", "disposition",
                      *MOVEMENT_COLUMNS)


def roll_forward(events: DataFrame, books_end=BOOKS_END, carried: DataFrame | None = None) -> DataFrame:
    """Monthly opening and closing quantity per item on a true calendar.

    ``carried`` holds closing balances of another source to start from: the item
    keys, ``month`` and ``ending_balance``, one month before the first event month at
    the latest. Those months are not returned.

    Months run from the item's first event month to ``books_end``. A month
    has a row when the item moved in it or its opening balance is non-zero;
    idle stretches are filled by expanding each event month forward to the
    next one, only while the carried balance is non-zero. The window is keyed
    by item, so no partition holds more than one item's months.
    """
    last_month = F.lit(books_end).cast("date")
    last_month = month_start(last_month)
    monthly = (events.select(*ITEM_KEYS, month_start("event_date").alias("month"),
                             F.coalesce("quantity", F.lit(0)).alias("_qty"))
               .filter(F.col("month") <= last_month)
               .groupBy(*ITEM_KEYS, "month").agg(F.sum("_qty").cast("bigint").alias("net_change")))
    if carried is not None:
        monthly = monthly.withColumn("_carried", F.lit(False)).unionByName(carried.select(
            *ITEM_KEYS, "month", F.col("ending_balance").alias("net_change"), F.lit(True).alias("_carried")))
    else:
        monthly = monthly.withColumn("_carried", F.lit(False))
    w = Window.partitionBy(*ITEM_KEYS).orderBy("month")
    running = monthly.select(
        *ITEM_KEYS, "month", "net_change", "_carried",
        F.sum("net_change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint").alias("ending_balance"),
        F.lead("month").over(w).alias("_next"))
    # each month with movement is followed by its idle months while the balance is non-zero;
    # one row expands to both, so the window result is used once
    gap_to = F.coalesce(F.add_months("_next", -1), last_month)
    span_end = F.when(F.col("ending_balance") != 0, gap_to).otherwise(F.col("month"))
    expanded = running.select(
        *ITEM_KEYS, "net_change", "ending_balance", "_carried",
        F.posexplode(F.sequence(F.col("month"), span_end, F.expr("interval 1 month"))).alias("_pos", "_month"))
    idle = F.col("_pos") > 0
    out = expanded.filter(idle | ~F.col("_carried")).select(
        *ITEM_KEYS, F.col("_month").alias("month"),
        F.when(idle, F.col("ending_balance")).otherwise(F.col("ending_balance") - F.col("net_change"))
        .cast("bigint").alias("starting_balance"),
        F.when(idle, F.lit(0)).otherwise(F.col("net_change")).cast("bigint").alias("net_change"),
        F.col("ending_balance").cast("bigint").alias("ending_balance"))
    return out.select("seller_id", "month", "fnsku", "asin", "msku", "disposition",
                      "starting_balance", "net_change", "ending_balance")


def _unit_costs(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Products with their cost versions, cost rounded to whole yen."""
    return products.select(
        F.col("id").alias("_product_id"), F.col("seller_id").alias("_p_seller"),
        F.col("sku").alias("_p_sku")).join(
        costs.select(F.col("product_id").alias("_product_id"), "effective_start_date",
                     "effective_end_date", round_yen("standard_cost").alias("unit_cost")),
        "_product_id")


def value_at(quantities: DataFrame, products: DataFrame, costs: DataFrame, date) -> DataFrame:
    """Attach ``unit_cost`` in force on ``date`` to rows keyed by seller and msku.

    Unmatched rows drop out (inner as-of join).
    """
    versions = _unit_costs(products, costs)
    return effective_join(quantities, versions,
                          [("seller_id", "_p_seller"), ("msku", "_p_sku")], date)


def value_inventory(roll: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Month-end value per seller: sellable closing quantity x cost in force at month end."""
    sellable = roll.filter(F.col("disposition") == "SELLABLE").select(
        "seller_id", "month", "msku", "ending_balance", month_end("month").alias("_asof"))
    valued = value_at(sellable, products, costs, F.col("_asof"))
    return (valued.groupBy("seller_id", "month")
            .agg(F.sum(F.col("ending_balance") * F.col("unit_cost")).cast("bigint")
                 .alias("inventory_value")))


def agent_purchase_rows(agency: DataFrame, account_id: int = 109) -> DataFrame:
    """Unlinked agent rows booked to ``account_id`` with yen per row and parsed date."""
    return agency.filter(F.col("transfer_id").isNull() & (F.col("account_id") == account_id)
                         & F.col("amount_foreign").isNotNull()).select(
        "seller_id", "amount_foreign", "cost_category", parse_text_date("transaction_date").alias("_date"),
        F.abs(foreign_to_yen("amount_foreign", "exchange_rate")).alias("yen"))


def monthly_purchases(agency: DataFrame, account_id: int = 109) -> DataFrame:
    """Stock bought through agents per month (refunds ignored)."""
    rows = agent_purchase_rows(agency, account_id).filter(
        (F.col("amount_foreign") < 0) & F.col("_date").isNotNull())
    return (rows.groupBy("seller_id", month_start("_date").alias("month"))
            .agg(F.sum("yen").cast("bigint").alias("purchases")))


def shipment_cogs(movements: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Units shipped per SKU and month at the cost version covering the whole month."""
    shipped = (movements.groupBy("seller_id", "month", "msku")
               .agg(F.abs(F.sum("customer_shipments")).cast("bigint").alias("shipped_units"))
               .filter(F.col("shipped_units") != 0))
    versions = _unit_costs(products, costs)
    joined = covering_join(shipped, versions, [("seller_id", "_p_seller"), ("msku", "_p_sku")],
                           F.col("month"))
    return joined.select("seller_id", "month", "msku", "shipped_units", "unit_cost",
                         (F.col("shipped_units") * F.col("unit_cost")).cast("bigint").alias("cogs"))


def periodic_cogs(values: DataFrame, purchases: DataFrame) -> DataFrame:
    """Opening + purchases - closing per month present in either input.

    The opening is the previous calendar month's closing value, 0 when that
    month has no value. Values and purchases are aligned once; the opening
    comes from the previous aligned row when it is exactly one month earlier
    (every month with a value is an aligned row).
    """
    v = values.select("seller_id", "month", F.col("inventory_value").alias("_closing"))
    p = purchases.select("seller_id", "month", F.col("purchases").alias("_purchases"))
    aligned = v.join(p, ["seller_id", "month"], "full")
    w = Window.partitionBy("seller_id").orderBy("month")
    hit = F.lag("month").over(w) == F.add_months(F.col("month"), -1)
    out = aligned.select(
        "seller_id", "month",
        F.coalesce(F.when(hit, F.lag("_closing").over(w)), F.lit(0)).cast("bigint").alias("opening"),
        F.coalesce("_purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("_closing", F.lit(0)).cast("bigint").alias("closing"))
    cogs = F.col("opening") + F.col("purchases") - F.col("closing")
    return out.withColumn("cogs", cogs.cast("bigint")).withColumn("postable", F.col("cogs") > 0)


def post_cogs(periodic: DataFrame, annual_targets: DataFrame | None = None) -> DataFrame:
    """Post periodic cost of sales: Dr purchases, Cr inventory.

    Open years post every positive month. A year with an annual target
    (``seller_id, fiscal_year, target``) is closed: January to November post
    their positive months, and December posts the target minus those, reversed
    when negative. Ids are ``inv_YYYY_MM_cogs``.
    """
    p = periodic.withColumn("fiscal_year", F.year("month").cast("bigint"))
    if annual_targets is None:
        annual_targets = p.sparkSession.createDataFrame([], "seller_id bigint, fiscal_year bigint, target bigint")
    t = annual_targets.select("seller_id", "fiscal_year", F.col("target").cast("bigint"))
    p = p.join(t, ["seller_id", "fiscal_year"], "left")
    open_rows = p.filter(F.col("target").isNull() & (F.col("cogs") > 0)).select(
        "seller_id", "month", F.col("cogs").alias("amount"))
    closed = p.filter(F.col("target").isNotNull())
    early = closed.filter((F.month("month") < 12) & (F.col("cogs") > 0))
    posted_early = early.groupBy("seller_id", "fiscal_year").agg(F.sum("cogs").alias("_early"))
    december = (t.join(posted_early, ["seller_id", "fiscal_year"], "left")
                .select("seller_id",
                        F.make_date(F.col("fiscal_year").cast("int"), F.lit(12), F.lit(1)).alias("month"),
                        (F.col("target") - F.coalesce("_early", F.lit(0))).cast("bigint").alias("amount")))
    rows = open_rows.unionByName(early.select("seller_id", "month", F.col("cogs").alias("amount"))) \
        .unionByName(december).filter(F.col("amount") != 0)
    legs = two_legs(
        rows, seller_id="seller_id", source_table="inventory_cogs",
        source_id=F.concat(F.lit("inv_"), F.date_format("month", "yyyy_MM"), F.lit("_cogs")),
        journal_date=month_end("month"),
        description=F.concat(F.lit("cost of sales "), F.date_format("month", "yyyy-MM")),
        amount="amount", first=account_by_name("purchases"), second=account_by_name("inventory"),
        swap=F.col("amount") < 0)
    return legs.select(*JOURNAL_COLUMNS)


def december_quantities(roll: DataFrame) -> DataFrame:
    """Sellable December closing quantity per seller, year and msku."""
    return (roll.filter((F.col("disposition") == "SELLABLE") & (F.month("month") == 12))
            .groupBy("seller_id", F.year("month").cast("bigint").alias("fiscal_year"), "msku")
            .agg(F.sum("ending_balance").cast("bigint").alias("qty")))


def annual_inventory(roll: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Opening stock at 1 January cost and closing stock at 31 December cost, per year."""
    dec = december_quantities(roll)
    years = dec.select("seller_id", "fiscal_year").distinct()
    closing_q = dec.withColumn("_asof", F.make_date(F.col("fiscal_year").cast("int"), F.lit(12), F.lit(31)))
    opening_q = dec.select("seller_id", (F.col("fiscal_year") + 1).alias("fiscal_year"), "msku", "qty") \
        .withColumn("_asof", F.make_date(F.col("fiscal_year").cast("int"), F.lit(1), F.lit(1)))
    closing = (value_at(closing_q, products, costs, F.col("_asof"))
               .groupBy("seller_id", "fiscal_year")
               .agg(F.sum(F.col("qty") * F.col("unit_cost")).cast("bigint").alias("closing_value")))
    opening = (value_at(opening_q, products, costs, F.col("_asof"))
               .groupBy("seller_id", "fiscal_year")
               .agg(F.sum(F.col("qty") * F.col("unit_cost")).cast("bigint").alias("opening_value")))
    both = years.join(years.select("seller_id", (F.col("fiscal_year") + 1).alias("fiscal_year")),
                      ["seller_id", "fiscal_year"])
    out = (both.join(opening, ["seller_id", "fiscal_year"], "left")
           .join(closing, ["seller_id", "fiscal_year"], "left"))
    out = out.select("seller_id", "fiscal_year",
                     F.coalesce("opening_value", F.lit(0)).cast("bigint").alias("opening_value"),
                     F.coalesce("closing_value", F.lit(0)).cast("bigint").alias("closing_value"))
    return out.withColumn("profit_effect", (F.col("closing_value") - F.col("opening_value")).cast("bigint"))


def post_annual_inventory(annual: DataFrame) -> DataFrame:
    """Year-end stock-take entries: reverse the opening value, book the closing value."""
    rows = annual.select(
        "seller_id", F.make_date(F.col("fiscal_year").cast("int"), F.lit(12), F.lit(31)).alias("_date"),
        F.col("fiscal_year"), F.col("profit_effect").alias("amount")).filter(F.col("amount") != 0)
    legs = two_legs(
        rows, seller_id="seller_id", source_table="inventory_annual",
        source_id=F.concat(F.lit("inv_"), F.col("fiscal_year").cast("string"), F.lit("_annual")),
        journal_date="_date",
        description=F.concat(F.lit("stock-take "), F.col("fiscal_year").cast("string")),
        amount="amount", first=account_by_name("inventory"), second=account_by_name("purchases"),
        swap=F.col("amount") < 0)
    return legs.select(*JOURNAL_COLUMNS)


def cogs_schedule(values: DataFrame, agency: DataFrame, first_year: int = 2022,
                  last_year: int = 2025, account_id: int = 109) -> DataFrame:
    """Annual opening, purchases net of refunds, closing and cost of goods sold."""
    dec = values.filter(F.month("month") == 12).select(
        "seller_id", F.year("month").cast("bigint").alias("fiscal_year"),
        F.col("inventory_value").alias("closing"))
    rows = agent_purchase_rows(agency, account_id).filter(F.col("_date").isNotNull()) \
        .withColumn("fiscal_year", F.year("_date").cast("bigint"))
    flows = rows.groupBy("seller_id", "fiscal_year").agg(
        F.coalesce(F.sum(F.when(F.col("amount_foreign") < 0, F.col("yen"))), F.lit(0)).alias("spent"),
        F.coalesce(F.sum(F.when(F.col("amount_foreign") > 0, F.col("yen"))), F.lit(0)).alias("refunded"))
    sellers = values.select("seller_id").unionByName(rows.select("seller_id")).distinct()
    grid = sellers.select("seller_id", F.explode(F.sequence(F.lit(first_year).cast("bigint"),
                                                            F.lit(last_year).cast("bigint")))
                          .alias("fiscal_year"))
    opening = dec.select("seller_id", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                         F.col("closing").alias("opening"))
    out = (grid.join(opening, ["seller_id", "fiscal_year"], "left")
           .join(flows, ["seller_id", "fiscal_year"], "left")
           .join(dec, ["seller_id", "fiscal_year"], "left"))
    out = out.select("seller_id", "fiscal_year",
                     *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                       for c in ["opening", "spent", "refunded", "closing"]])
    return out.withColumn("cogs", (F.col("opening") + F.col("spent") - F.col("refunded")
                                   - F.col("closing")).cast("bigint"))


def inventory_continuity(summary: DataFrame) -> DataFrame:
    """Months whose opening differs from the previous month's closing, per item.

    ``summary`` is a landed monthly summary with ``starting_balance`` and
    ``ending_balance`` per item and month. The first month of an item has no
    predecessor and is not checked; a skipped month compares with 0.
    """
    item = Window.partitionBy(*ITEM_KEYS)
    month_before = item.orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-1, -1)
    known = summary.dropna(subset=[*ITEM_KEYS, "month"])
    out = known.withColumns({
        "_first": F.min("month").over(item),
        "_before": F.collect_list(F.struct(F.col("ending_balance").alias("_closing"))).over(month_before)})
    out = out.filter(F.col("month") > F.col("_first")).select("*", F.inline_outer("_before")).select(
        "seller_id", "month", "fnsku", "asin", "msku", "disposition", "starting_balance",
        F.coalesce("_closing", F.lit(0)).cast("bigint").alias("previous_closing"))
    return out.withColumn("difference", F.col("starting_balance") - F.col("previous_closing")) \
        .withColumn("continuous", F.col("difference") == 0)


SHEET_STATUSES = {"販売可": "SELLABLE", "欠陥品・不良品": "DEFECTIVE", "欠陥品": "DEFECTIVE", "不良品": "DEFECTIVE"}


def sheet_months(rows: DataFrame) -> DataFrame:
    """Hand-kept stock sheets as monthly balances, in the columns of :func:`roll_forward`.

    ``month_text`` is MM/YYYY; rows with any other text drop out. NULL numbers are
    0. Of several rows for an item and month the one entered last counts.
    """
    keys = ["seller_id", "month", "fnsku", "asin", "msku", "disposition"]
    status = F.coalesce(F.create_map(*[F.lit(x) for kv in SHEET_STATUSES.items() for x in kv])[F.col("status")], "status")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    month = F.when(F.col("month_text").rlike(r"^[0-9]{2}/[0-9]{4}$"),
                   F.try_to_date(F.concat(F.lit("01/"), "month_text"), "dd/MM/yyyy"))
    dated = rows.select(
        "row_id", "seller_id", month.alias("month"), "fnsku", "asin", "msku", status.alias("disposition"),
        number("starting_balance").alias("starting_balance"),
        sum(map(number, SHEET_CHANGES)).cast("bigint").alias("net_change"),
        number("ending_balance").alias("ending_balance")).filter("month is not null")
    return latest_per_key(dated, keys, "row_id").drop("row_id")


def joined_ledger(sheets: DataFrame, events: DataFrame, first_event_month) -> DataFrame:
    """One monthly stock ledger: sheets before ``first_event_month``, then events carried on from their closings."""
    first = F.lit(first_event_month)
    typed = sheets.filter(F.col("month") < first)
    carried = typed.filter(F.col("month") == F.add_months(first, -1))
    moved = roll_forward(events.filter(F.col("event_date") >= first), carried=carried)
    return typed.withColumn("source", F.lit("sheet")).unionByName(moved.withColumn("source", F.lit("events")))
