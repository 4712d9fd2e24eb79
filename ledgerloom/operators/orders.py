"""Purchase orders: what the warehouse has received of them, and the standard costs that follow from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import OPEN_END, open_end, parse_text_date
from ledgerloom.operators.windows import running_total

# Order lines of this kind are goods; the others are wrapping and inserts.
GOODS = "商品本体"
# What agents charge for goods.
GOODS_COST = "商品代金"


def fill_orders(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Fill order lines with receipts of the same seller and SKU, oldest line first.

    ``lines``: ``id, seller_id, sku, order_date`` (text), ``quantity``; ``receipts``:
    ``seller_id, sku, date, quantity``. A line gets what the lines before it leave
    of all receipts. ``filled_on`` is the first day by whose end the receipts so
    far cover the line. Days on which they reach a new height are kept per SKU,
    which the calendar bounds, so no two long lists are joined.
    """
    key = ["seller_id", "sku"]
    daily = receipts.groupBy(*key, "date").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("_day"))
    by_day = Window.partitionBy(*key).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = daily.withColumn("total", F.sum("_day").over(by_day))
    before = Window.partitionBy(*key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    highs = so_far.withColumn("_high", F.coalesce(F.max("total").over(before), F.lit(0)))
    received = highs.groupBy(*key).agg(
        F.sum("_day").alias("_received"),
        F.sort_array(F.collect_list(F.when(F.col("total") > F.col("_high"), F.struct("total", "date")))).alias("_highs"))
    # lines without a readable date come last
    dated = lines.withColumn("_date", F.coalesce(parse_text_date("order_date"), F.lit(OPEN_END)))
    ordered = running_total(dated, key, "_date", ["id"], "quantity", out="_ordered")
    out = ordered.join(received, key, "left")
    got = F.least(F.greatest(F.coalesce("_received", F.lit(0)) - (F.col("_ordered") - F.col("quantity")), F.lit(0)),
                  F.col("quantity"))
    reached = F.try_element_at(F.filter("_highs", lambda high: high["total"] >= F.col("_ordered")), F.lit(1))["date"]
    return out.withColumn("received_quantity", got.cast("bigint")).select(
        "id", "seller_id", "sku", "quantity", "received_quantity",
        (F.col("quantity") - F.col("received_quantity")).alias("open_quantity"),
        F.when(F.col("quantity") == F.col("received_quantity"), reached).alias("filled_on"))


def standard_costs(lines: DataFrame, agency: DataFrame) -> DataFrame:
    """Standard cost per seller, SKU and year of its orders: price x exchange rate x overhead factor.

    The price is the mean unit price of goods in foreign currency, weighted by
    quantity. The rate is that of the year's latest funded deposit with an agent.
    The factor compares all money sent to the agents with what they charged for
    goods, so freight, inspection and fees are spread over the goods. The cost
    is NULL where a part is missing or not above 0.
    """
    year = F.year("_date").cast("bigint").alias("year")
    goods = (F.col("item_kind") == GOODS) & (F.col("quantity") > 0) & F.col("unit_price").isNotNull() & F.col("sku").isNotNull()
    prices = lines.filter(goods).withColumn("_date", parse_text_date("order_date")).filter("_date is not null").groupBy(
        "seller_id", year, "sku").agg(
        F.sum("quantity").alias("quantity"),
        (F.sum(F.col("quantity") * F.col("unit_price")).cast("double") / F.sum("quantity")).alias("price"))
    funding = F.col("transfer_id").isNotNull()
    spending = agency.withColumn("_date", parse_text_date("transaction_date")).filter("_date is not null").groupBy(
        "seller_id", year).agg(
        F.sum(F.when(funding, F.col("amount_foreign"))).cast("double").alias("funded"),
        (-F.sum(F.when(F.col("cost_category") == GOODS_COST, F.col("amount_foreign")))).cast("double").alias("goods"),
        F.max(F.when(funding & F.col("exchange_rate").isNotNull(), F.struct("_date", "id", "exchange_rate")))[
            "exchange_rate"].cast("double").alias("rate"))
    out = prices.join(spending, ["seller_id", "year"], "left")
    usable = F.least("price", "rate", "funded", "goods") > 0
    for part in ("rate", "funded", "goods"):
        usable = usable & F.col(part).isNotNull()
    return out.select("seller_id", "year", "sku", "quantity", "price", "rate",
                      F.when(usable, F.col("funded") / F.col("goods")).alias("overhead_factor"),
                      F.when(usable, F.col("price") * F.col("rate") * F.col("funded") / F.col("goods")).alias("standard_cost"))


def renew_costs(history: DataFrame, products: DataFrame, costs: DataFrame, start: dt.date) -> DataFrame:
    """Enter new costs as versions from ``start`` on and end the versions before them.

    ``costs`` has ``seller_id, sku, standard_cost``. A new version replaces one that
    starts on the same day and ends the day before the product's next version.
    Returns all versions with ``action``: new, closed or kept. Run again over its
    result, it gives the same versions.
    """
    columns = ["product_id", "effective_start_date", "effective_end_date", "standard_cost"]
    fresh = products.select(F.col("id").alias("product_id"), "seller_id", "sku").join(
        costs.filter("standard_cost is not null"), ["seller_id", "sku"]).select(
        "product_id", F.col("standard_cost").alias("_new_cost"))
    first = F.lit(start)
    joined = history.select(*columns[:3], F.col("standard_cost").cast("double").alias("standard_cost")).join(
        fresh, "product_id", "left")
    renewed = F.col("_new_cost").isNotNull()
    ends_later = (F.col("effective_start_date") < first) & (open_end("effective_end_date") >= first)
    old = joined.filter(~(renewed & (F.col("effective_start_date") == first))).select(
        "product_id", "effective_start_date",
        F.when(renewed & ends_later, F.date_sub(first, 1)).otherwise(F.col("effective_end_date")).alias("effective_end_date"),
        "standard_cost", F.when(renewed & ends_later, "closed").otherwise("kept").alias("action"))
    later = history.filter(F.col("effective_start_date") > first).groupBy("product_id").agg(
        F.min("effective_start_date").alias("_next"))
    new = fresh.join(later, "product_id", "left").select(
        "product_id", first.alias("effective_start_date"), F.date_sub("_next", 1).alias("effective_end_date"),
        F.col("_new_cost").alias("standard_cost"), F.lit("new").alias("action"))
    return old.unionByName(new)
