"""Product profitability facts from traffic, advertising, costs and settlements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start, open_end, parse_text_date
from ledgerloom.functions.money import nonneg, safe_div
from ledgerloom.operators.journal import SALES_CATEGORY, distinct_lines
from ledgerloom.operators.joins import month_overlap_join

RATIO_COLUMNS = ["tacos", "acos", "total_cvr", "ad_cvr", "organic_cvr", "cpc"]


def with_ratios(df: DataFrame) -> DataFrame:
    """Efficiency ratios; a zero divisor gives NULL."""
    return df.select(
        "*",
        safe_div("ad_cost", "sales").alias("tacos"),
        safe_div("ad_cost", "ad_sales").alias("acos"),
        safe_div("units", "sessions").alias("total_cvr"),
        safe_div("ad_units", "clicks").alias("ad_cvr"),
        safe_div("organic_units", "organic_sessions").alias("organic_cvr"),
        safe_div("ad_cost", "clicks").alias("cpc"))


def daily_ads(ads: DataFrame) -> DataFrame:
    """Advertising summed per seller, date and advertised ASIN (every row counts)."""
    return ads.groupBy("seller_id", "report_date", F.col("advertised_asin").alias("child_asin")).agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("ad_cost").cast("double").alias("ad_cost"),
        F.sum("ad_sales_7d").cast("double").alias("ad_sales"),
        F.sum("ad_units_sold_7d").cast("bigint").alias("ad_units"))


def asin_products(products: DataFrame) -> DataFrame:
    """Per seller and ASIN: the smallest non-NULL name and the smallest product id."""
    return products.groupBy("seller_id", F.col("asin").alias("child_asin")).agg(
        F.min("name").alias("product_name"), F.min("id").alias("product_id"))


def daily_product_fact(traffic: DataFrame, products: DataFrame, ads: DataFrame,
                       costs: DataFrame) -> DataFrame:
    """Traffic rows enriched with ads, standard cost, the organic split and ratios.

    Ads are aggregated before the join, so the join is one-to-one per traffic
    row; ad days without traffic drop out.
    """
    keys = ["seller_id", "report_date", "child_asin"]
    t = traffic.select(*keys, "parent_asin", F.col("sessions").cast("bigint"),
                       F.col("units_ordered").cast("bigint").alias("units"),
                       F.col("ordered_product_sales").cast("double").alias("sales"))
    t = t.join(daily_ads(ads), keys, "left").join(asin_products(products), ["seller_id", "child_asin"], "left")
    versions = costs.select(F.col("product_id").alias("_cp"), "effective_start_date", "effective_end_date",
                            F.col("standard_cost").cast("double").alias("_cost"))
    costed = t.join(versions, (t["product_id"] == versions["_cp"])
                    & (versions["effective_start_date"] <= t["report_date"])
                    & (open_end(versions["effective_end_date"]) >= t["report_date"]), "left")
    costed = costed.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in ["parent_asin", "product_name", "sessions", "units", "sales",
                                         "impressions", "clicks", "ad_cost", "ad_sales", "ad_units"]],
        F.max_by("_cost", "effective_start_date").alias("unit_cost"))
    f = costed.select(
        *keys, "parent_asin", F.coalesce("product_name", F.lit("")).alias("product_name"),
        "sessions", "units", "sales",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("ad_cost", F.lit(0.0)).alias("ad_cost"),
        F.coalesce("ad_sales", F.lit(0.0)).alias("ad_sales"),
        F.coalesce("ad_units", F.lit(0)).cast("bigint").alias("ad_units"),
        F.coalesce("unit_cost", F.lit(0.0)).alias("unit_cost"))
    f = f.select("*", nonneg(F.col("sessions") - F.col("clicks")).cast("bigint").alias("organic_sessions"),
                 nonneg(F.col("units") - F.col("ad_units")).cast("bigint").alias("organic_units"),
                 nonneg(F.col("sales") - F.col("ad_sales")).cast("double").alias("organic_sales"))
    f = f.withColumn("estimated_cogs", F.col("units") * F.col("unit_cost")).withColumn(
        "estimated_profit", F.col("sales") - F.col("estimated_cogs") - F.col("ad_cost"))
    return with_ratios(f).select(
        "seller_id", "report_date", "child_asin", "parent_asin", "product_name", "sessions", "units",
        "sales", "impressions", "clicks", "ad_cost", "ad_sales", "ad_units", "organic_sessions",
        "organic_units", "organic_sales", "unit_cost", "estimated_cogs", "estimated_profit",
        *RATIO_COLUMNS)


PARENT_SUMS = ["sessions", "units", "sales", "impressions", "clicks", "ad_cost", "ad_sales", "ad_units",
               "organic_sessions", "organic_units", "organic_sales", "estimated_cogs", "estimated_profit"]


def daily_parent_fact(daily: DataFrame) -> DataFrame:
    """Per parent ASIN and date: sums of the child fact, ratios recomputed from the sums."""
    sums = daily.groupBy("seller_id", "report_date", "parent_asin").agg(
        F.min("product_name").alias("product_name"),
        *[F.sum(c).alias(c) for c in PARENT_SUMS])
    sums = sums.select("seller_id", "report_date", "parent_asin", "product_name",
                       *[F.col(c).cast("double" if c in ("sales", "ad_cost", "ad_sales", "organic_sales",
                                                          "estimated_cogs", "estimated_profit") else "bigint")
                         .alias(c) for c in PARENT_SUMS])
    return with_ratios(sums)


def ad_cost_by_sku(ads: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly ad cost per SKU: the seller's smallest-id product of the ASIN, else the advertised SKU."""
    first = products.groupBy("seller_id", F.col("asin").alias("advertised_asin")).agg(
        F.min_by("sku", "id").alias("_master_sku"))
    a = ads.join(first, ["seller_id", "advertised_asin"], "left")
    return a.groupBy("seller_id", month_start("report_date").alias("month"),
                     F.coalesce("_master_sku", "advertised_sku").alias("sku")).agg(
        F.sum("ad_cost").cast("double").alias("ad_cost"))


def settlement_sku_pivot(lines: DataFrame) -> DataFrame:
    """Settlement lines pivoted by posted month and SKU.

    A line adds to one of the sums at most; lines that add to none, such as
    shipping, are left out.
    """
    tt, at, ad = F.col("transaction_type"), F.col("amount_type"), F.col("amount_description")
    order, price = tt == "Order", (tt == "Order") & (at == "ItemPrice")
    sums = {"sales": price & (ad == "Principal"), "tax": price & (ad == "Tax"), "fees": order & (at == "ItemFees"),
            "points": order & (at == "Points"), "promotions": order & (at == "Promotion"), "refunds": tt == "Refund"}
    number = {name: k for k, name in enumerate(sums)}
    # types become numbers before repeats are dropped, so that their text does not cross the network
    d = distinct_lines(lines.select(
        "line_id", "seller_id", month_start("posted_date").alias("month"), "sku", "amount", "quantity_purchased",
        F.coalesce(*[F.when(cond, number[name]) for name, cond in sums.items()]).alias("_sum"))
        .filter("sku is not null and month is not null and _sum is not null"))

    def s(name, col="amount"):
        return F.coalesce(F.sum(F.when(F.col("_sum") == number[name], F.col(col))), F.lit(0)).cast("bigint")

    return d.groupBy("seller_id", "month", "sku").agg(
        s("sales", "quantity_purchased").alias("qty"), *[s(name).alias(name) for name in sums])


def with_unit_costs(pivot: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """``pivot`` with the cost version overlapping each month that starts last (``unit_cost``)."""
    versions = products.select(F.col("id").alias("_pid"), F.col("seller_id").alias("_ps"),
                               F.col("sku").alias("_psku")).join(
        costs.select(F.col("product_id").alias("_pid"), "effective_start_date", "effective_end_date",
                     F.col("standard_cost").cast("double").alias("_cost")), "_pid")
    joined = month_overlap_join(pivot, versions, [("seller_id", "_ps"), ("sku", "_psku")], F.col("month"), how="left")
    keys = ["seller_id", "month", "sku"]
    return joined.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in pivot.columns if c not in keys],
        F.max_by("_cost", F.struct("effective_start_date", "_pid")).alias("unit_cost"))


def monthly_sku_fact(lines: DataFrame, ads: DataFrame, costs: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly per-SKU settlement pivot with ad cost and four profit levels."""
    sold = settlement_sku_pivot(lines).filter((F.col("qty") > 0) | (F.col("sales") != 0))
    out = with_unit_costs(sold, products, costs).join(
        ad_cost_by_sku(ads, products), ["seller_id", "month", "sku"], "left")
    out = out.withColumn("ad_cost", F.coalesce("ad_cost", F.lit(0.0))).withColumn(
        "unit_cost", F.coalesce("unit_cost", F.lit(0.0)))
    gp = F.col("sales") - F.col("qty") * F.col("unit_cost")
    out = out.withColumn("gross_profit", gp.cast("double")) \
        .withColumn("gross_profit_after_fees", F.col("gross_profit") + F.col("fees")) \
        .withColumn("net_profit", F.col("gross_profit_after_fees") + F.col("points") + F.col("promotions")
                    - F.col("ad_cost")) \
        .withColumn("net_profit_after_refund", F.col("net_profit") + F.col("refunds"))
    return out.select("seller_id", "month", "sku", "qty", "sales", "tax", "fees", "points", "promotions",
                      "refunds", "ad_cost", "unit_cost", "gross_profit", "gross_profit_after_fees",
                      "net_profit", "net_profit_after_refund")


def profit_drivers(daily: DataFrame, fixed_costs: DataFrame | None = None) -> DataFrame:
    """Daily profit split into a paid and an organic funnel.

    Paid: impressions x CTR x ad CVR x unit margin - ad cost. Organic: sessions
    not from clicks x organic CVR x unit margin (no input records organic
    impressions, so that funnel starts at sessions). Cost of goods is charged
    per unit sold in both funnels. ``fixed_costs`` (``seller_id, month,
    fixed_cost``) is spread over the seller's ASINs by their share of units in
    the month, or evenly when nothing sold. A month without any traffic gets one
    row without ASIN, dated on its first day, so no fixed cost is lost.
    """
    d = daily.select(
        "seller_id", "report_date", "child_asin", "impressions", "clicks", "ad_units", "ad_cost",
        "organic_sessions", "organic_units", "units", "sales", "unit_cost",
        safe_div("clicks", "impressions").alias("ctr"),
        F.col("ad_cvr"), F.col("organic_cvr"),
        (safe_div("sales", "units") - F.col("unit_cost")).alias("unit_margin"))
    margin = F.coalesce(F.col("unit_margin"), F.lit(0.0))
    d = d.withColumn("paid_profit", F.col("ad_units") * margin - F.col("ad_cost")) \
        .withColumn("organic_profit", F.col("organic_units") * margin) \
        .withColumn("month", month_start("report_date"))
    if fixed_costs is not None:
        months = d.groupBy("seller_id", "month").agg(
            F.sum("units").alias("_month_units"), F.count(F.lit(1)).alias("_month_rows"))
        charged = fixed_costs.filter(F.col("fixed_cost") != 0)
        d = d.join(months, ["seller_id", "month"], "left").join(charged, ["seller_id", "month"], "full")
        share = (F.when(F.col("_month_units") > 0, F.coalesce(safe_div("units", "_month_units"), F.lit(0.0)))
                 .otherwise(F.coalesce(F.lit(1.0) / F.col("_month_rows"), F.lit(1.0))))
        d = d.withColumn("fixed_cost", F.coalesce(F.col("fixed_cost").cast("double"), F.lit(0.0)) * share) \
            .withColumn("report_date", F.coalesce("report_date", "month")) \
            .fillna(0.0, ["paid_profit", "organic_profit"])
    else:
        d = d.withColumn("fixed_cost", F.lit(0.0))
    d = d.withColumn("profit", F.col("paid_profit") + F.col("organic_profit") - F.col("fixed_cost"))
    return d.select("seller_id", "report_date", "child_asin", "impressions", "ctr", "ad_cvr", "ad_units",
                    "organic_sessions", "organic_cvr", "organic_units", "unit_margin", "ad_cost",
                    "paid_profit", "organic_profit", "fixed_cost", "profit")


def check_join_integrity(products: DataFrame, traffic: DataFrame, costs: DataFrame) -> DataFrame:
    """Duplicate product keys, traffic without a product, and products without a cost."""
    dup = (products.groupBy("seller_id", "asin").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
           .filter(F.col("n") > 1).select("seller_id", F.lit("duplicate_asin").alias("check"), "asin", "n"))
    keys = products.select("seller_id", "asin").distinct()
    orphan = (traffic.select("seller_id", F.col("child_asin").alias("asin"))
              .join(keys, ["seller_id", "asin"], "left_anti")
              .groupBy("seller_id", "asin").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
              .select("seller_id", F.lit("no_product").alias("check"), "asin", "n"))
    costed = costs.select(F.col("product_id").alias("id")).distinct()
    nocost = (products.join(costed, "id", "left_anti").groupBy("seller_id", "asin")
              .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
              .select("seller_id", F.lit("no_cost").alias("check"), "asin", "n"))
    return dup.unionByName(orphan).unionByName(nocost)


def channel_name() -> Column:
    """The second channel of a report row in capitals, UNKNOWN if it is missing or blank."""
    return F.upper(F.coalesce(F.expr("nullif(trim(marketplace), '')"), F.lit("UNKNOWN")))


def sales_by_channel(settlements: DataFrame, reports: DataFrame) -> DataFrame:
    """Monthly sales of the main marketplace and each second channel, with the channel's share of the month.

    ``settlements`` are settlement summaries. In ``reports`` only sales add; every
    other type, a missing one too, takes its amount off.
    """
    main = settlements.select(
        "seller_id", month_start("booking_date").alias("month"), F.lit("MARKETPLACE").alias("channel"),
        (F.col("sales_product") + F.col("sales_shipping") + F.col("sales_refunds")).alias("_sales"))
    size = F.abs("amount")
    other = reports.select(
        "seller_id", month_start(parse_text_date("entry_date")).alias("month"), channel_name().alias("channel"),
        F.when(F.col("entry_type") == SALES_CATEGORY, size).otherwise(-size).alias("_sales")).filter(
        "month is not null and _sales is not null")
    sales = main.unionByName(other).groupBy("seller_id", "month", "channel").agg(F.sum("_sales").cast("bigint").alias("sales"))
    total = F.sum("sales").over(Window.partitionBy("seller_id", "month"))  # a row per channel
    return sales.withColumn("share", safe_div("sales", total))


#: What changes a SKU's monthly profit besides its volume: sign and amount.
PROFIT_EFFECTS = {
    "price_effect": (1, lambda: F.col("sales").cast("double")),
    "cost_effect": (-1, lambda: F.col("qty") * F.col("unit_cost")),
    "fee_effect": (1, lambda: (F.col("fees") + F.col("points") + F.col("promotions")).cast("double")),
    "ad_effect": (-1, lambda: F.col("ad_cost")),
    "refund_effect": (1, lambda: F.col("refunds").cast("double")),
}


def explain_profit_change(fact: DataFrame) -> DataFrame:
    """Each SKU's change in profit against the month before, split into effects that sum to it.

    ``fact`` is the monthly SKU fact. The volume effect is what selling more or
    less at last month's profit per unit would have changed; each other effect is
    the change of its amount beyond volume. A SKU without sales the month before
    has a volume effect only, and so has one that sold nothing since. Rows are
    returned for months in which the seller sold anything; only SKUs without
    sales in the month have to be looked up for that.
    """
    keys = ["seller_id", "month", "sku"]
    values = fact.filter("seller_id is not null").select(
        *keys, F.col("qty").cast("double").alias("qty"), F.col("net_profit_after_refund").alias("profit"),
        *[amount().alias(name) for name, (_, amount) in PROFIT_EFFECTS.items()])
    by_sku = Window.partitionBy("seller_id", "sku").orderBy("month")  # a row per month
    follows = F.lag("month").over(by_sku) == F.add_months("month", -1)
    both = values.select("*", *[F.when(follows, F.lag(c).over(by_sku)).otherwise(0.0).alias(f"{c}_0")
                                for c in ("qty", "profit", *PROFIT_EFFECTS)])
    change = F.col("profit") - F.col("profit_0")
    had, growth = F.col("qty_0") != 0, F.try_divide(F.col("qty"), F.col("qty_0"))
    effects = {"profit_change": change,
               "volume_effect": F.when(had, F.col("profit_0") * growth - F.col("profit_0")).otherwise(change)}
    for name, (sign, _) in PROFIT_EFFECTS.items():
        effects[name] = F.when(had, sign * (F.col(name) - F.col(f"{name}_0") * growth)).otherwise(0.0)
    sold = both.select(*keys, *[F.round(value, 6).alias(name) for name, value in effects.items()])

    following, lost = F.add_months("month", 1), F.round(-F.col("profit"), 6)
    ended = values.select(*keys, "profit", F.lead("month").over(by_sku).alias("_next")).filter(
        F.col("_next").isNull() | (F.col("_next") != following)).select("seller_id", following.alias("month"), "sku", "profit")
    unsold = ended.join(fact.select("seller_id", "month"), ["seller_id", "month"], "left_semi").select(
        *keys, lost.alias("profit_change"), lost.alias("volume_effect"), *[F.lit(0.0).alias(name) for name in PROFIT_EFFECTS])
    return sold.unionByName(unsold)


def bridge_sku_profit(fact: DataFrame, legs: DataFrame) -> DataFrame:
    """Lead from the profit of all SKUs to the profit in the books, per seller and month.

    ``fact`` is the monthly SKU fact, ``legs`` the journal with contributions. Every
    leg counts in one effect: goods cost, advertising, settlements (timing and what
    no SKU bears) or overhead. All parts are added up in one grouping.
    """
    settled = F.col("sales") + F.col("fees") + F.col("points") + F.col("promotions") + F.col("refunds")
    names = ["sku_profit", "settlement_effect", "goods_cost_effect", "ad_effect", "overhead", "book_profit"]

    def part(df: DataFrame, month, **values) -> DataFrame:
        return df.select("seller_id", month_start(month).alias("month"), *[
            F.coalesce(values[n], F.lit(0)).cast("decimal(30,6)").alias(n) if n in values
            else F.lit(0).cast("decimal(30,6)").alias(n) for n in names])

    amount, account = F.col("pl_contribution"), F.coalesce("account_name", F.lit(""))
    goods, ads = account == "purchases", account == "advertising"
    settlement = ~goods & ~ads & (F.col("source_table") == "settlement")
    parts = part(fact, "month", sku_profit=F.col("net_profit_after_refund"), settlement_effect=-settled,
                 goods_cost_effect=F.col("qty") * F.col("unit_cost"), ad_effect=F.col("ad_cost")).unionByName(
        part(legs.filter("pl_contribution is not null and journal_date is not null"), "journal_date",
             settlement_effect=F.when(settlement, amount), goods_cost_effect=F.when(goods, amount),
             ad_effect=F.when(ads, amount), overhead=F.when(~settlement & ~goods & ~ads, amount), book_profit=amount))
    out = parts.groupBy("seller_id", "month").agg(*[F.sum(n).alias(n) for n in names])
    whole = {"settlement_effect", "overhead", "book_profit"}
    return out.select("seller_id", "month", *[
        (F.col(n).cast("bigint") if n in whole else F.round(F.col(n).cast("double"), 4)).alias(n) for n in names])


def channel_sales_summary(reports: DataFrame) -> DataFrame:
    """Count and total of second-channel sales by category, by marketplace, by month and overall.

    ``reports`` has ``seller_id, entry_date, entry_type, marketplace, amount``.
    Names of channels count as equal whatever their case and blanks. One
    grouping-sets aggregate per seller; ``level`` names the grouping and the other
    key columns are NULL.
    """
    dated = reports.select("seller_id", F.col("entry_type").alias("sale_category"), channel_name().alias("marketplace"),
                           month_start(parse_text_date("entry_date")).alias("month"), "amount")
    keys = ["sale_category", "marketplace", "month"]
    grouped = dated.groupingSets([["seller_id", k] for k in keys] + [["seller_id"]], "seller_id", *keys)
    out = grouped.agg(F.count(F.lit(1)).alias("sales_count"),
                      F.sum("amount").cast("bigint").alias("total_amount"),
                      *[F.grouping(k).alias(f"_g_{k}") for k in keys])
    level = (F.when(F.col("_g_sale_category") == 0, "category").when(F.col("_g_marketplace") == 0, "marketplace")
             .when(F.col("_g_month") == 0, "month").otherwise("overall"))
    return out.select("seller_id", level.alias("level"), *keys, "sales_count", "total_amount")
