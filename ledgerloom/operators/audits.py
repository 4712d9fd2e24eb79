"""Audits that return their findings as DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.money import foreign_to_yen


def link_state(df: DataFrame) -> DataFrame:
    status = (F.when(F.col("transfer_id").isNotNull(), "linked")
              .when(F.col("account_id").isNotNull(), "categorised").otherwise("unclassified"))
    return df.withColumn("status", status)


def statement_lines(bank: DataFrame, card: DataFrame, agency: DataFrame) -> DataFrame:
    """Bank, card and agent lines in one shape: ``seller_id, feed, id, date_text, amount, ...``."""
    b = bank.select("seller_id", F.col("bank").alias("feed"), "id", F.col("transaction_date").alias("date_text"),
                    F.col("amount").cast("double").alias("amount"), "description", "account_id", "transfer_id")
    c = card.select("seller_id", F.lit("card").alias("feed"), "id", F.col("usage_date").alias("date_text"),
                    F.col("usage_amount").cast("double").alias("amount"),
                    F.coalesce("merchant_name", "description").alias("description"), "account_id", "transfer_id")
    a = agency.select("seller_id", F.lit("agency").alias("feed"), "id", F.col("transaction_date").alias("date_text"),
                      F.col("amount_foreign").cast("double").alias("amount"),
                      F.concat_ws(" ", "cost_category", "memo").alias("description"), "account_id", "transfer_id")
    return b.unionByName(c).unionByName(a)


def link_status(lines: DataFrame) -> DataFrame:
    """Lines and amount totals per seller, feed and link status."""
    return link_state(lines).groupBy("seller_id", "feed", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("amount").cast("double").alias("total"))


def linked_values(bank: DataFrame, card: DataFrame, agency: DataFrame) -> DataFrame:
    """Absolute amounts linked to each transfer; a card batch counts as one summed value."""
    b = bank.filter(F.col("transfer_id").isNotNull()).select("transfer_id", F.abs("amount").alias("value"))
    a = agency.filter(F.col("transfer_id").isNotNull()).select(
        "transfer_id", F.abs(foreign_to_yen("amount_foreign", "exchange_rate")).alias("value"))
    c = (card.filter(F.col("transfer_id").isNotNull()).groupBy("transfer_id")
         .agg(F.abs(F.sum("usage_amount")).alias("value")))
    return b.unionByName(a).unionByName(c)


def check_transfer_amounts(transfers: DataFrame, bank: DataFrame, card: DataFrame, agency: DataFrame) -> DataFrame:
    """Every transfer against the values linked to it."""
    vals = linked_values(bank, card, agency).groupBy("transfer_id").agg(
        F.count(F.lit(1)).alias("_links"), F.count("value").alias("_known"),
        F.min("value").alias("_least"), F.max("value").alias("_most"))
    t = transfers.select(F.col("id").alias("transfer_id"), "seller_id", "amount")
    out = t.join(vals, "transfer_id", "left")
    links = F.coalesce("_links", F.lit(0)).cast("bigint")
    all_equal = ((F.col("_known") == F.col("_links")) & (F.col("_least") == F.col("amount"))
                 & (F.col("_most") == F.col("amount")))
    outcome = (F.when(links == 0, "no_link").when(all_equal, "matched")
               .when(links == 1, "single_link_mismatch").otherwise("mismatch"))
    return out.select("transfer_id", "seller_id", "amount", links.alias("links"), outcome.alias("outcome"))


def transfer_references(transfers: DataFrame, bank: DataFrame, card: DataFrame, agency: DataFrame) -> DataFrame:
    """Number of feed rows referencing each transfer (0 when none)."""
    refs = reduce(lambda x, y: x.unionByName(y), [
        f.filter(F.col("transfer_id").isNotNull()).select("transfer_id") for f in (bank, card, agency)])
    counts = refs.groupBy("transfer_id").agg(F.count(F.lit(1)).alias("_n"))
    t = transfers.select(F.col("id").alias("transfer_id"), "seller_id", "transfer_date", "amount")
    return t.join(counts, "transfer_id", "left").withColumn(
        "references", F.coalesce("_n", F.lit(0)).cast("bigint")).drop("_n")


def orphan_transfers(transfers: DataFrame, bank: DataFrame, card: DataFrame, agency: DataFrame) -> DataFrame:
    """Transfers referenced by fewer than two feed rows."""
    refs = transfer_references(transfers, bank, card, agency)
    return refs.filter(F.col("references") < 2).select("transfer_id", "seller_id", "references")


def feed_coverage(dated: DataFrame) -> DataFrame:
    """First and last date, row count and missing months per seller and feed.

    ``dated``: ``seller_id, feed, date`` (NULL where the date does not parse).
    Months present are collected per feed (at most one per calendar month).
    """
    m = dated.withColumn("_m", month_start("date"))
    agg = m.groupBy("seller_id", "feed").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.collect_set("_m").alias("_present"))
    spine = F.when(F.col("first_date").isNotNull(), F.sequence(
        month_start("first_date"), month_start("last_date"), F.expr("interval 1 month"))).otherwise(
        F.array().cast("array<date>"))
    return agg.select("seller_id", "feed", "first_date", "last_date", "rows",
                      F.array_sort(F.array_except(spine, "_present")).alias("missing_months"))


def check_expected(actual: DataFrame, expected: DataFrame, keys, measures, tol: int = 0) -> DataFrame:
    """Compare figures with expected (filed) values; one row per key and measure on either side.

    ``outcome`` is ``ok``, ``differs``, or ``not_filed`` where no expected value exists.
    """
    a = actual.select(*keys, F.inline(F.array(*[F.struct(F.lit(m).alias("measure"),
                                                           F.col(m).cast("bigint").alias("actual")) for m in measures])))
    e = expected.select(*keys, "measure", F.col("expected").cast("bigint"))
    out = e.join(a, list(keys) + ["measure"], "full")
    diff = F.coalesce("actual", F.lit(0)) - F.col("expected")
    return out.select(*keys, "measure", "expected", "actual", diff.alias("difference"),
                      F.when(F.col("expected").isNull(), "not_filed").when(F.abs(diff) <= tol, "ok")
                      .otherwise("differs").alias("outcome"))


NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile(df: DataFrame, table_name: str, categories=()) -> DataFrame:
    """Per column: rows, filled, fill rate, distinct values, min, max, sum and mean.

    Distinct values are counted exactly, by one grouping of (column, value) pairs;
    the other figures come from one aggregate pass. A column named in ``categories``
    gets one row for each of its values instead, with ``value`` and
    ``value_count`` next to the column's figures; both are NULL elsewhere.
    """
    fields = df.schema.fields
    nothing = F.lit(None).cast("double")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        c, numeric = F.col(f.name), isinstance(f.dataType, NUMERIC)
        # the sum of many long ids leaves the range of a long
        summed = c.cast("decimal(20,0)") if isinstance(f.dataType, T.LongType) else c
        aggs += [F.count(c).alias(f"{f.name}__filled"),
                 F.min(c).cast("string").alias(f"{f.name}__min"), F.max(c).cast("string").alias(f"{f.name}__max"),
                 (F.sum(summed).cast("double") if numeric else F.first(nothing)).alias(f"{f.name}__sum"),
                 (F.avg(c).cast("double") if numeric else F.first(nothing)).alias(f"{f.name}__mean")]
    figures = {"filled": "filled", "min": "min_value", "max": "max_value",
               "sum": "sum", "mean": "mean"}
    stats = df.agg(*aggs).select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"), F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 *[F.col(f"{f.name}__{short}").alias(name) for short, name in figures.items()]) for f in fields])))
    stats = stats.withColumn("fill_rate", F.try_divide("filled", "rows"))

    # adding zero makes -0.0 and 0.0 one value; categories show them as they are
    named = [f.name for f in fields if f.name in categories]
    values = {f.name: F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, (T.FloatType, T.DoubleType))
              and f.name not in named else F.col(f.name) for f in fields}
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(name).alias("column_name"), c.cast("string").alias("value"))
                                         for name, c in values.items()])))
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
    shown = F.col("column_name").isin(named)
    counts = counts.groupBy("column_name", F.when(shown, F.col("value")).alias("shown")).agg(
        F.count("value").alias("distinct_values"), F.sum(F.when(shown, F.col("value_count"))).alias("value_count"))
    counts = counts.select("column_name", F.col("shown").alias("value"), "value_count",
                           F.sum("distinct_values").over(Window.partitionBy("column_name")).alias("distinct_values"))
    # Both sides are short but come from long scans, and a broadcast may wait for cores only for a limited time.
    stats = stats.join(counts.hint("merge"), "column_name", "left").withColumn(
        "distinct_values", F.coalesce("distinct_values", F.lit(0)))
    return stats.select("table_name", "column_name", "data_type", "rows", "filled", "fill_rate", "distinct_values",
                        "min_value", "max_value", "sum", "mean", "value", "value_count")


def keyword_hits(df: DataFrame, table_name: str, text_columns, date_col, amount, patterns) -> DataFrame:
    """Rows where any text column matches any case-insensitive LIKE pattern, per year."""
    cols = [c for c in text_columns if c in df.columns]
    cond = reduce(lambda a, b: a | b, [F.coalesce(F.col(c).ilike(p), F.lit(False)) for c in cols for p in patterns])
    hits = df.filter(cond).withColumn("_year", F.year(date_col))
    return hits.groupBy(F.col("_year").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hits"), F.sum(amount).alias("_amt")).select(
        F.lit(table_name).alias("table_name"), F.col("year").cast("int"), "hits",
        F.round("_amt", 0).cast("bigint").alias("amount"))
