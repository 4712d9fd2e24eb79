"""Window shapes: latest row per key, validity intervals and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import OPEN_END


def latest_per_key(df: DataFrame, keys, order_desc, tie=None) -> DataFrame:
    """Keep the newest row per key (``row_number() = 1`` by descending order)."""
    order = [F.col(c).desc() for c in ([order_desc] if isinstance(order_desc, str) else order_desc)]
    order += [F.col(c) for c in (tie or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def validity_intervals(df: DataFrame, keys, start: str, out: str = "derived_end") -> DataFrame:
    """End of each version = next version's start minus one day, else 9999-12-31."""
    w = Window.partitionBy(*keys).orderBy(start)
    return df.withColumn(out, F.coalesce(F.date_sub(F.lead(start).over(w), 1), F.lit(OPEN_END)))


def running_total(df: DataFrame, partition, bucket: str, order_within, value: str,
                  out: str = "running") -> DataFrame:
    """Cumulative sum of ``value`` per ``partition`` in ``(bucket, *order_within)`` order.

    Two levels, so no task ever holds a whole partition: totals per
    ``(partition, bucket)`` are prefix-summed over buckets (one small row per
    bucket), then each bucket adds its own in-bucket running sum. ``bucket``
    should be a coarse ordering column such as a date.
    """
    partition = list(partition)
    totals = df.groupBy(*partition, bucket).agg(F.sum(value).alias("_bucket_total"))
    wb = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, bucket,
                            F.coalesce(F.sum("_bucket_total").over(wb), F.lit(0)).alias("_offset"))
    wi = (Window.partitionBy(*partition, bucket).orderBy(*order_within)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = df.withColumn("_inner", F.sum(value).over(wi))
    joined = inner.join(offsets, partition + [bucket], "left")
    return joined.withColumn(out, F.col("_offset") + F.col("_inner")).drop("_offset", "_inner")
