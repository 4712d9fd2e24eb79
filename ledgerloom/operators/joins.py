"""Join shapes the bookkeeping needs beyond plain equi joins.

All of them are equi joins on a key with a residual range predicate, so Spark
hashes or sorts on the key and filters the (few) versions per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_end, month_start, open_end


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def effective_join(facts: DataFrame, versions: DataFrame, on, date, start="effective_start_date",
                   end="effective_end_date", how: str = "inner") -> DataFrame:
    """As-of lookup: versions with ``start <= date <= end``; a NULL end is open.

    ``on`` is a list of ``(fact_column, version_column)`` pairs.
    """
    cond = [facts[f] == versions[v] for f, v in on]
    cond.append(versions[start] <= _c(date))
    cond.append(open_end(versions[end]) >= _c(date))
    return facts.join(versions, cond, how)


def covering_join(facts: DataFrame, versions: DataFrame, on, month, start="effective_start_date",
                  end="effective_end_date", how: str = "inner") -> DataFrame:
    """Versions in force for the whole month: start on or before its first day, end on or after its last."""
    cond = [facts[f] == versions[v] for f, v in on]
    cond.append(versions[start] <= month_start(_c(month)))
    cond.append(open_end(versions[end]) >= month_end(_c(month)))
    return facts.join(versions, cond, how)


def month_overlap_join(facts: DataFrame, versions: DataFrame, on, month,
                       start="effective_start_date", end="effective_end_date",
                       how: str = "inner") -> DataFrame:
    """Versions whose month-truncated span overlaps the month; a mid-month change matches twice."""
    cond = [facts[f] == versions[v] for f, v in on]
    cond.append(month_start(versions[start]) <= month_start(_c(month)))
    cond.append(month_start(open_end(versions[end])) >= month_start(_c(month)))
    return facts.join(versions, cond, how)


def previous_period(df: DataFrame, keys, month: str, value: str, alias: str) -> DataFrame:
    """Attach the value of the previous calendar month (0 when that month is absent).

    ``df`` has one row per key and month. The previous row in month order is
    taken with ``lag`` and kept only when it is exactly one month earlier, so
    a gap gives 0 as a join on the previous month would, while ``df`` is
    computed once instead of being joined to itself.
    """
    w = Window.partitionBy(*keys).orderBy(month)
    prev_month = F.lag(F.col(month)).over(w)
    prev_value = F.lag(F.col(value)).over(w)
    hit = prev_month == F.add_months(F.col(month), -1)
    return df.withColumn(alias, F.when(hit, prev_value).otherwise(F.lit(0)).cast("bigint"))


def band_join(left: DataFrame, right: DataFrame, on, bands, how: str = "inner") -> DataFrame:
    """Rows that agree on a key and lie within a tolerance of each other on every band.

    ``on`` holds ``(left column, right column)`` pairs; ``bands`` holds
    ``(left value, right value, tolerance)`` with integer values, limits
    included. Values are cut into buckets as wide as the band, so a left row
    stands in one bucket and a right row in the one or two that its band touches.
    The join is thus on equal buckets, also where one key holds most rows. NULLs
    are near nothing.
    """
    buckets = []
    for i, (lv, rv, tolerance) in enumerate(bands):
        width = 2 * tolerance + 1

        def bucket(value: Column) -> Column:
            return F.floor(value / width)

        left = left.withColumn(f"_left_band_{i}", _c(lv).cast("bigint")).withColumn(
            f"_left_bucket_{i}", bucket(F.col(f"_left_band_{i}")))
        right = right.withColumn(f"_right_band_{i}", _c(rv).cast("bigint")).withColumn(
            f"_right_bucket_{i}", F.explode(F.array_distinct(F.array(
                *[bucket(F.col(f"_right_band_{i}") + side * tolerance) for side in (-1, 1)]))))
        buckets.append(tolerance)
    cond = [left[a] == right[b] for a, b in on]
    for i, tolerance in enumerate(buckets):
        cond.append(F.col(f"_left_bucket_{i}") == F.col(f"_right_bucket_{i}"))
        cond.append(F.abs(F.col(f"_left_band_{i}") - F.col(f"_right_band_{i}")) <= tolerance)
    helpers = [f"_{side}_{what}_{i}" for side in ("left", "right") for what in ("band", "bucket")
               for i in range(len(buckets))]
    return left.join(right, cond, how).drop(*helpers)


def align(left: DataFrame, right: DataFrame, keys, fill=0) -> DataFrame:
    """Full outer join on ``keys`` with non-key columns zero-filled."""
    out = left.join(right, list(keys), "full")
    others = [c for c in out.columns if c not in keys]
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(fill)).alias(c) for c in others])
