"""Corrections as DataFrame transformations: a change set in, a new table out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import lit_date, parse_text_date
from ledgerloom.operators.ids import assign_consecutive


def dedupe_lines(rows: DataFrame, keys, id_col: str = "id") -> DataFrame:
    """One row per key group: the smallest id is kept, ``dropped`` counts the others."""
    w = Window.partitionBy(*keys).orderBy(id_col)
    ranked = rows.withColumn("_r", F.row_number().over(w)).withColumn(
        "dropped", (F.count(F.lit(1)).over(Window.partitionBy(*keys)) - 1).cast("bigint"))
    return ranked.filter(F.col("_r") == 1).drop("_r")


def not_in_target(rows: DataFrame, target: DataFrame, keys) -> DataFrame:
    """Rows whose key the target does not hold; NULLs in a key equal each other."""
    held = target.select(*[F.col(k).alias(f"_held_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(held[f"_held_{k}"]) for k in keys])
    return rows.join(held, same, "left_anti")


def import_status(rows: DataFrame, existing: DataFrame, keys, unusable, unusable_status: str = "rejected",
                  id_col: str = "id") -> DataFrame:
    """Give every row of an import one ``status``, so that nothing is added twice or lost unseen.

    In this order: ``unusable_status`` where ``unusable`` holds, ``exists`` if
    ``existing`` holds an equal row, ``added`` for the smallest id among equal rows,
    ``repeated`` for the others. Rows are equal when all ``keys`` are, NULL being
    equal to NULL. Repeats are found by grouping, not within one window, so a
    line that repeats very often does not fill a task.
    """
    equal = F.struct(*keys)  # structs with NULLs in the same places are equal
    usable = rows.filter(~unusable).groupBy(equal.alias("_equal")).agg(F.min(id_col).alias("_first"))
    held = existing.select(equal.alias("_equal")).distinct().withColumn("_held", F.lit(True))
    known = usable.join(held, "_equal", "left").withColumnRenamed("_equal", "_known")
    marked = rows.withColumn("_equal", F.when(~unusable, equal))
    status = (F.when(F.col("_known").isNull(), unusable_status).when(F.col("_held"), "exists")
              .when(F.col(id_col) == F.col("_first"), "added").otherwise("repeated"))
    return marked.join(known, marked["_equal"] == known["_known"], "left").withColumn("status", status).drop(
        "_equal", "_known", "_first", "_held")


def restore_links(current: DataFrame, backup: DataFrame, columns, key: str = "id") -> DataFrame:
    """Bring back lost values of ``columns``: the backup's value wins where it has one.

    All other columns stay. ``restored`` lists the columns whose value changed.
    """
    old = backup.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_old_{c}") for c in columns])
    joined = current.join(old, current[key] == old["_key"], "left")
    changed = F.array_compact(F.array(*[
        F.when(F.col(f"_old_{c}").isNotNull() & ~F.col(f"_old_{c}").eqNullSafe(F.col(c)), c) for c in columns]))
    return joined.select(*[F.coalesce(f"_old_{c}", c).alias(c) if c in columns else F.col(c) for c in current.columns],
                         changed.alias("restored"))


def assign_ids(rows: DataFrame, existing: DataFrame, order, id_col: str = "id", out: str = "new_id") -> DataFrame:
    """Consecutive ids after the existing maximum, in ``order`` (see ``assign_consecutive``)."""
    start = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    return assign_consecutive(rows, order, int(start), out)


def reclassify(df: DataFrame, mapping: dict, where=None, column: str = "account_id") -> DataFrame:
    """Move rows from one account to another in bulk; ``where`` limits the rows that move."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    cond = F.col(column).isin(list(mapping)) & (F.coalesce(where, F.lit(True)) if where is not None else F.lit(True))
    return df.withColumn(f"old_{column}", F.col(column)).withColumn(
        f"new_{column}", F.when(cond, m[F.col(column)]).otherwise(F.col(column)))


def apply_changes(target: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Keyed ``insert``, ``update`` and ``delete`` rows applied to a table.

    ``changes`` has the target's columns plus ``op``. An update replaces only
    the columns it sets (non-NULL), and one of an unknown key is ignored; later changes to a key are not ordered, so
    a change set holds one change per key.
    """
    cols = [c for c in target.columns if c != key]
    ch = changes.select(key, "op", *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = target.withColumn("_present", F.lit(True)).join(ch, key, "full")
    present, op = F.coalesce("_present", F.lit(False)), F.coalesce("op", F.lit(""))
    out = joined.filter((present & (op != "delete")) | (op == "insert"))
    sel = [F.col(key)]
    for c in cols:
        sel.append(F.when(F.col("op").isin("update", "insert"), F.coalesce(F.col(f"_new_{c}"), F.col(c)))
                   .otherwise(F.col(c)).alias(c))
    return out.select(*sel)


def restore_from_backup(target: DataFrame, backup: DataFrame, key: str = "id", columns=None) -> DataFrame:
    """Fill NULLs of the target from a backup copy of the same rows."""
    columns = columns or [c for c in target.columns if c != key]
    b = backup.select(key, *[F.col(c).alias(f"_b_{c}") for c in columns])
    out = target.join(b, key, "left")
    return out.select(*[F.coalesce(F.col(c), F.col(f"_b_{c}")).alias(c) if c in columns else F.col(c)
                        for c in target.columns])


def replace_where(df: DataFrame, cond, rows: DataFrame) -> DataFrame:
    """Drop rows matching ``cond`` (NULL counts as no match) and add ``rows``: a safe rerun."""
    keep = df.filter(~F.coalesce(cond, F.lit(False)))
    return keep.unionByName(rows.select(*df.columns))


def clamp_dates(df: DataFrame, date_col: str, floor: str) -> DataFrame:
    """Parsed dates before ``floor`` move to ``floor``; NULL or unparseable stays NULL."""
    d = parse_text_date(date_col)
    f = lit_date(floor)
    return df.withColumn(date_col, F.when(d < f, f).otherwise(d))


def merge_transfers(references: DataFrame) -> DataFrame:
    """Survivor of each duplicate group (same seller, date and amount).

    ``references``: ``transfer_id, seller_id, transfer_date, amount, references``.
    The survivor has the most references, ties to the smallest id.
    """
    keys = ["seller_id", "transfer_date", "amount"]
    w = Window.partitionBy(*keys).orderBy(F.col("references").desc(), F.col("transfer_id"))
    ranked = references.withColumn("_r", F.row_number().over(w)).withColumn(
        "merged_into", F.first("transfer_id").over(w))
    return ranked.filter(F.col("_r") > 1).select("transfer_id", "merged_into",
                                                 F.col("references").alias("relinked"))


def repoint(feed: DataFrame, remap: DataFrame, column: str = "transfer_id") -> DataFrame:
    """Point feed rows at the surviving transfer."""
    r = remap.select(F.col("transfer_id").alias("_old"), F.col("merged_into").alias("_new"))
    out = feed.join(r, feed[column] == r["_old"], "left")
    return out.select(*[F.coalesce("_new", F.col(column)).alias(column) if c == column else F.col(c)
                        for c in feed.columns])
