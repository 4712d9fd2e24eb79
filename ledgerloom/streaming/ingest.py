"""Incremental jobs with Structured Streaming.

Landed report files are picked up once each with a file-source stream and
``trigger(availableNow=True)``: everything available is processed, then the
query stops. Progress lives in the checkpoint, so a restart resumes without
loss or repeats.
"""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.functions.dates import month_start
from ledgerloom.operators import profitability as pf
from ledgerloom.sources.sinks import (inner_partitions, list_commits, list_partitions, read_partitions, read_snapshot,
                                      write_partition, write_partitions, write_snapshot)

INGESTED_COLUMNS = ["line_id", "seller_id", "settlement_id", "posted_date", "sku", "amount", "ingested_at"]


def settlement_stream(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """Landed settlement files as a stream, oldest first, with the declared schema."""
    return (spark.readStream.schema(schemas.SETTLEMENT_LINES)
            .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
            .parquet(landing))


def months_of(lines: DataFrame) -> list:
    """Months in which lines were posted: a short list, NULL for undated lines."""
    return [r["month"] for r in lines.select(month_start("posted_date").alias("month")).distinct().collect()]


def store_batch(lines: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch of lines by month; a replayed batch replaces itself."""
    write_partition(lines.withColumn("month", month_start("posted_date")), path, "batch", f"{batch_id:012d}", ["month"])


def stored_lines(spark: SparkSession, path: str, columns: T.StructType, months: list | None = None,
                 but_batch: int | None = None) -> DataFrame:
    """Lines stored so far; with ``months``, only the files of those months are read."""
    without = None if but_batch is None else f"{but_batch:012d}"
    stored = read_partitions(spark, path, "batch", T.StructType(columns.fields + [T.StructField("month", T.DateType())]),
                             without, inner=True)
    if stored is None:
        return spark.createDataFrame([], columns)
    if months is not None:
        within = F.col("month").isin([m for m in months if m is not None])
        stored = stored.filter(within | F.col("month").isNull() if None in months else within)
    return stored.select(*columns.names)


def stored_months(spark: SparkSession, path: str, batches: list[str]) -> list[dt.date]:
    """Months of the dated lines in these batches, taken from folder names without reading a line."""
    names = {name for b in batches for name in inner_partitions(spark, f"{path}/{b}", "month")}
    return sorted(dt.date.fromisoformat(name) for name in names if name is not None)


def ingest_settlement_reports(spark: SparkSession, landing: str, table: str, checkpoint: str,
                              files_per_batch: int = 8) -> DataFrame:
    """Append each newly landed settlement line once to the settlement table.

    A line that lands again, even much later, carries the same ``line_id`` and
    posting date, so each batch is compared with the stored lines of its months
    and no state is kept between batches. A replayed batch is compared with the
    other batches only and replaces itself, so a table belongs to one
    checkpoint. Returns the whole table.
    """
    columns = T.StructType([schemas.SETTLEMENT_LINES[c] for c in INGESTED_COLUMNS])

    def append(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*INGESTED_COLUMNS).dropDuplicates(["line_id"])
        known = stored_lines(spark, table, columns, months_of(batch), batch_id).select(F.col("line_id").alias("_known"))
        store_batch(lines.join(known, F.col("line_id").eqNullSafe(F.col("_known")), "left_anti"), table, batch_id)

    query = (settlement_stream(spark, landing, files_per_batch).writeStream
             .foreachBatch(append).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_lines(spark, table, columns)


def _fingerprint(*frames: DataFrame) -> DataFrame:
    """Order-independent content hash and row count of the static inputs."""
    parts = []
    for i, df in enumerate(frames):
        parts.append(df.agg(F.count(F.lit(1)).alias("n"),
                            F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string").alias("h"))
                     .select(F.lit(i).alias("input"), "n", "h"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_sku_facts(spark: SparkSession, landing: str, root: str, ads: DataFrame, products: DataFrame,
                      costs: DataFrame, files_per_batch: int = 8) -> DataFrame:
    """Keep the monthly SKU fact current as settlement lines land.

    Each micro-batch is only stored, by month under its batch id (a replay
    replaces that batch, never adds to it). Once all that landed is stored, the
    months it touches are rebuilt once from their stored lines, without reading
    other months, and written as new versions of those month partitions, so
    late lines restate their months and the table always equals a full rebuild.
    A job rebuilds one year at most, so its tasks do not grow with the history.
    The last batch in the fact is noted after that, so a run that stops midway
    leaves its months to the next one. When products, costs or ads changed since
    the last run, every month is rebuilt, whether or not new files have landed.
    """
    lines_path, facts_path, fp_path = f"{root}/lines", f"{root}/facts", f"{root}/static_fingerprint"
    checkpoint, last_path = f"{root}/_checkpoint", f"{root}/last_batch"

    query = (settlement_stream(spark, landing, files_per_batch).writeStream
             .foreachBatch(lambda batch, batch_id: store_batch(batch, lines_path, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()

    current = _fingerprint(products, costs, ads).collect()
    previous = read_snapshot(spark, fp_path).collect() if list_commits(spark, fp_path) else []
    changed = sorted(map(tuple, previous)) != sorted(map(tuple, current))
    last = read_snapshot(spark, last_path).first()["batch"] if list_commits(spark, last_path) else ""
    batches = list_partitions(spark, lines_path, "batch")
    new = [b for b in batches if b > last]
    months = stored_months(spark, lines_path, batches if changed else new)
    for _, year in groupby(months, key=lambda month: month.year):
        restated = list(year)
        fact = pf.monthly_sku_fact(stored_lines(spark, lines_path, schemas.SETTLEMENT_LINES, restated),
                                   ads.filter(month_start("report_date").isin(restated)), costs, products)
        write_partitions(fact, facts_path, "month", restated)
    if changed:
        write_snapshot(spark.createDataFrame(current, "input int, n bigint, h string"), fp_path)
    if new:
        write_snapshot(spark.createDataFrame([(new[-1],)], "batch string"), last_path)
    empty = pf.monthly_sku_fact(spark.createDataFrame([], schemas.SETTLEMENT_LINES), ads, costs, products)
    facts = read_partitions(spark, facts_path, "month", empty.schema, inner=True)
    return empty if facts is None else facts.select(*empty.columns)
