"""Writing results as replaceable snapshots.

A table is a folder of immutable versions plus a commit log:

    <root>/<name>/v=<version>/part-*.parquet
    <root>/<name>/_commits/<version>

A writer fills a fresh version folder and only then adds its commit file, so
readers always see either the previous or the new complete version, a run
that stops midway leaves the previous table readable, and nothing is ever
deleted. Version names sort in commit order. Retention of old versions is left
to the operator of the store.
"""

from __future__ import annotations

import codecs
import os
import re
import time
import uuid
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.shipping import ship_with_tasks


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def list_commits(spark: SparkSession, table_path: str) -> list[str]:
    fs, jpath = _fs(spark, f"{table_path}/_commits")
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath)
                  if not st.getPath().getName().startswith("."))


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    commits = list_commits(spark, table_path)
    return commits[-1] if commits else None


def _commit(spark: SparkSession, table_path: str, version: str) -> None:
    fs, jpath = _fs(spark, f"{table_path}/_commits/{version}")
    out = fs.create(jpath, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()


# Characters that Spark escapes in the names of partition folders.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _folder_name(column: str, value: str | None) -> str:
    return f"{column}=" + (_ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value) if value else _NO_VALUE)


def _write_lines(root: str, folders: list[str], header: bytes | None, encoding: str, suffix: str):
    """A task's function: write its rows, sorted by folder, to one file per folder.

    A file gets its name once it is whole, so a repeated task replaces it.
    """
    def encoded(line: bytes) -> bytes:
        return line if encoding == "utf-8" else line.decode("utf-8", "replace").encode(encoding, "replace")

    def run(batches):
        key, out, part = None, None, None

        def finish():
            out.close()
            os.replace(part, os.path.join(os.path.dirname(part), f"part-00000{suffix}"))

        for batch in batches:
            rows = zip(zip(*[batch.column(c).to_pylist() for c in folders]), batch.column("line").to_pylist())
            for names, group in groupby(rows, key=lambda row: row[0]):
                if names != key:
                    if out is not None:
                        finish()
                    folder = os.path.join(root, *map(_folder_name, folders, names))
                    os.makedirs(folder, exist_ok=True)
                    part = os.path.join(folder, f".{uuid.uuid4().hex}")
                    key, out = names, open(part, "wb")
                    if header is not None:
                        out.write(encoded(header) + b"\n")
                out.writelines(encoded(line) + b"\n" for _, line in group)
        if out is not None:
            finish()
        yield pa.RecordBatch.from_pydict({"done": pa.array([], pa.int64())})

    return run


def write_files(df: DataFrame, path: str, folders: list[str], order: list[str], fmt: str = "csv",
                options: dict | None = None, drop: tuple = ()) -> None:
    """Write one text file per distinct value of ``folders``, its rows sorted by ``order``.

    The files lie in ``<column>=<value>`` folders and hold what Spark's ``csv``
    or ``text`` writer puts there, without the columns in ``drop``. On disks and
    mounted shares, Spark's writer starts several processes per file to set its
    permissions, which takes most of the time if files are small and many; there
    the tasks write the files themselves.
    """
    spark, options = df.sparkSession, options or {}
    rows = df.repartition(*folders).sortWithinPartitions(*folders, *order)
    columns = [c for c in df.columns if c not in folders and c not in drop]
    fs, jpath = _fs(spark, path)
    if fs.getScheme() != "file":
        rows.drop(*drop).write.mode("append").partitionBy(*folders).format(fmt).options(**options).save(path)
        return
    header = None
    if fmt == "csv":
        line = F.to_csv(F.struct(*columns), options)
        if options.get("header") == "true":
            names = F.struct(*[F.lit(c).alias(c) for c in columns])
            header = spark.range(1).select(F.to_csv(names, options)).first()[0].encode("utf-8")
    else:
        line = F.col(columns[0])
    encoding = codecs.lookup(options.get("encoding", "UTF-8")).name
    root = fs.makeQualified(jpath).toUri().getPath()
    lines = rows.select(*[F.col(c).cast("string").alias(c) for c in folders], line.cast("binary").alias("line"))
    fs.mkdirs(jpath)
    (lines.mapInArrow(_write_lines(root, folders, header, encoding, ".csv" if fmt == "csv" else ".txt"), "done long")
     .write.format("noop").mode("overwrite").save())


def write_snapshot(df: DataFrame, table_path: str, partition_by=None, fmt: str = "parquet",
                   options: dict | None = None, file_order: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_path`` and commit it.

    With ``file_order``, each partition is one text file with its rows in that order.
    """
    spark = df.sparkSession
    version = _new_version()
    if file_order is not None:
        write_files(df, f"{table_path}/v={version}", partition_by, file_order, fmt, options)
        _commit(spark, table_path, version)
        return version
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{table_path}/v={version}")
    _commit(spark, table_path, version)
    return version


def snapshot_path(spark: SparkSession, table_path: str) -> str | None:
    version = latest_version(spark, table_path)
    return f"{table_path}/v={version}" if version else None


def read_snapshot(spark: SparkSession, table_path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read the latest committed version of a snapshot table."""
    path = snapshot_path(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def list_partitions(spark: SparkSession, table_path: str, prefix: str) -> list[str]:
    """Sub-tables ``<table_path>/<prefix>=<value>`` that hold at least one commit."""
    fs, jpath = _fs(spark, table_path)
    if not fs.exists(jpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix + "=")
                  and list_commits(spark, f"{table_path}/{n}"))


def inner_partitions(spark: SparkSession, table_path: str, column: str) -> list[str | None]:
    """Values of the partition column in the latest version of a table, NULL as None."""
    fs, jpath = _fs(spark, snapshot_path(spark, table_path))
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
    values = [n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")]
    return [None if v == _NO_VALUE else v for v in values]


def write_partition(df: DataFrame, table_path: str, column: str, value, partition_by=None) -> str:
    """Replace one partition ``column=value`` of a partitioned snapshot table."""
    return write_snapshot(df, f"{table_path}/{column}={value}", partition_by)


def write_partitions(df: DataFrame, table_path: str, column: str, values: list) -> str:
    """Replace several partitions ``column=value``, given as dates, in one job.

    Each partition gets a version of its own, also where it has no rows now.
    The folders name the partition, so read them with ``inner``.
    """
    spark, version = df.sparkSession, _new_version()
    (df.filter(F.col(column).isin(values)).withColumn("v", F.lit(version)).hint("rebalance", column)
     .write.mode("append").partitionBy(column, "v").parquet(table_path))
    for value in values:
        folder = f"{table_path}/{column}={value.isoformat()}"
        fs, jpath = _fs(spark, f"{folder}/v={version}")
        fs.mkdirs(jpath)
        _commit(spark, folder, version)
    return version


def read_partitions(spark: SparkSession, table_path: str, column: str, schema=None, without=None,
                    inner: bool = False) -> DataFrame | None:
    """Union of the latest version of every committed partition ``column=*``.

    ``without`` leaves one partition out. With ``inner``, the partitions are
    themselves partitioned, and filters on their partition columns prune files.
    """
    parts = [p for p in list_partitions(spark, table_path, column) if p != f"{column}={without}"]
    paths = [snapshot_path(spark, f"{table_path}/{p}") for p in parts]
    if not paths:
        return None
    reader = spark.read.option("basePath", table_path) if inner else spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def publish_views(frames: dict) -> None:
    """Register DataFrames as named temporary views for ad-hoc SQL."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


class KeyColumnSkipped(ValueError):
    """A skip list named a key column (the first column or one ending in ``_id``)."""


def sync_snapshots(spark: SparkSession, frames: dict, root: str) -> DataFrame:
    """Full-replace copies of several tables under ``root``.

    ``frames`` maps a target name to ``(DataFrame, columns to skip)``. Every
    skip list is checked before anything is written. Each table is written as
    a new committed version, then counted back from what was written, so the
    report states what readers of the copy will see.
    """
    plans = []
    for name, (df, skip) in frames.items():
        keys = [c for i, c in enumerate(df.columns) if i == 0 or c.endswith("_id")]
        bad = [c for c in skip if c in keys]
        if bad:
            raise KeyColumnSkipped(f"{name}: key columns may not be skipped: {bad}")
        plans.append((name, df.drop(*skip)))
    rows = []
    for name, df in plans:
        path = f"{root}/{name}"
        write_snapshot(df, path)
        written = read_snapshot(spark, path)
        rows.append((name, written.count(), len(written.columns)))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, columns_written int")


ship_with_tasks(__name__)
