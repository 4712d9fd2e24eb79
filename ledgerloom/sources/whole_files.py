"""Reading landed text files whole, also where they are small and very many."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.shipping import ship_with_tasks
from ledgerloom.sources.sinks import _fs

#: A batch is handed on once it holds this many bytes; longer files are cut here, at a line's end, where lines are wanted.
BATCH_BYTES = 8 << 20


def _visible(name: str) -> bool:
    return not name.startswith(".") and (not name.startswith("_") or "=" in name)


def _files_below(path: str):
    """Files at ``path`` and in its ``<column>=<value>`` folders, without hidden ones."""
    if not os.path.isdir(path):
        yield path
        return
    with os.scandir(path) as entries:
        for entry in entries:
            if _visible(entry.name):
                if not entry.is_dir():
                    yield entry.path
                elif "=" in entry.name:
                    yield from _files_below(entry.path)


def _list_files(batches):
    for batch in batches:
        for folder in batch.column("path").to_pylist():
            yield pa.RecordBatch.from_pydict({"path": pa.array(_files_below(folder), pa.string())})


def _contents(by_line: bool):
    """A task's function: the content of every file, in one piece or in pieces of whole lines."""
    def pieces(path):
        with open(path, "rb") as file:
            while piece := b"".join(file.readlines(BATCH_BYTES)) if by_line else file.read():
                yield piece

    def batch_of(paths, contents):
        return pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()), "content": pa.array(contents, pa.binary())})

    def run(batches):
        paths, contents, held = [], [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for piece in pieces(path):
                    paths.append("file:" + path)
                    contents.append(piece)
                    held += len(piece)
                    if held >= BATCH_BYTES:
                        yield batch_of(paths, contents)
                        paths, contents, held = [], [], 0
        yield batch_of(paths, contents)

    return run


def read_whole_files(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """``path`` and ``content`` of every file in a folder and its ``<column>=<value>`` folders, without empty files.

    With ``by_line``, a long file may come in several rows, each of whole lines.
    On disks and mounted shares, listing and opening a small file through Spark
    takes far longer than reading it; there the tasks list and read the files
    themselves. Other stores, single files and patterns go through Spark.
    """
    fs, jpath = _fs(spark, path)
    root = fs.makeQualified(jpath).toUri().getPath() if fs.getScheme() == "file" else ""
    if not os.path.isdir(root):
        return spark.read.format("binaryFile").load(path).select("path", "content")
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tops = [(os.path.join(root, name),) for name in sorted(os.listdir(root))
            if _visible(name) and ("=" in name or not os.path.isdir(os.path.join(root, name)))]
    files = spark.createDataFrame(tops, "path string").mapInArrow(_list_files, "path string")
    return files.repartition(width, "path").mapInArrow(_contents(by_line), "path string, content binary")


ship_with_tasks(__name__)
