"""Shared helpers of the corpus operators: reading tables, and caches for work done once per word."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

import ledgerloom
from ledgerloom.session import checkpoint_root


_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this library's code to the workers, once per application, so that it need not be installed there."""
    context = spark.sparkContext
    if context.applicationId not in _shared_with:
        package = Path(ledgerloom.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="ledgerloom-")) / "ledgerloom-code.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in package.rglob("*.py"):
                out.write(file, file.relative_to(package.parent))
        context.addPyFile(str(archive))
        _shared_with.add(context.applicationId)


#: Rows handed to a Python worker at once. Texts are long, and each is held several times on its way.
ROWS_AT_ONCE = 1000


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The landed table ``name`` of one data folder; keeps the batches of Python workers small from then on."""
    share_package(spark)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(batch)) <= ROWS_AT_ONCE:
        spark.conf.set(batch, str(ROWS_AT_ONCE))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back.

    Like a checkpoint, but Spark then knows the table's size and can choose joins by it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's vocabulary file; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shuffle_width(spark: SparkSession) -> int:
    """How many partitions the session gives a shuffle; jobs size their groups by it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class WordCache(dict):
    """Remembers ``compute(word)`` for up to twice ``limit`` words.

    When the cache is full, its words are set aside; those that come up again
    return to it and the rest go with the next change. So frequent words stay
    and memory is bounded, however many different words a corpus has.
    """

    def __init__(self, compute, limit: int = 250_000):
        super().__init__()
        self.compute, self.limit, self.aside = compute, limit, {}

    def __missing__(self, word):
        value = self.aside.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.limit:
            self.aside = dict(self)
            self.clear()
        self[word] = value
        return value


#: Signs that often close a word in running text.
CLOSING = ".,;:!?)|%$#*&\""


def without_closing(word: str) -> str:
    """The word without the signs that close it."""
    return word.rstrip(CLOSING)


def whole_groups(batches, key: str):
    """Join batches sorted by ``key`` so that no group of equal keys is cut; groups stay in order."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        others = np.flatnonzero(keys != keys[-1])
        start = others[-1] + 1 if len(others) else 0
        if held and (start or held[-1][key].iloc[-1] != keys[-1]):
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        elif start:
            yield batch.iloc[:start]
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Where groups of equal neighbours begin, and the end."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
