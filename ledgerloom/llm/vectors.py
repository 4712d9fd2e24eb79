"""Near-duplicate embeddings by comparing every pair of vectors.

The vectors are dealt into blocks, and each pair of blocks is a task of its
own. A task multiplies its blocks tile by tile and returns, for each vector with
a link, how many links it has there and the smallest vector it is connected
with. So every link counts, wherever its vectors stand, while no task returns
more rows than it read, however many links a group has.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.components import smallest_reachable
from ledgerloom.llm.corpus import read_corpus, shuffle_width
from ledgerloom.session import checkpointed

#: Bytes of vectors in a block; a task holds two.
BLOCK_BYTES = 16 << 20
#: Rows and columns of the cosines computed at once.
TILE = 1024, 4096


def precision(vectors: DataFrame, vector_col: str) -> type:
    """The narrowest type that holds the components of a column without loss."""
    return np.float32 if isinstance(vectors.schema[vector_col].dataType.elementType, T.FloatType) else np.float64


def unit_rows(raw, stored: type) -> np.ndarray:
    """Stack stored vectors as 64-bit floats and scale them to length one."""
    rows = np.frombuffer(b"".join(raw), stored).reshape(len(raw), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors as bytes; NULL for vectors that can link with nothing."""
    stored = precision(vectors, vector_col)

    def packed(batches):
        for batch in batches:
            raw = []
            for vector in batch["vector"]:
                row = np.array([] if vector is None else vector, stored)  # NULL components become NaN
                raw.append(row.tobytes() if np.isfinite(row).all() and row.any() else None)
            yield pd.DataFrame({"id": batch["id"], "raw": raw})

    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    return given.mapInPandas(packed, f"id {given.schema['id'].dataType.simpleString()}, raw binary")


def settled(root: np.ndarray) -> np.ndarray:
    """Let every node point at the end of its chain."""
    while not np.array_equal(further := root[root], root):
        root = further
    return root


def connect(root: np.ndarray, linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Unite the groups of ``left`` and ``right`` nodes that ``linked`` connects.

    ``root`` names the smallest node of each node's group. In every round each
    row reaches one group that it is linked with and not yet in.
    """
    while True:
        new = linked & (root[left][:, None] != root[right])
        rows = np.flatnonzero(new.any(axis=1))
        if not len(rows):
            return root
        root = root.copy()
        for one, other in zip(left[rows], right[new[rows].argmax(axis=1)]):
            while root[one] != one:
                one = root[one]
            while root[other] != other:
                other = root[other]
            root[max(one, other)] = min(one, other)
        root = settled(root)


def links_between(rows: np.ndarray, copies: np.ndarray, first: np.ndarray, second: np.ndarray,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row, copies included, and the smallest row it is connected with.

    Rows numbered ``first`` are compared with those numbered ``second``, or with
    each other where both are the same.
    """
    n, root, within = np.zeros(len(rows), np.int64), np.arange(len(rows)), first is second
    for a in range(0, len(first), TILE[0]):
        left = first[a:a + TILE[0]]
        for b in range(0, len(second), TILE[1]):
            right = second[b:b + TILE[1]]
            linked = rows[left] @ rows[right].T >= threshold
            if within:
                linked &= left[:, None] != right
            if not linked.any():
                continue
            # only rows and columns with links
            some, others = linked.any(axis=1), linked.any(axis=0)
            linked, left_on, right_on = linked[some][:, others], left[some], right[others]
            weights = linked.astype(np.float64)
            n[left_on] += (weights @ copies[right_on]).astype(np.int64)
            if not within:
                n[right_on] += (copies[left_on] @ weights).astype(np.int64)
            root = connect(root, linked, left_on, right_on)
    return n, root


def all_links(distinct: DataFrame, stored: type, threshold: float) -> DataFrame:
    """Compare all pairs of ``distinct`` (``id``, ``raw``, ``copies``).

    Returns ``id``, ``n`` and ``least`` for each vector and task in which it has
    links: their number, copies included, and the smallest id connected there.
    """
    kind = distinct.schema["id"].dataType.simpleString()
    size = distinct.agg(F.sum(F.length("raw"))).first()[0] or 0
    # enough blocks that their pairs keep the cluster busy
    blocks = max(math.ceil(size / BLOCK_BYTES), math.ceil(math.sqrt(2 * shuffle_width(distinct.sparkSession))))
    own = distinct.withColumn("block", F.pmod(F.xxhash64("raw"), F.lit(blocks)).cast("int"))
    low, high = F.least("block", "partner"), F.greatest("block", "partner")
    # pairs with low <= high, numbered row by row
    task = (low * blocks - (low * (low - 1) / 2).cast("int") + high - low).cast("int")
    dealt = own.withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "id", "raw", "copies", "block", (F.col("block") == F.col("partner")).alias("within"), task.alias("task"))

    def compared(batches):
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        frame = pd.concat(held, ignore_index=True)
        held.clear()
        # vectors of different lengths never link
        for _, same in frame.groupby(["task", frame["raw"].map(len)]):
            same = same.sort_values("id")
            block, ids = same["block"].to_numpy(), same["id"].to_numpy()
            first = np.flatnonzero(block == block[0])
            second = first if same["within"].iloc[0] else np.flatnonzero(block != block[0])
            n, root = links_between(unit_rows(same["raw"], stored), same["copies"].to_numpy(np.float64),
                                    first, second, threshold)
            on = np.flatnonzero(n)
            yield pd.DataFrame({"id": ids[on], "n": n[on], "least": ids[root[on]]})

    return dealt.repartitionById(blocks * (blocks + 1) // 2, "task").mapInPandas(
        compared, f"id {kind}, n long, least {kind}")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``threshold``.

    Returns per row its id, ``n_links`` (other rows it is linked with directly),
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (whether that is its own). All pairs are compared, in double
    precision, so the time grows with the square of the number of different
    vectors. Vectors that are NULL, empty or zero or hold NULL or non-finite
    components link with nothing, nor do vectors of different lengths. Repeated
    rows are vectors of their own; other columns are ignored.
    """
    rows = checkpointed(usable(vectors, id_col, vector_col))
    # copies are compared once, and counted
    distinct = checkpointed(rows.where("raw is not null").groupBy("raw").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    found = checkpointed(all_links(distinct, precision(vectors, vector_col), threshold))
    groups = smallest_reachable(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    of_distinct = distinct.join(groups, distinct["id"] == groups["node"], "left").join(counts, "id", "left").select(
        "raw", F.coalesce("component", "id").alias("component"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(of_distinct, "raw", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
