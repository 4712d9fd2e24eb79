"""Hard negatives: rows of another label that score almost as high as an anchor's own positives.

Each block of anchors meets each block of rows in a task of its own. There,
scores are first bounded by segment summaries: with mean ``m`` and deviation
``s`` of every segment of ``n`` components, the product of two segments lies
within ``n * (m1 * m2 - s1 * s2)`` and ``n * (m1 * m2 + s1 * s2)``. Coarse segments
discard most rows that can't reach an anchor's best ones, finer segments some
of the rest, and only what remains is scored exactly. A task returns a few rows
per anchor and positive, however many rows it compares.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import shuffle_width
from ledgerloom.llm.vector_codes import scaled_vectors
from ledgerloom.session import checkpointed

#: Bytes of vectors in a block; a task holds one block of anchors and one of rows.
BLOCK_BYTES = 32 << 20
#: Anchors and rows bounded and scored at once.
TILE = 512, 2048
#: Numbers of segments, coarse to fine.
SEGMENTS = 4, 16


class Vectors:
    """Integer vectors of a block as doubles, with the summaries of their segments at each level."""

    def __init__(self, frame: pd.DataFrame):
        self.ids, self.labels = frame["id"].to_numpy(), frame["label"].to_numpy()
        self.rows = np.frombuffer(b"".join(frame["raw"]), np.int64).reshape(len(frame), -1).astype(np.float64)
        length = self.rows.shape[1]
        if np.abs(self.rows).max() ** 2 * length >= 2.0**52:
            raise ValueError("vector components are too large for exact scores")
        self.summaries = []
        for segments in SEGMENTS:
            starts = np.unique(np.arange(segments) * length // segments)
            size = np.diff(np.append(starts, length))
            mean = np.add.reduceat(self.rows, starts, axis=1) / size
            spread = np.add.reduceat((self.rows - np.repeat(mean, size, axis=1)) ** 2, starts, axis=1)
            # both scaled by the root of the size, so that plain products give the bounds
            self.summaries.append((mean * np.sqrt(size), np.sqrt(spread)))


def bounded_scores(anchors: Vectors, rows: Vectors, left: np.ndarray, right: np.ndarray, fits: np.ndarray,
                   low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact scores of the pairs that may lie within ``low`` and ``high`` of their anchor.

    ``fits`` marks the pairs of ``left`` anchors and ``right`` rows that count at
    all. Returns the anchors and rows with such pairs and their scores, -inf elsewhere.
    """
    for (mean, spread), (other_mean, other_spread) in zip(anchors.summaries, rows.summaries):
        middle = mean[left] @ other_mean[right].T
        reach = spread[left] @ other_spread[right].T + 1e-6 * (1 + np.abs(middle))  # with room for rounding
        fits = fits & (middle + reach >= low[left][:, None]) & (middle - reach <= high[left][:, None])
        some, others = fits.any(axis=1), fits.any(axis=0)
        left, right, fits = left[some], right[others], fits[some][:, others]
    return left, right, np.where(fits, anchors.rows[left] @ rows.rows[right].T, -np.inf)


def best_of(n: int, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Positions of the first ``n`` of each group: highest score first, then smallest id."""
    order = np.lexsort((ids, -score, group))
    ranked = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < n]


class BestRows:
    """The best rows so far of each slot, a slot being an anchor or one of its positives."""

    def __init__(self, slots: int, n: int):
        self.n, self.least = n, np.full(slots, -np.inf)
        self.slot, self.score, self.ids = np.array([], np.int64), np.array([]), None

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer the ``scores`` of rows ``ids`` (across) to ``slots`` (down); -inf is no score."""
        if not scores.size:
            return
        least = self.least[slots]
        if scores.shape[1] > self.n:
            least = np.maximum(least, np.partition(scores, -self.n, axis=1)[:, -self.n])
        down, across = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        slot, score = np.append(self.slot, slots[down]), np.append(self.score, scores[down, across])
        ids = ids[across] if self.ids is None else np.append(self.ids, ids[across])
        kept = best_of(self.n, slot, score, ids)
        self.slot, self.score, self.ids = slot[kept], score[kept], ids[kept]
        full = np.bincount(self.slot, minlength=len(self.least)) == self.n
        lowest = np.full(len(self.least), np.inf)
        np.minimum.at(lowest, self.slot, self.score)
        self.least = np.where(full, lowest, -np.inf)


def tiles(anchors: Vectors, rows: Vectors):
    for a in range(0, len(anchors.ids), TILE[0]):
        for b in range(0, len(rows.ids), TILE[1]):
            yield (np.arange(a, min(a + TILE[0], len(anchors.ids))), np.arange(b, min(b + TILE[1], len(rows.ids))))


def same_label_best(anchors: Vectors, rows: Vectors, n: int) -> pd.DataFrame:
    """The ``n`` best other rows of each anchor's label."""
    best, open_end = BestRows(len(anchors.ids), n), np.full(len(anchors.ids), np.inf)
    for left, right in tiles(anchors, rows):
        fits = (anchors.labels[left][:, None] == rows.labels[right]) & (anchors.ids[left][:, None] != rows.ids[right])
        left, right, scores = bounded_scores(anchors, rows, left, right, fits, best.least, open_end)
        best.add(left, scores, rows.ids[right])
    return pd.DataFrame({"anchor": anchors.ids[best.slot], "other": best.ids if best.ids is not None else [],
                         "score": best.score.astype(np.int64)})


def other_label_best(anchors: Vectors, rows: Vectors, positives: list[np.ndarray], n: int, share: int) -> pd.DataFrame:
    """For each score in ``positives`` the ``n`` best rows of other labels from ``share`` percent of it up to it."""
    width = max(map(len, positives))
    high = np.full((len(positives), width), -np.inf)
    for k, scores in enumerate(positives):
        high[k, :len(scores)] = scores
    low = np.where(high > -np.inf, np.floor(high * share / 100), np.inf)
    best = BestRows(high.size, n)
    slots = np.arange(high.size).reshape(high.shape)
    for left, right in tiles(anchors, rows):
        fits = anchors.labels[left][:, None] != rows.labels[right]
        reach = np.maximum(low, best.least.reshape(low.shape)).min(axis=1)
        left, right, scores = bounded_scores(anchors, rows, left, right, fits, reach, high.max(axis=1))
        for k in range(width):
            within = (scores <= high[left, k][:, None]) & (100 * scores >= share * high[left, k][:, None])
            best.add(slots[left, k], np.where(within, scores, -np.inf), rows.ids[right])
    return pd.DataFrame({"anchor": anchors.ids[best.slot // width], "place": best.slot % width,
                         "other": best.ids if best.ids is not None else [], "score": best.score.astype(np.int64)})


def in_blocks(anchors: DataFrame, rows: DataFrame, compare, schema: str) -> DataFrame:
    """Call ``compare`` on frames of every block of ``anchors`` with every block of ``rows``.

    Both have ``id``, ``label`` and ``raw``; anchors also have ``scores``.
    """
    def blocks(df: DataFrame) -> int:
        return math.ceil((df.agg(F.sum(F.length("raw"))).first()[0] or 0) / BLOCK_BYTES) or 1

    down = blocks(anchors)
    # enough blocks to keep the cluster busy
    across = max(blocks(rows), math.ceil(shuffle_width(rows.sparkSession) / down))

    def dealt(df: DataFrame, own: int, others: int, task: Column, is_anchor: bool) -> DataFrame:
        return df.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")).withColumn(
            "met", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).select(
            task.alias("task"), F.lit(is_anchor).alias("is_anchor"), "id", "label", "raw", "scores")

    both = dealt(anchors, down, across, F.col("own") * across + F.col("met"), True).unionAll(
        dealt(rows.withColumn("scores", F.lit(None).cast("array<long>")), across, down,
              F.col("met") * across + F.col("own"), False))

    def compared(batches):
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        frame = pd.concat(held, ignore_index=True)
        held.clear()
        # vectors of different lengths have no product
        for _, same in frame.groupby(["task", frame["raw"].map(len)]):
            of_anchors, of_rows = same[same["is_anchor"]], same[~same["is_anchor"]]
            if len(of_anchors) and len(of_rows):
                yield compare(of_anchors, Vectors(of_anchors), Vectors(of_rows))

    return both.repartitionById(down * across, "task").mapInPandas(compared, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Mine negatives for the rows that ``is_anchor`` selects.

    A row's score is its inner product with the anchor, with components taken as
    ``floor(scale * x)``. The anchor's positives are its best ``positives`` other
    rows of the same label. For each of them come the best ``negatives`` rows of
    other labels that score at most as high and at least ``share`` percent of it.
    Equal scores go to the smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id`` and both scores.

    Rows with a NULL id or label, and vectors that are NULL or empty or hold NULL
    or non-finite components take no part. Of several rows with one id the first
    by label and vector counts. Vectors of different lengths are not compared.
    Positives below zero have no negatives. Other columns are ignored; an empty
    table gives no rows. Components must be small enough for exact scores in
    doubles, or an error is raised.
    """
    rows = scaled_vectors(vectors, scale, id_col, vector_col, label_col).where("id is not null and label is not null")
    rows = checkpointed(rows.groupBy("id").agg(F.min(F.struct("label", "raw")).alias("row")).select("id", "row.*"))
    chosen = checkpointed(vectors.where(is_anchor).select(F.col(id_col).alias("id")).distinct())
    anchors = rows.join(chosen, "id", "left_semi").withColumn("scores", F.lit(None).cast("array<long>"))
    kind = rows.schema["id"].dataType.simpleString()

    def first(df: DataFrame, n: int, *keys: str) -> DataFrame:
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
        return df.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)

    own = checkpointed(first(in_blocks(
        anchors, rows, lambda _, left, right: same_label_best(left, right, positives),
        f"anchor {kind}, other {kind}, score long"), positives, "anchor"))
    # a positive's place is its position in the array
    scored = own.groupBy(F.col("anchor").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("scores"))
    found = first(in_blocks(
        checkpointed(anchors.drop("scores").join(scored, "id")), rows,
        lambda frame, left, right: other_label_best(left, right, list(frame["scores"]), negatives, share),
        f"anchor {kind}, place int, other {kind}, score long"), negatives, "anchor", "place")
    positive = own.select(F.col("anchor").alias("anchor_id"), (F.col("rank") - 1).alias("of_place"),
                          F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, (F.col("anchor") == F.col("anchor_id")) & (F.col("place") == F.col("of_place"))).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
