"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by an equal-average search. Entries are sorted by the
sum of their components. Two parts whose sums differ by ``g`` are at least
``g * g / length`` apart (squared), so a search that starts at a part's own sum
and goes outward can stop once that bound exceeds the best distance so far.

Codebooks are refined by rounds of assigning all parts and averaging them. A
round sends one row per entry and component from each task, so neither the
driver nor a task ever holds more than one batch of vectors and the codebooks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import read_corpus, stored_table
from ledgerloom.session import checkpointed


def scaled_bytes(vector, scale: int) -> bytes | None:
    """``floor(scale * x)`` of all components as 64-bit integers; None for vectors that can't be used."""
    row = np.array([] if vector is None else vector, np.float64)  # NULL components become NaN
    if not len(row) or not np.isfinite(row).all():
        return None
    return np.clip(np.floor(row * scale), -2.0**62, 2.0**62).astype(np.int64).tobytes()


def scaled_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and the vector as packed 64-bit integers ``floor(scale * x)``.

    Rows without a vector, with an empty one, or with NULL or non-finite components are left out.
    """
    def scaled(batches):
        for batch in batches:
            out = pd.DataFrame({"id": batch["id"], "label": batch["label"],
                                "raw": [scaled_bytes(vector, scale) for vector in batch["vector"]]})
            yield out[out["raw"].notna()]

    given = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
                           F.col(vector_col).alias("vector"))
    return given.mapInPandas(scaled, f"id {given.schema['id'].dataType.simpleString()}, label string, raw binary")


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each part, and the squared distance; of equal ones the lowest number."""
    length, last = parts.shape[1], len(entries)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entries, sums, own = entries[order], entries.sum(axis=1)[order], parts.sum(axis=1)
    right = np.searchsorted(sums, own)
    left = right - 1
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), last)
    going = np.arange(len(parts))
    while len(going):
        below, above = left[going], right[going]
        has_below, has_above = below >= 0, above < last
        gap_below = np.where(has_below, own[going] - sums[np.maximum(below, 0)], 0)
        gap_above = np.where(has_above, sums[np.minimum(above, last - 1)] - own[going], 0)
        down = has_below & (~has_above | (gap_below <= gap_above))
        gap = np.where(down, gap_below, gap_above)
        # rounded up, so that only a bound strictly above the best distance ends a search
        on = (has_below | has_above) & (-(-gap * gap // length) <= best[going])
        going, down = going[on], down[on]
        entry = np.where(down, left[going], right[going])
        left[going] -= down
        right[going] += ~down
        apart = parts[going] - entries[entry]
        distance = np.einsum("ij,ij->i", apart, apart)
        number = order[entry]
        nearer = (distance < best[going]) | ((distance == best[going]) & (number < found[going]))
        best[going[nearer]], found[going[nearer]] = distance[nearer], number[nearer]
    return found, best


def assigned(raw, codebooks: np.ndarray):
    """For each part position: its number, the vectors' parts there, their entries and the squared distances."""
    rows = np.frombuffer(b"".join(raw), np.int64).reshape(len(raw), -1)
    length = codebooks.shape[2]
    if rows.size and max(rows.max(), -rows.min(), np.abs(codebooks).max()) > (1 << 30) // length:
        raise ValueError("vector components are too large for exact 64-bit distances")
    for position, entries in enumerate(codebooks):
        parts = rows[:, position * length:(position + 1) * length]
        yield position, parts, *nearest_entries(parts, entries)


def part_totals(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """How many parts each entry has, and the sum of their components."""
    def totals(batches):
        n = np.zeros(codebooks.shape[:2], np.int64)
        total = np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            if len(batch):
                for position, parts, entry, _ in assigned(batch["raw"], codebooks):
                    n[position] += np.bincount(entry, minlength=len(n[position]))
                    np.add.at(total[position], entry, parts)
        position, entry = np.nonzero(n)
        components = np.arange(codebooks.shape[2])
        yield pd.DataFrame({
            "position": np.repeat(position, len(components)), "entry": np.repeat(entry, len(components)),
            "component": np.tile(components, len(position)), "n": np.repeat(n[position, entry], len(components)),
            "total": total[position, entry].ravel()})

    return rows.select("raw").mapInPandas(totals, "position int, entry int, component int, n long, total long").groupBy(
        "position", "entry", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def fitted_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray | None:
    """Codebooks of all part positions as integers (position, entry, component); none without rows.

    They start as the parts of the vectors with the smallest ids.
    """
    first = rows.orderBy("id", "raw").limit(entries).collect()
    if not first:
        return None
    start = np.array([np.frombuffer(row["raw"], np.int64) for row in first])
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = start.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for row in part_totals(rows, codebooks).collect():  # one row per entry and component
            codebooks[row["position"], row["entry"], row["component"]] = row["total"] // row["n"]
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as comma-joined decimal numbers."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Code every vector by the nearest codebook entry of each of its ``parts``.

    Returns per row its id, ``code`` (two hex digits per part), ``error`` (squared
    distances to the entries, summed over the parts), ``label_error`` (the errors
    of all rows with the same label, NULL labels together) and
    ``codebooks_sha256``. Components count as ``floor(scale * x)``, so all results
    are exact integers. Vectors that are NULL or empty or hold NULL or non-finite
    components are left out, as are those of another length than the vector with
    the smallest id. Repeated rows count and return as often as they occur; equal
    distances go to the lower entry. An empty table gives no rows. Other columns
    are ignored. Components that exceed 2**30 divided by a part's length after
    scaling raise an error, since distances would no longer be exact.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits, so a codebook has 1 to 256 entries")
    rows = checkpointed(scaled_vectors(vectors, scale, id_col, vector_col, label_col))
    first = rows.orderBy("id", "raw").first()
    rows = rows.where(F.length("raw") == (len(first["raw"]) if first else 0))
    codebooks = fitted_codebooks(rows, parts, entries, rounds)
    digest = codebook_digest(codebooks) if first else ""

    def coded(batches):
        for batch in batches:
            if len(batch):
                codes, error = np.empty((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
                for position, _, entry, distance in assigned(batch["raw"], codebooks):
                    codes[:, position] = entry
                    error += distance
                yield pd.DataFrame({"id": batch["id"], "label": batch["label"],
                                    "code": [row.tobytes().hex() for row in codes], "error": error})

    kind = rows.schema["id"].dataType.simpleString()
    result = checkpointed(rows.mapInPandas(coded, f"id {kind}, label string, code string, error long"))
    # written, so that its size is known and the join needs no exchange where it is small
    by_label = stored_table(result.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return result.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings: eight parts, sixteen entries each, six rounds."""
    return compress_vectors(read_corpus(spark, data_dir, "embeddings"))
