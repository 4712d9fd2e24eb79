"""Near-duplicate documents by SimHash fingerprints, found with pigeonring filtering.

Two 64-bit fingerprints link when at most ``max_bits`` bits differ. Cut the bits
into a ring of ``max_bits + 1`` segments: then from some segment on, every chain
of consecutive segments keeps its share of the differences - none in the first,
at most one in the first two, at most two in the first three, and so on. So
linked fingerprints agree on a whole segment, on a half of the next and on a
third of the one after; these bits are the key under which they meet. Inside a
key, the cumulative differences along the chain prune candidates before the
full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import smallest_reachable
from ledgerloom.llm.corpus import group_starts, read_corpus, whole_groups
from ledgerloom.session import checkpointed

BITS = 64
SEED = 42
#: Segments of the chain whose bits make up a key.
KEY_SEGMENTS = 3
#: Above this many fingerprints, a key's group is split by the next segment of the chain.
SPLIT_ABOVE = 4096


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the word shingles of a text: a bit is set where over half of their hashes have it."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        block = hashes[start:start + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids with their fingerprints (``fp``, the 64 bits as a signed long); a NULL text counts as empty."""
    def hashed(batches):
        for batch in batches:
            found = np.array([fingerprint(text or "", shingle) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fp": found.view(np.int64)})

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return given.mapInPandas(hashed, f"id {given.schema['id'].dataType.simpleString()}, fp long")


def spans(first: int, end: int, parts: int) -> list[tuple[int, int]]:
    """Cut the bits from ``first`` to ``end`` into parts of nearly equal size."""
    cuts = [first + (end - first) * k // parts for k in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def chains(max_bits: int) -> list[list[tuple[int, int]]]:
    """The ring of segments, read from each segment on."""
    ring = spans(0, BITS, max_bits + 1)
    return [ring[k:] + ring[:k] for k in range(len(ring))]


def meeting_keys(fp: Column, max_bits: int) -> Column:
    """All keys of a fingerprint: the chosen parts, their bits, and the number of the chain in the last byte."""
    keys = []
    for number, chain in enumerate(chains(max_bits)):
        choices = [[]]
        for k, (first, end) in enumerate(chain[:KEY_SEGMENTS]):
            choices = [[*chosen, part] for chosen in choices for part in spans(first, end, k + 1)]
        for choice, parts in enumerate(choices):
            key = F.lit(choice).cast("long")
            for first, end in parts:
                bits = F.shiftrightunsigned(fp, first).bitwiseAND(F.lit((1 << (end - first)) - 1).cast("long"))
                key = F.shiftleft(key, end - first).bitwiseOR(bits)
            keys.append(F.shiftleft(key, 8).bitwiseOR(F.lit(number).cast("long")))
    return F.array(*keys)


def mask(first: int, end: int) -> np.uint64:
    return np.uint64(((1 << (end - first)) - 1) << first)


def forest(fps: np.ndarray, chain: list[tuple[int, int]], max_bits: int, depth: int = KEY_SEGMENTS
           ) -> Iterator[tuple[int, int]]:
    """Links, as positions in ``fps``, that connect whatever links under this chain connect; at most one per member."""
    if len(fps) > SPLIT_ABOVE and depth < len(chain):
        for part in spans(*chain[depth], depth + 1):
            order = np.argsort(fps & mask(*part), kind="stable")
            bits = fps[order] & mask(*part)
            for group in np.split(order, np.flatnonzero(bits[1:] != bits[:-1]) + 1):
                if len(group) > 1:
                    for a, b in forest(fps[group], chain, max_bits, depth + 1):
                        yield group[a], group[b]
        return
    left = np.arange(len(fps))
    while len(left) > 1:
        open_, left = [left[0]], left[1:]
        while open_ and len(left):
            at = open_.pop()
            near, differing, seen = left, fps[left] ^ fps[at], np.uint64(0)
            for budget, part in enumerate(chain):
                seen |= mask(*part)
                keep = np.bitwise_count(differing & seen) <= min(budget, max_bits)
                near, differing = near[keep], differing[keep]
                if not len(near):
                    break
            if len(near):
                yield from ((at, other) for other in near)
                open_ += list(near)
                left = left[~np.isin(left, near, assume_unique=True)]


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints (columns ``id`` and ``fp``): enough of them to connect every group.

    Columns ``a`` and ``b`` hold ids. The n fingerprints that meet under a key
    yield n - 1 links at most, never all their pairs.
    """
    rings = chains(max_bits)

    def found(batches):
        for frame in whole_groups(batches, "key"):
            ids, keys = frame["id"].to_numpy(), frame["key"].to_numpy()
            fps = frame["fp"].to_numpy().view(np.uint64)
            starts = group_starts(keys)
            pairs = [(start + a, start + b) for start, end in zip(starts, starts[1:]) if end - start > 1
                     for a, b in forest(fps[start:end], rings[keys[start] & 255], max_bits)]
            if pairs:
                pairs = np.array(pairs)
                yield pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    keyed = prints.select("id", "fp", F.explode(meeting_keys(F.col("fp"), max_bits)).alias("key"))
    kind = prints.schema["id"].dataType.simpleString()
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(found, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document: columns id, ``fp`` (long) and ``component_id``.

    The component is the smallest id reachable over links of at most ``max_bits``
    differing bits, the document's own included. Texts that are NULL, empty or
    blank have fingerprint zero and link like any other. Equal texts, and
    repeated rows, share a fingerprint and so a group. Rows without an id get a
    group but never name one; other columns are ignored.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    # copies count once from here on, however many there are
    distinct = prints.groupBy("fp").agg(F.min("id").alias("id"))
    groups = smallest_reachable(links(distinct.where("id is not null"), max_bits)) if max_bits else None
    if groups is not None:
        distinct = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
            "fp", F.coalesce("component", "id").alias("component_id"))
    else:
        distinct = distinct.withColumnRenamed("id", "component_id")
    return prints.join(distinct, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Of rows that share an id one stays, the one with the smallest text; rows
    without an id all stay.
    """
    groups = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    copies = groups.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(F.col(id_col) == F.col("component_id")).alias("_first")).where(~F.col("_first")).select(id_col)
    columns = [F.col(f"`{name}`") for name in docs.columns]
    kept = docs.join(copies, id_col, "left_anti").select(*columns)
    # only ids that come up again need their rows compared
    repeated = groups.groupBy(id_col).count().where(f"count > 1 and `{id_col}` is not null").select(id_col)
    row = F.struct(*columns)
    one = kept.join(repeated, id_col, "left_semi").groupBy(id_col).agg(
        F.min_by(row, F.struct(text_col, F.to_json(row))).alias("row")).select("row.*")
    return kept.join(repeated, id_col, "left_anti").select(*columns).unionAll(one)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of 4 words, links at up to 4 differing bits."""
    found = near_duplicates(read_corpus(spark, data_dir), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"), "component_id")
