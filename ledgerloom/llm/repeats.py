"""Removing passages that an earlier document already holds, by bucket-pointer refinement.

Texts are sorted as in a suffix array, but only as far as the passage length and
only where something can repeat. The start positions of all passages fall into
buckets by a short q-gram; buckets are refined by sorting their members on the
bucket identifiers of later offsets, and refined identifiers serve the next
refinement, which so covers twice the length. A bucket with one member is done.

The corpus is cut into shards of neighbouring ids, so an earlier shard means
smaller ids. Three passes over the shards exchange little more than hashes:

1. Every passage names its rarest-looking q-gram (the one with the smallest
   hash); neighbouring passages with the same one form a segment. Segments meet
   by q-gram. One that an earlier shard holds too is a repeat as a whole. One
   whose q-gram occurs in no other segment is finished.
2. What is left is refined inside each shard, and one hash for each distinct
   passage is exchanged to find the first shard that has it.
3. The bytes under repeated passages are removed.

A passage that millions of documents share is one entry per shard in every
exchange, so no group grows with its copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import read_corpus
from ledgerloom.session import checkpointed

GRAM = 24
#: Bytes whose arrays fit a processor's cache.
CHUNK = 1 << 16
FIRST_BUCKETS = 8
PACKING = "zstd", 9
#: Bytes of text whose entries one part of an exchange answers, and shards that hold them.
PART_BYTES, SHARDS_PER_PART = 16 << 20, 4


def mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def gram_hashes(codes: np.ndarray, size: int = GRAM) -> np.ndarray:
    """Hashes of all ``size`` neighbouring bytes, built by doubling."""
    table = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    hashes, covered = table[codes], 1
    while covered < size:
        step = min(covered, size - covered)
        later = hashes[step:]
        hashes = mixed(hashes[:-step] + ((later << np.uint64(23)) | (later >> np.uint64(41))))
        covered += step
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def refined(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort positions by the ``length`` bytes that start there, by bucket-pointer refinement.

    Returns the order and, by position, its bucket: the rank of the first member.
    Positions closer to the end than ``length`` sort as if zeros followed.
    """
    n = len(codes)
    padded = np.append(codes, np.zeros(length + FIRST_BUCKETS, np.uint8))
    first = np.zeros(n, np.uint64)
    for k in range(FIRST_BUCKETS):
        first = (first << np.uint64(8)) | padded[k:n + k]
    order = np.argsort(first, kind="stable")
    ordered = first[order]
    begins = np.append(True, ordered[1:] != ordered[:-1])
    bucket = np.empty(n + length, np.int64)
    bucket[n:] = -1
    bucket[order] = np.maximum.accumulate(np.where(begins, np.arange(n), 0))
    covered = FIRST_BUCKETS
    while covered < length:
        step = min(covered, length - covered)
        alone = begins & np.append(begins[1:], True)
        ranks = np.flatnonzero(~alone)  # the places of members of larger buckets
        members = order[ranks]
        own, later = bucket[members], bucket[members + step]
        sort = np.argsort(own * (n + 1) + later, kind="stable")
        members, own, later = members[sort], own[sort], later[sort]
        order[ranks] = members
        new = np.append(True, (own[1:] != own[:-1]) | (later[1:] != later[:-1])) if len(ranks) else np.zeros(0, bool)
        begins[ranks] = new
        bucket[members] = np.maximum.accumulate(np.where(new, ranks, 0))
        covered += step
    return order, bucket[:n]


class Shard:
    """The texts of one shard, with what the exchanges need."""

    def __init__(self, packed: pd.DataFrame, length: int):
        self.length = length
        self.ids = np.concatenate([np.asarray(ids, np.int64) for ids in packed["ids"]])
        self.sizes = np.concatenate([np.asarray(sizes, np.int64) for sizes in packed["sizes"]])
        self.starts = np.cumsum(self.sizes) - self.sizes
        texts = (pa.decompress(raw, int(np.sum(sizes)), "zstd", asbytes=True) if np.sum(sizes) else b""
                 for raw, sizes in zip(packed["texts"], packed["sizes"]))
        self.codes = np.frombuffer(b"".join(texts), np.uint8)
        # rows with one id are one document: none of them is earlier than another
        self.rank = np.unique(self.ids, return_inverse=True)[1]
        self.find_segments()

    def find_segments(self) -> None:
        """Runs of passages with the same smallest q-gram: ``first`` and ``end`` of their starts, and that gram."""
        n, length = len(self.codes), self.length
        self.hashes = np.zeros(max(0, n - GRAM + 1), np.uint64)
        firsts, grams, last = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], None
        for at in range(0, n - length + 1, CHUNK):
            stop = min(at + CHUNK, n - length + 1)
            hashes = gram_hashes(self.codes[at:stop + length - 1])
            self.hashes[at:at + len(hashes)] = hashes
            least = sliding_minimum(hashes, length - GRAM + 1)
            previous = np.append(least[:1] if last is None else last[:1], least[:-1])
            gone = np.append(hashes[:1] if last is None else last[1:], hashes[:len(least) - 1])
            # a new run begins where the smallest gram changes, or was left behind and comes again
            begins = (least != previous) | (gone == previous)
            firsts.append(np.flatnonzero(begins) + at)
            grams.append(least[begins])
            last = np.array([least[-1], hashes[len(least) - 1]])
        # runs also end with their document; what begins in the last bytes of one is no passage
        long = self.sizes >= length
        heads, limits = self.starts[long], (self.starts + self.sizes - length + 1)[long]
        firsts, grams = np.concatenate(firsts), np.concatenate(grams)
        cuts = np.unique(np.concatenate([firsts, heads, limits]))
        doc = np.searchsorted(self.starts, cuts, "right") - 1
        inside = (cuts < (self.starts + self.sizes - length + 1)[doc]) if len(doc) else np.zeros(0, bool)
        self.first, self.doc = cuts[inside], doc[inside]
        self.end = np.append(cuts[1:], n)[inside]
        self.gram = grams[np.minimum(np.searchsorted(firsts, self.first), len(grams) - 1)]
        self.gram[np.searchsorted(self.first, heads)] = self.smallest_grams(heads)
        # a segment's bytes are covered by q-grams from its start and one at its end
        tail = self.end + length - 1 - GRAM
        content = self.gram + (self.end - self.first).astype(np.uint64)
        for offset in range(0, 2 * length - GRAM, GRAM):
            content = mixed(content + self.hashes[np.minimum(self.first + offset, tail)])
        # 96 bits in all: the gram's upper 48, then the content's
        # smallest grams crowd near zero; mixed, they spread evenly over the parts of an exchange
        self.names = (mixed(self.gram) >> np.uint64(16) << np.uint64(16)) | (content >> np.uint64(48))
        self.rests = (content >> np.uint64(16)).astype(np.uint32)

    def smallest_grams(self, passages: np.ndarray) -> np.ndarray:
        """The smallest q-gram of each of the given passages."""
        grams = np.full(len(passages), np.iinfo(np.uint64).max, np.uint64)
        for offset in range(self.length - GRAM + 1):
            np.minimum(grams, self.hashes[passages + offset], out=grams)
        return grams

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct segments in order, by name and rest, and by segment the number of its entry."""
        order = np.argsort(self.names, kind="stable")
        names, rests = self.names[order], self.rests[order]
        tied = np.flatnonzero(names[1:] == names[:-1])
        if len(tied) and (rests[tied] > rests[tied + 1]).any():
            order = np.lexsort((self.rests, self.names))
            names, rests = self.names[order], self.rests[order]
        new = np.append(True, (names[1:] != names[:-1]) | (rests[1:] != rests[:-1]))[:len(order)]
        entry = np.empty(len(order), np.int64)
        entry[order] = np.cumsum(new) - 1
        return names[new], rests[new], entry

    def earliest(self, groups: np.ndarray, docs: np.ndarray, n: int) -> np.ndarray:
        """By group, the rank of the smallest id among its members."""
        least = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(least, groups, self.rank[docs])
        return least

    def judge(self, seen: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Use the first exchange: ``seen`` entries stand in earlier shards, ``shared`` ones share their gram.

        Marks repeated segments and returns the open ones, of which no copy stands earlier.
        """
        _, _, entry = self.entries()
        earliest = self.earliest(entry, self.doc, len(seen))
        self.repeated = seen[entry] | (self.rank[self.doc] > earliest[entry])
        return np.flatnonzero(~self.repeated & shared[entry])

    def prints(self, places: np.ndarray) -> np.ndarray:
        """Hashes of the whole passages at the given places."""
        found = mixed(self.hashes[places])
        for offset in [*range(GRAM, self.length - GRAM, GRAM), self.length - GRAM]:
            found = mixed(found + self.hashes[places + offset])
        return found

    def distinct_passages(self, open_: np.ndarray) -> np.ndarray:
        """Sort the passages of open segments by refinement; returns one hash for each distinct one, in order."""
        sizes = self.end[open_] - self.first[open_] + self.length - 1
        offsets = np.cumsum(sizes) - sizes
        within = np.arange(sizes.sum()) - np.repeat(offsets, sizes)
        origin = np.repeat(self.first[open_], sizes) + within
        starts = within < np.repeat(sizes - self.length + 1, sizes)
        order, bucket = refined(self.codes[origin], self.length)
        order = order[starts[order]]
        ranks = bucket[order]
        return np.sort(self.prints(origin[order[np.append(True, ranks[1:] != ranks[:-1])[:len(order)]]]))

    def remove(self, open_: np.ndarray, seen: np.ndarray) -> pd.DataFrame:
        """Use the second exchange, and remove the bytes under all repeated passages."""
        counts = self.end[open_] - self.first[open_]
        places = np.repeat(self.first[open_] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        docs, prints = np.repeat(self.doc[open_], counts), self.prints(places)
        order = np.argsort(prints)
        passage = np.empty(len(order), np.int64)
        passage[order] = np.cumsum(np.append(False, prints[order][1:] != prints[order][:-1])[:len(order)])
        earliest = self.earliest(passage, docs, len(seen))
        known = places[seen[passage] | (self.rank[docs] > earliest[passage])]
        self.hashes = None  # the largest array, and done with
        change = np.zeros(len(self.codes) + 1, np.int32)
        np.add.at(change, self.first[self.repeated], 1)
        np.add.at(change, self.end[self.repeated] + self.length - 1, -1)
        np.add.at(change, known, 1)
        np.add.at(change, known + self.length, -1)
        gone = np.cumsum(change[:-1], out=change[:-1]) > 0
        rows = []
        for start, size in zip(self.starts, self.sizes):
            mask = gone[start:start + size]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
            kept = self.codes[start:start + size][~mask].tobytes()
            rows.append((size, int(mask.sum()), [{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()],
                         hashlib.sha256(kept).hexdigest()))
        found = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "spans", "kept_sha256"])
        found.insert(0, "id", self.ids)
        return found


def exchange_size(n_bytes: int) -> tuple[int, int]:
    """Number of parts and of shards for a corpus of ``n_bytes``."""
    parts = -(-max(n_bytes, 1) // PART_BYTES)
    return parts, parts * SHARDS_PER_PART


def dealt(shard: int, parts: int, names: np.ndarray, rests: np.ndarray | None = None) -> pd.DataFrame:
    """Sorted entries of a shard, cut into ``parts`` ranges of their names."""
    bounds = np.array([(k << 64) // parts >> 16 << 16 for k in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(names, bounds), len(names)]
    rows = [(part, shard, names[a:b].tobytes(), b"" if rests is None else rests[a:b].tobytes())
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pd.DataFrame(rows, columns=["part", "shard", "names", "rests"])


def answered(frame: pd.DataFrame) -> pd.DataFrame:
    """For every entry that the shards sent to one part: was it in an earlier shard, is its gram in other entries?"""
    frame = frame.sort_values("shard", ignore_index=True)
    names = np.frombuffer(b"".join(frame["names"]), np.uint64)
    rests = np.frombuffer(b"".join(frame["rests"]), np.uint32)
    # stable, so the first shard comes first
    order = np.lexsort((rests, names)) if len(rests) else np.argsort(names, kind="stable")
    ordered = names[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    if len(rests):
        new[1:] |= rests[order][1:] != rests[order][:-1]
    grams = ordered >> np.uint64(16)
    gram = np.cumsum(np.append(False, grams[1:] != grams[:-1]))
    seen, shared = np.empty(len(order), bool), np.empty(len(order), bool)
    seen[order], shared[order] = ~new, (np.bincount(gram, new) > 1)[gram]
    sizes = np.array([len(raw) // 8 for raw in frame["names"]])
    ends = np.cumsum(sizes)[:-1]
    return pd.DataFrame({"shard": frame["shard"], "part": frame["part"], "n": sizes,
                         "seen": [np.packbits(x).tobytes() for x in np.split(seen, ends)],
                         "shared": [np.packbits(x).tobytes() for x in np.split(shared, ends)]})


def unpacked(answers: pd.DataFrame, column: str) -> np.ndarray:
    """The answers to a shard's entries, in the order of the entries."""
    answers = answers.sort_values("part")
    bits = [np.unpackbits(np.frombuffer(raw, np.uint8), count=n) for raw, n in zip(answers[column], answers["n"])]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte under a passage of ``length`` bytes that also starts in a document with a smaller id.

    Returns per row its id, ``n_bytes``, ``n_removed``, ``spans`` (maximal removed
    runs as first byte and end) and ``kept_sha256`` of the remaining bytes.
    Passages are judged on the texts as given and never cross documents. A NULL
    text counts as empty. Rows with the same id count as one document, and rows
    without an id come after all others. Ids are whole numbers. Other columns are
    ignored.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # counted from the bytes, so that no task grows with the corpus: a shard's arrays take some 20 bytes for each of them
    parts, n_shards = exchange_size(given.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    cuts = given.select(F.percentile_approx("id", [k / n_shards for k in range(1, n_shards)], 100 * n_shards)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))
    no_id = len(bounds) + 1  # the shard of rows without an id

    def packed(batches):
        codec = pa.Codec(*PACKING)
        for batch in batches:
            ids = batch["id"].fillna(0).to_numpy(np.int64)
            shard = np.where(batch["id"].isna(), no_id, np.searchsorted(bounds, ids))
            for number, rows in pd.Series(range(len(batch))).groupby(shard):
                texts = [text.encode() if text else b"" for text in batch["text"].iloc[rows]]
                yield pd.DataFrame({"shard": [number], "ids": [ids[rows]], "sizes": [list(map(len, texts))],
                                    "texts": [codec.compress(b"".join(texts), asbytes=True)]})

    # compressed once, since each pass over the shards moves them
    shards = checkpointed(given.mapInPandas(packed, "shard int, ids array<long>, sizes array<int>, texts binary"))

    answer = "shard int, part int, n long, seen binary, shared binary"

    def segments(key, frame):
        return dealt(int(key[0]), parts, *Shard(frame, length).entries()[:2])

    def passages(key, frame, first):
        shard = Shard(frame, length)
        open_ = shard.judge(unpacked(first, "seen"), unpacked(first, "shared"))
        return dealt(int(key[0]), parts, shard.distinct_passages(open_))

    def cleaned(key, frame, both):
        shard, first = Shard(frame, length), both[both["step"] == 1]
        open_ = shard.judge(unpacked(first, "seen"), unpacked(first, "shared"))
        found = shard.remove(open_, unpacked(both[both["step"] == 2], "seen"))
        return found if key[0] < no_id else found.assign(id=None)

    sent = "part int, shard int, names binary, rests binary"
    by_shard = shards.groupBy("shard")
    first = checkpointed(by_shard.applyInPandas(segments, sent).groupBy("part").applyInPandas(answered, answer))
    second = by_shard.cogroup(first.groupBy("shard")).applyInPandas(passages, sent).groupBy("part").applyInPandas(
        answered, answer)
    both = first.withColumn("step", F.lit(1)).union(second.withColumn("step", F.lit(2)))
    return by_shard.cogroup(both.groupBy("shard")).applyInPandas(
        cleaned, "id long, n_bytes long, n_removed long, spans array<struct<first: long, end: long>>, "
        "kept_sha256 string").withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte passages that earlier documents hold."""
    found = remove_repeats(read_corpus(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
