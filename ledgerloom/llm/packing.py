"""Packing tokenised documents into training windows of one size, with next to no padding.

Long documents first fill whole windows of their own. What remains of them is
dealt out by Karmarkar-Karp multiway differencing: every remainder starts as a
partial partition with one filled window; the two partial partitions with the
largest imbalance are merged, the fullest window of one with the emptiest of
the other, until one is left, whose windows are nearly equal. What exceeds a
window's capacity is cut off and fills the windows that have room; when none
has, the number of windows rises.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from struct import pack

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.corpus import WordCache, read_corpus, tokenizer_file, without_closing

ID_BYTES = 4
#: Windows that are balanced together: enough for an even result, few enough for a short merge.
GROUP_WINDOWS = 64
#: Words remembered by a worker, at some 200 bytes each: a corpus whose common words do not fit encodes them again and again.
KNOWN_WORDS = 1_000_000


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordCache:
    """By word, its ids as little-endian 32-bit numbers; this vocabulary drops white space between words."""
    library = Tokenizer.from_str(vocabulary)
    merged = library.model.tokenize

    def encode(word: str) -> bytes:
        core = without_closing(word)
        if core != word and core[-1:].isalpha():  # letters and signs are never in one token
            return ids[core] + ids[word[len(core):]]
        if word.isascii() and word.isalpha() and word.islower():  # one run of letters, in the vocabulary's own form
            found = [token.id for token in merged(word)]
        else:
            found = library.encode(word, add_special_tokens=False).ids
        return pack(f"<{len(found)}I", *found)

    ids = WordCache(encode, KNOWN_WORDS)
    return ids


def split_words(text: str) -> list[str]:
    """The words of a text, with ASCII letters in lower case: the vocabulary ignores case.

    Texts that may hold a special token keep their case, since that must match exactly.
    """
    if "<|" not in text:
        text = text.encode().lower().decode()
    return text.replace("\n", " ").split(" ")


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal the numbers ``sizes`` into ``windows`` groups of nearly equal sums; returns their indices."""
    # a partial partition: its windows as (sum, members), emptiest first; members are nested pairs
    empty = [(0, None)] * (windows - 1)
    heap = [(-size, k, [*empty, (size, k)]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    for k in range(len(sizes), 2 * len(sizes) - 1):
        _, _, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        merged = [(a + b, y if x is None else x if y is None else (x, y))
                  for (a, x), (b, y) in zip(one, reversed(other))]
        merged.sort(key=lambda window: window[0])
        heapq.heappush(heap, (merged[0][0] - merged[-1][0], k, merged))

    def members(tree) -> list[int]:
        found, open_ = [], [tree]
        while open_:
            node = open_.pop()
            if isinstance(node, tuple):
                open_ += node
            elif node is not None:
                found.append(node)
        return found

    return [members(tree) for _, tree in heap[0][2]] if heap else []


class Packer:
    """Turns pieces (document id, start, ids, document's length) into rows of numbered sequences."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: list[tuple] = []
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total, step = len(ids) // ID_BYTES, self.capacity
        whole = total - total % step
        for start in range(0, whole, step):
            self.emit([(doc_id, start, ids[start * ID_BYTES:(start + step) * ID_BYTES], total)])
        if whole < total:
            self.waiting.append((doc_id, whole, ids[whole * ID_BYTES:], total))
            self.tokens += total - whole
        if self.tokens >= GROUP_WINDOWS * step:
            self.balance()

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // ID_BYTES
            self.rows.append((doc_id, start, length, ids, total, self.sequence, offset))
            offset += length
        self.sequence += 1

    @staticmethod
    def cut(pieces: list[tuple], room: int) -> tuple[list[tuple], list[tuple]]:
        """Split a list of pieces after ``room`` tokens, cutting at most one of them."""
        head, tail = [], []
        for doc_id, start, ids, total in pieces:
            length = len(ids) // ID_BYTES
            here = min(length, room)
            if here:
                head.append((doc_id, start, ids[:here * ID_BYTES], total))
            if here < length:
                tail.append((doc_id, start + here, ids[here * ID_BYTES:], total))
            room -= here
        return head, tail

    def balance(self) -> None:
        """Fill as many windows as the waiting pieces can; what is left over waits on."""
        size = lambda pieces: sum(len(p[2]) for p in pieces) // ID_BYTES
        groups = difference([len(p[2]) for p in self.waiting], self.tokens // self.capacity)
        short, surplus = [], []
        for group in groups:
            head, tail = self.cut([self.waiting[k] for k in group], self.capacity)
            surplus += tail
            short.append(head)
        for pieces in short:
            if room := self.capacity - size(pieces):
                more, surplus = self.cut(surplus, room)
                pieces += more
            self.emit(pieces)
        self.waiting, self.tokens = surplus, size(surplus)

    def finish(self) -> None:
        """Empty the packer. The last tokens form sequences as long as a power of two, which need no padding."""
        if self.tokens >= self.capacity:
            self.balance()
        while self.tokens:
            length = 1 << (self.tokens.bit_length() - 1)
            head, self.waiting = self.cut(self.waiting, length)
            self.emit(head)
            self.tokens -= length

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of whole documents, each closed by ``end_id``, into sequences.

    Returns a row per piece of a document: the document's id, ``start`` (ids of
    the document before the piece), ``length``, ``ids`` (little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every id lies in exactly one piece. Each task packs the documents it reads,
    so nothing is shuffled, and leaves at most a few short sequences whose
    lengths are powers of two. A NULL or empty text is just ``end_id``; repeated
    rows are packed once each; other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    closing = end_id.to_bytes(ID_BYTES, "little")

    def packed(batches):
        encoded = _encoder(vocabulary)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for k, (doc_id, text) in enumerate(zip(batch["id"], batch["text"])):
                packer.add(doc_id, b"".join(map(encoded.__getitem__, split_words(text or ""))) + closing)
                if k % 1000 == 999:
                    yield pd.DataFrame(packer.take(), columns=names)
            yield pd.DataFrame(packer.take(), columns=names)
        packer.finish()
        yield pd.DataFrame(packer.take(), columns=names)

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInPandas(packed, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long").withColumnRenamed("id", id_col)


def pack_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return piece_digests(pack_documents(read_corpus(spark, data_dir), tokenizer_file("word_bpe_49k.json")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The layout of packed pieces, with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
