"""Finding benchmark passages in training documents with an FM-index per shard.

Each task indexes the words of the documents it reads: the Burrows-Wheeler
transform of their word numbers, stored as a wavelet tree that answers "how
often does word w occur before position i?". Backward search runs all benchmark
windows through these ranks at once. Occurrences are located by walking to the
nearest sampled suffix position, and overlapping ones are merged into spans.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import read_corpus

#: By byte: ASCII letters in lower case, digits and all bytes of other characters stay, the rest parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
SAMPLE_RATE = 8


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexicographic order, by doubling the length that the ranks cover."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    covered = 1
    while True:
        later = np.zeros_like(rank)
        later[:-covered] = rank[covered:] + 1
        pair = rank * (len(text) + 1) + later
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        covered *= 2
        if rank[order[-1]] == len(text) - 1 or covered >= len(text):
            return order


class WaveletTree:
    """Ranks of numbers below ``2 ** levels`` in a sequence, by one bit vector per level."""

    def __init__(self, sequence: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            ones = (sequence >> level) & 1
            self.levels.append((level, np.append(0, np.cumsum(ones)), len(ones) - int(ones.sum())))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the given end."""
        starts = np.zeros_like(ends)
        for level, ones, zeros in self.levels:
            up = (symbols >> level) & 1 == 1
            starts = np.where(up, zeros + ones[starts], starts - ones[starts])
            ends = np.where(up, zeros + ones[ends], ends - ones[ends])
        return ends - starts


class FMIndex:
    """Full-text index of a sequence of numbers from 1 on."""

    def __init__(self, text: np.ndarray, symbols: int):
        text = np.append(text, 0)  # the end sorts first
        order = suffix_order(text)
        self.last = text[order - 1]
        self.before = np.append(0, np.cumsum(np.bincount(text, minlength=symbols + 1)))
        self.tree = WaveletTree(self.last, max(1, int(symbols).bit_length()))
        self.sampled = order % SAMPLE_RATE == 0
        self.samples = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.before[symbols] + self.tree.rank(symbols, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with each phrase; phrases are padded with 0 in front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for symbols in phrases.T[::-1]:
            open_ = np.flatnonzero((symbols > 0) & (low < high))
            low[open_], high[open_] = (self.step(symbols[open_], rows[open_]) for rows in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, each found from the sampled position before it."""
        rows, found, walked = rows.copy(), np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            here = self.sampled[rows[open_]]
            found[open_[here]] = self.samples[self.sample_at[rows[open_[here]]]] + walked
            open_ = open_[~here]
            rows[open_] = self.step(self.last[rows[open_]], rows[open_])
            walked += 1
        return found


class Benchmark:
    """The windows of all items, as numbers of their words."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items: list[str] = []
        rows, owners = [], []
        for name, text in items:
            ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                part = ids[start:start + window]
                rows.append([0] * (window - len(part)) + part)
                owners.append(len(self.items))
            self.items.append(name)
        self.windows = np.array(rows, np.int64).reshape(-1, window)
        self.owners = np.array(owners, np.int64)
        self.lengths = (self.windows > 0).sum(axis=1)
        left, right = self.windows[:, :-1].ravel(), self.windows[:, 1:].ravel()
        self.pairs = np.unique(self.code(left, right)[left > 0])

    def code(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (len(self.numbers) + 1) + right

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Words that may lie in a window: in runs, long enough, of word pairs that the benchmark has."""
        code = self.code(text[:-1], text[1:])
        at = np.minimum(np.searchsorted(self.pairs, code), max(0, len(self.pairs) - 1))
        joined = (self.pairs[at] == code) & (text[:-1] > 0) if len(self.pairs) else np.zeros(len(code), bool)
        run = np.cumsum(np.append(0, ~joined))
        return np.flatnonzero((np.bincount(run)[run] >= self.lengths.min()) & (text > 0))

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places (window, start) of benchmark windows in a sequence of word numbers; 0 is no benchmark word."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.windows) or not len(text):
            return nothing
        kept = self.candidates(text)
        if not len(kept):
            return nothing
        # what was left out between two kept words becomes one separator
        places = np.arange(len(kept)) + np.cumsum(np.append(0, np.diff(kept) > 1))
        separator = len(self.numbers) + 1
        short = np.full(places[-1] + 1, separator, np.int64)
        short[places] = text[kept]
        origin = np.zeros(len(short), np.int64)
        origin[places] = kept
        index = FMIndex(short, separator)
        low, high = index.search(self.windows)
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return window, origin[index.locate(rows)]


#: Characters of text that share an index; a longer document has one of its own.
SHARD_CHARS = 8_000_000


def shards(texts: pd.Series):
    """Cut texts into stretches of bounded length, as slices."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        length = len(text or "")
        if size and size + length > SHARD_CHARS:
            yield slice(start, at)
            start, size = at, 0
        size += length
    yield slice(start, len(texts))


def scan(known: Benchmark, texts: list[str | None]) -> tuple[list[int], list[list[tuple[int, int]]], list[list[str]]]:
    """Index a shard of texts and search it: by text its words, merged hits (first word, end) and the items hit."""
    numbers, sizes = [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        numbers.append(np.fromiter(map(known.numbers.get, words, repeat(0)), np.int64, len(words)))
        numbers.append(np.zeros(1, np.int64))  # no occurrence runs on into the next document
    starts = np.cumsum([0, *(size + 1 for size in sizes)])
    text = np.concatenate([np.zeros(0, np.int64), *numbers])
    windows, places = known.occurrences(text)
    change = np.bincount(places, minlength=len(text) + 1) - np.bincount(
        places + known.lengths[windows], minlength=len(text) + 1)
    edges = np.flatnonzero(np.diff(np.append(0, np.cumsum(change) > 0).astype(np.int8)))
    spans: list[list] = [[] for _ in sizes]
    for doc, first, end in zip(np.searchsorted(starts, edges[::2], "right") - 1, edges[::2], edges[1::2]):
        spans[doc].append((int(first - starts[doc]), int(end - starts[doc])))
    items: list[list] = [[] for _ in sizes]
    pairs = np.unique(np.stack([np.searchsorted(starts, places, "right") - 1, known.owners[windows]]), axis=1)
    for doc, item in pairs.T:
        items[doc].append(known.items[item])
    return sizes, spans, [sorted(set(names)) for names in items]


def load_benchmark(benchmark: DataFrame, window: int, max_words: int, item_col: str, text_col: str) -> Benchmark:
    """The benchmark in memory, which every task holds; so its size is checked first."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > 6 * max_words:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts")
    return Benchmark(sorted((row["item"] or "", row["text"]) for row in items.where("text is not null").collect()),
                     window)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_benchmark_words: int = 20_000_000,
                   id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """Words of documents that lie in any ``window`` consecutive words of a benchmark item.

    Returns per row of ``docs`` its id, ``n_words``, ``n_hit`` (words inside an
    occurrence), ``items`` (ids, as sorted strings, of the items with windows
    that occur) and ``spans`` (merged hits as first word and end). An item of
    fewer words is one window; one without words is ignored. A NULL text has no
    words. A benchmark of more than ``max_benchmark_words`` words is refused and
    must be searched in parts. Repeated rows give repeated results; other columns
    are ignored.
    """
    known = load_benchmark(benchmark, window, max_benchmark_words, item_col, item_text_col)

    def searched(batches):
        for batch in batches:
            for part in shards(batch["text"]):
                shard = batch.iloc[part]
                sizes, spans, items = scan(known, shard["text"])
                yield pd.DataFrame({"id": shard["id"], "n_words": sizes, "items": items,
                                    "n_hit": [sum(end - first for first, end in found) for found in spans],
                                    "spans": [[{"first": a, "end": b} for a, b in found] for found in spans]})

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInPandas(searched, f"id {kind}, n_words long, n_hit long, items array<string>, "
                             "spans array<struct<first: long, end: long>>").withColumnRenamed("id", id_col)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given ranges of words, and without the separators inside them."""
    raw = text.encode()
    words = [match.span() for match in re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(raw[at:words[first][0]])
        at = words[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def cut_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_benchmark_words: int = 20_000_000,
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that ``find_benchmark`` finds; all other text stays as it is."""
    known = load_benchmark(benchmark, window, max_benchmark_words, item_col, item_text_col)

    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        cleaned = []
        for part in shards(texts):
            shard = texts.iloc[part]
            cleaned += [cut_words(text, spans) if spans else text for text, spans in zip(shard, scan(known, shard)[1])]
        return pd.Series(cleaned, dtype=object)

    return docs.withColumn(text_col, cut(text_col))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in 10-word passages of the benchmark, and of which items."""
    found = find_benchmark(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
