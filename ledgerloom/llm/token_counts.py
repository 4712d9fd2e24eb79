"""Exact token counts at every prefix of a text, for a SentencePiece BPE vocabulary.

The token sequence of a prefix is that of a shorter prefix plus one last token.
So one pass from left to right finds, for each prefix, the token it ends with:
the one that may stand after the last token of what precedes it. The number of
tokens follows by adding one. With these counts, questions such as "how many
tokens has the first half?" or "how much text fits 4,096 tokens?" need no
further encoding.

Tokens never run from a word into the spaces after it. So the counts at the ends
of words are running sums over words, and the counts inside a word are the same
wherever it stands; the pass over a word is made once and its result remembered.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import WordCache, read_corpus, tokenizer_file, without_closing

SPACE = "\u2581"  # how the vocabulary writes a space
_CHUNKS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PrefixCounter:
    """Token counts of all prefixes under one BPE vocabulary with byte fallback."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sizes: dict[str, set[int]] = {}
        self.pieces = set()
        for i in range(self.library.get_piece_size()):
            if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)):
                piece = self.library.id_to_piece(i)
                self.pieces.add(piece)
                if len(piece) > 2:
                    sizes.setdefault(piece[-3:], set()).add(len(piece))
        self.longer = {ending: sorted(found, reverse=True) for ending, found in sizes.items()}
        self.sizes = WordCache(self._sizes)
        self.adjacent = WordCache(self._adjacent)
        self.states = WordCache(self._state, 50_000)
        self.total = WordCache(self._total)

    def _sizes(self, ending: str) -> tuple[int, ...]:
        """By up to three last characters, the lengths that a piece of several characters may have, longest first."""
        return (*self.longer.get(ending, ()), *([2] if len(ending) > 1 and ending[-2:] in self.pieces else []))

    def _adjacent(self, pair: tuple[str, str]) -> bool:
        """Whether the second token may follow the first: together they encode as just these two."""
        # a line break is no piece, so nothing before it takes part in the merges behind it
        found = self.library.encode("\n" + "".join(pair).replace(SPACE, " "), out_type=str)
        return found[2:] == list(pair)

    def _total(self, chunk: str) -> int:
        """Tokens in a whole word with its leading spaces: the count at its last prefix."""
        return self.state(chunk)[0][-1]

    def _state(self, chunk: str) -> tuple[list[int], list[int]]:
        return self._extended(chunk, [0], [0])

    def state(self, chunk: str) -> tuple[list[int], list[int]]:
        """For each prefix of a word with its leading spaces: its tokens, and the length of the last one."""
        core = without_closing(chunk)
        counts, last = self.states[core]
        return (counts, last) if core == chunk else self._extended(chunk, counts[:], last[:])

    def _extended(self, chunk: str, counts: list[int], last: list[int]) -> tuple[list[int], list[int]]:
        """Carry the counts on from the prefix that they cover to the whole chunk."""
        pieces, adjacent, sizes = self.pieces, self.adjacent, self.sizes
        for end in range(len(counts), len(chunk) + 1):
            for size in sizes[chunk[end - 3 if end > 3 else 0:end]]:
                start = end - size
                if start >= 0 and (token := chunk[start:end]) in pieces and (
                        not (before := last[start]) or adjacent[chunk[start - before:start], token]):
                    counts.append(counts[start] + 1)
                    last.append(size)
                    break
            else:
                # a single character; one outside the vocabulary becomes its bytes and merges with nothing
                known = chunk[end - 1] in pieces
                counts.append(counts[-1] + (1 if known else len(chunk[end - 1].encode())))
                last.append(1 if known else 0)
        return counts, last

    @staticmethod
    def chunks(text: str) -> list[str]:
        """The words of a text, each with the spaces before it, as the vocabulary sees them."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        if SPACE * 2 in marked or marked[-1] == SPACE:
            return _CHUNKS.findall(marked)
        return [SPACE + word for word in marked[1:].split(SPACE)]

    def counts(self, text: str) -> list[int]:
        """Tokens in each prefix of ``text``, by number of characters from 0 to its length."""
        out, base = [0], 0
        for k, chunk in enumerate(self.chunks(text)):
            inside = self.state(chunk)[0]
            # the space put before the first word is not a character of the text
            out += [base + n for n in inside[1 + (k == 0):]]
            base += inside[-1]
        return out

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens in the whole text, and characters in its longest prefix of at most ``budget`` tokens."""
        chunks = self.chunks(text)
        ends = list(accumulate(map(self.total.__getitem__, chunks)))
        if not ends or ends[-1] <= budget:
            return (ends[-1] if ends else 0), len(text)
        k = bisect_right(ends, budget)
        inside, room = self.state(chunks[k])[0], budget - (ends[k - 1] if k else 0)
        fitting = max(i for i, n in enumerate(inside) if n <= room)
        return ends[-1], max(0, sum(map(len, chunks[:k])) + fitting - 1)


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def count_tokens(docs: DataFrame, model_file: str, budget: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Exact token counts of whole texts, without begin, end or other added tokens.

    Returns, per row of ``docs``, its id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``fitting_chars``, the length of the longest prefix of at most ``budget``
    tokens. A NULL text counts as empty: no bytes, no tokens. Repeated rows and
    ids give repeated results; other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def measured(batches):
        counter = _counter(model)
        for batch in batches:
            found = [counter.measure(text or "", budget) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [n for n, _ in found], "fitting_chars": [n for _, n in found]})

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInPandas(measured, f"id {kind}, n_bytes long, n_tokens long, fitting_chars long"
                             ).withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str, window: int = 4096) -> DataFrame:
    """Token counts of all documents, and which of them exceed a context window of 4,096 tokens."""
    counted = count_tokens(read_corpus(spark, data_dir), tokenizer_file("piece_bpe_32k.model"), window)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > window).alias("over_limit"),
                          "fitting_chars")
