"""Language identification word by word, with a linear-chain conditional random field.

The field scores each word for each language by its affixes, inner n-grams and
the word itself, and each change of language between neighbours. The
forward-backward algorithm turns the scores into probabilities per word, so a
text that switches languages gets its share of each. A text's language is the
one with the largest share.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import WordCache, read_corpus
from ledgerloom.llm.toxicity import held_out

#: Longer runs of letters, as in scripts without spaces, are labelled in pieces.
WORDS = re.compile(r"[^\W\d_]{1,24}")
UNKNOWN = "und"
#: Words that are labelled together; longer texts are labelled in stretches of this length.
STRETCH = 64


def word_features(word: str) -> list[str]:
    """Affixes, inner n-grams and the word itself; ^ and $ mark its ends."""
    marked = f"^{word}$"
    grams = [marked[k:k + n] for n in (2, 3, 4) for k in range(len(marked) - n + 1)]
    return [*set(grams), "=" + word]


def chances(emissions: np.ndarray, moves: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of words (row, step, language), of which ``used`` marks the real ones.

    Returns each word's probabilities and, summed over all rows, those of each
    pair of neighbouring labels.
    """
    e = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    change = np.exp(moves)
    forward, backward = np.empty_like(e), np.ones_like(e)
    for t in range(e.shape[1]):
        forward[:, t] = e[:, t] * (forward[:, t - 1] @ change if t else 1)
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    pairs = np.zeros_like(change)
    for t in range(e.shape[1] - 2, -1, -1):
        ahead = e[:, t + 1] * backward[:, t + 1]
        values = ahead @ change.T
        backward[:, t] = np.where(used[:, t + 1, None], values / values.sum(axis=1, keepdims=True), 1)
        total = ((forward[:, t] @ change) * ahead).sum(axis=1)
        weight = used[:, t + 1] / np.maximum(total, 1e-300)
        pairs += change * ((forward[:, t] * weight[:, None]).T @ ahead)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), pairs


@dataclass
class LanguageModel:
    """Weights of word features (feature, language) and of label changes."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def emission(self, word: str) -> bytes:
        known = [self.features[f] for f in word_features(word) if f in self.features]
        return self.weights[known].sum(axis=0, dtype=np.float32).tobytes()

    def shares(self, texts: list[str], emissions: WordCache) -> np.ndarray:
        """The share of each language in each text; rows of zeros for texts without letters."""
        k, words = len(self.languages), [WORDS.findall(text.lower()) for text in texts]
        sizes = np.array([len(found) for found in words])
        scores = np.frombuffer(b"".join(b"".join(map(emissions.__getitem__, found)) for found in words),
                               np.float32).reshape(-1, k)
        rows = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), sizes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = (np.cumsum(rows) - rows)[owner] * STRETCH + within
        padded, used = np.zeros((rows.sum() * STRETCH, k), np.float32), np.zeros(rows.sum() * STRETCH, bool)
        padded[at], used[at] = scores, True
        found, _ = chances(padded.reshape(-1, STRETCH, k), self.moves, used.reshape(-1, STRETCH))
        found = found.reshape(-1, k)[at]
        sums = np.column_stack([np.bincount(owner, found[:, j], len(texts)) for j in range(k)])
        return sums / np.maximum(sizes, 1)[:, None]


def fit(samples: list[tuple[str, list[str]]], rounds: int = 40, max_features: int = 60_000,
        seed: int = 7) -> LanguageModel:
    """Learn from (language, words) samples by maximum likelihood.

    Pieces of the samples are shuffled into mixed sequences, so that the field
    learns how text looks where languages change.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in samples})
    pieces = []
    for language, words in samples:
        while words:
            size = int(rng.integers(8, 60))
            pieces.append((languages.index(language), words[:size]))
            words = words[size:]
    pieces = [pieces[k] for k in rng.permutation(len(pieces))]
    gold = np.concatenate([np.full(len(words), label) for label, words in pieces])
    numbers: dict[str, int] = {}
    text = np.array([numbers.setdefault(word, len(numbers)) for _, words in pieces for word in words])
    by_word = [word_features(word) for word in numbers]
    counts = Counter(f for found in by_word for f in found)
    features = {f: k for k, (f, n) in enumerate(counts.most_common(max_features)) if n > 1}
    owner = np.array([k for k, found in enumerate(by_word) for f in found if f in features], np.int64)
    feature = np.array([features[f] for found in by_word for f in found if f in features], np.int64)
    # the last row may be short
    short = -len(text) % STRETCH
    used = np.append(np.ones(len(text), bool), np.zeros(short, bool)).reshape(-1, STRETCH)
    text, gold = (np.append(x, np.zeros(short, np.int64)).reshape(-1, STRETCH) for x in (text, gold))
    k = len(languages)
    truth = np.eye(k)[gold] * used[..., None]
    follows = used[:, 1:]
    true_pairs = np.bincount((gold[:, :-1] * k + gold[:, 1:])[follows], minlength=k * k).reshape(k, k)
    values = [np.zeros((len(features), k)), np.zeros((k, k))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def summed(rows: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
        return np.column_stack([np.bincount(groups, rows[:, j], n) for j in range(k)])

    for step in range(1, rounds + 1):
        scores = summed(values[0][feature], owner, len(numbers))
        found, pairs = chances(scores[text], values[1], used)
        missing = ((truth - found) * used[..., None]).reshape(-1, k)
        slopes = [summed(summed(missing, text.ravel(), len(numbers))[owner], feature, len(features)) / used.sum()
                  - 1e-6 * values[0], (true_pairs - pairs) / used.sum() - 1e-4 * values[1]]
        for value, slope, mean, square in zip(values, slopes, means, squares):  # Adam
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return LanguageModel(languages, features, values[0].astype(np.float32), values[1].astype(np.float32))


def train(docs: DataFrame, sample: int = 1_000, sample_words: int = 120, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from at most ``sample`` texts with a language, drawn by a hash of their ids.

    From each text the model sees ``sample_words`` neighbouring words from a place
    drawn alike. Returns nothing when no text has a language.
    """
    drawn = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.xxhash64(id_col).alias("draw"), F.col(id_col).alias("id")).orderBy("draw", "id").limit(sample)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    chosen = chosen.where("lang is not null and text is not null").join(F.broadcast(drawn.distinct()), "id")

    def cut(batches):
        for batch in batches:
            rows = []
            for language, text, draw in zip(batch["lang"], batch["text"], batch["draw"]):
                words = WORDS.findall(text.lower())
                start = draw % max(1, len(words) - sample_words + 1)
                rows.append((language, words[start:start + sample_words]))
            yield pd.DataFrame(rows, columns=["lang", "words"])

    rows = chosen.select("lang", "text", "draw").mapInPandas(cut, "lang string, words array<string>").collect()
    samples = sorted((row["lang"], list(row["words"])) for row in rows if row["words"])
    return fit(samples) if samples else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns per row its id, ``lang_pred``, ``score`` (its share of the text, 0 to
    1) and ``shares`` (of all languages). A text that is NULL or has no letter is
    ``und`` with score 0, as is every text when there is no model. Repeated rows
    give repeated results; other columns are ignored.
    """
    names = model.languages if model else []

    def labelled(batches):
        emissions = WordCache(model.emission) if model else None
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                shares = (model.shares([text or "" for text in part["text"]], emissions) if model
                          else np.zeros((len(part), 1)))
                best = shares.argmax(axis=1)
                score = np.clip(shares[np.arange(len(part)), best], 0, 1)
                yield pd.DataFrame({"id": part["id"], "score": score, "lang_pred": [
                    names[k] if s > 0 else UNKNOWN for k, s in zip(best, score)],
                    "shares": [dict(zip(names, map(float, row))) for row in shares]})

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInPandas(labelled, f"id {kind}, lang_pred string, score double, shares map<string, double>"
                             ).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from those that name theirs, leaving out a held-out third."""
    docs = read_corpus(spark, data_dir)
    found = identify_languages(docs, train(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
