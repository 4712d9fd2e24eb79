"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are densities of a lexicon learned from the labelled rows, how
close its words stand to "you", and rates of capitals, punctuation and words
obfuscated with digits or signs ("st0pid", "mor*n").
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import free_name, read_corpus
from ledgerloom.session import checkpointed

WORDS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+[0-9@$*!]+[^\W\d_]+")
UNMASK = str.maketrans("013457@$!", "oieastasi")
#: "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted "
                          "ustedes vosotros".split())
NEAR = 5
#: Columns that the models add, named so that tables are unlikely to have them.
FEATURES, PROBABILITY, RAW, PREDICTED, AT, CALIBRATED = (
    f"_toxicity_{name}" for name in ["features", "probability", "raw", "predicted", "at", "calibrated"])
#: By byte: 0 other, 1 capital, 2 letter, 3 digit, 4 punctuation, 5 exclamation or question mark.
BYTE_KINDS = np.array([1 if 65 <= b <= 90 else 2 if 97 <= b <= 122 or b >= 128 else 3 if 48 <= b <= 57 else
                       5 if b in b"!?" else 4 if 32 < b < 127 else 0 for b in range(256)], np.uint8)
#: A word enters the lexicon when it is this many times as frequent in toxic texts as in others, and when a
#: likelihood-ratio test (chi-squared, one degree of freedom) gives at least this value, about one in 100,000 by chance.
LEXICON_RATIO, LEXICON_TEST = 8.0, 20.0


def features(text: str | None, lexicon: frozenset) -> list[float]:
    text = text or ""
    kinds = np.bincount(BYTE_KINDS[np.frombuffer(text.encode(), np.uint8)], minlength=6)
    lower = text.lower()
    words = WORDS.findall(lower)
    hits = [k for k, word in enumerate(words) if word in lexicon]
    disguised = DISGUISED.findall(lower)
    unmasked = sum(word.translate(UNMASK) in lexicon for word in disguised)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - NEAR):k + NEAR + 1]) for k in hits)
    n, letters, size = max(1, len(words)), max(1, kinds[1] + kinds[2]), max(1, kinds.sum())
    return [float(len(hits) + unmasked), (len(hits) + unmasked) / n, float(len({words[k] for k in hits})), near / n,
            kinds[1] / letters, kinds[4] / size, kinds[5] / size, len(disguised) / n, float(np.log1p(len(words)))]


@dataclass
class ToxicityModel:
    """A learned lexicon, trees over the features, and their calibration; without trees, one score for all."""

    lexicon: frozenset
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
        """``docs`` with a column ``score_col`` from 0 to 1; NULL and empty texts are scored like any other."""
        kept = [F.col(f"`{name}`") for name in docs.columns if name != score_col]
        if self.trees is None:
            return docs.select(*kept, F.lit(self.share).alias(score_col))
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def measured(texts: pd.Series) -> pd.Series:
            return pd.Series([features(text, lexicon) for text in texts], dtype=object)

        raw = self.trees.transform(docs.withColumn(FEATURES, array_to_vector(measured(text_col))))
        scored = self.calibration.transform(raw.withColumn(AT, vector_to_array(PROBABILITY)[1]))
        return scored.select(*kept, F.col(CALIBRATED).alias(score_col))


def held_out(id_col: str) -> Column:
    """A third of all documents, by a checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", seed: int = 7) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents, drawn by a hash of their ids.

    Labels above 0 are toxic; of several labels for an id or a text the highest
    counts, and copies of a text teach once. Rows without id or label are left
    out. Without labels of both kinds every score is the share of toxic labels, or 0.
    """
    drawn = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("double").alias("label")).groupBy("id").agg(
        F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    texts = checkpointed(texts.groupBy("text").agg(F.max("label").alias("label")))
    sizes = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(frozenset(), None, None, float(next(iter(sizes), 0.0)))

    def counted(batches):
        for batch in batches:
            for label, frame in batch.groupby("label"):
                found = Counter()
                for text in frame["text"]:
                    found.update(set(WORDS.findall((text or "").lower())))
                yield pd.DataFrame({"word": list(found), "toxic": label > 0, "n": list(found.values())})

    counts = texts.mapInPandas(counted, "word string, toxic boolean, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n"))).alias("other"))
    n = sum(sizes.values())
    seen, ratio = F.col("toxic") + F.col("other"), (F.col("toxic") / sizes[1.0]) / ((F.col("other") + 1) / sizes[0.0])
    # twice the logarithm of how much better the two shares explain the counts than one share for all texts does
    test = 2 * sum(F.when(part > 0, part * F.log(part * n / (whole * size))).otherwise(0.0) for part, whole, size in [
        (F.col("toxic"), seen, sizes[1.0]), (F.col("other"), seen, sizes[0.0]),
        (sizes[1.0] - F.col("toxic"), n - seen, sizes[1.0]), (sizes[0.0] - F.col("other"), n - seen, sizes[0.0])])
    lexicon = frozenset(row["word"] for row in counts.where(
        (ratio >= LEXICON_RATIO) & (test >= LEXICON_TEST)).select("word").collect())

    def measured(batches):
        for batch in batches:
            yield pd.DataFrame({"features": [features(text, lexicon) for text in batch["text"]],
                                "label": batch["label"], "part": batch["text"].map(lambda t: len(t or "") % 4)})

    rows = checkpointed(texts.mapInPandas(measured, "features array<double>, label double, part int").withColumn(
        FEATURES, array_to_vector("features")).coalesce(2))
    learner = GBTClassifier(featuresCol=FEATURES, labelCol="label", predictionCol=PREDICTED, maxIter=15, maxDepth=3,
                            seed=seed).setProbabilityCol(PROBABILITY).setRawPredictionCol(RAW)
    # the calibration sees rows that the trees have not; where a part lacks rows, both see all
    taught, fresh = rows.where("part > 0"), rows.where("part = 0")
    trees = learner.fit(taught if taught.take(1) else rows)
    scored = trees.transform(fresh if fresh.take(1) else rows)
    calibration = IsotonicRegression(featuresCol=AT, labelCol="label", predictionCol=CALIBRATED).fit(
        scored.withColumn(AT, vector_to_array(PROBABILITY)[1]))
    return ToxicityModel(lexicon, trees, calibration, 0.0)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learned from the labelled documents of a data folder, leaving out a held-out third."""
    labels = read_corpus(spark, data_dir, "labels").where(~held_out("doc_id"))
    return train(read_corpus(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; predicted toxic from a score of 0.7."""
    scored = toxicity_model(spark, data_dir).score(read_corpus(spark, data_dir).select("doc_id", "text"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
