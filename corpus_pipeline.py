"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
benchmark passages are cut out, personal data is masked, and what remains is
tokenised and packed. Each stage works on the stored result of the one before,
so a failure repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, packing, private_data, simhash, toxicity
from ledgerloom.llm.corpus import free_name, read_corpus, tokenizer_file
from ledgerloom.session import checkpoint_root

TOXIC_FROM = 0.7


def recounted(docs: DataFrame) -> DataFrame:
    """Bring the stored text length up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more.

    NULL and empty texts are scored like any other, and long ones are read whole.
    Repeated rows and copies share a score.
    """
    score = free_name(docs, "toxicity")
    scored = toxicity.toxicity_model(spark, sf_dir).score(docs, score_col=score)
    return scored.where(F.col(score) < TOXIC_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    NULL, empty and blank texts form a group. Of rows with one id one stays; rows
    without an id all stay.
    """
    return simhash.without_near_duplicates(docs, shingle=4, max_bits=4)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of ten and more words that benchmark items hold.

    Every row stays, repeated ones too, if need be with an empty text; NULL stays NULL.
    """
    return recounted(decontamination.cut_benchmark(docs, read_corpus(spark, sf_dir, "benchmark")))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind.

    Every row stays, repeated ones too; NULL and empty texts stay as they are.
    """
    return recounted(private_data.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens; a row per piece, with its ids.

    A NULL or empty text is one closing token, a long one fills several sequences,
    and repeated rows are packed once each. No documents give no pieces.
    """
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", cut_benchmark_passages),
    ("private_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
