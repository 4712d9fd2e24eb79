"""License notices in texts, found by diagonal voting.

Every word 3-gram of a document is joined to the places where the license
templates hold it. Each match votes for a diagonal: the position in the document
less that in the template. Where a document quotes a template, its votes pile
up on one diagonal; inserted or dropped words shift it a little, so neighbouring
diagonals are merged. A span counts when enough of the template agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import read_corpus

GRAM = 3
#: Diagonals this far apart may belong to one quotation of a template.
DRIFT = 3
#: Share of a long template's word 3-grams that a quotation must hold.
COVERAGE = 0.6

#: Short phrases that name a license; they count only word for word.
PHRASES = {"mit": ["under the mit license"], "apache-2": ["apache license version 2"], "cc-by-nc": ["cc by nc"]}

#: Sentences from the notices of common licenses, in lower case without punctuation.
NOTICES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "apache-2": ["you may not use this file except in compliance with the license you may obtain a copy of the license at"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"],
    "gpl": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "cc-by-nc": ["licensed under a creative commons attribution noncommercial"],
}


def templates(spark: SparkSession) -> DataFrame:
    """The places of all template 3-grams: template, label, exact, size (its 3-grams), at, and the three words."""
    rows = []
    for exact, texts in ((True, PHRASES), (False, NOTICES)):
        for label, phrases in texts.items():
            for phrase in phrases:
                words = phrase.split()
                rows += [(phrase, label, exact, len(words) - GRAM + 1, at, *words[at:at + GRAM])
                         for at in range(len(words) - GRAM + 1)]
    return spark.createDataFrame(rows, "template string, label string, exact boolean, size int, at int, "
                                 "t0 string, t1 string, t2 string").withColumn("gram", F.xxhash64("t0", "t1", "t2"))


#: Word characters are ASCII letters and digits and everything beyond ASCII; the rest parts words.
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = "".join(map(chr, [*range(0x01, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def words(text: Column) -> Column:
    """The words of a text, with capital ASCII letters in lower case."""
    plain = F.translate(text, CAPITALS + SEPARATORS, CAPITALS.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(F.replace(plain, F.lit("\0"), F.lit(" ")), " "), "")


def matches(split: DataFrame, known: DataFrame) -> DataFrame:
    """Places (``pos``) of template 3-grams in documents, one row each."""
    openings = [row["t0"] for row in known.select("t0").distinct().collect()]

    def gram(word: Column, k: Column) -> Column:
        following = [F.get("words", k + n) for n in range(1, GRAM)]
        # the words themselves go along where they may match, so that no hash decides alone
        return F.struct(F.xxhash64(word, *following).alias("gram"),
                        F.when(word.isin(openings), F.concat_ws(" ", word, *following)).alias("said"))

    rolling = split.select("id", "print", F.posexplode(F.transform("words", gram)).alias("pos", "found"))
    joined = rolling.select("id", "print", "pos", "found.gram", "found.said").join(F.broadcast(known), "gram")
    # repeated rows match in the same places, which count once
    return joined.where(F.col("said") == F.concat_ws(" ", "t0", "t1", "t2")).select(
        "id", "print", "template", "label", "exact", "size", "pos", "at").distinct()


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices of every text.

    Returns per row its id, ``n_words`` and ``notices``: structs of ``label``,
    ``exact`` (a naming phrase, word for word), ``first`` word, ``end`` and
    ``score`` (share of the template that was found). NULL when there are none.
    A NULL or empty text has no words. Repeated rows give repeated results; other
    columns are ignored.
    """
    split = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"),
                        words(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
    votes = matches(split, templates(docs.sparkSession)).withColumn("diagonal", F.col("pos") - F.col("at"))
    place = ["id", "print", "template", "label", "exact", "size"]
    diagonals = votes.groupBy(*place, "diagonal").agg(F.collect_set("at").alias("at"), F.min("pos").alias("first"),
                                                      (F.max("pos") + GRAM).alias("end"))
    # phrases stand on one diagonal; quotations of notices may drift to the next ones
    in_order = Window.partitionBy("id", "print", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal", 1, -DRIFT - 1).over(in_order) > F.when(F.col("exact"), 0).otherwise(DRIFT)
    spans = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("apart").over(in_order)).groupBy(*place, "span").agg(
        F.min("first").alias("first"), F.max("end").alias("end"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("at")))) / F.col("size")).alias("score"))
    verified = spans.where(F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(COVERAGE))
    notices = verified.groupBy("id", "print").agg(F.sort_array(F.collect_list(
        F.struct("first", "end", "label", "exact", "score"))).alias("notices"))
    counted = split.select("id", "print", F.size("words").cast("long").alias("n_words")).alias("d")
    same = F.col("d.id").eqNullSafe(F.col("n.id")) & (F.col("d.print") == F.col("n.print"))
    return counted.join(notices.alias("n"), same, "left").select(F.col("d.id").alias(id_col), "n_words", "notices")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in all documents, and where naming phrases stand."""
    found = find_licenses(read_corpus(spark, data_dir)).withColumn(
        "notices", F.coalesce("notices", F.array().cast("array<struct<first: int, end: int, label: string, "
                                                        "exact: boolean, score: double>>")))
    phrases = F.filter("notices", lambda n: n["exact"])
    listed = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda n: n["label"]))), ",")
    starts = F.transform(phrases, lambda n: n["first"].cast("long"))
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        listed(phrases).alias("base_labels"), listed(F.col("notices")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"))
