"""The whole corpus pipeline on a small folder of made-up documents, odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from ledgerloom.llm import toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, toxicity string"


def story(n: int) -> str:
    draw = np.random.default_rng(n)
    return " ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(60))


QUESTION = "how many legs does an ordinary garden spider have when it has lost none of them"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    insults = ["grumblewort", "snotnose"]
    texts = {n: story(n) for n in range(150)}
    texts |= {n: f"{story(n)} you {insults[n % 2]} you {insults[n % 2]}!!" for n in range(150, 210)}
    texts |= {300: story(1), 301: story(1) + " ", 302: f"{story(302)} {QUESTION} {story(303)}",
              303: f"{story(304)} mail me at jane.doe@example.org", 304: None, 305: "", 306: "  ", 307: story(307) * 400}
    rows = [(n, text, "en", "web", len(text or ""), "kept", "kept") for n, text in texts.items()]
    rows += [rows[5], (7, "another text under the same id " + story(400), None, None, None, None, None),
             (None, "no id " + story(401), None, None, None, "kept", None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(n, int(n >= 150)) for n in range(210)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", QUESTION), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts


def test_every_stage_takes_effect_and_keeps_the_rest(spark, folder):
    root, texts = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        kept[name] = {row["doc_id"]: row.asDict() for row in docs.collect()}
        assert all(row["_row"] in ("kept", None) and row["toxicity"] in ("kept", None) for row in kept[name].values())
    clean = {*range(150), *range(300, 308), None}
    assert set(kept["toxicity"]) == clean
    # copies of document 1 go, and so do all but one of the texts without words
    assert set(kept["near_duplicates"]) == set(kept["benchmark"]) == clean - {300, 301, 305, 306}
    assert "spider" not in kept["benchmark"][302]["text"] and story(303) in kept["benchmark"][302]["text"]
    assert kept["private_data"][303]["text"] == f"{story(304)} mail me at [EMAIL]"
    assert kept["private_data"][307]["text"] == texts[307] and kept["private_data"][304]["text"] is None


def test_run_packs_what_is_kept(spark, folder):
    pieces = corpus_pipeline.run(spark, folder[0]).collect()
    assert {row["doc_id"] for row in pieces} == {*range(150), 302, 303, 304, 307, None}
    assert all(row["offset"] + row["length"] <= 2048 for row in pieces)


def test_toxicity_of_tiny_tables(spark):
    docs = spark.createDataFrame([(1, "aa bb"), (2, "cc dd"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 2), (2, 0), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    for known in (labels, labels.where("toxic = 0"), labels.limit(0)):
        scores = [row["toxicity"] for row in toxicity.train(docs, known).score(docs).collect()]
        assert len(scores) == 3 and all(0 <= score <= 1 for score in scores)
    assert toxicity.train(docs, labels).score(docs.limit(0)).count() == 0
