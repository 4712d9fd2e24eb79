"""Corpus operators against brute-force versions and exact round trips, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ledgerloom.llm import (corpus, decontamination, languages, licenses, packing, private_data, repeats, simhash,
                            token_counts, toxicity, vectors)

# All texts, addresses and numbers below are made up for the tests.
ODD_TEXTS = [None, "", " ", "\n\t", "é" * 70, "x" * 5000, "Two  spaces and\ttabs ", "日本語 テキスト 🎉", "a\0b"]


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def random_texts(n, seed, parts=8):
    draw = random.Random(seed)
    stock = ["".join(draw.choice("ab c") for _ in range(draw.randint(20, 120))) for _ in range(parts)]
    return ["".join(draw.choice(stock) for _ in range(draw.randint(0, 4))) + str(draw.random()) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with repeated and missing ids, repeated rows, odd texts and a column that operators also return."""
    texts = random_texts(120, 1) + ODD_TEXTS + ["y" * 50] * 3
    ids = [random.Random(2).randint(1, 90) for _ in range(5)] + list(range(1, len(texts) - 5)) + [None]
    rows = [(i, text, "kept") for i, text in zip(ids, texts)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, n_bytes string").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def known(value):
    return -1 if value is None else value


def test_repeated_passages_match_brute_force(docs, empty):
    rows = [(row["doc_id"] if row["doc_id"] is not None else 1 << 62, (row["text"] or "").encode())
            for row in docs.collect()]
    first = {}
    for i, raw in rows:
        for k in range(len(raw) - 49):
            first[raw[k:k + 50]] = min(i, first.get(raw[k:k + 50], 1 << 63))
    expected = []
    for i, raw in rows:
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if first[raw[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        expected.append((i, len(raw), sum(gone), hashlib.sha256(kept).hexdigest()))
    found = [(row["doc_id"] if row["doc_id"] is not None else 1 << 62, row["n_bytes"], row["n_removed"],
              row["kept_sha256"]) for row in repeats.remove_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert any(row[2] for row in found)
    assert repeats.remove_repeats(empty).count() == 0


def test_shards_and_parts_stay_small():
    assert repeats.exchange_size(0) == (1, 4)
    parts, shards = repeats.exchange_size(6_000_000_000)
    assert 6e9 / shards < 5e6 and 6e9 / parts < 20e6
    # invented words
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40_000)).encode()
    packed = pd.DataFrame({"ids": [[1]], "sizes": [[len(text)]], "texts": [pa.compress(text, "zstd", asbytes=True)]})
    sent = repeats.dealt(0, 20, *repeats.Shard(packed, 50).entries()[:2])
    sizes = sent["names"].map(len)
    assert len(sizes) == 20 and sizes.max() < 1.3 * sizes.mean()


def test_refinement_sorts_like_python():
    codes = np.random.default_rng(3).integers(0, 3, 700).astype(np.uint8)
    raw = codes.tobytes() + b"\0" * 50
    order, bucket = repeats.refined(codes, 50)
    keys = [raw[k:k + 50] for k in order[order < 650]]
    assert keys == sorted(keys)
    assert len(set(bucket[:650])) == len({raw[k:k + 50] for k in range(650)})


def test_token_counts_equal_the_library_at_every_prefix(docs, empty):
    path = corpus.tokenizer_file("piece_bpe_32k.model")
    with open(path, "rb") as file:
        counter = token_counts.PrefixCounter(file.read())
    encode = counter.library.encode
    for text in [t or "" for t in ODD_TEXTS if t != "x" * 5000] + ["  a ▁b<s> 12345 überall aaaaaaaaaaa", "f(x)=  {y}"]:
        counts = [len(encode(text[:k])) for k in range(len(text) + 1)]
        assert counter.counts(text) == counts
        for budget in (0, 3, 7):
            longest = max(k for k, n in enumerate(counts) if n <= budget)
            assert counter.measure(text, budget) == (counts[-1], longest)
    found = token_counts.count_tokens(docs, path, 10).collect()
    assert sorted((known(r["doc_id"]), r["n_tokens"]) for r in found) == sorted(
        (known(r["doc_id"]), len(encode(r["text"] or ""))) for r in docs.collect())
    assert token_counts.count_tokens(empty, path, 10).count() == 0


def test_whole_counts_come_from_the_pass_over_prefixes():
    with open(corpus.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        counter = token_counts.PrefixCounter(file.read())
    text = "An example, with  unusualwordsinside."
    assert counter.measure(text, 4096) == (counter.counts(text)[-1], len(text))
    assert counter.measure(text, 4096)[0] == len(counter.library.encode(text))
    fresh = token_counts.PrefixCounter(counter.library.serialized_model_proto())
    fresh.measure(text, 4096)
    assert {token_counts.SPACE + "example", token_counts.SPACE * 2 + "unusualwordsinside"} <= set(fresh.states)


def test_packing_loses_no_token_and_needs_no_padding(docs, empty):
    from tokenizers import Tokenizer
    path = corpus.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    pieces, by_doc, by_sequence = packing.pack_documents(docs, path, capacity=64).collect(), {}, {}
    for piece in pieces:
        by_doc.setdefault(piece["doc_id"], []).append(piece)
        by_sequence.setdefault(piece["sequence_id"], []).append(piece)
    for row in docs.groupBy("doc_id").count().where("count = 1").collect():
        ids = library.encode(expected[row["doc_id"]], add_special_tokens=False).ids + [1]
        parts = sorted(by_doc[row["doc_id"]], key=lambda p: p["start"])
        assert b"".join(bytes(p["ids"]) for p in parts) == np.array(ids, "<u4").tobytes()
        assert parts[0]["doc_tokens"] == len(ids)
    for parts in by_sequence.values():
        offset = 0
        for part in sorted(parts, key=lambda p: p["offset"]):
            assert part["offset"] == offset
            offset += part["length"]
        assert offset <= 64 and offset & (offset - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_differencing_gives_near_equal_windows():
    sizes = [random.Random(4).randint(1, 900) for _ in range(300)]
    groups = packing.difference(sizes, 40)
    sums = [sum(sizes[k] for k in group) for group in groups]
    assert sorted(k for group in groups for k in group) == list(range(300))
    assert max(sums) - min(sums) < 900 / 3
    # the textbook example: differencing ends at sums of 16 and 14
    assert sorted(sum([8, 7, 6, 5, 4][k] for k in group) for group in packing.difference([8, 7, 6, 5, 4], 2)) == [14, 16]


def components(nodes, pairs):
    root = {node: node for node in nodes}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {node: top(node) for node in nodes}


def test_simhash_links_match_all_pairs(spark, empty):
    draw = random.Random(5)
    base = [[draw.choice("abcdefghijklmnop") * draw.randint(1, 3) for _ in range(60)] for _ in range(12)]
    texts = []
    for words in base:
        for _ in range(12):
            copy = list(words)
            copy[draw.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts + ["", "  ", None, "One two", "one TWO"]))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {row["doc_id"]: row for row in simhash.near_duplicates(frame, 4, 4).collect()}
    prints = {i: row["fp"] & (2 ** 64 - 1) for i, row in found.items()}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = components(prints, pairs)
    assert {i: row["component_id"] for i, row in found.items()} == expected
    assert 1 < len(set(expected.values())) < len(rows)
    assert simhash.without_near_duplicates(frame, 4, 4).count() == len(set(expected.values()))
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((30, 24))
    rows = [(int(k), (centres[k % 30] + 0.12 * (k % 4) * rng.standard_normal(24)).astype(np.float32).tolist())
            for k in range(240)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0, 2.0]), (905, [])]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    unit = np.array([v for _, v in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {row["vec_id"]: row for row in vectors.near_duplicate_vectors(frame).collect()}
    assert [found[k]["n_links"] for k in range(240)] == (near.sum(axis=1) - 1).tolist()
    expected = components(range(240), np.argwhere(near).tolist())
    assert {k: found[k]["component_id"] for k in range(240)} == expected
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"] for i, _ in odd)


def test_an_original_links_with_thousands_of_noisy_copies(spark):
    rng = np.random.default_rng(10)
    original = rng.standard_normal(384)
    original /= np.linalg.norm(original)
    noise = rng.standard_normal((3000, 384))
    noise -= np.outer(noise @ original, original)
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    copies = 0.92 * original + np.sqrt(1 - 0.92 ** 2) * noise  # hardly any two of them link
    frame = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate([original, *copies])],
                                  "vec_id long, embedding array<double>")
    found = vectors.near_duplicate_vectors(frame).collect()
    assert {row["component_id"] for row in found} == {0}
    assert {row["n_links"] for row in found if row["vec_id"] == 0} == {3000}


def test_benchmark_words_match_brute_force(spark, docs, empty):
    draw = random.Random(7)
    items = [(k, " ".join(draw.choice(["one", "two", "Three", "fünf"]) for _ in range(n)))
             for k, n in enumerate([25, 12, 10, 3, 1, 0])] + [(6, None)]
    texts = [" ".join(draw.choice(["one", "two", "three", "FÜNF", "fünf", items[k % 3][1]]) for _ in range(k % 9))
             for k in range(80)]
    benchmark = spark.createDataFrame(items[:4] + items[5:], "item_id long, text string")
    frame = spark.createDataFrame(list(enumerate(texts + [None])), "doc_id long, text string")
    windows = {}
    for name, text in items[:4] + items[5:]:
        words = split_words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(name))
    for row in decontamination.find_benchmark(frame, benchmark).collect():
        words, hit, names = split_words((texts + [None])[row["doc_id"]]), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= owners
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names))
    cleaned = decontamination.cut_benchmark(frame, benchmark.where("item_id = 0"))
    assert decontamination.find_benchmark(cleaned, benchmark.where("item_id = 0")).where("n_hit > 0").count() == 0
    assert decontamination.find_benchmark(empty, benchmark).count() == 0
    assert decontamination.find_benchmark(frame, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_private_data_patterns_and_masking(spark):
    text = "mail a.b@c.example.com, call +1 (988) 555-2485 at 10.0.0.1, card 4111 1111 1111 1111 not 4111111111111112"
    found = private_data.patterned(text)
    assert {kind: [text[a:b] for a, b in spans] for kind, spans in found.items()} == {
        "email": ["a.b@c.example.com"], "phone": ["+1 (988) 555-2485"], "ip": ["10.0.0.1"], "card": ["4111 1111 1111 1111"]}
    slow = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    draw = random.Random(8)
    for _ in range(3000):
        mixed = "".join(draw.choice(["a", "@", ".", "-", " ", "b@c.d", "_", "é"]) for _ in range(12))
        assert list(private_data.emails(mixed)) == [m.span() for m in slow.finditer(mixed)]
    secrets = [(k, f'the token = "{hashlib.sha1(str(k).encode()).hexdigest()}" stays secret') for k in range(40)]
    frame = spark.createDataFrame([*secrets, (50, text), (51, None), (52, "")], "doc_id long, text string")
    masked = {row["doc_id"]: row["text"] for row in private_data.redact(frame).collect()}
    assert masked[3] == 'the token = "[SECRET]" stays secret'
    assert masked[50] == "mail [EMAIL], call [PHONE] at [IP], card [CARD] not 4111111111111112"
    assert masked[51] is None and masked[52] == ""


def test_private_data_without_a_sure_pattern_is_masked(spark):
    # people, addresses, numbers and passwords are made up for the test
    masked = {
        "password = hunter2abc": "password = [SECRET]",
        "Wi-Fi password: correct-horse-battery.": "Wi-Fi password: [SECRET].",
        "pwd='two words'": "pwd='[SECRET]'",
        "My name is John Smith and I live at 12 Baker Street": "My name is [NAME] and I live at [ADDRESS]",
        "Dear Zorana Quillfeather, call 555-123-4567": "Dear [NAME], call [NATIONAL_PHONE]",
        "Herr Müller, Hauptstraße 5, 10115 Berlin, Telefon 030 1234567":
            "Herr [NAME], [ADDRESS], Telefon [NATIONAL_PHONE]",
        "The secret of happiness is unknown. The Old House stood on Green Hill for 12 Years, since 12.05.2004.": None}
    # a form of secret that fills the corpus must not rule out the others
    tokens = [f'token = "{hashlib.sha1(str(k).encode()).hexdigest()}"' for k in range(300)]
    frame = spark.createDataFrame(list(enumerate([*masked, *tokens])), "doc_id long, text string")
    found = {row["doc_id"]: row["text"] for row in private_data.redact(frame).collect()}
    assert [found[k] for k in range(len(masked))] == [after or before for before, after in masked.items()]
    assert {found[k] for k in range(len(masked), len(found))} == {'token = "[SECRET]"'}


def test_license_phrases_and_notices(spark):
    texts = ["Under the MIT license, under the mit-license. CC BY-NC", None, "", "cc by ncx",
             "Permission is hereby granted, free of charge, to any person (x) obtaining a copy of this software"]
    frame = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    rows = licenses.find_licenses(frame).collect()
    assert len(rows) == 6
    found = {row["doc_id"]: row for row in rows}
    assert [(n["label"], n["exact"], n["first"]) for n in found[0]["notices"]] == [
        ("mit", True, 0), ("mit", True, 4), ("cc-by-nc", True, 8)]
    assert [(n["label"], n["exact"]) for n in found[4]["notices"]] == [("mit", False)]
    assert all(found[k]["notices"] is None for k in (1, 2, 3)) and found[1]["n_words"] == 0


def test_languages_of_held_out_and_mixed_texts(spark, data_root):
    docs = corpus.read_corpus(spark, f"{data_root}/sf0.01")
    model = languages.train(docs.where(~toxicity.held_out("doc_id")), sample=300)
    test = docs.where(toxicity.held_out("doc_id") & docs["lang"].isNotNull())
    found = languages.identify_languages(test, model).join(test.select("doc_id", "lang"), "doc_id").collect()
    assert sum(row["lang"] == row["lang_pred"] for row in found) > 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, "123 !?"), (3, "")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in languages.identify_languages(odd, model).collect()} == {("und", 0.0)}
    assert {r["lang_pred"] for r in languages.identify_languages(odd, None).collect()} == {"und"}


def test_the_middle_of_a_text_without_spaces_counts():
    # two made-up languages with letters of their own
    model = languages.fit([("ab", ["abab", "baba", "abba"] * 60), ("xy", ["xyxy", "yxyx", "xyyx"] * 60)])
    shares = model.shares(["ab" * 6 + "xy" * 2000 + "ab" * 6], corpus.WordCache(model.emission))
    assert model.languages == ["ab", "xy"] and shares[0, 1] > 0.9


def test_forward_backward_sums_over_all_labelings():
    rng = np.random.default_rng(9)
    scores, moves = rng.standard_normal((1, 4, 2)), rng.standard_normal((2, 2))
    total, marginal = 0.0, np.zeros((4, 2))
    for labels in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        total += weight
        for t, k in enumerate(labels):
            marginal[t, k] += weight
    found, pairs = languages.chances(scores, moves, np.ones((1, 4), bool))
    assert np.allclose(found[0], marginal / total) and np.isclose(pairs.sum(), 3)


def test_toxicity_on_held_out_rows(spark, data_root):
    scores = toxicity.toxicity_scores(spark, f"{data_root}/sf0.1")
    labels = corpus.read_corpus(spark, f"{data_root}/sf0.1", "labels")
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    said = [row["toxic"] for row in rows if row["predicted"]]
    assert sum(said) > 0.95 * len(said) and sum(said) > 0.75 * sum(row["toxic"] for row in rows)
    model = toxicity.train(labels.select("doc_id").withColumn("text", labels["doc_id"].cast("string")), labels.limit(0))
    assert model.score(spark.createDataFrame([(None, None)], "doc_id long, text string")).first()["toxicity"] == 0.0
