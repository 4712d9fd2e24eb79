"""Main texts of made-up pages, and vector codes and hard negatives against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.hard_negatives import hard_negatives
from ledgerloom.llm.main_text import extract_main_text
from ledgerloom.llm.vector_codes import compress_vectors, nearest_entries

PAGE_SCHEMA = "page_id long, url string, html string, text string"


def article_page(n: int) -> tuple[str, str]:
    """A page with everything that may surround an article, and the article's text."""
    story = [f"Headline {n} &amp; more", f"First <b>para</b>graph\n of story {n}.<br>It goes on.", f"Second one, a&nbsp;&lt;b&gt; {n * n}"]
    page = f"""<!doctype html><html><head><title>Headline {n}</title><style>p {{ color: red }}</style>
      <script>var x = "<article><p>not this</p></article>";</script></head>
      <body class="with-sidebar comments-open"><header><h2>The Daily</h2></header>
      <nav><ul><li><a href="/">Home</a><li><a href="/{n}">Next {n}</a></ul></nav>
      <div class="cookie-notice">We use cookies, visitor {n}.</div><!-- <p>no</p> -->
      <main><article><h1>{story[0]}</h1><p>{story[1]}<p>{story[2]}
      <p>Write to our desk with hints.</p><div class="ad-slot"><p>Buy {n} shoes</p></div>
      <form><label>Mail</label><input name=q><p>Sign up {n}</p></form>
      <section id="comments"><article><p>Reader {n} says no.</p></article></section></article></main>
      <aside><article><p>Other story {n}</p></article></aside>
      <footer>&copy; {n}</footer>{'</body></html>' if n % 2 else ''}"""
    return page, f"Headline {n} & more\n\nFirst paragraph of story {n}. It goes on.\n\nSecond one, a <b> {n * n}"


@pytest.fixture(scope="module")
def pages(spark):
    rows, expected = [], {}
    for n in range(12):
        page, expected[n] = article_page(n)
        rows.append((n, f"https://News.example.com:80/{n}", page, "clashing column"))
    # a host that marks no article: links in a list are a menu, and a paragraph with one link is not
    for n in range(20, 32):
        rows.append((n, f"http://plain.example.org/{n}", f"<div><ul><li><a href=/{n}>Story {n}</a></li></ul></div>"
                     f"<div class=text><h1>Title {n}</h1><p>Text {n} with <a href=x>a link</a> in it.</p></div>", None))
        expected[n] = f"Title {n}\n\nText {n} with a link in it."
    # copies of one article on a host of their own keep their text
    for n in range(40, 52):
        rows.append((n, "//copies.example.org", "<article><p>The same text on every page.</p></article>", None))
        expected[n] = "The same text on every page."
    long = "word " * 200_000
    for n, url, page, text in [
            (60, None, None, ""), (61, "", "", ""), (62, "no address", "no markup at all", "no markup at all"),
            (63, "http://a.example", "<p>unclosed <a href='x", "unclosed <a href='x"), (64, None, "<!-- unclosed <p>x</p>", ""),
            (65, "http://b.example", f"<article><p>{long}</article>", long.strip()),
            (66, "http://b.example", "<main><p>1 < 2 &amp; \"quoted > sign\"</p></main>", "1 < 2 & \"quoted > sign\"")]:
        rows.append((n, url, page, None))
        expected[n] = text
    return spark.createDataFrame(rows, PAGE_SCHEMA).repartition(4), expected


def test_main_text_is_the_article_alone(pages):
    df, expected = pages
    found = extract_main_text(df).collect()
    assert {row["page_id"]: row["text"] for row in found} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in found)


def test_repeated_and_missing_pages(pages):
    df, expected = pages
    twice = extract_main_text(df.unionAll(df)).collect()
    assert sorted((row["page_id"], row["text"]) for row in twice) == sorted([*expected.items()] * 2)
    assert extract_main_text(df.limit(0)).count() == 0


VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int, id string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors with copies, ties, missing values and a column that the operators use themselves."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 16))
    rows = []
    for n in range(400):
        vector = centres[n % 6] + draw.normal(scale=0.5, size=16) if n % 9 else centres[n % 6]
        rows.append((n, (vector / np.linalg.norm(vector)).astype(np.float32).tolist(), n % 4 if n % 31 else None, "x"))
    nothing = float("nan")
    rows += [(400, None, 1, "x"), (401, [nothing] * 16, 1, "x"), (402, [None] + [0.5] * 15, 2, "x"), (403, [], 1, "x"),
             (404, [float("inf")] * 16, 3, "x"), (500, [0.0] * 16, 1, None)]
    return spark.createDataFrame(rows, VECTOR_SCHEMA).repartition(3), rows


def usable_rows(rows):
    return [(i, np.array(v, float), label) for i, v, label, _ in rows
            if v and None not in v and np.isfinite(np.array(v, float)).all()]


def test_nearest_entries_match_all_distances():
    draw = np.random.default_rng(1)
    for entries in (1, 2, 16):
        book = draw.integers(-4, 5, (entries, 3))  # few values, so that many entries tie
        parts = draw.integers(-6, 7, (500, 3))
        apart = ((parts[:, None] - book) ** 2).sum(axis=2)
        number, distance = nearest_entries(parts, book)
        assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_codes_match_plain_clustering(vectors):
    df, rows = vectors
    kept = usable_rows(rows)
    parts = np.floor(np.array([v for _, v, _ in kept]) * 4096).astype(int).reshape(len(kept), 4, 4)
    books = parts[:8].transpose(1, 0, 2).copy()
    for step in range(4):
        apart = ((parts[:, :, None] - books) ** 2).sum(axis=3)
        number = apart.argmin(axis=2)
        for p in range(4) if step < 3 else ():
            for e in set(number[:, p]):
                own = parts[number[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    error = apart.min(axis=2).sum(axis=1)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    labels = [label for _, _, label in kept]
    expected = [(i, "".join(f"{x:02x}" for x in code), e, sum(error[k] for k, other in enumerate(labels) if other == label), digest)
                for (i, _, label), code, e in zip(kept, number, error)]
    found = compress_vectors(df, parts=4, entries=8, rounds=3)
    assert sorted(map(tuple, found.collect())) == expected
    assert compress_vectors(df.limit(0)).count() == 0


def test_hard_negatives_match_all_scores(vectors):
    df, rows = vectors
    kept = [(i, np.floor(v * 256).astype(int), label) for i, v, label in usable_rows(rows) if label is not None]
    expected = []
    for anchor, own, label in kept:
        if anchor % 10:
            continue
        ranked = sorted((-int(own @ v), i, other) for i, v, other in kept if i != anchor)
        for score, positive, _ in [row for row in ranked if row[2] == label][:5]:
            negatives = [row for row in ranked if row[2] != label and 80 * -score <= 100 * -row[0] <= 100 * -score][:5]
            expected += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(negatives, 1)]
    found = hard_negatives(df.unionAll(df), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
