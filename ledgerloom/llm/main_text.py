"""The main text of web pages, found with the template that the pages of a host share.

Pages that a program filled in share their markup and fixed texts. Tokens, that
is tags and texts with their place in the element tree, which occur equally
often on each of a host's pages form an equivalence class. A class is part of the
template if it spans most pages and if its tokens stand there in one order and
nest with those of the other classes. Its fixed texts are no content, and what
remains are the slots between its tags, which are judged over all pages: a slot
filled with links is a menu, wherever it stands.

Counts are gathered per host and token, so pages of one host are spread over all
tasks. Only the template, which is no longer than a page, is kept per host.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import WordCache, read_corpus, stored_table

#: Share of a host's pages that a class must span, and the pages a host must have.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.8, 10
#: Share of its pages on which a class may stand out of order.
DISORDER = 0.05

#: Comments, elements whose content is no text of the page, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|</?([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?([a-z][a-z0-9:-]*)([^>]*)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)
LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where another of their kind begins, and the elements that hold them.
HOLDERS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}
#: Elements and words in class, id or role that mark what is not the article.
ASIDE = frozenset("nav aside footer menu dialog button select svg canvas audio video object".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager footer cookie cookies consent notice notices alert "
    "newsletter subscribe signup login share sharing social related recommended comment comments reply replies respond "
    "disqus discussion popup modal overlay toolbar complementary contentinfo search form".split())
#: Labels that say what an element's surroundings have, not what it is.
BESIDES = re.compile(r"(?:with|has|no|without)[-_][\w-]+", re.IGNORECASE)
ARTICLE = frozenset(["article", "main"])

class Place(NamedTuple):
    """Where a text stands: ``role`` identifies the path of elements around it."""
    role: int
    within: bool  # inside an article
    beside: bool  # in a menu, advert or the like
    form: bool  # in a form or page header, which may hold an article in turn


class Token(NamedTuple):
    """A tag, or a text with its place."""
    key: int
    text: str = ""
    linked: int = 0
    place: Place | None = None


def hashed(*parts) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts)).encode("utf-8", "surrogatepass")) - (1 << 63)


def label_words(attributes: str) -> tuple[str, frozenset]:
    """The labels of a tag as written, and their single words in lower case."""
    labels = " ".join(next(filter(None, found), "") for found in LABELS.findall(attributes))
    words = {word.lower() for word in LABEL_WORD.findall(BESIDES.sub("", labels))}
    return labels, frozenset(words | {"hidden"} if HIDDEN.search(attributes) else words)


def entered(place: Place, name: str, attributes: str) -> Place:
    """The place inside a new element."""
    labels, words = label_words(attributes) if attributes.strip() else ("", frozenset())
    beside = place.beside or name in ASIDE or "hidden" in words
    # the labels of a whole page or article speak of its parts too
    if name not in ("html", "body", "main"):
        beside = beside or (labels.lower() in ASIDE_WORDS if name == "article" else bool(words & ASIDE_WORDS))
    if name in ARTICLE:  # a page has one main part, but may have articles in its margin
        return Place(hashed(place.role, name, labels), True, beside and name != "main", False)
    form = place.form or name == "form" or name == "header" and not place.within
    return Place(hashed(place.role, name, labels), place.within, beside, form)


def page_tokens(page: str, places: WordCache) -> list[Token]:
    """The tags and texts of a page in order; texts are whole blocks without markup."""
    tokens: list[Token] = []
    open_elements = [("", Place(0, False, False, False))]
    pieces: list[str] = []
    linked, link, at = 0, False, 0

    def text_ends():
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            place = open_elements[-1][1]
            tokens.append(Token(hashed(place.role, text), text, min(linked, len(text)), place))
        pieces.clear()
        linked = 0

    def plain(raw: str):
        nonlocal linked
        if raw:
            pieces.append(html.unescape(raw))
            if link:
                linked += len(pieces[-1])

    for tag in MARKUP.finditer(page):
        plain(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or tag[4] or "").lower()
        if not name:
            continue
        closing = page[tag.start() + 1] == "/"
        if name in INLINE:
            if name == "a":
                link = not closing
            elif name == "br":
                pieces.append(" ")
            continue
        text_ends()
        if closing:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), 0)
            if depth:
                tokens.append(Token(~open_elements[depth][1].role))
                del open_elements[depth:]
            continue
        if name == "p" and open_elements[-1][0] == "p":
            open_elements.pop()
        elif name in HOLDERS:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1)
                          if open_elements[i][0] == name or open_elements[i][0] in HOLDERS[name]), 0)
            if open_elements[depth][0] == name:
                del open_elements[depth:]
        place = places[open_elements[-1][1], name, tag[3] or tag[5] or ""]
        tokens.append(Token(place.role))
        if name not in VOID and not (tag[0].endswith("/>") and name not in ("p", "div", "li")):
            open_elements.append((name, place))
    plain(page[at:])
    text_ends()
    return tokens


def place_cache() -> WordCache:
    return WordCache(lambda key: entered(*key), 50_000)


def page_outlines(pages: DataFrame) -> DataFrame:
    """The tokens of each page without their texts: for a text its length and how much of it is linked, for a tag 0."""
    def outlined(batches):
        places = place_cache()
        for batch in batches:
            tokens = [page_tokens(page, places) for page in batch["html"]]
            yield pd.DataFrame({
                "host": batch["host"], "page": [hashed(page) for page in batch["html"]],
                "tokens": [[token.key for token in own] for own in tokens],
                "chars": [[len(token.text) for token in own] for own in tokens],
                "linked": [[token.linked for token in own] for own in tokens]})

    return pages.mapInPandas(
        outlined, "host string, page long, tokens array<long>, chars array<int>, linked array<int>")


def occurrences(outlines: DataFrame) -> DataFrame:
    """One row per host and token: its pages, and marks that are equal for tokens with equal counts on each page."""
    def counted(batches):
        for batch in batches:
            rows = []
            for host, page, tokens, chars in zip(batch["host"], batch["page"], batch["tokens"], batch["chars"]):
                first, marks = {}, {}
                for position, (token, length) in enumerate(zip(tokens.tolist(), chars.tolist())):
                    first.setdefault(token, (position, length > 0))
                for token, n in Counter(tokens.tolist()).items():
                    if n not in marks:
                        marks[n] = hashed(page, n)
                    rows.append((host, token, marks[n], n, *first[token]))
            yield pd.DataFrame(rows, columns=["host", "token", "mark", "n", "position", "is_text"])

    return outlines.select("host", "page", "tokens", "chars").mapInPandas(
        counted, "host string, token long, mark long, n long, position long, is_text boolean").groupBy("host", "token").agg(
        F.bit_xor("mark").alias("mark"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("pages"),
        F.avg("position").alias("position"), F.min("is_text").alias("is_text"))


def equivalence_classes(outlines: DataFrame) -> DataFrame:
    """Classes that span most pages of their host, as arrays: ``token``, ``class``, ``rank``, ``size`` and ``is_text``."""
    sizes = outlines.groupBy("host").agg(F.count(F.lit(1)).alias("of_host")).where(F.col("of_host") >= TEMPLATE_PAGES)
    # texts of single pages go before the join, since there are as many as pages
    seen = occurrences(outlines).where(F.col("pages") >= TEMPLATE_SHARE * TEMPLATE_PAGES)
    common = seen.join(sizes, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("of_host"))
    # no longer than a page of the host divided by the share
    members = F.sort_array(F.collect_list(F.struct("position", "token", "is_text")))
    classes = common.groupBy("host", "mark", "n", "pages").agg(members.alias("members")).where(F.size("members") > 1)
    ranked = classes.select("host", "mark", F.size("members").alias("size"), F.posexplode("members").alias("rank", "member"))
    columns = {"token": F.col("member.token"), "class": F.col("mark"), "rank": F.col("rank"), "size": F.col("size"),
               "is_text": F.col("member.is_text")}
    return ranked.groupBy("host").agg(F.collect_list(F.struct(
        *[column.alias(name) for name, column in columns.items()])).alias("of")).select("host", *[f"of.{name}" for name in columns])


def disordered(found: list[tuple[int, int, int]]) -> set[int]:
    """Classes whose tokens are out of order or overlap with another class; ``found`` has class, rank and size."""
    broken, opened = set(), []
    for own, rank, size in found:
        if rank == 0:
            opened.append([own, 0])
        elif opened and opened[-1] == [own, rank - 1]:
            opened[-1][1] = rank
        else:
            broken.add(own)
            continue
        if rank == size - 1:
            opened.pop()
    return broken | {own for own, _ in opened}


def host_templates(pages: DataFrame) -> DataFrame:
    """The template of each host: ``fixed`` texts and ``menus``, tags that mostly links follow.

    Only hosts with at least ten pages have one.
    """
    outlines = stored_table(page_outlines(pages))
    classes = stored_table(equivalence_classes(outlines))

    def checked(batches):
        last, members = None, {}
        for batch in batches:
            totals = defaultdict(lambda: [0, 0])
            for host, tokens, chars, linked, *columns in batch.itertuples(index=False):
                if host != last:
                    last, members = host, {token: own for token, *own in zip(*[column.tolist() for column in columns])}
                slot, found = 0, [members[token] for token in tokens.tolist() if token in members]
                for token, length, part in zip(tokens.tolist(), chars.tolist(), linked.tolist()):
                    if not length:
                        slot = token if token in members else 0
                    elif slot:
                        total = totals[host, "slot", slot]
                        total[0] += part
                        total[1] += length
                broken = disordered(found)
                for own in {own for own, _, _ in found}:
                    total = totals[host, "class", own]
                    total[0] += own in broken
                    total[1] += 1
            yield pd.DataFrame([(*key, *total) for key, total in totals.items()],
                               columns=["host", "what", "key", "part", "whole"])

    judged = outlines.join(classes, "host").select(
        "host", "tokens", "chars", "linked", "token", "class", "rank", "size").mapInPandas(
        checked, "host string, what string, key long, part long, whole long").groupBy("host", "what", "key").agg(
        (F.sum("part") / F.sum("whole")).alias("share"))
    # fixed texts count only in a class that also holds tags
    members = classes.select("host", F.inline(F.arrays_zip("token", "class", "is_text")))
    tagged = members.where(~F.col("is_text")).select("host", "class").distinct()
    valid = judged.where((F.col("what") == "class") & (F.col("share") <= DISORDER)).select("host", F.col("key").alias("class"))
    fixed = members.where("is_text").join(tagged, ["host", "class"], "left_semi").join(
        valid, ["host", "class"], "left_semi").select("host", F.col("token").alias("fixed"), F.lit(None).cast("long").alias("menu"))
    menus = judged.where((F.col("what") == "slot") & (F.col("share") > 0.5)).select(
        "host", F.lit(None).cast("long").alias("fixed"), F.col("key").alias("menu"))
    return fixed.unionAll(menus).groupBy("host").agg(
        F.collect_list("fixed").alias("fixed"), F.collect_list("menu").alias("menus"))


def main_text(page: str, fixed: set[int], menus: set[int], places: WordCache) -> str:
    """The article's blocks, separated by an empty line."""
    slot, slots, texts = 0, [], []
    for token in page_tokens(page, places):
        if token.text:
            texts.append(token)
            slots.append(slot)
        elif token.key in menus:
            slot = token.key
        else:
            slot = 0
    if any(text.place.within and not text.place.beside for text in texts):
        texts = [text for text in texts if text.place.within and not text.place.beside and not text.place.form]
    else:  # no element is marked as the article
        texts = [text for text, slot in zip(texts, slots) if not (text.place.beside or text.place.form)
                 and slot not in menus and 2 * text.linked <= len(text.text)]
    own = [text for text in texts if text.key not in fixed]
    # where most of a text is the same on all pages, the pages are copies
    if 2 * sum(len(text.text) for text in own) < sum(len(text.text) for text in texts):
        own = texts
    return "\n\n".join(text.text for text in own)


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, without menus, adverts, notices, forms, comments and other frames.

    Returns id, address, ``text`` and ``n_chars``. Character references are decoded,
    white space within a block becomes one space, and blocks are joined by an empty
    line. A NULL or empty page has an empty text. Pages are read whole, whatever
    their length. Pages without a host, or of a host with few pages, are judged by
    their own markup alone. Repeated pages each return their text and change no
    decision about others. Other columns are ignored; an empty table gives no rows.
    """
    given = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
                         F.coalesce(html_col, F.lit("")).alias("html"))
    templates = stored_table(host_templates(given.where("host != ''").select("host", "html")))

    def extracted(batches):
        places = place_cache()
        for batch in batches:
            texts = [main_text(page, set() if fixed is None else set(fixed), set() if menus is None else set(menus), places)
                     for page, fixed, menus in zip(batch["html"], batch["fixed"], batch["menus"])]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    kind = given.schema["id"].dataType.simpleString()
    return given.join(templates, "host", "left").mapInPandas(
        extracted, f"id {kind}, url string, text string, n_chars long").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
