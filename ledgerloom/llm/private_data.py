"""Personal data and secrets in texts, found by weak supervision.

Fixed patterns find emails, IP addresses, card numbers and phone numbers.
Passwords and access tokens, names, postal addresses and national phone numbers
have no sure pattern. For those, several labelers vote on each candidate: its
shape, known prefixes, lists of names and street words, and the words and signs
before it. Nobody says how reliable a labeler is;
expectation-maximisation estimates that from how the votes agree over the whole
corpus. The resulting probabilities train a classifier, which decides on spans.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import personal_data
from ledgerloom.llm.corpus import read_corpus

PATTERNED = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# a match never begins inside a run of digits, which the lookbehind says outright to keep long runs cheap
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{12,}+=*")

#: What stands before a secret in configuration files and notes.
SECRET_WORD = (r"(?:password|passwd|pwd|passphrase|token|secret|api[_ -]?key|access[_ -]?key|credential|bearer|passwort|"
               r"mot de passe|contraseña)")
SECRET_WORDS = re.compile(SECRET_WORD + r"\W{0,6}\Z", re.IGNORECASE)
#: One of these is part of every secret word; looking for them first is cheap.
SECRET_PARTS = ("passw", "pwd", "passphrase", "token", "secret", "key", "credential", "bearer", "mot de passe", "contraseña")
#: The value after such a word: up to the closing quote, or to the next space.
VALUE = re.compile(SECRET_WORD + r"(?:[\"']?\s{0,3}[=:]{1,2}>?\s{0,3}|\s{1,3}(?:(?:is|was|ist|lautet|est|es)\s{1,3})?)"
                   r"(?:\"(?P<double>[^\"\n]+)\"|'(?P<single>[^'\n]+)'|(?P<bare>[^\s\"']\S*))", re.IGNORECASE)
ASSIGNED = re.compile(r"[=:]\s?[\"']?\Z")
#: Public prefixes of access tokens.
TOKEN_PREFIXES = ("ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "AKIA", "ASIA", "AIza", "sk_live_", "sk-")
#: How often each labeler is expected to vote for secrets and for others, and which can make a candidate count.
LABELERS = {"secret": ((.3, .4, .7, .6, .6, .1, .8), (.02, .05, .03, .08, .01, .001, .3), 0b1111111),
            **personal_data.LABELERS}

#: How many candidates the expectations count for, so that a handful of texts does not overturn them.
EXPECTED = 20


def emails(text: str):
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        # the local part is the run of its characters right before the sign
        first = at
        while first > end and LOCAL.match(text[first - 1]):
            first -= 1
        domain = DOMAIN.match(text, at) if first < at else None
        if domain:
            yield first, domain.end()
            end = domain.end()
        at = max(at + 1, end)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def patterned(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of the four kinds that have a sure pattern."""
    found = {"email": list(emails(text)), "ip": [], "card": [], "phone": []}
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            found["ip"].append(match.span())
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found["card"].append(match.span())
    for match in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found["phone"].append(match.span())
    return found


def values(text: str):
    """Spans of what follows a secret word, without the signs that close a sentence."""
    lowered = text.lower()
    if not any(part in lowered for part in SECRET_PARTS):
        return
    for match in VALUE.finditer(text):
        first, end = match.span(match.lastgroup)
        if match.lastgroup == "bare":
            end = first + len(match[match.lastgroup].rstrip(".,;:)]}\"'"))
        if first < end:
            yield first, end


def candidates(text: str):
    """Possible secrets, with the votes of the labelers as bits."""
    spans, taken = [], bytearray(len(text))
    for first, end in values(text):
        spans.append(((first, end), True))
        taken[first:end] = b"\1" * (end - first)
    for match in CANDIDATE.finditer(text):
        digits = sum(c.isdigit() for c in match[0])
        if 0 < digits < len(match[0]) and taken.find(1, *match.span()) < 0:
            spans.append((match.span(), False))
    for (first, end), named in sorted(spans):
        value, before = text[first:end], text[max(0, first - 24):first]
        digits, assigned = sum(c.isdigit() for c in value), ASSIGNED.search(before)
        named = named or SECRET_WORDS.search(before)
        yield (first, end), personal_data.packed(
            len(value) >= 16 and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value),
            0.15 <= digits / len(value) <= 0.85 and len(set(value)) >= 8,
            named,
            assigned,
            named and assigned,
            value.startswith(TOKEN_PREFIXES),
            not value.isalpha())


FINDERS = {"secret": candidates, **personal_data.FINDERS}


def estimate(patterns: dict[int, int], hit_before: tuple, false_before: tuple, rounds: int = 100) -> np.ndarray:
    """Probability that a candidate with each pattern of votes is what it may be.

    Expectation-maximisation over the counts of vote patterns, which are all the
    data it needs, gives soft labels; a logistic regression on the votes learns
    from them. What the corpus says of a labeler is averaged with what was
    expected of it, so that one form repeated all over a corpus does not rule out
    every other form.
    """
    voters, hit_before, false_before = len(hit_before), np.array(hit_before), np.array(false_before)
    votes = (np.arange(1 << voters)[:, None] >> np.arange(voters)) & 1
    weight = np.array([patterns.get(k, 0) for k in range(1 << voters)], float)
    share, hit, false = 0.1, hit_before, false_before
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + votes @ np.log(hit / false) + (1 - votes) @ np.log((1 - hit) / (1 - false))
        real = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        yes, no = weight * real, weight * (1 - real)
        share = (0.1 + (yes.sum() + 0.1 * EXPECTED) / (weight.sum() + EXPECTED)) / 2
        hit = (hit_before + (yes @ votes + EXPECTED * hit_before) / (yes.sum() + EXPECTED)) / 2
        false = (false_before + (no @ votes + EXPECTED * false_before) / (no.sum() + EXPECTED)) / 2
    # logarithms, so that common patterns do not drown rare ones
    inputs, weight = np.column_stack([votes, np.ones(len(votes))]), np.log1p(weight) + 1e-2
    weight, slopes = weight / weight.sum(), np.zeros(voters + 1)
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-inputs @ slopes))
        curve = (inputs.T * (weight * p * (1 - p))) @ inputs + 1e-4 * np.eye(voters + 1)
        slopes += np.linalg.solve(curve, inputs.T @ (weight * (real - p)) - 1e-4 * slopes)
    return 1 / (1 + np.exp(-inputs @ slopes))


def train(docs: DataFrame, text_col: str = "text") -> dict[str, np.ndarray]:
    """Learn how to read the labelers' votes from all texts; only counts of vote patterns leave a task.

    Returns for each kind whether a pattern of votes makes a candidate count.
    """
    def voted(batches):
        for batch in batches:
            found = Counter((kind, votes) for text in batch["text"] if text
                            for kind, finder in FINDERS.items() for _, votes in finder(text))
            yield pd.DataFrame({"kind": [kind for kind, _ in found], "votes": [votes for _, votes in found],
                                "n": list(found.values())}).astype({"kind": object, "votes": "int64", "n": "int64"})

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(voted, "kind string, votes long, n long")
    counts = counts.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()
    return {kind: (estimate({row["votes"]: row["n"] for row in counts if row["kind"] == kind}, hit, false) >= 0.5)
            & (np.arange(1 << len(hit)) & needed > 0) for kind, (hit, false, needed) in LABELERS.items()}


def all_spans(text: str, counts: dict[str, np.ndarray]) -> list[tuple[str, int, int]]:
    """Spans of every kind: those with a sure pattern, then others that overlap none before them."""
    found = [(kind, *span) for kind, spans in patterned(text).items() for span in spans]
    taken = bytearray(len(text))
    for _, first, end in found:
        taken[first:end] = b"\1" * (end - first)
    for kind, finder in FINDERS.items():
        for (first, end), votes in finder(text):
            if counts[kind][votes] and taken.find(1, first, end) < 0:
                found.append((kind, first, end))
                taken[first:end] = b"\1" * (end - first)
    return found


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data and secrets of every text, as ``spans`` of (kind, first, end) in characters.

    Spans are ordered by kind - email, ip, card, phone, secret, name, address,
    national_phone - and start. A NULL
    or empty text has none. Repeated rows give repeated results; other columns
    are ignored.
    """
    counts = train(docs, text_col)

    def searched(batches):
        for batch in batches:
            spans = [[{"kind": k, "first": a, "end": b} for k, a, b in all_spans(text or "", counts)]
                     for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "spans": spans})

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInPandas(searched, f"id {kind}, spans array<struct<kind: string, first: long, end: long>>"
                             ).withColumnRenamed("id", id_col)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[EMAIL]``; NULL texts stay NULL."""
    counts = train(docs, text_col)

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text and without(text, all_spans(text, counts)))

    return docs.withColumn(text_col, cleaned(text_col))


def without(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace spans by their kinds; where spans overlap, the first one names what they cover together."""
    parts, at = [], 0
    for kind, first, end in sorted(spans, key=lambda span: span[1:]):
        if first >= at:
            parts += [text[at:first], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents; ``spans`` also lists what was judged by votes."""
    found = find_private_data(read_corpus(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNED),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*PATTERNED))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
