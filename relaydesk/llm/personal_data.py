"""Personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find most of it and their matches always count. They read digits with
single separators as one number, so numbers that stand next to each other fail together;
their parts are candidates, and so are looser forms, such as addresses written with "(at)"
or phone numbers without a country code. Candidates are judged by weak supervision: a pattern, a checksum, a gazetteer and a context labeler vote on every
candidate; expectation-maximisation over how often each combination of votes occurs in
the corpus estimates how far each labeler can be trusted; and a classifier trained on the
resulting labels decides which candidates are added.

Votes and features of a candidate are small numbers packed into one ``pattern``, so all
that is gathered from the corpus is a count per pattern, of which there are few thousand
at most however large the corpus.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.shared import stored

# Tasks carry this module's code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD_LIKE = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_LIKE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A card number inside of a longer run of digits: in one piece or in four groups of four.
CARD_PART = re.compile(r"(?<![0-9])(?=([0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9]))")
#: Digits of a usual phone number with its country code.
PHONE_DIGITS = 11
#: Looser forms: an address with the at sign spelled out, and grouped digits.
SPELLED_AT = re.compile(r" ?[(\[{] ?(?:at|AT) ?[)\]}] ?")
LOCAL_BEFORE = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.| ?[(\[{] ?(?:dot|DOT) ?[)\]}] ?)[A-Za-z0-9-]{1,63}){1,8}")
GROUPED = re.compile(r"[0-9]++(?:[ ().-]{1,3}[0-9]++)++")

#: Words that announce each kind, looked for in the characters before a candidate.
CUES = (("mail", "contact", "write to", "@"), ("ip", "host", "server", "address"),
        ("card", "visa", "credit", "payment", "mastercard"), ("phone", "tel", "call", "mobile", "fax", "whatsapp"))
CONTEXT = 40
#: Gazetteers: endings of e-mail domains, first digits of payment cards, reserved address blocks.
DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "info")
CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")
RESERVED_BLOCKS = ("0.", "127.", "255.")

#: A vote is against, none, or for.
AGAINST, NONE, FOR = range(3)
LABELERS = ("pattern", "checksum", "gazetteer", "context")
#: Digits and separators are counted up to these.
MOST_DIGITS, MOST_GAPS = 24, 7


def small_number(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or (len(part) == 3 and part <= "255")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) << (i & 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the strict matches: leftmost and non-overlapping per kind. A match
    that fails its check is dropped and the search goes on behind it."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and not NOT_LOCAL.match(text[start - 1]):
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((EMAIL, start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    if not re.search("[0-9]", text):
        return found
    for match in DOTTED.finditer(text):
        if match[0].count(".") < 3:
            continue
        parts, start = match[0].split("."), match.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i:i + 4])) + 3
            if all(map(small_number, parts[i:i + 4])):
                found.append((IP, start, end))
            start = end + 1
    for match in CARD_LIKE.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := only_digits(match[0])) <= 19 and passes_luhn(digits):
            found.append((CARD, *match.span()))
    for match in PHONE_LIKE.finditer(text):
        if 8 <= len(only_digits(match[0])) <= 15:
            found.append((PHONE, *match.span()))
    return found


def apart(spans: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The ``spans`` that overlap none of ``taken``."""
    taken = sorted(taken, key=lambda s: s[1])
    starts = [start for _, start, _ in taken]
    reach = list(accumulate((end for *_, end in taken), max))
    return [s for s in spans if not (before := bisect_left(starts, s[2])) or reach[before - 1] <= s[1]]


def without(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with NUL characters, which no pattern takes, in place of the ``spans``."""
    kept, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if end > at:
            start = max(start, at)
            kept += text[at:start], "\0" * (end - start)
            at = end
    return "".join(kept) + text[at:] if kept else text


def card_parts(text: str) -> list[tuple[int, int, int]]:
    """Card numbers that pass their checksum inside of longer runs. Where two readings
    overlap, one with the first digits of a payment card goes first, then the left one."""
    found: dict[bool, list] = {True: [], False: []}
    for match in CARD_PART.finditer(text):
        own = found[match[1].startswith(CARD_STARTS)]
        if passes_luhn(only_digits(match[1])) and not (own and own[-1][2] > match.start()):
            own.append((CARD, *match.span(1)))
    return found[True] + apart(found[False], found[True])


def phone_parts(text: str) -> list[tuple[int, int, int]]:
    """The phone numbers at the start of runs. A run too long for one number is cut behind
    the group of digits that brings it closest to the usual length."""
    found = []
    for match in PHONE_LIKE.finditer(text):
        ends, count = [], 0
        for group in re.finditer("[0-9]+", match[0]):
            count += len(group[0])
            if count > 15:
                break
            if count >= 8:
                ends.append((abs(count - PHONE_DIGITS), match.start() + group.end()))
        if ends:
            found.append((PHONE, match.start(), min(ends)[1] if count > 15 else match.end()))
    return found


def neighbour_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Numbers that the strict patterns miss because others, ``taken`` or not, stand next to them."""
    if not re.search("[0-9]", text):
        return []
    cards = card_parts(without(text, taken))
    return cards + phone_parts(without(text, taken + cards))


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """Candidates in the looser forms, whether or not a strict pattern takes them too."""
    found = []
    for match in SPELLED_AT.finditer(text):
        before = LOCAL_BEFORE.search(text, max(0, match.start() - 64), match.start())
        after = SPELLED_DOMAIN.match(text, match.end())
        if before and after:
            found.append((EMAIL, before.start(), after.end()))
    for match in GROUPED.finditer(text):
        count = len(only_digits(match[0]))
        if 9 <= count <= 12:
            found.append((PHONE, *match.span()))
        elif 15 <= count <= 19:
            found.append((CARD, *match.span()))
    return found


def pattern_of(text: str, kind: int, start: int, end: int, form: int) -> int:
    """The candidate's votes and features in one number; ``form`` is the pattern labeler's vote."""
    span = text[start:end]
    digits = only_digits(span)
    if kind == EMAIL:
        check = NONE
        known = FOR if span.rsplit(".", 1)[-1].lower() in DOMAIN_ENDINGS else NONE
    elif kind == IP:
        check, known = NONE, AGAINST if span.startswith(RESERVED_BLOCKS) else NONE
    elif kind == CARD:
        check, known = FOR if passes_luhn(digits) else AGAINST, FOR if digits.startswith(CARD_STARTS) else AGAINST
    else:
        check = FOR if len(digits) in (10, 11, 12) else AGAINST
        known = FOR if span.startswith("+") or digits.startswith("00") else NONE
    before = text[max(0, start - CONTEXT):start].lower()
    context = FOR if any(cue in before for cue in CUES[kind]) else NONE
    gaps = len(re.findall("[^0-9]+", span)) if kind != EMAIL else 0
    pattern = kind
    for vote in (form, check, known, context):
        pattern = pattern * 3 + vote
    return (pattern * (MOST_DIGITS + 1) + min(len(digits), MOST_DIGITS) * (kind != EMAIL)) * (MOST_GAPS + 1) + min(gaps, MOST_GAPS)


def unpacked(pattern: int) -> tuple[int, list[int], int, int]:
    """Kind, votes, digits and gaps of a pattern."""
    pattern, gaps = divmod(pattern, MOST_GAPS + 1)
    pattern, digits = divmod(pattern, MOST_DIGITS + 1)
    votes = []
    for _ in LABELERS:
        pattern, vote = divmod(pattern, 3)
        votes.insert(0, vote)
    return pattern, votes, digits, gaps


def label_chances(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """The chance that each combination of votes marks personal data, by
    expectation-maximisation over the labelers' reliabilities. Starts from the majority."""
    lean = (votes == FOR).sum(axis=1) - (votes == AGAINST).sum(axis=1)
    chance = 1 / (1 + np.exp(-1.5 * lean))
    for _ in range(steps):
        rates = np.empty((2, votes.shape[1], 3))
        for label, share in enumerate((1 - chance, chance)):
            for vote in range(3):
                rates[label, :, vote] = ((votes == vote) * (share * counts)[:, None]).sum(axis=0) + 1
        rates /= rates.sum(axis=2, keepdims=True)
        prior = np.clip((chance * counts).sum() / counts.sum(), 0.01, 0.99)
        logs = np.log(rates)[:, np.arange(votes.shape[1]), votes].sum(axis=2)
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1] + np.log((1 - prior) / prior), -30, 30)))
    return chance


def accepted_patterns(counts: dict[int, int]) -> list[int]:
    """Patterns that the span classifier takes for personal data. It is a penalised logistic
    regression on kind, votes, digits and gaps, trained on the labelers' joint verdict."""
    if not counts:
        return []
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], float)
    parts = [unpacked(p) for p in patterns]
    target = np.empty(len(patterns))
    kinds = np.array([p[0] for p in parts])
    votes = np.array([p[1] for p in parts])
    for kind in set(kinds):
        own = kinds == kind
        target[own] = label_chances(votes[own], weight[own])
    hot = np.column_stack([np.ones(len(parts)), np.eye(4)[kinds], *[np.eye(3)[votes[:, k]] for k in range(len(LABELERS))],
                           np.eye(MOST_DIGITS + 1)[[p[2] for p in parts]], np.eye(MOST_GAPS + 1)[[p[3] for p in parts]]])
    share, learned = weight / weight.sum(), np.zeros(hot.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(hot @ learned, -30, 30)))
        curve = (hot * (share * chance * (1 - chance))[:, None]).T @ hot + 1e-3 * np.eye(hot.shape[1])
        step = np.linalg.solve(curve, hot.T @ (share * (chance - target)) + 1e-3 * learned)
        learned -= step / max(1.0, np.abs(step).max() / 2)
    return [p for p, z in zip(patterns, hot @ learned) if z > 0]


def _spans_text(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``base`` (strict matches) and ``spans`` (all),
    arrays of kind, start and end in code points, end exclusive.

    Whole texts are searched. A null text counts as empty; other columns are ignored.
    """
    judged = "array<struct<kind: int, start: long, end: long, pattern: int>>"

    @F.pandas_udf(f"strict {judged}, loose {judged}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            strict, loose = [], []
            for text in texts:
                text = text if isinstance(text, str) else ""
                sure = strict_spans(text)
                parts = neighbour_spans(text, sure)
                more = loose_spans(without(text, sure + parts))
                sure, parts, more = ([{"kind": k, "start": s, "end": e, "pattern": pattern_of(text, k, s, e, form)} for k, s, e in spans]
                                     for spans, form in ((sure, FOR), (parts, NONE), (more, AGAINST)))
                strict.append(sure)
                loose.append(parts + more)
            yield pd.DataFrame({"strict": strict, "loose": loose})

    found = stored(docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*"), "personal-data")
    patterns = (found.select(F.explode(F.concat("strict", "loose")).alias("c")).groupBy("c.pattern").count().collect())
    taken = accepted_patterns({r["pattern"]: r["count"] for r in patterns})
    added = F.filter("loose", lambda c: c["pattern"].isin(taken)) if taken else F.slice("loose", 1, 0)

    def bare(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end")]))

    return found.select("doc_id", bare(F.col("strict")).alias("base"), bare(F.concat("strict", added)).alias("spans"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document of ``base``: counts and checksum of the strict
    matches, and all spans as ``kind:start:end``."""
    found = find_personal_data(spark.read.parquet(f"{base}/documents.parquet"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_spans_text(F.col("base")), 256).alias("base_sha256"),
                        _spans_text(F.col("spans")).alias("spans"))
