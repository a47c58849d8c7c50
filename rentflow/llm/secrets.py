"""Secret scan that links the parts of multi-part credentials.

Strong matches (assignments to a secret-like name, access keys, long hex runs)
are reported wherever they stand.  Weak candidates, which alone would be noise
(an account name, an endpoint, a random-looking string), are reported only when
complementary parts co-occur, that is, when their scopes overlap: an account
name needs a secret, a random string needs a name or access key, and an
endpoint needs both.  A part's scope is its span and ``SCOPE_CHARS`` on either
side.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import read_documents


class Span(NamedTuple):
    """A match in code points, end exclusive; sorts by start, then by kind as listed in ``KINDS``."""

    start: int
    rank: int
    end: int

    @property
    def kind(self) -> str:
        return KINDS[self.rank]


KINDS = ("assign", "access", "hex", "identifier", "string", "endpoint")
STRONG = KINDS[:3]
ASSIGN, ACCESS, HEX, IDENTIFIER, STRING, ENDPOINT = range(len(KINDS))

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED_CHARS = 6

# Weak parts of a credential.
ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
                     re.IGNORECASE | re.ASCII)
RANDOM_STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}", re.ASCII)
ADDRESS = re.compile(r"\b(?:https?|ftp|ssh|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+"
                     r"|\b(?:host|server|endpoint)[\"']?\x20*[:=]\x20*[\"']?[\w.:-]{4,}", re.IGNORECASE | re.ASCII)
SCOPE_CHARS = 200
MIN_ENTROPY_BITS = 3.5

# The roles that complete each weak kind: a span of every listed role must be near.
ROLE_SECRET, ROLE_NAME = (ASSIGN, HEX, STRING), (ACCESS, IDENTIFIER)
COMPLEMENTS = {IDENTIFIER: (ROLE_SECRET,), STRING: (ROLE_NAME,), ENDPOINT: (ROLE_SECRET, ROLE_NAME)}


def strong_spans(text: str) -> list[Span]:
    """Matches that count on their own, leftmost and not overlapping within a kind."""
    found = []
    if ":" in text or "=" in text:  # every assignment has one
        found = [Span(m.start(), ASSIGN, m.end()) for m in ASSIGNMENT.finditer(text)
                 if len(m[2]) >= MIN_ASSIGNED_CHARS]
    found += [Span(m.start(), ACCESS, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [Span(m.start(), HEX, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(found)


def _looks_random(value: str) -> bool:
    """Mixed letters and digits with the entropy of generated strings."""
    if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= MIN_ENTROPY_BITS


def weak_spans(text: str, strong: list[Span]) -> list[Span]:
    """Candidates that need company; those that touch a strong match are left out."""
    found = []
    if ":" in text or "=" in text:  # accounts and endpoints have one
        found = [Span(m.start(), IDENTIFIER, m.end()) for m in ACCOUNT.finditer(text)]
        found += [Span(m.start(), ENDPOINT, m.end()) for m in ADDRESS.finditer(text)]
    if any(s.rank in ROLE_NAME for s in (*strong, *found)):  # a bare string counts next to a name only
        found += [Span(m.start(), STRING, m.end()) for m in RANDOM_STRING.finditer(text) if _looks_random(m[0])]
    starts, reach = _reach(strong)
    return [s for s in found if not _touches(starts, reach, s.start + 1, s.end - 1)]


def _reach(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Sorted starts and, for each, the furthest end of the spans so far."""
    spans = sorted(spans)
    return [s.start for s in spans], list(accumulate((s.end for s in spans), max))


def _touches(starts: list[int], reach: list[int], start: int, end: int) -> bool:
    """Whether any of the spans reaches into ``start`` to ``end``."""
    before = bisect_right(starts, end)
    return before > 0 and reach[before - 1] >= start


def linked_spans(strong: list[Span], weak: list[Span], scope: int = SCOPE_CHARS) -> list[Span]:
    """The weak spans whose scope overlaps that of every complementary role.

    An interval join within one text: the spans of a role sorted by start, with
    the furthest end so far, answer each overlap by binary search.
    """
    roles = {kinds: _reach([s for s in (*strong, *weak) if s.rank in kinds]) for kinds in (ROLE_SECRET, ROLE_NAME)}
    return [s for s in weak if all(_touches(*roles[kinds], s.start - 2 * scope, s.end + 2 * scope)
                                   for kinds in COMPLEMENTS[s.rank])]


def find_secrets(text: str | None) -> list[Span]:
    """Every reported span of one text in order; none for a NULL or empty text."""
    text = text or ""
    strong = strong_spans(text)
    return sorted(strong + linked_spans(strong, weak_spans(text, strong)))


def scan(text: Column | str) -> Column:
    """Reported spans of a text column: an array of (kind, start, end) in code points."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": s.kind, "start": s.start, "end": s.end} for s in find_secrets(t)]
                          for t in texts], dtype=object)
    return spans(text)


def redact(text: Column | str, mark: str = "[SECRET]") -> Column:
    """The text with every reported span replaced by ``mark``; texts without any are returned unchanged."""
    def clean(value: str | None) -> str | None:
        kept, at = [], 0
        for span in find_secrets(value):
            if span.start >= at:
                kept += [value[at:span.start], mark]
            at = max(at, span.end)
        return "".join([*kept, value[at:]]) if at else value

    return F.pandas_udf(lambda texts: pd.Series([clean(t) for t in texts], dtype=object), "string")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the strong kinds, their digest, and all reported spans."""
    found = read_documents(spark, root).select("doc_id", scan("text").alias("found"))
    strong = F.filter("found", lambda s: s["kind"].isin(*STRONG))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, STRONG), F.sha2(_listed(strong), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
