"""Credentials in texts, told from widely copied examples by who owns the texts.

Patterns find the spans, and every span is reported.  The same value in texts of many owners is
an example from some documentation; one that few owners have looks live.  So values are counted
over the whole corpus by distinct repositories and owners, by their digests.  A copied document
says nothing about the values in it, so exact copies count as one document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.spans import find_spans
from martkit.llm.storage import stored

#: Kinds in the order in which spans with the same start are reported.
KINDS = ("assign", "access", "hex", "private_key", "service_token", "web_token", "url_password")
#: A value that more owners than this have is a widely copied example.
MOST_OWNERS = 10
#: Keys, tokens and passwords of fewer bits a character are placeholders.
LEAST_ENTROPY = 2.5

_NAME = re.compile(r"pass(?:word|wd)|secret|token|api_?key", re.I | re.A)
_VALUE = re.compile(r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_OTHERS = {
    # Header lines of encrypted keys hold dashes, but no five in a row.
    "private_key": re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----[^-]*+(?:-(?!----)[^-]*+)*+"
                              r"-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    "service_token": re.compile(r"(?<![A-Za-z0-9])(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,})"),
    "url_password": re.compile(r"://[^\s/:@]*+:([^\s/@]{6,}+)@"),
}
_MARKS = {"private_key": ["PRIVATE KEY"], "service_token": ["_", "xox"], "url_password": ["://"]}
_TOKEN_START = re.compile(r"(?<![A-Za-z0-9])eyJ[A-Za-z0-9_-]{10}")
_TOKEN_REST = re.compile(r"\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{20,}+")
_TOKEN_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-")


def entropy(value: str) -> float:
    """Bits per character of the value's own character frequencies."""
    return sum(n * math.log2(len(value) / n) for n in Counter(value).values()) / max(1, len(value))


def _assigned(text: str) -> Iterator[tuple[int, int, str]]:
    at = 0
    while name := _NAME.search(text, at):
        value = _VALUE.match(text, name.end())
        at = value.end() if value else name.start() + 1
        if value and len(value[1]) >= 6:
            yield name.start(), value.end(), value[1]


def _web_tokens(text: str) -> Iterator[tuple[int, int, str]]:
    """Three parts with dots between.  The search goes by the dots, so that a long run of what could
    start a token is read once."""
    free, rest = 0, _TOKEN_REST.search(text)
    while rest:
        start = dot = rest.start()
        while start > free and text[start - 1] in _TOKEN_LETTERS:
            start -= 1
        first = _TOKEN_START.search(text, start, dot)
        if first:
            free = rest.end()
            yield first.start(), free, text[first.start():free]
        rest = _TOKEN_REST.search(text, free if first else dot + 1)


def find_credentials(text: str) -> list[tuple[str, int, int, bytes]]:
    """``(kind, start, end, digest)`` by start, then kind, in code points, end exclusive; the
    digest is of the value alone, so that differently named copies meet."""
    found = [("assign", *span) for span in _assigned(text)]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    for kind, pattern in _OTHERS.items():
        if any(mark in text for mark in _MARKS[kind]):
            found += [(kind, *m.span(), m[m.lastindex or 0]) for m in pattern.finditer(text)
                      if entropy(m[m.lastindex or 0]) > LEAST_ENTROPY]
    found += [("web_token", *span) for span in _web_tokens(text) if entropy(span[2]) > LEAST_ENTROPY]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [(kind, start, end, sha256(value.encode()).digest()) for kind, start, end, value in found]


def credentials(docs: DataFrame, repository: Column, owner: Column, key: str = "doc_id", text: str = "text",
                most_owners: int = MOST_OWNERS) -> DataFrame:
    """``(key, spans)`` for every row; each span has ``kind``, ``start``, ``end``, ``repositories``,
    ``owners`` and ``live``.

    ``live`` holds for values that at most ``most_owners`` owners have; it judges spans and drops
    none.  Rows with the same text count for one of their owners, the first by name.  A NULL
    repository or owner counts as one more.  NULL texts are empty.  Rows that repeat a key share
    their spans.
    """
    places = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                         F.struct(F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                                  F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                                  F.sha2(F.col(text), 256).alias("copy"), F.col(key).alias("key")).alias("place"))
    found = stored(find_spans(places, find_credentials, "kind: string, start: int, end: int, value: binary",
                              "place", "text"), "credentials")
    each = found.select("place.*", F.explode("spans").alias("s")).select("key", "repository", "owner", "copy", "s.*")
    documents = each.groupBy("value", "copy").agg(F.min(F.struct("owner", "repository")).alias("home"))
    # Documents of one repository are counted once before they meet.
    homes = documents.select("value", "home.*").distinct().groupBy("value", "owner") \
                .agg(F.count(F.lit(1)).alias("repositories")).groupBy("value") \
                .agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    kinds = F.array(*map(F.lit, KINDS))
    judged = each.join(homes, "value").withColumn("live", F.col("owners") <= most_owners) \
                 .withColumn("rank", F.array_position(kinds, F.col("kind")))
    spans = judged.groupBy("key").agg(F.array_sort(F.collect_set(
        F.struct("start", "rank", "kind", "end", "repositories", "owners", "live"))).alias("found"))
    rows = found.select(F.col("place.key").alias("row_key"))
    return rows.join(spans, F.col("row_key").eqNullSafe(F.col("key")), "left").select(
        F.col("row_key").alias(key),
        F.transform(F.coalesce("found", F.array()), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            s["repositories"].alias("repositories"), s["owners"].alias("owners"), s["live"].alias("live"))).alias("spans"))
