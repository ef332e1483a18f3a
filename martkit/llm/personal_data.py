"""Personal data in texts: patterns propose spans, checksums confirm them, context decides.

Every search is linear in the text, however long its runs of letters or digits are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame

from martkit.llm.spans import Span, find_spans

#: Kinds in the order in which spans are reported.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "local_phone")
#: Characters before and after a span in which its context words count.
CONTEXT = 40
#: Spans of a kind without a checksum need this score.
LEAST_SCORE = 0.6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
#: Characters of an IBAN by the country code it starts with.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
#: What follows the check digits, by length; for other country codes, as far as the groups go.
_IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
                            + "(?![A-Za-z0-9])") for n in set(_IBAN_LENGTHS.values())}
_IBAN_REST[None] = re.compile(r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_WORDS = {
    "email": "mail e-mail email contact write",
    "ip": "ip address host server client login",
    "card": "card visa mastercard amex credit debit payment",
    "phone": "phone tel telephone mobile cell call fax whatsapp",
    "iban": "iban account bank transfer",
    "national_id": "ssn social security",
    "local_phone": "phone tel telephone mobile cell call fax whatsapp",
}
_CONTEXT = {kind: re.compile(rf"\b(?:{'|'.join(words.split())})\b", re.I) for kind, words in _WORDS.items()}
#: Score by pattern and validator alone.
_ALONE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.4, "local_phone": 0.4}


def luhn(digits: str) -> bool:
    """Whether a number passes the checksum of payment cards."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number passes the checksum of IBANs."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """A match can only end its first part at an ``@``, so the search goes from one to the next."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers with dots between, taken one after another from longer chains."""
    for chain in _DOTTED.finditer(text):
        if chain[0].count(".") < 3:
            continue
        parts, at = chain[0].split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in four):
                yield at, end
            at = end + 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """IBANs of the length that their country prescribes, whatever words or numbers follow."""
    at = 0
    while first := _IBAN.search(text, at):
        at = first.end()
        rest = _IBAN_REST[_IBAN_LENGTHS.get(first[1])].match(text, at)
        if rest and 15 <= len(a := (first[0] + rest[0]).replace(" ", "")) <= 34 and mod97(a):
            at = rest.end()
            yield first.start(), at


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *s) for s in _emails(text))
    if not re.search("[0-9]", text):
        return
    yield from (("ip", *s) for s in _addresses(text))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    yield from (("iban", *s) for s in _accounts(text))
    yield from (("national_id", *m.span()) for m in _NATIONAL_ID.finditer(text))
    yield from (("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text))


def _overlaps(spans: list[Span], start: int, end: int) -> bool:
    """Whether one of ``spans``, which are sorted and apart, shares a character with ``start`` to ``end``."""
    at = bisect_left(spans, end, key=lambda s: s[1])
    return at > 0 and spans[at - 1][2] > start


def find_personal_data(text: str) -> list[Span]:
    """``(kind, start, end, score)`` by kind and start, in code points, end exclusive.

    E-mail and IP addresses, card and international phone numbers are reported whenever their
    pattern and validator hold.  The other kinds also need the score, which context words
    within CONTEXT characters raise; they give way to spans found before that they overlap.
    """
    found: dict[str, list[Span]] = {}
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]
        score = min(1.0, _ALONE[kind] + 0.3 * bool(_CONTEXT[kind].search(near)))
        sure = kind in KINDS[:4]
        if sure or score >= LEAST_SCORE and not any(_overlaps(spans, start, end) for spans in found.values()):
            found.setdefault(kind, []).append((kind, start, end, score))
    return list(chain(*found.values()))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, spans)`` for every row, see :func:`find_personal_data`.

    NULL texts are empty.  Every row gives a row, so those that repeat a key do too.
    """
    return find_spans(docs, find_personal_data, "kind: string, start: int, end: int, score: double", key, text)
