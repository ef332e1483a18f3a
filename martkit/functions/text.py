"""Text folding and rule-based labelling, as Spark SQL expressions.

The source system compares text ignoring case and accents.  Spark compares bytes,
so every comparison that must ignore case and accents goes through :func:`fold`:
upper case, then canonical decomposition with the combining marks dropped.  Spark
has no Unicode normalisation function, so the decomposition of precomposed
letters is applied with ``translate`` from a table derived from ``unicodedata``
(rule below), and already-decomposed text loses its marks through ``\\p{M}``.

Every function takes SQL text for its input (a column name or an expression)
and returns SQL text; wrap with :func:`martkit.functions.sql.col` for a Column.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from martkit.functions.sql import lit

def _accent_table() -> tuple[str, str]:
    """Pairs (letter, base letter) for every letter whose canonical decomposition
    is one base character followed only by combining marks."""
    src, dst = [], []
    for ch in map(chr, range(0xC0, 0x110000)):
        if not unicodedata.decomposition(ch):
            continue
        parts = unicodedata.normalize("NFD", ch)
        base = [c for c in parts if not unicodedata.category(c).startswith("M")]
        if len(parts) > 1 and len(base) == 1 and base[0] != ch:
            src.append(ch)
            dst.append(base[0])
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def fold(x: str) -> str:
    """Upper case with accents removed; spaces are kept (no trimming)."""
    return (f"regexp_replace(translate(upper({x}), {lit(ACCENTED)}, {lit(UNACCENTED)}), "
            f"{lit(r'\p{M}+')}, '')")


def trim_spaces(x: str) -> str:
    """Strip leading and trailing ASCII spaces (other whitespace is kept)."""
    return f"trim({x})"


def blank_or_placeholder(x: str, tokens: Sequence[str] = ("", "-")) -> str:
    """True when the cell is NULL or, once trimmed, one of ``tokens``."""
    return f"({x} IS NULL OR trim({x}) IN ({', '.join(lit(t) for t in tokens)}))"


def match_flag(x: str, value_sets: Sequence[tuple[str, Sequence[str]]], default: str) -> str:
    """Label a trimmed, folded value by exact membership in ordered value sets."""
    key = fold(trim_spaces(x))
    whens = " ".join(f"WHEN {key} IN ({', '.join(lit(v) for v in values)}) THEN {lit(label)}"
                     for label, values in value_sets)
    return f"CASE {whens} ELSE {lit(default)} END"


def classify_keywords(folded: str, rules: Sequence[tuple], default: str, position: int = 0) -> str:
    """Label at ``position`` of the first rule ``(keyword, label, ...)`` whose
    keyword the folded text contains; ``default`` when none (or NULL text)."""
    whens = " ".join(f"WHEN contains({folded}, {lit(rule[0])}) THEN {lit(rule[1 + position])}"
                     for rule in rules)
    return f"CASE {whens} ELSE {lit(default)} END"


def clean_name(x: str, strip: Sequence[str] = ("/SC",)) -> str:
    """Match form of a store name: fold, delete each ``strip`` token, collapse runs
    of ASCII spaces, trim; an empty result is NULL.  Non-ASCII spaces stay."""
    out = fold(x)
    for token in strip:
        out = f"replace({out}, {lit(token)}, '')"
    return f"nullif(trim(regexp_replace({out}, ' +', ' ')), '')"
