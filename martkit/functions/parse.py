"""Tolerant parsers for text cells, as Spark SQL expressions.  Each yields NULL
for anything it cannot read and never raises, so ANSI mode can stay on.  Shapes
are checked with a regular expression first, then values are built from their
parts, which makes the result independent of the session time zone and of
lenient casts.  Inputs and outputs are SQL text."""

from __future__ import annotations

from martkit.functions.sql import lit

US_TIMESTAMP = r"^ *(\d{1,2})/(\d{1,2})/(\d{4}) +(\d{1,2}):(\d{1,2}) *([AaPp][Mm]) *$"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
DAY_FIRST_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"
ISO_TIMESTAMP = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"
INTEGER = r"^[+-]?\d+$"
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

#: Amount text that reads as cents under the shipped rule but as thousands under
#: the documented one: optional minus, 1-3 digits, then groups of ``.ddd``.
AMBIGUOUS_AMOUNT = r"^-?\d{1,3}(\.\d{3})+$"


def _part(x: str, pattern: str, i: int, dtype: str = "int") -> str:
    return f"try_cast(regexp_extract({x}, {lit(pattern)}, {i}) AS {dtype})"


def us_timestamp(x: str, day_first: bool = False) -> str:
    """``M/d/yyyy h:m AM`` on a 12-hour clock as ``timestamp_ntz``.

    Leading zeros are optional, AM/PM may be in any case and surrounding spaces
    are ignored.  Impossible dates (``02/30``) and hours outside 1-12 give NULL.
    With ``day_first`` the first two fields are read as day and month.
    """
    first, second = _part(x, US_TIMESTAMP, 1), _part(x, US_TIMESTAMP, 2)
    month, day = (second, first) if day_first else (first, second)
    hour12 = _part(x, US_TIMESTAMP, 4)
    pm = f"upper(regexp_extract({x}, {lit(US_TIMESTAMP)}, 6)) = 'PM'"
    hour = f"({hour12} % 12 + CASE WHEN {pm} THEN 12 ELSE 0 END)"
    ts = (f"try_make_timestamp_ntz({_part(x, US_TIMESTAMP, 3)}, {month}, {day}, {hour}, "
          f"{_part(x, US_TIMESTAMP, 5)}, 0)")
    return f"CASE WHEN {x} RLIKE {lit(US_TIMESTAMP)} AND {hour12} BETWEEN 1 AND 12 THEN {ts} END"


def iso_date(x: str) -> str:
    """A trimmed ``yyyy-MM-dd`` text as a date; blank or invalid gives NULL."""
    t = f"trim({x})"
    parts = [_part(t, ISO_DATE, i) for i in (1, 2, 3)]
    return (f"CASE WHEN {t} RLIKE {lit(ISO_DATE)} THEN "
            f"to_date(try_make_timestamp_ntz({parts[0]}, {parts[1]}, {parts[2]}, 0, 0, 0)) END")


def day_first_date(x: str) -> str:
    """A trimmed ``dd/MM/yyyy`` text as a date; blank or invalid gives NULL."""
    t = f"trim({x})"
    day, month, year = (_part(t, DAY_FIRST_DATE, i) for i in (1, 2, 3))
    return f"CASE WHEN {t} RLIKE {lit(DAY_FIRST_DATE)} THEN to_date(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)) END"


def iso_timestamp(x: str) -> str:
    """A trimmed ``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; invalid gives NULL."""
    t = f"trim({x})"
    p = [_part(t, ISO_TIMESTAMP, i) for i in range(1, 7)]
    return f"CASE WHEN {t} RLIKE {lit(ISO_TIMESTAMP)} THEN try_make_timestamp_ntz({', '.join(p)}) END"


def integer(x: str, dtype: str = "int") -> str:
    """Trimmed text read as a whole number with optional sign; else NULL."""
    t = f"trim({x})"
    return f"CASE WHEN {t} RLIKE {lit(INTEGER)} THEN try_cast({t} AS {dtype}) END"


def grouped_integer(x: str, dtype: str = "int") -> str:
    """Dot-grouped whole number (``148.000`` is 148000): dots deleted, then
    :func:`integer`."""
    return integer(f"replace(trim({x}), '.', '')", dtype)


def decimal(x: str, precision: int = 6, scale: int = 4) -> str:
    """Trimmed dot-decimal text as ``decimal(precision, scale)``, rounded half up."""
    t = f"trim({x})"
    return f"CASE WHEN {t} RLIKE {lit(DECIMAL)} THEN try_cast({t} AS decimal({precision},{scale})) END"


def money_text(x: str, symbol: str = "R$") -> str:
    """The money cell with every currency symbol and ASCII space deleted."""
    return f"replace(replace({x}, {lit(symbol)}, ''), ' ', '')"


def money(x: str, symbol: str = "R$", dot: str = "decimal") -> str:
    """Money text as ``decimal(15,2)``, rounded half up to cents.

    The symbol and spaces are deleted; ``''`` and ``'-'`` are NULL.  With a comma,
    dots are thousands marks and the comma is the decimal mark.  Without one the
    text is read as it is, so ``1.200`` is 1.20.  ``dot='thousands'`` instead reads
    ``1.200`` and ``12.345.678`` (groups of exactly three digits) as grouped integers.
    """
    s = money_text(x, symbol)
    plain = s
    if dot == "thousands":
        plain = f"CASE WHEN {s} RLIKE {lit(AMBIGUOUS_AMOUNT)} THEN replace({s}, '.', '') ELSE {s} END"
    text = f"(CASE WHEN contains({s}, ',') THEN replace(replace({s}, '.', ''), ',', '.') ELSE {plain} END)"
    # The cast from text rounds once; rounding to more places first could round up twice.
    return f"CASE WHEN {s} NOT IN ('', '-') AND {text} RLIKE {lit(DECIMAL)} THEN try_cast({text} AS decimal(15,2)) END"


def date_key(d: str, missing: int | None = -1) -> str:
    """``yyyyMMdd`` of a date or timestamp as an int, ``missing`` when NULL."""
    key = f"(year({d}) * 10000 + month({d}) * 100 + dayofmonth({d}))"
    return key if missing is None else f"coalesce({key}, {missing})"
