"""Cleansing operators over whole tables.  Each takes a DataFrame and column
names, returns a DataFrame, and adds one projection of built-in expressions
(see :mod:`martkit.functions`), so any number of them fuse into one stage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import parse as P
from martkit.functions import text as T
from martkit.functions.sql import as_, lit, name


def _replace(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions, keeping column order."""
    return df.selectExpr(*[as_(exprs[c], c) if c in exprs else name(c) for c in df.columns])


def null_placeholders(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = ("", "-")) -> DataFrame:
    """Trim the columns and turn the placeholder ``tokens`` into NULL."""
    return _replace(df, {c: f"CASE WHEN trim({name(c)}) IN ({', '.join(lit(t) for t in tokens)}) "
                            f"THEN NULL ELSE trim({name(c)}) END" for c in cols})


def parse_dates(df: DataFrame, masks_by_col: Mapping[str, str]) -> DataFrame:
    """Read text columns as dates or timestamps; masks are ``'us_timestamp'``
    (``M/d/yyyy h:m AM``), ``'us_timestamp_day_first'``, ``'iso_date'``
    (``yyyy-MM-dd``) or ``'iso_timestamp'`` (``yyyy-MM-dd HH:mm:ss``)."""
    readers = {"us_timestamp": P.us_timestamp,
               "us_timestamp_day_first": lambda x: P.us_timestamp(x, day_first=True),
               "iso_date": P.iso_date, "iso_timestamp": P.iso_timestamp}
    return _replace(df, {c: readers[m](name(c)) for c, m in masks_by_col.items()})


def parse_money(df: DataFrame, cols: Sequence[str], symbol: str = "R$", dot: str = "decimal") -> DataFrame:
    """Read money text as ``decimal(15,2)`` (see :func:`martkit.functions.parse.money`)."""
    return _replace(df, {c: P.money(name(c), symbol, dot) for c in cols})


def parse_numbers(df: DataFrame, types_by_col: Mapping[str, str],
                  thousands_cols: Sequence[str] = ()) -> DataFrame:
    """Read whole numbers (``int``, ``bigint``) or dot decimals (``decimal(p,s)``);
    columns in ``thousands_cols`` are dot-grouped integers (``148.000``)."""
    exprs = {}
    for c, t in types_by_col.items():
        if t.startswith("decimal"):
            p, s = (int(v) for v in t[t.index("(") + 1:t.index(")")].split(","))
            exprs[c] = P.decimal(name(c), p, s)
        elif c in thousands_cols:
            exprs[c] = P.grouped_integer(name(c), t)
        else:
            exprs[c] = P.integer(name(c), t)
    return _replace(df, exprs)


def standardize_flags(df: DataFrame, col: str, value_sets: Sequence[tuple[str, Sequence[str]]],
                      default: str) -> DataFrame:
    """Label a column by exact membership of its trimmed, folded value."""
    return _replace(df, {col: T.match_flag(name(col), value_sets, default)})


def classify_keywords(df: DataFrame, col: str, rules: Sequence[tuple], default: Sequence[str],
                      outputs: Sequence[str], trim: bool = False) -> DataFrame:
    """Add one column per label position: ordered keyword rules over the folded
    value, first match wins.  ``rules`` are ``(keyword, label, ...)`` tuples."""
    x = T.trim_spaces(name(col)) if trim else name(col)
    folded = T.fold(x)
    return df.selectExpr("*", *[as_(T.classify_keywords(folded, rules, default[i], i), out)
                                for i, out in enumerate(outputs)])


def canonicalize_names(df: DataFrame, col: str, strip: Sequence[str] = ("/SC",),
                       aliases: DataFrame | None = None, alias_col: str = "alias_name",
                       canonical_col: str = "canonical_name", out: str | None = None) -> DataFrame:
    """Fold, strip tokens, collapse spaces and trim a name, then replace it by its
    canonical form when it is an alias.  The alias map is joined on the cleaned
    name (broadcast only behind the row bound of :mod:`martkit.operators.joins`)."""
    from martkit.operators.joins import prepare_lookup

    out = out or col
    cleaned = df.selectExpr("*", as_(T.clean_name(name(col), strip), "_clean"))
    if aliases is not None:
        table = prepare_lookup(aliases.where(F.col(alias_col).isNotNull()), alias_col, canonical_col)
        joined = cleaned.join(table, cleaned["_clean"] == table["_lk"], "left")
        cleaned = joined.withColumn("_clean", F.coalesce("_lv", "_clean")).drop("_lk", "_lv")
    if out in cleaned.columns:
        cleaned = cleaned.drop(out)
    return cleaned.withColumnRenamed("_clean", out)


def distinct_spellings(df: DataFrame, col: str) -> DataFrame:
    """One row per case- and accent-insensitive value with its binary-smallest raw
    spelling and line count; a keys-only hash aggregate runs first."""
    pairs = df.where(F.col(col).isNotNull()) \
        .groupBy(F.expr(T.fold(name(col))).alias("folded"), F.col(col).alias("raw")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("folded").agg(F.min_by("raw", "raw").alias("raw"), F.sum("n").alias("lines"))


def band_values(df: DataFrame, col: str, bands: Sequence[tuple[str, float | None]],
                default: str, out: str) -> DataFrame:
    """Label numeric ranges: ``bands`` are ``(label, inclusive upper bound)`` in
    ascending order, the last bound ``None`` for no limit; NULL gets ``default``."""
    whens = " ".join(f"WHEN {name(col)} <= {hi} THEN {lit(label)}" if hi is not None
                     else f"WHEN {name(col)} IS NOT NULL THEN {lit(label)}" for label, hi in bands)
    return df.selectExpr("*", as_(f"CASE {whens} ELSE {lit(default)} END", out))


def add_date_keys(df: DataFrame, roles: Mapping[str, str], missing: int = -1) -> DataFrame:
    """One ``yyyyMMdd`` integer key per date role (``{key_column: date_column}``),
    computed without a join; a NULL date gets ``missing``."""
    return df.selectExpr("*", *[as_(f"CAST({P.date_key(name(d), missing)} AS int)", k)
                                for k, d in roles.items()])
