"""Source profiling before any cleaning: spellings, blanks and date masks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import text as T
from martkit.functions.numeric import share_pct
from martkit.functions.sql import col


def fold(c: Column) -> Column:
    """Case- and accent-insensitive form of a column (see martkit.functions.text)."""
    return F.regexp_replace(F.translate(F.upper(c), T.ACCENTED, T.UNACCENTED), r"\p{M}+", "")


def _long_form(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) pairs for ``cols``, one per cell."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ]))
    return df.select(pairs.alias("_p")).select("_p.column_name", "_p.value")


def spelling_profile(df: DataFrame, cols: Sequence[str],
                     folder: Callable[[Column], Column] = fold) -> DataFrame:
    """Per column, distinct non-NULL values byte for byte and after ``folder``.

    Values are first reduced to distinct (column, value) pairs with a map-side
    combined aggregate, so a hot value costs nothing extra and the two distinct
    counts run over the small distinct set instead of multiplying the input.
    """
    distinct = _long_form(df, cols).where(F.col("value").isNotNull()).distinct()
    out = distinct.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_exact"),
        F.count_distinct(folder(F.col("value"))).alias("distinct_folded"))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    present = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (present.join(out, "column_name", "left")
            .select("column_name",
                    F.coalesce("distinct_exact", F.lit(0)).cast("long").alias("distinct_exact"),
                    F.coalesce("distinct_folded", F.lit(0)).cast("long").alias("distinct_folded"))
            .orderBy(order))


def approx_spelling_profile(df: DataFrame, cols: Sequence[str], rsd: float = 0.01,
                            folder: Callable[[Column], Column] = fold) -> DataFrame:
    """:func:`spelling_profile` with HyperLogLog++ sketches: one pass, no distinct
    set is ever built, and only fixed-size sketches cross the shuffle."""
    pairs = _long_form(df, cols)
    return df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string").join(
        pairs.groupBy("column_name").agg(
            F.approx_count_distinct("value", rsd).alias("distinct_exact"),
            F.approx_count_distinct(folder(F.col("value")), rsd).alias("distinct_folded")),
        "column_name", "left").select(
        "column_name",
        F.coalesce("distinct_exact", F.lit(0)).cast("long").alias("distinct_exact"),
        F.coalesce("distinct_folded", F.lit(0)).cast("long").alias("distinct_folded"))


def blank_profile(df: DataFrame, cols: Sequence[str] | None = None,
                  tokens: Sequence[str] = ("", "-")) -> DataFrame:
    """Per column: rows, blank or placeholder cells and their percentage, in one
    aggregate over the table followed by an unpivot of a single row."""
    cols = list(cols or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.expr(f"count_if({T.blank_or_placeholder(f'`{c}`', tokens)})").alias(f"_b{i}")
                      for i, c in enumerate(cols)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_b{i}").alias("blanks"))
        for i, c in enumerate(cols)]))
    return counts.select(F.col("_rows").alias("rows"), rows.alias("_r")).select(
        "_r.column_name", F.col("rows").cast("long").alias("rows"),
        F.col("_r.blanks").cast("long").alias("blanks"),
        share_pct(F.col("_r.blanks"), F.col("rows")).alias("pct_blank"))


def date_mask_audit(df: DataFrame, column: str,
                    first: Callable[[str], str],
                    second: Callable[[str], str]) -> DataFrame:
    """How many values each of two parsers (SQL text builders) reads, how many
    both read differently, and how many neither reads, in one aggregate."""
    a, b = col(first(f"`{column}`")), col(second(f"`{column}`"))
    return df.select(a.alias("_a"), b.alias("_b")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_a").alias("month_first"),
        F.count("_b").alias("day_first"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()
                   & (F.col("_a") != F.col("_b"))).alias("both_disagree"),
        F.count_if(F.col("_a").isNull() & F.col("_b").isNull()).alias("neither"),
    ).select(*[F.col(c).cast("long") for c in
               ("rows", "month_first", "day_first", "both_disagree", "neither")])


def unmatched_values(df: DataFrame, value: Column, dim: DataFrame, dim_col: str,
                     raw: Column | None = None) -> DataFrame:
    """Cleaned values absent from a dimension column, with row counts and the
    binary-smallest raw spelling: the worklist for new aliases."""
    raw = raw if raw is not None else value
    counted = df.select(value.alias("cleaned_name"), raw.alias("_raw")) \
        .where(F.col("cleaned_name").isNotNull()) \
        .groupBy("cleaned_name").agg(F.count(F.lit(1)).alias("orders"),
                                     F.min("_raw").alias("raw_example"))
    keys = dim.select(F.col(dim_col).alias("cleaned_name")).where(F.col("cleaned_name").isNotNull())
    return counted.join(keys, "cleaned_name", "left_anti") \
        .select("cleaned_name", F.col("orders").cast("long"), "raw_example")
