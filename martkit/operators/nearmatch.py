"""Exact near matching of strings by Levenshtein distance, without a cross join.

A string cut into ``k + 1`` pieces keeps at least one of them whole when at most ``k``
edits are made to it, and that piece moves by at most ``k`` characters.  So every target
is cut into pieces, every query offers the substrings that such a piece could have become,
and only pairs that agree on a piece, with lengths at most ``k`` apart, are measured with
the built-in ``levenshtein``.  No pair is missed: a target of fewer than ``k + 1``
characters has an empty piece, which every query of about its length offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(strings: DataFrame, text: str, k: int, shift: str = "0") -> DataFrame:
    """The piece ``_i`` that a string of ``_n`` characters has, read from ``text`` at ``shift``."""
    first, end = f"_n * _i div {k + 1}", f"_n * (_i + 1) div {k + 1}"
    return strings.where(f"{first} + {shift} >= 0 AND {end} + {shift} <= char_length({text})") \
        .selectExpr(text, "_n", "_i", f"substring({text}, int({first} + {shift} + 1), int({end} - {first})) AS _piece")


def nearest_within(queries: DataFrame, q_col: str, targets: DataFrame, t_col: str,
                   k: int = 2) -> DataFrame:
    """For each distinct ``q_col`` value: the smallest distance to any ``t_col``
    value if it is at most ``k`` (else NULL), how many distinct targets share it,
    and the target itself when it is the only one.

    Columns: ``q_col``, ``distance``, ``candidates``, ``suggestion``.
    """
    q = queries.select(F.col(q_col).alias("_q")).where(F.col("_q").isNotNull()).distinct()
    t = targets.select(F.col(t_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    lengths = q.selectExpr("_q", f"explode(sequence(greatest(char_length(_q) - {k}, 0), char_length(_q) + {k})) AS _n")
    shifted = lengths.selectExpr("*", f"explode(sequence(0, {k})) AS _i").selectExpr("*", f"explode(sequence(-{k}, {k})) AS _shift")
    pieces = t.selectExpr("_t", "char_length(_t) AS _n", f"explode(sequence(0, {k})) AS _i")
    pairs = _cut(shifted, "_q", k, "_shift").join(_cut(pieces, "_t", k), ["_n", "_i", "_piece"]) \
        .select("_q", "_t").distinct()
    scored = pairs.select("_q", "_t", F.levenshtein("_q", "_t", k).alias("_d")) \
                  .where(F.col("_d") >= 0)
    best = scored.groupBy("_q").agg(F.min(F.struct("_d", "_t")).alias("_m"),
                                    F.min("_d").alias("_dmin"))
    at_best = scored.join(best.select("_q", "_dmin"), "_q") \
        .where(F.col("_d") == F.col("_dmin")) \
        .groupBy("_q").agg(F.count(F.lit(1)).alias("_c"), F.min("_t").alias("_only"))
    return (q.join(at_best, "_q", "left").join(best.select("_q", "_dmin"), "_q", "left")
            .select(F.col("_q").alias(q_col),
                    F.col("_dmin").cast("int").alias("distance"),
                    F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("candidates"),
                    F.when(F.col("_c") == 1, F.col("_only")).alias("suggestion")))
