"""Aggregation helpers that keep sums and counts exact, so means and shares can
be combined across levels (store -> band -> network) without averaging averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.numeric import mean_of


def sum_count(cols: Sequence[str]) -> list[Column]:
    """``s_<c>`` = exact sum and ``n_<c>`` = non-NULL count of each column."""
    out = []
    for c in cols:
        out += [F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"n_{c}")]
    return out


def resum(cols: Sequence[str]) -> list[Column]:
    """Re-aggregate :func:`sum_count` outputs at a coarser level."""
    out = []
    for c in cols:
        out += [F.sum(f"s_{c}").alias(f"s_{c}"), F.sum(f"n_{c}").alias(f"n_{c}")]
    return out


def means(cols: Sequence[str], prefix: str = "avg_") -> list[Column]:
    """Rounded means from :func:`sum_count` columns; NULL where the count is 0."""
    return [mean_of(F.col(f"s_{c}"), F.col(f"n_{c}")).alias(f"{prefix}{c}") for c in cols]


def unpivot_row(df: DataFrame, label: str, items: Sequence[tuple[str, Sequence[Column]]],
                names: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per item: ``label`` plus ``names`` fields."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(item).alias(label), *[v.alias(n) for v, n in zip(values, names)])
        for item, values in items]))
    return df.select(rows.alias("_r")).select(f"_r.{label}", *[f"_r.{n}" for n in names])
