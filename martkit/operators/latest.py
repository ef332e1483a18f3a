"""Latest reported value per key and column, for late and out-of-order extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A (report time, date) pair is packed into one long: whole seconds since
# 1970-01-01 of the report time, times 10**7, plus the date's day number shifted
# to be non-negative.  Years 0001-9999 fit, and the packed order is the pair's
# order, so ``max`` of the long picks the latest report and, on a tie, the
# latest date.  A long is a fixed-width aggregation buffer, so Spark plans a
# hash aggregate with map-side combining instead of a sort-based one.
_DAY_SLOTS = 10 ** 7
_DAY_SHIFT = 5 * 10 ** 6


def _seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a timestamp_ntz, with no time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def pack(at: Column, day: Column) -> Column:
    days = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") + _DAY_SHIFT
    return _seconds(at) * _DAY_SLOTS + days


def unpack_date(packed: Column) -> Column:
    days = F.pmod(packed, F.lit(_DAY_SLOTS)) - _DAY_SHIFT
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def latest_reported(df: DataFrame, key: Column, at: Column, values: Sequence[tuple[str, Column]],
                    key_name: str = "key", at_name: str = "last_at") -> DataFrame:
    """One row per ``key``.  For each ``(name, date value)`` separately: the value
    of the line with the latest ``at`` among lines where the value is not NULL
    (ties on ``at`` go to the latest date); NULL if no line reports it.
    ``at_name`` is the latest ``at``.  Lines with a NULL ``at`` are ignored.

    Every output is a max, so the result does not depend on line order or
    repeats, and the aggregate combines map-side: a key with very many lines
    still sends one partial row per task across the shuffle.
    """
    base = df.select(key.alias(key_name), at.alias("_at"),
                     *[v.alias(f"_v{i}") for i, (_, v) in enumerate(values)]) \
             .where(F.col("_at").isNotNull())
    aggs = [F.max(F.when(F.col(f"_v{i}").isNotNull(), pack(F.col("_at"), F.col(f"_v{i}"))))
            .alias(f"_m{i}") for i in range(len(values))]
    out = base.groupBy(key_name).agg(*aggs, F.max("_at").alias(at_name))
    return out.select(key_name, *[unpack_date(F.col(f"_m{i}")).alias(name)
                                  for i, (name, _) in enumerate(values)], at_name)
