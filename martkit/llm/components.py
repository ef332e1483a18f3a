"""Connected components by alternating star contraction, without a step on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import stored


def _towards_least(pairs: DataFrame) -> DataFrame:
    """Each ``(u, v)`` with ``m``, the least of u and all that stand with it.

    The minima are combined before they are shuffled, and joined back, so a hub is spread out.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the links ``(a, b)``, with the least id reachable.

    Ids without a link to another id do not appear; NULL and repeated links change nothing.
    """
    stars = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
                 .filter("a IS NOT NULL AND b IS NOT NULL AND a != b").distinct()
    stars, before = stored(stars, "links"), None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = mark
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _towards_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        found = _towards_least(larger)
        smaller = found.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
                       .unionByName(found.select("u", F.col("m").alias("v"))).distinct()
        stars = stored(smaller, "links")
