"""Exact duplicates by distributed most-significant-digit radix partitioning.

A text is read as a string of bytes preceded by its length.  Documents start in one
group; each pass splits every group by the next bytes.  Groups of one document leave
at once, groups whose texts have ended are duplicates, and only the others go on, with
wider and wider pieces, so the number of passes is logarithmic in the longest text.
Texts are compared byte by byte, never by a digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.sieve import sifted, table
from martkit.llm.storage import decided, stored

FIRST_BYTES = 48
LATER_BYTES = 2048
GROWTH = 8


def _split(rows: DataFrame, cell: list[str]) -> DataFrame:
    """Rows of the cells that hold several documents, with the cell's size and largest id.

    The cells are counted with partial aggregation and joined back, so that a cell with a
    large share of all rows is spread over tasks.
    """
    cells = (rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("size"), F.max("id").alias("head"))
                 .filter("size > 1"))
    return rows.join(cells, cell)


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``(key, keep_id, group_size)`` per document whose text occurs more than once.

    ``keep_id`` is the group's largest key.  NULL texts count as empty.  Rows without a key
    take no part.  Every other row counts, also one that repeats a key; a key that stands on
    several texts is reported with the group whose ``keep_id`` is largest.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    docs = docs.select(F.col(key).alias("id"), body.alias("body")).filter("id IS NOT NULL")
    first = docs.select("id", F.octet_length("body").alias("length"),
                        F.substring("body", 1, FIRST_BYTES).alias("piece"))
    alike = stored(_split(first, ["length", "piece"]), "exact")
    ended = [alike.filter(F.col("length") <= FIRST_BYTES).select("id", "head", "size")]

    left = alike.filter(F.col("length") > FIRST_BYTES) \
                .select("id", "length", "piece", F.col("head").alias("group")).distinct()
    # Texts known to be single are left out before the others are shuffled.
    going_on = sifted(docs, F.xxhash64("id"), table(left.select(F.xxhash64("id").alias("hash")), "hash"))
    rest = going_on.withColumns({"length": F.octet_length("body"), "piece": F.substring("body", 1, FIRST_BYTES)}) \
                   .filter(F.col("length") > FIRST_BYTES).join(left, ["id", "length", "piece"]) \
                   .select("id", "length", "group", F.expr(f"substring(body, {FIRST_BYTES + 1})").alias("rest"))
    done, width = FIRST_BYTES, LATER_BYTES
    rest = stored(rest, "exact")
    while not rest.isEmpty():
        rows = rest.withColumn("piece", F.substring("rest", 1, width))
        alike = _split(rows, ["group", "length", "piece"])
        done += width
        alike = stored(alike.select("id", "length", "head", "size",
                                    F.expr(f"substring(rest, {width + 1})").alias("rest")), "exact")
        ended.append(alike.filter(F.col("length") <= done).select("id", "head", "size"))
        rest = alike.filter(F.col("length") > done).select("id", "length", F.col("head").alias("group"), "rest")
        width *= GROWTH
    groups = ended[0]
    for more in ended[1:]:
        groups = groups.unionByName(more)
    best = groups.groupBy("id").agg(F.max(F.struct("head", "size")).alias("best"))
    return best.select(F.col("id").alias(key), F.col("best.head").alias("keep_id"),
                       F.col("best.size").alias("group_size"))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text equals that of a row with a larger key.

    Rows without a key stay.  Rows that repeat the kept key stay too.
    """
    groups = duplicate_groups(docs, key, text).select(key, F.col("keep_id").alias("_keep_id"))
    kept = decided(docs, groups, key)
    return kept.filter(F.col("_keep_id").isNull() | (F.col("_keep_id") == F.col(key))).drop("_keep_id")
