"""What each of several document filters removes, for every order in which they could run.

The filters that have run form a state, and a state with one filter more is the end of an edge:
the lattice of subsets.  How many documents an edge removes follows from how many documents fail
which filters, so the corpus is read once, however many orders there are.  Path counting forwards
and backwards tells how many orders use each edge; weighted with it, the removals of a filter's
edges add up to its Shapley value, and an order's steps are the edges along its path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Figures of an edge, by what a document has to do with it: ``late`` if an earlier filter took it.
KEPT, HERE, LATE = "failed & (state | bit) = 0", "failed & state = 0 AND failed & bit > 0", "failed & state > 0 AND failed & bit > 0"


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, repetitive, loud, or with marks of markup."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failures(docs: DataFrame, filters: Mapping[str, Column], key: str = "doc_id", text: str = "text",
             keep: Sequence[str] = ()) -> DataFrame:
    """``(key, *keep, failed)``: a bit for each of ``filters`` that the row fails, in their order, and
    after them one bit for texts that a row with a smaller key has too.

    NULL texts count as empty.  Rows that repeat a key and a text are judged alike; a row without a
    key comes after all others of its text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    judged = stored(docs.select(F.col(key).alias("key"), *keep, F.sha2(body, 256).alias("digest"), bits.alias("failed")), "judged")
    first = judged.groupBy("digest").agg(F.min("key").alias("first")).withColumnRenamed("digest", "of")
    # Joined on the key as well, so a text with very many copies is no hot key.
    met = judged.join(first, F.col("key").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("of")), "left")
    copy = F.when(F.col("of").isNull(), 1 << len(filters)).otherwise(0)
    return met.select(F.col("key").alias(key), *keep, (F.col("failed") + copy).alias("failed"))


def edges(filters: int) -> list[tuple[int, int, int]]:
    """``(state, filter, orders)`` for each edge of the lattice: how many orders run the filter
    right after those of the state."""
    full = (1 << filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    ahead = {s: [i for i in range(filters) if not s >> i & 1] for s in range(full + 1)}
    for state in range(full + 1):
        for i in ahead[state]:
            reaching[state | 1 << i] += reaching[state]
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << i] for i in ahead[state])
    return [(s, i, reaching[s] * leaving[s | 1 << i]) for s in ahead for i in ahead[s]]


def _literal(rows: list[tuple], names: str) -> str:
    """SQL that gives each row of ``rows``."""
    return f"inline(array({', '.join(f'struct({', '.join(map(repr, r))})' for r in rows)})) AS ({names})"


def interactions(failed: DataFrame, names: Sequence[str], part: str, flags: Sequence[str] = ()) -> DataFrame:
    """For each value of ``part``, each order of the filters ``names`` and each step of it: documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail the filter but are gone),
    ``unique_fails`` (they fail no other), removed ones with each of the boolean ``flags``
    (``<flag>_lost``), and the filter's ``shapley``: what it removes, summed over all orders.

    ``failed`` has one row per document with the bits of the filters that it fails.  The number of
    orders grows as the factorial of ``names``, so these should be few.
    """
    cells = failed.groupBy(part, "failed", *flags).agg(F.count(F.lit(1)).alias("n"))
    count = lambda condition: F.coalesce(F.sum(F.expr(f"CASE WHEN {condition} THEN n END")), F.lit(0))
    at = cells.selectExpr("*", _literal(edges(len(names)), "state, filter, orders")) \
              .withColumn("bit", F.expr("shiftleft(1, filter)"))
    figures = at.groupBy(part, "state", "filter", "orders").agg(
        count(KEPT).alias("kept"), count(HERE).alias("removed"), count(LATE).alias("redundant"),
        count("failed = bit").alias("unique_fails"), *(count(f"{HERE} AND {flag}").alias(f"{flag}_lost") for flag in flags))
    figures = stored(figures, "edges")
    shapley = figures.groupBy(F.col(part).alias("of"), F.col("filter").alias("by")) \
                     .agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = [("".join(names[i] for i in order), step, sum(1 << i for i in order[:step - 1]), order[step - 1])
             for order in permutations(range(len(names))) for step in range(1, len(names) + 1)]
    steps = failed.sparkSession.range(1).selectExpr(_literal(steps, "filter_order, step, state, filter"))
    return figures.join(F.broadcast(steps), ["state", "filter"]) \
                  .join(shapley, F.col(part).eqNullSafe(F.col("of")) & (F.col("filter") == F.col("by"))) \
                  .select(part, "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                          *(f"{flag}_lost" for flag in flags), "shapley")


def audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """:func:`interactions` of :func:`text_filters` and a filter of copies, for each ``part``.

    ``labels`` marks documents with 1 in ``quality`` or ``toxic``; of several labels for one document
    any 1 counts.  A NULL part is an empty string.
    """
    filters = text_filters(F.coalesce(F.col(text), F.lit("")))
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias(text), F.coalesce(F.col(part), F.lit("")).alias("part"))
    marks = labels.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("marked")) \
                  .agg(*(F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False)).alias(f) for c, f in (("quality", "good"), ("toxic", "toxic"))))
    failed = failures(docs, filters, "id", text, ["part"]).join(marks, F.col("id") == F.col("marked"), "left") \
                                                          .select("part", "failed", *(F.coalesce(f, F.lit(False)).alias(f) for f in ("good", "toxic")))
    return interactions(failed, [*filters, "E"], "part", ["good", "toxic"])
