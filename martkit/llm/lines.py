"""Repeated runs of lines, found by prefix doubling and deleted from all but their first place.

The corpus is read as one sequence of lines.  Every position gets a rank for the run of 1, 2,
4, ... lines that starts there; positions of equal rank are an interval of the suffix array
with that longest common prefix.  The rank of twice as many lines comes from the ranks of the
two halves.  The rank is the interval's first position, so no global sort is needed, and
positions whose run stands nowhere else leave at once.  A run that is long enough and stands
earlier in the corpus is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.storage import decided, stored

#: Runs of fewer words are left alone.
LEAST_WORDS = 50


def _repeated(rows: DataFrame, run: list[str]) -> DataFrame:
    """Rows whose run occurs more than once, with ``rank``: the first position where it does."""
    place = F.struct("doc", "seq")
    ranks = rows.groupBy(*run).agg(F.min(place).alias("rank"), F.max(place).alias("last")).filter("rank < last").drop("last")
    return rows.join(ranks, run)


def _lengths(words: Column, least: int) -> Column:
    """How many of the leading items of an array of word counts it takes to reach ``least``; NULL if all do not."""
    state = F.aggregate(words, F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("n")),
                        lambda a, w: F.when(a["sum"] >= least, a).otherwise(
                            F.struct((a["sum"] + w).alias("sum"), (a["n"] + 1).alias("n"))))
    return F.when(state["sum"] >= least, state["n"])


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``(key, at, line)``: every line (its number from 0, its digest) inside a run of lines of at
    least ``least_words`` words that also stands earlier, in the order of keys and lines.

    Lines without words are passed over: they neither break a run nor are deleted.
    """
    numbered = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    filled = F.filter(numbered, lambda s: F.trim(F.translate(s["line"], "\t\r", "  ")) != "")
    rows = docs.select(F.col(key).alias("doc"), F.posexplode(filled).alias("seq", "s")).filter("doc IS NOT NULL") \
               .select("doc", "seq", "s.at", F.unhex(F.md5("s.line")).alias("line"),
                       F.size(F.split(F.trim("s.line"), " +")).alias("words"))
    single = stored(_repeated(stored(rows, "lines"), ["line"]).dropDuplicates(["doc", "seq"]), "ranks")

    # Minimal runs that are long enough, from each line onwards and backwards: together they
    # cover every longer run.
    order = Window.partitionBy("doc", "block").orderBy("seq")
    blocks = single.withColumn("block", F.col("seq") - F.row_number().over(Window.partitionBy("doc").orderBy("seq")))
    reach = blocks.select("doc", "seq", *(
        _lengths(words, least_words).alias(name) for name, words in (
            ("onward", F.collect_list("words").over(order.rowsBetween(0, least_words - 1))),
            ("back", F.reverse(F.collect_list("words").over(order.rowsBetween(1 - least_words, 0)))))))
    runs = reach.select("doc", F.explode(F.array(
        F.struct("seq", F.col("onward").alias("length")),
        F.struct((F.col("seq") - F.col("back") + 1).alias("seq"), F.col("back").alias("length")))).alias("r")) \
        .select("doc", "r.*").filter("length IS NOT NULL").distinct()
    runs = stored(runs.withColumn("level", F.floor(F.log2("length")).cast("int")), "runs")

    ranks, found, level = single.select("doc", "seq", "rank"), None, 0
    while True:
        width = 1 << level
        here = runs.filter(F.col("level") == level)
        ends = ranks.select("doc", F.col("seq").alias("tail"), F.col("rank").alias("tail_rank"))
        whole = here.join(ranks.withColumnRenamed("rank", "head_rank"), ["doc", "seq"]) \
                    .withColumn("tail", F.col("seq") + F.col("length") - width).join(ends, ["doc", "tail"])
        later = _repeated(whole, ["head_rank", "tail_rank", "length"]).filter(F.struct("doc", "seq") > F.col("rank")) \
            .select("doc", "seq", "length")
        found = later if found is None else found.unionByName(later)
        if 2 * width > least_words:
            break
        half = ranks.select("doc", (F.col("seq") - width).alias("seq"), F.col("rank").alias("next"))
        pairs = ranks.withColumnRenamed("rank", "this").join(half, ["doc", "seq"])
        ranks = stored(_repeated(pairs, ["this", "next"]).select("doc", "seq", "rank"), "ranks")
        level += 1
    covered = found.select("doc", F.explode(F.expr("sequence(seq, seq + length - 1)")).alias("seq")).distinct()
    return covered.join(single.select("doc", "seq", "at", "line"), ["doc", "seq"]).select(F.col("doc").alias(key), "at", "line")


def _marked(at: Column, line: Column) -> Column:
    """A line's number and 32 bits of its digest in one number, which sets can look up."""
    return F.shiftleft(at.cast("long"), 32).bitwiseOR(F.xxhash64(line).bitwiseAND(0xFFFFFFFF))


def drop_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines deleted from ``text``, and the columns
    ``n_lines`` and ``n_removed``.

    Rows without a key, and NULL texts, stay as they are.  Of rows that repeat a key, one is
    searched, and what is deleted there goes from the same lines of the others.
    """
    removed = repeated_runs(docs, key, text, least_words).groupBy(key) \
        .agg(F.collect_set(_marked(F.col("at"), F.col("line"))).alias("_removed"))
    # The lines are split before the join, so that each can be taken from the array by its number.
    split = docs.withColumn(text, F.split(text, "\n"))
    every = F.transform(text, lambda line, at: _marked(at, F.unhex(F.md5(line))))
    kept = F.array_except(every, "_removed")
    some = F.col("_removed").isNotNull()
    return decided(split, removed, key).withColumns({
        "n_lines": F.coalesce(F.size(text), F.lit(0)).cast("long"),
        "n_removed": F.when(some, F.size(text) - F.size(kept)).otherwise(0).cast("long"),
        text: F.array_join(F.when(some, F.transform(kept, lambda mark: F.get(F.col(text), F.shiftright(mark, 32).cast("int"))))
                           .otherwise(F.col(text)), "\n")}).drop("_removed")
