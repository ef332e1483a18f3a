"""Benchmark passages in documents: a prefix-filtered set join in DataFrame functions only.

A benchmark item is cut into windows of consecutive words.  A document contains a window
only if it contains the window's rarest word, so that word is the one token each window
has to be joined on.  Every occurrence of it fixes where the window would start; length and
position bounds drop impossible starts, and the words there are then compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import decided, stored

WINDOW = 10
#: Windows are sent to all executors in blocks of at most about this many bytes of text.
BLOCK_BYTES = 8 << 20

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_after_blank(text: Column) -> Column:
    """An empty string, the words of ``text`` with A-Z in lower case, perhaps an empty string.

    ``lower`` is cheaper than ``translate`` but also changes other alphabets, so it is used
    only on texts of single bytes.
    """
    text = F.concat(F.lit(" "), F.coalesce(text, F.lit("")))
    low = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
           .otherwise(F.translate(text, _UPPER, _LOWER))
    return F.split(low, _SEPARATORS)


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``(item, window)``: each distinct run of ``window`` words of an item as an array; an
    item with fewer words is one window, an item without words has none."""
    words = items.select(F.col(key).alias("item"),
                         F.filter(words_after_blank(F.col(text)), lambda w: w != "").alias("w")).filter("size(w) > 0")
    starts = f"sequence(1, greatest(size(w) - {window - 1}, 1))"
    return words.select("item", F.explode(F.expr(f"transform({starts}, s -> slice(w, s, {window}))")).alias("window")) \
                .distinct()


def _prefix_tokens(windows: DataFrame) -> DataFrame:
    """``(window, token, ahead)``: each distinct window with its rarest word and how many
    words stand before it.  Rarity is counted over all windows; the longer word wins a tie."""
    distinct = windows.select("window").distinct()
    words = distinct.select("window", F.posexplode("window").alias("ahead", "token"))
    often = words.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct("n", (-F.length("token")).alias("l"), "token", "ahead")
    return words.join(often, "token").groupBy("window").agg(F.min(rank).alias("r")) \
                .select("window", "r.token", "r.ahead")


def find_windows(docs: DataFrame, windows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, start, window)`` for every occurrence of a window in a document, and
    one row per document with NULL ``start`` and ``window``."""
    tokens = stored(_prefix_tokens(windows), "windows")
    size = tokens.agg(F.sum(F.octet_length(F.concat_ws(" ", "window"))).alias("n")).first()["n"] or 0
    blocks = 1 + size // BLOCK_BYTES
    words = docs.select(F.col(key), words_after_blank(F.col(text)).alias("w"))
    #: The blank before the first word matches this row, which brings each document's length.
    anchor = docs.sparkSession.range(1).select(F.lit(None).cast("array<string>").alias("window"),
                                               F.lit("").alias("token"), F.lit(0).alias("ahead"))
    found = []
    for block in range(blocks):
        part = tokens.filter(F.pmod(F.hash("window"), F.lit(blocks)) == block) if blocks > 1 else tokens
        part = part.unionByName(anchor) if block == 0 else part
        each = words.select(key, "w", F.posexplode("w").alias("at", "token"))
        start = F.col("at") - F.col("ahead")
        same = (F.col("window").isNull() & (F.col("at") == 0)) | (
            (start >= 1) & (start + F.size("window") <= F.size("w"))
            & (F.slice("w", F.greatest(start + 1, F.lit(1)), F.greatest(F.size("window"), F.lit(0))) == F.col("window")))
        found.append(each.alias("d").join(F.broadcast(part).alias("b"),
                                          (F.col("d.token") == F.col("b.token")) & same)
                     .select(key, (F.size("w") - 1 - F.when(F.element_at("w", -1) == "", 1).otherwise(0)).alias("n"),
                             F.when(F.col("window").isNotNull(), start).alias("start"), "window"))
    return reduce(DataFrame.unionByName, found).select(key, F.col("n").cast("long").alias("n_words"), "start", "window")


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document key: ``n_words``, ``n_hit`` (words inside any occurrence of an item
    window) and ``items`` (array of the items whose windows occur, as sorted strings).

    NULL texts have no words.  Rows that repeat a key are one document with the hits of all its
    rows and the length of the longest.  Items without a key are reported as the string 'null'.
    """
    windows = stored(item_windows(items, item_key, item_text, window), "items")
    found = stored(find_windows(docs, windows, key, text), "hits")
    length = found.filter("window IS NULL").groupBy(key).agg(F.max("n_words").alias("n_words"))
    # Words covered by runs [s, e): each run adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.size("window")).alias("end")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, r: F.struct(F.greatest(a["end"], r["end"]).alias("end"),
                              (a["n"] + F.greatest(r["end"] - F.greatest(a["end"], r["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"].cast("long"))
    hits = found.filter("window IS NOT NULL")
    n_hit = hits.groupBy(key).agg(covered.alias("n_hit"))
    names = hits.select(key, "window").distinct().join(windows, "window") \
                .select(key, F.coalesce(F.col("item").cast("string"), F.lit("null")).alias("item")).distinct() \
                .groupBy(key).agg(F.array_sort(F.collect_list("item")).alias("items"))
    return decided(decided(length, n_hit, key), names, key).select(
        key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      **item: object) -> DataFrame:
    """``docs`` without the documents that contain a benchmark window."""
    hits = contamination(docs, items, key, text, **item).filter("n_hit > 0").select(key, F.lit(True).alias("_leaks"))
    return decided(docs, hits, key).filter("_leaks IS NULL").drop("_leaks")
