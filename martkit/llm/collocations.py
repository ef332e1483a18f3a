"""Phrases whose words stand together more often than by chance.

Texts are read as arrays: prefix sums of polynomials give the fingerprint of every word, and over
the words' fingerprints that of every phrase, without building a string.  What is shuffled are
fingerprints with their number, a pointer to a document where they occur, and a second, independent
fingerprint, packed in arrays by ranges of fingerprints.  Phrases of n words are counted only where both phrases of n - 1 words in them are
frequent.  Only frequent phrases are spelled out, from the documents pointed to; fingerprints that
stand for several phrases are told apart by the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.sieve import Sieve, sifted, table
from martkit.llm.storage import stored

#: Bytes of text that are read at once; phrases that a task counts together; rows that it hands on at once.
BLOCK, HELD, HANDED = 1 << 19, 1 << 20, 1 << 16
#: Odd multipliers of the polynomials: over bytes, over words, and over bytes for the second fingerprint.
LETTERS, WORDS, AGAIN = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9
#: Parts of the corpus are ranked in so many shares.
SHARES = 64
#: Counts are shuffled in 2 ** RANGES ranges of fingerprints.
RANGES = 13
PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
#: 0 for bytes of words, 1 for blanks, 2 for the ends of pieces.
KINDS = np.array([2 if PIECE_END.match(bytes((b,))) else 1 if b in b" \t" else 0 for b in range(256)], np.uint8)
COUNTS = "fingerprint long, size int, n long, pointer long, least long, most long"
PACKED = "size int, range int, fingerprint array<long>, n array<long>, pointer array<long>, least array<long>, most array<long>"
SPELLED = "fingerprint long, size int, part string, phrase string, n long"


@lru_cache(100)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def polynomials(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """For each range of ``values`` its polynomial in ``base``, modulo 2 ** 64, from prefix sums."""
    size = 1 << max(10, len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, size)[:len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), size)[starts]


def mixed(keys: np.ndarray) -> np.ndarray:
    """The keys with every bit depending on all of theirs."""
    keys = (keys ^ keys >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ keys >> np.uint64(29)


class Block:
    """The words of some texts, and fingerprints of the phrases that start at each."""

    def __init__(self, texts: list[bytes], pointers: list[int], seeds: list[int], bits: int = 64):
        self.data, self.keep = b"\n".join(texts), np.uint64((1 << 64) - (1 << 64 - bits))
        data = np.frombuffer(self.data, np.uint8)
        kinds = KINDS[data]
        turns = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
        self.starts, self.ends = turns[::2], turns[1::2]
        self.pieces = np.cumsum(kinds == 2, dtype=np.int32)[self.starts]
        firsts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
        of = np.searchsorted(firsts, self.starts, "right") - 1
        self.pointers, self.seeds = np.array(pointers, np.int64)[of], np.array(seeds, np.uint64)[of]
        letters = data.astype(np.uint64) + np.uint64(1)
        self.words = [mixed(polynomials(letters, self.starts, self.ends, base)) for base in (LETTERS, AGAIN)]

    def __len__(self) -> int:
        return len(self.starts)

    def places(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words start."""
        if not size:
            return np.arange(len(self))
        last = len(self) - size + 1
        return np.flatnonzero(self.pieces[:max(last, 0)] == self.pieces[size - 1:])

    def fingerprints(self, at: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        found = mixed(polynomials(self.words[which], at, at + size, WORDS) + self.seeds[at] + np.uint64(size))
        return found if which else found & self.keep

    def phrase(self, at: int, size: int) -> str:
        return b" ".join(self.data[a:b] for a, b in zip(self.starts[at:at + size], self.ends[at:at + size])).decode()


def _parts(text: str) -> Iterator[bytes]:
    """The text in lower case (A-Z only), cut at ends of pieces where it is long."""
    data, at = text.encode().lower(), 0
    while len(data) - at > BLOCK and (cut := PIECE_END.search(data, at + BLOCK)):
        yield data[at:cut.start()]
        at = cut.end()
    yield data[at:]


@lru_cache(1000)
def _seed(part: str) -> int:
    return xxhash.xxh64_intdigest(part)


def blocks(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[Block]:
    """The rows ``(pointer, part, text)`` in blocks of about BLOCK bytes."""
    texts, pointers, seeds, size = [], [], [], 0
    for batch in batches:
        for pointer, part, text in zip(*batch.columns[:3]):
            for data in _parts(text.as_py()):
                texts.append(data)
                pointers.append(pointer.as_py())
                seeds.append(_seed(part.as_py()))
                size += len(data)
                if size >= BLOCK:
                    yield Block(texts, pointers, seeds, bits)
                    texts, pointers, seeds, size = [], [], [], 0
    if texts:
        yield Block(texts, pointers, seeds, bits)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """One entry per fingerprint: it, its number, the least pointer, and the least and most second fingerprint."""
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return [keys[heads], *(how.reduceat(column[order], heads)
                           for how, column in zip((np.add, np.minimum, np.minimum, np.maximum), values))]


def _packed(held: list[tuple[np.ndarray, ...]], size: int) -> Iterator[pa.RecordBatch]:
    """The held columns fingerprint, second fingerprint and pointer, summed and cut into ranges, as PACKED."""
    keys, checks, pointers = map(np.concatenate, zip(*held))
    held.clear()
    if not len(keys):
        return
    checks = checks.view(np.int64)
    columns = _summed(keys, np.ones(len(keys), np.int64), pointers, checks, checks)
    ranges = (columns[0] >> np.uint64(64 - RANGES)).astype(np.int32)
    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
    bounds = pa.array(np.r_[starts, len(ranges)], pa.int32())
    rows = pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(starts), size, np.int32)), pa.array(ranges[starts]),
         *(pa.ListArray.from_arrays(bounds, pa.array(column.view(np.int64))) for column in columns)], _names(PACKED))
    yield from (rows.slice(at, 1024) for at in range(0, len(starts), 1024))


def _totals(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up PACKED rows, which come by size and range, to COUNTS of what occurs ``least`` times."""

    def total(held: list[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
        keys, n, *others = _summed(*(np.concatenate([rows.column(i).flatten().to_numpy() for rows in held]) for i in range(2, 7)))
        often = n >= least
        columns = [keys[often], np.full(often.sum(), size, np.int32), n[often], *(column[often] for column in others)]
        rows = pa.RecordBatch.from_arrays(list(map(pa.array, columns)), _names(COUNTS))
        yield from (rows.slice(at, HANDED) for at in range(0, rows.num_rows, HANDED))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number, last = [], 0, (0, 0)
        for batch in batches:
            sizes, ranges = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            turns = np.flatnonzero((np.diff(sizes) != 0) | (np.diff(ranges) != 0)) + 1
            for at, to in pairwise([0, *turns.tolist(), len(sizes)]):
                now = int(sizes[at]), int(ranges[at])
                if held and (now[0] != last[0] or now != last and number >= HELD):
                    yield from total(held, last[0])
                    held, number = [], 0
                held.append(batch.slice(at, to - at))
                number += len(held[-1].column(2).flatten())
                last = now
        if held:
            yield from total(held, last[0])

    return add


def counted(rows: DataFrame, size: int, least: int, shorter: Sieve | None, bits: int) -> DataFrame:
    """Fingerprints of the phrases of ``size`` words that occur ``least`` times, as COUNTS.

    ``shorter`` holds those of one word less.  With single words come empty phrases, one for each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for block in blocks(batches, bits):
            at = block.places(size)
            if shorter:
                at = at[shorter(block.fingerprints(at, size - 1)) & shorter(block.fingerprints(at + 1, size - 1))]
            found = lambda size: (block.fingerprints(at, size), block.fingerprints(at, size, 1), block.pointers[at])
            held.append(found(size))
            number += len(at)
            if size == 1:
                yield from _packed([found(0)], 0)
            if number >= HELD:
                yield from _packed(held, size)
                number = 0
        if held:
            yield from _packed(held, size)

    ranges = rows.mapInArrow(count, PACKED).repartition("size", "range").sortWithinPartitions("size", "range")
    return stored(ranges.mapInArrow(_totals(least), COUNTS), "phrases")


def _spelling(bits: int, wanted: Callable) -> Callable:
    """Writes out the phrases of ``(size, places)`` that ``wanted`` picks from a row and its block."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                part, seen = row.column(1)[0].as_py(), Counter()
                for block in blocks([row], bits):
                    for size, at in wanted(row, block):
                        keys = block.fingerprints(at, size).view(np.int64).tolist()
                        seen.update((key, size, part, block.phrase(a, size)) for key, a in zip(keys, at.tolist()))
                found += [(*phrase, n) for phrase, n in seen.items()]
            columns = zip(*found) if found else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             _names(SPELLED))

    return spell


def frequent_phrases(docs: DataFrame, most_words: int = 3, least: int = 10, part: str = "lang", text: str = "text",
                     key: str = "doc_id", bits: int = 64) -> DataFrame:
    """``(part, phrase, size, n)``: phrases of up to ``most_words`` words that occur ``least`` times in a
    part of the corpus, and how often.  The empty phrase stands for all words of the part.

    A-Z count as lower case.  Words are what stands between blanks and tabs; a phrase does not go
    across ``.,;:!?`` or line breaks.  NULL texts are empty, a NULL part is ``und``.  Every row counts,
    also one without a key or with a repeated one.  ``bits`` is the length of the fingerprints.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    pointer = F.coalesce(F.col(key).cast("long"), F.xxhash64(body))
    rows = docs.select(pointer.alias("pointer"), F.coalesce(F.col(part), F.lit("und")).alias("part"), body.alias("text"))
    levels, shorter = [], None
    for size in range(1, most_words + 1):
        levels.append(counted(rows, size, least, shorter, bits))
        shorter = Sieve(table(levels[-1], "fingerprint"))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)

    one = counts.filter("least = most")
    wanted = one.groupBy("pointer").agg(F.collect_list(F.struct("size", "fingerprint")).alias("wanted"))
    wanted = stored(wanted.withColumnRenamed("pointer", "_pointer"), "wanted")
    held = sifted(rows, F.xxhash64("pointer"), table(wanted.select(F.xxhash64("_pointer").alias("k")), "k"))

    def pointed(row: pa.RecordBatch, block: Block) -> Iterator[tuple[int, np.ndarray]]:
        asked = row.column(3)[0].values
        sizes, keys = asked.field("size").to_numpy(), asked.field("fingerprint").to_numpy()
        for size in set(sizes.tolist()):
            at = block.places(size)
            _, first = np.unique(block.fingerprints(at, size), return_index=True)
            at = at[first]
            yield size, at[np.isin(block.fingerprints(at, size).view(np.int64), keys[sizes == size])]

    spelled = held.join(wanted, F.col("pointer") == F.col("_pointer")).select("pointer", "part", "text", "wanted") \
                  .mapInArrow(_spelling(bits, pointed), SPELLED).drop("n").distinct()
    phrases = one.join(spelled, ["fingerprint", "size"]).select("part", "phrase", "size", "n")

    several = counts.filter("least <> most")
    if several.isEmpty():
        return stored(phrases, "phrases")
    unclear = Sieve(table(several, "fingerprint"))

    def shared(_, block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for size in range(most_words + 1):
            at = block.places(size)
            yield size, at[unclear(block.fingerprints(at, size))]

    recounted = rows.mapInArrow(_spelling(bits, shared), SPELLED).join(several.select("fingerprint", "size"), ["fingerprint", "size"], "left_semi") \
                    .groupBy("part", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return stored(phrases.unionByName(recounted), "phrases")


def _count_of(phrases: DataFrame, name: str) -> DataFrame:
    return phrases.select(F.col("part").alias(f"{name}_part"), F.col("phrase").alias(f"{name}_phrase"), F.col("n").alias(name))


def _with(rows: DataFrame, phrases: DataFrame, name: str, phrase: str | Column) -> DataFrame:
    """``rows`` with how often ``phrase`` occurs in their part, as the column ``name``."""
    key = F.col(phrase) if isinstance(phrase, str) else phrase
    return rows.join(_count_of(phrases, name), (F.col("part") == F.col(f"{name}_part")) & (key == F.col(f"{name}_phrase"))) \
               .drop(f"{name}_part", f"{name}_phrase")


def collocations(docs: DataFrame, first: int = 2000, most_words: int = 3, least: int = 10, covered: int = 50,
                 part: str = "lang", text: str = "text", key: str = "doc_id", bits: int = 64) -> DataFrame:
    """The ``first`` collocations of each part: ``(part, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a`` times is cut in two where its parts, with ``l`` and ``r`` occurrences,
    explain it best: ``score`` is a million times a * a / (l * r), rounded down, for the cut where that
    is least, the first of several.  Phrases of which ``covered`` percent or more stand inside one longer
    frequent phrase are left out.  Ties go to the more frequent phrase, then to the first in byte order.
    See :func:`frequent_phrases` for words and odd rows; no frequent phrase gives no row.
    """
    phrases = frequent_phrases(docs, most_words, least, part, text, key, bits)
    longer = phrases.filter("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))) \
                 .withColumns({"first": F.array_join(F.slice("words", F.lit(1), F.col("k")), " "),
                               "rest": F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ")})
    cuts = _with(_with(cuts.withColumnRenamed("n", "a"), phrases, "l", "first"), phrases, "r", "rest")
    score = F.expr("(1000000 * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15))) div (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")
    best = cuts.withColumn("score", score).groupBy("part", "phrase", "size", "a") \
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("best")).select("part", "phrase", "size", "a", "best.*")

    inner = longer.filter("size > 2").select("part", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1), i -> array_join(slice(words, i, w), ' '))))"))
        .alias("phrase")).groupBy("part", "phrase").agg(F.max("n").alias("around"))
    kept = best.join(inner, ["part", "phrase"], "left").filter(F.expr(f"around IS NULL OR 100 * around < {covered} * a"))
    ranked = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for group in ["part", "share"], ["part"]:  # the best of each share first, so no task ranks a whole part
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= first)
    return _with(ranked, phrases, "n", F.lit("")).select("part", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
