"""Near duplicates by b-bit MinHash, confirmed on whole shingle sets.

Each document's set of word shingles is reduced to MINIMA hash minima.  Documents that agree on
all minima of a band are candidates.  Of each minimum two bits are kept, packed in a few numbers;
counting equal bit pairs, and correcting for those equal by chance, estimates how similar two
candidates are.  Those not clearly below the limit are compared on their whole sets.

Equal sets are one candidate.  Within a band's group every member is first compared with a few
centres only: the document with most candidates, which is often the original, and some at
random.  Only members that this leaves in different components are then compared with each
other, in blocks of bounded size.  So a large group of copies costs a few comparisons each, and yet no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.components import components
from martkit.llm.storage import decided, stored

SHINGLE = 5
#: Two sets of similarity 0.8 agree on no band once in ten million pairs.
BANDS, BAND_ROWS = 32, 4
#: More minima than the bands need make the estimate sharper; each number holds 32 of them.
NUMBERS = 32
MINIMA = NUMBERS * 32
#: A pair is compared unless its estimate is so far below the limit: over five standard deviations.
MARGIN = 0.075
#: Random centres of each band's group.
CENTRES = 2
#: Documents of a band's group that are compared with each other at a time, about.
BLOCK = 128

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_random = np.random.default_rng(20240229)
#: The hash functions of the minima have 32 bits, which processors handle many at a time.
_TIMES = _random.integers(0, 1 << 31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _random.integers(0, 1 << 32, MINIMA, np.uint32)
_ROWS = _random.integers(0, 1 << 63, BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, count: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse, from 0 to ``count`` - 1."""
    if len(_powers[way]) < count:
        factor = _BASE if way == "up" else np.uint64(pow(int(_BASE), -1, 1 << 64))
        steps = np.full(max(count, 1 << 16), factor, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:count]


def _mix(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; of all words if there are fewer.

    Words are what ASCII white space separates, with A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    size = min(size, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _power("up", len(data)))))
    return np.unique(_mix((sums[ends] - sums[starts]) * _power("down", len(data))[starts]))


def signature(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band keys, and two bits of each minimum packed in a few numbers."""
    least = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    upper, room = (found >> np.uint64(32)).astype(np.uint32), np.empty((min(len(found), 256), MINIMA), np.uint32)
    for at in range(0, len(upper), 256):
        part = upper[at:at + 256, None]
        hashed = np.multiply(part, _TIMES, out=room[:len(part)])
        hashed += _PLUS
        np.minimum(least, hashed.min(0), out=least)
    least = _mix(least.astype(np.uint64))
    bands = _mix((least[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) * _ROWS).sum(1, dtype=np.uint64)
                 + np.arange(BANDS, dtype=np.uint64))
    bits = (least & np.uint64(3)).reshape(NUMBERS, 32) << np.arange(0, 64, 2, dtype=np.uint64)
    return bands.view(np.int64), np.bitwise_or.reduce(bits, 1).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands, bits = [], [], [], []
        for text in batch.column(1):
            found = shingles(text.as_py())
            sizes.append(len(found))
            digests.append(blake2b(found.tobytes(), digest_size=16).digest())
            if len(found):
                own = signature(found)
            else:
                own = np.zeros(BANDS, np.int64), np.zeros(NUMBERS, np.int64)
            bands.append(own[0])
            bits.append(own[1])
        count = len(sizes)
        lists = [pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * width, pa.int32()),
                                          pa.array(np.concatenate(v) if v else np.empty(0, np.int64)))
                 for v, width in ((bands, BANDS), (bits, NUMBERS))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                          *lists], ["id", "n", "digest", "bands", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shingles(t.as_py()).tobytes() for t in batch.column(1)],
                                                                    pa.binary())], ["id", "found"])


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, left, right = batch.columns
        both = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both.append(len(np.intersect1d(x, y, assume_unique=True)))
        yield pa.RecordBatch.from_arrays([a, b, pa.array(both, pa.int64())], ["a", "b", "common"])


def _likely(a: str, b: str, percent: int) -> Column:
    """Whether sizes allow the similarity and the equal bit pairs do not speak against it."""
    sizes = f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)"
    differ = " + ".join(f"bit_count(({a}.bits[{i}] ^ {b}.bits[{i}] | shiftrightunsigned({a}.bits[{i}] ^ {b}.bits[{i}], 1))"
                        f" & {0x5555555555555555}L)" for i in range(NUMBERS))
    return F.expr(f"{sizes} AND (1 - ({differ}) / {MINIMA}D - 0.25) / 0.75 >= {percent / 100 - MARGIN}")


def _likely_between(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """As :func:`_likely`, for all pairs between two blocks of a band's group at a time.

    Only documents of different components are paired, and each pair only in the first band it shares.
    """
    def columns(block: pa.StructArray) -> tuple[np.ndarray, ...]:
        plain = (block.field(name).to_numpy() for name in ("id", "n", "component"))
        return *plain, *(block.field(name).flatten().to_numpy().reshape(len(block), -1) for name in ("bands", "bits"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for band, same, left, right in zip(*batch.columns):
                id_a, n_a, part_a, bands_a, bits_a = columns(left.values)
                id_b, n_b, part_b, bands_b, bits_b = columns(right.values)
                fits = 100 * np.minimum.outer(n_a, n_b) >= percent * np.maximum.outer(n_a, n_b)
                fits &= part_a[:, None] != part_b
                a, b = np.nonzero(np.triu(fits, 1) if same.as_py() else fits)
                differ = (bits_a[a] ^ bits_b[b]).view(np.uint64)
                differ = np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(1, dtype=np.int64)
                near = (1 - differ / MINIMA - 0.25) / 0.75 >= percent / 100 - MARGIN
                a, b = a[near], b[near]
                first = (bands_a[a] == bands_b[b]).argmax(1)
                here = bands_a[a, first] == band.as_py()
                found.append(np.stack((np.maximum(id_a[a], id_b[b]), np.minimum(id_a[a], id_b[b])))[:, here])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, 1)], ["a", "b"])
    return pairs


def _confirmed(pairs: DataFrame, docs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    found = stored(docs.join(wanted, "id", "left_semi").mapInArrow(_sets, "id long, found binary").dropDuplicates(["id"]), "sets")
    n = sizes.select("id", "n")
    both = pairs.join(found.select(F.col("id").alias("a"), F.col("found").alias("left")), "a") \
                .join(found.select(F.col("id").alias("b"), F.col("found").alias("right")), "b")
    common = both.select("a", "b", "left", "right").mapInArrow(_common, "a long, b long, common long")
    return common.join(n.toDF("a", "n_a"), "a").join(n.toDF("b", "n_b"), "b") \
                 .filter(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: ``(key, n_shingles, component_id, kept)``.

    Two documents are linked if their sets have at least ``percent`` hundredths of their union in
    common; ``component_id`` is the smallest integer key that links lead to, and that document
    is ``kept``.  Documents without words are linked with nothing.  Rows without a key are kept
    and have no component.  Rows that repeat a key are one document, of the longest text.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(rows.mapInArrow(_signatures, "id long, n long, digest binary, bands array<long>, bits array<long>"), "signatures")
    sets = signed.filter("n > 0 AND id IS NOT NULL")
    groups = sets.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("count")).filter("count > 1")
    copies = stored(sets.select("id", "digest").join(groups, "digest").filter("id != first").select("id", "first"), "copies")
    single = stored(sets.join(copies, "id", "left_anti").drop("digest"), "distinct")

    banded = single.select("id", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = stored(banded.join(sizes, "band"), "bands")
    weights = members.groupBy("id").agg(F.sum("size").alias("weight"))
    picks = [F.max(F.struct("weight", "id"))["id"], *(F.min(F.struct(F.xxhash64("id", F.lit(i)), "id"))["id"] for i in range(CENTRES))]
    centres = members.join(weights, "id").groupBy("band").agg(F.array_distinct(F.array(*picks)).alias("centres")) \
                     .select("band", F.explode("centres").alias("centre"))
    brief = single.select("id", "n", "bits")
    centres = centres.join(brief.withColumnRenamed("id", "centre"), "centre").withColumnRenamed("centre", "id")
    likely = (F.col("l.band") == F.col("r.band")) & (F.col("l.id") != F.col("r.id")) & _likely("l", "r", percent)
    around = members.select("band", "id").join(brief, "id").alias("l").join(centres.alias("r"), likely)
    stars = stored(around.select(F.greatest("l.id", "r.id").alias("a"), F.least("l.id", "r.id").alias("b")).distinct(), "pairs")
    links = stored(_confirmed(stars, rows, single, percent), "links")

    # Groups that the centres have not joined: compare across their components.
    joined = components(links)
    placed = members.select("band", "id").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("size"))
    rows_apart = placed.join(apart.filter("x < y").select("band", "size"), "band").join(single.select("id", "n", "bits", "bands"), "id")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK)).alias("block")
    blocks = stored(rows_apart.groupBy("band", block).agg(F.collect_list(F.struct("id", "n", "component", "bands", "bits")).alias("docs")),
                    "blocks")
    across = blocks.alias("l").join(blocks.alias("r"), (F.col("l.band") == F.col("r.band")) & (F.col("l.block") <= F.col("r.block")))
    more = across.select("l.band", F.col("l.block") == F.col("r.block"), F.col("l.docs").alias("left"), F.col("r.docs").alias("right")) \
                 .mapInArrow(_likely_between(percent), "a long, b long").distinct().join(stars, ["a", "b"], "left_anti")
    more = stored(more, "pairs")
    if not more.isEmpty():
        links = links.unionByName(_confirmed(more, rows, single, percent))
    found = components(links.unionByName(copies.toDF("a", "b")))
    counts = signed.groupBy("id").agg(F.max("n").alias("n_shingles"))
    return counts.join(found, "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest key."""
    dropped = near_duplicates(docs, key, text, percent).filter("NOT kept").select(key, F.lit(True).alias("_copy"))
    return decided(docs, dropped, key).filter("_copy IS NULL").drop("_copy")
