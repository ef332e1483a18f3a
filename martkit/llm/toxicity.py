"""Toxic passages by maximum-scoring segment search.

Words and their beginnings get log-odds of standing in toxic rather than clean documents, with
a Dirichlet prior that keeps rare ones near zero; a word that is not known scores as the
longest beginning that is, so inflected and compound forms count too.  One linear scan over a document's word scores finds every
segment that no longer or shorter segment beats.  How high the best segments of clean text
score by chance follows an extreme-value distribution; what a document scores beyond it,
over all its segments, is calibrated to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import stored

#: At most so many labelled documents are learned from; those with the smallest hash.
MOST_LABELLED = 20_000
#: Documents that the prior adds for each word, clean and toxic ones in their proportion, and
#: the least standard deviations from zero that count.
PRIOR, LEAST_Z = 3.0, 3.0
#: What every word takes from a segment, so that clean text scores below zero.
STEP = 0.2
REJECT = 0.7

SEGMENTS = "words long, scores array<double>"
SCORE = "score double, passages array<struct<start:int,end:int,score:double>>"
KINDS = {SEGMENTS: (pa.int64(), pa.list_(pa.float64())),
         SCORE: (pa.float64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))}

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings that are counted besides whole words.
HEADS = (6, 5, 4)


def features(word: str) -> list[str]:
    """The word and its beginnings, the most telling first.  ``*`` marks a beginning."""
    return [word, *(word[:n] + "*" for n in HEADS if len(word) >= n)]


@dataclass
class Model:
    """Word scores, the chance distribution (rate, and density per word), and the calibration."""

    scores: dict[str, float]
    rate: float = 1.0
    density: float = 1.0
    slope: float = 0.0
    offset: float = 0.0

    def __post_init__(self) -> None:
        self.starts = {feature.rstrip("*")[:HEADS[-1]] for feature in self.scores}

    def word(self, word: str) -> float:
        if word[:HEADS[-1]] not in self.starts:
            return 0.0
        return next((self.scores[f] for f in features(word) if f in self.scores), 0.0)

    def chance(self, words: int) -> float:
        """The level that clean text of that length reaches by chance, in units of the rate."""
        return math.log(max(self.density * words, 1e-9))

    def evidence(self, words: int, scores: list[float]) -> float:
        """What segments score beyond the level of chance."""
        chance = self.chance(words)
        return sum(max(0.0, self.rate * s - chance) for s in scores)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * math.log1p(evidence) + self.offset))))


def segments(scores: list[tuple[int, float]], step: float = STEP) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)`` of a text.

    ``scores`` has the positions of words that score; each word costs ``step``.  A segment that
    starts below the sum at which an earlier one starts stands alone; one that ends above where
    the earlier one ends takes it in.  Each knows the nearest earlier one that starts at a lower
    sum, so the search passes over every segment once at most and the time is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, nearest lower
    total, done = 0.0, 0
    for at, score in scores:
        total -= (at - done) * step
        done = at + 1
        gain = score - step
        if gain <= 0:
            total += gain
            continue
        start, before, after = at, total, total + gain
        back = len(found) - 1
        while back >= 0 and found[back][2] >= before:
            back = found[back][4]
        while back >= 0 and found[back][3] < after:
            start, _, before, _, lower = found[back]
            del found[back:]
            back = lower
        found.append((start, at + 1, before, after, back))
        total = after
    return [(start, end, after - before) for start, end, before, after, _ in found]


def passages(text: str, model: Model) -> tuple[int, list[tuple[int, int, float]]]:
    """The number of words, and the best segments: first word, word after the last, score."""
    words = _WORD.findall(text.lower())
    score = model.word
    return len(words), segments([(i, s) for i, w in enumerate(words) if (s := score(w))])


def _word_scores(docs: DataFrame) -> tuple[dict[str, float], float]:
    """Log-odds of each word, by how many documents with ``text`` and ``toxic`` have it; and the rate at which
    chance scores fall off: where the mean of exp(rate * score) over clean words is 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter((feature, toxic.as_py()) for text, toxic in zip(*batch.columns) for feature in
                           {f for w in set(_WORD.findall((text.as_py() or "").lower())) for f in features(w)})
            words, labels = zip(*seen) if seen else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(labels, pa.int32()),
                                              pa.array(seen.values(), pa.int64())], ["word", "toxic", "n"])

    counts = docs.select("text", "toxic").mapInArrow(count, "word string, toxic int, n long")
    by_word = stored(counts.groupBy("word").agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"),
                                                F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")), "words")
    all_bad, all_good = (docs.filter(F.col("toxic") == t).count() for t in (1, 0))
    if not all_bad or not all_good:
        return {}, 1.0
    toxic = all_bad / (all_bad + all_good)
    bad, good = F.col("bad") + PRIOR * toxic, F.col("good") + PRIOR * (1 - toxic)
    odds = F.log(bad / (all_bad + PRIOR * toxic)) - F.log(good / (all_good + PRIOR * (1 - toxic)))
    sure = odds / F.sqrt(1 / bad + 1 / good)
    places = by_word.filter("word NOT LIKE '%*'").agg(F.sum("good")).first()[0]
    share = F.col("good") / max(places or 0, 1)
    best = by_word.select("word", odds.alias("odds"), sure.alias("z"), share.alias("share")) \
                  .filter(F.abs("z") >= LEAST_Z).orderBy(F.abs("z").desc(), "word").collect()
    odds, share = (np.array([r[c] for r in best]) for c in ("odds", "share"))
    whole = np.array([not r.word.endswith("*") for r in best], bool)
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (share[whole] * np.exp(rate * (odds[whole] - STEP))).sum() + (1 - share[whole].sum()) * math.exp(-rate * STEP)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return {r.word: r.odds for r in best}, max(low, 1e-3)


def _calibrate(model: Model, toxic: np.ndarray, words: np.ndarray, scores: list[list[float]]) -> None:
    """Set the density by maximum likelihood over the best scores of clean documents, and the
    logistic curve from evidence to probability by Newton's method."""
    best = np.array([max(s, default=0.0) for s in scores])
    clean = (toxic == 0) & (words > 0)
    model.density = clean.sum() / max((words * np.exp(-model.rate * best))[clean].sum(), 1e-9) if clean.any() else 1.0
    x = np.log1p([model.evidence(n, s) for n, s in zip(words, scores)])
    x = np.stack([x, np.ones(len(x))], 1)
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -50, 50)))
        slope = x.T @ (toxic - p) - 0.01 * at
        at = at + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope).clip(-2, 2)
    model.slope, model.offset = map(float, at)


def _scan(docs: DataFrame, key: str, text: str, fields: str, row) -> DataFrame:
    """``(key, *fields)`` with what ``row`` gives for each text."""
    kind = docs.schema[key].dataType.simpleString()
    names = ["key", *(f.split()[0] for f in fields.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(row(body.as_py() or "") for body in batch.column(1)))) or [()] * (len(names) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, KINDS[fields]))], names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, {fields}").withColumnRenamed("key", key)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn from the texts that ``labels`` marks 1 or 0, MOST_LABELLED at most.

    Words are learned from one half of them; chance and calibration from the other half.
    Labels of NULL and other values, and labels without a document, are passed over; a document with
    several labels is toxic if one says so, and copies of a text have the label of the smallest key.  Where
    nothing can be learned, every text gets the same score.
    """
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic")) \
                  .filter("toxic IN (0, 1) AND id IS NOT NULL").groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(MOST_LABELLED)
    known = stored(known, "labels")  # its size is bounded, so it goes to every executor
    taught = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id")
    first = taught.groupBy("text").agg(F.min(F.struct("id", "toxic")).alias("first"))  # copies would count as evidence
    taught = stored(first.select("text", "first.*"), "taught")
    half = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2))
    model = Model(*_word_scores(taught.filter(half == 0)))

    def scores(body: str) -> tuple[int, list[float]]:
        words, found = passages(body, model)
        return words, [s for _, _, s in found]

    rest = taught.filter(half == 1).withColumn("key", F.struct("id", "toxic"))
    rows = _scan(rest, "key", "text", SEGMENTS, scores).select("key.toxic", "words", "scores").collect()
    rows.sort()  # so that sums do not depend on how the documents are dealt out
    if rows:
        _calibrate(model, np.array([r.toxic for r in rows]), np.array([r.words for r in rows]), [r.scores for r in rows])
    return model


def toxicity(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score, passages)``: the probability that each row's whole text is toxic, and the
    segments that score above the level of chance: ``start`` (first word, from 0), ``end`` (the
    word after the last) and ``score``.  NULL is empty."""

    def score(body: str) -> tuple[float, list[dict]]:
        words, found = passages(body, model)
        chance = model.chance(words)
        return (model.probability(model.evidence(words, [s for _, _, s in found])),
                [{"start": a, "end": b, "score": s} for a, b, s in found if model.rate * s > chance])

    return _scan(docs, key, text, SCORE, score)


def drop_toxic(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", reject: float = REJECT) -> DataFrame:
    """``docs`` without the rows whose text scores ``reject`` or more; rows that repeat are judged alike.

    Only scores come back from the Python workers, not the texts.
    """
    @F.arrow_udf("double")
    def score(bodies: pa.Array) -> pa.Array:
        rows = (passages(body.as_py() or "", model) for body in bodies)
        return pa.array([model.probability(model.evidence(n, [s for _, _, s in found])) for n, found in rows], pa.float64())

    return docs.filter(score(text) < reject)
