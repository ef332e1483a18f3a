"""Collocations against counting every phrase as text."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir

from martkit.llm import collocations, queries

LOUD = "New York! new  york\tcity, in new york city "
#: Made-up rows: phrases over blanks and piece ends, missing values, ties, repeated rows, a long text.
DOCUMENTS = [(i, LOUD * 4, "en") for i in range(3)] + [(3, None, "en"), (4, "", None), (None, "a b\nc d. " * 12, None), (None, "a b", None),
             (5, "é ö ü x " * 30, "de"), (5, "ü x " * 3, "de"), (6, "one two three four " * 3000, "fr"), (7, "x\x0by z;" * 15, "")]


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def by_text(docs, first=2000, most_words=3):
    counts = {}
    for _, text, lang in docs:
        count = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            count[()] += len(words)
            for size in range(1, most_words + 1):
                count.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: n for p, n in count.items() if len(p) > 1 and n >= 10}
        around = Counter()
        for phrase, n in frequent.items():
            for inner in {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}:
                around[inner] = max(around[inner], n)
        rows = []
        for phrase, a in frequent.items():
            if 100 * around[phrase] < 50 * a:
                score, _, left, right = min((1000000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                            for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, count[()], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:first], 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 5])
def test_odd_rows_with_and_without_shared_fingerprints(spark, bits):
    docs = spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string").repartition(3)
    found = collocations.collocations(docs, bits=bits)
    assert sorted(map(tuple, found.collect())) == by_text(DOCUMENTS)


def test_counts_are_shuffled_in_ranges_of_fingerprints(monkeypatch):
    monkeypatch.setattr(collocations, "HELD", 500)
    draw, rows, plain = np.random.default_rng(1), [], {}
    for _ in range(20):
        keys = draw.integers(0, 3000, 1000).astype(np.uint64) << np.uint64(45)
        checks, pointers = draw.integers(0, 3, 1000).astype(np.uint64), draw.integers(0, 99, 1000)
        for key, check, pointer in zip(keys.view(np.int64).tolist(), checks.tolist(), pointers.tolist()):
            n, first, low, high = plain.get(key, (0, pointer, check, check))
            plain[key] = n + 1, min(first, pointer), min(low, check), max(high, check)
        for size in 1, 2:
            rows += [row for batch in collocations._packed([(keys, checks, pointers)], size) for row in batch.to_pylist()]
    assert len(rows) < 20 * 2 * 50
    rows.sort(key=lambda row: (row["size"], row["range"]))
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 700]) for i in range(0, len(rows), 700)]
    found = [tuple(row.values()) for batch in collocations._totals(8)(iter(batches)) for row in batch.to_pylist()]
    assert sorted(found) == sorted((key, size, *rest) for key, rest in plain.items() for size in (1, 2) if rest[0] >= 8)


def test_long_texts_are_cut_at_ends_of_pieces(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 50)
    parts = list(collocations._parts(LOUD * 9))
    assert len(parts) > 3
    assert re.split(r"[!,\s]+", b"\n".join(parts).decode()) == re.split(r"[!,\s]+", (LOUD * 9).lower())


def test_documents(spark):
    folder = data_dir("sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    found = queries.phrase_collocations(spark, folder)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_text(docs)


def test_polynomials_do_not_depend_on_the_place():
    values = np.array([3, 1, 4, 3, 1, 4, 1], np.uint64)
    a, b, c = collocations.polynomials(values, np.array([0, 3, 4]), np.array([3, 6, 7]), collocations.WORDS)
    assert a == b != c


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
