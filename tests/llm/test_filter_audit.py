"""The filter audit against running every order of the filters over plain rows."""

import re
from collections import Counter
from itertools import permutations

from conftest import data_dir

from martkit.llm import filter_audit, queries

WORDS = " ".join(f"word{i}" for i in range(120))
#: Made-up rows: copies over languages, missing values, a repeated label, a text that fails all but E.
DOCUMENTS = [(1, WORDS, "en"), (2, WORDS, None), (3, WORDS, "en"), (4, None, "en"), (5, "", ""), (6, "A B # A A", "de"),
             (7, WORDS + " $", "de"), (8, WORDS.upper(), "de"), (9, "same " * 150, "en"), (10, " \t\n", "fr")]
LABELS = [(1, 1, 0), (3, 1, 1), (4, None, 1), (6, 0, 1), (6, 1, None), (99, 1, 1), (None, 1, 1), (7, 1, 0)]


def by_running(docs, labels):
    """Each order applied to the rows, filter by filter."""
    first, good, toxic = {}, set(), set()
    for doc, text, _ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    for doc, quality, bad in labels:
        good |= {doc} if quality == 1 else set()
        toxic |= {doc} if bad == 1 else set()
    parts = {}
    for doc, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": first[text] < doc}
        parts.setdefault(lang or "", []).append((doc, {f for f in fails if fails[f]}))
    out = {}
    for part, rows in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [doc for doc, fails in left if f in fails]
                failing = sum(f in fails for _, fails in rows)
                left = [row for row in left if f not in row[1]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(fails == {f} for _, fails in rows),
                                                   len(good & set(gone)), len(toxic & set(gone))]
        for (of, order, step), row in out.items():
            if of == part:
                row.append(total[order[step - 1]])
    return out


def found(df):
    rows = df.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
                     "shapley").collect()
    out = {tuple(r)[:3]: list(r)[3:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_orders_on_odd_rows(spark):
    docs = spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert found(filter_audit.audit(docs, labels)) == by_running(DOCUMENTS, LABELS)


def test_orders_on_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert found(queries.filter_interactions(spark, folder)) == by_running(docs, labels)


def test_no_rows_give_no_orders(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs, labels).count() == 0


def test_edges_count_all_orders():
    assert sum(orders for _, _, orders in filter_audit.edges(4)) == 4 * 24
