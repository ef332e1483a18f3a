"""Maximum-scoring segments: what they are, and how long the search takes."""

import gc
import random
import sys

from martkit.llm.toxicity import REJECT, Model, drop_toxic, fit, segments, toxicity


def plain(scores, first=0):
    """The best segment, then the same to its left and right."""
    best = max(((sum(scores[i:j]), i - j, -i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    score, _, start, end = best
    return [*plain(scores[:-start], first), (first - start, first + end, score), *plain(scores[end:], first + end)]


def test_segments_equal_their_definition():
    draw = random.Random(3)
    for _ in range(300):
        scores = [draw.uniform(-2, 1.8) for _ in range(draw.randrange(25))]
        found = segments([(i, s) for i, s in enumerate(scores)], 0)
        assert [s[:2] for s in found] == [s[:2] for s in plain(scores)]


def test_search_is_linear_where_sums_fall():
    def steps(n):
        """Lines that run, those of inner generators included."""
        count = 0

        def trace(frame, event, arg):
            nonlocal count
            count += event == "line"
            return trace

        before = sys.gettrace()
        gc.disable()  # finalizers of other objects would be counted
        sys.settrace(trace)
        try:
            segments([(10 * i, 0.5) for i in range(n)])
        finally:
            sys.settrace(before)
            gc.enable()
        return count

    assert steps(800) < 2.5 * steps(400)


def test_toxic_passages_are_returned(spark):
    model = Model({"awful": 3.0, "slightly": 0.3}, density=0.1, slope=1.0)
    text = "good " * 20 + "awful, awful " + "good " * 40 + "slightly " + "good " * 40 + "awful"
    rows = toxicity(spark.createDataFrame([(1, text), (2, "good day"), (3, None)], "doc_id long, text string"), model).collect()
    found = {r.doc_id: [(p.start, p.end, round(p.score, 6)) for p in r.passages] for r in rows}
    assert found == {1: [(20, 22, 5.6), (103, 104, 2.8)], 2: [], 3: []}


def test_scores_do_not_depend_on_how_rows_are_dealt_out(spark):
    # Made-up texts: each occurs twice, and the copies disagree on the label.
    texts = [f"{'nasty awful' if i % 3 == 0 else 'kind fine'} w{i % 7} w{i % 11}" for i in range(300)]
    docs = spark.createDataFrame([(i + k, t) for i, t in enumerate(texts) for k in (0, 1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i + k, int(i % 3 == 0) ^ (k > 0 and i % 5 == 0)) for i in range(300) for k in (0, 1000)],
                                   "doc_id long, toxic int")
    found = [{r.doc_id: r.score for r in toxicity(docs, fit(docs.repartition(n), labels.repartition(m))).collect()}
             for n, m in ((1, 3), (7, 1))]
    assert found[0] == found[1]
    model = fit(docs, labels)
    kept = {r.doc_id for r in drop_toxic(docs, model).collect()}
    assert kept == {doc for doc, score in found[0].items() if score < REJECT} and 0 < len(kept) < 600
