"""Generic operators against brute force and their laws."""

import random

from pyspark.sql import functions as F

from martkit.operators.keys import dense_keys, sequential_ids
from martkit.operators.nearmatch import nearest_within
from martkit.operators.profile import approx_spelling_profile, spelling_profile


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_nearest_within_matches_brute_force(spark):
    rng = random.Random(3)
    alphabet = "ABC É "
    targets = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(60)})
    queries = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(40)})
    q = spark.createDataFrame([(s,) for s in queries], "q string")
    t = spark.createDataFrame([(s,) for s in targets], "t string")
    got = {r.q: (r.distance, r.candidates, r.suggestion) for r in nearest_within(q, "q", t, "t", 2).collect()}
    for s in queries:
        d = {x: levenshtein(s, x) for x in targets}
        best = min(d.values())
        if best > 2:
            assert got[s] == (None, 0, None), s
        else:
            at = sorted(x for x, v in d.items() if v == best)
            assert got[s] == (best, len(at), at[0] if len(at) == 1 else None), s


def test_nearest_within_takes_long_names(spark):
    name = "".join(chr(65 + i * i % 23) for i in range(5000))
    q = spark.createDataFrame([(name[:100] + name[101:4000] + "é" + name[4001:],), (name[3:],)], "q string")
    t = spark.createDataFrame([(name,), ("A",)], "t string")
    got = {r.q: (r.distance, r.candidates) for r in nearest_within(q, "q", t, "t", 2).collect()}
    assert sorted(got.values(), key=str) == [(2, 1), (None, 0)]


def test_dense_keys_rank_in_binary_order(spark):
    values = [f"K{i:03d}" for i in range(200)] + ["a", "Á", "b"]
    random.Random(1).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for parts in (1, 3, 7):
        got = {r.v: r.k for r in dense_keys(df, "v", "k", partitions=parts).collect()}
        expected = {v: i + 1 for i, v in enumerate(sorted(values, key=lambda s: s.encode()))}
        assert got == expected


def test_sequential_ids_are_one_to_n(spark):
    df = spark.range(0, 1000, numPartitions=7)
    ids = [r.k for r in sequential_ids(df, "k").collect()]
    assert sorted(ids) == list(range(1, 1001))


def test_spelling_profile_and_its_estimate(spark):
    rows = [("Nao",), ("NAO",), ("Não",), ("Nao ",), (None,), ("Nao",)]
    df = spark.createDataFrame(rows, "c string")
    exact = spelling_profile(df, ["c"]).first()
    assert (exact.distinct_exact, exact.distinct_folded) == (4, 2)
    many = spark.range(20000).select(F.concat(F.lit("v"), (F.col("id") % 5000).cast("string")).alias("c"))
    est = approx_spelling_profile(many, ["c"]).first()
    assert abs(est.distinct_exact - 5000) <= 250 and abs(est.distinct_folded - 5000) <= 250
