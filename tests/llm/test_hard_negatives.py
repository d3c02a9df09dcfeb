"""Mined negatives against comparing all rows in plain Python."""

import math
import random

from callgrid.llm.hard_negatives import embedding_hard_negatives, hard_negatives


def brute(rows, anchors):
    """Result rows for (id, label, vector of whole numbers) rows and the ids of the anchors."""
    out = set()
    for a, own, v in rows:
        if a in anchors:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, label) for i, label, w in rows if i != a and len(w) == len(v))
            for p, i, _ in [x for x in scored if x[2] == own][:5]:
                fitting = [x for x in scored if x[2] != own and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
                out |= {(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(fitting, 1)}
    return out


def test_embeddings(spark, sf001):
    rows = []
    for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding]))
    got = embedding_hard_negatives(spark, sf001).collect()
    assert got and sorted(map(tuple, got)) == sorted(brute(rows, {i for i, *_ in rows if i % 50 == 0}))


def test_ties_copies_and_negative_scores(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), [rng.randrange(-4, 9) for _ in range(3)]) for i in range(150)]
    rows += [(200 + i, i % 2, [5, 5, 5]) for i in range(80)] + [(300, 1, [2, 2]), (301, 1, [3, 3]), (302, 0, [2, 3]), (303, 7, [1, 1, 1])]
    odd = [(400, None, [1, 1, 1]), (401, 1, None), (402, 1, [1, None, 1]), (None, 1, [1, 1, 1]), (403, 1, []), *rows[-40:]]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<long>, rank int").repartition(5)
    got = hard_negatives(table, table.where("vec_id % 3 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(brute(rows, {i for i, *_ in rows if i % 3 == 0}))


def test_large_components_stay_exact(spark):
    big = 3_000_000_019
    rows = [(1, "a", [big, 1]), (2, "a", [big, 0]), (3, "b", [big * 9 // 10, 7]), (4, "b", [big * 9 // 10, 8])]
    table = spark.createDataFrame(rows, "vec_id long, label string, embedding array<long>")
    assert sorted(map(tuple, hard_negatives(table, table.where("vec_id < 3"), high=95).collect())) == sorted(brute(rows, {1, 2}))


def test_no_rows(spark):
    table = spark.createDataFrame([(1, 1, [1])], "vec_id long, label int, embedding array<long>")
    assert hard_negatives(table.limit(0), table).count() == hard_negatives(table, table).count() == hard_negatives(table, table.limit(0)).count() == 0
