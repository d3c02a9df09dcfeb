"""Neighbours against brute force."""

import os

import numpy as np
import pandas as pd

from callgrid.llm.nearest_vectors import embedding_neighbours, lists_to_probe, nearest_neighbours, random_rotation, scan


def brute(ids, vectors, query, nearest=20):
    scores = (vectors * vectors[ids == query]).sum(1)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:nearest]
    return [(int(ids[i]), scores[i]) for i in order]


def test_recall_on_embeddings(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).toPandas()
    ids, vectors = table.vec_id.to_numpy(), np.stack(table.embedding).astype(float)
    found = embedding_neighbours(spark, sf001).toPandas()
    hits = []
    for query, rows in found.groupby("query_id"):
        assert list(rows["rank"].sort_values()) == list(range(1, 21))
        hits.append(len({i for i, _ in brute(ids, vectors, query)} & set(rows.vec_id)) / 20)
    assert len(hits) == (ids % 20 == 0).sum() and np.mean(hits) >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 0.5]), (2, [3.0, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [-50.0, 1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = sorted(map(tuple, nearest_neighbours(table, table.where("vec_id in (0, 3, 4)")).collect()))
    assert got == [(0, 1, 1, 4.0), (0, 2, 2, 4.0), (0, 3, 8, -48.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_lengths_are_searched_apart(spark):
    rows = [(i, [1.0, float(i)]) for i in range(1, 30)] + [(100, [1.0, 2.0, 3.0]), (101, [1.0, 1.0, 1.0]), (102, [5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, nearest_neighbours(table, table.where("vec_id in (1, 100, 102)"), 2).collect()))
    assert got == [(1, 1, 29, 30.0), (1, 2, 28, 29.0), (100, 1, 101, 6.0)]


def test_small_lists_lead_to_further_ones():
    nearness = np.array([[0.9, 0.5, 0.1], [0.1, 0.5, 0.9]])
    assert lists_to_probe(nearness, np.array([3, 18, 500]), 1, 21).tolist() == [[True, True, False], [False, False, True]]


def test_scan_keeps_what_reaches_the_bound():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 64))
    exact = vectors[:200] @ vectors.T
    least = np.sort(exact, axis=1)[:, -20]
    turned = (vectors @ random_rotation(64)).astype(np.float32)
    found = np.zeros(exact.shape, bool)
    found[scan(turned[:200], turned, least)] = True
    wanted = exact >= least[:, None]
    assert found[wanted].mean() > 0.99 and not found[~wanted & (exact < least[:, None] - 0.01)].any()


def test_lists_on_clustered_vectors_with_copies(spark):
    """Enough rows for lists, a third of them copies of one vector."""
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(30, 16))[rng.integers(0, 30, 12_000)] + rng.normal(size=(12_000, 16)) / 3).round(2)
    vectors[::3] = vectors[0]
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(12_000), "embedding": vectors.tolist()})).repartition(6)
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).toPandas()
    assert len(found) == 120 * 20
    hits = [len({i for i, _ in brute(np.arange(12_000), vectors, query)} & set(rows.vec_id)) / 20 for query, rows in found.groupby("query_id")]
    assert np.mean(hits) >= 0.9
