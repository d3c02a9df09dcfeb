"""Ranks and scores against scoring every document in plain Python."""

import math
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from callgrid.llm.ranked_search import benchmark_matches, best_documents, ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(docs, items, keep=10):
    """(item, rank, document, score) for documents and items given as (id, text)."""
    held = [(i, Counter(words(t)), len(words(t))) for i, t in docs if words(t)]
    total, length = len(held), sum(n for *_, n in held)
    holding = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, counts, n in held:
            norm = 10 + 90 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * norm))
                        for t in set(words(text)) if t in counts)
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:keep], 1)]
    return out


def test_benchmark_on_documents(spark, sf001):
    docs, items = ([tuple(r)[:2] for r in spark.read.parquet(f"{sf001}/{t}.parquet").collect()] for t in ("documents", "benchmark"))
    assert sorted(map(tuple, benchmark_matches(spark, sf001).collect())) == sorted(brute(docs, items))


def test_odd_rows(spark):
    docs = [(1, "Red fox. RED?"), (2, None), (3, ""), (4, "red fox"), (5, "fox " * 5000 + "blue"), (6, "été Été red"), (7, "red fox"), (8, "?!")]
    items = [(1, "red FOX"), (2, None), (3, "--"), (4, "été"), (5, "unseen"), (6, "red red fox blue")]
    left = spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, rank int")
    right = spark.createDataFrame([(*r, 0) for r in [*items, items[0]]], "item_id long, text string, doc_id int")
    assert sorted(map(tuple, ranked_search(left, right, 3).collect())) == sorted(brute(docs, items, 3))
    assert ranked_search(left.limit(0), right).count() == ranked_search(left, right.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32 - 1), st.integers(1, 5))
def test_limited_accumulators_lose_no_best_document(seed, keep):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 50, (6, 40)) * (rng.random((6, 40)) < rng.random((6, 1)))
    wanted = [(t, int(rng.integers(1, 30))) for t in range(6)]
    wanted.sort(key=lambda x: (impacts[x[0]] > 0).sum())
    postings = lambda t: (np.flatnonzero(impacts[t]), impacts[t][impacts[t] > 0])
    bounds = {t: int(impacts[t].max()) for t in range(6) if impacts[t].any()}
    found, scores = best_documents(wanted, postings, bounds, 40, keep)
    whole = sum(w * impacts[t] for t, w in wanted)
    best = [x for x in np.sort(whole)[::-1][:keep] if x]
    assert sorted(zip(found, scores)) == [(i, x) for i, x in enumerate(whole) if best and x >= best[-1]]
