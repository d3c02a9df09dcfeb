"""Fingerprints against a plain bit count; groups against brute-force links."""

import random

import numpy as np
import xxhash

from callgrid.llm.components import components
from callgrid.llm.near_duplicates import (fingerprint, grow_tree, linked_within, near_duplicate_groups, shards_of,
                                          without_near_duplicates)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(values, most):
    """Smallest position reachable from each value over pairs at most ``most`` bits apart."""
    values = np.array(values, np.uint64)
    linked, root = np.bitwise_count(values[:, None] ^ values[None, :]) <= most, np.arange(len(values))
    while (lower := np.where(linked, root, len(values)).min(1)).tolist() != root.tolist():
        root = lower
    return root.tolist()


def test_fingerprint_of_odd_and_long_texts():
    rng = random.Random(1)
    texts = [None, "", " \n ", "One", "one two", "É É é", "a\x85b c d e f", "x y z " * 40_000,
             " ".join(rng.choice("abcdefgh") for _ in range(70_000))]
    assert [fingerprint(t and t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_every_close_pair_shares_a_shard():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    near = base.copy()
    for _ in range(2):
        near ^= np.uint64(1) << rng.integers(0, 64, len(base)).astype(np.uint64)
    tree = grow_tree(base[:500], 5, 1)
    (i, s), (j, t) = shards_of(base, tree, 1), shards_of(near, tree, 1)
    assert set(i[np.isin(i * 32 + s, j * 32 + t)]) == set(range(len(base)))


def test_local_links_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(3)
    values = np.unique(np.concatenate([rng.integers(0, 2**63, 900, dtype=np.uint64),
                                       *[np.uint64(77) ^ (np.uint64(1) << np.uint64(i)) ^ (np.uint64(1) << rng.integers(0, 64, 12).astype(np.uint64))
                                         for i in range(40)]]))
    links = [(int(a), int(b)) for x, y in linked_within(values, np.arange(len(values)), 2) for a, b in zip(x, y)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert [found.get(i, i) for i in range(len(values))] == roots(values, 2)


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(900, 901), (5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {901: 900}


def test_groups_of_documents(spark):
    rng = random.Random(4)
    text = [rng.choice(["tin", "oak", "sea", "elm", "ray"]) + str(rng.randrange(50)) for _ in range(400)]
    rows = [(10, " ".join(text)), (11, " ".join(text).upper()), (12, " ".join(text[:-1] + ["new"])), (3, None), (4, "  "),
            (5, "alone here now ok"), (5, "alone here now ok"), (None, "nobody knows this one"), (13, " ".join(reversed(text)))]
    docs = spark.createDataFrame([(*r, "c", 1) for r in rows], "doc_id long, text string, component_id string, first int")
    got = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for _, t in rows]
    root = roots(prints, 2)
    want = {}
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None]
        want[doc_id, f"{prints[i]:016x}"] = min(ids, default=None)
    assert got == want
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    stays = [doc_id for (doc_id, _), value in zip(rows, prints) if want[doc_id, f"{value:016x}"] in (doc_id, None)]
    assert sorted(map(str, stays)) == sorted(str(r.doc_id) for r in kept.collect())


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
