"""Shards cover all rows, are nearly equal and number their rows without gaps."""

import os

import numpy as np

from callgrid.llm.sharding import assign_shards, document_shards, numbered_within


def test_hot_groups_and_large_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(1, 400)), int(rng.integers(0, 1 << 32)), "x") for i in range(4000)]
    rows += [(5000 + i, 200, 77, "x") for i in range(2500)]  # a third of all rows are copies
    rows += [(9000 + i, 300, 99, "x") for i in range(12)] + [(1, 5, 5, "x"), (1, 5, 5, "x"), (None, 5, 5, "x")]
    placed = assign_shards(spark.createDataFrame(rows, "doc_id long, size long, mark long, node string"), 7, ["size", "mark"]).toPandas()
    assert len(placed) == len(rows) and list(placed.columns) == ["doc_id", "size", "mark", "node", "shard"]
    sizes = placed.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(7)) and sizes.max() < 1.1 * sizes.mean() and sizes.min() > 0.9 * sizes.mean()
    assert placed[placed.mark == 99].shard.nunique() == 1


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i // 2, i % 3) for i in range(600)] + [(None, 1)], "doc_id long, shard int")
    for count in (1, 200_000):
        found = numbered_within(rows, "shard", count).toPandas()
        assert all(sorted(x.slot) == list(range(len(x))) for _, x in found.groupby("shard")) and len(found) == 601


def test_documents(spark, sf001):
    found = document_shards(spark, sf001).toPandas()
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).toPandas().set_index("doc_id")
    assert (found.set_index("doc_id")["size"].sort_index() == docs.text.fillna("").map(lambda t: len(t.encode()) + 16).sort_index()).all()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 40 and sizes.max() - sizes.min() <= 1.5 * found["size"].max()


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, size long, mark long")
    assert numbered_within(assign_shards(rows, 4, ["size", "mark"]), "shard", 0).count() == 0
