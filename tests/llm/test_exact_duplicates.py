"""Exact duplicates against a dictionary of texts."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from callgrid.llm.exact_duplicates import duplicate_groups, without_duplicates

SCHEMA = "doc_id long, text string, keep_id string, digest int"  # the last two clash with the operator's own names
ROWS = [(1, "a b", "x", 1), (2, "a b", None, 2), (3, "A b", "y", 3), (4, None, "z", 4), (5, "", "z", 5),
        (6, "é" * 50_000, "q", 6), (7, "é" * 50_000, "q", 7), (8, "c", "q", 8), (8, "c", "q", 8), (None, "lone", "q", 9)]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_groups_equal_a_dictionary_of_texts(spark):
    got = duplicate_groups(spark.createDataFrame(ROWS, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == expected(ROWS)


def test_a_colliding_digest_does_not_join_different_texts(spark):
    weak = duplicate_groups(spark.createDataFrame(ROWS, SCHEMA), digest=lambda c: F.length(c).cast("string"))
    assert sorted(map(tuple, weak.collect()), key=str) == expected(ROWS)


def test_one_whole_row_of_each_text_stays(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted([ROWS[i] for i in (1, 2, 4, 6, 7, 9)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert duplicate_groups(docs).count() == without_duplicates(docs).count() == 0
