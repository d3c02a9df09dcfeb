"""Near-duplicates by SimHash fingerprints and a vantage-point tree.

Every document gets a 64-bit fingerprint; two are linked when theirs differ in
at most a few bits. A tree of vantage points cuts the space of fingerprints
into shards: each inner node sends fingerprints within a radius of its vantage
point to one side and the others to the other side. Two fingerprints at most
``2h`` bits apart have a point between them that is at most ``h`` from either.
A fingerprint therefore visits every shard that its ball of radius ``h`` can
touch by the triangle inequality, and each linked pair meets in the shard of
its midpoint. Shards are compared exactly, on their own.

The tree is grown from a bounded sample; that decides only how even the shards
are, never which pairs are found.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.components import components
from callgrid.llm.staging import staged

#: Distinct fingerprints a shard should have, and levels of the tree at most.
SHARD_ROWS, LEVELS = 8192, 16
#: Fingerprints sampled per shard to grow the tree: about 2 million at most,
#: 8 bytes each on the driver, and never more than 1 in 128 of them.
SAMPLE_PER_SHARD = 32
#: Shingles hashed at once, so that very long texts need no more memory.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of a UTF-8 text, A-Z lower-cased.

    Bit i is set when it is set in over half of the shingles' XXH64 hashes.
    A text with fewer words is one shingle; one without words gives 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    ones, shingles = np.zeros(64, np.int64), max(1, len(tokens) - words + 1)
    for at in range(0, shingles, BLOCK):
        part = tokens[at:at + BLOCK + words - 1]
        spans = zip(*(part[i:] for i in range(words))) if len(part) >= words else [part]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, spans), repeat(seed)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document."""
    def hashed(batches):
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text].cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def _vantage(points: np.ndarray, reach: int) -> tuple[int, int]:
    """A vantage point and radius near the median that few balls of radius ``reach`` cross."""
    best = (2.0, 0, 64)
    for point in points[:: max(1, len(points) // 8)][:8]:
        within = np.cumsum(np.bincount(np.bitwise_count(points ^ point), minlength=65)) / len(points)
        for radius in np.flatnonzero((within >= 0.3) & (within <= 0.7)):
            crossing = within[min(64, radius + reach)] - (within[radius - reach] if radius >= reach else 0)
            best = min(best, (float(crossing), int(point), int(radius)))
    return best[1], best[2]


def grow_tree(sample: np.ndarray, levels: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a complete binary tree, level by level."""
    points, radii = np.zeros(2 ** levels - 1, np.uint64), np.full(2 ** levels - 1, 64, np.int64)
    parts = {0: sample}
    for node in range(len(points)):
        part = parts.pop(node)
        if len(part) > 1:
            points[node], radii[node] = _vantage(part, reach)
        near = np.bitwise_count(part ^ points[node]) <= radii[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[near], part[~near]
    return points, radii


def shards_of(values: np.ndarray, tree: tuple[np.ndarray, np.ndarray], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shard) for every shard that the ball around a fingerprint may touch."""
    points, radii = tree
    rows, nodes = np.arange(len(values)), np.zeros(len(values), np.int64)
    for _ in range(len(points).bit_length()):
        apart = np.bitwise_count(values[rows] ^ points[nodes]).astype(np.int64)
        near, far = apart <= radii[nodes] + reach, apart > radii[nodes] - reach
        rows, nodes = np.concatenate([rows[near], rows[far]]), np.concatenate([2 * nodes[near] + 1, 2 * nodes[far] + 2])
    return rows, nodes - len(points)


def _spanning(values: np.ndarray, most: int) -> np.ndarray:
    """For each fingerprint the position of one in its linked group, the same for the whole group."""
    label = np.arange(len(values))
    while True:
        before = label.copy()
        for at in range(0, len(values), 1024):
            linked = np.bitwise_count(values[at:at + 1024, None] ^ values[None, :]) <= most
            label[at:at + 1024] = np.where(linked, label[None, :], len(values)).min(1)
        label = label[label]
        if (label == before).all():
            return label


def linked_within(values: np.ndarray, ids: np.ndarray, most: int):
    """Yield (id, id) arrays that connect all fingerprints at most ``most`` bits apart.

    Goes on splitting by vantage points until a part is small or can't be split.
    """
    reach, parts = (most + 1) // 2, [np.arange(len(values))]
    while parts:
        part = parts.pop()
        if len(part) > 512:
            point, radius = _vantage(values[part], reach)
            apart = np.bitwise_count(values[part] ^ np.uint64(point)).astype(np.int64)
            near, far = part[apart <= radius + reach], part[apart > radius - reach]
            if max(len(near), len(far)) < 0.9 * len(part):
                parts += [near, far]
                continue
        label = _spanning(values[part], most)
        other = np.flatnonzero(label != np.arange(len(part)))
        yield ids[part[other]], ids[part[label[other]]]


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          words: int = 3, most: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest id reachable over links of at most ``most``
    differing bits, the document itself included.

    Null and blank texts have fingerprint zero and are linked like others.
    Rows sharing an id are one document. A row with a null id joins the
    component of its fingerprint, or has a null one if it is alone there.
    """
    spark, reach = docs.sparkSession, (most + 1) // 2
    prints = staged(fingerprints(docs, id_column, text, words), "fingerprints")
    firsts = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    rows = firsts.count()
    levels = min(LEVELS, max(0, (rows // SHARD_ROWS).bit_length()))
    sample = firsts.where(F.pmod(F.xxhash64("fingerprint"), F.lit(rows // (SAMPLE_PER_SHARD << levels) + 1)) == 0).select("fingerprint")
    tree = grow_tree(np.sort(sample.toArrow().column(0).to_numpy().view(np.uint64)) if levels else
                     np.zeros(0, np.uint64), levels, reach)

    def dealt(batches):
        for batch in batches:
            row, shard = shards_of(batch.column(0).to_numpy().view(np.uint64), tree, reach)
            yield pa.RecordBatch.from_arrays([pa.array(shard), *(c.take(pa.array(row)) for c in batch.columns)],
                                             ["shard", "fingerprint", "first"])

    def pairs(shard: pd.DataFrame) -> pd.DataFrame:
        found = list(linked_within(shard["fingerprint"].to_numpy().view(np.uint64), shard["first"].to_numpy(), most))
        return pd.DataFrame({"a": np.concatenate([x for x, _ in found]), "b": np.concatenate([y for _, y in found])})

    links = (firsts.where("first IS NOT NULL").select("fingerprint", "first")
                   .mapInArrow(dealt, "shard long, fingerprint long, first long")
                   .groupBy("shard").applyInPandas(pairs, "a long, b long"))
    groups = firsts.join(components(links), F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                            words: int = 3, most: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id."""
    groups = near_duplicate_groups(docs, id_column, text, words, most)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, docs[id_column] == F.col("__dropped"), "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
