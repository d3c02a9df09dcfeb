"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

Vectors belong to lists around centroids, and a query looks into the lists
nearest to it. There, inner products of randomly rotated vectors grow by blocks
of columns; after each block a test on the partial distance drops the
candidates that almost surely can't reach the query's best ones so far. Because
the rotation is random, the share of a squared distance that lies in the first
d of D columns follows a Beta(d/2, (D-d)/2) distribution, whose mean and spread
give the test. What is left is scored exactly, on the original vectors.

All rows stream past blocks of queries, so no vector is shuffled. A query
starts with a bound from a sample of the rows, and every batch raises it.

How many lists a query needs is measured: some queries are compared with all
rows, and enough lists are probed to hold the wanted share of their neighbours.
A query whose lists hold too few vectors goes on to the next ones.

Vectors of different lengths are searched apart. Lengths that few rows have
need no lists: their queries meet all of them.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrid.llm.best_rows import BestRows, bounded_blocks
from callgrid.llm.staging import staged

#: Vectors the centroids are fitted on, vectors that give a query its first bound, and queries the number of probes is measured with, at most (about).
FITTED, BOUNDING, MEASURED = 16_384, 4096, 64
#: Share of true neighbours that the probed lists have to hold.
RECALL = 0.97
#: Columns added between two tests, and standard deviations beyond which a candidate is dropped.
BLOCK, DEVIATIONS = 16, 3.0
#: Share of pairs left from which on they are followed one by one.
FEW = 0.05
#: A length with fewer rows needs no lists.
LISTED = 8192
#: Components of the queries that all rows pass at once, of the rows that a task searches together, and queries compared together.
BLOCK_COMPONENTS, BATCH_COMPONENTS, TILE = 1 << 23, 1 << 21, 2048


def usable(vector: Column) -> Column:
    """True for a vector without null or non-finite components that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@lru_cache(4)
def random_rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(0).normal(size=(size, size)))[0]


def fit_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Unit centroids of spherical k-means, started from evenly spaced sample rows."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centres = unit[np.linspace(0, len(unit) - 1, lists).astype(int)]
    for _ in range(10):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def lists_to_probe(nearness: np.ndarray, held: np.ndarray, probes: int, wanted: int) -> np.ndarray:
    """Which lists (columns) each query (row) probes: its ``probes`` nearest ones, and further ones until they hold ``wanted`` vectors."""
    order = np.argsort(-nearness, axis=1)
    before = np.cumsum(held[order], axis=1) - held[order]
    probed = np.zeros(nearness.shape, bool)
    np.put_along_axis(probed, order, (np.arange(order.shape[1]) < probes) | (before < wanted), 1)
    return probed


def scan(asked: np.ndarray, points: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, point) pairs that the tests leave as candidates for inner products of at least ``least``.

    Both sides are rotated, in single precision and of moderate size.
    """
    size, own, norms = asked.shape[1], (asked ** 2).sum(1), (points ** 2).sum(1)
    least = least - 4e-6 * np.sqrt(own * norms.max())  # rounding must not cost a candidate
    pairs, done, ours, theirs = None, np.float32(0), 0, 0
    for start in range(0, size, BLOCK):
        a, b = asked[:, start:start + BLOCK], points[:, start:start + BLOCK]
        ours, theirs, end = ours + (a ** 2).sum(1), theirs + (b ** 2).sum(1), min(size, start + BLOCK)
        # A pair stays while its partial distance is within this share of the largest one that still reaches ``least``.
        share = end / size + DEVIATIONS * np.sqrt(2 * end * (size - end) / (size * size * (size + 2)))
        left, right = ((ours - share * own) / 2 + share * least, (theirs - share * norms) / 2) if end < size else (least, np.zeros(len(points)))
        left, right = left.astype(np.float32), right.astype(np.float32)
        if pairs is None:
            done = done + a @ b.T
            kept = done - right >= left[:, None]
            if end == size or np.count_nonzero(kept) < FEW * kept.size:
                pairs = np.nonzero(kept)
                done = done[pairs]
        else:
            done = done + np.einsum("ij,ij->i", a[pairs[0]], b[pairs[1]])
            kept = done - right[pairs[1]] >= left[pairs[0]]
            pairs, done = (pairs[0][kept], pairs[1][kept]), done[kept]
    return pairs


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Scores of pairs of vectors; the same pair gives the same number everywhere."""
    return (left * right).sum(1)


def _vectors(values: pa.ListArray, size: int) -> np.ndarray:
    return values.flatten().to_numpy().reshape(-1, size)


class Lists:
    """Centroids by vector length; other lengths have one list."""

    def __init__(self, centres: dict[int, np.ndarray]):
        self.centres = centres

    def of(self, vectors: np.ndarray) -> np.ndarray:
        centres = self.centres.get(vectors.shape[1])
        return np.zeros(len(vectors), np.int64) if centres is None else (vectors @ centres.T).argmax(1)


class Queries:
    """A block of queries, by length of their vectors."""

    def __init__(self, block: pa.Table):
        block = block.combine_chunks()
        self.ids, values = block["id"].to_numpy(), block["v"].combine_chunks()
        self.least = block["least"].to_numpy().copy()
        lengths, probed = values.value_lengths().to_numpy() if len(block) else np.zeros(0), block["probed"].to_pylist()
        self.places = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
        self.vectors = {n: _vectors(values.take(pa.array(places)), n) for n, places in self.places.items()}
        self.probed = {n: np.array([np.frombuffer(probed[i], np.uint8) for i in places]) for n, places in self.places.items()}
        self.turned: dict[int, tuple] = {}

    def rotated(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The queries of one length, scaled to components of at most 1 and rotated, and their scales."""
        if size not in self.turned:
            scale = np.abs(self.vectors[size]).max(1)
            self.turned[size] = (self.vectors[size] / scale[:, None] @ random_rotation(size)).astype(np.float32), scale
        return self.turned[size]

    def search(self, lists: Lists, ids: np.ndarray, vectors: np.ndarray, best: BestRows) -> None:
        """Add the candidates among ``vectors`` of one length to ``best``."""
        size = vectors.shape[1]
        places, (asked, scales) = self.places[size], self.rotated(size)
        largest = np.abs(vectors).max()
        points, one = (vectors / largest @ random_rotation(size)).astype(np.float32), lists.of(vectors)
        for number in np.unique(one):
            rows = np.flatnonzero(one == number)
            probing = np.flatnonzero(self.probed[size][:, number >> 3] >> (7 - (number & 7)) & 1)
            for at in range(0, len(probing), TILE):
                some = probing[at:at + TILE]
                query, row = scan(asked[some], points[rows], best.least[places[some]] / (scales[some] * largest))
                query, row = some[query], rows[row]
                other = self.ids[places[query]] != ids[row]
                query, row = query[other], row[other]
                scores = inner_products(self.vectors[size][query], vectors[row])
                enough = scores >= best.least[places[query]]
                best.add(places[query[enough]], scores[enough], ids[row[enough]])


def _by_length(batches):
    """Yield (ids, vectors) of rows of one length, in order, from several Arrow batches together."""
    def parts(held):
        whole = pa.concat_batches(held)
        lengths = whole.column(1).value_lengths().to_numpy()
        for n in np.unique(lengths):
            some = pa.array(np.flatnonzero(lengths == n))
            yield whole.column(0).take(some).to_numpy(), _vectors(whole.column(1).take(some), int(n))

    held, components = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            components += len(batch.column(1).flatten())
        if components >= BATCH_COMPONENTS:
            yield from parts(held)
            held, components = [], 0
    if held:
        yield from parts(held)


def _measured(rows: DataFrame, asked: DataFrame, lists: Lists, size: int, nearest: int) -> tuple[int, np.ndarray]:
    """How many lists hold the wanted share of the neighbours of some queries of one length, and how many vectors each list holds."""
    centres = lists.centres[size]
    tried = _sample(asked, MEASURED, asked.count())
    tried_ids, tried = tried["id"].to_numpy(), _vectors(tried["v"].combine_chunks(), size) if len(tried) else np.zeros((0, size))

    def compared(batches):
        held = np.zeros(len(centres), np.int64)
        best = np.full((len(tried), nearest), -np.inf)
        at = np.zeros(best.shape, np.int64)
        for ids, vectors in _by_length(batches):
            one = lists.of(vectors)
            held += np.bincount(one, minlength=len(held))
            scores = np.hstack([best, np.where(tried_ids[:, None] == ids, -np.inf, tried @ vectors.T)])
            top = np.argpartition(-scores, nearest - 1, axis=1)[:, :nearest]
            best, at = np.take_along_axis(scores, top, 1), np.take_along_axis(np.hstack([at, np.broadcast_to(one, (len(tried), len(one)))]), top, 1)
        found = np.isfinite(best)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.nonzero(found)[0], np.full(len(held), -1))), pa.array(np.append(at[found], np.arange(len(held)))),
                                          pa.array(np.append(best[found], held.astype(float)))], ["query", "list", "figure"])

    found = staged(rows.mapInArrow(compared, "query long, list long, figure double"), "vector-lists")
    held = np.zeros(len(centres), np.int64)
    for r in found.where("query < 0").groupBy("list").agg(F.sum("figure").alias("rows")).collect():
        held[r["list"]] = r["rows"]
    best = Window.partitionBy("query").orderBy(F.desc("figure"))
    true = found.where("query >= 0").withColumn("place", F.row_number().over(best)).where(F.col("place") <= nearest).collect()
    order = np.argsort(np.argsort(-(tried @ centres.T), axis=1), axis=1)
    needed = np.sort([order[r.query, r["list"]] for r in true])
    return (int(needed[int(np.ceil(RECALL * len(needed))) - 1]) + 1 if len(needed) else len(centres)), held


def _sample(rows: DataFrame, most: int, count: int) -> pa.Table:
    """About ``most`` rows or fewer, the same ones at every run."""
    return rows.where(F.pmod(F.xxhash64("id"), F.lit(count // most + 1)) == 0).dropDuplicates(["id"]).orderBy("id").toArrow().combine_chunks()


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 20, id_column: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank from 1, vec_id, score): each query's nearest vectors by inner product.

    Candidates are the vectors as long as the query, without rows of its own
    id. Ties go to the smaller id. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do those with a null id. Repeated
    rows count once.
    """
    spark = vectors.sparkSession
    read = lambda df: df.select(df[id_column].cast("long").alias("id"), df[vector].cast("array<double>").alias("v")).where(F.col("id").isNotNull() & usable(F.col("v")))
    rows, asked = read(vectors), read(queries)
    counts = {r["size"]: r["count"] for r in rows.groupBy(F.size("v").alias("size")).count().collect()}
    if not counts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists, probes, samples = Lists({}), {}, {}
    for size in [n for n, count in counts.items() if count > LISTED]:
        mine = rows.where(F.size("v") == size)
        sample = _sample(mine, FITTED, counts[size])
        ids, sample = sample["id"].to_numpy(), _vectors(sample["v"].combine_chunks(), size)
        lists.centres[size] = fit_centroids(sample, min(len(sample), round(counts[size] ** 0.5 / 8)))
        samples[size] = ids[::len(ids) // BOUNDING + 1], sample[::len(ids) // BOUNDING + 1]
        probes[size] = _measured(mine, asked.where(F.size("v") == size), lists, size, nearest)

    def prepared(batches):
        """Queries with the lists they probe, as bits, their best rows in the sample of those lists, and the score that these reach."""
        for ids, values in _by_length(batches):
            for at in range(0, len(ids), TILE):
                own, some = ids[at:at + TILE], values[at:at + TILE]
                size, probed, least = values.shape[1], np.ones((len(own), 1), bool), np.full(len(own), -np.inf)
                near, scores = np.zeros((2, len(own), 0))
                if size in probes:
                    known, sample = samples[size]
                    probed = lists_to_probe(some @ lists.centres[size].T, probes[size][1], probes[size][0], nearest + 1)  # one may be the query itself
                    rough = np.where(probed[:, lists.of(sample)] & (own[:, None] != known), some @ sample.T, -np.inf)
                    if len(known) >= nearest:
                        top = np.argpartition(-rough, nearest - 1, axis=1)[:, :nearest]
                        near, scores = known[top], inner_products(np.repeat(some, nearest, 0), sample[top.ravel()]).reshape(top.shape)
                        enough = np.isfinite(np.take_along_axis(rough, top, 1)).all(1)
                        least[enough] = scores[enough].min(1)
                first = [pa.array([x if known else [] for x, known in zip(column.tolist(), np.isfinite(least))], pa.list_(kind))
                         for column, kind in ((near, pa.int64()), (scores, pa.float64()))]
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(list(some), pa.list_(pa.float64())), pa.array([x.tobytes() for x in np.packbits(probed, axis=1)], pa.binary()),
                                                  pa.array(least), *first], ["id", "v", "probed", "least", "near", "scores"])

    asked = staged(asked.mapInArrow(prepared, "id long, v array<double>, probed binary, least double, near array<long>, scores array<double>"), "vector-queries")
    found = [asked.select(F.col("id").alias("query_id"), F.explode(F.arrays_zip("near", "scores")).alias("x")).select("query_id", F.col("x.near").alias("vec_id"), F.col("x.scores").alias("score"))]
    for block in bounded_blocks(asked, "id", F.size("v"), BLOCK_COMPONENTS):
        shared = spark.sparkContext.broadcast(Queries(block.select("id", "v", "probed", "least").dropDuplicates(["id"]).toArrow()))

        def search(batches, shared=shared):
            block = shared.value
            best = BestRows(block.least.copy(), nearest)
            for ids, values in _by_length(batches):
                if values.shape[1] in block.places:
                    block.search(lists, ids, values, best)
            query, score, row = best.result()
            yield pa.RecordBatch.from_arrays([pa.array(block.ids[query]), pa.array(row), pa.array(score)], ["query_id", "vec_id", "score"])

        found.append(rows.sortWithinPartitions("id").mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= nearest)
            .distinct().select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
