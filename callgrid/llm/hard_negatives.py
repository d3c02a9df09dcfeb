"""Hard negatives for contrastive training: rows of another label that score
almost as high as an anchor's positives.

Every positive opens a window of scores that its negatives may have. The
windows' upper limits cut the scores of an anchor into disjoint slots, so one
pass serves all windows: each task keeps the best few rows per slot, and
merging the slots from the lowest upwards gives, for every positive, the best
rows below its own limit.

All rows stream past blocks of anchors; neither side is shuffled. Scores are
inner products of vectors of whole numbers and exact.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrid.llm.best_rows import BestRows, bounded_blocks
from callgrid.llm.staging import staged

#: Components of the anchors that all rows pass at once, and anchors multiplied with a batch together.
BLOCK_COMPONENTS, TILE = 1 << 24, 2048
NONE = np.iinfo(np.int64).min


class Anchors:
    """A block of anchors, by length of their vectors."""

    def __init__(self, ids, labels, vectors):
        self.ids = np.array(ids, np.int64)
        self.codes: dict = {}
        self.labels = np.fromiter((self.codes.setdefault(x, len(self.codes)) for x in labels), np.int64, len(self.ids))
        lengths = np.fromiter(map(len, vectors), np.int64, len(self.ids))
        self.places = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
        self.vectors = {n: np.array([vectors[i] for i in places], np.int64) for n, places in self.places.items()}
        self.reach = {n: np.sqrt((v.astype(float) ** 2).sum(1).max()) for n, v in self.vectors.items()}

    def scored(self, batches):
        """Yield (anchor places, anchor labels, row ids, row labels, scores) for tiles of anchors and rows of one length."""
        for batch in batches:
            ids, values = batch.column(0).to_numpy(), batch.column(2)
            labels = np.fromiter(map(self.codes.get, batch.column(1).to_pylist(), repeat(-1)), np.int64, len(ids))
            lengths = values.value_lengths().to_numpy()
            for n in np.unique(lengths):
                if n in self.places:
                    some = np.flatnonzero(lengths == n)
                    rows = values.take(pa.array(some)).flatten().to_numpy().reshape(len(some), n)
                    # Sums of this size are exact in single or double precision, which multiply much faster.
                    reach = self.reach[n] * np.sqrt((rows.astype(float) ** 2).sum(1).max())
                    kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
                    turned = rows.astype(kind).T
                    for at in range(0, len(self.places[n]), TILE):
                        places = self.places[n][at:at + TILE]
                        yield places, self.labels[places], ids[some], labels[some], self.vectors[n][at:at + TILE].astype(kind) @ turned


def _best(rows: DataFrame, search, keep: int) -> DataFrame:
    """Best ``keep`` rows per anchor and slot over all tasks' results."""
    found = rows.mapInArrow(search, "anchor_id long, slot int, score long, id long")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.dense_rank().over(best)).where(F.col("place") <= keep).distinct()


def _results(anchors: Anchors, best: BestRows, slots: int):
    group, score, row = best.result()
    yield pa.RecordBatch.from_arrays([pa.array(anchors.ids[group // slots]), pa.array((group % slots).astype(np.int32)), pa.array(score), pa.array(row)],
                                     ["anchor_id", "slot", "score", "id"])


def _positives(rows: DataFrame, shared, keep: int) -> DataFrame:
    def search(batches):
        anchors = shared.value
        best = BestRows(np.full(len(anchors.ids), NONE + 1), keep)
        for places, own, ids, labels, scores in anchors.scored(batches):
            anchor, row = np.nonzero((own[:, None] == labels) & (scores >= best.least[places][:, None]))
            other = anchors.ids[places[anchor]] != ids[row]
            anchor, row = anchor[other], row[other]
            best.add(places[anchor], scores[anchor, row].astype(np.int64), ids[row])
        yield from _results(anchors, best, 1)

    return _best(rows, search, keep)


def _negatives(rows: DataFrame, shared, limits, keep: int) -> DataFrame:
    """Best rows of other labels per slot; slot i reaches from the limit of positive i + 1, exclusive, to that of positive i."""
    def search(batches):
        anchors, (upper, least) = shared.value, limits.value
        slots, best = upper.shape[1], BestRows(least.ravel().copy(), keep)
        for places, own, ids, labels, scores in anchors.scored(batches):
            lowest = best.least.reshape(-1, slots)[places].min(1)
            anchor, row = np.nonzero((scores >= lowest[:, None]) & (scores <= upper[places, :1]))
            other = own[anchor] != labels[row]
            anchor, row = anchor[other], row[other]
            score, anchor = scores[anchor, row].astype(np.int64), places[anchor]
            group = anchor * slots + (score[:, None] <= upper[anchor]).sum(1) - 1
            enough = score >= best.least[group]
            best.add(group[enough], score[enough], ids[row[enough]])
        yield from _results(anchors, best, slots)

    return _best(rows, search, keep)


def _limits(anchors: Anchors, positives: DataFrame, count: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper limit of every anchor's slots, and the least score worth keeping in each."""
    held = positives.select("anchor_id", "place", "score").toArrow()
    anchor, place, score = (held.column(i).to_numpy() for i in range(3))
    order = np.argsort(anchors.ids)
    anchor = order[np.searchsorted(anchors.ids, anchor, sorter=order)]
    upper = np.full((len(anchors.ids), count), NONE)
    least = np.full(upper.shape, np.iinfo(np.int64).max)
    hundreds, rest = np.divmod(score, 100)  # keeps the products within 64 bits
    upper[anchor, place - 1], least[anchor, place - 1] = high * hundreds + high * rest // 100, low * hundreds - (-low * rest // 100)
    below = np.column_stack([upper[:, 1:], np.full(len(upper), NONE)])
    return upper, np.maximum(least, below + 1)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   id_column: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score).

    An anchor's positives are its best-scoring other rows of the same label.
    For each of them, the negatives are the best rows of other labels that score
    at least ``low`` and at most ``high`` percent of the positive's score. Equal
    scores go by ascending id. A positive without such rows gives none.

    Vectors hold whole numbers. Rows with a null id, label, vector or component
    take no part; an anchor meets vectors of its own length. A repeated row
    counts once. Of anchors that share an id, the smallest by label and vector
    counts. Scores have to fit into 64 bits.
    """
    spark = vectors.sparkSession

    def read(df):
        values = df[vector].cast("array<long>")
        rows = df.select(df[id_column].cast("long").alias("id"), df[label].alias("label"), values.alias("v"))
        return rows.where("id is not null and label is not null and size(v) > 0 and forall(v, x -> x is not null)")

    rows = read(vectors).sortWithinPartitions("id")
    asked = read(anchors).groupBy("id").agg(F.min(F.struct("label", "v")).alias("x")).select("id", "x.label", "x.v")
    out = []
    for block in bounded_blocks(asked, "id", F.size("v"), BLOCK_COMPONENTS):
        held = Anchors(*zip(*block.collect())) if not block.isEmpty() else Anchors([], [], [])
        shared = spark.sparkContext.broadcast(held)
        near = staged(_positives(rows, shared, positives), "positives")
        limits = spark.sparkContext.broadcast(_limits(held, near, positives, low, high))
        found = _negatives(rows, shared, limits, negatives)
        mine = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "score", "id"))).alias("positives"))
        slots = found.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", (-F.col("score")).alias("score"), "id")).alias("found"))
        out.append(_windows(mine.join(slots, "anchor_id"), positives, negatives, low))
    return reduce(DataFrame.unionAll, out)


def _windows(anchors: DataFrame, positives: int, negatives: int, low: int) -> DataFrame:
    """Merge the slots from the lowest upwards; what has come together by a positive's own slot holds its negatives."""
    merged, best = [], F.array().cast("array<struct<score:bigint,id:bigint>>")
    for slot in reversed(range(positives)):
        own = F.transform(F.filter("found", lambda x: x["slot"] == slot), lambda x: F.struct(x["score"].alias("score"), x["id"].alias("id")))
        best = F.slice(F.array_sort(F.concat(own, best)), 1, negatives)
        merged.insert(0, best)
    pairs = anchors.select("anchor_id", "positives", F.array(*merged).alias("merged"))
    pairs = pairs.select("anchor_id", F.explode(F.arrays_zip("positives", F.slice("merged", 1, F.size("positives")).alias("best"))).alias("x"))
    pairs = pairs.select("anchor_id", F.col("x.positives.id").alias("positive_id"), F.col("x.positives.score").alias("positive_score"), F.col("x.best").alias("best"))
    wide = lambda score: score.cast("decimal(38,0)")
    fitting = F.filter("best", lambda x: -100 * wide(x["score"]) >= low * wide(F.col("positive_score")))
    return (pairs.select("anchor_id", "positive_id", "positive_score", F.posexplode(fitting).alias("at", "negative"))
                 .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                         "positive_score", (-F.col("negative.score")).alias("negative_score")))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding.

    Components are scaled to whole numbers. Every seventh vector moves to the
    next label, so that labels don't follow the vectors' neighbourhoods alone.
    """
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table.where(finite).select("vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("embedding"))
    return hard_negatives(rows, rows.where("vec_id % 50 = 0"))
