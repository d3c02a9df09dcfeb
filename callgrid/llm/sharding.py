"""Shards of nearly equal size, cut by a k-d tree over document metadata.

The tree starts with all rows as one node that has to give a number of shards.
A node is cut along its widest dimension at the weighted median (or at 2/5,
3/7, ... where its shards don't halve), until every leaf is one shard. Medians
come from histograms that Spark sums for all nodes of a level at once and that
narrow down to a single value; the driver sees a fixed number of bins.

Rows with equal coordinates stay together, so copies of a text share a shard
as long as that leaves the cut near its mark; a larger group is cut by a hash
of the row's id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrid.llm.staging import staged

BINS = 4096
#: Share of a shard's size by which a cut may miss its mark to keep equal rows together.
SLACK = 0.05
#: Rows numbered together by one task.
NUMBERED_ROWS = 20_000
#: Column, value of the hash of an id: 0 to 2^32 - 1.
TIE, TIES = "__tie", 1 << 32


@dataclass
class _Node:
    shards: int
    first: int
    size: int
    low: dict
    high: dict
    dimension: str = ""
    value: int = 0
    tie: int = 0
    children: list = field(default_factory=list)


def _leaf_number(node: _Node, numbers: dict):
    """Expression of the number that ``numbers`` gives the leaf a row falls into."""
    if not node.children:
        return F.lit(numbers.get(id(node), -1))
    at = F.col(node.dimension)
    left = (at < node.value) | ((at == node.value) & (F.col(TIE) < node.tie))
    return F.when(left, _leaf_number(node.children[0], numbers)).otherwise(_leaf_number(node.children[1], numbers))


def _quantiles(rows: DataFrame, columns: list, low: list[int], high: list[int], marks: list[float]):
    """Per node, the value at which the summed size reaches its mark: (value, size below, size at it).

    ``rows`` has node and size; ``columns`` are the values looked at by node."""
    nodes, below, at = range(len(marks)), [0] * len(marks), [0] * len(marks)
    low, high = list(low), list(high)
    value = F.element_at(F.array(*columns), F.col("node") + 1)
    while any(low[n] < high[n] or not at[n] for n in nodes):
        steps = [max(1, -(-(high[n] - low[n] + 1) // BINS)) for n in nodes]
        pick = lambda numbers: F.element_at(F.array(*[F.lit(x).cast("long") for x in numbers]), F.col("node") + 1)
        sums = {(r.node, r.bin): r.size for r in rows.withColumn("value", value)
                .where(F.col("value").between(pick(low), pick(high)))
                .groupBy("node", F.floor((F.col("value") - pick(low)) / pick(steps)).alias("bin"))
                .agg(F.sum("size").alias("size")).collect()}
        for n in nodes:
            bins = sorted(b for m, b in sums if m == n)
            if not bins:
                low[n], at[n] = high[n], at[n] or 1
                continue
            for b in bins:
                if below[n] + sums[n, b] >= marks[n] or b == bins[-1]:
                    low[n], high[n], at[n] = low[n] + b * steps[n], min(high[n], low[n] + (b + 1) * steps[n] - 1), sums[n, b]
                    break
                below[n] += sums[n, b]
    return [(low[n], below[n], at[n]) for n in nodes]


def assign_shards(rows: DataFrame, shards: int, dimensions: list[str], id_column: str = "doc_id", size: str = "size") -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) such that the shards' sizes are nearly equal.

    Dimensions are whole numbers without nulls; sizes are positive. Rows with
    equal dimensions share a shard unless that moved a cut by more than SLACK
    of a shard. A row itself is never divided, so shards differ by up to the
    largest row where rows are large.
    """
    rows = rows.withColumn(TIE, F.pmod(F.xxhash64(id_column), F.lit(TIES)))
    ends = rows.agg(F.sum(size).alias("size"), *[f(d).cast("long").alias(f"{k}{i}") for i, d in enumerate(dimensions)
                                                 for k, f in (("low", F.min), ("high", F.max))]).first()
    if ends["size"] is None:
        return rows.withColumn("shard", F.lit(0)).drop(TIE)
    spans = [max(1, ends[f"high{i}"] - ends[f"low{i}"]) for i in range(len(dimensions))]
    root = _Node(shards, 0, ends["size"], {d: ends[f"low{i}"] for i, d in enumerate(dimensions)}, {d: ends[f"high{i}"] for i, d in enumerate(dimensions)})
    level, leaf_size = [root], ends["size"] / shards
    while level := [n for n in level if n.shards > 1]:
        for node in level:
            node.dimension = max(zip(dimensions, spans), key=lambda d: (node.high[d[0]] - node.low[d[0]]) / d[1])[0]
        inside = (rows.withColumn("node", _leaf_number(root, {id(n): i for i, n in enumerate(level)})).where("node >= 0")
                      .withColumn("size", F.col(size)))
        marks = [n.size * (n.shards // 2) / n.shards for n in level]
        found = _quantiles(inside, [F.col(n.dimension).cast("long") for n in level], [n.low[n.dimension] for n in level],
                           [n.high[n.dimension] for n in level], marks)
        divided = []
        for i, (node, mark, (value, below, at)) in enumerate(zip(level, marks, found)):
            node.value, left = min(((value, below), (value + 1, below + at)), key=lambda c: abs(c[1] - mark))
            if abs(left - mark) > SLACK * leaf_size:
                node.value, left = value, below
                divided.append(i)
            node.children = [left]
        if divided:
            equal = inside.where(F.element_at(F.array(*[F.col(n.dimension) == n.value for n in level]), F.col("node") + 1)
                                 & F.col("node").isin(divided))
            ties = _quantiles(equal.withColumn("node", F.array_position(F.array(*map(F.lit, divided)), F.col("node")).cast("int") - 1),
                              [F.col(TIE)] * len(divided), [0] * len(divided), [TIES - 1] * len(divided),
                              [marks[i] - found[i][1] for i in divided])
            for i, (value, below, at) in zip(divided, ties):
                wanted = marks[i] - found[i][1]
                level[i].tie, more = min(((value, below), (value + 1, below + at)), key=lambda c: abs(c[1] - wanted))
                level[i].children[0] += more
        following = []
        for node in level:
            (left,), half, cut = node.children, node.shards // 2, node.dimension
            node.children = [_Node(half, node.first, left, node.low, node.high | {cut: min(node.high[cut], node.value if node.tie else node.value - 1)}),
                             _Node(node.shards - half, node.first + half, node.size - left, node.low | {cut: node.value}, node.high)]
            following += node.children
        level = following
    leaves, stack = {}, [root]
    while stack:
        node = stack.pop()
        stack += node.children
        if not node.children:
            leaves[id(node)] = node.first
    return rows.withColumn("shard", _leaf_number(root, leaves)).drop(TIE)


def numbered_within(rows: DataFrame, group: str, count: int, id_column: str = "doc_id", name: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 within each group, in no particular order.

    Groups are cut into parts by a hash of the id; parts are numbered on their
    own, after the summed sizes of the parts before them. ``count`` is about
    the number of rows.
    """
    rows = rows.withColumn("__part", F.pmod(F.xxhash64(id_column), F.lit(count // NUMBERED_ROWS + 1)))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "__part").count().select(group, "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(group, "__part").orderBy(id_column)
    return (rows.join(parts, [group, "__part"])
                .withColumn(name, F.col("__before") + F.row_number().over(inside) - 1).drop("__part", "__before"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard of nearly equal bytes, and its place there."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32")), "document-sizes")
    placed = numbered_within(assign_shards(rows, shards, ["size", "text_crc32"]), "shard", rows.count())
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
