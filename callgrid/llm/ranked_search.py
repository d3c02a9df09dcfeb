"""Ranked lexical search: term-at-a-time with a limited set of accumulators.

One pass over the texts writes, for every document, its length and how often it
holds each term that some query asks for. Document frequencies and the mean
length come from that table. Then every task turns its share of the table into
postings and answers all queries on it: a query's terms are taken rarest first,
and a document met for the first time gets an accumulator only while the terms
still to come could lift it to the query's best scores so far. After that point
the remaining terms update the documents that have one, exactly. Only each
task's best documents are shuffled.

The score is a saturated term frequency with length normalisation in whole
numbers, so that the same texts get the same scores on every machine.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from callgrid.llm.best_rows import bounded_blocks
from callgrid.llm.staging import small_batches, staged

#: Everything in ASCII but letters and digits parts terms; capitals count as small letters.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Characters of query text answered in one pass over the documents, at most about.
QUERY_TEXT = 1 << 22
#: Postings and documents that a task scores together, at most about.
POSTINGS, DOCUMENTS = 1 << 21, 1 << 16


def terms(text: bytes) -> list[bytes]:
    """Terms of a text in UTF-8, in order and with repeats."""
    return text.translate(TERMS).split()


def best_documents(wanted: list[tuple[int, int]], postings, bounds: dict, documents: int, keep: int, least: int = 1):
    """(documents, scores): every document that scores at least ``least`` and is among the ``keep`` best or equal to them.

    ``wanted`` lists (term, weight), rarest first; ``postings(term)`` gives the
    documents and the impacts of a term, and ``bounds`` its highest impact.
    """
    wanted = [(t, w) for t, w in wanted if t in bounds]
    coming = np.cumsum([0] + [w * bounds[t] for t, w in reversed(wanted)])[::-1]
    scores, held = np.zeros(documents, np.int64), None
    for (term, weight), rest in zip(wanted, coming):
        found, impacts = postings(term)
        if held is None:
            # The best partial scores bound the final ones from below; no partial score exceeds what has come so far.
            if rest < coming[0] - rest and len(partial := scores[scores > 0]) >= keep:
                least = max(least, int(np.partition(partial, -keep)[-keep]))
            if rest < least:
                held = scores > 0
        if held is not None:
            some = held[found]
            found, impacts = found[some], impacts[some]
        scores[found] += weight * impacts
    found = np.flatnonzero(scores >= least)
    if len(found) > keep:
        found = found[scores[found] >= np.partition(scores[found], -keep)[-keep]]
    return found, scores[found]


def _term_table(docs: DataFrame, vocabulary, id_column: str, text: str) -> DataFrame:
    """(doc_id, n, terms, times) of the documents with any term; ``terms`` are numbers of the wanted ones among them."""
    def count(batches):
        numbers = vocabulary.value
        for batch in small_batches(batches, 1):
            ids, lengths, ends, found, times = [], [], [0], [], []
            for row, value in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                if value and (words := terms(value)):
                    counts = Counter(map(numbers.get, words))
                    counts.pop(None, None)
                    ids.append(row)
                    lengths.append(len(words))
                    found.extend(counts)
                    times.extend(counts.values())
                    ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids, pa.int64())), pa.array(lengths, pa.int64()), *lists],
                                             ["doc_id", "n", "terms", "times"])

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(count, f"doc_id {docs.schema[id_column].dataType.simpleString()}, n long, terms array<int>, times array<int>")


def _gathered(batches):
    """Join Arrow batches of the term table to larger ones."""
    held, rows, postings = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, postings = rows + batch.num_rows, postings + len(batch.column(2).flatten())
        if rows >= DOCUMENTS or postings >= POSTINGS:
            yield pa.concat_batches(held)
            held, rows, postings = [], 0, 0
    if rows:
        yield pa.concat_batches(held)


def _first_by_id(found: np.ndarray, scores: np.ndarray, ids: pa.Array, keep: int):
    """The ``keep`` highest scores, equal ones by ascending id."""
    if len(found) <= keep:
        return found, scores
    order = pc.sort_indices(pa.table({"score": scores, "id": ids.take(pa.array(found))}),
                            [("score", "descending"), ("id", "ascending")], null_placement="at_start").to_numpy()[:keep]
    return found[order], scores[order]


def _search(docs: DataFrame, queries: list[set[bytes]], keep: int, id_column: str, text: str) -> DataFrame:
    """(query, doc_id, score, rank): the best documents of each query, given by its terms and named by its place."""
    spark = docs.sparkSession
    vocabulary = {term: number for number, term in enumerate(sorted({t for words in queries for t in words}))}
    table = staged(_term_table(docs, spark.sparkContext.broadcast(vocabulary), id_column, text), "term-table")
    total = table.agg(F.count("*").alias("documents"), F.sum("n").alias("length")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for r in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    documents, length = total.documents, total.length or 1
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    wanted = []
    for words in queries:
        numbers = np.array(sorted(vocabulary[x] for x in words), np.int64)
        numbers = numbers[np.argsort(holding[numbers], kind="stable")]
        wanted.append([(int(t), int(weights[t])) for t in numbers if holding[t] and weights[t] > 0])
    shared = spark.sparkContext.broadcast(wanted)

    def answer(batches):
        best = defaultdict(list)  # each query's best scores in this task so far
        for part in _gathered(batches):
            sizes = part.column(2).value_lengths().to_numpy()
            term, times = (part.column(i).flatten().to_numpy() for i in (2, 3))
            if not len(term):
                continue
            order = np.argsort(term, kind="stable")
            term, times, row = term[order], times[order].astype(np.int64), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
            norm = 10 + 90 * part.column(1).to_numpy() * documents // length
            impact = 1_000_000_000 * times // (1000 * times + 8 * norm[row])
            present, starts = np.unique(term, return_index=True)
            places = dict(zip(present.tolist(), map(slice, starts.tolist(), [*starts[1:].tolist(), len(term)])))
            bounds = dict(zip(present.tolist(), np.maximum.reduceat(impact, starts).tolist()))
            out = []
            for query, mine in enumerate(shared.value):
                known = best[query]
                found, scores = best_documents(mine, lambda t: (row[places[t]], impact[places[t]]), bounds, len(sizes), keep,
                                               known[0] if len(known) == keep else 1)
                found, scores = _first_by_id(found, scores, part.column(0), keep)
                best[query] = sorted([*known, *scores.tolist()])[-keep:]
                out.append((np.full(len(found), query), found, scores))
            query, found, scores = map(np.concatenate, zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(query), part.column(0).take(pa.array(found)), pa.array(scores)], ["query", "doc_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (table.mapInArrow(answer, f"query long, doc_id {table.schema['doc_id'].dataType.simpleString()}, score long")
                 .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep))


def ranked_search(docs: DataFrame, queries: DataFrame, keep: int = 10, id_column: str = "doc_id", text: str = "text",
                  query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(item_id, rank from 1, doc_id, score): each query's ``keep`` best documents with a score above 0.

    Equal scores rank by ascending document id. A query or document without any
    term has no results. Rows of ``queries`` that share an id are one query for
    the terms of all; every row of ``docs`` is a document, repeated ones too.
    """
    spark = docs.sparkSession
    asked = queries.select(queries[query_id].alias("item_id"), queries[query_text].cast("string").alias("text"))
    numbered = StructType([StructField("query", LongType()), StructField("item_id", asked.schema["item_id"].dataType)])
    found = []
    for block in bounded_blocks(asked, "item_id", F.length("text"), QUERY_TEXT):
        words = defaultdict(set)
        for r in block.collect():
            words[r.item_id].update(terms((r.text or "").encode()))
        names = spark.createDataFrame(list(enumerate(words)), numbered)
        found.append(_search(docs, list(words.values()), keep, id_column, text).join(F.broadcast(names), "query"))
    return reduce(DataFrame.unionAll, found).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every benchmark item in wording."""
    return ranked_search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
