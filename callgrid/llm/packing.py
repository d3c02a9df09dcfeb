"""Harmonic packing of tokenised documents into sequences of fixed capacity.

Piece lengths fall into classes by reciprocals of the capacity: class k holds
lengths that fit k times but not k + 1 times, and each of its sequences takes k
pieces. As documents may be cut, a document first gives whole sequences, then
pieces of exactly capacity/2, /4, /8 and /16, whose classes fill sequences
without a gap; only a tail of under 1/16 is left as it is, and its classes
waste at most 1/17 of a sequence.

Packing runs independently in buckets of documents. The few pieces of a bucket
that don't complete a sequence of their class are laid one after the other,
longest first.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callgrid.llm.staging import Numbered, small_batches, tokenizer_file

CAPACITY = 1024
#: A tail is shorter than CAPACITY / TAIL.
TAIL = 16
#: Pieces packed together by one task.
BUCKET_PIECES = 20_000
#: Stretches of text a worker keeps the tokens of.
CACHED = 200_000


#: How a byte-level BPE splits text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Encoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    A byte-level BPE never joins text across a space that precedes a visible
    character, so each stretch between such spaces is encoded once and its ids
    are reused; new stretches are encoded together. Where the tokenizer file is
    of another kind, whole texts go through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        before, vocabulary = spec.get("pre_tokenizer") or {}, spec["model"].get("vocab") or {}
        self.special = [x["content"] for x in spec.get("added_tokens", [])]
        merged = [vocabulary.get("".join(x if isinstance(x, list) else x.split(" "))) for x in spec["model"].get("merges", [])]
        self.fast = None
        if (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                and not spec.get("normalizer") and merged and merged == sorted(merged)):
            symbols = _byte_symbols()
            ranks = {bytes(map(symbols.__getitem__, piece)): rank for piece, rank in vocabulary.items() if piece not in self.special}
            self.fast = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
            self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
            self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.reset()

    def reset(self):
        self.numbers, self.ids = Numbered(), []

    def whole(self, text: str) -> bytes:
        if self.fast is None or any(x in text for x in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def _stretches(self, fresh: list[str]) -> list[bytes]:
        """Ids of stretches that each begin with a space."""
        text = "".join(fresh)
        if any(x in text for x in self.special):
            return [self.whole(x) for x in fresh]
        ids = self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4")
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(x.encode()) for x in fresh])) + 1
        whole, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [whole[a:b] for a, b in zip(cuts, cuts[1:])]

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.numbers) > CACHED:
            self.reset()
        found = []
        for text in texts:
            first, *rest = text.split(" ")
            if self.fast is None or not all(rest) or any(map(str.isspace, [x[0] for x in rest])):
                found.append((self.whole(text), ()))
            else:
                found.append((self.whole(first), np.fromiter(map(self.numbers.__getitem__, rest), np.int32, len(rest))))
        fresh, self.numbers.fresh = self.numbers.fresh, []
        if fresh:
            self.ids += self._stretches([" " + x for x in fresh])
        return [first + b"".join(map(self.ids.__getitem__, rest)) for first, rest in found]


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths a document of so many tokens is cut into, in order."""
    lengths, size = [capacity] * (tokens // capacity), capacity // 2
    tokens %= capacity
    while size >= capacity // TAIL:
        if tokens >= size:
            lengths.append(size)
            tokens -= size
        size //= 2
    return lengths + [tokens] * (tokens > 0)


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Every document's tokens, closed by the id ``end`` and cut for packing.

    One row per piece: doc_id, start, length, doc_tokens and ids (little-endian
    unsigned 32-bit numbers). A null text is empty: its document is ``end`` alone.
    """
    last = np.array([end], "<u4").tobytes()

    def cut(batches):
        encoder = _Encoder(tokenizer)
        for batch in small_batches(batches, 1):
            rows, starts, lengths, totals, ids = [], [], [], [], []
            for row, found in enumerate(encoder([x or "" for x in batch.column(1).to_pylist()])):
                found, start = found + last, 0
                for length in piece_lengths(len(found) // 4, capacity):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(len(found) // 4)
                    ids.append(found[4 * start:4 * (start + length)])
                    start += length
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)),
                 pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(cut, f"doc_id {docs.schema[id_column].dataType.simpleString()}, start long, length long, "
                                "doc_tokens long, ids binary")


def expected_pieces(docs: DataFrame, text: str = "text", capacity: int = CAPACITY) -> int:
    """About how many pieces ``docs`` give: four for each document, and the whole sequences of long ones if every byte were a token."""
    return docs.agg(F.count("*") * 4 + F.coalesce(F.sum(F.floor(F.octet_length(docs[text].cast("string")) / capacity)), F.lit(0))).first()[0]


def pack(pieces: DataFrame, expected: int, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, start, length, ...) with sequence_id and offset.

    ``expected`` is about how many pieces there are; it sets the number of
    buckets. Each sequence's pieces lie without gaps from offset 0 and never
    exceed ``capacity``. Every piece goes to exactly one sequence, repeated
    rows included.
    """
    buckets = expected // BUCKET_PIECES + 1
    pieces = (pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
                    .withColumn("fits", F.floor(F.lit(capacity) / F.col("length"))))
    kind = Window.partitionBy("bucket", "fits")
    order = ["doc_id", "start"]
    pieces = (pieces.withColumn("place", F.row_number().over(kind.orderBy(*order)) - 1)
                    .withColumn("rest", F.col("place") >= F.count("*").over(kind) - F.count("*").over(kind) % F.col("fits")))
    # Powers of two come first and longest first, so none crosses a sequence's end;
    # tails start a new sequence early enough for the longest of them to fit.
    tail = F.col("length") < capacity // TAIL
    before = F.sum("length").over(Window.partitionBy("bucket", "rest", tail).orderBy(F.desc("length"), *order)
                                  .rowsBetween(Window.unboundedPreceding, -1))
    room = F.when(tail, capacity - capacity // TAIL).otherwise(capacity)
    pieces = pieces.withColumn("group", F.when(F.col("rest"), F.floor(F.coalesce(before, F.lit(0)) / room))
                                         .otherwise(F.floor(F.col("place") / F.col("fits"))))
    pieces = pieces.withColumn("kind", F.when(~F.col("rest"), F.col("fits")).when(tail, F.lit(0)).otherwise(F.lit(-1)))
    inside = Window.partitionBy("bucket", "kind", "group").orderBy(F.desc("length"), *order).rowsBetween(Window.unboundedPreceding, -1)
    kinds = capacity + 2
    return (pieces.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
                  .withColumn("sequence_id", (F.col("group") * buckets + F.col("bucket")) * kinds + F.col("kind") + 1)
                  .drop("bucket", "fits", "place", "rest", "group", "kind"))


def sequences(packed: DataFrame, capacity: int = CAPACITY, pad: int = 0) -> DataFrame:
    """The packed token ids, one row per sequence: sequence_id, tokens, ids.

    ``ids`` is filled up with ``pad`` to ``capacity``, except when the number of
    tokens is a power of two.
    """
    filler = F.unhex(F.lit(pad.to_bytes(4, "little").hex()))
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    missing = F.when(F.bit_count("tokens") == 1, 0).otherwise(capacity - F.col("tokens"))
    return whole.select("sequence_id", "tokens", F.concat(joined, F.aggregate(
        F.array_repeat(filler, missing.cast("int")), F.lit(b""), lambda done, part: F.concat(done, part))).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_with_checksums(docs)


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` (doc_id, text); the pieces carry crc32 of their ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(pieces, expected_pieces(docs)).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
