"""Token counts of whole texts by rank-synchronous merging.

Texts fall into words at white space, and each distinct word is counted once
per worker. New words wait in one flat array of symbols with the bounds of each
word's pre-tokens. Every step finds the lowest-ranked pair of every pre-token
and joins all of them at the same time; pre-tokens without a mergeable pair
leave the array, and the symbols left in them are their tokens.

A BPE vocabulary built in order never makes a symbol after the first pair that
uses it, so all places of a pair can be joined at once. ``SymbolMerger``
refuses a merge list that breaks this order.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callgrid.llm.staging import Numbered, small_batches, tokenizer_file

#: Words a worker keeps the counts of.
CACHED = 500_000
#: Rank of a pair that can't be merged.
NEVER = np.int32(2**31 - 1)
#: Separators that Python's ``split`` takes for white space but tokenizers don't.
CONTROLS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[^\\S\x1c-\x1f]+")


class SymbolMerger:
    """Merges pairs of symbols by rank in many sequences at once."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        """``merges`` lists (left, right, joined) symbols, lowest rank first."""
        left, right, joined = np.array(merges, np.int64).reshape(-1, 3).T
        made = np.full(int(max(left.max(initial=0), right.max(initial=0), joined.max(initial=0))) + 1, -1)
        made[joined] = np.arange(len(joined))
        if len(np.unique(joined)) < len(joined) or (np.maximum(made[left], made[right]) >= np.arange(len(joined))).any():
            raise ValueError("merges must make each symbol once, before it is used")
        self.width = len(made)
        keys = left * self.width + right
        self.rank = np.argsort(keys).astype(np.int32)
        self.keys, self.joined = keys[self.rank], joined

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (np.maximum(left, right) < self.width), self.rank[at], NEVER)

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of symbols left in each sequence; ``symbols`` holds the sequences end to end."""
        left_over, own = lengths.astype(np.int64), np.flatnonzero(lengths)
        lengths, symbols = left_over[own], symbols.astype(np.int64)
        rank = np.append(self._ranks(symbols[:-1], symbols[1:]), NEVER)[:len(symbols)] if len(self.keys) else np.full(len(symbols), NEVER)
        rank[np.cumsum(lengths) - 1] = NEVER
        while len(own):
            lowest = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths)
            going = lowest < NEVER
            if not going.all():
                left_over[own[~going]] = lengths[~going]
                kept = np.repeat(going, lengths)
                symbols, rank, own, lengths, lowest = symbols[kept], rank[kept], own[going], lengths[going], lowest[going]
                if not len(own):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # In a run like "aaaa" the pairs overlap: only every second one is joined.
            first = np.append(True, np.diff(hit) > 1)
            hit = hit[(np.arange(len(hit)) - np.flatnonzero(first)[np.cumsum(first) - 1]) % 2 == 0]
            ends = np.cumsum(lengths)
            lengths = lengths - np.bincount(np.searchsorted(ends, hit, "right"), minlength=len(ends))
            symbols[hit] = self.joined[rank[hit]]
            kept = np.ones(len(symbols), bool)
            kept[hit + 1] = False
            symbols, rank = symbols[kept], rank[kept]
            new = hit - np.arange(len(hit))
            changed = np.concatenate([new, new[new > 0] - 1])
            rank[changed] = np.where(changed + 1 < len(symbols), self._ranks(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)]), NEVER)
            rank[np.cumsum(lengths) - 1] = NEVER
        return left_over


class TokenCounter:
    """Counts tokens like the tokenizer of a file whose model is a BPE over words without white space."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        model = spec["model"]
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        if model["type"] != "BPE" or self.splitter is None or [x for x, _ in self.splitter.pre_tokenize_str("a b")] != ["a", "b"]:
            raise ValueError(f"{path} is not a BPE tokenizer that drops white space")
        suffix, vocabulary = model.get("end_of_word_suffix") or "", model["vocab"]
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        self.merger = SymbolMerger([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        single = [x for x in vocabulary if len(x) == 1]
        self.inner, self.last = (np.zeros(max(map(ord, single)) + 1, np.int64) for _ in range(2))
        for x in single:
            self.inner[ord(x)], self.last[ord(x)] = vocabulary[x], vocabulary[x + suffix]
        special = [re.escape(x["content"]) for x in spec.get("added_tokens", [])]
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        self.reset()

    def reset(self):
        self.numbers, self.counts = Numbered(), np.zeros(0, np.int64)

    def _count_fresh(self, words: list[str]) -> np.ndarray:
        """Tokens of words without white space."""
        parts, owner, counts = words, np.arange(len(words)), np.zeros(len(words), np.int64)
        if self.special and self.special.search(" ".join(words)):
            found = [self.special.split(x) for x in words]  # text and special tokens by turns
            counts += [len(x) // 2 for x in found]
            parts = [part for x in found for part in x[::2]]
            owner = np.repeat(owner, [len(x) // 2 + 1 for x in found])
        kept = np.fromiter(map(bool, parts), bool, len(parts))
        text, owner = " ".join(filter(None, parts)), owner[kept]
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        pieces = self.splitter.pre_tokenize_str(text)
        if pieces:
            blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)  # one between two words
            starts = np.fromiter((at[0] for _, at in pieces), np.int64, len(pieces))
            lengths = np.fromiter((len(x) for x, _ in pieces), np.int64, len(pieces))
            letters = np.frombuffer("".join(x for x, _ in pieces).encode("utf-32-le"), "<u4")
            symbols, ends = self.inner[letters], np.cumsum(lengths) - 1
            symbols[ends] = self.last[letters[ends]]
            np.add.at(counts, owner[np.searchsorted(blanks, starts)], self.merger.surviving(symbols, lengths))
        return counts

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        if len(self.numbers) > CACHED:
            self.reset()
        found = [np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))
                 for words in ([x for x in WHITE_SPACE.split(t) if x] if CONTROLS.search(t) else t.split() for t in texts)]
        fresh, self.numbers.fresh = self.numbers.fresh, []
        if fresh:
            self.counts = np.append(self.counts, self._count_fresh(fresh))
        return np.array([self.counts[x].sum() for x in found], np.int64)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of ``docs``.

    ``n_bytes`` is the text's length in UTF-8. A null text counts as empty, with
    no tokens. Repeated rows and null ids are counted like any other row.
    """
    def count(batches):
        counter = TokenCounter(tokenizer)
        for batch in small_batches(batches, 2):
            tokens = counter([x or "" for x in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens), pa.array(tokens > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    value = docs[text].cast("string")
    rows = docs.select(docs[id_column].alias("doc_id"), F.coalesce(F.octet_length(value), F.lit(0)).cast("long").alias("n_bytes"), value.alias("text"))
    return rows.mapInArrow(count, f"doc_id {docs.schema[id_column].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
