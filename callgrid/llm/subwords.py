"""SentencePiece encoding and decoding as a lattice over a fixed vocabulary.

For each distinct word all substrings up to the longest piece are matched to the
piece table; the matches are the edges of its lattice, and a fold over the
word's ends finds the best path. The models read here rank pieces by merges: a
piece may follow another only if merging their joined text gives the same two
again. For each end exactly one edge continues a best path in that way, so the
path is the segmentation that merging the whole word gives, found in time that
grows with the word's length. Which pieces may follow each other is worked out
once per pair. Characters without a piece become their UTF-8 bytes' pieces, so
decoding restores every text exactly. Words that come up again are read from a
cache.

A word holds the run of spaces before it, so runs can be one piece. No piece
goes on past a word's end, so the words' best paths make the text's best path.
"""

from __future__ import annotations

import math
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.language_id import _BASE, _alike, _hashes, _pieces
from callgrid.llm.staging import small_batches, tokenizer_file

SPACE = "▁"
#: Stands for a space mark that belongs to the text; no text and no piece holds it.
TEXT_MARK = "\ud800"
#: Words a worker keeps the ids of; characters up to which words are encoded together; bits of the number of pairs a worker keeps answers for.
CACHED, WORD, PAIR_BITS = 400_000, 64, 21


class Vocabulary:
    """Pieces of a SentencePiece model that merges by rank; byte pieces apart."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.ids = {self.pieces[i]: i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.ranks = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        if any(rank != int(rank) for rank in self.ranks.values()):
            raise ValueError(f"{path} gives its pieces probabilities, not merge ranks")
        self.longest = max(map(len, self.ids))
        hashes = _hashes(list(self.ids))
        order = np.argsort(hashes)
        self.hashes, self.hashed = hashes[order], np.array(list(self.ids.values()))[order]

    def merges(self, piece: str) -> tuple[list[float], list[str], list[str]]:
        """How a piece grows from its characters when the best-ranked neighbours merge first, the leftmost of equals.

        The rank of each merge, with infinity at the end, and the first and the last part before it.
        """
        parts, ranks, heads, tails = list(piece), [], [], []
        while True:
            rank, at = min(((self.ranks.get(both, math.inf), at) for at, both in enumerate(map(str.__add__, parts, parts[1:]))), default=(math.inf, 0))
            ranks.append(rank)
            heads.append(parts[0])
            tails.append(parts[-1])
            if rank == math.inf:
                return ranks, heads, tails
            parts[at:at + 2] = [parts[at] + parts[at + 1]]


class _Follows:
    """Whether a piece may stand right after another, for arrays of ids; answers are kept in a table of fixed size."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.merges = vocabulary, {}
        self.pairs, self.answers = np.full(1 << PAIR_BITS, -1), np.zeros(1 << PAIR_BITS, bool)

    def _merges(self, piece: int):
        if piece not in self.merges:
            self.merges[piece] = self.vocabulary.merges(self.vocabulary.pieces[piece])
        return self.merges[piece]

    def work_out(self, pair: int) -> bool:
        """Let both pieces grow side by side; they may be neighbours if no merge across their border comes first."""
        left, _, tails = self._merges(pair >> 32)
        right, heads, _ = self._merges(pair & 0xFFFFFFFF)
        i = j = 0
        while True:
            across = self.vocabulary.ranks.get(tails[i] + heads[j], math.inf)
            if across < left[i] and across <= right[j]:
                return False
            if left[i] == right[j] == math.inf:
                return True
            if left[i] <= right[j]:
                i += 1
            else:
                j += 1

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pairs = first.astype(np.int64) << 32 | second
        slots = pairs.astype(np.uint64) * _BASE >> np.uint64(64 - PAIR_BITS)
        fits, new = self.answers[slots], np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            distinct, back = np.unique(pairs[new], return_inverse=True)
            fits[new] = np.array([self.work_out(pair) for pair in distinct.tolist()])[back]
            self.pairs[slots[new]], self.answers[slots[new]] = pairs[new], fits[new]
        return fits


class Encoder:
    """Texts to the bytes of their 32-bit piece ids, with a table of the words met so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.follows = vocabulary, _Follows(vocabulary)
        self.known: dict[str, bytes] = {}

    def _character(self, char: str) -> list[int]:
        return [self.vocabulary.bytes[b] for b in char.replace(TEXT_MARK, SPACE).encode()]

    def _long_path(self, word: str) -> bytes:
        """The best path of one word of any length."""
        ids, longest, known = self.vocabulary.ids, self.vocabulary.longest, {}
        last, starts = array("i", [-1]), array("q", [0])  # the best path's last piece up to each end, and where it starts
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                piece = ids.get(word[start:end])
                if piece is None:
                    continue
                pair = last[start] << 32 | piece
                if last[start] >= 0 and pair not in known:
                    known[pair] = self.follows.work_out(pair)
                if last[start] < 0 or known[pair]:
                    break
            else:
                piece = -1  # a character without a piece
            last.append(piece)
            starts.append(start)
        path, end = array("i"), len(word)
        while end:
            path.extend([last[end]] if last[end] >= 0 else reversed(self._character(word[end - 1])))
            end = starts[end]
        path.reverse()
        return path.tobytes()

    def best_paths(self, words: list[str]) -> list[bytes]:
        """Ids along the best path of each word; words of similar length advance together."""
        vocabulary, out = self.vocabulary, [self._long_path(w) if len(w) > WORD else b"" for w in words]
        short = np.flatnonzero(np.fromiter(map(len, words), int, len(words)) <= WORD)
        for group in _alike([words[i] for i in short]):
            group = short[group]
            some = [words[i] for i in group]
            shape = len(some[0]) + 1, len(some)
            size_at, id_at = np.ones(shape, np.int8), np.full(shape, -1, np.int32)
            for end, size, rows, place in _pieces(some, vocabulary.hashes, vocabulary.longest):
                ids, before = vocabulary.hashed[place], id_at[end - size, rows]
                fits = before < 0
                fits[~fits] = self.follows(before[~fits], ids[~fits])
                size_at[end, rows[fits]], id_at[end, rows[fits]] = size, ids[fits]
            row, ends = np.arange(len(some)), np.array([len(word) for word in some])
            on_path = np.zeros(shape[::-1], bool)
            while len(row):  # all words at once, from their ends back to their starts
                on_path[row, ends] = True
                ends = ends - size_at[ends, row]
                row, ends = row[ends > 0], ends[ends > 0]
            ids, cuts = id_at.T[on_path], np.cumsum([0, *on_path.sum(1)]).tolist()
            packed = ids.tobytes()
            for at, start, stop in zip(group.tolist(), cuts, cuts[1:]):
                out[at] = packed[4 * start:4 * stop]
            for r in np.flatnonzero(((id_at.T < 0) & on_path).any(1)).tolist():
                ends = np.flatnonzero(on_path[r]).tolist()
                parts = ([own] if own >= 0 else self._character(some[r][end - 1]) for end, own in zip(ends, ids[cuts[r]:cuts[r + 1]].tolist()))
                out[group[r]] = np.array([i for part in parts for i in part], np.int32).tobytes()
        return out

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > CACHED:
            self.known = {}
        # Each word without the first space before it; most texts have no run of spaces.
        split = [() if not text else [w[1:] for w in re.findall(" +[^ ]*", " " + text)] if text[0] == " " or "  " in text else text.split(" ") for text in texts]
        fresh = list(set().union(*split) - self.known.keys())
        bare = [word.lstrip(" ") for word in fresh]
        marked = [SPACE * (len(word) - len(rest) + 1) + rest.replace(SPACE, TEXT_MARK) for word, rest in zip(fresh, bare)]
        self.known.update(zip(fresh, self.best_paths(marked)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def encode(docs: DataFrame, model: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) of every row; a null or empty text has no ids.

    The ids are those that the model's own library gives, except that a space
    mark in a text becomes bytes and so isn't taken for a space. ``model`` is
    read here once and travels with the job.
    """
    vocabulary = Vocabulary(model)

    def encoded(batches):
        encoder = Encoder(vocabulary)
        for batch in small_batches(batches, 1):
            found = encoder(batch.column(1).to_pylist())
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(encoded, f"doc_id {docs.schema[id_column].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) with the text that the ids stand for; null ids give an empty text."""
    vocabulary = Vocabulary(model)

    def decoded(batches):
        parts = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for byte, i in vocabulary.bytes.items():
            parts[i] = bytes([byte])
        # Each piece once more without its first byte: a text's first piece loses the space mark.
        parts = pa.array(parts + [p[1:] for p in parts], pa.binary())
        for some in small_batches(batches, 1):
            lengths = pc.fill_null(pc.list_value_length(some.column(1)), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            ids = some.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int32)
            ids[ends[:-1][lengths > 0]] += len(vocabulary.pieces)
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), parts.take(pa.array(ids))), b"")
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:  # ids that no text gives
                texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*some.columns, texts], ["doc_id", "ids", "text"])

    return encoded.mapInArrow(decoded, encoded.schema.simpleString()[7:-1].replace("doc_id:", "doc_id ").replace("ids:", "ids ") + ", text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and the SHA-256 of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode(encode(docs, model), model).select("doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256"))
