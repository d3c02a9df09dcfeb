"""Language identification by unigram pieces, summed over all segmentations.

The pieces are a fixed public vocabulary; each language gets a probability for
every piece from labelled documents. A word's likelihood in a language is the
sum, over all ways to cut the word into pieces, of the product of the pieces'
probabilities, found with the forward algorithm. A document's log likelihood is
the sum over its words; the best language wins.

Words repeat, so each worker scores a distinct word once and reads the score by
number afterwards; its cache is emptied when it reaches a fixed size.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.staging import Numbered, held_out, small_batches, tokenizer_file

#: Labelled documents per language that the probabilities are learned from, at most (about).
TRAINING_DOCUMENTS = 2000
#: Most characters in a piece, and characters after which a word's probabilities are scaled up again.
PIECE, SCALED = 31, 16
#: Log probability of a character in text without any language: letters and word starts at random.
RANDOM = -np.log(27)
#: A text is in no known language if letters at random explain it better by this log factor,
#: and less than this share of it lies in words that the best language explains.
DOUBT, EXPLAINED = 20.0, 0.2
#: Words a worker keeps scores of.
CACHED = 200_000
#: Added to every piece count of a language.
SMOOTHING = 0.5
UNDETERMINED = "und"

_LETTERS = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hashes(pieces: list[str]) -> np.ndarray:
    out = np.zeros(len(pieces), np.uint64)
    for i, piece in enumerate(pieces):
        value = 0
        for char in piece:
            value = (value * int(_BASE) + ord(char) + 1) % (1 << 64)
        out[i] = value % (1 << 59) | len(piece) << 59  # pieces of one length lie together when sorted
    return out


def vocabulary(path: str) -> list[str]:
    """Lower-case letter pieces of a SentencePiece model; ``▁`` marks a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= PIECE and p == p.lower() and (p == "▁" or p.removeprefix("▁").isalpha()))


@dataclass(frozen=True)
class PieceModel:
    """Sorted piece hashes with the probability of each piece in each language.

    ``floor`` is the probability of a single character outside the vocabulary."""

    languages: tuple[str, ...]
    hashes: np.ndarray
    chances: np.ndarray  # pieces x languages
    floor: np.ndarray


def _stretches(token: str) -> list[str]:
    """A token's runs of letters, lower-cased, as words with a start mark."""
    return ["▁" + run for run in _LETTERS.findall(token.lower())]


def _alike(words: list[str]) -> list[np.ndarray]:
    """Positions of the words in groups of similar length, longest first, so that tables padded to a group's longest word stay small."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-lengths, kind="stable")
    return [group for group in np.split(order, np.flatnonzero(np.diff(np.log2(lengths[order]).astype(int))) + 1) if len(group)]


def _pieces(words: list[str], hashes: np.ndarray, longest: int = PIECE):
    """(end, size, words, pieces): positions of the words that have a piece of ``size`` characters up to ``end``, and of those pieces.

    The longest word comes first. Every end begins with size 1, found or not.
    """
    codes = np.array(words).view(np.uint32).reshape(len(words), -1).T.astype(np.uint64) + np.uint64(1)
    before = np.zeros((len(codes) + 1, len(words)), np.uint64)
    for at, code in enumerate(codes):
        before[at + 1] = before[at] * _BASE + code
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    # Most substrings are no piece; a small table of flags tells so without a search.
    known = np.zeros(1 << 20, bool)
    known[hashes * _BASE >> np.uint64(44)] = True
    ends, found = [np.arange(1, len(before)) << 5 | 1], [(np.zeros(0, np.int64),) * 2]
    keys = [np.zeros(0, np.int64)]
    for size in sorted(set((hashes >> np.uint64(59)).tolist())):
        if size > min(longest, len(codes)):
            break
        value = before[size:] - before[:-size] * np.uint64(pow(int(_BASE), size, 1 << 64))
        value = value & np.uint64((1 << 59) - 1) | np.uint64(size << 59)
        end, word = np.nonzero(known[value * _BASE >> np.uint64(44)])
        value = value[end, word]
        place = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
        right = (hashes[place] == value) & (end + size <= lengths[word])
        found.append((word[right], place[right]))
        keys.append(end[right] + size << 5 | size)
        ends.append(np.unique(keys[-1]))
    keys, (word, place) = np.concatenate(keys), map(np.concatenate, zip(*found))
    order = np.argsort(keys, kind="stable")
    keys, word, place = keys[order], word[order], place[order]
    steps = np.unique(np.concatenate(ends))
    starts, stops = np.searchsorted(keys, steps), np.searchsorted(keys, steps, "right")
    for step, start, stop in zip(steps.tolist(), starts.tolist(), stops.tolist()):
        yield step >> 5, step & 31, word[start:stop], place[start:stop]


def log_likelihoods(words: list[str], model: PieceModel) -> np.ndarray:
    """Natural log of each word's probability per language, over all segmentations; words may have any length."""
    out = np.zeros((len(words), len(model.languages)))
    for group in _alike(words):
        some = [words[i] for i in group]
        lengths = -np.fromiter(map(len, some), np.int64, len(some))
        # Probabilities of the text up to each of the last ends; what was scaled away is kept as a log.
        forward, scale = np.ones((PIECE + 1, len(some), len(model.languages))), np.zeros((len(some), len(model.languages)))

        def finish(end):
            done = slice(*np.searchsorted(lengths, [-end, 1 - end]))
            out[group[done]] = np.log(forward[end % len(forward), done]) + scale[done]

        for end, size, rows, place in _pieces(some, model.hashes):
            now = end % len(forward)
            if size == 1:
                finish(end - 1)
                if end % SCALED == 0:
                    last = forward[(end - 1) % len(forward)].copy()
                    forward /= last
                    scale += np.log(last)
                forward[now] = forward[now - 1] * model.floor
                forward[now, rows] = 0
            forward[now, rows] += forward[now - size, rows] * model.chances[place]
        finish(len(some[0]))
    return out


def learn(labelled: DataFrame, pieces: list[str], documents: int = TRAINING_DOCUMENTS) -> PieceModel:
    """Piece probabilities per language from (doc_id, text, lang) rows.

    A language with more rows than ``documents`` gives a fixed pseudo-random
    share of them, about that many. Rows with a null text or language are left
    out. What comes back to the driver is one count per piece and language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    order, hashes = np.argsort(_hashes(pieces)), np.sort(_hashes(pieces))
    languages = tuple(sorted(sizes))
    if not languages:
        return PieceModel((), hashes, np.zeros((len(pieces), 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, documents / sizes[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def counted(batches):
        words = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words[lang].update(text.split())
        for lang, tokens in words.items():
            counts, found_in = Counter(), np.zeros(len(hashes))
            for token, times in tokens.items():
                for word in _stretches(token):
                    counts[word] += times
            distinct, weights = list(counts), np.fromiter(counts.values(), float)
            for group in _alike(distinct):
                for _, _, rows, place in _pieces([distinct[i] for i in group], hashes):
                    found_in += np.bincount(place, weights[group[rows]], len(hashes))
            used = np.flatnonzero(found_in)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "piece": used, "times": found_in[used]})

    totals = (chosen.select("text", "lang").mapInArrow(counted, "lang string, piece long, times double")
                    .groupBy("lang", "piece").agg(F.sum("times").alias("times")).toArrow().to_pydict())
    counts = np.full((len(hashes), len(languages)), SMOOTHING)
    np.add.at(counts, (totals["piece"], [languages.index(x) for x in totals["lang"]]), totals["times"])
    whole = counts.sum(0)
    return PieceModel(languages, hashes, counts / whole, SMOOTHING / whole)


class _Scorer:
    """Scores texts with a model; keeps the scores of the words seen lately."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.reset()

    def reset(self):
        self.numbers, self.scores = Numbered(), np.zeros((0, len(self.model.languages) + 2))

    def __call__(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, its probability, and whether the text is written in a known language at all."""
        if len(self.numbers) > CACHED:
            self.reset()
        found = [np.fromiter(map(self.numbers.__getitem__, (text or "").split()), np.int64) for text in texts]
        fresh, self.numbers.fresh = self.numbers.fresh, []
        cut = [_stretches(token) for token in fresh]
        values = np.zeros((len(fresh), self.scores.shape[1]))
        owner = np.repeat(np.arange(len(fresh)), [len(x) for x in cut])
        if len(owner) and self.model.languages:
            np.add.at(values[:, 2:], owner, log_likelihoods([w for x in cut for w in x], self.model))
        values[:, 1] = [RANDOM * sum(map(len, x)) for x in cut]
        values[:, 0] = [any(map(str.isalpha, token)) for token in fresh]
        self.scores = np.concatenate([self.scores, values])
        names, chances, known = [], [], []
        for words in found:
            total = self.scores[words].sum(0)
            if not total[0] or not self.model.languages:
                names.append(UNDETERMINED)
                chances.append(0.0)
                known.append(bool(total[0]))  # without any language, none can be missed
                continue
            weights = np.exp(total[2:] - total[2:].max())
            names.append(self.model.languages[int(weights.argmax())])
            chances.append(float(weights.max() / weights.sum()))
            unlikely = total[2:].max() < total[1] - DOUBT
            if unlikely:  # a key or an address in a short text isn't enough
                chance, own = self.scores[words][:, 1], self.scores[words][:, 2 + weights.argmax()]
                unlikely = chance[own > chance].sum() > EXPLAINED * total[1]  # both are negative
            known.append(not unlikely)
        return names, chances, known


def predict(docs: DataFrame, model: PieceModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its whole text alone.

    ``score`` is the posterior probability of the language with equal priors.
    A text that is null or has no letter gives ``und`` and 0. Ties go to the
    language first in the alphabet.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # vocabulary x languages numbers

    def scored(batches):
        scorer = _Scorer(shipped.value)
        for batch in small_batches(batches, 1):
            names, chances, _ = scorer(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(chances, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(scored, f"doc_id {docs.schema[id_column].dataType.simpleString()}, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` written in one of the model's languages, all columns unchanged.

    Noise, encoded data and texts in languages or scripts that the model hasn't
    learned go: letters at random explain them better than any language does.
    A text that only holds some such words stays.
    Texts that are null or have no letter go too. A model without languages,
    learned where no text is labelled, keeps all others. Nothing is shuffled.
    """
    shipped, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def kept(batches):
        scorer = _Scorer(shipped.value)
        for batch in small_batches(batches, place):
            yield batch.filter(pa.array(scorer(batch.column(place).to_pylist())[2], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def trained_on(docs: DataFrame, folder: str | None = None) -> PieceModel:
    """A model learned from the labelled documents that aren't held out."""
    return learn(docs.where(~held_out("doc_id")).select("doc_id", "text", "lang"),
                 vocabulary(tokenizer_file("piece_bpe_32k.model", folder)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return predict(docs, trained_on(docs)).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
