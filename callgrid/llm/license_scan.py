"""License notices in documents, found by patience alignment.

A notice is compared with a window of the text: words that occur exactly once
in both are anchors, the longest increasing run of anchors is kept, and the
gaps between them are aligned in the same way. The matched share of the
notice's words is its coverage. The phrases that tell a notice from its
relatives (name, version) must be matched whole and unbroken. Windows are laid over the whole text so that
each place a notice may stand lies within one of them; texts that don't hold
enough of a notice's words are passed over, which loses nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callgrid.llm.staging import small_batches

#: Share of a notice's words that a text has to match, in order.
COVERAGE = 0.8
#: Spellings a worker keeps the word numbers of.
CACHED = 500_000

#: Public license notices by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                "following conditions are met:",
}

#: Phrases that a text must hold unbroken for a notice, besides the coverage.
DISTINCT = {
    "MIT": ("MIT",),
    "Apache-2.0": ("Apache", "2.0"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-4.0": ("CC BY 4.0",),
}


def _add_files() -> None:
    """Standard headers and whole texts from ``licenses``: phrases on the first line, then the text."""
    for file in sorted((files("callgrid.llm") / "licenses").iterdir(), key=lambda f: f.name):
        phrases, _, text = file.read_text("utf-8").partition("\n")
        NOTICES[file.name.removesuffix(".txt")] = text.strip()
        DISTINCT[file.name.removesuffix(".txt")] = tuple(filter(None, phrases.split(" | ")))


_add_files()


def word(token: str) -> str:
    """A token in lower case without punctuation at its ends; versions as ``3`` for ``v3`` and ``3.0``."""
    token = token.lower().strip(".,;:!?()[]{}<>\"'*#$%&|/-")
    return re.sub(r"^v?([0-9]+(\.[0-9]+)*?)(\.0)?$", r"\1", token)


def words(text: str) -> list[str]:
    return [w for w in map(word, text.split()) if w]


def align(text: list[int], notice: list[int]) -> list[tuple[int, int]]:
    """Pairs (place in text, place in notice) of a patience alignment, in order."""
    found, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        place = {text[i]: i for i in range(a, b)}
        anchors = [(place[notice[j]], j) for j in range(c, d) if there[notice[j]] == 1 and here[notice[j]] == 1]
        ends, last, before = [], [], {}
        for i, j in anchors:  # longest increasing subsequence of places in the text
            at = bisect_left(ends, i)
            ends[at:at + 1], last[at:at + 1] = [i], [(i, j)]
            before[i, j] = last[at - 1] if at else None
        chain, step = [], last[-1] if last else None
        while step:
            chain.append(step)
            step = before[step]
        if chain:
            found += chain
            edges = [(a - 1, c - 1), *reversed(chain), (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(found)


class _Scanner:
    def __init__(self, notices: dict[str, str], coverage: float, distinct: dict[str, tuple[str, ...]]):
        self.coverage = coverage
        self.known = {w: i + 1 for i, w in enumerate(sorted({w for text in notices.values() for w in words(text)}))}
        self.notices = {name: [self.known[w] for w in words(text)] for name, text in notices.items()}
        #: Per notice and phrase, the ranges of the notice's words that are the phrase.
        self.distinct = {name: [self._ranges(notice, [self.known.get(w, 0) for w in words(phrase)]) for phrase in distinct.get(name, ())]
                         for name, notice in self.notices.items()}
        self.counts = np.array([np.bincount(n, minlength=len(self.known) + 1) for n in self.notices.values()]).reshape(len(notices), -1)
        self.needs = np.array([coverage * len(n) for n in self.notices.values()])
        self.spelled: dict[str, int] = {}

    @staticmethod
    def _ranges(notice: list[int], phrase: list[int]) -> list[range]:
        return [range(j, j + len(phrase)) for j in range(len(notice)) if notice[j:j + len(phrase)] == phrase]

    def _is_distinct(self, name: str, pairs: list[tuple[int, int]]) -> bool:
        """Whether each of the notice's phrases is aligned with words in a row."""
        place = {j: i for i, j in pairs}
        unbroken = lambda places: places[0] in place and all(place.get(j) == place[places[0]] + j - places[0] for j in places)
        return all(any(map(unbroken, ranges)) for ranges in self.distinct[name] if ranges)

    def _numbers(self, tokens: list[str]) -> np.ndarray:
        if len(self.spelled) > CACHED:
            self.spelled.clear()
        for token in set(tokens).difference(self.spelled):
            self.spelled[token] = self.known.get(word(token), 0)
        return np.fromiter(map(self.spelled.__getitem__, tokens), np.int32, len(tokens))

    def __call__(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(notice, coverage, first word, word after the last) of each notice's best place in the text."""
        numbers, found = self._numbers((text or "").split()), []
        times = np.bincount(numbers, minlength=len(self.known) + 1)
        near = self.needs <= np.count_nonzero(numbers)
        near[near] = np.minimum(self.counts[near], times).sum(1) >= self.needs[near]
        for (name, notice), need in [x for x, is_near in zip(zip(self.notices.items(), self.needs), near) if is_near]:
            places = np.flatnonzero(np.isin(numbers, notice))
            step, best = max(1, len(notice) // 2), (0.0, 0, 0)
            wide = len(notice) + 2 * step
            for start in sorted({max(0, (p // step - k) * step) for p in places.tolist() for k in (0, 1)}):
                low, high = np.searchsorted(places, [start, start + wide])
                if high - low < need:
                    continue
                pairs = align(numbers[start:start + wide].tolist(), notice)
                if pairs and len(pairs) / len(notice) > max(best[0], self.coverage - 1e-9) and self._is_distinct(name, pairs):
                    best = (len(pairs) / len(notice), start + pairs[0][0], start + pairs[-1][0] + 1)
            if best[0] >= self.coverage:
                found.append((name, *best))
        return found


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, coverage: float = COVERAGE,
                  id_column: str = "doc_id", text: str = "text", distinct: dict[str, tuple[str, ...]] = DISTINCT) -> DataFrame:
    """One row per document and notice found in it: doc_id, license, coverage,
    and the range of white-space separated words it was found in (its best place).

    Null and empty texts have none. Repeated rows give repeated results.
    """
    def scanned(batches):
        scanner = _Scanner(notices, coverage, distinct)
        for batch in small_batches(batches, 1):
            rows = [(i, *hit) for i, value in enumerate(batch.column(1).to_pylist()) for hit in scanner(value)]
            at, names, shares, starts, ends = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), pa.array(names, pa.string()), pa.array(shares, pa.float64()),
                                              pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["doc_id", "license", "coverage", "first_word", "end_word"])

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(scanned, f"doc_id {docs.schema[id_column].dataType.simpleString()}, license string, coverage double, "
                                    "first_word long, end_word long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
