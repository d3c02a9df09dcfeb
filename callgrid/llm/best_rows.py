"""Helpers for searches that stream all rows past blocks of queries: queries in
blocks of bounded size, and the best rows of every query seen so far by a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Candidates that wait before they are sorted in.
PENDING = 1 << 18


def bounded_blocks(rows: DataFrame, key: str, size: Column, limit: int) -> Iterator[DataFrame]:
    """Deal ``rows`` to blocks by ``key`` whose summed ``size`` is about ``limit`` or less, so that each fits into memory."""
    blocks = (rows.agg(F.sum(size)).first()[0] or 0) // limit + 1
    for block in range(blocks):
        yield rows if blocks == 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block)


class BestRows:
    """Keeps the ``keep`` highest scores of each group, equal ones by ascending id; a repeated row counts once.

    Rows must come by ascending id. ``least`` then tells, for every group, the
    score that a further row needs.
    """

    def __init__(self, least: np.ndarray, keep: int):
        self.least, self.keep = least, keep
        self.held = tuple(np.zeros(0, x) for x in (np.int64, least.dtype, np.int64))
        self.fresh, self.waiting = [], 0

    def add(self, group: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        if len(group):
            self.fresh.append((group, score, row))
            self.waiting += len(group)
            if self.waiting > max(PENDING, len(self.held[0])):
                self.sort_in()

    def sort_in(self) -> None:
        if not self.fresh:
            return
        group, score, row = (np.concatenate(x) for x in zip(self.held, *self.fresh))
        self.fresh, self.waiting = [], 0
        order = np.lexsort((row, -score, group))
        group, score, row = group[order], score[order], row[order]
        new = np.append(True, (group[1:] != group[:-1]) | (row[1:] != row[:-1]) | (score[1:] != score[:-1]))
        group, score, row = group[new], score[new], row[new]
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        place = np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))
        full = place == self.keep - 1
        above = score[full] + 1 if score.dtype.kind == "i" else np.nextafter(score[full], np.inf)
        self.least[group[full]] = np.maximum(self.least[group[full]], above)
        kept = place < self.keep
        self.held = group[kept], score[kept], row[kept]

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(group, score, row id) of all rows kept."""
        self.sort_in()
        return self.held
