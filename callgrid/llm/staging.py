"""Helpers shared by the corpus operators: tables written between steps,
reading text in tasks, and caches of bounded size."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.session import fresh_location


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage at a table that every executor can read, so a lost
    executor costs only its running tasks and no step is computed twice.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(id_column: str):
    """True for the third of all ids whose crc32 leaves remainder 1 (null id: False)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def small_batches(batches, column: int, size: int = 1 << 21):
    """Cut Arrow batches so that each holds about ``size`` bytes of a text column (or items of a list column), or one longer value."""
    for batch in batches:
        values = batch.column(column)
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            limit = size + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Numbered(dict):
    """Numbers distinct words in order of arrival: ``table[word]`` is its number.

    ``fresh`` lists the words numbered since it was last emptied, so that a
    caller computes something once per distinct word and reads it by number.
    """

    def __init__(self):
        super().__init__()
        self.fresh: list = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.fresh.append(word)
        return number
