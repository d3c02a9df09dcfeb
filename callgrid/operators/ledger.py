"""Step ledger: a run log of a job's steps.

Each step records its number, description, start and end time, seconds,
rows and a state. Rows are taken from a Spark ``Observation`` attached to the
frame the step writes, so counting never runs the plan a second time.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = ("step int, description string, start timestamp, end timestamp, seconds double, "
                 "rows long, state string, comment string")


class StepLedger:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.steps: list[tuple] = []
        self._started = 0
        self._lock = threading.Lock()

    @contextmanager
    def step(self, description: str):
        """Time a block; ``handle.observe(df)`` returns ``df`` with a row
        counter whose value is read once the block's action has run."""
        handle = _StepHandle()
        with self._lock:
            self._started += 1
            number = self._started
        start_wall, start = dt.datetime.now(), time.perf_counter()
        state, comment = "Completed", "-"
        try:
            yield handle
        except Exception as exc:
            state, comment = "Failed", f"{type(exc).__name__}: {exc}"
            raise
        finally:
            end_wall = dt.datetime.now()
            rows = handle.rows() if state == "Completed" else None
            with self._lock:
                self.steps.append((number, description, start_wall, end_wall,
                                   round(time.perf_counter() - start, 3), rows, state, comment))

    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(sorted(self.steps, key=lambda step: step[0]), LEDGER_SCHEMA)


class _StepHandle:
    def __init__(self):
        self._obs: list[Observation] = []
        self._fixed: int | None = None

    def observe(self, df: DataFrame) -> DataFrame:
        obs = Observation()
        self._obs.append(obs)
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def set_rows(self, n: int) -> None:
        self._fixed = n

    def rows(self) -> int | None:
        if self._fixed is not None:
            return self._fixed
        if not self._obs:
            return None
        return sum(int(o.get.get("rows", 0)) for o in self._obs)
