"""Adding up equally long arrays of counts from all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_PART = 1 << 12


def tally(df: DataFrame, count: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """The sum over all batches of ``df`` of ``count(batch)``, an array of ``size`` integers.

    Each task hands over one array, in parts that are added up by different
    tasks; only the final sums reach the driver.  Without rows all sums are 0.
    """
    parts = -(-size // _PART)

    def by_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(parts * _PART, np.int64)
        for batch in batches:
            total[:size] += count(batch)
        if total.any():
            yield pd.DataFrame({
                "part": np.arange(parts, dtype=np.int32),
                "counts": [x.tobytes() for x in total.reshape(parts, _PART)],
            })

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"], strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        if total:
            yield pd.DataFrame({"part": list(total), "counts": [x.tobytes() for x in total.values()]})

    schema = "part int, counts binary"
    sums = df.mapInPandas(by_task, schema).repartition(parts, "part").mapInPandas(add, schema)
    out = np.zeros((parts, _PART), np.int64)
    for row in sums.collect():
        out[row.part] += np.frombuffer(row.counts, np.int64)
    return out.ravel()[:size]
