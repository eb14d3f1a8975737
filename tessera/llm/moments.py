"""Sums of outer products over the rows of a table, added up inside Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SCHEMA = "part string, line int, sums binary"


def _lines(totals: dict[tuple[str, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
    for (part, line), sums in totals.items():
        yield pa.record_batch([[part], pa.array([line], pa.int32()), pa.array([sums.tobytes()], pa.binary())], names=["part", "line", "sums"])


def _add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for part, line, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            totals[part, line] = np.frombuffer(sums) + totals.get((part, line), 0.0)
    yield from _lines(totals)


def outer_sums(rows: DataFrame, matrices: Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]]) -> dict[str, np.ndarray]:
    """The sum of x xᵀ over all rows x of the named matrices that `matrices` makes of each batch.

    A task sends one square matrix per name, line by line; lines of the same
    number meet in one task, so only the finished sums reach the driver.  A
    name without rows is missing in the result.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, x in matrices(batch):
                if len(x):
                    totals[part] = x.T @ x + totals.get(part, 0.0)
        yield from _lines({(part, i): line for part, square in totals.items() for i, line in enumerate(square)})

    found = rows.mapInArrow(add, _SCHEMA).repartition("part", "line").mapInArrow(_add_lines, _SCHEMA).collect()
    lines: dict[str, dict[int, np.ndarray]] = {}
    for row in found:
        lines.setdefault(row.part, {})[row.line] = np.frombuffer(row.sums)
    return {part: np.stack([of[i] for i in range(len(of))]) for part, of in lines.items()}
