"""Sums of one fixed-size array per task, added up in Spark piece by piece."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECE = 1 << 17
SCHEMA = "piece int, salt int, numbers binary"


def summed_over_tasks(
    rows: DataFrame, array_of: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int, kind: type
) -> np.ndarray:
    """The sum over all tasks of ``array_of`` (its rows' batches), an array of ``size`` numbers.

    Only the sum reaches the driver. Tasks are added up in two steps, so that no group holds
    the pieces of all of them.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, salt = array_of(batches), TaskContext.get().partitionId() % 64
        cut = [numbers[k : k + PIECE] for k in range(0, size, PIECE)]
        held = [k for k, piece in enumerate(cut) if piece.any()]
        columns = [pa.array(held, pa.int32()), pa.array([salt] * len(held), pa.int32())]
        columns.append(pa.array([cut[k].tobytes() for k in held], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, ["piece", "salt", "numbers"])

    def added(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(n.as_buffer(), kind) for n in table["numbers"])
        return table.slice(0, 1).set_column(2, "numbers", pa.array([total.astype(kind).tobytes()], pa.binary()))

    partial = rows.mapInArrow(pieces, SCHEMA).groupBy("piece", "salt").applyInArrow(added, SCHEMA)
    result = np.zeros(size, kind)
    for row in partial.groupBy("piece").applyInArrow(added, SCHEMA).collect():
        numbers = np.frombuffer(row["numbers"], kind)
        result[row["piece"] * PIECE :][: len(numbers)] = numbers
    return result
