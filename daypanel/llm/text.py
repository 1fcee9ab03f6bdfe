"""Shared text handling: byte views of text columns and row-wise results inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    "array<struct<start:int,end:int>>": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
    "array<struct<kind:string,start:int,end:int>>": pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    ),
}


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null counts as the empty text."""
    return [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]


def sliced(batch: pa.RecordBatch, rows: int = 8192) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, rows) for k in range(0, batch.num_rows, rows))


def add_row_results(
    docs: DataFrame, text: str, fields: dict[str, str], rows: Callable[[pa.Array], Iterator[tuple]]
) -> DataFrame:
    """``docs`` with the named fields computed from its text column, batch by batch.

    ``rows`` gets the text column of a batch and yields one tuple per row, in the order of
    ``fields`` (name to type). Columns of ``docs`` with the same names are replaced; all
    others pass through untouched and never leave the JVM.
    """

    def evaluate(texts: pa.Array) -> pa.Array:
        columns = list(zip(*rows(texts))) or [()] * len(fields)
        arrays = [pa.array(c, ARROW_TYPES[t]) for c, t in zip(columns, fields.values())]
        return pa.StructArray.from_arrays(arrays, list(fields))

    found = F.arrow_udf(evaluate, "struct<" + ",".join(f"`{n}`:{t}" for n, t in fields.items()) + ">")
    found = found.asNondeterministic()  # else a filter on a result would run it once more
    name = "_found"
    while name in docs.columns:
        name = f"_{name}"
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in fields]
    return docs.select(*kept, found(F.col(text)).alias(name)).select(
        *kept, *(F.col(f"{name}.{n}") for n in fields)
    )
