"""Arrow-batched functions of text columns that leave a document's own columns untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_results(docs: DataFrame, inputs: list[Column], keep: list[str],
                 task: Callable[[], Callable[[list[pa.Array]], Iterator[list[pa.Array]]]], results: str) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns) and the ``results`` columns for every row.

    ``task`` runs once per task and returns the function that is given the ``inputs`` of a
    batch; it yields result arrays for successive runs of its rows.  As the document's
    columns stay inside ``row``, their names cannot clash with the results.
    """
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                         *[c.alias(f"input{k}") for k, c in enumerate(inputs)])
    fields = StructType.fromDDL(results)
    schema = source.select("row").schema
    for f in fields:
        schema = schema.add(f)
    names = ["row", *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = task()
        for batch in batches:
            at = 0
            for arrays in f(batch.columns[1:]):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(arrays[0])), *arrays], names=names)
                at += len(arrays[0])

    return source.mapInArrow(run, schema)


def row_arrays(column: pa.ChunkedArray) -> list[np.ndarray | None]:
    """Each row's list as an array that shares the column's memory; null lists are None."""
    out: list[np.ndarray | None] = []
    for chunk in column.chunks:
        at, values = chunk.offsets.to_numpy(), chunk.values.to_numpy()
        out += [values[a:b] if ok else None for a, b, ok in
                zip(at[:-1].tolist(), at[1:].tolist(), chunk.is_valid().to_pylist(), strict=True)]
    return out


def learning_rows(id_col: Column) -> Column:
    """Two thirds of the ids, by checksum; models learn from these rows only."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 3 != 1, F.lit(False))


def bounded_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones each time: those whose ids have the least hashes."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(most)
