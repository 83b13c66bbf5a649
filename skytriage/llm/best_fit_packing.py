"""Packing documents into fixed-length training sequences as they stream by.

Online best fit with bounded space: a piece goes into the open sequence whose free
space fits it most closely.  The open sequences are found through a bitset with one bit
per amount of free space.  Only ``open_sequences`` stay open; when one more is needed,
the fullest closes.  Every task packs the documents of its own input split, so nothing
is shuffled and a rerun of a lost task gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytriage.llm.word_tokens import word_tokens

SEQUENCE_LENGTH = 4096
OPEN_SEQUENCES = 1024
END_ID = 1


class OnlineBestFit:
    """Places pieces one by one; ``place`` returns (sequence number, offset)."""

    def __init__(self, length: int, open_sequences: int):
        self.length, self.most = length, open_sequences
        self.free_bits, self.by_free = 0, {}  # bit f is set while an open sequence has f free places
        self.n_open = self.n_sequences = 0

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            del self.by_free[free]
            self.free_bits ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        if fitting := self.free_bits >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.n_sequences
            self.n_sequences += 1
        if left := free - size:
            if self.n_open == self.most:  # close the fullest
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            self.by_free.setdefault(left, []).append(sequence)
            self.free_bits |= 1 << left
            self.n_open += 1
        return sequence, self.length - free


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_LENGTH, open_sequences: int = OPEN_SEQUENCES,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where the piece lies in which sequence.

    A document is its token ids and then ``end_id``.  Documents longer than ``length``
    are cut into full sequences and a shorter last piece; no token is dropped.  Columns:
    ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit)``, sequence_id,
    offset``.  A null text counts as empty; repeated rows are packed as often as they
    occur; null ids stay null; other columns of ``docs`` are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, bins = word_tokens(vocabulary), OnlineBestFit(length, open_sequences)
        base = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start:start + length]
                    sequence, offset = bins.place(len(part))
                    rows.append((doc, piece, start, len(part), part.astype("<u4").tobytes(), base + sequence, offset))
                if len(rows) >= 5000:
                    yield _batch(rows, schema)
                    rows = []
            if rows:
                yield _batch(rows, schema)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    return source.mapInArrow(pack, "doc_id long, piece int, start long, length long, ids binary, "
                                   "sequence_id long, offset long")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)],
                                      schema=schema)
