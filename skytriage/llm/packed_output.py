"""Packed token-id matrices for training, written as binary columns.

Best-fit decreasing: each task collects a block of its documents, takes the longest
first and puts each into the sequence whose free space fits it most closely.  A segment
tree over the possible amounts of free space finds that sequence in log(length) steps.
Poorly filled sequences of a block are packed again with the next one.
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
BLOCK_TOKENS = 6_000_000
#: At most so many sequences of a block are packed again, those with the most free space first.
REPACKED = 64
PAD_ID = 0
END_ID = 1

_SCHEMA = pa.schema([("sequence_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
                     ("segment_ends", pa.list_(pa.int32())), ("input_ids", pa.binary()), ("position_ids", pa.binary())])


class CapacityTree:
    """Which amounts of free space exist; finds the least one that holds a given size."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.most = [0] * (2 * self.leaves)  # the largest amount present below each node

    def set(self, free: int, present: bool) -> None:
        node = self.leaves + free
        self.most[node] = free if present else 0
        while node > 1:
            node >>= 1
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])

    def least(self, size: int) -> int:
        """The least amount present that is at least ``size``; 0 if none is."""
        if self.most[1] < size:
            return 0
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < size)
        return self.most[node]


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indices of the items of each sequence; no item is longer than ``length``."""
    tree, by_free, bins = CapacityTree(length), {}, []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if free := tree.least(sizes[i]):
            same = by_free[free]
            b = same.pop()
            if not same:
                tree.set(free, False)
            bins[b].append(i)
        else:
            free, b = length, len(bins)
            bins.append([i])
        if left := free - sizes[i]:
            same = by_free.setdefault(left, [])
            if not same:
                tree.set(left, True)
            same.append(b)
    return bins


def packed_sequences(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     length: int = SEQUENCE_LENGTH, end_id: int = END_ID, pad_id: int = PAD_ID) -> DataFrame:
    """One row per training sequence of ``length`` tokens.

    A document is its token ids and then ``end_id``; longer documents are cut into
    pieces of ``length``, and every token is in exactly one sequence.  Columns:

    * ``doc_ids``, ``starts``: document of each segment, and the segment's first token in it;
    * ``segment_ends``: cumulative segment lengths (the first segment starts at 0);
    * ``input_ids``: ``length`` little-endian unsigned 32-bit ids, padded with ``pad_id``;
    * ``position_ids``: ``length`` little-endian unsigned 16-bit positions, from 0 in every
      segment and again in the padding.

    A null text counts as empty, repeated rows are packed as often as they occur, null
    ids stay null, an empty table gives no sequence, other columns are ignored.
    """
    if not 0 < length <= 65536:
        raise ValueError("length must be between 1 and 65536")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = word_tokens(vocabulary), TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        n_held = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, n_held, number
            sizes = [len(x[2]) for x in held]
            bins = best_fit_decreasing(sizes, length)
            bins.sort(key=lambda b: -sum(sizes[i] for i in b))
            keep = 0 if last else min(REPACKED, len(bins) // 2)
            ready, again = bins[: len(bins) - keep], bins[len(bins) - keep:]
            for k in range(0, len(ready), 128):
                part = ready[k:k + 128]
                yield _sequences([[held[i] for i in b] for b in part], number, length, pad_id)
                number += len(part)
            held = [held[i] for b in again for i in b]
            n_held = sum(len(x[2]) for x in held)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                for start in range(0, len(ids), length):
                    held.append((doc, start, ids[start:start + length]))
                n_held += len(ids)
                if n_held >= BLOCK_TOKENS:
                    yield from flush(False)
        if held:
            yield from flush(True)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(pack, "sequence_id long, doc_ids array<long>, starts array<long>, "
                                   "segment_ends array<int>, input_ids binary, position_ids binary")


def _sequences(bins: list[list[tuple]], number: int, length: int, pad_id: int) -> pa.RecordBatch:
    ids = np.full((len(bins), length), pad_id, "<u4")
    positions = np.zeros((len(bins), length), "<u2")
    count = np.arange(length, dtype="<u2")
    ends = []
    for r, b in enumerate(bins):
        at, own = 0, []
        for _, _, part in b:
            stop = at + len(part)
            ids[r, at:stop] = part
            positions[r, at:stop] = count[: len(part)]
            own.append(at := stop)
        positions[r, at:] = count[: length - at]
        ends.append(own)
    columns = [range(number, number + len(bins)), [[x[0] for x in b] for b in bins], [[x[1] for x in b] for b in bins],
               ends, [r.tobytes() for r in ids], [r.tobytes() for r in positions]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)],
                                      schema=_SCHEMA)
