"""Near-duplicate documents by min-max hashing and exact confirmation.

A document's set is its distinct five-word shingles.  Under each hash permutation both
the smallest and the largest value of a set are kept: each agrees between two sets with
a probability equal to their similarity, so one permutation gives two signature values.
Bands of six values propose candidates; links are confirmed on the full sets.

1. Equal sets are merged first, by a 128-bit checksum; only one of them goes on.
2. Sets that share a band with others form candidate clusters, each linked through the
   smallest id of a band instead of by pairs.
3. A cluster's full sets are compared within blocks of bounded size; a cluster too large for
   one block is compared block by block.  Each block yields a spanning forest of its links.
4. The connected components of those links are the groups of near-duplicates.

There are as many bands as it takes to miss a pair of just the asked similarity with a
probability of at most 1e-4: 20 for 85 %, 31 for 80 %.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytriage.llm.components import connected_components
from skytriage.llm.text_arrays import TextBlock, mix, text_blocks, windows
from skytriage.llm.text_tasks import with_results
from skytriage.sources.tables import new_work_dir

SHINGLE_WORDS = 5
#: Sets of at least this similarity are near-duplicates, unless another one is asked for.
SIMILAR_PERCENT = 85
MISSED = 1e-4
PERMUTATIONS_PER_BAND = 3
#: Sizes of the blocks in which full sets are compared.
BLOCK_SETS, BLOCK_SHINGLES = 2000, 1_000_000

_HASH_BITS = 44  # the rest of 64 bits numbers the document within its block


def band_count(percent: int) -> int:
    """Bands needed to propose nearly all pairs of this similarity."""
    if not 0 < percent <= 100:
        raise ValueError(f"similarity must be above 0 and at most 100 percent, not {percent}")
    alike = (percent / 100) ** (2 * PERMUTATIONS_PER_BAND)
    return 1 if alike == 1 else math.ceil(math.log(MISSED) / math.log1p(-alike))


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes, sorted and distinct within each document, and where each document's start."""
    first, last, doc = block.words()
    words = block.span_hashes(first, last)
    size = np.bincount(doc, minlength=block.n_docs)
    hashes, at = windows(words, doc, SHINGLE_WORDS)
    parts = [(hashes, doc[at])]
    for n in range(1, SHINGLE_WORDS):  # shorter documents are one shingle
        own = size[doc] == n
        hashes, at = windows(words[own], doc[own], n)
        parts.append((hashes, doc[own][at]))
    keys = np.concatenate([d.astype(np.uint64) << np.uint64(_HASH_BITS) | h >> np.uint64(64 - _HASH_BITS) for h, d in parts])
    keys = np.unique(keys)
    starts = np.searchsorted(keys, np.arange(block.n_docs + 1, dtype=np.uint64) << np.uint64(_HASH_BITS))
    return keys & np.uint64((1 << _HASH_BITS) - 1), starts


def signatures(sets: np.ndarray, starts: np.ndarray, n_bands: int) -> np.ndarray:
    """Band keys of each non-empty set, one row per set."""
    values = mix(sets)
    factors = mix(np.arange(1, 2 * n_bands * PERMUTATIONS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
    bands = np.empty((len(starts), n_bands), np.uint64)
    for band in range(n_bands):
        key = np.full(len(starts), band, np.uint64)
        for k in range(band * PERMUTATIONS_PER_BAND, (band + 1) * PERMUTATIONS_PER_BAND):
            permuted = values * factors[2 * k] + factors[2 * k + 1]
            for end in (np.minimum, np.maximum):
                key = mix(key ^ end.reduceat(permuted, starts))
        bands[:, band] = key
    return bands


def _summaries(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    n_bands = band_count(percent)

    def task():
        def run(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
            for _, block in text_blocks(columns[0], lower=True):
                sets, starts = shingle_sets(block)
                size = np.diff(starts)
                some = np.flatnonzero(size)
                check = np.zeros((2, block.n_docs), np.uint64)
                bands = np.zeros((block.n_docs, n_bands), np.uint64)
                if len(some):
                    mixed = mix(sets + np.uint64(1))
                    check[0, some] = np.add.reduceat(mixed, starts[some])
                    check[1, some] = np.bitwise_xor.reduceat(mix(mixed), starts[some])
                    bands[some] = signatures(sets, starts[some], n_bands)
                # a set is most like an unequal one that has a single shingle more
                usable = 100 * size >= percent * (size + 1)
                offsets = np.concatenate([[0], np.cumsum(np.where(usable, n_bands, 0))]).astype(np.int32)
                yield [pa.array(size, pa.int64()), *(pa.array(c.view(np.int64)) for c in check),
                       pa.ListArray.from_arrays(offsets, pa.array(bands[usable].reshape(-1).view(np.int64)))]
        return run

    found = with_results(docs, [F.col(text_col).cast("string")], [id_col], task,
                         "n_shingles long, sum long, xor long, bands array<long>")
    return found.select(F.col(f"row.`{id_col}`").cast("long").alias("doc_id"), "n_shingles", "sum", "xor", "bands")


def similar_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (smaller id first) that join all sets of one block that are similar, directly or through others."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    # a set most of whose shingles no other one has cannot be similar to any
    while len(owner):
        shared = np.bincount(column)[column] > 1
        own = np.bincount(owner[shared], minlength=len(sets))
        out = 100 * own < percent * size
        stay = ~out[owner]
        if stay.all():
            break
        owner, column = owner[stay], column[stay]
    by_column = np.argsort(column, kind="stable")
    members = owner[by_column]
    ends = np.cumsum(np.bincount(column)) if len(column) else np.zeros(0, int)
    begins = np.concatenate([[0], ends[:-1]]) if len(column) else ends
    at = np.searchsorted(owner, np.arange(len(sets) + 1))
    waiting = np.diff(at) > 0
    links = []
    for seed in np.flatnonzero(waiting):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        queue = [seed]
        while queue and waiting.any():
            i = queue.pop()
            own = column[at[i]: at[i + 1]]
            n = ends[own] - begins[own]
            stop = np.cumsum(n)
            near = members[np.arange(stop[-1]) + np.repeat(begins[own] - stop + n, n)]
            both = np.bincount(near, minlength=len(sets))
            found = np.flatnonzero(waiting & (100 * both >= percent * (size + size[i] - both)))
            waiting[found] = False
            queue += found.tolist()
            links += [(int(min(ids[i], ids[j])), int(max(ids[i], ids[j]))) for j in found]
    return links


def _confirm(rows: DataFrame, percent: int) -> DataFrame:
    """Links within each block; ``rows`` (block, rep, shingles) are grouped and sorted by block."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = similar_links(np.array(ids), sets, percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], schema=schema)

        for batch in batches:
            for b, rep, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if b != block:
                    yield links()
                    block, ids, sets = b, [], []
                ids.append(rep)
                sets.append(np.frombuffer(raw, np.uint64))
        yield links()

    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked when their sets have a similarity of at least ``percent``.

    ``component_id`` is the smallest id among the documents linked directly or through
    others; only that document is ``kept``.  Texts without a word (null texts too) are
    linked with nothing.  Rows that share an id count as one document; rows without an id
    have no component and are kept.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    every = stored(_summaries(docs, id_col, text_col, percent), "summaries")
    same = ["n_shingles", "sum", "xor"]
    sets = (every.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
            .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")))
    banded = stored(sets.select("rep", F.explode("bands").alias("band")), "bands")
    heads = banded.groupBy("band").agg(F.min("rep").alias("head"), F.max("rep").alias("last")).where("head < last")
    candidates = banded.join(heads, "band").select(F.col("head").alias("a"), F.col("rep").alias("b")).distinct()
    clusters = connected_components(candidates)

    full = _full_sets(docs, clusters, id_col, text_col)
    full = stored(full, "sets")
    blocks = full.groupBy("cluster").agg(F.greatest(F.ceil(F.count("*") / BLOCK_SETS),
                                                    F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    own = F.pmod(F.xxhash64("rep"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))  # a set meets each block of its cluster once
    placed = (full.join(blocks, "cluster").select("cluster", "rep", "shingles", own.alias("own"), other.alias("other"))
              .select(F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
                      "rep", "shingles"))
    links = _confirm(placed.repartition("block").sortWithinPartitions("block", "rep"), percent)
    # equal texts under one id, and ids that carry several texts, are joined here too
    groups = connected_components(links).withColumnRenamed("node", "rep")

    merged = (sets.select(*same, "rep").join(groups, "rep", "left")
              .select(*same, F.coalesce("component", "rep").alias("component")))
    found = every.join(merged, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return (found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _full_sets(docs: DataFrame, clusters: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``cluster, rep, size, shingles`` of the documents that have candidates."""
    def task():
        def run(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
            for _, block in text_blocks(columns[0], lower=True):
                sets, starts = shingle_sets(block)
                yield [pa.array(np.diff(starts), pa.int64()),
                       pa.array([sets[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())]
        return run

    rows = docs.select(F.col(id_col).cast("long").alias("rep"), F.col(text_col).cast("string").alias("text"))
    rows = rows.join(clusters.select(F.col("node").alias("rep"), F.col("component").alias("cluster")), "rep")
    found = with_results(rows, [F.col("text")], ["cluster", "rep"], task, "size long, shingles binary")
    return found.select("row.cluster", "row.rep", "size", "shingles")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near-duplicates.

    Of rows that share an id one stays; rows without an id all stay.
    """
    kept = near_duplicates(docs, id_col, text_col, percent).where("kept and doc_id is not null").select(F.col("doc_id").alias(id_col))
    named = docs.withColumn(id_col, F.col(id_col).cast("long"))
    return (named.join(kept.distinct(), id_col, "left_semi").dropDuplicates([id_col]).select(*docs.columns)
            .union(named.where(F.col(id_col).isNull())))
